"""Sparse naive Bayes classifier that scales to any number of labels.

A dense model stores a weight for every term and label, and scores every article against every label. This model
assumes that a label uses a term at the background rate unless the observed count is significantly higher. Only
these *discriminative* terms get a weight, so an article is scored only against labels it shares such a term with.
Every other label scores just its bias, so adding the highest-bias label as a fallback keeps the result exact.

Articles and labels are scored in blocks to avoid shuffling the many weights that match each article's terms.
"""

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit

from bylines.operators.skew import Lookup
from bylines.operators.tiles import (
    VectorBlock,
    BlockedVectors,
    InvertedIndex,
    find_top_matches,
)
from bylines.workspace import Workspace

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A term is discriminative for a label if its observed-to-expected count ratio is at least this high, ...
MIN_LIFT = 1.5
# ... the excess is statistically significant (measured as a log-likelihood ratio), ...
MIN_SIGNIFICANCE = 8.0
# ... and at least this fraction of the articles containing the term have the label.
MIN_PRECISION = 0.002

# An article's distinct terms, plus a null sentinel term shared by all articles.
_ALL_TERMS = "concat(array_distinct(terms), array(NULL))"


class TermClassifier:
    """Naive Bayes classifier trained on rows with a non-null ``label`` and an array of non-null ``terms``."""

    def __init__(self, examples: DataFrame):
        workspace = Workspace(examples.sparkSession, "classifier")
        term_counts, stats = workspace.keep_measured(
            _explode_terms(examples)
            .groupBy("label", "term")
            .agg(count("*").alias("uses")),
            examples=expr("sum(if(term IS NULL, uses, 0))"),
        )
        self._examples = stats["examples"] or 0
        term_weights = workspace.keep(self._telling_terms(term_counts, workspace))

        priors = term_counts.filter("term IS NULL").selectExpr(
            "label", "ln(uses) AS bias"
        )
        bias_parts = priors.union(term_weights.select("label", "if_absent")).groupBy(
            "label"
        )
        biases = Lookup(
            workspace,
            bias_parts.agg(F.sum("bias").alias("bias"), count("*").alias("count")),
            "label",
        )
        fallback = (
            biases.rows.orderBy(desc("bias"), "label")
            .limit(1)
            .selectExpr("label", "bias", "string(NULL) AS term", "0D AS weight")
        )
        model = biases.attach(
            term_weights.drop("if_absent"), "bias", spread_by="term"
        ).unionByName(fallback)
        self._model = BlockedVectors(
            workspace,
            model.selectExpr("label", "bias", "array(struct(term, weight)) AS entries"),
        )
        workspace.discard(term_counts, term_weights)

    def _telling_terms(self, term_counts: DataFrame, workspace: Workspace) -> DataFrame:
        """Compute the absence log-likelihood ratio and extra presence weight per discriminative term and label."""
        row_count = count("*").alias("count")
        term_totals = (
            term_counts.groupBy("term")
            .agg(F.sum("uses").alias("all_uses"), row_count)
            .filter("all_uses > 1")
        )
        label_sizes = term_counts.groupBy("label").agg(
            F.max("uses").alias("size"), row_count
        )

        repeated_terms = term_counts.filter("term IS NOT NULL AND uses > 1")
        with_totals = Lookup(workspace, term_totals, "term").attach(
            repeated_terms, "all_uses", spread_by="label"
        )
        candidates = with_totals.filter(f"uses >= {MIN_PRECISION} * all_uses")
        return (
            Lookup(workspace, label_sizes, "label")
            .attach(candidates, "size", spread_by="term")
            .withColumn("usual", col("all_uses") / (self._examples + 1))
            .withColumn("expected", expr("size * usual"))
            .filter(f"uses >= {MIN_LIFT} * expected")
            .filter(
                f"uses * ln(uses / expected) - uses + expected >= {MIN_SIGNIFICANCE}"
            )
            # The term was selected for its high count, so discount one occurrence to offset selection bias.
            .withColumn("own", expr("(uses - 1 + usual) / size"))
            .withColumn("if_absent", expr("ln((1 - own) / (1 - usual))"))
            .selectExpr(
                "term", "label", "if_absent", "ln(own / usual) - if_absent AS weight"
            )
        )

    def predict(self, articles: DataFrame) -> DataFrame:
        """Replace ``terms`` with ``predicted``, the most likely label (null only if the training set was empty).

        ``articles`` must have a unique ``_id``. All other columns are passed through.
        """
        passthrough_cols = [name for name in articles.columns if name != "terms"]
        if not self._examples:
            return articles.select(
                *passthrough_cols, lit(None).cast("string").alias("predicted")
            )
        workspace = Workspace(articles.sparkSession, "prediction")
        key_cols = ["_id", *(name for name in passthrough_cols if name != "_id")]
        terms = workspace.keep(
            articles.select(*key_cols, expr(_ALL_TERMS).alias("entries"))
        )
        queries = BlockedVectors(
            workspace, terms.filter("entries IS NOT NULL"), on_all_cores=True
        )
        workspace.discard(terms)
        return find_top_matches(queries, self._model, _scores, 1).select(
            *passthrough_cols, col("match").alias("predicted")
        )


def _scores(
    articles: VectorBlock, labels: VectorBlock
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each article, yield the indices and scores of the labels that match any of its terms."""
    index = InvertedIndex(labels, "term")
    biases = labels.keys["bias"].to_numpy()
    term_codes = index.codes_of(articles.entries)
    for span in articles.vectors():
        label_indices, dot_products = index.products(
            term_codes[span], np.ones(span.stop - span.start)
        )
        # Round to nine decimals so that floating-point summation order does not affect tie-breaking.
        yield label_indices, (dot_products + biases[label_indices]).round(9)


def _explode_terms(df: DataFrame) -> DataFrame:
    return df.withColumn("term", explode(expr(_ALL_TERMS))).drop("terms")
