"""Approximate nearest neighbor search for authors who cover the same subjects (named entities).

A subject that everyone covers would produce all author pairs. To avoid this, each of an author's top-weighted subjects
contributes only its *champion list*, the authors with the highest weight for it, and the top candidates are rescored
with exact similarity. MinHash bands act as extra subjects, matching authors who share many subjects without ranking
highly in any. An audit compares a sample's results with an exact search, and list depth is increased until it passes.

Authors are searched in blocks, each with its own champion lists, so deeper lists add runtime but no disk usage.
"""

import logging
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    xxhash64,
)

from bylines.functions import lower_case_values
from bylines.operators.listings import explode_distinct_authors
from bylines.operators.skew import Lookup
from bylines.operators.tiles import (
    VectorBlock,
    BlockedVectors,
    InvertedIndex,
    Scorer,
    find_top_matches,
    top_k_indices,
    concat_ranges,
)
from bylines.sources.schema import BYLINE_COLUMN
from bylines.workspace import Workspace

log = logging.getLogger(__name__)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INITIAL_DEPTH = 8
# When ranking candidates, a shared MinHash band counts as a shared subject with weight BAND_WEIGHT.
BANDS, BAND_WEIGHT = 8, 0.3
AUDIT_SAMPLE_SIZE = 200
# The audit passes if at least AUDIT_PASS of the sampled authors reach AUDIT_QUALITY of their exact similarity total.
AUDIT_PASS, AUDIT_QUALITY = 0.95, 0.9


def similar_writers(articles: DataFrame, top_n: int = 5) -> DataFrame:
    """Return up to ``top_n`` ``suggested`` authors per ``author``, with rank (``place``) and positive ``similarity``.

    Weights are TF-IDF: an author's article count for a subject times the log of its inverse frequency among authors.
    The score is the exact cosine similarity of two authors' weight vectors; candidate selection is approximate.
    """
    spark = articles.sparkSession
    with Workspace(spark, "similarity-search") as scratch:
        weights, author_lookup = _normalized_weights(articles, scratch)
        entries = scratch.keep(_build_blocking_keys(weights)).selectExpr(
            "author", "array(struct(clue, weight, subject)) AS entries"
        )
        all_vectors = BlockedVectors(scratch, entries)
        sample_authors = author_lookup.rows.orderBy(xxhash64("author")).limit(
            AUDIT_SAMPLE_SIZE
        )
        sample_vectors = BlockedVectors(
            scratch, entries.join(broadcast(sample_authors), "author", "left_semi")
        )

        def search(queries: BlockedVectors, scorer: Scorer) -> DataFrame:
            top_matches = find_top_matches(queries, all_vectors, scorer, top_n)
            return top_matches.selectExpr(
                "author", "place", "match AS suggested", "score AS similarity"
            )

        exact_totals = scratch.keep(
            _sum_similarity_by_author(search(sample_vectors, _exact_scorer()))
        )
        depth = max(INITIAL_DEPTH, top_n)
        while (
            pass_rate := _audit_pass_rate(
                search(sample_vectors, _champion_list_scorer(depth, top_n)),
                exact_totals,
            )
        ) < AUDIT_PASS:
            log.info(
                "%.0f%% of the audited writers pass at depth %d", 100 * pass_rate, depth
            )
            depth *= 2
        matches = search(
            BlockedVectors(scratch, entries, on_all_cores=True),
            _champion_list_scorer(depth, top_n),
        )
        return Workspace(spark, "similarity").keep(matches)


def _normalized_weights(
    articles: DataFrame, workspace: Workspace
) -> tuple[DataFrame, Lookup]:
    """Return each author's positive, L2-normalized TF-IDF weights, and a lookup of their norms and subject counts."""
    author_subjects = explode_distinct_authors(
        articles.select(
            BYLINE_COLUMN, explode(lower_case_values("entities")).alias("subject")
        )
    )
    subject_counts = workspace.keep(
        author_subjects.groupBy("author", "subject").agg(count("*").alias("articles"))
    )
    idf = F.log(subject_counts.agg(count_distinct("author")).scalar() / col("count"))
    idf_lookup = Lookup(
        workspace,
        subject_counts.groupBy("subject").count().withColumn("rarity", idf),
        "subject",
    )
    with_idf = idf_lookup.attach(subject_counts, "rarity", spread_by="author").filter(
        "rarity > 0"
    )
    norms = with_idf.groupBy("author").agg(
        expr("sqrt(sum(pow(articles * rarity, 2))) length"), expr("count(*) count")
    )
    author_lookup = Lookup(workspace, norms, "author")
    with_norms = author_lookup.attach(with_idf, "length", spread_by="subject")
    weights = workspace.keep(
        with_norms.selectExpr(
            "author", "subject", "articles * rarity / length AS weight"
        )
    )
    return weights, author_lookup


def _build_blocking_keys(weights: DataFrame) -> DataFrame:
    """Add the subject hash as blocking key (``clue``) and append each author's two-subject weighted MinHash bands."""

    def build_minhash_expr(seed: int) -> str:
        return f"min_by(xxhash64(subject), -ln((pmod(xxhash64({seed}, subject), {2**52}) + 0.5D) / {2**52}) / weight)"

    band_keys = ", ".join(
        f"xxhash64({band}, {build_minhash_expr(2 * band)}, {build_minhash_expr(2 * band + 1)})"
        for band in range(BANDS)
    )
    bands = weights.groupBy("author").agg(expr(f"array({band_keys}) AS clues"))
    return weights.withColumn("clue", xxhash64("subject")).unionByName(
        bands.selectExpr(
            "author", f"{BAND_WEIGHT}D AS weight", "explode(clues) AS clue"
        ),
        allowMissingColumns=True,
    )


def _exact_scorer() -> Scorer:
    """Return a scorer that computes cosine similarity to every other author who shares a subject."""

    def score_block(
        queries: VectorBlock, corpus: VectorBlock
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        index = InvertedIndex(corpus, "subject")
        for self_idx, subject_codes, weights in _profiles(queries, corpus, index):
            candidates, cosines = index.products(subject_codes, weights)
            yield candidates[candidates != self_idx], np.minimum(
                cosines[candidates != self_idx], 1
            )

    return score_block


def _champion_list_scorer(depth: int, top_n: int) -> Scorer:
    """Return a cosine scorer for the top champion list candidates. Lists hold one extra entry for the self-match."""

    def score_block(
        queries: VectorBlock, corpus: VectorBlock
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        champion_index = InvertedIndex(corpus, "clue", depth + 1)
        subject_index = InvertedIndex(corpus, "subject")
        blocking_keys, key_weights = (
            queries.entries.field(name).to_numpy() for name in ("clue", "weight")
        )
        key_codes = champion_index.codes_of(queries.entries.field("clue"))
        corpus_weights = corpus.entries.field("weight").to_numpy()
        dense_query = np.zeros(subject_index.size)
        for span, (self_idx, subject_codes, weights) in zip(
            queries.vectors(), _profiles(queries, corpus, subject_index)
        ):
            top_key_indices = span.start + top_k_indices(
                blocking_keys[span], key_weights[span], 4 * depth
            )
            candidates, approx_scores = champion_index.products(
                key_codes[top_key_indices], key_weights[top_key_indices]
            )
            candidates, approx_scores = (
                candidates[candidates != self_idx],
                approx_scores[candidates != self_idx],
            )
            top_candidates = candidates[
                top_k_indices(candidates, approx_scores, top_n + depth // 2)
            ]

            sizes = corpus.sizes[top_candidates]
            entry_indices = concat_ranges(corpus.starts[top_candidates], sizes)
            dense_query[subject_codes] = weights
            cosines = np.add.reduceat(
                dense_query[subject_index.codes[entry_indices]]
                * corpus_weights[entry_indices],
                sizes.cumsum() - sizes,
            )
            dense_query[subject_codes] = 0
            yield top_candidates, np.minimum(cosines, 1)

    return score_block


def _profiles(
    queries: VectorBlock, corpus: VectorBlock, index: InvertedIndex
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query author's position in the ``corpus`` block (-1 if absent), subject codes and weights."""
    self_indices = (
        pc.index_in(queries.keys["author"], corpus.keys["author"])
        .fill_null(-1)
        .to_pylist()
    )
    subjects = queries.entries.field("subject")
    weights = queries.entries.field("weight").to_numpy()
    codes = index.codes_of(subjects)
    has_subject = subjects.is_valid().to_numpy(zero_copy_only=False)
    for self_idx, span in zip(self_indices, queries.vectors()):
        yield self_idx, codes[span][has_subject[span]], weights[span][has_subject[span]]


def _sum_similarity_by_author(matches: DataFrame) -> DataFrame:
    return matches.groupBy("author").agg(F.sum("similarity").alias("total"))


def _audit_pass_rate(matches: DataFrame, exact_totals: DataFrame) -> float:
    joined_totals = exact_totals.join(
        _sum_similarity_by_author(matches).withColumnRenamed("total", "found"),
        "author",
        "left",
    )
    return joined_totals.selectExpr(
        f"coalesce(avg(if(found >= {AUDIT_QUALITY} * total, 1, 0)), 1)"
    ).first()[0]
