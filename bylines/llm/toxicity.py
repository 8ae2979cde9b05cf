"""Lexicon-based toxicity scoring with fuzzy matching of misspelt terms.

Terms are matched with Levenshtein automata over the lexicon's trie, and a context window around each match
distinguishes abuse from quotation. A term's *evidence* in a text is capped at the sum of its two strongest mentions,
so further repetition adds nothing. A term that also occurs in clean texts is likely to appear in any long text, so
only mentions above a per-character *allowance* count. The score is a logistic function of the weighted evidence.
Scoring does not require a shuffle.

The rest is learned from labels: additional terms in any language; stems, which group inflected forms and match forms
absent from the training data; each term's weights for exact and misspelt matches; and harmless words that only
resemble a term.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    desc,
    explode,
    expr,
    length,
    lit,
    lower,
    regexp_extract_all,
)

from bylines.llm.arrays import map_column
from bylines.llm.documents import text_or_empty
from bylines.llm.levenshtein import STEM_MARK
from bylines.llm.lexicon import ContextRules, Lexicon, Mention
from bylines.llm.supervision import (
    Feature,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from bylines.workspace import Workspace

# English seed insults, which apply even without labels, and harmless words that are one edit away from them.
INSULTS = (
    "asshole",
    "bastard",
    "cretin",
    "dimwit",
    "dumbass",
    "halfwit",
    "idiot",
    "imbecile",
    "jackass",
    "moron",
    "nitwit",
    "scumbag",
    "stupid",
)
HARMLESS_WORDS = ("boron", "bustard", "idiom", "mormon", "morton")

# Prior log odds for a text without insults, and the prior weight of each seed insult.
_PRIOR_INTERCEPT, _PRIOR_WEIGHT = -3.0, 4.0
# Prior weight of a misspelling, as a fraction of its term's weight.
_MISSPELT_SHARE = 0.7
# Prior probability that a word is abusive, and such a word's rate in clean texts relative to a neutral word.
_ABUSIVE_WORDS, _CLEAN_USE = 0.005, 0.1
# Minimum G statistic for a candidate term. About one word in 100 reaches it by chance.
_MIN_SIGNIFICANCE = 6.6
# A term's allowance is this multiple of its mean rate in clean texts, because usage clusters by language or topic.
_ALLOWANCE_FACTOR = 20
_MIN_STEM_LETTERS, _MAX_TERM_LETTERS = 3, 40

_FEATURE_STATS_TYPE = pa.list_(
    pa.struct({"feature": pa.int32(), "total": pa.float64(), "strongest": pa.float64()})
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with per-term ``weights`` and ``allowances``, each with columns for exact and misspelt matches."""

    lexicon: Lexicon
    weights: np.ndarray
    allowances: np.ndarray
    intercept: float

    def assess(self) -> Column:
        """Return a struct column with the ``score`` and ``mentions`` of each row's ``text``.

        Each mention has a ``term``, ``edits``, ``start``, ``end`` and ``context`` factor.
        """
        mention_type = pa.struct(
            {
                "term": "string",
                "edits": "int32",
                "start": "int32",
                "end": "int32",
                "context": "double",
            }
        )
        result_type = pa.struct(
            {"score": pa.float64(), "mentions": pa.list_(mention_type)}
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            mentions_by_text = _find_mentions_by_text(self.lexicon, texts)
            stats = _Uses.of(_aggregate_mentions(mentions_by_text))
            evidence = stats.evidence(
                self.allowances.ravel(), pc.utf8_length(texts).to_numpy()
            )
            weighted_sums = np.bincount(
                stats.rows, self.weights.ravel()[stats.features] * evidence, len(texts)
            )
            records = [
                [(self.lexicon.terms[m.term], *m[2:]) for m in mentions]
                for mentions in mentions_by_text
            ]
            scores = sigmoid(self.intercept + weighted_sums)
            return pa.StructArray.from_arrays(
                [scores, pa.array(records, pa.list_(mention_type))], type=result_type
            )

        return map_column(text_or_empty(), score_batch, result_type)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    insults: Sequence[str] = INSULTS,
    harmless: Sequence[str] = HARMLESS_WORDS,
    context: ContextRules = ContextRules(),
    max_rows: int = 30_000,
    max_terms: int = 2_000,
    max_harmless: int = 100_000,
) -> ToxicityModel:
    """Fit a model on up to ``max_rows`` full texts, using ``labels`` (``doc_id``, ``label``: 1 toxic, 0 clean).

    Training adds at most ``max_terms`` words, a smaller number of stems, and at most ``max_harmless`` harmless words.
    Null and conflicting labels are ignored, and duplicates count once. Without labels, the model's only terms are the
    given ``insults``, which may include stems such as "idiot-".
    """
    insults = list(dict.fromkeys(map(str.lower, insults)))
    with Workspace(documents.sparkSession, "toxicity-sample") as workspace:
        sample = sample_labelled_documents(documents, labels, max_rows, workspace)
        word_counts = workspace.keep(_count_words_by_label(sample))
        toxic_rate = sample.selectExpr(
            "(coalesce(sum(label), 0) + 1) / (count(*) + 2)"
        ).first()[0]
        terms = list(
            dict.fromkeys(
                [
                    *insults,
                    *_select_toxic_terms(
                        word_counts.filter("toxic > clean"), toxic_rate, max_terms
                    ),
                ]
            )
        )
        terms = list(
            dict.fromkeys(
                [
                    *terms,
                    *_select_toxic_terms(
                        _count_stems_by_label(word_counts, terms), toxic_rate, max_terms
                    ),
                ]
            )
        )
        lexicon = Lexicon(
            terms,
            frozenset(
                [
                    *harmless,
                    *_find_harmless_neighbours(word_counts, terms, max_harmless),
                ]
            ),
            context,
        )
        stats = map_column(
            col("text"),
            lambda texts: _aggregate_mentions(_find_mentions_by_text(lexicon, texts)),
            _FEATURE_STATS_TYPE,
        )
        examples = sample.select(
            "example", "label", length("text").alias("length"), stats.alias("uses")
        ).toArrow()
    model = _fit_weights(examples.sort_by("example"), lexicon, len(insults))
    active_terms = np.flatnonzero(model.weights[lexicon.heads, 0])
    pruned_lexicon = Lexicon(
        [terms[i] for i in active_terms], lexicon.harmless, context
    )
    return ToxicityModel(
        pruned_lexicon,
        model.weights[active_terms],
        model.allowances[active_terms],
        model.intercept,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each document's full text, returning ``doc_id``, ``score`` (0 to 1) and the matched ``mentions``.

    The score depends only on the text, so identical texts score the same, and null or duplicate ids pass through. Null
    and empty texts score like any text without mentions. Text length only discounts terms that occurred in clean
    training texts. Empty input returns no rows, and extra columns are ignored.
    """
    return documents.select("doc_id", model.assess().alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return documents.filter(model.assess()["score"] < threshold)


def _find_mentions_by_text(lexicon: Lexicon, texts: pa.Array) -> list[list[Mention]]:
    mentions_by_text = [[] for _ in range(len(texts))]
    for mention in lexicon.mentions(texts.to_pylist()):
        mentions_by_text[mention.row].append(mention)
    return mentions_by_text


def _aggregate_mentions(mentions_by_text: list[list[Mention]]) -> pa.ListArray:
    """Aggregate each text's mentions into the per-feature statistics read by ``_Uses``.

    Feature 2n is an exact match of term n, and feature 2n + 1 is a misspelling of it.
    """

    def aggregate_by_feature(mentions: list[Mention]) -> list[tuple[int, float, float]]:
        contexts = defaultdict(list)
        for mention in mentions:
            contexts[2 * mention.term + (mention.edits > 0)].append(mention.context)
        return [
            (feature, sum(factors), sum(sorted(factors)[-2:]))
            for feature, factors in contexts.items()
        ]

    return pa.array(map(aggregate_by_feature, mentions_by_text), _FEATURE_STATS_TYPE)


class _Uses(NamedTuple):
    """Mention statistics per text and feature, in sparse coordinate (COO) format.

    For text ``rows[i]`` and feature ``features[i]``, ``totals[i]`` is the sum of all context factors and
    ``strongest[i]`` is the sum of the two largest.
    """

    rows: np.ndarray
    features: np.ndarray
    totals: np.ndarray
    strongest: np.ndarray

    @classmethod
    def of(cls, stats: pa.ListArray) -> "_Uses":
        return cls(
            *(
                column.to_numpy()
                for column in (
                    pc.list_parent_indices(stats),
                    *stats.flatten().flatten(),
                )
            )
        )

    def evidence(self, allowances: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
        """Return each entry's total minus its length-scaled allowance, clipped to between 0 and ``strongest``."""
        return np.clip(
            self.totals - allowances[self.features] * text_lengths[self.rows],
            0,
            self.strongest,
        )


def _count_words_by_label(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts that contain each ``word``."""
    words = array_distinct(
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    occurrences = sample.select("label", explode(words).alias("word")).filter(
        length("word") <= _MAX_TERM_LETTERS
    )
    return occurrences.groupBy("word").agg(
        expr("sum(label) AS toxic"), expr("sum(1 - label) AS clean")
    )


def _count_stems_by_label(word_counts: DataFrame, terms: list[str]) -> DataFrame:
    """Sum the counts from ``_count_words_by_label`` by stem.

    A stem is a prefix that two terms share and whose words occur mostly in toxic texts. The returned counts exclude
    the terms themselves: they were selected for their association with toxic texts and would bias the result.
    """
    common_prefixes = {commonprefix(pair) for pair in pairwise(sorted(terms))}
    long_words = word_counts.filter(length("word") > _MIN_STEM_LETTERS).withColumn(
        "is_term", col("word").isin(terms)
    )
    prefixes = expr(
        f"transform(sequence({_MIN_STEM_LETTERS}, length(word) - 1), letters -> left(word, letters))"
    )
    word_stems = long_words.withColumn("stem", explode(prefixes)).filter(
        col("stem").isin(common_prefixes)
    )
    by_stem = word_stems.groupBy(concat("stem", lit(STEM_MARK)).alias("word"))
    non_term_counts = [
        expr(f"sum(if(is_term, 0, {column})) AS {column}")
        for column in ("toxic", "clean")
    ]
    return by_stem.agg(*non_term_counts, expr("sum(toxic - clean) AS lead")).filter(
        "lead > 0"
    )


def _select_toxic_terms(
    word_counts: DataFrame, toxic_rate: float, limit: int
) -> list[str]:
    """Return words found in multiple toxic texts and significantly overrepresented there, highest G statistic first."""

    def build_g_term(column: str, expected_rate: float) -> str:
        return f"if({column} = 0, 0, {column} * ln({column} / ((toxic + clean) * {expected_rate}d)))"

    g_stat = expr(
        f"2 * ({build_g_term('toxic', toxic_rate)} + {build_g_term('clean', 1 - toxic_rate)})"
    )
    candidates = word_counts.filter(
        f"toxic > 1 AND toxic / (toxic + clean) > {toxic_rate}d"
    )
    return [
        row.word
        for row in candidates.filter(g_stat >= _MIN_SIGNIFICANCE)
        .orderBy(g_stat.desc(), "word")
        .take(limit)
    ]


def _find_harmless_neighbours(
    word_counts: DataFrame, terms: list[str], limit: int
) -> list[str]:
    """Return words that fuzzy-match a term but occur mostly in clean texts, most frequent first."""
    lexicon = Lexicon(terms)
    matches_term = map_column(
        col("word"),
        lambda batch: pa.array(map(bool, _find_mentions_by_text(lexicon, batch))),
        pa.bool_(),
    )
    neighbours = word_counts.filter("clean > greatest(toxic, 1)").filter(matches_term)
    return [row.word for row in neighbours.orderBy(desc("clean"), "word").take(limit)]


def _fit_weights(
    examples: pa.Table, lexicon: Lexicon, num_seed_terms: int
) -> ToxicityModel:
    """Fit the exact-match weights first, then use them to set the priors for the misspelling weights."""
    num_terms = len(lexicon.terms)
    logits = np.zeros(len(examples))
    targets = examples["label"].to_numpy()
    text_lengths = examples["length"].to_numpy()
    stats = _Uses.of(examples["uses"].combine_chunks())
    clean_counts = np.bincount(
        stats.features[targets[stats.rows] == 0], minlength=2 * num_terms
    )
    allowances = (
        _ALLOWANCE_FACTOR * clean_counts / max(text_lengths[targets == 0].sum(), 1)
    )
    rows = stats.rows
    evidence = stats.evidence(allowances, text_lengths)
    order = np.argsort(stats.features, kind="stable")
    columns = np.split(
        order, np.searchsorted(stats.features[order], np.arange(1, 2 * num_terms))
    )

    def build_feature(
        index: int, prior: float, prior_strength: float, penalty: float = 0.0
    ) -> Feature:
        return Feature(
            rows[columns[index]],
            evidence[columns[index]],
            prior,
            prior_strength,
            penalty,
        )

    term_probs = _estimate_term_toxicity(
        [rows[entries] for entries in columns[: 2 * num_terms : 2]], targets == 1
    )
    term_probs[lexicon.heads[:num_seed_terms]] = 1
    exact_features = [
        build_feature(2 * term, _PRIOR_WEIGHT * p, 0.1, penalty=1 - p)
        for term, p in enumerate(term_probs)
    ]
    intercept_feature = Feature(
        slice(None), np.ones(len(examples)), _PRIOR_INTERCEPT, firmness=5.0
    )
    intercept, *exact_weights = fit_logistic(
        [intercept_feature, *exact_features], targets, logits
    )
    weights = np.column_stack([exact_weights, np.zeros(num_terms)])
    active_terms = np.flatnonzero(exact_weights)
    misspelt_features = [
        build_feature(
            2 * term + 1, _MISSPELT_SHARE * exact_weights[term], prior_strength=0.2
        )
        for term in active_terms
    ]
    weights[active_terms, 1] = fit_logistic(misspelt_features, targets, logits)
    return ToxicityModel(lexicon, weights, allowances.reshape(num_terms, 2), intercept)


def _estimate_term_toxicity(
    rows_by_term: list[np.ndarray], is_toxic: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each term is abusive rather than present in toxic texts by chance.

    The toxic texts that a term shares with its most frequently co-occurring term count as a single observation. This
    prevents a passage repeated across many toxic texts from inflating the estimates for its words.
    """
    occurs = np.zeros((len(rows_by_term), is_toxic.sum()), bool)
    toxic_idx = np.cumsum(is_toxic) - 1
    for term, rows in enumerate(rows_by_term):
        occurs[term, toxic_idx[rows[is_toxic[rows]]]] = True
    chunks = (
        occurs[:, start : start + 1024].astype(np.float32)
        for start in range(0, occurs.shape[1], 1024)
    )
    cooccurrence = sum(
        (chunk @ chunk.T for chunk in chunks),
        np.zeros((len(occurs), len(occurs)), np.float32),
    )
    np.fill_diagonal(cooccurrence, 1)
    effective_counts = occurs.sum(axis=1) - cooccurrence.max(axis=1, initial=1) + 1
    clean_counts = np.array([len(rows) for rows in rows_by_term]) - occurs.sum(axis=1)
    toxic_rate = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    log_likelihood_ratio = effective_counts * np.log(
        (1 - _CLEAN_USE * (1 - toxic_rate)) / toxic_rate
    ) + clean_counts * np.log(_CLEAN_USE)
    return sigmoid(np.log(_ABUSIVE_WORDS) + log_likelihood_ratio)
