"""Supervised learning utilities: the held-out split, bounded training samples and logistic regression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    crc32,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from bylines.llm.arrays import map_column
from bylines.llm.documents import text_or_empty
from bylines.llm.shingles import build_shingle_bags
from bylines.workspace import Workspace

_DEDUP_BANDS = 8
_TOLERANCE = 1e-3


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% of ids held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, workspace: Workspace
) -> DataFrame:
    """Sample up to ``max_rows`` full texts by hash, each with its ``label`` and a unique pseudorandom ``example`` id.

    ``labels`` has ``doc_id`` and ``label``. Values other than 0 and 1, and ids with conflicting labels, are ignored.
    Exact and near-duplicate texts are deduplicated so that frequently copied texts are not overweighted.
    """
    mean_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    valid_labels = mean_labels.filter("label IN (0, 1)").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels, metrics = workspace.keep_measured(
        valid_labels.selectExpr("doc_id", "int(label) AS label"), rows=count("*")
    )
    # Pre-filter by hash so that only about 2 * max_rows rows are sorted.
    sample_key = pmod(xxhash64("doc_id"), lit(max(metrics["rows"], 1)))
    sampled_labels = (
        valid_labels.filter(sample_key < 2 * max_rows + 100)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )

    joined = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = joined.groupBy(expr("xxhash64('example', doc_id) AS example"), "label")
    texts = workspace.keep(examples.agg(F.min("text").alias("text")))
    return texts.join(
        broadcast(workspace.keep(_deduplicate_examples(texts))), "example", "left_semi"
    )


def _deduplicate_examples(texts: DataFrame) -> DataFrame:
    """Return the examples that have the minimum id in every one of their MinHash buckets."""

    def compute_buckets(batch: pa.Array) -> pa.Array:
        return build_shingle_bags(batch, width=5).band_keys(_DEDUP_BANDS, rows=2)

    entries = texts.select(
        "example",
        explode(map_column(col("text"), compute_buckets, pa.list_(pa.int64()))).alias(
            "key"
        ),
    )
    bucket_min_ids = entries.groupBy("key").agg(F.min("example").alias("example"))
    return (
        bucket_min_ids.groupBy("example").count().filter(col("count") == _DEDUP_BANDS)
    )


@dataclass(frozen=True)
class Feature:
    """A sparse feature column and the regularisation settings for its weight.

    ``firmness`` is the strength of an L2 penalty centred on ``prior``. Setting ``price`` adds an L1 penalty and
    constrains the weight to be non-negative, so it stays 0 unless the feature adds signal that no other provides.
    """

    rows: np.ndarray | slice
    values: np.ndarray
    prior: float = 0.0
    firmness: float = 0.1
    price: float | None = None


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: Sequence[Feature], targets: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights by coordinate descent, adding their contribution to ``logits`` in place.

    The loss is strictly convex and no step increases it, so the descent converges.
    """
    weights = np.zeros(len(features))
    max_step = np.inf
    while max_step > _TOLERANCE:
        max_step = 0.0
        for i, feature in enumerate(features):
            step = _newton_step(
                feature, weights[i], logits[feature.rows], targets[feature.rows]
            )
            weights[i] += step
            logits[feature.rows] += step * feature.values
            max_step = max(max_step, abs(step))
    return weights


def _newton_step(
    feature: Feature, weight: float, logits: np.ndarray, targets: np.ndarray
) -> float:
    """Compute the Newton step for one weight, halving it until the loss decreases (backtracking line search)."""
    l1_strength = feature.price or 0.0

    def loss(step: float) -> float:
        new_logits = logits + step * feature.values
        penalty = (
            feature.firmness / 2 * (weight + step - feature.prior) ** 2
            + l1_strength * step
        )
        return np.sum(np.logaddexp(0, new_logits) - targets * new_logits) + penalty

    probabilities = sigmoid(logits)
    gradient = (
        (probabilities - targets) @ feature.values
        + feature.firmness * (weight - feature.prior)
        + l1_strength
    )
    step = -gradient / (
        (probabilities * (1 - probabilities)) @ feature.values**2 + feature.firmness
    )
    if feature.price is not None:
        step = max(step, -weight)
    # A step that moves every logit by at most 0.5 cannot overshoot, because the curvature changes too little.
    max_abs_value = np.abs(feature.values).max(initial=0)
    while abs(step) * max_abs_value > 0.5 and loss(step) > loss(0):
        step /= 2
    return step
