"""Compression-based text quality scoring.

One zstandard dictionary is trained on good texts and one on bad texts. A text's *saving* is how much smaller it
compresses with the good dictionary than with the bad one, relative to its length. A logistic regression, fitted on
out-of-fold features, maps the saving to the probability that the text is good. Scoring requires no shuffle.

A highly repetitive text compresses to almost nothing with either dictionary, so its saving is near zero, like that of
a very short text. A second feature separates the two: *redundancy*, the fraction of bytes that compression removes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, octet_length

from bylines.llm.arrays import map_column
from bylines.llm.documents import text_or_empty
from bylines.llm.supervision import (
    Feature,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from bylines.workspace import Workspace

# Compress in windows. Otherwise a long text would mostly back-reference itself and gain nothing from the dictionary.
WINDOW_BYTES = 2048

# Added to the text length so that tiny savings on very short texts do not produce extreme scores.
_SMOOTHING_BYTES = 256
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4


@dataclass(frozen=True)
class QualityModel:
    """The two compression dictionaries, and logistic regression ``weights`` for intercept, saving and redundancy."""

    good: bytes
    bad: bytes
    weights: np.ndarray

    def score(self) -> Column:
        """Return the probability that a row's ``text`` is good."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _extract_features(texts.to_pylist(), self.good, self.bad)
                    @ self.weights
                )
            )

        return map_column(text_or_empty().cast("binary"), score_batch, pa.float64())


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 8_000,
    max_bytes: int = 2**25,
    dictionary_bytes: int = 2**16,
) -> QualityModel:
    """Fit a quality model on a sample of at most ``max_rows`` texts and ``max_bytes`` bytes.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad). Null and conflicting labels are ignored, and texts are
    deduplicated. With only one class, all scores are biased towards it; with no labels, all scores are 0.5.
    """
    with Workspace(documents.sparkSession, "quality-sample") as scratch:
        sample = _collect_within_budget(
            sample_labelled_documents(documents, labels, max_rows, scratch), max_bytes
        )
    texts = sample["text"].cast(pa.binary()).to_numpy()
    is_good = sample["label"].to_numpy() == 1

    def train_dictionaries(train_mask: np.ndarray) -> list[bytes]:
        return [
            _train_dictionary(texts[train_mask & class_mask], dictionary_bytes)
            for class_mask in (is_good, ~is_good)
        ]

    folds = np.arange(len(texts)) % _NUM_FOLDS
    features = np.zeros((len(texts), 3))
    for fold in range(_NUM_FOLDS):
        features[folds == fold] = _extract_features(
            texts[folds == fold], *train_dictionaries(folds != fold)
        )
    # Platt's smoothed targets: with n examples of a class, the target confidence is (n + 1) / (n + 2).
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    weights = fit_logistic(
        [Feature(slice(None), values) for values in features.T],
        targets,
        np.zeros(len(texts)),
    )
    return QualityModel(*train_dictionaries(folds >= 0), weights)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the quality ``score`` of its full text, from 0 to 1.

    The score depends only on the text, so identical texts tie, and null or duplicate ids pass through. Null texts
    are treated as empty, with a saving of zero. Empty input returns no rows, and extra columns are ignored.
    """
    return documents.select("doc_id", model.score().alias("score"))


def _collect_within_budget(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect examples to the driver in hash order, skipping any that exceed the remaining byte budget."""
    selected_ids = []
    for example_id, size in sorted(
        sample.select("example", octet_length("text")).collect()
    ):
        if size <= max_bytes:
            selected_ids.append(example_id)
            max_bytes -= size
    selected = sample.sparkSession.createDataFrame(
        pa.table({"example": pa.array(selected_ids, pa.int64())})
    )
    return (
        sample.join(broadcast(selected), "example", "left_semi")
        .toArrow()
        .sort_by("example")
    )


def _split_windows(text: bytes) -> list[bytes]:
    return [
        text[start : start + WINDOW_BYTES]
        for start in range(0, len(text), WINDOW_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw texts if there are too few samples."""
    windows = [window for text in texts for window in _split_windows(text)]
    try:
        return zstandard.train_dictionary(
            size, windows, k=256, d=6, level=_COMPRESSION_LEVEL, dict_id=1
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(windows)[:size]


def _extract_features(
    texts: Sequence[bytes], good_dictionary: bytes, bad_dictionary: bytes
) -> np.ndarray:
    """Return one row per text: intercept, arcsinh of the percent saving (to dampen outliers), and redundancy - 0.5."""

    def compressed_sizes(dictionary: bytes) -> np.ndarray:
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        return np.array(
            [
                sum(len(compressor.compress(window)) for window in _split_windows(text))
                for text in texts
            ]
        )

    good_sizes = compressed_sizes(good_dictionary)
    bad_sizes = compressed_sizes(bad_dictionary)
    lengths = np.array([len(text) for text in texts])
    savings = 100 * (bad_sizes - good_sizes) / (lengths + _SMOOTHING_BYTES)
    redundancies = np.maximum(
        1 - np.minimum(good_sizes, bad_sizes) / np.maximum(lengths, 1), 0
    )
    return np.column_stack(
        [np.ones(len(texts)), np.arcsinh(savings), redundancies - 0.5]
    )
