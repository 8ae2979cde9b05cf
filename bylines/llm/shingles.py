"""Represent texts as weighted bags of hashed word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bylines.llm.arrays import expand_counts, lengths_to_offsets, splitmix64
from bylines.llm.darts import signatures

_MATRIX_COLUMNS = 4096
_HASH_MULTIPLIER = np.uint64(0x2545F4914F6CDD1D)


class ShingleBags(NamedTuple):
    """Sparse counts: ``shingles[i]`` occurs ``counts[i]`` times in text ``owners[i]``. Sorted by text, then shingle."""

    texts: int
    owners: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray

    def weights(self) -> np.ndarray:
        """Return 1 + ln(count). Raw counts would make unrelated texts that repeat one phrase look like duplicates."""
        return 1 + np.log(self.counts)

    def bounds(self) -> np.ndarray:
        """Return the start offset of each text's entries, followed by the final end offset."""
        return np.searchsorted(self.owners, np.arange(self.texts + 1)).astype(np.int32)

    def band_keys(self, bands: int, rows: int) -> pa.ListArray:
        """Return each text's LSH keys: one hash per band of ``rows`` values in its DartMinHash signature."""
        ranks = signatures(
            self.owners, self.shingles, self.weights(), self.texts, bands * rows
        )
        positional_hashes = splitmix64(
            ranks.view(np.uint64) ^ splitmix64(np.arange(bands * rows))
        )
        keys = positional_hashes.reshape(-1, rows).sum(axis=1).view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(self.texts + 1, dtype=np.int32) * bands, keys
        )

    def similarities(self) -> np.ndarray:
        """Return the pairwise weighted Jaccard similarity matrix: sum of min weights over sum of max weights.

        Treating the n-th occurrence of a shingle as a token with its marginal weight makes the overlap a matrix product.
        """
        entry_indices, occurrences = expand_counts(self.counts)
        tokens = self.shingles[entry_indices] + occurrences.view(np.uint64)
        order = np.argsort(tokens)
        is_repeat = np.concatenate([[False], np.diff(tokens[order]) == 0, [False]])
        is_shared = is_repeat[:-1] | is_repeat[1:]
        shared_indices = order[is_shared]
        columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
        text_indices = self.owners[entry_indices[shared_indices]]
        occurrences = occurrences[shared_indices]
        marginal_weights = np.where(
            occurrences == 0, 1.0, np.log1p(1 / np.maximum(occurrences, 1))
        )

        overlaps = np.zeros((self.texts, self.texts))
        for chunk in np.split(
            np.arange(len(columns)),
            np.flatnonzero(np.diff(columns // _MATRIX_COLUMNS)) + 1,
        ):
            matrix = np.zeros((self.texts, min(len(chunk) // 2, _MATRIX_COLUMNS)))
            matrix[text_indices[chunk], columns[chunk] % _MATRIX_COLUMNS] = np.sqrt(
                marginal_weights[chunk]
            )
            overlaps += matrix @ matrix.T
        totals = np.bincount(self.owners, self.weights())
        np.fill_diagonal(overlaps, totals)
        return overlaps / (totals[:, None] + totals - overlaps)


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Hash and count shingles of ``width`` lowercased words, split on ASCII whitespace.

    A text with fewer words, including an empty one, produces a single shingle.
    """
    tokens = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_ids = words.indices.to_numpy()
    is_word = (vocabulary != b"")[word_ids]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[word_ids[is_word]]
    text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    word_counts = np.bincount(text_indices, minlength=len(texts))

    # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
    padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(word_hashes)) + width * text_indices] = word_hashes
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[offset : offset + len(window_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, 1)
    text_indices, positions = expand_counts(shingle_counts)
    shingles = splitmix64(
        window_hashes[lengths_to_offsets(word_counts + width)[text_indices] + positions]
    )

    for text_shingles in np.split(shingles, lengths_to_offsets(shingle_counts)[1:-1]):
        text_shingles.sort()
    run_starts = np.flatnonzero((positions == 0) | (shingles != np.roll(shingles, 1)))
    return ShingleBags(
        len(texts),
        text_indices[run_starts],
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
    )
