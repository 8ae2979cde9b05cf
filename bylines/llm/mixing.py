"""Mix the sources of a corpus to target weights, in fixed-length blocks.

Each source's documents are concatenated in a seeded order and split into blocks. Every output shard samples how many of
its slots each source fills. A source's n-th slot overall is mapped to a block by a permutation that changes every
epoch. Blocks are therefore sampled without replacement within an epoch, and slots are matched to blocks by a skew-free
join on (source, block). Only sizes and offsets are shuffled until the text itself is requested.

A token is a word: a run of characters other than ASCII whitespace.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from bylines.llm.arrays import expand_counts, splitmix64
from bylines.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    text_or_empty,
    join_decisions,
)
from bylines.llm.draws import permute, sample_shard_counts
from bylines.llm.prefixes import with_totals_before
from bylines.operators.skew import null_safe_join
from bylines.workspace import Workspace

# The source list is part of the mixture's configuration and is held in memory. Inputs with more sources are rejected.
MAX_SOURCES = 1_000_000

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture, from which usage statistics, passages and training blocks are derived."""

    documents: DataFrame
    sources: DataFrame  # source_no, source, source_size, target
    packed: DataFrame  # key, count, source_no, size, offset
    slots: DataFrame  # shard, slot, source_no, epoch, block, length
    block_length: int

    def usage(self) -> DataFrame:
        """Return per-document ``doc_id``, ``size``, ``source_size``, ``target``, tokens ``taken`` and ``source``."""
        doc_cols = ["key", "source_no", "size"]
        lengths = (
            self._pieces()
            .select(*doc_cols, "length")
            .union(self.packed.select(*doc_cols, lit(0)))
        )
        token_counts = lengths.groupBy(*doc_cols).agg(F.sum("length").alias("taken"))
        with_sources = token_counts.join(broadcast(self.sources), "source_no")
        return with_sources.select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def passages(self) -> DataFrame:
        """Return the mixture in the input schema, with one row per document and epoch in which it is sampled.

        Fully sampled documents are unchanged. Otherwise, the text is reduced to the sampled tokens.
        """
        by_epoch = self._pieces().groupBy("key", "count", "size", "epoch")
        spans = sort_array(collect_list(struct("start", "length")))
        epoch_spans = by_epoch.agg(
            when(F.sum("length") < col("size"), spans).alias("cut")
        )
        decisions = epoch_spans.groupBy("key", "count").agg(
            expr("collect_list(struct(cut)) AS passes")
        )
        joined = join_decisions(self.documents, _key(), decisions).select(
            "row", inline("passes")
        )
        tokens = when(
            col("cut").isNotNull(),
            regexp_extract_all(
                "row.text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            ),
        )
        text = coalesce(
            array_join(flatten(_slice_tokens(tokens, col("cut"))), ""), "row.text"
        )
        return joined.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def blocks(self) -> DataFrame:
        """Return the training sequences: ``shard``, ``slot``, ``source``, ``tokens`` and contributing ``doc_ids``."""
        spans = collect_list(
            struct("shard", "slot", "source_no", "offset", "start", "length")
        ).alias("cuts")
        joined = join_decisions(
            self.documents, _key(), self._pieces().groupBy("key", "count").agg(spans)
        )
        token_slices = _slice_tokens(
            regexp_extract_all("row.text", lit(WORD_PATTERN), 0), col("cuts")
        )
        with_tokens = zip_with(
            "cuts", token_slices, lambda span, tokens: span.withField("tokens", tokens)
        )
        segments = joined.select("key.doc_id", inline(with_tokens))
        sequences = segments.groupBy("shard", "slot", "source_no").agg(
            expr("sort_array(collect_list(struct(offset, doc_id, tokens))) AS pieces")
        )
        return sequences.join(broadcast(self.sources), "source_no").selectExpr(
            "shard",
            "slot",
            "source",
            "flatten(pieces.tokens) AS tokens",
            "pieces.doc_id AS doc_ids",
        )

    def _pieces(self) -> DataFrame:
        """Return the token span (``start``, ``length``) that each document contributes to each slot."""
        block_length = self.block_length
        block_ids = explode(
            expr(
                f"sequence(offset div {block_length}, (offset + size - 1) div {block_length})"
            )
        )
        # Force a sort-merge join: Spark would estimate the slot count from the shard count and broadcast the slots.
        slots = self.slots.hint("merge")
        joined = (
            self.packed.filter("size > 0")
            .withColumn("block", block_ids)
            .join(slots, ["source_no", "block"])
        )
        start = expr(f"greatest(block * {block_length} - offset, 0)")
        end = expr(f"least(block * {block_length} + length - offset, size)")
        return joined.withColumns({"start": start, "length": end - start}).filter(
            "length > 0"
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_length: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Sample a mixture of documents (``doc_id``, ``text``, ``source``) with ``budget`` times their total token count.

    ``weights`` maps sources to weights, defaulting to 0; a sequence is cycled over the sources in code point order,
    nulls last. Each target is capped at ``max_epochs`` times the source size and is met to the nearest token. Only a
    source's final block in an epoch, and its last block overall, can be partial.

    The result depends on the rows and the seed, not on row order or partitioning. Null is a valid source and a valid
    id. Null or blank texts have size 0 and are never sampled. Long texts span multiple blocks. Rows are deduplicated
    on id, source and text. Empty input returns an empty mixture, and extra columns do not affect sampling.
    """
    if min(max_epochs, block_length, shard_blocks) < 1 or budget < 0:
        raise ValueError(
            "max_epochs, block_length and shard_blocks must be positive, and budget not negative"
        )
    spark = documents.sparkSession
    token_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    row_sizes = documents.select(
        _key().alias("key"), col("source").cast("string"), token_count.alias("size")
    )
    with Workspace(spark, "mixture-sizes") as scratch:
        sizes, metrics = scratch.keep_measured(
            row_sizes.groupBy("key", "source", "size").count(), rows=count("*")
        )
        sources = _plan_sources(sizes, weights, budget, max_epochs)
        sources_df = spark.createDataFrame(sources)
        with_source_no = null_safe_join(
            sizes, broadcast(sources_df.select("source", "source_no")), "source"
        )
        packed = Workspace(spark, "mixture").keep(
            _assign_offsets(with_source_no, metrics["rows"], seed)
        )
    slots = _sample_slots(spark, sources, block_length, shard_blocks, seed)
    return Mixture(documents, sources_df, packed, slots, block_length)


def allocate_with_caps(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the entries that still have capacity."""
    shares = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        shares[uncapped] = (
            (total - shares[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        over_cap = shares > caps
        if not over_cap.any():
            break
        shares[over_cap] = caps[over_cap]
        uncapped &= ~over_cap
    return shares


def _key() -> Column:
    version = xxhash64(isnull("source"), col("source").cast("string"), text_or_empty())
    return struct(col("doc_id").cast("long").alias("doc_id"), version.alias("version"))


def _slice_tokens(tokens: Column, spans: Column) -> Column:
    """Return the tokens in each span. Wrapping ``tokens`` in a single-element array ensures it is evaluated once."""

    def slice_spans(evaluated: Column) -> Column:
        return transform(
            spans,
            lambda span: F.slice(
                evaluated, (span.start + 1).cast("int"), span.length.cast("int")
            ),
        )

    return transform(array(tokens), slice_spans)[0]


def _plan_sources(
    sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> pa.Table:
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .limit(MAX_SOURCES + 1)
        .toArrow()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    totals = totals.sort_by("source")
    names = totals["source"].to_pylist()
    source_sizes = totals["source_size"].to_numpy()
    weights_by_name = (
        weights if isinstance(weights, Mapping) else dict(zip(names, cycle(weights)))
    )
    source_weights = np.array(
        [weights_by_name.get(name, 0) for name in names], dtype=float
    )
    if not np.all(np.isfinite(source_weights) & (source_weights >= 0)):
        raise ValueError("weights must be finite and not negative")
    targets = allocate_with_caps(
        budget * source_sizes.sum(), source_weights, max_epochs * source_sizes
    )
    return totals.append_column("target", pa.array(targets)).append_column(
        "source_no", pa.array(np.arange(len(names)))
    )


def _assign_offsets(sizes: DataFrame, row_count: int, seed: int) -> DataFrame:
    """Assign each document its token ``offset`` within its source.

    Buckets (``cell``) are ranges of the sort key, so the number of buckets does not affect the offsets.
    """
    bucket_bits = row_count.bit_length() // 2 + 1
    with_sort_key = sizes.withColumn("order", xxhash64("key", lit(seed)))
    bucketed = with_sort_key.withColumn("cell", shiftright("order", 64 - bucket_bits))
    packed = with_totals_before(
        bucketed, "source_no", "cell", ["order", "key"], {"offset": "size"}
    )
    return packed.select("key", "count", "source_no", "size", "offset")


def _sample_slots(
    spark: SparkSession,
    sources: pa.Table,
    block_length: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    sizes = np.maximum(sources["source_size"].to_numpy(), 1)
    targets = np.rint(sources["target"].to_numpy()).astype(np.int64)
    keys = np.array(
        [
            xxhash.xxh64_intdigest(repr(name).encode(), seed)
            for name in sources["source"].to_pylist()
        ],
        "u8",
    )
    full_blocks = sizes // block_length
    blocks_per_epoch = -(-sizes // block_length)
    quotas = targets // sizes * blocks_per_epoch - (-(targets % sizes) // block_length)

    def build_shard(
        shard: int, offsets: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        source, local_index = expand_counts(counts)
        epoch, block = np.divmod(
            offsets[source] + local_index, blocks_per_epoch[source]
        )
        epoch_tokens = np.minimum(
            sizes[source], targets[source] - epoch * sizes[source]
        )
        length = np.minimum(epoch_tokens - block * block_length, block_length)
        # A source's partial block stays last in each epoch, so that an incomplete epoch draws from full blocks.
        is_full = block < full_blocks[source]
        block[is_full] = permute(
            block[is_full],
            full_blocks[source][is_full],
            (keys[source] ^ splitmix64(epoch))[is_full],
        )
        slot = np.random.default_rng([seed, shard]).permutation(len(source))
        columns = [np.full(len(source), shard), slot, source, epoch, block, length]
        return pa.record_batch(
            columns, ["shard", "slot", "source_no", "epoch", "block", "length"]
        )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            yield from (
                build_shard(*shard)
                for shard in sample_shard_counts(
                    quotas, shard_blocks, shard_range, seed
                )
            )

    shards = spark.range(math.ceil(quotas.sum() / shard_blocks))
    return shards.mapInArrow(
        build_shards,
        "shard long, slot long, source_no long, epoch long, block long, length long",
    )
