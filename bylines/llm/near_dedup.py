"""Near-duplicate detection using DartMinHash signatures, LSH banding and exact verification of every candidate.

1. Compute a signature from each text's weighted shingles. Link texts with identical shingles and keep one
   representative for the remaining steps.
2. Bucket texts by band. Buckets with the same minimum id (the pivot) form a candidate group.
3. Verify each group in one task, which emits only the spanning edges needed to connect its similar texts. Large groups
   are first split into blocks, with the pivot replicated to each, so the cost is linear in the group size.
4. Find the remaining edges between the blocks of large groups. Prune texts whose overlap with other clusters is
   provably too small, and compare the rest in tiles of two blocks. The number of candidates is never capped.
5. Compute the clusters as the connected components of the edges.

No step materialises a row per pair, and no task holds more than two blocks. The corpus is scanned twice: once for the
signatures, and once to extract the candidate texts, which all later steps read instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, inline, lit

from bylines.graph.components import connected_components
from bylines.llm.arrays import map_column, map_rows
from bylines.llm.documents import filter_by_decisions, text_or_empty
from bylines.llm.shingles import build_shingle_bags
from bylines.operators.skew import Lookup
from bylines.workspace import Workspace

# Limits on the mean block size, in texts and in shingles. Blocks of only two texts may exceed the shingle limit.
BLOCK_TEXTS = 192
BLOCK_SHINGLES = 2**18

_ROUNDING = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Near-duplicates have a weighted Jaccard similarity of at least ``threshold``.

    A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands. With the defaults, this
    false negative rate is 1 in 14,000 at 0.8, and 1 in a million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_rows: int = 5


def near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``class_id`` (the minimum id in the cluster), ``class_size`` and ``kept`` for each ``doc_id``.

    Texts are lowercased, split on ASCII whitespace and compared without truncation. A text shorter than one shingle
    matches only texts with the same words, so all null and blank texts form one cluster. Rows that share an id are
    treated as one document with the edges of all their texts, and rows with a null id are skipped. Empty input returns
    no rows, and extra columns are ignored.
    """
    return _cluster_duplicates(documents, config).drop("count")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the minimum id, with all its columns. Rows with a null id are kept."""
    decisions = _cluster_duplicates(documents, config).selectExpr(
        "doc_id AS key", "count", "kept"
    )
    return filter_by_decisions(documents, col("doc_id").cast("long"), decisions)


def _cluster_duplicates(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    results = Workspace(spark, "near-duplicates")
    with Workspace(spark, "near-duplicates-search") as scratch:
        sketches = scratch.keep(
            texts.select("doc_id", _compute_sketch(config).alias("sketch")).select(
                "doc_id", "sketch.*"
            )
        )
        labels = connected_components(
            _NearDuplicateSearch(texts, config, scratch).links(sketches), scratch
        )
        labelled = results.keep(
            _with_labels(sketches.groupBy("doc_id").count(), labels)
        )
    clusters = labelled.groupBy("label").agg(
        F.min("doc_id").alias("lowest"), count("*").alias("count")
    )
    clustered = Lookup(results, clusters.filter("count > 1"), "label").attach(
        labelled, "lowest", "count AS members", spread_by="doc_id", how="left"
    )
    return clustered.selectExpr(
        "doc_id",
        "coalesce(lowest, doc_id) AS class_id",
        "coalesce(members, 1) AS class_size",
        "coalesce(lowest = doc_id, true) AS kept",
        "count",
    )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    texts: DataFrame
    likeness: SimilarityConfig
    workspace: Workspace

    def links(self, sketches: DataFrame) -> DataFrame:
        """Return edges (``one``, ``other``) that connect all near-duplicates."""
        duplicate_digests = self._lookup(
            sketches, "digest", "count > 1", original="min(doc_id)"
        )
        with_original = duplicate_digests.attach(
            sketches, "original", spread_by="doc_id", how="left"
        )
        exact_edges = with_original.filter("original <> doc_id").selectExpr(
            "original AS one", "doc_id AS other"
        )

        deduplicated = with_original.filter("coalesce(original = doc_id, true)")
        entries = deduplicated.select(
            "doc_id", "weight", explode("buckets").alias("bucket")
        )
        buckets = self._lookup(entries, "bucket", "count > 1", pivot="min(doc_id)")
        groups = self.workspace.keep(
            buckets.attach(entries, "pivot", spread_by="doc_id")
            .drop("bucket")
            .distinct()
        )
        candidates = self.workspace.keep(
            self._with_texts(groups.select("doc_id").distinct())
        )
        return exact_edges.union(
            replace(self, texts=candidates)._within_circles(groups)
        )

    def _within_circles(self, groups: DataFrame) -> DataFrame:
        large_groups = self._lookup(
            groups, "pivot", "blocks > 1", blocks=_block_count_sql()
        )
        with_block_counts = large_groups.attach(
            groups, "blocks", spread_by="doc_id", how="left"
        ).fillna({"blocks": 1})
        block_ids_sql = "if(doc_id = pivot, sequence(0L, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
        edges = self._check(
            with_block_counts.selectExpr(
                "doc_id", "pivot AS circle", f"explode({block_ids_sql}) AS tile"
            )
        )
        if large_groups.rows.isEmpty():
            return edges
        labelled = _with_labels(
            with_block_counts.filter("blocks > 1"),
            connected_components(edges, self.workspace),
        )
        return edges.union(self._between_blocks(self.workspace.keep(labelled)))

    def _between_blocks(self, groups: DataFrame) -> DataFrame:
        """Compare each text outside the largest cluster of its candidate group with all other members.

        Candidate groups with the same largest cluster (``host``) are merged, as one large cluster spans many of them.
        """
        cluster_sizes = groups.groupBy("pivot", "label").count().groupBy("pivot")
        largest = cluster_sizes.agg(
            expr("max(struct(count, label)) AS largest"), F.sum("count").alias("count")
        )
        host_lookup = Lookup(
            self.workspace, largest.filter("largest.count < count"), "pivot"
        )
        with_host = host_lookup.attach(
            groups, "largest.label AS host", spread_by="doc_id"
        )
        members = self._linkable(
            self.workspace.keep(
                with_host.select("host", "doc_id", "weight", "label").distinct()
            )
        )

        block_counts = self._lookup(
            members,
            "host",
            "guests > 0",
            guests=_block_count_sql("label <> host"),
            own=_block_count_sql("label = host"),
        )
        block_sql = "if(label <> host, pmod(xxhash64(doc_id), guests), guests + pmod(xxhash64(doc_id), own))"
        partner_sql = (
            "explode(sequence(0L, if(label <> host, guests + own, guests) - 1))"
        )
        assignments = block_counts.attach(
            members, "guests", "own", spread_by="doc_id"
        ).selectExpr(
            "doc_id",
            "host AS circle",
            f"{block_sql} AS block",
            f"{partner_sql} AS partner",
        )
        tile_sql = (
            "shiftleft(least(block, partner), 32) + greatest(block, partner) AS tile"
        )
        return self._check(assignments.selectExpr("doc_id", "circle", tile_sql))

    def _linkable(self, members: DataFrame) -> DataFrame:
        """Return the members that could still match a text in another cluster.

        A text's overlap with other clusters is bounded by the shingles its cluster shares with them. This prunes
        large sets of texts that only share a long passage, which would otherwise need an all-pairs comparison.
        """
        member_texts = self._with_texts(members.select("doc_id", "label").distinct())
        shingles = member_texts.select(
            "label", inline(_weighted_shingles(self.likeness.shingle_words))
        )
        cluster_shingles = self.workspace.keep(
            shingles.groupBy("shingle", "label").agg(F.max("weight").alias("weight"))
        )
        shingle_stats = cluster_shingles.groupBy("shingle").agg(
            count("*").alias("count"), F.min("label"), -F.min("weight")
        )
        signed_weights = cluster_shingles.select("label", "weight").union(
            shingle_stats.filter("count = 1").drop("shingle", "count")
        )
        shared_weights = signed_weights.groupBy("label").agg(
            F.sum("weight").alias("shared")
        )
        clusters = Lookup(
            self.workspace,
            shared_weights.join(members.groupBy("label").count(), "label"),
            "label",
        )
        self.workspace.discard(cluster_shingles)

        threshold = self.likeness.threshold - 1e-6
        candidates = clusters.attach(members, "shared", spread_by="doc_id").filter(
            f"shared >= {threshold} * weight"
        )
        min_weights = self._lookup(
            candidates, "host", "count > 1", lightest="min(weight)"
        )
        union_lower_bound = expr(
            "weight + greatest(lightest - least(shared, weight), 0)"
        )
        with_min_weight = min_weights.attach(candidates, "lightest", spread_by="doc_id")
        return with_min_weight.filter(col("shared") >= threshold * union_lower_bound)

    def _check(self, assignments: DataFrame) -> DataFrame:
        """Compute exact similarities within each (``circle``, ``tile``) and return the spanning edges."""
        tile_texts = self._with_texts(assignments).select(
            "circle", "tile", "doc_id", "text"
        )
        tiles = tile_texts.repartition("circle", "tile").sortWithinPartitions(
            "circle", "tile"
        )
        return self.workspace.keep(
            map_rows(
                tiles,
                partial(_find_spanning_edges, self.likeness),
                "one long, other long",
            )
        )

    def _with_texts(self, rows: DataFrame) -> DataFrame:
        doc_lookup = Lookup(self.workspace, rows.withColumn("count", lit(1)), "doc_id")
        return doc_lookup.attach(
            self.texts, *rows.drop("doc_id").columns, spread_by="text"
        )

    def _lookup(
        self, rows: DataFrame, key: str, condition: str, **aggregates: str
    ) -> Lookup:
        columns = [
            expr(sql).alias(name)
            for name, sql in {"count": "count(*)", **aggregates}.items()
        ]
        return Lookup(
            self.workspace, rows.groupBy(key).agg(*columns).filter(condition), key
        )


def _block_count_sql(condition: str = "true") -> str:
    """Return a SQL aggregate for the number of blocks needed for a group's texts that match ``condition``."""
    clamped_weight = f"least(greatest(ceil(weight), {BLOCK_SHINGLES // BLOCK_TEXTS}), {BLOCK_SHINGLES // 2})"
    return f"ceil(sum(if({condition}, {clamped_weight}, 0)) / {BLOCK_SHINGLES})"


def _with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    joined = rows.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("label", coalesce("label", "doc_id"))


def _compute_sketch(config: SimilarityConfig) -> Column:
    """Compute a ``digest`` of each text's weighted shingles, their total ``weight``, and its LSH ``buckets``."""
    sketch_type = pa.struct(
        {"digest": pa.binary(), "weight": pa.float64(), "buckets": pa.list_(pa.int64())}
    )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, config.shingle_words)
        entry_hashes = bags.shingles + bags.counts.view(np.uint64)
        digests = pa.array(
            [
                xxhash.xxh3_128_digest(entry_hashes[start:end])
                for start, end in pairwise(bags.bounds())
            ]
        )
        weights = pa.array(np.bincount(bags.owners, bags.weights()))
        buckets = bags.band_keys(config.bands, config.band_rows)
        return pa.StructArray.from_arrays([digests, weights, buckets], type=sketch_type)

    return map_column(col("text"), sketch_batch, sketch_type)


def _weighted_shingles(words: int) -> Column:
    entry_type = pa.struct({"shingle": pa.int64(), "weight": pa.float64()})

    def extract_shingles(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, words)
        entries = pa.StructArray.from_arrays(
            [bags.shingles.view(np.int64), bags.weights()], type=entry_type
        )
        return pa.ListArray.from_arrays(bags.bounds(), entries)

    return map_column(col("text"), extract_shingles, pa.list_(entry_type))


def _find_spanning_edges(
    config: SimilarityConfig, rows: Iterator[tuple]
) -> Iterator[tuple[int, int]]:
    """Yield edges from the first text of each connected component in a tile to the component's other texts."""
    for _, tile_rows in groupby(rows, itemgetter(0, 1)):
        ids, texts = zip(*sorted({row[2:] for row in tile_rows}))
        adjacency = (
            build_shingle_bags(pa.array(texts), config.shingle_words).similarities()
            >= config.threshold - _ROUNDING
        )
        unvisited = np.ones(len(ids), bool)
        for root in range(len(ids)):
            frontier = [root] if unvisited[root] else []
            while len(frontier):
                unvisited[frontier] = False
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
                yield from ((ids[root], ids[node]) for node in frontier)
