"""Queries that run the operators with production settings on the tables in a data directory."""

import os
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from bylines.llm import warc
from bylines.llm.chat import format_conversations
from bylines.llm.exact_dedup import exact_duplicates
from bylines.llm.mixing import mix_sources
from bylines.llm.near_dedup import near_duplicates
from bylines.llm.quality import fit_quality, score_quality
from bylines.llm.secret_scan import BASE_RULES, find_secrets
from bylines.llm.supervision import is_held_out
from bylines.llm.tokens import UnigramTokenizer, encode_documents
from bylines.llm.top_k import quantise, top_inner_products
from bylines.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from bylines.sources.readers import load_table
from bylines.workspace import Workspace

SOURCE_WEIGHTS = (5, 2, 1)
GOOD_FROM = 0.3
TOXIC_FROM = 0.5
TOKENIZER_FILE = "piece_bpe_32k.model"


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those spans, and the spans of all rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column, start_field: str = "start") -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span.kind, span[start_field], span.end),
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(load_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        format_spans(col("spans"), "value_start").alias("value_spans"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mixture, cycling source weights 5, 2, 1."""
    return mix_sources(load_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS).usage()


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files with payloads deduplicated, then read them back and list the records."""
    with Workspace(spark, "archives") as scratch:
        chunks = warc.chunk_pages(
            load_table(spark, sf_dir, "pages"), datetime.now(timezone.utc)
        )
        warc.write_archives(chunks, scratch.path("pages"))
        records = warc.list_records(warc.read_archives(spark, scratch.path("pages")))
    return records.select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
        "intact",
    )


def rendered_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render conversations as ChatML with assistant response spans, dropping any that are a prefix of another."""
    return format_conversations(load_table(spark, sf_dir, "conversations"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return exact_duplicates(load_table(spark, sf_dir, "documents"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicates(load_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for every 100th id, quantised in units of 1/1024."""
    vectors = load_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantise(col("embedding")).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    return encode_documents(load_table(spark, sf_dir, "documents"), default_tokenizer())


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being good, from a model trained without the held-out fold."""
    documents = load_table(spark, sf_dir, "documents")
    model = fit_quality(documents, _load_training_labels(spark, sf_dir, "quality"))
    return _with_predictions(score_quality(documents, model), GOOD_FROM)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, from a model trained without the held-out fold."""
    scores = score_toxicity(
        load_table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir)
    )
    return _with_predictions(scores, TOXIC_FROM, size("mentions").alias("n_mentions"))


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``sf_dir``, excluding the held-out fold."""
    return fit_toxicity(
        load_table(spark, sf_dir, "documents"),
        _load_training_labels(spark, sf_dir, "toxic"),
    )


def default_tokenizer(folder: str | None = None) -> UnigramTokenizer:
    """Load the 32,000-piece tokenizer from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return UnigramTokenizer.load(
        Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _load_training_labels(spark: SparkSession, sf_dir: str, column: str) -> DataFrame:
    return (
        load_table(spark, sf_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", col(column).alias("label"))
    )


def _with_predictions(
    scores: DataFrame, threshold: float, *extra_cols: Column
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )
