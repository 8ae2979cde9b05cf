"""Five-stage pipeline that turns crawled documents into training tokens.

Each stage takes the session, the previous stage's output and the data directory. Its result is materialized as
Parquet, so losing an executor requires recomputing at most part of one stage.

Every stage processes full texts of any length and treats null text as empty. Empty input produces empty output.
Extra columns may have any name and are preserved by every stage except the last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from bylines.llm.exact_dedup import drop_exact_duplicates
from bylines.llm.mixing import mix_sources
from bylines.llm.near_dedup import drop_near_duplicates
from bylines.llm.queries import (
    SOURCE_WEIGHTS,
    TOXIC_FROM,
    default_tokenizer,
    toxicity_model,
)
from bylines.llm.tokens import encode_documents
from bylines.llm.toxicity import drop_toxic
from bylines.sources.readers import load_table
from bylines.workspace import Workspace, cleaning_up


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Rows are scored on text alone, so empty texts, null ids and duplicates of a non-toxic row are retained.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXIC_FROM)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id.

    Empty texts collapse to one row, as do identical rows. Null ids sort last.
    """
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    All blank texts form one cluster. Rows that share an id collapse to one; rows with a null id are all retained.
    """
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and trim documents so that each source contributes its target share of words.

    Upsampled documents keep their id. Blank texts contain no words and are dropped. Null is a valid source and a
    valid id, and rows with the same id, source and text count once. ``n_chars`` is recomputed if present.
    """
    mixed_df = mix_sources(docs, SOURCE_WEIGHTS).passages()
    return (
        mixed_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every text and decode it again as a round-trip check.

    Each input row produces one output row, even with a null or duplicate id. An empty text has no tokens.
    """
    return encode_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("sentencepiece", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final stage's output remains on disk."""
    workspace = Workspace(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with cleaning_up():
            docs = workspace.keep(stage(spark, docs, sf_dir), replacing=docs)
    return docs
