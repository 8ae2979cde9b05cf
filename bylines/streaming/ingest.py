"""Streaming ingestion of export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from bylines.sources.dump import (
    bad_lines,
    good_lines,
    add_file_metadata,
    add_line_ids,
    parse_lines,
)
from bylines.sources.tables import BatchTable
from bylines.streaming.runner import cached, start


def read_export_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream lines from the export files in a landing directory."""
    return add_file_metadata(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder)
    )


def get_ingested_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of valid lines, parsed into typed articles with their ``file_name`` and ``line_id``."""
    return BatchTable(spark, f"{folder}/articles")


def get_quarantine_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of invalid lines, stored in their raw form."""
    return BatchTable(spark, f"{folder}/quarantine")


def start_ingest(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each line exactly once to either the article table or the quarantine table."""
    spark = lines.sparkSession
    articles = get_ingested_table(spark, folder)
    quarantine = get_quarantine_table(spark, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_lines(add_line_ids(batch_df))) as parsed:
            articles.append(batch_id, good_lines(parsed))
            quarantine.append(batch_id, bad_lines(parsed))

    return start(lines, folder, write_batch, every)


def summarize_ingested_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid and invalid line counts, distinct document count and latest crawl time per export file."""
    valid_df = (
        get_ingested_table(spark, folder)
        .read()
        .select("file_name", "_id", "crawl_time")
    )
    invalid_df = get_quarantine_table(spark, folder).read().select("file_name")
    lines = valid_df.unionByName(invalid_df, allowMissingColumns=True)
    return lines.groupBy("file_name").agg(
        count("_id").alias("good_lines"),
        count_if(isnull("_id")).alias("bad_lines"),
        count_distinct("_id").alias("documents"),
        F.max("crawl_time").alias("last_crawl_time"),
    )
