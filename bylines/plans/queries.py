"""Batch job entry points that run on the tables in a data directory. Each job writes to a new workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from bylines.operators.profile import DOCUMENTED_OUTPUT
from bylines.plans.backfill import backfill_months
from bylines.plans.history import correction_metrics, write_history
from bylines.plans.profile_job import run_export_job, run_profile_job
from bylines.plans.refresh import ProfileRefresh
from bylines.plans.validation import check_sources, split_articles
from bylines.sources.discovery import discover_schema
from bylines.sources.readers import load_articles, load_table, table_path
from bylines.sources.schema import DOCUMENTED_INPUT
from bylines.sources.sinks import DocumentCollection
from bylines.workspace import Workspace


def _new_target_path(spark: SparkSession) -> str:
    return Workspace(spark, "job").path("target")


def _run_job_on_author_docs(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    target = _new_target_path(spark)
    DocumentCollection(spark, target).start_from(
        load_table(spark, data_dir, "author_docs")
    )
    return run_profile_job(spark, table_path(data_dir, "articles"), target, mode)


def author_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full profile job: validate the collection, then write one profile per author."""
    return run_profile_job(
        spark, table_path(data_dir, "articles"), _new_target_path(spark)
    )


def author_profile_selected_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile job with only the article count, per-site and last 20 texts metrics enabled."""
    metrics = ("articles", "perWebsite", "lastTexts")
    return run_profile_job(
        spark,
        table_path(data_dir, "articles"),
        _new_target_path(spark),
        metrics=metrics,
        last_n=20,
    )


def author_profile_documented_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile job on the archive, using the documented input schema and output column names."""
    source = table_path(data_dir, "archive_articles")
    return run_profile_job(
        spark,
        source,
        _new_target_path(spark),
        columns=DOCUMENTED_INPUT,
        output_names=DOCUMENTED_OUTPUT,
    )


def author_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profiles into a copy of ``author_docs``, preserving fields written by other applications."""
    documents = _run_job_on_author_docs(spark, data_dir, "upsert")
    return documents.select(
        "_id", "articles", "avgAmountOfSources", "score", "bio", "verified", "edited_at"
    )


def author_profile_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write profiles to a copy of ``author_docs`` in replace mode and report the action taken per document."""
    documents = _run_job_on_author_docs(spark, data_dir, "replace")
    existing_ids = load_table(spark, data_dir, "author_docs").select(
        "_id", lit(True).alias("existed")
    )
    action = (
        when(isnull("articles"), "kept")
        .when(col("existed"), "replaced")
        .otherwise("inserted")
    )
    return documents.join(existing_ids, "_id", "left").select(
        "_id",
        action.alias("action"),
        "articles",
        "score",
        "bio",
        "verified",
        "edited_at",
    )


def author_profile_existing_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write profiles to a Parquet table, then upsert into it from a second run with ``article_changes`` applied."""
    source = table_path(data_dir, "articles")
    target = _new_target_path(spark)
    run_profile_job(spark, source, target)
    run_profile_job(
        spark, source, target, "upsert", changes=table_path(data_dir, "article_changes")
    )
    return spark.read.parquet(target).select(
        "_id", "articles", "avgAmountOfSources", "perWebsite", "score"
    )


def author_profile_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build JSON Lines profiles from a JSON Lines export, quarantining invalid lines."""
    workspace = Workspace(spark, "job")
    lines = load_table(spark, data_dir, "article_dump")
    profiles = run_export_job(
        lines, workspace.path("target"), workspace.path("quarantine")
    )
    return profiles.select("_id", "articles", "avgAmountOfSources", "score")


def author_profile_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored profiles after applying ``article_changes`` incrementally in daily batches."""
    refresh = ProfileRefresh(spark, _new_target_path(spark))
    refresh.start(load_articles(spark, data_dir))
    refresh.catch_up(load_table(spark, data_dir, "article_changes"))
    return refresh.profiles().select(
        "_id", "articles", "avgAmountOfSources", "perWebsite", "score"
    )


def source_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate three collections against the profile job's input schema and report the result per column."""
    table_names = ("articles", "archive_articles", "author_docs")
    return check_sources(
        spark, {name: table_path(data_dir, name) for name in table_names}
    )


def article_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the collection and return the articles quarantined for missing a value that the metrics require."""
    workspace = Workspace(spark, "job")
    articles = load_table(spark, data_dir, "articles")
    quarantined = split_articles(
        articles, workspace.path("accepted"), workspace.path("quarantine")
    )
    return quarantined.select("_id", "news_site", "reasons")


def monthly_author_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill author metrics for all months into a table partitioned by month."""
    return backfill_months(load_articles(spark, data_dir), _new_target_path(spark))


def document_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of an export: each field's observed types and the type to read it as."""
    return discover_schema(load_table(spark, data_dir, "article_dump"))


def author_correction_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each author's articles were rewritten, lost sources, lost their byline or were deleted."""
    changes = load_table(spark, data_dir, "article_changes")
    return correction_metrics(
        write_history(load_articles(spark, data_dir), changes, _new_target_path(spark))
    )
