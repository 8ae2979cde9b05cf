"""Batch jobs that build and save author profiles from an article collection or its export."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc

from bylines.errors import EmptySourceError
from bylines.operators.listings import digests, explode_byline
from bylines.operators.metrics import DEFAULT_LAST_TEXTS
from bylines.operators.profile import METRICS, build_profiles_from_listings
from bylines.operators.ranking import top_n_per_group
from bylines.operators.versions import merge_changes
from bylines.sources.dump import bad_lines, good_lines, parse_lines
from bylines.sources.guard import require_no_overlap
from bylines.sources.locations import Location
from bylines.sources.readers import read_articles
from bylines.sources.schema import ColumnMapping
from bylines.sources.sinks import save_profiles
from bylines.workspace import Workspace


def run_profile_job(
    spark: SparkSession,
    source: Location | str,
    target: Location | str,
    mode: str = "overwrite",
    *,
    metrics: Collection[str] = METRICS,
    last_n: int = DEFAULT_LAST_TEXTS,
    columns: ColumnMapping | None = None,
    output_names: Mapping[str, str] | None = None,
    changes: Location | str | None = None,
) -> DataFrame:
    """Read and validate ``source``, save one profile per author to ``target`` and return the target table.

    An empty or invalid source raises ``SourceError`` and leaves the target unchanged. ``columns`` maps a
    source with a different schema. ``output_names`` renames output columns and puts them first, in the given order.
    ``changes`` is a change feed to apply to the source before building profiles.
    """
    source = Location.of(source)
    target = Location.of(target)
    source_articles = read_articles(spark, source, columns)
    require_no_overlap(spark, [target], [source, source_articles, changes])
    articles = (
        merge_changes(source_articles, Location.of(changes).read(spark))
        if changes
        else digests(source_articles)
    )
    if "score" in metrics and (changes or not source.is_columnar):
        # The volume threshold scans the bylines a second time, so materialize to avoid repeating the parse or join.
        articles = Workspace(spark, "digests").keep(articles)
    profiles = build_profiles_from_listings(explode_byline(articles), metrics, last_n)
    if output_names:
        column_order = dict.fromkeys(
            [
                "_id",
                *(name for name in output_names if name in metrics),
                *profiles.columns,
            ]
        )
        profiles = profiles.select(
            *(col(name).alias(output_names.get(name, name)) for name in column_order)
        )
    return save_profiles(profiles, target, mode)


def run_export_job(lines: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Build profiles from export lines, write them to ``target`` as JSON Lines and return the saved profiles.

    Articles are deduplicated by id, keeping the last valid line. Invalid lines are written unchanged to the Parquet
    table ``quarantine``. If no line is valid, ``EmptySourceError`` is raised before either output is written.
    """
    require_no_overlap(lines.sparkSession, [target, quarantine], [lines])
    # Parsing is expensive, so parse once and materialize only a narrow projection.
    parsed, stats = Workspace(lines.sparkSession, "export").keep_measured(
        digests(parse_lines(lines), "line_id", "file_name", "good", "raw_json"),
        good=count_if("good"),
    )
    if not stats["good"]:
        raise EmptySourceError("the export has no good line")
    Location(quarantine).write(bad_lines(parsed), "overwrite")

    articles = top_n_per_group(good_lines(parsed), ["_id"], [desc("line_id")], 1).drop(
        "place"
    )
    profiles = build_profiles_from_listings(explode_byline(articles))
    return save_profiles(
        profiles, Location(target, "json", {"ignoreNullFields": "false"})
    )
