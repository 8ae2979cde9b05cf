"""Tests for the optimizations used on large, skewed data: column pruning, partial aggregation and key salting."""

import random
import re
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count, lit, spark_partition_id, when

from bylines import build_profiles
from bylines.catalog import QUERIES
from bylines.learning.classifier import TermClassifier
from bylines.operators import skew, tiles
from bylines.operators.quantiles import MEDIAN_RANKS, find_values_at_ranks
from bylines.operators.scoring import adjust_by_sources
from bylines.reports import similarity
from bylines.sources.readers import load_articles
from bylines.sources.schema import BYLINE_COLUMN, REQUIRED_COLUMNS, TIME_COLUMNS
from bylines.workspace import Workspace
from tests.support import (
    make_article,
    make_articles_df,
    get_physical_plan,
    make_df,
    collect_sorted_tuples,
)


def get_scanned_columns(plan: str) -> list[set[str]]:
    """Return the set of columns read by each scan, smallest set first."""
    return sorted(
        (
            set(re.findall(r"(\w+):", scan))
            for scan in re.findall("ReadSchema: (.*)", plan)
        ),
        key=len,
    )


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names from the scan upwards, excluding subqueries."""
    return re.findall(
        r"^\(\d+\) (\w+)", plan.split("===== Subqueries")[0], re.MULTILINE
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("articles_per_author", []),
        ("avg_words_per_author", ["text"]),
        ("avg_sources_per_author", ["links"]),
        ("articles_per_weekday", TIME_COLUMNS),
        ("sentiment_per_department", ["department", "sentimens"]),
        ("articles_per_website", ["news_site"]),
    ],
)
def test_metric_prunes_columns_and_aggregates_before_single_shuffle(
    spark, data_dir, name, columns
):
    plan = get_physical_plan(QUERIES[name](spark, str(data_dir)))
    operators = get_plan_operators(plan)
    assert get_scanned_columns(plan) == [{BYLINE_COLUMN, *columns}]
    assert (
        operators.count("Exchange") == 1
        and operators[operators.index("Exchange") - 1] == "HashAggregate"
    )


def test_last_texts_applies_window_group_limit_before_shuffle(spark, data_dir):
    operators = get_plan_operators(
        get_physical_plan(QUERIES["last_texts_per_author"](spark, str(data_dir)))
    )
    assert (
        operators.count("Exchange") == 1
        and operators[operators.index("Exchange") - 1] == "WindowGroupLimit"
    )


def test_build_profiles_scans_text_once_without_joins(spark, data_dir):
    plan = get_physical_plan(build_profiles(load_articles(spark, str(data_dir))))
    assert get_scanned_columns(plan) == [{BYLINE_COLUMN}, {"_id", *REQUIRED_COLUMNS}]
    assert get_plan_operators(plan).count("Exchange") == 2
    assert not re.search("Join|Python|Cartesian", plan)


def test_columns_of_disabled_metrics_are_pruned(spark, data_dir):
    plan = get_physical_plan(
        build_profiles(load_articles(spark, str(data_dir)), ["articles", "perWebsite"])
    )
    assert get_scanned_columns(plan) == [{BYLINE_COLUMN, "news_site"}]


@pytest.mark.parametrize("hot_key", ["Wire", None])
def test_lookup_salts_hot_key_when_too_large_to_broadcast(
    spark, monkeypatch, setting, hot_key
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 100)
    join_key = when(col("id") < 8000, lit(hot_key)).otherwise(col("id").cast("string"))
    facts_df = spark.range(9000).withColumn("key", join_key)

    def join_key_counts():
        lookup = skew.Lookup(
            Workspace(spark, "test"), facts_df.groupBy("key").count(), "key"
        )
        return lookup.attach(facts_df, "count", spread_by="id")

    broadcast_df = join_key_counts()
    assert "SortMergeJoin" not in get_physical_plan(broadcast_df)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000)
    salted_df = join_key_counts()
    assert "SortMergeJoin" in get_physical_plan(salted_df)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(broadcast_df)
    assert max(
        collect_sorted_tuples(
            salted_df.groupBy(spark_partition_id()).agg(count("count").alias("rows")),
            "rows",
        )
    ) < (4500,)


def test_aqe_splits_skewed_partition_of_start_scores(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    # Scale the AQE size thresholds down to match the test data.
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    scores_df = spark.range(20_000).selectExpr(
        "if(id < 500, string(id), 'Wire') AS author", "double(id) AS score"
    )
    adjusted_df = adjust_by_sources(
        scores_df, scores_df.groupBy("author").agg(avg("score").alias("avg_sources"))
    )
    assert len(adjusted_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(adjusted_df)


def test_build_profiles_partially_aggregates_hot_author(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    profiles_df = build_profiles(
        make_articles_df(spark, [make_article("Wire") for _ in range(3000)])
    )
    assert profiles_df.collect()[0].articles == 3000
    # The first shuffle is keyed by article. The second, keyed by author, receives only a few rows from each task.
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)",
        get_physical_plan(profiles_df).split("===== Subqueries")[0],
    )
    assert float(shuffle_row_counts[0]) < 30


def test_computes_exact_medians_from_bucket_counts(spark, as_if_large):
    rng = random.Random(1)
    groups = {
        "wide": [rng.randint(-(10**6), 10**6) for _ in range(500)],
        "tied": [3] * 100 + [4] * 100,
        None: [-1],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("wide", None),
        ("blank", None),
    ]
    values_df = make_df(
        spark,
        [(row_id, *row) for row_id, row in enumerate(rows)],
        "id int, key string, value bigint",
    )
    actual = collect_sorted_tuples(
        find_values_at_ranks(
            values_df, "key", "value", MEDIAN_RANKS, [2**16, 2**8], spread_by="id"
        )
    )
    assert set(actual) == {
        (key, statistics.median_low(values), statistics.median_high(values))
        for key, values in groups.items()
    }


@pytest.fixture
def largest_shuffle(monkeypatch, setting):
    """Return a function that measures a query's largest shuffle in rows, including those of intermediate tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    original_keep = Workspace.keep
    shuffle_row_counts = []

    def measure_largest_shuffle(df) -> float:
        df.collect()
        shuffle_row_counts.extend(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_physical_plan(df)
                ),
            )
        )
        return max(shuffle_row_counts, default=0)

    def measure_and_keep(workspace, df, replacing=None):
        measure_largest_shuffle(df)
        return original_keep(workspace, df, replacing)

    monkeypatch.setattr(Workspace, "keep", measure_and_keep)
    return measure_largest_shuffle


def make_shared_subject_articles(num_authors: int, num_subjects: int) -> list[dict]:
    """Build one article per author, with subjects sampled from a shared pool of 40."""
    rng = random.Random(1)
    return [
        make_article(
            str(author), entities=list(map(str, rng.sample(range(40), num_subjects)))
        )
        for author in range(num_authors)
    ]


def test_similar_writers_shuffles_weights_but_not_candidate_pairs(
    spark, largest_shuffle
):
    result_df = similarity.similar_writers(
        make_articles_df(spark, make_shared_subject_articles(200, 6))
    )
    assert result_df.count() == 200 * 5
    assert 0 < largest_shuffle(result_df) <= 200 * (6 + similarity.BANDS)


def test_similar_writers_are_found_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(tiles, "ENTRIES_PER_BLOCK", 600)
    monkeypatch.setattr(tiles, "OFFERED_BLOCKS_PER_TASK", 3)
    rows = make_shared_subject_articles(200, 6)
    weights = np.array(
        [[str(subject) in row["entities"] for subject in range(40)] for row in rows],
        float,
    )
    weights *= np.log(201 / weights.sum(axis=0))
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    cosines = weights @ weights.T - np.eye(200)

    actual = collect_sorted_tuples(
        similarity.similar_writers(
            make_articles_df(spark, [*rows, make_article("Loner", entities=["moss"])])
        )
    )
    assert (
        len({(author, neighbor) for author, _, neighbor, _ in actual})
        == len(actual)
        == 200 * 5
    )
    top_cosines = np.zeros((200, 5))
    for author, rank, neighbor, cosine in actual:
        assert cosine == pytest.approx(cosines[int(author), int(neighbor)])
        top_cosines[int(author), rank - 1] = cosine
    assert (np.diff(top_cosines) <= 0).all()
    assert (
        top_cosines.sum(axis=1) >= 0.9 * np.sort(cosines)[:, -5:].sum(axis=1)
    ).mean() >= 0.9


def make_styled_articles_df(spark, articles_per_author: int):
    """Build identical articles for each of 60 authors. Each author uses 8 of 60 terms, and each term has 8 authors."""
    author_terms = [
        (f"{author:02}", [str((author + offset) % 60) for offset in range(8)])
        for author in range(60)
    ]
    rows = [
        (article_id, *example)
        for article_id, example in enumerate(author_terms * articles_per_author)
    ]
    return make_df(spark, rows, "_id int, label string, terms array<string>")


def test_large_classifier_shuffles_articles_but_not_candidate_labels(
    spark, monkeypatch, largest_shuffle
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    predictions_df = TermClassifier(make_styled_articles_df(spark, 12)).predict(
        make_styled_articles_df(spark, 100)
    )
    assert predictions_df.filter("predicted = label").count() == 60 * 100
    assert 0 < largest_shuffle(predictions_df) <= 2 * 60 * 100


def test_predictions_and_tie_breaking_are_independent_of_block_size(spark, monkeypatch):
    train_df = make_styled_articles_df(spark, 12)
    edge_cases = [(-1, None, []), (-2, None, ["unheard"]), (-3, None, ["20", "20"])]
    edge_cases += [(None, None, ["30"]), (None, None, ["37"])]
    test_df = make_styled_articles_df(spark, 1).union(
        make_df(spark, edge_cases, "_id int, label string, terms array<string>")
    )
    expected = [
        (None, "30"),
        (-3, "13"),
        (-2, "00"),
        (-1, "00"),
        *((author, f"{author:02}") for author in range(60)),
    ]
    assert (
        collect_sorted_tuples(
            TermClassifier(train_df).predict(test_df), "_id", "predicted"
        )
        == expected
    )
    monkeypatch.setattr(tiles, "ENTRIES_PER_BLOCK", 100)
    monkeypatch.setattr(tiles, "OFFERED_BLOCKS_PER_TASK", 2)
    assert (
        collect_sorted_tuples(
            TermClassifier(train_df).predict(test_df), "_id", "predicted"
        )
        == expected
    )
