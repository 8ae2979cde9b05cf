"""Tests for the models on held-out crawled data, synthetic data with known structure, and edge cases."""

import math
import random
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from bylines.errors import ConvergenceError
from bylines.learning import (
    clustering,
    gaps,
    labels,
    queries,
    sentiment,
    topics,
    writers,
)
from bylines.learning.queries import TRAINING_CUTOFF
from bylines.sources.schema import BYLINE_COLUMN
from tests.odd_tables import SCHEMAS, make_edge_case_articles
from tests.support import (
    make_article,
    make_articles_df,
    parse_utc,
    collect_by_key,
    names_of,
    read_parquet_file,
    collect_records,
    make_df,
    collect_sorted_tuples,
    write_parquet_file,
)

CUTOFF = parse_utc(TRAINING_CUTOFF.isoformat())
AFTER_CUTOFF = "2024-11-01"


@pytest.fixture(scope="module")
def crawled(data_dir) -> list[dict]:
    return read_parquet_file(data_dir / "articles.parquet")


def early(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["crawl_time"] and row["crawl_time"] < CUTOFF]


def get_ids(rows: list[dict]) -> set[str]:
    return {row["_id"] for row in rows}


def main_department(row: dict) -> str | None:
    return (row["department"] or [None])[0]


def accuracy_gain_over_baseline(
    predictions: dict[str, dict], label_col: str, training_label_counts: Counter
) -> float:
    """Return the accuracy on labeled rows minus that of always predicting the majority training class."""
    ((majority_label, _),) = training_label_counts.most_common(1)
    labeled_rows = [row for row in predictions.values() if row[label_col] is not None]
    return fmean(
        (row["predicted"] == row[label_col]) - (majority_label == row[label_col])
        for row in labeled_rows
    )


def test_department_prediction_beats_baseline_on_held_out_articles(
    spark, data_dir, crawled
):
    training_rows = [row for row in early(crawled) if main_department(row) is not None]
    predictions = collect_by_key(
        queries.department_prediction(spark, str(data_dir)), "_id"
    )
    assert set(predictions) == get_ids(crawled) - get_ids(training_rows)
    assert (
        accuracy_gain_over_baseline(
            predictions, "label", Counter(map(main_department, training_rows))
        )
        > 0.4
    )


def test_department_prediction_returns_only_training_labels_on_edge_cases(
    spark, as_if_large
):
    rows = [
        *make_edge_case_articles(),
        *(
            make_article("Ada", AFTER_CUTOFF, text="news", department=["Unseen"])
            for _ in range(30)
        ),
    ]
    training_rows = [row for row in early(rows) if main_department(row) is not None]
    predictions = collect_by_key(
        labels.predict_departments(make_articles_df(spark, rows), TRAINING_CUTOFF),
        "_id",
    )
    assert set(predictions) == get_ids(rows) - get_ids(training_rows)
    assert {row["predicted"] for row in predictions.values()} <= set(
        map(main_department, training_rows)
    )


def test_byline_attribution_beats_baseline_on_held_out_articles(
    spark, data_dir, crawled
):
    training_rows = [row for row in early(crawled) if len(names_of(row)) == 1]
    article_counts = Counter(name for row in training_rows for name in names_of(row))
    candidates = {name for name in article_counts if article_counts[name] > 10}
    eligible_rows = [
        row
        for row in crawled
        if len(names_of(row)) <= 1 and names_of(row) <= candidates
    ]

    predictions = collect_by_key(
        queries.byline_attribution(spark, str(data_dir)), "_id"
    )
    assert set(predictions) == get_ids(eligible_rows) - get_ids(training_rows)
    assert {row["predicted"] for row in predictions.values()} <= candidates
    assert accuracy_gain_over_baseline(predictions, "actual", article_counts) > 0.2


def test_byline_attribution_predicts_null_without_candidate_authors(spark):
    unattributed_rows = [make_article(None), make_article([None], None, text=None)]
    predictions_df = labels.attribute_bylines(
        make_articles_df(spark, [*unattributed_rows, make_article("Ada")]),
        TRAINING_CUTOFF,
    )
    assert collect_sorted_tuples(predictions_df) == [
        (row["_id"], None, None) for row in unattributed_rows
    ]


def test_sentiment_prediction_beats_baseline_on_held_out_articles(
    spark, data_dir, crawled
):
    training_rows = [row for row in early(crawled) if row["sentimens"] is not None]
    training_mean = fmean(row["sentimens"] for row in training_rows)
    predictions = collect_by_key(
        queries.sentiment_prediction(spark, str(data_dir)), "_id"
    )
    assert set(predictions) == get_ids(crawled) - get_ids(training_rows)

    labeled_rows = [row for row in predictions.values() if row["sentimens"] is not None]
    rmse = math.sqrt(
        fmean((row["sentimens"] - row["predicted"]) ** 2 for row in labeled_rows)
    )
    assert rmse <= 0.85 * math.sqrt(
        fmean((row["sentimens"] - training_mean) ** 2 for row in labeled_rows)
    )


def test_sentiment_prediction_is_finite_on_edge_cases(spark, as_if_large):
    rows = [
        *make_edge_case_articles(),
        make_article("Ada", sentimens=math.nan),
        make_article("Ada", AFTER_CUTOFF, sentimens=1e9),
    ]
    predictions = collect_by_key(
        sentiment.predict_sentiment(make_articles_df(spark, rows), TRAINING_CUTOFF),
        "_id",
    )
    assert set(predictions) == get_ids(rows) - get_ids(
        [row for row in early(rows) if row["sentimens"] is not None]
    )
    assert all(abs(row["predicted"]) < 10 for row in predictions.values())


def test_imputes_missing_values_and_preserves_existing_values(spark):
    def make_text_article(authors, text: str, **fields) -> dict:
        return make_article(authors, text=text, **fields)

    rows = [
        make_text_article("Ada", "goal", department=["Sport"], sentimens=2.0)
        for _ in range(60)
    ]
    rows += [
        make_text_article("Bo", "tax", department=["Money"], sentimens=-2.0)
        for _ in range(60)
    ]
    rows += [
        make_text_article("Cy", "goal", department=[None], sentimens=0.0),
        make_text_article([], "tax", department=None, sentimens=None),
    ]

    imputed_df = gaps.impute_digests(make_articles_df(spark, rows), guess_bylines=True)
    *unchanged_rows, imputed_row = collect_sorted_tuples(
        imputed_df, "_id", BYLINE_COLUMN, "department", "sentimens"
    )
    assert unchanged_rows == [
        (row["_id"], row[BYLINE_COLUMN], row["department"], row["sentimens"])
        for row in rows[:-1]
    ]
    assert imputed_row[1:] == (["Bo"], ["Money"], pytest.approx(-2.0, abs=0.1))


def test_learned_trust_auc_on_held_out_reviews(spark, data_dir, crawled):
    predictions = collect_by_key(queries.learned_trust_score(spark, str(data_dir)))
    assert set(predictions) == set().union(*map(names_of, crawled))
    assert all(0 <= row["trust"] <= 100 for row in predictions.values())

    reviews = read_parquet_file(data_dir / "trust_reviews.parquet")
    held_out_reviews = [
        review
        for review in reviews
        if review["reviewed_at"] >= CUTOFF and review["author"] in predictions
    ]
    positive_scores, negative_scores = (
        [
            predictions[row["author"]]["trust"]
            for row in held_out_reviews
            if row["trusted"] is label
        ]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert auc > 0.68


def test_learned_trust_is_constant_with_single_class_training_data(spark):
    reviews = [
        ("Wire", "2024-01-01", True),
        ("Wire", "2024-01-01", None),
        ("Nobody", "2024-01-01", False),
    ]
    reviews += [(None, "2024-01-01", False), ("Ada Berg", AFTER_CUTOFF, False)]
    rows = [
        (review_id, name, parse_utc(reviewed_at), trusted)
        for review_id, (name, reviewed_at, trusted) in enumerate(reviews)
    ]
    reviews_df = make_df(spark, rows, SCHEMAS["trust_reviews"])
    predictions_df = writers.predict_trust_scores(
        make_articles_df(spark, make_edge_case_articles()), reviews_df, TRAINING_CUTOFF
    )
    ((trust,),) = set(collect_sorted_tuples(predictions_df, "trust"))
    assert 50 < trust < 100


@pytest.mark.parametrize("odd", [False, True])
def test_segments_are_compact(spark, crawled, odd):
    authors = collect_records(
        writers.segment_authors(
            make_articles_df(spark, make_edge_case_articles() if odd else crawled)
        )
    )
    features = np.array(
        [
            [
                np.log(row["articles"]),
                np.log1p(row["avg_sources"]),
                row["avg_sentiment"],
            ]
            for row in authors
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row["segment"] for row in authors])
    assert set(segments) == set(range(5))

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.6 * (features**2).sum()


def test_authors_with_identical_features_share_a_segment(spark):
    segments_df = writers.segment_authors(
        make_articles_df(
            spark, [make_article(["Ada", "Bo"]), make_article("Cy", sentimens=None)]
        )
    )
    assert collect_sorted_tuples(segments_df, "author", "segment") == [
        ("Ada", 0),
        ("Bo", 0),
    ]


def test_recovers_synthetic_topics(spark):
    rng = random.Random(1)
    vocabularies = {
        name: [name.lower() + letter for letter in "abcdefghijklmnopqrst"]
        for name in ("Ada", "Bo")
    }
    rows = [
        make_article([name, "Wire"], lemmatizer=rng.sample(vocabularies[name], 12))
        for name in [*vocabularies] * 60
    ]
    rows += [
        make_article("Mute", lemmatizer=lemmas, text=None)
        for lemmas in (None, [], [None])
    ]
    rows += [
        make_article("Cy", text=" ".join(vocabularies["Ada"])),
        make_article("Di", lemmatizer=["unheard"]),
    ]

    topic_mix_df = topics.compute_topic_mix(
        make_articles_df(spark, rows), topics=2, max_share=0.9
    )
    expected = [
        ("Ada", 60, 1.0),
        ("Bo", 60, 1.0),
        ("Cy", 1, 1.0),
        ("Di", 1, 1.0),
        ("Wire", 60, 0.5),
        ("Wire", 60, 0.5),
    ]
    assert (
        collect_sorted_tuples(topic_mix_df, "author", "articles", "share") == expected
    )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    topic_mix_df.filter("author IN ('Ada', 'Cy')"), "topic"
                )
            )
        )
        == 1
    )
    assert all(
        set(keywords) <= set(vocabularies[name])
        for name, keywords in collect_sorted_tuples(topic_mix_df, "author", "keywords")[
            :2
        ]
    )


def test_unsupervised_topics_align_with_departments_regardless_of_file_layout(
    spark, crawled, tmp_path
):
    department_byline_rows = [
        row | {BYLINE_COLUMN: [main_department(row)]} for row in crawled
    ]
    topic_mix_df = topics.compute_topic_mix(
        spark.read.parquet(
            write_parquet_file(tmp_path / "one.parquet", department_byline_rows)
        )
    )
    for part in range(6):
        write_parquet_file(
            tmp_path / "six" / f"{part}.parquet", department_byline_rows[part::6]
        )
    assert collect_sorted_tuples(
        topics.compute_topic_mix(spark.read.parquet(str(tmp_path / "six")))
    ) == collect_sorted_tuples(topic_mix_df)

    topic_counts = collect_sorted_tuples(topic_mix_df, "topic", "articles")
    # Cluster purity: rows are sorted ascending, so dict() keeps the count of each topic's most frequent department.
    assert sum(dict(topic_counts).values()) > 0.45 * sum(
        count for _, count in topic_counts
    )


def test_identical_articles_have_one_topic(spark):
    rows = [
        make_article("Ada", lemmatizer=lemmas, text="Same")
        for lemmas in [["same"], None, [], [None], None] * 3
    ]
    assert collect_sorted_tuples(
        topics.compute_topic_mix(make_articles_df(spark, rows))
    ) == [("Ada", 0, ["same"], 15, 1.0)]


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "SAFETY_LIMIT", 1)
    with pytest.raises(ConvergenceError):
        writers.segment_authors(make_articles_df(spark, make_edge_case_articles()))


def make_two_department_articles() -> list[dict]:
    rows = [
        make_article("Ada", text="goal", department=["Sport"], sentimens=2.0)
        for _ in range(60)
    ]
    return rows + [
        make_article("Bo", text="tax", department=["Money"], sentimens=-2.0)
        for _ in range(60)
    ]


def test_completed_profiles_include_imputed_values(spark, tmp_path):
    write_parquet_file(
        tmp_path / "articles.parquet",
        [
            *make_two_department_articles(),
            make_article("Cy", text="tax", department=[], sentimens=None),
        ],
    )
    profile = collect_by_key(
        queries.completed_author_profiles(spark, str(tmp_path)), "_id"
    )["Cy"]
    assert profile["perDepartment"] == [{"department": "Money", "count": 1}]
    assert profile["sentimentPerDay"] == [
        {"day": "Monday", "sentiment": pytest.approx(-2.0, abs=0.1)}
    ]


@pytest.mark.parametrize(
    ("predict", "misleading"),
    [
        (labels.predict_departments, {"department": ["Sport"], "news_site": "post"}),
        (labels.attribute_bylines, {"keywords": ["goal"] * 9}),
        (
            sentiment.predict_sentiment,
            {"department": ["Sport"], "news_site": "post", "keywords": ["goal"] * 9},
        ),
    ],
)
def test_predictions_ignore_non_feature_columns(spark, predict, misleading):
    misleading = misleading | {
        "sentimens": 2.0,
        "links": ["goal"],
        "entities": ["goal"] * 9,
    }
    same_text_rows = [
        make_article("Bo", AFTER_CUTOFF, text="tax"),
        make_article("Ada", AFTER_CUTOFF, text="tax", **misleading),
    ]
    first, second = collect_sorted_tuples(
        predict(
            make_articles_df(spark, make_two_department_articles() + same_text_rows),
            TRAINING_CUTOFF,
        ),
        "predicted",
    )
    assert first == second


def test_learned_trust_ignores_reviews_after_cutoff(spark):
    def predict_trust(held_out_label: bool) -> list[tuple]:
        rows = [
            (1, "Ada", parse_utc("2024-01-01"), True),
            (2, "Bo", parse_utc("2024-01-01"), False),
            (3, "Bo", parse_utc(AFTER_CUTOFF), held_out_label),
        ]
        articles_df = make_articles_df(
            spark, [make_article("Ada", links=["a"]), make_article("Bo")]
        )
        return collect_sorted_tuples(
            writers.predict_trust_scores(
                articles_df,
                make_df(spark, rows, SCHEMAS["trust_reviews"]),
                TRAINING_CUTOFF,
            )
        )

    assert predict_trust(True) == predict_trust(False)
