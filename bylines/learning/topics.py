"""Topic modelling on article lemmas, independent of how each site names its departments."""

import numpy as np
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    unwrap_udt,
)

from bylines.learning.clustering import fit_kmeans
from bylines.learning.features import base_words
from bylines.operators.listings import explode_distinct_authors
from bylines.operators.ranking import top_n_per_group
from bylines.sources.schema import BYLINE_COLUMN
from bylines.workspace import Workspace

# Number of feature hashing buckets, which fixes the model size regardless of vocabulary size.
NUM_FEATURES = 2**16
# Words with a document frequency outside these bounds carry little topic information.
MIN_DOC_FREQ = 3
MAX_DOC_FRACTION = 0.25
# Weight multiplier for those words, so that they only matter for articles with no other words.
_NEGLIGIBLE_WEIGHT = 0.01
_KEYWORDS_PER_TOPIC = 8


def compute_topic_mix(
    articles: DataFrame,
    topics: int = 20,
    max_share: float = MAX_DOC_FRACTION,
    seed: int = 7,
) -> DataFrame:
    """Return one row per author and topic covered, with its ``keywords``, ``articles`` count and ``share``.

    Topics are k-means clusters of IDF-weighted word vectors, fitted on all articles with cosine distance. Every article
    with at least one word gets a topic, and each author's shares sum to 1. Term frequencies are binary, which
    prevents a very long text from forming its own topic.
    """
    spark = articles.sparkSession
    docs = articles.select(
        "_id", BYLINE_COLUMN, array_distinct(base_words()).alias("words")
    ).filter("size(words) > 0")
    with Workspace(spark, "topic-search") as scratch:
        assignments = scratch.keep(
            _assign_topics(docs, topics, max_share, seed, scratch).select(
                BYLINE_COLUMN, "words", "topic"
            )
        )
        counts = (
            explode_distinct_authors(assignments)
            .groupBy("author", "topic")
            .agg(count("*").alias("articles"))
        )
        share = expr("articles / sum(articles) OVER (PARTITION BY author) AS share")
        topic_mix = counts.join(broadcast(_extract_keywords(assignments)), "topic")
        return Workspace(spark, "topics").keep(
            topic_mix.select("author", "topic", "keywords", "articles", share)
        )


def _assign_topics(
    docs: DataFrame, topics: int, max_share: float, seed: int, workspace: Workspace
) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="words", outputCol="present"
    )
    feature_indices = unwrap_udt("present")["indices"]
    hashed, stats = workspace.keep_measured(
        hashing_tf.transform(docs),
        rows=count("*"),
        varied=F.min(feature_indices) != F.max(feature_indices),
    )
    if not stats["varied"]:
        return hashed.withColumn("topic", lit(0))

    doc_freq = np.rint(
        (stats["rows"] + 1) * np.exp(-IDF(inputCol="present").fit(hashed).idf.toArray())
        - 1
    )
    is_informative = (doc_freq >= MIN_DOC_FREQ) & (
        doc_freq <= max_share * stats["rows"]
    )
    weights = np.log((stats["rows"] + 1) / np.maximum(doc_freq, 1)) * np.where(
        is_informative, 1, _NEGLIGIBLE_WEIGHT
    )
    points = ElementwiseProduct(
        scalingVec=weights, inputCol="present", outputCol="features"
    ).transform(hashed)
    kmeans_params = {
        "k": topics,
        "distanceMeasure": "cosine",
        "tol": 1e-3,
        "seed": seed,
        "predictionCol": "topic",
    }
    return fit_kmeans(points, "_id", stats["rows"], **kmeans_params).transform(points)


def _extract_keywords(assignments: DataFrame) -> DataFrame:
    """Return each topic's top keywords, ranked by their frequency in and exclusivity to that topic."""
    word_counts = (
        assignments.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    scored = word_counts.withColumn(
        "weight", expr("count / sum(count) OVER (PARTITION BY word) * count")
    )
    top_words = top_n_per_group(
        scored, ["topic"], [desc("weight"), col("word")], _KEYWORDS_PER_TOPIC
    )
    return top_words.groupBy("topic").agg(
        expr("sort_array(collect_list(struct(place, word))).word AS keywords")
    )
