"""Feature expressions and input helpers shared by the models."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    size,
    when,
)

from bylines.functions import list_size, or_empty, utc_instant, words_of


def base_words() -> Column:
    """Return an article's lemmas, falling back to its text tokens and then its title tokens."""
    candidates = (array_compact("lemmatizer"), words_of("text"))
    return coalesce(
        *(when(size(words) > 0, words) for words in candidates), words_of("title")
    )


def content_words(*tag_cols: str) -> Column:
    """Return content features: tokens from the full text, the title and the ``tag_cols`` arrays, keeping duplicates.

    The text is represented by its lemmas from ``lemmatizer``, which are fewer and more informative than raw
    tokens. It is tokenised here only if it has no lemmas.
    """
    fallback_text = when(list_size("lemmatizer") == 0, col("text"))
    lemmas = array_compact(or_empty("lemmatizer"))
    return concat(lemmas, words_of(concat_ws(" ", fallback_text, "title", *tag_cols)))


def style_words() -> Column:
    """Return all text, title and lemma tokens, since inflections and stop words help identify an author."""
    return words_of(concat_ws(" ", "text", "title", "lemmatizer"))


def crawled_before(cutoff: date) -> Column:
    """Return whether an article was crawled before 00:00 UTC on ``cutoff``; false if ``crawl_time`` is null."""
    return coalesce(col("crawl_time") < utc_instant(cutoff), lit(False))


def ensure_min_parallelism(articles: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if the input has fewer files than the cluster has cores.

    Use only when the result does not depend on partitioning.
    """
    parallelism = articles.sparkSession.sparkContext.defaultParallelism
    return (
        articles.repartition(parallelism, "_id")
        if 0 < len(articles.inputFiles()) < parallelism
        else articles
    )
