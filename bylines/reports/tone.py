"""A writer's sentiment set against everybody else's on the same subject."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from bylines.functions import distinct_values, lower_case_values
from bylines.operators.listings import per_signature
from bylines.operators.skew import Lookup
from bylines.sources.schema import BYLINE
from bylines.workspace import Workspace

# Taking a writer's sum out of the total would lose small values beside a huge one, and all beside a non-finite one.
# So sums are kept apart by the values' magnitude, with a negative number for each non-finite kind.
_MAGNITUDE = """CASE WHEN isnan(sentimens) THEN -2
    WHEN abs(sentimens) = double('Infinity') THEN int(sign(sentimens)) - 2
    ELSE int(log2(greatest(abs(sentimens), 1)) / 10) END AS magnitude"""
_OTHERS_TONE = """aggregate(map_values(map_zip_with(overall_parts, parts, (magnitude, overall, own) -> CASE
    WHEN overall.articles = own.articles THEN 0 WHEN own IS NULL OR magnitude < 0 THEN overall.tone
    ELSE overall.tone - own.tone END)), 0D, (total, part) -> total + part)"""


def sentiment_bias(articles: DataFrame) -> DataFrame:
    """Each writer's mean sentiment in a department, less that of the department's other articles."""
    compared = _own_and_overall(
        articles, distinct_values("department"), at_least=1
    ).selectExpr(
        "author",
        "subject AS department",
        "articles",
        "tone / articles AS own_sentiment",
        f"try_divide({_OTHERS_TONE}, overall_articles - articles) AS others_sentiment",
    )
    return compared.withColumn("bias", col("own_sentiment") - col("others_sentiment"))


def entity_sentiment(articles: DataFrame, at_least: int = 2) -> DataFrame:
    """Each writer's mean sentiment on the entities they cover repeatedly, beside that of all coverage."""
    return _own_and_overall(
        articles, lower_case_values("entities"), at_least
    ).selectExpr(
        "author",
        "subject AS entity",
        "articles",
        "tone / articles AS avg_sentiment",
        "overall_articles AS entity_articles",
        "overall_tone / overall_articles AS entity_sentiment",
    )


def _own_and_overall(articles: DataFrame, subjects: Column, at_least: int) -> DataFrame:
    """Count and sentiment sum per writer and subject, beside those of all rated articles on the subject."""
    rated = articles.filter("sentimens IS NOT NULL")
    covered = rated.select(
        BYLINE, "sentimens", expr(_MAGNITUDE), explode(subjects).alias("subject")
    )
    own = _sums(per_signature(covered), "author", "subject").filter(
        f"articles >= {at_least}"
    )

    workspace = Workspace(articles.sparkSession, "tone")
    overall = Lookup(
        workspace, _sums(covered, "subject"), "subject", matches="articles"
    )
    renamed = (f"{name} AS overall_{name}" for name in ("articles", "tone", "parts"))
    return overall.attach(own, *renamed, spread_by="author")


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    parts = rows.groupBy(*keys, "magnitude").agg(
        count("*").alias("articles"), F.sum("sentimens").alias("tone")
    )
    by_magnitude = expr(
        "map_from_entries(collect_list((magnitude, struct(articles, tone)))) AS parts"
    )
    return parts.groupBy(*keys).agg(
        F.sum("articles").alias("articles"), F.sum("tone").alias("tone"), by_magnitude
    )
