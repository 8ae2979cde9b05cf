"""What the metric and scoring queries return, stated a second time in plain SQL for DuckDB.

The tests run these statements over the same tables and compare. The functions at the top give the common
table expressions that the statements of the other packages build on as well.
"""

from bylines.sources.schema import BYLINE_COLUMN


def listings_cte(table: str = "articles", prefix: str = "") -> str:
    """Defines ``digests``, ``listings`` and ``signatures`` for a table of articles."""
    return f"""
{prefix}digests AS (
    SELECT *,
           coalesce(published_time, crawl_time) AS time,
           coalesce(published_time, crawl_time) AT TIME ZONE 'UTC' AS utc,
           coalesce(len(links), 0)::INT AS sources,
           CASE WHEN regexp_full_match(replace(text, ',', ''), ' +') THEN 0
                ELSE len(string_split(rtrim(replace(text, ',', ''), ' '), ' ')) END::INT AS words
    FROM {table}),
{prefix}listings AS (SELECT *, unnest({BYLINE_COLUMN}) AS author FROM {prefix}digests),
{prefix}signatures AS (SELECT *, unnest(list_distinct({BYLINE_COLUMN})) AS author FROM {prefix}digests)"""


def scores_cte(
    listings: str = "listings", scope: str = "0", name: str = "scores"
) -> str:
    """Defines ``scores``: all stages of the trust score per writer, within each value of ``scope``."""
    return f"""
{name} AS (
    WITH totals AS (
        SELECT scope, author, count(*)::INT AS articles, avg(sources) AS avg_sources
        FROM (SELECT *, {scope} AS scope FROM {listings}) GROUP BY ALL),
    topped AS (SELECT *, max(articles) OVER (PARTITION BY scope) AS most FROM totals),
    staged AS (
        SELECT *,
               CASE WHEN avg_sources < 1 THEN 70 WHEN avg_sources < 2 THEN 85 ELSE 100 END::DOUBLE
                   AS after_sources,
               avg(CASE WHEN articles > 10 AND articles < most THEN articles END) OVER (PARTITION BY scope)
                   AS threshold
        FROM topped)
    SELECT *, CASE WHEN articles < threshold THEN after_sources - 10
                   WHEN articles > threshold THEN least(after_sources + 10, 100)
                   ELSE after_sources END AS score
    FROM staged)"""


def last_texts_cte(last_n: int) -> str:
    """Defines ``last_texts`` from ``listings``; ``age`` is 1 for a writer's newest."""
    return f"""
last_texts AS (
    SELECT author, utc::DATE::VARCHAR AS date, words,
           row_number() OVER (PARTITION BY author ORDER BY time DESC, _id DESC) AS age
    FROM listings WHERE time IS NOT NULL QUALIFY age <= {last_n})"""


def profiles_cte(table: str = "articles", last_n: int = 5) -> str:
    """Defines ``profiles``, with all eleven fields, for a table of articles."""
    return f"""{listings_cte(table)}, {scores_cte()}, {last_texts_cte(last_n)},
lengths AS (SELECT author, avg(words) AS mean FROM listings GROUP BY ALL),
weekdays AS (
    SELECT author, list({{day: day, count: n}} ORDER BY number) AS counts,
           list({{day: day, sentiment: tone}} ORDER BY number) AS tones
    FROM (SELECT author, isodow(utc) AS number, dayname(utc) AS day, count(*)::INT AS n,
                 avg(sentimens) AS tone
          FROM listings WHERE time IS NOT NULL GROUP BY ALL)
    GROUP BY ALL),
departments AS (
    SELECT author, list({{department: name, count: n}} ORDER BY name NULLS FIRST) AS counts,
           list({{department: name, sentiment: tone}} ORDER BY name NULLS FIRST) AS tones
    FROM (SELECT author, name, count(*)::INT AS n, avg(sentimens) AS tone
          FROM (SELECT author, sentimens, unnest(department) AS name FROM listings) GROUP BY ALL)
    GROUP BY ALL),
sites AS (
    SELECT author, map_from_entries(list((news_site, n) ORDER BY news_site)) AS counts
    FROM (SELECT author, news_site, count(*)::DOUBLE AS n
          FROM listings WHERE news_site IS NOT NULL GROUP BY ALL)
    GROUP BY ALL),
latest AS (
    SELECT author, list({{date: date, words: words}} ORDER BY age DESC) AS texts
    FROM last_texts GROUP BY ALL),
profiles AS (
    SELECT author AS _id, articles, lengths.mean AS averageWords, score,
           coalesce(weekdays.counts, []) AS daysPublished,
           coalesce(sites.counts, map()) AS perWebsite,
           coalesce(departments.counts, []) AS perDepartment,
           avg_sources AS avgAmountOfSources,
           coalesce(latest.texts, []) AS lastTexts,
           coalesce(departments.tones, []) AS sentimentPerDepartment,
           coalesce(weekdays.tones, []) AS sentimentPerDay
    FROM scores JOIN lengths USING (author)
         LEFT JOIN weekdays USING (author) LEFT JOIN departments USING (author)
         LEFT JOIN sites USING (author) LEFT JOIN latest USING (author))"""


# Defines ``changed_articles``: the collection with its change feed applied.
CHANGED_ARTICLES_CTE = f"""
changed_articles AS (
    SELECT _id, {BYLINE_COLUMN}, text, published_time, crawl_time, news_site, links, department, sentimens
    FROM (SELECT * FROM articles UNION ALL BY NAME SELECT * FROM article_changes)
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY change_id DESC NULLS LAST) = 1
            AND op IS DISTINCT FROM 'delete')"""

AUTHOR_PROFILES = f"WITH {profiles_cte()} SELECT * FROM profiles"

ARTICLE_CONTRIBUTIONS = f"""WITH {listings_cte()}
SELECT _id, (generate_subscripts({BYLINE_COLUMN}, 1) - 1)::INT AS position, unnest({BYLINE_COLUMN}) AS author, time,
       utc::DATE::VARCHAR AS date, dayname(utc) AS weekday, news_site, words, sources,
       coalesce(department, []) AS department, sentimens
FROM digests"""

ARTICLES_PER_AUTHOR = f"""WITH {listings_cte()}
SELECT author, count(*)::INT AS articles FROM listings GROUP BY ALL"""

AVG_WORDS_PER_AUTHOR = f"""WITH {listings_cte()}
SELECT author, avg(words) AS avg_words FROM listings GROUP BY ALL"""

AVG_SOURCES_PER_AUTHOR = f"""WITH {listings_cte()}
SELECT author, avg(sources) AS avg_sources FROM listings GROUP BY ALL"""

ARTICLES_PER_WEEKDAY = f"""WITH {listings_cte()}
SELECT author, isodow(utc)::INT AS day_number, dayname(utc) AS day, count(*)::INT AS articles
FROM listings WHERE time IS NOT NULL GROUP BY ALL"""

SENTIMENT_PER_WEEKDAY = f"""WITH {listings_cte()}
SELECT author, isodow(utc)::INT AS day_number, dayname(utc) AS day, avg(sentimens) AS avg_sentiment
FROM listings WHERE time IS NOT NULL GROUP BY ALL"""

ARTICLES_PER_DEPARTMENT = f"""WITH {listings_cte()}
SELECT author, department, count(*)::INT AS articles
FROM (SELECT author, unnest(department) AS department FROM listings) GROUP BY ALL"""

SENTIMENT_PER_DEPARTMENT = f"""WITH {listings_cte()}
SELECT author, department, avg(sentimens) AS avg_sentiment
FROM (SELECT author, sentimens, unnest(department) AS department FROM listings) GROUP BY ALL"""

ARTICLES_PER_WEBSITE = f"""WITH {listings_cte()}
SELECT author, news_site, count(*)::DOUBLE AS articles FROM listings GROUP BY ALL"""

LAST_TEXTS_PER_AUTHOR = f"""WITH {listings_cte()}, {last_texts_cte(5)}
SELECT author, row_number() OVER (PARTITION BY author ORDER BY age DESC)::INT AS position, date, words
FROM last_texts"""

TRUST_SCORE_JOB = f"""WITH {listings_cte()}, {scores_cte()}
SELECT author, articles, avg_sources, after_sources, threshold, score FROM scores"""

ADJUST_SCORES_BY_SOURCES = f"""WITH {listings_cte()}, {scores_cte()}
SELECT DISTINCT s.author, s.score AS start_score, avg_sources, s.score - (100 - after_sources) AS score
FROM start_scores s JOIN scores ON s.author IS NOT DISTINCT FROM scores.author"""

ADJUST_SCORES_BY_VOLUME = f"""WITH {listings_cte()}, {scores_cte()}
SELECT DISTINCT s.author, s.score AS start_score, articles, threshold,
       CASE WHEN articles < threshold THEN if(s.score - 10 < 0, 0, s.score - 10)
            WHEN articles > threshold THEN if(s.score + 10 > 100, 100, s.score + 10)
            ELSE s.score END AS score
FROM start_scores s JOIN scores ON s.author IS NOT DISTINCT FROM scores.author"""

AUTHOR_SCORECARDS = f"""WITH {listings_cte()}, {scores_cte()}
SELECT author, articles, avg(words) AS avg_words, avg_sources, avg(sentimens) AS avg_sentiment, score
FROM scores JOIN listings USING (author) GROUP BY ALL"""
