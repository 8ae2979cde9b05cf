"""DuckDB batch queries that the tests use as a reference for the streaming jobs' final results."""

from bylines.operators.duckdb_sql import (
    AUTHOR_PROFILES,
    CHANGED_ARTICLES_CTE,
    listings_cte,
    scores_cte,
)
from bylines.plans.duckdb_sql import EXPORT_LINES_CTE

STREAM_AUTHOR_PROFILES = AUTHOR_PROFILES

STREAM_CHANGE_FEED_METRICS = f"""WITH {CHANGED_ARTICLES_CTE}, {listings_cte("changed_articles")}
SELECT author, count(*)::INT AS articles, avg(words) AS avg_words, avg(sources) AS avg_sources,
       avg(sentimens) AS avg_sentiment, max(time) AS last_time
FROM listings WHERE author IS NOT NULL GROUP BY ALL"""

STREAM_DUMP_INGEST = f"""WITH {EXPORT_LINES_CTE}
SELECT file_name, count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good) AS bad_lines,
       count(DISTINCT _id) FILTER (good) AS documents, max(crawl_time) FILTER (good) AS last_crawl_time
FROM export_lines GROUP BY ALL"""

STREAM_DAILY_DEPARTMENT_SENTIMENT = f"""WITH {listings_cte()}
SELECT day, department, count(*) AS articles, avg(sentimens) AS avg_sentiment
FROM (SELECT utc::DATE AS day, unnest(department) AS department, sentimens FROM digests)
WHERE day IS NOT NULL GROUP BY ALL"""

STREAM_SLIDING_AUTHOR_ACTIVITY = f"""WITH {listings_cte()}
SELECT author, (monday - to_weeks(back)) AT TIME ZONE 'UTC' AS period_start, count(*) AS articles,
       avg(sources) AS avg_sources,
       CASE WHEN avg(sources) < 1 THEN 30 WHEN avg(sources) < 2 THEN 15 ELSE 0 END AS penalty
FROM (SELECT author, sources, date_trunc('week', utc)::TIMESTAMP AS monday, unnest([0, 1, 2, 3]) AS back
      FROM listings WHERE author IS NOT NULL AND time IS NOT NULL)
GROUP BY ALL"""

STREAM_AUTHOR_BURSTS = f"""WITH {listings_cte()},
gaps AS (
    SELECT author, time, utc - lag(utc) OVER (PARTITION BY author ORDER BY time) AS gap
    FROM signatures WHERE time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 MINUTES) OVER (PARTITION BY author ORDER BY time) AS burst
    FROM gaps)
SELECT author, min(time) AS first_time, max(time) AS last_time, count(*) AS articles
FROM numbered GROUP BY author, burst HAVING count(*) >= 2"""

STREAM_LOW_TRUST_ALERTS = f"""WITH {listings_cte()}, {scores_cte()}, {listings_cte("article_changes", "new_")}
SELECT DISTINCT change_id, author, _id, score
FROM new_signatures LEFT JOIN scores USING (author)
WHERE op = 'insert' AND (score IS NULL OR score <= 75)"""
