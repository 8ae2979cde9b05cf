"""What the batch jobs leave behind, stated a second time in plain SQL for DuckDB. The tests compare the two."""

from bylines.operators.duckdb_sql import (
    AUTHOR_PROFILES,
    CHANGED_ARTICLES_CTE,
    listings_cte,
    profiles_cte,
    scores_cte,
)
from bylines.sources.schema import BYLINE_COLUMN

# Defines ``export_lines``: every line of the export with its fields, and whether it is ``good``.
EXPORT_LINES_CTE = f"""
export_lines AS (
    SELECT line_id, file_name,
           doc ->> '/_id/$oid' AS _id,
           doc ->> '$.{BYLINE_COLUMN}[*]' AS {BYLINE_COLUMN},
           doc ->> '$.links[*]' AS links,
           doc ->> '/text' AS text,
           try_cast(doc ->> '/published_time/$date' AS TIMESTAMPTZ) AS published_time,
           try_cast(doc ->> '/crawl_time/$date' AS TIMESTAMPTZ) AS crawl_time,
           coalesce(json_type(doc, '/_id/$oid') = 'VARCHAR'
               AND list_has_all(['NULL', 'VARCHAR'], json_type(doc, ['/text', '/news_site']))
               AND list_has_all(['NULL', 'ARRAY'], json_type(doc, ['/{BYLINE_COLUMN}', '/links', '/department']))
               AND list_has_all(['NULL', 'VARCHAR'], list_concat(json_type(doc, '$.{BYLINE_COLUMN}[*]'),
                                json_type(doc, '$.links[*]'), json_type(doc, '$.department[*]')))
               AND coalesce(json_type(doc, '/sentimens'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
               AND ((doc ->> '/published_time') IS NULL OR published_time IS NOT NULL)
               AND ((doc ->> '/crawl_time') IS NULL OR crawl_time IS NOT NULL), false) AS good
    FROM (SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json END::JSON AS doc FROM article_dump))"""

AUTHOR_PROFILE_JOB = AUTHOR_PROFILES

AUTHOR_PROFILE_SELECTED_METRICS = f"""WITH {profiles_cte(last_n=20)}
SELECT _id, articles, perWebsite, lastTexts FROM profiles"""

AUTHOR_PROFILE_DOCUMENTED_LAYOUT = f"""
WITH archive AS (SELECT *, sentiments AS sentimens, []::VARCHAR[] AS department FROM archive_articles),
{profiles_cte("archive")}
SELECT _id, articles AS amountOfArticles, daysPublished AS amountOfArticlesPerDay,
       perDepartment AS amountOfArticlesPerDepartment, perWebsite AS amountOfArticlesPerWebsite,
       avgAmountOfSources AS averageAmountOfSources, averageWords, score, sentimentPerDay,
       sentimentPerDepartment, lastTexts AS wordCountOfLastTexts
FROM profiles"""

AUTHOR_PROFILE_UPSERT = f"""WITH {listings_cte()}, {scores_cte()}
SELECT coalesce(_id, author) AS _id, articles, avg_sources AS avgAmountOfSources,
       coalesce(fresh.score, stored.score) AS score, bio, verified, edited_at
FROM author_docs stored FULL JOIN (FROM scores WHERE author IS NOT NULL) fresh ON _id = author"""

AUTHOR_PROFILE_REPLACE = f"""WITH {listings_cte()}, {scores_cte()}
SELECT author AS _id, if(author IN (SELECT _id FROM author_docs), 'replaced', 'inserted') AS action,
       articles, score
FROM scores WHERE author IS NOT NULL
UNION ALL BY NAME
SELECT author_docs.*, 'kept' AS action FROM author_docs ANTI JOIN scores ON _id = author"""

AUTHOR_PROFILE_FROM_DUMP = f"""WITH {EXPORT_LINES_CTE},
exported AS (FROM export_lines WHERE good QUALIFY line_id = max(line_id) OVER (PARTITION BY _id)),
{listings_cte("exported")}, {scores_cte()}
SELECT author AS _id, articles, avg_sources AS avgAmountOfSources, score
FROM scores WHERE author IS NOT NULL"""

AUTHOR_PROFILE_INCREMENTAL_REFRESH = f"""WITH {CHANGED_ARTICLES_CTE}, {profiles_cte("changed_articles")}
SELECT _id, articles, avgAmountOfSources, perWebsite, score FROM profiles"""

_SOURCE_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{table}' AS source, column_name, column_type, filled, (SELECT count(*) FROM {table}) AS total
    FROM (DESCRIBE {table})
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE filled)
    USING (column_name)""" for table in ("articles", "archive_articles", "author_docs"))

SOURCE_SCHEMA_CHECK = f"""
WITH found AS ({_SOURCE_COLUMNS}),
required(column_name, pattern) AS (
    VALUES ('{BYLINE_COLUMN}', 'VARCHAR[]'), ('text', 'VARCHAR'), ('published_time', 'TIMESTAMP%'),
           ('crawl_time', 'TIMESTAMP%'), ('news_site', 'VARCHAR'), ('links', 'VARCHAR[]'),
           ('department', 'VARCHAR[]'), ('sentimens', 'DOUBLE')),
checked AS (
    SELECT source, column_name, source_rows, filled,
           CASE WHEN column_type IS NULL THEN 'missing' WHEN column_type LIKE pattern THEN 'ok'
                ELSE 'wrong_type' END AS status
    FROM (SELECT source, source_rows, unnest((SELECT list(column_name) FROM required)) AS column_name
          FROM (SELECT DISTINCT source, total AS source_rows FROM found))
    JOIN required USING (column_name) LEFT JOIN found USING (source, column_name))
SELECT source, column_name, status, source_rows, if(status = 'ok', source_rows - filled, NULL) AS null_rows,
       source_rows > 0 AND bool_and(status = 'ok') OVER (PARTITION BY source) AS accepted
FROM checked"""

ARTICLE_ROW_VALIDATION = f"""
SELECT _id, news_site,
       list_filter([if({BYLINE_COLUMN} IS NULL, '{BYLINE_COLUMN}', NULL), if(text IS NULL, 'text', NULL),
                    if(coalesce(published_time, crawl_time) IS NULL, 'time', NULL),
                    if(links IS NULL, 'links', NULL), if(department IS NULL, 'department', NULL),
                    if(sentimens IS NULL, 'sentimens', NULL)], lambda reason: reason IS NOT NULL) AS reasons
FROM articles WHERE len(reasons) > 0"""

MONTHLY_AUTHOR_METRICS_BACKFILL = f"""WITH {listings_cte()}
SELECT date_trunc('month', utc)::DATE AS month, author, count(*)::INT AS articles, avg(words) AS avg_words,
       avg(sources) AS avg_sources, avg(sentimens) AS avg_sentiment
FROM listings WHERE author IS NOT NULL GROUP BY ALL"""

AUTHOR_PROFILE_EXISTING_TARGET = f"""
SELECT _id, articles, avgAmountOfSources, perWebsite, score
FROM (SELECT *, 1 AS run FROM ({AUTHOR_PROFILES})
      UNION ALL BY NAME SELECT *, 2 AS run FROM ({AUTHOR_PROFILE_INCREMENTAL_REFRESH}))
QUALIFY run = max(run) OVER (PARTITION BY _id)"""

AUTHOR_CORRECTION_RECORD = f"""
WITH steps AS (
    SELECT _id, op, coalesce({BYLINE_COLUMN}, []) AS names, text, coalesce(links, []) AS links,
           lag(if(op = 'delete', NULL, {BYLINE_COLUMN})) OVER history AS old_names,
           lag(text) OVER history AS old_text, lag(links) OVER history AS old_links
    FROM (FROM articles UNION ALL BY NAME SELECT DISTINCT ON (change_id) * FROM article_changes)
    WINDOW history AS (PARTITION BY _id ORDER BY change_id NULLS FIRST))
SELECT author, count(DISTINCT _id) AS changed_articles,
       count(*) FILTER (op = 'delete') AS withdrawals, count(*) FILTER (op <> 'delete') AS edits,
       count(*) FILTER (op <> 'delete' AND text IS DISTINCT FROM old_text) AS rewrites,
       count(*) FILTER (op <> 'delete' AND NOT list_has_all(links, old_links)) AS source_losses,
       count(*) FILTER (op <> 'delete' AND NOT list_contains(names, author)) AS name_losses
FROM (SELECT *, unnest(list_distinct(old_names)) AS author FROM steps) GROUP BY author"""
