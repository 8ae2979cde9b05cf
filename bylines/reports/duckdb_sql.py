"""What the exact reports return, stated a second time in plain SQL for DuckDB. The tests compare the two."""

from bylines.operators.duckdb_sql import CHANGED_ARTICLES_CTE, listings_cte, scores_cte
from bylines.sources.schema import BYLINE_COLUMN

TRUST_SCORE_PER_SITE = f"""WITH {listings_cte()}, {scores_cte(scope="news_site")}
SELECT scope AS news_site, author, articles, avg_sources, threshold, score FROM scores"""

TRUST_SCORE_HISTORY = f"""
WITH crawled AS (SELECT *, date_trunc('month', crawl_time AT TIME ZONE 'UTC')::DATE AS since FROM articles),
{listings_cte("crawled")},
months AS (SELECT DISTINCT since AS month FROM crawled),
known AS (SELECT month, author, sources FROM listings JOIN months ON since <= month),
{scores_cte("known", scope="month")}
SELECT scope AS month, author, articles, threshold, score FROM scores WHERE author IS NOT NULL"""

RELATIVE_SOURCE_SCORE = f"""WITH {listings_cte()}, {scores_cte()},
placed AS (SELECT author, avg_sources, cume_dist() OVER (ORDER BY avg_sources) AS share FROM scores)
SELECT *, CASE WHEN avg_sources < low_limit THEN 70 WHEN avg_sources < high_limit THEN 85 ELSE 100 END::DOUBLE
          AS score
FROM (SELECT author, avg_sources, (SELECT min(avg_sources) FROM placed WHERE share >= 0.25) AS low_limit,
             (SELECT min(avg_sources) FROM placed WHERE share >= 0.5) AS high_limit
      FROM placed)"""

_HOST_PATTERN = r"'^https?://(?:www\.)?([^/?#:]*)'"

OUTSIDE_SOURCE_SCORE = f"""WITH {listings_cte()},
hosts AS (
    SELECT _id, regexp_extract(lower(unnest(links)), {_HOST_PATTERN}, 1) AS host,
           regexp_extract(lower(long_url), {_HOST_PATTERN}, 1) AS own
    FROM articles),
outside AS (
    SELECT _id, count(DISTINCT host) AS hosts
    FROM hosts WHERE host <> '' AND host IS DISTINCT FROM own GROUP BY ALL)
SELECT *, CASE WHEN avg_outside < 1 THEN 70 WHEN avg_outside < 2 THEN 85 ELSE 100 END::DOUBLE AS score
FROM (SELECT author, avg(sources) AS avg_links, avg(coalesce(hosts, 0)) AS avg_outside
      FROM listings LEFT JOIN outside USING (_id) WHERE author IS NOT NULL GROUP BY ALL)"""

ARTICLE_TRUST = f"""WITH {listings_cte()}, {scores_cte()}
SELECT _id, count(author)::INT AS signed_by, min(score) AS min_score, avg(score) AS mean_score
FROM articles LEFT JOIN signatures USING (_id) LEFT JOIN scores USING (author) GROUP BY ALL"""

SITE_TRUST_DISTRIBUTION = f"""WITH {listings_cte()}, {scores_cte()}
SELECT news_site, score, count(DISTINCT author) AS writers, count(*) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY news_site) AS share
FROM listings JOIN scores USING (author) GROUP BY news_site, score"""

SCORE_CHANGE_REPORT = f"""WITH {listings_cte()}, {scores_cte(name="earlier")}, {CHANGED_ARTICLES_CTE},
{listings_cte("changed_articles", "new_")}, {scores_cte("new_listings", name="later")}
SELECT author,
       CASE WHEN earlier.score IS NULL THEN 'added' WHEN later.score IS NULL THEN 'removed'
            WHEN later.score > earlier.score THEN 'raised' ELSE 'lowered' END AS change,
       coalesce(earlier.articles, 0) AS old_articles, coalesce(later.articles, 0) AS new_articles,
       earlier.score AS old_score, later.score AS new_score
FROM earlier FULL JOIN later USING (author)
WHERE author IS NOT NULL AND earlier.score IS DISTINCT FROM later.score"""

TRUST_SCORE_APPROVAL = f"""WITH {listings_cte()}, {scores_cte()}
SELECT score, count(*) AS writers, count(share) AS reviewed, avg(share) AS approval
FROM (SELECT score, (SELECT avg(trusted::INT) FROM trust_reviews r WHERE r.author = scores.author) AS share
      FROM scores WHERE author IS NOT NULL)
GROUP BY ALL"""

AUTHOR_SELF_CITATIONS = f"""WITH {listings_cte()},
counted AS (
    SELECT author, coalesce(list_distinct(links), []) AS cited, list(long_url) OVER (PARTITION BY author) AS signed
    FROM signatures)
SELECT *, own_links / nullif(links, 0) AS own_share
FROM (SELECT author, sum(len(cited))::BIGINT AS links, sum(len(list_intersect(cited, signed)))::BIGINT AS own_links
      FROM counted GROUP BY ALL)"""

AUTHOR_METRICS_ACROSS_COLLECTIONS = f"""
WITH together AS (
    SELECT *, false AS archived FROM articles
    UNION ALL BY NAME
    SELECT *, sentiments AS sentimens, true AS archived FROM archive_articles ANTI JOIN articles USING (_id)),
{listings_cte("together")}
SELECT author, count(*)::INT AS articles, (count(*) FILTER (archived))::INT AS from_archive,
       avg(sources) AS avg_sources, avg(sentimens) AS avg_sentiment, min(time) AS first_time,
       max(time) AS last_time
FROM listings WHERE author IS NOT NULL GROUP BY ALL"""

AUTHOR_METRICS_WITHOUT_RECRAWLS = f"""
WITH kept AS (
    FROM articles
    QUALIFY long_url IS NULL
            OR row_number() OVER (PARTITION BY long_url ORDER BY crawl_time DESC NULLS LAST, _id DESC) = 1),
{listings_cte("kept")}, {scores_cte()}
SELECT author, articles, avg_sources, score FROM scores WHERE author IS NOT NULL"""

BYLINE_VARIANTS = rf"""WITH {listings_cte()},
spellings AS (
    SELECT author AS spelling, count(*) AS listings,
           trim(regexp_replace(lower(nfc_normalize(author)), '[\pZ\x09-\x0D\x85]+', ' ', 'g'), ' ') AS folded
    FROM listings WHERE author IS NOT NULL GROUP BY author)
SELECT spelling, folded,
       first_value(spelling) OVER (PARTITION BY folded ORDER BY listings DESC, spelling) AS canonical,
       listings, sum(listings) OVER (PARTITION BY folded)::BIGINT AS group_listings
FROM spellings"""

CRAWL_DELAY_PER_SITE = """
SELECT news_site, count(*) AS articles,
       count(*) FILTER (published IS NULL AND crawled IS NOT NULL) AS fallbacks,
       count(*) FILTER (published IS NULL AND crawled IS NULL) AS timeless,
       count(*) FILTER (isodow(published) <> isodow(crawled)) AS other_weekday,
       median(delay) AS median_delay, max(delay) AS max_delay
FROM (SELECT news_site, published_time AT TIME ZONE 'UTC' AS published,
             crawl_time AT TIME ZONE 'UTC' AS crawled,
             (epoch_us(crawl_time) - epoch_us(published_time)) / 1e6 AS delay
      FROM articles)
GROUP BY ALL"""

SITE_DEPARTMENT_TOTALS = f"""WITH {listings_cte()},
filed AS (SELECT _id, news_site, unnest(list_distinct(department)) AS department FROM articles),
members AS (
    SELECT 'site_department' AS level, _id, news_site, department FROM filed
    UNION ALL SELECT 'department', _id, NULL, department FROM filed
    UNION ALL SELECT 'site', _id, news_site, NULL FROM articles
    UNION ALL SELECT 'all', _id, NULL, NULL FROM articles)
SELECT level, members.news_site, members.department, count(*) AS articles,
       len(list_distinct(flatten(list(coalesce({BYLINE_COLUMN}, []))))) AS writers,
       avg(words) AS avg_words, avg(sources) AS avg_sources, avg(sentimens) AS avg_sentiment
FROM members JOIN digests USING (_id) GROUP BY ALL"""

AUTHOR_SENTIMENT_BIAS = f"""
WITH filed AS (
    SELECT list_distinct({BYLINE_COLUMN}) AS names, unnest(list_distinct(department)) AS department, sentimens
    FROM articles WHERE sentimens IS NOT NULL),
overall AS (SELECT department, count(*) AS all_articles, sum(sentimens) AS all_tone FROM filed GROUP BY ALL),
own AS (
    SELECT author, department, count(*) AS articles, sum(sentimens) AS tone
    FROM (SELECT *, unnest(names) AS author FROM filed) GROUP BY ALL)
SELECT author, department, articles, tone / articles AS own_sentiment,
       (all_tone - tone) / nullif(all_articles - articles, 0) AS others_sentiment,
       own_sentiment - others_sentiment AS bias
FROM own JOIN overall USING (department)"""

AUTHOR_ENTITY_SENTIMENT = f"""WITH {listings_cte()},
named AS (
    SELECT DISTINCT _id, sentimens, lower(unnest(entities)) AS entity
    FROM articles WHERE sentimens IS NOT NULL),
overall AS (
    SELECT entity, count(*) AS entity_articles, avg(sentimens) AS entity_sentiment FROM named GROUP BY ALL)
SELECT author, entity, count(*) AS articles, avg(named.sentimens) AS avg_sentiment, entity_articles,
       entity_sentiment
FROM named JOIN signatures USING (_id) JOIN overall USING (entity) GROUP BY ALL HAVING count(*) >= 2"""

AUTHOR_ROLLING_ACTIVITY = f"""WITH {listings_cte()},
dated AS (SELECT author, utc::DATE AS day, sources, sentimens FROM listings)
SELECT days.author, days.day, count(*) FILTER (dated.day = days.day) AS articles, count(*) AS articles_28d,
       avg(sources) AS avg_sources_28d, avg(sentimens) AS avg_sentiment_28d
FROM (SELECT DISTINCT author, day FROM dated) days
JOIN dated ON dated.author = days.author AND dated.day BETWEEN days.day - 27 AND days.day
GROUP BY days.author, days.day"""

AUTHOR_PUBLISHING_CADENCE = f"""WITH {listings_cte()},
days AS (SELECT DISTINCT author, utc::DATE AS day FROM signatures WHERE time IS NOT NULL),
pauses AS (SELECT *, day - lag(day) OVER (PARTITION BY author ORDER BY day) - 1 AS pause FROM days),
streaks AS (
    SELECT *, max(if(pause = 0, NULL, day)) OVER (PARTITION BY author ORDER BY day) AS since FROM pauses)
SELECT author, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS active_days,
       max(day - since + 1)::INT AS longest_streak, max(pause)::INT AS longest_pause
FROM streaks GROUP BY ALL"""

AUTHOR_SITE_MOVES = f"""WITH {listings_cte()},
counts AS (
    SELECT author, date_trunc('month', utc)::DATE AS month, news_site, count(*) AS n
    FROM listings WHERE author IS NOT NULL AND time IS NOT NULL AND news_site IS NOT NULL GROUP BY ALL),
mains AS (SELECT author, month, first(news_site ORDER BY n DESC, news_site) AS site FROM counts GROUP BY ALL)
SELECT author, month, lag(month) OVER months AS previous_month, lag(site) OVER months AS from_site,
       site AS to_site
FROM mains WINDOW months AS (PARTITION BY author ORDER BY month) QUALIFY from_site <> to_site"""

UNUSUAL_ARTICLE_LENGTHS = f"""WITH {listings_cte()},
centred AS (
    SELECT author, _id, words, median(words) OVER (PARTITION BY author) AS median_words
    FROM signatures WHERE text IS NOT NULL QUALIFY count(*) OVER (PARTITION BY author) > 10)
SELECT *, median(abs(words - median_words)) OVER (PARTITION BY author) AS spread
FROM centred QUALIFY abs(words - median_words) > 5 * spread"""

AUTHOR_SIGNATURE_KEYWORDS = f"""WITH {listings_cte()},
usage AS (
    SELECT author, term, count(DISTINCT _id) AS articles
    FROM (SELECT author, _id, lower(unnest(list_concat(keywords, keywords_extracted))) AS term
          FROM signatures)
    WHERE term IS NOT NULL GROUP BY ALL),
weighted AS (
    SELECT *, articles * ln((SELECT count(DISTINCT author) FROM usage) / count(*) OVER (PARTITION BY term))
              AS weight
    FROM usage)
SELECT author, row_number() OVER (PARTITION BY author ORDER BY round(weight, 9) DESC, term)::INT AS place,
       term, articles, weight
FROM weighted QUALIFY place <= 5"""
