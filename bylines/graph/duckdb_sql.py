"""What the exact network jobs return, stated a second time in plain SQL for DuckDB. The tests compare the two."""

from bylines.operators.duckdb_sql import listings_cte

COAUTHOR_PAIRS = f"""WITH {listings_cte()},
counted AS (SELECT _id, author, time, count(*) OVER (PARTITION BY author) AS total FROM signatures)
SELECT a.author AS author_a, b.author AS author_b, count(*) AS shared,
       count(*) / (max(a.total) + max(b.total) - count(*)) AS overlap, max(a.time) AS last_time
FROM counted a JOIN counted b ON a._id = b._id AND a.author < b.author GROUP BY ALL"""

COAUTHOR_COMPONENTS = f"""WITH RECURSIVE {listings_cte()},
ties AS (SELECT DISTINCT a.author, b.author AS partner FROM signatures a JOIN signatures b USING (_id)),
reached(author, origin) AS (
    SELECT author, author FROM ties GROUP BY author HAVING author = min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN ties USING (author) WHERE origin < partner)
SELECT author, min(origin) AS network, count(*) OVER (PARTITION BY min(origin)) AS members
FROM reached GROUP BY author"""

SOURCE_CHAIN_DEPTH = """
WITH RECURSIVE links AS (SELECT _id, unnest(links) AS link FROM articles),
citations AS (SELECT links._id, articles._id AS cited FROM links JOIN articles ON link = long_url),
depths(_id, depth) USING KEY (_id) AS (
    SELECT DISTINCT links._id, 0 FROM links ANTI JOIN articles ON link = long_url
    WHERE regexp_matches(link, '^https?://', 'i')
    UNION ALL
    SELECT DISTINCT citations._id, depth + 1 FROM depths JOIN citations ON cited = depths._id
    WHERE citations._id NOT IN (SELECT _id FROM recurring.depths))
SELECT _id, depth FROM articles LEFT JOIN depths USING (_id)"""
