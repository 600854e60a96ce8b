"""Reference SQL for the validation rules and maintenance queries."""

from rackrank.queries.common_sql import ARTICLE_SUMMARY
from rackrank.sources.deliveries import ARTICLES_FEED

IS_HASH = "regexp_full_match(customer_id, '[0-9a-fA-F]{64}')"
UNSIGNED_KEY = f"CAST(CAST(if({IS_HASH}, '0x' || right(customer_id, 16), NULL) AS UBIGINT) AS HUGEINT)"
SIGNED_KEY = f"CAST(({UNSIGNED_KEY} + {2**63}) % {2**64} - {2**63} AS BIGINT)"
CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",\\r\\n]*)'
CSV_RECORD_PATTERN = ",".join([CSV_FIELD_PATTERN] * 7)


def _is_number(column: str) -> str:
    format_check = (
        f"regexp_full_match({column}, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?')"
    )
    return f"(coalesce({column}, '') = '' OR {format_check} AND isfinite(TRY_CAST({column} AS FLOAT)))"


def _csv_field(position: int, name: str) -> str:
    field = f"regexp_extract(csv_record, '^{CSV_RECORD_PATTERN}$', {position})"
    return f"""nullif(if({field} LIKE '"%', replace(({field})[2:-2], '""', '"'), {field}), '') AS {name}"""


ACCEPTED_PURCHASES = f"""
SELECT TRY_CAST(t_dat AS DATE) AS t_dat, {SIGNED_KEY} AS customer_id, TRY_CAST(article_id AS INT) AS article_id,
    TRY_CAST(price AS FLOAT) AS price, TRY_CAST(sales_channel_id AS TINYINT) AS sales_channel_id, source_file
FROM raw_purchases r
WHERE regexp_full_match(r.t_dat, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND year(TRY_CAST(r.t_dat AS DATE)) > 0
    AND {IS_HASH} AND {_is_number("r.price")}
    AND regexp_full_match(r.article_id, '[0-9]{{1,10}}') AND TRY_CAST(r.article_id AS INT) IS NOT NULL
    AND (coalesce(r.sales_channel_id, '') = ''
        OR regexp_full_match(r.sales_channel_id, '-?[0-9]+') AND TRY_CAST(r.sales_channel_id AS TINYINT) IS NOT NULL)"""

ACCEPTED_CUSTOMERS = f"""
SELECT {SIGNED_KEY} AS customer_id, TRY_CAST(age AS FLOAT) AS age, nullif(member_status, '') AS member_status,
    nullif(newsletter, '') AS newsletter, nullif(postal_hash, '') AS postal_hash
FROM raw_customers r WHERE {IS_HASH} AND {_is_number("r.age")}
QUALIFY count(*) OVER (PARTITION BY lower(right(r.customer_id, 16))) = 1"""

ACCEPTED_POPULATION = f"""
SELECT {SIGNED_KEY} AS customer_id, nullif(prediction, '') AS prediction, r.customer_id AS listed_id
FROM raw_submission r WHERE {IS_HASH} QUALIFY count(*) OVER (PARTITION BY lower(right(r.customer_id, 16))) = 1"""

INGEST_ARTICLES = f"""
SELECT * REPLACE (TRY_CAST(article_id AS INT) AS article_id)
FROM (
    SELECT {", ".join(_csv_field(position, name) for position, name in enumerate(ARTICLES_FEED.record_layout, 1))}
    FROM raw_articles WHERE regexp_full_match(csv_record, '{CSV_RECORD_PATTERN}')) r
WHERE regexp_full_match(r.article_id, '[0-9]{{1,10}}') AND TRY_CAST(r.article_id AS INT) IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY TRY_CAST(r.article_id AS INT)) = 1"""

COMPACT_IDS = f"""
WITH hashes AS (
    SELECT DISTINCT lower(customer_id) AS customer_id
    FROM (SELECT customer_id FROM raw_purchases UNION SELECT customer_id FROM raw_customers
        UNION SELECT customer_id FROM raw_submission)
    WHERE {IS_HASH})
SELECT h.customer_id AS hex_id, {SIGNED_KEY} AS customer_id, CAST({UNSIGNED_KEY} AS DECIMAL(20, 0)) AS unsigned_id,
    count(*) OVER (PARTITION BY right(h.customer_id, 16)) > 1 AS collides
FROM hashes h"""

APPENDED_LOG_CTE = f"""
grown AS (
    SELECT *, CAST(floor((t_dat - (SELECT min(t_dat) FROM purchases)) / 7) AS INT) AS week
    FROM (SELECT * FROM purchases UNION ALL BY NAME ({ACCEPTED_PURCHASES})))"""

APPEND_TRANSACTIONS = f"""WITH {APPENDED_LOG_CTE}
SELECT week, count(*) - count(source_file) AS rows_before, count(source_file) AS rows_added, count(*) AS rows_after,
    count(DISTINCT customer_id) AS buyers
FROM grown GROUP BY week"""

REFRESH_ARTICLE_FEATURES = f"""WITH {APPENDED_LOG_CTE},
history AS (SELECT *, (SELECT max(week) FROM grown) - week AS idle FROM grown) {ARTICLE_SUMMARY}"""

UPSERT_CUSTOMERS = f"""WITH delivered AS ({ACCEPTED_CUSTOMERS})
SELECT *, 'unchanged' AS outcome FROM customers ANTI JOIN delivered USING (customer_id)
UNION ALL
SELECT *, CASE
    WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'inserted'
    WHEN customer_id IN (SELECT customer_id FROM (FROM delivered EXCEPT FROM customers)) THEN 'updated'
    ELSE 'unchanged' END
FROM delivered"""

SELECT_ARTICLE_ATTRIBUTES = (
    "SELECT article_id, product_type_name, department_name, colour_group_name"
)

UPSERT_ARTICLES = f"""WITH delivered AS ({INGEST_ARTICLES})
SELECT *, 'unchanged' AS outcome FROM articles ANTI JOIN delivered USING (article_id)
UNION ALL
SELECT *, CASE
    WHEN article_id NOT IN (SELECT article_id FROM articles) THEN 'inserted'
    WHEN article_id IN (SELECT article_id FROM ({SELECT_ARTICLE_ATTRIBUTES} FROM delivered EXCEPT {SELECT_ARTICLE_ATTRIBUTES} FROM articles))
        THEN 'regrouped'
    WHEN article_id IN (SELECT article_id FROM (FROM delivered EXCEPT FROM articles)) THEN 'updated'
    ELSE 'unchanged' END
FROM delivered"""
