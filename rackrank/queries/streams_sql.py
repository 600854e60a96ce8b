"""Reference SQL for the final output of the streaming jobs."""

from rackrank.queries.common_sql import (
    CUSTOMER_SUMMARY,
    LIST_ENTRY_CTES,
    FULL_HISTORY_CTES,
    PARTNER_CTES,
    SPLIT_CTES,
    WEEKS_CTE,
)
from rackrank.queries.maintenance_sql import ACCEPTED_PURCHASES

STREAM_INGEST = f"""
WITH delivered AS (SELECT source_file, count(*) AS total FROM raw_purchases GROUP BY ALL)
SELECT source_file, count(t_dat) AS accepted, total - count(t_dat) AS rejected, min(t_dat) AS first_day,
    max(t_dat) AS last_day
FROM delivered LEFT JOIN ({ACCEPTED_PURCHASES}) USING (source_file) GROUP BY source_file, total"""

STREAM_BESTSELLERS = f"""WITH {WEEKS_CTE}
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY count(*) DESC, article_id) AS INT) AS rank,
    article_id, count(*) AS purchases
FROM (SELECT article_id, unnest([week, week + 1]) AS week FROM log) WHERE week IN (SELECT week FROM log)
GROUP BY week, article_id QUALIFY rank <= 100"""

STREAM_CUSTOMER_FEATURES = f"WITH {FULL_HISTORY_CTES} {CUSTOMER_SUMMARY}"

STREAM_TOP_PARTNERS = (
    f"WITH {FULL_HISTORY_CTES},{PARTNER_CTES} SELECT * FROM partners WHERE rank <= 12"
)

STREAM_SUGGESTIONS = f"""WITH {SPLIT_CTES},{PARTNER_CTES}
SELECT customer_id, partner AS article_id, count(DISTINCT seed) AS seed_count, min(t_dat) AS first_day
FROM log JOIN partners ON log.article_id = seed WHERE rank <= 12 AND week = (SELECT valid_week FROM held)
GROUP BY customer_id, partner"""

STREAM_LIVE_MAP = f"""WITH {SPLIT_CTES},{LIST_ENTRY_CTES},
live AS (SELECT * FROM log WHERE week = (SELECT valid_week FROM held)),
so_far AS (
    SELECT DISTINCT days.t_dat, customer_id, article_id
    FROM (SELECT DISTINCT t_dat FROM live) days JOIN live ON live.t_dat <= days.t_dat),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY t_dat, customer_id ORDER BY place NULLS LAST) AS hit_no
    FROM so_far LEFT JOIN (FROM first_places WHERE place <= 12) USING (customer_id, article_id)),
scores AS (
    SELECT t_dat, coalesce(sum(hit_no / place), 0) / least(count(*), 12) AS ap FROM placed GROUP BY t_dat, customer_id)
SELECT t_dat, count(*) AS buyers, avg(ap) AS map_at_12 FROM scores GROUP BY t_dat"""
