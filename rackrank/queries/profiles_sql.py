"""Reference SQL for the profiling queries."""

from rackrank.queries.common_sql import SPLIT_CTES, WEEKS_CTE

AGE_BAND = """CASE WHEN age < 25 THEN 'under_25' WHEN age < 35 THEN '25_34' WHEN age < 45 THEN '35_44'
    WHEN age < 55 THEN '45_54' WHEN age >= 55 THEN '55_plus' ELSE 'unknown' END AS age_band"""

REPEAT_RATE = """
SELECT count(*) AS purchases, count(*) FILTER (is_repeat) AS repeats, avg(CAST(is_repeat AS INT)) AS rate
FROM (SELECT t_dat > min(t_dat) OVER (PARTITION BY customer_id, article_id) AS is_repeat FROM purchases)"""

REPURCHASE_GAPS = """
WITH gaps AS (
    SELECT CAST((t_dat - lag(t_dat) OVER (PARTITION BY customer_id, article_id ORDER BY t_dat)) // 7 AS INT)
        AS gap_weeks
    FROM (SELECT DISTINCT customer_id, article_id, t_dat FROM purchases))
SELECT gap_weeks, count(*) AS repurchases,
    sum(count(*)) OVER (ORDER BY gap_weeks) / sum(count(*)) OVER () AS cumulative_share
FROM gaps WHERE gap_weeks IS NOT NULL GROUP BY gap_weeks"""

WEEKLY_PROFILE = f"""WITH {WEEKS_CTE},
marked AS (
    SELECT *, week = min(week) OVER (PARTITION BY customer_id) AS new_buyer,
        week = min(week) OVER (PARTITION BY article_id) AS new_article
    FROM log)
SELECT week, CAST(count(DISTINCT t_dat) AS INT) AS active_days, count(*) AS purchases,
    count(DISTINCT customer_id) AS buyers, count(DISTINCT article_id) AS articles_sold,
    count(DISTINCT customer_id) FILTER (new_buyer) AS new_buyers,
    count(DISTINCT article_id) FILTER (new_article) AS new_articles, sum(price) AS revenue
FROM marked GROUP BY week"""

LONG_TAIL = """
SELECT article_id, count(*) AS purchases, row_number() OVER by_sales AS rank,
    sum(count(*)) OVER by_sales / sum(count(*)) OVER () AS cumulative_share
FROM purchases GROUP BY article_id WINDOW by_sales AS (ORDER BY count(*) DESC, article_id)"""

AGE_CHANNEL_PROFILE = f"""
WITH banded AS (
    SELECT *, {AGE_BAND}, coalesce(CAST(sales_channel_id AS VARCHAR), 'unknown') AS channel
    FROM purchases LEFT JOIN customers USING (customer_id))
SELECT age_band, channel, count(*) AS purchases, count(DISTINCT customer_id) AS buyers, avg(price) AS mean_price,
    count(*) / sum(count(*)) OVER (PARTITION BY age_band) AS band_share
FROM banded GROUP BY age_band, channel"""

AGE_BAND_BESTSELLERS = f"""WITH {SPLIT_CTES},
banded AS (SELECT article_id, {AGE_BAND} FROM history LEFT JOIN customers USING (customer_id) WHERE idle < 2)
SELECT age_band, CAST(row_number() OVER (PARTITION BY age_band ORDER BY count(*) DESC, article_id) AS INT) AS rank,
    article_id, count(*) AS purchases
FROM banded GROUP BY age_band, article_id QUALIFY rank <= 100"""

RECENCY_PROFILE = f"""WITH {SPLIT_CTES},
everyone(entity, weeks_since, came_back) AS (
    SELECT 'customer', min(idle), customer_id IN (SELECT customer_id FROM truth) FROM history GROUP BY customer_id
    UNION ALL SELECT 'article', min(idle), article_id IN (SELECT article_id FROM truth)
        FROM history GROUP BY article_id)
SELECT entity, weeks_since, count(*) AS members, count(*) FILTER (came_back) AS returned,
    avg(CAST(came_back AS INT)) AS return_rate
FROM everyone GROUP BY ALL"""

ORPHAN_KEYS = """
SELECT entity, missing_id, count(*) AS purchases, min(t_dat) AS first_day, max(t_dat) AS last_day
FROM (
    SELECT 'customer' AS entity, customer_id AS missing_id, t_dat FROM purchases ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'article', article_id, t_dat FROM purchases ANTI JOIN articles USING (article_id))
GROUP BY ALL"""
