"""Shared CTEs and SQL fragments for the `*_sql` modules.

Those modules define each query's expected result as a simple DuckDB SQL reference implementation. The SQL
reads views named after the tables in a data directory. It is intended for tests on small data and is not optimized.
"""

WEEKS_CTE = """
log AS (SELECT *, CAST((t_dat - (SELECT min(t_dat) FROM purchases)) // 7 AS INT) AS week FROM purchases)"""


def build_split_ctes(week_query: str) -> str:
    """Build history, truth and buyers CTEs for a scalar `week_query`. `idle` counts weeks before history's last week."""
    return f"""{WEEKS_CTE},
held AS (SELECT ({week_query}) AS valid_week),
earlier AS (SELECT * FROM log WHERE week < (SELECT valid_week FROM held)),
history AS (SELECT *, (SELECT max(week) FROM earlier) - week AS idle FROM earlier),
truth AS (SELECT DISTINCT customer_id, article_id FROM log WHERE week = (SELECT valid_week FROM held)),
buyers AS (SELECT customer_id, count(*) AS actual_count FROM truth GROUP BY ALL)"""


SPLIT_CTES = build_split_ctes("SELECT max(week) FROM log")
FULL_HISTORY_CTES = build_split_ctes("SELECT max(week) + 1 FROM log")


def build_sales_rank_sql(num_weeks: int) -> str:
    """Build a subquery that ranks articles by purchase count over the last `num_weeks` weeks of history."""
    return f"""(
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, article_id) AS INT) AS rank, article_id,
        count(*) AS purchases
    FROM history WHERE idle < {num_weeks} GROUP BY article_id)"""


PARTNER_CTES = """
baskets AS (SELECT DISTINCT customer_id, article_id FROM history WHERE idle < 6),
shared AS (
    SELECT a.article_id AS seed, b.article_id AS partner, count(*) AS cooc
    FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.article_id <> b.article_id GROUP BY ALL),
partners AS (
    SELECT seed, CAST(row_number() OVER (PARTITION BY seed ORDER BY cooc DESC, partner) AS INT) AS rank, partner, cooc
    FROM shared),
seeds AS (SELECT DISTINCT customer_id, article_id AS seed
    FROM history JOIN buyers USING (customer_id) WHERE idle < 4)"""

STRATEGY_CTES = f"""{PARTNER_CTES},
pool AS (SELECT * FROM {build_sales_rank_sql(2)} WHERE rank <= 100),
tagged AS (
    SELECT customer_id, article_id, 'repurchase' AS method FROM history WHERE idle < 52
    UNION SELECT customer_id, unnest((SELECT list(article_id) FROM pool)), 'popular' FROM buyers
    UNION SELECT customer_id, partner, 'item2item' FROM seeds JOIN partners USING (seed) WHERE rank <= 12),
pairs AS (SELECT DISTINCT customer_id, article_id FROM tagged JOIN buyers USING (customer_id)),
labelled AS (
    SELECT p.*, CAST(t.customer_id IS NOT NULL AS INT) AS label
    FROM pairs p LEFT JOIN truth t ON p.customer_id = t.customer_id AND p.article_id = t.article_id)"""

CANDIDATE_CTES = f"{SPLIT_CTES},{STRATEGY_CTES}"

ARTICLE_SUMMARY = """
    SELECT article_id, count(*) AS art_total_buys, count(DISTINCT customer_id) AS art_unique_buyers,
        avg(price) AS art_mean_price, max(week) AS art_last_week, min(idle) AS art_weeks_since_last_sold,
        count(*) FILTER (idle < 4) AS art_recent_buys
    FROM history GROUP BY article_id"""

CUSTOMER_SUMMARY = """
    SELECT customer_id, count(*) AS cust_total_buys, count(DISTINCT article_id) AS cust_unique_articles,
        avg(price) AS cust_mean_price, max(week) AS cust_last_week, avg(sales_channel_id) AS cust_mean_channel,
        min(idle) AS cust_weeks_since_last_buy, max(age) AS cust_age
    FROM history LEFT JOIN customers USING (customer_id) GROUP BY customer_id"""

LIST_ENTRY_CTES = """
entries AS (
    SELECT customer_id, unnest(preds) AS article_id, unnest(range(1, len(preds) + 1)) AS place FROM served_lists),
first_places AS (SELECT customer_id, article_id, min(place) AS place FROM entries GROUP BY ALL)"""
