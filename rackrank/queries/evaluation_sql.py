"""Reference SQL for the evaluation queries."""

from rackrank.queries.common_sql import (
    CANDIDATE_CTES,
    LIST_ENTRY_CTES,
    SPLIT_CTES,
    STRATEGY_CTES,
    WEEKS_CTE,
    build_sales_rank_sql,
    build_split_ctes,
)


def _scores(prefix: str, ranked_truth_sql: str) -> str:
    """Build CTEs for hits and AP@12 per buyer from ground-truth pairs and their list position, `place`."""
    return f"""
{prefix}_hits AS (
    SELECT customer_id, place, row_number() OVER (PARTITION BY customer_id ORDER BY place) AS so_far
    FROM ({ranked_truth_sql}) WHERE place <= 12),
{prefix}_scores AS (
    SELECT customer_id, actual_count, CAST(count(place) AS INT) AS hits,
        coalesce(sum(so_far / place), 0) / least(actual_count, 12) AS ap
    FROM buyers LEFT JOIN {prefix}_hits USING (customer_id) GROUP BY customer_id, actual_count)"""


SCORE_CTES = ",".join(
    [
        SPLIT_CTES,
        LIST_ENTRY_CTES,
        _scores(
            "list",
            "SELECT * FROM truth JOIN first_places USING (customer_id, article_id)",
        ),
        _scores(
            "baseline",
            f"SELECT customer_id, rank AS place FROM truth JOIN {build_sales_rank_sql(1)} USING (article_id)",
        ),
    ]
)

METHOD_CTES = """
methods AS (SELECT unnest(['repurchase', 'popular', 'item2item', 'combined']) AS method),
proposals AS (SELECT * FROM tagged UNION ALL SELECT customer_id, article_id, 'combined' FROM tagged),
found AS (
    SELECT method, (SELECT count(*) FROM truth) AS true_purchases, count(article_id) AS covered
    FROM methods LEFT JOIN (SELECT DISTINCT * FROM proposals JOIN truth USING (customer_id, article_id)) USING (method)
    GROUP BY method)"""

POPULARITY_BASELINE = f"""WITH {SCORE_CTES}
SELECT (SELECT valid_week FROM held) AS valid_week, count(*) AS buyers,
    (SELECT coalesce(string_agg(article_id, ' ' ORDER BY rank), '') FROM {build_sales_rank_sql(1)} WHERE rank <= 12) AS top_articles,
    avg(ap) AS map_at_12
FROM baseline_scores"""

BASELINE_BACKTEST = f"""WITH {WEEKS_CTE},
weeks AS (SELECT week, lag(week) OVER (ORDER BY week) AS source_week FROM (SELECT DISTINCT week FROM log)),
charts AS (
    SELECT week AS source_week, article_id,
        row_number() OVER (PARTITION BY week ORDER BY count(*) DESC, article_id) AS place
    FROM log GROUP BY week, article_id QUALIFY place <= 12),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY week, customer_id ORDER BY place NULLS LAST) AS so_far
    FROM (SELECT DISTINCT week, customer_id, article_id FROM log) JOIN weeks USING (week)
    LEFT JOIN charts USING (source_week, article_id) WHERE source_week IS NOT NULL),
scores AS (
    SELECT week, source_week, coalesce(sum(so_far / place), 0) / least(count(*), 12) AS ap
    FROM placed GROUP BY week, source_week, customer_id)
SELECT week AS valid_week, source_week, count(*) AS buyers, avg(ap) AS map_at_12 FROM scores GROUP BY ALL"""

AVERAGE_PRECISION = f"WITH {SCORE_CTES} SELECT * FROM list_scores"

MAP_AT_K = f"""WITH {SCORE_CTES}
SELECT (SELECT valid_week FROM held) AS valid_week, count(*) AS buyers,
    count(*) FILTER (len(preds) > 0) AS buyers_with_list, avg(ap) AS map_at_12
FROM list_scores LEFT JOIN served_lists USING (customer_id)"""

RANKING_METRICS = f"""WITH {SCORE_CTES},
cut AS (
    SELECT k, actual_count AS m, count(place) AS hits, coalesce(sum(so_far / place), 0) AS precisions,
        coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM (SELECT *, unnest([1, 3, 6, 12]) AS k FROM buyers) b
    LEFT JOIN list_hits h ON b.customer_id = h.customer_id AND place <= k GROUP BY k, b.customer_id, actual_count)
SELECT k, avg(hits / k) AS precision_at_k, avg(hits / m) AS recall_at_k, avg(least(hits, 1)) AS hit_rate,
    avg(precisions / least(m, k)) AS map_at_k,
    avg(gain / list_sum([1 / log2(p + 1) FOR p IN range(1, least(m, k) + 1)])) AS ndcg_at_k
FROM cut GROUP BY k"""

MAP_GAIN_INTERVAL = f"""WITH {SCORE_CTES}
SELECT count(*) AS buyers, avg(l.ap) AS list_map, avg(b.ap) AS baseline_map, avg(l.ap - b.ap) AS gain,
    gain - 1.959963984540054 * stddev_samp(l.ap - b.ap) / sqrt(count(*)) AS gain_low,
    gain + 1.959963984540054 * stddev_samp(l.ap - b.ap) / sqrt(count(*)) AS gain_high
FROM list_scores l JOIN baseline_scores b USING (customer_id)"""

ARTICLE_EXPOSURE = f"""WITH {SPLIT_CTES},{LIST_ENTRY_CTES}
SELECT article_id, count(place) AS shown_to, count(bought) AS buyers, count(place + bought) AS hits,
    count(place + bought) / nullif(count(place), 0) AS hit_rate,
    count(place + bought) / nullif(count(bought), 0) AS reach
FROM (FROM first_places WHERE place <= 12 AND article_id IS NOT NULL)
FULL JOIN (SELECT *, 1 AS bought FROM truth) USING (customer_id, article_id) GROUP BY article_id"""

LIST_AUDIT = f"""WITH {LIST_ENTRY_CTES},
findings(customer_id, problem, entries) AS (
    SELECT customer_id, 'no_list', 1 FROM customers ANTI JOIN served_lists USING (customer_id)
    UNION ALL SELECT customer_id, 'no_list', 1 FROM served_lists WHERE preds IS NULL
    UNION ALL SELECT customer_id, 'unknown_customer', 1 FROM served_lists ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT customer_id, 'too_short', 12 - len(preds) FROM served_lists
    UNION ALL SELECT customer_id, 'too_long', len(preds) - 12 FROM served_lists
    UNION ALL SELECT customer_id, 'null_entry', count(*) - count(article_id) FROM entries GROUP BY 1
    UNION ALL SELECT customer_id, 'repeated_entry', count(article_id) - count(DISTINCT article_id)
        FROM entries GROUP BY 1
    UNION ALL SELECT customer_id, 'unknown_article', count(article_id)
        FROM entries ANTI JOIN articles USING (article_id) GROUP BY 1)
SELECT * FROM findings WHERE entries > 0"""

COMPLETE_LISTS = f"""WITH {CANDIDATE_CTES},{LIST_ENTRY_CTES},
offers AS (
    SELECT customer_id, article_id, place, 'list' AS origin FROM entries SEMI JOIN customers USING (customer_id)
    UNION ALL SELECT customer_id,
        unnest((SELECT list({{'id': article_id, 'place': rank}}) FROM pool), recursive := true), 'popular'
        FROM customers),
kept AS (
    SELECT * FROM offers SEMI JOIN articles USING (article_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id, article_id ORDER BY origin, place) = 1)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY origin, place) AS INT) AS rank,
    article_id, origin
FROM kept QUALIFY rank <= 12"""

CANDIDATE_RECALL = f"""WITH {SPLIT_CTES},{LIST_ENTRY_CTES}
SELECT count(place) / nullif(count(*), 0) AS recall, count(*) AS true_purchases, count(place) AS covered,
    (SELECT count(*) / nullif(count(DISTINCT customer_id), 0) FROM entries WHERE article_id IS NOT NULL)
        AS avg_candidates_per_customer
FROM truth LEFT JOIN first_places USING (customer_id, article_id)"""

RECALL_REPORT = f"""WITH {CANDIDATE_CTES},{METHOD_CTES},
volume AS (SELECT method, count(*) / count(DISTINCT customer_id) AS average FROM proposals GROUP BY ALL)
SELECT method, covered / nullif(true_purchases, 0) AS recall, true_purchases, covered,
    average AS avg_candidates_per_customer
FROM found LEFT JOIN volume USING (method)"""

RECALL_BACKTEST = " UNION ALL ".join(
    f"""(
WITH {build_split_ctes(f"SELECT DISTINCT week FROM log ORDER BY week DESC LIMIT 1 OFFSET {week_offset}")},{STRATEGY_CTES},{METHOD_CTES},
volume AS (
    SELECT method, count(DISTINCT (customer_id, article_id)) AS proposed
    FROM proposals JOIN buyers USING (customer_id) GROUP BY ALL)
SELECT (SELECT valid_week FROM held) AS valid_week, method, true_purchases, coalesce(proposed, 0) AS pairs, covered,
    covered / true_purchases AS recall
FROM found LEFT JOIN volume USING (method) WHERE true_purchases > 0)"""
    for week_offset in range(4)
)

RECALL_SWEEP = f"""WITH {CANDIDATE_CTES},
trials AS (
    SELECT 'repurchase' AS method, unnest([4, 12, 26, 52]) AS setting
    UNION ALL SELECT 'popular', unnest([12, 50, 100, 200])
    UNION ALL SELECT 'item2item', unnest([3, 6, 12, 24])),
offers(method, customer_id, article_id, needed) AS (
    SELECT 'repurchase', customer_id, article_id, idle + 1 FROM history JOIN buyers USING (customer_id)
    UNION ALL SELECT 'popular', customer_id,
        unnest((SELECT list({{'id': article_id, 'rank': rank}}) FROM {build_sales_rank_sql(2)} WHERE rank <= 200), recursive := true)
        FROM buyers
    UNION ALL SELECT 'item2item', customer_id, partner, rank FROM seeds JOIN partners USING (seed) WHERE rank <= 24),
proposed AS (
    SELECT DISTINCT method, setting, customer_id, article_id
    FROM trials JOIN offers USING (method) WHERE needed <= setting)
SELECT method, setting, count(article_id) AS pairs, count(bought) AS covered,
    count(bought) / (SELECT nullif(count(*), 0) FROM truth) AS recall
FROM trials LEFT JOIN proposed USING (method, setting)
LEFT JOIN (SELECT *, true AS bought FROM truth) USING (customer_id, article_id) GROUP BY method, setting"""

STRATEGY_OVERLAP = f"""WITH {CANDIDATE_CTES},
flags AS (
    SELECT label, bool_or(method = 'repurchase') AS from_repurchase, bool_or(method = 'popular') AS from_popular,
        bool_or(method = 'item2item') AS from_item2item
    FROM tagged JOIN labelled USING (customer_id, article_id) GROUP BY customer_id, article_id, label)
SELECT from_repurchase, from_popular, from_item2item, count(*) AS pairs, count(*) FILTER (label = 1) AS hits,
    avg(label) AS hit_share, sum(label) / (SELECT count(*) FROM truth) AS recall_share
FROM flags GROUP BY 1, 2, 3"""

MISSED_PURCHASES = f"""WITH {CANDIDATE_CTES}
SELECT customer_id, article_id, CASE
    WHEN article_id NOT IN (SELECT article_id FROM history) THEN 'new_article'
    WHEN customer_id NOT IN (SELECT customer_id FROM history) THEN 'new_customer'
    WHEN article_id NOT IN (SELECT article_id FROM history WHERE idle < 6) THEN 'stale_article'
    WHEN customer_id NOT IN (SELECT customer_id FROM history WHERE idle < 4) THEN 'lapsed_customer'
    ELSE 'outranked' END AS reason
FROM truth ANTI JOIN pairs USING (customer_id, article_id)"""

SEGMENT_CEILING = f"""WITH {CANDIDATE_CTES},
members AS (
    SELECT actual_count, (SELECT count(*) FROM labelled l WHERE l.customer_id = b.customer_id AND label = 1) AS found,
        unnest(['all', CASE
            WHEN customer_id IN (SELECT customer_id FROM history WHERE idle < 4) THEN 'active'
            WHEN customer_id IN (SELECT customer_id FROM history) THEN 'lapsed' ELSE 'new' END]) AS segment
    FROM buyers b)
SELECT segment, count(*) AS buyers, CAST(sum(actual_count) AS BIGINT) AS true_purchases,
    CAST(sum(found) AS BIGINT) AS covered, sum(found) / sum(actual_count) AS recall,
    avg(least(found, 12) / least(actual_count, 12)) AS ceiling_map
FROM members GROUP BY segment"""
