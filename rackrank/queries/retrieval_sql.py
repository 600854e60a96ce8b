"""Reference SQL for the retrieval queries."""

from rackrank.queries.common_sql import CANDIDATE_CTES, SPLIT_CTES, build_sales_rank_sql

REPURCHASE_CANDIDATES = (
    f"WITH {CANDIDATE_CTES} SELECT * FROM tagged WHERE method = 'repurchase'"
)

MOST_POPULAR = (
    f"WITH {SPLIT_CTES} SELECT * FROM {build_sales_rank_sql(1)} WHERE rank <= 12"
)

POPULARITY_CANDIDATES = (
    f"WITH {CANDIDATE_CTES} SELECT * FROM tagged WHERE method = 'popular'"
)

ITEM_COOCCURRENCE = f"WITH {CANDIDATE_CTES} SELECT * FROM shared"

TOP_PARTNERS = f"WITH {CANDIDATE_CTES} SELECT * FROM partners WHERE rank <= 12"

CUSTOMER_SEEDS = f"WITH {CANDIDATE_CTES} SELECT * FROM seeds"

ITEM2ITEM_CANDIDATES = (
    f"WITH {CANDIDATE_CTES} SELECT * FROM tagged WHERE method = 'item2item'"
)

TAGGED_CANDIDATES = f"WITH {CANDIDATE_CTES} SELECT * FROM tagged"

CANDIDATE_PAIRS = f"WITH {CANDIDATE_CTES} SELECT * FROM pairs"

CANDIDATE_SOURCES = f"""WITH {CANDIDATE_CTES},
flags AS (
    SELECT customer_id, article_id, bool_or(method = 'repurchase') AS from_repurchase,
        bool_or(method = 'popular') AS from_popular, bool_or(method = 'item2item') AS from_item2item
    FROM tagged JOIN buyers USING (customer_id) GROUP BY ALL),
strength AS (
    SELECT customer_id, partner AS article_id, count(*) AS seed_count, CAST(sum(cooc) AS BIGINT) AS cooc_sum
    FROM seeds JOIN partners USING (seed) WHERE rank <= 12 GROUP BY ALL)
SELECT flags.*, pool.rank AS popular_rank, coalesce(seed_count, 0) AS seed_count, coalesce(cooc_sum, 0) AS cooc_sum
FROM flags LEFT JOIN strength USING (customer_id, article_id) LEFT JOIN pool USING (article_id)"""

RANDOM_WALK_SCORES = f"""WITH {CANDIDATE_CTES},
moves AS (SELECT seed, partner, cooc / sum(cooc) OVER (PARTITION BY seed) AS share FROM partners WHERE rank <= 12),
step0 AS (SELECT customer_id, seed, 1 / count(*) OVER (PARTITION BY customer_id) AS chance FROM seeds),
step1 AS (SELECT customer_id, partner AS seed, sum(chance * share) AS chance
    FROM step0 JOIN moves USING (seed) GROUP BY 1, 2),
step2 AS (SELECT customer_id, partner AS seed, sum(chance * share) AS chance
    FROM step1 JOIN moves USING (seed) GROUP BY 1, 2),
step3 AS (SELECT customer_id, partner AS seed, sum(chance * share) AS chance
    FROM step2 JOIN moves USING (seed) GROUP BY 1, 2)
SELECT customer_id, seed AS article_id, sum(chance * pow(0.5, step)) AS score
FROM (SELECT *, 1 AS step FROM step1 UNION ALL SELECT *, 2 FROM step2 UNION ALL SELECT *, 3 FROM step3) GROUP BY ALL"""

ARTICLE_FAMILIES = f"""WITH RECURSIVE {CANDIDATE_CTES},
links AS (
    SELECT a.seed, a.partner FROM partners a JOIN partners b ON a.seed = b.partner AND a.partner = b.seed
    WHERE a.rank <= 12 AND b.rank <= 12 AND a.cooc >= 2),
reachable(article_id, relative) AS (
    SELECT article_id, article_id FROM baskets
    UNION SELECT article_id, partner FROM reachable JOIN links ON relative = seed),
named AS (SELECT article_id, min(relative) AS family_id FROM reachable GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size FROM named"""

SIMILAR_ARTICLES = f"""WITH {CANDIDATE_CTES},
audiences AS (SELECT article_id, count(*) AS size FROM baskets GROUP BY ALL)
SELECT seed AS article_a, partner AS article_b, cooc AS shared, cooc / (a.size + b.size - cooc) AS jaccard
FROM shared JOIN audiences a ON seed = a.article_id JOIN audiences b ON partner = b.article_id
WHERE seed < partner AND cooc >= 2 AND 10 * cooc >= a.size + b.size - cooc"""

NEW_ARTICLE_CANDIDATES = f"""WITH {SPLIT_CTES}
SELECT customer_id, unsold.article_id, 'new_article' AS method, count(*) AS product_buys
FROM history JOIN buyers USING (customer_id) JOIN articles bought USING (article_id)
JOIN articles unsold ON unsold.product_code = bought.product_code AND bought.product_code <> ''
WHERE unsold.article_id NOT IN (SELECT article_id FROM history) GROUP BY ALL"""
