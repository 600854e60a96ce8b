"""Reference SQL for the feature queries."""

from rackrank.operators.features import MODEL_INPUTS
from rackrank.queries.common_sql import (
    ARTICLE_SUMMARY,
    CANDIDATE_CTES,
    CUSTOMER_SUMMARY,
    SPLIT_CTES,
)


def _build_affinity_join(column: str) -> str:
    return f"""
    LEFT JOIN (SELECT customer_id, {column}, count(*) AS same_{column} FROM described GROUP BY ALL)
        USING (customer_id, {column})"""


INTERACTION_CTES = f"""{CANDIDATE_CTES},
described AS (SELECT * FROM history LEFT JOIN articles USING (article_id)),
interactions AS (
    SELECT customer_id, article_id, coalesce(same_article_id, 0) AS cust_art_prior_buys,
        coalesce(same_product_type_name, 0) AS cust_type_affinity,
        coalesce(same_department_name, 0) AS cust_dept_affinity,
        coalesce(same_colour_group_name, 0) AS cust_colour_affinity
    FROM pairs LEFT JOIN articles USING (article_id)
    {"".join(map(_build_affinity_join, ["article_id", "product_type_name", "department_name", "colour_group_name"]))}),
training AS (
    SELECT customer_id, article_id, a.* EXCLUDE (article_id), c.* EXCLUDE (customer_id),
        i.* EXCLUDE (customer_id, article_id), label
    FROM labelled JOIN interactions i USING (customer_id, article_id)
    LEFT JOIN ({ARTICLE_SUMMARY}) a USING (article_id) LEFT JOIN ({CUSTOMER_SUMMARY}) c USING (customer_id))"""

ARTICLE_FEATURES = f"WITH {SPLIT_CTES} {ARTICLE_SUMMARY}"

CUSTOMER_FEATURES = f"WITH {SPLIT_CTES} {CUSTOMER_SUMMARY}"

PRIOR_BUYS = f"WITH {INTERACTION_CTES} SELECT customer_id, article_id, cust_art_prior_buys FROM interactions"

ATTRIBUTE_AFFINITY = (
    f"WITH {INTERACTION_CTES} SELECT * EXCLUDE (cust_art_prior_buys) FROM interactions"
)

TOP_K = f"""WITH {INTERACTION_CTES},
scored AS (
    SELECT *, cust_art_prior_buys + cust_type_affinity + cust_dept_affinity + cust_colour_affinity AS score
    FROM interactions)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, article_id) AS INT) AS rank,
    article_id, score
FROM scored QUALIFY rank <= 12"""

LABEL_CANDIDATES = f"WITH {CANDIDATE_CTES} SELECT * FROM labelled"

LABEL_BALANCE = f"""WITH {CANDIDATE_CTES}
SELECT count(*) AS candidate_rows, count(*) FILTER (label = 1) AS positives, avg(label) AS positive_share
FROM labelled"""

RANKING_GROUPS = f"""WITH {CANDIDATE_CTES}
SELECT customer_id, count(*) AS group_size, count(*) FILTER (label = 1) AS positives FROM labelled GROUP BY ALL"""

FEATURE_PROFILE = f"WITH {INTERACTION_CTES}" + " UNION ALL ".join(f"""
SELECT '{feature}' AS feature, count(*) - count({feature}) AS null_count,
    CAST(min({feature}) AS DOUBLE) AS min_value, CAST(max({feature}) AS DOUBLE) AS max_value,
    avg({feature}) FILTER (label = 1) AS mean_positive, avg({feature}) FILTER (label = 0) AS mean_negative,
    (SELECT count(*) FROM (SELECT 1 FROM training GROUP BY customer_id HAVING count(DISTINCT {feature}) > 1))
        AS varying_customers
FROM training""" for feature in MODEL_INPUTS)

EXACT_UNIQUE_BUYERS = f"""WITH {SPLIT_CTES}
SELECT article_id, window_weeks, count(*) AS purchases, count(DISTINCT customer_id) AS buyers
FROM (SELECT *, unnest([4, 12, 52]) AS window_weeks FROM history) WHERE idle < window_weeks GROUP BY ALL"""
