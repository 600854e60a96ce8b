"""Reference SQL for the training table and recently sold articles. Queries that need a fitted model have no SQL equivalent."""

from rackrank.queries.features_sql import INTERACTION_CTES

TRAINING_TABLE = f"WITH {INTERACTION_CTES} SELECT * FROM training"

SELLING_ARTICLES = """
WITH numbered AS (SELECT article_id, (t_dat - min(t_dat) OVER ()) // 7 AS week FROM purchases),
history AS (FROM numbered WHERE week < (SELECT max(week) FROM numbered))
SELECT DISTINCT article_id FROM history SEMI JOIN articles USING (article_id)
WHERE week > (SELECT max(week) FROM history) - 4
"""
