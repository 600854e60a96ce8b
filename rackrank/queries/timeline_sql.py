"""Reference SQL for the timeline queries."""

from rackrank.queries.common_sql import SPLIT_CTES, WEEKS_CTE

LOAD_TRANSACTIONS = (
    "SELECT t_dat, customer_id, article_id, price, sales_channel_id FROM purchases"
)

ADD_WEEK_INDEX = f"WITH {WEEKS_CTE} SELECT * FROM log"

GET_TRAIN_SPLIT = f"WITH {SPLIT_CTES} SELECT * FROM earlier"

GET_HOLDOUT_GROUND_TRUTH = (
    f"WITH {SPLIT_CTES} SELECT * FROM truth JOIN buyers USING (customer_id)"
)

GET_TRAILING_WEEKS = (
    f"WITH {SPLIT_CTES} SELECT * EXCLUDE (idle) FROM history WHERE idle < 4"
)

SUMMARIZE_SPLIT = f"""WITH {SPLIT_CTES}
SELECT valid_week, (SELECT count(*) FROM history) AS history_rows, (SELECT count(*) FROM buyers) AS buyers FROM held"""
