"""Approximate distinct buyer counts over any window, from weekly sketches instead of the full log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
)

# At most 2 ** 14 registers per sketch, for a standard error of 0.8%; low-cardinality sketches are much smaller.
HLL_LG_CONFIG_K = 14


def build_weekly_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Return exact `purchases` and a mergeable HyperLogLog `sketch` of customer ids per article and week."""
    return purchases.groupBy("article_id", "week").agg(
        count("*").alias("purchases"),
        hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_buyers_by_window(
    sketches: DataFrame, last_week: int | None, windows: Sequence[int]
) -> DataFrame:
    """Return exact purchases and estimated distinct buyers per article for each window ending at `last_week`."""
    end_week = lit(last_week).cast("int")
    recent_sketches = sketches.filter(
        col("week").between(end_week - max(windows) + 1, end_week)
    )
    in_window = recent_sketches.withColumn(
        "window_weeks", explode(lit(list(windows)))
    ).filter(col("week") > end_week - col("window_weeks"))
    estimated_buyers = hll_sketch_estimate(hll_union_agg("sketch"))
    return in_window.groupBy("article_id", "window_weeks").agg(
        F.sum("purchases").alias("purchases"),
        least(estimated_buyers, F.sum("purchases")).alias("buyers"),
    )
