"""Profiling of the purchase log and training table, used to choose windows, candidate pool sizes and features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    floor,
    get,
    lag,
    lit,
    min_by,
    posexplode,
    try_divide,
    when,
)

from rackrank.functions.literals import create_local_df
from rackrank.operators.distribution import (
    repartition_for_fanout,
    top_per_group,
    union_all,
    with_running_totals,
)
from rackrank.operators.features import MODEL_INPUTS
from rackrank.operators.retrieval import DEFAULT_RETRIEVAL_SETTINGS
from rackrank.operators.timeline import (
    DAYS_PER_WEEK,
    PAIR_KEY,
    PurchaseLog,
    TemporalSplit,
)
from rackrank.sources.scratch import materialize

# Age band labels with their exclusive upper bounds.
AGE_BANDS = (
    ("under_25", 25),
    ("25_34", 35),
    ("35_44", 45),
    ("45_54", 55),
    ("55_plus", float("inf")),
)
ENTITIES = {"customer": "customer_id", "article": "article_id"}
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def repeat_rate(purchases: DataFrame) -> DataFrame:
    """Return one row with the share of purchases dated after the customer's first purchase of that article.

    Few rows share a customer-article pair, so map-side aggregation would use a lot of memory for little
    gain. The rows are instead shuffled once into partitions of bounded size and aggregated there.
    """
    repartitioned = repartition_for_fanout(
        purchases.select(*PAIR_KEY, "t_dat"), *PAIR_KEY, count=purchases.count()
    )
    daily_counts = repartitioned.groupBy(*PAIR_KEY, "t_dat").count()
    pair_counts = daily_counts.groupBy(*PAIR_KEY).agg(
        F.sum("count").alias("rows"), min_by("count", "t_dat").alias("on_first_day")
    )
    total = F.sum("rows")
    repeats = F.sum(col("rows") - col("on_first_day"))
    return pair_counts.agg(
        total.alias("purchases"),
        repeats.alias("repeats"),
        (repeats / total).alias("rate"),
    ).fillna(0, subset=["purchases", "repeats"])


def repurchase_gaps(purchases: DataFrame) -> DataFrame:
    """Return a histogram of whole weeks between consecutive purchase dates of a customer-article pair."""
    previous_date = lag("t_dat").over(Window.partitionBy(*PAIR_KEY).orderBy("t_dat"))
    gap = (
        floor(datediff("t_dat", previous_date) / DAYS_PER_WEEK)
        .cast("int")
        .alias("gap_weeks")
    )
    gaps = purchases.select(*PAIR_KEY, "t_dat").distinct().select(gap).dropna()
    histogram = gaps.groupBy("gap_weeks").agg(F.count("*").alias("repurchases"))
    # An unpartitioned window is safe here: the histogram has at most one row per week of the log.
    cumulative_window = Window.orderBy("gap_weeks")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    repurchases = F.sum("repurchases")
    return histogram.withColumn(
        "cumulative_share",
        repurchases.over(cumulative_window) / repurchases.over(full_window),
    )


def weekly_profile(log: PurchaseLog) -> DataFrame:
    """Return weekly purchases, buyers, articles sold and revenue, with counts of new buyers and articles."""

    def build_activity_flags(key: str, active_col: str, new_col: str) -> DataFrame:
        # The set is bounded by the number of weeks, however many rows the customer or article has.
        active_weeks = log.rows.groupBy(key).agg(collect_set("week").alias("weeks"))
        exploded = active_weeks.select(
            array_min("weeks").alias("first_week"), explode("weeks").alias("week")
        )
        is_new = col("week") == col("first_week")
        return exploded.select(
            "week", lit(1).alias(active_col), is_new.cast("int").alias(new_col)
        )

    daily_totals = log.rows.groupBy("week", "t_dat").agg(
        lit(1).alias("active_days"),
        F.count("*").alias("purchases"),
        F.sum("price").alias("revenue"),
    )
    metric_dfs = [
        daily_totals,
        build_activity_flags("customer_id", "buyers", "new_buyers"),
        build_activity_flags("article_id", "articles_sold", "new_articles"),
    ]
    metric_cols = (
        "active_days",
        "purchases",
        "buyers",
        "articles_sold",
        "new_buyers",
        "new_articles",
        "revenue",
    )
    weekly_totals = (
        union_all(metric_dfs)
        .groupBy("week")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    return weekly_totals.withColumn("active_days", col("active_days").cast("int"))


def long_tail(purchases: DataFrame) -> DataFrame:
    """Rank sold articles by purchase count and compute their cumulative share of all purchases."""
    sales = purchases.groupBy("article_id").agg(F.count("*").alias("purchases"))
    ranked = with_running_totals(
        sales, [desc("purchases"), "article_id"], rank=lit(1), so_far=col("purchases")
    )
    share = col("so_far") / ranked.select(F.sum("purchases")).scalar()
    return ranked.select(
        "article_id", "purchases", "rank", share.alias("cumulative_share")
    )


def age_band(age: Column) -> Column:
    """Map an age to its band label, or to 'unknown' if it is null."""
    band = when(age.isNull(), "unknown")
    for label, upper_bound in AGE_BANDS:
        band = band.when(age < upper_bound, label)
    return band


def _with_age_band(df: DataFrame, customers: DataFrame) -> DataFrame:
    with_age = df.join(customers.select("customer_id", "age"), "customer_id", "left")
    return with_age.withColumn("age_band", age_band(col("age")))


def age_channel_profile(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return purchases, buyers and mean price by age band and sales channel, with each channel's share of its band."""
    customer_stats = purchases.groupBy("customer_id", "sales_channel_id").agg(
        F.count("*").alias("rows"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("prices"),
    )
    channel = coalesce(col("sales_channel_id").cast("string"), lit("unknown")).alias(
        "channel"
    )
    summary = (
        _with_age_band(customer_stats, customers)
        .groupBy("age_band", channel)
        .agg(
            F.sum("rows").alias("purchases"),
            F.count("*").alias("buyers"),
            try_divide(F.sum("price_sum"), F.sum("prices")).alias("mean_price"),
        )
    )
    return summary.withColumn(
        "band_share",
        col("purchases") / F.sum("purchases").over(Window.partitionBy("age_band")),
    )


def age_band_bestsellers(
    history: PurchaseLog,
    customers: DataFrame,
    size: int = DEFAULT_RETRIEVAL_SETTINGS.popular_size,
    weeks: int = DEFAULT_RETRIEVAL_SETTINGS.popular_weeks,
) -> DataFrame:
    """Return the recent bestsellers per age band, a fallback for customers where only the age is known."""
    pair_counts = _with_age_band(
        history.trailing(weeks).groupBy(*PAIR_KEY).count(), customers
    )
    sales = pair_counts.groupBy("age_band", "article_id").agg(
        F.sum("count").alias("purchases")
    )
    top_articles = top_per_group(
        sales, ["age_band"], [desc("purchases"), "article_id"], size
    )
    return top_articles.select("age_band", "rank", "article_id", "purchases")


def recency_profile(split: TemporalSplit) -> DataFrame:
    """Count the customers and articles that reappear in the held-out week, by weeks since their last purchase."""
    week = col("week")
    purchases = split.history.rows.unionByName(split.held_out)

    def compute_recency(entity: str, key: str) -> DataFrame:
        return purchases.groupBy(col(key).alias("member")).agg(
            lit(entity).alias("entity"),
            split.history.weeks_since(F.max(when(week < split.week, week))).alias(
                "weeks_since"
            ),
            F.max(week == split.week).alias("came_back"),
        )

    recency = union_all(
        compute_recency(entity, key) for entity, key in ENTITIES.items()
    ).dropna(subset="weeks_since")
    returned = count_if("came_back")
    return recency.groupBy("entity", "weeks_since").agg(
        F.count("*").alias("members"),
        returned.alias("returned"),
        (returned / F.count("*")).alias("return_rate"),
    )


def find_orphan_keys(
    purchases: DataFrame, customers: DataFrame, articles: DataFrame
) -> DataFrame:
    """Find ids in `purchases` with no dimension table row, which silently lack age or affinity features."""

    def find_entity_orphans(entity: str, dimension: DataFrame) -> DataFrame:
        key = ENTITIES[entity]
        key_stats = purchases.groupBy(key).agg(
            F.count("*").alias("purchases"),
            F.min("t_dat").alias("first_day"),
            F.max("t_dat").alias("last_day"),
        )
        orphans = key_stats.join(
            dimension.select(key), key, "left_anti"
        ).withColumnRenamed(key, "missing_id")
        return orphans.select(lit(entity).alias("entity"), "*")

    return find_entity_orphans("customer", customers).unionByName(
        find_entity_orphans("article", articles)
    )


def _unpivot_features(
    df: DataFrame, feature_cols: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    values = array(*(col(name).cast("double") for name in feature_cols))
    return df.select(*passthrough_cols, posexplode(values).alias("input", "value"))


def _join_feature_names(summary: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    feature_names = create_local_df(
        summary.sparkSession, list(enumerate(feature_cols)), "input int, feature string"
    )
    return feature_names.join(summary, "input", "left").drop("input")


def feature_profile(
    df: DataFrame, feature_cols: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return each feature's null count, range, mean by label, and the number of customers it varies within.

    A feature that is constant within every customer can only help a ranker through feature interactions.
    """
    value = col("value")
    values_by_class = {
        "positive": when(col("label") == 1, value),
        "negative": when(col("label") == 0, value),
    }
    customer_stats = (
        _unpivot_features(df, feature_cols, "customer_id", "label")
        .groupBy("input", "customer_id")
        .agg(
            count_if(value.isNull()).alias("nulls"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            *(
                F.sum(values).alias(f"{name}_sum")
                for name, values in values_by_class.items()
            ),
            *(
                F.count(values).alias(f"{name}_count")
                for name, values in values_by_class.items()
            ),
        )
    )
    summary = customer_stats.groupBy("input").agg(
        F.sum("nulls").alias("null_count"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        *(
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                f"mean_{name}"
            )
            for name in values_by_class
        ),
        count_if(col("low") < col("high")).alias("varying_customers"),
    )
    return _join_feature_names(summary, feature_cols).fillna(
        0, subset=["null_count", "varying_customers"]
    )


def feature_quantiles(
    df: DataFrame,
    feature_cols: Sequence[str] = MODEL_INPUTS,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of each feature's non-null values.

    Article- and customer-level values repeat across many rows, so counting rows per distinct value is
    both exact and cheaper than a quantile sketch.
    """
    value_counts = (
        _unpivot_features(df, feature_cols).dropna().groupBy("input", "value").count()
    )
    cumulative_counts = materialize(
        with_running_totals(value_counts, ["input", "value"], so_far=col("count"))
    )
    feature_totals = cumulative_counts.groupBy("input").agg(
        F.sum("count").alias("value_count"),
        F.min(col("so_far") - col("count")).alias("of_earlier_inputs"),
    )
    scaled_rank = 100 * (col("so_far") - col("of_earlier_inputs"))
    quantiles = (
        F.min(when(scaled_rank >= col("value_count") * pct, col("value")))
        for pct in percentiles
    )
    # Safe to broadcast: one row per feature, regardless of the table size.
    with_totals = cumulative_counts.join(broadcast(feature_totals), "input")
    summary = with_totals.groupBy("input", "value_count").agg(
        array(*quantiles).alias("estimates")
    )
    exploded_percentiles = posexplode(lit(list(percentiles))).alias(
        "place", "percentile"
    )
    by_percentile = (
        _join_feature_names(summary, feature_cols)
        .fillna(0, subset="value_count")
        .select("*", exploded_percentiles)
    )
    return by_percentile.select(
        "feature",
        "percentile",
        "value_count",
        get("estimates", "place").alias("estimate"),
    )


def feature_drift(
    train_df: DataFrame,
    serving_df: DataFrame,
    feature_cols: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Return each feature's row count, null count and mean in both tables, and the exact Kolmogorov-Smirnov `distance`."""
    datasets = {"fit": train_df, "serve": serving_df}
    value = col("value")
    unpivoted = union_all(
        _unpivot_features(df, feature_cols).withColumn("side", lit(side))
        for side, df in datasets.items()
    )
    count_exprs = (count_if(col("side") == side).alias(side) for side in datasets)
    value_counts = materialize(unpivoted.groupBy("input", "value").agg(*count_exprs))
    non_null_counts = {
        side: when(value.isNotNull(), col(side)).otherwise(0) for side in datasets
    }
    running_total_exprs = {
        f"{side}_so_far": count for side, count in non_null_counts.items()
    }
    cumulative_counts = materialize(
        with_running_totals(value_counts, ["input", "value"], **running_total_exprs)
    )
    feature_totals = cumulative_counts.groupBy("input").agg(
        *(F.sum(side).alias(f"{side}_rows") for side in datasets),
        *(
            F.sum(col(side) - count).alias(f"{side}_nulls")
            for side, count in non_null_counts.items()
        ),
        *(
            try_divide(F.sum(value * count), F.sum(count)).alias(f"{side}_mean")
            for side, count in non_null_counts.items()
        ),
        *(
            F.min(col(f"{side}_so_far") - count).alias(f"{side}_before")
            for side, count in non_null_counts.items()
        ),
    )
    train_cdf, serving_cdf = (
        expr(f"try_divide({side}_so_far - {side}_before, {side}_rows - {side}_nulls)")
        for side in datasets
    )
    # Safe to broadcast: one row per feature, regardless of the table sizes.
    by_feature = cumulative_counts.join(broadcast(feature_totals), "input").groupBy(
        feature_totals.drop("fit_before", "serve_before").columns
    )
    summary = _join_feature_names(
        by_feature.agg(F.max(F.abs(train_cdf - serving_cdf)).alias("distance")),
        feature_cols,
    )
    return summary.fillna(
        0, subset=["fit_rows", "serve_rows", "fit_nulls", "serve_nulls"]
    )
