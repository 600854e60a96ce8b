"""Article, customer and customer-article interaction features for the ranker.

All features are computed from history only. Purchases are pre-aggregated per customer and article,
which spreads a hot article or customer over many keys before grouping by either one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from rackrank.operators.distribution import Lookup, repartition_for_fanout
from rackrank.operators.timeline import PAIR_KEY, PurchaseLog

RECENT_WEEKS = 4
MAX_PROFILE_VALUES = 4096

# Maps each affinity feature to the catalogue attribute it is computed from.
AFFINITIES = {
    "cust_type_affinity": "product_type_name",
    "cust_dept_affinity": "department_name",
    "cust_colour_affinity": "colour_group_name",
}
# Feature columns, in training table order.
ARTICLE_FEATURES = (
    "art_total_buys",
    "art_unique_buyers",
    "art_mean_price",
    "art_last_week",
    "art_weeks_since_last_sold",
    "art_recent_buys",
)
CUSTOMER_FEATURES = (
    "cust_total_buys",
    "cust_unique_articles",
    "cust_mean_price",
    "cust_last_week",
    "cust_mean_channel",
    "cust_weeks_since_last_buy",
    "cust_age",
)
FEATURES = (*ARTICLE_FEATURES, *CUSTOMER_FEATURES, "cust_art_prior_buys", *AFFINITIES)
# Absolute week numbers do not generalize to later weeks, so models use only relative recency.
MODEL_INPUTS = tuple(name for name in FEATURES if not name.endswith("_last_week"))


def build_purchase_aggregates() -> list[Column]:
    """Return purchase aggregates that can be re-aggregated, unlike means and distinct counts."""
    return [
        count("week").alias("buys"),
        F.sum("price").alias("price_sum"),
        count("price").alias("prices"),
        F.sum("sales_channel_id").alias("channel_sum"),
        count("sales_channel_id").alias("channels"),
        F.max("week").alias("last_week"),
    ]


def pair_totals(history: PurchaseLog) -> DataFrame:
    """Aggregate purchases per customer and article into the totals that the features are derived from."""
    is_recent = history.weeks_since(col("week")) < RECENT_WEEKS
    return history.rows.groupBy(*PAIR_KEY).agg(
        *build_purchase_aggregates(), count_if(is_recent).alias("recent_buys")
    )


def build_article_features(
    totals: DataFrame, last_week: int | None, buyers: Column | None = None
) -> DataFrame:
    """Build article features from totals. `buyers` is the number of unique buyers each row adds (default 1)."""
    return totals.groupBy("article_id").agg(
        F.sum("buys").alias("art_total_buys"),
        (count("*") if buyers is None else F.sum(buyers)).alias("art_unique_buyers"),
        try_divide(F.sum("price_sum"), F.sum("prices")).alias("art_mean_price"),
        F.max("last_week").alias("art_last_week"),
        (lit(last_week).cast("int") - F.max("last_week")).alias(
            "art_weeks_since_last_sold"
        ),
        F.sum("recent_buys").alias("art_recent_buys"),
    )


def article_features(history: PurchaseLog) -> DataFrame:
    """Compute sales volume, unique buyer, recency and price features for each article."""
    return build_article_features(pair_totals(history), history.last_week)


def build_customer_features(
    totals: DataFrame,
    last_week: int | None,
    customers: DataFrame,
    articles: Column | None = None,
) -> DataFrame:
    """Build customer features from totals. `articles` is the number of unique articles each row adds (default 1)."""
    purchase_features = totals.groupBy("customer_id").agg(
        F.sum("buys").alias("cust_total_buys"),
        (count("*") if articles is None else F.sum(articles)).alias(
            "cust_unique_articles"
        ),
        try_divide(F.sum("price_sum"), F.sum("prices")).alias("cust_mean_price"),
        F.max("last_week").alias("cust_last_week"),
        try_divide(F.sum("channel_sum"), F.sum("channels")).alias("cust_mean_channel"),
        (lit(last_week).cast("int") - F.max("last_week")).alias(
            "cust_weeks_since_last_buy"
        ),
    )
    return purchase_features.join(
        customers.select("customer_id", col("age").alias("cust_age")),
        "customer_id",
        "left",
    )


def customer_features(history: PurchaseLog, customers: DataFrame) -> DataFrame:
    """Compute activity, spending, channel, recency and age features for each customer with purchase history."""
    return build_customer_features(pair_totals(history), history.last_week, customers)


class Catalogue:
    """Article attribute lookup used to compute customer affinity features.

    An affinity counts the customer's purchases that share an attribute with the candidate. Strings
    must match exactly; null attributes and articles missing from the catalogue give 0.

    Attributes usually have low cardinality. If that holds and their 64-bit hashes have no
    collisions, a customer's counts are stored in small map columns alongside the other customer
    features. Otherwise each affinity requires a join. Joins are also used when the catalogue is too
    large to broadcast, since the maps would then be shuffled with every candidate.
    """

    def __init__(
        self, articles: DataFrame, max_profile_values: int = MAX_PROFILE_VALUES
    ):
        values = (
            articles.unpivot([], list(AFFINITIES.values()), "attribute", "value")
            .dropna()
            .distinct()
        )
        hashes = (
            values.select(xxhash64("attribute", "value"))
            .limit(max_profile_values + 1)
            .collect()
        )
        self.fits_profile = len(set(hashes)) == len(hashes) <= max_profile_values

        def encode_attribute(name: str) -> Column:
            hashed = when(col(name).isNotNull(), xxhash64(lit(name), name))
            return hashed.alias(name) if self.fits_profile else col(name)

        self.attributes = Lookup(
            articles.select("article_id", *map(encode_attribute, AFFINITIES.values()))
        )

    def with_tastes(self, customers: DataFrame, totals: DataFrame) -> DataFrame:
        """Add per-customer attribute count maps (`tastes`) for `with_affinities`, if they fit the size limits."""
        if not (self.fits_profile and self.attributes.fits_broadcast):
            return customers
        enriched_totals = repartition_for_fanout(
            totals.join(self.attributes.side, "article_id"), "customer_id"
        )
        attributes = posexplode(array(*AFFINITIES.values())).alias("kind", "value")
        values = enriched_totals.select("customer_id", "buys", attributes).dropna()
        counts = values.groupBy("customer_id", "kind", "value").agg(
            F.sum("buys").alias("buys")
        )
        count_maps = (
            map_from_entries(
                collect_list(
                    when(col("kind") == attribute_index, struct("value", "buys"))
                )
            ).alias(name)
            for attribute_index, name in enumerate(AFFINITIES)
        )
        return customers.join(
            counts.groupBy("customer_id").agg(struct(*count_maps).alias("tastes")),
            "customer_id",
            "left",
        )

    def with_affinities(self, pairs: DataFrame, totals: DataFrame) -> DataFrame:
        """Add the affinity features to candidate pairs, using `tastes` if present and `pair_totals` otherwise."""
        enriched_pairs = pairs.join(self.attributes.side, "article_id", "left")
        for name, attribute in AFFINITIES.items():
            if "tastes" in pairs.columns:
                enriched_pairs = enriched_pairs.withColumn(
                    name, try_element_at(f"tastes.{name}", col(attribute))
                )
            else:
                enriched_totals = totals.join(self.attributes.side, "article_id")
                counts = enriched_totals.groupBy("customer_id", attribute).agg(
                    F.sum("buys").alias(name)
                )
                enriched_pairs = enriched_pairs.join(
                    counts, ["customer_id", attribute], "left"
                )
        return enriched_pairs.select(*pairs.drop("tastes").columns, *AFFINITIES).fillna(
            0, subset=list(AFFINITIES)
        )
