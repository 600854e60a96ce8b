"""First-stage retrieval: three cheap strategies that narrow the catalogue to each customer's candidates.

* repurchase: articles the customer bought before;
* popular: recent bestsellers, the only source for cold-start customers;
* item2item: articles co-purchased with the customer's recent articles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    try_element_at,
)

from rackrank.functions.literals import is_in, long_array, array_position_or_null
from rackrank.operators.cooccurrence import top_partners
from rackrank.operators.distribution import Lookup, repartition_for_fanout, union_all
from rackrank.operators.timeline import PAIR_KEY, PurchaseLog
from rackrank.session import run_concurrently

METHODS = ("repurchase", "popular", "item2item")
SOURCE_FLAGS = tuple(f"from_{method}" for method in METHODS)


@dataclass(frozen=True)
class RetrievalSettings:
    """Candidate limits and lookback windows, in weeks, for running the three strategies together."""

    repurchase_weeks: int = 52
    popular_size: int = 100
    popular_weeks: int = 2
    partners: int = 12
    partner_weeks: int = 6
    seed_weeks: int = 4


DEFAULT_RETRIEVAL_SETTINGS = RetrievalSettings()


def _tag_with_method(pairs: DataFrame, method: str) -> DataFrame:
    return pairs.select(*PAIR_KEY, lit(method).alias("method"))


def repurchase_candidates(history: PurchaseLog, weeks: int = 12) -> DataFrame:
    """Return the distinct articles each customer bought in the last `weeks` weeks."""
    return _tag_with_method(
        history.trailing(weeks).select(*PAIR_KEY).distinct(), "repurchase"
    )


def new_article_candidates(
    history: PurchaseLog, articles: DataFrame, target_customers: DataFrame
) -> DataFrame:
    """Return never-sold colour variants of the products each target customer bought, with their `product_buys`.

    No other strategy can retrieve an article without sales. Products are matched on exact, non-empty product code.
    """
    variants = articles.filter(col("product_code") != "").select(
        "article_id", "product_code"
    )
    unsold_variants, customer_lookup = run_concurrently(
        target_customers.sparkSession,
        lambda: Lookup(
            variants.join(
                history.rows.select("article_id").distinct(), "article_id", "left_anti"
            )
        ),
        lambda: build_customer_lookup(target_customers),
    )
    related_variants = Lookup(
        variants.join(unsold_variants.side, "product_code", "left_semi")
    )
    purchase_counts = (
        history.rows.join(customer_lookup.side, "customer_id", "left_semi")
        .groupBy(*PAIR_KEY)
        .count()
    )
    by_product = purchase_counts.join(related_variants.side, "article_id").groupBy(
        "customer_id", "product_code"
    )
    candidates = by_product.agg(F.sum("count").alias("product_buys")).join(
        unsold_variants.side, "product_code"
    )
    return candidates.select(
        *PAIR_KEY, lit("new_article").alias("method"), "product_buys"
    )


def _get_top_selling_articles(history: PurchaseLog, size: int, weeks: int) -> DataFrame:
    sales = (
        history.trailing(weeks).groupBy("article_id").agg(count("*").alias("purchases"))
    )
    return sales.orderBy(desc("purchases"), "article_id").limit(size)


def rank_bestsellers(history: PurchaseLog, size: int = 12, weeks: int = 1) -> DataFrame:
    """Return `rank`, `article_id` and `purchases` for the `size` most purchased articles, breaking ties by lower id."""
    entries = sort_array(
        collect_list(
            struct((-col("purchases")).alias("order"), "article_id", "purchases")
        )
    )
    ranked = (
        _get_top_selling_articles(history, size, weeks)
        .agg(entries.alias("entries"))
        .select(posexplode("entries"))
    )
    return ranked.select(
        (col("pos") + 1).alias("rank"), "col.article_id", "col.purchases"
    )


def collect_bestseller_ids(
    history: PurchaseLog, size: int = 12, weeks: int = 1
) -> list[int]:
    """Collect the bestseller ids in rank order, so they can be used as a literal instead of being joined."""
    return [
        row.article_id
        for row in _get_top_selling_articles(history, size, weeks).collect()
    ]


def _cross_join_articles(
    target_customers: DataFrame, article_ids: list[int], *customer_dfs: DataFrame
) -> DataFrame:
    """Return one row per customer and article, joining the per-customer `customer_dfs` before the explode."""
    customers = repartition_for_fanout(target_customers, "customer_id")
    for df in customer_dfs:
        customers = customers.join(df, "customer_id", "left")
    return customers.withColumn("article_id", explode(long_array(article_ids)))


def popularity_candidates(
    history: PurchaseLog,
    target_customers: DataFrame,
    size: int = DEFAULT_RETRIEVAL_SETTINGS.popular_size,
    weeks: int = DEFAULT_RETRIEVAL_SETTINGS.popular_weeks,
) -> DataFrame:
    """Return the same bestsellers for every target customer."""
    customers = target_customers.select("customer_id").distinct()
    return _tag_with_method(
        _cross_join_articles(customers, collect_bestseller_ids(history, size, weeks)),
        "popular",
    )


def get_recent_customer_articles(
    history: PurchaseLog, target_customers: DataFrame, weeks: int
) -> DataFrame:
    """Return the target customers' recent customer-article pairs, deduplicated before the join on customer."""
    return (
        history.trailing(weeks)
        .select(*PAIR_KEY)
        .distinct()
        .join(target_customers, "customer_id", "left_semi")
    )


def customer_seeds(
    history: PurchaseLog,
    target_customers: DataFrame,
    weeks: int = DEFAULT_RETRIEVAL_SETTINGS.seed_weeks,
) -> DataFrame:
    """Return `customer_id` and `seed`: the recently purchased articles that seed item2item retrieval."""
    return get_recent_customer_articles(
        history, target_customers, weeks
    ).withColumnRenamed("article_id", "seed")


def build_partner_lookup(
    history: PurchaseLog,
    weeks: int = DEFAULT_RETRIEVAL_SETTINGS.partner_weeks,
    k: int = DEFAULT_RETRIEVAL_SETTINGS.partners,
) -> Lookup:
    """Build the top-`k` co-purchase lookup from all customers' purchases in the last `weeks` weeks."""
    return Lookup(top_partners(history.trailing(weeks), k))


def join_seed_partners(seeds: DataFrame, partners: Lookup) -> DataFrame:
    """Return one row per seed row and partner, with the partner as `article_id`."""
    return seeds.join(partners.side, "seed").withColumnRenamed("partner", "article_id")


def item2item_candidates(
    history: PurchaseLog,
    target_customers: DataFrame,
    partner_weeks: int = DEFAULT_RETRIEVAL_SETTINGS.partner_weeks,
    partners_per_seed: int = DEFAULT_RETRIEVAL_SETTINGS.partners,
    seed_weeks: int = DEFAULT_RETRIEVAL_SETTINGS.seed_weeks,
) -> DataFrame:
    """Return the distinct partners of each target customer's seeds, including articles they already bought."""
    seed_partners = join_seed_partners(
        customer_seeds(history, target_customers, seed_weeks),
        build_partner_lookup(history, partner_weeks, partners_per_seed),
    )
    return _tag_with_method(seed_partners.select(*PAIR_KEY).distinct(), "item2item")


def build_customer_lookup(customers: DataFrame) -> Lookup:
    """Build a lookup of the distinct target customer ids."""
    return Lookup(customers.select("customer_id").distinct())


@dataclass(frozen=True)
class GlobalRetrievalStats:
    """Retrieval statistics aggregated over all customers: the bestsellers and the co-purchase table."""

    settings: RetrievalSettings
    popular: list[int]
    partners: Lookup

    @classmethod
    def of(
        cls,
        history: PurchaseLog,
        settings: RetrievalSettings = DEFAULT_RETRIEVAL_SETTINGS,
    ) -> GlobalRetrievalStats:
        """Compute the bestsellers and the co-purchase table from recent history."""
        results = run_concurrently(
            history.rows.sparkSession,
            lambda: collect_bestseller_ids(
                history, settings.popular_size, settings.popular_weeks
            ),
            lambda: build_partner_lookup(
                history, settings.partner_weeks, settings.partners
            ),
        )
        return cls(settings, *results)

    def candidates(
        self, customer_lookup: Lookup, get_recent_pairs: Callable[[int], DataFrame]
    ) -> Candidates:
        """Apply the strategies. `get_recent_pairs(weeks)` returns the target customers' distinct pairs in that window."""
        seeds = get_recent_pairs(self.settings.seed_weeks).withColumnRenamed(
            "article_id", "seed"
        )
        seed_partners = join_seed_partners(seeds, self.partners)
        return Candidates(
            customer_lookup,
            self.popular,
            get_recent_pairs(self.settings.repurchase_weeks),
            seed_partners,
        )


def _sum_per_pair(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames and sum their non-key columns per customer-article pair, defaulting to 0.

    The result is partitioned by customer for downstream steps. The inputs hold distinct articles
    and their partners, so skew from any one customer is bounded by the catalogue size.
    """
    combined = union_all(dfs)
    sum_exprs = [
        coalesce(F.sum(name), lit(0)).cast(dtype).alias(name)
        for name, dtype in combined.dtypes
        if name not in PAIR_KEY
    ]
    return (
        repartition_for_fanout(combined, "customer_id")
        .groupBy(*PAIR_KEY)
        .agg(*sum_exprs)
    )


@dataclass(frozen=True)
class Candidates:
    """Compact representation of the candidates from the three strategies.

    Most candidates are bestsellers shared by all customers. They are kept as a list until after the
    last shuffle, and reports count them without exploding them. `repurchases` holds distinct pairs,
    and `hops` holds one row per seed and partner.
    """

    served: Lookup
    popular: list[int]
    repurchases: DataFrame
    hops: DataFrame

    @classmethod
    def retrieve(
        cls,
        history: PurchaseLog,
        target_customers: DataFrame,
        settings: RetrievalSettings = DEFAULT_RETRIEVAL_SETTINGS,
        known: GlobalRetrievalStats | None = None,
    ) -> Candidates:
        """Run the strategies for the target customers. Pass `known` to reuse precomputed stats for this history."""
        customer_lookup, global_stats = run_concurrently(
            target_customers.sparkSession,
            lambda: build_customer_lookup(target_customers),
            lambda: known or GlobalRetrievalStats.of(history, settings),
        )
        return global_stats.candidates(
            customer_lookup,
            lambda weeks: get_recent_customer_articles(
                history, customer_lookup.side, weeks
            ),
        )

    @property
    def is_popular(self) -> Column:
        """Whether a row's article is one of the bestsellers."""
        return is_in("article_id", self.popular)

    def tagged(self) -> DataFrame:
        """Return one row per candidate pair and source `method`."""
        popular_pairs = _cross_join_articles(self.served.rows, self.popular)
        candidate_dfs = (
            self.repurchases,
            popular_pairs,
            self.hops.select(*PAIR_KEY).distinct(),
        )
        return union_all(
            _tag_with_method(pairs, method)
            for pairs, method in zip(candidate_dfs, METHODS)
        )

    def pairs(
        self, *count_dfs: DataFrame, profiles: DataFrame | None = None
    ) -> DataFrame:
        """Return the distinct pairs retrieved by at least one strategy.

        Each of `count_dfs` is keyed by pair; its other columns are summed per candidate, defaulting
        to 0 where no row matches. `profiles` has one row per customer, whose columns are added.
        Both are far cheaper here than as joins to the result, which would shuffle every bestseller
        once per customer.
        """
        customer_dfs = [] if profiles is None else [profiles]
        candidate_dfs = [
            df.select(*PAIR_KEY, lit(1).alias("proposals"))
            for df in (self.repurchases, self.hops)
        ]
        personalized = _sum_per_pair([*candidate_dfs, *count_dfs]).filter(
            ~self.is_popular & (col("proposals") > 0)
        )
        for df in customer_dfs:
            personalized = personalized.join(df, "customer_id", "left")
        personalized = personalized.drop("proposals")
        if not count_dfs:
            return personalized.unionByName(
                _cross_join_articles(self.served.rows, self.popular, *customer_dfs)
            )

        popular_counts = _sum_per_pair(count_dfs).filter(self.is_popular)
        map_entry = struct(
            "article_id", struct(*popular_counts.drop(*PAIR_KEY).columns)
        )
        count_maps = popular_counts.groupBy("customer_id").agg(
            map_from_entries(collect_list(map_entry)).alias("pool")
        )
        popular_pairs = _cross_join_articles(
            self.served.rows, self.popular, count_maps, *customer_dfs
        )
        with_counts = popular_pairs.withColumn(
            "found", try_element_at("pool", col("article_id"))
        ).select("*", "found.*")
        return personalized.unionByName(
            with_counts.fillna(0, subset=popular_counts.columns).select(
                *personalized.columns
            )
        )

    def sources(
        self, *count_dfs: DataFrame, profiles: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of `pairs` with their source flags and retrieval scores."""
        flagged = self._with_flags(
            self.pairs(*self._evidence(), *count_dfs, profiles=profiles)
        )
        ranked = flagged.withColumn(
            "popular_rank",
            array_position_or_null(long_array(self.popular), "article_id"),
        )
        leading_cols = [
            *PAIR_KEY,
            *SOURCE_FLAGS,
            "popular_rank",
            "seed_count",
            "cooc_sum",
        ]
        return ranked.select(
            *leading_cols, *flagged.drop(*leading_cols, "owned").columns
        )

    def against(self, truth: DataFrame) -> DataFrame:
        """Return the ground-truth pairs and personalized candidates, with `bought` and source flags.

        Bestsellers are omitted unless they were bought or also retrieved by a personalized strategy.
        """
        pair_counts = _sum_per_pair(
            [*self._evidence(), truth.withColumn("bought", lit(1))]
        )
        return self._with_flags(pair_counts).withColumn("bought", col("bought") > 0)

    def _evidence(self) -> list[DataFrame]:
        return [
            self.repurchases.withColumn("owned", lit(1)),
            self.hops.select(
                *PAIR_KEY,
                lit(1).cast("bigint").alias("seed_count"),
                col("cooc").alias("cooc_sum"),
            ),
        ]

    def _with_flags(self, pair_counts: DataFrame) -> DataFrame:
        flags = (col("owned") > 0, self.is_popular, col("seed_count") > 0)
        return pair_counts.withColumns(dict(zip(SOURCE_FLAGS, flags)))
