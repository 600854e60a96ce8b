"""Assemble candidates, features and labels into training and scoring tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, avg, col, count, count_if, lit

from rackrank.errors import ConsistencyError
from rackrank.operators import features
from rackrank.operators.distribution import Lookup
from rackrank.operators.features import Catalogue
from rackrank.operators.retrieval import (
    DEFAULT_RETRIEVAL_SETTINGS,
    Candidates,
    RetrievalSettings,
    GlobalRetrievalStats,
    build_customer_lookup,
)
from rackrank.operators.timeline import PAIR_KEY, PurchaseLog, TemporalSplit
from rackrank.session import run_concurrently
from rackrank.sources.scratch import materialize, materialize_with_metrics
from rackrank.sources.tables import enforce_schema


def _filter_to_served_customers(
    totals_df: DataFrame,
    served_customers: Lookup,
    num_stored_customers: float = math.inf,
) -> DataFrame:
    """Filter the pair totals to the served customers.

    The result is materialized unless those customers can be broadcast and make up most of an already stored table.
    """
    filtered_df = totals_df.join(served_customers.side, "customer_id", "left_semi")
    return (
        filtered_df
        if served_customers.fits_broadcast
        and 2 * served_customers.count > num_stored_customers
        else materialize(filtered_df)
    )


@dataclass(frozen=True)
class CandidateContext:
    """Candidates and `pair_totals` for the served customers.

    The totals are computed once and reused for repurchase candidates, seed articles, prior purchase
    counts, customer features and affinities.
    """

    history: PurchaseLog
    trends: GlobalRetrievalStats
    served: Lookup
    totals: DataFrame

    @classmethod
    def of(
        cls,
        history: PurchaseLog,
        served_df: DataFrame,
        settings: RetrievalSettings = DEFAULT_RETRIEVAL_SETTINGS,
    ) -> CandidateContext:
        """Build the context for the customers in `served_df`, computing pair totals only for them."""

        def aggregate_purchases() -> tuple[Lookup, DataFrame]:
            customer_lookup = build_customer_lookup(served_df)
            return customer_lookup, _filter_to_served_customers(
                features.pair_totals(history), customer_lookup
            )

        global_stats, lookup_and_totals = run_concurrently(
            served_df.sparkSession,
            lambda: GlobalRetrievalStats.of(history, settings),
            aggregate_purchases,
        )
        return cls(history, global_stats, *lookup_and_totals)

    @property
    def candidates(self) -> Candidates:
        """The candidates from all retrieval strategies, generated without rescanning the purchase log."""
        weeks_since_purchase = self.history.weeks_since(col("last_week"))
        return self.trends.candidates(
            self.served,
            lambda weeks: self.totals.filter(weeks_since_purchase < weeks).select(
                *PAIR_KEY
            ),
        )

    @property
    def prior_buys(self) -> DataFrame:
        """Prior purchases per customer-article pair, as a count table for `Candidates.pairs`."""
        return self.totals.select(*PAIR_KEY, col("buys").alias("cust_art_prior_buys"))

    def with_affinities(
        self,
        catalogue: Catalogue,
        *count_dfs: DataFrame,
        profiles: DataFrame | None = None,
        with_sources: bool = False,
    ) -> DataFrame:
        """Add the three affinity features to `Candidates.pairs`, or to `Candidates.sources` if `with_sources` is set."""
        customers_df = self.served.rows if profiles is None else profiles
        build_pairs = self.candidates.sources if with_sources else self.candidates.pairs
        pairs_df = build_pairs(
            *count_dfs,
            profiles=materialize(catalogue.with_tastes(customers_df, self.totals)),
        )
        return catalogue.with_affinities(pairs_df, self.totals)


def labels(ground_truth_df: DataFrame) -> DataFrame:
    """Assign `label` 1 to already deduplicated ground-truth pairs, as a count table for `Candidates.pairs`."""
    return ground_truth_df.select(*PAIR_KEY, lit(1).alias("label"))


@dataclass(frozen=True)
class HistoryAggregates:
    """Materialized `pair_totals` and global retrieval statistics used to derive a history's candidates and features."""

    totals: DataFrame
    known_customers: int
    trends: GlobalRetrievalStats

    @classmethod
    def of(
        cls,
        history: PurchaseLog,
        settings: RetrievalSettings = DEFAULT_RETRIEVAL_SETTINGS,
    ) -> HistoryAggregates:
        """Aggregate the history once for reuse across tables. The customer count is approximate."""
        (totals_df, metrics), global_stats = run_concurrently(
            history.rows.sparkSession,
            lambda: materialize_with_metrics(
                features.pair_totals(history),
                known=approx_count_distinct("customer_id"),
            ),
            lambda: GlobalRetrievalStats.of(history, settings),
        )
        return cls(totals_df, metrics["known"], global_stats)


@dataclass(frozen=True)
class RetailDataset:
    """A retailer's purchase log, customer table and catalogue, with the retrieval settings in use."""

    log: PurchaseLog
    customers: DataFrame
    articles: DataFrame
    retrieval: RetrievalSettings = DEFAULT_RETRIEVAL_SETTINGS

    def feature_table(
        self,
        history: PurchaseLog,
        served_df: DataFrame,
        *count_dfs: DataFrame,
        with_sources: bool = False,
        digest: HistoryAggregates | None = None,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the served customers' candidates with all features, followed by any count and source columns.

        Customers with no purchase history get null for every customer feature, even if their age is known.
        Pass `digest` to reuse precomputed aggregates of `history`. `condense` can pack the customer
        and article features into fewer columns before they are joined to every candidate.
        """
        spark = served_df.sparkSession
        aggregates, catalogue, customer_lookup = run_concurrently(
            spark,
            lambda: digest or HistoryAggregates.of(history, self.retrieval),
            lambda: Catalogue(self.articles),
            lambda: build_customer_lookup(served_df),
        )

        def build_candidate_features() -> DataFrame:
            totals_df = _filter_to_served_customers(
                aggregates.totals, customer_lookup, aggregates.known_customers
            )
            context = CandidateContext(
                history, aggregates.trends, customer_lookup, totals_df
            )
            customer_features_df = condense(
                features.build_customer_features(
                    context.totals, history.last_week, self.customers
                )
            )
            return context.with_affinities(
                catalogue,
                context.prior_buys,
                *count_dfs,
                profiles=customer_features_df,
                with_sources=with_sources,
            )

        pairs_df, article_lookup = run_concurrently(
            spark,
            build_candidate_features,
            lambda: Lookup(
                condense(
                    features.build_article_features(
                        aggregates.totals, history.last_week
                    )
                )
            ),
        )
        joined_df = pairs_df.join(article_lookup.side, "article_id", "left")
        leading_cols = [
            name
            for name in (*PAIR_KEY, *features.FEATURES)
            if name in joined_df.columns
        ]
        return joined_df.select(*leading_cols, *joined_df.drop(*leading_cols).columns)

    def training_table(
        self,
        split: TemporalSplit,
        with_sources: bool = False,
        digest: HistoryAggregates | None = None,
    ) -> DataFrame:
        """Return the holdout buyers' candidates, with features from the history and `label` from the holdout week.

        Purchases that retrieval missed are not added, and negatives are not downsampled.
        """
        labels_df = labels(split.truth)
        return self.feature_table(
            split.history,
            split.buyers,
            labels_df,
            with_sources=with_sources,
            digest=digest,
        )


def compute_label_balance(labelled_df: DataFrame) -> DataFrame:
    """Return a single row with the candidate count, positive count and positive rate."""
    return labelled_df.agg(
        count("*").alias("candidate_rows"),
        count_if(col("label") == 1).alias("positives"),
        avg("label").alias("positive_share"),
    )


def select_ranker_columns(
    df: DataFrame, input_cols: Sequence[str] = features.MODEL_INPUTS
) -> DataFrame:
    """Enforce the training schema and select the pair key, the label and `input_cols` (in order, as doubles)."""
    required_schema = ", ".join(
        [
            "customer_id bigint, article_id bigint, label int",
            *(f"{name} double" for name in input_cols),
        ]
    )
    return enforce_schema(df, required_schema, "the training table").select(
        *PAIR_KEY, "label", *input_cols
    )


def summarize_ranking_groups(df: DataFrame) -> DataFrame:
    """Return `group_size` and `positives` per customer, validating that the group sizes sum to the row count."""
    is_valid = col("customer_id").isNotNull() & col("label").isin(0, 1)
    counts_df = df.groupBy("customer_id").agg(
        count_if(is_valid).alias("group_size"),
        count_if(col("label") == 1).alias("positives"),
        count("*").alias("rows"),
    )
    groups_df, metrics = materialize_with_metrics(
        counts_df, grouped=F.sum("group_size"), rows=F.sum("rows")
    )
    if metrics["grouped"] != metrics["rows"]:
        raise ConsistencyError(
            "Groups hold {grouped} of {rows} rows; the rest lack a customer or a label of 0 or 1.".format(
                **metrics
            )
        )
    return groups_df.drop("rows")
