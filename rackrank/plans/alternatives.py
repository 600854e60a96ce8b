"""Jobs for the buyer sketches and latent factor model that complement the ranker."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from rackrank.models.factors import FactorSettings, LatentFactors, fit_latent_factors
from rackrank.operators import sketches
from rackrank.operators.timeline import PurchaseLog
from rackrank.plans.progress import Report
from rackrank.sources.store import MAIN, Store


def train_latent_factors(
    history: PurchaseLog, model_path: str, settings: FactorSettings = FactorSettings()
) -> Report:
    """Fit customer and article latent factors and save both in a single commit."""
    factors = fit_latent_factors(history, settings)
    with Store(history.rows.sparkSession, model_path).commit() as commit:
        commit.notes.update(settings=asdict(settings), last_week=history.last_week)
        customer_metrics = commit.replace("customers", factors.customers)
        article_metrics = commit.replace("articles", factors.articles)
    return {"customers": customer_metrics["rows"], "articles": article_metrics["rows"]}


def load_latent_factors(spark: SparkSession, model_path: str) -> LatentFactors:
    """Load customer and article factors from one snapshot, so both come from the same training run."""
    snapshot = Store(spark, model_path).latest()
    return LatentFactors(snapshot.read("customers"), snapshot.read("articles"))


def store_buyer_sketches(history: PurchaseLog, target: str) -> Report:
    """Publish a bounded-size sketch of distinct buyers per article and week."""
    with Store(history.rows.sparkSession, target).commit() as commit:
        commit.notes["last_week"] = history.last_week
        return commit.replace(MAIN, sketches.build_weekly_buyer_sketches(history.rows))


def estimate_buyers(
    spark: SparkSession, sketches_path: str, windows: Sequence[int] = (4, 12, 52)
) -> DataFrame:
    """Estimate distinct buyers per article for each lookback window, using only the stored sketches."""
    snapshot = Store(spark, sketches_path).latest()
    return sketches.estimate_buyers_by_window(
        snapshot.read(), snapshot.notes["last_week"], windows
    )
