"""Top-k selection, validation and backfilling of recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from rackrank.functions.literals import is_in, long_array
from rackrank.operators.distribution import Lookup, top_per_group

LIST_LENGTH = 12


def top_k(scored: DataFrame, score: str = "score", k: int = LIST_LENGTH) -> DataFrame:
    """Return the top `k` articles per customer with their `rank`, without padding. Ties go to the smaller id."""
    ranked = top_per_group(scored, ["customer_id"], [desc(score), "article_id"], k)
    return ranked.select("customer_id", "rank", "article_id", score)


def collect_ranked_lists(ranked: DataFrame) -> DataFrame:
    """Collect the output of `top_k` into one ordered `preds` array per customer."""
    entries = sort_array(collect_list(struct("rank", "article_id")))
    return ranked.groupBy("customer_id").agg(entries["article_id"].alias("preds"))


def explode_lists(recommendations: DataFrame) -> DataFrame:
    """Explode `preds` into one row per non-null entry, keeping duplicates."""
    return recommendations.select(
        "customer_id", explode("preds").alias("article_id")
    ).dropna(subset="article_id")


def _find_unknown_articles(recommendations: DataFrame, catalogue: Lookup) -> DataFrame:
    return explode_lists(recommendations).join(
        catalogue.side, "article_id", "left_anti"
    )


def audit_lists(
    recommendations: DataFrame,
    customers: DataFrame,
    articles: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Validate the lists, returning one row per customer and `problem` with the number of affected `entries`.

    A valid list belongs to a known customer and contains exactly `k` distinct catalogue articles.
    """
    length = array_size("preds")
    non_null_preds = array_compact("preds")
    list_checks = recommendations.select(
        "customer_id",
        col("preds").isNull().cast("int").alias("no_list"),
        (k - length).alias("too_short"),
        (length - k).alias("too_long"),
        (length - array_size(non_null_preds)).alias("null_entry"),
        (array_size(non_null_preds) - array_size(array_distinct(non_null_preds))).alias(
            "repeated_entry"
        ),
    )
    known_customers = customers.select("customer_id", lit(0).alias("unknown_customer"))
    all_checks = list_checks.join(known_customers, "customer_id", "full").fillna(
        1, subset=["no_list", "unknown_customer"]
    )
    violations = all_checks.unpivot("customer_id", None, "problem", "entries").filter(
        col("entries") > 0
    )

    unknown_articles = _find_unknown_articles(
        recommendations, Lookup(articles.select("article_id"))
    ).groupBy("customer_id")
    return violations.unionByName(
        unknown_articles.agg(
            lit("unknown_article").alias("problem"), count("*").alias("entries")
        )
    )


def complete_lists(
    recommendations: DataFrame,
    customers: DataFrame,
    articles: DataFrame,
    fallback: list[int],
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return up to `k` distinct catalogue articles per customer, backfilling valid entries from `fallback`.

    `origin` is 'list' for original entries and 'popular' for backfilled ones.
    """
    catalogue = Lookup(articles.select("article_id"))
    fallback_articles = catalogue.rows.filter(is_in("article_id", fallback))
    known_ids = {row.article_id for row in fallback_articles.collect()}
    valid_fallback = long_array(
        [article_id for article_id in fallback if article_id in known_ids][:k]
    )

    # collect_set is safe here: a customer's unknown articles are few and bounded by the length of one list.
    unknown_articles = (
        _find_unknown_articles(recommendations, catalogue)
        .groupBy("customer_id")
        .agg(collect_set("article_id").alias("strays"))
    )
    valid_preds = array_except(
        array_compact("preds"), coalesce("strays", long_array([]))
    )
    cleaned = recommendations.join(unknown_articles, "customer_id", "left").select(
        "customer_id", F.slice(valid_preds, 1, k).alias("preds")
    )
    customer_preds = coalesce("preds", long_array([]))
    backfilled = customers.join(cleaned, "customer_id", "left").select(
        "customer_id",
        array_size(customer_preds).alias("own_entries"),
        posexplode(F.slice(array_union(customer_preds, valid_fallback), 1, k)).alias(
            "place", "article_id"
        ),
    )
    origin = when(col("place") < col("own_entries"), "list").otherwise("popular")
    return backfilled.select(
        "customer_id",
        (col("place") + 1).alias("rank"),
        "article_id",
        origin.alias("origin"),
    )
