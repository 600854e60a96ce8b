"""Per-customer ranking metrics.

`hits` holds the ascending, 1-based ranks at which each purchased article first appears in the
recommendation list. `num_relevant` is the number of distinct articles the customer purchased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, least, lit, log2, sequence, transform, when


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _discounted_gain(ranks: Column) -> Column:
    return _array_sum(transform(ranks, lambda rank: 1 / log2(rank + 1)))


def hits_at_k(hits: Column, k: int) -> Column:
    """Return the hits ranked in the top `k`."""
    return F.filter(hits, lambda rank: rank <= k)


def average_precision(hits: Column, num_relevant: Column, k: int) -> Column:
    """Compute AP@k: the sum of the precision at each top-k hit, divided by `min(num_relevant, k)`."""
    precisions = transform(hits_at_k(hits, k), lambda rank, index: (index + 1) / rank)
    return when(
        num_relevant > 0, _array_sum(precisions) / least(num_relevant, lit(k))
    ).otherwise(0.0)


def best_average_precision(
    num_recalled: Column, num_relevant: Column, k: int
) -> Column:
    """Compute the AP@k of an ideal ranking when only `num_recalled` purchased articles are candidates."""
    return least(num_recalled, lit(k)) / least(num_relevant, lit(k))


def ndcg(hits: Column, num_relevant: Column, k: int) -> Column:
    """Compute NDCG@k with binary relevance."""
    ideal_hits = sequence(lit(1), least(num_relevant, lit(k)))
    return when(
        num_relevant > 0,
        _discounted_gain(hits_at_k(hits, k)) / _discounted_gain(ideal_hits),
    ).otherwise(0.0)
