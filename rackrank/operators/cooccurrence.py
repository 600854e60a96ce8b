"""Article co-occurrence: the number of customers who bought both articles of a pair.

Pair generation is quadratic in basket size, so a few trade accounts can dominate the cost. Results
are exact for all customers, but the strategy depends on basket size:

* A small basket is collected into one array, and its pairs are partially aggregated in the same task.
* A large basket is split into bounded-size tiles that are distributed across tasks.
* For top-k lists, wide accounts (the largest baskets) skip full pair generation. Each article has a
  bitmask with one bit per wide account, and a pair's count is the popcount of the bitwise AND.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    getbit,
    lit,
    sequence,
    struct,
    when,
)

from rackrank.functions.literals import is_in, long_array, array_position_or_null
from rackrank.operators.distribution import (
    Lookup,
    repartition_for_fanout,
    top_per_group,
)
from rackrank.operators.timeline import PAIR_KEY

TILE_SIZE = 512
TILES_OF_A_WIDE_ACCOUNT = 4
MASK_BITS = 64
WIDTH_ERROR = 0.15
ARTICLE_PAIR = ["seed", "partner"]


def _find_large_baskets(purchases: DataFrame, tile_size: int) -> Lookup:
    """Return customers whose approximate distinct article count (`width`) exceeds `tile_size`.

    The estimate only selects the execution strategy; it never affects the resulting counts.
    """
    basket_sizes = purchases.groupBy("customer_id").agg(
        approx_count_distinct("article_id", WIDTH_ERROR).alias("width")
    )
    return Lookup(basket_sizes.filter(col("width") > tile_size))


def generate_basket_pairs(
    purchases: DataFrame,
    seed: Column,
    large_baskets: Lookup | None,
    tile_size: int,
    partner: Column | str = "article_id",
) -> DataFrame:
    """Return one row per distinct (`seed`, `partner`) pair in each customer's basket, skipping null seeds.

    Only baskets listed in `large_baskets` are split into tiles.
    """
    basket_aggs = [
        collect_set(seed).alias("seeds"),
        collect_set(partner).alias("partners"),
    ]
    has_large = large_baskets is not None and large_baskets.count > 0
    small_basket_rows = (
        purchases.join(large_baskets.side, "customer_id", "left_anti")
        if has_large
        else purchases
    )
    blocks = (
        repartition_for_fanout(small_basket_rows, "customer_id")
        .groupBy("customer_id")
        .agg(*basket_aggs)
        .select("seeds", "partners")
    )
    if has_large:
        row_number = F.row_number().over(
            Window.partitionBy("customer_id").orderBy("article_id")
        )
        large_basket_rows = purchases.join(
            large_baskets.side, "customer_id", "left_semi"
        ).dropDuplicates(PAIR_KEY)
        tiles = (
            large_basket_rows.withColumn("tile", ceil(row_number / tile_size))
            .groupBy("customer_id", "tile")
            .agg(*basket_aggs)
        )
        seed_tiles = tiles.select(
            "customer_id", col("tile").alias("seed_tile"), "seeds"
        )
        tile_pairs = repartition_for_fanout(
            seed_tiles.join(tiles.drop("seeds"), "customer_id"),
            "customer_id",
            "seed_tile",
            "tile",
        )
        blocks = blocks.union(tile_pairs.select("seeds", "partners"))
    per_seed = blocks.select(explode("seeds").alias("seed"), "partners")
    return per_seed.select("seed", explode("partners").alias("partner"))


def count_meetings(rows: DataFrame) -> DataFrame:
    """Count rows per (`seed`, `partner`) as `cooc`, partially aggregating in the task that generated them."""
    return rows.groupBy(*ARTICLE_PAIR).agg(count("*").alias("cooc"))


def _drop_self_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter(col("seed") != col("partner"))


def _select_top_partners(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(pairs, ["seed"], [desc("cooc"), "partner"], k).select(
        "seed", "rank", "partner", "cooc"
    )


@dataclass(frozen=True)
class Baskets:
    """Purchases split into ordinary customers and bitmask-encoded wide accounts.

    `ordinary` holds the purchases of non-wide accounts, and `large` lists the baskets to tile, if any
    of them need it. `masks` maps each article bought by a wide account to an `accounts` bitmask with
    one bit per account; it is None if there are no wide accounts.
    """

    ordinary: DataFrame
    large: Lookup | None
    masks: Lookup | None
    tile_size: int

    @classmethod
    def of(cls, purchases: DataFrame, tile_size: int = TILE_SIZE) -> Baskets:
        """Detect wide accounts and build the baskets. Wide accounts beyond `MASK_BITS` fall back to tiling."""
        large_baskets = _find_large_baskets(purchases, tile_size)
        wide_accounts = large_baskets.rows.filter(
            col("width") > TILES_OF_A_WIDE_ACCOUNT * tile_size
        )
        top_accounts = wide_accounts.orderBy(desc("width"), "customer_id").limit(
            MASK_BITS
        )
        wide_ids = (
            [row.customer_id for row in top_accounts.collect()]
            if large_baskets.count
            else []
        )
        return cls.without(
            purchases,
            wide_ids,
            large_baskets if large_baskets.count > len(wide_ids) else None,
            tile_size,
        )

    @classmethod
    def without(
        cls,
        purchases: DataFrame,
        wide_ids: Sequence[int],
        large_baskets: Lookup | None,
        tile_size: int,
    ) -> Baskets:
        """Build the baskets, moving the purchases of the given wide accounts into bitmasks."""
        purchases = purchases.select(*PAIR_KEY)
        if not wide_ids:
            return cls(purchases, large_baskets, None, tile_size)
        is_wide = is_in("customer_id", wide_ids)
        account_position = array_position_or_null(long_array(wide_ids), "customer_id")
        bit = call_function("shiftleft", lit(1).cast("bigint"), account_position - 1)
        masks = (
            purchases.filter(is_wide)
            .groupBy("article_id")
            .agg(bit_or(bit).alias("accounts"))
        )
        return cls(purchases.filter(~is_wide), large_baskets, Lookup(masks), tile_size)

    def ordinary_counts(self, flagged_purchases: DataFrame | None = None) -> DataFrame:
        """Count co-occurrences among ordinary customers, excluding self-pairs.

        `flagged_purchases` is `ordinary` with an `is_seed` column; unflagged rows only count as partners.
        """
        rows, seed = self.ordinary, col("article_id")
        if flagged_purchases is not None:
            rows = flagged_purchases
            seed = when(col("is_seed"), seed)
        return _drop_self_pairs(
            count_meetings(
                generate_basket_pairs(rows, seed, self.large, self.tile_size)
            )
        )

    def wide_counts(self, masks: DataFrame, seed: Column) -> DataFrame:
        """Count co-occurrences among wide accounts for `masks`, a small subset of the bitmask rows."""
        set_bits = F.filter(
            sequence(lit(0), lit(MASK_BITS - 1)),
            lambda bit: getbit("accounts", bit) == 1,
        )
        rows = masks.withColumn("customer_id", explode(set_bits))
        return count_meetings(
            generate_basket_pairs(
                rows, seed, _find_large_baskets(rows, self.tile_size), self.tile_size
            )
        )

    def add_wide_accounts(
        self, counts: DataFrame, candidate_pairs: DataFrame
    ) -> DataFrame:
        """Return total counts for `counts` and for `candidate_pairs`, which may occur only in wide accounts."""
        zero_counts = _drop_self_pairs(candidate_pairs).select(
            *ARTICLE_PAIR, lit(0).alias("cooc")
        )
        pairs = (
            counts.unionByName(zero_counts)
            .groupBy(*ARTICLE_PAIR)
            .agg(F.sum("cooc").alias("cooc"))
        )
        for join_key in ARTICLE_PAIR:
            pairs = pairs.join(
                self.masks.side.toDF(join_key, f"{join_key}_accounts"), join_key, "left"
            )
        wide_count = bit_count(col("seed_accounts").bitwiseAND(col("partner_accounts")))
        return pairs.select(
            *ARTICLE_PAIR, (col("cooc") + coalesce(wide_count, lit(0))).alias("cooc")
        )

    def best_partners(self, counts: DataFrame, k: int) -> DataFrame:
        """Return the overall top `k` partners per seed, given the counts for ordinary customers."""
        return _select_top_partners(
            (
                counts
                if self.masks is None
                else self.add_wide_accounts(counts, self._contenders(k))
            ),
            k,
        )

    def top_partners(self, k: int, seeds: Lookup | None = None) -> DataFrame:
        """Return the exact top `k` partners for every article, or only for `seeds` if given."""
        if seeds is None:
            return self.best_partners(self.ordinary_counts(), k)
        flagged_purchases = self.ordinary.join(
            seeds.side.withColumn("is_seed", lit(True)), "article_id", "left"
        )
        return self.best_partners(self.ordinary_counts(flagged_purchases), k).join(
            seeds.side.toDF("seed"), "seed", "left_semi"
        )

    def _contenders(self, k: int) -> DataFrame:
        """Return candidate pairs that could reach the top `k` on wide accounts alone, at most `k + 1` per article.

        Articles with the same mask have equal wide-account counts, and ties go to the smaller id. It is
        therefore enough to use each mask once as a seed and its `k + 1` smallest article ids as
        partners. The extra id is needed because one of them may be the seed itself.
        """
        representatives = top_per_group(
            self.masks.rows, ["accounts"], ["article_id"], k + 1
        )
        top_pairs = _select_top_partners(
            self.wide_counts(representatives, when(col("rank") == 1, col("accounts"))),
            k + 1,
        )
        partners_by_mask = Lookup(
            top_pairs.select(col("seed").alias("accounts"), "partner")
        )
        return self.masks.rows.join(
            partners_by_mask.side, "accounts"
        ).withColumnRenamed("article_id", "seed")


def count_cooccurrences(purchases: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Count the distinct customers (`cooc`) for every co-purchased (`seed`, `partner`) pair.

    The output size is quadratic in the largest basket; prefer `top_partners`.
    """
    large_baskets = _find_large_baskets(purchases, tile_size)
    return _drop_self_pairs(
        count_meetings(
            generate_basket_pairs(
                purchases.select(*PAIR_KEY), col("article_id"), large_baskets, tile_size
            )
        )
    )


def compute_cooccurrence_deltas(
    baskets: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return signed deltas to `count_cooccurrences` from full baskets with `was` and `is` membership flags.

    Only pairs involving an added or removed article are generated. A pair may have multiple rows.
    """
    large_baskets = _find_large_baskets(baskets, tile_size)
    is_changed = col("was") != col("is")
    seed = when(is_changed, col("article_id"))
    partner = struct("article_id", is_changed.alias("moved"))

    def compute_signed_counts(membership_col: str, sign: int) -> DataFrame:
        counts = count_meetings(
            generate_basket_pairs(
                baskets.filter(col(membership_col)),
                seed,
                large_baskets,
                tile_size,
                partner,
            )
        )
        forward_pair = array("seed", "partner.article_id")
        reverse_pair = array("partner.article_id", "seed")
        directed_pairs = when(col("partner.moved"), array(forward_pair)).otherwise(
            array(forward_pair, reverse_pair)
        )
        return counts.select(
            explode(directed_pairs).alias("ends"), (sign * col("cooc")).alias("cooc")
        )

    deltas = compute_signed_counts("is", 1).union(compute_signed_counts("was", -1))
    return _drop_self_pairs(
        deltas.select(col("ends")[0], col("ends")[1], "cooc").toDF(
            *ARTICLE_PAIR, "cooc"
        )
    )


def top_partners(
    purchases: DataFrame,
    k: int = 12,
    seeds: Lookup | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the top `k` co-purchased articles per seed as `seed`, `rank`, `partner`, `cooc`.

    Ties go to the smaller partner id. Pass `seeds` (distinct article ids) to compute only their lists.
    """
    return Baskets.of(purchases, tile_size).top_partners(k, seeds)
