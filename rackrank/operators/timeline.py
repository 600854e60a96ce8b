"""Week indexing and temporal splits for the purchase log.

Every time filter compares the stored date column with a constant, so the predicate is pushed down
to the Parquet scan and row groups outside the window are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    lit,
    sort_array,
)

DAYS_PER_WEEK = 7
# Default origin for an empty log.
EPOCH = date(1970, 1, 1)
PAIR_KEY = ["customer_id", "article_id"]


def max_known_week(*weeks: int | None) -> int | None:
    """Return the maximum week, ignoring None values, or None if no week is known."""
    return max((week for week in weeks if week is not None), default=None)


@dataclass(frozen=True)
class Calendar:
    """Seven-day weeks counted from `origin`, the first day of week 0."""

    origin: date

    @property
    def week(self) -> Column:
        """The week index of `t_dat`; negative for dates before the origin."""
        return floor(datediff("t_dat", lit(self.origin)) / DAYS_PER_WEEK).cast("int")

    def first_day(self, week: int | None) -> Column:
        """Return the start date of `week`. If `week` is None, the date is null and comparisons match no rows."""
        return date_add(lit(self.origin), lit(week).cast("int") * DAYS_PER_WEEK)

    def in_week(self, week: int | None) -> Column:
        """Return a predicate that is true when `t_dat` falls within `week`."""
        purchase_date = col("t_dat")
        week_start = self.first_day(week)
        return (purchase_date >= week_start) & (
            purchase_date < date_add(week_start, DAYS_PER_WEEK)
        )


@dataclass(frozen=True)
class PurchaseLog:
    """Purchase rows with a `week` column, and the weeks that have purchases, in ascending order."""

    rows: DataFrame
    calendar: Calendar
    weeks: tuple[int, ...]

    @classmethod
    def index(
        cls,
        purchases: DataFrame,
        origin: date | None = None,
        days: list[date] | None = None,
    ) -> PurchaseLog:
        """Build a log with weeks indexed from `origin`, which defaults to the earliest purchase date.

        If `days` is not provided, scans the date column once and collects the distinct dates to the driver.
        """
        if days is None:
            days = [row.t_dat for row in purchases.select("t_dat").distinct().collect()]
        calendar = Calendar(origin or min(days, default=EPOCH))
        weeks = sorted({(day - calendar.origin).days // DAYS_PER_WEEK for day in days})
        return cls(purchases.withColumn("week", calendar.week), calendar, tuple(weeks))

    @property
    def last_week(self) -> int | None:
        """The latest week with any purchase. All lookback windows end with this week."""
        return self.weeks[-1] if self.weeks else None

    def weeks_since(self, week: Column) -> Column:
        """Return the number of weeks from `week` to the log's last week."""
        return lit(self.last_week).cast("int") - week

    def trailing(self, num_weeks: int) -> DataFrame:
        """Return the rows from the last `num_weeks` weeks. Weeks without purchases count toward the window."""
        start_week = None if self.last_week is None else self.last_week - num_weeks + 1
        return self.rows.filter(col("t_dat") >= self.calendar.first_day(start_week))

    def split(self, week: int | None = None) -> TemporalSplit:
        """Hold out `week`, which defaults to the last week even if it is partial. Later rows are excluded."""
        week = self.last_week if week is None else week
        history_df = self.rows.filter(col("t_dat") < self.calendar.first_day(week))
        history = PurchaseLog(
            history_df, self.calendar, tuple(w for w in self.weeks if w < week)
        )
        return TemporalSplit(
            history, self.rows.filter(self.calendar.in_week(week)), week
        )


@dataclass(frozen=True)
class TemporalSplit:
    """A held-out week and the purchase history used to predict it."""

    history: PurchaseLog
    held_out: DataFrame
    week: int | None

    @property
    def week_column(self) -> Column:
        """The held-out week as a literal `valid_week` column for reports."""
        return lit(self.week).cast("int").alias("valid_week")

    @property
    def buyers(self) -> DataFrame:
        """The distinct customers with a purchase in the held-out week."""
        return self.held_out.select("customer_id").distinct()

    @property
    def truth(self) -> DataFrame:
        """The ground truth: distinct (customer, article) pairs in the held-out week."""
        return self.held_out.select(*PAIR_KEY).distinct()

    def counted_truth(self) -> DataFrame:
        """Return the ground truth with `actual_count`, the number of distinct articles per customer."""
        return self.truth.withColumn(
            "actual_count", count("*").over(Window.partitionBy("customer_id"))
        )

    def truth_lists(self) -> DataFrame:
        """Return the ground truth as one sorted `actual` array per buyer, for export. Evaluation uses the pairs."""
        return self.truth.groupBy("customer_id").agg(
            sort_array(collect_list("article_id")).alias("actual")
        )

    def summary(self) -> DataFrame:
        """Return one row with the held-out week, the history row count and the number of buyers to evaluate."""
        history_df = self.history.rows.select(lit(False).alias("is_buyer"))
        combined_df = history_df.unionByName(
            self.buyers.select(lit(True).alias("is_buyer"))
        )
        is_buyer = col("is_buyer")
        return combined_df.agg(
            self.week_column,
            count_if(~is_buyer).alias("history_rows"),
            count_if(is_buyer).alias("buyers"),
        )
