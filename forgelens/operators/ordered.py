"""Row numbers, lags and running totals over groups too large for one task.

A standard window shuffles an entire group into a single task. This module range-partitions by
group *and* sort columns, producing partitions (*slices*) of similar size regardless of key skew.
Windows run within each slice, and one summary row per slice carries state across the boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from forgelens.functions.times import ColumnLike
from forgelens.operators.frames import create_literal_df
from forgelens.operators.joins import join_null_safe
from forgelens.workspace import Intermediate

# monotonically_increasing_id stores the row counter in this many low bits, below the partition id.
_COUNTER_BITS = 33


@dataclass(frozen=True)
class SortedRows:
    """Rows in a fixed total order. Add columns with the ``with_`` methods, then read ``rows``."""

    by: tuple[str, ...]
    _stored: DataFrame
    _current: DataFrame
    _slices: int

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[ColumnLike]
    ) -> "SortedRows":
        """Sort by the group columns ``by``, then by ``order``, which must break all ties.

        The slices are materialized because their boundaries are sampled: every later read must
        see the same boundaries, even after an executor is lost.
        """
        sorted_df = df.orderBy(*by, *order).withColumns(
            {
                "_slice": spark_partition_id(),
                "_offset": monotonically_increasing_id() % (1 << _COUNTER_BITS),
            }
        )
        stored = Intermediate(sorted_df, last_slice=F.max("_slice"))
        return cls(
            tuple(by), stored.rows, stored.rows, (stored.metrics["last_slice"] or 0) + 1
        )

    @property
    def rows(self) -> DataFrame:
        return self._current.drop("_slice", "_offset")

    def with_position(self, name: str) -> "SortedRows":
        """Add a consecutive, 0-based global row index. Only one count per slice is collected."""
        slice_sizes = dict(sorted(self._stored.groupBy("_slice").count().collect()))
        start_offsets = create_literal_df(
            self._stored.sparkSession,
            zip(slice_sizes, accumulate(slice_sizes.values(), initial=0)),
            "_slice int, _start long",
        )
        joined = self._current.join(broadcast(start_offsets), "_slice")
        return replace(
            self,
            _current=joined.withColumn(name, expr("_start + _offset")).drop("_start"),
        )

    def with_previous(self, *columns: str) -> "SortedRows":
        """Add ``previous``: a struct of ``columns`` from the group's preceding row, or null.

        The result is sorted within and across partitions, so it can be written without a re-sort.
        """
        values = struct(*columns)
        carry_df = (
            self._stored.groupBy("_slice", *self.by)
            .agg(max_by(values, "_offset").alias("_last"))
            .select(
                "_slice",
                *self.by,
                lag("_last").over(self._across_slices).alias("_carried")
            )
            .filter("_carried IS NOT NULL")
        )
        previous = coalesce(lag(values).over(self._within_slice), "_carried")
        joined = self._with_carry(carry_df)
        return replace(
            self, _current=joined.withColumn("previous", previous).drop("_carried")
        )

    def with_latest(self, column: str) -> "SortedRows":
        """Add ``latest``: ``column`` forward-filled with the group's last non-null value."""
        preceding = self._across_slices.rowsBetween(Window.unboundedPreceding, -1)
        last_value = max_by(column, when(col(column).isNotNull(), col("_offset")))
        carry_df = (
            self._stored.groupBy("_slice", *self.by)
            .agg(last_value.alias("_last"))
            .select(
                "_slice",
                *self.by,
                last("_last", True).over(preceding).alias("_carried")
            )
            .filter("_carried IS NOT NULL")
        )
        latest = coalesce(last(column, True).over(self._within_slice), "_carried")
        joined = self._with_carry(carry_df)
        return replace(
            self, _current=joined.withColumn("latest", latest).drop("_carried")
        )

    def with_running_total(self, value: ColumnLike) -> "SortedRows":
        """Add per-group sums of ``value``: ``before`` (preceding rows) and ``total`` (all rows)."""
        unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)
        preceding = (Window.unboundedPreceding, -1)
        subtotal = col("_own")
        carry_df = (
            self._stored.groupBy("_slice", *self.by)
            .agg(F.sum(value).alias("_own"))
            .withColumns(
                {
                    "_earlier": F.sum(subtotal).over(
                        self._across_slices.rowsBetween(*preceding)
                    ),
                    "_total": F.sum(subtotal).over(
                        self._across_slices.rowsBetween(*unbounded)
                    ),
                    "_pieces": count("*").over(
                        self._across_slices.rowsBetween(*unbounded)
                    ),
                }
            )
            .filter("_pieces > 1")
            .drop("_own", "_pieces")
        )
        slice_prefix_sum = F.sum(value).over(self._within_slice.rowsBetween(*preceding))
        slice_total = F.sum(value).over(self._within_slice.rowsBetween(*unbounded))
        totals = {
            "before": zeroifnull("_earlier") + coalesce(slice_prefix_sum, lit(0)),
            "total": coalesce("_total", slice_total),
        }
        joined = self._with_carry(carry_df)
        return replace(
            self, _current=joined.withColumns(totals).drop("_earlier", "_total")
        )

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.by).orderBy("_offset")

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy("_slice")

    def _with_carry(self, carry_df: DataFrame) -> DataFrame:
        """Join the carry-over state of groups that span slices (at most two rows per slice).

        The result has one partition per slice. A minimum of two keeps the query plan the same
        for any input size.
        """
        joined = join_null_safe(
            self._current, broadcast(carry_df), ["_slice", *self.by], "left"
        )
        return joined.repartitionById(max(self._slices, 2), "_slice")
