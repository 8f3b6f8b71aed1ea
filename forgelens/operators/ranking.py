"""Top-N per group, deduplication and exact quantiles."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright, when, xxhash64

from forgelens.functions.times import ColumnLike, integer_divide
from forgelens.operators.frames import column_names, union_all
from forgelens.operators.joins import KeySet, lookup_join
from forgelens.session import max_broadcast_rows

BAND_BITS = 16


def top_n_per_group(
    df: DataFrame,
    by: str | Sequence[ColumnLike],
    order: Sequence[ColumnLike],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies a row number limit before the shuffle (a partial ``WindowGroupLimit``),
    so each map task emits at most ``n`` rows for a hot key. Unlike ``min(struct(...))``, this
    form also allows column pruning.
    """
    window = Window.partitionBy(*column_names(by)).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        f"{rank_col} <= {n:d}"
    )


def first_per_group(
    df: DataFrame, by: str | Sequence[ColumnLike], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row of each group by ``order``. Null is treated as a regular key."""
    return top_n_per_group(df, by, order, 1, "_place").drop("_place")


def deduplicate_wide_rows(
    df: DataFrame,
    by: Sequence[ColumnLike],
    order: Sequence[ColumnLike],
    source_df: DataFrame | None,
    join_keys: Sequence[str],
) -> DataFrame:
    """Apply ``first_per_group`` to wide rows with few duplicates, shuffling only likely duplicates.

    ``df`` is the result of joining ``source_df``, which has the same groups, on ``join_keys``.
    Duplicate groups are found eagerly from the key hashes of ``source_df``. Rows in any other
    group share their join keys, so the last join has already co-located them.
    If ``source_df`` is None or small, all rows are shuffled.
    """
    broadcast_limit = max_broadcast_rows(df.sparkSession)
    if source_df is None or not broadcast_limit or source_df.count() <= broadcast_limit:
        return first_per_group(df, by, order)
    key_hash = xxhash64(*by).alias("_group")
    dupe_keys = KeySet.of(
        source_df.groupBy(key_hash).count().filter("count > 1").select("_group")
    )
    dupes, rest = dupe_keys.split(df.select("*", key_hash))
    branches = [
        first_per_group(dupes, by, order),
        first_per_group(rest, [*join_keys, *by], order),
    ]
    # A union keeps redundant aliases only in its first branch. Re-aliasing both branches gives
    # them matching plans, so they reuse the joins' shuffle exchanges.
    return union_all(branch.toDF(*branch.columns) for branch in branches).drop("_group")


def exact_quantiles(
    histogram: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return the value at ascending position ``ceil(q * n)`` for each group and quantile q.

    ``histogram`` has one row per group and integer value of ``column``, with its frequency in
    ``count``. No group is fully sorted: a coarse pass counts bands of 65,536 consecutive values
    to find the band containing each position, and only those bands are sorted.
    """

    def spans(quantile: Fraction) -> Column:
        ceil_numerator = col("total") * quantile.numerator + quantile.denominator - 1
        position = integer_divide(ceil_numerator, quantile.denominator)
        return position.between(col("before") + 1, col("before") + col("count"))

    banded = histogram.withColumn("band", shiftright(column, BAND_BITS))
    group_window = Window.partitionBy(*by)
    target_bands = (
        banded.groupBy(*by, "band")
        .agg(F.sum("count").alias("count"))
        .withColumn("total", F.sum("count").over(group_window))
        .withColumn(
            "before", F.sum("count").over(group_window.orderBy("band")) - col("count")
        )
        .filter(reduce(or_, map(spans, quantiles.values())))
        .drop("count")
    )
    running_count = F.sum("count").over(Window.partitionBy(*by, "band").orderBy(column))
    return (
        lookup_join(banded, target_bands, [*by, "band"])
        .withColumn("before", col("before") + running_count - col("count"))
        .groupBy(*by)
        .agg(
            *(
                F.min(when(spans(q), col(column))).alias(name)
                for name, q in quantiles.items()
            )
        )
    )
