"""Point-in-time joins between timestamped rows and validity periods.

A period is the half-open interval [``valid_from``, ``valid_to``). A period with a null
``valid_from`` matches every point, even one with a null timestamp.

When every key has only a few periods, an equi-join with a range predicate is the best plan. That
becomes quadratic for a *skewed* key, one with many periods. Its periods are instead decomposed
into the cells of a 16-ary segment tree over time, and each of its points probes one cell per
level. Both strategies give the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, expr, isnull, lit, when

from forgelens.functions.times import ColumnLike, timestamp_ntz_literal
from forgelens.operators.joins import lookup_join
from forgelens.operators.ranking import first_per_group

PERIOD_SKEW_THRESHOLD = 64

# Microseconds since year 1 fit in 59 bits. Cells use heap-style numbering, so the parent of
# cell n is n >> 4. Cell 0 holds the periods that are not split.
_TIME_BITS = 60
_SHIFTS = f"sequence(0, {_TIME_BITS - 1}, 4)"
_UNSPLIT_CELL = 0


def covers(at: str) -> Column:
    """Return a predicate for whether the row's period contains the timestamp in column ``at``."""
    return expr(f"valid_from IS NULL OR (valid_from <= {at} AND {at} < valid_to)")


def has_skewed_keys(periods: DataFrame, on: str) -> bool:
    """Check whether any key exceeds the skew threshold. Runs one aggregation on the key column."""
    return not _find_skewed_keys(periods, on).isEmpty()


def join_periods(
    points: DataFrame,
    periods: DataFrame,
    on: str,
    at: str,
    *,
    preference: Sequence[ColumnLike],
    crowded: bool,
    how: str = "inner",
) -> DataFrame:
    """Join each point to a bounded number of periods that match its key and timestamp ``at``.

    The matches always include the period that ranks first by ``preference``; the caller selects
    it in an aggregation that it needs anyway. Pass the result of ``has_skewed_keys`` as ``crowded``.
    """
    if not crowded:
        return lookup_join(points, periods, on, how, covers(at))
    cells, probes = _explode_to_cells(points, periods, on, at)
    best_per_cell = first_per_group(cells.filter("_crowded"), [on, "_cell"], preference)
    cells = cells.filter("_crowded IS NULL").unionByName(best_per_cell).drop("_crowded")
    return lookup_join(probes, cells, [on, "_cell"], how, covers(at)).drop(
        "_cell", "_crowded"
    )


def filter_matched_periods(
    points: DataFrame, periods: DataFrame, on: str, at: str, *, crowded: bool
) -> DataFrame:
    """Return the periods that contain a point with the same key, possibly with duplicates.

    Any extra columns of ``points`` are kept and act as grouping keys for the match.
    """
    if not crowded:
        return lookup_join(points, periods, on, where=covers(at)).drop(at)
    cells, probes = _explode_to_cells(points, periods, on, at)
    # A skewed key's cell is fully contained in its periods, so one point per cell is enough.
    time_key = when(isnull("_crowded"), col(at)).alias("_time")
    deduped = probes.groupBy(*points.drop(at).columns, "_cell", time_key).agg(
        F.min(at).alias(at)
    )
    matched = lookup_join(deduped, cells, [on, "_cell"], where=covers(at))
    return matched.drop(at, "_time", "_cell", "_crowded")


def _find_skewed_keys(periods: DataFrame, on: str) -> DataFrame:
    key_counts = periods.groupBy(on).count()
    return key_counts.filter(f"count > {PERIOD_SKEW_THRESHOLD}").selectExpr(
        on, "true AS _crowded"
    )


def _explode_to_cells(
    points: DataFrame, periods: DataFrame, on: str, at: str
) -> tuple[DataFrame, DataFrame]:
    """Explode periods and points to one row per tree cell, flagging skewed keys in ``_crowded``."""
    periods = periods.distinct()
    skewed_keys = _find_skewed_keys(periods, on)
    unsplit = array(lit(_UNSPLIT_CELL).cast("long"))

    # At each level, the cells from `first` to `last` lie inside the period. Keep only the boundary
    # cells whose parent extends beyond the period; the rest are covered by their parents.
    covering_cells = expr(f"""flatten(transform(
            transform({_SHIFTS}, shift -> struct(
                shiftright(_from - 1, shift) + 1 AS first, shiftright(_to, shift) - 1 AS last)),
            run -> filter(
                array_union(sequence(run.first, run.first + 15), sequence(run.last - 15, run.last)),
                cell -> cell >= run.first AND cell <= run.last
                    AND ((cell & -16) < run.first OR (cell | 15) > run.last))))""")
    should_split = expr("_crowded AND valid_from IS NOT NULL")
    cells = (
        lookup_join(periods, skewed_keys, on, "left")
        .withColumns(
            {"_from": _leaf_cell_id("valid_from"), "_to": _leaf_cell_id("valid_to")}
        )
        .withColumn(
            "_cell", explode(when(should_split, covering_cells).otherwise(unsplit))
        )
        .drop("_from", "_to")
    )

    path = concat(
        unsplit, expr(f"transform({_SHIFTS}, shift -> shiftright(_at, shift))")
    )
    uses_tree = expr("_crowded AND _at IS NOT NULL")
    probes = (
        lookup_join(points, skewed_keys, on, "left")
        .withColumn("_at", _leaf_cell_id(at))
        .withColumn("_cell", explode(when(uses_tree, path).otherwise(unsplit)))
        .drop("_at")
    )
    return cells, probes


def _leaf_cell_id(time_col: str) -> Column:
    """Return the id of the one-microsecond leaf cell that contains the timestamp."""
    seconds = (col(time_col) - timestamp_ntz_literal("0001-01-01")).cast(
        "decimal(19, 6)"
    )
    return (seconds * 1_000_000).cast("long") + (1 << _TIME_BITS)
