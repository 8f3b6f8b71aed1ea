"""Range predicates that enable data skipping when scanning for a set of ids or dates."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, floor, lit
from pyspark.sql.types import DateType

CELLS = 4_096
MAX_RANGES = 32


@dataclass(frozen=True)
class Ranges:
    """A small set of closed ranges that cover a column's values and exclude its largest gaps.

    With a single min-max range, one outlier could force a scan of the full history. The ranges
    are still simple comparisons, so they can be pushed down to Parquet file statistics.
    """

    bounds: tuple[tuple[Any, Any], ...]

    @classmethod
    def covering(
        cls, df: DataFrame, column: str, min_max: tuple | None = None
    ) -> "Ranges":
        """Build ranges for an integer or date column. Passing a known ``min_max`` saves a scan."""
        min_value, max_value = min_max or df.agg(F.min(column), F.max(column)).first()
        if min_value == max_value:
            return cls(() if min_value is None else ((min_value, max_value),))
        if isinstance(df.schema[column].dataType, DateType):
            normalized = datediff(column, lit(min_value)) / (max_value - min_value).days
        else:
            normalized = (col(column) - float(min_value)) / float(max_value - min_value)
        bin_stats = df.groupBy(floor(normalized * CELLS)).agg(
            F.min(column), F.max(column)
        )
        bins = sorted(
            (low, high) for _, low, high in bin_stats.collect() if low is not None
        )
        indices_by_gap = sorted(
            range(1, len(bins)), key=lambda i: bins[i - 1][1] - bins[i][0]
        )
        splits = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(bins)]
        return cls(
            tuple((bins[start][0], bins[end - 1][1]) for start, end in pairwise(splits))
        )

    def hold(self, column: str) -> Column:
        """Return a predicate for whether the column's value falls within any range."""
        return self.any(col(column).between)

    def any(self, predicate: Callable[[Any, Any], Column]) -> Column:
        """Apply ``predicate`` to each range's bounds and combine the results with OR."""
        return reduce(
            or_, (predicate(*endpoints) for endpoints in self.bounds), lit(False)
        )
