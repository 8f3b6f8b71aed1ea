"""Replace integer ids with their 1-based dense ranks within each group.

A mapping with one row per id would be as large as the tables being renumbered, and every reference
would require a shuffle. Instead, each row covers a *block* of 64 consecutive ids, with a bitmap of
the ids in use and the count of ids in earlier blocks. Any ids work; denser ids give a smaller table.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, expr, shiftright

from forgelens.operators.joins import lookup_join
from forgelens.operators.ordered import SortedRows
from forgelens.workspace import materialize


@dataclass(frozen=True)
class Numbering:
    """A mapping from ids to their dense ranks, grouped by the column ``by``."""

    by: str
    _blocks: DataFrame

    @classmethod
    def of(cls, df: DataFrame, by: str, id_col: str) -> "Numbering":
        """Eagerly rank the values of ``id_col``. Duplicates are allowed and nulls are ignored."""
        bitmap = expr(f"bit_or(shiftleft(1L, int({id_col} & 63))) AS _used")
        blocks = df.dropna(subset=[by, id_col]).groupBy(by, _block(id_col)).agg(bitmap)
        counted = SortedRows.of(blocks, [by], ["_block"]).with_running_total(
            bit_count("_used")
        )
        lookup_df = counted.rows.selectExpr(by, "_block", "_used", "before AS _before")
        return cls(by, materialize(lookup_df))

    def apply(self, df: DataFrame, id_col: str) -> DataFrame:
        """Replace each id in ``id_col`` with its rank, or null if it isn't in the row's group.

        If ``df`` has no ``by`` column, each row is emitted once per group that contains its id,
        and dropped if there is none.
        """
        on, how = (
            (["_block", self.by], "left")
            if self.by in df.columns
            else ("_block", "inner")
        )
        # Shift out the bits of higher ids, so that this id's bit becomes the sign bit.
        shifted = expr(f"shiftleft(_used, int(63 - ({id_col} & 63)))")
        joined = lookup_join(
            df.select("*", _block(id_col)), self._blocks, on, how, shifted < 0
        )
        numbered = joined.withColumn(id_col, col("_before") + bit_count(shifted))
        return numbered.drop("_block", "_used", "_before")


def _block(id_col: str) -> Column:
    return shiftright(id_col, 6).alias("_block")
