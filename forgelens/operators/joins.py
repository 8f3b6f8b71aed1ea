"""Equi-joins that handle skewed or null join keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, equal_null, expr, lit

from forgelens.operators.bloom import with_possible_match
from forgelens.operators.frames import column_names, union_all
from forgelens.session import SPLIT_SKEWED_JOINS, max_broadcast_rows, set_if_unset
from forgelens.workspace import Intermediate, materialize


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df``, which has few rows per key.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution (AQE)
    splits the skewed partition of ``df`` across tasks. By default AQE skips that optimization in
    two common cases, both of which are handled here:

    * The next step would reuse the join's partitioning. A session setting forces the split.
    * ``lookup_df`` was just aggregated by the join key, so it has no shuffle of its own to re-read.
      ``greatest(key, key)`` equals the key but hides that partitioning from the planner.
    """
    set_if_unset(df.sparkSession, SPLIT_SKEWED_JOINS, "true")
    keys = column_names(on)
    aliases = {key: f"_entry_{key}" for key in keys}
    key_exprs = (f"greatest({key}, {key}) AS {alias}" for key, alias in aliases.items())
    lookup_df = lookup_df.selectExpr(f"* EXCEPT ({', '.join(keys)})", *key_exprs)
    condition = expr(" AND ".join(f"{key} = {alias}" for key, alias in aliases.items()))
    if where is not None:
        condition &= where
    return df.join(lookup_df, condition, how).drop(*aliases.values())


def split_by_key_frequency(
    lookup_df: DataFrame, df: DataFrame, on: str, capacity: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``lookup_df`` into its most referenced rows, up to ``capacity``, and the remainder.

    The remainder is None if everything fits. Rows that ``df`` never references are dropped. Only
    the distinct reference counts are collected, and n rows produce fewer than sqrt(2n) of those.
    """
    counted = materialize(
        lookup_df.join(df.groupBy(on).agg(F.count("*").alias("_demand")), on)
    )
    for frequency, count in sorted(
        counted.groupBy("_demand").count().collect(), reverse=True
    ):
        if (capacity := capacity - count) < 0:
            is_hot = col("_demand") > frequency
            return counted.filter(is_hot).drop("_demand"), counted.filter(~is_hot).drop(
                "_demand"
            )
    return counted.drop("_demand"), None


@dataclass(frozen=True)
class KeySet:
    """A set of keys for filtering a larger table without shuffling its non-matching rows.

    ``rows`` holds the key columns, named as in that table, and has at most ``size`` rows. A small
    set is broadcast. For a large set, a Bloom filter prefilters the table before the exact join.
    """

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, keys: DataFrame) -> "KeySet":
        """Eagerly materialize and count the distinct keys."""
        stored = Intermediate(keys.distinct(), size=F.count("*"))
        return cls(stored.rows, stored.metrics["size"])

    @property
    def is_small(self) -> bool:
        return self.size < max_broadcast_rows(self.rows.sparkSession)

    @property
    def entries(self) -> DataFrame:
        """The keys as a join input, with a broadcast hint if the set is small."""
        return broadcast(self.rows) if self.is_small else self.rows

    def flagged(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add ``flag_col``, which is false only for rows that definitely match no key."""
        if not max_broadcast_rows(df.sparkSession):
            return df.withColumn(flag_col, lit(True))
        return with_possible_match(df, self.rows, self.size, flag_col)

    def split(
        self, df: DataFrame, or_condition: str = "false"
    ) -> tuple[DataFrame, DataFrame]:
        """Split into rows that may match a key or that satisfy ``or_condition``, and the rest."""
        flagged = self.flagged(df, "_is_near")
        may_match = expr(f"_is_near OR ({or_condition})")
        return flagged.filter(may_match).drop("_is_near"), flagged.filter(
            ~may_match
        ).drop("_is_near")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key (semi join). Null keys never match."""
        candidates = df if self.is_small else self.split(df)[0]
        return lookup_join(candidates, self.entries, self.rows.columns, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``matching`` excludes (anti join)."""
        candidates, *rest = [df] if self.is_small else self.split(df)
        return union_all(
            [lookup_join(candidates, self.entries, self.rows.columns, "anti"), *rest]
        )


def filter_referencing_rows(df: DataFrame, **key_dfs: DataFrame) -> DataFrame:
    """Keep rows where any named column matches its single-column key DataFrame, in one scan.

    The keys are computed eagerly. Very few non-matching rows are shuffled.
    """
    key_sets = {
        column: KeySet.of(keys.toDF(column)) for column, keys in key_dfs.items()
    }
    if not (
        non_empty := {column: keys for column, keys in key_sets.items() if keys.size}
    ):
        return df.limit(0)
    flagged = df
    has_match = " OR ".join(f"_has_{column}" for column in non_empty)
    if not all(keys.is_small for keys in non_empty.values()):
        for column, keys in non_empty.items():
            flagged = keys.flagged(flagged, f"_has_{column}")
        flagged = flagged.filter(has_match).select(*df.columns)
    for column, keys in non_empty.items():
        key_flags = keys.entries.withColumn(f"_has_{column}", lit(True))
        flagged = lookup_join(flagged, key_flags, column, "left")
    return flagged.filter(has_match).select(*df.columns)


def translate(df: DataFrame, mapping_df: DataFrame, *columns: str) -> DataFrame:
    """Remap ``columns`` using the (old, new) pairs in ``mapping_df``, dropping unmatched rows."""
    for column in columns:
        translated = lookup_join(df, mapping_df.toDF(column, "_translation"), column)
        df = translated.drop(column).withColumnRenamed("_translation", column)
    return df


def left_join_one_to_many(
    parent_df: DataFrame, child_df: DataFrame, on: str
) -> DataFrame:
    """Left join ``parent_df``, which has unique keys, to a possibly skewed ``child_df``.

    Spark can't split skewed partitions on the right side of a left join, so the matched and
    unmatched rows are computed separately.
    """
    unmatched_parents = parent_df.join(child_df.select(on).distinct(), on, "anti")
    return union_all([unmatched_parents, lookup_join(child_df, parent_df, on)])


def join_null_safe(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left-sided join in which null keys match each other."""
    aliases = {key: f"_other_{key}" for key in column_names(on)}
    condition = reduce(and_, (equal_null(key, alias) for key, alias in aliases.items()))
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
