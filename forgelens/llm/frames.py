"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    translate,
)

from forgelens.operators.joins import lookup_join
from forgelens.session import SHUFFLE_CLEANUP_SETTING, recommended
from forgelens.sources import SourceLike, open_source
from forgelens.workspace import Intermediate

MAX_TASKS = 1 << 16

DeriveFn = Callable[[Column], dict[str, Column]]


def read_table(spark: SparkSession, source: SourceLike, name: str) -> DataFrame:
    return open_source(spark, source).read(name)


def sanitize_text(text_col: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(text_col), lit("")))


def lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def stage(df: DataFrame, **metrics: Column) -> Intermediate:
    """Materialize an intermediate result in the shared directory and clean up its shuffle files."""
    with recommended(df.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
        return Intermediate(df, **metrics)


def group_by_partition_id(df: DataFrame, id_col: str, num_groups: int) -> GroupedData:
    """Repartition and group by an id column with values below ``num_groups``.

    Each task gets one group, or an even share of the groups if there are more than ``MAX_TASKS``.
    """
    return df.repartitionById(min(num_groups, MAX_TASKS), id_col).groupBy(id_col)


def with_derived_columns(df: DataFrame, value: Column, derive: DeriveFn) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``derive`` returns for it."""
    temp_col = _unused_column_name(df, "value")
    return (
        df.withColumn(temp_col, value).withColumns(derive(col(temp_col))).drop(temp_col)
    )


def with_lookup_columns(
    df: DataFrame, key: Column, lookup_df: DataFrame, derive: DeriveFn
) -> DataFrame:
    """Left join on ``key == lookup_df.key`` and add the columns derived from the matching row.

    ``derive`` receives the matching row as a struct, or null if there is no match. Skewed join keys
    and overlapping column names are both supported.
    """
    key_col = _unused_column_name(df, "key")
    match_col = _unused_column_name(df, "found")
    entries_df = lookup_df.select(
        col("key").alias(key_col), struct("*").alias(match_col)
    )
    joined_df = lookup_join(df.withColumn(key_col, key), entries_df, key_col, "left")
    return joined_df.withColumns(derive(col(match_col))).drop(key_col, match_col)


def _unused_column_name(df: DataFrame, name: str) -> str:
    while any(column.lower().endswith(name) for column in df.columns):
        name += "_"
    return name
