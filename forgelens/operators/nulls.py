"""Split a table into rows with and without nulls. Empty strings do not count as missing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_null_column_names(df: DataFrame) -> DataFrame:
    """Add ``missing``: the comma-separated names of the row's null columns, or an empty string."""
    name_exprs = ", ".join(
        f"if(`{name}` IS NULL, '{name}', NULL)" for name in df.columns
    )
    return df.withColumn("missing", expr(f"concat_ws(',', {name_exprs})"))


def filter_rows_with_nulls(df: DataFrame) -> DataFrame:
    """Return the rows that contain a null, with the null columns listed in ``missing``."""
    return with_null_column_names(df).filter("missing != ''")


def drop_rows_with_nulls(df: DataFrame) -> DataFrame:
    """Drop the rows that contain a null.

    Unlike ``dropna``, per-column predicates can each be pushed down to their source.
    """
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in df.columns))
