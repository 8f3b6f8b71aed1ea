"""Composite keys for pooled sources: structs of an ``origin`` and that source's ``local`` key.

These functions also accept the plain keys of a single source, whose origin is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from forgelens.functions.times import ColumnLike, as_column


def build_pooled_key(local_key: ColumnLike) -> Column:
    """Build a composite key from the ``origin`` column and a local key."""
    return struct("origin", as_column(local_key).alias("local"))


def is_pooled(df: DataFrame, key: str) -> bool:
    data_type = df.schema[key].dataType
    return isinstance(data_type, StructType) and data_type.names == ["origin", "local"]


def get_origin_column(df: DataFrame, key: str) -> Column:
    return col(f"{key}.origin") if is_pooled(df, key) else lit(0)


def get_local_key_name(df: DataFrame, key: str) -> str:
    """Return the column path of the source-local key, for use in selects and filters."""
    return f"{key}.local" if is_pooled(df, key) else key


def with_local_keys(df: DataFrame, but: Sequence[str] = ()) -> DataFrame:
    """Convert pooled keys to local keys, except those in ``but``. Unpooled data is unchanged."""
    pooled_columns = (
        name for name in df.columns if name not in but and is_pooled(df, name)
    )
    return df.withColumns({name: df[name]["local"] for name in pooled_columns})
