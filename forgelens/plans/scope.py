"""Dashboard scopes, and helpers that assign rows to dashboards."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, lower

DEFAULT_DASHBOARD = "Dashboard"


@dataclass(frozen=True)
class PerCommunity:
    """Scope with one dashboard per community in ``names`` (all if None), built in a single pass."""

    names: tuple[str, ...] | None = None


# A string names a single dashboard that covers the whole source.
Scope = str | PerCommunity


def tag_dashboard(df: DataFrame, dashboard: Scope) -> DataFrame:
    """Add the ``dashboard`` column. A ``PerCommunity`` scope requires a ``community`` column."""
    if isinstance(dashboard, PerCommunity):
        if dashboard.names is not None:
            df = df.filter(col("community").isin(*dashboard.names))
        return df.withColumn("dashboard", col("community"))
    return df.withColumn("dashboard", lit(dashboard))


def with_target(df: DataFrame, suffix: str) -> DataFrame:
    """Add the ``target`` index name, built from the lowercased ``dashboard`` and ``suffix``."""
    return df.withColumn("target", concat(lower("dashboard"), lit(f"-{suffix}")))
