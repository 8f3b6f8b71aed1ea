"""Compare two versions of a table by unique key.

Each key's rows are returned as the structs ``old`` and ``new``, with null on the side where the key
is missing. Row comparison is null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from forgelens.operators.frames import column_names
from forgelens.operators.joins import KeySet


def differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ, with both versions."""
    return _full_outer_join(old, new, [key]).filter("old IS DISTINCT FROM new")


def outcomes(
    old: DataFrame | None,
    new: DataFrame,
    key: str | Sequence[str],
    affected_keys: KeySet | None = None,
) -> DataFrame:
    """Return each key's latest ``row``, classified as inserted, updated, deleted or unchanged.

    If only ``affected_keys`` can differ, the other rows are not shuffled. The affected keys may be
    specified using a subset of the key columns.
    """
    if old and affected_keys:
        has_null_key = " OR ".join(f"{name} IS NULL" for name in column_names(key))
        (before, _), (after, unchanged) = (
            affected_keys.split(df, has_null_key) for df in (old, new)
        )
        versions = (struct(*new.columns).alias(name) for name in ("old", "new", "row"))
        return outcomes(before, after, key).union(
            unchanged.select(*versions, lit("unchanged"))
        )
    return _full_outer_join(old or new.limit(0), new, column_names(key)).selectExpr(
        "old",
        "new",
        "coalesce(new, old) AS row",
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                WHEN old <=> new THEN 'unchanged' ELSE 'updated' END AS outcome""",
    )


def _full_outer_join(old: DataFrame, new: DataFrame, key_cols: list[str]) -> DataFrame:
    before = old.select(*key_cols, struct(*new.columns).alias("old"))
    after = new.select(*key_cols, struct(*new.columns).alias("new"))
    return before.join(after, key_cols, "full")
