"""Check captured URLs against a blocklist as of each capture's fetch time.

The blocklist is a changelog of timestamped *entries*. From ``listed_at`` onward, the ``action`` for
a ``pattern`` is ``block``, ``allow`` or ``remove``, which delists it. An entry may also expire at
``expires_at``. A domain that changed owners is therefore blocked only for the affected period.

A pattern is a host with an optional path. It matches that host and its subdomains, and that path
and its subpaths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    asc_nulls_first,
    col,
    concat_ws,
    desc,
    desc_nulls_first,
    expr,
    isnotnull,
    least,
    lit,
    max_by,
    posexplode,
    split,
    struct,
)

from forgelens.llm import urls
from forgelens.llm.frames import stage, with_lookup_columns
from forgelens.operators.frames import union_all
from forgelens.operators.joins import lookup_join
from forgelens.operators.ordered import SortedRows

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries to ``rule`` (normalised pattern), ``action``, ``valid_from``, ``valid_to``.

    An interval ends at the rule's next entry or its own expiry; a null ``valid_to`` is open-ended.
    Intervals for the same rule never overlap. Entries without a host, date or known action are
    ignored, and duplicates count once. Timestamp ties go to the strictest action, then the latest
    expiry.
    """
    expiry = col("expires_at") if "expires_at" in entries.columns else lit(None)
    pattern = col("pattern")
    valid_entries = entries.filter(
        urls.host(pattern).isNotNull()
        & col("action").isin(*ACTIONS)
        & isnotnull("listed_at")
    ).select(
        concat_ws("/", urls.host(pattern), urls.path_segments(pattern)).alias("rule"),
        "action",
        col("listed_at").alias("valid_from"),
        expiry.cast(entries.schema["listed_at"].dataType).alias("expiry"),
    )
    precedence = array_position(lit(list(ACTIONS)), col("action"))
    latest_first = [desc("valid_from"), precedence.desc(), desc_nulls_first("expiry")]
    return (
        SortedRows.of(valid_entries, ["rule"], latest_first)
        .with_previous("valid_from")
        .rows.withColumn("valid_to", least("expiry", "previous.valid_from"))
        .select("rule", "action", "valid_from", "valid_to")
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)")
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching entry, based on ``url`` and ``fetched_at``.

    The entry is added as ``rule``, ``action``, ``valid_from`` and ``valid_to``. Among entries
    active at fetch time, the longest host wins, then the longest path, so a specific ``allow``
    overrides a broad ``block``. If nothing matches, or the URL or timestamp is null, these columns
    are null and the capture isn't blocked. Each row is evaluated independently and returned once.
    """
    intervals = stage(
        validity_intervals(entries),
        labels=expr("max(size(split(substring_index(rule, '/', 1), '[.]')))"),
        segments=expr("max(size(split(rule, '/'))) - 1"),
    )
    join_key = struct("url", "fetched_at")
    rules = _candidate_rules(
        intervals.metrics["labels"] or 1, intervals.metrics["segments"] or 0
    )
    candidates = (
        captures.select(
            join_key.alias("key"),
            split(urls.host(col("url")), "[.]").alias("labels"),
            urls.path_segments(col("url")).alias("segments"),
        )
        .filter("key.fetched_at IS NOT NULL AND labels IS NOT NULL")
        .select("key", posexplode(rules).alias("narrowness", "rule"))
    )
    matched = lookup_join(
        candidates, intervals.rows.select("rule").distinct(), "rule", "semi"
    )
    best_matches = (
        _as_of_join(matched.distinct(), intervals.rows)
        .groupBy("key")
        .agg(max_by("entry", "narrowness").alias("entry"))
    )

    def derive_columns(match: Column) -> dict[str, Column]:
        entry = {name: match["entry"][name] for name in intervals.rows.columns}
        return {"blocked": entry["action"].eqNullSafe("block"), **entry}

    return with_lookup_columns(captures, join_key, best_matches, derive_columns)


def _candidate_rules(max_labels: int, max_segments: int) -> Column:
    """Generate the rules that could match a URL, broadest first, up to the blocklist's max depth."""
    return expr(f"""flatten(transform(
            sequence(1, least(size(labels), {max_labels:d})),
            n -> transform(
                sequence(0, least(size(segments), {max_segments:d})),
                m -> concat_ws('/', array_join(slice(labels, -n, n), '.'), slice(segments, 1, m))
        )))""")


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Inner-join candidates to the ``entry`` active at fetch time, with one sort of both sides.

    The sort range-partitions each rule's timeline. This avoids skew from hosts with many captures
    or rules with many entries, and never produces a cross product of the two.
    """
    starts = intervals.selectExpr("rule", "valid_from AS instant", "struct(*) AS entry")
    timeline = union_all(
        [starts, candidates.withColumn("instant", col("key.fetched_at"))]
    )
    return (
        SortedRows.of(timeline, ["rule"], ["instant", asc_nulls_first("key")])
        .with_latest("entry")
        .rows.filter("key IS NOT NULL AND latest IS NOT NULL")
        .filter("latest.valid_to IS NULL OR instant < latest.valid_to")
        .selectExpr("key", "narrowness", "latest AS entry")
    )
