"""Exact set overlap joins that avoid generating every pair for every shared member.

Both operators take ``members``, which has one row per set id (``owner``) and element (``member``).
They return pairs with ``owner_a < owner_b``, the set sizes ``size_a`` and ``size_b``, and the
intersection size ``shared``.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from forgelens.operators.joins import lookup_join
from forgelens.operators.ordered import SortedRows
from forgelens.workspace import materialize, self_contained

TILE_ROWS = 2_000


@self_contained
def similar_sets(
    members: DataFrame, min_similarity: Fraction, min_shared: int = 1, min_size: int = 1
) -> DataFrame:
    """Return all pairs whose Jaccard similarity (intersection over union) meets the threshold.

    Uses the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection" (2008). Each set is sorted by ascending member frequency. Sufficiently
    similar sets must share a member early in that order, so only their prefixes are joined. A very
    frequent member, such as a bulk import or a bot, sorts last and generates no candidates, but
    still counts when the candidates are verified.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("the similarity threshold must lie above 0 and not above 1")
    num = min_similarity.numerator
    denom = min_similarity.denominator

    def meets_threshold(shared: str, size_sum: str) -> str:
        """Build an integer-only SQL predicate for ``min_shared`` and Jaccard >= num / denom."""
        return f"{shared} >= {min_shared} AND {shared} * {num + denom} >= ({size_sum}) * {num}"

    members = materialize(members.select("owner", "member").distinct())
    sizes = members.groupBy("owner").agg(count("*").alias("size"))
    eligible_sets = sizes.filter(f"size >= {max(min_size, min_shared)}")
    sized = materialize(lookup_join(members, eligible_sets, "owner"))
    frequencies = sized.groupBy("member").agg(count("*").alias("frequency"))
    shared_members = lookup_join(sized, frequencies.filter("frequency > 1"), "member")
    # `remaining` is an upper bound on a pair's overlap if this is their first common member.
    ranked = (
        SortedRows.of(shared_members, by=["owner"], order=["frequency", "member"])
        .with_running_total(lit(1))
        .rows.selectExpr("member", "owner", "size", "total - before AS remaining")
    )
    prefixes = materialize(
        ranked.filter(
            f"remaining >= {min_shared} AND remaining * {denom} >= size * {num}"
        )
    )
    # The smaller set of a pair can use a shorter prefix, as the other set is at least as large.
    candidates = (
        _self_join(prefixes, "member", expr(meets_threshold("remaining", "2 * size")))
        .filter("size_a < size_b OR (size_a = size_b AND owner_a < owner_b)")
        .filter(meets_threshold("least(remaining_a, remaining_b)", "size_a + size_b"))
        .select("owner_a", "owner_b", "size_a", "size_b")
        .distinct()
    )
    members_a = lookup_join(
        sized.selectExpr("owner AS owner_a", "member"), candidates, "owner_a"
    )
    members_b = sized.selectExpr("owner AS owner_b", "member")
    verified = (
        lookup_join(members_a, members_b, ["owner_b", "member"], "semi")
        .groupBy("owner_a", "owner_b", "size_a", "size_b")
        .agg(count("*").alias("shared"))
        .filter(meets_threshold("shared", "size_a + size_b"))
    )
    return verified.selectExpr(
        "least(owner_a, owner_b) AS owner_a",
        "greatest(owner_a, owner_b) AS owner_b",
        "if(owner_a < owner_b, size_a, size_b) AS size_a",
        "if(owner_a < owner_b, size_b, size_a) AS size_b",
        "shared",
    )


def overlapping_sets(members: DataFrame) -> DataFrame:
    """Return all pairs of sets that share at least one member.

    Members with identical owners are first collapsed into one representative with a count, so a
    million commits shared by the same hundred forks generate their pairs only once. Owner sets
    are compared by a 128-bit fingerprint and are never collected into a list. Every generated
    pair belongs to the result.
    """
    members = materialize(members.select("owner", "member").distinct())
    fingerprints = members.groupBy("member").agg(
        count("*").alias("owners"),
        expr("bit_xor(xxhash64(1, owner)) AS first_half"),
        expr("bit_xor(xxhash64(2, owner)) AS second_half"),
    )
    representatives = (
        fingerprints.filter("owners > 1")
        .groupBy("owners", "first_half", "second_half")
        .agg(F.min("member").alias("member"), count("*").alias("alike"))
    )
    sizes = members.groupBy("owner").agg(count("*").alias("size"))
    sized = materialize(
        lookup_join(lookup_join(members, representatives, "member"), sizes, "owner")
    )
    return (
        _self_join(sized, "member", lit(True))
        .filter("owner_a < owner_b")
        .groupBy("owner_a", "owner_b", "size_a", "size_b")
        .agg(F.sum("alike_a").alias("shared"))
    )


def _self_join(rows: DataFrame, on: str, left_filter: Column) -> DataFrame:
    """Self-join ``rows`` on a key, suffixing the other columns with ``_a`` and ``_b``.

    AQE detects skew from input size, so it misses joins whose output explodes. Hot keys are
    therefore salted on both sides, splitting their pairs into square tiles with separate join
    keys. The partition count and join strategy are pinned because the inputs are small relative
    to the output: Spark would otherwise broadcast them or coalesce all tiles into one task.
    """
    tile_counts = rows.groupBy(on).agg(expr(f"ceil(count(*) / {TILE_ROWS}) AS tiles"))
    tiled = lookup_join(rows, tile_counts.filter("tiles > 1"), on, "left").fillna(
        {"tiles": 1}
    )
    salt = "pmod(xxhash64(owner), tiles)"
    all_salts = "explode(sequence(0, tiles - 1))"
    value_cols = [name for name in rows.columns if name != on]
    left = tiled.filter(left_filter).selectExpr(
        on,
        f"{salt} AS row",
        f"{all_salts} AS col",
        *(f"{c} AS {c}_a" for c in value_cols),
    )
    right = tiled.selectExpr(
        on,
        f"{all_salts} AS row",
        f"{salt} AS col",
        *(f"{c} AS {c}_b" for c in value_cols),
    )
    join_keys = [on, "row", "col"]
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.repartition(num_partitions, *join_keys) for side in (left, right)
    )
    return left.join(right.hint("merge"), join_keys).drop("row", "col")
