"""Check that the skew-resistant operators match naive single-machine implementations."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from forgelens.operators import overlap, periods
from forgelens.operators.frames import create_literal_df
from forgelens.operators.joins import lookup_join
from forgelens.operators.nulls import drop_rows_with_nulls, filter_rows_with_nulls
from forgelens.operators.ordered import SortedRows
from forgelens.operators.ranges import MAX_RANGES, Ranges
from forgelens.operators.ranking import exact_quantiles
from tests.support.compare import collect_by_key, get_final_plan, row_counts

pytestmark = pytest.mark.usefixtures("many_partitions")

SKEWED_GROUP_KEYS = st.sampled_from(["hot", "hot", "hot", "a", "z", None])


@given(
    st.lists(st.tuples(SKEWED_GROUP_KEYS, st.integers(-3, 3)), min_size=30, max_size=60)
)
def test_sorted_rows_carry_state_across_partitions(spark, pairs):
    rows = [(row_id, group, value) for row_id, (group, value) in enumerate(pairs)]
    result_df = (
        SortedRows.of(
            create_literal_df(spark, rows, "id long, g string, v long"), ["g"], ["id"]
        )
        .with_position("position")
        .with_running_total("v")
        .with_previous("id")
        .rows
    )
    expected = {}
    sorted_rows = sorted(rows, key=lambda row: (row[1] or "", row[0]))
    for position, (row_id, group, _) in enumerate(sorted_rows):
        group_rows = [row for row in rows if row[1] == group]
        preceding_rows = [row for row in group_rows if row[0] < row_id]
        previous_id = preceding_rows[-1][0] if preceding_rows else None
        expected[row_id] = (
            position,
            sum(r[2] for r in preceding_rows),
            sum(r[2] for r in group_rows),
            previous_id,
        )
    assert (
        collect_by_key(result_df, "id", "position", "before", "total", "previous.id")
        == expected
    )


def test_single_large_group_is_distributed_across_partitions_in_order(spark):
    df = spark.range(8_000).withColumn("g", lit("hot"))
    lagged_df = SortedRows.of(df, ["g"], ["id"]).with_previous("id").rows
    rows = lagged_df.select("id", spark_partition_id()).collect()
    assert [row_id for row_id, _ in rows] == list(range(8_000))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 2_000


def test_skew_join_applies_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS k", "xxhash64(id) AS v"
    )
    min_df = df.groupBy("k").agg(F.min("v").alias("lowest"))
    result_df = (
        lookup_join(df, min_df, "k", "left")
        .groupBy("k")
        .agg(expr("count_if(v > lowest)"))
    )
    assert "skew=true" in get_final_plan(result_df)


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 3) | st.integers(-(10**6), 10**6)),
        min_size=20,
    )
)
def test_exact_quantiles(spark, pairs):
    histogram_df = (
        create_literal_df(spark, pairs, "g long, v long").groupBy("g", "v").count()
    )
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10), "top": Fraction(1)}
    groups = {group: sorted(v for g, v in pairs if g == group) for group, _ in pairs}
    assert collect_by_key(
        exact_quantiles(histogram_df, ["g"], "v", quantiles), "g", *quantiles
    ) == {
        group: tuple(values[math.ceil(q * len(values)) - 1] for q in quantiles.values())
        for group, values in groups.items()
    }


@pytest.mark.parametrize("crowded", [False, True])
def test_period_join_strategies_match_brute_force(spark, crowded):
    rng = random.Random(3)
    times = [
        datetime(2015, 1, 1) + timedelta(days=day, microseconds=offset)
        for day in range(150)
        for offset in (-1, 0, 1)
    ]
    intervals = [
        (1, 500, datetime(1900, 1, 1), times[200]),
        (1, 501, None, None),
        (1, 502, times[0], None),
    ]
    for label in range(200):
        start = rng.randrange(5, 430)
        intervals.append(
            (
                1 if label % 20 else 2,
                label,
                times[start],
                times[start + rng.randint(-3, 15)],
            )
        )
    points = [
        (n, rng.choice([1, 1, 2, 3]), rng.choice(times) if n > 9 else None)
        for n in range(200)
    ]
    matching_labels = {
        point_id: [
            label
            for interval_key, label, start, end in intervals
            if interval_key == key
            and (start is None or (time and end and start <= time < end))
        ]
        for point_id, key, time in points
    }

    periods_df = create_literal_df(
        spark,
        intervals,
        "k long, label long, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    points_df = create_literal_df(spark, points, "id long, k long, at timestamp_ntz")
    assert periods.has_skewed_keys(periods_df, "k")
    joined_df = periods.join_periods(
        points_df,
        periods_df,
        "k",
        "at",
        preference=["label"],
        crowded=crowded,
        how="left",
    )
    min_label_df = joined_df.groupBy("id").agg(F.min("label").alias("label"))
    assert collect_by_key(min_label_df, "id", "label") == {
        n: min(labels, default=None) for n, labels in matching_labels.items()
    }
    matched_df = periods.filter_matched_periods(
        points_df, periods_df, "k", "at", crowded=crowded
    )
    assert {row.label for row in matched_df.select("label").collect()} == set().union(
        *matching_labels.values()
    )


@pytest.fixture
def sets(monkeypatch) -> dict[int, set[int]]:
    """Return sets that include near and exact duplicates and all share a common member."""
    monkeypatch.setattr(overlap, "TILE_ROWS", 7)
    rng = random.Random(5)
    patterns = [rng.sample(range(1, 40), rng.randint(1, 12)) for _ in range(8)]
    return {
        owner: {0, *(member for member in rng.choice(patterns) if rng.random() < 0.8)}
        | ({100 + owner} if owner % 3 == 0 else set())
        for owner in range(60)
    }


def compute_overlaps(sets: dict[int, set[int]]) -> list[tuple]:
    return [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
    ]


def make_membership_df(spark, sets: dict[int, set[int]]):
    rows = [(owner, member) for owner, members in sets.items() for member in members]
    return create_literal_df(spark, rows * 2, "owner long, member long")


@pytest.mark.parametrize(
    ("similarity", "shared", "size"),
    [(Fraction(1, 2), 5, 1), (Fraction(2, 5), 1, 5), (Fraction(1), 1, 1)],
)
def test_similar_sets_matches_brute_force(spark, sets, similarity, shared, size):
    expected = Counter(
        (a, b, size_a, size_b, intersection_size)
        for a, b, size_a, size_b, intersection_size in compute_overlaps(sets)
        if intersection_size >= shared
        and min(size_a, size_b) >= size
        and intersection_size >= similarity * (size_a + size_b - intersection_size)
    )
    assert expected
    actual = row_counts(
        overlap.similar_sets(make_membership_df(spark, sets), similarity, shared, size)
    )
    assert actual == expected


def test_overlapping_sets(spark, sets):
    assert row_counts(
        overlap.overlapping_sets(make_membership_df(spark, sets))
    ) == Counter(compute_overlaps(sets))


def test_null_filters_split_complete_and_incomplete_rows(spark):
    df = create_literal_df(
        spark, [(1, "", 0), (2, None, 0), (3, None, None)], "id long, a string, b long"
    )
    assert collect_by_key(drop_rows_with_nulls(df), "id", "a") == {1: ""}
    assert collect_by_key(filter_rows_with_nulls(df), "id", "missing") == {
        2: "a",
        3: "a,b",
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_self_join_distributes_hot_key_across_partitions(
    spark, configure, monkeypatch, broadcast_limit
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )
    monkeypatch.setattr(overlap, "TILE_ROWS", 50)
    membership_df = spark.range(300, numPartitions=1).selectExpr(
        "id AS owner", "id div 300 AS member"
    )
    pairs_df = overlap._self_join(membership_df, "member", lit(True))
    partition_sizes = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 300 * 300
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_ranges_cover_all_values_and_exclude_largest_gaps(spark):
    values = [None, -5, *range(10**6, 2 * 10**6, 1000)]
    df = create_literal_df(spark, [[value] for value in values], "id long")
    ranges = Ranges.covering(df, "id")
    assert len(ranges.bounds) == MAX_RANGES and ranges.bounds[0] == (-5, -5)
    assert df.filter(ranges.hold("id")).count() == len(values) - 1
    assert Ranges.covering(df.limit(0), "id") == Ranges(())
