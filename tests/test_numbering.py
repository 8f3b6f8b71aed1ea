from collections import Counter

import pytest

from forgelens.operators.frames import create_literal_df
from forgelens.operators.numbering import Numbering
from tests.support.compare import row_counts
from tests.support.shuffles import shuffles


@pytest.mark.usefixtures("many_partitions")
def test_maps_arbitrary_ids_to_dense_ranks_within_each_group(spark):
    ids_by_group = {
        "a": [-(2**63), -65, -64, -1, 0, 63, 64, 2**40, 2**63 - 1],
        "b": range(0, 400, 7),
    }
    ranks = {
        (group, old_id): rank
        for group in ids_by_group
        for rank, old_id in enumerate(ids_by_group[group], 1)
    }
    schema = "part string, old long"
    duplicated_df = create_literal_df(
        spark, [*ranks, *ranks, ("a", None), (None, 1)], schema
    )
    numbering = Numbering.of(duplicated_df, "part", "old")

    lookup_keys = [*ranks, ("a", 7), ("b", 1), ("b", None)]
    df = create_literal_df(spark, lookup_keys, schema).selectExpr("*", "old AS id")
    expected = Counter((*key, ranks.get(key)) for key in lookup_keys)
    assert row_counts(numbering.apply(df, "id")) == expected
    inferred_groups_df = numbering.apply(df.drop("part").distinct(), "id").select(
        "part", "old", "id"
    )
    assert row_counts(inferred_groups_df) == Counter(
        (*key, rank) for key, rank in ranks.items()
    )


def test_avoids_full_shuffle_when_ids_exceed_broadcast_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    df = spark.range(64_000).selectExpr("id AS old", "id", "id % 2 AS part")
    with shuffles(spark) as shuffle_metrics:
        numbered_df = Numbering.of(df, "part", "id").apply(df, "id")
        assert numbered_df.filter("id = old div 2 + 1").count() == 64_000
    assert shuffle_metrics.most_rows < 64_000 / 20
