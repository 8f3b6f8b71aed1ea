from collections import Counter

import pytest
from xxhash import xxh64

from forgelens.llm.sharding import ShardTable, slot_preferences, write_shards
from tests.llm.corpora import documents, make_edge_case_rows, with_clashing_columns
from tests.support.compare import get_final_plan, row_counts

NAMES = [f"s{i:02d}" for i in range(50)]


def test_assigns_preferred_free_slots_round_robin():
    owners = {}
    for i in range(101):
        shard = NAMES[i % 7]
        owners[
            next(slot for slot in slot_preferences(shard, 101) if slot not in owners)
        ] = shard
    assert sorted(slot_preferences("any", 101)) == list(range(101))
    assert dict(enumerate(ShardTable.fill(NAMES[6::-1], 101).owners)) == owners


def test_slot_counts_are_balanced_or_proportional_to_weights():
    slot_counts = Counter(ShardTable.fill(NAMES).owners).values()
    assert max(slot_counts) - min(slot_counts) == 1
    assert Counter(ShardTable.fill({"a": 1, "b": 3}, 1009).owners) == {
        "a": 253,
        "b": 756,
    }


def test_removing_shard_reassigns_few_other_slots():
    before = ShardTable.fill(NAMES).owners
    after = ShardTable.fill(NAMES[1:]).owners
    assert sum(
        old not in (new, NAMES[0]) for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"),
    [([], 7), (["a", "a"], 7), ({"a": 0}, 7), (["a"], 9), (NAMES, 7)],
)
def test_rejects_invalid_shard_config(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, slots)


def test_assigns_rows_to_slots_by_key_hash(spark):
    sharded_df = ShardTable.fill(NAMES, 101).place(spark.range(-50, 50), "id")
    for key, slot in sharded_df.select("id", "slot").collect():
        assert (
            slot == int.from_bytes(xxh64(str(key), seed=42).digest(), signed=True) % 101
        )


def test_distributes_rows_evenly_without_shuffle(spark):
    sharded_df = ShardTable.fill(NAMES[:10]).place(spark.range(50_000), "id")
    assert "Exchange hashpartitioning" not in get_final_plan(sharded_df)
    assert all(
        4700 < count < 5300
        for _, count in sharded_df.groupBy("shard").count().collect()
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_write_shards_preserves_all_rows(spark, tmp_path, rows):
    shard_table = ShardTable.fill(NAMES, 101)
    corpus_df = with_clashing_columns(documents(spark, rows))
    written_df = write_shards(shard_table.place(corpus_df), str(tmp_path / "shards"))
    assert row_counts(written_df.drop("slot", "shard")) == row_counts(
        corpus_df.drop("slot", "shard")
    )
    assignments = set(row_counts(written_df.select("doc_id", "slot", "shard")))
    assert len(assignments) == len({doc_id for doc_id, _ in rows})
    assert all(shard_table.owners[slot] == shard for _, slot, shard in assignments)
