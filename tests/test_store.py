import random

import pytest
from pyspark.sql.functions import lit

from forgelens.operators.frames import create_literal_df
from forgelens.session import recommended
from forgelens.sinks import store as store_module
from forgelens.sinks.store import TableStore
from forgelens.sources import MissingTable
from tests.support.compare import collect_by_key, row_counts


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path)


@pytest.fixture
def pairs(spark):
    return lambda values: create_literal_df(
        spark, values.items(), "id long, value string"
    )


def test_upserts_and_deletes_match_dict_semantics(store, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_LOADS", 3)
    rng, keys = random.Random(1), [None, *range(11)]
    expected = dict.fromkeys(keys[:9], "first")
    with store.update() as update:
        update.replace("t", pairs(expected), key="id")
    for step in range(7):
        deleted_key, *upsert_keys = rng.sample(keys, 3)
        upserts = dict.fromkeys(upsert_keys, f"step {step}")
        with store.update() as update:
            update.upsert(
                "t", pairs(upserts), key="id", deleted=pairs({deleted_key: None})
            )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key != deleted_key
        }
        assert collect_by_key(store.read("t"), "id", "value") == expected


def test_failed_update_leaves_all_tables_unchanged(store, pairs):
    with store.update() as update:
        update.replace("t", pairs({1: "old"}), key="id")
    with pytest.raises(RuntimeError), store.update() as update:
        update.upsert("t", pairs({1: "new"}), key="id")
        update.append("other", pairs({2: "new"}))
        raise RuntimeError
    assert collect_by_key(store.read("t"), "id", "value") == {1: "old"}
    with pytest.raises(MissingTable):
        store.read("other")


def test_replace_preserves_reader_snapshots_and_unrelated_files(store, pairs, tmp_path):
    (tmp_path / "keep.txt").write_text("someone else's")
    with store.update() as update:
        snapshot_df = update.replace("t", pairs({1: "a", 2: "b"}))
    with store.update() as update:
        update.replace("t", pairs({2: "c", 3: "d"}))
    assert collect_by_key(store.read("t"), "id", "value") == {2: "c", 3: "d"}
    assert collect_by_key(snapshot_df, "id", "value") == {1: "a", 2: "b"}
    assert (tmp_path / "keep.txt").exists()
    (unused_folder,) = store.folder.unused_folders()
    assert all(unused_folder in file for file in snapshot_df.inputFiles())


def test_concurrent_writer_that_commits_second_fails(store, pairs):
    with pytest.raises(FileExistsError), store.update() as slow_writer:
        slow_writer.append("t", pairs({1: "slower"}))
        with store.update() as fast_writer:
            fast_writer.append("t", pairs({1: "faster"}))
    assert row_counts(store.read("t")) == {(1, "faster"): 1}


def test_upsert_rejects_schema_mismatch(store, pairs):
    with store.update() as update:
        update.replace("t", pairs({}), key="id")
        assert update.read("t").count() == 0
        with pytest.raises(ValueError, match="other columns"):
            update.upsert("t", pairs({}).drop("value"), key="id")


def test_repeated_full_upserts_keep_read_overhead_bounded(store, pairs):
    for run in range(5):
        with store.update() as update:
            update.upsert("t", pairs({1: f"run {run}"}), key="id")
    assert collect_by_key(store.read("t"), "id", "value") == {1: "run 4"}
    load_folders = {file.rsplit("/", 1)[0] for file in store.read("t").inputFiles()}
    assert len(load_folders) <= store_module.MAX_READ_OVERHEAD


def test_drop_partitions_hides_rows_and_marks_fully_dropped_loads_unused(store, pairs):
    with store.update() as update:
        update.upsert(
            "t", pairs({1: "a", 2: "b"}), key=["value", "id"], partition_by="value"
        )
    with store.update() as update:
        update.drop_partitions(["a", "unknown"])
    assert collect_by_key(store.read("t"), "id", "value") == {2: "b"}
    assert store.folder.unused_folders() == []
    with store.update() as update:
        update.drop_partitions(["b"])
    assert store.read("t").isEmpty()
    assert len(store.folder.unused_folders()) == 1


def test_partitioned_write_is_split_into_smaller_tasks(spark, store, configure):
    size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
            size_key: "64m",
        }
    )
    spark.conf.unset(size_key)
    df = spark.range(200_000).selectExpr("id", "sha2(string(id), 512) AS value")
    with store.update() as update:
        update.route(df.repartition("id"), lit("t"), {"t": df.columns})
    assert len(store.read("t").inputFiles()) > 1
    assert store.read("t").count() == 200_000
    assert spark.conf.get(size_key, None) is None


def test_clustered_write_sorts_large_scan_in_multiple_partitions(
    spark, store, tmp_path_factory
):
    path = f"{tmp_path_factory.mktemp('source')}/rows"
    spark.range(0, 200_000, 1, 4).selectExpr(
        "id", "sha2(string(id), 512) v"
    ).write.parquet(path)
    low_parallelism_conf = {"spark.sql.files.minPartitionNum": "1"}
    with recommended(spark, low_parallelism_conf), store.update({"t": "v"}) as update:
        update.replace("t", spark.read.parquet(path), key="id")
    assert len(store.read("t").inputFiles()) > 1
    assert store.read("t").count() == 200_000
