import json

import pytest
from py4j.protocol import Py4JJavaError

from forgelens.jobs.indexes import publish_commit_index
from forgelens.operators.frames import create_literal_df
from forgelens.sinks.bulk import BulkLoad, DeliveryConfig, encode_index_actions
from tests.support.senders import make_file_sender, received
from tests.support.tables import commit, community


@pytest.fixture
def repos(spark):
    rows = [(repo_id, "line\nbreak", None, "p") for repo_id in range(5)]
    schema = "repo_id int, repo_name string, project_id long, project_name string"
    return create_literal_df(spark, rows, schema).coalesce(1)


def test_splits_by_batch_size_and_resends_idempotently(
    spark, repos, tmp_path, tmp_path_factory
):
    load = BulkLoad(spark, tmp_path)
    received_dir = tmp_path_factory.mktemp("inbox")
    load.write({"repo": repos}, "alpha-scm", DeliveryConfig(batch_size=2))
    load.send(DeliveryConfig(make_file_sender(received_dir)))
    assert sorted(len(batch) // 2 for batch in received(received_dir)) == [1, 2, 2]

    load.send(DeliveryConfig(make_file_sender(received_dir), connections=1))
    index = {
        tuple(action["index"].values()): document
        for batch in received(received_dir)
        for action, document in zip(batch[::2], batch[1::2], strict=True)
    }
    fields = {"repo_name": "line\nbreak", "project_id": None, "project_name": "p"}
    assert index == {
        ("alpha-scm", "repo", str(n)): {"repo_id": n, **fields} for n in range(5)
    }


@pytest.mark.parametrize("mistake", [{"batch_size": 0}, {"connections": 0}])
def test_rejects_invalid_delivery_options(mistake):
    with pytest.raises(ValueError):
        DeliveryConfig(**mistake)


def test_empty_table_sends_no_batches(spark, repos, tmp_path, tmp_path_factory):
    load = BulkLoad(spark, tmp_path)
    received_dir = tmp_path_factory.mktemp("inbox")
    load.write({"repo": repos.limit(0)}, "alpha-scm", DeliveryConfig())
    load.send(DeliveryConfig(make_file_sender(received_dir)))
    assert received(received_dir) == []


def test_untyped_actions_use_one_index_per_type(repos):
    action = (
        encode_index_actions(repos, "repo", "alpha-scm", typed=False)
        .first()
        .text.split("\n")[0]
    )
    assert json.loads(action) == {"index": {"_index": "alpha-scm-repo", "_id": "0"}}


def test_send_error_fails_job_but_preserves_bulk_load(spark, tables, tmp_path):
    def reject_batch(_batch: str) -> None:
        raise ConnectionError("index is read-only")

    with pytest.raises(Py4JJavaError, match="index is read-only"):
        publish_commit_index(
            spark,
            tables(**community(scmlog=[commit(1)])),
            tmp_path,
            delivery=DeliveryConfig(reject_batch),
        )
    fields = BulkLoad(spark, tmp_path).mapping("commit")["commit"]["properties"]
    assert [name for name, field in fields.items() if field["type"] == "text"] == [
        "message"
    ]


def test_batch_files_are_compressed(spark, tmp_path, tmp_path_factory):
    load = BulkLoad(spark, tmp_path)
    received_dir = tmp_path_factory.mktemp("inbox")
    fields = (
        "id repo_id",
        "concat('repo ', id) repo_name",
        "1 project_id",
        "'p' project_name",
    )
    load.write(
        {"repo": spark.range(0, 2_000, 1, 1).selectExpr(*fields)},
        "alpha-scm",
        DeliveryConfig(),
    )
    load.send(DeliveryConfig(make_file_sender(received_dir)))
    (stored_file,), (sent_file,) = tmp_path.glob("**/part-*"), received_dir.iterdir()
    assert stored_file.stat().st_size * 5 < sent_file.stat().st_size
    assert [
        document["repo_id"] for document in received(received_dir)[0][1::2]
    ] == list(range(2_000))
    assert load.read().count() == load.actions().count() == 2_000
