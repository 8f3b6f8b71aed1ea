"""Tests for indexes that have drifted from the store or have rejected or missing documents."""

import json

import pytest
from forgelens.jobs.mirror import MirroredTarget
from forgelens.operators.frames import create_literal_df
from forgelens.sinks.bulk import DeliveryConfig
from forgelens.sinks.drift import read_dump
from forgelens.sinks.store import TableStore
from tests.support.senders import make_responding_sender
from tests.support.tables import community


@pytest.fixture
def answering(tmp_path_factory):
    """Return a factory for delivery configs with receipts and per-ID statuses (default 200)."""

    def make_delivery(statuses: dict[int, int]) -> DeliveryConfig:
        inbox = tmp_path_factory.mktemp("inbox")
        return DeliveryConfig(
            make_responding_sender(
                inbox, lambda doc_id: statuses.get(int(doc_id), 200)
            ),
            receipts=True,
        )

    return make_delivery


def publish_repos(
    spark, output_dir, count: int, delivery: DeliveryConfig
) -> TableStore:
    schema = "repo_id long, repo_name string, project_id long, project_name string"
    repos_df = create_literal_df(
        spark, [(n, f'é "{n}"\n', None, None) for n in range(count)], schema
    )
    store = TableStore(spark, f"{output_dir}/documents")
    MirroredTarget(store, "a-scm", delivery=delivery).load(
        {"repo": repos_df.coalesce(1)}
    )
    return store


def write_dump(path, hits) -> str:
    """Write an index dump with nulls omitted and different field order and formatting than sent."""
    records = (
        {"_index": index, "_type": doc_type[0] if doc_type else "_doc", "_id": doc_id}
        | {
            "_source": {
                name: value for name, value in document.items() if value is not None
            }
        }
        for (index, *doc_type, doc_id), document in hits
    )
    path.write_text("\n".join(json.dumps(record, sort_keys=True) for record in records))
    return str(path)


def test_read_dump_fails_on_truncated_file(spark, tmp_path):
    # Synthetic dump truncated in the middle of a record.
    (tmp_path / "dump").write_text(
        '{"_index":"a-scm","_type":"repo","_id":"1","_source":{"rep'
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_dump(spark, tmp_path).collect()
