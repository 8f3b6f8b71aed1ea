"""Replaying every delivered batch produces an index that exactly matches the store."""

import pytest
from py4j.protocol import Py4JJavaError

from forgelens.dashboards.single import Dashboard, run_dashboard
from forgelens.jobs.mirror import MirroredTarget
from forgelens.jobs.refresh import reattribute_commits
from forgelens.jobs.tables import commit_table
from forgelens.operators.frames import create_literal_df
from forgelens.sinks.bulk import DeliveryConfig
from forgelens.sinks.store import TableStore
from tests.support.senders import make_file_sender, received, replay_batches
from tests.support.tables import commit, community, enrollment, issue


@pytest.fixture
def inbox(tmp_path_factory):
    return tmp_path_factory.mktemp("inbox")


def test_delete_old_also_removes_document_types_missing_from_new_load(
    spark, tables, tmp_path, inbox
):
    sinks = {"documents": tmp_path, "delivery": DeliveryConfig(make_file_sender(inbox))}
    first_source = tables(**community(scmlog=[commit(1), commit(2)], issues=[issue(1)]))
    run_dashboard(spark, Dashboard(commits=first_source, reviews=first_source, **sinks))
    assert len(replay_batches(inbox)) == 4
    second_source = tables(**community(scmlog=[commit(2)]))
    run_dashboard(spark, Dashboard(commits=second_source, delete_old=True, **sinks))
    assert set(replay_batches(inbox)) == {
        ("dashboard", "commit", "2"),
        ("dashboard", "repo", "1"),
    }


def test_rerun_sends_pending_changes_after_failed_delivery(spark, tmp_path, inbox):
    def make_repos_df(names: dict):
        schema = "repo_id long, repo_name string, project_id long, project_name string"
        return create_literal_df(
            spark, [(*entry, 0, "p") for entry in names.items()], schema
        )

    def fail_delivery(_batch: str) -> None:
        raise ConnectionError("index is down")

    store = TableStore(spark, tmp_path)
    target = MirroredTarget(
        store, "main", delivery=DeliveryConfig(make_file_sender(inbox))
    )
    target.load({"repo": make_repos_df({1: "same", 2: "old", 3: "gone"})})
    corrected_df = make_repos_df({1: "same", 2: "new", 4: "added"})
    with pytest.raises(Py4JJavaError, match="index is down"):
        MirroredTarget(store, "main", delivery=DeliveryConfig(fail_delivery)).correct(
            "repo", corrected_df
        )

    sent_counts = target.correct("repo", corrected_df).written
    assert (sent_counts["repo"], sent_counts["removals"]) == (2, 1)
    names = {
        document["repo_id"]: document["repo_name"]
        for document in replay_batches(inbox).values()
    }
    assert names == {1: "same", 2: "new", 4: "added"}
    assert target.publish({}).written == {}


def test_reattribution_deletes_from_the_index(spark, tables, tmp_path, inbox):
    commits = [commit(1), commit(2, author_id=2)]
    commit_table(spark, tables(**community(scmlog=commits)), tmp_path)
    expired_enrollments = [enrollment("p2", 1, "2000-01-01", "2001-01-01")]
    corrected_source = tables(
        **community(scmlog=commits, enrollments=expired_enrollments)
    )
    delivery = DeliveryConfig(make_file_sender(inbox))
    reattribute_commits(
        spark, corrected_source, tmp_path, index="main", delivery=delivery
    )
    assert received(inbox) == [
        [{"delete": {"_index": "main", "_type": "commit", "_id": "2"}}]
    ]
