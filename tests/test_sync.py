import pytest
from forgelens.jobs import refresh, sync
from forgelens.plain_sql import plain_sql
from forgelens.sinks.bulk import DeliveryConfig
from forgelens.sinks.store import TableStore
from tests.support.compare import assert_matches_sql, collect_by_key
from tests.support.odd_tables import generate_edge_case_tables, simulate_recrawl
from tests.support.senders import make_file_sender, received, replay_batches
from tests.support.tables import change, commit, community, issue


def test_index_receives_full_load_then_incremental_changes(
    spark, tables, tmp_path_factory
):
    store_path, inbox = (tmp_path_factory.mktemp(name) for name in ("stored", "inbox"))
    delivery = DeliveryConfig(make_file_sender(inbox), batch_size=1)
    sync.sync_commits(
        spark, source := tables(**community(scmlog=[commit(1), commit(2)])), store_path
    )
    sync.sync_commits(spark, source, store_path, delivery=delivery)
    updated_source = tables(**community(scmlog=[commit(1), commit(3)]))
    sync.sync_commits(spark, updated_source, store_path, delivery=delivery)
    assert len(received(inbox)) == 3 + 2
    expected_keys = {("repo", "1"), ("commit", "1"), ("commit", "3")}
    assert set(replay_batches(inbox)) == {
        ("dashboard-scm", *key) for key in expected_keys
    }


def test_digests_are_invalidated_after_another_job_writes(spark, tables, tmp_path):
    source = tables(**community(scmlog=[commit(1)]))
    sync.sync_commits(spark, source, tmp_path)
    other_source = tables(**community(scmlog=[commit(2)]))
    refresh.refresh_commits(spark, other_source, tmp_path, since="2015-01-01")
    outcomes_df = sync.sync_commits(spark, source, tmp_path)
    assert collect_by_key(outcomes_df, "id", "outcome") == {
        1: "unchanged",
        2: "deleted",
    }


def test_recomputes_only_events_affected_by_review_or_actor_changes(
    spark, tables, tmp_path
):
    # Reviews 1 and 2 are merged and 3 is open. Person 2 votes on review 1 but has no name yet.
    changes = [change(n, n, "status", "UPLOADED", "2015-01-01") for n in (1, 2, 3)]
    changes += [change(10 + n, n, "status", "MERGED", "2015-01-02") for n in (1, 2)]
    rows = community(
        review_changes=[*changes, change(20, 1, "Verified", "1", "2015-01-01")]
    )
    rows["review_changes"][-1]["changed_by"] = 2
    initial_rows = rows | {
        "issues": [issue(1), issue(2), issue(3)],
        "uidentities": rows["uidentities"][:1],
        "trackers": [{"id": 1, "retrieved_on": "2015-01-05", "community": "Alpha"}],
    }
    updated_rows = rows | {"issues": [issue(1), issue(2, summary="Reworded"), issue(3)]}
    sync.sync_review_events(spark, tables(**initial_rows), tmp_path)
    outcomes_df = sync.sync_review_events(spark, tables(**updated_rows), tmp_path)
    assert collect_by_key(
        outcomes_df.filter("outcome != 'unchanged'"), "id", "old_place", "timeopen"
    ) == {
        3: ("events", 365),
        20: ("rejects", 1),
    }
    report = sync.get_last_sync_report(TableStore(spark, tmp_path), "review_events")
    assert report.recomputed == {"reviews": 2, "events": 2}
    assert report.written == {"reviews": 2, "review_events": 2, "rejected_events": 1}


@pytest.mark.parametrize(
    ("job", "statements"),
    [
        (sync.sync_commits, {"commits": "commit_table"}),
        (
            sync.sync_review_events,
            {
                "reviews": "review_table",
                "review_events": "review_event_table",
                "rejected_events": "rejected_review_events",
            },
        ),
    ],
)
def test_sync_matches_full_rebuild_after_random_edits(
    spark, tables, tmp_path, job, statements
):
    store = TableStore(spark, tmp_path)
    for seed in range(3):
        folder = tables(**simulate_recrawl(generate_edge_case_tables(seed=1), seed))
        job(spark, folder, tmp_path)
        for table, query_name in statements.items():
            assert_matches_sql(store.read(table), folder, plain_sql(query_name))
