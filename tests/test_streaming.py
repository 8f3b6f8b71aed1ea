"""Tests for late data, duplicates and restarts. The job restarts after each batch of input."""

from functools import partial
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forgelens.sinks.store import TableStore
from forgelens.sinks.versions import VersionedFolder
from forgelens.streaming import accounts, commits, reviews
from forgelens.streaming.runner import keep_current, read_parquet_stream
from tests.support.compare import collect_by_key, row_counts
from tests.support.tables import make_arrow_table, at, change, commit, community, issue


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the input streams, run the job on all available data, and return its store."""

    def run_job(job, **rows_by_table: list[dict]) -> TableStore:
        for table, rows in rows_by_table.items():
            (tmp_path / table).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(table, rows), tmp_path / table / f"{uuid4()}.parquet"
            )
        streams = [
            read_parquet_stream(spark, str(tmp_path / table), table)
            for table in rows_by_table
        ]
        job(*streams, output=tmp_path / "store").awaitTermination()
        return TableStore(spark, tmp_path / "store")

    return run_job


def test_late_duplicate_replaces_commit_only_if_valid_with_lower_id(deliver, tables):
    initial_rows = [commit(5, rev="a"), commit(6, rev="b"), commit(7, rev=None)]
    late_rows = [
        commit(1, rev="a"),
        commit(2, rev="b", author_id=99),
        commit(8, rev="b"),
        commit(3, rev=None),
    ]
    job = partial(
        commits.stream_commit_table,
        source=tables(**community(scmlog=initial_rows + late_rows)),
    )
    store = deliver(job, scmlog=initial_rows)
    assert collect_by_key(store.read("commits"), "hash", "id") == {
        "a": 5,
        "b": 6,
        None: 7,
    }
    store = deliver(job, scmlog=late_rows)
    assert collect_by_key(store.read("commits"), "hash", "id") == {
        "a": 1,
        "b": 6,
        None: 3,
    }


def test_deduplication_keeps_next_lowest_id_when_lowest_is_filtered_out(
    deliver, tables
):
    rows = [commit(1, rev="a", author_id=99), commit(5, rev="a"), commit(9, rev="a")]
    job = partial(commits.stream_commit_table, source=tables(**community(scmlog=rows)))
    deliver(job, scmlog=rows[:2])
    assert collect_by_key(
        deliver(job, scmlog=rows[2:]).read("commits"), "hash", "id"
    ) == {"a": 5}


def test_very_late_row_does_not_trigger_full_history_scan(spark, deliver, tmp_path):
    with TableStore(spark, tmp_path / "store").update() as update:
        update.replace("history", spark.range(10_000, numPartitions=10))
    scanned_row_counts = []

    def process_batch(batch) -> None:
        matched_df = batch.stored("history", batch.rows.select("id"))
        assert {row.id for row in matched_df.collect()} == {3, 9_998, 9_999}
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())

    deliver(
        partial(keep_current, apply=process_batch, span="id"),
        scmlog=[*map(commit, (3, 9_998, 9_999))],
    )
    assert scanned_row_counts == [2_000]


@pytest.mark.parametrize("crash_after_publishing", [False, True])
def test_daily_counts_recover_after_crash(
    deliver, tables, monkeypatch, crash_after_publishing
):
    two_accounts = [
        {"people_id": account, "family": "scm", "uuid": "p1"} for account in (1, 2)
    ]
    job = partial(
        commits.stream_daily_commit_counts,
        source=tables(people_uidentities=two_accounts),
    )
    original_publish = VersionedFolder.publish

    def simulate_crash(*args) -> None:
        if crash_after_publishing:
            original_publish(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedFolder, "publish", simulate_crash)
        deliver(job, scmlog=[commit(1, rev="a"), commit(2, rev="b")])
    late_rows = [
        commit(3, rev="a", author_id=2),
        commit(4, author_id=99, commit_date_tz=50400),
    ]
    counts = collect_by_key(
        deliver(job, scmlog=late_rows).read("daily_counts"), "day", "commits", "authors"
    )
    assert counts == {at("2015-10-05").date(): (2, 1), at("2015-10-04").date(): (1, 0)}


def test_close_event_can_arrive_before_open_event(deliver, tables):
    job = partial(
        reviews.stream_review_table,
        source=tables(**community(issues=[issue(1), issue(2)])),
    )
    store = deliver(
        job, review_changes=[change(1, 1, "status", "MERGED", "2015-01-09")]
    )
    assert collect_by_key(store.read("reviews"), "id", "timeopen", "patchsets") == {
        1: (None, 1),
        2: (None, None),
    }
    late_rows = [
        change(2, 1, "Upload", "", "2015-01-02"),
        change(3, 1, "Verified", "1", None, old_value="2"),
    ]
    store = deliver(job, review_changes=late_rows)
    assert collect_by_key(store.read("reviews"), "id", "timeopen", "patchsets") == {
        1: (7, 2),
        2: (None, None),
    }


def test_source_reload_backfills_earlier_changes_for_new_issues(deliver, tables):
    initial_job = partial(reviews.stream_review_table, source=tables(**community()))
    deliver(initial_job, review_changes=[change(1, 1, "Upload", "", "2015-12-30")])
    updated_source = tables(**community(issues=[issue(1)]))
    reload_job = partial(
        reviews.stream_review_table, source=updated_source, reload_source=True
    )
    assert collect_by_key(
        deliver(reload_job, review_changes=[]).read("reviews"), "id", "timeopen"
    ) == {1: 2}


def test_feed_deduplicates_valid_events_and_quarantines_invalid_ones(deliver, tables):
    job = partial(
        reviews.stream_review_activity_feed,
        source=tables(**community(issues=[issue(1)])),
    )
    vote = change(1, 1, "Code-Review", None, "2015-01-01")
    deliver(
        job,
        review_changes=[
            vote,
            {**vote, "id": 2},
            change(3, 1, "Upload", "", "2015-01-01"),
        ],
    )
    invalid_rows = [
        {**vote, "id": 5, "changed_on": None},
        {**vote, "id": 6, "issue_id": 9},
        {**vote, "id": 7, "changed_by": 99},
    ]
    deliver(
        job,
        review_changes=[{**vote, "id": 4}, *invalid_rows, {**invalid_rows[0], "id": 8}],
    )
    store = deliver(job, review_changes=[{**invalid_rows[1], "id": 9}])
    assert row_counts(store.read("feed").select("review", "tag", "name")) == {
        ("1", None, "Person 1"): 1
    }
    assert collect_by_key(store.read("quarantine"), "id", "reason") == {
        5: "no_time",
        6: "unknown_issue",
        7: "unmapped_actor",
        8: "no_time",
        9: "unknown_issue",
    }


def test_late_vote_merges_two_sessions(deliver):
    def make_vote(event_id: int, review_id: int | None, time: str) -> dict:
        return change(event_id, review_id, "Code-Review", "1", f"2015-03-08 {time}")

    def sessionize(*votes: dict) -> dict:
        store = deliver(accounts.stream_reviewer_sessions, review_changes=list(votes))
        counts_by_start = collect_by_key(
            store.read("sessions"), "started", "events", "reviews"
        )
        return {start.hour: counts for start, counts in counts_by_start.items()}

    sessions = sessionize(
        make_vote(1, 1, "00:30"),
        make_vote(2, 1, "04:30"),
        make_vote(3, None, "06:30:01"),
    )
    assert sessions == {0: (1, 1), 4: (1, 1), 6: (1, 0)}
    assert sessionize(make_vote(4, 2, "02:30")) == {0: (3, 2), 6: (1, 0)}
    assert sessionize() == {0: (3, 2), 6: (1, 0)}


def test_late_arriving_earlier_upload_recomputes_first_verification(deliver):
    def compute_latencies(*changes: dict) -> dict:
        store = deliver(
            reviews.stream_verification_latency, review_changes=list(changes)
        )
        return collect_by_key(
            store.read("latencies"), "patchset", "latency_seconds", "overdue"
        )

    assert compute_latencies(change(1, 1, "Verified", "1", "2015-01-02")) == {}
    assert compute_latencies(change(2, 1, "Upload", "", "2015-01-03")) == {
        "1": (None, True)
    }
    assert compute_latencies(change(3, 1, "status", "UPLOADED", "2015-01-01")) == {
        "1": (86400, False)
    }


def test_unmapped_accounts_are_counted_per_family(deliver, tables):
    source = tables(
        people_uidentities=[{"people_id": 1, "family": "scr", "uuid": "p1"}]
    )
    job = partial(accounts.stream_unmapped_accounts, source=source)
    deliver(
        job,
        scmlog=[commit(1)],
        review_changes=[change(1, 1, "x", "", None, changed_by=2)],
    )
    store = deliver(
        job,
        scmlog=[commit(2, commit_date="2012-01-01")],
        review_changes=[change(2, 1, "x", "", None)],
    )
    assert row_counts(store.read("unmapped_accounts")) == {
        ("scm", 1, 2, at("2012-01-01"), at("2015-10-05 12:00")): 1,
        ("scr", 2, 1, None, None): 1,
    }
