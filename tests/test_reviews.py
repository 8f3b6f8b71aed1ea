"""Tests for review lifecycles and the filtering of review events for dashboards."""

from forgelens.jobs import tables as jobs
from forgelens.sinks.store import TableStore
from tests.support.compare import collect_by_key
from tests.support.tables import at, change, community, issue


def test_review_lifecycles(spark, tables, tmp_path):
    changes = [
        change(1, 1, "Upload", "", "2015-01-01"),
        change(2, 1, "Upload", "", "2015-01-05", old_value="2"),
        change(3, 1, "status", "ABANDONED", "2015-01-07 12:00", old_value=""),
        change(4, 1, "status", "RESTORED", "2015-01-09", old_value=None),
        change(5, 2, "status", "MERGED", "2015-01-07", old_value=""),
        change(6, 3, "status", "UPLOADED", "2015-02-20"),
        change(7, 4, "Upload", "", None),
    ]
    trackers = [
        {"id": 1, "retrieved_on": "2015-02-01", "community": "Alpha"},
        {"id": 2, "retrieved_on": "2015-03-01", "community": "Beta"},
    ]
    issues = [issue(issue_id) for issue_id in range(1, 5)]
    source = tables(
        **community(issues=issues, review_changes=changes, trackers=trackers)
    )
    reviews_df = jobs.review_table(spark, source, tmp_path)
    assert collect_by_key(
        reviews_df, "id", "opened", "closed", "timeopen", "patchsets"
    ) == {
        1: (at("2015-01-05"), at("2015-01-07 12:00"), 2, 2),
        2: (None, None, None, None),
        3: (at("2015-02-20"), at("2015-03-01"), 9, 1),
        4: (None, at("2015-03-01"), None, 1),
    }
    assert TableStore(spark, tmp_path).snapshot().notes == {
        "retrieved_on": "2015-03-01T00:00:00"
    }


def test_open_review_has_null_close_time_without_retrieval_time(spark, tables):
    rows = community(
        issues=[issue(1)],
        review_changes=[change(1, 1, "Upload", "", "2015-01-01")],
        trackers=[{"id": 1, "community": "Alpha"}],
    )
    assert collect_by_key(
        jobs.review_table(spark, tables(**rows)), "id", "closed", "timeopen"
    ) == {1: (None, None)}


def test_events_join_on_review_number_and_rejected_rows_are_stored(
    spark, tables, tmp_path
):
    changes = [
        change(1, 1, "Upload", "", "2015-01-01"),
        change(2, 1, "Code-Review", "2", "2015-01-02", old_value=""),
        change(3, 2, "Code-Review", "1", "2015-01-02"),
        change(4, 1, "Code-Review", "2", "2015-01-02", old_value=None),
        change(5, 1, "Code-Review", "2", "2015-01-02", changed_by=2),
        change(6, 1, "Code-Review", "2", "2015-01-02", changed_by=99),
    ]
    rows = community(
        issues=[issue(1), issue(2, issue="1", project="other")],
        review_changes=changes,
        uidentities=[{"uuid": "p1", "name": "", "is_bot": 0}],
    )
    events_df = jobs.review_event_table(spark, tables(**rows), tmp_path)
    assert collect_by_key(events_df, "id", "project") == {2: "core", 3: "core"}
    rejected_df = TableStore(spark, tmp_path).read("rejected_events")
    assert collect_by_key(rejected_df, "id", "missing") == {
        4: "patchset",
        5: "name,bot",
    }
