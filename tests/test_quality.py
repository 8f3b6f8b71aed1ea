from forgelens.quality import crawls, integrity
from forgelens.sinks.store import TableStore
from tests.support.compare import collect_by_key
from tests.support.tables import change, commit, community, issue


def assignment(uri: str, data_source: str) -> dict:
    return {"project_id": 1, "data_source": data_source, "repository_name": uri}


def test_checks_pass_with_one_mapped_duplicate_and_distinct_data_sources(spark, tables):
    rows = community(
        scmlog=[commit(1, rev="a", author_id=99), commit(2, rev="a")],
        project_repositories=[
            assignment("git/core", "scm"),
            assignment("git/core", "scr"),
        ],
    )
    checks_df = integrity.run_integrity_checks(spark, tables(**rows))
    assert collect_by_key(checks_df, "check_name", "passed") == {
        "repo_assignments": True,
        "identity_coverage": True,
    }


def test_failed_checks_store_violating_rows(spark, tables, tmp_path):
    rows = community(
        scmlog=[commit(1, author_id=99), commit(2)],
        project_repositories=[assignment("git/core", "scm")] * 2,
    )
    integrity.run_integrity_checks(spark, tables(**rows), tmp_path)
    snapshot = TableStore(spark, tmp_path).snapshot()
    assert collect_by_key(
        snapshot.read("identity_coverage_offenders"), "rev", "author_id"
    ) == {"hash1": 99}
    violations = collect_by_key(
        snapshot.read("repo_assignments_offenders"), "repository_name", "number"
    )
    assert violations == {"git/core": 2}
    assert snapshot.notes["repo_assignments"] == {"passed": False, "offenders": 1}


def test_identity_coverage_is_checked_without_project_table(spark, tables):
    rows = community(scmlog=[commit(1, author_id=99)], project_repositories=None)
    checks_df = integrity.run_integrity_checks(spark, tables(**rows))
    assert collect_by_key(checks_df, "check_name", "examined", "passed") == {
        "repo_assignments": (0, True),
        "identity_coverage": (1, False),
    }


def test_refetched_events_counts_only_duplicates_in_event_table(spark, tables):
    changes = [
        change(0, 1, "Code-Review", "2", "2015-01-02"),
        change(0, 1, "Upload", "", "2015-01-01"),
        change(0, 1, "Code-Review", "1", "2015-01-02", changed_by=99),
        change(0, 1, "Code-Review", None, "2015-01-02"),
    ]
    duplicated_changes = [
        {**row, "id": change_id} for change_id, row in enumerate(changes * 2)
    ]
    source = tables(**community(issues=[issue(1)], review_changes=duplicated_changes))
    result_df = crawls.refetched_review_events(spark, source)
    assert collect_by_key(result_df, "tracker_id", "events", "copies") == {1: (1, 1)}


def test_lookback_misses_counts_only_commits_in_commit_table(spark, tables):
    late_arriving = {"author_date": "2015-09-25"}
    commits = [
        commit(1),
        commit(2, **late_arriving),
        commit(3, rev="hash2", **late_arriving),
        commit(4, author_id=99, **late_arriving),
    ]
    result_df = crawls.refresh_lookback_misses(
        spark, tables(**community(scmlog=commits))
    )
    expected = {days: (2, int(days <= 7)) for days in crawls.LOOKBACK_DAYS}
    assert collect_by_key(result_df, "lookback_days", "commits", "missed") == expected
