import pytest

from forgelens.jobs import refresh
from forgelens.jobs.tables import commit_table, review_table
from forgelens.sinks.store import TableStore
from tests.support.compare import collect_by_key, row_counts
from tests.support.tables import change, commit, community, enrollment, issue


def test_refresh_commits_upserts_without_deleting(spark, tables, tmp_path):
    initial_commits = [commit(1, author_date="2015-01-01"), commit(2)]
    commit_table(
        spark, tables(**community(scmlog=initial_commits)), tmp_path, dashboard="Old"
    )
    source = tables(
        **community(scmlog=[commit(2), commit(3), commit(4, author_date="2015-01-01")])
    )
    for _ in range(2):
        refreshed_df = refresh.refresh_commits(
            spark, source, tmp_path, since="2015-10-01", dashboard="New"
        )
        assert collect_by_key(refreshed_df, "id", "dashboard") == {
            1: "Old",
            2: "New",
            3: "New",
        }


def test_refresh_reviews_reports_upsert_outcomes(spark, tables, tmp_path):
    def make_source(issue_ids: list[int], retrieved_on: str):
        return tables(
            **community(
                issues=[issue(issue_id) for issue_id in issue_ids],
                review_changes=[change(1, 3, "Upload", "", "2015-01-01")],
                trackers=[
                    {"id": 1, "retrieved_on": retrieved_on, "community": "Alpha"}
                ],
            )
        )

    review_table(spark, make_source([1, 2, 3], "2015-01-02"), tmp_path)
    updated_source = make_source([2, 3, 4], "2015-01-11")
    assert collect_by_key(
        refresh.refresh_reviews(spark, updated_source, tmp_path),
        "id",
        "outcome",
        "timeopen",
    ) == {
        1: ("kept", None),
        2: ("unchanged", None),
        3: ("updated", 10),
        4: ("inserted", None),
    }
    rerun_outcomes = collect_by_key(
        refresh.refresh_reviews(spark, updated_source, tmp_path), "id", "outcome"
    )
    assert set(rerun_outcomes.values()) == {"kept", "unchanged"}


def test_reattribution_matches_full_rebuild(spark, tables, tmp_path):
    commits = [commit(n, author_id=n) for n in range(1, 5)]
    old_enrollments = [
        enrollment("p1", 1, None, None),
        enrollment("p2", 1, "2000-01-01", "2001-01-01"),
    ]
    new_enrollments = [
        enrollment("p1", 2, None, None),
        enrollment("p3", 1, "2000-01-01", "2001-01-01"),
    ]
    commit_table(
        spark,
        tables(**community(scmlog=commits, enrollments=old_enrollments)),
        tmp_path,
    )
    line_counts = [{"commit_id": 4, "added": 1}]
    corrected_source = tables(
        **community(
            scmlog=commits, enrollments=new_enrollments, commits_lines=line_counts
        )
    )

    changes_df = refresh.reattribute_commits(spark, corrected_source, tmp_path)
    assert collect_by_key(changes_df, "id", "action", "old_org_id", "new_org_id") == {
        1: ("update", 1, 2),
        2: ("insert", None, 0),
        3: ("delete", 0, None),
    }
    assert row_counts(TableStore(spark, tmp_path).read("commits")) == row_counts(
        commit_table(spark, corrected_source)
    )
    assert refresh.reattribute_commits(spark, corrected_source, tmp_path).isEmpty()


def test_refresh_reuses_stored_build_options(spark, tables, tmp_path):
    # Commit 1 is outside its author's enrollment, 2 is not on master, and 3 predates `since`.
    rows = community(
        scmlog=[commit(1), commit(2), commit(3, author_date="2001-01-01")],
        actions=[{"commit_id": n, "branch_id": 1 + (n == 2)} for n in (1, 2, 3)],
        enrollments=[enrollment("p1", 1, "2000-01-01", "2001-01-01")],
    )
    source = tables(**rows)
    options = {"all_branches": False, "keep_unaffiliated": True}
    commit_table(
        spark, source, tmp_path, since="2010-01-01", dashboard="Mine", **options
    )

    assert refresh.reattribute_commits(spark, source, tmp_path).isEmpty()
    refreshed_df = refresh.refresh_commits(spark, source, tmp_path, since="2012-01-01")
    assert collect_by_key(refreshed_df, "id", "dashboard") == {1: "Mine"}
    with pytest.raises(ValueError, match="all_branches=False"):
        refresh.refresh_commits(
            spark, source, tmp_path, since="2015-01-01", all_branches=True
        )


def test_backfill_permanently_extends_table_date_range(spark, tables, tmp_path):
    source = tables(
        **community(scmlog=[commit(1), commit(2, author_date="2001-01-01")])
    )
    commit_table(spark, source, tmp_path, since="2010-01-01")
    assert (
        refresh.refresh_commits(spark, source, tmp_path, since="2000-01-01").count()
        == 2
    )
    assert refresh.reattribute_commits(spark, source, tmp_path).isEmpty()
