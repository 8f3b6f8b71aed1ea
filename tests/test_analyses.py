"""Tests for analytics jobs, using small inputs with hand-computed results."""

from datetime import date

import pytest

from forgelens.analytics.contributors import project_concentration
from forgelens.analytics.employers import enrollment_conflicts
from forgelens.analytics.ownership import orphaned_code_history
from forgelens.analytics.review_flow import weekly_review_backlog
from forgelens.analytics.votes import merge_approval_audit
from tests.support.compare import collect_by_key, row_counts
from tests.support.tables import at, change, commit, community, enrollment, issue


def test_detects_enrollment_gaps_and_overlaps(spark, tables):
    periods = [
        (1, 2010, 2012),
        (1, 2010, 2012),
        (2, 2011, 2013),
        (3, 2013, 2014),
        (3, 2015, 2016),
    ]
    enrollments = [
        enrollment("p1", org, f"{start}-01-01", f"{end}-01-01")
        for org, start, end in periods
    ]
    commit_dates = {
        1: "2011-01-01",
        2: "2012-01-01",
        3: "2014-06-01",
        4: "2014-07-01",
        5: "2014-08-01",
    }
    commits = [
        commit(n, rev=f"h{min(n, 4)}", commit_date=day)
        for n, day in commit_dates.items()
    ]
    conflicts_df = enrollment_conflicts(
        spark, tables(**community(scmlog=commits, enrollments=enrollments))
    )
    assert row_counts(conflicts_df) == {
        ("p1", "overlap", at("2011-01-01"), at("2012-01-01"), 1): 1,
        ("p1", "gap", at("2014-01-01"), at("2015-01-01"), 2): 1,
    }


def test_exactly_half_of_commits_is_not_a_majority(spark, tables):
    commits = [
        commit(n, author_id=author) for n, author in enumerate([1, 1, 1, 2, 2, 3])
    ]
    enrollments = [enrollment("p1", 1, None, None), enrollment("p2", 2, None, None)]
    source = tables(**community(scmlog=commits, enrollments=enrollments))
    (row,) = project_concentration(spark, source).collect()
    assert tuple(row) == (0, 6, 3, 2, 1, pytest.approx(2 * (1 + 2 + 1) / (2 * 3 * 6)))


def test_merge_approval_uses_latest_votes_on_final_patchset(spark, tables):
    # Review, patchset, voter and vote. Person 1 submitted all reviews.
    votes = [
        (1, "01", 2, "-2"),
        (1, "1", 2, "2"),
        (2, "1", 1, "2"),
        (3, "1", 2, "2"),
        (3, "1", 3, "-2"),
        (4, "9", 2, "2"),
        (4, "10", 2, "1"),
    ]
    changes = [
        change(
            n,
            review,
            "Code-Review",
            vote,
            "2015-01-01",
            old_value=patchset,
            changed_by=voter,
        )
        for n, (review, patchset, voter, vote) in enumerate(votes)
    ]
    issues = [*map(issue, range(1, 6)), issue(6, status="NEW")]
    audit_df = merge_approval_audit(
        spark, tables(**community(issues=issues, review_changes=changes))
    )
    assert collect_by_key(
        audit_df, "issue_id", "final_patchset", "approvers", "verdict"
    ) == {
        1: (1, 1, "approved"),
        2: (1, 0, "self_approved"),
        3: (1, 1, "vetoed"),
        4: (10, 0, "unapproved"),
        5: (None, 0, "unapproved"),
    }


def test_review_backlog_includes_open_date_and_excludes_close_date(spark, tables):
    intervals = {1: ("2015-01-05", "2015-02-16"), 2: ("2015-01-10", "2015-01-13")}
    changes = [
        row
        for n, (opened, closed) in intervals.items()
        for row in (
            change(n, n, "Upload", "", opened),
            change(-n, n, "status", "MERGED", closed),
        )
    ]
    source = tables(**community(issues=[issue(1), issue(2)], review_changes=changes))
    columns = ("open_reviews", "submitters", "oldest_days", "stale_reviews")
    assert collect_by_key(weekly_review_backlog(spark, source), "week", *columns) == {
        date(2015, 1, 5): (1, 1, 0, 0),
        date(2015, 1, 12): (2, 1, 7, 0),
        date(2015, 1, 19): (1, 1, 14, 0),
        date(2015, 1, 26): (1, 1, 21, 0),
        date(2015, 2, 2): (1, 1, 28, 0),
        date(2015, 2, 9): (1, 1, 35, 1),
    }


def test_files_are_orphaned_after_four_inactive_quarters_until_author_returns(
    spark, tables
):
    # Date, author, file and action type. Account 99 has no mapped identity.
    file_changes = [
        ("2014-01-01", 1, 1, "A"),
        ("2014-01-01", 99, 2, "A"),
        ("2014-04-01", 2, 1, "M"),
        ("2014-10-01", 99, 2, "M"),
        ("2014-10-01", 99, 2, "D"),
        ("2015-07-01", 1, 3, "A"),
    ]
    commits = [
        commit(n, commit_date=row[0], author_id=row[1])
        for n, row in enumerate(file_changes)
    ]
    actions = [
        {"commit_id": n, "branch_id": 1, "file_id": file_id, "type": action_type}
        for n, (_, _, file_id, action_type) in enumerate(file_changes)
    ]
    history_df = orphaned_code_history(
        spark, tables(**community(scmlog=commits, actions=actions))
    )
    assert collect_by_key(history_df, *history_df.columns[1:]) == {
        date(2014, 1, 1): (2, 1, 0, 1),
        date(2014, 4, 1): (2, 1, 0, 0),
        date(2014, 7, 1): (2, 1, 0, 0),
        date(2014, 10, 1): (1, 0, 0, 0),
        date(2015, 1, 1): (1, 0, 0, 1),
        date(2015, 4, 1): (1, 0, 1, 0),
        date(2015, 7, 1): (2, 0, 0, 2),
    }
