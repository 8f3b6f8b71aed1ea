"""Tests for commit analytics, using small inputs with hand-computed results."""

from datetime import date

import pytest

from forgelens.analytics import activity, code, contributors, employers, traceability
from forgelens.quality import losses
from tests.support.compare import collect_by_key, row_counts
from tests.support.tables import at, commit, community, enrollment, issue


@pytest.fixture
def run(spark, tables):
    return lambda job, **rows: job(spark, tables(**community(**rows)))


def written(*days_and_authors: tuple[str, int]) -> list[dict]:
    return [
        commit(commit_id, author_date=day, commit_date=day, author_id=author)
        for commit_id, (day, author) in enumerate(days_and_authors)
    ]


def test_return_to_former_employer_counts_as_move(run):
    org_by_year = {2011: 1, 2012: 2, 2013: 1, 2014: 2}
    moves_df = run(
        employers.organization_moves,
        scmlog=written(*((f"{year}-06-01", 1) for year in org_by_year)),
        enrollments=[
            enrollment("p1", org, f"{y}-01-01", f"{y}-12-31")
            for y, org in org_by_year.items()
        ],
    )
    assert set(row_counts(moves_df)) == {
        (1, 2, 2, 1, at("2012-06-01"), at("2014-06-01")),
        (2, 1, 1, 1, at("2013-06-01"), at("2013-06-01")),
    }


def test_quarter_over_quarter_change_treats_empty_quarter_as_zero(run):
    shares_df = run(
        employers.quarterly_org_share,
        scmlog=written(*[("2015-01-01", 1)] * 3, ("2015-03-31", 2), ("2015-07-01", 1)),
        enrollments=[enrollment("p1", 1, None, None)],
    )
    assert set(row_counts(shares_df)) == {
        (date(2015, 1, 1), "Org 1", 3, 1, 0.75, 1, 3),
        (date(2015, 1, 1), "Unknown", 1, 1, 0.25, 2, 1),
        (date(2015, 7, 1), "Org 1", 1, 1, 1.0, 1, 1),
    }


def test_computes_cohort_retention_rate(run):
    commits = written(
        ("2015-01-01", 1), ("2015-02-01", 2), ("2015-08-01", 1), ("2015-08-01", 99)
    )
    assert set(
        row_counts(run(contributors.author_retention_cohorts, scmlog=commits))
    ) == {
        (date(2015, 1, 1), 0, 2, 1, 2, 1.0),
        (date(2015, 1, 1), 2, 1, 1, 2, 0.5),
    }


def test_active_authors_use_90_day_rolling_window(run):
    commits = written(("2015-01-01", 1), ("2015-03-31", 2), ("2015-04-01", 2))
    daily_df = run(contributors.rolling_active_authors, scmlog=commits)
    counts = collect_by_key(daily_df, "day", "authors_today", "authors_90d")
    assert [counts[day] for day in sorted(counts)] == [
        (1, 1),
        *[(0, 1)] * 88,
        (1, 2),
        (1, 1),
    ]


def test_core_tier_ends_at_80_percent_of_commits(run):
    authors = [1] * 16 + [2] * 3 + [3]
    commits = written(
        *(("2014-01-01", author) for author in authors), ("2015-01-01", 3)
    )
    tiers_df = run(contributors.contributor_tiers, scmlog=commits)
    assert set(
        row_counts(tiers_df.select("year", "author_uuid", "tier", "previous_tier"))
    ) == {
        (2014, "p1", "core", None),
        (2014, "p2", "regular", None),
        (2014, "p3", "casual", None),
        (2015, "p3", "core", "casual"),
    }


def test_unmapped_authors_count_toward_hotspots_but_not_ownership(run):
    commits = written(*(("2015-01-01", author) for author in (2, 1, 99, 99)))
    assert row_counts(run(code.file_hotspots, scmlog=commits)) == {
        (1, 1, 1, 4, 2, "p1", 1): 1
    }


def test_shared_history_ratio_is_relative_to_smaller_repository(run):
    repo_revs = [
        (1, "a"),
        (1, "b"),
        (1, "c"),
        (2, "a"),
        (2, "a"),
        (2, "d"),
        (3, None),
        (1, None),
    ]
    commits = [
        commit(n, repository_id=repo, rev=rev)
        for n, (repo, rev) in enumerate(repo_revs)
    ]
    assert row_counts(run(code.shared_history_pairs, scmlog=commits)) == {
        (1, 2, 1, 3, 2, 0.5): 1
    }


def test_landing_lag_accounts_for_utc_offsets(run):
    # In local time, each commit date is two hours after its author date.
    commits = [commit(hours, commit_date_tz=hours * 3600) for hours in (-1, 0, 1, 2, 3)]
    lags_df = run(activity.commit_landing_lag, scmlog=commits)
    assert row_counts(lags_df) == {(1, 5, 1, 3600, 3 * 3600, 3 * 3600): 1}


def test_links_commit_by_last_full_line_change_id_trailer(run):
    first, second, third = (f"Change-Id: {issue(n)['change_id']}" for n in (1, 2, 3))
    messages = [f"Fix\n{second}\n{first} \r\n", second, third, f"See {first}"]
    links_df = run(
        traceability.link_commits_to_reviews,
        scmlog=[commit(n, message=message) for n, message in enumerate(messages)],
        issues=[issue(1), issue(2, status="NEW")],
    )
    assert collect_by_key(links_df, "id", "issue_id", "link") == {
        0: (1, "merged"),
        1: (2, "not_merged"),
        2: (None, "unknown_change"),
        3: (None, "no_trailer"),
    }


def test_dropped_commits_report_first_matching_reason(run):
    dropped_df = run(
        losses.commit_drop_reasons,
        scmlog=[
            *map(commit, (1, 2, 3)),
            commit(4, author_id=99),
            commit(5, author_id=2),
        ]
        + [commit(6, rev="hash1")],
        actions=[{"commit_id": n, "branch_id": 1 + (n == 3)} for n in (1, 3, 5, 6)],
        enrollments=[enrollment("p2", 1, "2000-01-01", "2001-01-01")],
    )
    assert collect_by_key(dropped_df, "id", "reason", "kept_id") == {
        2: ("no_actions", None),
        3: ("not_on_master", None),
        4: ("unmapped_author", None),
        5: ("outside_enrollments", None),
        6: ("duplicate_hash", 1),
    }
