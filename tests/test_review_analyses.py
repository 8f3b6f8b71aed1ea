"""Tests for review analytics, using small inputs with hand-computed results."""

from datetime import date

import pytest

from forgelens.analytics import employers, review_flow, traceability, votes
from tests.support.compare import collect_by_key, row_counts
from tests.support.tables import at, change, community, enrollment, issue

SECONDS_PER_DAY = 86_400
JANUARY = date(2015, 1, 1)


@pytest.fixture
def run(spark, tables):
    """Return a job runner that takes (review, day of January 2015, actor, field, value) events."""

    def run_job(job, events: list[tuple], **overrides):
        changes = [
            change(
                change_id,
                review_id,
                field,
                value,
                f"2015-01-{day:02d}",
                changed_by=actor,
            )
            for change_id, (review_id, day, actor, field, value) in enumerate(events)
        ]
        issues = [issue(review_id) for review_id in {event[0] for event in events}]
        return job(
            spark,
            tables(
                **community(review_changes=changes, **{"issues": issues, **overrides})
            ),
        )

    return run_job


def make_merged_review_events(*days_to_merge: int) -> list[tuple]:
    return [
        event
        for review_id, days in enumerate(days_to_merge)
        for event in (
            (review_id, 1, 1, "Upload", ""),
            (review_id, 1 + days, 1, "status", "MERGED"),
        )
    ]


def test_first_response_ignores_submitter_and_unknown_accounts(run):
    voter_by_day = {1: 3, 3: 1, 4: 99, 5: 2}
    vote_events = [
        (1, day, actor, "Code-Review", "1") for day, actor in voter_by_day.items()
    ]
    result_df = run(
        review_flow.review_first_response, [(1, 2, 1, "Upload", ""), *vote_events]
    )
    assert row_counts(result_df) == {
        (1, at("2015-01-02"), at("2015-01-05"), "p2", 3 * SECONDS_PER_DAY): 1
    }


def test_wait_time_after_negative_vote_is_attributed_to_submitter(run):
    events = [
        (1, 1, 1, "Upload", ""),
        (1, 2, 2, "Verified", "-1"),
        (1, 6, 1, "status", "UPLOADED"),
        (1, 7, 2, "Code-Review", "2"),
        (1, 8, 2, "status", "MERGED"),
    ]
    result_df = run(review_flow.review_waiting_split, events)
    assert row_counts(result_df) == {
        (1, 3 * SECONDS_PER_DAY, 4 * SECONDS_PER_DAY, 1, "closing"): 1
    }


def test_survival_curve_censors_open_reviews(run):
    issues = [issue(0), issue(1, status="NEW"), issue(2), issue(3)]
    curve_df = run(
        review_flow.review_survival_curve,
        make_merged_review_events(1, 2, 3, 4),
        issues=issues,
    )
    assert collect_by_key(curve_df, "days", "still_open") == pytest.approx(
        {1: 0.75, 2: 0.75, 3: 0.375, 4: 0}
    )


def test_median_duration_includes_only_merged_reviews(run):
    issues = [issue(0), issue(1, submitted_by=2), issue(2, status="ABANDONED")]
    result_df = run(
        review_flow.monthly_review_outcomes,
        make_merged_review_events(1, 4, 20),
        issues=issues,
    )
    assert row_counts(result_df) == {("core", JANUARY, 2, 1, 2, 2.5, 1.0): 1}


def test_backport_delay_can_be_negative(run):
    branches = ["master", "stable/a", "stable/b", "dev"]
    issues = [
        issue(n, branch=branch, change_id="same") for n, branch in enumerate(branches)
    ]
    result_df = run(
        traceability.backport_delays,
        make_merged_review_events(5, 8, 3, 9),
        issues=issues,
    )
    assert collect_by_key(result_df, "id", "original_id", "delay_days") == {
        1: (0, 3),
        2: (0, -2),
    }


def test_verification_is_flaky_only_if_it_passes_after_failing(run):
    verifications = [
        (1, 1, "-1"),
        (1, 2, "-1"),
        (1, 3, "1"),
        (2, 1, "1"),
        (2, 1, "-1"),
        (3, 1, "1"),
    ]
    events = [
        (review_id, day, 4, "Verified", value)
        for review_id, day, value in verifications
    ]
    assert row_counts(run(votes.flaky_verifications, events)) == {
        (4, JANUARY, 3, 2, 1, 2 * SECONDS_PER_DAY): 1
    }


def test_revised_vote_counts_once_and_veto_on_merged_review_is_overruled(run):
    vote_rows = [(0, 2, "1"), (0, 3, "-2"), (1, 2, "2")]
    events = [
        (review_id, day, 2, "Code-Review", vote) for review_id, day, vote in vote_rows
    ]
    result_df = run(
        votes.reviewer_vote_profile, [*make_merged_review_events(9, 9), *events]
    )
    assert row_counts(result_df) == {("p2", 2015, "Person 2", 1, 0, 0, 1, 2, 1, 1): 1}


def test_vote_is_attributed_to_employer_as_of_vote_date(run):
    vote_rows = [(2, 2, "2"), (2, 2, "2"), (9, 2, "-1"), (3, 1, "2")]
    result_df = run(
        employers.cross_org_review_matrix,
        [(1, day, voter, "Code-Review", vote) for day, voter, vote in vote_rows],
        enrollments=[
            enrollment("p1", 1, None, None),
            enrollment("p2", 2, "2014-01-01", "2015-01-05"),
        ],
    )
    assert set(row_counts(result_df)) == {(2, 1, 1, 1, 1, 1), (0, 1, 1, 0, 1, 1)}
