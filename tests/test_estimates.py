"""Sketch-based estimates stay within their error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

from forgelens.analytics import estimates
from forgelens.plain_sql import inline_subqueries
from forgelens.sinks.store import TableStore
from forgelens.sources import open_source
from tests.support.compare import collect_by_key, row_counts, fetch_sql_rows
from tests.support.tables import change, commit, community


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact_sql = inline_subqueries("""
        SELECT community, period, count(*), count(DISTINCT rev), count(DISTINCT uuid)
        FROM (SELECT *, unnest([strftime(commit_date, '%Y-%m'), strftime(commit_date, '%Y'), 'all'])
                            AS period
              FROM $authored_log s JOIN repositories r ON r.id = s.repository_id
              WHERE rev IS NOT NULL AND commit_date IS NOT NULL)
        GROUP BY ALL""")
    expected = {row[:2]: row[2:] for row in fetch_sql_rows(folder, exact_sql)}
    actual = {
        row[:2]: row[2:]
        for row in row_counts(estimates.approx_active_authors(spark, folder))
    }
    assert actual.keys() == expected.keys()
    for key, (row_count, *distinct_counts) in expected.items():
        assert actual[key][0] == row_count
        for estimate, count in zip(actual[key][1:], distinct_counts, strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_stored_sketch_size_is_bounded(spark, tables, tmp_path):
    commits = [
        commit(n, rev=f"hash{n % 40_000}", commit_date=f"2015-0{1 + n // 30_000}-01")
        for n in range(60_000)
    ]
    result_df = estimates.approx_active_authors(
        spark, tables(**community(scmlog=commits)), tmp_path
    )
    assert abs(collect_by_key(result_df, "period", "commits")["all"] - 40_000) < 2_000
    sketches = TableStore(spark, tmp_path).read("activity_sketches").collect()
    assert [len(row.commits) < 17_000 for row in sketches] == [True, True]


def test_approx_percentiles_are_within_rank_error(spark, folder):
    exact_sql = """
        WITH uploads AS (
            SELECT issue_id, old_value, min(changed_on) AS uploaded_on FROM review_changes
            WHERE old_value != ''
              AND (field = 'Upload' OR (field = 'status' AND new_value = 'UPLOADED'))
            GROUP BY ALL)
        SELECT field, CAST(date_trunc('month', changed_on) AS DATE),
               list(date_sub('second', uploaded_on, changed_on))
        FROM review_changes JOIN uploads USING (issue_id, old_value)
        WHERE field IN ('Code-Review', 'Verified') AND changed_on >= uploaded_on GROUP BY ALL"""
    expected = {
        (field, month): sorted(delays)
        for field, month, delays in fetch_sql_rows(folder, exact_sql)
    }
    actual = {
        row[:2]: row[2:]
        for row in row_counts(estimates.approx_vote_delay_percentiles(spark, folder))
    }
    assert actual.keys() == expected.keys()
    for key, delays in expected.items():
        vote_count, *percentiles = actual[key]
        assert vote_count == len(delays)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = range(
                bisect_left(delays, value) + 1, bisect_right(delays, value) + 1
            )
            assert any(
                abs(rank - quantile * vote_count) <= 0.005 * vote_count + 1
                for rank in ranks
            )


def test_finds_heavy_hitters_when_accounts_exceed_sketch_capacity(spark, tables):
    accounts = [
        *range(100, 60_100),
        *[1] * 30_000,
        *(a for a in range(2, 100) for _ in range(2 * a)),
    ]
    random.Random(4).shuffle(accounts)
    changes = [
        change(n, 1, "Verified", "1", "2015-01-01", changed_by=a)
        for n, a in enumerate(accounts)
    ]
    changes += [
        change(-1, 1, "Verified", "1", None),
        change(-2, 1, "x", "", "2014-01-01", changed_by=None),
    ]
    source = open_source(spark, tables(review_changes=changes))
    repartitioned_source = source.with_tables(
        review_changes=source.table("review_changes").repartition(3)
    )
    result_df = estimates.approx_busiest_accounts(spark, repartitioned_source)
    total = len(accounts)
    exact_counts = Counter(accounts)
    actual = collect_by_key(result_df, "changed_by", "events", "year_events")
    heavy_hitters = {
        account for account, events in exact_counts.items() if events >= 0.001 * total
    }
    assert heavy_hitters <= actual.keys()
    for account, (events, year_events) in actual.items():
        assert year_events == total
        assert exact_counts[account] >= 0.0005 * total
        assert abs(events - exact_counts[account]) <= 0.0005 * total
