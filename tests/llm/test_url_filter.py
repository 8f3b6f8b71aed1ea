import random

from forgelens.llm.url_filter import ACTIONS, apply_url_rules, validity_intervals
from forgelens.operators.frames import create_literal_df
from tests.llm.corpora import with_clashing_columns
from tests.support.compare import collect_by_key, row_counts

# The time columns accept any orderable type; integer day numbers keep the tests readable.
ENTRY_SCHEMA = "pattern string, action string, listed_at int, expires_at int"


def run_url_filter(spark, captures, entries):
    rows = [(capture_id, *capture) for capture_id, capture in enumerate(captures)]
    captures_df = create_literal_df(spark, rows, "id int, url string, fetched_at int")
    entries_df = create_literal_df(spark, entries, ENTRY_SCHEMA)
    result_df = apply_url_rules(
        with_clashing_columns(captures_df), with_clashing_columns(entries_df)
    )
    return [
        decision
        for _, decision in sorted(
            collect_by_key(result_df, "id", "blocked", "rule").items()
        )
    ]


def test_builds_non_overlapping_validity_intervals(spark):
    entries = [
        ("Bad.example", "block", 1, None),
        ("http://bad.example/", "block", 1, None),
        ("bad.example", "allow", 1, None),
        ("bad.example", "remove", 5, None),
        ("bad.example", "block", 8, 10),
        ("bad.example/ok/", "allow", 2, None),
        ("late.example", "block", 9, 3),
        (None, "block", 1, None),
        ("odd.example", "bless", 1, None),
        ("odd.example", "block", None, None),
    ]
    assert row_counts(
        validity_intervals(create_literal_df(spark, entries, ENTRY_SCHEMA))
    ) == {
        ("bad.example", "block", 1, 5): 1,
        ("bad.example", "block", 8, 10): 1,
        ("bad.example/ok", "allow", 2, None): 1,
    }


def test_most_specific_active_rule_takes_precedence(spark):
    entries = [("bad.example", "block", 1, 5), ("bad.example/ok", "allow", 3, None)]
    blocked = (True, "bad.example")
    unmatched = (False, None)
    cases = {
        ("https://bad.example", 0): unmatched,
        ("https://bad.example", 1): blocked,
        ("https://bad.example", 5): unmatched,
        ("HTTP://good.example@WWW.Bad.Example.:80/x?y#z", 2): blocked,
        ("https://bad.example/ok/page", 2): blocked,
        ("https://m.bad.example//%6Fk/page", 3): (False, "bad.example/ok"),
        ("https://bad.example/okay/100%", 3): blocked,
        ("https://bad.example/ok/../secret", 3): blocked,
        ("https://bad.example/../x/y/%2E%2e/../ok", 3): (False, "bad.example/ok"),
        ("https://bad.example/" + "deep/" * 20_000, 3): blocked,
        ("https://notbad.example/bad.example", 3): unmatched,
        ("https://bad.example", None): unmatched,
        (None, 3): unmatched,
        ("", 3): unmatched,
    }
    assert run_url_filter(spark, [*cases, *cases], entries) == [*cases.values()] * 2


def test_skewed_rule_split_into_time_ranges_matches_brute_force(spark, many_partitions):
    rng = random.Random(1)
    rules = ["hot.example"] * 8 + ["hot.example/a", "b.hot.example"]
    entries = [
        tuple(map(rng.choice, [rules, ACTIONS, [day], [None, day + 40]]))
        for day in rng.choices(range(0, 1000, 20), k=40)
    ]
    captures = [("http://b.hot.example/a", day) for day in range(1000)]

    def get_expected_decision(day):
        for rule in reversed(rules):
            history = [
                entry for entry in entries if entry[0] == rule and entry[2] <= day
            ]
            latest = max(
                history,
                key=lambda e: (e[2], ACTIONS.index(e[1]), not e[3]),
                default=None,
            )
            if (
                latest
                and latest[1] != "remove"
                and (latest[3] is None or day < latest[3])
            ):
                return latest[1] == "block", rule
        return False, None

    assert run_url_filter(spark, captures, entries) == [
        get_expected_decision(day) for _, day in captures
    ]


def test_empty_tables(spark):
    assert run_url_filter(spark, [("http://a.example", 1)], []) == [(False, None)]
    assert run_url_filter(spark, [], [("a.example", "block", 0, None)]) == []
