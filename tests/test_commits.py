"""Tests for filtering and attribution of dashboard commits."""

from forgelens.jobs import tables as jobs
from forgelens.sinks.store import TableStore
from tests.support.compare import collect_by_key, row_counts
from tests.support.tables import commit, community, enrollment


def test_filters_apply_before_deduplication(spark, tables):
    commits = [
        commit(1, rev="a"),
        commit(2, rev="a", author_id=2),
        commit(3, rev="b", author_id=99),
        commit(4, rev="b", author_id=2),
        commit(5, rev=None),
        commit(6, rev=None),
    ]
    line_counts = [
        {"commit_id": commit_id, "added": 10 * commit_id} for commit_id in (2, 3, 4)
    ]
    result_df = jobs.commit_table(
        spark, tables(**community(scmlog=commits, commits_lines=line_counts))
    )
    assert collect_by_key(result_df, "id", "author_uuid", "added") == {
        1: ("p1", None),
        4: ("p2", 40),
        5: ("p1", None),
    }


def test_branch_selection(spark, tables):
    commit_branches = [(1, 1), (1, 2), (1, 2), (2, 2), (3, 99), (5, 3)]
    source = tables(
        **community(
            scmlog=[commit(n) for n in range(1, 6)],
            actions=[
                {"commit_id": n, "branch_id": branch_id}
                for n, branch_id in commit_branches
            ],
            branches=[
                {"id": n, "name": name}
                for n, name in enumerate(["master", "dev", "Master"], 1)
            ],
        )
    )
    assert collect_by_key(jobs.commit_table(spark, source), "id", "branch_name") == {
        1: "dev",
        2: "dev",
        5: "Master",
    }
    assert collect_by_key(
        jobs.master_commit_table(spark, source), "id", "branch_name"
    ) == {1: "master"}


def test_enrollments_assign_employer_and_filter_commits(spark, tables):
    enrollments = [
        enrollment("p1", 7, "2015-01-01", "2015-06-01"),
        enrollment("p1", 3, "2015-03-01", "2015-06-01"),
        enrollment("p2", 5, None, "2000-01-01"),
        enrollment("p3", 5, "2000-01-01", None),
    ]
    commits = [
        commit(1, commit_date="2015-02-01"),
        commit(2, commit_date="2015-04-01"),
        commit(3, commit_date="2015-01-01"),
        commit(4, commit_date="2015-06-01"),
        commit(5, author_id=2, commit_date=None),
        commit(6, author_id=3),
        commit(7, author_id=4),
    ]
    source = tables(**community(scmlog=commits, enrollments=enrollments))
    expected_orgs = {1: 7, 2: 3, 5: 5, 7: 0}
    assert (
        collect_by_key(jobs.commit_table(spark, source), "id", "org_id")
        == expected_orgs
    )
    with_unaffiliated = collect_by_key(
        jobs.commits_keep_unaffiliated(spark, source), "id", "org_id"
    )
    assert with_unaffiliated == {**expected_orgs, 3: 0, 4: 0, 6: 0}


def test_since_is_an_inclusive_bound_on_the_author_date(spark, tables):
    commits = [
        commit(1, author_date="2015-09-30 23:59:59"),
        commit(2, author_date="2015-10-01", author_id=2),
        commit(3, author_date=None),
    ]
    source = tables(**community(scmlog=commits))
    recent_df = jobs.commit_table(spark, source, since="2015-10-01", dashboard="Recent")
    assert collect_by_key(recent_df, "id", "dashboard") == {2: "Recent"}
    assert collect_by_key(
        jobs.commit_persons(spark, source, since="2015-10-01"), "uuid", "id"
    ) == {"p2": 0}


def test_commit_persons_with_all_branches_includes_unknown_branches(spark, tables):
    commits = [commit(1, author_id=3), commit(2, author_id=1), commit(3, author_id=2)]
    actions = [{"commit_id": 1, "branch_id": 99}, {"commit_id": 2, "branch_id": 1}]
    persons_df = jobs.commit_persons(
        spark, tables(**community(scmlog=commits, actions=actions)), all_branches=True
    )
    assert collect_by_key(persons_df, "uuid", "id") == {"p1": 0, "p3": 1}


def test_missing_and_empty_project_tables_use_different_defaults(spark, tables):
    result_df = jobs.repo_table(spark, tables(**community(project_repositories=None)))
    assert row_counts(result_df) == {(1, "core", 0, "Top level"): 1}
    assert row_counts(jobs.repo_table(spark, tables(**community()))) == {
        (1, "core", 0, "Unclassified"): 1
    }


def test_packed_commits_writes_messages_table(spark, tables, tmp_path):
    jobs.packed_commits(spark, tables(**community(scmlog=[commit(1)])), tmp_path)
    assert row_counts(TableStore(spark, tmp_path).read("messages")) == {
        (1, "Change 1", "hash1"): 1
    }
