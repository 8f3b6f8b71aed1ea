"""Tests for dashboards built from separate sources with colliding ids."""

import json
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from forgelens.dashboards import many
from forgelens.dashboards.databases import (
    DashboardDatabases,
    deliver_from_databases,
    open_databases,
)
from forgelens.plans.commits import wide_commits
from forgelens.plans.reviews import reviews
from forgelens.plans.scope import PerCommunity
from forgelens.sources import MissingColumns, open_source
from tests.support.compare import row_counts
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import make_arrow_table, at, change, commit, issue


def database(folder: Path, **tables: pa.Table | dict) -> Path:
    folder.mkdir(parents=True)
    for name, table in tables.items():
        table = table if isinstance(table, pa.Table) else pa.Table.from_pylist([table])
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def identities(folder: Path, name: str) -> Path:
    full_date_range = {"start": at("1900-01-01"), "end": at("2100-01-01")}
    return database(
        folder / name / "identities",
        uidentities={"uuid": "p"},
        profiles={"uuid": "p", "name": f"{name} person", "is_bot": False},
        organizations={"id": 1, "name": f"{name} employer"},
        enrollments={"uuid": "p", "organization_id": 1, **full_date_range},
    )


def commits(folder: Path, name: str, include_projects: bool = True) -> Path:
    scmlog = make_arrow_table("scmlog", [commit(1)])
    assignment = {"project_id": 1, "data_source": "scm", "repository_name": "git/core"}
    project_tables = {
        "projects": {"project_id": 1, "id": name},
        "project_repositories": assignment,
    }
    return database(
        folder / name / "commits",
        scmlog=scmlog.rename_columns(
            {"commit_date": "date", "commit_date_tz": "date_tz"}
        ),
        actions=make_arrow_table("actions", [{"commit_id": 1, "branch_id": 1}]),
        branches={"id": 1, "name": f"{name} branch"},
        commits_lines={"commit_id": 1, "added": len(name), "removed": 0},
        repositories={"id": 1, "name": "core", "uri": "git/core", "type": "git"},
        people_uidentities={"people_id": 1, "uuid": "p"},
        **(project_tables if include_projects else {}),
    )


def write_review_database(folder: Path, name: str) -> Path:
    attributes = {
        "issue_id": 1,
        "branch": "",
        "url": "",
        "change_id": "",
        "project": name,
    }
    return database(
        folder / name / "reviews",
        issues=make_arrow_table("issues", [issue(1)]),
        issues_ext_gerrit=attributes,
        changes=make_arrow_table(
            "review_changes", [change(1, 1, "status", "UPLOADED", "2015-01-01")]
        ),
        trackers={"id": 1, "retrieved_on": at(f"2015-01-0{len(name)}")},
        people_uidentities={"people_id": 1, "uuid": "p"},
    )


def test_scan_and_join_counts_do_not_grow_with_source_count(spark, tmp_path):
    names = [f"Number {number}" for number in range(19)]
    configs = [
        DashboardDatabases(n, identities(tmp_path, n), commits(tmp_path, n))
        for n in names
    ]
    communities = open_databases(spark, configs)

    def get_scans_and_joins(num_sources: int) -> list[str]:
        df = many.COMMIT_FAMILY.of(communities[:num_sources]).rows(wide_commits)
        plan = df._jdf.queryExecution().sparkPlan().toString()
        return sorted(re.findall(r"FileScan|Join \[", plan))

    assert get_scans_and_joins(19) == get_scans_and_joins(1) != []


def test_pooled_edge_case_sources_match_union_of_individual_results(spark, tables):
    # The second source is not a plain file source, so it is scanned separately.
    sources = [
        open_source(spark, tables(**generate_edge_case_tables(seed))) for seed in (1, 2)
    ]
    sources_by_name = {"Alpha": sources[0], "Beta": sources[1].with_tables()}
    communities = [
        many.CommunityConfig(name, source, source)
        for name, source in sources_by_name.items()
    ]
    for family, plan in [
        (many.COMMIT_FAMILY, wide_commits),
        (many.REVIEW_FAMILY, reviews),
    ]:
        alpha_df, beta_df = (
            plan(s, dashboard=PerCommunity((name,)))
            for name, s in sources_by_name.items()
        )
        pooled_df = family.of(communities).rows(plan).drop("target")
        assert row_counts(pooled_df) == row_counts(alpha_df.union(beta_df)) != {}


def test_missing_column_in_one_database_fails_before_any_write(spark, tmp_path):
    invalid_db = identities(tmp_path, "B")
    pq.write_table(pa.table({"id": [1]}), invalid_db / "organizations.parquet")
    config = DashboardDatabases("B", invalid_db, commits(tmp_path, "B"))
    with pytest.raises(MissingColumns, match="organizations lacks the columns: name"):
        deliver_from_databases(spark, [config], tmp_path / "out")
    assert not (tmp_path / "out").exists()
