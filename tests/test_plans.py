"""Tests for physical plan properties that affect performance at scale."""

import re
from types import SimpleNamespace

import pytest

from forgelens.analytics.activity import commit_punch_card
from forgelens.operators.ranges import Ranges
from forgelens.plans.commits import commit_log, restrict_source, wide_commits
from forgelens.plans.reviews import complete_events, reviews
from forgelens.plans.scope import PerCommunity
from forgelens.sources import open_source
from forgelens.workspace import (
    intermediate_folder,
    materialize,
    self_contained,
    get_shared_folder,
)
from tests.support.compare import get_final_plan, row_counts


@pytest.fixture
def source(spark, sample_folder, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return open_source(spark, sample_folder)


def find_file_scans(plan: str, table: str) -> list[str]:
    plan_section = plan.split("== Initial Plan ==")[-1]
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan_section)


def test_commit_plan_scans_once_with_pushdown_and_partial_window_limit(source):
    plan = get_final_plan(wide_commits(source, since="2015-10-01"))
    (log_scan,) = find_file_scans(plan, "scmlog")
    assert "GreaterThanOrEqual(author_date,2015-10-01" in log_scan
    (action_scan,) = find_file_scans(plan, "actions")
    assert "ReadSchema: struct<commit_id:bigint,branch_id:bigint>" in action_scan
    assert re.search(r"WindowGroupLimit \[hash.*Partial", plan)


def test_refresh_pushes_id_ranges_down_to_action_and_line_count_scans(source):
    recent_df = commit_log(source, "2015-10-01")
    plan = get_final_plan(
        wide_commits(
            restrict_source(source, recent_df, Ranges.covering(recent_df, "id"))
        )
    )
    for table in ("actions", "commits_lines"):
        (scan,) = find_file_scans(plan, table)
        assert "GreaterThanOrEqual(commit_id" in scan.partition("PushedFilters")[2]


def test_multiple_dashboards_share_scans(source):
    plan = get_final_plan(reviews(source, PerCommunity(("One", "Two", "Three"))))
    assert (
        len(find_file_scans(plan, "review_changes"))
        == len(find_file_scans(plan, "issues"))
        == 1
    )


def test_analysis_prunes_message_column(spark, source):
    (log_scan,) = find_file_scans(
        get_final_plan(commit_punch_card(spark, source)), "scmlog"
    )
    assert "message" not in log_scan


@pytest.mark.parametrize(
    "build", [wide_commits, lambda source: complete_events(source, reviews(source))]
)
def test_core_tables_need_no_broadcast_python_udf_or_cross_join(
    source, configure, build
):
    broadcast_rows = row_counts(build(source))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffled_df = build(source)
    assert not re.search(
        "Broadcast|Python|Arrow|Cartesian", get_final_plan(shuffled_df)
    )
    assert row_counts(shuffled_df) == broadcast_rows


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_self_contained_step_cleans_up_intermediate_tables(spark):
    @self_contained
    def halve(df, iterations: int):
        half_df = materialize(df).filter(
            f"id % {2**iterations} < {2 ** (iterations - 1)}"
        )
        return halve(half_df, iterations - 1) if iterations > 1 else half_df

    paths_before = intermediate_folder(spark).sizes("*").keys()
    assert halve(spark.range(8), 2).count() == 2
    assert len(intermediate_folder(spark).sizes("*").keys() - paths_before) == 1


def test_issues_are_shuffled_once_for_extension_and_history_joins(source, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    issues_df = source.table("issues")
    extended_df = issues_df.drop("url").join(
        materialize(issues_df.select("id", "url")), "id", "left"
    )
    reviews_df = reviews(source.with_tables(issues=extended_df))
    plan = reviews_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(id#") == 2
    assert row_counts(reviews_df) == row_counts(reviews(source))


def test_multi_dashboard_issues_are_not_partitioned_by_tracker(source, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    assert "hashpartitioning(tracker_id#" not in get_final_plan(
        reviews(source, PerCommunity())
    )
