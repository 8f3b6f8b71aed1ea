import re

import pytest

from forgelens.plans.commits import wide_commits
from forgelens.plans.reviews import all_events, reviews
from forgelens.sources import open_source
from forgelens.sources.bucketed import LONG_HISTORY_SHARE, BucketedSource
from forgelens.sources.schemas import REVIEW_TABLES
from tests.support.compare import collect_by_key, get_final_plan, row_counts
from tests.support.tables import commit, community

COMMIT_SHUFFLE_PATTERN = r"Exchange hashpartitioning\((?:id|commit_id|branch_id)#"
ISSUE_SHUFFLE_PATTERN = r"Exchange hashpartitioning\(issue_id#"


@pytest.fixture(scope="module")
def buckets(spark, sample_folder, tmp_path_factory):
    bucket_dir = tmp_path_factory.mktemp("buckets")
    return BucketedSource.copy_of(
        open_source(spark, sample_folder), bucket_dir, buckets=5
    )


@pytest.mark.parametrize("all_branches", [False, True])
def test_branches_and_line_counts_join_without_a_shuffle(
    spark, sample_folder, buckets, configure, all_branches
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unbucketed_df = wide_commits(
        open_source(spark, sample_folder), all_branches=all_branches
    )
    bucketed_df = wide_commits(buckets, all_branches=all_branches)
    assert re.search(COMMIT_SHUFFLE_PATTERN, get_final_plan(unbucketed_df))
    assert not re.search(COMMIT_SHUFFLE_PATTERN, plan := get_final_plan(bucketed_df))
    assert plan.split("== Initial Plan ==")[0].count("Bucketed: true") == 3
    assert row_counts(bucketed_df) == row_counts(unbucketed_df)


def test_bucketed_copy_deduplicates_actions_and_reopens_in_another_database(
    spark, tables, tmp_path
):
    actions = [
        {"commit_id": 1, "branch_id": 1, "file_id": file_id} for file_id in range(500)
    ]
    rows = community(scmlog=[commit(1)], actions=actions, project_repositories=None)
    BucketedSource.copy_of(
        open_source(spark, tables(**rows)), tmp_path / "it's here", buckets=3
    )
    spark.sql("CREATE DATABASE elsewhere")
    reopened = BucketedSource(spark, tmp_path / "it's here", "elsewhere")
    assert row_counts(reopened.landings()) == {(1, "master", True): 1}
    assert collect_by_key(wide_commits(reopened), "id", "project_name") == {
        1: "Top level"
    }


def test_changes_and_reviews_join_without_a_shuffle(
    spark, sample_folder, tmp_path, configure
):
    unbucketed = open_source(spark, sample_folder)
    bucketed = BucketedSource.copy_of(
        unbucketed, tmp_path, buckets=3, names=REVIEW_TABLES
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected_df, actual_df = (
        all_events(source, reviews(source)) for source in (unbucketed, bucketed)
    )
    assert re.search(ISSUE_SHUFFLE_PATTERN, get_final_plan(expected_df))
    assert not re.search(ISSUE_SHUFFLE_PATTERN, get_final_plan(actual_df))
    assert row_counts(actual_df) == row_counts(expected_df)


def test_skewed_review_keys_are_stored_outside_buckets(spark, odd_folder, tmp_path):
    unbucketed = open_source(spark, odd_folder)
    bucketed = BucketedSource.copy_of(
        unbucketed, tmp_path, buckets=8, names=REVIEW_TABLES
    )
    regular_counts, skewed_counts = (
        row_counts(df.select("issue_id")) for df in bucketed.histories()
    )
    avg_bucket_size = (regular_counts + skewed_counts).total() / 8
    assert (
        max(regular_counts.values())
        <= LONG_HISTORY_SHARE * avg_bucket_size
        < min(skewed_counts.values())
    )
    assert {(1,), (None,)} <= skewed_counts.keys()
    assert row_counts(bucketed.table("review_changes")) == row_counts(
        unbucketed.table("review_changes")
    )
