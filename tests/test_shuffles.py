"""Operations on a subset of a table don't shuffle the rest, even if it is too large to broadcast."""

from collections import Counter

import pytest
from pyspark.sql.functions import col
from forgelens.jobs import sync
from forgelens.operators import bloom
from forgelens.operators.comparison import outcomes
from forgelens.operators.joins import KeySet, filter_referencing_rows
from forgelens.operators.ranking import deduplicate_wide_rows, first_per_group
from forgelens.plans.commits import wide_commits
from forgelens.plans.repos import with_repo
from forgelens.plans.reviews import all_events, reviews
from forgelens.plans.scope import PerCommunity
from forgelens.quality import text_rules
from forgelens.session import max_broadcast_rows
from forgelens.sinks import outbox
from forgelens.sinks.bulk import DeliveryConfig
from forgelens.sinks.store import TableStore
from forgelens.sources import open_source
from forgelens.sources.bucketed import BucketedSource
from forgelens.sources.keys import with_local_keys
from forgelens.sources.pool import PooledSource
from forgelens.sources.schemas import REVIEW_TABLES
from forgelens.workspace import materialize
from tests.support.compare import get_final_plan, row_counts
from tests.support.shuffles import shuffles
from tests.support.tables import change, community, issue

ROW_COUNT = 4_000


@pytest.fixture(autouse=True)
def small_broadcasts(configure) -> None:
    configure({"spark.sql.autoBroadcastJoinThreshold": "200"})


def repos(spark, start: int = 0, end: int = ROW_COUNT, project: str = "p"):
    return spark.range(start, end, 1, 2).selectExpr(
        "id AS repo_id",
        "sha2(string(id), 512) AS repo_name",
        "1L AS project_id",
        f"'{project}' AS project_name",
        "'Alpha' AS dashboard",
        "'alpha-scm' AS target",
    )


@pytest.mark.parametrize(
    ("threshold", "rows"), [("-1", 0), ("400b", 10), ("10MB", 2**18)]
)
def test_max_broadcast_rows_uses_session_threshold(spark, configure, threshold, rows):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert max_broadcast_rows(spark) == rows


@pytest.mark.parametrize("blocks", [1, bloom.MAX_BLOCKS])
def test_key_set_is_exact_with_saturated_bloom_filter(spark, monkeypatch, blocks):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", blocks)
    df = spark.range(600).selectExpr("nullif(id % 300 - 150, 0) AS key", "id")
    keys = KeySet(
        spark.range(-99, 99).selectExpr("int(nullif(id div 2, 7)) AS key"), 198
    )
    assert row_counts(keys.matching(df)) == row_counts(
        df.join(keys.rows, "key", "semi")
    )
    assert row_counts(keys.others(df)) == row_counts(df.join(keys.rows, "key", "anti"))


def test_reading_and_diffing_upsert_does_not_shuffle_untouched_rows(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.update() as first_update:
        before_df = first_update.replace("t", repos(spark), "repo_id")
    with store.update() as second_update:
        upsert_df = repos(spark, -50, 50, "q").union(repos(spark, 50, 60))
        second_update.upsert("t", upsert_df, "repo_id", deleted=repos(spark, 60, 100))
    with shuffles(spark) as shuffle_metrics:
        touched_keys = second_update.touched_since(first_update, "t")
        actual = outcomes(
            before_df, second_update.read("t"), "repo_id", touched_keys
        ).collect()
    after_df = upsert_df.union(repos(spark, 100))
    assert Counter(actual) == Counter(
        outcomes(before_df, after_df, "repo_id").collect()
    )
    assert shuffle_metrics.most_rows < ROW_COUNT / 10

    with store.update() as rebuild_update:
        rebuild_update.replace("t", upsert_df, "repo_id")
    assert rebuild_update.touched_since(second_update, "t") is None


@pytest.mark.parametrize("owed", [100, ROW_COUNT - 100])
def test_backlog_delivery_does_not_shuffle_stored_documents(spark, tmp_path, owed):
    store = TableStore(spark, tmp_path)
    targets_df = repos(spark, 0, 1).select("target")
    with store.update() as update:
        stored_tables = {"repo": update.replace("repo", repos(spark))}
        outbox.enqueue_keys(
            update, outbox.get_document_keys({"repo": repos(spark, -1, owed)})
        )
    with shuffles(spark) as shuffle_metrics:
        load = outbox.deliver(
            store, targets_df, {}, stored_tables, None, DeliveryConfig()
        )
    expected = {(str(repo_id), "index"): 1 for repo_id in range(owed)} | {
        ("-1", "delete"): 1
    }
    assert row_counts(load.actions().select("doc_id", "action")) == expected
    assert shuffle_metrics.bytes < ROW_COUNT * 100


@pytest.mark.parametrize("key", ["{}", "named_struct('origin', 1, 'local', {})"])
def test_only_referencing_rows_are_shuffled(spark, key):
    df = spark.range(ROW_COUNT).selectExpr("id", key.format("id div 2") + " AS parent")
    parents_df = spark.range(500, 550).selectExpr(key.format("id"))
    with shuffles(spark) as shuffle_metrics:
        actual = filter_referencing_rows(
            df, id=spark.range(100), parent=parents_df.union(parents_df)
        ).collect()
    assert sorted(row.id for row in actual) == [*range(100), *range(1_000, 1_100)]
    assert shuffle_metrics.most_rows < ROW_COUNT / 10


def test_sync_reports_unchanged_events_without_shuffle(spark, tables, tmp_path):
    votes = [
        change(event_id, 1, "Code-Review", "1", "2015-01-02")
        for event_id in range(ROW_COUNT)
    ]
    source = tables(**community(issues=[issue(1)], review_changes=votes))
    sync.sync_review_events(spark, source, tmp_path)
    outcomes_df = sync.sync_review_events(spark, source, tmp_path)
    with shuffles(spark) as shuffle_metrics:
        assert row_counts(outcomes_df.select("outcome")) == {("unchanged",): ROW_COUNT}
    assert shuffle_metrics.most_rows == 0


def test_audit_shuffles_only_hashes_for_identical_documents(spark):
    loose_df = repos(spark, -1, 1, "q").union(repos(spark, 2))
    with shuffles(spark) as shuffle_metrics:
        actual = row_counts(text_rules._diff_documents("repo", repos(spark), loose_df))
    assert actual == {
        ("repo", -1, "only_loose", None, "q"): 1,
        ("repo", 0, "changed", "project_name", "q"): 1,
        ("repo", 1, "only_exact", None, None): 1,
    }
    assert shuffle_metrics.bytes < ROW_COUNT * 100


def test_hot_account_does_not_skew_event_shuffle(spark, tables, tmp_path, configure):
    actors = [*range(100), None, *[7] * ROW_COUNT]
    rows = community(
        issues=[issue(issue_id) for issue_id in range(50)],
        review_changes=[
            change(
                event_id, event_id % 50, "Verified", "1", "2015-01-02", changed_by=actor
            )
            for event_id, actor in enumerate(actors)
        ],
        people_uidentities=[
            {"people_id": n, "family": "scr", "uuid": f"p{n}"} for n in range(90)
        ],
    )
    # Bucketing co-locates events with their reviews, leaving only the shuffle by account.
    unbucketed = open_source(spark, tables(**rows))
    source = BucketedSource.copy_of(
        unbucketed, tmp_path, buckets=2, names=REVIEW_TABLES
    )
    reviews_df = materialize(reviews(source))
    with shuffles(spark) as shuffle_metrics:
        event_counts = row_counts(all_events(source, reviews_df))
    assert event_counts.total() == ROW_COUNT + 90
    assert shuffle_metrics.most_rows < ROW_COUNT / 10
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert event_counts == row_counts(all_events(unbucketed, reviews_df))


def test_deduplication_does_not_reshuffle_unique_rows_after_join(spark):
    columns = ("repo_id", "repo_name AS name", "nullif(repo_id % 3950, 7) AS number")
    source_df = (
        repos(spark).selectExpr(*columns).withColumn("name", col("name").cast("string"))
    )
    df = source_df.join(spark.range(10, ROW_COUNT).toDF("repo_id"), "repo_id")
    with shuffles(spark) as baseline_metrics:
        expected = row_counts(first_per_group(df, "number", ["repo_id"]))
    with shuffles(spark) as optimized_metrics:
        actual = row_counts(
            deduplicate_wide_rows(df, ["number"], ["repo_id"], source_df, ["repo_id"])
        )
    assert actual == expected
    assert optimized_metrics.bytes < 0.7 * baseline_metrics.bytes


@pytest.mark.parametrize("plan", [wide_commits, reviews])
@pytest.mark.parametrize("rules", ["exact", "loose"])
def test_prefiltered_deduplication_matches_default(spark, odd_folder, plan, rules):
    source = open_source(spark, odd_folder).comparing(rules)
    identities_df = source.table("uidentities")
    source = source.with_tables(uidentities=identities_df.union(identities_df))
    assert row_counts(plan(source, sift=True)) == row_counts(plan(source))


@pytest.mark.parametrize("pooled", [False, True])
def test_out_of_scope_community_events_are_not_shuffled(
    spark, tables, configure, pooled
):
    names = ["Alpha", "Beta", "Gamma"]
    issue_ids = [*[0, 1] * 20, None, *[2] * ROW_COUNT]
    rows = community(
        trackers=[{"id": n, "community": name} for n, name in enumerate(names)],
        issues=[issue(n, tracker_id=n) for n in range(3)],
        review_changes=[
            change(*ids, "Verified", "1", "2015-01-02") for ids in enumerate(issue_ids)
        ],
    )
    source = open_source(spark, tables(**rows))
    scope = PerCommunity(("Alpha", "Beta"))
    if pooled:
        source = PooledSource({source: ["Alpha"], source.with_tables(): ["Beta"]})
    reviews_df = materialize(reviews(source, scope))
    with shuffles(spark) as shuffle_metrics:
        event_counts = row_counts(
            with_local_keys(all_events(source, reviews_df, scope))
        )
    assert event_counts.total() == 40
    assert shuffle_metrics.most_rows < ROW_COUNT / 10
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert event_counts == row_counts(
        with_local_keys(all_events(source, reviews_df, scope))
    )


def test_non_skewed_events_are_not_sorted_by_account(spark, sample_folder):
    source = open_source(spark, sample_folder)
    plan = get_final_plan(all_events(source, materialize(reviews(source))))
    assert "Exchange hashpartitioning(changed_by#" in plan
    assert "Sort [changed_by#" not in plan


def test_repository_join_does_not_shuffle_commits(spark, tables):
    repo_rows = [{"id": n, "name": f"repo {n}", "community": "Alpha"} for n in range(5)]
    source = open_source(spark, tables(**community(repositories=repo_rows)))
    commits_df = spark.range(ROW_COUNT).selectExpr("id", "id % 8 AS repo_id")
    with shuffles(spark) as shuffle_metrics:
        counts = Counter(
            row.repo_name for row in with_repo(commits_df, source).collect()
        )
    assert counts == {f"repo {n}": ROW_COUNT / 8 for n in range(5)} | {
        None: 3 * ROW_COUNT / 8
    }
    assert shuffle_metrics.most_rows < ROW_COUNT / 10
