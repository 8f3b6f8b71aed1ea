"""ML jobs perform well on held-out data, without target leakage."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from forgelens.models import outcomes, people, suggestions
from forgelens.models.topics import commit_message_topics
from forgelens.plain_sql import inline_subqueries
from forgelens.sinks.store import TableStore
from forgelens.sources import open_source
from tests.support.compare import collect_by_key, fetch_sql_rows
from tests.support.tables import at, change, commit, community, enrollment, issue

FIRST_UPLOADS_SQL = """
    (SELECT issue_id, min(changed_on) AS first_upload FROM review_changes
     WHERE field = 'Upload' OR (field = 'status' AND new_value = 'UPLOADED') GROUP BY ALL)"""


def area_under_roc(scored_df: DataFrame, label_col: str) -> float:
    rows = scored_df.select(label_col, "score").collect()
    assert all(0 <= score <= 1 for _, score in rows)
    positives, negatives = (
        [score for label, score in rows if label == target] for target in (1, 0)
    )
    return fmean((p > n) + (p == n) / 2 for p in positives for n in negatives)


def read_quality_metrics(spark, output_path) -> dict:
    return TableStore(spark, output_path).snapshot().notes["quality"]


def test_bot_classifier_meets_auc_threshold_without_leakage(
    spark, sample_folder, tmp_path
):
    source = open_source(spark, sample_folder)
    scored_df = people.classify_bots(spark, source, tmp_path)
    auc = area_under_roc(scored_df, "label")
    assert auc >= 0.85
    assert read_quality_metrics(spark, tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=1e-3
    )

    bot = scored_df.filter("label = 1").first()
    relabeled_df = source.table("uidentities").withColumn(
        "is_bot", expr(f"if(uuid = '{bot.uuid}', 0, is_bot)")
    )
    rescored_df = people.classify_bots(
        spark, source.with_tables(uidentities=relabeled_df)
    )
    assert collect_by_key(rescored_df, "uuid", "score")[bot.uuid] == pytest.approx(
        bot.score
    )


def test_merge_prediction_meets_auc_threshold_without_leakage(spark, sample_folder):
    source = open_source(spark, sample_folder)
    scored_df = outcomes.predict_review_merge(spark, source)
    holdout_labels_sql = f"""
        SELECT id, CASE status WHEN 'MERGED' THEN 1 WHEN 'ABANDONED' THEN 0 END
        FROM issues JOIN {FIRST_UPLOADS_SQL} ON issue_id = id WHERE first_upload >= '2015-01-01'"""
    labels = dict(fetch_sql_rows(sample_folder, holdout_labels_sql))
    assert collect_by_key(scored_df, "issue_id", "label") == labels
    assert area_under_roc(scored_df, "label") >= 0.65

    masked_issues_df = source.table("issues").withColumn(
        "status", when(~col("id").isin(*labels), col("status"))
    )
    rescored_df = outcomes.predict_review_merge(
        spark, source.with_tables(issues=masked_issues_df)
    )
    assert collect_by_key(rescored_df, "issue_id", "score") == pytest.approx(
        collect_by_key(scored_df, "issue_id", "score")
    )


def test_time_to_merge_beats_median_baseline(spark, sample_folder, tmp_path):
    merge_times_sql = f"""
        SELECT first_upload, merged_on, date_sub('second', first_upload, merged_on) / 3600, issue_id
        FROM {FIRST_UPLOADS_SQL} JOIN (
            SELECT issue_id, max(changed_on) AS merged_on FROM review_changes
            WHERE field = 'status' AND new_value = 'MERGED' GROUP BY ALL) USING (issue_id)
        WHERE merged_on >= first_upload AND issue_id IN (SELECT id FROM issues)"""
    merged_reviews = fetch_sql_rows(sample_folder, merge_times_sql)
    cutoff = at("2015-01-01")
    median = np.median(
        [hours for _, merged_on, hours, _ in merged_reviews if merged_on < cutoff]
    )
    actual = {
        issue_id: hours
        for first_upload, _, hours, issue_id in merged_reviews
        if first_upload >= cutoff
    }

    result_df = outcomes.predict_time_to_merge(spark, sample_folder, tmp_path)
    assert collect_by_key(
        result_df.dropna(), "issue_id", "actual_hours"
    ) == pytest.approx(actual)
    predicted = collect_by_key(result_df, "issue_id", "predicted_hours")
    model_error = fmean(
        abs(math.log1p(predicted[n]) - math.log1p(hours)) for n, hours in actual.items()
    )
    baseline_error = fmean(
        abs(math.log1p(median) - math.log1p(hours)) for hours in actual.values()
    )
    assert model_error <= 0.97 * baseline_error
    assert read_quality_metrics(spark, tmp_path)["error"] == pytest.approx(model_error)


def test_departure_prediction_meets_auc_threshold_without_leakage(
    spark, folder, sample_folder
):
    recently_active_sql = inline_subqueries("""
        WITH activity AS (
            SELECT uuid, author_date AS time FROM $authored_log
            UNION ALL SELECT uuid, changed_on FROM review_changes
            JOIN people_uidentities ON people_id = changed_by AND family = 'scr')
        SELECT uuid, max(time) FILTER (WHERE time < '2015-07-01') AS last_active,
               CAST(count(*) FILTER (WHERE time >= '2015-07-01' AND time < '2015-12-28') = 0 AS INT)
        FROM activity GROUP BY uuid HAVING last_active >= '2015-01-02'""")
    scored_df = people.predict_contributor_departure(spark, folder)
    expected = {row[0]: row[1:] for row in fetch_sql_rows(folder, recently_active_sql)}
    assert collect_by_key(scored_df, "uuid", "last_active", "departed") == expected
    if folder == sample_folder:
        assert area_under_roc(scored_df, "departed") >= 0.75
        source = open_source(spark, folder)
        pre_cutoff_source = source.with_tables(
            scmlog=source.table("scmlog").filter("author_date < '2015-07-01'"),
            review_changes=source.table("review_changes").filter(
                "changed_on < '2015-07-01'"
            ),
        )
        rescored_df = people.predict_contributor_departure(spark, pre_cutoff_source)
        assert collect_by_key(rescored_df, "uuid", "score") == pytest.approx(
            collect_by_key(scored_df, "uuid", "score")
        )


def test_reviewer_suggestions_meet_hit_rate_threshold(spark, sample_folder, tmp_path):
    suggested_by_issue = defaultdict(set)
    for row in suggestions.suggest_reviewers(spark, sample_folder, tmp_path).collect():
        suggested_by_issue[row.issue_id].add(row.uuid)
    assert {len(reviewers) for reviewers in suggested_by_issue.values()} == {5}
    voters_sql = inline_subqueries(
        f"""
        SELECT issue_id, list(voter) FROM $code_review_votes JOIN {FIRST_UPLOADS_SQL} USING (issue_id)
        WHERE first_upload >= '2015-10-01' AND voter IS DISTINCT FROM submitter GROUP BY ALL"""
    )
    hit_rate = fmean(
        bool(suggested_by_issue[issue_id] & set(voters))
        for issue_id, voters in fetch_sql_rows(sample_folder, voters_sql)
    )
    assert hit_rate >= 0.6
    assert read_quality_metrics(spark, tmp_path)["hit_rate"] == pytest.approx(hit_rate)


def test_suggestions_exclude_submitter_and_post_cutoff_voters(spark, tables):
    changes = [
        change(1, 1, "Code-Review", "1", "2015-01-01", changed_by=2),
        change(2, 1, "Code-Review", "1", "2015-09-01", changed_by=3),
        change(3, 1, "Code-Review", "1", "2015-10-01", changed_by=4),
        change(4, 1, "Code-Review", "1", "2015-01-01", changed_by=1),
        change(5, 2, "Upload", "", "2015-10-01"),
        change(6, 3, "Upload", "", "2015-11-01"),
    ]
    issues = [
        issue(1),
        issue(2, submitted_by=3),
        issue(3, submitted_by=None, project=None),
    ]
    result_df = suggestions.suggest_reviewers(
        spark, tables(**community(issues=issues, review_changes=changes))
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (2, 1, "p2"),
        (3, 1, "p3"),
        (3, 2, "p2"),
    ]


def test_affiliation_inference_beats_majority_class_baseline(spark, sample_folder):
    employers_sql = """
        SELECT uuid, min(organization_id) FROM uidentities JOIN enrollments USING (uuid)
        WHERE organization_id IS NOT NULL
          AND (start_date IS NULL OR (start_date < '2015-10-01' AND '2015-10-01' < end_date))
        GROUP BY uuid"""
    known_orgs = dict(fetch_sql_rows(sample_folder, employers_sql))
    result_df = suggestions.infer_affiliations(spark, sample_folder)
    assert collect_by_key(result_df.dropna(), "uuid", "known_org_id") == known_orgs
    predicted_orgs = collect_by_key(result_df, "uuid", "predicted_org_id")
    assert set(predicted_orgs.values()) <= set(known_orgs.values())
    accuracy = fmean(
        predicted_orgs[uuid] == org_id for uuid, org_id in known_orgs.items()
    )
    assert (
        accuracy >= max(Counter(known_orgs.values()).values()) / len(known_orgs) + 0.1
    )


def test_affiliation_inference_excludes_own_enrollment(spark, tables):
    source = tables(
        **community(scmlog=[commit(1)], enrollments=[enrollment("p1", 7, None, None)])
    )
    predicted_orgs = collect_by_key(
        suggestions.infer_affiliations(spark, source), "uuid", "predicted_org_id"
    )
    assert predicted_orgs == {"p1": None, "p2": 7, "p3": 7, "p4": 7}


def test_clusters_authors_by_hourly_commit_distribution(spark, sample_folder, tmp_path):
    commit_hours_sql = inline_subqueries("""
        SELECT uuid, list(hour(author_date)) FROM $authored_log
        WHERE author_date IS NOT NULL
          AND id IN (SELECT min(id) FROM scmlog WHERE rev IS NOT NULL GROUP BY rev)
        GROUP BY uuid HAVING count(*) >= 10""")
    hourly_counts = {
        uuid: np.bincount(hours, minlength=24)
        for uuid, hours in fetch_sql_rows(sample_folder, commit_hours_sql)
    }
    result_df = people.cluster_work_rhythms(spark, sample_folder, tmp_path)
    assert collect_by_key(result_df, "uuid", "commits", "peak_hour") == {
        u: (c.sum(), c.argmax()) for u, c in hourly_counts.items()
    }

    vectors_by_cluster = defaultdict(list)
    for uuid, cluster in collect_by_key(result_df, "uuid", "cluster").items():
        vectors_by_cluster[cluster].append(
            hourly_counts[uuid] / hourly_counts[uuid].sum()
        )
    assert set(vectors_by_cluster) == {0, 1, 2, 3}
    within_cluster_sse = [
        np.var(vectors, axis=0).sum() * len(vectors)
        for vectors in vectors_by_cluster.values()
    ]
    single_cluster_sse = np.var(
        np.vstack(list(vectors_by_cluster.values())), axis=0
    ).sum() * len(hourly_counts)
    assert sum(within_cluster_sse) <= 0.75 * single_cluster_sse
    centroids = collect_by_key(
        TableStore(spark, tmp_path).read("rhythms"), "cluster", "rhythm"
    )
    for cluster, centroid in centroids.items():
        assert centroid == pytest.approx(np.mean(vectors_by_cluster[cluster], axis=0))


def test_topics_separate_repositories_by_terms_late_in_long_messages(spark, tables):
    topic_terms = ["disk volume snapshot", "socket packet gateway"]
    repositories = [
        {"id": repo_id, "name": f"r{repo_id}", "community": "Alpha"}
        for repo_id in range(12)
    ]
    commits = [
        commit(
            n,
            repository_id=n % 12,
            message=f"Fix it{' ' * 5000}\n{topic_terms[n % 2]}\nSigned-off-by: someone",
        )
        for n in range(240)
    ]
    commits += [
        commit(-1, message=None),
        commit(-2, repository_id=None),
        commit(-3, message=""),
    ]
    result_df = commit_message_topics(
        spark, tables(scmlog=commits, repositories=repositories), topics=2
    )
    dominant_topics = collect_by_key(
        result_df.filter("share > 0.9"), "repo_id", "terms"
    )
    assert {
        repo: set(terms.split()[:3]) for repo, terms in dominant_topics.items()
    } == {repo: set(topic_terms[repo % 2].split()) for repo in range(12)}


def test_every_repository_has_topics_despite_large_vocabulary_or_common_terms(
    spark, tables
):
    digits_to_letters = str.maketrans("0123456789", "bcdfghjklm")
    large_vocab_text = " ".join(
        f"word{i}".translate(digits_to_letters) for i in range(12_000)
    )
    messages = [
        f"fix {large_vocab_text} {large_vocab_text}",
        "fix rarity",
        *["fix"] * 10,
    ]
    source = tables(
        scmlog=[
            commit(n, repository_id=n, message=text) for n, text in enumerate(messages)
        ],
        repositories=[{"id": n, "community": "Alpha"} for n in range(12)],
    )
    total_shares_df = (
        commit_message_topics(spark, source, topics=2).groupBy("repo_id").sum("share")
    )
    assert dict(total_shares_df.collect()) == pytest.approx(dict.fromkeys(range(12), 1))


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (people.classify_bots, "score"),
        (outcomes.predict_review_merge, "score"),
        (outcomes.predict_time_to_merge, "predicted_hours"),
    ],
)
def test_returns_predictions_without_training_data(spark, tables, job, column):
    issue_with_nulls = issue(
        1, summary=None, submitted_by=None, project=None, branch=None
    )
    table_rows = community(
        issues=[issue_with_nulls],
        review_changes=[change(1, 1, "Upload", "", "2015-06-01")],
    )
    (prediction,) = job(spark, tables(**table_rows)).collect()
    assert 0 <= prediction[column] <= 1
