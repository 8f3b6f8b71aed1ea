import pytest

from forgelens.dashboards import many
from forgelens.dashboards.single import Dashboard, build_dashboard, run_dashboard
from forgelens.sinks.bulk import DeliveryConfig
from forgelens.sinks.exports import Report
from forgelens.sinks.store import TableStore
from forgelens.sinks.targets import list_documents
from forgelens.sources import MissingTable, open_source
from tests.support.compare import collect_by_key, row_counts
from tests.support.senders import make_file_sender, received
from tests.support.tables import change, commit, community, issue

# Two communities that share a commit hash. Only Alpha has reviews.
ROWS = community(
    scmlog=[commit(1, rev="shared"), commit(2, rev="shared", repository_id=2)],
    repositories=[{"id": 1, "community": "Alpha"}, {"id": 2, "community": "Beta"}],
    issues=[issue(1)],
    review_changes=[change(1, 1, "status", "UPLOADED", "2015-01-01")],
)
ALL_DOCUMENTS = {
    ("alpha-scm", "repo", 1): 1,
    ("alpha-scm", "commit", 1): 1,
    ("alpha-scr", "review", 1): 1,
    ("alpha-scr", "event", 1): 1,
    ("beta-scm", "repo", 2): 1,
    ("beta-scm", "commit", 2): 1,
}


def documents(store: TableStore) -> dict:
    return row_counts(list_documents(store).select("target", "doc_type", "id"))


@pytest.mark.parametrize(
    "mistake",
    [
        {"commits": None},
        {"exports": None},
        {"since": "yesterday"},
        {"date_format": "julian"},
        {"delete_old": True},
        {"name": ""},
    ],
)
def test_rejects_invalid_options(mistake):
    with pytest.raises(ValueError):
        Dashboard(**{"commits": "in", "exports": "out", **mistake})


def test_invalid_review_source_fails_before_writing_commits(spark, tables, tmp_path):
    invalid_source = tables(**{**ROWS, "trackers": None})
    with pytest.raises(MissingTable):
        run_dashboard(
            spark,
            Dashboard(
                commits=invalid_source, reviews=invalid_source, documents=tmp_path
            ),
        )
    assert not list(tmp_path.iterdir())


def test_only_configured_families_and_sinks_run(
    spark, tables, tmp_path, tmp_path_factory
):
    received_dir = tmp_path_factory.mktemp("inbox")
    dashboard = Dashboard(
        "Mine",
        reviews=tables(**ROWS),
        exports=tmp_path,
        delivery=DeliveryConfig(make_file_sender(received_dir)),
    )
    assert run_dashboard(spark, dashboard) == {
        "scr-reviews": 1,
        "review": 1,
        "event": 1,
    }
    assert collect_by_key(
        Report(spark, tmp_path).read("scr-reviews"), "id", "dashboard"
    ) == {1: "Mine"}
    assert sorted(batch[0]["index"]["_type"] for batch in received(received_dir)) == [
        "event",
        "review",
    ]


def test_retains_existing_documents_unless_delete_old_is_set(spark, tables, tmp_path):
    store = TableStore(spark, tmp_path)
    first_source = tables(**ROWS)
    counts = run_dashboard(
        spark,
        Dashboard(
            commits=first_source,
            reviews=first_source,
            documents=tmp_path,
            delete_old=True,
        ),
    )
    assert counts == {"repo": 2, "commit": 1, "review": 1, "event": 1}
    initial_documents = documents(store)

    second_source = tables(**community(scmlog=[commit(7)]))
    run_dashboard(spark, Dashboard(commits=second_source, documents=tmp_path))
    assert documents(store) == {**initial_documents, ("dashboard", "commit", 7): 1}
    run_dashboard(
        spark, Dashboard(commits=second_source, documents=tmp_path, delete_old=True)
    )
    assert documents(store) == {
        ("dashboard", "commit", 7): 1,
        ("dashboard", "repo", 1): 1,
    }


def test_interrupted_build_resumes_and_completed_build_reruns(spark, tables, tmp_path):
    store = TableStore(spark, tmp_path)
    communities = many.find_communities(open_source(spark, tables(**ROWS)))

    def get_completed_runs() -> dict:
        return dict(
            many.get_build_status(store).select("target", "completed_in_run").collect()
        )

    def stop_after_reviews(doc_type: str) -> None:
        if doc_type == "review":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        many.build_dashboards(store, communities, on_stored=stop_after_reviews)
    assert get_completed_runs() == {"alpha-scm": 1, "beta-scm": 1, "alpha-scr": None}

    stored_types = []
    many.build_dashboards(store, communities, on_stored=stored_types.append)
    assert stored_types == ["review", "event"]
    assert get_completed_runs() == {"alpha-scm": 1, "beta-scm": 1, "alpha-scr": 2}
    assert documents(store) == ALL_DOCUMENTS

    many.build_dashboards(store, communities)
    assert set(get_completed_runs().values()) == {3}
    assert documents(store) == ALL_DOCUMENTS


def test_named_builds_do_not_modify_other_dashboards(spark, tables, tmp_path):
    many.build_all_dashboards(spark, tables(**ROWS), tmp_path)
    without_commits = tables(**{**ROWS, "scmlog": []})
    report_df = many.build_named_dashboards(
        spark, without_commits, tmp_path, names=["Beta", "alpha"], delete_old=True
    )
    assert row_counts(report_df) == {
        ("Beta", "built", 1, 0, 0, 0): 1,
        ("alpha", "skipped", 0, 0, 0, 0): 1,
    }
    assert set(ALL_DOCUMENTS) - set(documents(TableStore(spark, tmp_path))) == {
        ("beta-scm", "commit", 2)
    }


def test_separate_sources_may_reuse_ids_but_not_targets(spark, tables, tmp_path):
    def make_config(name: str) -> many.CommunityConfig:
        rows = community(
            scmlog=[commit(1)], repositories=[{"id": 1, "community": name}]
        )
        return many.CommunityConfig(name, commits=open_source(spark, tables(**rows)))

    store = TableStore(spark, tmp_path)
    many.build_dashboards(store, [make_config("One"), make_config("Two")])
    assert {("one-scm", "commit", 1), ("two-scm", "commit", 1)} <= set(documents(store))
    with pytest.raises(ValueError, match="share the target one-scm"):
        many.build_dashboards(store, [make_config("One"), make_config("ONE")])


def test_delete_old_rejects_target_shared_with_another_dashboard(
    spark, tables, tmp_path
):
    source = tables(
        repositories=[{"id": 1, "community": "One"}, {"id": 2, "community": "ONE"}]
    )
    with pytest.raises(ValueError, match="other dashboards"):
        many.build_named_dashboards(
            spark, source, tmp_path, names=["One"], delete_old=True
        )


def test_dashboard_defaults_to_full_history_and_can_omit_a_family(spark, tables):
    source = tables(
        **community(scmlog=[commit(1, author_date="2001-01-01")], issues=[issue(1)])
    )
    result_df = build_dashboard(spark, source, reviews=None)
    assert collect_by_key(result_df, "doc_type", "id") == {"commit": 1, "repo": 1}


def test_scales_to_ten_thousand_communities(spark, tables):
    repositories = [
        {"id": repo_id, "community": f"C{repo_id}"} for repo_id in range(10_001)
    ]
    source = open_source(
        spark, tables(**community(scmlog=[commit(1)], repositories=repositories))
    )
    report_df = many.build_named_dashboards(spark, source, names=["C1"])
    assert row_counts(report_df) == {("C1", "built", 1, 1, 0, 0): 1}
    assert (
        many.COMMIT_FAMILY.of(many.configure_all_communities(source)).targets.count()
        == 10_001
    )
