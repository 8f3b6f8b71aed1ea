import pytest

from forgelens.dashboards.single import Dashboard, run_dashboard
from forgelens.jobs.identities import merge_identities
from forgelens.jobs.person_ids import PersonIdStore, export_with_stable_ids
from forgelens.operators.frames import create_literal_df
from forgelens.sinks.exports import Report
from tests.support.compare import collect_by_key, row_counts
from tests.support.tables import commit, community


def test_ids_are_stable_across_new_authors_merges_and_failures(
    spark, tables, tmp_path, monkeypatch
):
    def make_source(*author_ids: int):
        rows = community(
            scmlog=[commit(author_id, author_id=author_id) for author_id in author_ids]
        )
        rows["uidentities"][2]["name"] = rows["uidentities"][0]["name"]
        return tables(**rows)

    output_dir = tmp_path / "reports"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Report, "write", lambda *_: 1 / 0)
        export_with_stable_ids(spark, make_source(4), output_dir)
    export_with_stable_ids(spark, make_source(3, 4), output_dir)

    merge_identities(spark, updated_source := make_source(2, 3, 4), tmp_path / "merged")
    export_with_stable_ids(
        spark, updated_source, output_dir, merged=tmp_path / "merged"
    )
    assert set(row_counts(PersonIdStore(spark, output_dir).history())) == {
        ("p4", 0, 1, 0, 1, 1),
        ("p3", 1, 1, 2, 1, 0),
        ("p1", 2, 2, 2, 0, 1),
        ("p2", 3, 2, 3, 0, 1),
    }


def test_current_id_resolves_transitive_merges(spark, tmp_path):
    id_store = PersonIdStore(spark, tmp_path)
    profiles = [(uuid, None, 0) for uuid in "dcba"]
    persons_df = create_literal_df(
        spark, profiles, "uuid string, name string, bot long"
    )
    for merges in ([("c", "b")], [("b", "a"), ("d", "stranger")]):
        id_store.number(persons_df)
        id_store.record_merges(
            create_literal_df(spark, merges, "uuid string, successor string")
        )
    assert collect_by_key(id_store.entries(), "id", "current_id") == {
        0: 0,
        1: 0,
        2: 0,
        3: 3,
    }


def test_dashboard_uses_ids_from_person_id_store(spark, tables, tmp_path):
    existing_df = create_literal_df(
        spark, [("p4", None, 0)], "uuid string, name string, bot long"
    )
    PersonIdStore(spark, ids_path := tmp_path / "ids").number(existing_df)
    source = tables(**community(scmlog=[commit(1), commit(4, author_id=4)]))
    run_dashboard(
        spark, Dashboard(commits=source, exports=tmp_path / "www", person_ids=ids_path)
    )
    exported_df = Report(spark, tmp_path / "www").read("scm-commits")
    assert collect_by_key(exported_df, "id", "author") == {4: 0, 1: 1}
