from forgelens.jobs.identities import merge_identities
from forgelens.sinks.store import TableStore
from tests.support.compare import collect_by_key, row_counts
from tests.support.tables import at, enrollment


def test_merges_duplicate_identities_with_accounts_and_enrollments(
    spark, tables, tmp_path, many_partitions
):
    def make_enrollment(
        uuid: str, org_id: int | None, start_year: int | None, end_year: int
    ) -> dict:
        return enrollment(
            uuid, org_id, start_year and f"{start_year}-01-01", f"{end_year}-01-01"
        )

    source = tables(
        uidentities=[
            {"uuid": "a", "email": "ann@mail.example"},
            {"uuid": "b", "name": "Ann Lee", "email": " ANN@mail.example"},
            {"uuid": "c", "name": "ann lee", "is_bot": 0},
            {"uuid": "d", "name": "root"},
        ],
        people_uidentities=[
            {"people_id": n, "family": family, "uuid": uuid}
            for n, (family, uuid) in enumerate(
                zip(["scm", "scm", "scr", "scm"], "abcz")
            )
        ],
        enrollments=[
            make_enrollment("a", 1, 2000, 2010),
            *(make_enrollment("b", 1, year, year + 1) for year in range(2001, 2009, 2)),
            make_enrollment("c", 1, 2010, 2011),
            make_enrollment("c", 1, 2012, 2013),
            make_enrollment("a", None, 2000, 2002),
            make_enrollment("b", None, 2001, 2003),
            make_enrollment("a", 1, None, 2005),
            make_enrollment("b", 1, None, 2005),
            make_enrollment("z", 1, 2000, 2001),
        ],
    )
    merged_rows = row_counts(merge_identities(spark, source, tmp_path))
    ann_identity = ("a", "Ann Lee", "ann@mail.example", 0, 3, 2, 1)
    assert merged_rows == {
        (*ann_identity, 1, "Org 1", at("2000-01-01"), at("2011-01-01")): 1,
        (*ann_identity, 1, "Org 1", at("2012-01-01"), at("2013-01-01")): 1,
        (*ann_identity, None, None, at("2000-01-01"), at("2003-01-01")): 1,
        (*ann_identity, 1, "Org 1", None, at("2005-01-01")): 1,
        ("d", "root", None, None, 1, 0, 0, None, None, None, None): 1,
    }
    store = TableStore(spark, tmp_path)
    rerun_store = TableStore(spark, tmp_path / "again")
    assert collect_by_key(store.read("successors"), "uuid", "successor") == {
        "b": "a",
        "c": "a",
    }
    assert store.read("enrollments").filter("uuid = 'z'").count() == 1

    merge_identities(spark, store, rerun_store.location)
    for table in ("uidentities", "people_uidentities", "enrollments"):
        assert row_counts(rerun_store.read(table)) == row_counts(store.read(table))
