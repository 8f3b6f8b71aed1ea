"""Commit exports with person ids that are stable across runs.

A plain export reassigns all person ids, so one new person invalidates every packed commit cached in
a browser or an archive. These exports take their ids from a persistent, append-only dictionary.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forgelens.jobs.reports import export_commit_report
from forgelens.operators.joins import lookup_join
from forgelens.operators.ordered import SortedRows
from forgelens.plans.commits import number_persons
from forgelens.sinks.exports import Report
from forgelens.sinks.store import Snapshot, TableStore
from forgelens.sources import SourceLike, open_source
from forgelens.workspace import resolve_output_folder

_IDENTITY_TABLES = ("uidentities", "people_uidentities", "enrollments")
_SCHEMAS = {
    "ids": "uuid string, id long, first_run int",
    "successors": "uuid string, successor string",
}


class PersonIdStore:
    """A folder holding the person id ``dictionary`` and one ``exports`` subfolder per run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._store = TableStore(spark, f"{path}/dictionary")

    @property
    def runs(self) -> int:
        """The number of completed runs. An interrupted run is retried with the same run number."""
        return self._store.snapshot().notes.get("runs", 0)

    def exports(self, run: int) -> str:
        return f"{self.path}/exports/run-{run:d}"

    def number(self, persons_df: DataFrame, per_dashboard: bool = False) -> DataFrame:
        """Add a stable ``id`` to profiles. New persons get the next consecutive ids by ``uuid``.

        New entries are committed before returning, so a failure cannot roll back an exported id.
        Only new entries are sorted and written, regardless of the dictionary's size. With
        ``per_dashboard``, a person has the same id in every dashboard.
        """
        with self._store.update() as txn:
            next_id = txn.notes.get("size", 0)
            run = txn.notes.get("runs", 0) + 1
            new_uuids_df = (
                persons_df.select("uuid")
                .distinct()
                .join(_read_table_or_empty(txn, "ids"), "uuid", "anti")
            )
            ranked_df = (
                SortedRows.of(new_uuids_df, by=[], order=["uuid"])
                .with_position("place")
                .rows
            )
            new_ids_df = ranked_df.selectExpr(
                "uuid", f"{next_id:d} + place AS id", f"{run:d} AS first_run"
            )
            txn.append("ids", new_ids_df)
            txn.notes["size"] = next_id + txn.written["ids"]
        columns = [
            "uuid",
            "name",
            "bot",
            "id",
            *(["dashboard"] if per_dashboard else []),
        ]
        return lookup_join(persons_df, txn.read("ids"), "uuid").select(*columns)

    def record_merges(self, merges_df: DataFrame) -> None:
        """Upsert the ``successor`` of each merged ``uuid``.

        A successor must not also appear as a ``uuid`` in ``merges_df``. Earlier merges into one of
        these persons are redirected to the new successor.
        """
        with self._store.update() as txn:
            redirects_df = merges_df.selectExpr(
                "uuid AS successor", "successor AS latest"
            )
            existing_df = _read_table_or_empty(txn, "successors").join(
                merges_df, "uuid", "anti"
            )
            remapped_df = lookup_join(existing_df, redirects_df, "successor").select(
                "uuid", "latest"
            )
            txn.upsert(
                "successors",
                merges_df.select("uuid", "successor").union(remapped_df),
                "uuid",
            )

    def finish_run(self) -> None:
        with self._store.update() as txn:
            txn.notes["runs"] = txn.notes.get("runs", 0) + 1

    def entries(self) -> DataFrame:
        """Return each person's ``uuid``, ``id``, ``first_run`` and ``current_id``.

        ``current_id`` is the successor's id if there is one, and otherwise the person's own.
        """
        snapshot = self._store.snapshot()
        ids_df = _read_table_or_empty(snapshot, "ids")
        successor_ids_df = ids_df.selectExpr("uuid AS successor", "id AS current_id")
        merges_df = lookup_join(
            _read_table_or_empty(snapshot, "successors"), successor_ids_df, "successor"
        )
        return ids_df.join(merges_df, "uuid", "left").selectExpr(
            *ids_df.columns, "coalesce(current_id, id) AS current_id"
        )

    def history(self) -> DataFrame:
        """Return ``entries`` with each run's exported commit count per id in ``commits_<run>``."""
        history_df = self.entries()
        for run in range(1, self.runs + 1):
            commits_df = Report(self.spark, self.exports(run)).read("scm-commits")
            counts_df = (
                commits_df.groupBy("author").count().toDF("id", f"commits_{run}")
            )
            history_df = history_df.join(counts_df, "id", "left").select(
                *history_df.columns, f"commits_{run}"
            )
        return history_df.fillna(0)


def get_person_id_assigner(
    spark: SparkSession, path: str | None
) -> Callable[..., DataFrame]:
    """Return a function that assigns stable ids from ``path``, or per-export ids without one."""
    return PersonIdStore(spark, path).number if path else number_persons


def export_with_stable_ids(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    merged: str | None = None,
    **options: object,
) -> DataFrame:
    """Write a new run of the five commit exports to ``output``, reusing existing person ids.

    ``merged`` is the output of ``merge_identities``. If given, its identity tables are used, and the
    ids of merged persons map to their successors' ids. Other ``options`` are passed to
    ``export_commit_report``. Returns the dictionary's entries.
    """
    source = open_source(spark, source)
    id_store = PersonIdStore(
        spark, resolve_output_folder(spark, output, "commit_reports")
    )
    if merged:
        identity_store = TableStore(spark, merged)
        source = source.with_tables(
            **{name: identity_store.table(name) for name in _IDENTITY_TABLES}
        )
        id_store.record_merges(identity_store.read("successors"))
    export_commit_report(
        spark,
        source,
        id_store.exports(id_store.runs + 1),
        number=id_store.number,
        **options,
    )
    id_store.finish_run()
    return id_store.entries()


def _read_table_or_empty(snapshot: Snapshot, table: str) -> DataFrame:
    return snapshot.read_or_empty(table, _SCHEMAS[table])
