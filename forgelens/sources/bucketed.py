"""A bucketed copy of a source that allows shuffle-free joins on commit id and issue id.

The commit log, line counts and ``landings`` are catalog tables, bucketed and sorted by commit id.
Review changes are bucketed and sorted by issue id. The data is shuffled once, at import, instead
of in every build.

Adaptive query execution can't split a bucket, so key skew must be avoided. ``landings`` reduces the
actions to one row per commit and branch name, however many files a bulk import touches. Changes of
issues with very long histories are stored unbucketed and use a regular join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from forgelens.operators.frames import union_all
from forgelens.session import map_concurrently
from forgelens.sinks.versions import VersionedFolder
from forgelens.sources.base import MissingTable, Source
from forgelens.sources.schemas import COMMIT_TABLES

# An issue's history is long if it exceeds this fraction of the average bucket size. The bucket
# count therefore bounds the number of long histories.
LONG_HISTORY_SHARE = 0.25

_BUCKET_COLUMNS = {
    "scmlog": "id",
    "landings": "id",
    "commits_lines": "commit_id",
    "histories": "issue_id",
}


class BucketedSource(Source):
    """Reads the latest bucketed copy in a folder, registering its tables in ``database`` as needed.

    The tables are external and named after their data folders, so any session can open a copy,
    with or without a persistent catalog, and a new import never affects a running build.
    """

    def __init__(self, spark: SparkSession, path: str, database: str = "default"):
        super().__init__(spark, f"buckets in {path}")
        self._folder = VersionedFolder(spark, path, retention=1)
        self._database = database
        _, self._manifest = self._folder.current()

    @classmethod
    def copy_of(
        cls,
        source: Source,
        path: str,
        buckets: int,
        database: str = "default",
        names: Sequence[str] = COMMIT_TABLES,
    ) -> "BucketedSource":
        """Atomically import the named tables from a source. A build runs one task per bucket."""
        if buckets < 1:
            raise ValueError("buckets must be positive")
        tables = _build_bucketed_tables(source.require(*names), names, buckets)
        folder = VersionedFolder(source.spark, path, retention=1)
        version, _ = folder.current()

        def write_table(name: str) -> dict:
            data_dir = folder.new_data_folder(name)
            df = tables[name]
            if key := _BUCKET_COLUMNS.get(name):
                writer = (
                    df.repartition(buckets, key)
                    .write.bucketBy(buckets, key)
                    .sortBy(key)
                )
                location = f"{folder.qualified}/{data_dir}"
                writer.saveAsTable(
                    _build_catalog_name(database, data_dir), "parquet", path=location
                )
            else:
                df.write.parquet(folder / data_dir)
            return {"folder": data_dir, "columns": df.schema.toNullable().toDDL()}

        table_metadata = map_concurrently(source.spark, write_table, tables)
        folder.publish(version + 1, {"buckets": buckets, "tables": table_metadata})
        return cls(source.spark, path, database)

    def read(self, name: str) -> DataFrame:
        if name == "review_changes":
            return union_all(self.histories())
        if (table := self._manifest.get("tables", {}).get(name)) is None:
            raise MissingTable(f"{name} in {self._folder.path}")
        if (key := _BUCKET_COLUMNS.get(name)) is None:
            return self.spark.read.schema(table["columns"]).parquet(
                self._folder / table["folder"]
            )
        qualified_name = _build_catalog_name(self._database, table["folder"])
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {qualified_name} ({table["columns"]}) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self._manifest["buckets"]:d} BUCKETS
                LOCATION :folder""",
            {"folder": f"{self._folder.qualified}/{table['folder']}"},
        )
        return self.spark.table(qualified_name)

    def landings(self) -> DataFrame:
        return self.read("landings")

    def histories(self) -> list[DataFrame]:
        has_skew = "long_histories" in self._manifest.get("tables", {})
        return [
            self.read("histories"),
            *([self.read("long_histories")] if has_skew else []),
        ]


def _build_bucketed_tables(
    source: Source, names: Sequence[str], buckets: int
) -> dict[str, DataFrame]:
    """Build the DataFrames to write for the named input tables."""
    tables = {name: source.table(name) for name in names}
    if "repositories" in names and (
        projects := source.optional_table("project_repositories")
    ):
        tables["project_repositories"] = projects
    if "actions" in names:
        tables["landings"] = source.landings().distinct()
    if "review_changes" in names:
        tables |= _split_by_history_length(tables.pop("review_changes"), buckets)
    return tables


def _split_by_history_length(changes: DataFrame, buckets: int) -> dict[str, DataFrame]:
    threshold = changes.count() / buckets * LONG_HISTORY_SHARE
    issue = col("issue_id")
    skewed_counts = changes.groupBy(issue).count().filter(col("count") > threshold)
    if not (skewed_ids := {row.issue_id for row in skewed_counts.collect()}):
        return {"histories": changes}
    is_long = when(issue.isNull(), None in skewed_ids).otherwise(
        issue.isin(skewed_ids - {None})
    )
    return {
        "histories": changes.filter(~is_long),
        "long_histories": changes.filter(is_long),
    }


def _build_catalog_name(database: str, data_dir: str) -> str:
    _, unique_id, table = data_dir.split("/")
    return f"{database}.{table}_{unique_id}"
