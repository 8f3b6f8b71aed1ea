"""Read multiple sources with overlapping ids as a single source.

Each member has an *origin* id. Its keys become structs of ``origin`` and ``local`` key, so joins
and aggregations in a regular plan never mix sources, and ``with_local_keys`` restores the original
keys. A table's Parquet files are read in one scan across all members. The plan for twenty sources
is therefore no larger than for one, and tasks are split by data size rather than by source.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    isnotnull,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from forgelens.files import HadoopDirectory
from forgelens.operators.frames import union_all
from forgelens.sources.base import MissingTable, Source
from forgelens.sources.crawlers import CrawlerLayout, CrawlerSource, as_crawled
from forgelens.sources.keys import build_pooled_key, with_local_keys
from forgelens.sources.schemas import as_declared, declared_schema

# The key columns of each input table that are only meaningful within a single source.
_KEY_COLUMNS = {
    "scmlog": ("id", "author_id", "repository_id"),
    "actions": ("commit_id", "branch_id", "file_id"),
    "branches": ("id",),
    "commits_lines": ("commit_id",),
    "repositories": ("id", "uri"),
    "project_repositories": ("repository_name",),
    "people_uidentities": ("people_id", "uuid"),
    "uidentities": ("uuid",),
    "enrollments": ("uuid",),
    "issues": ("id", "submitted_by", "tracker_id"),
    "review_changes": ("id", "issue_id", "changed_by"),
    "trackers": ("id",),
}
# The source-local key columns of the crawler tables that the input tables are built from.
_CRAWLER_KEY_COLUMNS = _KEY_COLUMNS | {
    "project_repositories": ("repository_name", "project_id"),
    "projects": ("project_id",),
    "profiles": ("uuid",),
    "enrollments": ("uuid", "organization_id"),
    "organizations": ("id",),
    "issues_ext_gerrit": ("issue_id",),
    "changes": _KEY_COLUMNS["review_changes"],
}
# These remain strings, prefixed with their origin, because text comparison rules apply to them.
_URI_COLUMNS = ("uri", "repository_name")
# These are only joined to ids, which are never null. Skipping the null check allows filters on
# them to be pushed down to the scans.
_KEYS_WITHOUT_NULL_CHECK = ("id", "commit_id", "issue_id")


class PooledSource(Source):
    """Combines the named communities of several sources. Each name must belong to one source.

    Origin ids follow member order by default. If keys will be persisted, pass ``origins`` to map
    each community to a stable id; each member then uses the lowest id among its communities.
    """

    def __init__(
        self,
        members: Mapping[Source, Sequence[str]],
        origins: Mapping[str, int] | None = None,
    ):
        first, *_ = members
        super().__init__(first.spark, "; ".join(member.location for member in members))
        if any(member.text_rules != first.text_rules for member in members):
            raise ValueError(
                "sources that are read as one must compare text by the same rules"
            )
        self.text_rules = first.text_rules
        self._members = {
            min(origins[name] for name in members[member]) if origins else index: member
            for index, member in enumerate(members)
        }
        self._wanted = [
            f"{n}:{name}" for n, src in self._members.items() for name in members[src]
        ]

    def read(self, name: str) -> DataFrame:
        sources = self._holders(name)
        if not sources:
            raise MissingTable(name)
        crawlers = {
            n: member
            for n, member in sources.items()
            if isinstance(member, CrawlerSource)
        }
        parts = [_PooledCrawlers(self.spark, crawlers).read(name)] if crawlers else []
        if other_sources := {
            n: member for n, member in sources.items() if n not in crawlers
        }:
            df = _scan_sources(
                other_sources, name, lambda member: member.table(name), as_declared
            )
            parts.append(_with_pooled_keys(df, _KEY_COLUMNS[name]))
        df = union_all(with_local_keys(part, but=_KEY_COLUMNS[name]) for part in parts)

        columns = declared_schema(name).names
        if "community" in columns:
            df = df.filter(_prefix_with_origin("community").isin(self._wanted))
        if name == "repositories":
            has_projects = col("origin").isin(*self._holders("project_repositories"))
            return df.select(*columns, has_projects.alias("has_projects"))
        return df.select(*columns)

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        return df

    def _holders(self, name: str) -> dict[int, Source]:
        members = self._members.items()
        return {
            n: member
            for n, member in members
            if member.optional_table(name) is not None
        }


class _PooledCrawlers(CrawlerLayout):
    """Builds each input table once from the pooled crawler tables of all members."""

    def __init__(self, spark: SparkSession, members: Mapping[int, CrawlerSource]):
        super().__init__(spark, "pooled databases")
        self._members = members

    @property
    def _community(self) -> Column:
        communities = {n: member.community for n, member in self._members.items()}
        return lit([communities.get(n) for n in range(max(communities) + 1)])[
            col("origin")
        ]

    def _has(self, role: str) -> bool:
        return any(member.databases[role] for member in self._members.values())

    def _from(self, role: str, table: str) -> DataFrame:
        databases = {
            n: m.databases[role] for n, m in self._members.items() if m.databases[role]
        }
        df = _scan_sources(
            databases, table, lambda database: database.read(table), as_crawled
        )
        return _with_pooled_keys(df, _CRAWLER_KEY_COLUMNS[table])


def _scan_sources(
    sources: Mapping[int, Source],
    name: str,
    read_table: Callable[[Source], DataFrame],
    apply_schema: Callable[..., DataFrame],
) -> DataFrame:
    """Union one table across all sources, tagging each row with its ``origin``.

    Parquet files with the same schema share a scan. A table shared by several origins is read once.
    """
    paths_by_schema: dict[StructType, dict[str, list[int]]] = defaultdict(
        lambda: defaultdict(list)
    )
    non_parquet: dict[Source, list[int]] = defaultdict(list)
    for origin, source in sources.items():
        if path := source.parquet_path(name):
            paths_by_schema[read_table(source).schema][path].append(origin)
        else:
            non_parquet[source].append(origin)

    spark = next(iter(sources.values())).spark
    scans = [
        read_table(source).withColumn("origins", lit(ids))
        for source, ids in non_parquet.items()
    ]
    for schema, paths in paths_by_schema.items():
        scan = spark.read.schema(schema).parquet(*paths)
        sorted_paths = sorted(
            (f"{HadoopDirectory(spark, path).scanned_as}/", paths[path])
            for path in paths
        )
        scans.append(scan.withColumn("origins", _lookup_file_origins(sorted_paths)))
    df = union_all(apply_schema(name, scan, keep=["origins"]) for scan in scans)
    is_shared = len(non_parquet) + sum(map(len, paths_by_schema.values())) < len(
        sources
    )
    origin = explode("origins") if is_shared else col("origins")[0]
    return df.withColumn("origin", origin).drop("origins")


def _lookup_file_origins(paths: Sequence[tuple[str, list[int]]]) -> Column:
    """Look up each file's origins by binary search over the sorted paths.

    A join would hide the table's size from the query planner.
    """
    file_path = concat("_metadata.file_path", lit("/"))
    if middle := len(paths) // 2:
        lower = _lookup_file_origins(paths[:middle])
        upper = _lookup_file_origins(paths[middle:])
        return when(file_path < paths[middle][0], lower).otherwise(upper)
    ((path, origins),) = paths
    unmatched_error = raise_error(concat(lit("no source holds "), file_path))
    return when(file_path.startswith(path), lit(origins)).otherwise(unmatched_error)


def _with_pooled_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    def build_key_column(key: str) -> Column:
        if key in _URI_COLUMNS:
            return _prefix_with_origin(key)
        return (
            build_pooled_key(key)
            if key in _KEYS_WITHOUT_NULL_CHECK
            else when(isnotnull(key), build_pooled_key(key))
        )

    return df.withColumns({key: build_key_column(key) for key in keys})


def _prefix_with_origin(column: str) -> Column:
    return concat(col("origin").cast("string"), lit(":"), column)
