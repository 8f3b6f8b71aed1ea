"""Build multiple dashboards, each from the normalized databases populated by its own crawlers.

All dashboards are built in a single plan, with one scan per table (``sources.pool``). IDs may collide
across databases, and several dashboards may share a database, such as the identities database.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from forgelens.dashboards.delivery import run_and_count
from forgelens.dashboards.many import CommunityConfig, build_dashboards
from forgelens.dashboards.nightly import sync_and_list
from forgelens.session import map_concurrently
from forgelens.sinks.store import open_job_store
from forgelens.sinks.targets import list_documents
from forgelens.sources import Source, SourceLike, open_source
from forgelens.sources.crawlers import CrawlerSource, as_crawled
from forgelens.sources.jdbc import JdbcSettings, JdbcSource
from forgelens.sources.schemas import COMMIT_TABLES, REVIEW_TABLES
from forgelens.sources.snapshot import SnapshotSource
from forgelens.workspace import resolve_output_folder


@dataclass(frozen=True)
class DashboardDatabases:
    """Database locations for one dashboard. Commit or review documents are skipped if theirs is unset.

    Project tables are optional and are read from the commits database unless ``projects`` is set.
    """

    name: str
    identities: SourceLike
    commits: SourceLike | None = None
    reviews: SourceLike | None = None
    projects: SourceLike | None = None

    @property
    def places(self) -> dict[str, SourceLike]:
        return {
            role: location
            for role, location in vars(self).items()
            if role != "name" and location
        }


def parse_database_configs(
    spark: SparkSession, records: Sequence[Mapping]
) -> list[DashboardDatabases]:
    """Parse JSON config records. Each location is a path or a mapping of ``JdbcSettings`` fields."""
    get_jdbc_source = cache(
        lambda settings_json: JdbcSource(
            spark, JdbcSettings(**json.loads(settings_json))
        )
    )

    def parse_value(value: str | Mapping | None) -> SourceLike | None:
        return (
            get_jdbc_source(json.dumps(value, sort_keys=True))
            if isinstance(value, Mapping)
            else value
        )

    return [
        DashboardDatabases(**{key: parse_value(record[key]) for key in record})
        for record in records
    ]


def open_databases(
    spark: SparkSession, dashboards: Sequence[DashboardDatabases]
) -> list[CommunityConfig]:
    """Open the databases and return configs for ``build_dashboards`` or ``run_dashboards``.

    Fails before any output is modified if a configured database is missing a table or column.
    JDBC tables are eagerly snapshotted, once each, and then share scans with the other sources.
    """

    def open_location(location: SourceLike) -> Source:
        is_jdbc = isinstance(location, JdbcSource)
        return (
            SnapshotSource(location, as_crawled)
            if is_jdbc
            else open_source(spark, location)
        )

    locations = {
        location for config in dashboards for location in config.places.values()
    }
    sources = {location: open_location(location) for location in locations}

    def build_validated_config(config: DashboardDatabases) -> CommunityConfig:
        sources_by_role = {
            role: sources[location] for role, location in config.places.items()
        }
        source = CrawlerSource(config.name, **sources_by_role)
        return CommunityConfig(
            config.name,
            commits=source.require(*COMMIT_TABLES) if config.commits else None,
            reviews=source.require(*REVIEW_TABLES) if config.reviews else None,
        )

    return list(map_concurrently(spark, build_validated_config, dashboards).values())


def build_from_databases(
    spark: SparkSession,
    dashboards: Sequence[DashboardDatabases],
    output: str | None = None,
    **options: object,
) -> DataFrame:
    """Build and store the dashboards' documents, and list them with their main fields.

    Results match building each dashboard separately. ``options`` are passed to ``build_dashboards``.
    """
    communities = open_databases(spark, dashboards)
    store = open_job_store(spark, output, "dashboards")
    build_dashboards(store, communities, **options)
    return list_documents(store, detailed=True)


def deliver_from_databases(
    spark: SparkSession,
    dashboards: Sequence[DashboardDatabases],
    output: str | None = None,
    **options: object,
) -> DataFrame:
    """Build, export and publish the dashboards, and return delivery counts per index.

    All results are written under ``output``. Additional ``options`` are passed to ``run_dashboards``.
    """
    communities = open_databases(spark, dashboards)
    output = resolve_output_folder(spark, output, "dashboards")
    return run_and_count(
        spark, communities, output, {"exports": f"{output}/exports", **options}
    )


def sync_from_databases(
    spark: SparkSession,
    dashboards: Sequence[DashboardDatabases],
    output: str | None = None,
    **options: object,
) -> DataFrame:
    """Incrementally sync the dashboards with their databases, recomputing only what has changed.

    Returns every document stored before or after the sync, with its main fields and ``outcome``.
    Additional ``options`` are passed to ``sync_dashboards``.
    """
    return sync_and_list(
        spark, open_databases(spark, dashboards), output, options, detailed=True
    )
