"""Build a single dashboard, writing each configured table family to each configured sink."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgelens.functions.encoding import validate_date_format
from forgelens.functions.text import TextCollation
from forgelens.functions.times import TimestampLike, parse_moment
from forgelens.jobs.indexes import publish
from forgelens.jobs.mirror import MirroredTarget
from forgelens.jobs.person_ids import get_person_id_assigner
from forgelens.jobs.reports import build_commit_exports, build_review_exports
from forgelens.plans import commits
from forgelens.plans.repos import dashboard_repos, with_repo
from forgelens.plans.reviews import complete_events, reviews
from forgelens.plans.scope import DEFAULT_DASHBOARD
from forgelens.session import map_concurrently, run_concurrently
from forgelens.sinks.bulk import DeliveryConfig
from forgelens.sinks.exports import Export, ExportFormat, Report
from forgelens.sinks.store import TableStore
from forgelens.sinks.targets import list_documents, loading
from forgelens.sources import Source, SourceLike, open_source
from forgelens.sources.schemas import COMMIT_TABLES, REVIEW_TABLES
from forgelens.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dashboard:
    """Sources, sinks and options for a dashboard build. Unset families and sinks are skipped.

    Attributes:
        commits: Source of repositories and commits.
        reviews: Source of reviews and their events.
        exports: Output directory for the JSON exports.
        documents: Path of the document store. Documents are written to ``target``.
        batches: Output directory for this run's bulk-load batches for the ``target`` index.
        delivery: Batch size and the sender that delivers batches to the index.
        since: Filters commits and their authors, but not repositories, organizations or reviews.
        delete_old: Clear all document types from the stored target first instead of upserting.
            A delete action is sent to the index for each document that is not rebuilt.
        text_rules: ``loose`` ignores case and trailing spaces in branch names, repository types and
            URIs, hashes, review numbers and changes. Defaults to each source's collation.
        person_ids: Directory for the mapping that keeps exported person ids stable across runs.
    """

    name: str = DEFAULT_DASHBOARD
    commits: SourceLike | None = None
    reviews: SourceLike | None = None
    exports: str | None = None
    documents: str | None = None
    batches: str | None = None
    delivery: DeliveryConfig | None = None
    target: str = "dashboard"
    all_branches: bool = False
    since: TimestampLike | None = None
    date_format: str = "epoch"
    delete_old: bool = False
    text_rules: TextCollation | str | None = None
    person_ids: str | None = None

    def __post_init__(self) -> None:
        if not (self.name and self.target):
            raise ValueError("a dashboard needs a name and a target")
        if not (self.commits or self.reviews):
            raise ValueError("a dashboard needs a source of commits or of reviews")
        if not (self.exports or self.documents or self.batches or self.delivery):
            raise ValueError("a dashboard needs a sink: exports, documents or batches")
        if self.delete_old and not self.documents:
            raise ValueError(
                "delete_old applies to stored documents, but none are configured"
            )
        if self.since is not None:
            parse_moment(self.since)
        if self.text_rules is not None:
            TextCollation(self.text_rules)
        validate_date_format(self.date_format)


# Takes a document type and its DataFrame, and returns a DataFrame that can be reused.
_PersistFn = Callable[[str, DataFrame], DataFrame]


@dataclass(frozen=True)
class _FamilyOutput:
    documents: dict[str, DataFrame]
    exports: dict[str, Export]


def run_dashboard(spark: SparkSession, dashboard: Dashboard) -> dict[str, int]:
    """Build a dashboard and return the number of rows written per document type and export.

    All sources are validated before anything is written. The two families are built concurrently
    and each table is computed once: exports and batches read the files that were just stored.
    """
    builders = []
    if dashboard.commits:
        source = open_source(spark, dashboard.commits).require(*COMMIT_TABLES)
        source.optional_table("project_repositories")
        builders.append(
            partial(
                _build_commit_family, source.comparing(dashboard.text_rules), dashboard
            )
        )
    if dashboard.reviews:
        source = open_source(spark, dashboard.reviews).require(*REVIEW_TABLES)
        builders.append(
            partial(
                _build_review_family, source.comparing(dashboard.text_rules), dashboard
            )
        )

    def build_families(keep: _PersistFn) -> list[_FamilyOutput]:
        return list(
            map_concurrently(spark, lambda build: build(keep), builders).values()
        )

    store = TableStore(spark, dashboard.documents) if dashboard.documents else None
    if store:
        with loading(store, dashboard.target, dashboard.delete_old) as run:
            families = build_families(run.add)
        row_counts = {
            doc_type: run.update.written[doc_type] for doc_type in run.documents
        }
    else:
        families, row_counts = build_families(_materialize_if_reused), {}
    if dashboard.exports:
        exports = {
            name: export
            for family in families
            for name, export in family.exports.items()
        }
        export_format = ExportFormat(dashboard.date_format)
        row_counts.update(
            Report(spark, dashboard.exports).write(exports, export_format)
        )
    if dashboard.batches or dashboard.delivery:
        tables = {
            name: df for family in families for name, df in family.documents.items()
        }
        destination = (
            dashboard.target,
            dashboard.batches,
            dashboard.delivery or DeliveryConfig(),
        )
        if store:
            bulk_load = MirroredTarget(store, *destination).publish(tables)
        else:
            bulk_load = publish(spark, tables, *destination)
        row_counts = bulk_load.written | row_counts
    log.info("rows written for %s: %s", dashboard.name, row_counts)
    return row_counts


def build_dashboard(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    **options: object,
) -> DataFrame:
    """Build a full dashboard from one source and list its stored documents.

    Exports are written to ``<output>/exports`` and documents to ``<output>/documents``. The run's
    ``row_counts`` are saved in the store's ``notes`` metadata. Additional ``options`` are passed to
    ``Dashboard`` and override these defaults; for example, ``reviews=None`` skips reviews.
    """
    source = open_source(spark, source)
    output = resolve_output_folder(spark, output, "dashboard")
    sinks = {"exports": f"{output}/exports", "documents": f"{output}/documents"}
    dashboard = Dashboard(**{"commits": source, "reviews": source, **sinks, **options})
    if not dashboard.documents:
        raise ValueError(
            "without stored documents there is nothing to list: use run_dashboard"
        )
    row_counts = run_dashboard(spark, dashboard)
    store = TableStore(spark, dashboard.documents)
    with store.update() as txn:
        txn.notes["row_counts"] = row_counts
    return list_documents(store, [dashboard.target]).drop("dashboard", "target")


def _materialize_if_reused(doc_type: str, rows: DataFrame) -> DataFrame:
    return materialize(rows) if doc_type in ("commit", "review") else rows


def _build_commit_family(
    source: Source, dashboard: Dashboard, keep: _PersistFn
) -> _FamilyOutput:
    options = {
        "all_branches": dashboard.all_branches,
        "since": dashboard.since,
        "dashboard": dashboard.name,
    }
    if dashboard.exports:
        star_schema = commits.commit_star(source, line_counts=True, **options)
        wide_df = with_repo(star_schema.commits, source).select(*commits.COMMIT_COLUMNS)
    else:
        star_schema, wide_df = None, commits.wide_commits(source, **options)
    commits_df, repos_df, persons_df = run_concurrently(
        source.spark,
        lambda: keep("commit", wide_df),
        lambda: keep("repo", dashboard_repos(source, dashboard.name)),
        lambda: star_schema
        and get_person_id_assigner(source.spark, dashboard.person_ids)(
            star_schema.authors
        ),
    )
    exports = star_schema and build_commit_exports(
        commits_df, persons_df, commits.with_unknown_org(star_schema.orgs), repos_df
    )
    return _FamilyOutput({"commit": commits_df, "repo": repos_df}, exports or {})


def _build_review_family(
    source: Source, dashboard: Dashboard, keep: _PersistFn
) -> _FamilyOutput:
    reviews_df = keep("review", reviews(source, dashboard.name))
    events_df = keep("event", complete_events(source, reviews_df, dashboard.name))
    return _FamilyOutput(
        {"review": reviews_df, "event": events_df}, build_review_exports(reviews_df)
    )
