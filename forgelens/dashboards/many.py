"""Build dashboards for multiple communities in a single job.

The dashboard name is a column and part of every key, so all dashboards are built together. A shared
source is scanned once, and separate sources are pooled. Each dashboard has two targets:
``<name>-scm`` for repositories and commits, and ``<name>-scr`` for reviews and events.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    when,
)

from forgelens.functions.text import TextCollation
from forgelens.functions.times import TimestampLike, parse_moment
from forgelens.jobs.indexes import index_name
from forgelens.operators.frames import create_literal_df, union_all
from forgelens.operators.joins import lookup_join
from forgelens.plans.commits import wide_commits
from forgelens.plans.repos import dashboard_repos
from forgelens.plans.reviews import complete_events, reviews
from forgelens.plans.scope import PerCommunity, tag_dashboard, with_target
from forgelens.session import run_concurrently
from forgelens.sinks import outbox
from forgelens.sinks.documents import DOCUMENT_TYPES
from forgelens.sinks.store import Snapshot, TableStore, Transaction, open_job_store
from forgelens.sinks.targets import list_documents, upsert_documents
from forgelens.sources import MissingTable, Source, SourceLike, open_source
from forgelens.sources.keys import with_local_keys
from forgelens.sources.pool import PooledSource
from forgelens.sources.schemas import COMMIT_TABLES, REVIEW_TABLES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CommunityConfig:
    """Configuration for one dashboard: a community name and its commit and review sources.

    Selects the repositories and trackers whose ``community`` equals ``name``, along with their
    related rows. A ``name`` of ``None`` selects every community in the sources. A document family
    is skipped if its tables are missing from the source.
    """

    name: str | None
    commits: Source | None = None
    reviews: Source | None = None


@dataclass(frozen=True)
class DocumentFamily:
    """The commit or review family. ``setting`` names its source field on ``CommunityConfig``."""

    setting: str
    suffix: str
    doc_types: tuple[str, str]
    owners: str
    activity: str
    tables: tuple[str, ...]

    def is_in(self, source: Source | None) -> bool:
        """Return whether the source contains this family. Raise if it is only partly present."""
        core_tables = (self.owners, self.activity)
        if source is None or all(
            source.optional_table(table) is None for table in core_tables
        ):
            return False
        source.require(*self.tables)
        return True

    def of(
        self,
        communities: Sequence[CommunityConfig],
        text_rules: TextCollation | str | None = None,
        origins: Mapping[str, int] | None = None,
    ) -> "Part | None":
        """Return this family's ``Part`` for the given communities, or ``None`` if none has it.

        ``origins`` is passed to ``PooledSource`` when there are multiple sources.

        Names that differ only in case share targets. This is safe within one source, because its
        ids are unique and every document includes its dashboard name. Sharing a target across
        sources raises ``ValueError``.
        """
        names_by_source = defaultdict(list)
        source_by_target = {}
        for community in communities:
            names_by_source[getattr(community, self.setting)].append(community.name)
        members = {
            source: names
            for source, names in names_by_source.items()
            if self.is_in(source)
        }
        for source, names in members.items():
            for target in (
                index_name(name, self.suffix) for name in names if name is not None
            ):
                if source_by_target.setdefault(target, source) is not source:
                    raise ValueError(
                        f"dashboards from different sources share the target {target}"
                    )
        names = tuple(
            name for community_names in members.values() for name in community_names
        )
        if not members:
            return None
        if len(members) > 1 and None in names:
            raise ValueError(
                "dashboards from several sources could share targets: name them"
            )
        source = (
            PooledSource(members, origins) if len(members) > 1 else next(iter(members))
        )
        scope = PerCommunity(None if None in names else names)
        return Part(self, source.comparing(text_rules), scope)


COMMIT_FAMILY = DocumentFamily(
    "commits", "scm", ("repo", "commit"), "repositories", "scmlog", COMMIT_TABLES
)
REVIEW_FAMILY = DocumentFamily(
    "reviews", "scr", ("review", "event"), "trackers", "issues", REVIEW_TABLES
)


@dataclass(frozen=True)
class Part:
    """A document family bound to a source and a set of dashboards."""

    family: DocumentFamily
    source: Source
    scope: PerCommunity

    def rows(self, plan: Callable[..., DataFrame]) -> DataFrame:
        """Apply ``plan`` and return its rows with ``dashboard`` and ``target`` columns."""
        df = with_local_keys(plan(self.source, dashboard=self.scope))
        return with_target(df, self.family.suffix)

    @property
    def dashboards(self) -> DataFrame:
        """The ``dashboard`` and ``target`` of each dashboard with a repository or tracker."""

        def select_dashboards(source: Source, dashboard: PerCommunity) -> DataFrame:
            return tag_dashboard(source.table(self.family.owners), dashboard).select(
                "dashboard"
            )

        return self.rows(select_dashboards).distinct()

    @property
    def targets(self) -> DataFrame:
        return self.dashboards.select("target").distinct()

    def stored(self, snapshot: Snapshot, doc_type: str) -> DataFrame:
        return lookup_join(snapshot.read(doc_type), self.targets, "target", "semi")


@dataclass(frozen=True)
class BuildResult:
    """The targets and documents of a run.

    ``fresh`` holds the newly built documents. ``resumed`` holds the stored documents of families
    that were skipped because an earlier, interrupted run completed them.
    """

    targets: DataFrame
    fresh: dict[str, DataFrame]
    resumed: dict[str, DataFrame]


def configure_all_communities(source: Source) -> list[CommunityConfig]:
    """Return a config covering all communities, without collecting their names to the driver."""
    _detect_families(source)
    return [CommunityConfig(None, source, source)]


def find_communities(
    source: Source, names: Iterable[str] | None = None
) -> list[CommunityConfig]:
    """Return one config for each community that has a repository or tracker.

    If ``names`` is given, only communities that match case-insensitively are collected.
    """
    communities_df = union_all(
        source.table(family.owners).select(
            "community", lit(family.setting).alias("setting")
        )
        for family in _detect_families(source)
    )
    if names is not None:
        communities_df = communities_df.filter(
            lower("community").isin([lower(lit(name)) for name in names])
        )
    rows = communities_df.groupBy("community").agg(collect_set("setting")).collect()
    return [
        CommunityConfig(name, **dict.fromkeys(settings, source))
        for name, settings in sorted(rows)
    ]


def validate_unique_names(communities: Sequence[CommunityConfig]) -> None:
    if len({community.name for community in communities}) < len(communities):
        raise ValueError("dashboard names must be unique")


def select_communities(
    communities: Sequence[CommunityConfig], names: Iterable[str], delete_old: bool
) -> tuple[list[CommunityConfig], list[str]]:
    """Return the configs matching ``names`` exactly and the unmatched names, which are logged."""
    known_names, names = {community.name for community in communities}, dict.fromkeys(
        names
    )
    if None in known_names:
        raise ValueError(
            "names choose among named settings, such as those of find_communities"
        )
    if skipped := [name for name in names if name not in known_names]:
        log.warning("no such dashboards: %s", ", ".join(skipped))
    selected = [community for community in communities if community.name in names]
    unselected_names = {name.lower() for name in known_names if name not in names}
    if delete_old and (
        conflicts := [c.name for c in selected if c.name.lower() in unselected_names]
    ):
        raise ValueError(
            f"emptying the targets of {conflicts} would empty other dashboards too"
        )
    return selected, skipped


def build_dashboards(
    store: TableStore,
    communities: Sequence[CommunityConfig],
    *,
    since: TimestampLike | None = None,
    delete_old: bool = False,
    text_rules: TextCollation | str | None = None,
    on_stored: Callable[[str], None] | None = None,
) -> BuildResult:
    """Build and store the documents for the given dashboards, across all branches.

    All sources are validated first. A target is marked complete in the same transaction that writes
    its last documents. If a run is interrupted, the next run with the same arguments builds only
    the incomplete targets. Documents are upserted by id, so reruns create no duplicates.
    ``on_stored`` is called with each document type as soon as it is committed.
    """
    validate_unique_names(communities)
    parts = [
        part
        for family in (COMMIT_FAMILY, REVIEW_FAMILY)
        if (part := family.of(communities, text_rules))
    ]
    build = _BuildRun(store, communities, parts, since, delete_old, on_stored)
    resumed = {}
    for part in parts:
        if part.family.suffix in build.done:
            resumed |= {
                doc_type: part.stored(store.snapshot(), doc_type)
                for doc_type in part.family.doc_types
            }
        elif part.family is COMMIT_FAMILY:
            build.load(part, "repo", dashboard_repos)
            commit_plan = partial(
                wide_commits, all_branches=True, since=since, sift=True
            )
            build.load(part, "commit", commit_plan)
        else:
            build.load(part, "review", partial(reviews, sift=True))
            build.load(
                part,
                "event",
                partial(complete_events, review_rows=build.fresh["review"]),
            )
    build.finish()
    empty_df = create_literal_df(store.spark, [], "target string")
    return BuildResult(
        union_all([empty_df, *(part.targets for part in parts)]), build.fresh, resumed
    )


def build_all_dashboards(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    since: TimestampLike | None = None,
    delete_old: bool = False,
) -> DataFrame:
    """Build a dashboard for every community in the source and list the stored documents.

    Each dashboard uses only its own community's rows, so the same commit hash or review number may
    appear in multiple dashboards.
    """
    store = open_job_store(spark, output, "dashboards")
    communities = configure_all_communities(open_source(spark, source))
    build_dashboards(store, communities, since=since, delete_old=delete_old)
    return list_documents(store)


def build_named_dashboards(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    names: Iterable[str],
    since: TimestampLike | None = None,
    delete_old: bool = False,
) -> DataFrame:
    """Update only the named dashboards and return one status row per name.

    A name that matches no community is ``skipped`` with a warning. The counts are each dashboard's
    document totals after the update.
    """
    names = list(names)
    selected, skipped = select_communities(
        find_communities(open_source(spark, source), names), names, delete_old
    )
    outcomes = {name: "skipped" if name in skipped else "built" for name in names}
    store = open_job_store(spark, output, "dashboards")
    build_dashboards(store, selected, since=since, delete_old=delete_old)

    targets = [
        index_name(c.name, family) for c in selected for family in ("scm", "scr")
    ]
    counts_df = (
        list_documents(store, targets)
        .groupBy("dashboard")
        .agg(
            *(
                count_if(col("doc_type") == doc_type).alias(f"{doc_type}s")
                for doc_type in ("repo", "commit", "review", "event")
            )
        )
    )
    outcomes_df = create_literal_df(
        spark, outcomes.items(), "dashboard string, outcome string"
    )
    return outcomes_df.join(counts_df, "dashboard", "left").fillna(0)


def get_build_status(store: TableStore) -> DataFrame:
    """Return document counts and id ranges per dashboard, target and document type.

    ``completed_in_run`` is the run that completed the target, or null if an interrupted run left
    it partially written.
    """
    snapshot = store.snapshot()
    runs_df = create_literal_df(store.spark, [], "target string, completed_in_run int")
    if "targets" in snapshot.tables:
        is_incomplete = concat_ws(" ", "family", "run").isin(
            snapshot.notes["incomplete"]
        )
        completed_in_run = when(~is_incomplete, col("run")).alias("completed_in_run")
        runs_df = snapshot.read("targets").select("target", completed_in_run)
    totals_df = (
        list_documents(store)
        .groupBy("dashboard", "target", "doc_type")
        .agg(
            count("*").alias("documents"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
    return totals_df.join(runs_df, "target", "left").select(
        *totals_df.columns, "completed_in_run"
    )


def _detect_families(source: Source) -> list[DocumentFamily]:
    if families := [
        family for family in (COMMIT_FAMILY, REVIEW_FAMILY) if family.is_in(source)
    ]:
        return families
    raise MissingTable(f"{source.location} has neither commits nor reviews")


class _BuildRun:
    """A single build run that tracks its progress in the store.

    The ``targets`` table records the last run that wrote to each target. In the store's ``notes``
    metadata, ``runs`` is the run counter, ``incomplete`` lists the families that a run started but
    did not finish, and ``unfinished`` holds the arguments of the build in progress and its
    completed families (``done``).
    """

    def __init__(
        self,
        store: TableStore,
        communities: Sequence[CommunityConfig],
        parts: Sequence[Part],
        since: TimestampLike | None,
        delete_old: bool,
        on_stored: Callable[[str], None] | None,
    ):
        self._store = store
        self._delete_old = delete_old
        self._on_stored = on_stored
        arguments = {
            "dashboards": [
                [
                    c.name,
                    *(source and source.location for source in (c.commits, c.reviews)),
                ]
                for c in sorted(communities, key=lambda community: community.name or "")
            ],
            "since": since and parse_moment(since).isoformat(),
            "delete_old": delete_old,
            "text_rules": [part.source.text_rules for part in parts],
        }
        with store.update() as txn:
            notes = txn.notes
            self._run = notes["runs"] = notes.get("runs", 0) + 1
            if notes.get("unfinished", {}).get("arguments") != arguments:
                notes["unfinished"] = {"arguments": arguments, "done": []}
        self.done: list[str] = notes["unfinished"]["done"]
        self.fresh: dict[str, DataFrame] = {}

    def load(self, part: Part, doc_type: str, plan: Callable[..., DataFrame]) -> None:
        """Store one document type. A target stays incomplete until its last type is written."""
        suffix = part.family.suffix
        with self._store.update() as txn:
            store_documents = partial(self._store_documents, txn, part, doc_type, plan)
            if doc_type == part.family.doc_types[0]:
                targets_df = part.targets.withColumns(
                    {"family": lit(suffix), "run": lit(self._run)}
                )
                upsert_targets = partial(txn.upsert, "targets", targets_df, "target")
                run_concurrently(self._store.spark, store_documents, upsert_targets)
                txn.notes.setdefault("incomplete", []).append(f"{suffix} {self._run}")
            else:
                store_documents()
                txn.notes["incomplete"].remove(f"{suffix} {self._run}")
                txn.notes["unfinished"]["done"].append(suffix)
        log.info("run %d stored: %s", self._run, txn.written)
        if self._on_stored:
            self._on_stored(doc_type)

    def finish(self) -> None:
        with self._store.update() as txn:
            del txn.notes["unfinished"]

    def _store_documents(
        self,
        txn: Transaction,
        part: Part,
        doc_type: str,
        plan: Callable[..., DataFrame],
    ) -> None:
        should_replace = self._delete_old and doc_type in txn.tables
        existing_df = part.stored(txn, doc_type) if should_replace else None
        upserted_df = self.fresh[doc_type] = upsert_documents(
            txn, doc_type, part.rows(plan)
        )
        if should_replace:
            stale_df = outbox.enqueue_deletes(
                txn, {doc_type: existing_df}, {doc_type: upserted_df}
            )
            stale_keys_df = stale_df.withColumnRenamed(
                "doc_id", DOCUMENT_TYPES[doc_type].key
            )
            upsert_documents(txn, doc_type, upserted_df.limit(0), deleted=stale_keys_df)
