"""Integrity checks to run on the sources before a build. Failures are reported, never raised."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from forgelens.operators.frames import create_literal_df, union_all
from forgelens.plans.identity import account_owners, with_person
from forgelens.session import map_concurrently
from forgelens.sinks.store import open_job_store
from forgelens.sources import Source, SourceLike, open_source
from forgelens.sources.schemas import declared_schema
from forgelens.workspace import materialize

log = logging.getLogger(__name__)

# Foreign key columns and the keys they reference. Account columns reference the account mapping.
FOREIGN_KEYS = {
    "actions.commit_id": "scmlog.id",
    "actions.branch_id": "branches.id",
    "commits_lines.commit_id": "scmlog.id",
    "scmlog.repository_id": "repositories.id",
    "issues.tracker_id": "trackers.id",
    "review_changes.issue_id": "issues.id",
    "people_uidentities.uuid": "uidentities.uuid",
}
ACCOUNT_KEYS = ("scmlog.author_id", "issues.submitted_by", "review_changes.changed_by")


def hash_coverage(source: Source) -> DataFrame:
    """Return the lowest ``author_id`` and whether any row is ``mapped``, per ``rev`` (even null)."""
    log_df = with_person(source.table("scmlog"), source, "author_id", how="left")
    return log_df.groupBy("rev").agg(
        F.min("author_id").alias("author_id"),
        expr("bool_or(uuid IS NOT NULL) AS mapped"),
    )


def assignment_counts(source: Source) -> DataFrame:
    """Count the SCM project assignments of each repository, as ``number``."""
    assignments = source.optional_table("project_repositories")
    if assignments is None:
        assignments = create_literal_df(
            source.spark, [], declared_schema("project_repositories")
        )
    return (
        assignments.filter("data_source = 'scm' AND repository_name IS NOT NULL")
        .groupBy("data_source", "repository_name")
        .agg(F.min("project_id").alias("project_id"), count("*").alias("number"))
        .select("project_id", "data_source", "repository_name", "number")
    )


def check_identity_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the commit hashes before and after accounts are mapped to persons.

    The check passes if the counts match. It does not cover the commit table's downstream filters.
    """
    totals = hash_coverage(open_source(spark, source)).selectExpr(
        "count(*) AS commits", "count_if(mapped) AS mapped_commits"
    )
    return totals.selectExpr("*", "commits = mapped_commits AS passed")


def check_lost_commits(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the hashes that have no mapped author, each with one of its unmapped accounts.

    Commits with a null hash cannot be matched, so they are always reported, as a single row.
    """
    coverage = hash_coverage(open_source(spark, source))
    return coverage.filter("NOT mapped OR rev IS NULL").drop("mapped")


def check_repo_assignments(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Return repositories with multiple project assignments, of which dashboards must pick one.

    The check result and the violation count are logged and saved in the store's notes.
    """
    duplicates_df = assignment_counts(open_source(spark, source)).filter("number > 1")
    with open_job_store(spark, output, "repo_assignments").update() as update:
        stored_df = update.replace("repo_assignments_offenders", duplicates_df)
        violation_count = update.written["repo_assignments_offenders"]
        update.notes["repo_assignments"] = _build_check_result(
            "repo_assignments", violation_count
        )
    return stored_df


def run_integrity_checks(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Run the repository assignment and identity coverage checks and return a result for each.

    Results are stored as ``verdicts`` and failing rows as ``<check>_offenders``. A source without
    the optional project table has no assignments, so it passes the assignment check.
    """
    source = open_source(spark, source).require("scmlog", "people_uidentities")
    checks = {
        "repo_assignments": (assignment_counts(source), "number > 1"),
        "identity_coverage": (hash_coverage(source), "NOT mapped"),
    }
    with open_job_store(spark, output, "integrity").update() as update:

        def run_check(name: str) -> DataFrame:
            df, is_violation = checks[name]
            materialized_df = materialize(df)
            update.replace(f"{name}_offenders", materialized_df.filter(is_violation))
            update.notes[name] = _build_check_result(
                name, update.written[f"{name}_offenders"]
            )
            return materialized_df.selectExpr(
                f"'{name}' AS check_name",
                "count(*) AS examined",
                f"count_if({is_violation}) AS offenders",
                f"count_if({is_violation}) = 0 AS passed",
            )

        return update.replace(
            "verdicts", union_all(map_concurrently(spark, run_check, checks).values())
        )


def check_source_references(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the null and orphaned values in every foreign key column.

    Joins silently drop these rows, so a spike in the counts can indicate a broken crawl.
    """
    required_tables = {
        path.split(".")[0] for pair in FOREIGN_KEYS.items() for path in pair
    }
    source = open_source(spark, source).require(*required_tables)

    def select_key(path: str) -> DataFrame:
        table, column = path.split(".")
        return source.table(table).selectExpr(f"{column} AS key")

    parent_dfs = {
        foreign_key: select_key(parent_key)
        for foreign_key, parent_key in FOREIGN_KEYS.items()
    }
    for foreign_key in ACCOUNT_KEYS:
        account_col = foreign_key.split(".")[1]
        parent_dfs[foreign_key] = account_owners(source, account_col).selectExpr(
            f"{account_col} AS key"
        )
    return union_all(
        dangling_counts(select_key(foreign_key), parent_df).selectExpr(
            f"'{foreign_key}' AS reference", "*"
        )
        for foreign_key, parent_df in parent_dfs.items()
    )


def dangling_counts(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    """Return one row of total, null and orphan counts for the foreign ``key`` in ``child_df``.

    ``key`` must be unique in ``parent_df``. Child rows are pre-aggregated so that hot keys do not
    skew the join.
    """
    key_counts = child_df.groupBy("key").count()
    joined_df = key_counts.join(
        parent_df.selectExpr("key", "true AS found"), "key", "left"
    )
    is_orphan = "key IS NOT NULL AND found IS NULL"
    return joined_df.selectExpr(
        "coalesce(sum(count), 0) AS total_rows",
        "coalesce(sum(count) FILTER (WHERE key IS NULL), 0) AS null_rows",
        f"coalesce(sum(count) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_keys",
    )


def _build_check_result(check_name: str, violation_count: int) -> dict:
    if violation_count:
        log.warning("check %s failed with %d offenders", check_name, violation_count)
    else:
        log.info("check %s passed", check_name)
    return {"passed": violation_count == 0, "offenders": violation_count}
