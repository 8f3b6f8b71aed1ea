"""Repository lookups that assign each repository to a single project."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col, when

from forgelens.operators.joins import lookup_join
from forgelens.operators.ranking import first_per_group
from forgelens.plans.scope import Scope, tag_dashboard
from forgelens.session import max_broadcast_rows
from forgelens.sources import Source

REPO_COLUMNS = ("repo_id", "repo_name", "project_id", "project_name")

# Placeholder projects for unassigned repositories and for sources without any projects.
UNCLASSIFIED = {"project_id": 0, "project_name": "Unclassified"}
TOP_LEVEL = {"project_id": 0, "project_name": "Top level"}


def repos(source: Source) -> DataFrame:
    """Return every repository with exactly one project.

    Only git repositories are matched to projects, by URI. If several match, the lowest id is used.
    """
    return _with_project(source).select(*REPO_COLUMNS)


def dashboard_repos(source: Source, dashboard: Scope) -> DataFrame:
    """Return ``repos`` with each repository's ``dashboard``."""
    return tag_dashboard(_with_project(source), dashboard).select(
        *REPO_COLUMNS, "dashboard"
    )


def with_repo(commits: DataFrame, source: Source) -> DataFrame:
    """Add repository name and project by ``repo_id``, with nulls for unknown repositories.

    Spark estimates a join's output by in-memory size rather than file size, so it would shuffle
    the commits even if the lookup is small enough to broadcast. The row count decides instead.
    """
    repo_lookup = repos(source)
    broadcast_limit = max_broadcast_rows(source.spark)
    can_broadcast = (
        broadcast_limit and source.table("repositories").count() <= broadcast_limit
    )
    return lookup_join(
        commits,
        broadcast(repo_lookup) if can_broadcast else repo_lookup,
        "repo_id",
        "left",
    )


def with_community(log_df: DataFrame, source: Source) -> DataFrame:
    """Add the repository's ``community`` to commit log rows, dropping unknown repositories."""
    repositories = source.table("repositories").selectExpr(
        "id AS repository_id", "community"
    )
    return lookup_join(log_df, repositories, "repository_id")


def _with_project(source: Source) -> DataFrame:
    collation = source.text_rules
    repositories = (
        source.table("repositories")
        .withColumnsRenamed({"id": "repo_id", "name": "repo_name"})
        .withColumn(
            "address", when(collation.is_any("type", "git"), collation.key("uri"))
        )
    )
    assignments = source.optional_table("project_repositories")
    if assignments is None:
        null_project_exprs = [
            "CAST(NULL AS long) AS project_id",
            "CAST(NULL AS string) AS project_name",
        ]
        return repositories.selectExpr("*", *null_project_exprs).fillna(TOP_LEVEL)
    project_order = [asc_nulls_last("project_id"), asc_nulls_last("project_name")]
    keyed_df = assignments.withColumn("address", collation.key("repository_name"))
    assigned_df = lookup_join(
        repositories,
        first_per_group(keyed_df, "address", project_order),
        "address",
        "left",
    )
    # When sources are pooled, some of them may lack project tables.
    if "has_projects" in repositories.columns:
        project_name = when(col("has_projects"), col("project_name"))
        assigned_df = assigned_df.withColumn(
            "project_name", project_name.otherwise(TOP_LEVEL["project_name"])
        )
    return assigned_df.fillna(UNCLASSIFIED)
