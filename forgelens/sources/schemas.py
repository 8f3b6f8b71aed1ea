"""Declared schemas of the twelve input tables.

An ``id`` column is unique in its table, as are ``commits_lines.commit_id``, ``uidentities.uuid``
and the composite key (``family``, ``people_id``). Any other column may contain nulls, duplicates
or dangling references.
"""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    # A commit in a repository. Forks share hashes. Dates are local, offsets in seconds east of UTC.
    "scmlog": """
        id long, rev string, author_id long, repository_id long,
        author_date timestamp_ntz, author_date_tz int,
        commit_date timestamp_ntz, commit_date_tz int, message string""",
    # A file that a commit touches on a branch.
    "actions": "commit_id long, branch_id long, file_id long, type string",
    "branches": "id long, name string",
    "commits_lines": "commit_id long, added long, removed long",
    "repositories": "id long, name string, uri string, type string, community string",
    # An assignment of a repository to a project. `repository_name` holds the repository's URI.
    "project_repositories": """
        project_id long, project_name string, data_source string, repository_name string""",
    # Maps an account to a person. Commit and review accounts have independent ids.
    "people_uidentities": "people_id long, family string, uuid string",
    "uidentities": "uuid string, name string, email string, is_bot long",
    # A period in which a person worked for an organization.
    "enrollments": """
        uuid string, organization_id long, organization_name string,
        start_date timestamp_ntz, end_date timestamp_ntz""",
    # A code review. `issue` is the review number.
    "issues": """
        id long, issue string, summary string, submitted_by long, status string, tracker_id long,
        branch string, url string, change_id string, project string""",
    # A review event with a UTC timestamp. `old_value` holds the patchset number.
    "review_changes": """
        id long, issue_id long, field string, old_value string, new_value string,
        changed_by long, changed_on timestamp_ntz""",
    # A review server and the time of its last crawl.
    "trackers": "id long, retrieved_on timestamp_ntz, community string",
}

# Inputs required for commit attribution and for each family of dashboard tables.
# Project assignments are optional.
ATTRIBUTION_TABLES = (
    "scmlog",
    "actions",
    "branches",
    "people_uidentities",
    "uidentities",
    "enrollments",
)
COMMIT_TABLES = (*ATTRIBUTION_TABLES, "commits_lines", "repositories")
REVIEW_TABLES = (
    "issues",
    "review_changes",
    "trackers",
    "people_uidentities",
    "uidentities",
)


class MissingColumns(ValueError):
    """Raised when an input is missing columns declared in its schema."""


@cache
def declared_schema(table: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[table])


def validate_columns(
    table: str, columns: Iterable[str], schema: StructType | None = None
) -> None:
    """Raise ``MissingColumns`` unless every declared column is present (case-insensitive)."""
    present = {name.lower() for name in columns}
    missing = [
        name for name in (schema or declared_schema(table)).names if name not in present
    ]
    if missing:
        raise MissingColumns(f"table {table} lacks the columns: {', '.join(missing)}")


def as_declared(
    table: str,
    rows: DataFrame,
    schema: StructType | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Validate the columns, drop undeclared ones and cast the rest to their declared types.

    Pass ``schema`` for a table other than the twelve inputs. ``keep`` lists extra columns to retain.
    """
    validate_columns(table, rows.columns, schema)
    return rows.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema or declared_schema(table)
        ),
        *keep,
    )
