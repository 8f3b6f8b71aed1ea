"""Build the input tables from the normalized databases populated by the crawlers.

There are up to four databases: commits, reviews, identities and projects. Each can be stored
anywhere a source can read, so one dashboard can combine several servers, catalogs or folders.
"""

from abc import abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from forgelens.operators.frames import union_all
from forgelens.operators.joins import lookup_join
from forgelens.sources.base import MissingTable, Source
from forgelens.sources.schemas import TABLE_SCHEMAS, as_declared

# Crawler table schemas. The commit and review databases each have a `people_uidentities` table.
CRAWLER_TABLES = {
    "scmlog": TABLE_SCHEMAS["scmlog"].replace("commit_date", "date"),
    "actions": TABLE_SCHEMAS["actions"],
    "branches": TABLE_SCHEMAS["branches"],
    "commits_lines": TABLE_SCHEMAS["commits_lines"],
    "repositories": "id long, name string, uri string, type string",
    "people_uidentities": "people_id long, uuid string",
    "issues": """
        id long, issue string, summary string, submitted_by long, status string, tracker_id long""",
    "issues_ext_gerrit": """
        issue_id long, branch string, url string, change_id string, project string""",
    "changes": TABLE_SCHEMAS["review_changes"],
    "trackers": "id long, retrieved_on timestamp_ntz",
    "uidentities": "uuid string",
    "profiles": TABLE_SCHEMAS["uidentities"],
    "organizations": "id long, name string",
    "enrollments": "uuid string, organization_id long, `start` timestamp_ntz, `end` timestamp_ntz",
    "projects": "project_id long, id string",
    "project_repositories": "project_id long, data_source string, repository_name string",
}


def as_crawled(table: str, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``as_declared`` with a crawler schema. Older ``profiles`` tables lack ``email``."""
    if table == "profiles" and "email" not in map(str.lower, rows.columns):
        rows = rows.withColumn("email", lit(None))
    return as_declared(table, rows, StructType.fromDDL(CRAWLER_TABLES[table]), keep)


class CrawlerLayout(Source):
    """Base class that derives the input tables from the four database types, or *roles*."""

    @property
    @abstractmethod
    def _community(self) -> Column:
        """The community that a repository or tracker belongs to."""

    @abstractmethod
    def _has(self, role: str) -> bool:
        """Return whether a database is configured for the role."""

    @abstractmethod
    def _from(self, role: str, table: str) -> DataFrame:
        """Read a crawler table with its declared schema."""

    def read(self, name: str) -> DataFrame:
        builders: dict[str, Callable[[], DataFrame]] = {
            "scmlog": self._commit_log,
            "repositories": lambda: self._owned("commits", "repositories"),
            "project_repositories": self._assignments,
            "people_uidentities": self._accounts,
            "uidentities": self._persons,
            "enrollments": self._enrollments,
            "issues": self._issues,
            "review_changes": lambda: self._from("reviews", "changes"),
            "trackers": lambda: self._owned("reviews", "trackers"),
        }
        return builders[name]() if name in builders else self._from("commits", name)

    def _owned(self, role: str, table: str) -> DataFrame:
        return self._from(role, table).withColumn("community", self._community)

    def _commit_log(self) -> DataFrame:
        column_renames = {"date": "commit_date", "date_tz": "commit_date_tz"}
        return self._from("commits", "scmlog").withColumnsRenamed(column_renames)

    def _assignments(self) -> DataFrame:
        """Return repository-to-project assignments. Unknown projects get a null id and name."""
        projects = self._from("projects", "projects").selectExpr(
            "project_id AS assigned", "project_id", "id AS project_name"
        )
        assignments = self._from("projects", "project_repositories").selectExpr(
            "project_id AS assigned", "data_source", "repository_name"
        )
        return lookup_join(assignments, projects, "assigned", "left")

    def _accounts(self) -> DataFrame:
        return union_all(
            self._from(role, "people_uidentities").select(
                "people_id", lit(family).alias("family"), "uuid"
            )
            for role, family in {"commits": "scm", "reviews": "scr"}.items()
            if self._has(role)
        )

    def _persons(self) -> DataFrame:
        identities = self._from("identities", "uidentities")
        return identities.select("uuid").join(
            self._from("identities", "profiles"), "uuid", "left"
        )

    def _enrollments(self) -> DataFrame:
        organizations = self._from("identities", "organizations").selectExpr(
            "id AS organization_id", "name AS organization_name"
        )
        enrollments = self._from("identities", "enrollments").selectExpr(
            "uuid", "organization_id", "`start` AS start_date", "`end` AS end_date"
        )
        return lookup_join(enrollments, organizations, "organization_id", "left")

    def _issues(self) -> DataFrame:
        issues = self._from("reviews", "issues")
        attributes = self._from("reviews", "issues_ext_gerrit").selectExpr(
            "issue_id AS id", "branch", "url", "change_id", "project"
        )
        return issues.join(attributes, "id", "left")


class CrawlerSource(CrawlerLayout):
    """Reads one community's databases. ``projects`` defaults to the ``commits`` database."""

    def __init__(
        self,
        community: str,
        *,
        identities: Source,
        commits: Source | None = None,
        reviews: Source | None = None,
        projects: Source | None = None,
    ):
        configured = filter(None, [identities, commits, reviews, projects])
        super().__init__(
            identities.spark, ", ".join(database.location for database in configured)
        )
        self.community = community
        self.databases = {
            "identities": identities,
            "commits": commits,
            "reviews": reviews,
            "projects": projects or commits,
        }

    @property
    def _community(self) -> Column:
        return lit(self.community)

    def _has(self, role: str) -> bool:
        return self.databases[role] is not None

    def _from(self, role: str, table: str) -> DataFrame:
        if not self._has(role):
            raise MissingTable(f"{table}: {self.community} has no {role} database")
        return as_crawled(table, self.databases[role].read(table))
