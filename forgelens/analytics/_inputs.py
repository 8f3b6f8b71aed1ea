"""Load the dashboard tables used as analytics inputs, applying only the joins each job needs."""

from pyspark.sql import DataFrame, SparkSession

from forgelens.plans.commits import unique_commits
from forgelens.plans.repos import with_repo
from forgelens.plans.reviews import reviews
from forgelens.sources import SourceLike, open_source

# Bots are flagged manually, so an author with a null flag is treated as human.
HUMAN_AUTHOR_FILTER = "bot IS DISTINCT FROM 1"


def load_commits(
    spark: SparkSession,
    source: SourceLike,
    *,
    projects: bool = False,
    line_counts: bool = False
) -> DataFrame:
    """Load the commit table for all branches."""
    source = open_source(spark, source)
    commits = unique_commits(source, all_branches=True, line_counts=line_counts)
    return with_repo(commits, source) if projects else commits


def load_reviews(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Load the review table without joining submitter profiles."""
    return reviews(open_source(spark, source), profiles=False)
