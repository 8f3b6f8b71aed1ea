"""Repository and file analytics: forks, similarity, change coupling and hotspots."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, expr

from forgelens.operators.graph import link_by_shared_value, with_component
from forgelens.operators.joins import lookup_join
from forgelens.operators.overlap import overlapping_sets, similar_sets
from forgelens.operators.ranking import top_n_per_group
from forgelens.plans.identity import with_person
from forgelens.sources import SourceLike, open_source
from forgelens.workspace import materialize


def shared_history_pairs(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find pairs of repositories that share commits.

    Dashboards deduplicate commits by hash, so this explains why a fork can look almost empty.
    ``containment`` is 1 when the smaller history is a subset of the larger one.
    """
    commit_log = open_source(spark, source).table("scmlog")
    repo_commits = commit_log.selectExpr(
        "repository_id AS owner", "rev AS member"
    ).dropna()
    return overlapping_sets(repo_commits).selectExpr(
        "owner_a AS repo_a",
        "owner_b AS repo_b",
        "shared",
        "size_a AS commits_a",
        "size_b AS commits_b",
        "shared / least(size_a, size_b) AS containment",
    )


def fork_families(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group repositories into fork families: connected components linked by shared commits.

    ``family_id`` is the lowest repository id in the family; ``family_commits`` counts unique hashes.
    """
    source = open_source(spark, source)
    repositories = source.table("repositories").selectExpr("id AS repo_id")
    commit_log = (
        source.table("scmlog").selectExpr("repository_id AS repo_id", "rev").dropna()
    )
    repo_commits = lookup_join(commit_log, repositories, "repo_id", "semi")
    edges = link_by_shared_value(repo_commits, "repo_id", "rev")
    families = materialize(with_component(repositories, "repo_id", edges))
    # Repositories sharing a hash are in the same family, so count it only under the lowest id.
    deduplicated_commits = repo_commits.groupBy("rev").agg(
        F.min("repo_id").alias("repo_id")
    )
    commit_counts = (
        deduplicated_commits.groupBy("repo_id")
        .count()
        .join(families, "repo_id")
        .groupBy("component")
        .agg(F.sum("count").alias("commits"))
    )
    return lookup_join(families, commit_counts, "component", "left").selectExpr(
        "repo_id",
        "component AS family_id",
        "size AS family_size",
        "coalesce(commits, 0) AS family_commits",
    )


def similar_repositories(
    spark: SparkSession,
    source: SourceLike,
    *,
    min_similarity: float = 0.4,
    min_authors: int = 5
) -> DataFrame:
    """Find repository pairs with similar author sets, which likely belong to the same project.

    Uses an exact Jaccard similarity join, so no qualifying pair is missed.
    """
    source = open_source(spark, source)
    commit_log = (
        source.table("scmlog")
        .selectExpr("repository_id AS owner", "author_id")
        .dropna()
    )
    authors = with_person(commit_log, source, "author_id", "member")
    return similar_sets(
        authors, Fraction(str(min_similarity)), min_size=min_authors
    ).selectExpr(
        "owner_a AS repo_a",
        "owner_b AS repo_b",
        "shared AS shared_authors",
        "shared / (size_a + size_b - shared) AS similarity",
    )


def file_change_coupling(
    spark: SparkSession,
    source: SourceLike,
    *,
    min_coupling: float = 0.5,
    min_shared: int = 5
) -> DataFrame:
    """Find pairs of files that usually change together, which suggests a dependency.

    ``coupling`` is the Jaccard similarity of the two files' commit sets. Bulk imports are treated
    like any other commit, and the result is exact.
    """
    actions = open_source(spark, source).table("actions")
    file_commits = actions.selectExpr(
        "file_id AS owner", "commit_id AS member"
    ).dropna()
    return similar_sets(
        file_commits, Fraction(str(min_coupling)), min_shared
    ).selectExpr(
        "owner_a AS file_a",
        "owner_b AS file_b",
        "size_a AS commits_a",
        "size_b AS commits_b",
        "shared",
        "shared / (size_a + size_b - shared) AS coupling",
    )


def file_hotspots(
    spark: SparkSession, source: SourceLike, *, count: int = 10
) -> DataFrame:
    """Return each repository's most frequently changed files and each file's top author.

    Authors are resolved only for the top ``count`` files per repository.
    """
    source = open_source(spark, source)
    log = source.table("scmlog").selectExpr(
        "id AS commit_id", "repository_id", "rev", "author_id"
    )
    keys = ["repository_id", "file_id"]
    actions = lookup_join(source.table("actions"), log, "commit_id").dropna(
        subset=[*keys, "rev"]
    )
    changes = materialize(actions.select(*keys, "rev", "author_id"))

    per_file = changes.groupBy(*keys).agg(count_distinct("rev").alias("commits"))
    top_files = top_n_per_group(
        per_file, "repository_id", [desc("commits"), "file_id"], count
    )
    hotspots = materialize(top_files)
    author_stats = (
        with_person(
            lookup_join(changes, hotspots.select(*keys), keys, "semi"),
            source,
            "author_id",
        )
        .groupBy(*keys, "uuid")
        .agg(count_distinct("rev").alias("written"))
        .groupBy(*keys)
        .agg(
            expr("count(*) AS authors"),
            expr("min_by(uuid, struct(-written, uuid)) AS main_author"),
            expr("max(written) AS main_author_commits"),
        )
    )
    detail_cols = ("commits", "authors", "main_author", "main_author_commits")
    return (
        hotspots.join(author_stats, keys, "left")
        .fillna(0, ["authors", "main_author_commits"])
        .select("repository_id", "place", "file_id", *detail_cols)
    )
