"""Graph analytics on the code review network of submitters and reviewers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, desc

from forgelens.functions.changes import is_code_review
from forgelens.operators.graph import (
    symmetrize_edges,
    core_numbers,
    nearest_seed,
    page_rank,
)
from forgelens.operators.joins import lookup_join, translate
from forgelens.operators.modularity import detect_communities
from forgelens.operators.ordered import SortedRows
from forgelens.plans.identity import with_person
from forgelens.plans.reviews import issue_submitters
from forgelens.sources import Source, SourceLike, open_source
from forgelens.workspace import Intermediate, materialize


def build_review_edges(source: Source) -> DataFrame:
    """Build directed edges from submitter ``src`` to reviewer ``dst``, excluding self-reviews.

    ``weight`` is the number of distinct reviews submitted by ``src`` that ``dst`` voted on.
    """
    source.require("review_changes", "issues", "people_uidentities")
    votes = source.table("review_changes").filter(is_code_review())
    submitters = issue_submitters(source).selectExpr("issue_id", "submitter AS src")
    return (
        with_person(
            lookup_join(votes, submitters, "issue_id"), source, "changed_by", "dst"
        )
        .filter("src != dst")
        .groupBy("src", "dst")
        .agg(count_distinct("issue_id").alias("weight"))
    )


@dataclass(frozen=True)
class Network:
    """The ``build_review_edges`` graph with integer node ids, materialized for reuse.

    The graph algorithms shuffle node ids in every iteration, so 40-character uuids are mapped to
    integers once. Ids preserve uuid order, so the lowest id and lowest uuid are the same person.
    """

    persons: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, source: Source) -> "Network":
        with Intermediate(build_review_edges(source)) as uuid_edges:
            uuids = uuid_edges.rows.selectExpr(
                "explode(array(src, dst)) AS uuid"
            ).distinct()
            persons = (
                SortedRows.of(uuids, by=[], order=["uuid"]).with_position("node").rows
            )
            persons = materialize(persons.select("uuid", "node"))
            return cls(
                persons, materialize(translate(uuid_edges.rows, persons, "src", "dst"))
            )

    def partnerships(self) -> DataFrame:
        """Return the undirected graph as a deduplicated edge list with one row per direction."""
        return materialize(symmetrize_edges(self.links.select("src", "dst")).distinct())

    def reach(self) -> DataFrame:
        """Return the in-degree (people reviewed) of each ``node`` as ``count``, omitting zeros."""
        return self.links.groupBy(col("dst").alias("node")).count()

    def per_person(self, nodes: DataFrame, *node_id_cols: str) -> DataFrame:
        """Left-join every person to ``nodes``, mapping ``node_id_cols`` back to uuids."""
        decoded_nodes = translate(
            nodes, self.persons.select("node", "uuid"), *node_id_cols
        )
        return self.persons.join(decoded_nodes, "node", "left")


def reviewer_influence(
    spark: SparkSession,
    source: SourceLike,
    *,
    iterations: int = 20,
    damping: float = 0.85
) -> DataFrame:
    """Compute each person's PageRank score over the submitter-to-reviewer edges."""
    network = Network.of(open_source(spark, source))
    return (
        network.per_person(page_rank(network.links, iterations, damping))
        .join(network.reach(), "node", "left")
        .selectExpr("uuid", "score", "coalesce(count, 0) AS reviewed_persons")
    )


def review_network_cores(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each person's ``core`` number. A k-core is a subgraph with all degrees at least k.

    A high degree (``partners``) alone may only reflect links to many peripheral contributors.
    """
    network = Network.of(open_source(spark, source))
    cores = network.per_person(core_numbers(network.partnerships()))
    return cores.selectExpr("uuid", "degree AS partners", "int(core) AS core")


def distance_to_maintainers(
    spark: SparkSession, source: SourceLike, *, maintainers: int = 3
) -> DataFrame:
    """Count hops from each person to the nearest maintainer (a top reviewer by in-degree).

    The distance is null for people with no path to any maintainer.
    """
    network = Network.of(open_source(spark, source))
    seeds = network.reach().orderBy(desc("count"), "node").limit(maintainers)
    distances = network.per_person(nearest_seed(network.partnerships(), seeds), "seed")
    return distances.selectExpr("uuid", "hops", "seed AS maintainer")


def review_teams(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Infer teams with community detection: connected groups that mostly review each other."""
    network = Network.of(open_source(spark, source))
    teams = network.per_person(detect_communities(network.links), "component")
    return teams.selectExpr("uuid", "component AS team", "size AS team_size")
