"""Compare graph jobs with reference implementations of standard algorithms."""

import random
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations, pairwise

import pytest

from forgelens.analytics import network
from forgelens.analytics.code import fork_families
from forgelens.analytics.contributors import duplicate_identity_clusters
from forgelens.operators import graph
from forgelens.operators.frames import create_literal_df
from forgelens.operators.modularity import detect_communities
from forgelens.plain_sql import inline_subqueries
from tests.support.compare import collect_by_key, fetch_sql_rows

LINKS_SQL = inline_subqueries("""
    SELECT submitter, voter, count(DISTINCT issue_id) FROM $code_review_votes
    WHERE submitter != voter GROUP BY ALL""")


def build_adjacency(edges: Iterable[tuple]) -> dict:
    adjacency = defaultdict(set)
    for a, b, *_ in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def compute_distances(adjacency: dict, start) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency.get(node, set()) - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def group_by_shared_values(node_values: dict[object, set]) -> dict:
    adjacency = build_adjacency(
        (a, b)
        for a, b in combinations(node_values, 2)
        if node_values[a] & node_values[b]
    )
    return {node: set(compute_distances(adjacency, node)) for node in node_values}


def modularity(edges: list[tuple], team_by_node: dict) -> float:
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for a, b, weight in edges:
        volumes[team_by_node[a]] += weight
        volumes[team_by_node[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if team_by_node[a] == team_by_node[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def test_reviewer_influence_matches_weighted_pagerank(spark, folder):
    edges = fetch_sql_rows(folder, LINKS_SQL)
    nodes = build_adjacency(edges).keys()
    out_weights = Counter()
    for submitter, _, weight in edges:
        out_weights[submitter] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for submitter, voter, weight in edges:
            contributions[voter] += scores[submitter] * weight / out_weights[submitter]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    result_df = network.reviewer_influence(spark, folder)
    assert collect_by_key(result_df, "uuid", "score") == pytest.approx(scores, rel=1e-9)
    in_degrees = Counter(voter for _, voter, _ in edges)
    assert collect_by_key(result_df, "uuid", "reviewed_persons") == {
        node: in_degrees[node] for node in nodes
    }


def compute_core_numbers(adjacency: dict) -> dict:
    remaining = set(adjacency)
    cores = {}
    core_number = 0
    while remaining:
        node = min(
            remaining, key=lambda candidate: len(adjacency[candidate] & remaining)
        )
        core_number = max(core_number, len(adjacency[node] & remaining))
        cores[node] = (len(adjacency[node]), core_number)
        remaining.remove(node)
    return cores


def test_network_cores_match_k_core_decomposition(spark, sample_folder, monkeypatch):
    # Lower the threshold so early iterations process the full graph and only the last use a subgraph.
    monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", 2_000)
    cores = collect_by_key(
        network.review_network_cores(spark, sample_folder), "uuid", "partners", "core"
    )
    assert cores == compute_core_numbers(
        build_adjacency(fetch_sql_rows(sample_folder, LINKS_SQL))
    )


def test_k_core_and_bfs_converge_on_long_chain(spark):
    edges = [*combinations(range(4), 2), *pairwise(range(3, 14)), (20, 21)]
    symmetric_edges_df = graph.symmetrize_edges(
        create_literal_df(spark, edges, "src long, dst long")
    )
    cores = collect_by_key(
        graph.core_numbers(symmetric_edges_df), "node", "degree", "core"
    )
    assert cores == compute_core_numbers(build_adjacency(edges))
    distances_df = graph.nearest_seed(
        symmetric_edges_df, create_literal_df(spark, [(0,)], "node long")
    )
    assert collect_by_key(distances_df, "node", "hops") == compute_distances(
        build_adjacency(edges), 0
    )


def test_distance_to_maintainers_matches_bfs(spark, folder):
    edges = fetch_sql_rows(folder, LINKS_SQL)
    adjacency = build_adjacency(edges)
    in_degrees = Counter(voter for _, voter, _ in edges)
    maintainers = sorted(in_degrees, key=lambda node: (-in_degrees[node], node))[:3]
    distances = {
        maintainer: compute_distances(adjacency, maintainer)
        for maintainer in maintainers
    }
    expected = {
        node: min(
            ((hops[node], m) for m, hops in distances.items() if node in hops),
            default=(None, None),
        )
        for node in adjacency
    }
    actual = collect_by_key(
        network.distance_to_maintainers(spark, folder), "uuid", "hops", "maintainer"
    )
    assert actual == expected


def test_teams_are_connected_with_high_modularity(spark, sample_folder):
    edges = fetch_sql_rows(sample_folder, LINKS_SQL)
    actual = collect_by_key(
        network.review_teams(spark, sample_folder), "uuid", "team", "team_size"
    )
    team_by_node = {node: team for node, (team, _) in actual.items()}
    assert team_by_node.keys() == build_adjacency(edges).keys()
    team_adjacency = build_adjacency(
        edge for edge in edges if team_by_node[edge[0]] == team_by_node[edge[1]]
    )
    for node in team_by_node:
        members = compute_distances(team_adjacency, node)
        assert actual[node] == (min(members), len(members))
    assert modularity(edges, team_by_node) >= 0.5


def test_detects_planted_communities(spark):
    cliques = [range(0, 5), range(5, 10), range(10, 15), range(20, 22)]
    bridges = [(0, 5, 1), (6, 10, 1)]
    edges = [
        (a, b, 3) for clique in cliques for a, b in combinations(clique, 2)
    ] + bridges
    result_df = detect_communities(
        create_literal_df(spark, edges, "src long, dst long, weight long")
    )
    assert collect_by_key(result_df, "node", "component") == {
        node: clique[0] for clique in cliques for node in clique
    }


def test_connected_components_of_long_chains(spark):
    nodes = list(range(200))
    random.Random(2).shuffle(nodes)
    chains = [nodes[:150], nodes[150:199], nodes[199:]]
    edges_df = create_literal_df(
        spark,
        [edge for chain in chains for edge in pairwise(chain)],
        "src long, dst long",
    )
    result_df = graph.with_component(spark.range(200), "id", edges_df)
    expected = {node: (min(chain), len(chain)) for chain in chains for node in chain}
    assert collect_by_key(result_df, "id", "component", "size") == expected


def test_fork_families_group_repositories_by_shared_commits(spark, folder):
    revisions_sql = """SELECT r.id, list(s.rev) FROM repositories r
                   LEFT JOIN scmlog s ON s.repository_id = r.id GROUP BY ALL"""
    hashes_by_repo = {
        repo: set(revs) - {None} for repo, revs in fetch_sql_rows(folder, revisions_sql)
    }
    expected = {
        repo: (
            min(family),
            len(family),
            len(set().union(*map(hashes_by_repo.get, family))),
        )
        for repo, family in group_by_shared_values(hashes_by_repo).items()
    }
    actual = collect_by_key(
        fork_families(spark, folder),
        "repo_id",
        "family_id",
        "family_size",
        "family_commits",
    )
    assert actual == expected


def test_clusters_identities_by_shared_name_or_email(spark, folder):
    match_keys = {
        uuid: {
            (required_char, text.strip(" ").lower())
            for required_char, text in ((" ", name), ("@", email))
            if text and required_char in text.strip(" ")
        }
        for uuid, name, email in fetch_sql_rows(
            folder, "SELECT uuid, name, email FROM uidentities"
        )
    }
    expected = {
        uuid: (min(group), len(group))
        for uuid, group in group_by_shared_values(match_keys).items()
    }
    actual = collect_by_key(
        duplicate_identity_clusters(spark, folder), "uuid", "cluster", "cluster_size"
    )
    assert actual == expected
