"""Near-duplicate detection for embeddings using a forest of random-projection trees.

For each tree, vectors are shuffled to their cells (``projection_forest``). Each task splits its
cell into leaves, compares vectors within each leaf, verifies candidates in double precision and
merges linked vectors into components. A pair is counted only in the first leaf it shares, so link
counts can be summed without shuffling pairs.

Large groups are never expanded into pairs. Identical vectors are deduplicated first, and a dense
cluster of near duplicates (``crowd``) is linked as a whole. A cell that is still oversized is hash
partitioned into strips, and each pair of strips (``tile``) is processed as one task.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from forgelens.llm import arrays
from forgelens.llm.frames import stage
from forgelens.llm.projection_forest import SimilarityConfig, Forest
from forgelens.operators.frames import create_literal_df, union_all
from forgelens.operators.graph import star_forest
from forgelens.operators.joins import lookup_join
from forgelens.workspace import self_contained

_COSINES_PER_BATCH = 1 << 20
_VALUES_PER_BATCH = 1 << 21
_VALID_VECTOR_FILTER = """
    exists(vector, x -> x != 0) AND forall(vector, x -> abs(double(x)) < double('infinity'))"""
# A distinct vector's node id, a partial count of its linked rows, and a node in the same component.
_LINKED_NODE_SCHEMA = "node long, links long, root long"


@self_contained
def embedding_groups(
    embeddings: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    vector: str = "embedding",
) -> DataFrame:
    """Group rows of ``vec_id`` and ``vector`` into connected components of near duplicates.

    Returns ``vec_id``, ``n_links`` (the number of other rows found to meet the threshold),
    ``component_id`` (the group's minimum id) and ``kept`` (whether that is the row's own id). Pairs
    below the threshold are never linked. Every row counts as a vector, even if its id is null or
    duplicated; null ids sort last. Empty input produces empty output.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Vectors of different lengths are not linked either, as each length gets its own forest. Rare
    lengths, whose vectors fit in one leaf, share a job to avoid one job per length on ragged input.
    """
    # Key vectors by two 64-bit hashes so that only the first shuffle carries duplicate vectors.
    key = expr(
        f"if({_VALID_VECTOR_FILTER}, struct(xxhash64(vector), xxhash64(1, vector)), NULL)"
    )
    vectors_df = embeddings.select(
        col("vec_id").cast("long"), col(vector).alias("vector")
    )
    vectors_df = vectors_df.withColumn("key", key)
    nodes = stage(
        vectors_df.filter("key IS NOT NULL")
        .groupBy("key", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns(
            {"node": monotonically_increasing_id(), "length": F.size("vector")}
        )
    ).rows
    link_dfs = [create_literal_df(embeddings.sparkSession, [], _LINKED_NODE_SCHEMA)]
    lengths_df = nodes.groupBy("length").count().filter("count > 1")
    is_rare = expr(
        f"count <= {rule.leaf_size:d} AND count * length <= {rule.strip_values:d}"
    )
    # All rare lengths collapse into a single null row.
    for (length_stats,) in (
        lengths_df.select(when(~is_rare, struct("*"))).distinct().collect()
    ):
        if length_stats:
            link_dfs += _links(
                nodes.filter(col("length") == length_stats.length), *length_stats, rule
            )
        else:
            rare_df = lookup_join(
                nodes, stage(lengths_df.filter(is_rare)).rows, "length", "semi"
            )
            link_dfs.append(stage(_link_within_roots(rare_df, rule)).rows)
    return lookup_join(
        vectors_df, _resolve_groups(nodes, union_all(link_dfs)), "key", "left"
    ).selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(lowest, vec_id) AS component_id",
        "vec_id <=> coalesce(lowest, vec_id) AS kept",
    )


def drop_embedding_duplicates(
    embeddings: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    vector: str = "embedding",
) -> DataFrame:
    """Keep every row whose id is the minimum of a group, preserving all columns."""
    kept_ids_df = (
        embedding_groups(embeddings, rule, vector)
        .filter("kept")
        .select("vec_id")
        .distinct()
    )
    return embeddings.join(
        kept_ids_df, embeddings["vec_id"].eqNullSafe(kept_ids_df["vec_id"]), "semi"
    )


def measure_link_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    vector: str = "embedding",
    every: int = 50,
) -> DataFrame:
    """Measure the recall of ``embedding_groups`` on the given data against a brute-force search.

    Rows whose id is divisible by ``every`` are compared with all rows, in broadcast blocks of about
    one strip. For each sampled id, returns ``n_links`` as reported by ``groups`` and the true count
    ``n_exact``, both summed over rows with that id. There are no false positives, so the ratio of
    the two totals is the recall. Rows with a null id count as neighbors but are never sampled.
    """
    is_sampled = col("vec_id") % every == 0
    vectors_df = embeddings.select(
        col("vec_id").cast("long"), col(vector).alias("vector")
    )
    vectors_df = vectors_df.filter(_VALID_VECTOR_FILTER)
    probes_df = stage(
        vectors_df.filter(is_sampled).withColumn("probe", monotonically_increasing_id())
    ).rows
    # Subtract one per probe to exclude its self-match.
    count_dfs = [
        groups.filter(is_sampled),
        probes_df.selectExpr("vec_id", "-1L AS n_exact"),
    ]
    for length, count in probes_df.groupBy(F.size("vector")).count().collect():
        has_length = F.size("vector") == length
        num_blocks = -(-count * length // rule.strip_values)
        for block_id in range(num_blocks):
            block_df = probes_df.filter(
                has_length & (pmod(xxhash64("probe"), num_blocks) == block_id)
            )
            broadcast_block = vectors_df.sparkSession.sparkContext.broadcast(
                block_df.toArrow()
            )
            count_neighbors = partial(
                _count_exact_neighbors, broadcast_block, length, rule.threshold
            )
            counts_df = vectors_df.filter(has_length).mapInArrow(
                count_neighbors, "vec_id long, n_exact long"
            )
            count_dfs.append(stage(counts_df.filter("n_exact > 0")).rows)
            broadcast_block.destroy()
    totals = (zeroifnull(F.sum(name)).alias(name) for name in ("n_links", "n_exact"))
    return union_all(count_dfs).groupBy("vec_id").agg(*totals)


def _count_exact_neighbors(
    block: Broadcast, length: int, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    probes = _normalize_rows(_to_scaled_matrix(block.value["vector"], length))
    counts = np.zeros(len(probes), np.int64)
    step = _COSINES_PER_BATCH // (len(probes) + 1) + 1
    for batch in batches:
        unit_vectors = _normalize_rows(_to_scaled_matrix(batch["vector"], length))
        for offset in range(0, len(unit_vectors), step):
            counts += np.sum(
                probes @ unit_vectors[offset : offset + step].T >= threshold, axis=1
            )
    yield from pa.table(
        {"vec_id": block.value["vec_id"], "n_exact": counts}
    ).to_batches()


def _resolve_groups(nodes: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return ``n_links`` and the group's minimum id (``lowest``) per linked vector ``key``."""
    totals_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = star_forest(links_df.selectExpr("node AS src", "root AS dst")).toDF(
        "node", "root"
    )
    members = (
        nodes.join(totals_df, "node", "left")
        .join(components_df, "node", "left")
        .withColumn("n_links", zeroifnull("links") + col("copies") - 1)
        .filter("n_links > 0")
        .select("key", "first_id", "n_links", coalesce("root", "node").alias("root"))
    )
    members = stage(members).rows
    return lookup_join(
        members, members.groupBy("root").agg(F.min("first_id").alias("lowest")), "root"
    )


def _links(
    nodes: DataFrame, length: int, count: int, rule: SimilarityConfig
) -> list[DataFrame]:
    """Return the links from dense clusters and each tree for ``count`` vectors of one length."""
    sample_df = nodes.filter(pmod(xxhash64("key"), lit(count)) < rule.sample_size)
    sample = (
        sample_df.orderBy("key").limit(2 * rule.sample_size).select("vector").toArrow()
    )
    forest = Forest.fit(
        _normalize_rows(_to_scaled_matrix(sample["vector"], length)), count, rule
    )
    vectors_df = nodes.selectExpr("node", "copies", "vector", "-1L AS crowd")
    link_dfs = []
    if len(forest.centres):

        @arrow_udf("long")
        def assign_cluster(values: pa.Array) -> pa.Array:
            return pa.array(
                forest.crowds(_normalize_rows(_to_scaled_matrix(values, length)))
            )

        vectors_df = stage(
            vectors_df.withColumn("crowd", assign_cluster("vector"))
        ).rows
        link_dfs.append(_link_within_dense_clusters(vectors_df.filter("crowd >= 0")))

    oversized_df = stage(_find_oversized_cells(vectors_df, forest)).rows
    for tree in range(forest.trees):
        route = partial(_route_to_cells, forest, tree)
        routed_df = vectors_df.mapInArrow(
            route, f"{vectors_df.schema.toDDL()}, cell long"
        )
        tiled_df = _in_tiles(routed_df, oversized_df.filter(col("tree") == tree))
        link_dfs.append(stage(_link_within_leaves(tiled_df, forest, tree)).rows)
    return link_dfs


def _link_within_dense_clusters(members: DataFrame) -> DataFrame:
    clusters_df = members.groupBy("crowd").agg(
        expr("sum(copies) size"), expr("min(node) root")
    )
    return lookup_join(members, clusters_df, "crowd").selectExpr(
        "node", "size - copies AS links", "root"
    )


def _find_oversized_cells(vectors_df: DataFrame, forest: Forest) -> DataFrame:
    """Find the cells that exceed one strip.

    Returns each cell's largest dense cluster (``main``) and the number of strips needed for that
    cluster and for the remaining vectors.
    """

    def count_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _normalize_rows(
                _to_scaled_matrix(batch["vector"], forest.centres.shape[1])
            )
            for tree in range(forest.trees):
                rows, cells = forest.descend(
                    forest.project(unit_vectors, tree), 1, forest.cell_depth
                )
                assignments = [
                    np.full(len(rows), tree),
                    cells,
                    batch["crowd"].take(rows),
                ]
                table = pa.table(assignments, ["tree", "cell", "crowd"])
                groups = table.group_by(table.column_names, use_threads=False)
                yield from groups.aggregate([([], "count_all")]).to_batches()

    return (
        vectors_df.mapInArrow(
            count_by_cell, "tree long, cell long, crowd long, count_all long"
        )
        .groupBy("tree", "cell", "crowd")
        .agg(F.sum("count_all").alias("size"))
        .groupBy("tree", "cell")
        .agg(
            F.sum("size").alias("size"),
            expr("max(struct(size, crowd)) FILTER (WHERE crowd >= 0) AS largest"),
        )
        .filter(col("size") > forest.strip_size)
        .selectExpr(
            "tree",
            "cell",
            "largest.crowd AS main",
            f"ceil(zeroifnull(largest.size) / {forest.strip_size:d}) AS main_strips",
            f"ceil((size - zeroifnull(largest.size)) / {forest.strip_size:d}) AS other_strips",
        )
    )


def _in_tiles(placed: DataFrame, large: DataFrame) -> DataFrame:
    """Replicate each vector to every ``tile`` that includes its strip.

    Strips of the main cluster are already linked, so they are not paired with each other.
    """
    in_main = "crowd <=> main"
    strip = f"""if({in_main}, other_strips + pmod(xxhash64(node), main_strips),
                   pmod(xxhash64(node), other_strips))"""
    partners = f"sequence(0, other_strips - 1 + if({in_main}, 0, main_strips))"
    return (
        lookup_join(placed, large, "cell", "left")
        .fillna({"main_strips": 0, "other_strips": 1})
        .filter("other_strips > 0")
        .selectExpr(
            *placed.columns, f"{strip} AS strip", f"explode({partners}) AS partner"
        )
        .selectExpr(
            "*",
            "shiftleft(least(strip, partner), 32) + greatest(strip, partner) AS tile",
        )
    )


def _route_to_cells(
    forest: Forest, tree: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit_vectors = _normalize_rows(
            _to_scaled_matrix(batch["vector"], forest.centres.shape[1])
        )
        rows, cells = forest.descend(
            forest.project(unit_vectors, tree), 1, forest.cell_depth
        )
        for offset in range(0, len(rows), forest.strip_size):
            chunk = slice(offset, offset + forest.strip_size)
            yield batch.take(rows[chunk]).append_column("cell", pa.array(cells[chunk]))


def _link_within_leaves(tiled_df: DataFrame, forest: Forest, tree: int) -> DataFrame:
    def link(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, forest, tree)

    return tiled_df.groupBy("cell", "tile").applyInArrow(link, _LINKED_NODE_SCHEMA)


def _link_within_roots(nodes: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Link vectors of rare lengths, using a single-leaf tree for each length."""

    def link(tile: pa.Table) -> pa.Table:
        centres = np.empty((0, tile["length"][0].as_py()))
        forest = Forest(
            rule, trees=1, depth=0, cell_depth=0, strip_size=len(tile), centres=centres
        )
        return _link_tile(tile, forest, 0)

    tiled_df = nodes.selectExpr(
        "* EXCEPT (key)", "-1L crowd", "1L cell", "0L strip", "0L partner"
    )
    return tiled_df.groupBy("length").applyInArrow(link, _LINKED_NODE_SCHEMA)


def _link_tile(tile: pa.Table, forest: Forest, tree: int) -> pa.Table:
    tile = tile.sort_by([("crowd", "ascending"), ("node", "ascending")])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    values = _to_scaled_matrix(tile["vector"], forest.centres.shape[1])
    norms = _row_norms(values)
    unit_vectors = _normalize_rows(values)
    projections = forest.project(unit_vectors, tree)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    candidates = _iter_candidate_pairs(tile, unit_vectors, projections, forest)
    for batch in _rebatch_columns(candidates, _VALUES_PER_BATCH // values.shape[1] + 1):
        pairs = batch[:2, forest.meeting_leaves(projections, batch[:2]) == batch[2]]
        for prev_tree in range(tree):
            rows, local_pairs = np.unique(pairs, return_inverse=True)
            shared_leaves = forest.meeting_leaves(
                forest.project(unit_vectors[rows], prev_tree), local_pairs
            )
            pairs = pairs[:, shared_leaves == 0]
        cosines = np.einsum("ij,ij->i", *values[pairs]) / np.multiply(*norms[pairs])
        pairs = pairs[:, cosines >= forest.rule.threshold]
        np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1].ravel()])
        roots = _merge_components(roots, pairs)
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "links": link_counts[has_links],
            "root": nodes[roots[has_links]],
        }
    )


def _iter_candidate_pairs(
    tile: pa.Table, unit_vectors: np.ndarray, projections: np.ndarray, forest: Forest
) -> Iterator[np.ndarray]:
    """Yield matrices of (row, row, leaf) columns for pairs that pass a single-precision prefilter.

    Rows must be sorted by cluster. Each row is compared only with rows in later clusters.
    """
    clusters, strips, partners = (
        tile[name].to_numpy() for name in ("crowd", "strip", "partner")
    )
    clusters = np.where(clusters < 0, np.arange(-len(tile), 0), clusters)
    vectors_f32 = unit_vectors.astype(np.float32)
    min_cosine = (
        forest.rule.threshold - (unit_vectors.shape[1] + 4) * np.finfo(np.float32).eps
    )
    rows, leaves = forest.descend(projections, tile["cell"][0].as_py(), forest.depth)
    order = np.lexsort((rows, leaves))
    for start, size in zip(*arrays.runs(leaves[order]), strict=True):
        members = rows[order[start : start + size]]
        step = _COSINES_PER_BATCH // size + 1
        cluster_ends = np.searchsorted(clusters[members], clusters[members], "right")
        for offset in range(0, np.searchsorted(cluster_ends, size), step):
            left_rows = members[offset : offset + step]
            right_rows = members[cluster_ends[offset] :]
            is_similar = (
                vectors_f32[left_rows] @ vectors_f32[right_rows].T >= min_cosine
            )
            a, b = np.divmod(np.flatnonzero(is_similar), len(right_rows))
            a, b = left_rows[a], right_rows[b]
            is_candidate = (clusters[a] < clusters[b]) & (partners[a] == strips[b])
            yield np.stack([a, b, np.full(len(a), leaves[order[start]])])[
                :, is_candidate
            ]


def _rebatch_columns(
    matrices: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Regroup the input columns into matrices of about ``batch_size`` columns each."""
    buffer, num_columns = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        num_columns += matrix.shape[1]
        if num_columns >= batch_size:
            yield from np.array_split(
                np.hstack(buffer), num_columns // batch_size, axis=1
            )
            buffer, num_columns = [], 0
    if num_columns:
        yield np.hstack(buffer)


def _merge_components(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge components linked by ``pairs`` and map each row to its component's minimum index."""
    while (pair_roots := roots[pairs]).size and np.any(pair_roots[0] != pair_roots[1]):
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return roots


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Build a float64 matrix, scaling each row by a power of two to keep its squares in range."""
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, length)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _row_norms(values: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(values).sum(axis=1))


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / _row_norms(values)[:, None]
