"""Exact similarity edges within a dense cluster of sets, without a pairwise self-join.

Sets just below the threshold share most values, so an inverted index can't filter them out.
Instead, the members of long posting lists are grouped into *blocks*. A block is encoded as its
*consensus*, the values in a majority of its members, plus each member's few exceptions. Two blocks
form a *tile* only if a shared posting list shows that they have members that could match and are
not yet connected. A task then computes all intersection sizes for a tile as one matrix product, and
returns only the edges of a spanning forest.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from forgelens.llm import arrays
from forgelens.llm.frames import stage
from forgelens.operators.joins import lookup_join

# Target members per block. Blocks have fewer if their total values would exceed BLOCK_VALUES.
BLOCK_MEMBERS = 1_024
BLOCK_VALUES = 1 << 21

_VALUES_PER_BATCH = 2_048
_BLOCK_SCHEMA = """
    nodes array<long>, sizes array<long>, components array<long>, values array<long>,
    is_common array<boolean>, exception_counts array<int>, exceptions array<int>, block long"""


class _Block(NamedTuple):
    """An encoded block: three per-member arrays, three per-value arrays, and ``exceptions``.

    For each value, ``exceptions`` lists the members missing it if it is common, or the members
    containing it otherwise.
    """

    nodes: np.ndarray
    sizes: np.ndarray
    components: np.ndarray
    values: np.ndarray
    is_common: np.ndarray
    exception_counts: np.ndarray
    exceptions: np.ndarray

    def holdings(self, value_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the value-by-member indicator matrix for ``value_indices`` in batches of values."""
        offsets = arrays.lengths_to_offsets(self.exception_counts)
        for batch in np.array_split(
            value_indices, math.ceil(len(value_indices) / _VALUES_PER_BATCH)
        ):
            has_value = np.repeat(self.is_common[batch, None], len(self.nodes), axis=1)
            counts = self.exception_counts[batch]
            members = self.exceptions[arrays.ranges(offsets[batch], counts)]
            has_value[arrays.owners(counts), members] ^= True
            yield has_value.astype(np.float32)


def find_connecting_edges(
    sets: DataFrame, postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``src``/``dst`` edges connecting sets on a posting list that meet ``threshold``.

    Similarity is the Jaccard index. ``sets`` stores all values of each ``node`` in ``sketch``. Each
    posting places a ``node``, with its ``size`` and ``component``, on the posting list of a
    ``value``, whose length is ``members``. ``reach`` is the maximum size of a set that the node can
    match through that list.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        blocks = [_unpack_block(row) for row in tile.to_struct_array()]
        return _find_spanning_edges(blocks[0], blocks[-1], threshold)

    assignments = stage(_assign_blocks(postings)).rows
    members = assignments.join(sets.select("node", "sketch"), "node")
    packed_blocks = stage(
        members.groupBy("block").applyInArrow(_pack_block, _BLOCK_SCHEMA)
    ).rows
    tiles = _find_candidate_block_pairs(
        postings.join(assignments.select("node", "block"), "node")
    )
    tile_blocks = tiles.withColumn(
        "block", expr("explode(array_distinct(array(one, other)))")
    )
    grouped_tiles = lookup_join(tile_blocks, packed_blocks, "block").groupBy(
        "one", "other"
    )
    return grouped_tiles.applyInArrow(find_tile_edges, "src long, dst long")


def _assign_blocks(postings: DataFrame) -> DataFrame:
    """Assign each member to a ``block`` of its longest posting list (``home``).

    A large component gets dedicated blocks, which never need to be compared with each other.
    """
    members = postings.groupBy("node", "size", "component").agg(
        expr("max(struct(members, value)).value AS home")
    )
    block_load = greatest(col("size") / BLOCK_VALUES, lit(1 / BLOCK_MEMBERS))
    component_loads = members.groupBy("home", "component").agg(
        F.sum(block_load).alias("share")
    )
    component_loads = component_loads.withColumn(
        "lot", expr("xxhash64(home, if(share >= 1, component, -1))")
    )
    block_counts = component_loads.groupBy("lot").agg(
        expr("ceil(sum(share)) AS blocks")
    )
    return lookup_join(
        members,
        lookup_join(component_loads, block_counts, "lot"),
        ["home", "component"],
    ).selectExpr(
        "node",
        "size",
        "component",
        "xxhash64(lot, pmod(xxhash64(node), blocks)) AS block",
    )


def _find_candidate_block_pairs(postings: DataFrame) -> DataFrame:
    """Return block pairs that pass the size and component filters on a shared posting list.

    The columns ``one`` and ``other`` may refer to the same block.
    """
    bounds_expr = "min(size) size, max(reach) reach, min(component) lowest, max(component) highest"
    block_bounds = postings.groupBy("value", "block").agg(
        expr(f"struct({bounds_expr}) AS extremes")
    )
    join_condition = """
        one <= other AND a.size <= b.reach AND b.size <= a.reach
        AND least(a.lowest, b.lowest) < greatest(a.highest, b.highest)"""
    left = block_bounds.toDF("value", "one", "a")
    right = block_bounds.toDF("value", "other", "b")
    return (
        lookup_join(left, right, "value", where=expr(join_condition))
        .select("one", "other")
        .distinct()
    )


def _pack_block(members: pa.Table) -> pa.Table:
    encoded = members["sketch"].combine_chunks().flatten().dictionary_encode()
    value_indices = encoded.indices.to_numpy()
    member_indices = arrays.owners(members["size"].to_numpy())
    is_common = 2 * np.bincount(value_indices) > len(members)
    common_indices = np.flatnonzero(is_common)
    is_common_entry = is_common[value_indices]
    is_missing = np.ones((len(common_indices), len(members)), bool)
    is_missing[
        np.cumsum(is_common)[value_indices[is_common_entry]] - 1,
        member_indices[is_common_entry],
    ] = False
    missing_rows, missing_cols = is_missing.nonzero()
    value_indices = np.concatenate(
        [value_indices[~is_common_entry], common_indices[missing_rows]]
    )
    exceptions = np.concatenate([member_indices[~is_common_entry], missing_cols])[
        np.argsort(value_indices, kind="stable")
    ]
    block = _Block(
        *(members[name].to_numpy() for name in ("node", "size", "component")),
        encoded.dictionary.to_numpy(),
        is_common,
        np.bincount(value_indices, minlength=len(is_common)).astype(np.int32),
        exceptions.astype(np.int32),
    )
    columns = {
        name: arrays.to_list_array([0, len(values)], values)
        for name, values in block._asdict().items()
    }
    return pa.table(columns | {"block": members["block"][:1]})


def _unpack_block(row: pa.StructScalar) -> _Block:
    return _Block(
        *(row[name].values.to_numpy(zero_copy_only=False) for name in _Block._fields)
    )


def _find_spanning_edges(left: _Block, right: _Block, threshold: Fraction) -> pa.Table:
    """Return the edges between two blocks, skipping any whose endpoints are already connected."""
    _, left_indices, right_indices = np.intersect1d(
        left.values, right.values, True, return_indices=True
    )
    intersection_sizes = np.zeros((len(left.nodes), len(right.nodes)), np.int64)
    for left_batch, right_batch in zip(
        left.holdings(left_indices), right.holdings(right_indices), strict=True
    ):
        intersection_sizes += (left_batch.T @ right_batch).astype(np.int64)
    union_sizes = left.sizes[:, None] + right.sizes - intersection_sizes
    is_match = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )

    roots = np.concatenate([left.components, right.components])
    right_roots, edges = roots[len(left.nodes) :], []
    for member in np.flatnonzero(is_match.any(axis=1)):
        matches = np.flatnonzero(is_match[member] & (right_roots != roots[member]))
        matched_roots, first_indices = np.unique(
            right_roots[matches], return_index=True
        )
        edges += [
            (left.nodes[member], node) for node in right.nodes[matches[first_indices]]
        ]
        roots[np.isin(roots, matched_roots)] = roots[member]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"])
