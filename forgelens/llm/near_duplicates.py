"""Near-duplicate detection with bottom-k MinHash sketches (Broder, 1997).

Each document is represented as a set of word shingles, and its sketch retains the k smallest values
under a single hash function. An inverted index on sketch values generates candidate pairs, the
sketch of a pair's union estimates its Jaccard similarity, and pairs that might meet the threshold
are verified on their full shingle sets.

Near duplicates form large clusters, so posting lists are never naively expanded into all pairs:

1. Identical sets are deduplicated first, and only the rarest values of each sketch are indexed.
2. Each node is compared with the hub (most typical member) of each of its posting lists. This
   connects most clusters.
3. Only cross-component pairs remain. Short posting lists generate them directly, while nodes in
   long lists are reindexed using their full sets. Those that pass the exact length and positional
   filters are compared block by block (``crowded_sets``).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from forgelens.llm import arrays
from forgelens.llm.crowded_sets import find_connecting_edges
from forgelens.llm.frames import stage, sanitize_text
from forgelens.operators.frames import union_all
from forgelens.operators.graph import star_forest
from forgelens.operators.joins import lookup_join
from forgelens.operators.ranking import first_per_group
from forgelens.workspace import self_contained

_WHITE_SPACE = b" \t\n\v\f\r"
_BLOCK_BYTES = 1 << 20
_SKETCH_SCHEMA = "size long, digest binary, sketch array<long>"


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity criteria and search settings for near-duplicate detection.

    ``threshold`` is the minimum Jaccard similarity between sets of ``shingle_words``-word shingles.
    ``miss_probability`` bounds the false negative rate for pairs exactly at the threshold; the rate
    is far lower for more similar pairs. ``sketch_size`` and ``short_list`` only affect performance.
    """

    threshold: float = 0.85
    shingle_words: int = 5
    sketch_size: int = 128
    miss_probability: float = 1e-9
    short_list: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and sizes must be positive"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def least_estimate(self) -> Fraction:
        """Minimum estimated similarity for a candidate pair, derived from the binomial tail."""
        k, p = self.sketch_size, self.ratio
        cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        min_overlap = next(
            n for n, mass in enumerate(cdf) if mass > self.miss_probability
        )
        return min(Fraction(min_overlap, k), p)


def find_near_duplicate_groups(
    documents: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Group rows of ``doc_id`` and ``text`` into connected components of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's lowest id) and ``kept``
    (whether that is the row's own id). Every row is treated as a document, even if its id is null
    or duplicated; null ids sort last.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle
    yields one shingle. Null, empty and blank texts have no shingles and never match. Empty input
    returns no rows, and cost is linear in text length.
    """
    return _group_documents(documents, rule).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated.
    """
    key = struct(col("doc_id").cast("long"), xxhash64(sanitize_text()).alias("version"))
    duplicates = _group_documents(documents, rule).filter("NOT doc_id <=> component_id")
    duplicates = duplicates.select(struct("doc_id", "version").alias("key")).distinct()
    rows = documents.select(key.alias("key"), struct("*").alias("row"))
    unique_rows = first_per_group(rows, "key", [to_json(col("row").dropFields("text"))])
    return unique_rows.join(duplicates, "key", "anti").select("row.*")


@self_contained
def _group_documents(documents: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Assign component ids. ``version``, the text hash, distinguishes rows that share an id."""
    texts = documents.select(
        col("doc_id").cast("long"),
        xxhash64(sanitize_text()).alias("version"),
        sanitize_text().alias("text"),
    )
    sketches = stage(
        _compute_sketches(texts, rule.shingle_words, rule.sketch_size)
    ).rows
    distinct = first_per_group(
        sketches.filter("size > 0"), "digest", [asc_nulls_last("doc_id")]
    )
    nodes = stage(distinct.withColumn("node", monotonically_increasing_id())).rows
    members = _with_component_labels(
        nodes.select("node", "doc_id", "digest"), _find_components(nodes, texts, rule)
    )
    min_doc_ids = members.groupBy("component").agg(F.min("doc_id").alias("lowest"))
    by_digest = lookup_join(members, min_doc_ids, "component").select(
        "digest", "lowest"
    )
    return lookup_join(sketches, by_digest, "digest", "left").selectExpr(
        "doc_id", "version", "size", "coalesce(lowest, doc_id) AS component_id"
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Return edges from each linked ``node`` (a distinct set) to its component's lowest node."""
    postings = stage(_build_prefix_postings(nodes, rule.least_estimate)).rows
    indexed_nodes = nodes.join(postings.select("node").distinct(), "node").select(
        struct("doc_id", "version").alias("key"), "node", "sketch"
    )
    keyed_texts = texts.select(struct("doc_id", "version").alias("key"), "text")
    indexed_nodes = stage(
        first_per_group(
            lookup_join(keyed_texts, indexed_nodes, "key").drop("key"), "node", ["node"]
        )
    ).rows

    forest = star_forest(_links(_pair_with_hubs(postings), indexed_nodes, rule))
    unresolved = stage(
        _filter_multi_component_postings(_with_component_labels(postings, forest)),
        longest=zeroifnull(F.max("members")),
    )
    if not unresolved.metrics["longest"]:
        return forest

    is_short = col("members") <= rule.short_list
    dense_nodes = (
        unresolved.rows.filter(~is_short)
        .selectExpr("node", "true AS crowded")
        .distinct()
    )
    pairs = _find_cross_component_pairs(
        unresolved.rows.filter(is_short).join(dense_nodes, "node", "left"), rule.ratio
    )
    if unresolved.metrics["longest"] > rule.short_list:
        pairs = pairs.union(
            _link_dense_clusters(
                indexed_nodes.join(dense_nodes, "node", "semi"), forest, rule
            )
        )
    new_edges = stage(_links(pairs, indexed_nodes, rule), links=count("*"))
    return (
        star_forest(union_all([forest, new_edges.rows]))
        if new_edges.metrics["links"]
        else forest
    )


def _link_dense_clusters(
    nodes: DataFrame, forest: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Find the edges that complete these nodes' components, using their full shingle sets.

    A posting's ``reach`` is the maximum size of a set that can match through that posting.
    """
    numerator, denominator = rule.ratio.as_integer_ratio()
    full_sets = stage(
        _compute_sketches(nodes.select("node", "text"), rule.shingle_words, None)
    ).rows
    max_match_size = expr(
        f"remaining * {numerator + denominator} div {numerator} - size"
    )
    postings = stage(
        _build_prefix_postings(full_sets, rule.ratio).withColumn(
            "reach", max_match_size
        )
    ).rows
    size_bounds = postings.groupBy("value").agg(
        expr("min(size) smallest"), expr("max(reach) farthest")
    )
    candidates = lookup_join(
        postings,
        size_bounds,
        "value",
        where=expr("smallest <= reach AND size <= farthest"),
    )
    unresolved = stage(
        _filter_multi_component_postings(_with_component_labels(candidates, forest))
    ).rows
    return find_connecting_edges(full_sets, unresolved, rule.ratio)


def _build_prefix_postings(
    sketches: DataFrame, min_overlap_ratio: Fraction
) -> DataFrame:
    """Build prefix-filter postings for sketches that overlap by at least ``min_overlap_ratio``.

    All sketches use the same global ordering, rarest value first, so boilerplate sorts last and is
    rarely indexed. ``remaining`` counts a sketch's values from the indexed value onwards.
    """
    values = sketches.selectExpr(
        "node", "size", "size(sketch) AS retained", "explode(sketch) AS value"
    )
    shared_values = (
        values.groupBy("value").agg(count("*").alias("holders")).filter("holders > 1")
    )
    node_window = Window.partitionBy("node")
    frequency_window = node_window.orderBy(desc("holders"), "value")
    return (
        lookup_join(values, shared_values, "value")
        .withColumn("remaining", row_number().over(frequency_window).cast("long"))
        .withColumn("typicality", F.sum("holders").over(node_window) / col("retained"))
        .filter(
            f"remaining * {min_overlap_ratio.denominator} >= retained * {min_overlap_ratio.numerator}L"
        )
        .select("value", "node", "size", "remaining", "typicality")
    )


def _pair_with_hubs(postings: DataFrame) -> DataFrame:
    hubs = postings.groupBy("value").agg(
        expr("max(struct(typicality, node)).node AS dst")
    )
    return (
        lookup_join(postings, hubs, "value")
        .selectExpr("node AS src", "dst")
        .filter("src != dst")
    )


def _with_component_labels(rows: DataFrame, forest: DataFrame) -> DataFrame:
    labelled = rows.join(
        forest.selectExpr("src AS node", "dst AS component"), "node", "left"
    )
    return labelled.withColumn("component", coalesce("component", "node"))


def _filter_multi_component_postings(postings: DataFrame) -> DataFrame:
    """Keep posting lists that span multiple components, adding the list length as ``members``."""
    list_stats = postings.groupBy("value").agg(
        count("*").alias("members"), expr("min(component) < max(component) AS is_mixed")
    )
    return lookup_join(
        postings, list_stats.filter("is_mixed").drop("is_mixed"), "value"
    )


def _find_cross_component_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair nodes from different components in short posting lists, unless both are ``crowded``."""
    members = postings.select("value", struct("node", "size", "component", "crowded"))
    numerator, denominator = threshold.as_integer_ratio()
    is_candidate = f"""
        a.component < b.component AND (a.crowded AND b.crowded) IS NULL
        AND least(a.size, b.size) * {denominator} >= greatest(a.size, b.size) * {numerator}"""
    pairs = lookup_join(members.toDF("value", "a"), members.toDF("value", "b"), "value")
    return pairs.filter(is_candidate).selectExpr("a.node AS src", "b.node AS dst")


def _links(pairs: DataFrame, nodes: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Filter pairs by their union sketch's Jaccard estimate, then verify the exact similarity."""

    def join_endpoints(rows: DataFrame, column: str) -> DataFrame:
        for endpoint in ("src", "dst"):
            rows = lookup_join(
                rows,
                nodes.selectExpr(f"node AS {endpoint}", f"{column} AS of_{endpoint}"),
                endpoint,
            )
        return rows

    union_sketch = F.slice(
        sort_array(array_union("of_src", "of_dst")), 1, rule.sketch_size
    )
    overlap = size(array_intersect(array_intersect("of_src", "of_dst"), union_sketch))
    numerator, denominator = rule.least_estimate.as_integer_ratio()
    candidates = join_endpoints(pairs.distinct(), "sketch").filter(
        overlap * denominator >= size(union_sketch) * numerator
    )
    with_texts = join_endpoints(candidates.select("src", "dst"), "text")
    return with_texts.filter(_meets_jaccard_threshold("of_src", "of_dst", rule)).select(
        "src", "dst"
    )


def _meets_jaccard_threshold(
    first: str, second: str, rule: NearDuplicateConfig
) -> Column:
    """Check whether two texts meet the Jaccard threshold, comparing shingles instead of hashes."""
    width, (numerator, denominator) = rule.shingle_words, rule.ratio.as_integer_ratio()

    @arrow_udf("boolean")
    def is_near_duplicate(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        @lru_cache(maxsize=16)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(*(words[offset:] for offset in range(min(width, len(words)))))
            )

        def meets_threshold(left: set, right: set) -> bool:
            overlap = len(left & right)
            return (
                overlap * denominator >= (len(left) + len(right) - overlap) * numerator
            )

        set_pairs = (
            (get_shingles(a.as_py()), get_shingles(b.as_py()))
            for a, b in zip(left_texts, right_texts)
        )
        return pa.array([meets_threshold(*pair) for pair in set_pairs], pa.bool_())

    return is_near_duplicate(col(first).cast("binary"), col(second).cast("binary"))


def _compute_sketches(rows: DataFrame, width: int, retained: int | None) -> DataFrame:
    """Replace ``text`` with the ``size``, ``digest`` and ``sketch`` of its shingle set.

    If ``retained`` is ``None``, the sketch keeps all hashes.
    """
    schema = f"{rows.drop('text').schema.toDDL()}, {_SKETCH_SCHEMA}"
    return rows.mapInArrow(partial(_sketch_blocks, width, retained), schema)


def _sketch_blocks(
    width: int, retained: int | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in arrays.split_text_batches(batches, _BLOCK_BYTES):
        shingle_sets = list(_iter_shingle_hashes(arrays.Texts.of(block["text"]), width))
        sketches = [hashes[:retained] for hashes in shingle_sets]
        offsets = arrays.lengths_to_offsets([len(sketch) for sketch in sketches])
        yield (
            block.drop_columns("text")
            .append_column("size", pa.array(map(len, shingle_sets), pa.int64()))
            .append_column(
                "digest", pa.array(map(xxh3_128_digest, shingle_sets), pa.binary())
            )
            .append_column(
                "sketch", arrays.to_list_array(offsets, np.concatenate(sketches))
            )
        )


def _iter_shingle_hashes(texts: arrays.Texts, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct 64-bit shingle hashes of each text in ascending order."""
    words, bounds = texts.words(_WHITE_SPACE)
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    word_hashes = vocab_hashes[words.indices.to_numpy()]
    word_counts = np.diff(bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    starts = arrays.ranges(bounds[:-1], shingle_counts)
    available_words = np.repeat(word_counts, shingle_counts)
    shingle_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        next_word_hashes = word_hashes.take(starts + offset, mode="clip") * (
            offset < available_words
        )
        shingle_hashes = arrays.mix64(shingle_hashes + next_word_hashes)
    for start, end in pairwise(arrays.lengths_to_offsets(shingle_counts)):
        sorted_hashes = np.sort(shingle_hashes[start:end].view(np.int64))
        yield sorted_hashes[arrays.changes(sorted_hashes)]
