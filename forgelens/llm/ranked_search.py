"""Exact BM25 ranking of a corpus for many queries, using integer scores.

A document is a sparse vector of *impacts* (saturated term frequencies) and a query is a vector of
term weights, so a score is an inner product. The index is partitioned by document: each row of its
table is a *segment* of a few megabytes with its own ball tree (``ball_tree``). Postings are never
shuffled, and posting lists are bounded by the segment size, even for very common terms.

Segments are searched in *waves*, each eight times as large as the last. A query's current k-th best
result is the pruning threshold for the next wave, so its tasks prune early and return few rows.

Only A-Z is lowercased. A term is a run of ASCII letters, digits and non-ASCII characters.
"""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)

from forgelens.llm import arrays
from forgelens.llm.ball_tree import BallTree, TopKResults, SparseRows
from forgelens.llm.frames import lower_ascii, stage, sanitize_text
from forgelens.operators.frames import create_literal_df, union_all
from forgelens.operators.joins import lookup_join
from forgelens.operators.ranking import top_n_per_group
from forgelens.session import recommended

SEGMENT_BYTES = 4 << 20
LEAF_SIZE = 48
QUERY_BLOCK_ENTRIES = 1 << 21

_TERM_COUNT_BLOCK_BYTES = 1 << 19
_PROBE_BATCH_SIZE = 1 << 15
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, radii array<double>, "
    "terms array<string>, holders array<int>, places binary, impacts binary"
)
_HIT_SCHEMA = "query long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters as integers: k1 in tenths and b in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie from 0 to 100 percent"
            )

    def impacts(
        self, term_freqs: SparseRows, num_docs: int, total_terms: int
    ) -> SparseRows:
        """Convert term frequencies to BM25 impacts in millionths, given the corpus totals."""
        doc_lengths = np.add.reduceat(
            term_freqs.values, term_freqs.bounds[:-1]
        ).tolist()
        norms = [
            100 - self.b_percent + self.b_percent * n * num_docs // total_terms
            for n in doc_lengths
        ]
        damping = self.k1_tenths * np.repeat(norms, term_freqs.lengths)
        impacts = 10**9 * term_freqs.values // (1000 * term_freqs.values + damping)
        return SparseRows(term_freqs.bounds, term_freqs.columns, impacts)


@dataclass(frozen=True)
class RankedIndex:
    """A BM25 index. ``segments`` is a plain DataFrame that can be saved for later queries."""

    segments: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        weighting: Bm25 = Bm25(),
        segment_bytes: int = SEGMENT_BYTES,
        leaf_size: int = LEAF_SIZE,
    ) -> "RankedIndex":
        """Index ``doc_id`` and ``text`` in two scans. The size arguments only affect performance.

        Rows with no terms (including null and empty texts) or a null id are excluded from the index
        and its statistics. Rows are not deduplicated. A very long text gets its own segment, at a
        cost linear in its length.
        """
        if leaf_size < 2:
            raise ValueError("leaf_size must be at least 2")
        texts = documents.select(
            col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        texts = texts.filter(
            col("doc_id").isNotNull() & col("text").rlike(_TERM_PATTERN)
        )
        partial_counts = texts.select("text").mapInArrow(
            _count_terms, "documents long, terms long"
        )
        # Each file belongs to a single wave, so other waves can skip it using file statistics.
        partition_num = spark_partition_id() + 1
        wave = floor(bit_count(partition_num.bitwiseAND(-partition_num) - 1) / 3)
        with _limit_batch_size(documents.sparkSession, segment_bytes):
            corpus = tuple(partial_counts.groupBy().sum().first())
            build_trees = partial(
                _build_ball_trees, weighting, corpus, segment_bytes, leaf_size
            )
            return cls(
                stage(
                    texts.mapInArrow(build_trees, _SEGMENT_SCHEMA).withColumn(
                        "wave", wave
                    )
                ).rows
            )

    def search(
        self, items: DataFrame, k: int, block_entries: int = QUERY_BLOCK_ENTRIES
    ) -> DataFrame:
        """Find the top ``k`` documents with positive scores for each ``item_id`` and ``text``.

        Returns ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Ties are broken by
        ascending id. Each item's terms are deduplicated, and rows with the same ``item_id``,
        including null, form one item. Items with no indexed terms, or an empty index, yield no rows.

        Items are broadcast in blocks of about ``block_entries`` terms and results, and the index is
        read once per block.
        """
        if k < 1:
            raise ValueError("k must be positive")
        num_docs, waves = self.segments.agg(
            F.sum(size("doc_ids")), collect_set("wave")
        ).first()
        queries = stage(
            self._queries(items, num_docs or 0), entries=F.sum(size("terms") + k)
        )
        num_blocks = (queries.metrics["entries"] or 0) // block_entries + 1
        block_id = pmod(xxhash64("query"), lit(num_blocks))
        results = union_all(
            self._search_block(
                queries.rows.filter(block_id == i), k, sorted(waves, reverse=True)
            )
            for i in range(num_blocks)
        )
        return results.join(queries.rows, "query").select(
            "item_id", "rank", "doc_id", "score"
        )

    def _queries(self, items: DataFrame, num_docs: int) -> DataFrame:
        """Return each item's indexed ``terms`` with their IDF weights in thousandths."""
        terms = regexp_extract_all(lower_ascii(sanitize_text()), lit(_TERM_PATTERN), 0)
        query_terms = stage(
            items.select("item_id", explode(terms).alias("term")).distinct()
        ).rows
        doc_freqs = self.segments.selectExpr(
            "inline(arrays_zip(terms, holders)) AS (term, holders)"
        )
        idf_ratio = lit(2.0 * num_docs + 2) / (2 * F.sum("holders") + 1)
        weights = (
            doc_freqs.join(query_terms.select("term").distinct(), "term", "semi")
            .groupBy("term")
            .agg(floor(1000 * ln(idf_ratio)).alias("weight"))
            .filter("weight > 0")
        )
        return (
            lookup_join(query_terms, weights, "term")
            .groupBy("item_id")
            .agg(collect_list(struct("term", "weight")).alias("terms"))
            .withColumn("query", monotonically_increasing_id())
        )

    def _search_block(self, queries: DataFrame, k: int, waves: list[int]) -> DataFrame:
        spark = queries.sparkSession
        top_k = create_literal_df(spark, [], f"{_HIT_SCHEMA}, rank int")
        for wave in waves:
            with_thresholds = queries.join(
                top_k.filter(col("rank") == k), "query", "left"
            )
            block = with_thresholds.select(
                "query", "terms", "score", "doc_id"
            ).toArrow()
            broadcast_block = spark.sparkContext.broadcast(block)
            segments = self.segments.filter(col("wave") == wave)
            hits = segments.mapInArrow(
                partial(_search_trees, broadcast_block, k), _HIT_SCHEMA
            )
            candidates = union_all([top_k.drop("rank"), hits])
            ranked = top_n_per_group(
                candidates, "query", [desc("score"), "doc_id"], k, "rank"
            )
            with _limit_batch_size(spark, SEGMENT_BYTES):
                top_k = stage(ranked).rows
            broadcast_block.destroy()
        return top_k


def _limit_batch_size(
    spark: SparkSession, segment_bytes: int
) -> AbstractContextManager:
    """Limit Arrow batches to about one segment. A batch's last row may exceed the limit."""
    limit = max(segment_bytes * 7 // 8, 1)
    return recommended(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(limit)}
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in arrays.split_text_batches(batches, _TERM_COUNT_BLOCK_BYTES):
        num_terms = arrays.Texts.of(block["text"]).word_counts(_SEPARATORS).sum()
        yield pa.record_batch({"documents": [len(block)], "terms": [num_terms]})


def _build_ball_trees(
    weighting: Bm25,
    corpus: tuple[int, int],
    segment_bytes: int,
    leaf_size: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in arrays.split_text_batches(batches, segment_bytes):
        words, bounds = arrays.Texts.of(block["text"]).words(_SEPARATORS)
        doc_term_keys = np.sort(
            arrays.owners(np.diff(bounds)) << 32 | words.indices.to_numpy()
        )
        run_starts, counts = arrays.runs(doc_term_keys)
        term_freqs = SparseRows(
            np.searchsorted(run_starts, bounds),
            doc_term_keys[run_starts] & 0xFFFFFFFF,
            counts,
        )
        vectors = weighting.impacts(term_freqs, *corpus)
        tree = BallTree.build(block["doc_id"].to_numpy(), vectors, leaf_size)
        list_columns = {
            "doc_ids": tree.ids,
            "radii": tree.radii,
            "terms": words.dictionary.cast(pa.string()),
            "holders": tree.postings.lengths.astype(np.int32),
        }
        binary_columns = {
            "places": tree.postings.columns.astype(_doc_index_dtype(len(block))),
            "impacts": tree.postings.values.astype("<i4"),
        }
        yield pa.record_batch(
            {
                name: arrays.to_list_array([0, len(values)], values)
                for name, values in list_columns.items()
            }
            | {
                name: pa.array([values.tobytes()])
                for name, values in binary_columns.items()
            }
        )


def _doc_index_dtype(num_docs: int) -> str:
    return "<u2" if num_docs <= 1 << 16 else "<u4"


def _load_ball_tree(segment: pa.StructScalar) -> BallTree:
    ids, radii, doc_freqs = (
        segment[c].values.to_numpy() for c in ("doc_ids", "radii", "holders")
    )
    doc_indices = np.frombuffer(
        segment["places"].as_buffer(), _doc_index_dtype(len(ids))
    )
    impacts = np.frombuffer(segment["impacts"].as_buffer(), "<i4")
    return BallTree(
        ids,
        radii,
        SparseRows(arrays.lengths_to_offsets(doc_freqs), doc_indices, impacts),
    )


def _search_trees(
    block: Broadcast, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each segment's tree, pruning with the running top-k from earlier segments."""
    query_ids, query_terms, threshold_scores, threshold_ids = (
        c.combine_chunks() for c in block.value.columns
    )
    terms = query_terms.flatten().field("term").dictionary_encode()
    weights = query_terms.flatten().field("weight").to_numpy()
    bounds = arrays.lengths_to_offsets(query_terms.value_lengths().to_numpy())
    thresholds = threshold_scores.fill_null(0), threshold_ids.fill_null(
        np.iinfo(np.int64).min
    )
    top_k = TopKResults(k, *(threshold.to_numpy() for threshold in thresholds))

    for segment in (row for batch in batches for row in batch.to_struct_array()):
        tree = _load_ball_tree(segment)
        local_term_ids = pc.index_in(
            terms.dictionary, segment["terms"].values
        ).fill_null(-1)
        columns = local_term_ids.take(terms.indices).to_numpy()
        matched = np.flatnonzero(columns >= 0)
        vectors = SparseRows(
            np.searchsorted(matched, bounds), columns[matched], weights[matched]
        )
        for query_slice in arrays.iter_weighted_slices(
            vectors.lengths, _PROBE_BATCH_SIZE
        ):
            query_indices = np.arange(query_slice.start, query_slice.stop)
            tree.search(vectors.take(query_indices), query_indices, top_k)
    query_indices, doc_ids, scores = top_k.results()
    yield pa.record_batch(
        {"query": query_ids.take(query_indices), "doc_id": doc_ids, "score": scores}
    )
