"""Pack tokenized documents into fixed-length training sequences, splitting only oversized ones.

``tokenize_and_chunk`` produces chunks, ``pack`` assigns each a sequence and offset, and
``assemble_sequences`` concatenates the token IDs of each sequence. The search uses only lengths, so
token IDs are shuffled at most once. ``packing_quality`` bounds a result's optimality gap.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from forgelens.llm import arrays
from forgelens.llm.bin_completion import complete_bins, lower_bound
from forgelens.llm.frames import (
    group_by_partition_id,
    stage,
    sanitize_text,
    with_lookup_columns,
)
from forgelens.llm.tokens import load_encoder

SEQUENCE_LENGTH = 2048
PIECES_PER_SEARCH = 16_384
STEPS_PER_PIECE = 30

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BLOCK_BYTES = 2 << 20
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


@dataclass(frozen=True)
class PackingQuality:
    """Packing metrics: the number of ``sequences`` and of unused token positions (``padding``).

    No packing of the same chunks, however bucketed, has fewer sequences than ``lower_bound``.
    """

    sequences: int
    lower_bound: int
    padding: int

    @property
    def gap(self) -> int:
        """The most sequences that more steps or larger buckets could save. 0 proves optimality."""
        return self.sequences - self.lower_bound


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str | PathLike,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into chunks of up to ``capacity`` tokens.

    Only a document's first chunk may be short. Returns ``doc_id``, ``piece`` (0-based chunk index),
    ``start`` (token offset in the document), ``length`` and ``token_ids`` (little-endian uint32).
    Every row is treated as a document, even if its ID is null or duplicated. A null or empty text
    yields only ``end_id``. The vocabulary file is read on the driver and broadcast.
    """
    sc = documents.sparkSession.sparkContext
    vocabulary = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        partial(_chunk_batches, vocabulary, capacity, end_id), _PIECE_SCHEMA
    )


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_search: int = PIECES_PER_SEARCH,
    steps_per_piece: float = STEPS_PER_PIECE,
) -> DataFrame:
    """Bin-pack chunks by ``length``, adding ``sequence_id`` and a contiguous ``offset`` to each.

    Chunks are hashed evenly, regardless of ID or length, into buckets of about
    ``pieces_per_search``, and each bucket is packed by bin completion. Rounding up per bucket costs
    about one sequence in several thousand. ``steps_per_piece`` limits only the search effort: every
    chunk is assigned, and the result is at least as good as best-fit decreasing. With ``math.inf``
    every bucket is packed optimally, which can take exponential time.

    Chunks of equal length are interchangeable, so their assignment depends on the input's
    partitioning and order. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    Empty input produces no sequences.
    """
    # Each chunk starts with a unique sequence ID, which is the join key for its assignment.
    staged = stage(
        chunks.withColumn("sequence_id", monotonically_increasing_id()),
        pieces=F.count("*"),
        fitting=count_if(col("length").between(1, capacity)),
    )
    num_chunks = staged.metrics["pieces"]
    if staged.metrics["fitting"] != num_chunks:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        return _place(
            bucket, capacity, steps_per_piece * max(len(bucket), pieces_per_search)
        )

    num_buckets = max(1, -(-num_chunks // pieces_per_search))
    bucket_id = pmod(xxhash64("sequence_id"), lit(num_buckets)).cast("int")
    lengths = staged.rows.select(
        col("sequence_id").alias("key"), "length", bucket_id.alias("lot")
    )
    assignments = group_by_partition_id(lengths, "lot", num_buckets).applyInArrow(
        pack_bucket, "key long, sequence_id long, offset long"
    )
    return with_lookup_columns(
        staged.rows,
        col("sequence_id"),
        assignments,
        lambda assignment: {
            "sequence_id": assignment["sequence_id"],
            "offset": assignment["offset"],
        },
    )


def packing_quality(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> PackingQuality:
    """Evaluate a ``pack`` result from its length histogram, which has at most ``capacity`` rows.

    All metrics are 0 for empty input.
    """
    start_count = count_if(col("offset") == 0)
    histogram = packed.groupBy("length").agg(F.count("*"), start_count).collect()
    counts = {length: count for length, count, _ in histogram}
    num_sequences = sum(num_starts for _, _, num_starts in histogram)
    num_tokens = sum(length * count for length, count in counts.items())
    return PackingQuality(
        num_sequences,
        lower_bound(counts, capacity),
        num_sequences * capacity - num_tokens,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``token_ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
        )
    )


def _chunk_batches(
    vocabulary: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode, end_token = None, np.array([end_id], _TOKEN_ID_DTYPE)
    for block in arrays.split_text_batches(batches, _BLOCK_BYTES):
        encode = encode or load_encoder(vocabulary.value)
        encoded = [encode(text) for text in block["text"].to_pylist()]
        token_ids = np.concatenate(
            [part for tokens in encoded for part in (tokens, end_token)],
            dtype=_TOKEN_ID_DTYPE,
        )
        doc_lengths = np.array([len(tokens) + 1 for tokens in encoded])
        chunk_counts = -(-doc_lengths // capacity)
        rows = arrays.owners(chunk_counts)
        chunk_indices = arrays.ranges(0, chunk_counts)
        ends = doc_lengths[rows] - (chunk_counts[rows] - 1 - chunk_indices) * capacity
        lengths = np.minimum(ends, capacity)
        chunk_bytes = arrays.Texts(
            token_ids.view(np.uint8),
            arrays.lengths_to_offsets(lengths * _TOKEN_ID_DTYPE.itemsize),
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(rows),
                "piece": chunk_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "token_ids": chunk_bytes.to_arrow(),
            }
        )


def _place(bucket: pa.Table, capacity: int, max_steps: float) -> pa.Table:
    """Pack one bucket. Each sequence uses the key of its first chunk as its ID."""
    bucket = bucket.sort_by([("length", "ascending"), ("key", "ascending")])
    bins = complete_bins(bucket["length"].to_pylist(), capacity, max_steps)
    lengths = np.array([size for bin_sizes in bins for size in bin_sizes])
    keys = np.empty(len(lengths), np.int64)
    keys[np.argsort(lengths, kind="stable")] = bucket["key"].to_numpy()
    chunk_counts = np.array([len(bin_sizes) for bin_sizes in bins])
    bin_starts = np.repeat(arrays.lengths_to_offsets(chunk_counts)[:-1], chunk_counts)
    offsets = arrays.lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "key": keys,
            "sequence_id": keys[bin_starts],
            "offset": offsets - offsets[bin_starts],
        }
    )
