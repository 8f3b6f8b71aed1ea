"""Exact substring deduplication: remove passages seen in an earlier document (Lee et al., 2022).

A *window* is any ``min_bytes`` consecutive bytes of a document. Identical windows are adjacent in a
suffix array, but a single task cannot sort the suffixes of a whole corpus. The array is therefore
partitioned by content, so that identical windows always land in the same partition:

1. A window's *anchor* (minimizer) is the minimum hash of its shorter substrings. Consecutive
   windows with the same anchor form a *chunk*, also called a piece. Anchors are shuffled without
   their content to find those shared by different texts.
2. Chunks with shared anchors are extracted from each text's earliest document and partitioned by
   anchor into groups of bounded size.
3. The suffixes of each group's distinct chunks are sorted column by column (``columnwise_bwt``).
   Common prefixes identify identical windows, and thus the earliest document for each window. The
   window is then removed from all later documents.

Boilerplate would skew the groups. To prevent this, very frequent chunks are deduplicated early, and
the chunks of a hot anchor are repartitioned by where they diverge from a pivot chunk, as in
quicksort.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count_if,
    lit,
    min_by,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from forgelens.llm import arrays
from forgelens.llm.columnwise_bwt import MAX_DEPTH, sort_suffixes
from forgelens.llm.frames import (
    group_by_partition_id,
    stage,
    sanitize_text,
    with_derived_columns,
    with_lookup_columns,
)
from forgelens.operators.frames import union_all
from forgelens.operators.joins import lookup_join
from forgelens.workspace import intermediate_folder

MIN_BYTES = 50
TEXT_BYTES_PER_TASK = 12 << 20
CHUNKS_PER_GROUP = 100_000
SKEWED_ANCHOR_CHUNKS = 4_096

_CACHE_BYTES = 1 << 15
_CHUNKING_BLOCK_BYTES = 4 << 20
# Deduplicate a chunk map-side when a batch has more than this many copies of it.
_COMBINE_THRESHOLD = 16
# Prefix for a dictionary-encoded anchor id. This byte never occurs in valid UTF-8.
_NUMBER_MARKER = 0xFE
# `version` is the hash of the text, which also distinguishes rows that share an id.
_DOC_VERSION_KEY = ["doc_id", "version"]
# Each row is either a candidate chunk or, if its content is null, a span to remove.
_SPAN_SCHEMA = (
    "doc_id long, version long, start int, end int, anchor long, content binary"
)


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    chunks_per_group: int = CHUNKS_PER_GROUP,
    skewed_anchor_chunks: int = SKEWED_ANCHOR_CHUNKS,
) -> DataFrame:
    """Remove from ``text`` every window that also occurs in a document with a lower ``doc_id``.

    Adds ``removed``, the merged removed spans as ``start`` and ``end`` byte offsets, and ``kept``,
    the remaining bytes. ``kept`` is binary because a span may split a multi-byte character. Windows
    are matched against the original input and never cross documents. Repeats within a window's
    earliest document are retained.

    Null texts are treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. Empty input returns no rows, and the cost of
    a very long text is linear in its length. The last two arguments only affect partitioning.
    """
    if not 8 <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be from 8 to {MAX_DEPTH}")
    doc_id = col("doc_id").cast("long")
    text = sanitize_text().alias("text")
    digest = unhex(sha2(sanitize_text(), 256))
    version = xxhash64(sanitize_text()).alias("version")
    texts = documents.filter(doc_id.isNotNull()).select(doc_id, version, text)
    first_docs = stage(
        texts.groupBy(
            digest.alias("key"), "version", octet_length("text").alias("size")
        )
        .agg(F.min("doc_id").alias("doc_id"))
        .filter(col("size") >= min_bytes),
        size=zeroifnull(F.sum("size")),
    )
    starts = _find_shared_chunk_starts(
        texts, min_bytes, first_docs.metrics["size"] // TEXT_BYTES_PER_TASK + 1
    )
    with stage(
        starts.join(first_docs.rows.select(*_DOC_VERSION_KEY), "version")
    ) as chunk_starts:
        candidate_docs = lookup_join(texts, chunk_starts.rows, _DOC_VERSION_KEY)
        extracted = stage(
            candidate_docs.mapInArrow(partial(_extract_chunks, min_bytes), _SPAN_SCHEMA)
        )
    with extracted:
        spans = _disperse_crowds(extracted.rows, min_bytes, skewed_anchor_chunks)
        chunks = spans.filter("anchor IS NOT NULL")
        duplicate_spans = _find_duplicate_spans(chunks, min_bytes, chunks_per_group)
        removals = stage(
            union_all([spans.filter("anchor IS NULL"), duplicate_spans])
            .groupBy(*_DOC_VERSION_KEY)
            .agg(collect_list(struct("start", "end")).alias("spans"))
            .join(first_docs.rows, _DOC_VERSION_KEY, "right")
        )

    @arrow_udf("removed array<struct<start: int, end: int>>, kept binary")
    def remove_spans_udf(contents: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_spans(arrays.Texts.of(contents), spans)

    def get_removal_spans(first_doc: Column) -> dict[str, Column]:
        full_span = array(struct(lit(0).alias("start"), first_doc["size"].alias("end")))
        first_doc_spans = when(doc_id == first_doc["doc_id"], first_doc["spans"])
        return {
            "removed": first_doc_spans.when(doc_id > first_doc["doc_id"], full_span)
        }

    return with_derived_columns(
        with_lookup_columns(documents, digest, removals.rows, get_removal_spans),
        remove_spans_udf(sanitize_text(), "removed"),
        lambda result: {"removed": result["removed"], "kept": result["kept"]},
    )


def _find_shared_chunk_starts(
    texts: DataFrame, min_bytes: int, buckets: int
) -> DataFrame:
    """Return, per ``version``, the ``starts`` of chunks that share an anchor with another text."""

    def filter_shared(bucket: pa.Table) -> pa.Table:
        occurrences = (
            arrays.Texts.of(bucket["sightings"]).data.view(np.int64).reshape(-1, 3)
        )
        anchors, versions, tagged_starts = occurrences.T
        is_shared = _flag_shared_anchors(anchors, versions)[0] | (
            tagged_starts & 1 == 1
        )
        starts = (tagged_starts[is_shared] >> 1).astype(np.int32)
        return pa.table({"version": versions[is_shared], "start": starts})

    bucket_anchors = partial(_bucket_anchors, min_bytes, buckets)
    packed = texts.drop("doc_id").mapInArrow(
        bucket_anchors, "bucket int, sightings binary"
    )
    return (
        group_by_partition_id(packed, "bucket", buckets)
        .applyInArrow(filter_shared, "version long, start int")
        .groupBy("version")
        .agg(collect_set("start").alias("starts"))
    )


def _bucket_anchors(
    min_bytes: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack the anchor, version and start of each block's chunks into one row per bucket.

    An anchor found in several texts of a block is tagged as shared in the start's lowest bit. One
    occurrence goes to the anchor's bucket and the rest are salted to avoid skew from boilerplate.
    """
    for block in arrays.split_text_batches(batches, TEXT_BYTES_PER_TASK):
        texts = block["text"].dictionary_encode()
        versions = np.empty(len(texts.dictionary), np.int64)
        versions[texts.indices.to_numpy()] = block["version"].to_numpy()
        anchors, rows, starts, _ = _pieces(arrays.Texts.of(texts.dictionary), min_bytes)
        is_shared, is_first = _flag_shared_anchors(anchors, rows)
        tagged_starts = starts.astype(np.int64) << 1 | is_shared
        occurrences = np.column_stack(
            [anchors.view(np.int64), versions[rows], tagged_starts]
        )

        salted_indices = np.flatnonzero(is_shared & ~is_first)
        anchors[salted_indices] += salted_indices.astype(np.uint64)
        bucket_ids = (anchors % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
        counts = np.bincount(bucket_ids)
        used_buckets = np.flatnonzero(counts).astype(np.int32)
        occurrences = occurrences.take(np.argsort(bucket_ids, kind="stable"), axis=0)
        packed = arrays.Texts(
            occurrences.ravel().view(np.uint8),
            arrays.lengths_to_offsets(counts[used_buckets] * 24),
        )
        yield pa.record_batch({"bucket": used_buckets, "sightings": packed.to_arrow()})


def _flag_shared_anchors(
    anchors: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for chunks whose anchor occurs in several texts, and for one chunk per anchor.

    ``holders`` identifies the text that each chunk belongs to.
    """
    order = np.argsort(np.ascontiguousarray(anchors))
    is_group_start = arrays.changes(anchors[order])
    groups = np.cumsum(is_group_start) - 1
    repeats = np.flatnonzero(~is_group_start)
    is_shared_group, is_shared = np.zeros((2, len(order)), bool)
    is_shared_group[
        groups[repeats[holders[order[repeats]] != holders[order[repeats - 1]]]]
    ] = True
    is_shared[order[is_shared_group[groups]]] = True
    is_first = np.ones(len(order), bool)
    is_first[order[repeats]] = False
    return is_shared, is_first


def _pieces(texts: arrays.Texts, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Return each chunk's anchor, text index, start and end. Each window is in exactly one chunk."""
    anchor_bytes = _anchor_bytes(min_bytes)
    max_windows = min_bytes - anchor_bytes + 1
    run_starts, anchors = _anchor_runs(texts.data, min_bytes, anchor_bytes)
    starts = np.sort(np.concatenate([run_starts, texts.bounds[:-1]]), kind="stable")
    rows = np.searchsorted(texts.bounds[:-1], starts, "right") - 1
    remaining_windows = texts.bounds[rows + 1] - min_bytes + 1 - starts
    counts = np.clip(remaining_windows, 0, np.diff(starts, append=len(texts.data)))

    # Periodic text never changes anchor, so split long runs at the normal maximum chunk length.
    chunks_per_run = -(-counts // max_windows)
    runs = arrays.owners(chunks_per_run)
    run_offsets = arrays.ranges(0, chunks_per_run) * max_windows
    rows = rows[runs]
    starts = starts[runs] + run_offsets
    offsets = starts - texts.bounds[rows]
    ends = offsets + np.minimum(counts[runs] - run_offsets, max_windows) + min_bytes - 1
    anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
    return anchors, rows, offsets.astype(np.int32), ends.astype(np.int32)


def _anchor_runs(
    data: np.ndarray, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the start offset and anchor of each run of windows with the same anchor."""
    block_runs = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    for start in range(0, len(data) - min_bytes + 1, _CACHE_BYTES):
        hashes = _substring_hashes(
            data[start : start + _CACHE_BYTES + min_bytes - 1], anchor_bytes
        )
        min_hashes = _sliding_minima(hashes, min_bytes - anchor_bytes + 1)
        run_starts = np.flatnonzero(arrays.changes(min_hashes))
        block_runs.append((start + run_starts, min_hashes[run_starts]))
    offsets, anchors = map(np.concatenate, zip(*block_runs, strict=True))
    is_change = arrays.changes(anchors)
    return offsets[is_change], anchors[is_change]


def _anchor_bytes(min_bytes: int) -> int:
    return 8 * max(1, min_bytes // 16)


def _substrings(pieces: arrays.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk index and buffer offset of every substring of ``size`` bytes."""
    counts = pieces.lengths - size + 1
    return arrays.owners(counts), arrays.ranges(pieces.bounds[:-1], counts)


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes starting at each offset. ``width`` must be a multiple of 8."""
    ngram_hashes = arrays.mix64(arrays.pack_byte_ngrams(data, 8)[7:])
    hashes = ngram_hashes[width - 8 :].copy()
    for offset in range(0, width - 8, 8):
        hashes *= arrays.GOLDEN_RATIO_64
        hashes += ngram_hashes[offset : offset + len(hashes)]
    return hashes


def _sliding_minima(values: np.ndarray, count: int) -> np.ndarray:
    covered = 1
    while step := min(covered, count - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_chunks(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in arrays.split_text_batches(batches, _CHUNKING_BLOCK_BYTES):
        texts = arrays.Texts.of(block["text"])
        shared_starts = block["starts"]
        shared_rows = arrays.owners(shared_starts.value_lengths().to_numpy())
        is_shared_start = np.zeros(len(texts.data) + 1, bool)
        is_shared_start.put(
            texts.bounds[shared_rows] + shared_starts.flatten().to_numpy(),
            True,
            mode="clip",
        )
        anchors, rows, starts, ends = _pieces(texts, min_bytes)
        mask = is_shared_start[texts.bounds[rows] + starts]
        anchors = anchors[mask]
        rows = rows[mask]
        starts = starts[mask]
        ends = ends[mask]
        contents = texts.excerpts(texts.bounds[rows] + starts, ends - starts)
        chunks = _build_span_batch(
            block, rows, starts, ends, anchors.view(np.int64), contents.to_arrow()
        )
        yield from _deduplicate_chunk_batch(chunks, _COMBINE_THRESHOLD)


def _build_span_batch(
    source: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    anchors: np.ndarray | None = None,
    contents: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build chunks for the given rows of ``source``, or removal spans if ``contents`` is omitted."""
    return pa.record_batch(
        {
            "doc_id": source["doc_id"].take(rows),
            "version": source["version"].take(rows),
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            "anchor": pa.nulls(len(rows), pa.int64()) if anchors is None else anchors,
            "content": (
                pa.nulls(len(rows), pa.binary()) if contents is None else contents
            ),
        }
    )


def _group_by_content(pieces: pa.RecordBatch) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded contents and the minimum ``doc_id`` per distinct value."""
    encoded = pieces["content"].dictionary_encode()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, encoded.indices.to_numpy(), pieces["doc_id"].to_numpy())
    return encoded, min_doc_ids


def _deduplicate_chunk_batch(
    pieces: pa.RecordBatch, limit: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Deduplicate chunks that occur more than ``limit`` times, keeping the earliest document's.

    Returns the remaining chunks and the removal spans for the duplicates.
    """
    doc_ids, versions, starts, ends = (
        column.to_numpy() for column in pieces.columns[:4]
    )
    encoded, min_doc_ids = _group_by_content(pieces)
    content_ids = encoded.indices.to_numpy()
    is_duplicate = (doc_ids > min_doc_ids[content_ids]) & (
        np.bincount(content_ids) > limit
    )[content_ids]
    is_doc_start = arrays.changes(doc_ids) | arrays.changes(versions)
    rows = np.flatnonzero(is_doc_start)[np.cumsum(is_doc_start) - 1]
    merged_spans = arrays.merge_spans(
        rows[is_duplicate], starts[is_duplicate], ends[is_duplicate]
    )
    removals = _build_span_batch(pieces, *merged_spans)
    return (
        pieces.filter(~is_duplicate)
        .select(removals.schema.names)
        .cast(removals.schema),
        removals,
    )


def _disperse_crowds(spans: DataFrame, min_bytes: int, limit: int) -> DataFrame:
    """Split skewed anchors iteratively until none has more than ``limit`` distinct chunks."""
    result_dfs = []
    while True:
        chunks = spans.filter("anchor IS NOT NULL")
        hot_anchors = stage(
            chunks.groupBy("anchor").count().filter(f"count > {limit:d}"),
            n=F.count("*"),
        )
        if not hot_anchors.metrics["n"]:
            return union_all([*result_dfs, spans])
        is_skewed = col("kinds") > limit
        deduped = _deduplicate_chunks(
            lookup_join(chunks, hot_anchors.rows, "anchor", "semi")
        )
        deduped = stage(deduped, crowded=count_if(is_skewed))
        result_dfs += [
            spans.filter("anchor IS NULL"),
            lookup_join(chunks, hot_anchors.rows, "anchor", "anti"),
            deduped.rows.filter(~is_skewed).select(*spans.columns),
        ]
        if not deduped.metrics["crowded"]:
            return union_all(result_dfs)
        reanchor = partial(_reanchor_by_pivots, min_bytes)
        spans = stage(
            deduped.rows.filter(is_skewed).mapInArrow(reanchor, _SPAN_SCHEMA)
        ).rows


def _deduplicate_chunks(pieces: DataFrame) -> DataFrame:
    """Deduplicate a whole DataFrame like ``_deduplicate_chunk_batch``, using map-side aggregation.

    Each retained chunk gets ``kinds``, its anchor's distinct chunk count, and ``pivot``, one of
    those chunks chosen pseudo-randomly.
    """
    distinct_chunks = pieces.groupBy("anchor", "content").agg(
        F.min("doc_id").alias("first_id")
    )
    anchor_stats = distinct_chunks.groupBy("anchor").agg(
        F.count("*").alias("kinds"),
        min_by("content", xxhash64("anchor", "content")).alias("pivot"),
    )
    joined = lookup_join(
        pieces,
        lookup_join(distinct_chunks, anchor_stats, "anchor"),
        ["anchor", "content"],
    )
    is_first_doc = col("doc_id") == col("first_id")
    masked_columns = {
        name: when(is_first_doc, col(name))
        for name in ("anchor", "content", "kinds", "pivot")
    }
    return joined.withColumns(masked_columns).fillna({"kinds": 0}).drop("first_id")


def _reanchor_by_pivots(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Re-anchor each window at a boundary where it starts or stops matching its pivot.

    Given the pivot, the new anchor depends only on the window, so identical windows stay
    co-partitioned. Windows spanning the end of a shared line diverge at the same position and remain
    one chunk. Windows with no boundary are anchored by their full content and deduplicated
    immediately.
    """
    width = _anchor_bytes(min_bytes)
    max_offset = min_bytes - width
    sentinel = np.iinfo(np.uint64).max
    for batch in batches:
        texts = arrays.Texts.of(batch["content"])
        old_anchors = batch["anchor"].to_numpy().view(np.uint64)
        hashes = _substring_hashes(texts.data, width)
        hashes += np.repeat(arrays.mix64(old_anchors), texts.lengths)[: len(hashes)]
        skewed_anchors, first_rows = np.unique(old_anchors, return_index=True)
        pivots = arrays.Texts.of(batch["pivot"].take(first_rows))
        rows, offsets = _substrings(pivots, width)
        pivot_hashes = (
            _substring_hashes(pivots.data, width)[offsets]
            + arrays.mix64(skewed_anchors)[rows]
        )
        is_boundary = np.diff(np.isin(hashes, pivot_hashes))
        boundary_hashes = np.where(
            is_boundary, arrays.mix64(hashes[:-1]) + hashes[1:], sentinel
        )

        rows, windows = _substrings(texts, min_bytes)
        anchors = hashes[windows + max_offset]
        for offset in range(0, max_offset, width):
            anchors = arrays.mix64(anchors) + hashes[windows + offset]
        if max_offset:
            min_hashes = _sliding_minima(boundary_hashes, max_offset)[windows]
            anchors = np.where(min_hashes == sentinel, anchors, min_hashes)
        run_starts = np.flatnonzero(arrays.changes(anchors) | arrays.changes(rows))
        lengths = np.diff(run_starts, append=len(windows)) + min_bytes - 1
        rows = rows[run_starts]
        windows = windows[run_starts]
        anchors = anchors[run_starts].view(np.int64)
        starts = batch["start"].to_numpy()[rows] + windows - texts.bounds[rows]
        contents = texts.excerpts(windows, lengths).to_arrow()
        reanchored = _build_span_batch(
            batch, rows, starts, starts + lengths, anchors, contents
        )
        yield from _deduplicate_chunk_batch(reanchored, 1)


def _find_duplicate_spans(
    pieces: DataFrame, min_bytes: int, chunks_per_group: int
) -> DataFrame:
    """Find the spans to remove by building a suffix array for each group of chunks."""
    folder = intermediate_folder(pieces.sparkSession).uri

    def find_group_duplicates(group: pa.Table) -> pa.Table:
        chunks = pa.concat_batches(group.to_batches())
        encoded, min_doc_ids = _group_by_content(chunks)
        distinct_chunks = arrays.Texts.of(encoded.dictionary)
        content_ids = encoded.indices.to_numpy()
        counts = distinct_chunks.lengths - min_bytes + 1
        window_min_ids = _min_doc_id_per_window(
            distinct_chunks, min_doc_ids, min_bytes, folder
        )

        rows = arrays.owners(counts[content_ids])
        offsets = arrays.ranges(0, counts[content_ids])
        windows = arrays.lengths_to_offsets(counts)[content_ids][rows] + offsets
        is_duplicate = chunks["doc_id"].to_numpy()[rows] > window_min_ids[windows]
        rows = rows[is_duplicate]
        starts = chunks["start"].to_numpy()[rows] + offsets[is_duplicate]
        return pa.table(
            _build_span_batch(
                chunks, *arrays.merge_spans(rows, starts, starts + min_bytes)
            )
        )

    num_groups = pieces.count() // chunks_per_group + 1
    bucketed = pieces.withColumn(
        "collection", pmod("anchor", lit(num_groups)).cast("int")
    )
    return group_by_partition_id(bucketed, "collection", num_groups).applyInArrow(
        find_group_duplicates, _SPAN_SCHEMA
    )


def _filter_shared_chunks(pieces: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Keep chunks that share a wide anchor, covering most of a window, with another document."""
    anchor_bytes = 8 * max(1, min_bytes // 8 - 1)
    anchors, rows, _, _ = _pieces(
        arrays.Texts.of(pieces["content"]), min_bytes, anchor_bytes
    )
    shared_rows = rows[
        _flag_shared_anchors(anchors, pieces["doc_id"].to_numpy()[rows])[0]
    ]
    return pieces.take(shared_rows[arrays.changes(shared_rows)])


def _min_doc_id_per_window(
    pieces: arrays.Texts, min_doc_ids: np.ndarray, min_bytes: int, folder: str
) -> np.ndarray:
    """Return, for each window in chunk order, the minimum id among the chunks containing it."""
    strings, rows, depth = _encode_anchors(pieces, min_bytes)
    suffixes = sort_suffixes(strings, depth, folder)
    is_group_start = ~suffixes.repeats
    bounds = arrays.lengths_to_offsets(strings.lengths - depth + 1)
    group_min_ids = np.minimum.reduceat(
        min_doc_ids[rows][suffixes.strings], np.flatnonzero(is_group_start)
    )
    window_min_ids = np.full(bounds[-1], np.iinfo(np.int64).max)
    window_min_ids[bounds[suffixes.strings] + suffixes.offsets] = group_min_ids[
        np.cumsum(is_group_start) - 1
    ]
    return window_min_ids


def _encode_anchors(
    pieces: arrays.Texts, min_bytes: int
) -> tuple[arrays.Texts, np.ndarray, int]:
    """Replace each window's anchor substring with a short dictionary id, preserving window order.

    This speeds up the suffix sort, which is quadratic in string length. The replaced position
    depends only on the window and distinct anchors get distinct ids, so encoded windows are equal if
    and only if the originals are. Returns the encoded strings, the source chunk index of each, and
    the encoded window length.
    """
    width = _anchor_bytes(min_bytes)
    offset_mask = np.uint64(0xFFFFFFFF)
    hashes = _substring_hashes(pieces.data, width) & ~offset_mask
    hashes |= np.arange(len(hashes), dtype=np.uint64)
    rows, windows = _substrings(pieces, min_bytes)
    offsets = (
        _sliding_minima(hashes, min_bytes - width + 1)[windows] & offset_mask
    ).view(np.int64)
    run_starts, counts = arrays.runs(offsets)
    starts = windows[run_starts]
    offsets = offsets[run_starts]
    split_points = [starts, offsets, offsets + width, starts + counts + min_bytes - 1]
    before, anchors, after = (
        pieces.excerpts(a, b - a).to_arrow() for a, b in pairwise(split_points)
    )

    anchor_ids = anchors.dictionary_encode().indices.to_numpy()
    digits = (
        anchor_ids[:, None] >> np.arange(0, int(anchor_ids.max()).bit_length(), 7)
        & 0x7F
    )
    id_bytes = np.insert(digits, 0, _NUMBER_MARKER, axis=1).astype(np.uint8)
    encoded_ids = arrays.Texts(
        id_bytes.ravel(), np.arange(len(id_bytes) + 1) * id_bytes.shape[1]
    )
    strings = pc.binary_join_element_wise(before, after, encoded_ids.to_arrow())
    return (
        arrays.Texts.of(strings),
        rows[run_starts],
        min_bytes - width + id_bytes.shape[1],
    )


def _remove_spans(texts: arrays.Texts, spans: pa.Array) -> pa.Array:
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    rows = arrays.owners(spans.value_lengths().fill_null(0).to_numpy())
    rows, starts, ends = arrays.merge_spans(rows, starts, ends)
    split_points = np.column_stack([starts, ends]) + texts.bounds[rows, None]
    run_lengths = np.diff(split_points.ravel(), prepend=0, append=len(texts.data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    span_bounds = np.searchsorted(rows, np.arange(len(texts.bounds)))
    removed_before = arrays.lengths_to_offsets(ends - starts)[span_bounds]
    kept_texts = arrays.Texts(texts.data[keep_mask], texts.bounds - removed_before)
    merged_spans = pa.record_batch(
        {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    )
    removed_spans = arrays.to_list_array(span_bounds, merged_spans.to_struct_array())
    return pa.record_batch(
        {"removed": removed_spans, "kept": kept_texts.to_arrow()}
    ).to_struct_array()
