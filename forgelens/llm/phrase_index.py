"""A positional inverted index over a corpus, for phrase and proximity search.

The index is partitioned by document. Each row of its table is a *segment*: a few megabytes of
documents with their own dictionary and posting lists. Building and searching therefore need no
shuffle, and the segment size bounds every posting list, however common its term.

Texts are lowercased (A-Z only). Words are runs of ASCII letters, digits and non-ASCII characters.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from forgelens.llm import arrays
from forgelens.llm.frames import stage, sanitize_text
from forgelens.operators.frames import create_literal_df, union_all

SEGMENT_BYTES = 4 << 20
ITEM_BLOCK_CHARS = 8 << 20
CANDIDATE_BATCH_SIZE = 1 << 19

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, n_words array<long>, "
    "terms array<binary>, frequencies array<int>, positions binary"
)
_MATCH_SCHEMA = "segment long, row int, doc_id long, item_id string, start long, end long, exact boolean"


@dataclass(frozen=True)
class PhraseIndex:
    """A positional index. ``segments`` is a plain table that can be saved for later test sets.

    A segment's ``positions`` holds the concatenated posting lists of its ``terms``, with lengths
    given by ``frequencies``. A position is a 32-bit word offset, counted across all of the
    segment's documents.
    """

    segments: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, segment_bytes: int = SEGMENT_BYTES
    ) -> "PhraseIndex":
        """Index every (``doc_id``, ``text``) row. A null text is treated as empty."""
        texts = documents.select(
            col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        segments = texts.mapInArrow(
            partial(_build_inverted_index, segment_bytes), _SEGMENT_SCHEMA
        )
        return cls(
            stage(segments.withColumn("segment", monotonically_increasing_id())).rows
        )

    @property
    def documents(self) -> DataFrame:
        """The ``doc_id`` and ``n_words`` of each document, keyed by ``segment`` and ``row``."""
        return self.segments.selectExpr(
            "segment", "posexplode(arrays_zip(doc_ids, n_words)) AS (row, entry)"
        ).selectExpr("segment", "row", "entry.doc_ids AS doc_id", "entry.n_words")

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_chars: int = ITEM_BLOCK_CHARS,
    ) -> DataFrame:
        """Find matches for any ``window`` consecutive words of an item (``item_id``, ``text``).

        A shorter item forms a single window, and an item with no words forms none. With ``slop``,
        a window also matches where its words appear in order with up to that many other words
        between them; each occurrence of its rarest word then yields the shortest such match.

        Overlapping or adjacent matches of one item are merged into one row, covering the 0-based
        word offsets ``[start, end)``. ``exact`` distinguishes phrase from proximity matches. Items
        are broadcast ``block_chars`` at a time, and the index is scanned once per block. Windows
        are deduplicated, so repetitive items cost no more than short ones.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive and slop must not be negative")
        spark = items.sparkSession
        match_dfs = [create_literal_df(spark, [], _MATCH_SCHEMA)]
        for block in _item_blocks(items, block_chars):
            broadcast_windows = spark.sparkContext.broadcast(
                tuple(_Windows.of(block, window))
            )
            search = partial(_search_segments, broadcast_windows, window, slop)
            match_dfs.append(
                stage(self.segments.mapInArrow(search, _MATCH_SCHEMA)).rows
            )
            broadcast_windows.destroy()
        return union_all(match_dfs)


def _build_inverted_index(
    segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in arrays.split_text_batches(batches, segment_bytes):
        words, bounds = arrays.Texts.of(block["text"]).words(_SEPARATORS)
        term_ids = words.indices.to_numpy().astype(np.int64)
        positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
        list_values = {
            "doc_ids": block["doc_id"],
            "n_words": np.diff(bounds),
            "terms": words.dictionary,
            "frequencies": np.bincount(term_ids).astype(np.int32),
        }
        columns = {
            name: arrays.to_list_array([0, len(values)], values)
            for name, values in list_values.items()
        }
        yield pa.record_batch(columns | {"positions": pa.array([positions.tobytes()])})


def _item_blocks(items: DataFrame, max_chars: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"item_id": pa.string(), "text": pa.string()})
    texts = items.select(col("item_id").cast("string"), sanitize_text().alias("text"))
    block, num_chars = [], 0
    for item in texts.filter("text != ''").toLocalIterator():
        if block and num_chars + len(item.text) > max_chars:
            yield pa.RecordBatch.from_pylist(block, schema)
            block, num_chars = [], 0
        block.append(item.asDict())
        num_chars += len(item.text)
    if block:
        yield pa.RecordBatch.from_pylist(block, schema)


class _Windows(NamedTuple):
    """The distinct windows of an item block, each stored as an offset into ``words`` and a width.

    Window w occurs in the items at indices ``holders[holder_bounds[w] : holder_bounds[w + 1]]``.
    """

    item_ids: pa.Array
    words: pa.DictionaryArray
    firsts: np.ndarray
    widths: np.ndarray
    holders: np.ndarray
    holder_bounds: np.ndarray

    @classmethod
    def of(cls, items: pa.RecordBatch, window: int) -> "_Windows":
        words, bounds = arrays.Texts.of(items["text"]).words(_SEPARATORS)
        lengths = np.diff(bounds)
        window_counts = np.where(lengths > 0, np.maximum(lengths - window + 1, 1), 0)
        item_indices = arrays.owners(window_counts)
        starts = arrays.ranges(bounds[:-1], window_counts)
        widths = np.minimum(lengths, window)[item_indices]
        term_ids = words.indices.to_numpy() + 1
        term_columns = [
            term_ids.take(starts + n, mode="clip") * (n < widths) for n in range(window)
        ]
        order = arrays.lexicographic_argsort(np.stack(term_columns))
        is_new_window = np.any(
            [arrays.changes(column[order]) for column in term_columns], axis=0
        )
        distinct_pairs = np.flatnonzero(
            is_new_window | arrays.changes(item_indices[order])
        )
        item_bounds = np.append(
            np.flatnonzero(is_new_window[distinct_pairs]), len(distinct_pairs)
        )
        distinct_windows = order[is_new_window]
        window_items = item_indices[order[distinct_pairs]]
        return cls(
            items["item_id"],
            words,
            starts[distinct_windows],
            widths[distinct_windows],
            window_items,
            item_bounds,
        )


def _search_segments(
    block: Broadcast, window: int, slop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, words, window_starts, widths, window_items, item_bounds = block.value
    for segment in (row for batch in batches for row in batch.to_struct_array()):
        postings = _Postings(segment)
        term_lookup = pc.index_in(words.dictionary, segment["terms"].values).fill_null(
            -1
        )
        term_ids = term_lookup.to_numpy().astype(np.int64)[words.indices.to_numpy()]
        missing_cumsum = arrays.lengths_to_offsets(term_ids < 0)
        candidate_windows = np.flatnonzero(
            missing_cumsum[window_starts + widths] == missing_cumsum[window_starts]
        )
        # Pad short windows by repeating the last word at the same offset.
        offsets = np.minimum(np.arange(window), widths[candidate_windows, None] - 1)
        phrases = term_ids[window_starts[candidate_windows, None] + offsets]
        candidate_counts = postings.frequencies[phrases].min(axis=1)
        for batch_slice in arrays.iter_weighted_slices(
            candidate_counts, CANDIDATE_BATCH_SIZE
        ):
            phrase_ids, rows, starts, ends = postings.find(
                phrases[batch_slice], offsets[batch_slice], slop
            )
            matched_windows = candidate_windows[batch_slice][phrase_ids]
            labels = np.stack(
                [rows, matched_windows, ends - starts == widths[matched_windows]]
            )
            labels, starts, ends = _merge_spans(labels, starts, ends)

            item_starts = item_bounds[labels[1]]
            item_ends = item_bounds[labels[1] + 1]
            span_indices = arrays.owners(item_ends - item_starts)
            labels = labels[:, span_indices]
            labels[1] = window_items[
                arrays.ranges(item_starts, item_ends - item_starts)
            ]
            (rows, item_indices, exact), starts, ends = _merge_spans(
                labels, starts[span_indices], ends[span_indices]
            )
            yield pa.record_batch(
                {
                    "segment": pa.repeat(segment["segment"], len(rows)),
                    "row": rows.astype(np.int32),
                    "doc_id": segment["doc_ids"].values.take(rows),
                    "item_id": item_ids.take(item_indices),
                    "start": starts,
                    "end": ends,
                    "exact": exact.astype(bool),
                }
            )


def _merge_spans(
    labels: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans whose columns in ``labels`` are equal."""
    order = arrays.lexicographic_argsort(labels)
    is_new_group = np.any([arrays.changes(label[order]) for label in labels], axis=0)
    groups, starts, ends = arrays.merge_spans(
        np.cumsum(is_new_group) - 1, starts[order], ends[order]
    )
    return labels.take(order[is_new_group][groups], axis=1), starts, ends


class _Postings:
    """One segment's posting lists, as a single sorted array of ``term << 32 | position``."""

    def __init__(self, segment: pa.StructScalar):
        self.frequencies = segment["frequencies"].values.to_numpy()
        self._list_bounds = arrays.lengths_to_offsets(self.frequencies)
        self._row_bounds = arrays.lengths_to_offsets(
            segment["n_words"].values.to_numpy()
        )
        self._positions = np.frombuffer(segment["positions"].as_buffer(), "<u4")
        keys = arrays.owners(self.frequencies) << 32 | self._positions
        self._keys = np.concatenate([[-1 << 62], keys, [1 << 62]])

    def find(
        self, phrases: np.ndarray, offsets: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Return the phrase index, document row, start and end of each match within a document."""
        frequency_order = np.argsort(self.frequencies[phrases], axis=1, kind="stable")
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        phrase_ids = arrays.owners(self.frequencies[rarest_terms])
        posting_indices = arrays.ranges(
            self._list_bounds[rarest_terms], self.frequencies[rarest_terms]
        )
        pivots = self._positions[posting_indices].astype(np.int64)

        # Each word's position minus its offset in the phrase must be within slop of the start.
        starts = pivots - offsets[phrase_ids, frequency_order[phrase_ids, 0]]
        for column in frequency_order.T[1:]:
            expected = starts + offsets[phrase_ids, column[phrase_ids]]
            within_slop = (
                self._ahead(phrases[phrase_ids, column[phrase_ids]], expected - slop)
                <= 2 * slop
            )
            phrase_ids = phrase_ids[within_slop]
            starts = starts[within_slop]
            pivots = pivots[within_slop]
        widths = offsets[phrase_ids, -1] + 1
        ends = starts + widths
        if slop:
            starts, ends = self._spread(
                phrases[phrase_ids],
                widths,
                frequency_order[phrase_ids, 0],
                pivots,
                slop,
            )

        rows = np.searchsorted(self._row_bounds, pivots, "right") - 1
        doc_starts = self._row_bounds[rows]
        doc_ends = self._row_bounds[rows + 1]
        valid = (
            (starts >= doc_starts)
            & (ends <= doc_ends)
            & (ends - starts <= widths + slop)
        )
        return (
            phrase_ids[valid],
            rows[valid],
            (starts - doc_starts)[valid],
            (ends - doc_starts)[valid],
        )

    def _spread(
        self,
        phrases: np.ndarray,
        widths: np.ndarray,
        pivot_columns: np.ndarray,
        pivots: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand spans outward from each pivot, greedily matching the phrase's remaining words."""
        starts, ends = pivots.copy(), pivots + 1
        for column in range(phrases.shape[1]):
            skipped = np.minimum(self._ahead(phrases[:, column], ends), slop + 1)
            ends += np.where(
                (pivot_columns < column) & (column < widths), skipped + 1, 0
            )
        for column in reversed(range(phrases.shape[1])):
            skipped = np.minimum(self._behind(phrases[:, column], starts - 1), slop + 1)
            starts -= np.where(column < pivot_columns, skipped + 1, 0)
        return starts, ends

    def _ahead(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance to each term's next occurrence at or after its position.

        The distance is very large if there is no such occurrence.
        """
        search_keys = (term_ids << 32) + positions
        return self._keys[np.searchsorted(self._keys, search_keys)] - search_keys

    def _behind(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        search_keys = (term_ids << 32) + positions
        return (
            search_keys
            - self._keys[np.searchsorted(self._keys, search_keys, "right") - 1]
        )
