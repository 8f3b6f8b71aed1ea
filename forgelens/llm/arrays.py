"""Texts as NumPy arrays, for the operators that work on many documents at once inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Texts:
    """Byte strings laid end to end: number i is ``data[bounds[i] : bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> "Texts":
        """A view of a string or binary column without nulls."""
        values = values.cast(pa.large_binary())
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        large = pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)
        return large.cast(pa.binary())

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> "Texts":
        """Copies of short stretches of ``data``, which may overlap."""
        width = int(lengths.max(initial=1))
        padded = np.concatenate([self.data, np.zeros(width, np.uint8)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
        return Texts(
            rows[np.arange(width) < lengths[:, None]], lengths_to_offsets(lengths)
        )

    def words(self, separators: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All words in order, with A-Z lower-cased, and the bounds of each text among them."""
        inside, starts, ends = self._word_spans(separators)
        lowered = np.frombuffer(self.data.tobytes().lower(), np.uint8)
        words = Texts(lowered[inside], lengths_to_offsets(ends - starts)).to_arrow()
        return words.dictionary_encode(), np.searchsorted(starts, self.bounds)

    def word_counts(self, separators: bytes) -> np.ndarray:
        return np.diff(np.searchsorted(self._word_spans(separators)[1], self.bounds))

    def _word_spans(
        self, separators: bytes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which bytes belong to words, and where the words start and end."""
        marks = self.data.tobytes().translate(
            bytes(byte not in separators for byte in range(256))
        )
        inside = np.frombuffer(marks, bool)
        continues = np.concatenate([[False], inside[:-1] & inside[1:], [False]])
        continues[self.bounds] = False
        starts = np.flatnonzero(inside & ~continues[: len(inside)])
        return (
            inside,
            starts,
            np.flatnonzero(inside & ~continues[1 : len(inside) + 1]) + 1,
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of these runs starts if they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its length says, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def owners(lengths: np.ndarray) -> np.ndarray:
    """For runs laid end to end, the number of the run at each place."""
    return np.repeat(np.arange(len(lengths)), lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before. The first does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and how long it is."""
    starts = np.flatnonzero(changes(values))
    return starts, np.diff(starts, append=len(values))


def lexicographic_argsort(keys: np.ndarray) -> np.ndarray:
    """The stable order by the first row of ``keys``, then the next. All lie in 0 to 2 ** 31.

    Sorting keys with their places packed in is several times faster than ``lexsort``.
    """
    places = order = np.arange(keys.shape[1])
    place_bits = len(places).bit_length()
    key_bits = int(keys.max(initial=1)).bit_length()
    at_once = (63 - place_bits) // key_bits
    for end in range(len(keys), 0, -at_once):
        packed = np.zeros(len(places), np.int64)
        for row in keys[max(0, end - at_once) : end]:
            packed = packed << key_bits | row
        order = order[
            np.sort(packed[order] << place_bits | places) & (1 << place_bits) - 1
        ]
    return order


def merge_spans(
    group: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite the spans of each group that overlap or touch. All numbers must be below 2 ** 31."""
    base = group.astype(np.int64) << 32
    starts = np.sort(base + starts)
    ends = np.sort(base + ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    starts, ends = starts[gaps[:-1]], ends[gaps[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def iter_weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most ``limit``, or else hold a single item."""
    bounds, first = lengths_to_offsets(weights), 0
    while first < len(weights):
        last = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        )
        yield slice(first, last)
        first = last


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each has at most ``limit`` bytes of ``text``, or one row."""
    for batch in batches:
        for portion in iter_weighted_slices(Texts.of(batch["text"]).lengths, limit):
            yield batch[portion]


def pack_byte_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """At each place, the up to 8 bytes that end there as one integer. Zeros precede the data."""
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    eights = np.ndarray(len(data), "<u8", padded, offset=1, strides=1)
    return eights >> np.uint64(64 - 8 * width)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= _MIX_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def to_list_array(
    bounds: np.ndarray | list[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
