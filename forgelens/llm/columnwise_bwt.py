"""Column-wise external suffix sorting for a collection of strings, using sequential file I/O.

Implements the Burrows-Wheeler transform (BWT) construction of Bauer, Cox and Rosone (2013), with
the longest common prefix (LCP) extension of Cox, Garofalo, Rosone and Sciortino (2016). Columns are
processed from last to first. Each round inserts one symbol, and thus one suffix, for every string
long enough to reach that column. Short strings are added late, keeping the files small for longer.

Each round streams the previous round's file of BWT symbols and LCP values into a new file, and
computes the next round's insert positions in the same pass. Only one chunk of the transform is in
memory at a time.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem

from forgelens.llm import arrays

MAX_DEPTH = 254
CHUNK_ENTRIES = 1 << 17

# Sentinel for a suffix that spans its whole string. This byte never occurs in UTF-8.
_STRING_START = 0xFF
# An entry's low byte is the symbol preceding its suffix, and its high byte is the LCP with the
# previous suffix in sort order.
_ENTRY_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class SortedSuffixes:
    """Sorted suffixes. ``repeats`` flags those whose first ``depth`` bytes match the previous."""

    strings: np.ndarray
    offsets: np.ndarray
    repeats: np.ndarray


@dataclass(frozen=True)
class _RoundEdits:
    """The inserts and updates for one round, sorted by new position.

    Every listed entry has its LCP set. It is an update where ``strings`` is -1, else an insert.
    """

    positions: np.ndarray
    prefixes: np.ndarray
    strings: np.ndarray


def sort_suffixes(
    texts: arrays.Texts, depth: int, temp_dir: str, chunk_size: int = CHUNK_ENTRIES
) -> SortedSuffixes:
    """Build the suffix array of UTF-8 ``texts``, limited to suffixes of at least ``depth`` bytes.

    Equal suffixes are ordered by their source strings, longest first. Intermediate files are
    written to a new subdirectory of ``temp_dir``, which is deleted afterwards.
    """
    lengths = texts.lengths
    max_length = texts.lengths.max(initial=-1)
    next_round = _NextRoundBuilder()
    ranks = np.empty(0, np.int64)
    starts = np.empty(0, np.int64)
    num_entries = 0

    with _RoundFiles(temp_dir) as files:
        for column in reversed(range(max_length + 1)):
            new_string_ids = np.flatnonzero(lengths == column)
            edits = next_round.edits(
                np.count_nonzero(lengths > column), new_string_ids, depth
            )
            is_new = edits.strings >= 0
            string_ids, positions = edits.strings[is_new], edits.positions[is_new]
            new_starts = texts.bounds[string_ids] + column
            symbols = (
                texts.data[new_starts - 1]
                if column
                else np.full(len(string_ids), _STRING_START)
            )
            if column + depth <= max_length:
                is_long_enough = lengths[string_ids] >= column + depth
                ranks, starts = _update_reported_suffixes(
                    ranks, starts, positions, new_starts, is_long_enough
                )
            num_entries += len(string_ids)
            next_round = _NextRoundBuilder()
            with files.advance() as (read, write):
                for chunk in _iter_chunk_ranges(num_entries, chunk_size):
                    insert_slice, offsets = _locate_in_chunk(chunk, positions)
                    entries = _insert_at_positions(
                        read(len(chunk) - len(offsets)), offsets, symbols[insert_slice]
                    )
                    edit_slice, edit_offsets = _locate_in_chunk(chunk, edits.positions)
                    entries.view(np.uint8)[1::2][edit_offsets] = edits.prefixes[
                        edit_slice
                    ]
                    write(entries)
                    if column:
                        next_round.scan(entries, offsets, string_ids[insert_slice])

        repeats = np.empty(len(ranks), bool)
        with files.advance() as (read, _):
            for chunk in _iter_chunk_ranges(num_entries, chunk_size):
                chunk_slice, offsets = _locate_in_chunk(chunk, ranks)
                repeats[chunk_slice] = read(len(chunk))[offsets] >> 8 >= depth

    string_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[starts]
    return SortedSuffixes(string_ids, starts - texts.bounds[string_ids], repeats)


def _iter_chunk_ranges(size: int, chunk_size: int) -> Iterator[range]:
    return (
        range(size)[start : start + chunk_size] for start in range(0, size, chunk_size)
    )


def _locate_in_chunk(chunk: range, positions: np.ndarray) -> tuple[slice, np.ndarray]:
    """Return the slice of sorted ``positions`` within ``chunk``, and their offsets in the chunk."""
    chunk_slice = slice(*np.searchsorted(positions, [chunk.start, chunk.stop]))
    return chunk_slice, positions[chunk_slice] - chunk.start


def _insert_at_positions(
    old: np.ndarray, positions: np.ndarray, new: np.ndarray
) -> np.ndarray:
    """Merge ``new`` into ``old`` at the given output ``positions``, keeping ``old`` in order."""
    merged = np.empty(len(old) + len(positions), old.dtype)
    is_old = np.ones(len(old) + len(positions), bool)
    is_old[positions] = False
    merged[is_old], merged[positions] = old, new
    return merged


def _update_reported_suffixes(
    ranks: np.ndarray,
    starts: np.ndarray,
    new_ranks: np.ndarray,
    new_starts: np.ndarray,
    is_reported: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Shift existing ranks for all new suffixes, and add those flagged by ``is_reported``."""
    insertion_points = np.searchsorted(ranks, new_ranks - np.arange(len(new_ranks)))
    shifted_ranks = ranks + np.cumsum(
        np.bincount(insertion_points, minlength=len(ranks) + 1)[:-1]
    )
    positions = insertion_points[is_reported] + np.arange(np.count_nonzero(is_reported))
    return _insert_at_positions(
        shifted_ranks, positions, new_ranks[is_reported]
    ), _insert_at_positions(starts, positions, new_starts[is_reported])


class _NextRoundBuilder:
    """Computes the next round's edits from the current round's entries, one chunk at a time.

    By LF mapping, prepending an entry's symbol to its suffix gives a new suffix whose rank among
    those starting with that symbol equals the entry's rank among entries with that symbol. Its LCP
    with the previous suffix is one plus the minimum LCP since the symbol last occurred. The next
    suffix, which comes from the symbol's next occurrence, needs its LCP recomputed in the same way.
    """

    def __init__(self) -> None:
        self._seen = np.zeros(_STRING_START, np.int64)
        self._least_since = np.full(_STRING_START, -1, np.int16)
        self._found = [tuple(np.empty(0, dtype) for dtype in ("u1", "i8", "i2", "i4"))]

    def scan(
        self, entries: np.ndarray, insert_offsets: np.ndarray, string_ids: np.ndarray
    ) -> None:
        symbols = entries.astype(np.uint8)
        lcps = np.append((entries >> 8).astype(np.uint8), np.uint8(MAX_DEPTH))
        order = np.argsort(symbols, kind="stable")
        bounds = np.searchsorted(symbols, np.arange(256, dtype=np.uint8), sorter=order)
        order = order[: bounds[-1]]
        counts = np.diff(bounds)
        distinct_symbols = np.flatnonzero(counts)

        # Always update a symbol's first occurrence, as it may follow an insert in an earlier chunk.
        entry_string_ids = np.full(len(entries), -1, np.int32)
        entry_string_ids[insert_offsets] = string_ids
        is_new = (entry_string_ids >= 0).take(order)
        needs_edit = is_new | np.roll(is_new, 1)
        needs_edit[bounds[distinct_symbols]] = True
        edit_indices = np.flatnonzero(needs_edit)
        first_indices = np.searchsorted(edit_indices, bounds[distinct_symbols])
        offsets = order[edit_indices]
        range_starts = order[edit_indices - 1] + 1
        range_starts[first_indices] = 0
        min_lcps = _range_minima(lcps, range_starts, offsets + 1).astype(np.int16)
        min_lcps[first_indices] = np.minimum(
            min_lcps[first_indices], self._least_since[distinct_symbols]
        )
        edit_symbols = symbols[offsets]
        self._found.append(
            (
                edit_symbols,
                edit_indices + (self._seen - bounds[:-1])[edit_symbols],
                min_lcps,
                entry_string_ids[offsets],
            )
        )

        self._seen += counts
        self._least_since = np.minimum(self._least_since, lcps.min())
        tail_starts = order[bounds[distinct_symbols + 1] - 1] + 1
        tail_ends = np.full(len(distinct_symbols), len(entries))
        self._least_since[distinct_symbols] = _range_minima(
            lcps, tail_starts, tail_ends
        )

    def edits(
        self, num_active: int, new_string_ids: np.ndarray, depth: int
    ) -> _RoundEdits:
        """Build the edits, placing the new strings' empty suffixes after the active strings'."""
        symbols, ranks, min_lcps, string_ids = map(
            np.concatenate, zip(*self._found, strict=True)
        )
        num_empty_suffixes = num_active + len(new_string_ids)
        positions = (num_empty_suffixes + arrays.lengths_to_offsets(self._seen))[
            symbols
        ] + ranks
        order = np.argsort(symbols, kind="stable")
        return _RoundEdits(
            np.concatenate(
                [np.arange(num_active, num_empty_suffixes), positions[order]]
            ),
            np.concatenate(
                [
                    np.zeros(len(new_string_ids), np.int16),
                    np.minimum(min_lcps + 1, depth)[order],
                ]
            ),
            np.concatenate([new_string_ids, string_ids[order]]),
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each range's minimum. Reversing the ranges avoids reducing the gaps between them."""
    boundaries = np.empty(2 * len(starts), np.intp)
    boundaries[0::2], boundaries[1::2] = starts[::-1], ends[::-1]
    return np.minimum.reduceat(values, boundaries)[0::2][::-1]


class _RoundFiles:
    """Context manager for a temporary directory with one file per round."""

    def __init__(self, parent: str):
        self._system, path = FileSystem.from_uri(parent.replace("s3a://", "s3://", 1))
        self._folder = f"{path}/{uuid4().hex}"
        self._round = 0

    def __enter__(self) -> "_RoundFiles":
        self._system.create_dir(self._folder)
        self._system.open_output_stream(f"{self._folder}/0").close()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._system.delete_dir(self._folder)

    @contextmanager
    def advance(self) -> Iterator[tuple[Callable[[int], np.ndarray], Callable]]:
        """Yield a reader for the last round and a writer for the next, then delete the old file."""
        input_path, output_path = (
            f"{self._folder}/{n}" for n in (self._round, self._round + 1)
        )
        with (
            self._system.open_input_stream(input_path) as source,
            self._system.open_output_stream(output_path) as sink,
        ):
            yield lambda count: np.frombuffer(
                source.read(count * _ENTRY_DTYPE.itemsize), _ENTRY_DTYPE
            ), sink.write
        self._system.delete_file(input_path)
        self._round += 1
