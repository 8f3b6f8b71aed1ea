"""Minimal acyclic transducers from word sequences to counts, with union and composition.

Each arc consumes a word and outputs a weight: the count of the phrase consumed so far, or 0 if it
is only a prefix of other phrases. Phrases share prefixes as in a trie, and also share suffixes
with identical words and weights.
"""

import struct
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgelens.llm import arrays

# State count, arc count, integer width in bytes, and uncompressed size in bytes.
_HEADER_FORMAT = "<4q"


@dataclass(frozen=True)
class Phrases:
    """Word sequences and their ``counts``, in lexicographic order with prefixes first.

    ``labels`` has one column per phrase. Label n refers to ``vocabulary[n - 1]``; 0 is padding.
    """

    vocabulary: pa.Array
    labels: np.ndarray
    counts: np.ndarray

    @classmethod
    def sorted(
        cls, words: pa.Array, labels: np.ndarray, counts: np.ndarray
    ) -> "Phrases":
        """Sort phrases whose labels refer to ``words``, which may be unsorted or have duplicates."""
        ranks = pc.rank(words, tiebreaker="dense").to_numpy().astype(np.int32)
        word_indices = np.zeros(ranks.max(initial=0), np.int64)
        word_indices[ranks - 1] = np.arange(len(words))
        labels = np.insert(ranks, 0, 0)[labels]
        order = arrays.lexicographic_argsort(labels)
        return cls(words.take(word_indices), labels.take(order, axis=1), counts[order])

    @classmethod
    def from_arrow(cls, phrases: pa.ListArray) -> "Phrases":
        """Build phrases from distinct, non-empty word lists, each with a count of 1."""
        words = phrases.flatten().cast(pa.binary())
        lengths = phrases.value_lengths().to_numpy()
        labels = np.zeros((lengths.max(initial=0), len(phrases)), np.int32)
        labels[arrays.ranges(0, lengths), arrays.owners(lengths)] = (
            np.arange(len(words)) + 1
        )
        return cls.sorted(words, labels, np.ones(len(phrases), np.int64))

    def to_arrow(self) -> pa.Table:
        is_word = self.labels.T > 0
        words = self.vocabulary.take(self.labels.T[is_word] - 1).cast(pa.string())
        paths = arrays.to_list_array(
            arrays.lengths_to_offsets(is_word.sum(axis=1)), words
        )
        return pa.table({"path": paths, "count": self.counts})

    def __len__(self) -> int:
        return len(self.counts)

    def __getitem__(self, number: int) -> list[bytes]:
        return [
            self.vocabulary[n - 1].as_py() for n in self.labels[:, number].tolist() if n
        ]

    def beginnings(self) -> "Phrases":
        """Return each distinct prefix with its total count. The phrases may contain duplicates."""
        cumulative = arrays.lengths_to_offsets(self.counts)
        counts = np.zeros(self.labels.T.shape, np.int64)
        is_new_prefix = np.zeros(len(self), bool)
        for depth, words in enumerate(self.labels):
            is_new_prefix |= arrays.changes(words)
            starts = np.flatnonzero(is_new_prefix)
            counts[starts, depth] = np.diff(
                cumulative[starts], append=cumulative[-1]
            ) * (words[starts] > 0)
        starts, last_depths = counts.nonzero()
        labels = self.labels.take(starts, axis=1)
        labels *= np.arange(len(labels))[:, None] <= last_depths
        return Phrases(self.vocabulary, labels, counts[starts, last_depths])

    def split(self, boundaries: Sequence[Sequence[str]]) -> list["Phrases"]:
        """Range-partition the phrases. Each of the sorted ``boundaries`` starts a new partition."""
        offsets = (
            bisect_left(self, [word.encode() for word in bound]) for bound in boundaries
        )
        return [
            Phrases(self.vocabulary, self.labels[:, start:end], self.counts[start:end])
            for start, end in pairwise([0, *offsets, len(self)])
        ]


@dataclass(frozen=True)
class Transducer:
    """A transducer in compressed sparse row (CSR) layout.

    State s has arcs ``bounds[s] : bounds[s + 1]``. State 0 has none; the last is the start state.
    """

    bounds: np.ndarray
    words: pa.Array
    weights: np.ndarray
    targets: np.ndarray

    @property
    def start(self) -> int:
        return len(self.bounds) - 2

    @classmethod
    def build(cls, phrases: Phrases) -> "Transducer":
        """Build from sorted, distinct phrases, following Daciuk, Mihov, Watson and Watson (2000).

        Each phrase adds arcs only after its common prefix with the previous phrase. Once all of a
        state's targets are registered, the state is replaced by an equivalent registered state, or
        registered if there is none. Each iteration processes all ready states as a batch.
        """
        sources, labels, weights = _build_trie_arcs(phrases)
        arc_offsets, out_degrees = arrays.runs(sources)
        states = sources[arc_offsets]
        arc_to_state = arrays.owners(out_degrees)
        pending_targets = np.bincount(arc_to_state[states[1:]], minlength=len(states))
        targets = np.zeros(len(sources) + 1, np.int64)
        registered = [np.empty(0, np.int64)]
        while len(ready := np.flatnonzero(pending_targets == 0)):
            out_arcs = arrays.ranges(arc_offsets[ready], out_degrees[ready])
            signatures = np.column_stack(
                [labels[out_arcs], weights[out_arcs], targets[out_arcs]]
            )
            class_ids = _factorize_runs(signatures, out_degrees[ready])
            targets[states[ready]] = class_ids + sum(map(len, registered)) + 1
            registered.append(ready[arrays.changes(np.maximum.accumulate(class_ids))])
            pending_targets[ready] = -1
            np.subtract.at(pending_targets, arc_to_state[states[ready]], 1)
        unique_states = np.concatenate(registered)
        arcs = arrays.ranges(arc_offsets[unique_states], out_degrees[unique_states])
        bounds = np.append(0, arrays.lengths_to_offsets(out_degrees[unique_states]))
        return cls(
            bounds,
            phrases.vocabulary.take(labels[arcs] - 1),
            weights[arcs],
            targets[arcs],
        )

    def leaving(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs and, for each arc, the index of its source in ``states``."""
        out_degrees = self.bounds[states + 1] - self.bounds[states]
        return arrays.ranges(self.bounds[states], out_degrees), arrays.owners(
            out_degrees
        )

    def to_bytes(self) -> bytes:
        words = arrays.Texts.of(self.words)
        values = np.concatenate(
            [np.diff(self.bounds), words.lengths, self.weights, self.targets]
        )
        width = np.min_scalar_type(values.max()).itemsize
        # Split into byte planes: high bytes are mostly zero and compress best when contiguous.
        planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
        payload = planes.tobytes() + words.data.tobytes()
        header = struct.pack(
            _HEADER_FORMAT, self.start + 1, len(self.words), width, len(payload)
        )
        return header + pa.compress(payload, "zstd", asbytes=True)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Transducer":
        n_states, n_arcs, width, size = struct.unpack_from(_HEADER_FORMAT, data)
        payload = pa.decompress(data[struct.calcsize(_HEADER_FORMAT) :], size, "zstd")
        planes, word_bytes = np.split(
            np.frombuffer(payload, np.uint8), [(n_states + 3 * n_arcs) * width]
        )
        values = (
            np.column_stack(planes.reshape(width, -1))
            .view(f"<u{width}")
            .astype(np.int64)
        )
        lengths, weights, targets = values[n_states:].reshape(3, n_arcs)
        words = arrays.Texts(word_bytes, arrays.lengths_to_offsets(lengths)).to_arrow()
        return cls(
            arrays.lengths_to_offsets(values[:n_states]), words, weights, targets
        )


def union(transducers: Sequence[Transducer], min_count: int = 1) -> Phrases:
    """Return the phrases of all transducers with summed weights, using the subset construction.

    A path is pruned once its sum falls below ``min_count``, so a phrase's weight must not exceed
    that of any of its prefixes with a nonzero weight.
    """
    if not transducers:
        return _PathCollector(pa.array([], pa.binary())).phrases()
    offsets = arrays.lengths_to_offsets([fst.start + 1 for fst in transducers])
    combined = Transducer(
        arrays.lengths_to_offsets(
            np.concatenate([np.diff(fst.bounds) for fst in transducers])
        ),
        pa.concat_arrays([fst.words for fst in transducers]).dictionary_encode(),
        np.concatenate([fst.weights for fst in transducers]),
        np.concatenate(
            [fst.targets + offset for fst, offset in zip(transducers, offsets)]
        ),
    )
    labels = combined.words.indices.to_numpy() + 1
    collector = _PathCollector(combined.words.dictionary)
    states = offsets[1:] - 1
    paths = np.zeros(len(transducers), np.int64)
    while len(states):
        arcs, sources = combined.leaving(states)
        keys = pa.array(paths[sources] << 32 | labels[arcs]).dictionary_encode()
        key_indices = keys.indices.to_numpy()
        keys = keys.dictionary.to_numpy()
        sums = np.zeros(len(keys), np.int64)
        np.add.at(sums, key_indices, combined.weights[arcs])
        keep_mask = (sums >= min_count) | (sums == 0)
        collector.extend(
            keys[keep_mask] >> 32, keys[keep_mask] & 0xFFFFFFFF, sums[keep_mask]
        )
        active_indices = np.flatnonzero(keep_mask[key_indices])
        states = combined.targets[arcs[active_indices]]
        paths = (np.cumsum(keep_mask) - 1)[key_indices[active_indices]]
    return collector.phrases()


def compose(acceptor: Transducer, counts: Transducer) -> Phrases:
    """Return the phrases common to both inputs with multiplied weights, traversing state pairs."""
    words = acceptor.words.dictionary_encode()
    labels = words.indices.to_numpy() + 1
    count_labels = (
        pc.index_in(counts.words, words.dictionary).fill_null(-1).to_numpy() + 1
    )
    count_keys = pa.array(arrays.owners(np.diff(counts.bounds)) << 32 | count_labels)
    collector = _PathCollector(words.dictionary)
    states = np.array([acceptor.start])
    count_states = np.array([counts.start])
    while len(states):
        arcs, paths = acceptor.leaving(states)
        count_arcs = (
            pc.index_in(count_states[paths] << 32 | labels[arcs], count_keys)
            .fill_null(-1)
            .to_numpy()
        )
        arcs, paths, count_arcs = (
            column[count_arcs >= 0] for column in (arcs, paths, count_arcs)
        )
        collector.extend(
            paths, labels[arcs], acceptor.weights[arcs] * counts.weights[count_arcs]
        )
        states = acceptor.targets[arcs]
        count_states = counts.targets[count_arcs]
    return collector.phrases()


def _build_trie_arcs(phrases: Phrases) -> tuple[np.ndarray, ...]:
    """Return the source, label and weight of every arc in the trie of ``phrases``.

    Until it is registered, a state is identified by its incoming arc's index. The start state is -1.
    """
    lengths = np.count_nonzero(phrases.labels, axis=0)
    is_new_prefix = np.zeros(len(phrases), bool)
    levels = [np.empty((3, 0), np.int64)]
    last_arc, n_arcs = np.full(len(phrases), -1), 0
    for depth, words in enumerate(phrases.labels, 1):
        is_new_prefix |= arrays.changes(words)
        adds_arc = is_new_prefix & (words > 0)
        phrase_indices = np.flatnonzero(adds_arc)
        weights = phrases.counts[phrase_indices] * (lengths[phrase_indices] == depth)
        levels.append((last_arc[phrase_indices], words[phrase_indices], weights))
        last_arc = np.cumsum(adds_arc) + (n_arcs - 1)
        n_arcs = n_arcs + len(phrase_indices)
    return tuple(map(np.concatenate, zip(*levels, strict=True)))


def _factorize_runs(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Assign ids to runs of rows in order of first appearance. Identical runs share an id."""
    buffers = [
        None,
        pa.py_buffer(arrays.lengths_to_offsets(lengths * rows.strides[0])),
        pa.py_buffer(rows),
    ]
    run_bytes = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    return run_bytes.dictionary_encode().indices.to_numpy()


class _PathCollector:
    """Collects the paths of a breadth-first traversal."""

    def __init__(self, words: pa.Array):
        self._words = words
        self._levels = [(np.zeros((0, 1), np.int32), np.zeros(1, np.int64))]

    def extend(
        self, paths: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> None:
        """Add a level by appending one word to each of the given paths from the previous level."""
        if len(paths):
            extended_paths = np.vstack(
                [self._levels[-1][0][:, paths], labels], dtype=np.int32
            )
            self._levels.append((extended_paths, weights))

    def phrases(self) -> Phrases:
        depth = len(self._levels) - 1
        padded = [
            np.pad(labels, ((0, depth - len(labels)), (0, 0)))
            for labels, _ in self._levels
        ]
        weights = np.concatenate([weights for _, weights in self._levels])
        return Phrases.sorted(
            self._words, np.hstack(padded)[:, weights > 0], weights[weights > 0]
        )
