"""Brute-force reference implementations that give expected results for the exact operators."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from string import ascii_letters, digits

import numpy as np
from xxhash import xxh3_64_intdigest

Rows = list[tuple[int | None, str | None]]


def words(
    text: str | None, pattern: bytes = rb"[0-9a-z\x80-\xff]+"
) -> tuple[bytes, ...]:
    return tuple(re.findall(pattern, (text or "").encode().lower()))


def sliding_windows(sequence: tuple, width: int) -> list[tuple]:
    count = max(1, len(sequence) - width + 1) if sequence else 0
    return [sequence[start : start + width] for start in range(count)]


def compute_contamination(rows: Rows, items: Rows, width: int) -> list[tuple]:
    item_ids_by_window: dict[tuple, set] = {}
    for item_id, text in items:
        for window in sliding_windows(words(text), width):
            item_ids_by_window.setdefault(window, set()).add(item_id)
    widths = set(map(len, item_ids_by_window))
    results = []
    for doc_id, text in rows:
        tokens, matched_positions, matched_ids = words(text), set(), set()
        for start, size in ((s, w) for w in widths for s in range(len(tokens) - w + 1)):
            if tokens[start : start + size] in item_ids_by_window:
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids_by_window[tokens[start : start + size]]
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                tuple(sorted(map(str, matched_ids - {None}))),
            )
        )
    return results


def near_duplicate_groups(
    rows: Rows, threshold: Fraction = Fraction(85, 100)
) -> Counter:
    doc_shingles = (
        sliding_windows(words(text, rb"[^\x20\x09-\x0D]+"), 5) for _, text in rows
    )
    shingle_sets = [set(map(b" ".join, shingles)) for shingles in doc_shingles]
    groups = [{index} for index in range(len(rows))]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            groups[a] |= groups[b]
            for member in groups[b]:
                groups[member] = groups[a]
    min_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return Counter(
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(
            rows, shingle_sets, min_ids, strict=True
        )
    )


def repeated_passages(rows: Rows, width: int) -> list[tuple]:
    """Return each row's ID, removed spans and remaining bytes after passage deduplication."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window: dict[bytes, int] = {}
    for doc_id, content in sorted(row for row in contents if row[0] is not None):
        for start in range(len(content) - width + 1):
            min_id_by_window.setdefault(content[start : start + width], doc_id)
    results = []
    for doc_id, content in contents:
        removal_mask = bytearray(len(content))
        for start in range(len(content) - width + 1):
            if (
                doc_id is not None
                and min_id_by_window[content[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"\1" * width
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, removed in zip(content, removal_mask) if not removed),
            )
        )
    return results


def compute_min_bins(sizes: list[int], capacity: int) -> int:
    """Return the optimal bin count using dynamic programming over subsets.

    Each subset minimizes the number of bins first, then the load of the last bin.
    """
    best = {0: (0, capacity)}
    for subset in range(1, 1 << len(sizes)):
        steps = (
            (best[subset ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if subset >> n & 1
        )
        best[subset] = min(
            (bins, load + size) if load + size <= capacity else (bins + 1, size)
            for (bins, load), size in steps
        )
    return best[(1 << len(sizes)) - 1][0]


def mix_hash(value: int) -> int:
    """Hash an integer using the SplitMix64 multipliers."""
    mixed = value * 0x9E3779B97F4A7C15 % 2**64
    mixed = (mixed ^ mixed >> 32) * 0xBF58476D1CE4E5B9 % 2**64
    return mixed ^ mixed >> 29


def fingerprint(text: str) -> str:
    """Compute the fuzzy hash byte by byte, using a seven-byte rolling window."""
    content, base_size = text.encode(), 3
    while 64 * base_size < len(content):
        base_size *= 2

    def is_boundary(end: int, block_size: int) -> bool:
        context = int.from_bytes(
            content[max(end - 7, 0) : end].rjust(7, b"\0"), "little"
        )
        return mix_hash(context) < 2**64 // block_size

    def build_signature(block_size: int) -> str:
        signature, start = "", 0
        for end in range(1, len(content) + 1):
            if end == len(content) or (
                4 * (end - start) >= block_size and is_boundary(end, block_size)
            ):
                signature += f"{ascii_letters}{digits}+/"[
                    xxh3_64_intdigest(content[start:end]) % 64
                ]
                start = end
        return re.sub(r"(.)\1{3,}", r"\1\1\1", signature)

    return f"{base_size}:{build_signature(base_size)}:{build_signature(2 * base_size)}"


def compute_similarity(first: str, second: str) -> float:
    def parse_signatures(value: str) -> dict[int, str]:
        block_size, fine, coarse = value.split(":")
        return {int(block_size): fine, 2 * int(block_size): coarse}

    def compute_edit_similarity(left: str, right: str) -> float:
        costs = list(range(len(right) + 1))
        for left_char in left:
            prev_costs, costs = costs, [costs[0] + 1]
            for n, right_char in enumerate(right):
                costs.append(
                    min(
                        costs[n] + 1,
                        prev_costs[n + 1] + 1,
                        prev_costs[n] + (left_char != right_char),
                    )
                )
        return 1 - costs[-1] / max(len(left), len(right), 1)

    first_sigs = parse_signatures(first)
    second_sigs = parse_signatures(second)
    return max(
        (
            compute_edit_similarity(first_sigs[size], second_sigs[size])
            for size in first_sigs.keys() & second_sigs
        ),
        default=0,
    )


def rank_by_bm25(rows: Rows, items: Rows, k: int) -> Counter:
    """Return (item ID, rank, document ID, score) for each item's top ``k`` by integer BM25."""
    doc_term_freqs = [
        (n, Counter(words(text))) for n, text in rows if n is not None and words(text)
    ]
    total_tokens = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    query_terms: dict[int | None, set] = {}
    for item_id, text in items:
        query_terms.setdefault(item_id, set()).update(words(text))

    def score(terms: set, term_freqs: Counter) -> int:
        length_norm = 50 + 50 * term_freqs.total() * len(doc_term_freqs) // total_tokens
        return sum(
            math.floor(
                1000
                * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 20 * length_norm))
            for term in terms & term_freqs.keys()
        )

    results = Counter()
    for item_id, terms in query_terms.items():
        top_k = sorted(
            (-score(terms, term_freqs), doc_id) for doc_id, term_freqs in doc_term_freqs
        )[:k]
        results.update(
            (item_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_k, 1)
            if neg_score
        )
    return results


def find_embedding_groups(rows: list[tuple], threshold: float = 0.9) -> list[tuple]:
    """Group rows into connected components by cosine similarity.

    Returns each row's ID, link count, component's minimum ID, and whether the two IDs are equal.
    """

    def compute_cosine(a: list | None, b: list | None) -> float:
        if not a or not b or len(a) != len(b) or None in a + b:
            return math.nan
        with np.errstate(invalid="ignore"):
            return np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b))

    link_counts = Counter()
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if compute_cosine(rows[a][1], rows[b][1]) >= threshold:
            link_counts.update([a, b])
            groups[a] |= groups[b]
            for member in groups[b]:
                groups[member] = groups[a]
    min_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return [
        (vec_id, link_counts[n], min_ids[n], vec_id == min_ids[n])
        for n, (vec_id, _) in enumerate(rows)
    ]


def count_ngrams(rows: list[tuple], max_length: int) -> Counter:
    """Count n-grams in (language, text) rows, keyed by the language plus zero or more words."""
    counts = Counter()
    for language, text in rows:
        for clause in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            tokens = [word.decode() for word in re.findall(rb"[^ \t]+", clause)]
            for start in range(len(tokens)):
                for end in range(start, min(start + max_length, len(tokens)) + 1):
                    counts[
                        "und" if language is None else language, *tokens[start:end]
                    ] += 1
    return counts


def find_collocations(
    rows: list[tuple], max_length: int, min_count: int, subsumption_pct: int, top_k: int
) -> Counter:
    """Return the top collocations for each language.

    Each result is (language, rank, phrase, count, left count, right count, total words, score).
    """
    freqs = count_ngrams(rows, max_length)
    candidates = {
        path for path, count in freqs.items() if len(path) > 2 and count >= min_count
    }
    subsumed = {
        subphrase
        for path in candidates
        for start, end in combinations(range(1, len(path) + 1), 2)
        if (subphrase := path[:1] + path[start:end]) != path
        and 100 * freqs[path] >= subsumption_pct * freqs[subphrase]
    }
    entries_by_language: dict[str, list] = {}
    for path in candidates - subsumed:
        split_counts = [
            (freqs[path[:k]], freqs[path[:1] + path[k:]]) for k in range(2, len(path))
        ]
        scores = [
            1000 * freqs[path] * freqs[path[:1]] // (left * right)
            for left, right in split_counts
        ]
        weakest_split = split_counts[scores.index(min(scores))]
        entry = (
            " ".join(path[1:]),
            freqs[path],
            *weakest_split,
            freqs[path[:1]],
            min(scores),
        )
        entries_by_language.setdefault(path[0], []).append(entry)
    return Counter(
        (language, rank, *entry)
        for language, entries in entries_by_language.items()
        for rank, entry in enumerate(
            sorted(entries, key=lambda e: (-e[5], -e[1], e[0]))[:top_k], 1
        )
    )


def compute_language_posteriors(
    training_texts: dict[str, str], pages: list[tuple]
) -> list[np.ndarray]:
    """Return language probabilities for each (host, declared language, text) page.

    Probabilities are in sorted language order. Assumes hosts have three labels and no
    country-code TLD.
    """
    languages = sorted(training_texts)

    def hash_ngrams(text: str) -> list[int]:
        normalized = (
            b"   " + re.sub(rb"[^a-z\x80-\xff]", b" ", text.lower().encode()) + b" "
        )
        ngrams = (
            ngram for ngram in sliding_windows(normalized, 4) if ngram[2:] != b"  "
        )
        return [mix_hash(int.from_bytes(ngram, "little")) >> 48 for ngram in ngrams]

    def compute_likelihood(text: str, model: Counter) -> float:
        probs = (
            0.99 * model[ngram] / model.total() + 0.01 / 2**16
            for ngram in hash_ngrams(text)
        )
        return math.prod(prob**0.25 for prob in probs)

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=0)

    models = [Counter(hash_ngrams(training_texts[lang])) for lang in languages]
    likelihoods = np.array(
        [[compute_likelihood(text, model) for model in models] for *_, text in pages]
    )
    soft_counts = np.array(
        [
            normalize(row) * bool(hash_ngrams(text))
            for row, (*_, text) in zip(likelihoods, pages)
        ]
    )
    confusion_matrix = np.array(
        [
            soft_counts[[page[1] == lang for page in pages]].sum(axis=0)
            for lang in languages
        ]
    )
    declared_probs = dict(
        zip(
            languages,
            normalize(
                confusion_matrix
                + 5 * (0.8 * np.eye(len(languages)) + 0.2 / len(languages))
            ),
        )
    )
    posteriors = []
    for index, (host, declared_lang, _) in enumerate(pages):
        prior = normalize(np.ones(len(languages)))
        for suffix_start in (3, 2, 1, 0):
            same_suffix = [
                page[0].split(".")[suffix_start:] == host.split(".")[suffix_start:]
                for page in pages
            ]
            prior = normalize(
                soft_counts[same_suffix].sum(axis=0) - soft_counts[index] + 5 * prior
            )
        posteriors.append(
            normalize(prior * declared_probs.get(declared_lang, 1) * likelihoods[index])
        )
    return posteriors
