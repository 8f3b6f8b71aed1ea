"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A chunk ends wherever a rolling hash falls below a threshold, so boundaries depend only on local
context and resynchronize after an edit. Each chunk contributes one character to a signature, so
texts that share long passages have signatures with a small edit distance.

The fingerprint format is ``<block size>:<signature>:<signature at twice the block size>``. The
block size is the mean distance between trigger points and grows with the text length.
"""

from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    greatest,
    length,
    levenshtein,
    lit,
    split_part,
    when,
)
from xxhash import xxh3_64_intdigest

from forgelens.llm import arrays
from forgelens.llm.frames import sanitize_text

CONTEXT_BYTES = 7
MIN_BLOCK_SIZE = 3
TARGET_CHUNKS = 64
MAX_CHUNKS = 4 * TARGET_CHUNKS

_BASE64_ALPHABET = ascii_letters + digits + "+/"


@dataclass(frozen=True)
class ChunkLimits:
    """Limits that stop frequent triggers in tables or repeated words from dominating a signature.

    A minimum chunk length caps each text at ``max_chunks`` chunks, and runs of the same signature
    character are truncated to ``max_run``. Set either limit to ``None`` to disable it.
    """

    max_chunks: int | None = MAX_CHUNKS
    max_run: int | None = 3


def with_fingerprint(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    limits: ChunkLimits = ChunkLimits(),
) -> DataFrame:
    """Add a fingerprint of each row's full text, without a shuffle.

    The fingerprint depends only on the text, so identical texts have identical fingerprints. Null
    is treated as an empty string, empty input gives empty output, and cost is linear in text length.

    A text that only repeats one short line has few distinct hash windows. If none triggers a
    boundary, the text becomes a single chunk and matches only itself.
    """

    @arrow_udf("string")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        contents = (memoryview(text.as_buffer()) for text in texts)
        return pa.array(
            [fingerprint(content, limits) for content in contents], pa.string()
        )

    return df.withColumn(output_col, compute_fingerprints(sanitize_text(text_col)))


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return a similarity from 0 to 1, computed as ``1 - edit distance / longer signature length``.

    Signatures are compared only at block sizes that both fingerprints share; if they share two, the
    higher score is used. Texts too different in length to share one score 0, identical fingerprints
    score 1, and unrelated texts of similar length about 0.05. Returns null if either input is null.
    """

    def parse_fingerprint(value: Column) -> tuple[Column, Column, Column]:
        size, fine, coarse = (split_part(value, lit(":"), lit(n)) for n in (1, 2, 3))
        return size.cast("long"), fine, coarse

    def edit_similarity(left: Column, right: Column) -> Column:
        max_length = greatest(length(left), length(right), lit(1))
        return 1 - levenshtein(left, right) / max_length

    (size, fine, coarse), (other_size, other_fine, other_coarse) = parse_fingerprint(
        first
    ), parse_fingerprint(second)
    same_size_score = greatest(
        edit_similarity(fine, other_fine), edit_similarity(coarse, other_coarse)
    )
    return (
        when(size == other_size, same_size_score)
        .when(size == 2 * other_size, edit_similarity(fine, other_coarse))
        .when(2 * size == other_size, edit_similarity(coarse, other_fine))
        .when(size != other_size, 0.0)
    )


def fingerprint(
    content: bytes | memoryview, limits: ChunkLimits = ChunkLimits()
) -> str:
    block_size = MIN_BLOCK_SIZE
    while block_size * TARGET_CHUNKS < len(content):
        block_size *= 2
    hashes = rolling_hashes(content)
    fine, coarse = (
        _compute_signature(content, hashes, n * block_size, limits) for n in (1, 2)
    )
    return f"{block_size}:{fine}:{coarse}"


def rolling_hashes(content: bytes | memoryview) -> np.ndarray:
    """Hash the window of ``CONTEXT_BYTES`` bytes ending at each position."""
    return arrays.mix64(
        arrays.pack_byte_ngrams(np.frombuffer(content, np.uint8), CONTEXT_BYTES)
    )


def _compute_signature(
    content: bytes | memoryview,
    hashes: np.ndarray,
    block_size: int,
    limits: ChunkLimits,
) -> str:
    """Split the content at trigger points and hash each chunk to one signature character."""
    min_chunk_size = (
        block_size * TARGET_CHUNKS / limits.max_chunks if limits.max_chunks else 0
    )
    starts = [0] if len(content) else []
    for trigger in (
        np.flatnonzero(hashes[:-1] < np.uint64(2**64 // block_size)) + 1
    ).tolist():
        if trigger - starts[-1] >= min_chunk_size:
            starts.append(trigger)
    chunks = (content[start:end] for start, end in pairwise([*starts, len(content)]))
    chars = (
        _BASE64_ALPHABET[xxh3_64_intdigest(chunk) % len(_BASE64_ALPHABET)]
        for chunk in chunks
    )
    return "".join(
        char for _, run in groupby(chars) for char in islice(run, limits.max_run)
    )
