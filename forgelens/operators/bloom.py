"""A blocked Bloom filter for testing rows against a large key set without shuffling them.

The filter is a table of *blocks*, each holding a few 64-bit words. A key's hash selects a block and
one bit in each of its words. The table's size is bounded, so it can be broadcast. Exceeding its
capacity raises the false positive rate but never causes false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

# This load gives a false positive rate of about 1%.
KEYS_PER_BLOCK = 24
MAX_BLOCKS = 2**19

_BITS = {
    f"_word{n}": f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
    for n in range(4)
}


def with_possible_match(
    rows: DataFrame, keys: DataFrame, size: int, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for every row that matches ``keys`` and for a few false positives.

    Rows are compared null-safely on the columns of ``keys``. ``size`` is the approximate key count.
    """
    num_blocks = min(1 << (size // KEYS_PER_BLOCK).bit_length(), MAX_BLOCKS)
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(name).try_cast(dtypes[name]) for name in keys.columns))
    block = expr(f"shiftright(_hash, {6 * len(_BITS)}) & {num_blocks - 1}")

    def with_hash_and_block(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", key_hash).withColumn("_block", block)

    words = (expr(f"bit_or({bit}) AS {word}") for word, bit in _BITS.items())
    bloom_filter = broadcast(with_hash_and_block(keys).groupBy("_block").agg(*words))
    all_bits_set = " AND ".join(f"({word} & {bit}) != 0" for word, bit in _BITS.items())
    might_match = expr(f"coalesce({all_bits_set}, false)").alias(flag_col)
    return (
        with_hash_and_block(rows)
        .join(bloom_filter, "_block", "left")
        .select(*rows.columns, might_match)
    )
