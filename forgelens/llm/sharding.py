"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard's name determines a preference order over the slots of a prime-sized lookup table. Shards
claim their most preferred free slot in round-robin order, so slot counts differ by at most one and
few slots are reassigned when a shard is added or removed. Assigning a row takes one hash and one
lookup in the broadcast table.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256
from heapq import heapify, heapreplace
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 1 << 22


@dataclass(frozen=True)
class ShardTable:
    """Lookup table mapping each slot to a shard name."""

    owners: tuple[str, ...]

    @classmethod
    def fill(
        cls, shards: Sequence[str] | Mapping[str, float], slots: int = DEFAULT_SLOTS
    ) -> "ShardTable":
        """Build the lookup table, allocating slots in proportion to shard weights if given.

        Shard order does not matter. ``slots`` must be prime, so that every preference order covers
        all slots, and at most ``MAX_SLOTS``, which bounds the broadcast size. Allow 100 slots per
        shard, and keep ``slots`` fixed when adding or removing shards.
        """
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
        )
        if not weights or len(weights) != len(shards) or min(weights.values()) <= 0:
            raise ValueError("shards must have distinct names and positive weights")
        in_range = max(2, len(weights)) <= slots <= MAX_SLOTS
        if not in_range or any(
            slots % factor == 0 for factor in range(2, isqrt(slots) + 1)
        ):
            raise ValueError(
                f"slots must be a prime from the number of shards to {MAX_SLOTS}"
            )

        preferences = {name: slot_preferences(name, slots) for name in weights}
        owners: list[str | None] = [None] * slots
        shard_heap = [(0.0, name, 0) for name in weights]
        heapify(shard_heap)
        for _ in range(slots):
            _, name, num_assigned = shard_heap[0]
            owners[next(slot for slot in preferences[name] if owners[slot] is None)] = (
                name
            )
            heapreplace(
                shard_heap, ((num_assigned + 1) / weights[name], name, num_assigned + 1)
            )
        return cls(tuple(owners))

    def place(self, df: DataFrame, key: str | Column = "doc_id") -> DataFrame:
        """Add ``slot`` and ``shard`` columns without a shuffle.

        The key is cast to a string before hashing, so its type doesn't matter. Assignment depends
        only on the key: rows with equal keys, including null, go to the same shard.
        """
        key_str = (col(key) if isinstance(key, str) else key).cast("string")
        slot = pmod(xxhash64(key_str), lit(len(self.owners))).cast("int")
        slot_ids = pa.array(range(len(self.owners)), pa.int32())
        lookup_df = df.sparkSession.createDataFrame(
            pa.table({"slot": slot_ids, "shard": self.owners})
        )
        slotted_df = df.withColumn("slot", slot).drop("shard")
        sharded_df = slotted_df.join(
            broadcast(lookup_df), slotted_df["slot"] == lookup_df["slot"], "left"
        )
        return sharded_df.drop(lookup_df["slot"])


def slot_preferences(name: str, slots: int) -> Iterator[int]:
    """Return the named shard's preference order, as a permutation of all slots."""
    digest = sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:16]) % slots
    step = int.from_bytes(digest[16:]) % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write rows to a new folder as Parquet partitioned by ``shard``, and read them back.

    The rebalance hint splits a shard skewed by a hot key across multiple write tasks.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)
