"""Exact counts of a corpus's frequent n-grams, stored as weighted automata (``transducers``).

An n-gram's *path* is its language followed by its words. Paths are range-partitioned into *ranges*
of roughly equal size. Each range boundary (a *cut*) is a full path, so n-grams that start with a
very common word are spread over many ranges, which limits skew.

Each text shard sorts its n-grams and builds one transducer per range. The transducers of a range
are merged by summing their weights, and infrequent paths are dropped. When there are more ranges
than one shard can usefully fill, this takes several rounds, each subdividing the previous ranges.
Saved counts from several corpora are merged the same way, with their transducers acting as shards.

Texts are lowercased (A-Z only) and split into segments at punctuation and line breaks. Words are
separated by spaces and tabs, and n-grams never cross a segment boundary.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    from_json,
    lit,
    make_valid_utf8,
    rand,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    spark_partition_id,
)

from forgelens.llm import arrays
from forgelens.llm.frames import (
    lower_ascii,
    group_by_partition_id,
    stage,
    sanitize_text,
)
from forgelens.llm.transducers import Phrases, Transducer, compose, union
from forgelens.operators.frames import create_literal_df, union_all
from forgelens.operators.joins import lookup_join
from forgelens.operators.ordered import SortedRows

UNKNOWN_LANGUAGE = "und"
# Segment delimiters end both a segment and a word; word separators end only a word.
SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"
WORD_SEPARATORS = " \t"

_SAMPLES_PER_RANGE = 32
_SAMPLE_BYTES = 256
_PART_SCHEMA = "range int, transducer binary"
_COUNT_SCHEMA = "path array<string>, count long"
_SAVED_TABLE_SCHEMAS = {
    "transducers": _PART_SCHEMA,
    "cuts": "number int, path array<string>",
    "settings": "longest int, least long, ranges int, fan_out int, strides array<int>",
}


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. They do not affect the results.

    Each shard sorts ``shard_bytes`` of text, and each range holds the n-grams of about
    ``range_bytes`` of text. One round splits a transducer into at most ``fan_out`` parts.
    """

    shard_bytes: int = 3 << 20
    range_bytes: int = 4 << 20
    fan_out: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.shard_bytes, self.range_bytes) < _SAMPLES_PER_RANGE
            or self.fan_out < 2
        ):
            raise ValueError(
                f"sizes must be at least {_SAMPLES_PER_RANGE}, and fan_out at least 2"
            )


@dataclass(frozen=True)
class PrefixRanges:
    """A range partitioning of n-gram paths.

    Each row of ``cuts`` gives the inclusive lower bound (``path``) of range ``number``. Range 0 has
    no lower bound. Ranges are the leaves of a tree with ``fan_out`` children per node, and
    ``strides`` holds the number of ranges under one node at each level, from the top down.
    """

    cuts: DataFrame
    count: int
    fan_out: int
    strides: tuple[int, ...]

    @classmethod
    def sample(
        cls, texts: DataFrame, longest: int, config: ShardingConfig
    ) -> "PrefixRanges":
        """Choose range boundaries from n-grams sampled at evenly spaced byte offsets."""
        sample_interval = config.range_bytes // _SAMPLES_PER_RANGE
        snippets = (
            texts.withColumn("first", floor(rand(0) * sample_interval) + 1)
            .filter("first <= octet_length(text)")
            .selectExpr(
                "lang",
                f"""explode(transform(sequence(first, octet_length(text), {sample_interval:d}), spot ->
                    string(substring(binary(text), int(spot), {_SAMPLE_BYTES})))) AS glimpse""",
            )
        )
        segment_pattern = (
            f"[{SEGMENT_DELIMITERS}{WORD_SEPARATORS}]+([^{SEGMENT_DELIMITERS}]*)"
        )
        segment = lower_ascii(
            regexp_extract(sanitize_text("glimpse"), segment_pattern, 1)
        )
        words = F.slice(
            regexp_extract_all(segment, lit(f"[^{WORD_SEPARATORS}]+"), 0), 1, longest
        )
        with stage(
            snippets.select(concat(array("lang"), words).alias("path"))
        ) as paths:
            ranked = SortedRows.of(paths.rows, [], ["path"]).with_position("place").rows
        boundaries = ranked.filter(f"place > 0 AND place % {_SAMPLES_PER_RANGE} = 0")
        cuts = boundaries.selectExpr(
            f"int(place div {_SAMPLES_PER_RANGE}) AS number", "path"
        )
        return cls._between(cuts, config.fan_out)

    @classmethod
    def refining(
        cls, partitionings: Sequence["PrefixRanges"], config: ShardingConfig
    ) -> "PrefixRanges":
        """Combine all input boundaries, so each new range lies within one range of every input."""
        paths = union_all(
            ranges.cuts.select("path") for ranges in partitionings
        ).distinct()
        ranked = SortedRows.of(paths, [], ["path"]).with_position("place").rows
        return cls._between(
            ranked.selectExpr("int(place + 1) AS number", "path"), config.fan_out
        )

    @classmethod
    def _between(cls, boundaries: DataFrame, max_fan_out: int) -> "PrefixRanges":
        cuts = stage(boundaries, ranges=F.count("*") + 1)
        count = cuts.metrics["ranges"]
        levels = max(1, math.ceil(math.log(count, max_fan_out)))
        fan_out = next(n for n in range(1, count + 1) if n**levels >= count)
        return cls(
            cuts.rows,
            count,
            fan_out,
            tuple(fan_out**n for n in reversed(range(levels))),
        )

    def children(self, stride: int) -> DataFrame:
        """Return each parent ``range`` with the ``cuts`` between its children at this stride."""
        parent_stride = stride * self.fan_out
        return (
            self.cuts.filter(
                f"number % {stride:d} = 0 AND number % {parent_stride:d} != 0"
            )
            .groupBy(expr(f"int(number div {parent_stride:d}) AS range"))
            .agg(sort_array(collect_list("path")).alias("cuts"))
        )

    @cached_property
    def top_cuts(self) -> list[list[str]]:
        """The boundaries between the root's children. There are fewer than ``fan_out``."""
        root = self.children(self.strides[0]).first()
        return root.cuts if root else []

    def locate(self, paths: DataFrame) -> DataFrame:
        """Return each ``path`` with the ``range`` that contains it."""
        child_index_sql = "zeroifnull(array_size(filter(cuts, cut -> cut <= path)))"
        root_cuts = from_json(lit(json.dumps(self.top_cuts)), "array<array<string>>")
        located = paths.withColumn("cuts", root_cuts).selectExpr(
            "path", f"{child_index_sql} AS range"
        )
        for stride in self.strides[1:]:
            located = lookup_join(located, self.children(stride), "range", "left")
            located = located.selectExpr(
                "path", f"range * {self.fan_out:d} + {child_index_sql} AS range"
            )
        return located


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts, stored as a table with one ``transducer`` per ``range``.

    The transducers hold the n-grams of up to ``longest`` words that occur at least ``least`` times.
    A path containing only a language holds that language's total word count.
    """

    transducers: DataFrame
    ranges: PrefixRanges
    longest: int
    least: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        longest: int,
        least: int,
        config: ShardingConfig = ShardingConfig(),
    ) -> "NgramCounts":
        """Count, per ``lang``, the n-grams of ``text`` that occur at least ``least`` times.

        N-grams have up to ``longest`` words. Overlapping occurrences and duplicate rows are all
        counted. A null text is treated as empty, and a null language as ``und``. Very long texts
        are sorted one shard at a time, so their cost is linear in their length.
        """
        if min(longest, least) < 1:
            raise ValueError("longest and least must be positive")
        lang = make_valid_utf8(
            coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
        )
        texts = documents.select(lang.alias("lang"), sanitize_text().alias("text"))
        ranges = PrefixRanges.sample(texts, longest, config)
        count_shards = partial(
            _count_shards, longest, config.shard_bytes, ranges.top_cuts
        )
        return cls(
            _merge_transducers_by_range(
                texts.mapInArrow(count_shards, _PART_SCHEMA), ranges, least
            ),
            ranges,
            longest,
            least,
        )

    @classmethod
    def unite(
        cls,
        corpora: Sequence["NgramCounts"],
        least: int,
        config: ShardingConfig = ShardingConfig(),
    ) -> "NgramCounts":
        """Merge counts to match ``build`` on the combined corpora, without rereading their texts.

        An n-gram may be rare in each corpus but frequent overall, so the inputs must be unpruned:
        built with ``least=1`` and the same ``longest``. Any of them may be empty.
        """
        if len({corpus.longest for corpus in corpora}) != 1 or any(
            corpus.least > 1 for corpus in corpora
        ):
            raise ValueError(
                "only complete counts, with least=1 and one longest, can be united"
            )
        ranges = PrefixRanges.refining([corpus.ranges for corpus in corpora], config)
        transducers = union_all(corpus.transducers for corpus in corpora)
        parts = transducers.mapInArrow(
            partial(_split_stored_transducers, ranges.top_cuts), _PART_SCHEMA
        )
        return cls(
            _merge_transducers_by_range(parts, ranges, least),
            ranges,
            corpora[0].longest,
            least,
        )

    def save(self, path: str) -> None:
        """Write to a new directory. Settings go last, so a partial write cannot be loaded."""
        ranges = self.ranges
        spark = self.transducers.sparkSession
        values = self.longest, self.least, ranges.count, ranges.fan_out, ranges.strides
        settings = create_literal_df(spark, [values], _SAVED_TABLE_SCHEMAS["settings"])
        for name, df in zip(
            _SAVED_TABLE_SCHEMAS, (self.transducers, ranges.cuts, settings), strict=True
        ):
            df.write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramCounts":
        transducers, cuts, settings = (
            spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _SAVED_TABLE_SCHEMAS.items()
        )
        longest, least, count, fan_out, strides = settings.first()
        return cls(
            transducers,
            PrefixRanges(cuts, count, fan_out, tuple(strides)),
            longest,
            least,
        )

    @property
    def paths(self) -> DataFrame:
        """Every ``path`` with its ``count``."""

        def decode_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for serialized in (
                value for batch in batches for value in batch["transducer"]
            ):
                yield from union(
                    [Transducer.from_bytes(serialized.as_py())]
                ).to_arrow().to_batches()

        return self.transducers.mapInArrow(decode_paths, _COUNT_SCHEMA)

    def counts_of(self, paths: DataFrame) -> DataFrame:
        """Look up the ``count`` of each distinct ``path``, omitting infrequent paths.

        The query paths in each range form an acceptor, which is composed with its transducer.
        """

        def lookup_counts(group: pa.Table) -> pa.Table:
            queries = Phrases.from_arrow(group["path"].drop_null().combine_chunks())
            results = [
                compose(Transducer.build(queries), transducer)
                for transducer in _deserialize_transducers(group)
            ]
            return results[0].to_arrow() if results else queries.to_arrow().slice(0, 0)

        is_valid_path = "size(path) > 0 AND forall(path, word -> word IS NOT NULL)"
        queries = self.ranges.locate(
            paths.select("path").distinct().filter(is_valid_path)
        )
        combined = union_all([queries, self.transducers])
        return group_by_partition_id(combined, "range", self.ranges.count).applyInArrow(
            lookup_counts, _COUNT_SCHEMA
        )


def _count_shards(
    longest: int,
    shard_bytes: int,
    cuts: list[list[str]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    is_delimiter = np.isin(np.arange(256), list(SEGMENT_DELIMITERS.encode()))
    for block in arrays.split_text_batches(batches, shard_bytes):
        texts = arrays.Texts.of(block["text"])
        segment_offsets = np.sort(
            np.concatenate([texts.bounds, np.flatnonzero(is_delimiter[texts.data])])
        )
        words, bounds = arrays.Texts(texts.data, segment_offsets).words(
            f"{SEGMENT_DELIMITERS}{WORD_SEPARATORS}".encode()
        )
        vocabulary = pa.concat_arrays(
            [words.dictionary, block["lang"].cast(pa.binary())]
        )
        language_labels = len(words.dictionary) + np.searchsorted(
            texts.bounds, segment_offsets, "right"
        )
        labels, word_segment_ids = words.indices.to_numpy() + 1, arrays.owners(
            np.diff(bounds)
        )
        for shard_start in range(0, len(labels), shard_bytes // 4):
            segment_ids = word_segment_ids[shard_start : shard_start + shard_bytes // 4]
            starts, ends = (
                shard_start + np.arange(len(segment_ids)),
                bounds[segment_ids + 1],
            )
            shifted_positions = (starts + offset for offset in range(longest))
            columns = (
                labels.take(positions, mode="clip") * (positions < ends)
                for positions in shifted_positions
            )
            paths = np.vstack([language_labels[segment_ids], *columns], dtype=np.int32)
            windows = Phrases.sorted(
                vocabulary, paths, np.ones(len(segment_ids), np.int64)
            )
            yield from _split_by_range(windows.beginnings(), cuts, 0).to_batches()


def _split_stored_transducers(
    cuts: list[list[str]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for serialized in (value for batch in batches for value in batch["transducer"]):
        yield from _split_by_range(
            union([Transducer.from_bytes(serialized.as_py())]), cuts, 0
        ).to_batches()


def _merge_transducers_by_range(
    parts: DataFrame, ranges: PrefixRanges, least: int
) -> DataFrame:
    """Merge partial transducers, already split at ``top_cuts``, into one per range."""
    # Salt by partition ID, so a retried task routes each path as before however it shards its input.
    parts = parts.withColumn("lane", spark_partition_id())
    for stride in ranges.strides[1:]:
        parts = _refine_ranges(parts, ranges, stride)

    def merge_range(group: pa.Table) -> pa.Table:
        return _split_by_range(
            union(_deserialize_transducers(group), least), [], group["range"][0].as_py()
        )

    return stage(
        group_by_partition_id(parts, "range", ranges.count).applyInArrow(
            merge_range, _PART_SCHEMA
        )
    ).rows


def _refine_ranges(parts: DataFrame, ranges: PrefixRanges, stride: int) -> DataFrame:
    """Merge transducers by parent range and salt (``lane``), then split them into child ranges."""
    num_salts = stride * ranges.fan_out
    fan_out = ranges.fan_out

    def merge_and_split(group: pa.Table) -> pa.Table:
        parent, salt = divmod(group["group"][0].as_py(), num_salts)
        cuts = group["cuts"].combine_chunks().flatten().to_pylist()
        child_parts = _split_by_range(
            union(_deserialize_transducers(group)), cuts, parent * fan_out
        )
        return child_parts.append_column(
            "lane", pa.array([salt] * len(child_parts), pa.int32())
        )

    all_salts = explode(sequence(lit(0), lit(num_salts - 1)))
    combined = union_all([parts, ranges.children(stride).withColumn("lane", all_salts)])
    salted = combined.withColumn(
        "group", expr(f"range * {num_salts:d} + lane % {num_salts:d}")
    )
    groups = group_by_partition_id(
        salted, "group", math.ceil(ranges.count / num_salts) * num_salts
    )
    return groups.applyInArrow(merge_and_split, f"{_PART_SCHEMA}, lane int")


def _split_by_range(
    phrases: Phrases, cuts: list[list[str]], first_range: int
) -> pa.Table:
    """Split the phrases at ``cuts`` and build a transducer for each non-empty range."""
    parts = {
        range_id: part
        for range_id, part in enumerate(phrases.split(cuts), first_range)
        if len(part)
    }
    serialized = pa.array(
        [Transducer.build(part).to_bytes() for part in parts.values()], pa.binary()
    )
    return pa.table(
        {"range": pa.array(list(parts), pa.int32()), "transducer": serialized}
    )


def _deserialize_transducers(table: pa.Table) -> list[Transducer]:
    return [
        Transducer.from_bytes(serialized)
        for serialized in table["transducer"].drop_null().to_pylist()
    ]
