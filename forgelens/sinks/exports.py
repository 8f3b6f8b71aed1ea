"""JSON exports for dashboards that run in a browser.

An export is a folder of files, each a complete document ``{"names": [...], "values": [[...]]}``
of bounded size. The tasks that sort the rows also write the files, so file names sort in row order.
Each task records its per-file row counts in a *tally* file. From these, Spark builds an *index* of
each file's row count and starting offset without rereading the data. A report is a set of exports
that is published and replaced atomically.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    create_map,
    explode,
    format_string,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from forgelens.files import HadoopDirectory
from forgelens.functions.encoding import (
    validate_date_format,
    json_literal,
    encode_for_json,
)
from forgelens.operators.frames import create_literal_df, union_all
from forgelens.session import map_concurrently
from forgelens.sinks.versions import VersionedFolder

# Files are size-limited because tasks buffer them in memory. Only a single-row file may exceed
# the byte limit.
ROWS_PER_FILE = 100_000
BYTES_PER_FILE = 32 * 2**20

# The partition value for an export that isn't partitioned by dashboard.
_UNPARTITIONED = "all"
# The two kinds of output file, JSON documents and row counts, each in its own subfolder.
_DOCUMENTS, _TALLIES = "documents", "tallies"
_INDEX_SCHEMA = (
    "dashboard string, file string, first_position long, rows long, digest string"
)


@dataclass(frozen=True)
class Export:
    """A table to export: all of its columns or the selected ``columns``, sorted by ``order``.

    Attributes:
        dashboards: The dashboards to write in a partitioned export. A ``digest`` column, if
            present, is recorded in the index.
        kept: The other dashboards whose existing partitions are retained, by default all of them.
            They must use the same format as this export.
    """

    rows: DataFrame
    order: Sequence[str] = ()
    columns: Sequence[str] = ()
    dashboards: DataFrame | None = None
    kept: DataFrame | None = None

    def for_each(self, dashboards: DataFrame) -> "Export":
        """Partition by ``dashboard``. Each of ``dashboards`` gets a folder, even without rows."""
        return replace(self, dashboards=dashboards.select("dashboard"))


@dataclass(frozen=True)
class ExportFormat:
    """Output format options for an export.

    ``date_format`` is ``epoch`` (seconds since 1970) or ``iso``. ``indent`` 0 gives compact JSON.
    """

    date_format: str = "epoch"
    indent: int = 0
    rows_per_file: int = ROWS_PER_FILE

    def __post_init__(self) -> None:
        validate_date_format(self.date_format)
        if self.indent < 0 or self.rows_per_file < 1:
            raise ValueError(
                "indent must not be negative, and rows_per_file must be positive"
            )

    def line_break(self, depth: int) -> str:
        return "\n" + " " * self.indent * depth if self.indent else ""

    def empty_document(self, names: Sequence[str]) -> str:
        return json.dumps(
            {"names": list(names), "values": []},
            indent=self.indent or None,
            separators=(",", ": " if self.indent else ":"),
            ensure_ascii=False,
        )


class Report:
    """A folder of exports. If ``dashboard`` is given, reads are filtered to its partition.

    A browser can't list folders, so it reads ``latest.json``, which points to each export's
    ``index``: a JSON Lines file with the relative URL of every ``file``.
    """

    def __init__(self, spark: SparkSession, path: str, dashboard: str | None = None):
        self.spark = spark
        self.folder = VersionedFolder(spark, path, retention=0)
        self._is_shown = (
            lit(True) if dashboard is None else col("dashboard") == dashboard
        )

    def write(
        self,
        exports: Mapping[str, Export],
        export_format: ExportFormat = ExportFormat(),
    ) -> dict[str, int]:
        """Atomically replace the named exports and return their row counts.

        For an export partitioned by dashboard, the other dashboards' partitions are retained.
        """
        version, manifest = self.folder.current()

        def write_export(name: str) -> dict:
            return self._write_export(
                name, exports[name], export_format, manifest.get(name)
            )

        new_entries = map_concurrently(self.spark, write_export, exports)
        self.folder.publish(version + 1, manifest | new_entries, copy_as="latest.json")
        return {name: entry["rows_written"] for name, entry in new_entries.items()}

    def index(self, name: str) -> DataFrame:
        """Return each export ``file`` with its ``dashboard``, ``first_position`` and ``rows``."""
        return self._index(self.folder.current()[1][name]).filter(self._is_shown)

    def digests(self, name: str) -> DataFrame:
        """Return each ``dashboard`` partition of an export, with its ``digest`` or null."""
        if not self.folder.current()[1].get(name, {}).get("is_split"):
            return create_literal_df(self.spark, [], "dashboard string, digest string")
        return self.index(name).select("dashboard", "digest").distinct()

    def files(self, name: str) -> list[str]:
        """Return the paths of an export's files, in row order."""
        index_entries = (
            self.index(name).orderBy("dashboard", "first_position").collect()
        )
        return [self.folder / unquote(entry.file) for entry in index_entries]

    def read(self, name: str) -> DataFrame:
        """Read an export's rows with their values as written, and their ``position`` across files.

        In a partitioned export, each row also has its ``dashboard``, and positions are counted
        per dashboard.
        """
        entry = self.folder.current()[1][name]
        files_df = self._files_in(entry["folders"]).filter(self._is_shown)
        exploded_df = files_df.join(
            self._index(entry).drop("dashboard"), "file"
        ).selectExpr(
            "dashboard",
            "first_position",
            """posexplode(from_json(
                value, 'values array<array<string>>', map('mode', 'FAILFAST')).values)""",
        )
        select_exprs = [
            f"CAST(col[{index}] AS {data_type}) AS `{column}`"
            for index, (column, data_type) in enumerate(entry["columns"].items())
        ]
        if entry["is_split"] and "dashboard" not in entry["columns"]:
            select_exprs.append("dashboard")
        return exploded_df.selectExpr(*select_exprs, "first_position + pos AS position")

    def _write_export(
        self,
        name: str,
        export: Export,
        export_format: ExportFormat,
        previous_entry: dict | None,
    ) -> dict:
        is_partitioned = export.dashboards is not None
        sort_columns = ["dashboard", *export.order] if is_partitioned else export.order
        df = export.rows.orderBy(*sort_columns) if sort_columns else export.rows
        fields = [df.schema[column] for column in export.columns or df.columns]
        encoded_df = df.select(
            (col("dashboard") if is_partitioned else lit(_UNPARTITIONED)).alias(
                "_owner"
            ),
            *(encode_for_json(field, export_format.date_format) for field in fields),
        )
        column_types = dict(encoded_df.dtypes[1:])
        is_partial_overwrite = (
            is_partitioned and previous_entry is not None and previous_entry["is_split"]
        )
        if (
            is_partial_overwrite
            and export.kept is None
            and previous_entry["columns"] != column_types
        ):
            raise ValueError(
                f"{name} already holds dashboards with other columns or date formats"
            )

        documents_df = _encode_documents(encoded_df, export_format)
        placeholders = {
            _DOCUMENTS: export_format.empty_document(column_types),
            _TALLIES: "0",
        }
        if is_partitioned:
            nonempty_dashboards_df = export.rows.select("dashboard").distinct()
            empty_dashboards_df = export.dashboards.select("dashboard").subtract(
                nonempty_dashboards_df
            )
            placeholder_entries = explode(
                create_map(*map(lit, chain(*placeholders.items())))
            )
            documents_df = union_all(
                [
                    documents_df,
                    empty_dashboards_df.select(
                        "*", placeholder_entries.alias("kind", "text")
                    ),
                ]
            )
        location = self.folder.new_data_folder(name)
        folder = HadoopDirectory(self.spark, self.folder / location)
        row_count = _write_documents(documents_df, folder)
        if not row_count and not is_partitioned:
            for kind, text in placeholders.items():
                file_path = (
                    f"kind={kind}/dashboard={_UNPARTITIONED}/part-00000.c000.txt"
                )
                folder.create_text(file_path, text + "\n")

        has_files = row_count or not is_partitioned or not export.dashboards.isEmpty()
        index_df = _positions(
            self._files_in([f"{location}/kind={_TALLIES}"] if has_files else [])
        )
        if is_partitioned and "digest" in export.dashboards.columns:
            index_df = index_df.join(export.dashboards, "dashboard")
        if is_partial_overwrite:
            retained_df = self._index(previous_entry).join(
                export.dashboards, "dashboard", "anti"
            )
            if export.kept is not None:
                retained_df = retained_df.join(export.kept, "dashboard", "semi")
            index_df = union_all([index_df, retained_df])
        entry = {
            "columns": column_types,
            "is_split": is_partitioned,
            "rows_written": row_count,
        }
        return entry | self._write_index(index_df, location)

    def _write_index(self, index: DataFrame, location: str) -> dict:
        """Write the index as a single file for the browser, with a line per file, not per row."""
        observation = Observation()
        index_location = f"{location}-index"
        sorted_df = index.coalesce(1).sortWithinPartitions(
            "dashboard", "first_position"
        )
        data_folders = collect_set(substring_index("file", "/dashboard=", 1)).alias(
            "folders"
        )
        sorted_df.observe(observation, data_folders).write.json(
            self.folder / index_location, compression="none"
        )
        return {
            "index": f"{index_location}/{self.folder.last(f'{index_location}/part-*')}",
            "folders": sorted(map(unquote, observation.get["folders"])),
        }

    def _index(self, entry: dict) -> DataFrame:
        return self.spark.read.json(self.folder / entry["index"], _INDEX_SCHEMA)

    def _files_in(self, locations: Sequence[str]) -> DataFrame:
        if not locations:
            return create_literal_df(
                self.spark, [], "dashboard string, file string, value string"
            )
        reader = self.spark.read.schema("value string, dashboard string")
        return union_all(
            reader.text(self.folder / location, wholetext=True).selectExpr(
                "coalesce(dashboard, '') AS dashboard",
                "regexp_extract(_metadata.file_path, '.*/(data/[0-9a-f]{32}/.*)') AS file",
                "value",
            )
            for location in locations
        )


def _encode_documents(df: DataFrame, export_format: ExportFormat) -> DataFrame:
    """Serialize rows in Spark, then combine consecutive rows of each ``_owner`` into documents.

    Documents are built within each partition, so an export needs no shuffle beyond its sort.
    Each is built in a single UTF-8 buffer that is passed directly to Spark. A Python string would
    be copied at every step, and a single emoji would make each copy four times as large.
    """
    values = concat_ws(
        "," + export_format.line_break(3), *map(json_literal, df.schema[1:])
    )
    row_prefix = export_format.line_break(2) + "[" + export_format.line_break(3)
    row_json = concat(lit(row_prefix), values, lit(export_format.line_break(2) + "]"))
    header, _, footer = export_format.empty_document(df.columns[1:]).rpartition("[]")
    header, footer = (header + "[").encode(), (
        export_format.line_break(1) + "]" + footer
    ).encode()
    max_rows = export_format.rows_per_file
    max_bytes = BYTES_PER_FILE - len(footer) - 1

    def make_record_batch(
        kind: str, dashboard: str, payload: bytes | bytearray, row_count: int = 0
    ) -> pa.RecordBatch:
        offsets = pa.array([0, len(payload)], pa.int32()).buffers()[1]
        text_array = pa.StringArray.from_buffers(1, offsets, pa.py_buffer(payload))
        columns = {
            "kind": [kind],
            "dashboard": [dashboard],
            "text": text_array,
            "rows": [row_count],
        }
        return pa.RecordBatch.from_pydict(columns)

    def split_by_dashboard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Array]]:
        for batch in batches:
            lines = batch["line"].cast(pa.string())
            dashboard_runs = pc.run_end_encode(batch["_owner"])
            run_ends = dashboard_runs.run_ends.to_pylist()
            for dashboard, start, end in zip(
                dashboard_runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield dashboard, lines[start:end]

    def build_files(
        dashboard: str, chunks: Iterator[pa.Array]
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_counts = bytearray(header), [0]
        for lines in chunks:
            while len(lines):
                line_sizes = (
                    pc.binary_length(lines[: max_rows - row_counts[-1]]).to_numpy() + 1
                )
                fit_count = int(
                    line_sizes.cumsum().searchsorted(max_bytes - len(buffer), "right")
                )
                if row_counts[-1] and not fit_count:
                    buffer += footer
                    yield make_record_batch(
                        _DOCUMENTS, dashboard, buffer, row_counts[-1]
                    )
                    buffer = bytearray(header)
                    row_counts.append(0)
                    # The worker holds a batch until it gets the next, so yield an empty batch to
                    # release the previous file's buffer.
                    yield make_record_batch(_DOCUMENTS, dashboard, b"")[:0]
                    continue
                lines_to_append = lines[: fit_count or 1]
                lines = lines[fit_count or 1 :]
                joined_lines = pc.binary_join(
                    pa.ListArray.from_arrays(
                        [0, len(lines_to_append)], lines_to_append
                    ),
                    ",",
                )
                buffer += b"," if row_counts[-1] else b""
                buffer += memoryview(joined_lines[0].as_buffer())
                row_counts[-1] += len(lines_to_append)
        buffer += footer
        yield make_record_batch(_DOCUMENTS, dashboard, buffer, row_counts[-1])
        yield make_record_batch(
            _TALLIES, dashboard, " ".join(map(str, row_counts)).encode()
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dashboard, chunks in groupby(split_by_dashboard(batches), itemgetter(0)):
            yield from build_files(dashboard, (lines for _, lines in chunks))

    lines_df = df.select("_owner", row_json.alias("line"))
    return lines_df.mapInArrow(
        encode_partition, "kind string, dashboard string, text string, rows long"
    )


def _write_documents(documents: DataFrame, folder: HadoopDirectory) -> int:
    """Write one file per document or tally, in order within each task, and return the row count."""
    observation = Observation()
    (
        documents.withColumn("place", monotonically_increasing_id())
        .observe(observation, F.sum("rows").alias("rows"))
        .sortWithinPartitions("kind", "dashboard", "place")
        .select("kind", "dashboard", "text")
        .write.partitionBy("kind", "dashboard")
        .option("maxRecordsPerFile", 1)
        .text(folder.path, compression="none")
    )
    return observation.get["rows"] or 0


def _positions(tallies_df: DataFrame) -> DataFrame:
    """Build the index of each file's starting offset and row count from the tally files.

    Spark names files ``part-<task>-<job>.c<counter>.txt`` and restarts the counter at 0 in every
    folder, so a tally file has the same name as the first document file it describes.
    """
    counts_df = tallies_df.selectExpr(
        "*", "posexplode(CAST(split(value, ' ') AS array<long>))"
    )
    path_stem = regexp_replace(
        "file", rf"{_TALLIES}(/[^/]*/[^/]*)\.c000\.txt$", f"{_DOCUMENTS}$1"
    )
    task_id = regexp_extract("file", r"/part-(\d+)[^/]*$", 1).cast("long")
    write_order_window = Window.partitionBy("dashboard").orderBy(task_id, "pos")
    offsets_df = counts_df.withColumn(
        "first_position", F.sum("col").over(write_order_window) - col("col")
    )
    file_path = format_string("%s.c%03d.txt", path_stem, "pos").alias("file")
    return offsets_df.select(
        "dashboard", file_path, "first_position", col("col").alias("rows")
    )
