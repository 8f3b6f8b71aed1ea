import json
import tracemalloc
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pytest

from forgelens.jobs.reports import export_commit_report
from forgelens.operators.frames import create_literal_df
from forgelens.sinks import exports
from forgelens.sinks.exports import Export, ExportFormat, Report
from tests.support.compare import collect_by_key
from tests.support.tables import at, commit, community

# Synthetic text that exercises JSON escaping and Unicode edge cases.
SPECIAL_CHARACTERS = 'a"é\\\r\n\x00 🧪 ]},'


@pytest.fixture
def report(spark, tmp_path) -> Report:
    return Report(spark, tmp_path)


def read_report_files(report: Report, name: str) -> list[str]:
    return [Path(path).read_bytes().decode() for path in report.files(name)]


@pytest.mark.parametrize(
    ("layout", "time", "style"),
    [
        (ExportFormat(), 1425781800, {"separators": (",", ":")}),
        (ExportFormat("iso", indent=4), "2015-03-08T02:30:00", {"indent": 4}),
    ],
)
def test_exported_file_matches_json_dumps(spark, report, layout, time, style):
    df = create_literal_df(
        spark,
        [
            (1, SPECIAL_CHARACTERS, at("2015-03-08 02:30"), timedelta(hours=-1), 0.5),
            (2, "", None, None, float("nan")),
        ],
        "id long, text string, time timestamp_ntz, span interval day to second, ratio double",
    )
    assert report.write({"t": Export(df, order=["id"])}, layout) == {"t": 2}
    expected = {
        "names": df.columns,
        "values": [
            [1, SPECIAL_CHARACTERS, time, -3600, 0.5],
            [2, "", None, None, None],
        ],
    }
    assert read_report_files(report, "t") == [
        json.dumps(expected, ensure_ascii=False, **style) + "\n"
    ]
    assert collect_by_key(report.read("t"), "id", "text", "time") == {
        1: (SPECIAL_CHARACTERS, time),
        2: ("", None),
    }


@pytest.mark.usefixtures("many_partitions")
def test_preserves_sort_order_across_partitions_and_files(spark, report):
    df = spark.range(100).selectExpr("id", "-id AS hidden")
    report.write(
        {"t": Export(df, order=["hidden"], columns=["id"])},
        ExportFormat(rows_per_file=7),
    )
    values_per_file = [
        json.loads(text)["values"] for text in read_report_files(report, "t")
    ]
    assert report.files("t") == sorted(report.files("t"))
    assert all(1 <= len(values) <= 7 for values in values_per_file)
    assert [row for values in values_per_file for row in values] == [
        [n] for n in reversed(range(100))
    ]
    assert collect_by_key(report.read("t"), "id", "position") == {
        n: 99 - n for n in range(100)
    }


def test_index_lists_all_files_in_order_across_skewed_dashboards(
    spark, report, tmp_path
):
    df = spark.range(1_040).selectExpr(
        "id", "concat('tallies ', greatest(id - 1010, 0) div 3)"
    )
    df = df.toDF("id", "dashboard")
    export = Export(df, ["id"], ["id"]).for_each(df.select("dashboard").distinct())
    report.write({"t": export}, ExportFormat(rows_per_file=1))
    assert set(report.files("t")) == set(
        map(str, tmp_path.glob("**/kind=documents/*/part-*"))
    )
    values_per_file = [
        json.loads(text)["values"] for text in read_report_files(report, "t")
    ]
    assert values_per_file == [[[row_id]] for row_id in range(1_040)]


def test_rerun_overwrites_all_files_even_with_empty_table(spark, report, tmp_path):
    report.write({"t": Export(spark.range(9))}, ExportFormat(rows_per_file=2))
    report.write({"t": Export(spark.range(0))})
    assert read_report_files(report, "t") == ['{"names":["id"],"values":[]}\n']
    assert report.read("t").count() == 0
    manifest_entry = json.loads((tmp_path / "latest.json").read_text())["t"]
    index_entries = map(
        json.loads, (tmp_path / manifest_entry["index"]).read_text().splitlines()
    )
    assert [f"{tmp_path}/{entry['file']}" for entry in index_entries] == report.files(
        "t"
    )


def test_rerun_deletes_only_folders_created_by_current_application(
    spark, report, tmp_path
):
    other_app_dir = tmp_path / "data" / "from-another-application"
    other_app_dir.mkdir(parents=True)
    for row_count in (3, 4):
        report.write({"t": Export(spark.range(row_count))})
    assert report.folder.unused_folders() == [str(other_app_dir)]
    assert report.read("t").count() == 4


def test_sorts_messages_by_author_date_and_repositories_by_id(
    spark, report, tables, tmp_path
):
    author_dates = {4: "2015-01-01", 3: "2015-01-01", 1: "2015-02-01", 2: None}
    table_rows = community(
        scmlog=[
            commit(commit_id, author_date=day)
            for commit_id, day in author_dates.items()
        ],
        repositories=[{"id": repo_id, "community": "Alpha"} for repo_id in (10, 1, 9)],
    )
    export_commit_report(spark, tables(**table_rows), tmp_path)
    for name, expected_ids in {
        "scm-messages": [2, 3, 4, 1],
        "scm-repos": [1, 9, 10],
    }.items():
        documents = map(json.loads, read_report_files(report, name))
        assert [
            row[0] for document in documents for row in document["values"]
        ] == expected_ids


def test_rejects_unknown_date_format_before_writing(spark, tables, tmp_path):
    with pytest.raises(ValueError, match="unknown date format"):
        export_commit_report(
            spark, tables(**community()), tmp_path, date_format="julian"
        )
    assert not list(tmp_path.iterdir())


def test_task_buffers_only_one_copy_of_file(spark, report, monkeypatch):
    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return original_map_in_arrow(df, func, schema)

    df, captured_funcs = spark.range(1), []
    original_map_in_arrow = type(df).mapInArrow
    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    report.write({"t": Export(df)})
    line = json.dumps([SPECIAL_CHARACTERS + "x" * 200], ensure_ascii=False)
    batch = pa.RecordBatch.from_pylist([{"_owner": "all", "line": line}] * 1_000)
    tracemalloc.start()
    document, _ = captured_funcs[0](iter([batch] * 20))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        json.loads(document["text"][0].as_py())["values"] == [json.loads(line)] * 20_000
    )
    assert peak_bytes < 1.5 * document.nbytes


def test_only_single_row_files_can_exceed_size_limit(spark, report, monkeypatch):
    monkeypatch.setattr(exports, "BYTES_PER_FILE", 1_000)
    df = spark.range(0, 60, 1, 1).selectExpr(
        "id", "repeat('🧪', if(id = 30, 500, 25)) AS text"
    )
    report.write({"t": Export(df)})
    files = [
        (len(text.encode()), json.loads(text)["values"])
        for text in read_report_files(report, "t")
    ]
    assert [values for size, values in files if size > 1_000] == [[[30, "🧪" * 500]]]
    assert [tuple(row) for _, values in files for row in values] == df.collect()
    assert len(files) == 9
    assert collect_by_key(report.read("t"), "id", "position") == {
        n: n for n in range(60)
    }


def test_task_releases_buffer_before_building_next_file(spark, report, monkeypatch):
    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return original_map_in_arrow(df, func, schema)

    df, captured_funcs = spark.range(1), []
    original_map_in_arrow = type(df).mapInArrow
    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    report.write({"t": Export(df)}, ExportFormat(rows_per_file=20_000))
    batch = pa.RecordBatch.from_pylist(
        [{"_owner": "all", "line": json.dumps(["x" * 200])}] * 1_000
    )
    tracemalloc.start()
    sizes = [
        output_batch.nbytes for output_batch in captured_funcs[0](iter([batch] * 60))
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes.count(max(sizes)) == 3
    assert peak_bytes < 1.5 * max(sizes)
