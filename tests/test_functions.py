from datetime import date, timedelta

import pytest
from pyspark.sql import Column

from forgelens.functions import changes, text, times
from forgelens.operators.frames import create_literal_df
from tests.support.tables import at


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression: Column, schema: str, inputs: list) -> list:
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        return (
            create_literal_df(spark, rows, schema)
            .select(expression)
            .toArrow()[0]
            .to_pylist()
        )

    return evaluate_expression


def test_offsets_truncate_toward_zero_and_wrap(evaluate):
    offsets = [0, 19800, -12600, -1800, 39600, 43200, 46800, 50400, None]
    assert evaluate(times.tz_offset_hours("x"), "x int", offsets) == [
        0,
        5,
        -3,
        0,
        11,
        -12,
        -11,
        -10,
        None,
    ]


def test_timestamps_in_dst_gap_are_not_shifted(evaluate):
    utc_col = times.iso_text(times.to_utc("local", "offset"))
    local_times = [(at("2015-03-08 03:30"), 3600), (at("2015-03-08 03:30"), None)]
    assert evaluate(utc_col, "local timestamp_ntz, offset int", local_times) == [
        "2015-03-08T02:30:00",
        None,
    ]
    timestamps = [at("2015-03-08 02:30"), at("2015-10-01"), at("1969-12-31 23:59:59")]
    seconds = evaluate(times.epoch_seconds("x"), "x timestamp_ntz", timestamps)
    assert seconds == [1425781800, 1443657600, -1]


def test_days_between_uses_elapsed_time_not_calendar_days(evaluate):
    intervals = [
        (at("2015-01-01 23:00"), at("2015-01-02 01:00")),
        (at("2015-01-02 12:00"), at("2015-01-01 00:00")),
        (at("2015-03-08 02:30"), at("2015-03-09 03:00")),
    ]
    days = evaluate(
        times.days_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", intervals
    )
    assert days == [0, -1, 1]


def test_durations_truncate_toward_zero(evaluate):
    durations = [timedelta(seconds=1.9), timedelta(seconds=-1.9), timedelta(days=2)]
    seconds = evaluate(
        times.interval_seconds("x"), "x interval day to second", durations
    )
    assert seconds == [1, -1, 172800]


def test_timestamps_must_be_iso_and_timezone_naive():
    assert times.parse_moment(date(2015, 10, 1)) == at("2015-10-01 00:00")
    for invalid_value in ("last week", "2015-10-01T00:00:00+02:00"):
        with pytest.raises(ValueError):
            times.parse_moment(invalid_value)


def test_excerpts_trim_only_spaces_and_truncate_by_code_point(evaluate):
    messages = ["  \tindented", " " + "🧪" * 31, "", None]
    assert evaluate(text.extract_excerpt("x"), "x string", messages) == [
        "\tindented",
        "🧪" * 30,
        "",
        None,
    ]


def test_author_label_is_null_when_name_is_null(evaluate):
    authors = [("Ann", "One"), ("", "One"), (None, "One")]
    labels = evaluate(
        text.format_author_label("name", "org"), "name string, org string", authors
    )
    assert labels == ["Ann (One)", " (One)", None]


def test_change_id_uses_last_valid_trailer_regardless_of_message_length(evaluate):
    first_id = "I" + "a" * 40
    second_id = "I" + "b" * 40
    messages = [
        f"Change-Id: {first_id}\n{'filler ' * 20_000}\n"
        f"Change-Id: {second_id} \t\r\nSee Change-Id: {first_id}",
        f"Title Change-Id: {first_id}",
        f"Change-Id: {first_id}0",
    ]
    assert evaluate(text.extract_change_id("x"), "x string", messages) == [
        second_id,
        None,
        None,
    ]


def test_uploaded_status_opens_review_only_for_patchset_one(evaluate):
    patchsets = ["1", "01", "1.0", "", "10", "1abc", "1d"]
    rows = [("status", patchset, "UPLOADED") for patchset in patchsets] + [
        ("Upload", None, None)
    ]
    is_opening = evaluate(
        changes.is_review_opening(),
        "field string, old_value string, new_value string",
        rows,
    )
    assert is_opening == [True, True, True, False, False, False, False, True]


def test_patchset_numbers_are_plain_digits(evaluate):
    raw_values = ["01", "1\n", " 1", "1234567890", "١"]
    numbers = evaluate(changes.patchset_number(), "old_value string", raw_values)
    assert numbers == [1, None, None, None, None]
