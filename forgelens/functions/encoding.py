"""Expressions that serialize column values to JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import (
    DayTimeIntervalType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    TimestampNTZType,
)

from forgelens.functions.times import epoch_seconds, interval_seconds, iso_text

DATE_FORMATS = {"epoch": epoch_seconds, "iso": iso_text}


def validate_date_format(date_format: str) -> None:
    if date_format not in DATE_FORMATS:
        raise ValueError(
            f"unknown date format {date_format!r}; use one of {list(DATE_FORMATS)}"
        )


def encode_for_json(field: StructField, date_format: str) -> Column:
    """Convert a column to a JSON-compatible type.

    Timestamps use ``date_format``, intervals become seconds, and non-finite floats become null.
    """
    column = col(field.name)
    if isinstance(field.dataType, TimestampNTZType):
        return DATE_FORMATS[date_format](column).alias(field.name)
    if isinstance(field.dataType, DayTimeIntervalType):
        return interval_seconds(column).alias(field.name)
    if isinstance(field.dataType, FloatType | DoubleType):
        return when(F.abs(column) < float("inf"), column).alias(field.name)
    return column


def json_literal(field: StructField) -> Column:
    """Serialize each value of a column produced by ``encode_for_json`` as a JSON literal."""
    if isinstance(field.dataType, IntegralType):
        return expr(f"coalesce(CAST(`{field.name}` AS string), 'null')")
    return expr(f"coalesce(to_json(CAST(`{field.name}` AS variant)), 'null')")
