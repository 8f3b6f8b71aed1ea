"""Read input tables from CSV dumps.

A dump is a folder of UTF-8 files, each with a header and LF-terminated records. Quotes inside a
quoted field are doubled. An empty field is null, while ``""`` is an empty string. Messages contain
line breaks, so files are not splittable: dump a large table to multiple files.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from forgelens.sources.schemas import declared_schema

# MySQL's placeholder for a missing date.
ZERO_DATE = "0000-00-00 00:00:00"

# Quotes are escaped by doubling. The second option's default drops NUL characters near a quote.
CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_CORRUPT_RECORD_COLUMN = "_malformed"


def read_dump(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read all records of a dump, cast to the table's schema, adding ``problem`` and ``record``.

    Both columns are null for a valid record. Otherwise ``problem`` is ``field count`` or lists
    the columns that failed to cast, and ``record`` preserves the raw text. The read fails if the
    header does not match the declared columns.
    """
    schema = declared_schema(table)
    raw_df = spark.read.csv(
        folder,
        schema=", ".join(
            f"{name} string" for name in [*schema.names, _CORRUPT_RECORD_COLUMN]
        ),
        header=True,
        enforceSchema=False,
        multiLine=True,
        # An explicit line separator preserves carriage returns inside fields.
        lineSep="\n",
        # The parser reads empty fields as this sentinel. The default also matches empty strings.
        nullValue=uuid4().hex,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        **CSV_QUOTE_OPTIONS,
    )
    casts, errors = [], []
    for field in schema:
        text = _build_text_expression(field)
        casts.append(f"try_cast({text} AS {field.dataType.simpleString()})")
        if not isinstance(field.dataType, StringType):
            errors.append(
                f"if({text} IS NOT NULL AND {casts[-1]} IS NULL, '{field.name}', NULL)"
            )
    invalid_columns = f"nullif(concat_ws(',', {', '.join(errors)}), '')"
    validated_df = raw_df.selectExpr(
        "*",
        f"if({_CORRUPT_RECORD_COLUMN} IS NULL, {invalid_columns}, 'field count') AS problem",
    )
    record_json = f"to_json(struct({', '.join(schema.names)}))"
    return validated_df.selectExpr(
        *(
            f"{cast_expr} AS {name}"
            for cast_expr, name in zip(casts, schema.names, strict=True)
        ),
        "problem",
        f"if(problem IS NULL, NULL, coalesce({_CORRUPT_RECORD_COLUMN}, {record_json})) AS record",
    )


def _build_text_expression(field: StructField) -> str:
    if isinstance(field.dataType, TimestampNTZType):
        return f"nullif({field.name}, '{ZERO_DATE}')"
    return field.name
