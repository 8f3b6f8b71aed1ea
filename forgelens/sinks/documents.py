"""Schemas of the four document types in a dashboard's search index."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Maps index field types to Spark types. `text` is tokenized for full-text search, while
# `keyword` is only matched as a whole value.
SPARK_TYPES = {
    "long": "bigint",
    "integer": "int",
    "date": "timestamp_ntz",
    "keyword": "string",
    "text": "string",
}


@dataclass(frozen=True)
class DocumentType:
    """A document schema. ``key`` names the field that identifies a document within its type."""

    key: str
    fields: Mapping[str, str]

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the schema's fields, cast to their declared types, plus any ``extra_columns``.

        A value that can't be cast becomes null; its row is not dropped.
        """
        cast_exprs = (
            f"try_cast({name} AS {SPARK_TYPES[field_type]}) AS {name}"
            for name, field_type in self.fields.items()
        )
        return df.selectExpr(
            *cast_exprs, *(name for name in extra_columns if name not in self.fields)
        )

    def mapping(self) -> dict:
        """Return the field mapping used to create a search index."""
        return {
            "properties": {
                name: {"type": field_type} for name, field_type in self.fields.items()
            }
        }

    def json_schema(self) -> str:
        """Return the DDL schema of a JSON-encoded document, with dates as strings."""
        types = {**SPARK_TYPES, "date": "string"}
        return ", ".join(
            f"{name} {types[field_type]}" for name, field_type in self.fields.items()
        )


# The fields of each document type, in order, with the types that dashboards expect.
DOCUMENT_TYPES = {
    "repo": DocumentType(
        key="repo_id",
        fields={
            "repo_id": "long",
            "repo_name": "keyword",
            "project_id": "long",
            "project_name": "keyword",
        },
    ),
    "commit": DocumentType(
        key="id",
        fields={
            "id": "long",
            "author_date": "date",
            "commit_date": "date",
            "utc_author": "date",
            "utc_commit": "date",
            "message": "text",
            "hash": "keyword",
            "tz": "long",
            "author_uuid": "keyword",
            "author_name": "keyword",
            "bot": "long",
            "added": "long",
            "removed": "long",
            "org_id": "long",
            "org_name": "keyword",
            "repo_id": "long",
            "repo_name": "keyword",
            "project_id": "long",
            "project_name": "keyword",
            "branch_name": "keyword",
            "dashboard": "keyword",
        },
    ),
    "review": DocumentType(
        key="id",
        fields={
            "id": "long",
            "review": "keyword",
            "summary": "text",
            "submitter": "long",
            "status": "keyword",
            "uuid": "keyword",
            "branch": "keyword",
            "url": "keyword",
            "githash": "keyword",
            "project": "keyword",
            "opened": "date",
            "closed": "date",
            "timeopen": "long",
            "patchsets": "long",
            "name": "keyword",
            "bot": "long",
            "dashboard": "keyword",
        },
    ),
    "event": DocumentType(
        key="id",
        fields={
            "id": "long",
            "review": "keyword",
            "uuid": "keyword",
            "field": "keyword",
            "patchset": "integer",
            "tag": "keyword",
            "event_date": "date",
            "name": "keyword",
            "bot": "long",
            "opened": "date",
            "closed": "date",
            "branch": "keyword",
            "project": "keyword",
            "patchsets": "long",
            "status": "keyword",
            "timeopen": "long",
            "dashboard": "keyword",
        },
    ),
}
