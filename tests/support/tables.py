"""Builders for input rows. Each returns a default row whose fields a test can override."""

from collections.abc import Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from forgelens.sources.schemas import TABLE_SCHEMAS, declared_schema

at = datetime.fromisoformat


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema.

    Timestamps may be given as ISO strings; omitted columns are null.
    """
    schema = to_arrow_schema(declared_schema(name))
    timestamp_cols = {
        field.name for field in schema if pa.types.is_timestamp(field.type)
    }
    assert all(
        set(row) <= set(schema.names) for row in rows
    ), f"unknown column in {name}"
    parsed_rows = [
        {
            key: at(v) if key in timestamp_cols and isinstance(v, str) else v
            for key, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(parsed_rows, schema)


def write_tables(output_dir: Path, tables: Mapping[str, list[dict] | None]) -> Path:
    """Write all input tables, except those given as ``None``."""
    for name in TABLE_SCHEMAS:
        if tables.get(name, []) is not None:
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])),
                output_dir / f"{name}.parquet",
            )
    return output_dir


def commit(id: int, **changes: object) -> dict:
    return {
        "id": id,
        "rev": f"hash{id}",
        "author_id": 1,
        "repository_id": 1,
        "author_date": "2015-10-05 10:00",
        "author_date_tz": 0,
        "commit_date": "2015-10-05 12:00",
        "commit_date_tz": 0,
        "message": f"Change {id}",
        **changes,
    }


def issue(id: int, **changes: object) -> dict:
    return {
        "id": id,
        "issue": str(id),
        "summary": f"Review {id}",
        "submitted_by": 1,
        "status": "MERGED",
        "tracker_id": 1,
        "branch": "master",
        "url": f"https://review.example/{id}",
        "change_id": f"I{id:040x}",
        "project": "core",
        **changes,
    }


def change(
    id: int, issue_id: int, field: str, new_value: str, timestamp: str | None, **changes
) -> dict:
    return {
        "id": id,
        "issue_id": issue_id,
        "field": field,
        "old_value": "1",
        "new_value": new_value,
        "changed_by": 1,
        "changed_on": timestamp,
        **changes,
    }


def enrollment(
    uuid: str, org_id: int | None, start_date: str | None, end_date: str | None
) -> dict:
    return {
        "uuid": uuid,
        "organization_id": org_id,
        "organization_name": org_id and f"Org {org_id}",
        "start_date": start_date,
        "end_date": end_date,
    }


def community(**changes: list[dict] | None) -> dict:
    """Build valid input tables for a small community.

    Account n in either family maps to person ``p<n>``. Unless ``actions`` is given, every commit
    touches one file on master.
    """
    person_ids = range(1, 5)
    commits = changes.get("scmlog") or []
    return {
        "actions": [
            {"commit_id": row["id"], "branch_id": 1, "file_id": 1} for row in commits
        ],
        "branches": [{"id": 1, "name": "master"}, {"id": 2, "name": "dev"}],
        "repositories": [
            {
                "id": 1,
                "name": "core",
                "uri": "git/core",
                "type": "git",
                "community": "Alpha",
            }
        ],
        "people_uidentities": [
            {"people_id": n, "family": family, "uuid": f"p{n}"}
            for n in person_ids
            for family in ("scm", "scr")
        ],
        "uidentities": [
            {"uuid": f"p{n}", "name": f"Person {n}", "is_bot": 0} for n in person_ids
        ],
        "trackers": [{"id": 1, "retrieved_on": "2016-01-01", "community": "Alpha"}],
        **changes,
    }
