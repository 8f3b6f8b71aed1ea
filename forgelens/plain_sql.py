"""Reference SQL implementations of each job, run in DuckDB against the input tables.

The statements live in ``sql`` directories next to the jobs. They are written for clarity, using the
self-joins and whole-group windows that the Spark plans avoid, and the tests validate the jobs
against them. Within a statement, ``$name`` is a placeholder for the statement with that name.
"""

from collections.abc import Iterator
from pathlib import Path
from string import Template

_PACKAGE = Path(__file__).parent


def list_statement_names() -> Iterator[str]:
    """Return the names of all SQL statements."""
    return (path.stem for path in sorted(_PACKAGE.glob("*/sql/*.sql")))


def plain_sql(name: str) -> str:
    """Load the named SQL statement with all referenced statements inlined."""
    for path in _PACKAGE.glob(f"*/sql/{name}.sql"):
        return inline_subqueries(path.read_text(encoding="utf-8"))
    raise KeyError(name)


def inline_subqueries(statement: str) -> str:
    """Replace each ``$name`` placeholder with the named statement as a subquery."""
    template = Template(statement)
    subqueries = {name: f"(\n{plain_sql(name)})" for name in template.get_identifiers()}
    return template.substitute(subqueries)
