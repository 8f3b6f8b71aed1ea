"""String expressions for commit messages, review titles and names."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collate,
    concat,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    rtrim,
    substring,
    transform,
    trim,
    try_element_at,
)

from forgelens.functions.times import ColumnLike, as_column

EXCERPT_LENGTH = 30
MIN_TERM_LENGTH = 3

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"
# The m flag makes anchors match on every line; the d flag makes \n the only line terminator.
_CHANGE_ID_PATTERN = r"(?md)^Change-Id: (I[0-9a-f]{40})[\r \t]*$"


class TextCollation(StrEnum):
    """Rules for string equality. They affect comparisons only and never modify the values.

    ``LOOSE`` matches the typical collation of a crawler's database: it ignores case and trailing
    spaces but is accent-sensitive.
    """

    EXACT = "exact"
    LOOSE = "loose"

    def key(self, text: ColumnLike) -> Column:
        """Return the join or grouping key for ``text`` under this collation."""
        return (
            lower_case(rtrim(text)) if self is TextCollation.LOOSE else as_column(text)
        )

    def is_any(self, text: ColumnLike, *values: str) -> Column:
        return self.key(text).isin(*(self.key(lit(value)) for value in values))


def extract_excerpt(message: ColumnLike) -> Column:
    """Truncate a message for display in a dashboard. Only leading spaces are trimmed."""
    return substring(ltrim(message), 1, EXCERPT_LENGTH)


def format_author_label(name: ColumnLike, organization: ColumnLike) -> Column:
    """Return ``Name (Organization)``, or null if the author has no name."""
    return concat(name, lit(" ("), organization, lit(")"))


def lower_case(text: ColumnLike) -> Column:
    """Lowercase using Unicode rules, since plain ``lower`` depends on the executor's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def terms(text: ColumnLike) -> Column:
    """Tokenize Unicode text into lowercase words of at least ``MIN_TERM_LENGTH`` characters."""
    words = transform(regexp_extract_all(text, lit(_WORD_PATTERN), 0), lower_case)
    return F.filter(words, lambda word: length(word) >= MIN_TERM_LENGTH)


def extract_change_id(message: ColumnLike) -> Column:
    """Return the review id from a message's last ``Change-Id:`` line, or null if there is none."""
    return try_element_at(
        regexp_extract_all(message, lit(_CHANGE_ID_PATTERN), 1), lit(-1)
    )


def normalize_text(text: ColumnLike) -> Column:
    """Trim and lowercase text for comparing names and email addresses."""
    return lower_case(trim(text))
