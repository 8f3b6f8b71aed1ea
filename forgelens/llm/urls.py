"""Column expressions that parse URLs and tolerate malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_remove,
    coalesce,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    rtrim,
    size,
    split,
    try_url_decode,
    when,
)

from forgelens.llm.frames import let

# An optional scheme and user, then the host, an optional port, and the path.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^\s/?#:]*)[^/?#]*([^?#]*)"
)

# Second-level domains used for registration under country-code TLDs, as in ``co.uk``.
_SECOND_LEVEL_DOMAINS = "ac|co|com|edu|gob|gouv|gov|ne|net|or|org"
_SUFFIX_PATTERN = rf"(?:(?:{_SECOND_LEVEL_DOMAINS})\.[a-z]{{2}}|[^.]+)"


def host(url: Column) -> Column:
    """Extract the lowercase host without user, port or trailing dot, or null if there is none."""
    host_name = rtrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("."))
    return nullif(host_name, lit(""))


def path_segments(url: Column) -> Column:
    """Extract path segments, percent-decoded where possible, dropping empty and ``.`` segments.

    As in a browser, ``..`` removes the preceding segment, if there is one.
    """

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    def resolve_dot_segments(segments: Column) -> Column:
        resolved = aggregate(segments, array().cast("array<string>"), apply_segment)
        return when(array_contains(segments, ".."), resolved).otherwise(segments)

    path = regexp_extract(url, _URL_PATTERN, 2)
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    return let(
        array_remove(array_remove(split(decoded, "/"), ""), "."), resolve_dot_segments
    )


def suffix(host_name: Column) -> Column:
    """Extract the host's public suffix, such as ``org`` or ``co.uk``."""
    return regexp_extract(host_name, rf"(?:^|\.)({_SUFFIX_PATTERN})$", 1)


def domain(host_name: Column) -> Column:
    """Extract the registrable domain: the public suffix plus the preceding label."""
    return regexp_extract(host_name, rf"(?:^|\.)((?:[^.]+\.)?{_SUFFIX_PATTERN})$", 1)
