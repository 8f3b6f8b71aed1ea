"""Expressions that classify ``review_changes`` rows. String comparison is exact by default."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from forgelens.functions.text import TextCollation

VOTE_SCORES = ("-2", "-1", "1", "2")

_DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def is_upload(collation: TextCollation = TextCollation.EXACT) -> Column:
    """Match patchset uploads, logged as an ``Upload`` row or a status change to ``UPLOADED``."""
    return collation.is_any("field", "Upload") | _is_status_change_to(
        collation, "UPLOADED"
    )


def is_review_opening(collation: TextCollation = TextCollation.EXACT) -> Column:
    """Match uploads that open a review: any ``Upload`` row, or the status change for patchset 1.

    The patchset is parsed from a string: ``01`` and ``1.0`` equal 1, but ``1abc`` and ``1d`` don't.
    """
    patchset = col("old_value")
    is_first_patchset = patchset.rlike(_DECIMAL_NUMBER) & (
        patchset.try_cast("double") == 1
    )
    return is_upload(collation) & (
        collation.is_any("field", "Upload") | is_first_patchset
    )


def is_merge() -> Column:
    return expr("field = 'status' AND new_value = 'MERGED'")


def is_review_closing(collation: TextCollation = TextCollation.EXACT) -> Column:
    return _is_status_change_to(collation, "MERGED", "ABANDONED")


def is_code_review() -> Column:
    return expr("field = 'Code-Review'")


def is_scored_vote() -> Column:
    """Match code review votes with a non-zero score from ``VOTE_SCORES``."""
    return is_code_review() & col("new_value").isin(*VOTE_SCORES)


def is_test_result() -> Column:
    """Match test run results."""
    return expr("field = 'Verified'")


def is_negative_vote() -> Column:
    """Match negative votes from a reviewer or a test run."""
    return expr("field IN ('Code-Review', 'Verified') AND new_value IN ('-1', '-2')")


def is_dashboard_event(collation: TextCollation = TextCollation.EXACT) -> Column:
    """Match changes shown as dashboard events: any non-null ``field`` other than ``Upload``."""
    return ~collation.is_any("field", "Upload")


def has_patchset(collation: TextCollation = TextCollation.EXACT) -> Column:
    """Match changes that apply to a single patchset rather than the whole review."""
    return ~collation.is_any("old_value", "")


def patchset_number() -> Column:
    """Parse the patchset as an integer, or return null unless it consists of 1 to 9 digits."""
    patchset = col("old_value")
    return when(patchset.rlike(r"\A[0-9]{1,9}\z"), patchset.try_cast("int"))


def _is_status_change_to(collation: TextCollation, *statuses: str) -> Column:
    return collation.is_any("field", "status") & collation.is_any(
        "new_value", *statuses
    )
