"""Identity resolution: map accounts to persons, and persons to their employers."""

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.functions.times import TimestampLike, timestamp_ntz_literal
from forgelens.operators.joins import lookup_join
from forgelens.operators.periods import covers, has_skewed_keys
from forgelens.sources import Source

# Commit and review account ids overlap but have different owners, so each column maps to a family.
ACCOUNT_FAMILIES = {"author_id": "scm", "submitted_by": "scr", "changed_by": "scr"}

# A source opens each table once, so a table's skew check can be reused across all its plans.
_skew_cache: WeakKeyDictionary[DataFrame, bool] = WeakKeyDictionary()


def account_owners(
    source: Source, account_col: str, person_col: str = "uuid"
) -> DataFrame:
    """Return the mapping from account ids (``account_col``) to their owners (``person_col``)."""
    return (
        source.table("people_uidentities")
        .filter(f"family = '{ACCOUNT_FAMILIES[account_col]}'")
        .selectExpr(f"people_id AS {account_col}", f"uuid AS {person_col}")
    )


def with_person(
    df: DataFrame,
    source: Source,
    account_col: str,
    person_col: str = "uuid",
    how: str = "inner",
) -> DataFrame:
    """Add the owner of each row's account. Unmapped rows are dropped unless ``how`` is ``left``."""
    return lookup_join(
        df, account_owners(source, account_col, person_col), account_col, how
    )


def profiles(source: Source) -> DataFrame:
    """Return ``uuid``, ``name`` and ``bot`` for every known person."""
    return source.table("uidentities").selectExpr("uuid", "name", "is_bot AS bot")


def account_profiles(source: Source, account_col: str, how: str) -> DataFrame:
    """Join mapped accounts to their owner's profile; a ``left`` join keeps owners without one.

    Pre-joining these tables means the much larger activity tables need only one lookup join.
    """
    return lookup_join(
        account_owners(source, account_col), profiles(source), "uuid", how
    )


def distinct_owner_profiles(
    df: DataFrame, source: Source, account_col: str, *group_cols: str
) -> DataFrame:
    """Return the distinct profiles of the known account owners in ``df``, per ``group_cols``."""
    owners = with_person(
        df.select(account_col, *group_cols).distinct(), source, account_col
    )
    return owners.select("uuid", *group_cols).distinct().join(profiles(source), "uuid")


def employments(source: Source) -> DataFrame:
    """Return enrollment periods: ``uuid``, ``org_id``, ``org_name``, ``valid_from``, ``valid_to``.

    An enrollment's start and end dates are both exclusive. A null start always matches; a non-null
    start with a null end never does.
    """
    return source.table("enrollments").selectExpr(
        "uuid",
        "organization_id AS org_id",
        "organization_name AS org_name",
        "start_date + INTERVAL 1 MICROSECOND AS valid_from",
        "end_date AS valid_to",
    )


def employers_at(source: Source, as_of: TimestampLike) -> DataFrame:
    """Return the lowest ``org_id`` for each person enrolled at ``as_of``."""
    active_periods = (
        employments(source)
        .withColumn("at", timestamp_ntz_literal(as_of))
        .filter(covers("at"))
    )
    return active_periods.groupBy("uuid").agg(F.min("org_id").alias("org_id"))


def has_skewed_employments(source: Source) -> bool:
    """Return whether any person has too many enrollments to compare pairwise with their commits."""
    enrollments = source.table("enrollments")
    if enrollments not in _skew_cache:
        _skew_cache[enrollments] = has_skewed_keys(enrollments, "uuid")
    return _skew_cache[enrollments]
