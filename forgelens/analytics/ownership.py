"""Code ownership metrics: which files still have active authors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, when, zeroifnull

from forgelens.analytics._inputs import HUMAN_AUTHOR_FILTER
from forgelens.operators.frames import union_all
from forgelens.operators.joins import lookup_join
from forgelens.plans.commits import MAIN_BRANCH
from forgelens.plans.identity import account_profiles
from forgelens.sources import Source, SourceLike, open_source
from forgelens.workspace import Intermediate

ACTIVE_QUARTERS = 4

_FILE_COUNT_CONDITIONS = {
    "files": "present",
    "unattributed_files": "present AND authored IS NULL",
    "orphaned_files": "present AND authored IS NOT NULL AND keepers = 0",
    "single_keeper_files": "present AND keepers = 1",
}


def orphaned_code_history(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the files on master with one or no active owners, per repository and quarter.

    A file's active owners (``keepers``) are its human authors who changed any file in the last four
    quarters. A file is orphaned if it had authors but has no active owner, and unattributed if it
    never had an author. File state is computed only for the quarters in which it changes, and the
    totals are running sums of those deltas over each repository's calendar.
    """
    file_changes = Intermediate(
        _get_latest_file_changes(open_source(spark, source)), last=F.max("quarter")
    )
    last_quarter = file_changes.metrics["last"] or 0
    file_keys = ["repository_id", "file_id"]
    quarter_window = Window.orderBy("quarter")
    file_window = quarter_window.partitionBy(*file_keys)
    file_states = (
        union_all(
            [
                file_changes.rows,
                _compute_active_owner_deltas(file_changes.rows).filter(
                    f"quarter <= {last_quarter}"
                ),
            ]
        )
        .groupBy(*file_keys, "quarter")
        .agg(F.max("latest").alias("latest"), F.sum("step").alias("step"))
        .withColumns(
            {
                "present": ~F.max("latest").over(file_window)["deletes"],
                "authored": F.max("step").over(file_window),
                "keepers": zeroifnull(F.sum("step").over(file_window)),
            }
        )
        .withColumns(
            {
                name: expr(condition).cast("long")
                for name, condition in _FILE_COUNT_CONDITIONS.items()
            }
        )
    )
    deltas = file_states.withColumns(
        {n: col(n) - lag(n, 1, 0).over(file_window) for n in _FILE_COUNT_CONDITIONS}
    )
    first_quarters = file_changes.rows.groupBy("repository_id").agg(
        F.min("quarter").alias("first")
    )
    calendar = first_quarters.selectExpr(
        "repository_id", f"explode(sequence(first, {last_quarter})) AS quarter"
    )
    running_totals = (
        F.sum(n).over(quarter_window.partitionBy("repository_id")).alias(n)
        for n in _FILE_COUNT_CONDITIONS
    )
    return (
        union_all([deltas, calendar])
        .groupBy("repository_id", "quarter")
        .agg(*(F.sum(name).alias(name) for name in _FILE_COUNT_CONDITIONS))
        .select("repository_id", "quarter", *running_totals)
        .withColumn("quarter", expr("make_date(quarter div 4, quarter % 4 * 3 + 1, 1)"))
    )


def _get_latest_file_changes(source: Source) -> DataFrame:
    """Return the ``latest`` change per file, author and ``quarter`` index; deletions win ties."""
    main_branches = (
        source.table("branches")
        .filter(col("name") == MAIN_BRANCH)
        .selectExpr("id branch_id")
    )
    actions = lookup_join(
        source.table("actions").dropna(subset="file_id"),
        main_branches,
        "branch_id",
        "semi",
    )
    human_accounts = account_profiles(source, "author_id", "left").filter(
        HUMAN_AUTHOR_FILTER
    )
    commits = source.table("scmlog").dropna(subset=["repository_id", "commit_date"])
    commits_with_authors = lookup_join(
        commits, human_accounts, "author_id", "left"
    ).withColumnRenamed("id", "commit_id")
    quarter_index = expr(
        "year(date(commit_date)) * 4 + quarter(date(commit_date)) - 1 AS quarter"
    )
    return (
        lookup_join(actions, commits_with_authors, "commit_id")
        .groupBy("repository_id", "file_id", "uuid", quarter_index)
        .agg(expr("max(struct(commit_date, type <=> 'D' AS deletes)) AS latest"))
    )


def _compute_active_owner_deltas(file_changes: DataFrame) -> DataFrame:
    """Emit a ``step`` of 1 when an author becomes a file's active owner, and -1 on going inactive."""
    attributed_changes = file_changes.filter("uuid IS NOT NULL")
    author_window = Window.partitionBy("uuid").orderBy("quarter")
    is_same_period = (
        col("quarter") - lag("quarter").over(author_window) <= ACTIVE_QUARTERS
    )
    active_periods = (
        attributed_changes.select("uuid", "quarter")
        .distinct()
        .withColumn("arrived", when(is_same_period, None).otherwise(col("quarter")))
        .withColumn("arrived", F.max("arrived").over(author_window))
        .groupBy("uuid", "arrived")
        .agg((F.max("quarter") + ACTIVE_QUARTERS).alias("gone"))
    )
    first_contributions = attributed_changes.groupBy(
        "repository_id", "file_id", "uuid"
    ).agg(expr("min(quarter) joined"))
    return lookup_join(
        first_contributions, active_periods, "uuid", where=expr("joined < gone")
    ).selectExpr(
        "repository_id",
        "file_id",
        "stack(2, greatest(joined, arrived), 1, gone, -1) AS (quarter, step)",
    )
