"""Contributor behaviour models: bot detection, working-hours clustering and churn prediction."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, floor, lit, when

from forgelens.functions.changes import is_code_review, is_upload, is_test_result
from forgelens.functions.times import (
    SECONDS_PER_DAY,
    TimestampLike,
    timestamp_ntz_literal,
)
from forgelens.models.evaluation import ranking_quality, report_quality
from forgelens.models.linear import (
    LinearModel,
    fit_classifier,
    load_models,
    save_models,
)
from forgelens.operators.frames import union_all
from forgelens.plans.commits import deduplicate_by_hash
from forgelens.plans.identity import with_person
from forgelens.session import map_concurrently
from forgelens.sinks.store import open_job_store
from forgelens.sources import Source, SourceLike, open_source
from forgelens.workspace import Intermediate

BOT_FOLDS = 4
_HOUR_ANGLE = "hour(at) * pi() / 12"
# Denominators include a smoothing term so that two or three events carry little weight.
BOT_FEATURES = {
    "volume": "log1p(count(*))",
    "commit_share": "count_if(kind = 'commit') / count(*)",
    "verdict_share": "count_if(kind = 'verdict') / (count_if(kind != 'commit') + 0.5D)",
    "vote_share": "count_if(kind = 'vote') / (count_if(kind != 'commit') + 0.5D)",
    "upload_share": "count_if(kind = 'upload') / (count_if(kind != 'commit') + 0.5D)",
    "weekend_share": "count_if(weekday(at) >= 5) / (count(at) + 2)",
    # Near 1 for someone who keeps regular hours, near 0 for activity around the clock.
    "regularity": f"zeroifnull(hypot(sum(sin({_HOUR_ANGLE})), sum(cos({_HOUR_ANGLE})))) / (count(at) + 1)",
    "message_length": "coalesce(avg(log1p(characters)), 0)",
    "one_liner_share": "count_if(one_liner) / (count(one_liner) + 0.5D)",
    "utc_share": "count_if(in_utc) / (count(in_utc) + 0.5D)",
}

DEFAULT_DEPARTURE_CUTOFF = "2015-07-01"
HALF_YEAR_DAYS = 180
TRAINING_CUTOFF_COUNT = 3
# Aggregated over a person's active days before a cutoff. `ago` is 1 for the day just before it.
DEPARTURE_FEATURES = {
    "silence": f"min(ago) / {HALF_YEAR_DAYS}",
    "log_silence": "ln(min(ago))",
    "tenure": "ln(max(ago))",
    "days_last_month": "log1p(count_if(ago <= 30))",
    "days_last_quarter": "log1p(count_if(ago <= 90))",
    "days_last_half": f"log1p(count_if(ago <= {HALF_YEAR_DAYS}))",
    "days_ever": "log1p(count(ago))",
    "silence_in_usual_gaps": "log1p(min(ago) * count(ago) / (max(ago) - min(ago) + 30))",
}

RHYTHM_CLUSTERS = 4
RHYTHM_MIN_COMMITS = 10
RHYTHM_SEEDS = (1, 2, 3)
_HOURS = range(24)


def person_activity(source: Source) -> DataFrame:
    """Return mapped accounts' commits and review changes with ``uuid``, ``kind`` and ``at``."""
    source.require("scmlog", "review_changes", "people_uidentities")
    commits = source.table("scmlog").selectExpr(
        "author_id",
        "'commit' AS kind",
        "author_date AS at",
        "length(message) AS characters",
        r"NOT contains(btrim(message, ' \t\r\n'), '\n') AS one_liner",
        "author_date_tz = 0 AS in_utc",
    )
    kind = (
        when(is_test_result(), "verdict")
        .when(is_code_review(), "vote")
        .when(is_upload(), "upload")
    )
    changes = source.table("review_changes").select(
        "changed_by",
        kind.otherwise("other").alias("kind"),
        col("changed_on").alias("at"),
    )
    return union_all(
        with_person(df, source, account_col).drop(account_col)
        for df, account_col in ((commits, "author_id"), (changes, "changed_by"))
    )


def classify_bots(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Score each active person on bot-like behaviour to detect unflagged bots.

    Names and email addresses are not used as features. Each fold is scored by a model trained on
    the other folds, so an incorrect label cannot influence its own prediction.
    """
    source = open_source(spark, source)
    labels = source.table("uidentities").selectExpr(
        "uuid",
        "if(is_bot IN (0, 1), is_bot, NULL) AS label",
        f"pmod(xxhash64(uuid), {BOT_FOLDS}) AS fold",
    )
    features = (expr(feature).alias(name) for name, feature in BOT_FEATURES.items())
    features_df = (
        person_activity(source).groupBy("uuid").agg(*features).join(labels, "uuid")
    )
    folds = {f"without_fold_{fold}": fold for fold in range(BOT_FOLDS)}
    store = open_job_store(spark, output, "bot_model")
    with Intermediate(features_df) as persons, store.update() as txn:

        def fit_fold(name: str) -> LinearModel:
            train_df = persons.rows.filter(
                f"label IS NOT NULL AND fold != {folds[name]}"
            )
            return fit_classifier(train_df, list(BOT_FEATURES), "label")

        save_models(txn, map_concurrently(spark, fit_fold, folds))
        scores = (
            when(col("fold") == folds[name], model.probability())
            for name, model in load_models(txn).items()
        )
        scored = persons.rows.select("uuid", "label", coalesce(*scores).alias("score"))
        predictions = txn.replace("predictions", scored)
        report_quality(txn, "the bot scores", **ranking_quality(predictions, "label"))
    return predictions


def predict_contributor_departure(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    cutoff: TimestampLike = DEFAULT_DEPARTURE_CUTOFF,
    num_training_cutoffs: int = TRAINING_CUTOFF_COUNT,
) -> DataFrame:
    """Predict which people active in the half year before ``cutoff`` will be inactive in the next.

    Trains on ``num_training_cutoffs`` earlier cutoffs, half a year apart, whose outcomes were all
    known by ``cutoff``. The returned ``departed`` is the actual outcome, used only for evaluation.
    """
    examples_df = _build_departure_examples(
        person_activity(open_source(spark, source)), cutoff, num_training_cutoffs
    )
    store = open_job_store(spark, output, "departure_model")
    with Intermediate(examples_df) as examples, store.update() as txn:
        train_df = examples.rows.filter("rehearsal > 0")
        test_df = examples.rows.filter("rehearsal = 0")
        model = fit_classifier(train_df, list(DEPARTURE_FEATURES), "departed")
        save_models(txn, {"departure": model})
        score = load_models(txn)["departure"].probability()
        scored = test_df.select("uuid", "last_active", "departed", score.alias("score"))
        predictions = txn.replace("predictions", scored)
        report_quality(
            txn, "the departure forecast", **ranking_quality(predictions, "departed")
        )
    return predictions


def _build_departure_examples(
    activity: DataFrame, cutoff: TimestampLike, num_training_cutoffs: int
) -> DataFrame:
    """Build features and labels for the people recently active at each cutoff.

    ``rehearsal`` is the cutoff index: 0 for the prediction cutoff, positive for training cutoffs.
    """
    offset_seconds = (col("at") - timestamp_ntz_literal(cutoff)).cast("decimal(19, 6)")
    active_days = (
        activity.filter("at IS NOT NULL")
        .groupBy(
            "uuid", floor(offset_seconds.cast("double") / SECONDS_PER_DAY).alias("day")
        )
        .agg(F.max("at").alias("at"))
        .withColumn(
            "rehearsal", expr(f"explode(sequence(0, {num_training_cutoffs:d}))")
        )
        .withColumn("day", expr(f"day + rehearsal * {HALF_YEAR_DAYS}"))
        .filter(f"day < {HALF_YEAR_DAYS}")
        .withColumn("ago", expr("if(day < 0, -day, NULL)"))
    )
    examples = active_days.groupBy("uuid", "rehearsal").agg(
        expr("max(at) FILTER (WHERE day < 0) AS last_active"),
        expr("if(max(day) < 0, 1L, 0L) AS departed"),
        *(expr(feature).alias(name) for name, feature in DEPARTURE_FEATURES.items()),
    )
    return examples.filter("silence <= 1")


def cluster_work_rhythms(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Cluster regular authors into four groups by the local hours of their commits.

    This separates paid daytime work, evening volunteering and automation. K-means runs with
    several seeds and the lowest-cost model is used. Each cluster's mean hourly distribution is
    stored in ``rhythms``.
    """
    source = open_source(spark, source)
    commits = deduplicate_by_hash(source.table("scmlog")).filter(
        "author_date IS NOT NULL"
    )
    hourly_shares = ", ".join(f"count_if(hour = {hour}) / count(*)" for hour in _HOURS)
    hourly_profiles = (
        with_person(
            commits.selectExpr("author_id", "hour(author_date) AS hour"),
            source,
            "author_id",
        )
        .groupBy("uuid")
        .agg(count("*").alias("commits"), expr(f"array({hourly_shares}) AS rhythm"))
        .filter(f"commits >= {RHYTHM_MIN_COMMITS}")
    )
    store = open_job_store(spark, output, "work_rhythms")
    with Intermediate(
        hourly_profiles, authors=count("*")
    ) as authors, store.update() as txn:
        if authors.metrics["authors"]:
            clustered = _with_cluster(
                authors.rows.withColumn("features", array_to_vector("rhythm"))
            )
        else:
            clustered = authors.rows.withColumn("cluster", lit(0))
        hourly_means = ", ".join(f"avg(rhythm[{hour}])" for hour in _HOURS)
        agg_exprs = count("*").alias("authors"), expr(
            f"array({hourly_means}) AS rhythm"
        )
        txn.replace("rhythms", clustered.groupBy("cluster").agg(*agg_exprs))
        peak_hour = "int(array_position(rhythm, array_max(rhythm)) - 1) AS peak_hour"
        return txn.replace(
            "authors", clustered.selectExpr("uuid", "commits", peak_hour, "cluster")
        )


def _with_cluster(vectors: DataFrame) -> DataFrame:
    kmeans = KMeans(k=RHYTHM_CLUSTERS, predictionCol="cluster")
    models_by_seed = map_concurrently(
        vectors.sparkSession,
        lambda seed: kmeans.fit(vectors, {kmeans.seed: seed}),
        RHYTHM_SEEDS,
    )
    return min(
        models_by_seed.values(), key=lambda model: model.summary.trainingCost
    ).transform(vectors)
