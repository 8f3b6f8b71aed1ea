"""Predict review outcomes at the time of the first upload.

Only categorical features are available at that point: submitter, project, branch, weekday and
title words. Submitter cardinality is too high for one weight per value in an in-memory model, so
the features are target-encoded by joining a lookup table. A small linear model is then fitted on
the five encoded features.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    pmod,
    stddev_pop,
    when,
    xxhash64,
)

from forgelens.functions.text import terms
from forgelens.functions.times import (
    SECONDS_PER_HOUR,
    TimestampLike,
    timestamp_ntz_literal,
    seconds_between,
)
from forgelens.models.evaluation import ranking_quality, report_quality
from forgelens.models.linear import (
    LinearModel,
    fit_classifier,
    fit_regression,
    load_models,
    save_models,
)
from forgelens.operators.joins import lookup_join
from forgelens.plans.reviews import first_uploads, merge_times
from forgelens.sinks.store import Snapshot, Transaction, open_job_store
from forgelens.sources import Source, SourceLike, open_source
from forgelens.workspace import Intermediate

DEFAULT_CUTOFF = "2015-01-01"

FOLDS = 5
# Smoothing: shrink each encoding toward the global mean by adding this many average reviews.
PRIOR_REVIEWS = 10
# Most words are noise. Use one only if its target mean is this many standard errors off average.
MIN_WORD_SUPPORT = 3
MAX_HOURS = 100 * 365 * 24

_SINGLE_VALUE_FEATURES = {
    "by_submitter": "submitted_by",
    "by_project": "project",
    "by_branch": "branch",
    "by_weekday": "weekday(first_upload)",
}
_FEATURE_COLUMNS = (*_SINGLE_VALUE_FEATURES, "by_word")


def predict_review_merge(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the merge probability of each review uploaded since ``cutoff``.

    Trains on merged and abandoned reviews uploaded earlier. ``label`` is the outcome, if known.
    """
    label = expr("CASE status WHEN 'MERGED' THEN 1L WHEN 'ABANDONED' THEN 0L END")
    is_new = col("first_upload") >= timestamp_ntz_literal(cutoff)
    uploads = uploaded_issues(open_source(spark, source)).withColumn("label", label)
    store = open_job_store(spark, output, "merge_model")
    with Intermediate(uploads) as issues, store.update() as txn:
        train_outcome_model(txn, issues.rows.filter(~is_new), "label", fit_classifier)
        model, features_df = load_model_and_features(
            txn, issues.rows.filter(is_new), "first_upload", "label"
        )
        scored = features_df.withColumn("score", model.probability()).drop(
            *_FEATURE_COLUMNS
        )
        predictions = txn.replace("predictions", scored)
        report_quality(
            txn, "the merge forecast", **ranking_quality(predictions, "label")
        )
    return predictions


def predict_time_to_merge(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    cutoff: TimestampLike = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the hours to merge for each review uploaded since ``cutoff``.

    Trains on reviews merged before the cutoff. Durations range from minutes to months, so both
    the model and its error metrics use the ``ln(1 + hours)`` scale.
    """
    source = open_source(spark, source)
    hours = seconds_between("first_upload", "merged_on") / SECONDS_PER_HOUR
    durations = (
        uploaded_issues(source)
        .join(merge_times(source.table("review_changes")), "issue_id", "left")
        .withColumn("actual_hours", when(hours >= 0, hours))
        .withColumn("log_hours", log1p("actual_hours"))
    )
    store = open_job_store(spark, output, "time_model")
    with Intermediate(durations) as issues, store.update() as txn:
        train_df = issues.rows.filter(col("merged_on") < timestamp_ntz_literal(cutoff))
        train_outcome_model(txn, train_df, "log_hours", fit_regression)
        test_df = issues.rows.filter(
            col("first_upload") >= timestamp_ntz_literal(cutoff)
        )
        model, features_df = load_model_and_features(txn, test_df, "actual_hours")
        predicted_hours = greatest(
            lit(0.0), least(expm1(model.value()), lit(MAX_HOURS))
        )
        scored = features_df.withColumn("predicted_hours", predicted_hours).drop(
            *_FEATURE_COLUMNS
        )
        predictions = txn.replace("predictions", scored)
        report_quality(
            txn,
            "the time-to-merge forecast",
            **_evaluate_time_predictions(predictions, train_df),
        )
    return predictions


def uploaded_issues(source: Source) -> DataFrame:
    """Return issues with a timestamped upload, keyed by ``issue_id``, with ``first_upload``."""
    issues = source.table("issues").withColumnRenamed("id", "issue_id")
    return issues.join(
        first_uploads(source.table("review_changes"), "issue_id"), "issue_id"
    )


def train_outcome_model(
    txn: Transaction,
    train_df: DataFrame,
    label_col: str,
    fit: Callable[[DataFrame, Sequence[str], str], LinearModel],
) -> None:
    """Fit and store the target encodings (``track_records``) and ``weights`` for ``label_col``.

    The weights are fitted on out-of-fold encodings to prevent target leakage. Otherwise, a rare
    submitter's encoding would reveal the label being predicted.
    """
    fold = pmod(xxhash64("issue_id"), lit(FOLDS))
    labelled = train_df.dropna(subset=label_col).withColumn("fold", fold)
    with Intermediate(
        labelled, mean=avg(label_col), spread=stddev_pop(label_col)
    ) as examples:
        mean, stddev = (examples.metrics[name] or 0.0 for name in ("mean", "spread"))

        def build_encoding_expr(held_out_fold: int) -> str:
            fold_filter = f"FILTER (WHERE fold != {held_out_fold})"
            residual_sum = f"sum({label_col} - {mean!r}D) {fold_filter}"
            review_count = f"count(*) {fold_filter}"
            threshold = f"if(kind = 'by_word', {MIN_WORD_SUPPORT * stddev!r}D * sqrt({review_count}), 0)"
            return f"if(abs({residual_sum}) > {threshold}, {residual_sum} / ({review_count} + {PRIOR_REVIEWS}), 0)"

        features_df = _extract_categorical_features(examples.rows, "fold", label_col)
        encodings = features_df.groupBy("kind", "trait").agg(
            expr(build_encoding_expr(held_out_fold=FOLDS)).alias("effect"),
            expr(f"array({', '.join(map(build_encoding_expr, range(FOLDS)))})").alias(
                "without_fold"
            ),
        )
        encodings = txn.replace("track_records", encodings)
        encoded = _target_encode(
            features_df, encodings, "without_fold[int(fold)]", label_col
        )
        with Intermediate(encoded) as training:
            save_models(
                txn, {"outcome": fit(training.rows, _FEATURE_COLUMNS, label_col)}
            )


def load_model_and_features(
    snapshot: Snapshot, issues: DataFrame, *keep_cols: str
) -> tuple[LinearModel, DataFrame]:
    """Return the stored model and the encoded features for rows from ``uploaded_issues``."""
    encoded = _target_encode(
        _extract_categorical_features(issues, *keep_cols),
        snapshot.read("track_records"),
        "effect",
        *keep_cols,
    )
    return load_models(snapshot)["outcome"], encoded


def _evaluate_time_predictions(
    predictions: DataFrame, train_df: DataFrame
) -> dict[str, float | None]:
    """Compute the log-scale mean absolute error of the model and a training-median baseline."""
    median = train_df.agg(percentile_approx("log_hours", 0.5)).first()[0]
    actual = log1p("actual_hours")
    errors = predictions.agg(
        count(actual).alias("merged"),
        avg(F.abs(actual - log1p("predicted_hours"))).alias("error"),
        avg(F.abs(actual - lit(median))).alias("error_of_median"),
    )
    return errors.first().asDict()


def _extract_categorical_features(issues: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per issue and feature value. Missing values form their own category."""
    single_value_structs = ", ".join(
        f"struct('{kind}' AS kind, coalesce(string({value}), '') AS trait)"
        for kind, value in _SINGLE_VALUE_FEATURES.items()
    )
    word_structs = "transform(words, word -> struct('by_word' AS kind, word AS trait))"
    tokenized = issues.withColumn(
        "words", array_distinct(terms(coalesce("summary", lit(""))))
    )
    return tokenized.selectExpr(
        "issue_id",
        *keep_cols,
        f"inline(concat(array({single_value_structs}), {word_structs}))",
    )


def _target_encode(
    features_df: DataFrame, encodings: DataFrame, encoding_expr: str, *keep_cols: str
) -> DataFrame:
    """Return one row per issue, with its target encodings summed into one column per ``kind``."""
    sum_exprs = (
        f"coalesce(sum({encoding_expr}) FILTER (WHERE kind = '{kind}'), 0) AS {kind}"
        for kind in _FEATURE_COLUMNS
    )
    joined = lookup_join(features_df, encodings, ["kind", "trait"], "left")
    return joined.groupBy("issue_id", *keep_cols).agg(*map(expr, sum_exprs))
