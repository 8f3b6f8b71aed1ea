"""Evaluate predictions against ground truth."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from forgelens.sinks.store import Transaction

log = logging.getLogger(__name__)

SCORE_DECIMALS = 4


def report_quality(transaction: Transaction, job: str, **metrics: float | None) -> None:
    """Log held-out metrics and save them with the model. ``None`` means insufficient data."""
    log.info("held-out quality of %s: %s", job, metrics)
    transaction.notes["quality"] = metrics


def ranking_quality(predictions: DataFrame, label: str) -> dict[str, float | None]:
    """Compute the ROC AUC for a ``score`` between 0 and 1, and the count of each class.

    Uses a histogram of scores rounded to four decimals, so at most 10,001 rows are collected.
    """
    histogram = predictions.groupBy(F.round("score", SCORE_DECIMALS)).agg(
        count_if(col(label) == 1), count_if(col(label) == 0)
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return {"area_under_roc": auc, "positives": positives, "negatives": negatives}
