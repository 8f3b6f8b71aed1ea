"""Evaluate fingerprint robustness by comparing each text to an edited copy and to the next text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    lead,
    length,
    lit,
    percentile_approx,
    pmod,
    struct,
    when,
)

from forgelens.llm.fingerprints import fingerprint_similarity, with_fingerprint
from forgelens.llm.frames import sanitize_text

DOCUMENTS_PER_RANGE = 2_000
MAX_RANGES = 1 << 16


def run_edit_trials(documents: DataFrame) -> DataFrame:
    """Fingerprint each ``text`` and an ``edited`` copy whose last quarter comes from the next text.

    Returns ``doc_id``, ``n_chars``, ``edited``, both fingerprints, and the similarity of the
    original fingerprint to the edited one (``near_edited``) and to the next document's
    (``near_next``). Use the gap between the two to choose a similarity threshold.

    Documents are ordered by id, wrapping around from the last to the first. Rows with the same id
    are ordered by fingerprint, and rows with a null id are dropped. Null text is treated as empty,
    and empty input produces no rows. Cost is linear in text length, even for very long texts.
    """
    documents = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", sanitize_text().alias("text")
    )
    spliced_text = expr(
        "left(text, n_chars - n_chars div 4) || left(next.text, n_chars div 4)"
    )
    edited = (
        _with_next_document(with_fingerprint(documents))
        .withColumn("n_chars", length("text"))
        .withColumn("edited", spliced_text)
    )
    return with_fingerprint(edited, "edited", "edited_fingerprint").select(
        "doc_id",
        col("n_chars").cast("long"),
        "edited",
        "fingerprint",
        "edited_fingerprint",
        fingerprint_similarity(col("fingerprint"), col("edited_fingerprint")).alias(
            "near_edited"
        ),
        fingerprint_similarity(col("fingerprint"), col("next.fingerprint")).alias(
            "near_next"
        ),
    )


def _with_next_document(documents: DataFrame) -> DataFrame:
    """Add ``next``, the following document in id order with wraparound, using a single shuffle.

    Documents are range-partitioned by id quantiles. The first document of each partition is
    replicated to the previous partition, where it is flagged as ``guest`` and sorted last.
    """
    ids = documents.select("doc_id")
    num_ranges = min(ids.count() // DOCUMENTS_PER_RANGE + 1, MAX_RANGES)
    probabilities = from_json(
        lit(str([n / num_ranges for n in range(num_ranges)])), "array<double>"
    )
    quantiles = percentile_approx("doc_id", probabilities, 10 * num_ranges)
    min_id, split_points = ids.agg(F.min("doc_id"), quantiles).first()
    lower_bounds = sorted({min_id or 0, *(split_points or [])})
    bounds_col = from_json(lit(str(lower_bounds)), "array<long>")

    def binary_search_step(index: Column, stride: Column) -> Column:
        return when(
            get(bounds_col, index + stride) <= col("doc_id"), index + stride
        ).otherwise(index)

    strides = lit([1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))])
    partition_id = aggregate(strides, lit(0), binary_search_step)
    replica_flags = when(
        bounds_col[col("range")] == col("doc_id"), lit([0, 1])
    ).otherwise(lit([0]))
    window_spec = Window.partitionBy("range").orderBy(
        "guest", "doc_id", "fingerprint", "text"
    )
    current_doc = struct("text", "fingerprint")
    return (
        documents.withColumn("range", partition_id)
        .withColumn("guest", explode(replica_flags))
        .withColumn("range", pmod(col("range") - col("guest"), lit(len(lower_bounds))))
        .repartitionById(len(lower_bounds), "range")
        .withColumn("next", coalesce(lead(current_doc).over(window_spec), current_doc))
        .filter("guest = 0")
    )
