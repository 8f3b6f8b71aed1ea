"""Detect and remove training documents that contain benchmark text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, greatest, lit, sort_array

from forgelens.llm.phrase_index import PhraseIndex
from forgelens.workspace import self_contained

WINDOW_WORDS = 10


def measure_contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Measure each indexed document's overlap with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matching window) and
    ``item_ids`` (the items with matching windows, as sorted strings).

    There is one output row per indexed row, even if its id is null or duplicated. Null and empty
    texts have no words, and an empty benchmark matches nothing. Rows sharing an ``item_id`` count
    as one item; an item with a null id contributes to ``n_hit`` but not to ``item_ids``. An empty
    corpus produces no rows. Cost is linear in text length, even for very long texts.
    """
    doc_keys = ["segment", "row"]
    doc_window = Window.partitionBy(*doc_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    hits = (
        index.search(benchmark, window, slop)
        .withColumn(
            "new", greatest(col("end") - greatest("start", prev_max_end), lit(0))
        )
        .groupBy(*doc_keys)
        .agg(
            F.sum("new").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return index.documents.join(hits, doc_keys, "left").selectExpr(
        "doc_id",
        "n_words",
        "zeroifnull(n_hit) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows of ``documents`` that match any window of ``benchmark``, preserving all columns.

    Rows with the same ``doc_id``, including null, are all dropped if any of them is contaminated.
    """
    contaminated_ids = _find_contaminated_ids(documents, benchmark, window, slop)
    return documents.join(
        contaminated_ids,
        documents["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "anti",
    )


@self_contained
def _find_contaminated_ids(
    documents: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    return (
        PhraseIndex.build(documents)
        .search(benchmark, window, slop)
        .select("doc_id")
        .distinct()
    )
