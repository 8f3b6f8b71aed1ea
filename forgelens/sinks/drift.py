"""Detect drift between a search index and the stored documents that it should contain.

Receipts record what an index accepted, but not later changes from a restored backup, a failed shard
or a manual edit. To find those, an index dump is compared with the store. Both sides are reduced to
a document key and a hash on read, which avoids shuffling documents and leaves no hot keys.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from forgelens.functions.encoding import encode_for_json
from forgelens.operators.frames import union_all
from forgelens.operators.joins import lookup_join
from forgelens.sinks.documents import DOCUMENT_TYPES
from forgelens.sinks.outbox import DOCUMENT_KEY, Documents, get_document_keys
from forgelens.workspace import materialize

_HIT_SCHEMA = "_index string, _type string, _id string, _source string"
_FINDING_EXPR = """
    CASE WHEN max(wanted) IS NULL THEN 'stray'
         WHEN max(held) IS NULL THEN 'missing'
         WHEN min(held) != max(wanted) OR max(held) != max(wanted) THEN 'stale' END AS finding"""


def read_dump(spark: SparkSession, path: str, typed: bool = True) -> DataFrame:
    """Read the document key and JSON ``document`` of each search hit from JSON Lines files.

    A hit has an ``_index``, an ``_id``, a ``_source`` and, if the delivery was ``typed``, a
    ``_type``. Hits whose id is not a canonical integer came from another writer and are skipped.
    Malformed JSON fails the job, since it means the dump is truncated or corrupt.
    """
    hits_df = spark.read.json(
        str(path), _HIT_SCHEMA, mode="FAILFAST", recursiveFileLookup=True
    )
    untyped_exprs = [
        "regexp_replace(_index, '-[a-z]+$', '')",
        "substring_index(_index, '-', -1)",
    ]
    target_exprs = ["_index", "_type"] if typed else untyped_exprs
    id_expr = "try_cast(_id AS bigint)"
    valid_df = hits_df.filter(f"string({id_expr}) = _id")
    return valid_df.selectExpr(*target_exprs, id_expr, "_source").toDF(
        *DOCUMENT_KEY, "document"
    )


def detect_drift(stored_docs: Documents, dump_df: DataFrame) -> DataFrame:
    """Return each drifted document's key and ``finding``: ``missing``, ``stale`` or ``stray``.

    Only the types and targets in the store are checked. Field order and undeclared fields are
    ignored, and an absent field equals a null. If the dump has duplicates of a key, all of them
    must match the stored document.
    """
    targets_df = materialize(get_document_keys(stored_docs).select("target").distinct())
    indexed_hash = coalesce(
        *(
            when(col("doc_type") == doc_type, _indexed_hash(doc_type))
            for doc_type in stored_docs
        )
    )
    indexed_df = dump_df.filter(col("doc_type").isin(*stored_docs)).select(
        *DOCUMENT_KEY, indexed_hash.alias("held")
    )
    expected_dfs = (_expected_hashes(*entry) for entry in stored_docs.items())
    combined_df = union_all(
        [lookup_join(indexed_df, targets_df, "target", "semi"), *expected_dfs]
    )
    return (
        combined_df.groupBy(*DOCUMENT_KEY)
        .agg(expr(_FINDING_EXPR))
        .filter("finding IS NOT NULL")
    )


def _expected_hashes(doc_type: str, df: DataFrame) -> DataFrame:
    doc_spec = DOCUMENT_TYPES[doc_type]
    df = doc_spec.conform(df, "target")
    document = struct(
        *(encode_for_json(df.schema[name], "iso") for name in doc_spec.fields)
    )
    hashed_df = df.select(
        "target", lit(doc_type), doc_spec.key, xxhash64(to_json(document))
    )
    return hashed_df.toDF(*DOCUMENT_KEY, "wanted")


def _indexed_hash(doc_type: str) -> Column:
    """Hash an indexed document after parsing it with its type's schema.

    A type mismatch populates ``_unreadable``, so an invalid value doesn't hash the same as a null.
    """
    schema = f"{DOCUMENT_TYPES[doc_type].json_schema()}, _unreadable string"
    document = from_json(
        "document", schema, {"columnNameOfCorruptRecord": "_unreadable"}
    )
    return xxhash64(to_json(document))
