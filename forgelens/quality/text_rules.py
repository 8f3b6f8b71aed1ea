"""Audit how documents change when text is compared using the crawler database's collation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from forgelens.dashboards.single import Dashboard, run_dashboard
from forgelens.functions.text import TextCollation
from forgelens.incremental.digests import row_hash
from forgelens.operators.comparison import differences
from forgelens.operators.frames import union_all
from forgelens.operators.joins import KeySet
from forgelens.session import map_concurrently
from forgelens.sinks.documents import DOCUMENT_TYPES
from forgelens.sinks.store import TableStore, save_table
from forgelens.sinks.targets import read_documents
from forgelens.sources import SourceLike, open_source
from forgelens.workspace import resolve_output_folder

# The fields most often affected by the loose collation.
_DISPLAY_COLUMNS = ("branch_name", "project_name", "opened", "closed")


def audit_text_rules(
    spark: SparkSession, source: SourceLike, output_path: str | None = None
) -> DataFrame:
    """List the documents added, removed or changed when case and trailing spaces are ignored.

    Builds the default dashboard with each collation, in ``<output_path>/exact`` and
    ``<output_path>/loose``, and saves the diff to ``<output_path>/differences``. A ``difference``
    is ``only_exact``, ``only_loose``, or ``changed`` with the ``changed_columns``. Reported values
    come from the loose build.
    """
    source, output_path = open_source(spark, source), resolve_output_folder(
        spark, output_path, "text_rules"
    )

    def build_documents(collation: TextCollation) -> dict[str, DataFrame]:
        folder = f"{output_path}/{collation}"
        dashboard = Dashboard(
            commits=source, reviews=source, documents=folder, text_rules=collation
        )
        run_dashboard(spark, dashboard)
        return read_documents(TableStore(spark, folder))

    docs_by_collation = map_concurrently(spark, build_documents, TextCollation)
    exact_docs = docs_by_collation[TextCollation.EXACT]
    loose_docs = docs_by_collation[TextCollation.LOOSE]
    diff_df = union_all(
        _diff_documents(doc_type, exact_docs[doc_type], loose_docs[doc_type])
        for doc_type in DOCUMENT_TYPES
    )
    report_df = diff_df.select(
        "doc_type", "id", "difference", "changed_columns", *_DISPLAY_COLUMNS
    )
    return save_table(report_df, f"{output_path}/differences", "differences")


def _diff_documents(
    doc_type: str, exact_df: DataFrame, loose_df: DataFrame
) -> DataFrame:
    """Return the documents of one type that differ between the exact and loose builds.

    Most documents match, so hashes are compared first and only mismatches are compared in full.
    """
    doc_spec = DOCUMENT_TYPES[doc_type]
    exact_hashes_df = exact_df.select(doc_spec.key, row_hash(exact_df).alias("old"))
    loose_hashes_df = loose_df.select(doc_spec.key, row_hash(loose_df).alias("new"))
    mismatched_df = exact_hashes_df.join(loose_hashes_df, doc_spec.key, "full").filter(
        "old IS DISTINCT FROM new"
    )
    mismatched_keys = KeySet.of(mismatched_df.select(doc_spec.key))
    (exact_df, _), (loose_df, _) = mismatched_keys.split(
        exact_df
    ), mismatched_keys.split(loose_df)
    changed_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in doc_spec.fields
    )
    return differences(exact_df, loose_df, doc_spec.key).select(
        lit(doc_type).alias("doc_type"),
        col(doc_spec.key).alias("id"),
        expr(
            "nvl2(old, nvl2(new, 'changed', 'only_exact'), 'only_loose') AS difference"
        ),
        expr(
            f"nvl2(old, nvl2(new, concat_ws(',', {changed_sql}), NULL), NULL) AS changed_columns"
        ),
        *(f"new.{name}" for name in _DISPLAY_COLUMNS if name in doc_spec.fields),
    )
