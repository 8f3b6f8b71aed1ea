"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages but the last preserve their input columns. Null and empty texts
pass every filter and are packed as a single end-of-text token; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from forgelens.llm import queries
from forgelens.llm.decontamination import drop_contaminated
from forgelens.llm.frames import read_table, stage
from forgelens.llm.near_duplicates import NearDuplicateConfig, drop_near_duplicates
from forgelens.llm.packing import pack
from forgelens.llm.surrogates import replace_personal_data
from forgelens.llm.toxicity import drop_toxic
from forgelens.workspace import scratch_tables

NEAR_DUPLICATES = NearDuplicateConfig(threshold=0.8, shingle_words=5)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is flagged as toxic by the lexicon learned from ``labels``."""
    return drop_toxic(docs, queries.learned_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Identical rows are also deduplicated."""
    return drop_near_duplicates(docs, NEAR_DUPLICATES)


def remove_benchmark_quotations(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def disguise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values using the session's key. No rows are dropped."""
    return replace_personal_data(docs, queries.surrogate_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack(queries.checked_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_quotations),
    ("pii", disguise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each stage reads the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, transform in STAGES:
        with scratch_tables() as temp_tables:
            stage_output = stage(transform(spark, docs, sf_dir))
            temp_tables.remove(stage_output)
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
