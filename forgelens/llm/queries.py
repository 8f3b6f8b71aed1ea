"""Queries that apply the LLM data operators to a source's tables.

The tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha2, size

from forgelens.llm import decontamination, packing, toxicity
from forgelens.llm.collocations import mine_collocations
from forgelens.llm.edit_trials import run_edit_trials
from forgelens.llm.embedding_duplicates import embedding_groups
from forgelens.llm.frames import read_table, sanitize_text
from forgelens.llm.language import LanguageModel, identify_languages
from forgelens.llm.lexicon import INSULTS, Lexicon
from forgelens.llm.near_duplicates import find_near_duplicate_groups
from forgelens.llm.phrase_index import PhraseIndex
from forgelens.llm.ranked_search import RankedIndex
from forgelens.llm.repeated_passages import remove_repeated_passages
from forgelens.llm.sharding import ShardTable, write_shards
from forgelens.llm.surrogates import with_surrogates
from forgelens.sources import SourceLike
from forgelens.workspace import resolve_output_folder

SURROGATE_KEY_SETTING = "spark.forgelens.surrogates.secret"
TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 64
RESULTS_PER_ITEM = 50

log = logging.getLogger(__name__)


def benchmark_contamination(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched words and items."""
    index = PhraseIndex.build(read_table(spark, source, "documents"))
    return decontamination.measure_contamination(
        index, read_table(spark, source, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def packed_pieces(
    spark: SparkSession, source: SourceLike, tokenizer: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    chunks = checked_pieces(read_table(spark, source, "documents"), tokenizer)
    return packing.pack(chunks.drop("token_ids"))


def edited_fingerprints(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Fingerprint each document and score its similarity to its edited text and the next document."""
    trials = run_edit_trials(read_table(spark, source, "documents"))
    hashed_trials = trials.withColumn("edited", sha2("edited", 256))
    return hashed_trials.withColumnRenamed("edited", "edited_sha256")


def toxicity_scores(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Score every document for toxicity, using weights learned from the training split only."""
    documents = read_table(spark, source, "documents")
    lexicon = learned_lexicon(spark, source, start=Lexicon({}, INSULTS.exceptions))
    return toxicity.with_toxicity(documents, lexicon).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_components(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Assign each document to a near-duplicate group, at 85% overlap of five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, source, "documents"))


def surrogate_texts(
    spark: SparkSession, source: SourceLike, key: str | None = None
) -> DataFrame:
    """Replace the PII in each document with surrogates and report what was replaced."""
    pseudonymized = with_surrogates(
        read_table(spark, source, "documents"), key or surrogate_key(spark)
    )
    return pseudonymized.selectExpr(
        "doc_id", "text", "n_replaced", "array_join(kinds, ',') AS kinds"
    )


def sharded_documents(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    shards: int = SHARDS,
) -> DataFrame:
    """Write the documents to shards and return the assignments read back from the output files."""
    table = ShardTable.fill([f"shard-{shard_id:05d}" for shard_id in range(shards)])
    sharded_df = table.place(read_table(spark, source, "documents"))
    return write_shards(
        sharded_df, resolve_output_folder(spark, output, "shards")
    ).select(
        "doc_id",
        "slot",
        "shard",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
    )


def repeated_passage_removal(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Remove passages of 50+ bytes seen in an earlier document and return per-document stats."""
    return remove_repeated_passages(read_table(spark, source, "documents")).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        (octet_length(sanitize_text()) - length("kept"))
        .cast("long")
        .alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_languages(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Identify the language of each page, using a text model fitted on all documents."""
    model = LanguageModel.fit(read_table(spark, source, "documents"))
    return identify_languages(read_table(spark, source, "pages"), model)


def benchmark_search_results(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25."""
    index = RankedIndex.build(read_table(spark, source, "documents"))
    return index.search(read_table(spark, source, "benchmark"), RESULTS_PER_ITEM)


def embedding_components(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each embedding's degree and connected component, at a cosine threshold of 0.9."""
    return embedding_groups(read_table(spark, source, "embeddings"))


def top_collocations(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases with 100+ occurrences."""
    return mine_collocations(read_table(spark, source, "documents")).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n_words AS n",
        "score",
    )


def is_held_out() -> Column:
    """Flag the holdout split: a deterministic third of documents, used only for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def learned_lexicon(
    spark: SparkSession, source: SourceLike, start: Lexicon = INSULTS
) -> Lexicon:
    train_labels = read_table(spark, source, "labels").filter(~is_held_out())
    return toxicity.learn_lexicon(
        read_table(spark, source, "documents"), train_labels, start
    )


def checked_pieces(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize and chunk documents, adding an ``ids_crc32`` checksum to each chunk.

    The tokenizer defaults to ``TOKENIZER_FILE`` in the ``$TOKENIZER_DIR`` directory.
    """
    tokenizer_path = tokenizer or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.tokenize_and_chunk(documents, tokenizer_path).withColumn(
        "ids_crc32", crc32("token_ids")
    )


def surrogate_key(spark: SparkSession) -> str:
    """Read the PII surrogate secret from the Spark config. Only warn if unset, for trial runs."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, "")
    if not key:
        log.warning(
            "%s is not set, so anybody can recompute the surrogates",
            SURROGATE_KEY_SETTING,
        )
    return key
