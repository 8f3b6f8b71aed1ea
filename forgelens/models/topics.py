"""Topic modelling for commit messages."""

from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    expr,
    from_json,
    get,
    lit,
    ln,
    pmod,
    posexplode,
    regexp_replace,
    xxhash64,
)
from pyspark.sql.types import StructType

from forgelens.functions.text import terms
from forgelens.operators.frames import create_literal_df
from forgelens.operators.joins import lookup_join
from forgelens.sinks.store import open_job_store
from forgelens.sources import SourceLike, open_source
from forgelens.workspace import materialize

NUM_FEATURES = 1 << 17
TERMS_PER_TOPIC = 8
PASSES = 20

_TRAILER_LINE = r"(?md)^[A-Za-z]+(-[A-Za-z]+)+: .*$"
_VOCABULARY_SCHEMA = "number int, feature long, term string, weight double"
_RESULT_SCHEMA = "repo_id long, repo_name string, topic int, terms string, share double"


def commit_message_topics(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    topics: int = 10,
    features: int = NUM_FEATURES,
) -> DataFrame:
    """Fit a topic model on full commit messages and return each repository's ``share`` per topic.

    ``terms`` holds a topic's top terms. A single message is too short to infer topics from, so
    latent Dirichlet allocation (LDA) runs on per-repository word counts. Words are hashed into
    ``features`` buckets, which bounds the size of the model and of each repository's vector
    without dropping any word or repository.
    """
    source = open_source(spark, source)
    repositories = source.table("repositories").selectExpr(
        "id AS repo_id", "name AS repo_name"
    )
    words = lookup_join(
        word_counts(source.table("scmlog")), repositories, "repo_id", "semi"
    )
    counts = materialize(
        words.withColumn("feature", pmod(xxhash64("term"), lit(features)))
    )
    vocabulary_rows = build_vocabulary(counts).orderBy("feature").collect()
    vocabulary = [row.term for row in vocabulary_rows]
    store = open_job_store(spark, output, "topic_model")
    with store.update() as txn:
        result = create_literal_df(spark, [], _RESULT_SCHEMA)
        if vocabulary:
            rows = ((index, *row) for index, row in enumerate(vocabulary_rows))
            vocabulary_df = txn.replace(
                "vocabulary", create_literal_df(spark, rows, _VOCABULARY_SCHEMA)
            )
            documents = materialize(
                _build_sparse_vectors(counts, vocabulary_df, len(vocabulary))
            )
            txn.notes["model"] = store.folder.new_data_folder("lda")
            model = _fit_lda(documents, topics, store.folder / txn.notes["model"])
            shares = _topic_shares(model, documents, vocabulary)
            result = shares.join(repositories, "repo_id").select(*result.columns)
        return txn.replace("repository_topics", result)


def word_counts(commits: DataFrame) -> DataFrame:
    """Count words per repository, excluding trailer lines, stop words and terms with digits."""
    message_text = regexp_replace("message", _TRAILER_LINE, "")
    counts = (
        commits.select(
            col("repository_id").alias("repo_id"),
            explode(terms(message_text)).alias("term"),
        )
        .groupBy("repo_id", "term")
        .count()
    )
    term = col("term")
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return counts.filter(~term.rlike(r"\d") & ~term.isin(stop_words))


def build_vocabulary(counts: DataFrame) -> DataFrame:
    """Return each ``feature`` in use, with its most frequent ``term`` and its IDF ``weight``.

    A word used by nearly every repository, such as "fix", does not distinguish topics. Its inverse
    document frequency is small but never zero.
    """
    term_stats = counts.groupBy("feature", "term").agg(
        F.sum("count").alias("uses"), count("*").alias("repos")
    )
    num_repos = counts.agg(count_distinct("repo_id")).scalar()
    return (
        term_stats.groupBy("feature")
        .agg(
            expr("min_by(term, struct(-uses, term)) AS term"),
            F.max("repos").alias("repos"),
        )
        .select(
            "feature",
            "term",
            ln((num_repos + 1) / (col("repos") + 0.5)).alias("weight"),
        )
    )


def _build_sparse_vectors(
    counts: DataFrame, vocabulary: DataFrame, size: int
) -> DataFrame:
    """Build one sparse vector per repository, parsing it from JSON to avoid a UDF."""
    entries = expr("sort_array(collect_list(struct(number, count))) AS uses")
    vector_struct = f"struct(0 AS type, {size} AS size, uses.number AS indices, uses.count AS values)"
    parsed = from_json(
        expr(f"to_json(struct({vector_struct} AS features))"),
        StructType().add("features", VectorUDT()),
    )
    weighted_counts = (
        counts.join(broadcast(vocabulary.drop("term")), "feature")
        .groupBy("repo_id", "number", "weight")
        .agg(expr("sum(count) * weight AS count"))
        .groupBy("repo_id")
        .agg(entries)
    )
    return weighted_counts.select("repo_id", parsed["features"].alias("features"))


def _fit_lda(documents: DataFrame, topics: int, path: str) -> LocalLDAModel:
    """Fit LDA with full-corpus batches, save the model, and return the saved copy."""
    lda = LDA(k=topics, maxIter=PASSES, subsamplingRate=1.0, learningOffset=1.0, seed=1)
    lda.fit(documents).save(path)
    return LocalLDAModel.load(path)


def _topic_shares(
    model: LocalLDAModel, documents: DataFrame, vocabulary: list[str]
) -> DataFrame:
    topic_rows = sorted(model.describeTopics(TERMS_PER_TOPIC).collect())
    topic_labels = [
        " ".join(vocabulary[index] for index in topic.termIndices)
        for topic in topic_rows
    ]
    shares = posexplode(vector_to_array("topicDistribution")).alias("topic", "share")
    return (
        model.transform(documents)
        .select("repo_id", shares)
        .withColumn("terms", get(lit(topic_labels), "topic"))
    )
