"""Read incoming files as a stream and apply each micro-batch to a store exactly once."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from forgelens.operators.frames import union_all
from forgelens.operators.ranges import Ranges
from forgelens.session import STATE_SETTINGS, recommended
from forgelens.sinks.store import TableStore, Transaction
from forgelens.sources.schemas import declared_schema
from forgelens.workspace import Intermediate

BYTES_PER_BATCH = 16 * 2**30


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch and the store transaction they are written in."""

    rows: DataFrame
    update: Transaction
    span: str | None
    lowest: object = None
    highest: object = None

    @cached_property
    def ranges(self) -> Ranges:
        """The value ranges of the ``span`` column covered by this batch."""
        return Ranges.covering(self.rows, self.span, (self.lowest, self.highest))

    def near(self, df: DataFrame, column: str | None = None) -> DataFrame:
        """Filter ``df`` to the batch's ranges.

        A late-arriving row adds only its own range, not every value since then.
        """
        return df.filter(self.ranges.hold(column or self.span))

    def stored(
        self, name: str, template_df: DataFrame, condition: Column | None = None
    ) -> DataFrame:
        """Read the columns of ``template_df`` from a stored table.

        Reads only rows matching ``condition``, which defaults to the batch's ranges. Returns an
        empty DataFrame if the table has not been written yet.
        """
        if name not in self.update.tables:
            return template_df.limit(0)
        predicate = self.ranges.hold(self.span) if condition is None else condition
        return self.update.read(name, predicate).select(*template_df.columns)

    def touched(
        self, name: str, template_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Return the ``stored`` rows whose key appears in the batch."""
        keys_df = self.rows.select(*key).distinct()
        return self.stored(name, template_df).join(keys_df, list(key), "semi")


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder using the input table's declared schema."""
    reader = spark.readStream.schema(declared_schema(table_name))
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(folder)


def aggregate_with_new_flag(
    stream: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``key`` and add an ``is_new`` flag for keys first seen in this batch.

    Unlike streaming ``dropDuplicates``, this combines duplicates before the shuffle, so a hot key
    does not overload one task. The timestamp is fixed per batch and is restored on replay.
    """
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    is_new = expr("min(_batch_time) = max(_batch_time) AS is_new")
    return timestamped_df.groupBy(*key).agg(is_new, *aggregates)


def merge_partial_aggregates(
    batch: MicroBatch,
    name: str,
    partial_df: DataFrame,
    key: Sequence[str],
    **agg_funcs: str,
) -> DataFrame:
    """Merge partial aggregates into a stored table and return the upserted rows.

    ``agg_funcs`` maps each column to the name of the aggregate function that merges it.
    """
    existing_df = batch.touched(name, partial_df, key)
    agg_exprs = (
        expr(f"{func}({column}) AS {column}") for column, func in agg_funcs.items()
    )
    return batch.update.upsert(
        name, union_all([existing_df, partial_df]).groupBy(*key).agg(*agg_exprs), key
    )


def keep_current(
    stream: DataFrame,
    output: str,
    apply: Callable[[MicroBatch], object],
    *,
    span: str | None = None,
    clusters: Mapping[str, str] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each batch's new or changed rows to the store at ``output``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the query stops after
    processing all available data. A batch's changes and its ID are committed atomically, so a
    batch replayed after a crash is detected. The checkpoint is kept inside the store so that the
    two stay together. ``span`` is the ID or date column used to find the rows a batch affects, and
    ``clusters`` maps each stored table to its corresponding column.
    """
    spark = stream.sparkSession
    store = TableStore(spark, output)
    bounds = {"lowest": F.min(span), "highest": F.max(span)} if span else {}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch advances Spark's streaming state exactly once, even on replay,
        # and moves the rows to the caller's session, where adaptive query execution is enabled.
        with Intermediate(batch_df, spark, **bounds) as staged, store.update(
            clusters
        ) as txn:
            if batch_id > txn.notes.get("last_batch", -1):
                apply(MicroBatch(staged.rows, txn, span, **staged.metrics))
                txn.notes["last_batch"] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", store.folder / "checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with recommended(spark, STATE_SETTINGS):
        return writer.start()
