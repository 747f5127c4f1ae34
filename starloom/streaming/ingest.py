"""Structured Streaming jobs for the raw extract.

* :func:`stream_csv_to_table` - files landing in a folder are appended to a raw Parquet table.
* :func:`dedup_stream_to_table` - rows re-sent under an already seen identity are dropped.
* :func:`daily_counts_stream` - a running count per purchase day that late rows still update.
* :func:`unpaid_orders` - orders whose payment doesn't arrive in time, from two streams.

Every job keeps its progress in a checkpoint folder; started again with the same folder it
continues where it stopped. The file sink commits each micro-batch through its own log, so a
restarted query neither loses nor repeats a batch. Runs use the ``availableNow`` trigger: they
process everything present, in micro-batches, and stop; a long-running deployment would use a
processing-time trigger with the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import clock_micros
from ..sources.csv import NULL_TOKENS


def csv_stream(spark: SparkSession, landing: str, schema: T.StructType,
               files_per_batch: int | None = None) -> DataFrame:
    """A stream of the CSV files arriving in ``landing``, typed by ``schema``.

    Files carry a header; fields are bound in ``schema`` order. Empty fields and the usual
    missing-value tokens are null.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    reader = (spark.readStream.schema(text_schema).option("header", True)
              .option("multiLine", True).option("escape", '"'))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.csv(landing)
    cols = []
    for f in schema.fields:
        text = F.col(f.name)
        text = F.when(text.isin(*NULL_TOKENS), F.lit(None)).otherwise(text)
        value = (F.to_timestamp_ntz(text) if isinstance(f.dataType, T.TimestampNTZType)
                 else text.cast(f.dataType))
        cols.append(value.alias(f.name))
    return raw.select(*cols)


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType,
                   files_per_batch: int | None = 1) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (``files_per_batch`` per batch)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def append_to_table(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to the Parquet table ``target``, exactly once per micro-batch."""
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("path", target).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_csv_to_table(spark: SparkSession, landing: str, schema: T.StructType, target: str,
                        checkpoint: str, files_per_batch: int | None = 1) -> StreamingQuery:
    """Append every CSV file landing in ``landing`` to the raw table ``target``."""
    return append_to_table(csv_stream(spark, landing, schema, files_per_batch), target,
                           checkpoint)


def dedup_stream_to_table(stream: DataFrame, identity: list[str], target: str,
                          checkpoint: str) -> StreamingQuery:
    """Append rows whose ``identity`` was not seen before, in this batch or any earlier one.

    The set of seen identities lives in the streaming state store, checkpointed with the
    query, so it survives restarts; state grows with the number of distinct identities, which
    for large volumes calls for the RocksDB state store provider.
    """
    return append_to_table(stream.dropDuplicates(identity), target, checkpoint)


def daily_counts(stream: DataFrame, ts_col: str, date_col: str = "purchase_date",
                 count_col: str = "orders") -> DataFrame:
    """Running count of rows per calendar date of ``ts_col`` (no watermark: late rows count)."""
    return stream.groupBy(F.col(ts_col).cast("date").alias(date_col)).agg(
        F.count(F.lit(1)).cast("long").alias(count_col))


def daily_counts_stream(stream: DataFrame, ts_col: str, target: str, checkpoint: str
                        ) -> StreamingQuery:
    """Keep ``target`` equal to the count of rows per day seen so far.

    The aggregate's state holds one row per day, so it stays small however many rows arrive;
    with no watermark, a row arriving long after its day still updates that day. Each batch
    rewrites the (small) complete result, so a replayed batch after a restart is harmless.
    """
    counts = daily_counts(stream, ts_col)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return (counts.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def unpaid_orders(orders: DataFrame, payments: DataFrame, hours: int, disorder: str) -> DataFrame:
    """Orders without a payment until ``hours`` after their purchase, as two streams tell.

    ``orders`` has ``order_id`` and ``order_purchase_timestamp``, ``payments`` ``order_id`` and ``paid_at``.
    A payment after the deadline doesn't count. An order is reported once, when both streams have moved
    past its deadline by ``disorder`` (such as ``30 days``): no row that lags its stream's newest by less is
    missed, whichever stream is ahead. Rows without a time count for nothing. State holds the orders whose
    deadline isn't past yet, and the payments seen.
    """
    # Watermarks need instants; clock times are read as if in UTC, so no clock change moves them.
    due = F.timestamp_micros(clock_micros("order_purchase_timestamp") + hours * 3_600_000_000)
    placed = (orders.where(F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", "order_purchase_timestamp", due.alias("due")).withWatermark("due", disorder))
    paid = (payments.where(F.col("paid_at").isNotNull())
            .select(F.col("order_id").alias("paid_order"), F.timestamp_micros(clock_micros("paid_at")).alias("paid"))
            .withWatermark("paid", disorder))
    on_time = (F.col("order_id") == F.col("paid_order")) & (F.col("paid") <= F.col("due"))
    return placed.join(paid, on_time, "left_outer").where(F.col("paid").isNull()).select(
        "order_id", "order_purchase_timestamp",
        (F.col("order_purchase_timestamp") + F.expr(f"INTERVAL '{int(hours)}' HOUR")).alias("deadline"))
