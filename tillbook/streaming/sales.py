"""Structured Streaming jobs over raw sale lines.

Both jobs read a folder of raw sale-line Parquet files as a stream (new files
are picked up as they land, oldest first) and keep a checkpoint, so a
stopped query restarted from the same checkpoint neither loses nor repeats
rows.

* :func:`start_sales_ingest` drops replayed duplicates and stages the lines.
  A replay repeats a raw row exactly, ``loaded_at`` included, so each micro-batch
  is compared with the staged lines of its own load times only; there is no
  cut-off for late rows, and no state grows with the table.  A micro-batch is
  written under ``batch=<id>`` with overwrite, so one that runs again after a
  restart replaces its own output.
* :func:`start_daily_revenue` keeps net revenue and line counts per store and
  day.  No watermark is applied: a line arriving months after its order date
  still updates its day.  The state is one row per store-day, bounded by the
  calendar; each micro-batch rewrites the result table whole from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import money, one
from tillbook.operators.staging import clean_sales, sales_columns
from tillbook.sources.raw import RAW_SCHEMAS


def sales_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 4) -> DataFrame:
    """Raw sale lines as a stream from the Parquet files under ``source_dir``."""
    schema = RAW_SCHEMAS["sales_txn"]
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )
    return stream.select([f.name for f in schema.fields])


# What tells a raw row from all others: a hash of all its values, load time included, and its id.
ROW_KEY = ["row_hash", "transaction_id"]


def staged_unique(raw: DataFrame) -> DataFrame:
    """Staged lines of the distinct raw rows (exact repeats, ``loaded_at`` included, removed), with ``row_hash``.

    Duplicates are judged on the raw values, so two raw rows that differ only
    in spelling the staging normalizes (a 15 and a 0.15 discount) both stay.
    """
    columns = [F.col(c) for c in raw.columns]
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    staged = raw.where(F.col("TransactionID").isNotNull()).select(
        *sales_columns(raw, keep_loaded_at=True), F.xxhash64(nulls, *columns).alias("row_hash")
    )
    # Dealt out by key first, so that only the small parts are sorted and not what each task reads.
    return staged.repartition(*ROW_KEY).dropDuplicates(ROW_KEY)


def loaded_within(raw: DataFrame) -> Column:
    """Whether ``loaded_at`` lies between the first and last load time of one of the load months of ``raw``."""
    stamp = F.unix_micros("loaded_at")
    months = raw.groupBy(F.date_trunc("month", "loaded_at")).agg(F.min(stamp).alias("first"), F.max(stamp).alias("last"))
    within = F.lit(False)
    for month in months.collect():
        if month["first"] is None:
            within = within | F.col("loaded_at").isNull()
        else:
            first, last = (F.timestamp_micros(F.lit(month[end])) for end in ("first", "last"))
            within = within | F.col("loaded_at").between(first, last)
    return within


def start_sales_ingest(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                       available_now: bool = True, files_per_batch: int = 4) -> StreamingQuery:
    """Append deduplicated staged lines to the Parquet table at ``target_dir`` (see :func:`staged_lines`)."""
    target = target_dir.rstrip("/")

    def append(batch: DataFrame, batch_id: int) -> None:
        lines = staged_unique(batch)
        if batch_id > 0:
            columns = "row_hash long, transaction_id string, loaded_at timestamp, batch long"
            earlier = batch.sparkSession.read.schema(columns).parquet(target)
            earlier = earlier.where((F.col("batch") < batch_id) & loaded_within(batch))
            lines = lines.join(earlier.select(ROW_KEY), ROW_KEY, "left_anti").select(lines.columns)
        lines.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    writer = (
        sales_stream(spark, source_dir, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(append)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def staged_lines(spark: SparkSession, target_dir: str) -> DataFrame:
    """The staged lines that :func:`start_sales_ingest` keeps at ``target_dir``."""
    return spark.read.parquet(target_dir).drop("batch", "row_hash")


def daily_revenue(raw: DataFrame) -> DataFrame:
    """Line count and net revenue (each line rounded to cents) per order date and store."""
    staged = clean_sales(raw)
    line_net = money(F.col("unit_price") * F.col("quantity") * (one() - F.col("discount")))
    return staged.groupBy("order_date", "store_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_net).cast("decimal(18,2)").alias("revenue_net"),
    )


def start_daily_revenue(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                        available_now: bool = True, files_per_batch: int = 4) -> StreamingQuery:
    """Maintain the per store-day revenue table at ``target_dir``."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target_dir)

    writer = (
        daily_revenue(sales_stream(spark, source_dir, files_per_batch))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(replace)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
