"""Ingest delivered CSV files as their deliveries arrive: each file once, bad lines quarantined.

The delivery list is read as a stream. Each micro-batch keeps the first delivery of every file
name, drops names already in the processed-files registry, reads the new files' lines (a join with
the line table), appends clean records to the flat input, writes short and long records to the
quarantine table and registers the files. Every output is written per batch id with overwrite, and
the registry lookup ignores the batch's own earlier output, so a replayed batch gives the same
result; a restart resumes after the last committed batch and skips registered files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starweave.sources.csv_lines import bind_by_header, classified_lines
from starweave.sources.extract import EXTRACT_COLUMNS

PROCESSED_SCHEMA = "file_name string, delivered_at timestamp, records bigint, quarantined bigint"


def _registry(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    done = spark.read.schema(f"{PROCESSED_SCHEMA}, batch_id bigint").parquet(folder)
    return done.where(F.col("batch_id") != batch_id).select("file_name")


def delivery_batch(lines: DataFrame, out: str):
    """The ``foreachBatch`` step over a batch of deliveries; ``out`` holds flat, quarantine and
    processed tables."""
    out = out.rstrip("/")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = batch.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))
        done = _registry(spark, f"{out}/processed", batch_id)
        if done is not None:
            firsts = firsts.join(done, "file_name", "left_anti")
        firsts = firsts.checkpoint(eager=True)
        file_lines = lines.join(firsts.select("file_name"), "file_name", "inner")
        classified = classified_lines(file_lines).checkpoint(eager=True)
        kept = bind_by_header(classified.where(F.col("kind") == "record"))
        kept.write.mode("overwrite").parquet(f"{out}/flat/batch_id={batch_id}")
        bad = classified.where(F.col("kind").isin("short_record", "long_record"))
        bad.select("file_name", F.col("line_number").cast("bigint"), F.col("kind").alias("problem"), "line") \
           .write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        counts = classified.groupBy("file_name").agg(
            F.count_if(F.col("kind") == "record").alias("records"),
            F.count_if(F.col("kind").isin("short_record", "long_record")).alias("quarantined"))
        processed = firsts.join(counts, "file_name", "left").select(
            "file_name", "delivered_at", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"))
        processed.write.mode("overwrite").parquet(f"{out}/processed/batch_id={batch_id}")

    return step


def start_csv_deliveries(deliveries: DataFrame, lines: DataFrame, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Run the delivery ingestion over a stream of delivery rows."""
    writer = (deliveries.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(delivery_batch(lines, out)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def processed_files(spark: SparkSession, out: str) -> DataFrame:
    """One row per processed file: first delivery time, records kept and lines quarantined."""
    return spark.read.schema(f"{PROCESSED_SCHEMA}, batch_id bigint").parquet(f"{out.rstrip('/')}/processed") \
                .drop("batch_id")


def ingested_records(spark: SparkSession, out: str) -> DataFrame:
    """The flat input built so far: every kept record with its file and line number."""
    cols = ", ".join(f"{c} string" for c in EXTRACT_COLUMNS)
    return spark.read.schema(f"file_name string, line_number bigint, {cols}, batch_id bigint") \
                .parquet(f"{out.rstrip('/')}/flat").drop("batch_id")
