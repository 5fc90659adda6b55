"""Keep all published tables of a star current as extract rows stream in.

Each micro-batch
1. appends its rows to the arrival log (``<out>/arrived/batch_id=<n>``, overwritten on replay);
2. extends every generated-key dimension in one pass: members already published keep their ids,
   members new in the batch are numbered after the greatest id (``<out>/keys/batch_id=<n>``);
3. rebuilds natural-key dimensions (latest arrival wins), statuses and the fact from the arrival
   log with those stable ids, and publishes all tables as one unit (CSV, never a mix of runs).

A replayed batch reads the key versions of earlier batches only, so it rebuilds the same ids.
Steps 1 and 2 touch only the batch; step 3 rereads the arrival log, so its cost grows with the
history rather than the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starweave.operators.keys import Numbered
from starweave.plans.spec import StarModel, extend_generated, normalize
from starweave.plans.publish import normalize_and_publish, table_counts
from starweave.sources.csv_sink import current_run


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _key_versions(spark: SparkSession, folder: str, model: StarModel, before: int) -> dict[str, DataFrame]:
    """Each generated dimension's members as of the latest batch before ``before`` (empty at first)."""
    width = max(len(d.business_key) for d in model.generated)
    schema = "_dim string, _id bigint, " + ", ".join(f"_k{i} string" for i in range(width)) + ", batch_id bigint"
    keys = spark.createDataFrame([], schema)
    if _exists(spark, folder):
        versions = spark.read.schema(schema).parquet(folder).where(F.col("batch_id") < before)
        latest = versions.agg(F.max("batch_id")).first()[0]
        if latest is not None:
            keys = versions.where(F.col("batch_id") == latest)
    out = {}
    for d in model.generated:
        t = keys.where(F.col("_dim") == F.lit(d.table)).select(F.col("_id").alias(d.id_name), *[
            F.col(f"_k{i}").alias(c) for i, c in enumerate(d.business_key)])
        out[d.table] = t
    return out


def star_batch(model: StarModel, out: str):
    """The ``foreachBatch`` step maintaining ``model``'s tables under ``out``."""
    out = out.rstrip("/")
    width = max(len(d.business_key) for d in model.generated)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{out}/arrived/batch_id={batch_id}")
        existing = _key_versions(spark, f"{out}/keys", model, batch_id)
        grown = extend_generated(batch, model.generated, existing)
        parts = []
        for d in model.generated:
            cols = [F.col(c).alias(f"_k{i}") for i, c in enumerate(d.business_key)]
            cols += [F.lit(None).cast("string").alias(f"_k{i}") for i in range(len(d.business_key), width)]
            parts.append(grown[d.table].table.select(F.lit(d.table).alias("_dim"), F.col(d.id_name).alias("_id"), *cols))
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        union.write.mode("overwrite").parquet(f"{out}/keys/batch_id={batch_id}")
        stored = _key_versions(spark, f"{out}/keys", model, batch_id + 1)
        generated = {d.table: Numbered(stored[d.table], grown[d.table].members) for d in model.generated}
        arrived = spark.read.schema(batch.schema).parquet(f"{out}/arrived")
        star = normalize(arrived, model, generated=generated)
        normalize_and_publish(arrived, f"{out}/published", model, star, audit=False)

    return step


def start_star_maintenance(stream: DataFrame, model: StarModel, out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Run star maintenance over a stream of flat rows."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(star_batch(model, out))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def published_counts(spark: SparkSession, model: StarModel, out: str) -> DataFrame:
    """Row counts of the currently published tables."""
    return table_counts(spark, current_run(spark, f"{out.rstrip('/')}/published"))
