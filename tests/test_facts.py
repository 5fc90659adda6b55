"""Joining members whose ids are very uneven. All rows are made up."""

from pyspark.sql import functions as F

from starweave.operators.facts import frequent_ids, join_spread


def test_frequent_and_missing_ids_are_spread_over_tasks(spark):
    ids = ["often"] * 400 + [None] * 400 + [f"p{i}" for i in range(200)]
    rows = spark.createDataFrame([(f"v{i}", p) for i, p in enumerate(ids)], "visit string, patient string")
    members = spark.createDataFrame([("often", 0), (None, 1), *[(f"p{i}", i) for i in range(150)]], "id string, value int")
    frequent = frequent_ids(rows, ["patient"], 0.1)["patient"]
    assert "often" in frequent
    joined = join_spread(rows, members.hint("merge"), "patient", "id", "visit", frequent)
    value = {"often": 0} | {f"p{i}": i for i in range(150)}
    assert sorted((r.visit, r.value) for r in joined.collect()) == sorted((f"v{i}", value.get(p)) for i, p in enumerate(ids))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spread = joined.withColumn("task", F.spark_partition_id()).groupBy("patient").agg(F.count_distinct("task").alias("tasks"))
        tasks = {r.patient: r.tasks for r in spread.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert tasks["often"] > 1 and tasks[None] > 1 and tasks["p3"] == 1
