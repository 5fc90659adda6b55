"""Daily visits per clinic from an arriving extract, with a lateness limit.

A row is on time when it arrives at most ``lateness`` after its visit time; later rows are counted
as late, not as visits. For each (clinic, day) the state holds the set of on-time visit ids (so
repeats count once) and a late-row counter. A day closes when arrivals of its clinic and week have
passed the day's end plus the lateness and the allowed disorder: its final counts are emitted and its
visit-id set is dropped; only two counters stay, so rows arriving after the close still count as late. Every emission carries a day's running counts; the newest one per
(clinic, day) in the change log is the result.

The per-group logic is a small pandas function run by ``applyInPandasWithState``; grouping,
shuffling, state storage and recovery are Spark's.
"""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from starweave.functions.parse import read_timestamp
from starweave.sources.extract import ARRIVAL_COLUMN
from starweave.streaming.changelog import batch_writer, latest_rows, read_log

OUTPUT_SCHEMA = "clinic_name string, visit_day date, visits bigint, late_rows bigint, closed boolean"
# Per (clinic, week): JSON of the newest arrival and of day -> [on-time visit ids, late rows, closed, visits at close].
STATE_SCHEMA = "days string"
_EPOCH = dt.date(1970, 1, 1)


def classify_rows(stream: DataFrame, lateness_seconds: int) -> DataFrame:
    """Rows with a readable time and a visit id, their visit day and week and an on-time flag."""
    t = read_timestamp("visit_datetime")
    rows = stream.select("clinic_name", "visit_id", ARRIVAL_COLUMN, t.alias("_t"))
    rows = rows.where(F.col("_t").isNotNull() & F.col("visit_id").isNotNull())
    late = F.unix_micros(ARRIVAL_COLUMN) > F.unix_micros("_t") + F.lit(lateness_seconds * 1_000_000)
    day = F.to_date("_t")
    return rows.select("clinic_name", day.alias("visit_day"), F.trunc(day, "week").alias("visit_week"),
                       "visit_id", ARRIVAL_COLUMN, late.alias("late"))


def _counter(lateness_ms: int, delay_ms: int):
    def close_ms(day: str) -> int:
        return (dt.date.fromisoformat(day) - _EPOCH).days * 86_400_000 + 86_400_000 + lateness_ms

    def step(key, frames, state):
        clinic = key[0]
        newest, days = json.loads(state.get[0]) if state.exists else (0, {})
        touched = set()
        for pdf in frames:
            newest = max(newest, pdf[ARRIVAL_COLUMN].max().value // 1_000_000)
            for day, part in pdf.groupby(pdf["visit_day"].astype(str)):
                entry = days.setdefault(day, [[], 0, False, 0])
                entry[1] += int(part["late"].sum())
                if not entry[2]:
                    entry[0] = sorted(set(entry[0]).union(part.loc[~part["late"], "visit_id"]))
                touched.add(day)
        for day, entry in days.items():
            if not entry[2] and close_ms(day) + delay_ms < newest:
                entry[3], entry[0], entry[2] = len(entry[0]), [], True
                touched.add(day)
        state.update((json.dumps([newest, days]),))
        if touched:
            order = sorted(touched)
            yield pd.DataFrame({
                "clinic_name": [clinic] * len(order),
                "visit_day": [dt.date.fromisoformat(d) for d in order],
                "visits": [days[d][3] if days[d][2] else len(days[d][0]) for d in order],
                "late_rows": [days[d][1] for d in order],
                "closed": [days[d][2] for d in order]})
    return step


def daily_clinic_updates(stream: DataFrame, lateness_seconds: int = 7 * 86_400,
                         delay_seconds: int = 86_400) -> DataFrame:
    """Running (visits, late_rows, closed) per (clinic, visit day), emitted as they change.

    State is kept per (clinic, week), holding that week's days, so the per-group Python call runs
    a seventh as often as with one group per day; each day still closes on its own.
    There is no watermark, as Spark would drop rows that arrive at or before it, such as rows that share an
    arrival time with an earlier micro-batch. A day closes when a row of its clinic and week has arrived more
    than ``delay_seconds`` after its last on-time moment; so far out of arrival order rows may come.
    """
    rows = classify_rows(stream, lateness_seconds)
    return rows.groupBy("clinic_name", "visit_week").applyInPandasWithState(
        _counter(lateness_seconds * 1000, delay_seconds * 1000), OUTPUT_SCHEMA, STATE_SCHEMA, "update",
        GroupStateTimeout.NoTimeout)


def start_daily_clinic_visits(stream: DataFrame, log: str, checkpoint: str, lateness_seconds: int = 7 * 86_400,
                              available_now: bool = True) -> StreamingQuery:
    """Run the daily counter; every emission goes to the change log ``log``."""
    writer = (daily_clinic_updates(stream, lateness_seconds).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(batch_writer(log)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_clinic_table(spark: SparkSession, log: str) -> DataFrame:
    """``(clinic_name, visit_day, visits, late_rows)``: the newest counts of every day."""
    latest = latest_rows(read_log(spark, log), ["clinic_name", "visit_day"])
    return latest.select("clinic_name", "visit_day", "visits", "late_rows")
