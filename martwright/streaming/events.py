"""Streaming jobs for clickstream events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.times import hour_start
from martwright.operators import upserts
from martwright.operators.keyed import latest_per_key
from martwright.operators.relational import filter_time_window
from martwright.plans.calendar import FIRST_DATE
from martwright.session import SHUFFLE_PARTITIONS, with_settings
from martwright.sources.scratch import materialized
from martwright.sources.tables import Table
from martwright.streaming.runner import MicroBatch, Runner
from martwright.streaming.shop import StreamJob


def maintain_event_fact(
    events_df: DataFrame, table: Table, runner: Runner, begin: date
) -> None:
    """Deduplicate staged events from ``begin`` onward and append them to their date partitions.

    Event timestamps are immutable, so the duplicate check scans only the micro-batch's dates and
    event ID range. Full rows are compared only if duplicates are found, and existing files are
    never rewritten.
    """
    facts_df = filter_time_window(events_df, "event_ts", begin).withColumn(
        "event_date", F.to_date("event_ts")
    )
    table.create_if_absent(facts_df.schema)

    def append_batch(batch: MicroBatch) -> None:
        batch_df = batch.rows
        # Collect dates as strings, since a bad clock can produce years outside Python's range.
        date_str = F.col("event_date").cast("string")
        bounds_df = batch_df.agg(
            F.collect_set(date_str), F.min("event_id"), F.max("event_id")
        )
        dates, min_id, max_id = bounds_df.collect()[0]
        existing_df = table.read(dates).select("event_id")
        existing_df = existing_df.filter(F.col("event_id").between(min_id, max_id))
        id_counts_df = (
            batch_df.select("event_id").union(existing_df).groupBy("event_id").count()
        )
        if id_counts_df.filter("count > 1").count():
            batch_df = latest_per_key(batch_df, "event_id", "event_ts")
            batch_df = batch_df.join(existing_df, "event_id", "left_anti")
        table.append(batch_df)

    runner.run(facts_df, append_batch)


def maintain_hourly_traffic(events_df: DataFrame, table: Table, runner: Runner) -> None:
    """Count staged events by hour and event type. The state store holds one row per group."""
    key_cols = ["hour_start", "event_type"]
    counts_df = (
        events_df.filter(F.isnotnull("event_ts"))
        .groupBy(hour_start("event_ts").alias("hour_start"), "event_type")
        .agg(
            F.count("*").alias("events_count"),
            F.count_if(F.isnull("customer_id")).alias("anonymous_count"),
        )
    )
    table.create_if_absent(counts_df.schema)

    def upsert_batch(batch: MicroBatch) -> None:
        with materialized(batch.rows, "traffic") as updates_df:
            upserts.delete_insert(table, updates_df, key_cols)

    runner.run(counts_df, upsert_batch, output_mode="update")


def stream_fct_events(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
    begin: date = FIRST_DATE,
) -> DataFrame:
    """Stream events into the fact table, writing late events to their event-date partition."""
    job = StreamJob(spark, source, target, "events", interval)
    table = job.table("live_events")
    maintain_event_fact(job.staged("stg_events"), table, job.runner, begin)
    return table.read()


def stream_hourly_traffic(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
    state_partitions: int = 8,
) -> DataFrame:
    """Maintain hourly total and anonymous event counts per event type.

    Events are pre-aggregated map-side, so only counts are shuffled. ``state_partitions`` is fixed
    by the first run. Keep it low, since Spark writes a state file per partition per micro-batch.
    """
    session = with_settings(spark, {SHUFFLE_PARTITIONS: str(state_partitions)})
    job = StreamJob(session, source, target, "traffic", interval)
    table = job.table("live_traffic")
    maintain_hourly_traffic(job.staged("stg_events"), table, job.runner)
    return Table(spark, table.path).read()
