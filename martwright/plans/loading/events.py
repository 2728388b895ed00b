"""Ingest clickstream text lines, deduplicating events and quarantining malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.keyed import in_key_range, join_by_key
from martwright.operators.landing import LOAD_COLUMNS
from martwright.operators.upserts import append_missing
from martwright.plans.shop import Shop
from martwright.plans.warehouse import Warehouse
from martwright.session import run_concurrently
from martwright.sources.delimited import Field, parse_lines
from martwright.sources.scratch import materialize

EVENT_FIELDS = (
    Field("event_id", "bigint", required=True),
    Field("customer_id", "bigint"),
    Field("event_type"),
    Field("page"),
    Field("event_ts", "timestamp_ntz"),
)
_FIELD_NAMES = [field.name for field in EVENT_FIELDS]


def classify_lines(lines: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Parse lines into typed fields and set ``outcome`` to the first matching case:

    malformed  the line doesn't match the declared schema
    known      the event ID is already in ``existing_events``
    repeat     an earlier line has the same event ID
    loaded     the line contains a new event
    """
    parsed = materialize(parse_lines(lines, "line_text", EVENT_FIELDS), "parsed-lines")
    events = parsed.filter("well_formed")
    first_lines = events.groupBy("event_id").agg(F.min("line_id").alias("first_line"))
    # Existing IDs are by far the larger side. Read only those in the batch's key range, and use
    # a semi join to avoid shuffling them as long as the batch is small enough to broadcast.
    existing_ids = existing_events.selectExpr("id as event_id", "true as known")
    existing_ids = existing_ids.filter(in_key_range(events, "event_id"))
    dedup_lookup = first_lines.join(
        existing_ids.join(first_lines, "event_id", "left_semi"), "event_id", "left"
    )
    outcome = (
        F.when(F.col("known"), "known")
        .when(F.col("line_id") > F.col("first_line"), "repeat")
        .otherwise("loaded")
    )
    classified = join_by_key(events, dedup_lookup, "event_id", spread_by="line_id")
    classified = classified.withColumn("outcome", outcome).drop("first_line", "known")
    malformed = parsed.filter("not well_formed").withColumn(
        "outcome", F.lit("malformed")
    )
    return classified.unionByName(malformed).drop("well_formed")


def new_events(classified: DataFrame) -> DataFrame:
    """Select new events from the classified lines, using the ``raw_events`` schema."""
    loaded = classified.filter("outcome = 'loaded'").select(
        *_FIELD_NAMES, *LOAD_COLUMNS
    )
    return loaded.withColumnRenamed("event_id", "id")


def malformed_lines(classified: DataFrame) -> DataFrame:
    """Select malformed lines in their raw form for quarantine."""
    return classified.filter("outcome = 'malformed'").drop("outcome", *_FIELD_NAMES)


def ingest_lines(
    warehouse: Warehouse, lines: DataFrame, existing_events: DataFrame
) -> DataFrame:
    """Idempotently append new events and quarantine malformed lines; return each line's outcome."""
    classified = materialize(classify_lines(lines, existing_events), "judged-lines")
    events = warehouse.table("ingested_events")
    quarantine = warehouse.table("event_quarantine")
    run_concurrently(
        warehouse.spark,
        [
            lambda: append_missing(events, new_events(classified), "id"),
            lambda: append_missing(
                quarantine, malformed_lines(classified), ["file_name", "line_id"]
            ),
        ],
    )
    return classified.select("line_id", "outcome", *_FIELD_NAMES)


def event_files_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest the source clickstream lines and return the outcome of each line."""
    shop = Shop(spark, source)
    return ingest_lines(
        Warehouse(spark, target), shop.raw("event_lines"), shop.raw("raw_events")
    )
