"""SCD Type 2 customer history from a stream of changes that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import upserts
from martwright.operators.history import VALID_FROM, VALID_TO, build_versions_from_feed
from martwright.operators.keyed import anti_join
from martwright.operators.relational import union_by_name
from martwright.plans.history.customers import ADDRESS_COLUMNS, get_timestamped_changes
from martwright.sources.scratch import materialized
from martwright.sources.tables import Table
from martwright.streaming.runner import MicroBatch, Runner
from martwright.streaming.shop import StreamJob


def maintain_history(
    changes_df: DataFrame,
    table: Table,
    runner: Runner,
    key: str,
    time: str,
    sequence: str,
) -> None:
    """Maintain one version per key and ``time``, inserting late changes in event-time order.

    Each micro-batch rebuilds the history of its keys from their stored versions and the new
    rows, and upserts only the versions that changed.
    """
    cdc_df = changes_df.withColumnRenamed(time, VALID_FROM)
    table.create_if_absent(cdc_df.withColumn(VALID_TO, F.col(VALID_FROM)).schema)

    def get_changed_versions(df: DataFrame) -> DataFrame:
        versions_df = build_versions_from_feed(
            df.select(*cdc_df.columns), key, VALID_FROM, sequence
        )
        return anti_join(
            versions_df, df.filter("_stored"), [key, VALID_FROM, VALID_TO, sequence]
        )

    def upsert_batch(batch: MicroBatch) -> None:
        keys_df = batch.rows.select(key).distinct()
        existing_df = upserts.read_matching_rows(
            table, keys_df, key, spread_by=VALID_FROM
        )
        combined_df = union_by_name(
            [existing_df.withColumn("_stored", F.lit(True)), batch.rows]
        )
        with (
            materialized(combined_df, "images") as records_df,
            materialized(get_changed_versions(records_df), "versions") as updates_df,
        ):
            upserts.delete_insert(table, updates_df, [key, VALID_FROM])

    runner.run(cdc_df, upsert_batch)


def stream_customer_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each customer's full address history from the customer change feed."""
    job = StreamJob(spark, source, target, "customer_history", interval)
    table = job.table("live_customer_history")
    changes_df = get_timestamped_changes(job.raw("customer_syncs"), ADDRESS_COLUMNS)
    maintain_history(
        changes_df, table, job.runner, key="id", time="updated_at", sequence="sync_id"
    )
    return table.read().drop("sync_id")
