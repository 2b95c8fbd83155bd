"""Notifications loaded again from all that has landed, one all-or-nothing run per landing day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import catalog, tables
from millrace.functions import dates as D
from millrace.functions import variant as V
from millrace.operators import linking
from millrace.plans import alerts as A
from millrace.plans import events as E
from millrace.plans import maintenance as MT
from millrace.session import new_warehouse
from millrace.sources import raw as R

# Events keep the update time of the row they came from, so that an older row never replaces them.
EVENT_SCHEMA = E.EVENT_SCHEMA + ", source_updated_time bigint"
ID_FIELD = "MaintenanceNotification"


def stage_days(raw: DataFrame, assets: DataFrame) -> DataFrame:
    """Each landing day's newest version per notification, mapped to an event and linked, with ``run_day`` and ``has_id``."""
    dated = raw.withColumn("run_day", D.utc_date(R.landed_ms()))
    carried = ("db_name", "table_name", "last_updated_time", "columns")
    newest = dated.groupBy("run_day", "row_key").agg(F.max_by(F.struct(*carried), "last_updated_time").alias("r"))
    parsed = R.parsed(newest.select("run_day", "row_key", "r.*"))
    nodes = parsed.select(*MT.RAW_KEEP, "run_day", F.lit("notification").alias("kind"), F.lit(0).alias("position"), F.col("v").alias("node"))
    nodes = nodes.withColumn("has_id", V.is_string(V.field(F.col("node"), ID_FIELD)))
    staged = E.map_nodes(nodes, [MT.SPECS["notification"]], keep=("run_day", "has_id"))
    return linking.link_one(staged, F.get("refs", F.lit(0)), linking.name_lookup(assets))


def run_records(staged: DataFrame) -> DataFrame:
    """One record per landing day: a day fails as a whole if any of its rows lacks an id that is text."""
    counted = staged.groupBy("run_day").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~F.col("has_id")).alias("invalid"),
        F.count("asset_id").alias("linked"),
        F.min(F.when(~F.col("has_id"), F.col("row_key"))).alias("example"),
    )
    failed = F.col("invalid") > 0
    reason = F.format_string(f"%d of %d rows have no text as {ID_FIELD}, such as row %s", "invalid", "rows_in", "example")
    return counted.select(
        "run_day",
        F.when(failed, "failure").otherwise("success").alias("status"),
        "rows_in",
        "invalid",
        F.when(failed, 0).otherwise(F.col("rows_in")).cast("bigint").alias("loaded"),
        F.when(failed, 0).otherwise(F.col("linked")).cast("bigint").alias("linked"),
        F.when(failed, reason).alias("message"),
    )


def notification_backfill(spark: SparkSession, raw: DataFrame, assets: DataFrame, warehouse: str) -> dict[str, DataFrame]:
    """Run every landing day of ``raw`` and write the events of the days that succeed.

    A stored event only gives way to one from a newer row.  So the order of the
    days doesn't bear on the result: all of them are judged in one pass, and
    the events go into the table in one write, which happens whole or not at
    all.  Running again changes nothing.
    """
    staged = tables.land(stage_days(raw, assets), f"{warehouse}/staging", "days")
    runs = tables.add_run(run_records(staged), f"{warehouse}/runs")
    good = staged.join(runs.filter("status = 'success'").select("run_day"), "run_day", "left_semi")
    asset_ids = F.when(F.col("asset_id").isNotNull(), F.array("asset_id")).otherwise(F.array().cast("array<bigint>"))
    events = E.newest_per_external_id(good).withColumn("asset_ids", asset_ids)
    events = events.select(*E.EVENT_COLUMNS, F.col("last_updated_time").alias("source_updated_time"))
    table = tables.KeyedTable(spark, f"{warehouse}/events", EVENT_SCHEMA)
    return {"runs": runs, "events": table.upsert(events, A.keep_newest("external_id", "source_updated_time"))}


def notification_backfill_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The record of every landing day's run."""
    warehouse = warehouse or new_warehouse(spark, "notification-backfill")
    raw, assets = catalog.table(spark, root, "raw_notifications"), catalog.table(spark, root, "asset_store")
    return notification_backfill(spark, raw, assets, warehouse)["runs"]
