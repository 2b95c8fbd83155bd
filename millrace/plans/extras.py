"""Further reports in the same domain: measurement readings per equipment, notifications and their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import catalog
from millrace.functions import dates as D
from millrace.functions import variant as V
from millrace.operators import linking
from millrace.plans import alerts as A
from millrace.sources import odata
from millrace.sources import raw as R


def measurement_readings(records: DataFrame, assets: DataFrame) -> DataFrame:
    """Per linked equipment asset and unit: readings, their range and mean, and the latest reading time.

    Records are the raw measurement records of the JSON API pages (one per
    result object), reduced to the newest landing per key; each is linked to
    the equipment asset named by its ``Equipment`` field.  Records without a
    measurement id share their key with others and are all kept.
    """
    has_id = F.length(F.col("fields")["Measurement"]) > 0
    alone = F.when(~F.coalesce(has_id, F.lit(False)), F.struct("response_id", "position"))
    newest = records.groupBy("row_key", alone.alias("alone")).agg(
        F.max_by("fields", F.struct("last_updated_time", "response_id", "position")).alias("fields")
    )
    typed = newest.select(
        "row_key",
        F.col("fields")["Equipment"].alias("equipment"),
        F.col("fields")["Unit"].alias("unit"),
        F.col("fields")["Reading"].try_cast("double").alias("reading"),
        D.odata_epoch_ms(F.col("fields")["ReadAt"]).alias("read_at"),
    )
    linked = linking.link_one(typed, F.col("equipment"), linking.name_lookup(assets, ("label:equipment",)))
    return (
        linked.filter(F.col("asset_id").isNotNull())
        .groupBy("asset_id", "unit")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("reading").alias("readings"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
            F.avg("reading").alias("mean_reading"),
            F.max("read_at").alias("last_read_at"),
        )
    )


def measurement_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Measurement readings from the OData API pages summarised per equipment asset and unit."""
    records, _ = odata.json_records(A.json_pages(spark, root), ("d", "results"), A.MEASUREMENT_KEY)
    return measurement_readings(records, catalog.table(spark, root, "asset_store"))


def notification_workorders(notifications: DataFrame, workorders: DataFrame) -> DataFrame:
    """Per current notification: the work orders raised from it (their ``MaintenanceNotification``)."""
    n = R.parsed(R.current_rows(notifications)).select(
        V.as_string(V.field(F.col("v"), "MaintenanceNotification")).alias("notification")
    ).filter(F.length("notification") > 0).distinct()
    w = R.parsed(R.current_rows(workorders)).select(
        V.as_string(V.field(F.col("v"), "MaintenanceNotification")).alias("notification"),
        V.as_string(V.field(F.col("v"), "MaintenanceOrder")).alias("order"),
    ).filter((F.length("notification") > 0) & F.col("order").isNotNull())
    orders = w.groupBy("notification").agg(F.array_sort(F.collect_set("order")).alias("orders"))
    return n.join(orders, "notification", "left").select(
        F.concat(F.lit("sap.notification:"), "notification").alias("notification_external_id"),
        F.transform(F.coalesce("orders", F.array().cast("array<string>")), lambda o: F.concat(F.lit("sap.wo:"), o)).alias(
            "workorder_external_ids"
        ),
        F.coalesce(F.size("orders"), F.lit(0)).cast("int").alias("workorders"),
    )


def notification_workorders_job(spark: SparkSession, root: str) -> DataFrame:
    """Notifications with the work orders that reference them, for follow-up tracking."""
    return notification_workorders(
        catalog.table(spark, root, "raw_notifications"), catalog.table(spark, root, "raw_workorders")
    )
