"""Reports over events, assets and raw payloads for maintenance planning and data quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import catalog
from millrace.functions import dates as D
from millrace.functions import paths as P
from millrace.functions import variant as V
from millrace.operators import linking
from millrace.plans import events as E
from millrace.plans import logbook as LB
from millrace.plans import maintenance as MT
from millrace.sources import raw as R

MIN_MS, MAX_MS = -62135596800000, 253402300799999  # years 0001 to 9999
OUTSIDE = "out of range"


def utc_month(ms: F.Column) -> F.Column:
    """``YYYY-MM``; times outside the years 1 to 9999 are counted together, and NULL stays NULL."""
    return F.when(ms.between(MIN_MS, MAX_MS), D.utc_month_text(ms)).when(ms.isNotNull(), F.lit(OUTSIDE))


def linked_kinds(spark: SparkSession, root: str, workorder_kinds: tuple[str, ...], keep: tuple[str, ...]) -> list[DataFrame]:
    """Notification, work-order and log events with their links and only the columns of ``keep``."""
    lookup = linking.name_lookup(catalog.table(spark, root, "asset_store"))
    staged = (
        MT.stage_notifications(catalog.table(spark, root, "raw_notifications")),
        MT.stage_workorders(catalog.table(spark, root, "raw_workorders"), workorder_kinds),
        LB.stage(R.current_rows(catalog.table(spark, root, "raw_logbook"))),
    )
    return [E.linked_events(s, lookup, keep) for s in staged]


def asset_maintenance_summary(notifications: DataFrame, workorders: DataFrame, logbook: DataFrame) -> DataFrame:
    """Per linked asset: events of each kind and the latest start time."""
    parts = None
    for kind, df in (("notification", notifications), ("workorder", workorders), ("logbook", logbook)):
        rows = df.select(
            F.lit(kind).alias("kind"), "start_time", F.explode(F.array_distinct("asset_ids")).alias("asset_id")
        )
        parts = rows if parts is None else parts.unionByName(rows)
    return parts.groupBy("asset_id").agg(
        F.count_if(F.col("kind") == "notification").alias("notifications"),
        F.count_if(F.col("kind") == "workorder").alias("work_orders"),
        F.count_if(F.col("kind") == "logbook").alias("log_entries"),
        F.max("start_time").alias("last_start"),
    )


def asset_maintenance_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Notifications, work orders and log entries linked to each asset, with the latest activity."""
    return asset_maintenance_summary(*linked_kinds(spark, root, ("workorder",), ("start_time",)))


def link_coverage(events: DataFrame) -> DataFrame:
    """Share of events linked to an asset, per subtype and UTC month of the start time."""
    month = F.coalesce(utc_month(F.col("start_time")), F.lit("none"))
    linked = F.coalesce(F.size("asset_ids"), F.lit(0)) > 0
    return (
        events.groupBy("subtype", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(linked).alias("linked"))
        .withColumn("share", F.col("linked") / F.col("events"))
    )


def link_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Link coverage over the union of all maintenance events."""
    return link_coverage(reduce(DataFrame.unionByName, linked_kinds(spark, root, MT.WORKORDER_KINDS, ("subtype", "start_time"))))


def notification_status_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Current notifications per notification type and system status code."""
    cur = R.parsed(R.current_rows(catalog.table(spark, root, "raw_notifications")))
    v = F.col("v")
    rows = cur.select(
        V.as_string(V.field(v, "MaintenanceNotification")).alias("notification"),
        F.coalesce(V.stringify(V.field(v, "NotificationType")), F.lit("")).alias("notification_type"),
        F.explode(F.array_distinct(P.path_values(v, "to_SystemStatus", "StatusCode"))).alias("status_code"),
    ).filter(F.col("notification").isNotNull())
    return rows.groupBy("notification_type", "status_code").agg(F.count_distinct("notification").alias("notifications"))


def order_duration_quantiles_job(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Planned work-order duration quantiles (hours) per order type; counts and maxima exact."""
    events = E.newest_per_external_id(MT.stage_workorders(catalog.table(spark, root, "raw_workorders"), ("workorder",)))
    timed = events.filter(
        F.col("start_time").isNotNull() & F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time"))
    ).select(
        F.col("metadata")["MaintenanceOrderType"].alias("order_type"),
        ((F.col("end_time") - F.col("start_time")) / F.lit(3600000.0)).alias("duration_h"),
    )
    q = F.percentile_approx("duration_h", [0.5, 0.9, 0.99], accuracy)
    return timed.groupBy("order_type").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q"), F.max("duration_h").alias("max_h")
    ).select("order_type", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "max_h")


def monthly_active_assets_job(spark: SparkSession, root: str, sketch_bits: int = 16) -> DataFrame:
    """Log entries per UTC month and the approximate number of distinct assets they reference.

    A sketch of 2^16 buckets has a standard error of about 0.3 %.  Sketches
    pass over empty text, so each reference goes in behind a mark.
    """
    cur = R.parsed(R.current_rows(catalog.table(spark, root, "raw_logbook")))
    v = F.col("v")
    rows = cur.select(
        utc_month(V.as_long_truncated(V.field(v, "StartTime"))).alias("month"),
        V.as_string(V.field(v, "AssetRef")).alias("asset_ref"),
    ).filter(F.col("month").isNotNull())
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("entries"), F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "asset_ref"), sketch_bits)), F.lit(0)).alias("assets")
    )


CHILD_ID_FIELD = {
    "to_MaintOrderOperation": "MaintenanceOrder",
    "to_WorkOrderConfirmations": "MaintenanceOrder",
    "to_WorkOrderObjects": "WorkOrder",
}


def workorder_child_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    """Current work orders whose nested children point elsewhere, are not objects, or sit in bad collections."""
    cur = R.parsed(R.current_rows(catalog.table(spark, root, "raw_workorders")))
    v = F.col("v")
    header = V.as_string(V.field(v, "MaintenanceOrder"))
    foreign = F.lit(0)
    non_objects = F.lit(0)
    bad = F.lit(0)
    for coll, id_field in CHILD_ID_FIELD.items():
        c = V.field(v, coll)
        results = V.collection_results(v, coll)
        kids = F.filter(results, lambda x: V.is_object(x))
        n_foreign = F.size(F.filter(kids, _points_elsewhere(id_field, header)))
        foreign = foreign + F.coalesce(n_foreign, F.lit(0))
        non_objects = non_objects + F.coalesce(F.size(F.filter(results, lambda x: ~V.is_object(x))), F.lit(0))
        bad = bad + F.when(c.isNotNull() & ~V.is_object(c), F.lit(1)).otherwise(F.lit(0))
    out = cur.select(
        "row_key",
        foreign.cast("int").alias("foreign_children"),
        non_objects.cast("int").alias("non_objects"),
        bad.cast("int").alias("bad_collections"),
    )
    return out.filter((F.col("foreign_children") + F.col("non_objects") + F.col("bad_collections")) > 0)


def _points_elsewhere(id_field: str, header: F.Column):
    def test(x: F.Column) -> F.Column:
        child = V.as_string(V.field(x, id_field))
        return child.isNull() | ~child.eqNullSafe(header)

    return test
