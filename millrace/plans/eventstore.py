"""The shared event table: all maintenance kinds together, purges, merges and run audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import catalog, tables
from millrace.operators import audit, linking
from millrace.plans import events as E
from millrace.plans import logbook as LB
from millrace.plans import maintenance as MT
from millrace.session import new_warehouse
from millrace.sources import raw as R

# All four kinds of work-order events begin with it: headers with "sap.wo:", their parts with "sap.wo." and the kind.
PURGE_PREFIX = "sap.wo"
UPSERT_CUTOFF = 1767225600000  # 2026-01-01T00:00:00Z


def union_entities(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; columns a kind lacks are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*E.EVENT_COLUMNS, F.col("data_set_id").cast("bigint").alias("data_set_id"))


def all_events(spark: SparkSession, root: str) -> DataFrame:
    """Log, notification and work-order events mapped from current raw rows, as one plan."""
    assets = catalog.table(spark, root, "asset_store")
    lookup = linking.name_lookup(assets)
    ds = linking.dataset_id(catalog.table(spark, root, "data_sets"), LB.LOGBOOK_DATA_SET)
    logbook = LB.logbook_events(R.current_rows(catalog.table(spark, root, "raw_logbook")), lookup, ds)
    notifications = MT.notification_events(catalog.table(spark, root, "raw_notifications"), assets)
    workorders = MT.workorder_kind_events(catalog.table(spark, root, "raw_workorders"), assets, MT.WORKORDER_KINDS)
    return union_entities(logbook, notifications, workorders)


def union_entities_job(spark: SparkSession, root: str) -> DataFrame:
    """Log, notification and work-order events in one table with a common schema."""
    return all_events(spark, root)


def purge_prefix(table: tables.KeyedTable, prefix: str) -> tuple[DataFrame, int]:
    """Delete the events whose external id starts with ``prefix`` (case-sensitive): the table and how many went."""
    purged = audit.counter()
    doomed = purged.observe(table.read().filter(F.col("external_id").startswith(prefix)).select("external_id"))
    return table.delete(doomed), purged.value()


def purge_prefix_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The event table without the events of the purged prefix; the deleted count is recorded."""
    warehouse = warehouse or new_warehouse(spark, "purge-prefix")
    table = tables.KeyedTable(spark, f"{warehouse}/events", E.EVENT_SCHEMA_WITH_DATASET)
    if table.last_run() == 0:
        table.upsert(all_events(spark, root))
    written, deleted = purge_prefix(table, PURGE_PREFIX)
    report = spark.createDataFrame([(PURGE_PREFIX, deleted)], "prefix string, deleted bigint")
    tables.append(report, f"{warehouse}/purges")
    return written


def _workorder_run(spark: SparkSession, root: str, warehouse: str | None, name: str) -> DataFrame:
    return MT.workorder_load(spark, root, warehouse or new_warehouse(spark, "workorder-load"))[name]


def run_counts_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rows in, events out, linked and quarantined per kind of one work-order run."""
    return _workorder_run(spark, root, warehouse, "counts").drop("ord")


def run_report_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The run record appended by one work-order run."""
    return _workorder_run(spark, root, warehouse, "report")


def audit_sample_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The first five written events per id prefix of one work-order run."""
    return _workorder_run(spark, root, warehouse, "sample")


def upsert_events_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Notification events before 2026 merged with those from later rows, keeping unset fields."""
    warehouse = warehouse or new_warehouse(spark, "upsert-events")
    raw = catalog.table(spark, root, "raw_notifications")
    assets = catalog.table(spark, root, "asset_store")
    table = tables.KeyedTable(spark, f"{warehouse}/events", E.EVENT_SCHEMA)
    if table.last_run() == 0:
        table.upsert(MT.notification_events(raw.filter(F.col("last_updated_time") < UPSERT_CUTOFF), assets))
    updates = MT.notification_events(raw.filter(F.col("last_updated_time") >= UPSERT_CUTOFF), assets)
    return table.upsert(updates, E.upsert_update)
