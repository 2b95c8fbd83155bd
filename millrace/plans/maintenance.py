"""Maintenance events from ERP notifications and work orders.

A work order row carries its operations, confirmations and object items as
nested ``to_*.results`` collections.  The load job explodes one tagged array
of header and children per row, maps all four kinds in the same pass, stages
the result once in the warehouse, and derives quarantine rows, events, counts
and the audit sample from that staged table, so the raw table is read and
parsed a single time.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import catalog, tables
from millrace.functions import paths as P
from millrace.operators import audit, linking
from millrace.plans import events as E
from millrace.session import new_warehouse
from millrace.sources import raw as R

# A fixed default run time keeps reruns identical: 2026-11-01T00:00:00Z.
DEFAULT_RUN_TIME_MS = 1793491200000

COLLECTIONS = {
    "operation": "to_MaintOrderOperation",
    "confirmation": "to_WorkOrderConfirmations",
    "item": "to_WorkOrderObjects",
}
WORKORDER_KINDS = ("workorder", "operation", "confirmation", "item")
PREFIXES = {
    "workorder": "sap.wo:",
    "operation": "sap.wo.operation:",
    "confirmation": "sap.wo.confirmation:",
    "item": "sap.wo.object:",
}


def _header_refs(v):
    objects = F.coalesce(P.path_values(v, "to_WorkOrderObjects", "FunctionalLocation"), F.array().cast("array<string>"))
    operations = F.coalesce(
        P.path_values(v, "to_MaintOrderOperation", "FunctionalLocation"), F.array().cast("array<string>")
    )
    return F.concat(objects, operations)


def _header_rollups(v):
    return {
        "maintenanceOperations": P.path_join(v, "to_MaintOrderOperation", "MaintenanceOrderOperation"),
        "maintenanceConfirmations": P.path_join(v, "to_WorkOrderConfirmations", "MaintOrderConf"),
        "maintenanceObjects": P.path_join(v, "to_WorkOrderObjects", "ObjectNumber"),
    }


def _status_rollups(v):
    return {
        "systemStatusCode": P.path_join(v, "to_SystemStatus", "StatusCode"),
        "systemStatusShortName": P.path_join(v, "to_SystemStatus", "StatusShortName"),
    }


SPECS = {
    "notification": E.EventSpec(
        kind="notification",
        prefix="sap.notification:",
        id_fields=("MaintenanceNotification",),
        description_field="NotificationText",
        start_field="RequiredStartDate",
        end_field="RequiredEndDate",
        type="maintenanceObject",
        subtype="notification",
        source="SAP.Notification",
        ref_fields=("TechnicalObjectLabel",),
        run_time_key=False,
        extra_metadata=_status_rollups,
    ),
    "workorder": E.EventSpec(
        kind="workorder",
        prefix=PREFIXES["workorder"],
        id_fields=("MaintenanceOrder",),
        description_field="MaintenanceOrderDesc",
        start_field="MaintOrdBasicStartDate",
        end_field="MaintOrdBasicEndDate",
        type="maintenanceObject",
        subtype="workorder",
        source="SAP.Workorder",
        ref_fields=("TechnicalObjectLabel",),
        extra_refs=_header_refs,
        distinct_links=True,
        extra_metadata=_header_rollups,
    ),
    "operation": E.EventSpec(
        kind="operation",
        prefix=PREFIXES["operation"],
        id_fields=("MaintenanceOrder", "MaintenanceOrderOperation"),
        description_field="OperationDescription",
        start_field="OpErlstSchedldExecStrtDte",
        end_field="OpLtstSchedldExecEndDte",
        type="maintenanceObject",
        subtype="workorderOperation",
        source="SAP.WorkorderOperation",
        ref_fields=("TechnicalObjectLabel",),
    ),
    "confirmation": E.EventSpec(
        kind="confirmation",
        prefix=PREFIXES["confirmation"],
        id_fields=("MaintenanceOrder", "MaintOrderConf", "MaintOrderConfCntrValue"),
        description_field="OperationDescription",
        start_field="OperationConfirmedStartDate",
        end_field="OperationConfirmedEndDate",
        type="maintenanceObject",
        subtype="workorderConfirmation",
        source="SAP.WorkorderConfirmation",
        ref_fields=("TechnicalObjectLabel",),
    ),
    "item": E.EventSpec(
        kind="item",
        prefix=PREFIXES["item"],
        id_fields=("WorkOrder", "ObjectNumber"),
        text_id_fields=("ObjectItem",),
        description_field="NotificationDesc",
        type="maintenanceObject",
        subtype="workorderItem",
        source="SAP.WorkorderObject",
        ref_fields=("FunctionalLocation", "Equipment"),
    ),
}

NODE_TYPE = "array<struct<kind:string,position:int,node:variant>>"
RAW_KEEP = ("db_name", "table_name", "row_key", "last_updated_time")


def _tagger(kind: str):
    def tag(e):
        return F.struct(F.lit(kind).alias("kind"), e["position"].alias("position"), e["node"].alias("node"))

    return tag


def workorder_nodes(parsed: DataFrame, kinds: tuple[str, ...] = WORKORDER_KINDS) -> DataFrame:
    """One row per work-order header and per nested child object, tagged with its kind."""
    v = F.col("v")
    parts = []
    if "workorder" in kinds:
        parts.append(F.array(F.struct(F.lit("workorder").alias("kind"), F.lit(0).alias("position"), v.alias("node"))))
    for kind, coll in COLLECTIONS.items():
        if kind in kinds:
            tagged = F.transform(P.children(v, coll), _tagger(kind))
            parts.append(F.coalesce(tagged, F.array().cast(NODE_TYPE)))
    nodes = F.concat(*parts) if len(parts) > 1 else parts[0]
    return parsed.select(*RAW_KEEP, F.explode(nodes).alias("t")).select(*RAW_KEEP, "t.kind", "t.position", "t.node")


def notification_nodes(parsed: DataFrame) -> DataFrame:
    return parsed.select(*RAW_KEEP, F.lit("notification").alias("kind"), F.lit(0).alias("position"), F.col("v").alias("node"))


def stage_workorders(raw: DataFrame, kinds=WORKORDER_KINDS, run_time_ms: int = DEFAULT_RUN_TIME_MS) -> DataFrame:
    """Staged events (valid and quarantined) of the requested kinds from current work-order rows."""
    parsed = R.parsed(R.current_rows(raw))
    return E.map_nodes(workorder_nodes(parsed, kinds), [SPECS[k] for k in kinds], run_time_ms)


def stage_notifications(raw: DataFrame) -> DataFrame:
    parsed = R.parsed(R.current_rows(raw))
    return E.map_nodes(notification_nodes(parsed), [SPECS["notification"]])


def finish(staged: DataFrame, assets: DataFrame) -> DataFrame:
    """Valid staged events, one per external id, linked to assets."""
    return E.link_and_finish(E.newest_per_external_id(staged), linking.name_lookup(assets))


def notification_events(raw: DataFrame, assets: DataFrame) -> DataFrame:
    return finish(stage_notifications(raw), assets)


def workorder_kind_events(raw: DataFrame, assets: DataFrame, kinds, run_time_ms: int = DEFAULT_RUN_TIME_MS) -> DataFrame:
    return finish(stage_workorders(raw, kinds, run_time_ms), assets)


# Jobs over a folder of input tables -------------------------------------------------------------


def _write_events(spark: SparkSession, warehouse: str, events: DataFrame, mode: str) -> DataFrame:
    table = tables.KeyedTable(spark, f"{warehouse}/events", E.EVENT_SCHEMA)
    return table.upsert(events, E.upsert_update if mode == "update" else None)


def notification_events_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Current notifications to events, upserted (update mode) into the event table, with run counts."""
    warehouse = warehouse or new_warehouse(spark, "notification-events")
    run_time_ms = _now_ms()
    with audit.failures_recorded(spark, f"{warehouse}/runs", "notification-events", run_time_ms):
        rows_in = audit.counter()
        parsed = R.parsed(rows_in.observe(R.current_rows(catalog.table(spark, root, "raw_notifications"))))
        staged = tables.land(E.map_nodes(notification_nodes(parsed), [SPECS["notification"]]), f"{warehouse}/staging", "notifications")
        quarantine = tables.add_run(E.quarantined(staged), f"{warehouse}/quarantine")
        written = _write_events(spark, warehouse, finish(staged, catalog.table(spark, root, "asset_store")), "update")
        counts = audit.run_counts(written, quarantine, rows_in.value(), {"notification": SPECS["notification"].prefix})
        tables.append(audit.run_report(counts, "notification-events", run_time_ms), f"{warehouse}/runs")
        return written


def _now_ms() -> int:
    return int(time.time() * 1000)


def _events_job_for(kind: str):
    def job(
        spark: SparkSession, root: str, warehouse: str | None = None, run_time_ms: int = DEFAULT_RUN_TIME_MS
    ) -> DataFrame:
        warehouse = warehouse or new_warehouse(spark, f"{kind}-events")
        staged = tables.land(
            stage_workorders(catalog.table(spark, root, "raw_workorders"), (kind,), run_time_ms),
            f"{warehouse}/staging",
            kind,
        )
        tables.add_run(E.quarantined(staged), f"{warehouse}/quarantine")
        return _write_events(spark, warehouse, finish(staged, catalog.table(spark, root, "asset_store")), "replace")

    job.__name__ = f"{kind}_events_job"
    job.__doc__ = (
        f"Events of kind {kind!r} from current work-order rows, linked to assets; invalid rows or children are "
        "quarantined and whole events replaced in the event table."
    )
    return job


workorder_events_job = _events_job_for("workorder")
operation_events_job = _events_job_for("operation")
confirmation_events_job = _events_job_for("confirmation")
item_events_job = _events_job_for("item")


def workorder_load(
    spark: SparkSession, root: str, warehouse: str, run_time_ms: int = DEFAULT_RUN_TIME_MS
) -> dict[str, DataFrame]:
    """The full work-order job: stage once, quarantine, replace events, count, report, sample.

    Returns the written tables: ``events``, ``quarantine``, ``counts``,
    ``report`` and ``sample``.
    """
    with audit.failures_recorded(spark, f"{warehouse}/runs", "workorder-load", run_time_ms):
        raw = catalog.table(spark, root, "raw_workorders")
        rows_in = audit.counter()
        parsed = R.parsed(rows_in.observe(R.current_rows(raw)))
        staged = tables.land(
            E.map_nodes(workorder_nodes(parsed), [SPECS[k] for k in WORKORDER_KINDS], run_time_ms),
            f"{warehouse}/staging",
            "workorders",
        )
        quarantine = tables.add_run(E.quarantined(staged), f"{warehouse}/quarantine")
        events = finish(staged, catalog.table(spark, root, "asset_store"))
        table = tables.KeyedTable(spark, f"{warehouse}/events", E.EVENT_SCHEMA)
        if table.last_run():
            # Stored events of these kinds that the source no longer gives go with the same change.
            events = tables.land(events, f"{warehouse}/staging", "events")
            stored = table.read().filter(audit.has_any_prefix(F.col("external_id"), tuple(PREFIXES.values())))
            gone = stored.join(events.select("external_id"), "external_id", "left_anti").select("external_id")
            events = events.withColumn("_deleted", F.lit(False)).unionByName(
                gone.withColumn("_deleted", F.lit(True)), allowMissingColumns=True
            )
            written = table.change(events)
        else:
            written = table.upsert(events)
        counts = audit.run_counts(written, quarantine, rows_in.value(), PREFIXES)
        counts = tables.add_run(counts, f"{warehouse}/run_counts")
        report = audit.run_report(counts, "workorder-load", run_time_ms)
        tables.append(report, f"{warehouse}/runs")
        sample = audit.audit_sample(written, tuple(PREFIXES.values()))
        sample = tables.add_run(sample, f"{warehouse}/audit_sample")
        return {
            "events": written,
            "quarantine": quarantine,
            "counts": counts,
            "report": report,
            "sample": sample,
        }


def workorder_load_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Events of all four work-order kinds as written by one load run."""
    return workorder_load(spark, root, warehouse or new_warehouse(spark, "workorder-load"))["events"]
