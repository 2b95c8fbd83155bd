"""Operator log rows to typed events: the generic raw-to-event mapping.

Log entries are the largest landing table.  The mapping is one projection over
current rows (mandatory-field check, typed times, packed metadata with
lineage), then a reduction to one event per external id and a name join to
assets.  The distributed form links to the newest asset of each name across
all stored assets instead of requiring unique names among labelled targets.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import catalog, tables
from millrace.operators import audit, linking
from millrace.plans import events as E
from millrace.session import new_warehouse
from millrace.sources import raw as R

LOGBOOK_DATA_SET = "ds:logbook"

SPEC = E.EventSpec(
    kind="logbook",
    prefix="source-name:",
    id_fields=("LogId",),
    mandatory_strings=("LogText",),
    description_field="LogText",
    start_field="StartTime",
    end_field="EndTime",
    times="number",
    type="event-type",
    subtype="event-subtype",
    source="data-source-name",
    ref_fields=("AssetRef",),
    drop_prefixes=("exclude__",),
    drop_names=(),
    dates_in_metadata=False,
    source_table_key=False,
    run_time_key=False,
    lineage=True,
)


def logbook_nodes(current: DataFrame) -> DataFrame:
    parsed = R.parsed(current)
    return parsed.select(
        "db_name", "table_name", "row_key", "last_updated_time",
        F.lit("logbook").alias("kind"), F.lit(0).alias("position"), F.col("v").alias("node"),
    )


def stage(current: DataFrame) -> DataFrame:
    """Staged log events, valid and quarantined, from current rows."""
    return E.map_nodes(logbook_nodes(current), [SPEC])


def logbook_events(current: DataFrame, lookup: DataFrame, data_set_id: int | None) -> DataFrame:
    """One event per external id, newest source row winning, linked through ``AssetRef``."""
    events = E.link_and_finish(E.newest_per_external_id(stage(current)), lookup)
    if data_set_id is None:
        return events
    return events.withColumn("data_set_id", F.lit(data_set_id).cast("bigint"))


def logbook_load(
    spark: SparkSession, root: str, warehouse: str, run_time_ms: int | None = None
) -> dict[str, DataFrame]:
    """Quarantine, upsert events into the event table, append a run record (stamped ``run_time_ms``, default now)."""
    run_time_ms = int(time.time() * 1000) if run_time_ms is None else run_time_ms
    with audit.failures_recorded(spark, f"{warehouse}/runs", "logbook-events", run_time_ms):
        rows_in = audit.counter()
        current = rows_in.observe(R.current_rows(catalog.table(spark, root, "raw_logbook")))
        staged = tables.land(stage(current), f"{warehouse}/staging", "logbook")
        quarantine = tables.add_run(E.quarantined(staged), f"{warehouse}/quarantine")
        ds = linking.dataset_id(catalog.table(spark, root, "data_sets"), LOGBOOK_DATA_SET)
        lookup = linking.name_lookup(catalog.table(spark, root, "asset_store"))
        events = E.link_and_finish(E.newest_per_external_id(staged), lookup).withColumn(
            "data_set_id", F.lit(ds).cast("bigint")
        )
        table = tables.KeyedTable(spark, f"{warehouse}/events", E.EVENT_SCHEMA_WITH_DATASET)
        written = table.upsert(events)
        counts = audit.run_counts(written, quarantine, rows_in.value(), {"logbook": SPEC.prefix})
        tables.append(audit.run_report(counts, "logbook-events", run_time_ms), f"{warehouse}/runs")
        return {"events": written, "quarantine": quarantine}


def logbook_events_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Log entries mapped, linked to labelled assets, stamped with the logbook data set, upserted."""
    return logbook_load(spark, root, warehouse or new_warehouse(spark, "logbook-events"))["events"]


def logbook_events_latest_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Log events linked to the newest stored asset of each name, labels ignored."""
    current = R.current_rows(catalog.table(spark, root, "raw_logbook"))
    lookup = linking.name_lookup(catalog.table(spark, root, "asset_store"), labels=None)
    return logbook_events(current, lookup, None)
