"""Operator-log events kept current from the landing table read as a stream.

Each micro-batch reduces its rows to the newest version per key and maps
them with the batch job's mapping.  State lives in two keyed tables in the
warehouse: one candidate event per source key (the mapping of that key's
newest version, valid or not) and the event table.  A batch replaces a
candidate only with a version that is not older, then recomputes the events
of just the external ids it touched, so a late row never overwrites a newer
event and a newer invalid version retracts the event its older version made.
Runs are numbered by micro-batch: a replayed batch reads the tables as of
before its own number and writes the same result again, so a restart from the
checkpoint changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import catalog, tables
from millrace.operators import linking
from millrace.plans import events as E
from millrace.plans import logbook as LB
from millrace.session import new_warehouse
from millrace.sources import raw as R
from millrace.streaming import StopRequested

CANDIDATE_SCHEMA = (
    "table_name string, row_key string, kind string, position int, last_updated_time bigint, error string, "
    "external_id string, description string, start_time bigint, end_time bigint, type string, subtype string, "
    "source string, metadata map<string,string>, refs array<string>, distinct_links boolean"
)


def apply_batch(
    batch: DataFrame,
    run: int,
    candidates: tables.KeyedTable,
    events: tables.KeyedTable,
    lookup: DataFrame,
    data_set_id: int | None,
    quarantine: tables.KeyedTable,
) -> None:
    """Fold one micro-batch of raw rows into the candidate and event tables."""
    staged = LB.stage(R.current_rows(batch.select(*R.RAW_COLUMNS)))
    prev = candidates.read(before=run)
    known = prev.select(
        "row_key", F.col("last_updated_time").alias("p_lut"), F.col("external_id").alias("p_ext")
    )
    joined = staged.join(known, "row_key", "left")
    changed = joined.filter(F.col("p_lut").isNull() | (F.col("last_updated_time") >= F.col("p_lut")))
    changed = tables.land(changed, f"{candidates.path}_changes", f"b{run:08d}")
    affected = (
        changed.select("external_id")
        .unionByName(changed.select(F.col("p_ext").alias("external_id")))
        .filter(F.col("external_id").isNotNull())
        .distinct()
    )
    current = candidates.upsert(changed.select(*prev.columns), run=run)
    quarantine.upsert(E.quarantined(changed), run=run)
    pool = current.join(affected, "external_id", "left_semi")
    recomputed = E.link_and_finish(E.newest_per_external_id(pool), lookup).withColumn(
        "data_set_id", F.lit(data_set_id).cast("bigint")
    )
    # An affected id without a valid event any more is deleted.
    events.change(affected.join(recomputed, "external_id", "left").withColumn("_deleted", F.col("type").isNull()), run)


def logbook_events_stream(
    spark: SparkSession,
    source_path: str,
    assets: DataFrame,
    data_sets: DataFrame,
    warehouse: str,
    max_files_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Consume the landing table at ``source_path`` until nothing new is left; return the event table."""
    stream = tables.read_stream(spark, source_path, max_files_per_trigger)
    lookup = tables.land(linking.name_lookup(assets), f"{warehouse}/lookup", "names")
    ds = linking.dataset_id(data_sets, LB.LOGBOOK_DATA_SET)
    candidates = tables.KeyedTable(spark, f"{warehouse}/candidates", CANDIDATE_SCHEMA, "row_key")
    quarantine = tables.KeyedTable(spark, f"{warehouse}/quarantine", E.QUARANTINE_SCHEMA, "row_key")
    events = tables.KeyedTable(spark, f"{warehouse}/events", E.EVENT_SCHEMA_WITH_DATASET)

    def process(batch: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and batch_id >= stop_after_batches:
            raise StopRequested(f"stopped before batch {batch_id}")
        apply_batch(batch, batch_id + 1, candidates, events, lookup, ds, quarantine)

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{warehouse}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return events.read()


def logbook_events_stream_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The event table after the whole operator log has been consumed as a stream."""
    warehouse = warehouse or new_warehouse(spark, "logbook-stream")
    return logbook_events_stream(
        spark,
        f"{root.rstrip('/')}/raw_logbook.parquet",
        catalog.table(spark, root, "asset_store"),
        catalog.table(spark, root, "data_sets"),
        warehouse,
    )
