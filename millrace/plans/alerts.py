"""The weather-alert scenario: feeds, fetched documents, alert rows and events.

Stages land in their own keyed tables: feed items by guid, fetched bodies by
url, alert rows by identifier, events by external id, plus a state table with
the load's high-water mark.  Each stage reads the table the previous one
wrote, so reruns and restarts resume from landed data and never repeat work
already stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace import catalog, tables
from millrace.functions import dates as D
from millrace.functions import metadata as M
from millrace.operators import audit
from millrace.plans import events as E
from millrace.plans.rawstore import RAW_SCHEMA
from millrace.session import new_warehouse
from millrace.sources import cap, feeds, fetch, odata

ITEM_SCHEMA = (
    "guid string, title string, description string, link string, author string, category string, "
    "publish_date_string string, last_updated_time bigint"
)
FETCHED_SCHEMA = "url string, status int, body string, source_updated_time bigint, ok boolean"
STATE_SCHEMA = "job string, high bigint"
ALERT_DB, ALERT_TABLE = "weather-alerts", "cap-alerts"
JOB = "met-alerts-cap"
# Cut times for the incremental load: 2025-07-01, 2026-01-01, 2026-07-01, then the largest bigint.
INCREMENTAL_CUTS = [1751328000000, 1767225600000, 1782864000000, 9223372036854775807]
# Alert columns and the element names they carry in event metadata.
METADATA_NAMES = {
    "identifier": "identifier",
    "source_uri": "source:uri",
    "source_last_updated_time": "source:lastUpdatedTime",
    **{c: k for k, c in cap.INFO_COLUMNS.items()},
    "parameters": "parameter",
    "area_desc": "areaDesc",
    "polygon": "polygon",
}


def replies(spark: SparkSession, root: str) -> DataFrame:
    return catalog.table(spark, root, "http_responses")


def newest_replies(rows: DataFrame) -> DataFrame:
    """The newest stored reply per url: what a fetch of that url returns."""
    best = F.max_by(F.struct("requested_at", "response_id", "http_status", "body"), F.struct("requested_at", "response_id"))
    return rows.groupBy("url").agg(best.alias("r")).select("url", "r.*")


def rss_items(spark: SparkSession, root: str) -> DataFrame:
    items, _ = feeds.rss_items(feeds.ok_replies(replies(spark, root), "application/rss+xml"))
    return items


def rss_items_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Feed items keyed by guid, newest fetch winning; items without guid and bad feeds quarantined."""
    warehouse = warehouse or new_warehouse(spark, "rss-items")
    items, quarantine = feeds.rss_items(feeds.ok_replies(replies(spark, root), "application/rss+xml"))
    tables.add_run(quarantine, f"{warehouse}/feed_quarantine")
    table = tables.KeyedTable(spark, f"{warehouse}/feed_items", ITEM_SCHEMA, "guid")
    return table.upsert(items, keep_newest("guid", "last_updated_time"))


def upsert_newest(target: DataFrame, updates: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """Keep per key the row with the largest ``order`` among stored and incoming rows.

    An older row arriving later changes nothing; an equal one replaces the
    stored copy with itself, so reapplying updates is idempotent.
    """
    both = target.withColumn("__side", F.lit(0)).unionByName(updates.withColumn("__side", F.lit(1)))
    carried = [c for c in target.columns if c != key]
    best = F.max_by(F.struct(*carried), F.struct(*order, "__side"))
    return both.groupBy(key).agg(best.alias("r")).select(key, *[F.col(f"r.{c}").alias(c) for c in carried])


def keep_newest(key: str, *order: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """:func:`upsert_newest` by ``key`` and ``order``, as the merge of a keyed table's upsert."""
    return lambda stored, updates: upsert_newest(stored, updates, key, order)


def fetched(spark: SparkSession, root: str, items: DataFrame | None = None) -> DataFrame:
    items = rss_items(spark, root) if items is None else items
    return fetch.fetch_urls(fetch.feed_links(items), fetch.stored_reply_fetcher(replies(spark, root)))


def fetch_urls_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Documents behind feed links, landed before parsing; failed fetches counted."""
    warehouse = warehouse or new_warehouse(spark, "fetch-urls")
    return land_fetches(spark, warehouse, fetched(spark, root))


def land_fetches(spark: SparkSession, warehouse: str, rows: DataFrame) -> DataFrame:
    """Upsert one run's replies into the fetched-body table, record how many of them failed, and return the table."""
    table = tables.KeyedTable(spark, f"{warehouse}/fetched", FETCHED_SCHEMA, "url")
    run = Observation()
    written = table.upsert(rows.observe(run, F.count_if(~F.col("ok")).alias("failed"), F.count(F.lit(1)).alias("fetched")))
    counts = [(run.get.get("failed", 0), run.get.get("fetched", 0), table.last_run())]
    tables.append(spark.createDataFrame(counts, "failed bigint, fetched bigint, run int"), f"{warehouse}/fetch_counts")
    return written


def alert_rows(fetched_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return cap.cap_alerts(fetched_rows.filter("ok"))


def cap_alerts(spark: SparkSession, root: str) -> DataFrame:
    alerts, _ = alert_rows(fetched(spark, root))
    return alerts


def cap_alerts_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Alert rows keyed by identifier with the English info block; documents without identifier quarantined."""
    warehouse = warehouse or new_warehouse(spark, "cap-alerts")
    landed = land_fetches(spark, warehouse, fetched(spark, root))
    alerts, quarantine = alert_rows(landed)
    tables.add_run(quarantine, f"{warehouse}/alert_quarantine")
    table = tables.KeyedTable(spark, f"{warehouse}/alerts", cap.ALERT_SCHEMA, "identifier")
    return table.upsert(alerts, NEWEST_ALERT)


NEWEST_ALERT = keep_newest("identifier", "source_last_updated_time", "source_uri")


def iso_times(alerts: DataFrame) -> DataFrame:
    """``identifier, effective_ms, expires_ms, valid``; both times NULL when either is malformed."""
    valid = D.iso_is_valid(F.col("effective")) & D.iso_is_valid(F.col("expires"))
    return alerts.select(
        "identifier",
        F.when(valid, D.iso_epoch_ms(F.col("effective"))).alias("effective_ms"),
        F.when(valid, D.iso_epoch_ms(F.col("expires"))).alias("expires_ms"),
        valid.alias("valid"),
    )


def iso_epoch_ms_job(spark: SparkSession, root: str) -> DataFrame:
    """Alert validity times as epoch ms, with malformed times flagged."""
    return iso_times(cap_alerts(spark, root))


def headline_text(alerts: DataFrame) -> F.Column:
    return F.concat(F.coalesce("headline", F.lit("")), F.lit(" - "), F.coalesce("description", F.lit("")))


def join_fields_job(spark: SparkSession, root: str) -> DataFrame:
    """Alert headline and description joined as the event description."""
    alerts = cap_alerts(spark, root)
    return alerts.select("identifier", headline_text(alerts).alias("text"))


def _metadata(alerts: DataFrame) -> F.Column:
    names, values = [], []
    for col, name in METADATA_NAMES.items():
        if col == "parameters":
            value = F.try_parse_json(F.to_json(F.col(col))).cast("string")
        else:
            value = F.col(col).cast("string")
        names.append(F.lit(name))
        values.append(value)
    packed = F.map_filter(F.map_from_arrays(F.array(*names), F.array(*values)), lambda _k, v: v.isNotNull())
    lineage = M.lineage(F.lit(ALERT_DB), F.lit(ALERT_TABLE), F.col("identifier"), F.col("source_last_updated_time"))
    return M.overlay(packed, lineage)


def alert_events(alerts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(events, quarantine)``: one weather-alert event per alert row with well-formed times."""
    valid = D.iso_is_valid(F.col("effective")) & D.iso_is_valid(F.col("expires"))
    quarantine = alerts.filter(~valid).select("identifier", F.lit("malformed effective or expires").alias("reason"))
    events = alerts.filter(valid).select(
        F.concat(F.lit("met-cap-id:"), "identifier").alias("external_id"),
        headline_text(alerts).alias("description"),
        D.iso_epoch_ms(F.col("effective")).alias("start_time"),
        D.iso_epoch_ms(F.col("expires")).alias("end_time"),
        F.lit("Met Alert").alias("type"),
        F.col("event").alias("subtype"),
        F.lit("Met Norway").alias("source"),
        _metadata(alerts).alias("metadata"),
        F.array().cast("array<bigint>").alias("asset_ids"),
    )
    return events, quarantine


def alert_events_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Weather-alert events from alert rows; malformed times quarantined, events upserted by external id."""
    warehouse = warehouse or new_warehouse(spark, "alert-events")
    events, quarantine = alert_events(cap_alerts(spark, root))
    tables.add_run(quarantine, f"{warehouse}/event_quarantine")
    table = tables.KeyedTable(spark, f"{warehouse}/events", E.EVENT_SCHEMA)
    return table.upsert(events)


def alert_feed(spark: SparkSession, root: str, warehouse: str) -> dict[str, DataFrame]:
    """Every stage in order, each landing in its keyed table; the mark advances after the alert write."""
    items_table = tables.KeyedTable(spark, f"{warehouse}/feed_items", ITEM_SCHEMA, "guid")
    items, item_quarantine = feeds.rss_items(feeds.ok_replies(replies(spark, root), "application/rss+xml"))
    tables.add_run(item_quarantine, f"{warehouse}/feed_quarantine")
    items = items_table.upsert(items, keep_newest("guid", "last_updated_time"))
    landed = land_fetches(spark, warehouse, fetched(spark, root, items))
    alerts, alert_quarantine = alert_rows(landed)
    tables.add_run(alert_quarantine, f"{warehouse}/alert_quarantine")
    alert_table = tables.KeyedTable(spark, f"{warehouse}/alerts", cap.ALERT_SCHEMA, "identifier")
    alerts = alert_table.upsert(alerts, NEWEST_ALERT)
    state = tables.KeyedTable(spark, f"{warehouse}/state", STATE_SCHEMA, "job")
    previous = _mark(state, JOB)
    state.upsert(audit.high_watermark(alerts, "source_last_updated_time", JOB, previous))
    events, event_quarantine = alert_events(alerts)
    tables.add_run(event_quarantine, f"{warehouse}/event_quarantine")
    event_table = tables.KeyedTable(spark, f"{warehouse}/events", E.EVENT_SCHEMA)
    written = event_table.upsert(events)
    return {"items": items, "fetched": landed, "alerts": alerts, "events": written, "state": state.read()}


def alert_feed_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The whole alert scenario; returns the event table."""
    return alert_feed(spark, root, warehouse or new_warehouse(spark, "alert-feed"))["events"]


def _mark(state: tables.KeyedTable, job: str) -> int:
    found = state.read().filter(F.col("job") == job).select("high").limit(1).collect()
    return int(found[0]["high"]) if found else 1


def incremental_alert_load(
    spark: SparkSession, root: str, warehouse: str, cuts: list[int] = INCREMENTAL_CUTS, stop_after: int | None = None
) -> DataFrame:
    """Runs over ascending cut times: read items at or after the mark, fetch, upsert alerts, then advance.

    Every call first adds the feed items that have arrived since.  Links whose
    fetch failed wait in a retry queue, and each run requests them again, so
    the advancing mark never passes them for good.

    ``stop_after`` ends the sequence after that many runs, as a crash would;
    calling again with the same warehouse resumes from the stored mark.
    """
    items_table = tables.KeyedTable(spark, f"{warehouse}/feed_items", ITEM_SCHEMA, "guid")
    known = items_table.read().select("guid", "last_updated_time")
    arrived = rss_items(spark, root).join(known, ["guid", "last_updated_time"], "left_anti")
    items = items_table.upsert(arrived, keep_newest("guid", "last_updated_time"))
    alert_table = tables.KeyedTable(spark, f"{warehouse}/alerts", cap.ALERT_SCHEMA, "identifier")
    queue = tables.KeyedTable(spark, f"{warehouse}/retry_queue", "url string, source_updated_time bigint", "url")
    state = tables.KeyedTable(spark, f"{warehouse}/state", STATE_SCHEMA, "job")
    # Only replies that some run below can ask for are read: those of items from the mark on and of queued links.
    open_links = fetch.feed_links(items.filter(F.col("last_updated_time") >= _mark(state, JOB))).unionByName(queue.read())
    linked = replies(spark, root).join(open_links, "url", "left_semi")
    fetcher = fetch.stored_reply_fetcher(tables.land(newest_replies(linked), f"{warehouse}/replies", "newest"))
    for k, cut in enumerate(cuts):
        if stop_after is not None and k >= stop_after:
            break
        mark = _mark(state, JOB)
        batch = items.filter((F.col("last_updated_time") < cut) & (F.col("last_updated_time") >= mark))
        due = fetch.feed_links(batch).unionByName(queue.read())
        links = due.groupBy("url").agg(F.max("source_updated_time").alias("source_updated_time"))
        links = tables.land(links, f"{warehouse}/runs", f"links{k:04d}")
        landed = land_fetches(spark, warehouse, fetch.fetch_urls(links, fetcher)).join(links, "url", "left_semi")
        alerts, quarantine = alert_rows(landed)
        tables.append(quarantine, f"{warehouse}/alert_quarantine")
        written = tables.land(alerts, f"{warehouse}/runs", f"run{k:04d}")
        alert_table.upsert(written, NEWEST_ALERT)
        # Every queued link was requested, so those that answered leave the queue; it is stored before the mark.
        queue.change(landed.select("url", "source_updated_time", F.col("ok").alias("_deleted")))
        state.upsert(audit.high_watermark(written, "source_last_updated_time", JOB, mark))
    return alert_table.read()


def incremental_alert_load_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The alert table after all incremental runs."""
    return incremental_alert_load(spark, root, warehouse or new_warehouse(spark, "incremental-alerts"))


def high_watermark_job(spark: SparkSession, root: str, previous: int = 1) -> DataFrame:
    """The alert job's mark after writing all alert rows."""
    return audit.high_watermark(cap_alerts(spark, root), "source_last_updated_time", JOB, previous)


def fetch_retry_queue_job(spark: SparkSession, root: str) -> DataFrame:
    """Feed links whose latest fetch failed, with attempts, so later runs retry them."""
    failed = fetched(spark, root).filter(~F.col("ok"))
    attempts = replies(spark, root).groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.unix_millis("requested_at")).alias("last_attempt")
    )
    return failed.join(attempts, "url", "left").select(
        "url",
        "status",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        "last_attempt",
        "source_updated_time",
    )


def daily_alert_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Weather-alert events per UTC day, event type and severity."""
    events, _ = alert_events(cap_alerts(spark, root))
    return (
        events.filter(F.col("start_time").isNotNull())
        .withColumn("severity", F.col("metadata")["severity"])
        .groupBy(D.utc_day_text(F.col("start_time")).alias("day"), "subtype", "severity")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )


def json_pages(spark: SparkSession, root: str) -> DataFrame:
    return feeds.ok_replies(replies(spark, root), "application/json")


MEASUREMENT_KEY = ("Mandt", "Measurement")
MEASUREMENT_DB, MEASUREMENT_TABLE = "measurements-api", "measurements"


def json_records_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """One raw record per result object of the JSON API pages; malformed pages quarantined, records upserted."""
    warehouse = warehouse or new_warehouse(spark, "json-records")
    records, quarantine = odata.json_records(json_pages(spark, root), ("d", "results"), MEASUREMENT_KEY)
    landed = tables.land(records, f"{warehouse}/staging", "records")
    tables.add_run(quarantine, f"{warehouse}/quarantine")
    raw = tables.KeyedTable(spark, f"{warehouse}/measurements", RAW_SCHEMA, "row_key")
    newest = landed.groupBy("row_key").agg(
        F.lit(MEASUREMENT_DB).alias("db_name"),
        F.lit(MEASUREMENT_TABLE).alias("table_name"),
        F.max_by(F.to_json("fields"), F.struct("last_updated_time", "response_id", "position")).alias("columns"),
        F.max("last_updated_time").alias("last_updated_time"),
    )
    raw.upsert(newest, keep_newest("row_key", "last_updated_time"))
    return landed


def row_key_job(spark: SparkSession, root: str) -> DataFrame:
    """The raw row key of each JSON API record."""
    records, _ = odata.json_records(json_pages(spark, root), ("d", "results"), MEASUREMENT_KEY)
    return records.select("response_id", "position", "row_key")
