"""The alert scenario kept current from stored replies read as a stream.

Two keyed tables carry the state: feed items by guid (the newest fetch of an
item wins, an older fetch arriving later changes nothing) and the newest
reply per url.  After folding a micro-batch into both, the alert rows and
events are derived again from them with the batch functions.  Alert feeds are
small by nature (tens of items per feed), so the derived tables stay small
while the raw replies grow; the raw replies are read only once, as a stream.
Runs are numbered by micro-batch so a replayed batch gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace import tables
from millrace.plans import alerts as A
from millrace.plans import events as E
from millrace.session import new_warehouse
from millrace.sources import cap, feeds, fetch
from millrace.streaming import StopRequested

REPLY_SCHEMA = "url string, requested_at timestamp, response_id bigint, http_status int, body string"


def apply_batch(batch: DataFrame, run: int, items: tables.KeyedTable, replies: tables.KeyedTable,
                alerts: tables.KeyedTable, events: tables.KeyedTable) -> None:
    new_items, _ = feeds.rss_items(feeds.ok_replies(batch, "application/rss+xml"))
    item_rows = items.upsert(new_items, A.keep_newest("guid", "last_updated_time"), run)
    newest = A.newest_replies(batch)
    reply_rows = replies.upsert(newest, A.keep_newest("url", "requested_at", "response_id"), run)
    fetched = fetch.fetch_urls(fetch.feed_links(item_rows), fetch.stored_reply_fetcher(reply_rows))
    alert_rows, _ = cap.cap_alerts(fetched.filter("ok"))
    written = alerts.replace(alert_rows, run=run)
    new_events, _ = A.alert_events(written)
    events.replace(new_events, run=run)


def alert_stream(spark: SparkSession, source_path: str, warehouse: str, max_files_per_trigger: int | None = None,
                 stop_after_batches: int | None = None) -> DataFrame:
    """Consume stored replies at ``source_path`` until nothing new is left; return the event table."""
    stream = tables.read_stream(spark, source_path, max_files_per_trigger)
    items = tables.KeyedTable(spark, f"{warehouse}/feed_items", A.ITEM_SCHEMA, "guid")
    replies = tables.KeyedTable(spark, f"{warehouse}/replies", REPLY_SCHEMA, "url")
    alerts = tables.KeyedTable(spark, f"{warehouse}/alerts", cap.ALERT_SCHEMA, "identifier")
    events = tables.KeyedTable(spark, f"{warehouse}/events", E.EVENT_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and batch_id >= stop_after_batches:
            raise StopRequested(f"stopped before batch {batch_id}")
        apply_batch(batch, batch_id + 1, items, replies, alerts, events)

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{warehouse}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return events.read()


def alert_stream_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The alert event table after all stored replies have been consumed as a stream."""
    warehouse = warehouse or new_warehouse(spark, "alert-stream")
    return alert_stream(spark, f"{root.rstrip('/')}/http_responses.parquet", warehouse)
