"""Feeds, alert documents, JSON pages, incremental loads and streams."""

import datetime
import glob
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.plans import alerts as A
from millrace.sources import cap, feeds, odata

# Made-up alert document in two languages; the English block is second and its language is oddly cased.
CAP_DOC = """<?xml version="1.0" encoding="UTF-8"?>
<alert xmlns="urn:oasis:names:tc:emergency:cap:1.2"><identifier> example.alert.17 </identifier>
<info><language>no</language><event>Kuling</event><severity>Moderate</severity></info>
<info><language>EN-gb</language><event>Gale</event><senderName>Met</senderName><severity>Moderate</severity>
<effective>2031-03-04T06:00:00+02:00</effective><expires>2031-03-04T20:30:00+00:00</expires>
<headline>Gale warning</headline><web>
   https://example.invalid/w   </web>
<parameter><valueName>a</valueName><value>1</value></parameter><parameter><valueName>a</valueName><value>2</value></parameter>
<area><areaDesc>Coast</areaDesc><polygon>  1,2 3,4  </polygon></area></info></alert>"""
NO_ENGLISH = "<alert><identifier>x2</identifier><info><language>no</language><event>Kuling</event></info></alert>"
NO_ID = "<alert><info><language>en-GB</language><event>Gale</event></info></alert>"


def fetched(spark, bodies):
    rows = [(f"u{i}", b, 100 + i) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "url string, body string, source_updated_time bigint")


def test_cap_picks_english_block(spark):
    alerts, quarantine = cap.cap_alerts(fetched(spark, [CAP_DOC, NO_ENGLISH, NO_ID]))
    got = {r["identifier"]: r for r in alerts.collect()}
    assert set(got) == {"example.alert.17", "x2"}
    gale = got["example.alert.17"]
    assert (gale["language"], gale["event"], gale["sender_name"]) == ("EN-gb", "Gale", "Met")
    assert gale["web"] == "https://example.invalid/w" and gale["polygon"] == "1,2 3,4"
    assert gale["parameters"] == {"a": "2"} and gale["area_desc"] == "Coast"
    assert got["x2"]["event"] is None and got["x2"]["source_uri"] == "u1"
    assert quarantine.count() == 1


def test_alert_events_times_and_description(spark):
    alerts, _ = cap.cap_alerts(fetched(spark, [CAP_DOC, NO_ENGLISH]))
    events, quarantine = A.alert_events(alerts)
    got = {r["external_id"]: r for r in events.collect()}
    gale = got["met-cap-id:example.alert.17"]
    assert (gale["start_time"], gale["end_time"]) == (1930363200000, 1930422600000)
    assert gale["description"] == "Gale warning - " and gale["subtype"] == "Gale"
    assert gale["metadata"]["parameter"] == '{"a":"2"}' and gale["metadata"]["senderName"] == "Met"
    assert got["met-cap-id:x2"]["description"] == " - "
    assert quarantine.count() == 0


def test_rss_items_newest_fetch_and_quarantine(spark):
    # Made-up feed fetches: a later fetch updates an item, one item lacks a guid, one body is broken.
    feed = "<rss><channel><item><guid>g1</guid><title> T1 </title><link>L1</link></item><item><title>no guid</title></item></channel></rss>"
    later = "<rss><channel><item><guid>g1</guid><title>T2</title></item></channel></rss>"
    rows = [
        (1, "f", datetime.datetime(2025, 1, 1), 200, "application/rss+xml", feed, None),
        (2, "f", datetime.datetime(2025, 1, 2), 200, "application/rss+xml", later, None),
        (3, "f", datetime.datetime(2025, 1, 3), 200, "application/rss+xml", "<rss><channel>", None),
        (4, "f", datetime.datetime(2025, 1, 4), 500, "application/rss+xml", later.replace("T2", "T3"), None),
    ]
    replies = spark.createDataFrame(
        rows, "response_id bigint, url string, requested_at timestamp, http_status int, content_type string, body string, source_updated_time bigint"
    )
    items, quarantine = feeds.rss_items(feeds.ok_replies(replies, "application/rss+xml"))
    got = items.collect()
    assert [(r["guid"], r["title"], r["link"]) for r in got] == [("g1", "T2", None)]
    assert sorted(r["reason"] for r in quarantine.collect()) == ["malformed feed", "missing guid"]


def test_json_records_and_quarantine(spark):
    pages = spark.createDataFrame(
        [
            (1, datetime.datetime(2025, 1, 1), '{"d": {"results": [{"Mandt": "1", "Measurement": "2"}, {"Mandt": "1"}]}}'),
            (2, datetime.datetime(2025, 1, 1), '{"d": {"results": {"Mandt": "3"}}}'),
            (3, datetime.datetime(2025, 1, 1), '{"d": {"results": []}}'),
            (4, datetime.datetime(2025, 1, 1), '{"d": {"results": [{"Mandt": "1"}, 7]}}'),
            (5, datetime.datetime(2025, 1, 1), '{"d": {"results": 5}}'),
        ],
        "response_id bigint, requested_at timestamp, body string",
    )
    records, quarantine = odata.json_records(pages, ("d", "results"), ("Mandt", "Measurement"))
    assert sorted((r["response_id"], r["position"], r["row_key"]) for r in records.collect()) == [(1, 0, "12"), (1, 1, "1"), (2, 0, "3")]
    assert sorted(r["response_id"] for r in quarantine.collect()) == [4, 5]


def test_incremental_load_equals_full_and_resumes(spark, small, warehouse):
    full = {r["identifier"]: r["source_last_updated_time"] for r in A.cap_alerts(spark, small).collect()}
    A.incremental_alert_load(spark, small, warehouse, stop_after=3)
    resumed = A.incremental_alert_load(spark, small, warehouse)
    assert {r["identifier"]: r["source_last_updated_time"] for r in resumed.collect()} == full
    again = A.incremental_alert_load(spark, small, warehouse)
    assert again.count() == len(full)


REPLY_SCHEMA = (
    "response_id bigint, url string, requested_at timestamp, http_status int, content_type string, body string, "
    "source_updated_time bigint"
)


def test_incremental_load_takes_new_items_and_retries_failed_links(spark, warehouse):
    # Made-up replies of two days: on the first, the second alert's document is down; the third alert is new on day two.
    def feed(*names):
        items = "".join(f"<item><guid>{n}</guid><link>http://alerts.invalid/{n}</link></item>" for n in names)
        return f"<rss><channel>{items}</channel></rss>"

    def reply(i, day, name, status=200):
        body = f"<alert><identifier>{name}</identifier></alert>"
        return (i, f"http://alerts.invalid/{name}", datetime.datetime(2025, 1, day), status, "application/xml", body, None)

    day1 = [
        (1, "feed", datetime.datetime(2025, 1, 1), 200, "application/rss+xml", feed("a", "b"), None),
        reply(2, 1, "a"),
        reply(3, 1, "b", 503),
    ]
    day2 = [
        (4, "feed", datetime.datetime(2025, 1, 2), 200, "application/rss+xml", feed("c"), None),
        reply(5, 2, "b"),
        reply(6, 2, "c"),
    ]
    state = f"{warehouse}/state"
    for n, rows in enumerate((day1, day1 + day2)):
        spark.createDataFrame(rows, REPLY_SCHEMA).write.parquet(f"{warehouse}/day{n}/http_responses.parquet")
        loaded = A.incremental_alert_load(spark, f"{warehouse}/day{n}", state)
        full = A.cap_alerts(spark, f"{warehouse}/day{n}")
        assert sorted(map(str, loaded.collect())) == sorted(map(str, full.select(loaded.columns).collect()))
    assert loaded.count() == 3


def test_guids_differ_by_spaces_and_pages_are_no_alerts(spark):
    feed = "<rss><channel><item><guid> g </guid></item><item><guid>g</guid></item></channel></rss>"
    row = (1, "f", datetime.datetime(2025, 1, 1), 200, "application/rss+xml", feed, None)
    items, _ = feeds.rss_items(spark.createDataFrame([row], REPLY_SCHEMA))
    assert sorted(r["guid"] for r in items.collect()) == [" g ", "g"]
    page = "<html><identifier>x</identifier></html>"
    alerts, quarantine = cap.cap_alerts(fetched(spark, [page, "<?xml version='1.0'?><!-- c --><c:alert xmlns:c='u'/>"]))
    assert alerts.count() == 0
    assert sorted(r["reason"] for r in quarantine.collect()) == ["missing identifier", "not an alert"]


def land_in_parts(spark, source, folder, column, parts=4):
    """Copy a table into a landing folder as several files in ``column`` order."""
    df = spark.read.parquet(source).withColumn("__part", F.ntile(parts).over(Window.orderBy(column)))
    for i in range(1, parts + 1):
        df.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return sorted(glob.glob(f"{folder}/part*/*.parquet"))


def test_alert_stream_equals_batch_after_restart(spark, small, warehouse):
    from millrace.streaming import alert_stream as AS
    from millrace.streaming import StopRequested

    landing = f"{warehouse}/landing"
    files = land_in_parts(spark, os.path.join(small, "http_responses.parquet"), f"{warehouse}/parts", "requested_at")
    os.makedirs(landing)
    for i, f in enumerate(files):
        os.link(f, f"{landing}/{i:03d}.parquet")
    state = f"{warehouse}/stream"
    try:
        AS.alert_stream(spark, landing, state, max_files_per_trigger=1, stop_after_batches=2)
    except Exception as exc:
        assert StopRequested.__name__ in str(exc) or "stopped before batch" in str(exc)
    streamed = AS.alert_stream(spark, landing, state, max_files_per_trigger=1)
    batch = A.alert_feed_job(spark, small, f"{warehouse}/batch")
    assert normalized(streamed) == normalized(batch)


def normalized(df):
    entries = F.to_json(F.array_sort(F.map_entries("metadata")))
    return sorted(str(r) for r in df.withColumn("metadata", entries).collect())
