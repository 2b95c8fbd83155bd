"""Upserts of events and raw rows, keyed tables, purges."""

from pyspark.sql import functions as F

from millrace import tables
from millrace.plans import events as E
from millrace.plans import eventstore
from millrace.plans.eventstore import purge_prefix
from tests import bruteforce as B


def ev(spark, rows):
    return spark.createDataFrame(rows, E.EVENT_SCHEMA)


def test_upsert_update_keeps_unset_fields_and_merges_metadata(spark):
    target = ev(spark, [("a", "old", 1, 2, "T", "S", "src", {"x": "1", "y": "1"}, [7]), ("b", "keep", None, None, "T", "S", "src", {}, [])])
    updates = ev(spark, [("a", None, 5, None, "T", "S", "src", {"y": "2", "z": "3"}, []), ("c", "new", None, None, "T", "S", "src", {}, [1])])
    once = {r["external_id"]: r for r in E.upsert_update(target, updates).collect()}
    assert once["a"]["description"] == "old" and once["a"]["start_time"] == 5 and once["a"]["end_time"] == 2
    assert once["a"]["metadata"] == {"x": "1", "y": "2", "z": "3"}
    assert once["a"]["asset_ids"] == [7]
    assert set(once) == {"a", "b", "c"}
    twice = E.upsert_update(E.upsert_update(target, updates), updates)
    assert sorted(map(str, twice.collect())) == sorted(map(str, E.upsert_update(target, updates).collect()))


def test_runs_are_added_and_read_apart(spark, warehouse):
    path = f"{warehouse}/t"
    assert tables.last_run(spark, path) == 0
    assert [r.v for r in tables.add_run(kv(spark, a=1), path).collect()] == [1]
    assert tables.add_run(kv(spark), path).isEmpty() and tables.last_run(spark, path) == 2
    assert spark.read.parquet(path).count() == 1


def kv(spark, **rows):
    return spark.createDataFrame(list(rows.items()), "k string, v int")


def contents(df):
    return {r["k"]: r["v"] for r in df.collect()}


def test_upsert_writes_only_what_changes(spark, warehouse):
    t = tables.KeyedTable(spark, f"{warehouse}/t", "k string, v int", "k")
    t.upsert(spark.range(1000).selectExpr("string(id) AS k", "int(id) AS v"))
    t.upsert(spark.createDataFrame([("7", -7)], "k string, v int"))
    assert spark.read.parquet(f"{warehouse}/t/load_run=2").count() == 1
    assert t.read().count() == 1000 and t.read().filter("k = '7'").first()["v"] == -7


def test_changes_apply_in_order(spark, warehouse):
    t = tables.KeyedTable(spark, f"{warehouse}/t", "k string, v int", "k")
    assert contents(t.read()) == {}
    t.upsert(kv(spark, a=1, b=2))
    assert contents(t.upsert(kv(spark, a=3, c=4))) == {"a": 3, "b": 2, "c": 4}
    assert contents(t.delete(kv(spark, a=0).select("k"))) == {"b": 2, "c": 4}
    add = lambda stored, new: new.join(stored.withColumnRenamed("v", "old"), "k", "left").selectExpr("k", "v + ifnull(old, 0) AS v")
    want = {"b": 12, "c": 4, "a": 5}
    assert contents(t.upsert(kv(spark, b=10, a=5), add)) == want
    assert contents(t.replace(kv(spark, b=1, d=1))) == {"b": 1, "d": 1}
    assert contents(t.read(before=5)) == want


def test_rows_without_a_key_stay(spark, warehouse):
    t = tables.KeyedTable(spark, f"{warehouse}/t", "k string, v int", "k")
    t.upsert(spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "k string, v int"))
    t.upsert(kv(spark, a=4))
    assert sorted(r.v for r in t.read().collect()) == [1, 2, 4]


def test_a_run_written_again_changes_nothing(spark, warehouse):
    t = tables.KeyedTable(spark, f"{warehouse}/t", "k string, v int", "k")
    add = lambda stored, new: stored.unionByName(new).groupBy("k").agg(F.sum("v").cast("int").alias("v"))
    for run, rows in ((1, {"a": 1}), (2, {"a": 2, "b": 1}), (2, {"a": 2, "b": 1}), (3, {"b": 5}), (3, {"b": 5})):
        t.upsert(kv(spark, **rows), add, run=run)
    assert contents(t.read()) == {"a": 3, "b": 6}


def test_purge_prefix_is_case_sensitive(spark, warehouse):
    events = ev(spark, [(x, None, None, None, "T", "S", "s", {}, []) for x in ("sap.wo.operation:1", "SAP.WO.x", "sap.wo:1")])
    table = tables.KeyedTable(spark, f"{warehouse}/events", E.EVENT_SCHEMA)
    table.upsert(events)
    kept, deleted = purge_prefix(table, "sap.wo.")
    assert sorted(r["external_id"] for r in kept.collect()) == ["SAP.WO.x", "sap.wo:1"] and deleted == 1


def test_union_holds_every_event_of_all_kinds(spark, small):
    load = lambda name: B.load(f"{small}/{name}.parquet")
    assets = load("asset_store")
    logbook = B.logbook_events(load("raw_logbook"), assets)
    expected = logbook | B.notification_events(load("raw_notifications"), assets)
    expected |= B.workorder_events(load("raw_workorders"), assets, "2026-11-01T00:00:00Z")
    found = {r.external_id: r for r in eventstore.union_entities_job(spark, small).collect()}
    assert set(found) == set(expected)
    for key, event in expected.items():
        row = found[key].asDict()
        assert {name: row[name] for name in event if name in row} == {name: value for name, value in event.items() if name in row}, key
        assert (row["data_set_id"] is not None) == (key in logbook)


def test_purge_leaves_no_workorder_event(spark, small, warehouse):
    everything = eventstore.all_events(spark, small).select("external_id").collect()
    kept = eventstore.purge_prefix_job(spark, small, warehouse).select("external_id").collect()
    expected = sorted(r["external_id"] for r in everything if not r["external_id"].startswith("sap.wo"))
    assert sorted(r["external_id"] for r in kept) == expected and any(x.startswith("sap.notification:") for x in expected)
    assert spark.read.parquet(f"{warehouse}/purges").first()["deleted"] == len(everything) - len(kept) > 0


def test_high_watermark_never_falls(spark):
    from millrace.operators import audit

    schema = "source_last_updated_time bigint"
    empty = spark.createDataFrame([], schema)
    older = spark.createDataFrame([(5,), (None,)], schema)
    newer = spark.createDataFrame([(50,), (None,)], schema)
    assert audit.high_watermark(empty, "source_last_updated_time", "j", 10).first()["high"] == 10
    assert audit.high_watermark(older, "source_last_updated_time", "j", 10).first()["high"] == 10
    assert audit.high_watermark(newer, "source_last_updated_time", "j", 10).first()["high"] == 50
    assert audit.high_watermark(newer, "source_last_updated_time", "j", 50).first()["high"] == 50
    assert audit.high_watermark(empty, "source_last_updated_time", "j").first()["high"] == 1
