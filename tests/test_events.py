"""Raw rows to events: mandatory fields, children, links, dedupe, quarantine."""

import json

from pyspark.sql import functions as F

from millrace.operators import linking
from millrace.plans import events as E
from millrace.plans import logbook as LB
from millrace.plans import maintenance as MT
from millrace.sources import raw as R
from tests.conftest import raw_rows

ASSETS = "id bigint, name string, last_updated_time bigint, labels array<string>"


def asset_store(spark):
    return spark.createDataFrame(
        [(1, "LOC-1", 1, ["label:functional-location"]), (2, "EQ-2", 1, ["label:equipment"]), (3, "LOC-3", 1, ["label:functional-location"])],
        ASSETS,
    )


def workorder(order, **extra):
    body = {"MaintenanceOrder": order, "MaintenanceOrderDesc": "d", "TechnicalObjectLabel": "LOC-1",
            "MaintOrdBasicStartDate": "/Date(1663128000000)/", "__metadata": {"uri": "u"}}
    body.update(extra)
    return json.dumps(body)


def test_workorder_kinds_from_one_pass(spark):
    # Made-up work orders with odd children: a non-object child, a bare array, a numeric id, an older version.
    rows = [
        ("k1", 10, workorder("400", to_MaintOrderOperation={"results": [
            {"MaintenanceOrder": "400", "MaintenanceOrderOperation": "0010", "TechnicalObjectLabel": "EQ-2", "FunctionalLocation": "LOC-3"},
            7,
            {"MaintenanceOrder": "400", "MaintenanceOrderOperation": 20},
        ]}, to_WorkOrderObjects={"results": [
            {"WorkOrder": "400", "ObjectNumber": "OB", "ObjectItem": 1, "FunctionalLocation": "LOC-1", "Equipment": "LOC-1"},
            {"WorkOrder": "400", "ObjectNumber": "OB", "ObjectItem": "1", "Equipment": "EQ-2"},
        ]}, to_WorkOrderConfirmations=[{"MaintenanceOrder": "400"}])),
        ("k1", 5, workorder("400", MaintenanceOrderDesc="older")),
        ("k2", 10, workorder(4000)),
    ]
    raw = raw_rows(spark, rows, table="work_orders")
    staged = MT.stage_workorders(raw).cache()
    quarantine = {(r["row_key"], r["kind"], r["reason"]) for r in E.quarantined(staged).collect()}
    assert quarantine == {("k2", "workorder", "MaintenanceOrder: not_string"), ("k1", "operation", "MaintenanceOrderOperation: not_string")}
    events = {r["external_id"]: r for r in MT.finish(staged, asset_store(spark)).collect()}
    assert set(events) == {"sap.wo:400", "sap.wo.operation:400:0010", "sap.wo.object:400:OB:1"}
    header = events["sap.wo:400"]
    assert header["description"] == "d" and header["start_time"] == 1663128000000
    assert header["asset_ids"] == [1, 3]
    assert header["metadata"]["maintenanceOperations"] == "0010"
    assert "maintenanceConfirmations" not in header["metadata"]
    assert header["metadata"]["MaintOrdBasicStartDate"] == "2022-09-14T04:00:00Z"
    assert "__metadata" not in header["metadata"] and "to_MaintOrderOperation" not in header["metadata"]
    assert events["sap.wo.operation:400:0010"]["asset_ids"] == [2]
    item = events["sap.wo.object:400:OB:1"]
    assert item["asset_ids"] == [2]
    assert item["metadata"]["ObjectItem"] == "1"


def test_logbook_events_link_and_lineage(spark):
    rows = [
        ("L1", 10, json.dumps({"LogId": "1", "LogText": "t", "StartTime": 12.9, "EndTime": "13", "AssetRef": "EQ-2", "exclude__x": 1})),
        ("L1", 5, json.dumps({"LogId": "1", "LogText": "older", "AssetRef": "LOC-1"})),
        ("L2", 10, json.dumps({"LogId": 2, "LogText": "bad id"})),
        ("L3", 10, json.dumps({"LogId": "3", "LogText": "", "AssetRef": " EQ-2"})),
    ]
    current = R.current_rows(raw_rows(spark, rows, table="entries", db="ops"))
    out = {r["external_id"]: r for r in LB.logbook_events(current, linking.name_lookup(asset_store(spark)), 9).collect()}
    assert set(out) == {"source-name:1", "source-name:3"}
    one = out["source-name:1"]
    assert (one["start_time"], one["end_time"], one["asset_ids"], one["data_set_id"]) == (12, None, [2], 9)
    assert one["metadata"]["source:upstreamDataSource"] == "Raw: ops.entries.L1"
    assert one["metadata"]["source:lastUpdatedTime"] == "10"
    assert "exclude__x" not in one["metadata"]
    assert out["source-name:3"]["asset_ids"] == []


def test_notification_status_rollups(spark):
    body = {"MaintenanceNotification": "N1", "TechnicalObjectLabel": "LOC-3",
            "to_SystemStatus": {"results": [{"StatusCode": "A", "StatusShortName": "x"}, {"StatusCode": None}, 5, {"StatusCode": "B"}]}}
    raw = raw_rows(spark, [("n", 1, json.dumps(body)), ("m", 1, json.dumps({"MaintenanceNotification": "N2", "to_SystemStatus": []}))])
    out = {r["external_id"]: r for r in MT.notification_events(raw, asset_store(spark)).collect()}
    meta = out["sap.notification:N1"]["metadata"]
    assert meta["systemStatusCode"] == "A;B" and meta["systemStatusShortName"] == "x"
    assert "systemStatusCode" not in out["sap.notification:N2"]["metadata"]
    assert out["sap.notification:N1"]["asset_ids"] == [3]


def test_events_do_not_depend_on_partitioning(spark):
    rows = [(f"k{i}", i % 3, workorder(str(i % 5))) for i in range(30)]
    raw = raw_rows(spark, rows, table="work_orders")
    a = MT.workorder_kind_events(raw, asset_store(spark), MT.WORKORDER_KINDS)
    b = MT.workorder_kind_events(raw.repartition(7), asset_store(spark), MT.WORKORDER_KINDS)
    assert normalized(a) == normalized(b)


def normalized(df):
    return sorted(str(r) for r in df.withColumn("metadata", F.to_json("metadata")).collect())


def test_workorder_load_rerun_changes_nothing(spark, small, warehouse):
    first = MT.workorder_load(spark, small, warehouse)
    events_1, quarantine_1 = normalized(first["events"]), sorted(map(str, first["quarantine"].collect()))
    second = MT.workorder_load(spark, small, warehouse)
    assert normalized(second["events"]) == events_1
    assert sorted(map(str, second["quarantine"].collect())) == quarantine_1
    assert second["report"].count() == 1  # its own run; the run table keeps both
    assert spark.read.parquet(f"{warehouse}/runs").count() == 2
    kinds = {r["kind"]: r for r in second["counts"].collect()}
    assert set(kinds) == {"workorder", "operation", "confirmation", "item"}
    assert sum(r["events_out"] for r in kinds.values()) == second["events"].count()


def test_generic_raw_to_events_spec(spark):
    # A made-up spec over a made-up table: numeric times, one reference, a data set stamp.
    spec = E.EventSpec(
        kind="reading", prefix="rd:", id_fields=("Id",), mandatory_strings=("Text",), description_field="Text",
        start_field="T0", end_field="T1", times="number", type="t", subtype="s", source="src",
        ref_fields=("Ref",), drop_prefixes=("exclude__",), drop_names=(), dates_in_metadata=False,
        source_table_key=False, run_time_key=False, lineage=True,
    )
    rows = [("a", 2, json.dumps({"Id": "1", "Text": "x", "T0": 5.5, "Ref": "EQ-2", "exclude__z": 1})),
            ("b", 2, json.dumps({"Id": "2"}))]
    events, quarantine = E.raw_to_events(raw_rows(spark, rows), spec, linking.name_lookup(asset_store(spark)), 42)
    got = events.collect()
    assert [(r["external_id"], r["start_time"], r["asset_ids"], r["data_set_id"]) for r in got] == [("rd:1", 5, [2], 42)]
    assert [r["reason"] for r in quarantine.collect()] == ["Text: missing"]
