"""Measurement readings per equipment and notifications with their work orders."""

import json

from millrace.plans import extras as X
from tests.conftest import raw_rows


def test_measurement_readings_newest_landing_and_link(spark):
    recs = spark.createDataFrame(
        [
            (1, 0, "100A", {"Measurement": "A", "Equipment": "EQ-1", "Unit": "bar", "Reading": "2.5", "ReadAt": "/Date(1700000000000)/"}, 10),
            (2, 0, "100A", {"Measurement": "A", "Equipment": "EQ-1", "Unit": "bar", "Reading": "3.5", "ReadAt": "/Date(1700000001000)/"}, 20),
            (2, 1, "100B", {"Measurement": "B", "Equipment": "EQ-1", "Unit": "bar", "Reading": "x", "ReadAt": "bad"}, 20),
            (2, 2, "100C", {"Measurement": "C", "Equipment": "EQ-9", "Unit": "bar", "Reading": "1"}, 20),
        ],
        "response_id bigint, position int, row_key string, fields map<string,string>, last_updated_time bigint",
    )
    assets = spark.createDataFrame(
        [(7, "EQ-1", 1, ["label:equipment"])], "id bigint, name string, last_updated_time bigint, labels array<string>"
    )
    rows = X.measurement_readings(recs, assets).collect()
    assert [(r["asset_id"], r["unit"], r["records"], r["readings"], r["max_reading"], r["last_read_at"]) for r in rows] == [
        (7, "bar", 2, 1, 3.5, 1700000001000)
    ]


def test_notification_workorders(spark):
    notes = raw_rows(spark, [("n1", 1, json.dumps({"MaintenanceNotification": "N1"})), ("n2", 1, json.dumps({"MaintenanceNotification": 5}))])
    orders = raw_rows(spark, [
        ("w1", 1, json.dumps({"MaintenanceOrder": "O2", "MaintenanceNotification": "N1"})),
        ("w2", 1, json.dumps({"MaintenanceOrder": "O1", "MaintenanceNotification": "N1"})),
        ("w2", 0, json.dumps({"MaintenanceOrder": "O9", "MaintenanceNotification": "N1"})),
        ("w3", 1, json.dumps({"MaintenanceOrder": "O3", "MaintenanceNotification": ""})),
    ])
    rows = X.notification_workorders(notes, orders).collect()
    assert [(r["notification_external_id"], r["workorder_external_ids"], r["workorders"]) for r in rows] == [
        ("sap.notification:N1", ["sap.wo:O1", "sap.wo:O2"], 2)
    ]
