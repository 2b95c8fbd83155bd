"""Run records and rows set apart instead of lost."""

import os

import pytest
from pyspark.sql import functions as F

from millrace import tables
from millrace.operators import audit
from millrace.plans import assets, extras, maintenance, reports


def test_a_broken_load_leaves_a_failure_record(spark, small, warehouse):
    with pytest.raises(Exception):
        maintenance.workorder_load(spark, f"{small}/missing", warehouse, run_time_ms=5)
    found = tables.read_appended(spark, f"{warehouse}/runs", audit.RUN_SCHEMA).collect()
    assert [(r["job"], r["created_time"], r["status"]) for r in found] == [("workorder-load", 5, "failure")]


def test_each_run_reports_itself(spark, small, warehouse):
    first = maintenance.workorder_load(spark, small, warehouse, run_time_ms=1)
    events = first["events"].count()
    second = maintenance.workorder_load(spark, small, warehouse, run_time_ms=2)
    assert [r["created_time"] for r in second["report"].collect()] == [2]
    assert second["events"].count() == events
    assert tables.read_appended(spark, f"{warehouse}/runs", audit.RUN_SCHEMA).count() == 2


def test_readings_without_id_are_all_kept(spark):
    fields = [{"Equipment": "7", "Unit": "bar", "Reading": str(i)} for i in range(3)]
    rows = [("100", f, 1, 1, i) for i, f in enumerate(fields)]
    rows += [("1005", {**fields[0], "Measurement": "5"}, t, t, 9) for t in (1, 2)]
    records = spark.createDataFrame(
        rows, "row_key string, fields map<string,string>, last_updated_time bigint, response_id bigint, position int"
    )
    asset = spark.createDataFrame(
        [(1, "7", ["label:equipment"], 1)], "id bigint, name string, labels array<string>, last_updated_time bigint"
    )
    assert extras.measurement_readings(records, asset).first()["records"] == 4


def test_repeated_assets_are_quarantined(spark, small, warehouse):
    root = f"{warehouse}/in"
    os.makedirs(root)
    for name in ("raw_equipment", "raw_workcenters", "asset_labels"):
        os.symlink(f"{small}/{name}.parquet", f"{root}/{name}.parquet")
    locations = spark.read.parquet(f"{small}/raw_locations.parquet")
    # Made-up damage: one location under a second row key.
    one = locations.limit(1).withColumn("row_key", F.lit("again"))
    locations.unionByName(one).write.parquet(f"{root}/raw_locations.parquet")
    before = assets.desired_forest(spark, small, f"{warehouse}/before")
    after = assets.desired_forest(spark, root, f"{warehouse}/after")
    apart = spark.read.parquet(f"{warehouse}/after/forest_quarantine/load_run=1")
    assert apart.count() == 2 and after.count() == before.count() - 1


def test_times_outside_the_calendar_are_counted(spark):
    events = spark.createDataFrame(
        [("s", None, [1]), ("s", 0, []), ("s", 10**16, [1])], "subtype string, start_time bigint, asset_ids array<bigint>"
    )
    got = {r["month"]: (r["events"], r["linked"]) for r in reports.link_coverage(events).collect()}
    assert got == {"none": (1, 1), "1970-01": (1, 0), "out of range": (1, 1)}
