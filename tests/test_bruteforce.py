"""Spark event jobs compared with plain-Python versions over whole small tables, including odd rows."""

import os

import pytest

from millrace import catalog
from millrace.functions import dates as D
from millrace.operators import linking
from millrace.plans import logbook as LB
from millrace.plans import maintenance as MT
from millrace.sources import raw as R
from tests import bruteforce as B


def spark_events(df):
    return {
        r["external_id"]: {
            "external_id": r["external_id"], "description": r["description"], "start_time": r["start_time"],
            "end_time": r["end_time"], "metadata": dict(r["metadata"] or {}), "asset_ids": list(r["asset_ids"]),
        }
        for r in df.collect()
    }


def assert_same(got, want):
    assert set(got) == set(want)
    for k in want:
        assert got[k] == want[k], k


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def table(folder, name):
    return B.load(os.path.join(folder, f"{name}.parquet"))


def test_notification_events(spark, folder):
    got = spark_events(MT.notification_events(catalog.table(spark, folder, "raw_notifications"), catalog.table(spark, folder, "asset_store")))
    assert_same(got, B.notification_events(table(folder, "raw_notifications"), table(folder, "asset_store")))


def test_logbook_events(spark, folder):
    current = R.current_rows(catalog.table(spark, folder, "raw_logbook"))
    lookup = linking.name_lookup(catalog.table(spark, folder, "asset_store"))
    got = spark_events(LB.logbook_events(current, lookup, None))
    assert_same(got, B.logbook_events(table(folder, "raw_logbook"), table(folder, "asset_store")))


def test_workorder_events(spark, folder):
    got = spark_events(
        MT.workorder_kind_events(catalog.table(spark, folder, "raw_workorders"), catalog.table(spark, folder, "asset_store"), MT.WORKORDER_KINDS)
    )
    run_iso = spark.range(1).select(D.iso_utc_text(D.F.lit(MT.DEFAULT_RUN_TIME_MS))).first()[0]
    assert_same(got, B.workorder_events(table(folder, "raw_workorders"), table(folder, "asset_store"), run_iso))
