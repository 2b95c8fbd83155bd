"""Readings against limits compared with plain Python, over whole small tables and pages made up for the test."""

import datetime
import json
import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from millrace.plans import limits
from tests import bruteforce as B

EPOCH = datetime.date(1970, 1, 1)


def limit(metadata, side, unit):
    text = (metadata.get(f"limit:{side}:{unit}") or "").strip(" ")
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def breaches(pages, metadata):
    versions, alone, pages_out = {}, [], 0
    for page in pages:
        if not (200 <= page["http_status"] <= 299 and page["content_type"] == "application/json"):
            continue
        body = B.parse(page["body"] or "")
        found = body.get("d") if isinstance(body, dict) else None
        found = found.get("results") if isinstance(found, dict) else None
        found = [found] if isinstance(found, dict) else found
        if not isinstance(found, list) or not all(isinstance(r, dict) for r in found):
            pages_out += 1
            continue
        for position, r in enumerate(found):
            key, place = (r.get("Mandt"), r.get("Measurement")), (page["requested_at"], page["response_id"], position)
            if not all(isinstance(k, str) for k in key):
                alone.append(r)
            elif key not in versions or place > versions[key][0]:
                versions[key] = place, r
    kept, unusable = defaultdict(list), pages_out
    for r in [*alone, *(r for _, r in versions.values())]:
        at = B.odata(r.get("ReadAt"))
        if isinstance(r.get("Equipment"), str) and isinstance(r.get("Unit"), str) and isinstance(r.get("Reading"), Decimal) and at is not None:
            kept[r["Equipment"], r["Unit"], EPOCH + datetime.timedelta(days=at // 86_400_000)].append(float(r["Reading"]))
        else:
            unusable += 1
    newest = {}
    for m in metadata:
        if m["external_id"] not in newest or m["last_updated_time"] > newest[m["external_id"]]["last_updated_time"]:
            newest[m["external_id"]] = m
    want = {}
    for (equipment, unit, day), values in kept.items():
        known = dict(newest.get(f"sap.eq:{equipment}", {}).get("metadata") or {})
        low, high = limit(known, "low", unit), limit(known, "high", unit)
        below = sum(v < low for v in values) if low is not None else 0
        above = sum(v > high for v in values) if high is not None else 0
        want[equipment, unit, day] = (len(values), min(values), max(values), low, high, below, above, below + above > 0)
    return want, unusable


@pytest.mark.parametrize("size", ["sf0.001", "odd", "made up"])
def test_breaches(spark, data_root, warehouse, size):
    folder = os.path.join(data_root, size)
    if size == "made up":
        folder = os.path.join(warehouse, "tables")
        good = {"Mandt": "1", "Measurement": "a", "Equipment": "E", "Unit": "bar", "Reading": 5, "ReadAt": "/Date(1700000000000)/"}
        lone = {k: v for k, v in good.items() if k != "Mandt"}
        bodies = [[good, {**good, "Reading": 12}], [lone, lone, {**lone, "Reading": "5"}, {**lone, "Unit": None}], [good, 3], [], {**lone, "Reading": -1.5}, None]
        time = datetime.datetime(2024, 1, 1)
        rows = [(i, time, 200, "application/json", json.dumps({"d": {"results": b}})) for i, b in enumerate(bodies)] + [(9, time, 404, "application/json", "{}")]
        spark.createDataFrame(rows, "response_id long, requested_at timestamp, http_status int, content_type string, body string").write.parquet(f"{folder}/measurement_pages.parquet")
        known = [("sap.eq:E", {"limit:low:bar": " 0.5 ", "limit:high:bar": "10"}, 2), ("sap.eq:E", {"limit:high:bar": "1"}, 1), ("sap.eq:F", None, 1)]
        spark.createDataFrame(known, "external_id string, metadata map<string,string>, last_updated_time long").write.parquet(f"{folder}/equipment_metadata.parquet")
    read = lambda name: [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
    want, unusable = breaches(read("measurement_pages"), read("equipment_metadata"))
    rows = limits.measurement_limits_job(spark, folder, f"{warehouse}/out").collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == want and len(rows) == len(want)
    apart = spark.read.parquet(f"{warehouse}/out/quarantine/load_run=1")
    assert apart.count() == unusable
