"""Field changes, drawings per asset and work-center load against plain Python."""

import json
import os
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from millrace.functions import dates as D
from millrace.plans import capacity, changes, drawings
from tests import bruteforce as B
from tests.conftest import raw_rows

RAW = ("raw_workorders", "raw_notifications", "raw_locations", "raw_equipment", "raw_workcenters", "raw_logbook")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def table(folder, name):
    return B.load(os.path.join(folder, f"{name}.parquet"))


def plain_changes(rows):
    versions = defaultdict(dict)
    for r in rows:
        versions[r["table_name"], r["row_key"]][r["last_updated_time"]] = r["columns"]
    found = {}
    for key, history in versions.items():
        times = sorted(history)
        for earlier, later in zip(times, times[1:]):
            old, new = (v if isinstance(v, dict) else {} for v in (B.parse(history[earlier]), B.parse(history[later])))
            for name in old.keys() | new.keys():
                same = name in old and name in new and type(old[name]) is type(new[name]) and B.compact(old[name]) == B.compact(new[name])
                if not same:
                    change = "added" if name not in old else "removed" if name not in new else "changed"
                    found[(*key, later, name)] = (change, B.stringify(old[name]) if name in old else None, B.stringify(new[name]) if name in new else None)
    return found


def check_changes(got, rows):
    got = got.collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in got} == plain_changes(rows) and len(got) == len({tuple(r[:4]) for r in got})


def test_field_changes(spark, folder):
    check_changes(changes.raw_field_changes_job(spark, folder), [r for name in RAW for r in table(folder, name)])


def test_values_are_compared_as_json(spark):
    """Made-up versions of one row, some of them days and some of them months apart."""
    payloads = ['{"a": 1, "b": {"x": 1, "y": 2}}', '{"b": {"y": 2.0, "x": 1}, "a": 1.0}', '{"a": "1", "b": null}', '{"a": "1", "b": ""}', '{"a": "1 "}',
                "[1]", '{"a": null}', "{}", '{"A": true, "a": "true"}', '{"A": "true", "a": true}']
    rows = [("k", 1_700_000_000_000 + i * i * D.DAY_MS, p) for i, p in enumerate(payloads)] + [("other", 5, "{}")]
    raw = raw_rows(spark, rows[::-1] + rows[:4])
    check_changes(changes.field_changes(raw), [r.asDict() for r in raw.collect()])


def plain_drawings(pages, assets, headers, data_set):
    spellings = defaultdict(set)
    for a in assets:
        if a["data_set_id"] == data_set and a["name"] is not None:
            for name in {a["name"], a["name"][3:] if len(a["name"]) > 10 else a["name"]}:
                spellings[name].add(a["id"])
    by_name = {a["external_id"]: a for a in assets if a["external_id"] is not None}
    by_id = {a["id"]: a for a in assets}
    own, below = defaultdict(set), defaultdict(set)
    for p in pages:
        for token in re.split(r"[ \t\n\x0b\f\r]+", p["text"] or ""):
            for asset in spellings.get(token, ()):
                own[asset, p["file_id"]].add(p["page"])
                seen, at = set(), by_id[asset]
                while at is not None and at["id"] not in seen:
                    seen.add(at["id"])
                    below[at["id"], p["file_id"]].add(p["page"])
                    at = by_name.get(at["parent_external_id"]) if at["parent_external_id"] is not None else None
    linked = {h["id"]: set() if h["asset_ids"] is None else set(h["asset_ids"]) for h in headers}
    return {k: (len(own[k]), len(v), k[0] in linked.get(k[1], ())) for k, v in below.items()}


def test_drawings_by_asset(spark, folder, warehouse):
    read = lambda name: [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
    pages = [{k: p[k] for k in ("file_id", "page", "text")} for p in read("diagram_pages")]
    data_set = next(d["id"] for d in read("data_sets") if d["external_id"] == drawings.DG.ASSET_DATA_SET)
    want = plain_drawings(pages, read("asset_store"), read("file_headers"), data_set)
    got = drawings.drawings_by_asset_job(spark, folder, warehouse).collect()
    assert want and {tuple(r[:2]): tuple(r[2:]) for r in got} == want and len(got) == len(want)
    gained = {h.id: set(h.asset_ids) for h in spark.read.parquet(f"{warehouse}/linked_headers").collect()}
    named = defaultdict(set)
    for (asset, file), (own, _, linked) in want.items():
        if own and not linked:
            named[file].add(asset)
    files = {h["id"] for h in read("file_headers")}
    assert gained.keys() == named.keys() & files and all(named[f] <= gained[f] for f in gained)


def test_assets_on_a_cycle_stand_below_each_other(spark):
    rows = [(1, "a", "b"), (2, "b", "a"), (3, "c", "a"), (4, None, "c"), (5, "e", "nowhere"), (6, "f", "f")]
    got = drawings.assets_above(spark.createDataFrame(rows, "id bigint, external_id string, parent_external_id string")).collect()
    assert {r.asset_id: sorted(r.above) for r in got} == {1: [1, 2], 2: [1, 2], 3: [1, 2, 3], 4: [1, 2, 3, 4], 5: [5], 6: [6]}


def plain_load(orders, centers):
    """Walks through the instants at which a center's load changes, week by week."""
    week_ms, monday = 7 * D.DAY_MS, 4 * D.DAY_MS
    spans = defaultdict(list)
    for r in B.current(orders):
        obj = B.parse(r["columns"])
        for o in (B.results(obj, "to_MaintOrderOperation") or []) if isinstance(obj, dict) else []:
            if not isinstance(o, dict) or not isinstance(o.get("WorkCenter"), str):
                continue
            start, end = B.odata(o.get("OpErlstSchedldExecStrtDte")), B.odata(o.get("OpLtstSchedldExecEndDte"))
            if start is None or end is None or not start < end <= D.MAX_ISO_MS:
                continue
            for week in range((start - monday) // week_ms, (end - 1 - monday) // week_ms + 1):
                begins = week * week_ms + monday
                spans[o["WorkCenter"], week].append((max(start, begins), min(end, begins + week_ms)))
    found, known = {}, [c for c in (B.parse(r["columns"]) for r in B.current(centers)) if isinstance(c, dict)]
    rows = Counter(c["WorkCenter"] for c in known if isinstance(c.get("WorkCenter"), str))
    capacities = {c["WorkCenter"]: float(c["Capacity"]) for c in known if isinstance(c.get("Capacity"), Decimal) and rows.get(c.get("WorkCenter")) == 1}
    for (center, week), planned in spans.items():
        instants, limit = sorted({t for s in planned for t in s}), capacities.get(center)
        levels = [(sum(s <= a < e for s, e in planned), b - a) for a, b in zip(instants, instants[1:])]
        over = None if limit is None else sum(d for n, d in levels if n > limit) / 3_600_000
        found[center, date(1970, 1, 5) + timedelta(days=7 * week)] = (
            len(planned), pytest.approx(sum(e - s for s, e in planned) / 3_600_000), max(n for n, _ in levels), limit, over if over is None else pytest.approx(over))
    return found


def check_load(got, want):
    got = got.collect()
    assert want and {tuple(r[:2]): tuple(r[2:]) for r in got} == want and len(got) == len(want)


def test_workcenter_load(spark, folder):
    check_load(capacity.workcenter_load_job(spark, folder), plain_load(table(folder, "raw_workorders"), table(folder, "raw_workcenters")))


def test_overbooked_weeks(spark):
    """Made-up operations that overlap, meet, repeat and run over a change of weeks."""
    hour, start = 3_600_000, 1_700_000_000_000
    operation = lambda center, a, b: {"WorkCenter": center, "OpErlstSchedldExecStrtDte": f"/Date({start + a * hour})/", "OpLtstSchedldExecEndDte": f"/Date({start + b * hour})/"}
    work = [operation("A", 0, 5), operation("A", 0, 5), operation("A", 5, 9), operation("A", 3, 400), operation("B", 1, 2), operation("B", 2, 2), operation("C", 3, 1), {"WorkCenter": "D"}, 7]
    orders = raw_rows(spark, [("1", 1, json.dumps({"to_MaintOrderOperation": {"results": work}})), ("2", 1, "no JSON")])
    centers = raw_rows(spark, [("a", 1, '{"WorkCenter": "A", "Capacity": 1.5}'), ("b", 1, '{"WorkCenter": "B", "Capacity": 1}'), ("c", 1, '{"WorkCenter": "B", "Capacity": 1}')])
    got = capacity.weekly_load(capacity.planned_operations(orders), capacity.capacities(centers))
    check_load(got, plain_load([r.asDict() for r in orders.collect()], [r.asDict() for r in centers.collect()]))
