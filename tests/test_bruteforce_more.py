"""More jobs compared with plain-Python versions over whole small tables, including odd rows."""

import os
import re
from collections import Counter, defaultdict

import pytest

from millrace.plans import assets as AS
from millrace.plans import fields as FD
from millrace.plans import lookups as LK
from tests import bruteforce as B


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def table(folder, name):
    return B.load(os.path.join(folder, f"{name}.parquet"))


def test_stringify_normalize_and_children(spark, folder):
    want, want_norm, want_kids = {}, {}, {}
    for r in B.current(table(folder, "raw_workorders")):
        obj = B.parse(r["columns"])
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            want[(r["row_key"], k)] = B.stringify(v)
            want_norm[(r["row_key"], k)] = B.normalize_date(B.stringify(v))
        for pos, e in enumerate(B.results(obj, "to_WorkOrderConfirmations") or []):
            if isinstance(e, dict):
                want_kids[(r["row_key"], pos)] = {k: B.stringify(v) for k, v in e.items()}
    assert {(r["row_key"], r["field"]): r["value"] for r in FD.stringify_job(spark, folder).collect()} == want
    assert {(r["row_key"], r["field"]): r["value"] for r in FD.normalize_dates_job(spark, folder).collect()} == want_norm
    assert {(r["row_key"], r["position"]): dict(r["fields"]) for r in FD.explode_children_job(spark, folder).collect()} == want_kids


def test_link_assets(spark, folder):
    look = B.targets(table(folder, "asset_store"))
    want = {}
    for r in B.current(table(folder, "raw_workorders")):
        obj = B.parse(r["columns"])
        refs = []
        if isinstance(obj, dict):
            refs = [B.string(obj.get("TechnicalObjectLabel"))]
            for coll in ("to_WorkOrderObjects", "to_MaintOrderOperation"):
                refs += [e.get("FunctionalLocation") for e in (B.results(obj, coll) or []) if isinstance(e, dict)]
        refs = {x for x in refs if isinstance(x, str)}
        want[r["row_key"]] = (len(refs), sorted({look[x] for x in refs if x in look}))
    got = {r["row_key"]: (r["references"], list(r["asset_ids"])) for r in LK.link_assets_job(spark, folder).collect()}
    assert got == want


def near(ref):
    t = re.sub(r"^\s+|\s+$", "", ref).upper()
    return t.rjust(18, "0") if re.fullmatch(r"[0-9]+", t) and len(t) < 18 else t


def test_unlinked_references(spark, folder):
    assets = table(folder, "asset_store")
    look = B.targets(assets)
    names = Counter(a["name"] for a in assets if a["labels"] is not None and set(a["labels"]) & B.LINK_LABELS)
    ids = {a["name"]: a["id"] for a in assets if a["labels"] is not None and set(a["labels"]) & B.LINK_LABELS}
    counts = Counter()
    for source, name, fld in (("notification", "raw_notifications", "TechnicalObjectLabel"),
                              ("workorder", "raw_workorders", "TechnicalObjectLabel"), ("logbook", "raw_logbook", "AssetRef")):
        for r in B.current(table(folder, name)):
            obj = B.parse(r["columns"])
            ref = B.string(obj.get(fld)) if isinstance(obj, dict) else None
            if ref is not None and ref not in look:
                counts[(source, ref)] += 1
    want = {k: (n, ids[near(k[1])] if names.get(near(k[1])) == 1 else None) for k, n in counts.items()}
    got = {(r["source"], r["reference"]): (r["occurrences"], r["near_match"]) for r in LK.unlinked_references_job(spark, folder).collect()}
    assert got == want


def brute_walk(parent):
    out = {}
    for node in parent:
        seen, cur, chain = {node}, node, []
        while True:
            p = parent[cur]
            if p is None:
                out[node] = ("ok", cur, len(chain), chain)
                break
            if p not in parent:
                out[node] = ("orphan", cur, len(chain), chain)
                break
            if p in seen:
                out[node] = ("cycle", None, None, None)
                break
            seen.add(p)
            chain.append(p)
            cur = p
    return out


def test_asset_tree_paths(spark, folder):
    parent = {a["external_id"]: a["parent_external_id"] for a in table(folder, "asset_store") if a["external_id"] is not None}
    walked = brute_walk(parent)
    want = {n: (top if s == "ok" else None, depth, s) for n, (s, top, depth, _) in walked.items()}
    got = {r["external_id"]: (r["root_external_id"], r["depth"], r["status"]) for r in AS.asset_tree_paths_job(spark, folder).collect()}
    assert got == want


def test_equipment_paths_and_rejects(spark, folder):
    forest = AS.desired_forest(spark, folder).collect()
    parent = {r["external_id"]: r["parent_external_id"] for r in forest}
    name = {r["external_id"]: r["name"] for r in forest}
    walked = brute_walk(parent)
    want = {}
    for n, (s, _top, _d, chain) in walked.items():
        if n.startswith("sap.eq:"):
            ok = s == "ok"
            want[n] = (" / ".join(name[x] for x in reversed(chain)) if ok else None, len(chain) if ok else None, ok)
    got = {r["external_id"]: (r["path"], r["depth"], r["ok"]) for r in AS.equipment_location_paths_job(spark, folder).collect()}
    assert got == want
    rejected = {n for n, v in walked.items() if v[0] != "ok"}
    got_rejects = {r["external_id"]: r["reason"] for r in AS.hierarchy_rejects_job(spark, folder).collect()}
    assert set(got_rejects) == rejected
    for n in rejected:
        own_parent_missing = parent[n] is not None and parent[n] not in parent
        if own_parent_missing:
            assert got_rejects[n] == "unknown_parent"
