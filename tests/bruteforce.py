"""Plain-Python versions of the event mappings, for comparison with the Spark jobs."""

from __future__ import annotations

import datetime
import json
import re
from decimal import Decimal

import pandas as pd

ODATA_EXACT = re.compile(r"^/Date\(([0-9]{12,})\)/$")
LINK_LABELS = {"label:functional-location", "label:equipment"}


def load(path: str) -> list[dict]:
    return pd.read_parquet(path).to_dict("records")


def current(rows: list[dict]) -> list[dict]:
    best: dict[str, dict] = {}
    for r in rows:
        k = r["row_key"]
        if k not in best or r["last_updated_time"] > best[k]["last_updated_time"]:
            best[k] = r
    return list(best.values())


def parse(text: str):
    try:
        return json.loads(text, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None


def number_text(d: Decimal) -> str:
    text = format(d, "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text if text not in ("-0", "") else "0"


def compact(x) -> str:
    if isinstance(x, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(x[k]) for k in sorted(x)) + "}"
    if isinstance(x, list):
        return "[" + ",".join(compact(e) for e in x) + "]"
    if isinstance(x, bool):
        return "true" if x else "false"
    if x is None:
        return "null"
    if isinstance(x, Decimal):
        return number_text(x)
    return json.dumps(x, ensure_ascii=False)


def stringify(x) -> str:
    if x is None:
        return ""
    if isinstance(x, str):
        return x
    return compact(x)


def normalize_date(s: str) -> str:
    m = ODATA_EXACT.match(s)
    if not m:
        return s
    ms = int(m.group(1))
    if ms > 253402300799999:
        return s
    t = datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ms)
    frac = ms % 1000
    return t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{frac:03d}" if frac else "") + "Z"


def odata(x):
    if not isinstance(x, str):
        return None
    m = re.search(r"[0-9]{10,}", x)
    if not m:
        return None
    v = int(m.group(0))
    return v if v < 2**63 else None


def truncated(x):
    if isinstance(x, Decimal) and not isinstance(x, bool):
        v = int(x)
        return v if -(2**63) <= v < 2**63 else None
    return None


def string(x):
    return x if isinstance(x, str) else None


def targets(assets: list[dict], labels=LINK_LABELS) -> dict[str, int]:
    best: dict[str, tuple] = {}
    for a in assets:
        lab = a["labels"]
        if labels is not None and (lab is None or not (set(lab) & labels)):
            continue
        if a["name"] is None:
            continue
        key = (a["last_updated_time"], a["id"])
        if a["name"] not in best or key > best[a["name"]]:
            best[a["name"]] = key
    return {n: k[1] for n, k in best.items()}


def metadata(obj: dict, drop_prefixes=("to_",), drop_names=("__metadata",), dates=True) -> dict:
    out = {}
    for k, v in obj.items():
        if any(k.startswith(p) for p in drop_prefixes) or k in drop_names:
            continue
        s = stringify(v)
        out[k] = normalize_date(s) if dates else s
    return out


def results(obj: dict, coll: str):
    c = obj.get(coll)
    if not isinstance(c, dict):
        return None
    r = c.get("results")
    return r if isinstance(r, list) else []


def path_join(obj: dict, coll: str, leaf: str):
    if not isinstance(obj.get(coll), dict):
        return None
    return ";".join(e[leaf] for e in results(obj, coll) if isinstance(e, dict) and isinstance(e.get(leaf), str))


def newest_by_external_id(cands: list[tuple]) -> dict[str, dict]:
    out: dict[str, tuple] = {}
    for order, ev in cands:
        k = ev["external_id"]
        if k not in out or order > out[k][0]:
            out[k] = (order, ev)
    return {k: v[1] for k, v in out.items()}


def notification_events(raw: list[dict], assets: list[dict]) -> dict[str, dict]:
    look = targets(assets)
    cands = []
    for r in current(raw):
        obj = parse(r["columns"])
        if not isinstance(obj, dict) or not isinstance(obj.get("MaintenanceNotification"), str):
            continue
        meta = metadata(obj)
        meta["sourceTableRaw"] = r["table_name"]
        for key, leaf in (("systemStatusCode", "StatusCode"), ("systemStatusShortName", "StatusShortName")):
            joined = path_join(obj, "to_SystemStatus", leaf)
            if joined is not None:
                meta[key] = joined
        ref = string(obj.get("TechnicalObjectLabel"))
        ev = {
            "external_id": "sap.notification:" + obj["MaintenanceNotification"],
            "description": string(obj.get("NotificationText")),
            "start_time": odata(obj.get("RequiredStartDate")),
            "end_time": odata(obj.get("RequiredEndDate")),
            "metadata": meta,
            "asset_ids": [look[ref]] if ref in look else [],
        }
        cands.append(((r["last_updated_time"], r["row_key"], 0), ev))
    return newest_by_external_id(cands)


def logbook_events(raw: list[dict], assets: list[dict], labels=LINK_LABELS) -> dict[str, dict]:
    look = targets(assets, labels)
    cands = []
    for r in current(raw):
        obj = parse(r["columns"])
        if not isinstance(obj, dict) or not isinstance(obj.get("LogId"), str) or not isinstance(obj.get("LogText"), str):
            continue
        meta = metadata(obj, ("exclude__",), (), dates=False)
        meta["source:upstreamDataSource"] = f"Raw: {r['db_name']}.{r['table_name']}.{r['row_key']}"
        meta["source:lastUpdatedTime"] = str(r["last_updated_time"])
        ref = string(obj.get("AssetRef"))
        ev = {
            "external_id": "source-name:" + obj["LogId"],
            "description": obj["LogText"],
            "start_time": truncated(obj.get("StartTime")),
            "end_time": truncated(obj.get("EndTime")),
            "metadata": meta,
            "asset_ids": [look[ref]] if ref in look else [],
        }
        cands.append(((r["last_updated_time"], r["row_key"], 0), ev))
    return newest_by_external_id(cands)


CHILD_SPECS = {
    "operation": ("to_MaintOrderOperation", "sap.wo.operation:", ("MaintenanceOrder", "MaintenanceOrderOperation"),
                  "OperationDescription", "OpErlstSchedldExecStrtDte", "OpLtstSchedldExecEndDte"),
    "confirmation": ("to_WorkOrderConfirmations", "sap.wo.confirmation:", ("MaintenanceOrder", "MaintOrderConf", "MaintOrderConfCntrValue"),
                     "OperationDescription", "OperationConfirmedStartDate", "OperationConfirmedEndDate"),
}


def workorder_events(raw: list[dict], assets: list[dict], run_iso: str) -> dict[str, dict]:
    look = targets(assets)
    cands = []
    for r in current(raw):
        obj = parse(r["columns"])
        if not isinstance(obj, dict):
            continue
        order = (r["last_updated_time"], r["row_key"])
        if isinstance(obj.get("MaintenanceOrder"), str):
            meta = metadata(obj)
            meta["sourceTableRaw"] = r["table_name"]
            meta["pipelineLastUpdatedTime"] = run_iso
            for key, coll, leaf in (("maintenanceOperations", "to_MaintOrderOperation", "MaintenanceOrderOperation"),
                                    ("maintenanceConfirmations", "to_WorkOrderConfirmations", "MaintOrderConf"),
                                    ("maintenanceObjects", "to_WorkOrderObjects", "ObjectNumber")):
                joined = path_join(obj, coll, leaf)
                if joined is not None:
                    meta[key] = joined
            refs = [string(obj.get("TechnicalObjectLabel"))]
            for coll in ("to_WorkOrderObjects", "to_MaintOrderOperation"):
                refs += [e.get("FunctionalLocation") for e in (results(obj, coll) or []) if isinstance(e, dict)]
            ids = sorted({look[x] for x in refs if isinstance(x, str) and x in look})
            ev = {"external_id": "sap.wo:" + obj["MaintenanceOrder"], "description": string(obj.get("MaintenanceOrderDesc")),
                  "start_time": odata(obj.get("MaintOrdBasicStartDate")), "end_time": odata(obj.get("MaintOrdBasicEndDate")),
                  "metadata": meta, "asset_ids": ids}
            cands.append((order + (0,), ev))
        for kind, (coll, prefix, ids_f, desc, start, end) in CHILD_SPECS.items():
            for pos, e in enumerate(results(obj, coll) or []):
                if not isinstance(e, dict) or not all(isinstance(e.get(f), str) for f in ids_f):
                    continue
                meta = metadata(e)
                meta["sourceTableRaw"] = r["table_name"]
                meta["pipelineLastUpdatedTime"] = run_iso
                ref = string(e.get("TechnicalObjectLabel"))
                ev = {"external_id": prefix + ":".join(e[f] for f in ids_f), "description": string(e.get(desc)),
                      "start_time": odata(e.get(start)), "end_time": odata(e.get(end)), "metadata": meta,
                      "asset_ids": [look[ref]] if ref in look else []}
                cands.append((order + (pos,), ev))
        for pos, e in enumerate(results(obj, "to_WorkOrderObjects") or []):
            if not isinstance(e, dict) or not (isinstance(e.get("WorkOrder"), str) and isinstance(e.get("ObjectNumber"), str)) or "ObjectItem" not in e:
                continue
            meta = metadata(e)
            meta["sourceTableRaw"] = r["table_name"]
            meta["pipelineLastUpdatedTime"] = run_iso
            refs = [string(e.get("FunctionalLocation")), string(e.get("Equipment"))]
            ev = {"external_id": f"sap.wo.object:{e['WorkOrder']}:{e['ObjectNumber']}:{stringify(e['ObjectItem'])}",
                  "description": string(e.get("NotificationDesc")), "start_time": None, "end_time": None,
                  "metadata": meta, "asset_ids": [look[x] for x in refs if x in look]}
            cands.append((order + (pos,), ev))
    return newest_by_external_id(cands)
