"""Alert jobs compared with a plain-Python pass using the standard XML parser."""

import os
import xml.etree.ElementTree as ET

import pytest

from millrace.plans import alerts as A
from millrace.sources import cap
from tests import bruteforce as B


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def local(tag):
    return tag.rsplit("}", 1)[-1]


def text(el):
    return None if el is None else (el.text or "").strip()


def child(el, name):
    for c in el:
        if local(c.tag) == name:
            return c
    return None


def ms(ts):
    return int(ts.timestamp() * 1000)


def expected_items(replies):
    items = {}
    for r in replies:
        if r["content_type"] != "application/rss+xml" or not 200 <= r["http_status"] <= 299:
            continue
        try:
            root = ET.fromstring(r["body"])
        except ET.ParseError:
            continue
        channel = child(root, "channel")
        for pos, it in enumerate([] if channel is None else [c for c in channel if local(c.tag) == "item"]):
            guid = text(child(it, "guid"))
            if not guid:
                continue
            order = (ms(r["requested_at"]), r["response_id"], pos)
            row = {f: text(child(it, f)) for f in ("title", "description", "link", "author", "category")}
            row["publish_date_string"] = text(child(it, "pubDate"))
            row["last_updated_time"] = ms(r["requested_at"])
            if guid not in items or order > items[guid][0]:
                items[guid] = (order, row)
    return {g: v[1] for g, v in items.items()}


def expected_fetches(replies, items):
    links = {}
    for it in items.values():
        if it["link"] is not None and it["link"].strip():
            links[it["link"]] = max(links.get(it["link"], it["last_updated_time"]), it["last_updated_time"])
    newest = {}
    for r in replies:
        key = (r["requested_at"], r["response_id"])
        if r["url"] not in newest or key > newest[r["url"]][0]:
            newest[r["url"]] = (key, r)
    out = {}
    for url, t in links.items():
        rep = newest.get(url, (None, None))[1]
        status = None if rep is None else rep["http_status"]
        out[url] = (status, None if rep is None else rep["body"], t, status is not None and 200 <= status <= 299)
    return out


def expected_alerts(fetches):
    alerts = {}
    for url, (_status, body, t, ok) in fetches.items():
        if not ok:
            continue
        try:
            root = ET.fromstring(body)
        except ET.ParseError:
            continue
        ident = text(child(root, "identifier"))
        if not ident:
            continue
        blocks = [c for c in root if local(c.tag) == "info" and (text(child(c, "language")) or "").lower() == "en-gb"]
        row = {"source_uri": url, "source_last_updated_time": t}
        for k, col in cap.INFO_COLUMNS.items():
            vals = [text(child(b, k)) for b in blocks if child(b, k) is not None]
            row[col] = vals[-1] if vals else None
        params = {}
        for b in blocks:
            for p in [c for c in b if local(c.tag) == "parameter"]:
                if text(child(p, "valueName")) is not None:
                    params[text(child(p, "valueName"))] = text(child(p, "value"))
        row["parameters"] = params if blocks else None
        areas = [c for b in blocks for c in b if local(c.tag) == "area"]
        descs = [text(child(a, "areaDesc")) for a in areas if child(a, "areaDesc") is not None]
        polys = [text(child(a, "polygon")) for a in areas if child(a, "polygon") is not None]
        row["area_desc"] = descs[-1] if blocks and descs else None
        row["polygon"] = polys[-1] if blocks and polys else None
        key = (t, url)
        if ident not in alerts or key > alerts[ident][0]:
            alerts[ident] = (key, row)
    return {i: v[1] for i, v in alerts.items()}


def test_feed_fetch_and_alert_rows(spark, folder):
    replies = B.load(os.path.join(folder, "http_responses.parquet"))
    items = expected_items(replies)
    got_items = {r["guid"]: {k: r[k] for k in r.asDict() if k != "guid"} for r in A.rss_items(spark, folder).collect()}
    assert got_items == items
    fetches = expected_fetches(replies, items)
    got_fetches = {r["url"]: (r["status"], r["body"], r["source_updated_time"], r["ok"]) for r in A.fetched(spark, folder).collect()}
    assert got_fetches == fetches
    alerts = expected_alerts(fetches)
    got_alerts = {}
    for r in A.cap_alerts(spark, folder).collect():
        d = r.asDict()
        ident = d.pop("identifier")
        d["parameters"] = None if d["parameters"] is None else dict(d["parameters"])
        got_alerts[ident] = d
    assert set(got_alerts) == set(alerts)
    for k in alerts:
        assert got_alerts[k] == alerts[k], k
