"""Common Alerting Protocol 1.2 documents to keyed raw alert rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements of a CAP <info> block that become columns, with their column names.
INFO_COLUMNS = {
    "language": "language",
    "category": "category",
    "event": "event",
    "urgency": "urgency",
    "severity": "severity",
    "certainty": "certainty",
    "effective": "effective",
    "onset": "onset",
    "expires": "expires",
    "senderName": "sender_name",
    "headline": "headline",
    "description": "description",
    "instruction": "instruction",
    "web": "web",
    "contact": "contact",
}
CAP_SCHEMA = (
    "identifier string, info array<struct<"
    + ", ".join(f"{k} string" for k in INFO_COLUMNS)
    + ", parameter array<struct<valueName string, value string>>"
    + ", area array<struct<areaDesc string, polygon string>>>>, _corrupt_record string"
)
ALERT_SCHEMA = (
    "identifier string, source_uri string, source_last_updated_time bigint, "
    + ", ".join(f"{c} string" for c in INFO_COLUMNS.values())
    + ", parameters map<string,string>, area_desc string, polygon string"
)
ALERT_COLUMNS = [c.split()[0] for c in ALERT_SCHEMA.split(", ")]
LANGUAGE = "en-GB"
# The start of a document whose root element is <alert>, after any declaration, comments and white space.
ALERT_ROOT = r"^\uFEFF?(?:\s|<\?[^>]*\?>|<!--(?s:.*?)-->|<!DOCTYPE[^>]*>)*+<(?:[\w.-]+:)?alert[\s/>]"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _pick(name: str):
    def pick(b: Column) -> Column:
        return b[name]

    return pick


def _last_set(values: Column) -> Column:
    """The last non-NULL element of an array, NULL when none."""
    kept = F.filter(values, lambda x: x.isNotNull())
    return F.when(F.size(kept) > 0, F.element_at(kept, -1))


def _last_per_name(params: Column) -> Column:
    """``valueName -> value`` with the later parameter winning on repeated names."""
    named = F.filter(params, lambda p: p["valueName"].isNotNull())
    last = F.filter(
        named,
        lambda p, i: ~F.exists(F.slice(named, i + 2, F.size(named)), lambda q: q["valueName"] == p["valueName"]),
    )
    return F.map_from_arrays(
        F.transform(last, lambda p: _trim(p["valueName"])), F.transform(last, lambda p: _trim(p["value"]))
    )


def _document(body: Column) -> Column:
    return F.from_xml(body, CAP_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})


def identifier(body: Column) -> Column:
    """The identifier of an alert document; NULL without one and for other documents."""
    found = F.when(body.rlike(ALERT_ROOT), _trim(_document(body)["identifier"]))
    return F.when(F.length(found) > 0, found)


def cap_alerts(fetched: DataFrame, language: str = LANGUAGE) -> tuple[DataFrame, DataFrame]:
    """``(alerts, quarantine)`` from fetched documents (``url, body, source_updated_time``).

    The info blocks whose language equals ``language`` ignoring case are
    merged, later fields winning; without one only the identifier and the
    two source columns are set.  Documents without an identifier, and those
    whose root element is no alert, are quarantined.  One row per identifier: the newest source time, then the
    larger url, wins.
    """
    parsed = fetched.select(
        F.col("url").alias("source_uri"),
        F.col("source_updated_time").alias("source_last_updated_time"),
        F.coalesce(F.col("body").rlike(ALERT_ROOT), F.lit(False)).alias("is_alert"),
        _document(F.col("body")).alias("x"),
    )
    ident = F.when(F.col("is_alert"), _trim(F.col("x.identifier")))
    quarantine = parsed.filter(ident.isNull() | (F.length(ident) == 0)).select(
        "source_uri", F.when(F.col("is_alert"), "missing identifier").otherwise("not an alert").alias("reason")
    )
    # The matching blocks are selected once; every column below reads that column.
    matched = parsed.filter(ident.isNotNull() & (F.length(ident) > 0)).select(
        ident.alias("identifier"),
        "source_uri",
        "source_last_updated_time",
        F.filter(F.col("x.info"), lambda b: F.lower(b["language"]) == F.lit(language.lower())).alias("blocks"),
    )
    blocks = F.col("blocks")
    has_block = F.coalesce(F.size(blocks) > 0, F.lit(False))
    cols = [
        F.when(has_block, _trim(_last_set(F.transform(blocks, _pick(k))))).alias(c)
        for k, c in INFO_COLUMNS.items()
    ]
    no_params = F.array().cast("array<struct<valueName:string,value:string>>")
    no_areas = F.array().cast("array<struct<areaDesc:string,polygon:string>>")
    params = F.flatten(F.transform(blocks, lambda b: F.coalesce(b["parameter"], no_params)))
    areas = F.flatten(F.transform(blocks, lambda b: F.coalesce(b["area"], no_areas)))
    alerts = matched.select(
        "identifier",
        "source_uri",
        "source_last_updated_time",
        *cols,
        F.when(has_block, _last_per_name(params)).alias("parameters"),
        F.when(has_block, _trim(_last_set(F.transform(areas, lambda a: a["areaDesc"])))).alias("area_desc"),
        F.when(has_block, _trim(_last_set(F.transform(areas, lambda a: a["polygon"])))).alias("polygon"),
    )
    carried = [c for c in ALERT_COLUMNS if c != "identifier"]
    best = F.max_by(F.struct(*carried), F.struct("source_last_updated_time", "source_uri"))
    newest = alerts.groupBy("identifier").agg(best.alias("a")).select("identifier", *[F.col(f"a.{c}").alias(c) for c in carried])
    return newest, quarantine
