"""Raw rows to typed events: a declarative mapping spec and the shared finishing steps.

A spec names, per event kind, the mandatory id fields, where description and
times come from, the constant type, subtype and source, the asset references
and the metadata rules.  Several kinds can be mapped in one pass over one
input: each output column becomes a ``CASE`` over the kind, so a payload with
nested children is parsed and exploded once for all of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import dates as D
from millrace.functions import metadata as M
from millrace.functions import variant as V
from millrace.operators import linking, validate
from millrace.sources import raw as R

EVENT_SCHEMA = (
    "external_id string, description string, start_time bigint, end_time bigint, type string, "
    "subtype string, source string, metadata map<string,string>, asset_ids array<bigint>"
)
EVENT_COLUMNS = [c.split()[0] for c in EVENT_SCHEMA.split(", ")]
EVENT_SCHEMA_WITH_DATASET = EVENT_SCHEMA + ", data_set_id bigint"
QUARANTINE_SCHEMA = "table_name string, row_key string, kind string, position int, reason string"


@dataclass(frozen=True)
class EventSpec:
    """How one kind of node maps to an event."""

    kind: str
    prefix: str
    id_fields: tuple[str, ...]
    type: str
    subtype: str
    source: str
    description_field: str | None = None
    start_field: str | None = None
    end_field: str | None = None
    times: str = "odata"  # 'odata' text dates or 'number' epoch values
    present_fields: tuple[str, ...] = ()
    text_id_fields: tuple[str, ...] = ()  # id parts of any type, rendered as text
    mandatory_strings: tuple[str, ...] = ()  # mandatory fields that are not id parts
    ref_fields: tuple[str, ...] = ()
    extra_refs: Callable[[Column], Column] | None = None
    distinct_links: bool = False
    drop_prefixes: tuple[str, ...] = ("to_",)
    drop_names: tuple[str, ...] = ("__metadata",)
    dates_in_metadata: bool = True
    source_table_key: bool = True
    run_time_key: bool = True
    lineage: bool = False
    extra_metadata: Callable[[Column], dict[str, Column]] | None = None
    id_sep: str = ":"


def external_id(prefix: str, *parts: Column, sep: str = ":") -> Column:
    """``prefix`` plus the parts joined by ``sep``; NULL when any part is NULL."""
    pieces: list[Column] = [F.lit(prefix)]
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(part)
    return F.concat(*pieces)


def _time(node: Column, name: str | None, how: str) -> Column:
    if name is None:
        return F.lit(None).cast("bigint")
    x = V.field(node, name)
    return V.as_long_truncated(x) if how == "number" else D.odata_epoch_ms(V.as_string(x))


def _columns(spec: EventSpec, node: Column, run_time_iso: Column | None) -> dict[str, Column]:
    parts = [V.as_string(V.field(node, f)) for f in spec.id_fields]
    parts += [V.stringify(V.field(node, f)) for f in spec.text_id_fields]
    ext = external_id(spec.prefix, *parts, sep=spec.id_sep)
    error = validate.first_error(node, spec.id_fields + spec.mandatory_strings, spec.present_fields + spec.text_id_fields)
    meta = M.pack(node, spec.drop_prefixes, spec.drop_names)
    if spec.dates_in_metadata:
        meta = D.normalize_dates(meta)
    entries: dict[str, Column] = {}
    if spec.source_table_key:
        entries["sourceTableRaw"] = F.col("table_name")
    if spec.run_time_key and run_time_iso is not None:
        entries["pipelineLastUpdatedTime"] = run_time_iso
    if spec.extra_metadata is not None:
        entries.update(spec.extra_metadata(node))
    if spec.lineage:
        entries.update(M.lineage(F.col("db_name"), F.col("table_name"), F.col("row_key"), F.col("last_updated_time")))
    if entries:
        meta = M.overlay(meta, entries)
    refs = F.array(*[V.as_string(V.field(node, f)) for f in spec.ref_fields]) if spec.ref_fields else F.array().cast(
        "array<string>"
    )
    if spec.extra_refs is not None:
        refs = F.concat(refs, F.coalesce(spec.extra_refs(node), F.array().cast("array<string>")))
    desc = V.as_string(V.field(node, spec.description_field)) if spec.description_field else F.lit(None).cast("string")
    return {
        "error": error,
        "external_id": ext,
        "description": desc,
        "start_time": _time(node, spec.start_field, spec.times),
        "end_time": _time(node, spec.end_field, spec.times),
        "type": F.lit(spec.type),
        "subtype": F.lit(spec.subtype),
        "source": F.lit(spec.source),
        "metadata": meta,
        "refs": refs,
        "distinct_links": F.lit(spec.distinct_links),
    }


def map_nodes(nodes: DataFrame, specs: list[EventSpec], run_time_ms: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Maps tagged nodes (``kind``, ``position``, ``node`` plus raw row columns) to staged events.

    The result keeps ``table_name, row_key, kind, position, last_updated_time``,
    the columns of ``keep`` and an ``error`` column: NULL for valid nodes, else the first failing
    mandatory field and why.
    """
    run_time_iso = D.iso_utc_text(F.lit(run_time_ms)) if run_time_ms is not None else None
    per_kind = {s.kind: _columns(s, F.col("node"), run_time_iso) for s in specs}
    names = list(next(iter(per_kind.values())))
    out = []
    for name in names:
        if len(specs) == 1:
            expr = per_kind[specs[0].kind][name]
        else:
            expr = None
            for kind, cols in per_kind.items():
                cond = F.col("kind") == F.lit(kind)
                expr = F.when(cond, cols[name]) if expr is None else expr.when(cond, cols[name])
        out.append(expr.alias(name))
    return nodes.select("table_name", "row_key", "kind", "position", "last_updated_time", *keep, *out)


def quarantined(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("error").isNotNull()).select(
        "table_name", "row_key", "kind", F.col("position").cast("int").alias("position"), F.col("error").alias("reason")
    )


def newest_per_external_id(staged: DataFrame) -> DataFrame:
    """Valid staged events reduced to one per external id: the newest source row wins.

    Ties go to the larger row key, then the later position in its array.
    """
    valid = staged.filter(F.col("error").isNull())
    carried = [c for c in valid.columns if c not in ("external_id", "error")]
    best = F.max_by(F.struct(*[F.col(c) for c in carried]), F.struct("last_updated_time", "row_key", "position"))
    return valid.groupBy("external_id").agg(best.alias("e")).select("external_id", *[F.col(f"e.{c}").alias(c) for c in carried])


def link_and_finish(events: DataFrame, lookup: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``asset_ids`` from each event's references and selects the event columns."""
    linked = linking.link_many(events, "external_id", "refs", lookup, distinct="distinct_links")
    return linked.select(*EVENT_COLUMNS, *extra)


def linked_events(staged: DataFrame, lookup: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``external_id``, the columns of ``keep`` and ``asset_ids`` of each event, for reports.

    Columns left out, such as metadata maps, are neither built nor shuffled.
    """
    needed = ("external_id", "row_key", "position", "last_updated_time", "error", "refs", "distinct_links")
    newest = newest_per_external_id(staged.select(*needed, *keep))
    linked = linking.link_many(newest, "external_id", "refs", lookup, distinct="distinct_links")
    return linked.select("external_id", *keep, "asset_ids")


def raw_to_events(
    raw: DataFrame, spec: EventSpec, lookup: DataFrame, data_set_id: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """The generic mapping of a raw landing table to events: ``(events, quarantine)``.

    Current rows are mapped by ``spec``, reduced to one event per external id
    (newest source row winning) and linked through ``lookup``
    (:func:`millrace.operators.linking.name_lookup`).  A data set id, when
    given, is stamped on every event.
    """
    parsed = R.parsed(R.current_rows(raw))
    nodes = parsed.select(
        "db_name", "table_name", "row_key", "last_updated_time",
        F.lit(spec.kind).alias("kind"), F.lit(0).alias("position"), F.col("v").alias("node"),
    )
    staged = map_nodes(nodes, [spec])
    events = link_and_finish(newest_per_external_id(staged), lookup)
    if data_set_id is not None:
        events = events.withColumn("data_set_id", F.lit(data_set_id).cast("bigint"))
    return events, quarantined(staged)


def upsert_update(target: DataFrame, updates: DataFrame, key: str = "external_id") -> DataFrame:
    """Insert or update by key, keeping fields the update leaves unset.

    Scalars take the update's value unless it is NULL; metadata is the
    target's map overlaid by the update's entries; ``asset_ids`` is the
    update's unless empty.
    """
    t, u = target.alias("t"), updates.alias("u")
    joined = t.join(u, F.col(f"t.{key}") == F.col(f"u.{key}"), "full_outer")
    cols = []
    for name in target.columns:
        tc, uc = F.col(f"t.{name}"), F.col(f"u.{name}")
        if name == key:
            expr = F.coalesce(uc, tc)
        elif name == "metadata":
            expr = F.when(uc.isNull(), tc).when(tc.isNull(), uc).otherwise(
                F.map_concat(F.map_filter(tc, lambda k, _v: ~F.array_contains(F.map_keys(uc), k)), uc)
            )
        elif name == "asset_ids":
            expr = F.when(F.coalesce(F.size(uc), F.lit(0)) > 0, uc).otherwise(F.coalesce(tc, uc))
        else:
            expr = F.coalesce(uc, tc)
        cols.append(expr.alias(name))
    return joined.select(*cols)
