"""The asset forest: locations, equipment and work centers as tree nodes, and its synchronisation.

Functional locations form the plant tree; equipment hangs under its location
or under a synthetic root for unassigned equipment; work centers hang under
their own synthetic root.  The hourly job compares the desired forest with the
stored assets and writes inserts, updates and deletes, rejecting nodes that no
root reaches (unknown parents, cycles and everything below them).
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import catalog, tables
from millrace.functions import dates as D
from millrace.functions import metadata as M
from millrace.functions import variant as V
from millrace.operators import hierarchy as H
from millrace.operators import linking, validate
from millrace.plans import events as E
from millrace.plans import maintenance as MT
from millrace.session import checkpoint_root, new_warehouse
from millrace.sources import raw as R

UNASSIGNED_ROOT = "synthetic:unassignedEquipmentRoot"
WORKCENTER_ROOT = "synthetic:workCenterRoot"
ASSET_SCHEMA = (
    "external_id string, parent_external_id string, name string, description string, source string, "
    "labels array<string>, metadata map<string,string>"
)
STORE_SCHEMA = (
    "id bigint, external_id string, parent_external_id string, name string, description string, source string, "
    "labels array<string>, metadata map<string,string>, data_set_id bigint, last_updated_time bigint"
)
# The two synthetic roots: external id, name, description.
SYNTHETIC_ROOTS = [
    (UNASSIGNED_ROOT, "Unassigned equipment", "Synthetic root node for unassigned equipment."),
    (WORKCENTER_ROOT, "Work centers", "Synthetic root node for work centers."),
]


@dataclass(frozen=True)
class AssetSpec:
    kind: str
    table: str
    prefix: str
    id_field: str
    name_field: str
    description_field: str
    mandatory: tuple[str, ...]
    source: str
    label: str
    parent_field: str | None = None
    fallback_parent: str | None = None


SPECS = {
    "location": AssetSpec(
        "location", "raw_locations", "sap.floc:", "Functionallocation", "Functionallocation", "Functionallocation",
        ("Functionallocation",), "SAP.Floc", "label:functional-location", "Superiorfunctionallocation", None,
    ),
    "equipment": AssetSpec(
        "equipment", "raw_equipment", "sap.eq:", "Equipment", "Equipment", "Equipment",
        ("Equipment",), "SAP.Equipment", "label:equipment", "Parentreference", UNASSIGNED_ROOT,
    ),
    "workcenter": AssetSpec(
        "workcenter", "raw_workcenters", "sap.workcenter:", "WorkCenterInternalID", "WorkCenter", "WorkCenterDesc",
        ("WorkCenterInternalID", "WorkCenter", "WorkCenterDesc"), "SAP.WorkCenter", "label:work-center",
        None, WORKCENTER_ROOT,
    ),
}


def parent_id(v, field: str | None, fallback: str | None):
    """``sap.floc:`` + the parent field when it is a string with a non-space character, else the fallback."""
    if field is None:
        return F.lit(fallback).cast("string")
    text = V.as_string(V.field(v, field))
    usable = F.coalesce(text.rlike(r"\S"), F.lit(False))
    return F.when(usable, F.concat(F.lit("sap.floc:"), text)).otherwise(F.lit(fallback).cast("string"))


def map_assets(current: DataFrame, spec: AssetSpec, label_registered: bool) -> DataFrame:
    """Current raw rows of one kind to asset nodes, with an ``error`` column for quarantine."""
    v = F.col("v")
    parsed = R.parsed(current)
    meta = M.overlay(D.normalize_dates(M.pack(v, ("to_",), ("__metadata",))), {"sourceTableRaw": F.col("table_name")})
    labels = F.array(F.lit(spec.label)) if label_registered else F.array().cast("array<string>")
    return parsed.select(
        "table_name",
        "row_key",
        validate.first_error(v, spec.mandatory).alias("error"),
        F.concat(F.lit(spec.prefix), V.as_string(V.field(v, spec.id_field))).alias("external_id"),
        parent_id(v, spec.parent_field, spec.fallback_parent).alias("parent_external_id"),
        V.as_string(V.field(v, spec.name_field)).alias("name"),
        V.as_string(V.field(v, spec.description_field)).alias("description"),
        F.lit(spec.source).alias("source"),
        labels.alias("labels"),
        meta.alias("metadata"),
    )


def kind_assets(spark: SparkSession, root: str, kind: str, landed_before: datetime | None = None) -> DataFrame:
    """Valid asset nodes of one kind (with ``error``/row columns kept for quarantine).

    With ``landed_before``, they are as the raw rows that had landed by then tell.
    """
    spec = SPECS[kind]
    registered = linking.registered_label(catalog.table(spark, root, "asset_labels"), spec.label)
    raw = catalog.table(spark, root, spec.table)
    if landed_before is not None:
        raw = raw.filter(F.col("landed_at") < F.lit(landed_before))
    return map_assets(R.current_rows(raw), spec, registered)


def _valid(mapped: DataFrame) -> DataFrame:
    return mapped.filter(F.col("error").isNull()).select(*[c.split()[0] for c in ASSET_SCHEMA.split(", ")])


def _asset_job_for(kind: str):
    def job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
        warehouse = warehouse or new_warehouse(spark, f"{kind}-assets")
        staged = tables.land(kind_assets(spark, root, kind), f"{warehouse}/staging", kind)
        tables.add_run(
            staged.filter(F.col("error").isNotNull()).select("table_name", "row_key", F.col("error").alias("reason")),
            f"{warehouse}/quarantine",
        )
        return _valid(staged)

    job.__name__ = f"{kind}_assets_job"
    label = {"location": "functional-location", "workcenter": "work-center"}.get(kind, kind)
    job.__doc__ = f"Current {label} rows as asset nodes; rows failing mandatory fields are quarantined."
    return job


location_assets_job = _asset_job_for("location")
equipment_assets_job = _asset_job_for("equipment")
workcenter_assets_job = _asset_job_for("workcenter")


def synthetic_roots(spark: SparkSession) -> DataFrame:
    rows = [(x, None, n, d, "assetPipeline", [], {}) for x, n, d in SYNTHETIC_ROOTS]
    return spark.createDataFrame(rows, ASSET_SCHEMA)


def desired_forest(spark: SparkSession, root: str, warehouse: str | None = None, landed_before: datetime | None = None) -> DataFrame:
    """All three kinds plus the synthetic roots; assets whose external id repeats are quarantined, all of them."""
    warehouse = warehouse or new_warehouse(spark, "asset-forest")
    kinds = [_valid(kind_assets(spark, root, k, landed_before)) for k in SPECS]
    staged = tables.land(reduce(DataFrame.unionByName, kinds), f"{warehouse}/staging", "forest")
    repeated = staged.groupBy("external_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    doubtful = staged.join(repeated.select("external_id"), "external_id", "left_semi")
    tables.add_run(doubtful.withColumn("reason", F.lit("repeated external id")), f"{warehouse}/forest_quarantine")
    unique = staged.join(repeated.select("external_id"), "external_id", "left_anti")
    return unique.select(*[c.split()[0] for c in ASSET_SCHEMA.split(", ")]).unionByName(synthetic_roots(spark))


def desired_asset_forest_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The full desired forest: locations, equipment, work centers and two synthetic roots."""
    return desired_forest(spark, root, warehouse)


def resolve_parent_job(spark: SparkSession, root: str) -> DataFrame:
    """Parent external id of each current location and equipment row, with the fallback for blanks."""
    parts = []
    for kind in ("location", "equipment"):
        spec = SPECS[kind]
        cur = R.parsed(R.current_rows(catalog.table(spark, root, spec.table)))
        parts.append(
            cur.select(
                F.lit(kind).alias("kind"),
                "row_key",
                parent_id(F.col("v"), spec.parent_field, spec.fallback_parent).alias("parent_external_id"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def asset_tree_paths_job(spark: SparkSession, root: str) -> DataFrame:
    """Root, depth and status of every stored asset."""
    return H.tree_paths(catalog.table(spark, root, "asset_store"))


def _kept_forest(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The desired forest, checkpointed in the shared folder."""
    checkpoint_root(spark)
    return desired_forest(spark, root, warehouse).checkpoint(eager=True)


def _forest_nodes(forest: DataFrame) -> DataFrame:
    return forest.select(F.col("external_id").alias("node"), F.col("parent_external_id").alias("parent"), "name")


def hierarchy_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Desired nodes a sync must reject, with the reason and the ancestor at fault."""
    forest = _kept_forest(spark, root)
    nodes = _forest_nodes(forest)
    return H.rejects(nodes, H.walk(nodes, paths=False))


def equipment_location_paths_job(spark: SparkSession, root: str) -> DataFrame:
    """Each equipment's chain of ancestors from the root down, or not ok on unknown parents and cycles."""
    forest = _kept_forest(spark, root)
    walked = H.walk(_forest_nodes(forest), label="name")
    ok = F.col("status") == "ok"
    return walked.filter(F.col("node").startswith("sap.eq:")).select(
        F.col("node").alias("external_id"),
        F.when(ok, F.array_join("names", " / ")).alias("path"),
        F.when(ok, F.size("names")).cast("int").alias("depth"),
        ok.alias("ok"),
    )


def asset_hierarchy_sync(spark: SparkSession, root: str, warehouse: str) -> dict[str, DataFrame]:
    """Plan the sync, apply it to the asset table, report rejects and counts per action."""
    table = tables.KeyedTable(spark, f"{warehouse}/assets", STORE_SCHEMA)
    if table.last_run() == 0:
        table.upsert(catalog.table(spark, root, "asset_store"))
    stored = table.read()
    forest = _kept_forest(spark, root, warehouse)
    nodes = _forest_nodes(forest)
    walked = H.walk(nodes, paths=False)
    plan = H.sync_plan(forest, stored, walked)
    plan = tables.add_run(plan, f"{warehouse}/sync_plans")
    table.change(H.changed_assets(stored, plan, int(time.time() * 1000)))
    tables.add_run(H.rejects(nodes, walked), f"{warehouse}/sync_rejects")
    tables.add_run(plan.groupBy("action").count(), f"{warehouse}/sync_counts")
    return {"plan": plan, "assets": table.read()}


def asset_hierarchy_sync_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The action per asset of one synchronisation run (applied to the warehouse asset table)."""
    return asset_hierarchy_sync(spark, root, warehouse or new_warehouse(spark, "asset-sync"))["plan"]


# The last synchronisation before the one that asset_hierarchy_delta_job stands for.
LAST_RUN = datetime(2026, 6, 1, tzinfo=timezone.utc)


def asset_hierarchy_delta(spark: SparkSession, root: str, warehouse: str, last_run: datetime = LAST_RUN) -> dict[str, DataFrame]:
    """Bring an asset table that was in step at ``last_run`` up to date, writing only the assets that changed since."""
    old = tables.land(desired_forest(spark, root, f"{warehouse}/old", last_run), f"{warehouse}/staging", "old")
    new = tables.land(desired_forest(spark, root, f"{warehouse}/new"), f"{warehouse}/staging", "new")
    table = tables.KeyedTable(spark, f"{warehouse}/assets", STORE_SCHEMA)
    if table.last_run() == 0:
        everything = H.reachable(old).withColumn("action", F.lit("insert"))
        table.upsert(H.apply_sync(table.read(), everything, int(last_run.timestamp() * 1000)))
    changes = tables.land(H.forest_changes(old, new), f"{warehouse}/staging", "changes")
    return {"changes": changes, "assets": table.change(H.changed_assets(table.read(), changes, int(time.time() * 1000)))}


def asset_hierarchy_delta_job(spark: SparkSession, root: str, warehouse: str | None = None, last_run: datetime = LAST_RUN) -> DataFrame:
    """The assets to insert, update or delete since the last run, subtrees that lost or regained their root included."""
    return asset_hierarchy_delta(spark, root, warehouse or new_warehouse(spark, "asset-delta"), last_run)["changes"]


def subtree_work_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Work orders per stored asset, directly and including all descendants."""
    assets = catalog.table(spark, root, "asset_store")
    nodes = assets.filter(F.col("external_id").isNotNull()).select(
        F.col("external_id").alias("node"), F.col("parent_external_id").alias("parent"), "id"
    )
    walked = H.walk(nodes.select("node", "parent")).filter(F.col("status") == "ok")
    ok_nodes = walked.join(nodes.select("node", "id"), "node")
    staged = MT.stage_workorders(catalog.table(spark, root, "raw_workorders"), ("workorder",))
    linked = E.linked_events(staged, linking.name_lookup(assets))
    orders = linked.select("external_id", F.explode("asset_ids").alias("id")).distinct()
    direct = orders.join(ok_nodes.select("node", "id"), "id")
    chains = direct.join(ok_nodes.select("node", "ancestors"), "node").select(
        "external_id", F.explode(F.array_union(F.array("node"), "ancestors")).alias("anc")
    ).distinct()
    direct_counts = direct.groupBy("node").agg(F.count_distinct("external_id").alias("direct_orders"))
    subtree_counts = chains.groupBy(F.col("anc").alias("node")).agg(F.count(F.lit(1)).alias("subtree_orders"))
    return (
        ok_nodes.select("node")
        .join(direct_counts, "node", "left")
        .join(subtree_counts, "node", "left")
        .select(
            F.col("node").alias("external_id"),
            F.coalesce("direct_orders", F.lit(0)).cast("bigint").alias("direct_orders"),
            F.coalesce("subtree_orders", F.lit(0)).cast("bigint").alias("subtree_orders"),
        )
    )


# DuckDB statement stating what resolve_parent returns, over tables registered as views by name.
def _parent_sql(kind: str, table: str, field: str, fallback: str | None) -> str:
    value = f"json_extract_string(columns, '$.{field}')"
    usable = f"json_type(columns, '$.{field}') = 'VARCHAR' AND regexp_matches({value}, '[^ \\t\\n\\r\\f\\v]')"
    other = f"'{fallback}'" if fallback else "NULL"
    return f"""SELECT '{kind}' AS kind, row_key, CASE WHEN {usable} THEN 'sap.floc:' || {value} ELSE {other} END AS parent_external_id
FROM {R.current_rows_sql(table)}"""


RESOLVE_PARENT_SQL = (
    _parent_sql("location", "raw_locations", "Superiorfunctionallocation", None)
    + "\nUNION ALL\n"
    + _parent_sql("equipment", "raw_equipment", "Parentreference", UNASSIGNED_ROOT)
)
