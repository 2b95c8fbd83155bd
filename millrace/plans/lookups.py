"""Asset lookups and links: targets, repeated names, references and their misses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import catalog
from millrace.functions import paths as P
from millrace.functions import variant as V
from millrace.operators import linking
from millrace.sources import raw as R

CONFIGURED_DATA_SETS = ["ds:maintenance", "ds:diagrams", "ds:assets", "ds:logbook", "ds:alerts", "ds:missing"]


def _assets(spark: SparkSession, root: str) -> DataFrame:
    return catalog.table(spark, root, "asset_store")


def filter_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored assets that are valid link targets (functional locations and equipment)."""
    return linking.filter_labels(_assets(spark, root)).select("id", "name", "last_updated_time")


def latest_per_key_job(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored asset per exact name, with the number of rows sharing it."""
    assets = _assets(spark, root).select("name", "id", "external_id", "last_updated_time")
    return linking.latest_per_key(assets).select("name", "id", "external_id", "last_updated_time", "copies")


def duplicate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Names shared by two or more link targets, which make name links ambiguous."""
    return linking.duplicate_keys(linking.filter_labels(_assets(spark, root)))


def link_asset_job(spark: SparkSession, root: str) -> DataFrame:
    """Each current notification with its technical object reference and the asset it names."""
    cur = R.parsed(R.current_rows(catalog.table(spark, root, "raw_notifications")))
    refs = cur.select("row_key", V.as_string(V.field(F.col("v"), "TechnicalObjectLabel")).alias("reference"))
    return linking.link_one(refs, F.col("reference"), linking.name_lookup(_assets(spark, root))).select(
        "row_key", "reference", "asset_id"
    )


def workorder_references(v) -> F.Column:
    """Header reference plus the functional locations of object items and operations."""
    header = F.array(V.as_string(V.field(v, "TechnicalObjectLabel")))
    empty = F.array().cast("array<string>")
    objects = F.coalesce(P.path_values(v, "to_WorkOrderObjects", "FunctionalLocation"), empty)
    operations = F.coalesce(P.path_values(v, "to_MaintOrderOperation", "FunctionalLocation"), empty)
    return F.filter(F.concat(header, objects, operations), lambda s: s.isNotNull())


def link_assets_job(spark: SparkSession, root: str) -> DataFrame:
    """Every asset a current work order references through its header, items and operations."""
    cur = R.parsed(R.current_rows(catalog.table(spark, root, "raw_workorders")))
    refs = cur.select("row_key", workorder_references(F.col("v")).alias("refs"))
    linked = linking.link_many(refs, "row_key", "refs", linking.name_lookup(_assets(spark, root)), distinct=True)
    return linked.select(
        "row_key", F.size(F.array_distinct("refs")).cast("int").alias("references"), "asset_ids"
    )


def attach_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """Each stored asset's labels restricted to those registered."""
    return linking.attach_labels(_assets(spark, root), catalog.table(spark, root, "asset_labels"))


def resolve_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """Configured data set external ids with their match count and id (only for one match)."""
    return linking.resolve_dataset(catalog.table(spark, root, "data_sets"), CONFIGURED_DATA_SETS)


def translate_ids(current_locations: DataFrame) -> DataFrame:
    """Maintenance object internal id to functional location label; smallest label on conflicts."""
    v = F.col("v")
    pairs = current_locations.select(
        V.as_string(V.field(v, "Maintobjectinternalid")).alias("object_id"),
        V.as_string(V.field(v, "Functionallocation")).alias("location"),
    ).filter((F.length("object_id") > 0) & (F.length("location") > 0))
    return pairs.groupBy("object_id").agg(
        F.min("location").alias("location"), F.count_distinct("location").cast("int").alias("candidates")
    )


def translate_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Object id to location label from current functional-location rows."""
    return translate_ids(R.parsed(R.current_rows(catalog.table(spark, root, "raw_locations"))))


def near_name(ref) -> F.Column:
    """A reference as it was probably meant: trimmed, upper case, all-digit text padded to 18 digits."""
    trimmed = F.upper(F.regexp_replace(ref, r"^\s+|\s+$", ""))
    return F.when(trimmed.rlike(r"^[0-9]+$") & (F.length(trimmed) < 18), F.lpad(trimmed, 18, "0")).otherwise(trimmed)


def unlinked_references(refs: DataFrame, assets: DataFrame) -> DataFrame:
    """``(source, reference)`` pairs that link nowhere, with a unique near match when one exists."""
    lookup = linking.name_lookup(assets)
    counted = refs.groupBy("source", "reference").agg(F.count(F.lit(1)).alias("occurrences"))
    missing = counted.join(lookup, counted["reference"] == lookup["link_name"], "left_anti")
    targets = linking.filter_labels(assets).groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("near_id")
    )
    unique = targets.filter(F.col("n") == 1).select(F.col("name").alias("near"), "near_id")
    keyed = missing.withColumn("near", near_name(F.col("reference")))
    return keyed.join(unique, "near", "left").select(
        "source", "reference", "occurrences", F.col("near_id").alias("near_match")
    )


def unlinked_references_job(spark: SparkSession, root: str) -> DataFrame:
    """Asset references in notifications, work-order headers and log entries that match no asset."""
    inputs = (
        ("notification", "raw_notifications", "TechnicalObjectLabel"),
        ("workorder", "raw_workorders", "TechnicalObjectLabel"),
        ("logbook", "raw_logbook", "AssetRef"),
    )
    parts = []
    for source, table, fld in inputs:
        cur = R.parsed(R.current_rows(catalog.table(spark, root, table)))
        parts.append(
            cur.select(F.lit(source).alias("source"), V.as_string(V.field(F.col("v"), fld)).alias("reference")).filter(
                F.col("reference").isNotNull()
            )
        )
    return unlinked_references(reduce(DataFrame.unionByName, parts), _assets(spark, root))


# DuckDB statements stating what the queries above return, over tables registered as views by name.
FILTER_LABELS_SQL = """
SELECT id, name, last_updated_time FROM asset_store
WHERE coalesce(list_has_any(labels, ['label:functional-location', 'label:equipment']), false)
"""

LATEST_PER_KEY_SQL = """
SELECT name, id, external_id, last_updated_time, copies FROM (
  SELECT name, id, external_id, last_updated_time,
         count(*) OVER (PARTITION BY name) AS copies,
         row_number() OVER (PARTITION BY name ORDER BY last_updated_time DESC, id DESC) AS rn
  FROM asset_store WHERE name IS NOT NULL
) WHERE rn = 1
"""

DUPLICATE_KEYS_SQL = """
SELECT name, count(*) AS copies, list_sort(list(id)) AS ids FROM asset_store
WHERE coalesce(list_has_any(labels, ['label:functional-location', 'label:equipment']), false) AND name IS NOT NULL
GROUP BY name HAVING count(*) > 1
"""

RESOLVE_DATASET_SQL = "WITH wanted(external_id) AS (VALUES " + ", ".join(f"('{x}')" for x in CONFIGURED_DATA_SETS) + """)
SELECT w.external_id, count(d.id) AS matches, CASE WHEN count(d.id) = 1 THEN min(d.id) END AS id
FROM wanted w LEFT JOIN data_sets d ON d.external_id = w.external_id
GROUP BY w.external_id
"""

_TARGETS_SQL = """(SELECT name AS link_name, id AS asset_id FROM (
  SELECT name, id, row_number() OVER (PARTITION BY name ORDER BY last_updated_time DESC, id DESC) AS rn
  FROM asset_store
  WHERE coalesce(list_has_any(labels, ['label:functional-location', 'label:equipment']), false) AND name IS NOT NULL
) WHERE rn = 1)"""


_current_sql = R.current_rows_sql  # shared DuckDB subquery for current rows


def _string_field_sql(field: str) -> str:
    return f"CASE WHEN json_type(columns, '$.{field}') = 'VARCHAR' THEN json_extract_string(columns, '$.{field}') END"


LINK_ASSET_SQL = f"""
SELECT c.row_key, c.reference, t.asset_id FROM (
  SELECT row_key, {_string_field_sql("TechnicalObjectLabel")} AS reference FROM {_current_sql("raw_notifications")}
) c LEFT JOIN {_TARGETS_SQL} t ON t.link_name = c.reference
"""

TRANSLATE_IDS_SQL = f"""
SELECT object_id, min(location) AS location, count(DISTINCT location)::INT AS candidates FROM (
  SELECT {_string_field_sql("Maintobjectinternalid")} AS object_id, {_string_field_sql("Functionallocation")} AS location
  FROM {_current_sql("raw_locations")}
) WHERE length(object_id) > 0 AND length(location) > 0
GROUP BY object_id
"""
