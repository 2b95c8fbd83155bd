"""Which drawings show an asset or anything below it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import catalog, tables
from millrace.operators import hierarchy as H
from millrace.operators import linking
from millrace.plans import diagrams as DG
from millrace.session import new_warehouse


def assets_above(assets: DataFrame) -> DataFrame:
    """``asset_id, above``: every asset with the ids of itself and all assets it stands below."""
    parents = assets.filter("external_id is not null").select(F.col("external_id").alias("parent_external_id"), F.col("id").cast("string").alias("parent"))
    nodes = assets.select(F.col("id").cast("string").alias("node"), "parent_external_id").join(parents, "parent_external_id", "left")
    return H.upward_reach(nodes.select("node", "parent")).select(F.col("node").cast("bigint").alias("asset_id"), F.col("reached").cast("array<bigint>").alias("above"))


def drawings_by_asset(named: DataFrame, above: DataFrame, headers: DataFrame) -> DataFrame:
    """Per asset and file: pages that name the asset, pages that name it or one below it, and whether the file is linked to it.

    ``named`` has one row per ``file_id, page, asset_id``.
    """
    shown = named.join(above, "asset_id").select("file_id", "page", F.explode("above").alias("shown"), "asset_id")
    # A page counts once, however many assets below the same one it names.
    pages = shown.groupBy("shown", "file_id", "page").agg(F.max((F.col("shown") == F.col("asset_id")).cast("int")).alias("own"))
    files = pages.groupBy(F.col("shown").alias("asset_id"), "file_id").agg(F.sum("own").alias("own_pages"), F.count(F.lit(1)).alias("pages"))
    known = headers.select(F.col("id").alias("file_id"), F.col("asset_ids").alias("linked_ids"))
    linked = F.coalesce(F.array_contains("linked_ids", F.col("asset_id")), F.lit(False))
    return files.join(known, "file_id", "left").select("asset_id", "file_id", "own_pages", "pages", linked.alias("linked"))


def link_headers(named: DataFrame, headers: DataFrame) -> DataFrame:
    """The headers whose pages name assets they aren't linked to yet, with these added to ``asset_ids``."""
    found = named.groupBy(F.col("file_id").alias("id")).agg(F.sort_array(F.collect_set("asset_id")).alias("named_ids"))
    known = F.coalesce("asset_ids", F.array().cast("array<bigint>"))
    missing = headers.join(found, "id").filter(F.size(F.array_except("named_ids", known)) > 0)
    return missing.withColumn("asset_ids", F.array_union(known, "named_ids")).select(headers.columns)


def drawings_by_asset_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Drawings of every asset; the file headers that gain links are written to the warehouse."""
    warehouse = warehouse or new_warehouse(spark, "drawings")
    assets, headers = catalog.table(spark, root, "asset_store"), catalog.table(spark, root, "file_headers")
    data_set = linking.dataset_id(catalog.table(spark, root, "data_sets"), DG.ASSET_DATA_SET)
    tags = DG.tag_documents(catalog.table(spark, root, "diagram_pages"), DG.name_variants(assets, data_set))
    named = tables.land(tags.select("file_id", "page", "asset_id").distinct(), f"{warehouse}/staging", "named")
    tables.add_run(link_headers(named, headers), f"{warehouse}/linked_headers")
    return drawings_by_asset(named, assets_above(assets), headers)
