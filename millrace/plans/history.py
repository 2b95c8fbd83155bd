"""Plant structure and planned maintenance over time, and what the schemaless raw tables hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import catalog
from millrace.functions import dates as D
from millrace.functions import variant as V
from millrace.operators import linking
from millrace.operators import periods as P
from millrace.plans import events as E
from millrace.plans import maintenance as MT
from millrace.sources import raw as R

HOUR_MS = 3_600_000
# Distinct-count sketches of 2^14 registers are off by less than 1 % as a rule, and can be merged.
SKETCH_SIZE = 14


def location_parent_history(raw: DataFrame) -> DataFrame:
    """Periods in which a functional location kept its parent: ``row_key, valid_from, valid_to, parent, versions``.

    All landed versions count, whenever they arrived; exact repeats count once.
    A blank parent or one that is no string is NULL.
    """
    text = V.as_string(V.field(V.parse("columns"), "Superiorfunctionallocation"))
    versions = raw.select("row_key", "last_updated_time", F.when(text.rlike(r"\S"), text).alias("parent"))
    # Repeats go before anything is sorted; they are equal, so any of them will do.
    versions = versions.groupBy("row_key", "last_updated_time").agg(F.max("parent").alias("parent"))
    return P.value_periods(versions, "row_key", "last_updated_time", "parent")


def location_parent_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The history of every functional location's parent, to see the plant's structure on any past day."""
    return location_parent_history(catalog.table(spark, root, "raw_locations"))


def work_coverage(orders: DataFrame) -> DataFrame:
    """How much of each month every asset is under planned maintenance, overlapping orders counted once.

    ``orders`` has ``external_id, start_time, end_time, asset_ids``; an order
    without both times, or that ends before it begins, covers nothing.
    """
    timed = orders.filter("end_time > start_time").select("external_id", "start_time", "end_time", F.explode(F.array_distinct("asset_ids")).alias("asset_id"))
    spans = P.split_by_month(timed)
    keys = ["asset_id", "month"]
    counts = spans.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"))
    first, after = P.month_start_ms(F.col("month")), P.month_start_ms(F.col("month") + 1)
    return counts.join(P.covered_ms(spans, keys), keys).select(
        "asset_id",
        D.utc_month_text(first).alias("month"),
        "orders",
        (F.col("covered_ms") / HOUR_MS).alias("busy_hours"),
        (F.col("covered_ms") / (after - first)).alias("busy_share"),
    )


def asset_work_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Busy hours per asset and month from current work orders."""
    staged = MT.stage_workorders(catalog.table(spark, root, "raw_workorders"), ("workorder",))
    lookup = linking.name_lookup(catalog.table(spark, root, "asset_store"))
    return work_coverage(E.linked_events(staged, lookup, keep=("start_time", "end_time")))


def field_profile(current: DataFrame) -> DataFrame:
    """Per table and top-level payload field of ``current`` rows: how often it is there, with which JSON types.

    Fields are told apart by their exact names.  ``distinct_strings`` is an
    estimate from a sketch; everything else is counted.  A payload that is no
    JSON object has no fields, but its row counts as one that misses them.
    """
    value, text = F.col("value"), F.col("text")
    fields = current.select("table_name", F.explode(V.as_object_map(V.parse("columns"))).alias("field", "value"))
    # Only scalars reach the last test, which would walk through everything a nested value holds.
    kind = F.when(V.is_null(value) | value.isNull(), "null").when(V.is_object(value), "object").when(V.is_array(value), "array")
    typed = fields.withColumn("kind", kind.otherwise(F.when(V.is_string(value), "string").when(V.is_number(value), "number").otherwise("boolean")))
    typed = typed.withColumn("text", F.when(F.col("kind") == "string", F.try_variant_get(value, "$", "string"))).drop("value")
    kinds = {"nulls": "null", "strings": "string", "numbers": "number", "booleans": "boolean", "objects": "object", "arrays": "array"}
    profile = typed.groupBy("table_name", "field").agg(
        F.count(F.lit(1)).alias("present"),
        *[F.count_if(F.col("kind") == name).alias(column) for column, name in kinds.items()],
        F.count_if(F.trim(text) == "").alias("blank"),
        F.max(F.length(text)).cast("bigint").alias("max_length"),
        F.hll_sketch_agg(text, SKETCH_SIZE).alias("sketch"),
    )
    rows = current.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    return profile.join(rows, "table_name").select(
        "table_name",
        "field",
        "present",
        (F.col("rows") - F.col("present")).alias("missing"),
        *kinds,
        "blank",
        "max_length",
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("bigint").alias("distinct_strings"),
    )


def raw_field_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """A profile of every payload field in the current rows of all raw tables."""
    current = [R.current_rows(catalog.table(spark, root, name)) for name in catalog.RAW_TABLES]
    return field_profile(reduce(DataFrame.unionByName, current))
