"""A log of what changed in the payload of every raw row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace import catalog
from millrace.functions import variant as V
from millrace.operators.periods import BLOCK_MS

ROW = ["table_name", "row_key"]


def with_previous(versions: DataFrame) -> DataFrame:
    """``versions`` that have one before them, with its payload as ``before``.

    One row may have a large share of all versions.  So versions are lined up
    within blocks of time, and a block's first version gets the last one of
    the block before, of which only the numbers are lined up per row.
    """
    blocks = versions.withColumn("block", F.floor(F.col("last_updated_time") / BLOCK_MS))
    within = Window.partitionBy(*ROW, "block").orderBy("last_updated_time")
    lined = blocks.withColumns({"before": F.lag("columns").over(within), "first": F.row_number().over(within) == 1})
    last = blocks.groupBy(*ROW, "block").agg(F.max("last_updated_time").alias("last_updated_time"))
    following = last.withColumn("next", F.lead("block").over(Window.partitionBy(*ROW).orderBy("block"))).filter("next is not null")
    ends = blocks.join(following, [*ROW, "block", "last_updated_time"]).select(*ROW, F.col("next").alias("block"), F.col("columns").alias("before"))
    firsts = lined.filter("first").drop("before").join(ends, [*ROW, "block"])
    return lined.filter("not first").unionByName(firsts).select(*ROW, "last_updated_time", "columns", "before")


def _fields(payload: str) -> Column:
    """Field names with value and JSON kind as text; a payload that is no object has no fields."""
    # As text alone, null and "" or 1 and "1" would be the same.
    kind = lambda v: F.when(v.isNull() | V.is_null(v), "null").when(V.is_string(v), "string").otherwise("other")
    described = F.transform_values(V.as_object_map(V.parse(payload)), lambda _k, v: F.struct(kind(v).alias("kind"), F.coalesce(V.stringify(v), F.lit("")).alias("text")))
    return F.coalesce(described, F.expr("map()").cast("map<string,struct<kind:string,text:string>>"))


def field_changes(raw: DataFrame) -> DataFrame:
    """Per row, version and top-level field that differs from the version before: the kind of change, old and new value.

    Versions follow one another by update time, whenever they landed; exact
    repeats count once.  Values are compared as JSON, so neither the order of
    fields nor the way a number is written makes a change.
    """
    versions = raw.select(*ROW, "last_updated_time", "columns").dropDuplicates([*ROW, "last_updated_time"])
    # Versions of equal text are done with before any of it is parsed.
    pairs = with_previous(versions).filter(~F.col("columns").eqNullSafe(F.col("before")))
    both = pairs.select(*ROW, F.col("last_updated_time").alias("changed_at"), _fields("before").alias("old"), _fields("columns").alias("new"))
    names = F.array_union(F.map_keys("old"), F.map_keys("new"))
    each = both.withColumn("field", F.explode(names)).withColumns({"o": F.try_element_at("old", "field"), "n": F.try_element_at("new", "field")})
    change = F.when(F.col("o").isNull(), "added").when(F.col("n").isNull(), "removed").otherwise("changed")
    return each.filter(~F.col("o").eqNullSafe(F.col("n"))).select(
        *ROW, "changed_at", "field", change.alias("change"), F.col("o.text").alias("old_value"), F.col("n.text").alias("new_value")
    )


def raw_field_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Every field change in all raw tables, for audits and loads that only follow changes."""
    return field_changes(reduce(DataFrame.unionByName, [catalog.table(spark, root, name) for name in catalog.RAW_TABLES]))
