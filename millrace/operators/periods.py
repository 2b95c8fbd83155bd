"""Periods of time: runs of equal values in a history, and time covered by overlapping spans.

Both walk the rows of a key in order of time.  One key may hold a large share
of all rows, so each first condenses the rows within blocks of time, which are
tasks of their own, and then only the blocks' results meet per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import dates as D

# Width of the blocks in which a history is condensed first.
BLOCK_MS = 7 * D.DAY_MS


def _runs(rows: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Rows ``(groups, at, value, versions)`` with each run of equal neighbours made one row."""
    in_order = Window.partitionBy(*groups).orderBy("at")
    # The first row has no neighbour before it, which isn't the same as one whose value is NULL.
    before = F.lag(F.struct(F.col(value))).over(in_order)
    starts = F.when(before.isNull() | ~before[value].eqNullSafe(F.col(value)), 1).otherwise(0)
    numbered = rows.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order))
    return numbered.groupBy(*groups, "run").agg(F.min("at").alias("at"), F.first(value).alias(value), F.sum("versions").alias("versions")).drop("run")


def value_periods(versions: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """``key, valid_from, valid_to, <value>, versions``: how long a key kept each value.

    ``versions`` has one row per key and time ``at`` (epoch ms).  Successive
    versions with the same value, NULL included, form one period; a value that
    returns later starts a new one.  A period lasts until the next begins; the
    last one is open.
    """
    rows = versions.select(key, F.col(at).alias("at"), value, F.floor(F.col(at) / BLOCK_MS).alias("block"), F.lit(1).cast("bigint").alias("versions"))
    periods = _runs(_runs(rows, [key, "block"], value).drop("block"), [key], value)
    next_from = F.lead("at").over(Window.partitionBy(key).orderBy("at"))
    return periods.select(key, F.col("at").alias("valid_from"), next_from.alias("valid_to"), value, "versions")


def month_start_ms(month: Column) -> Column:
    """Epoch ms at which a month, counted from January of the year 0, begins in UTC."""
    first = F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))
    return F.unix_date(first).cast("bigint") * D.DAY_MS


def split_by_month(spans: DataFrame, start: str = "start_time", end: str = "end_time") -> DataFrame:
    """Each span ``[start, end)`` cut into one row per UTC month it reaches, numbered in the column ``month``."""
    number = lambda ms: F.year(D.utc_date(ms)) * 12 + F.month(D.utc_date(ms)) - 1
    months = spans.withColumn("month", F.explode(F.sequence(number(F.col(start)), number(F.col(end) - 1))))
    return months.withColumns({
        start: F.greatest(start, month_start_ms(F.col("month"))),
        end: F.least(end, month_start_ms(F.col("month") + 1)),
    })


def _merged(spans: DataFrame, groups: list[str]) -> DataFrame:
    """Spans ``(groups, start_time, end_time)`` with those that overlap or meet made one."""
    in_order = Window.partitionBy(*groups).orderBy("start_time", "end_time")
    reached = F.max("end_time").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reached >= F.col("start_time"), 0).otherwise(1)
    numbered = spans.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order))
    return numbered.groupBy(*groups, "run").agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")).drop("run")


def covered_ms(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the time that at least one span ``[start_time, end_time)`` covers, as ``covered_ms``."""
    distinct = spans.select(*keys, "start_time", "end_time").distinct()
    by_day = distinct.withColumn("day", F.floor(F.col("start_time") / D.DAY_MS))
    merged = _merged(_merged(by_day, [*keys, "day"]).drop("day"), keys)
    return merged.groupBy(*keys).agg(F.sum(F.col("end_time") - F.col("start_time")).alias("covered_ms"))
