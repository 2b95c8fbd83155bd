"""Run counts, run records, audit samples and load high-water marks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from millrace import tables

RUN_SCHEMA = "job string, created_time bigint, status string, message string"
MAX_MESSAGE = 2000  # characters of an error kept in a run record


class counter:
    """Counts the rows flowing through a plan node while another action runs."""

    def __init__(self):
        self.obs = Observation()

    def observe(self, df: DataFrame) -> DataFrame:
        return df.observe(self.obs, F.count(F.lit(1)).alias("rows"))

    def value(self) -> int:
        return int(self.obs.get.get("rows", 0))


def has_any_prefix(col: Column, prefixes: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | col.startswith(p)
    return cond


def longest_prefix(col: Column, prefixes: tuple[str, ...]) -> Column:
    """The longest of ``prefixes`` that ``col`` starts with, NULL when none."""
    expr = None
    for p in sorted(prefixes, key=len, reverse=True):
        expr = F.when(col.startswith(p), F.lit(p)) if expr is None else expr.when(col.startswith(p), F.lit(p))
    return expr


def run_counts(events: DataFrame, quarantine: DataFrame, rows_in: int, prefixes: dict[str, str]) -> DataFrame:
    """Per kind: rows in, events out, linked events, quarantined rows or children."""
    spark = events.sparkSession
    kinds = spark.createDataFrame([(k, p, i) for i, (k, p) in enumerate(prefixes.items())], "kind string, prefix string, ord int")
    by_prefix = (
        events.withColumn("prefix", longest_prefix(F.col("external_id"), tuple(prefixes.values())))
        .groupBy("prefix")
        .agg(
            F.count(F.lit(1)).alias("events_out"),
            F.count_if(F.coalesce(F.size("asset_ids"), F.lit(0)) > 0).alias("linked"),
        )
    )
    invalid = quarantine.groupBy("kind").agg(F.count(F.lit(1)).alias("invalid"))
    return (
        kinds.join(by_prefix, "prefix", "left")
        .join(invalid, "kind", "left")
        .select(
            "kind",
            F.lit(rows_in).cast("bigint").alias("rows_in"),
            F.coalesce("events_out", F.lit(0)).cast("bigint").alias("events_out"),
            F.coalesce("linked", F.lit(0)).cast("bigint").alias("linked"),
            F.coalesce("invalid", F.lit(0)).cast("bigint").alias("invalid"),
            "ord",
        )
    )


def run_report(counts: DataFrame, job: str, run_time_ms: int) -> DataFrame:
    """The record of a successful run: job, time, status and a count summary per kind in order."""
    text = F.format_string(
        "%s: in=%d out=%d linked=%d invalid=%d", "kind", "rows_in", "events_out", "linked", "invalid"
    )
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("ord", text.alias("t")))), lambda e: e["t"])
    return counts.agg(F.array_join(ordered, "; ").alias("message")).select(
        F.lit(job).alias("job"),
        F.lit(run_time_ms).cast("bigint").alias("created_time"),
        F.lit("success").alias("status"),
        "message",
    )


@contextmanager
def failures_recorded(spark: SparkSession, path: str, job: str, run_time_ms: int) -> Iterator[None]:
    """Appends a run record with status ``failure`` to ``path`` when the block raises, then lets the error go on."""
    try:
        yield
    except Exception as error:
        message = f"{type(error).__name__}: {error}"[:MAX_MESSAGE]
        tables.append(spark.createDataFrame([(job, run_time_ms, "failure", message)], RUN_SCHEMA), path)
        raise


def audit_sample(events: DataFrame, prefixes: tuple[str, ...], n: int = 5) -> DataFrame:
    """The ``n`` smallest external ids per prefix, with chosen metadata values.

    ``row_number() <= n`` lets Spark limit each group before the shuffle, so
    only ``n`` rows per prefix and task move.
    """
    with_prefix = events.withColumn("prefix", longest_prefix(F.col("external_id"), prefixes)).filter(
        F.col("prefix").isNotNull()
    )
    rank = F.row_number().over(Window.partitionBy("prefix").orderBy("external_id"))
    return (
        with_prefix.withColumn("rank", rank)
        .filter(F.col("rank") <= n)
        .select(
            "prefix",
            F.col("rank").cast("int").alias("rank"),
            "external_id",
            F.col("metadata")["sourceTableRaw"].alias("source_table"),
            F.coalesce(F.col("metadata")["TechnicalObjectLabel"], F.lit("missing metadata")).alias("technical_object"),
        )
    )


def high_watermark(written: DataFrame, column: str, job: str, previous: int = 1) -> DataFrame:
    """The load mark after a write: the largest written update time, never below ``previous``.

    NULL update times count as 0; with no written rows the mark is unchanged.
    """
    largest = F.max(F.coalesce(F.col(column), F.lit(0)))
    return written.agg(largest.alias("m")).select(
        F.lit(job).alias("job"),
        F.greatest(F.lit(previous).cast("bigint"), F.coalesce(F.col("m").cast("bigint"), F.lit(previous).cast("bigint"))).alias("high"),
    )
