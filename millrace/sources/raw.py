"""The keyed raw store: versioned landing rows reduced to their current version.

Every extract run appends rows.  A key's current row is the one with the
largest ``last_updated_time``; rows equal in key and update time are copies.
The reduction is a ``groupBy`` with ``max_by`` so Spark combines map-side
before the shuffle, which keeps a key holding a large share of all versions
from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import variant as V

RAW_COLUMNS = ("db_name", "table_name", "row_key", "last_updated_time", "columns")
DEFAULT_MARK = 1


def current_rows(raw: DataFrame, keys: tuple[str, ...] = ("table_name", "row_key")) -> DataFrame:
    """One row per key: the version with the largest ``last_updated_time``."""
    carried = [c for c in RAW_COLUMNS if c not in keys]
    newest = F.max_by(F.struct(*[F.col(c) for c in carried]), F.col("last_updated_time")).alias("r")
    return raw.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"r.{c}").alias(c) for c in carried]).select(
        *RAW_COLUMNS
    )


def incremental_scan(raw: DataFrame, mark: int | None = DEFAULT_MARK) -> DataFrame:
    """Current rows updated at or after ``mark`` (inclusive); no mark means 1.

    The bound is applied before the reduction: a key whose newest version is
    older than the mark has no row at or after it, so both orders agree, and
    this one lets the filter reach the Parquet scan.
    """
    bound = DEFAULT_MARK if mark is None else mark
    return current_rows(raw.filter(F.col("last_updated_time") >= F.lit(bound)))


def parsed(current: DataFrame) -> DataFrame:
    """Adds ``v``, the payload as VARIANT."""
    return current.withColumn("v", V.parse("columns"))


def landed_ms(col: str = "landed_at") -> Column:
    return F.unix_millis(F.col(col))


def version_history(raw: DataFrame) -> DataFrame:
    """Per table and key: versions, exact repeats, first and last update, worst landing delay."""
    # Within a key, rows equal in both times are copies, so payloads stay unread.
    row = F.struct("last_updated_time", "landed_at")
    return raw.groupBy("table_name", "row_key").agg(
        F.count_distinct("last_updated_time").cast("int").alias("versions"),
        (F.count(F.lit(1)) - F.count_distinct(row)).cast("int").alias("repeats"),
        F.min("last_updated_time").alias("first_update"),
        F.max("last_updated_time").alias("last_update"),
        F.max(landed_ms() - F.col("last_updated_time")).alias("max_landing_delay_ms"),
    )


def late_rows(raw: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Flags rows that landed after a newer version of the same table had landed.

    A row is late when some row of its table landed strictly earlier with a
    strictly larger update time.  The running maximum of update times over
    landing instants is computed without any task holding a whole table or a
    hot landing burst:

    1. rows collapse to one per table and landing instant (map-side
       combined), so a bulk landing of many rows at one instant is one row;
    2. a small table of per-minute maxima gives, by a window per table, the
       maximum of all earlier minutes;
    3. a window inside each table and minute (at most 60,000 instants) gives
       the maximum of earlier instants of the same minute;
    4. rows join back to their instant.
    """
    # Rows equal in key and update time are copies, so payloads stay unread.
    rows = raw.select("table_name", "row_key", "last_updated_time", "landed_at").distinct().withColumn("landed_ms", landed_ms())
    instants = (
        rows.groupBy("table_name", "landed_ms")
        .agg(F.max("last_updated_time").alias("instant_max"))
        .withColumn("bucket", F.floor(F.col("landed_ms") / F.lit(bucket_ms)))
    )
    per_bucket = instants.groupBy("table_name", "bucket").agg(F.max("instant_max").alias("bucket_max"))
    before_bucket = Window.partitionBy("table_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior_buckets = per_bucket.select(
        "table_name", "bucket", F.max("bucket_max").over(before_bucket).alias("prior_bucket_max")
    )
    before_instant = (
        Window.partitionBy("table_name", "bucket").orderBy("landed_ms").rowsBetween(Window.unboundedPreceding, -1)
    )
    prior = (
        instants.withColumn("prior_in_bucket", F.max("instant_max").over(before_instant))
        .join(prior_buckets, ["table_name", "bucket"], "left")
        .select("table_name", "landed_ms", F.greatest("prior_in_bucket", "prior_bucket_max").alias("prior_max"))
    )
    flagged = rows.join(prior, ["table_name", "landed_ms"], "left")
    late = F.coalesce(F.col("prior_max") > F.col("last_updated_time"), F.lit(False))
    return flagged.withColumn("late", late).drop("prior_max")


def late_row_audit(raw: DataFrame) -> DataFrame:
    """Per table and key with late rows: how many distinct rows were late, and whether the current one is."""
    flagged = late_rows(raw)
    per_key = flagged.groupBy("table_name", "row_key").agg(
        F.count_if("late").alias("late_rows"),
        F.max_by(F.col("late"), F.struct("last_updated_time", "late")).alias("current_is_late"),
    )
    return per_key.filter(F.col("late_rows") > 0)


def current_rows_sql(table: str) -> str:
    """DuckDB subquery stating :func:`current_rows` for one raw table registered as a view."""
    return f"""(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY last_updated_time DESC) AS rn FROM {table}
) WHERE rn = 1)"""
