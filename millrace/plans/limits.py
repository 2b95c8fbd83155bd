"""Equipment readings held against the limits kept in equipment metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import catalog, tables
from millrace.functions import dates as D
from millrace.functions import variant as V
from millrace.session import new_warehouse

DAY_MS = 86_400_000
LAST_MS = 253402300799999  # the end of year 9999
LIMIT_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"


def page_readings(pages: DataFrame) -> DataFrame:
    """One typed row per reading of JSON pages, with a ``reason`` if it can't be used; a malformed page gives one such row."""
    results = V.path(V.parse("body"), "d", "results")
    readings = F.when(V.is_array(results), V.as_array(results)).when(V.is_object(results), F.array(results))
    good = F.coalesce(F.forall("readings", V.is_object), F.lit(False))
    checked = pages.select("response_id", "requested_at", readings.alias("readings")).withColumn("good", good)
    each = F.posexplode(F.when(F.col("good"), F.col("readings")).otherwise(F.array(F.parse_json(F.lit("null"))))).alias("position", "r")
    text = lambda name: V.as_string(V.field(F.col("r"), name))
    reading = V.field(F.col("r"), "Reading")
    typed = checked.select("response_id", "requested_at", "good", each).select(
        "response_id",
        "requested_at",
        "position",
        "good",
        text("Mandt").alias("client"),
        text("Measurement").alias("measurement"),
        text("Equipment").alias("equipment"),
        text("Unit").alias("unit"),
        F.when(V.is_number(reading), F.try_variant_get(reading, "$", "double")).alias("reading"),
        D.odata_epoch_ms(text("ReadAt")).alias("read_at"),
    )
    reason = (
        F.when(~F.col("good"), "no object records at path")
        .when(F.col("equipment").isNull(), "Equipment is no text")
        .when(F.col("unit").isNull(), "Unit is no text")
        .when(F.col("reading").isNull(), "Reading is no number")
        .when(F.col("read_at").isNull() | (F.col("read_at") > LAST_MS), "ReadAt is no date")
    )
    return typed.withColumn("reason", reason).drop("good")


def newest_readings(readings: DataFrame) -> DataFrame:
    """The newest version of each measurement; readings without a client or a measurement id all stay."""
    has_id = F.col("client").isNotNull() & F.col("measurement").isNotNull()
    carried = [c for c in readings.columns if c not in ("client", "measurement")]
    newest = F.max_by(F.struct(*carried), F.struct("requested_at", "response_id", "position")).alias("r")
    versions = readings.filter(has_id).groupBy("client", "measurement").agg(newest)
    return readings.filter(~has_id).select(carried).unionByName(versions.select("r.*"))


def daily_breaches(readings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per equipment, unit and UTC day: range of the readings, the limits, and how many readings are beyond them.

    Limits are the metadata entries ``limit:low:<unit>`` and
    ``limit:high:<unit>`` of the equipment; text that is no plain number sets
    no limit.  Each distinct reading is counted before limits are joined.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("read_at") / DAY_MS).cast("int"))
    counted = readings.groupBy("equipment", "unit", day.alias("day"), "reading").agg(F.count(F.lit(1)).alias("n"))
    newest = metadata.groupBy(F.col("external_id").alias("asset")).agg(F.max_by("metadata", "last_updated_time").alias("metadata"))
    entries = newest.select("asset", F.explode("metadata").alias("key", "value")).filter(F.col("key").rlike("^limit:(low|high):"))
    side, unit = F.regexp_extract("key", "^limit:(low|high):", 1), F.regexp_replace("key", "^limit:(low|high):", "")
    number = F.when(F.trim("value").rlike(LIMIT_TEXT), F.trim("value").cast("double"))
    limits = entries.select("asset", unit.alias("of_unit"), side.alias("side"), number.alias("limit")).groupBy("asset", "of_unit").agg(
        F.max(F.when(F.col("side") == "low", F.col("limit"))).alias("low_limit"),
        F.max(F.when(F.col("side") == "high", F.col("limit"))).alias("high_limit"),
    )
    same = (F.concat(F.lit("sap.eq:"), "equipment") == F.col("asset")) & (F.col("unit") == F.col("of_unit"))
    beyond = lambda test: F.sum(F.when(test, F.col("n")).otherwise(0))
    daily = counted.join(limits, same, "left").groupBy("equipment", "unit", "day").agg(
        F.sum("n").alias("readings"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        F.max("low_limit").alias("low_limit"),
        F.max("high_limit").alias("high_limit"),
        beyond(F.col("reading") < F.col("low_limit")).alias("below"),
        beyond(F.col("reading") > F.col("high_limit")).alias("above"),
    )
    return daily.withColumn("breached", F.col("below") + F.col("above") > 0)


def measurement_limits_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Readings per equipment, unit and day against their limits; pages and readings that can't be used are set apart."""
    warehouse = warehouse or new_warehouse(spark, "measurement-limits")
    pages = catalog.table(spark, root, "measurement_pages").filter("http_status between 200 and 299 and content_type = 'application/json'")
    parsed = page_readings(pages)
    malformed = F.col("reason") == "no object records at path"
    staged = tables.land(parsed, f"{warehouse}/staging", "readings")
    newest = newest_readings(staged.filter(~F.coalesce(malformed, F.lit(False))))
    unusable = staged.filter(malformed).select(newest.columns).unionByName(newest.filter("reason is not null"))
    tables.add_run(unusable.select("response_id", "position", "reason"), f"{warehouse}/quarantine")
    return daily_breaches(newest.filter("reason is null"), catalog.table(spark, root, "equipment_metadata"))
