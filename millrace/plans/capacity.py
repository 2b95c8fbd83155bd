"""Planned work of every work center held against its capacity, week by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace import catalog
from millrace.functions import dates as D
from millrace.functions import variant as V
from millrace.sources import raw as R

HOUR_MS = 3_600_000
WEEK_MS = 7 * D.DAY_MS
# The first Monday after 1970-01-01, from which weeks are counted.
MONDAY_MS = 4 * D.DAY_MS


def planned_operations(orders: DataFrame) -> DataFrame:
    """``work_center, start_time, end_time`` per nested operation of current work orders that names a center and takes time."""
    operations = orders.select(F.explode(V.collection_results(V.parse("columns"), "to_MaintOrderOperation")).alias("o"))
    text = lambda name: V.as_string(V.field(F.col("o"), name))
    timed = operations.select(
        text("WorkCenter").alias("work_center"),
        D.odata_epoch_ms(text("OpErlstSchedldExecStrtDte")).alias("start_time"),
        D.odata_epoch_ms(text("OpLtstSchedldExecEndDte")).alias("end_time"),
    )
    return timed.filter(F.col("work_center").isNotNull() & (F.col("start_time") < F.col("end_time")) & (F.col("end_time") <= D.MAX_ISO_MS))


def capacities(centers: DataFrame) -> DataFrame:
    """``work_center, capacity`` of the centers that exactly one current row describes, with a number as capacity."""
    v = V.parse("columns")
    capacity = V.field(v, "Capacity")
    rows = centers.select(V.as_string(V.field(v, "WorkCenter")).alias("work_center"), F.when(V.is_number(capacity), F.try_variant_get(capacity, "$", "double")).alias("capacity"))
    single = rows.groupBy("work_center").agg(F.count(F.lit(1)).alias("rows"), F.max("capacity").alias("capacity"))
    return single.filter("rows = 1 and capacity is not null").drop("rows")


def weekly_load(operations: DataFrame, capacity: DataFrame) -> DataFrame:
    """Per work center and week: operations, planned hours, the most at once, and the hours with more than the capacity.

    An operation is cut where weeks meet.  What starts and ends at the same
    instant is added up before the shuffle, so a center's week is never larger
    than the number of instants at which its load changes.
    """
    number = lambda ms: F.floor((ms - MONDAY_MS) / WEEK_MS)
    weeks = operations.withColumn("week", F.explode(F.sequence(number(F.col("start_time")), number(F.col("end_time") - 1))))
    begins = F.col("week") * WEEK_MS + MONDAY_MS
    edges = F.array(
        F.struct(F.greatest("start_time", begins).alias("at"), F.lit(1).alias("change")),
        F.struct(F.least("end_time", begins + WEEK_MS).alias("at"), F.lit(-1).alias("change")),
    )
    changes = weeks.select("work_center", "week", F.explode(edges).alias("edge")).groupBy("work_center", "week", F.col("edge.at").alias("at")).agg(
        F.sum("edge.change").alias("change"), F.count_if(F.col("edge.change") == 1).alias("started")
    )
    in_order = Window.partitionBy("work_center", "week").orderBy("at")
    levels = changes.withColumns({"running": F.sum("change").over(in_order), "lasts": F.lead("at").over(in_order) - F.col("at")})
    over = F.when(F.col("running") > F.col("capacity"), F.col("lasts")).otherwise(0)
    load = levels.join(capacity, "work_center", "left").groupBy("work_center", "week").agg(
        F.sum("started").alias("operations"),
        (F.sum(F.col("running") * F.col("lasts")) / HOUR_MS).alias("planned_hours"),
        F.max("running").alias("peak"),
        F.max("capacity").alias("capacity"),
        F.sum(over).alias("over"),
    )
    return load.select(
        "work_center",
        D.utc_date(F.col("week") * WEEK_MS + MONDAY_MS).alias("week"),
        "operations",
        "planned_hours",
        "peak",
        "capacity",
        F.when(F.col("capacity").isNotNull(), F.col("over") / HOUR_MS).alias("overload_hours"),
    )


def workcenter_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which crews are planned for more operations than they can run at once."""
    orders = R.current_rows(catalog.table(spark, root, "raw_workorders"))
    centers = R.current_rows(catalog.table(spark, root, "raw_workcenters"))
    return weekly_load(planned_operations(orders), capacities(centers))
