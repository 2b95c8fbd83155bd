"""Planned maintenance cost rolled up the tree of functional locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import catalog
from millrace.functions import variant as V
from millrace.operators import hierarchy as H
from millrace.sources import raw as R


def _named(raw: DataFrame, name: str, *others: str) -> DataFrame:
    """Current rows by the text of field ``name``, with the texts of other fields; a name on several rows is unknown."""
    v = F.col("v")
    texts = R.parsed(R.current_rows(raw)).select(*[V.as_string(V.field(v, f)).alias(f) for f in (name, *others)])
    once = texts.filter(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("rows"), *[F.max(f).alias(f) for f in others])
    return once.filter("rows = 1").drop("rows")


def cost_by_location(workorders: DataFrame, locations: DataFrame, equipment: DataFrame) -> DataFrame:
    """Orders and planned cost per location, plant and order type, at the location itself and with all below it.

    An order sits at the location its technical object names, or else at the
    location of the equipment so named; orders that sit nowhere are reported
    under a null location, so direct costs add up to the cost of all orders.
    The plant is that of the location where the order sits.  Orders are summed
    per place before they are counted at the locations above.
    """
    v = F.col("v")
    places = _named(locations, "Functionallocation", "Superiorfunctionallocation", "Maintenanceplant").toDF("node", "parent", "plant")
    machines = _named(equipment, "Equipment", "Parentreference").toDF("label", "machine_at")
    cost = F.when(V.is_number(V.field(v, "PlannedCost")), F.try_variant_get(V.field(v, "PlannedCost"), "$", "double"))
    orders = R.parsed(R.current_rows(workorders)).select(
        V.as_string(V.field(v, "TechnicalObjectLabel")).alias("label"),
        V.as_string(V.field(v, "MaintenanceOrderType")).alias("order_type"),
        F.coalesce(cost, F.lit(0.0)).alias("cost"),
    )
    # Orders of one object are few numbers, however many there are.
    summed = orders.groupBy("label", "order_type").agg(F.count(F.lit(1)).alias("orders"), F.sum("cost").alias("cost"))
    named = summed.join(places.select(F.col("node").alias("label"), F.col("node").alias("own")), "label", "left")
    placed = named.join(machines, "label", "left").withColumn("node", F.coalesce("own", "machine_at"))
    placed = placed.select("node", "order_type", "orders", "cost").join(places.select("node", "plant", F.lit(True).alias("known")), "node", "left")
    direct = placed.groupBy(F.when(F.col("known"), F.col("node")).alias("node"), "plant", "order_type").agg(
        F.sum("orders").alias("orders"), F.sum("cost").alias("cost")
    )
    counted = direct.join(H.upward_reach(places.select("node", "parent")), "node", "left").select(
        "node", "plant", "order_type", "orders", "cost", F.explode_outer("reached").alias("location")
    )
    here = F.col("location").eqNullSafe(F.col("node"))
    return counted.groupBy("location", "plant", "order_type").agg(
        F.sum("orders").alias("orders"),
        F.sum(F.when(here, F.col("cost")).otherwise(0.0)).alias("direct_cost"),
        F.sum("cost").alias("total_cost"),
    )


def workorder_cost_by_location_job(spark: SparkSession, root: str) -> DataFrame:
    """Planned cost of current work orders per functional location, directly and with all locations below."""
    return cost_by_location(*[catalog.table(spark, root, f"raw_{name}") for name in ("workorders", "locations", "equipment")])
