"""Field-level views of the raw payloads: typed values, metadata text, dates and nested paths.

Each job reads current raw rows and applies one family of column expressions
from :mod:`millrace.functions`; they are the building blocks the event and
asset jobs combine, exposed on their own for inspection and testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import catalog, tables
from millrace.functions import dates as D
from millrace.functions import metadata as M
from millrace.functions import paths as P
from millrace.functions import variant as V
from millrace.operators import validate
from millrace.plans import events as E
from millrace.session import new_warehouse
from millrace.sources import raw as R


def _current(spark: SparkSession, root: str, name: str) -> DataFrame:
    return R.parsed(R.current_rows(catalog.table(spark, root, name)))


def stringified_fields(parsed: DataFrame) -> DataFrame:
    """One row per current row and top-level payload field: ``row_key, field, value``."""
    return parsed.select("row_key", F.explode(V.as_object_map(F.col("v"))).alias("field", "x")).select(
        "row_key", "field", V.stringify(F.col("x")).alias("value")
    )


def stringify_job(spark: SparkSession, root: str) -> DataFrame:
    """Every top-level work-order payload value rendered as metadata text."""
    return stringified_fields(_current(spark, root, "raw_workorders"))


def normalize_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Stringified work-order values with exact OData dates rewritten as ISO UTC instants."""
    rows = stringified_fields(_current(spark, root, "raw_workorders"))
    return rows.select("row_key", "field", D.normalize_date(F.col("value")).alias("value"))


def typed_field_job(spark: SparkSession, root: str) -> DataFrame:
    """Log start and end times, read only from JSON numbers and truncated toward zero."""
    v = F.col("v")
    return _current(spark, root, "raw_logbook").select(
        "row_key",
        V.as_long_truncated(V.field(v, "StartTime")).alias("start_time"),
        V.as_long_truncated(V.field(v, "EndTime")).alias("end_time"),
    )


def pack_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    """All log payload fields except ``exclude__*`` as a string map."""
    return _current(spark, root, "raw_logbook").select(
        "row_key", M.pack(F.col("v"), ("exclude__",)).alias("metadata")
    )


def add_lineage_job(spark: SparkSession, root: str) -> DataFrame:
    """Packed log metadata stamped with the raw row it came from and its update time."""
    cur = _current(spark, root, "raw_logbook")
    entries = M.lineage(F.col("db_name"), F.col("table_name"), F.col("row_key"), F.col("last_updated_time"))
    return cur.select("row_key", M.overlay(M.pack(F.col("v"), ("exclude__",)), entries).alias("metadata"))


def odata_epoch_ms_job(spark: SparkSession, root: str) -> DataFrame:
    """Work-order basic start and end dates as epoch ms."""
    v = F.col("v")
    return _current(spark, root, "raw_workorders").select(
        "row_key",
        D.odata_epoch_ms(V.as_string(V.field(v, "MaintOrdBasicStartDate"))).alias("start_ms"),
        D.odata_epoch_ms(V.as_string(V.field(v, "MaintOrdBasicEndDate"))).alias("end_ms"),
    )


def path_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Functional locations of each work order's object items, in order."""
    return _current(spark, root, "raw_workorders").select(
        "row_key",
        F.coalesce(
            P.path_values(F.col("v"), "to_WorkOrderObjects", "FunctionalLocation"), F.array().cast("array<string>")
        ).alias("locations"),
    )


def path_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Notification system status codes and short names rolled up as ';'-joined text."""
    v = F.col("v")
    return _current(spark, root, "raw_notifications").select(
        "row_key",
        P.path_join(v, "to_SystemStatus", "StatusCode").alias("status_codes"),
        P.path_join(v, "to_SystemStatus", "StatusShortName").alias("status_short_names"),
    )


def child_rows(parsed: DataFrame, collection: str) -> DataFrame:
    """``row_key, last_updated_time, table_name, position, node`` per object child of a collection."""
    return parsed.select(
        "db_name", "table_name", "row_key", "last_updated_time", F.explode(P.children(F.col("v"), collection)).alias("c")
    ).select("db_name", "table_name", "row_key", "last_updated_time", "c.position", "c.node")


def explode_children_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per confirmation object nested in current work orders, fields as text."""
    kids = child_rows(_current(spark, root, "raw_workorders"), "to_WorkOrderConfirmations")
    return kids.select("row_key", F.col("position").cast("int").alias("position"), M.pack(F.col("node")).alias("fields"))


def external_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Confirmation event ids built from three id parts; NULL when a part is not a JSON string."""
    kids = child_rows(_current(spark, root, "raw_workorders"), "to_WorkOrderConfirmations")
    node = F.col("node")
    parts = [V.as_string(V.field(node, f)) for f in ("MaintenanceOrder", "MaintOrderConf", "MaintOrderConfCntrValue")]
    return kids.select(
        "row_key", F.col("position").cast("int").alias("position"), E.external_id("sap.wo.confirmation:", *parts).alias("external_id")
    )


def require_fields_job(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Mandatory ``MaintenanceOrder`` check per current work order; failures go to a quarantine table."""
    warehouse = warehouse or new_warehouse(spark, "require-fields")
    checked = _current(spark, root, "raw_workorders").select(
        "table_name", "row_key", "columns", validate.string_field_error(V.field(F.col("v"), "MaintenanceOrder")).alias("error")
    )
    stored = tables.land(checked, f"{warehouse}/staging", "checked")
    tables.add_run(stored.filter(F.col("error").isNotNull()), f"{warehouse}/quarantine")
    return stored.select("row_key", "error", F.col("error").isNull().alias("valid"))


# DuckDB statements stating what the queries above return, over tables registered as views by name.
_current_sql = R.current_rows_sql  # shared DuckDB subquery for current rows


def _truncated_number_sql(field: str) -> str:
    return f"""CASE WHEN json_type(columns, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  THEN TRY_CAST(trunc(TRY_CAST(json_extract(columns, '$.{field}')::VARCHAR AS DECIMAL(38, 18))) AS BIGINT) END"""


def _odata_sql(field: str) -> str:
    return f"""CASE WHEN json_type(columns, '$.{field}') = 'VARCHAR' THEN TRY_CAST(
  NULLIF(regexp_extract(json_extract_string(columns, '$.{field}'), '[0-9]{{10,}}', 0), '') AS BIGINT) END"""


TYPED_FIELD_SQL = f"""
SELECT row_key, {_truncated_number_sql("StartTime")} AS start_time, {_truncated_number_sql("EndTime")} AS end_time
FROM {_current_sql("raw_logbook")}
"""

ODATA_EPOCH_MS_SQL = f"""
SELECT row_key, {_odata_sql("MaintOrdBasicStartDate")} AS start_ms, {_odata_sql("MaintOrdBasicEndDate")} AS end_ms
FROM {_current_sql("raw_workorders")}
"""

REQUIRE_FIELDS_SQL = f"""
SELECT row_key, error, error IS NULL AS valid FROM (
  SELECT row_key, CASE
    WHEN json_type(columns, '$.MaintenanceOrder') IS NULL THEN 'missing'
    WHEN json_type(columns, '$.MaintenanceOrder') = 'NULL' THEN 'null'
    WHEN json_type(columns, '$.MaintenanceOrder') <> 'VARCHAR' THEN 'not_string' END AS error
  FROM {_current_sql("raw_workorders")}
)
"""


def _path_join_sql(leaf: str) -> str:
    results = "json_extract(columns, '$.to_SystemStatus.results[*]')"
    picked = (
        f"list_transform(list_filter({results}, lambda x: coalesce(json_type(x, '$.{leaf}') = 'VARCHAR', false)), "
        f"lambda x: json_extract_string(x, '$.{leaf}'))"
    )
    return f"""CASE WHEN json_type(columns, '$.to_SystemStatus') = 'OBJECT' THEN
  CASE WHEN json_type(columns, '$.to_SystemStatus.results') = 'ARRAY' THEN array_to_string({picked}, ';') ELSE '' END END"""


PATH_JOIN_SQL = f"""
SELECT row_key, {_path_join_sql("StatusCode")} AS status_codes, {_path_join_sql("StatusShortName")} AS status_short_names
FROM {_current_sql("raw_notifications")}
"""
