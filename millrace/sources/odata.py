"""OData JSON API pages split into keyed raw records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import metadata as M
from millrace.functions import variant as V

DEFAULT_KEY = "extractorDefaultKey"


def key_part(x: Column) -> Column:
    """One field's share of a row key: strings as is, numbers and booleans as text,
    JSON null as ``extractorDefaultKey``, missing fields, objects and arrays as nothing."""
    return (
        F.when(x.isNull(), F.lit(""))
        .when(V.is_null(x), F.lit(DEFAULT_KEY))
        .when(V.is_object(x) | V.is_array(x), F.lit(""))
        .otherwise(V.stringify(x))
    )


def row_key(record: Column, fields: tuple[str, ...], sep: str = "") -> Column:
    """Key of a record: its id fields concatenated (no separator by default, so keys may collide)."""
    return F.concat_ws(sep, *[key_part(V.field(record, f)) for f in fields]) if sep else F.concat(
        *[key_part(V.field(record, f)) for f in fields]
    )


def json_records(pages: DataFrame, path: tuple[str, ...], key_fields: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """``(records, quarantine)`` from JSON pages (``response_id, requested_at, body``).

    The value at ``path`` must be an array of objects (one record each) or an
    object (one record); anything else, or a non-object element, sends the
    whole page to quarantine.  Empty arrays give no records.
    """
    v = V.parse("body")
    target = V.path(v, *path)
    elements = F.when(V.is_array(target), V.as_array(target)).when(V.is_object(target), F.array(target))
    checked = pages.select("response_id", "requested_at", elements.alias("els")).withColumn(
        "good", F.coalesce(F.forall("els", lambda e: V.is_object(e)), F.lit(False))
    )
    quarantine = checked.filter(~F.col("good")).select("response_id", F.lit("no object records at path").alias("reason"))
    records = checked.filter("good").select(
        "response_id", "requested_at", F.posexplode("els").alias("position", "rec")
    ).select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        row_key(F.col("rec"), key_fields).alias("row_key"),
        M.pack(F.col("rec")).alias("fields"),
        F.unix_millis("requested_at").alias("last_updated_time"),
    )
    return records, quarantine
