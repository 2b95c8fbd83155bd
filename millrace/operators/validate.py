"""Mandatory-field checks with a quarantine for rows that fail them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import variant as V


def string_field_error(x: Column) -> Column:
    """Why a mandatory string field fails: 'missing', 'null', 'not_string'; NULL when it passes.

    An empty string passes.
    """
    return (
        F.when(x.isNull(), F.lit("missing"))
        .when(V.is_null(x), F.lit("null"))
        .when(~V.is_string(x), F.lit("not_string"))
    )


def present_field_error(x: Column) -> Column:
    """Why a mandatory field of any type fails: only 'missing'."""
    return F.when(x.isNull(), F.lit("missing"))


def first_error(v: Column, string_fields: tuple[str, ...] = (), present_fields: tuple[str, ...] = ()) -> Column:
    """``'<field>: <reason>'`` for the first failing mandatory field, NULL when all pass."""
    checks = [(name, string_field_error(V.field(v, name))) for name in string_fields]
    checks += [(name, present_field_error(V.field(v, name))) for name in present_fields]
    if not checks:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.concat(F.lit(f"{name}: "), err) for name, err in checks])


def require_fields(
    df: DataFrame, v: str, fields: tuple[str, ...], on_error: str = "quarantine"
) -> tuple[DataFrame, DataFrame]:
    """Splits ``df`` into rows whose mandatory string fields pass and rows that fail.

    ``on_error='fail'`` makes the plan raise at the first failing row instead;
    ``'quarantine'`` returns the failing rows with an ``error`` column.
    """
    checked = df.withColumn("error", first_error(F.col(v), fields))
    if on_error == "fail":
        checked = checked.withColumn(
            "error",
            F.when(F.col("error").isNotNull(), F.raise_error(F.concat(F.lit("mandatory field: "), F.col("error")))),
        )
        return checked.drop("error"), checked.limit(0)
    if on_error != "quarantine":
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    return checked.filter(F.col("error").isNull()).drop("error"), checked.filter(F.col("error").isNotNull())
