"""Date text used by ERP extracts (OData ``/Date(ms)/``) and alert documents (ISO-8601)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest instant the ISO form below can show: 9999-12-31T23:59:59.999Z.
MAX_ISO_MS = 253402300799999
ODATA_EXACT = r"^/Date\(([0-9]{12,})\)/\z"
ISO_WITH_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})$"


def odata_epoch_ms(text: Column) -> Column:
    """The first run of ten or more digits, as milliseconds.

    Signs and offsets are ignored, so ``/Date(-1663128000000)/`` and
    ``/Date(1663128000000+0120)/`` both give 1663128000000.  No such run or a
    value beyond 64 bits gives NULL.
    """
    return F.regexp_extract(text, r"[0-9]{10,}", 0).try_cast("bigint")


DAY_MS = 86_400_000


def utc_date(ms: Column) -> Column:
    """The UTC calendar date of epoch ms, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def utc_day_text(ms: Column) -> Column:
    """``YYYY-MM-DD`` of the UTC day of epoch ms."""
    return F.date_format(utc_date(ms), "yyyy-MM-dd")


def utc_month_text(ms: Column) -> Column:
    """``YYYY-MM`` of the UTC month of epoch ms."""
    return F.date_format(utc_date(ms), "yyyy-MM")


def _two(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def iso_utc_text(ms: Column) -> Column:
    """Epoch ms as ``YYYY-MM-DDTHH:MM:SSZ``, with ``.mmm`` before ``Z`` only when non-zero.

    Built from the day number and the time of day so the session time zone
    plays no part.
    """
    of_day = F.pmod(ms, F.lit(DAY_MS))
    frac = F.pmod(ms, F.lit(1000))
    return F.concat(
        utc_day_text(ms),
        F.lit("T"),
        _two(F.floor(of_day / 3_600_000)),
        F.lit(":"),
        _two(F.floor(F.pmod(of_day, F.lit(3_600_000)) / 60_000)),
        F.lit(":"),
        _two(F.floor(F.pmod(of_day, F.lit(60_000)) / 1000)),
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 3, "0"))).otherwise(F.lit("")),
        F.lit("Z"),
    )


def normalize_date(value: Column) -> Column:
    """A value that is exactly ``/Date(<12+ digits>)/`` as an ISO UTC instant; others unchanged.

    The milliseconds are bound once through a one-element ``transform``:
    inside map lambdas Spark does not share repeated subexpressions.
    """
    ms = F.regexp_extract(value, ODATA_EXACT, 1).try_cast("bigint")
    as_iso = F.element_at(F.transform(F.array(ms), lambda m: F.when(m <= F.lit(MAX_ISO_MS), iso_utc_text(m))), 1)
    return F.when(value.rlike(ODATA_EXACT), F.coalesce(as_iso, value)).otherwise(value)


def normalize_dates(metadata: Column) -> Column:
    """Applies :func:`normalize_date` to every value of a string map."""
    return F.transform_values(metadata, lambda _k, v: normalize_date(v))


def _with_seconds(text: Column) -> Column:
    # Spark's timestamp cast needs seconds; ISO-8601 lets them be left out.
    return F.regexp_replace(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})$", "$1:00$2")


def _iso_ms(text: Column) -> Column:
    return F.unix_millis(_with_seconds(text).try_cast("timestamp"))


def iso_is_valid(text: Column) -> Column:
    """True for NULL or an ISO-8601 date-time with a UTC offset that Spark can read."""
    return text.isNull() | (text.rlike(ISO_WITH_OFFSET) & _iso_ms(text).isNotNull())


def iso_epoch_ms(text: Column) -> Column:
    """ISO-8601 date-time with a mandatory offset to epoch ms; NULL when malformed or NULL."""
    return F.when(text.rlike(ISO_WITH_OFFSET), _iso_ms(text))
