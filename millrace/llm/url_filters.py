"""URL filters over dated lists: what was fetched is judged by the lists as they stood at that moment.

Lists change: hosts and URLs are added and removed.  Their dated changes become
validity intervals, and captures are joined as of the time they were fetched.
An entry covers its host and all hosts below it; one with a path covers only
what lies below that path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

# The longest valid host name; longer ones are on no list.
MAX_HOST = 253

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*://"
_PLACE = r"(?:[^/?#@]*@)?([^/:?#]*)(?::\d*)?([^#]*)"


def _instant(rows: DataFrame, column: str) -> F.Column:
    """The time in ``column``; a date stands for its midnight in UTC."""
    if isinstance(rows.select(column).schema[0].dataType, DateType):
        return F.timestamp_micros(F.unix_date(column) * F.lit(86_400_000_000))
    return F.col(column).cast("timestamp")


def _day(time: F.Column) -> F.Column:
    """The date of a time in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def _host(url: str, scheme: str) -> F.Column:
    return F.regexp_replace(F.lower(F.regexp_extract(url, rf"^\s*{scheme}{_PLACE}", 1)), r"\.$", "")


def _path(url: str, scheme: str) -> F.Column:
    return F.regexp_replace(F.regexp_extract(url, rf"^\s*{scheme}{_PLACE}", 2), r"[/\s]+$", "")


def list_intervals(changes: DataFrame) -> DataFrame:
    """``(list, host, path, valid_from, valid_to)`` from dated ``changes(list, entry, changed_at, listed)``.

    An entry is a host or a URL, with or without its scheme.  It holds from the
    time it is listed until it is removed; ``valid_to`` is the first moment
    without it, or null.  If an entry is both added and removed at one time, the
    removal counts.  Changes with a null or without a host are left out.
    """
    known = changes.select("list", _host("entry", f"(?:{_SCHEME})?").alias("host"), _path("entry", f"(?:{_SCHEME})?").alias("path"), _instant(changes, "changed_at").alias("at"), "listed")
    settled = known.dropna().where("host <> ''").groupBy("list", "host", "path", "at").agg(F.min("listed").alias("listed"))
    entry = Window.partitionBy("list", "host", "path").orderBy("at")
    # Only times at which an entry's state turns begin or end an interval.
    turns = settled.withColumn("before", F.lag("listed").over(entry)).where("before is null or before <> listed")
    spans = turns.select("list", "host", "path", "listed", F.col("at").alias("valid_from"), F.lead("at").over(entry).alias("valid_to"))
    return spans.where("listed").drop("listed")


def filter_urls(captures: DataFrame, changes: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """``captures`` with ``on_lists``: the sorted names of the lists that covered the URL when it was fetched.

    The array is empty for URLs on no list, for URLs without a host and for
    null URLs or times, and for all captures if there are no changes.  Repeated
    captures all stay.  A column named ``on_lists`` is replaced.

    Lists are consulted once per day and host, or per path as deep as the
    deepest entry, so a host with a large share of all captures costs no more
    than any other.  What comes back are the intervals of that day, and each
    capture's own time decides among them.  Intervals are cut by month to spread
    entries that change often.
    """
    pieces = lambda path: F.filter(F.split(path, "(?=[/?])"), lambda piece: piece != "")
    intervals = list_intervals(changes)
    deepest = intervals.agg(F.max(F.size(pieces(F.col("path"))))).first()[0] or 0
    upper = F.array_join(F.slice(pieces(_path(url, _SCHEME)), 1, deepest), "") if deepest else F.lit("")
    at = _instant(captures, fetched)
    dated = captures.withColumns({"__host": _host(url, _SCHEME), "__path": upper, "__at": at, "__day": _day(at)})
    asked = dated.select(F.col("__host").alias("asked"), F.col("__path").alias("below"), F.col("__day").alias("day"))
    asked = asked.where(f"asked <> '' and length(asked) <= {MAX_HOST} and day is not null").distinct()
    labels, parts = F.split("asked", r"\."), pieces(F.col("below"))
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), ""))
    sought = asked.select("asked", "below", "day", F.trunc("day", "month").alias("month"), F.explode(hosts).alias("host"))
    sought = sought.withColumn("path", F.explode(paths))

    last = F.coalesce(_day(F.col("valid_to")), F.lit(asked.agg(F.max("day")).first()[0]).cast("date"))
    intervals = intervals.withColumns({"first": _day(F.col("valid_from")), "last": last}).where("last >= first")
    monthly = intervals.withColumn("month", F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))))
    of_day = sought.join(monthly, ["host", "path", "month"]).where("day between first and last")
    spans = F.collect_set(F.struct("list", "valid_from", "valid_to")).alias("__spans")
    verdicts = of_day.groupBy(F.col("asked").alias("__host"), F.col("below").alias("__path"), F.col("day").alias("__day")).agg(spans)
    judged = dated.join(verdicts, ["__host", "__path", "__day"], "left")
    active = F.filter("__spans", lambda span: (span["valid_from"] <= F.col("__at")) & (span["valid_to"].isNull() | (F.col("__at") < span["valid_to"])))
    lists = F.array_sort(F.array_distinct(F.transform(active, lambda span: span["list"])))
    return judged.withColumn("on_lists", F.coalesce(lists, F.array().cast("array<string>"))).drop("__host", "__path", "__at", "__day", "__spans")
