"""String-to-string metadata maps built from JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import variant as V


def pack(v: Column, drop_prefixes: tuple[str, ...] = (), drop_names: tuple[str, ...] = ()) -> Column:
    """Every top-level field not excluded by prefix or name, as text per :func:`V.stringify`.

    Prefixes and names compare case-sensitively.  A payload that is no object
    gives NULL; one with only excluded fields gives an empty map.
    """
    fields = V.as_object_map(v)

    def keep(k: Column, _x: Column) -> Column:
        cond = F.lit(True)
        for p in drop_prefixes:
            cond = cond & ~k.startswith(p)
        for n in drop_names:
            cond = cond & (k != F.lit(n))
        return cond

    if drop_prefixes or drop_names:
        fields = F.map_filter(fields, keep)
    return F.transform_values(fields, lambda _k, x: V.stringify(x))


def overlay(metadata: Column, entries: dict[str, Column]) -> Column:
    """``metadata`` with ``entries`` set, replacing keys of the same name.

    Entries whose value is NULL are left out, so an optional entry can be given
    as a conditional expression.
    """
    names = list(entries)
    kept = F.map_filter(
        F.coalesce(metadata, F.create_map().cast("map<string,string>")),
        lambda k, _v: ~k.isin(*names),
    )
    added = F.map_filter(
        F.map_from_arrays(
            F.array(*[F.lit(n) for n in names]),
            F.array(*[entries[n].cast("string") for n in names]),
        ),
        lambda _k, v: v.isNotNull(),
    )
    return F.map_concat(kept, added)


def lineage(db: Column, table: Column, key: Column, updated: Column) -> dict[str, Column]:
    """Entries naming the raw row an event came from and when its source changed."""
    return {
        "source:upstreamDataSource": F.concat(F.lit("Raw: "), db, F.lit("."), table, F.lit("."), key),
        "source:lastUpdatedTime": updated.cast("string"),
    }


def sorted_entries(m: Column) -> Column:
    """Map entries sorted by key, for comparing maps (maps themselves are not comparable)."""
    return F.array_sort(F.map_entries(F.coalesce(m, F.create_map().cast("map<string,string>"))))
