"""Values along paths through nested lists of a payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import variant as V


def path_values(v: Column, collection: str, leaf: str) -> Column:
    """String ``leaf`` values of the objects in ``<collection>.results``, in order, repeats kept.

    NULL when the collection is not an object holding a ``results`` array.
    """
    results = V.collection_results(v, collection)
    leaves = F.transform(results, lambda x: V.as_string(V.field(x, leaf)))
    return F.filter(leaves, lambda s: s.isNotNull())


def path_join(v: Column, collection: str, leaf: str, sep: str = ";") -> Column:
    """:func:`path_values` joined by ``sep``; set only when the collection is an object.

    An object collection without a usable ``results`` array gives ``''``.
    """
    coll = V.field(v, collection)
    values = F.coalesce(path_values(v, collection, leaf), F.array().cast("array<string>"))
    return F.when(V.is_object(coll), F.array_join(values, sep))


def children(v: Column, collection: str) -> Column:
    """``array<struct<position int, node variant>>`` of the object elements of ``<collection>.results``.

    Positions are 0-based indexes in the array; non-objects are skipped but
    keep their index.  NULL when the collection is not an object or its
    ``results`` is no array.
    """
    results = V.collection_results(v, collection)
    indexed = F.transform(results, lambda x, i: F.struct(i.alias("position"), x.alias("node")))
    return F.filter(indexed, lambda e: V.is_object(e["node"]))
