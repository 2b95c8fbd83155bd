"""Name-based links from records to assets, and the lookups they depend on.

Links are exact, case-sensitive equi-joins of a reference text to an asset
name.  The lookup side is reduced to one row per name first, so a join never
multiplies rows.  A lookup whose measured size is small is broadcast; a larger
one is joined by shuffle, and adaptive execution splits the partition of a hot
name (a single location can carry a tenth of all references).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import checkpoint_root

LINK_LABELS = ("label:functional-location", "label:equipment")


def filter_labels(assets: DataFrame, any_of: tuple[str, ...] = LINK_LABELS) -> DataFrame:
    """Assets whose labels contain any of ``any_of`` (exact); NULL or empty labels never match."""
    wanted = F.array(*[F.lit(x) for x in any_of])
    return assets.filter(F.coalesce(F.arrays_overlap(F.col("labels"), wanted), F.lit(False)))


def latest_per_key(df: DataFrame, key: str = "name", order: tuple[str, ...] = ("last_updated_time", "id")) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple, plus ``copies``.

    A ``groupBy`` with ``max_by`` aggregates partially on the map side, so a
    name held by many rows costs one partial row per task before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best.alias("best"), F.count(F.lit(1)).alias("copies"))
        .select(key, *[F.col(f"best.{c}").alias(c) for c in others], "copies")
    )


def duplicate_keys(df: DataFrame, key: str = "name", id_col: str = "id") -> DataFrame:
    """Keys held by two or more rows, with the count and the ascending ids."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list(id_col)).alias("ids"))
        .filter(F.col("copies") > 1)
    )


class DuplicateNames(ValueError):
    """Raised when link targets share a name and the lookup must be unambiguous."""


def name_lookup(
    assets: DataFrame, labels: tuple[str, ...] | None = LINK_LABELS, on_duplicate: str = "latest"
) -> DataFrame:
    """``(name, asset_id)``: the link target per name, newest then largest id winning.

    ``labels=None`` uses every asset regardless of labels.  ``on_duplicate``
    is ``'latest'`` (resolve repeated names to the newest asset) or
    ``'error'`` (fail when any name repeats; the check reads one row).
    """
    pool = assets if labels is None else filter_labels(assets, labels)
    if on_duplicate == "error":
        repeated = duplicate_keys(pool).select("name").limit(1).collect()
        if repeated:
            raise DuplicateNames(f"asset name {repeated[0]['name']!r} is held by more than one link target")
    elif on_duplicate != "latest":
        raise ValueError("on_duplicate must be 'latest' or 'error'")
    reduced = latest_per_key(pool.select("name", "id", "last_updated_time"))
    return reduced.select(F.col("name").alias("link_name"), F.col("id").alias("asset_id"))


def link_one(df: DataFrame, ref: Column, lookup: DataFrame, out: str = "asset_id") -> DataFrame:
    """Adds ``out``, the id of the asset named exactly ``ref``; unmatched rows keep NULL.

    A lookup proven small is broadcast; a larger one is sort-merge joined, with
    adaptive execution splitting the partition of a hot name.
    """
    lookup, small = sized_lookup(lookup)
    keyed = df.withColumn("__ref", ref)
    side = F.broadcast(lookup) if small else lookup
    joined = keyed.join(side, keyed["__ref"] == side["link_name"], "left").drop("__ref", "link_name")
    return joined.withColumnRenamed("asset_id", out)


# Largest lookup (bytes) that linking broadcasts; beyond it, links are joined by shuffle.
BROADCAST_LOOKUP_BYTES = 200_000_000
ROW_BYTES = 64  # a row of a broadcast lookup besides its name: id, hash entry and padding


def sized_lookup(lookup: DataFrame, max_bytes: int = BROADCAST_LOOKUP_BYTES) -> tuple[DataFrame, bool]:
    """The lookup materialised once, and whether its measured bytes prove it small enough to broadcast.

    They are measured on the checkpointed lookup, so the broadcast that may
    follow ships exactly the rows that were measured.
    """
    checkpoint_root(lookup.sparkSession)
    stored = lookup.checkpoint(eager=True)
    size = stored.agg(F.sum(F.octet_length("link_name") + ROW_BYTES)).first()[0] or 0
    return stored, size <= max_bytes


def _ordered_ids(pos: str, asset_id: str):
    pairs = F.collect_list(F.when(F.col(asset_id).isNotNull(), F.struct(F.col(pos), F.col(asset_id))))
    return F.transform(F.array_sort(pairs), lambda e: e[asset_id])


def _finish_ids(df: DataFrame, out: str, distinct: bool | str) -> DataFrame:
    ids = F.coalesce(F.col(out), F.array().cast("array<bigint>"))
    if isinstance(distinct, str):
        ids = F.when(F.col(distinct), F.array_sort(F.array_distinct(ids))).otherwise(ids)
    elif distinct:
        ids = F.array_sort(F.array_distinct(ids))
    return df.withColumn(out, ids)


def link_many(
    df: DataFrame,
    key: str,
    refs: str,
    lookup: DataFrame,
    distinct: bool | str,
    out: str = "asset_ids",
    max_broadcast_bytes: int = BROADCAST_LOOKUP_BYTES,
) -> DataFrame:
    """Adds ``out``: ids linked from the ``refs`` array of each row, unknown references dropped.

    ``distinct=True`` gives the distinct ids in ascending order; otherwise ids
    keep the order of their references, repeats included.  A column name as
    ``distinct`` chooses per row from that boolean column.  ``key`` must be
    unique in ``df``.

    When the lookup is proven small (at most ``max_broadcast_bytes``), it
    is broadcast: each row's references are exploded in place, joined to the
    broadcast lookup and grouped back by ``key``.  Explode and broadcast join
    keep the partitioning of ``df``, so if ``df`` is already partitioned by
    ``key`` (as after a reduction per external id) nothing more is shuffled.
    Beyond the bound, only (key, position, reference) triples are shuffled and
    joined to the lookup, and the result is joined back on ``key``; ``df`` is
    checkpointed first because both branches read it.
    """
    lookup, small = sized_lookup(lookup, max_broadcast_bytes)
    if small:
        others = [c for c in df.columns if c != key]
        exploded = df.select("*", F.posexplode_outer(refs).alias("__pos", "__ref"))
        joined = exploded.join(F.broadcast(lookup), exploded["__ref"] == lookup["link_name"], "left")
        regrouped = joined.groupBy(key).agg(
            *[F.first(c).alias(c) for c in others], _ordered_ids("__pos", "asset_id").alias(out)
        )
        return _finish_ids(regrouped.select(key, *others, out), out, distinct)
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    exploded = df.select(key, F.posexplode(refs).alias("__pos", "__ref")).filter(F.col("__ref").isNotNull())
    hits = exploded.join(lookup, exploded["__ref"] == lookup["link_name"], "inner")
    per_key = hits.groupBy(key).agg(_ordered_ids("__pos", "asset_id").alias(out))
    return _finish_ids(df.join(per_key, key, "left"), out, distinct)


def attach_labels(assets: DataFrame, registry: DataFrame, wanted: str = "labels", key: str = "id") -> DataFrame:
    """``(key, labels)``: the wanted labels registered in ``registry``, in order, repeats removed."""
    exploded = assets.select(key, F.posexplode(wanted).alias("pos", "label"))
    registered = registry.select(F.col("external_id").alias("label")).distinct()
    kept = exploded.join(registered, "label", "left_semi")
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("pos", "label"))), lambda e: e["label"])
    per_key = kept.groupBy(key).agg(F.array_distinct(ordered).alias("labels"))
    return assets.select(key).join(per_key, key, "left").select(
        key, F.coalesce(F.col("labels"), F.array().cast("array<string>")).alias("labels")
    )


def registered_label(registry: DataFrame, label: str) -> bool:
    """Whether ``label`` is in the registry (a lookup of at most one row)."""
    return bool(registry.filter(F.col("external_id") == F.lit(label)).limit(1).count())


def resolve_dataset(data_sets: DataFrame, external_ids: list[str]) -> DataFrame:
    """``(external_id, matches, id)`` per configured external id; ``id`` only for exactly one match."""
    spark = data_sets.sparkSession
    wanted = spark.createDataFrame([(x,) for x in external_ids], "external_id string")
    counted = data_sets.groupBy("external_id").agg(F.count(F.lit(1)).alias("matches"), F.min("id").alias("id"))
    return (
        wanted.join(counted, "external_id", "left")
        .select(
            "external_id",
            F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"),
            F.when(F.col("matches") == 1, F.col("id")).alias("id"),
        )
    )


def dataset_id(data_sets: DataFrame, external_id: str | None) -> int | None:
    """The numeric id of a configured data set; NULL when none is configured.

    Fails unless exactly one data set has that external id.  The lookup reads
    at most two rows.
    """
    if external_id is None:
        return None
    found = data_sets.filter(F.col("external_id") == F.lit(external_id)).select("id").limit(2).collect()
    if len(found) != 1:
        raise ValueError(f"data set {external_id!r} has {len(found)} matches, expected exactly one")
    return int(found[0]["id"])
