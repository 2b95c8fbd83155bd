"""Near-duplicate documents: MinHash bands propose pairs, odd sketches sift them, full shingle sets settle them.

A document is the set of its runs of five words.  Documents with equal sets
are one class, and all further work is on classes.  Bands of MinHash samples
put classes that may be similar into common buckets.  A pair of a bucket is
verified in two steps: the samples of a class, folded into a bitmap by parity,
tell from the population count of the XOR of two bitmaps about how many samples
differ; pairs that may reach the threshold are then compared set by set.

A bucket is never expanded into all its pairs.  First each member is compared
with the smallest class of the bucket only, and what is linked forms
components.  Then the members outside a bucket's largest component are compared
with one member of it, another one in every bucket, which gathers the rest of
large groups.  Whoever is still outside is joined with other components on rare
shingles: two sets that are similar enough share one of their few rarest.  So
texts of one template that stay below the threshold don't meet in pairs.  Two
members in different components can't both belong to the largest, so no pair
that could still join two components is left out.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType

from millrace.llm.components import connected_components
from millrace.llm.words import Scratch, shingle_hashes

SIMILARITY = 0.75
SAMPLES = 512
# 40 bands of 5 samples miss a pair at the threshold once in 50,000 cases.
BANDS, BAND_ROWS = 40, 5
SKETCH_BITS = 1024
# Sets are joined by levels of size, each so many times as large as the one below.
LEVEL = 1.05
# Times that members outside the largest component of a bucket are compared with one member of it.
PROBES = 1
# Standard deviations by which a sketch may miss the threshold before its pair is dismissed.
SLACK = 5

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 32, (SAMPLES, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, (SAMPLES, 1), dtype=np.uint32)
_PLACES = _rng.integers(0, 1 << 63, SAMPLES, dtype=np.uint64) | np.uint64(1)
_BAND_FACTORS = _rng.integers(0, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """``SAMPLES`` MinHash samples of a set of 64-bit hashes."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 4096):
        least = np.minimum(least, (values[start : start + 4096] * _FACTORS + _SHIFTS).min(axis=1))
    return least


def odd_sketch(samples: np.ndarray) -> bytes:
    """A bitmap whose bits tell whether an odd number of samples fell on them."""
    places = ((samples + np.arange(SAMPLES, dtype=np.uint64)) * _PLACES) >> np.uint64(64 - int(math.log2(SKETCH_BITS)))
    return np.packbits((np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)).tobytes()


def most_odd_bits(similarity: float = SIMILARITY) -> int:
    """The population count beyond which two sketches are surely less similar than ``similarity``.

    Each sample that differs puts two marks on the XOR of the bitmaps; of
    ``n`` marks on ``z`` bits, z/2 * (1 - exp(-2n/z)) bits stay odd.
    """
    marks = 2 * SAMPLES * (1 - similarity)
    fade = math.exp(-2 * marks / SKETCH_BITS)
    of_samples = 2 * math.sqrt(SAMPLES * similarity * (1 - similarity)) * fade
    of_places = math.sqrt(SKETCH_BITS * (1 - fade * fade)) / 2
    return math.ceil(SKETCH_BITS / 2 * (1 - fade) + SLACK * math.hypot(of_samples, of_places))


SIGNATURE = (
    StructType()
    .add("n_shingles", LongType())
    .add("set_key", BinaryType())
    .add("bands", ArrayType(LongType()))
    .add("sketch", BinaryType())
)


@arrow_udf(SIGNATURE)
def _signature(texts: pa.Array) -> pa.Array:
    counts, keys, bands, sketches = [], [], [], []
    for text in texts.to_pylist():
        shingles = shingle_hashes(text or b"")
        counts.append(len(shingles))
        if not len(shingles):
            keys.append(None), bands.append(None), sketches.append(None)
            continue
        samples = minhash(shingles)
        keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
        rows = samples[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64) + np.uint64(1)
        bands.append((rows * _BAND_FACTORS).sum(axis=1, dtype=np.uint64).view(np.int64))
        sketches.append(odd_sketch(samples.astype(np.uint64)))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
        names=["n_shingles", "set_key", "bands", "sketch"],
    )


@arrow_udf(BinaryType())
def _shingles(texts: pa.Array) -> pa.Array:
    return pa.array([shingle_hashes(text or b"").tobytes() for text in texts.to_pylist()], pa.binary())


@arrow_udf(ArrayType(LongType()))
def _unpacked(packed: pa.Array) -> pa.Array:
    return pa.array([np.frombuffer(shingles, np.int64) for shingles in packed.to_pylist()], pa.list_(pa.int64()))


@arrow_udf(IntegerType())
def _odd_bits(one: pa.Array, other: pa.Array) -> pa.Array:
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint64).reshape(len(x), -1) for x in (one, other))
    return pa.array(np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int32))


@arrow_udf(LongType())
def _common(one: pa.Array, other: pa.Array) -> pa.Array:
    # The sets are read where they lie: a batch of long ones is large enough without copies.
    sets = lambda packed: (np.frombuffer(x.as_buffer(), np.uint64) for x in packed)
    return pa.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(sets(one), sets(other))], pa.int64())


def _attach(pairs: DataFrame, sets: DataFrame, value: str) -> DataFrame:
    """``pairs(a, b, ...)`` with ``value`` of both classes as ``value_a`` and ``value_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("class").alias(side), F.col(value).alias(f"{value}_{side}")), side)
    return pairs


def _linked(pairs: DataFrame, sets: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """Those of ``pairs(a, b, n_a, n_b)`` whose sets are similar enough."""
    percent = round(100 * similarity)
    near = _attach(pairs, sets, "sketch").where(_odd_bits("sketch_a", "sketch_b") <= most_odd_bits(similarity)).drop("sketch_a", "sketch_b")
    both = _attach(near, sets, "shingles").withColumn("common", _common("shingles_a", "shingles_b"))
    links = both.where(F.col("common") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("common")) * percent)
    return scratch.keep(links.select("a", "b"), "links")


def _split_buckets(bucketed: DataFrame, components: DataFrame) -> DataFrame:
    """Members of buckets that hold more than one component, with their own and the bucket's largest one."""
    placed = bucketed.join(components.withColumnRenamed("node", "class"), "class", "left")
    placed = placed.withColumn("component", F.coalesce("component", "class"))
    counted = placed.groupBy("band", "value", "component").agg(F.count("*").alias("size"))
    largest = F.max_by("component", F.struct("size", "component"))
    split = counted.groupBy("band", "value").agg(largest.alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    return placed.join(split.drop("parts"), ["band", "value"])


def _pairs(met: DataFrame) -> DataFrame:
    """``(a, b, n_a, n_b)`` with the smaller class first, from the classes ``class`` and ``c`` of sizes ``n`` and ``m``."""
    in_order = F.col("class") < F.col("c")
    ordered = lambda one, other: F.when(in_order, F.col(one)).otherwise(F.col(other))
    return met.select(ordered("class", "c").alias("a"), ordered("c", "class").alias("b"), ordered("n", "m").alias("n_a"), ordered("m", "n").alias("n_b"))


def _rare_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of ``sets(class, n, component, outside, shingles)`` in different components that may be similar enough.

    One set of each pair is ``outside``.  Shingles are ordered by how many sets
    hold them, rarest first.  If two sets need ``c`` common shingles, the first
    of these is among the first ``n - c + 1`` of either set (prefix filter), and
    behind it both have enough shingles left (positional filter).  As ``c``
    follows from both sizes, a set has a prefix for each level of size (length
    filter).
    """
    percent = round(100 * similarity)
    needed = lambda n, m: F.ceil((n + m) * percent / (100 + percent))
    shingles = sets.select("class", "n", "component", "outside", F.explode(_unpacked("shingles")).alias("shingle"))
    # Shingles of one component only can't be common to a pair, so they take the first places and go.
    holders = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("component").alias("one"), F.max("component").alias("other"), F.max("outside").alias("any_outside")
    )
    shared = shingles.join(holders.where("one < other and any_outside").select("shingle", "holders"), "shingle")
    own = Window.partitionBy("class")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("holders", "shingle"))
    level = F.floor(F.log("n") / math.log(LEVEL)).cast("int")
    levels_apart = math.ceil(math.log(1 / similarity) / math.log(LEVEL)) + 1
    placed = shared.select("class", "n", "component", "outside", "shingle", place.alias("place"), level.alias("level"))
    # The longest prefix that any size of the other set asks for.
    placed = placed.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
    placed = placed.withColumn("apart", F.explode(F.sequence(F.lit(0), F.lit(levels_apart))))
    n, least_of = F.col("n"), lambda level: F.floor(F.pow(F.lit(LEVEL), level)) - 1
    larger = placed.withColumn("low", F.col("level") - F.col("apart"))
    larger = larger.where(F.col("place") <= n - needed(n, F.greatest(F.ceil(n * percent / 100), least_of(F.col("low")))) + 1)
    smaller = placed.withColumns({"low": F.col("level"), "level": F.col("level") + F.col("apart")})
    smaller = smaller.where(F.col("place") <= n - needed(n, F.greatest(n - 1, least_of(F.col("level")))) + 1)
    smaller = smaller.select("shingle", "level", "low", *[F.col(x).alias(y) for x, y in zip(("class", "n", "component", "place", "outside"), "cmkqo")])

    left = 1 + F.least(F.col("n") - F.col("place"), F.col("m") - F.col("q"))
    fits = (F.col("component") != F.col("k")) & (left >= needed(F.col("n"), F.col("m")))
    on = ["shingle", "level", "low"]
    met = larger.where("outside").join(smaller, on).where(fits)
    met = met.unionByName(larger.where("not outside").join(smaller.where("o"), on).where(fits))
    return _pairs(met).distinct()


def _joined(components: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """Components once more links are known."""
    if links.isEmpty():
        return components
    return connected_components(components.toDF("a", "b").unionByName(links), scratch)


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per distinct non-null key of ``docs``: the key, ``n_shingles`` and ``component_id``.

    Documents are linked if their shingle sets have a Jaccard similarity of at
    least ``similarity``; ``component_id`` is the smallest key that can be
    reached over links, the document itself included.  A null or blank text
    has no shingles and is linked with nothing.  Rows without a key are left
    out; rows that share a key count as the one whose set is largest.
    """
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    signed = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), _signature(F.col(text).cast("binary")).alias("s")).select("doc", "s.*")
    signed = scratch.keep(signed, "signatures")
    members = signed.groupBy("doc").agg(F.max(F.struct("n_shingles", "set_key")).alias("s")).select("doc", "s.*")
    own_class = members.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc").alias("class"))
    signatures = signed.select("set_key", "n_shingles", "bands", "sketch", F.col("doc").alias("class"))
    classes = signatures.join(own_class, ["set_key", "class"]).dropDuplicates(["class"])

    # Buckets with more than one class.
    banded = classes.select("class", F.col("n_shingles").alias("n"), F.posexplode("bands").alias("band", "value"))
    shared = banded.groupBy("band", "value").agg(F.min("class").alias("first"), F.count("*").alias("size")).where("size > 1").drop("size")
    bucketed = scratch.keep(banded.join(shared, ["band", "value"]), "buckets")
    candidates = bucketed.select("class").distinct()
    texts = docs.select(F.col(key).alias("class"), F.col(text).cast("binary").alias("text")).join(candidates, "class", "left_semi")
    sketches = classes.select("class", "set_key", "sketch")
    sets = texts.select("class", _shingles("text").alias("shingles"))
    if_repeated = F.max_by("shingles", F.length("shingles"))
    sets = scratch.keep(sets.groupBy("class").agg(if_repeated.alias("shingles")).join(sketches, "class"), "sets")

    sizes = (100 * F.least("n_a", "n_b") >= round(100 * similarity) * F.greatest("n_a", "n_b"))
    first_sizes = classes.select(F.col("class").alias("first"), F.col("n_shingles").alias("n_a"))
    to_first = bucketed.where("class <> first").select("first", F.col("class").alias("b"), F.col("n").alias("n_b")).distinct()
    to_first = to_first.join(first_sizes, "first").select(F.col("first").alias("a"), "b", "n_a", "n_b").where(sizes)
    links = _linked(to_first, sets, similarity, scratch)
    components = connected_components(links, scratch)
    for probe in range(PROBES):
        split = scratch.keep(_split_buckets(bucketed, components), "split_buckets")
        chosen = F.min_by(F.struct(F.col("class").alias("c"), F.col("n").alias("m")), F.xxhash64("class", "band", F.lit(probe)))
        inner = split.where("component = largest").groupBy("band", "value").agg(chosen.alias("inner")).select("band", "value", "inner.*")
        met = split.where("component <> largest").join(inner, ["band", "value"])
        components = _joined(components, _linked(_pairs(met).where(sizes).distinct(), sets, similarity, scratch), scratch)

    split = scratch.keep(_split_buckets(bucketed, components), "split_buckets")
    placed = split.groupBy("class").agg(F.max("n").alias("n"), F.max("component").alias("component"), F.max(F.expr("component <> largest")).alias("outside"))
    met = _rare_pairs(placed.join(sets.select("class", "shingles"), "class"), similarity)
    components = _joined(components, _linked(met.where(sizes), sets, similarity, scratch), scratch)
    found = components.select(F.col("node").alias("class"), "component")

    placed = members.join(own_class, "set_key", "left").join(found, "class", "left")
    return placed.select(F.col("doc").alias(key), "n_shingles", F.coalesce("component", "class", "doc").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest key.

    Of rows that share key and text one stays; rows that share only the key are
    documents of their own.  Documents without a key can't be told apart from
    others and all stay.
    """
    keyed = docs.select(F.col(key).alias("__key")).dropna()
    repeated = keyed.groupBy("__key").agg(F.count("*").alias("rows")).where("rows > 1").select("__key")
    unique = repeated.isEmpty()
    both = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    rows = docs.withColumn("__row", F.col(key) if unique else F.when(F.col(key).isNotNull(), both))
    found = near_duplicate_classes(rows, "__row", text)
    kept = rows.join(found.where("__row <> component_id").select("__row"), "__row", "left_anti")
    if not unique:
        match = F.col(key) == F.col("__key")
        kept = kept.join(repeated, match, "left_anti").unionByName(kept.join(repeated, match, "left_semi").dropDuplicates(["__row"]))
    return kept.select(docs.columns)


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the group of near copies it belongs to, and whether it is the one to keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_classes(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))
