"""What each quality filter removes by itself and together with others, in any order they might run.

Documents are put in order and cut into segments, as in a search engine: within
a segment a document is known by its number, and each filter has the ascending
list of numbers that fail it.  What a filter removes after others is its list
less the union of theirs; both are found by searching the longer list for the
entries of the shorter one.  Sizes are summed over segments, so nothing but
counts is ever brought together.
"""

from __future__ import annotations

import itertools
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from millrace.llm.words import Scratch

# The number of possible orders limits the number of filters.
MAX_FILTERS = 7
# Documents of a segment at most.
SEGMENT = 65_536

MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 100, 80, 10
SYMBOLS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def _places(longer: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the entries of ``shorter`` belong in ``longer``, and whether they are there."""
    at = np.searchsorted(longer, shorter)
    return at, longer[np.minimum(at, len(longer) - 1)] == shorter if len(longer) else np.zeros(len(shorter), bool)


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Entries of both ascending lists."""
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    return shorter[_places(longer, shorter)[1]]


def less(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Entries of the ascending list ``a`` that ``b`` lacks."""
    if len(a) <= len(b):
        return a[~_places(b, a)[1]]
    at, found = _places(a, b)
    return np.delete(a, at[found])


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Entries of either ascending list."""
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    at, found = _places(longer, shorter)
    return np.insert(longer, at[~found], shorter[~found])


def removals(failing: list[np.ndarray], marked: list[np.ndarray]) -> list[tuple[int, int, int, list[int]]]:
    """Per set of filters gone before (as bits) and filter: how many it still removes, how many of each mark among them."""
    unions = [np.zeros(0, np.int64)]
    for before in range(1, 1 << len(failing)):
        last = before.bit_length() - 1
        unions.append(merge(unions[before ^ (1 << last)], failing[last]))
    found = []
    for before, gone in enumerate(unions):
        for at, fails in enumerate(failing):
            if not before >> at & 1:
                removed = less(fails, gone)
                found.append((before, at, len(removed), [len(common(removed, mark)) for mark in marked]))
    return found


def _segment_counts(n_filters: int, n_marks: int):
    """Counts the removals of every segment, whose rows are parts and failed conditions as bits."""
    kinds = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())]

    def count(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, SEGMENT):
                parts, flags = (column.to_numpy(zero_copy_only=False) for column in whole.slice(at, SEGMENT).columns)
                edges = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1), len(parts)]
                for start, end in itertools.pairwise(edges):
                    lists = [np.flatnonzero(flags[start:end] >> bit & 1) for bit in range(n_filters + n_marks)]
                    # First the documents of the segment, as if removed by no filter.
                    rows = [(-1, -1, end - start, []), *removals(lists[:n_filters], lists[n_filters:])]
                    columns = [[parts[start]] * len(rows), *zip(*rows)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["part", "before", "filter", "removed", "marked"])

    return count


def audit_filters(docs: DataFrame, part: str, filters: dict[str, Column], marks: dict[str, Column], order: list[str]) -> DataFrame:
    """One row per part of ``docs``, order of the filters and step: what the step does to the documents of the part.

    ``filters`` says when a document fails each filter; their names are single
    characters.  ``marks`` are conditions whose documents one would rather keep
    or lose.  Columns: the part, ``filter_order``, ``step``, and as numbers of
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    the step's filter, but removed before), ``unique_fails`` (failing no other
    filter), ``<mark>_lost`` among the removed, and ``shapley``, what the filter
    removes summed over all orders.

    Every row counts, repeated rows too.  A condition that is null counts as
    false.  Documents are numbered in the order of the columns ``order``; it
    bears on speed only.  An empty table has no parts.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"1 to {MAX_FILTERS} filters can be compared in all orders")
    names, n = list(filters), len(filters)
    conditions = [F.coalesce(condition, F.lit(False)) for condition in [*filters.values(), *marks.values()]]
    bits = sum((F.when(condition, 1 << at).otherwise(0) for at, condition in enumerate(conditions)), F.lit(0))
    keys = [f"order{i}" for i in range(len(order))]
    flags = docs.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), bits.cast("int").alias("bits"), *[F.col(c).alias(k) for c, k in zip(order, keys)])
    flags = Scratch(docs.sparkSession, "filter_audit").keep(flags, "flags")
    segments = flags.repartitionByRange("part", *keys).sortWithinPartitions("part", *keys).select("part", "bits")
    counts = segments.mapInArrow(_segment_counts(n, len(marks)), "part string, before int, filter int, removed bigint, marked array<bigint>")
    lost = [f"{mark}_lost" for mark in marks]
    sums = [F.sum(F.col("marked")[i]).alias(name) for i, name in enumerate(lost)]
    totals = counts.groupBy("part", "before", "filter").agg(F.sum("removed").alias("removed"), *sums)

    orders = [
        ("".join(names[at] for at in chosen), step, sum(1 << at for at in chosen[: step - 1]), chosen[step - 1])
        for chosen in itertools.permutations(range(n))
        for step in range(1, n + 1)
    ]
    steps = docs.sparkSession.createDataFrame(orders, "filter_order string, step int, before int, filter int")
    # A part has few counts: one per filter and set of filters before it.
    weights = steps.groupBy("before", "filter").agg(F.count("*").alias("weight"))
    others = F.lit((1 << n) - 1).bitwiseXOR(F.expr("shiftleft(1, filter)"))
    of_filter = totals.where("filter >= 0").join(F.broadcast(weights), ["before", "filter"]).groupBy("part", "filter")
    of_filter = of_filter.agg(
        F.sum(F.col("removed") * F.col("weight")).alias("shapley"),
        F.sum(F.when(F.col("before") == 0, F.col("removed"))).alias("failing"),
        F.sum(F.when(F.col("before") == others, F.col("removed"))).alias("unique_fails"),
    )
    documents = totals.where("filter < 0").select("part", F.col("removed").alias("documents"))
    joined = totals.join(of_filter, ["part", "filter"]).join(documents, "part").join(F.broadcast(steps), ["before", "filter"])
    gone = F.sum("removed").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    return joined.select(
        F.col("part").alias(part),
        "filter_order",
        "step",
        (F.col("documents") - gone).alias("kept"),
        "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"),
        "unique_fails",
        *lost,
        "shapley",
    )


def _measure(text: bytes) -> dict:
    words = text.split()
    return {
        "n_words": len(words),
        "n_distinct": len(set(words)),
        "n_capitals": len(text) - len(text.translate(None, _CAPITALS)),
        "n_chars": int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)),
        "has_symbols": len(text.translate(None, SYMBOLS)) < len(text),
        "digest": blake2b(text, digest_size=16).digest(),
    }


_MEASURES = pa.struct(
    [("n_words", pa.int64()), ("n_distinct", pa.int64()), ("n_capitals", pa.int64()), ("n_chars", pa.int64()), ("has_symbols", pa.bool_()), ("digest", pa.binary())]
)


@arrow_udf(from_arrow_type(_MEASURES))
def _measures(texts: pa.Array) -> pa.Array:
    return pa.array([_measure(text.as_py() or b"") for text in texts], _MEASURES)


def measure_documents(docs: DataFrame, key: str = "doc_id", part: str = "lang", text: str = "text") -> DataFrame:
    """``key``, ``part`` and what the usual filters look at, for every row of ``docs``.

    Measures: ``n_words`` and ``n_distinct`` words, ``n_capitals`` (A to Z),
    ``n_chars``, ``has_symbols`` and ``repeats`` (a row with a smaller key has
    the same text).  A null text counts as empty; a row without a key repeats
    nothing.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(part).alias("part"), _measures(F.col(text).cast("binary")).alias("m"))
    rows = Scratch(docs.sparkSession, "measures").keep(rows.select("key", "part", "m.*"), "measures")
    # Joined by key rather than by text: keys are spread evenly, while one text may make up a third of all rows.
    firsts = rows.where("key IS NOT NULL").groupBy("digest").agg(F.min("key").alias("key")).withColumn("first", F.lit(True))
    marked = rows.join(firsts, ["key", "digest"], "left").withColumn("repeats", F.col("key").isNotNull() & F.col("first").isNull())
    return marked.drop("digest", "first").withColumnsRenamed({"key": key, "part": part})


def filter_audit_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five common filters on the documents of each language, in all 120 orders.

    A: too few words, B: too few different words, C: too many capitals, D: has symbols, E: repeats an earlier text.
    """
    measured = measure_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang", "text"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    filters = {
        "A": F.col("n_words") < MIN_WORDS,
        "B": 100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > MAX_CAPITALS_PERCENT * F.col("n_chars"),
        "D": F.col("has_symbols"),
        "E": F.col("repeats"),
    }
    marks = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    audit = audit_filters(measured.join(labels, "doc_id", "left"), "lang", filters, marks, ["doc_id"])
    return audit.withColumnRenamed("lang", "part")
