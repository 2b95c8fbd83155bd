"""Finding passages of benchmark test items in documents.

Items are cut into windows of ten words.  The search is that of Wu and Manber
with words as its alphabet: a table of shifts, keyed by the last two words under
the search position, skips places where no window can end; where one can, the
hash of its last and first words selects the few windows worth comparing, and
comparing them word by word settles it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from millrace.llm.words import alphanumeric_words, blocks_of

WINDOW_WORDS = 10
# Bytes of item texts that are searched for at once, in one broadcast table; the table takes some 70 times as much.
BLOCK_BYTES = 1_000_000


class WindowTable:
    """Shift table and buckets for windows that all have ``length`` words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.skip = length - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, tuple]] = defaultdict(dict)

    def add(self, window: tuple, items: tuple) -> None:
        for end in range(self.block, self.length + 1):
            block = window[end - self.block : end]
            self.shifts[block] = min(self.shifts.get(block, self.skip), self.length - end)
        bucket = self.buckets[window[-self.block :] + window[: self.block]]
        known = bucket.setdefault(window, items)
        if known[-1] != items[0]:
            bucket[window] = known + items

    def search(self, words: list[bytes]) -> Iterator[tuple[int, tuple]]:
        """Start and items of every occurrence of a window."""
        length, block, skip, shifts = self.length, self.block, self.skip, self.shifts
        end = length
        while end <= len(words):
            last = tuple(words[end - block : end])
            shift = shifts.get(last, skip)
            if shift:
                end += shift
                continue
            start = end - length
            for window, items in self.buckets.get(last + tuple(words[start : start + block]), {}).items():
                if window == tuple(words[start:end]):
                    yield start, items
            end += 1


class WindowSearch:
    """All windows of some items: one table for full windows and one for each length of shorter items."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], width: int = WINDOW_WORDS):
        self.tables: dict[int, WindowTable] = {}
        once: dict[bytes, bytes] = {}
        for item, text in items:
            words = tuple(once.setdefault(word, word) for word in alphanumeric_words(text))
            source = (item,)
            length = min(width, len(words))
            for start in range(len(words) - length + 1 if length else 0):
                self.tables.setdefault(length, WindowTable(length)).add(words[start : start + length], source)

    def find(self, text: bytes) -> tuple[int, list[int], list[str]]:
        """Number of words, places of the words within any occurrence, and the items found."""
        words = alphanumeric_words(text)
        hit: set[int] = set()
        items: set = set()
        for table in self.tables.values():
            for start, found in table.search(words):
                hit.update(range(start, start + table.length))
                items.update(found)
        return len(words), sorted(hit), sorted(items - {None})


def _searched(texts, search):
    """The search of one block of items as a column."""

    @arrow_udf("struct<n_words:bigint,hit_words:array<int>,items:array<string>>")
    def find(batch: pa.Array) -> pa.Array:
        found = [search.value.find(text or b"") for text in batch.to_pylist()]
        counts, hits, items = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
            names=["n_words", "hit_words", "items"],
        )

    return find(texts)


def find_test_passages(
    docs: DataFrame, tests: DataFrame, text: str = "text", test_id: str = "item_id", test_text: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with a column ``test_passages``: a struct of

    - ``n_words``: words of the text,
    - ``hit_words``: places (from 0) of the words within an occurrence of a window,
    - ``items``: sorted ids, as text, of the test items with occurring windows.

    A null or empty text has no words and no hits.  Test items without words
    are never found; an item without an id marks words, but isn't listed.  A
    column of ``docs`` named ``test_passages`` is replaced, all others stay.

    Test texts are broadcast in blocks of about ``block_bytes``.  With more
    than one block, documents are searched once per block and the finds, keyed
    by a digest of the text, are brought together.
    """
    sc = docs.sparkSession.sparkContext
    items = tests.select(F.col(test_id).cast("string").alias("item"), F.col(test_text).cast("binary").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = blocks_of(total, block_bytes)
    items = items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    searches = [sc.broadcast(WindowSearch((r.item, bytes(r.text)) for r in items.where(F.col("block") == b).toLocalIterator())) for b in range(blocks)]
    texts = F.col(text).cast("binary")
    if blocks == 1:
        return docs.withColumn("test_passages", _searched(texts, searches[0]))
    found = None
    for block, search in enumerate(searches):
        part = docs.select(F.sha2(texts, 256).alias("digest"), _searched(texts, search).alias("found"), F.lit(block).alias("block"))
        part = part.where("digest is not null")
        found = part if found is None else found.unionByName(part)
    merged = (
        found.dropDuplicates(["digest", "block"])
        .groupBy(F.col("digest").alias("__digest"))
        .agg(
            F.max("found.n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.hit_words")))).alias("hit_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items"),
        )
    )
    merged = merged.select("__digest", F.struct("n_words", "hit_words", "items").alias("__found"))
    none = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("items"))
    joined = docs.withColumn("__digest", F.sha2(texts, 256)).join(merged, "__digest", "left")
    return joined.withColumn("test_passages", F.coalesce("__found", none)).drop("__digest", "__found")


def test_passages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and a digest of the items they come from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_test_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "test_passages.n_words",
        F.size("test_passages.hit_words").cast("long").alias("n_hit"),
        F.size("test_passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("test_passages.items", ","), 256).alias("items_sha256"),
        (F.size("test_passages.hit_words") > 0).alias("contaminated"),
    )
