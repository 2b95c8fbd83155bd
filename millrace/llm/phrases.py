"""Phrases whose words stand together more often than chance would have it.

Phrases are counted in a suffix tree cut off at the length of the longest
phrase, built piece by piece as in the ERA method.  First all word pairs are
counted, and pairs below the least count, which no phrase can contain, end the
suffixes that reach them.  The remaining suffixes, equal ones summed up, are
the leaves of the tree.  They are divided by their first words into groups that
fit a memory budget; a beginning that is too frequent for one group is divided
by the words that follow.  Each group builds its part of the tree by itself,
and a phrase occurs as often as the leaves below its node do.
"""

from __future__ import annotations

import collections

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.words import Scratch, blocks_of, run_hashes, word_hashes

LONGEST, MIN_COUNT, BEST = 5, 100, 2000
# Leaves of one group of beginnings.
GROUP_LEAVES = 1_000_000
# Frequent pairs are marked on so many bits; a marked pair that isn't frequent costs room, not correctness.
FILTER_BITS = 1 << 27
# Text that is worked on at once.
BLOCK_BYTES = 4_000_000

_CUTS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
# Words may hold the control characters below the tab.  One place up, they leave room for a separator that sorts first,
# so that all suffixes with the same first words are neighbours.
_RAISED = bytes.maketrans(bytes(range(9)) + b" ", bytes(range(1, 10)) + b"\x00")
_LOWERED = bytes.maketrans(bytes(range(10)), b" " + bytes(range(9)))


def split_pieces(text: bytes) -> bytes:
    """The lower-cased words of a text, a space between words and a line feed between pieces."""
    pieces = (b" ".join(piece.split()) for piece in text.lower().translate(_CUTS).split(b"\n"))
    return b"\n".join(filter(None, pieces))


def _blocks(batches):
    """``(language, pieces)`` of bounded size from Arrow batches of languages and texts."""
    for batch in batches:
        texts, sizes = collections.defaultdict(list), collections.Counter()
        for language, text in zip(*batch.columns):
            language, pieces = language.as_py(), split_pieces(text.as_py())
            while len(pieces) > BLOCK_BYTES:
                # Phrases never cross a line feed, so a long text may be cut there.
                end = pieces.rfind(b"\n", 0, BLOCK_BYTES)
                end = end if end >= 0 else pieces.find(b"\n")
                if end < 0:
                    break
                yield language, pieces[:end]
                pieces = pieces[end + 1 :]
            if pieces:
                texts[language].append(pieces)
                sizes[language] += len(pieces)
            if sizes[language] > BLOCK_BYTES:
                yield language, b"\n".join(texts.pop(language))
                del sizes[language]
        for language, found in texts.items():
            yield language, b"\n".join(found)


def _pairs(language: str, pieces: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ends of all words, whether a word follows in the same piece, and the hash of each word and the next."""
    data = np.frombuffer(pieces, np.uint8)
    ends = np.append(np.flatnonzero((data == 32) | (data == 10)), len(data))
    goes_on = data[ends[:-1]] == 32
    words = word_hashes(pieces)
    hashes = run_hashes(words, 2) if len(words) > 1 else np.zeros(0, np.uint64)
    return ends, np.append(goes_on, False), hashes ^ word_hashes(b"=" + language.encode())[0] if len(hashes) else hashes


def _frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """A bitmap in which every pair of words with at least ``min_count`` occurrences in its language is marked."""

    def count(batches):
        for language, pieces in _blocks(batches):
            _, goes_on, hashes = _pairs(language, pieces)
            pairs, counts = np.unique(hashes[goes_on[:-1]].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts.astype(np.int32))], ["pair", "count"])

    frequent = texts.mapInArrow(count, "pair bigint, count int").groupBy("pair").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)
    place = F.shiftrightunsigned("pair", 64 - FILTER_BITS.bit_length() + 1)
    # One row per 64 bits at most, whatever the number of pairs.
    marks = frequent.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("slot"))
    marks = marks.agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[marks["slot"].to_numpy()] = marks["bits"].to_numpy()
    return bitmap


def _leaves(texts: DataFrame, bitmap: np.ndarray, longest: int) -> DataFrame:
    """``(language, leaf, count)``: from every word, the words up to the first pair that isn't frequent."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)
    shift = np.uint64(64 - FILTER_BITS.bit_length() + 1)

    def cut(batches):
        for language, pieces in _blocks(batches):
            ends, goes_on, hashes = _pairs(language, pieces)
            places = (hashes >> shift).astype(np.int64)
            linked = np.append(shared.value[places >> 6] >> (places & 63) & 1 == 1, False) & goes_on
            # The last word of the suffix that begins with each word.
            last = np.arange(len(ends))
            reaches = linked.copy()
            for step in range(1, longest):
                last += reaches
                reaches = reaches & np.append(linked[step:], np.zeros(min(step, len(linked)), bool))
            starts = np.append(0, ends[:-1] + 1)
            pieces = pieces.translate(_RAISED)
            found = collections.Counter([pieces[a:b] for a, b in zip(starts.tolist(), ends[last].tolist())])
            counts = pa.array(found.values(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found, pa.binary()), counts], ["language", "leaf", "count"])

    return texts.mapInArrow(cut, "language string, leaf binary, count bigint").groupBy("language", "leaf").agg(F.sum("count").alias("count"))


def _grow(min_count: int):
    """Reads the sorted leaves of a group and gives the nodes with at least ``min_count`` occurrences.

    Nodes at either edge of a group may go on in the next one and are given
    whatever their count.
    """

    def grow(batches):
        # The path from the root to the last leaf: word, occurrences, whether the group began with it.
        path: list[list] = []
        language, out = None, []

        def close(depth: int, at_edge: bool = False) -> None:
            while len(path) > depth:
                _, count, began = path[-1]
                if count >= min_count or began or at_edge:
                    words = [node[0] for node in path]
                    out.append((language, b" ".join(words).translate(_LOWERED).decode("utf-8", "replace"), len(words), count))
                path.pop()

        first = True
        for batch in batches:
            for of, leaf, count in zip(*(column.to_pylist() for column in batch.columns)):
                words = leaf.split(b"\x00")
                if of != language:
                    close(0)
                    language = of
                shared = 0
                for node, word in zip(path, words):
                    if node[0] != word:
                        break
                    shared += 1
                close(shared)
                path.extend([word, 0, first] for word in words[shared:])
                for node in path:
                    node[1] += count
                first = False
            yield _nodes(out)
            out.clear()
        close(0, at_edge=True)
        yield _nodes(out)

    return grow


def _nodes(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [("language", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("count", pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, (_, kind) in enumerate(kinds)], [name for name, _ in kinds])


def count_phrases(docs: DataFrame, text: str = "text", language: str = "lang", longest: int = LONGEST, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with at least ``min_count`` occurrences, and the words of each language.

    The first table has ``language, phrase, words, count``, single words
    included, the second ``language, total``.  Overlapping occurrences count.
    Texts are lower-cased (A to Z) and cut at ``.,;:!?`` and line ends; a
    phrase never spans a cut.  A null language is ``und``; null and empty texts
    have no words.  Repeated rows count each time.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    texts = docs.where(F.length(text) > 0).select(F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("language"), F.col(text).cast("binary").alias("text"))
    leaves = scratch.keep(_leaves(texts, _frequent_pairs(texts, min_count), longest), "leaves")
    totals = leaves.groupBy("language").agg(F.sum("count").alias("total"))
    groups = leaves.repartitionByRange(blocks_of(leaves.count(), GROUP_LEAVES), "language", "leaf").sortWithinPartitions("language", "leaf")
    nodes = groups.mapInArrow(_grow(min_count), "language string, phrase string, words int, count bigint")
    counted = nodes.groupBy("language", "phrase", "words").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)
    return scratch.keep(counted, "counts"), totals


def find_collocations(counts: DataFrame, totals: DataFrame, best: int | None = BEST) -> DataFrame:
    """Phrases of two or more words by how much more often they occur than their parts would by chance.

    With ``n`` words in the language, a phrase seen ``a`` times whose parts are
    seen ``l`` and ``r`` times scores ``1000 * a * n / (l * r)``, rounded down,
    for the cut into two parts where that is least (the first of equals).  A
    phrase that is always part of the same longer phrase is left out.  Gives
    the ``best`` of each language, or all: ``language, rank, phrase, a, l, r,
    n, score``.  Equal scores go by ``a``, then by the bytes of the phrase.
    """
    phrases = counts.where("words > 1").select("language", "phrase", "words", F.col("count").alias("a"))
    words = F.split("phrase", " ")
    inner = "flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> array_join(slice(split(phrase, ' '), i, n), ' '))))"
    longer = phrases.where("words > 2").select("language", F.explode(F.expr(inner)).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("language", "phrase").agg(F.max("longer").alias("longer"))
    own = phrases.join(longer, ["language", "phrase"], "left").where("longer IS NULL OR longer < a").drop("longer")

    cuts = own.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumns({"left": F.array_join(F.slice(words, F.lit(1), F.col("cut")), " "), "right": F.array_join(F.slice(words, F.col("cut") + 1, F.col("words")), " ")})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("language", F.col("phrase").alias(side), F.col("count").alias(count)), ["language", side])
    # Products pass 64 bits; decimals of 15 digits each keep them exact.
    cuts = cuts.join(totals.withColumnRenamed("total", "n"), "language")
    exact = {name: F.col(name).cast("decimal(15,0)") for name in "alrn"}
    cuts = cuts.withColumns({"over": exact["a"] * exact["n"] * F.lit(1000).cast("decimal(4,0)"), "under": exact["l"] * exact["r"]})
    cuts = cuts.withColumn("score", F.expr("over div under"))
    scored = cuts.groupBy("language", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    scored = scored.select("language", "phrase", "a", "least.l", "least.r", "n", "least.score")
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(*order)))
    # With a limit, Spark keeps only so many rows of a language in each task before it brings them together.
    ranked = ranked if best is None else ranked.where(F.col("rank") <= best)
    return ranked.select("language", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrases_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    counts, totals = count_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return find_collocations(counts, totals).withColumnRenamed("language", "lang")
