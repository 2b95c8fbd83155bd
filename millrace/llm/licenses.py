"""Licence notices in documents: named phrases, and passages that contain most of a notice's words.

The second part is an exact set-similarity join of notices and text blocks.
Words are ordered by how many documents have them, rarest first.  A block that
shares enough words with a notice must share one among the first few of both
(prefix filter), must have enough words itself (length filter) and must have
enough words left after the shared one (positional filter).  What passes all
three is counted in full.

Versions and variants of a licence share most of their words.  Their notices
count only around the words that tell them apart, such as name and version.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from millrace.llm.notices import NOTICES, TELLING
from millrace.llm.words import alphanumeric_words

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Share of a notice's distinct words that a block must contain.
CONTAINMENT = 0.8


class NoticeIndex:
    """Notices indexed by the rarest of their words."""

    def __init__(self, notices: Mapping[str, Sequence[str]], frequencies: Mapping[bytes, int], threshold: float = CONTAINMENT):
        self.order = lambda word: (frequencies.get(word, 0), word)
        self.notices: list[tuple[str, frozenset, int]] = []
        self.first: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.lengths: list[int] = []
        for label, texts in notices.items():
            for text in texts:
                words = alphanumeric_words(text.encode())
                self.lengths.append(len(words))
                ordered = sorted(set(words), key=self.order)
                needed = math.ceil(threshold * len(ordered) - 1e-9)
                for place, word in enumerate(ordered[: len(ordered) - needed + 1]):
                    self.first[word].append((len(self.notices), place))
                self.notices.append((label, frozenset(ordered), needed))
        self.longest = max(self.lengths, default=1)
        self.vocabulary = frozenset().union(*(words for _, words, _ in self.notices))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "order"} | {"ranks": {w: i for i, w in enumerate(sorted(self.vocabulary, key=self.order))}}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.order = self.ranks.__getitem__

    def match(self, block: Sequence[bytes]) -> dict[str, float]:
        """The labels of all notices the block contains, each with the largest share of a notice's words found."""
        shared = sorted(self.vocabulary.intersection(block), key=self.order)
        tried, found = set(), {}
        for place, word in enumerate(shared):
            for number, at in self.first.get(word, ()):
                label, words, needed = self.notices[number]
                left = 1 + min(len(words) - at, len(shared) - place) - 1
                if number in tried or len(shared) < needed or left < needed:
                    continue
                tried.add(number)
                common = len(words.intersection(shared))
                if common >= needed:
                    found[label] = max(found.get(label, 0.0), common / len(words))
        return found

    def scan(self, words: list[bytes]) -> dict[str, float]:
        """The labels of all notices in a text, each with the largest share of a notice's words found in one passage.

        Notices with telling words are sought around these, others in blocks
        that overlap so far that every passage as long as a notice lies within
        one.  A licence without a version (``gpl``) is left out if the text has
        a notice of one of its versions (``gpl-3``).
        """
        found: dict[str, float] = {}
        likely = self.match(words)
        if likely.keys() & TELLING.keys():
            found |= self.told(words, likely)
        if likely.keys() - TELLING.keys():
            for start in range(0, max(1, len(words) - self.longest), self.longest):
                for label, share in self.match(words[start : start + 2 * self.longest]).items():
                    if label not in TELLING:
                        found[label] = max(found.get(label, 0.0), share)
        return {k: v for k, v in found.items() if k.startswith("cc-") or not any(other.startswith(f"{k}-") for other in found)}

    def told(self, words: list[bytes], labels: Iterable[str]) -> dict[str, float]:
        """Matches of notices with telling words, each within its own length before and after these."""
        joined = b" " + b" ".join(words) + b" "
        found: dict[str, float] = {}
        for label in TELLING.keys() & labels:
            notices = [(wanted, needed, size) for (of, wanted, needed), size in zip(self.notices, self.lengths) if of == label]
            at = counted = 0
            for place in TELLING[label].finditer(joined):
                at, counted = at + joined.count(b" ", counted, place.start()), place.start()
                for wanted, needed, size in notices:
                    common = len(wanted.intersection(words[max(0, at - size) : at + size]))
                    if common >= needed:
                        found[label] = max(found.get(label, 0.0), common / len(wanted))
        return found


def phrase_places(words: list[bytes], phrases: Mapping[str, str] = PHRASES) -> list[tuple[int, str]]:
    """Where the words of a phrase stand one after the other: place of the first word (from 0) and label."""
    joined = b" " + b" ".join(words) + b" "
    found = []
    for phrase, label in phrases.items():
        sought = b" " + phrase.encode() + b" "
        at = joined.find(sought)
        while at >= 0:
            found.append((joined.count(b" ", 0, at), label))
            at = joined.find(sought, at + 1)
    return sorted(found)


def word_frequencies(docs: DataFrame, vocabulary: frozenset, text: str = "text") -> dict[bytes, int]:
    """In how many documents each word of the vocabulary is, over all documents; one number per word comes back."""

    def count(batches):
        totals: Counter = Counter()
        for batch in batches:
            for content in batch.column(0).to_pylist():
                totals.update(vocabulary.intersection(alphanumeric_words(content)))
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.binary()), pa.array(totals.values(), pa.int64())], names=["word", "n"])

    texts = docs.select(F.col(text).cast("binary").alias("text")).dropna()
    counts = texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


def scan_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, text: str = "text") -> DataFrame:
    """``docs`` with a column ``licenses``: a struct of

    - ``n_words``: words of the text,
    - ``phrases``: every place of a named phrase, as ``(word, label)``,
    - ``notices``: every notice whose words a passage contains, as ``(label, share)``.

    A null text counts as empty.  A column of ``docs`` named ``licenses`` is
    replaced, all others stay.  The notices are a parameter of fixed size.
    """
    unordered = NoticeIndex(notices, {})
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices, word_frequencies(docs, unordered.vocabulary, text)))
    places = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
    shares = pa.list_(pa.struct([("label", pa.string()), ("share", pa.float64())]))

    @arrow_udf("struct<n_words:bigint,phrases:array<struct<word:bigint,label:string>>,notices:array<struct<label:string,share:double>>>")
    def scanned(texts: pa.Array) -> pa.Array:
        rows = []
        for content in texts.to_pylist():
            words = alphanumeric_words(content or b"")
            phrases = [{"word": at, "label": label} for at, label in phrase_places(words)]
            rows.append({"n_words": len(words), "phrases": phrases, "notices": [{"label": k, "share": v} for k, v in index.value.scan(words).items()]})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("phrases", places), ("notices", shares)]))

    return docs.withColumn("licenses", scanned(F.col(text).cast("binary")))


def licenses_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the licence phrases and notices it holds, where the phrases are, and how sure the find is."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    phrases, notices = F.col("licenses.phrases"), F.col("licenses.notices")
    labels = lambda *arrays: F.array_join(F.array_sort(F.array_distinct(F.concat(*arrays))), ",")
    return scan_licenses(docs).select(
        "doc_id",
        "licenses.n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["word"]).alias("first_word"),
        F.array_max(phrases["word"]).alias("last_word"),
        labels(phrases["label"]).alias("base_labels"),
        labels(phrases["label"], notices["label"]).alias("labels"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(F.coalesce(F.array_max(notices["share"]), F.lit(0.0))).alias("score"),
    )
