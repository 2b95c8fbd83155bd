"""Quality rules: length and repetition of a document, and lines it shares with too many others of its host.

Every line is normalised (lower case, single spaces) and hashed, and each hash
is counted over the distinct texts of the host.  Lines above the limit are
navigation, notices and other furniture; they are removed, and a document of
which too little remains is rejected.  A short common line goes only with
several common neighbours: ``import os`` stands in many programs and belongs to
each, while the entries of a menu come together.  One text, that with the
smallest digest, keeps each common line, so a passage that many near copies
share isn't lost with all of them.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from millrace.llm.words import Scratch, run_hashes, word_hashes

MIN_WORDS = 50
# Share of words within repeated runs of three words that fails a document.
MAX_REPEATED = 0.5
# A line is common if several distinct texts of its host have it, and these are more than this share of them or more
# than so many.  The number holds for every host, however large; on hosts of up to 400 texts the share is the lower limit.
COMMON_SHARE, COMMON_TEXTS = 0.05, 20
# Words that make a common line furniture by itself, and common lines in a row that go however short they are.
LONG_LINE, LONG_RUN = 5, 5
# Share of its words that a document must keep once common lines are gone.
MIN_LEFT = 0.3

_SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_LINES = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64()), ("at", pa.list_(pa.int32()))]))


def line_hash(words: list[bytes]) -> int:
    return int.from_bytes(blake2b(b" ".join(words).lower(), digest_size=8).digest(), "little", signed=True)


def repeated_words(words: np.ndarray, width: int = 3) -> int:
    """How many words lie in runs of ``width`` words that occur more than once."""
    if len(words) < width:
        return 0
    _, kind, count = np.unique(run_hashes(words, width), return_inverse=True, return_counts=True)
    inside = np.zeros(len(words), bool)
    for k in range(width):
        inside[k : len(words) - width + 1 + k] |= count[kind] > 1
    return int(inside.sum())


def measure(text: bytes) -> dict:
    words = word_hashes(text)
    space = text.count(b" ") + sum(map(text.count, (b"\t", b"\n", b"\v", b"\f", b"\r")))
    continued = int(((np.frombuffer(text, np.uint8) & 0xC0) == 0x80).sum())
    seen: set[bytes] = set()
    repeats = 0
    # Per line, its words and where it stands among the lines that have any.
    lines: dict[int, tuple[int, list[int]]] = {}
    number = 0
    for line in text.split(b"\n"):
        if of_line := line.split():
            repeats += line in seen
            seen.add(line)
            lines.setdefault(line_hash(of_line), (len(of_line), []))[1].append(number)
            number += 1
    return {
        "n_words": len(words),
        "word_chars": len(text) - space - continued,
        "n_symbols": sum(text.count(s) for s in _SYMBOLS),
        "n_dup_lines": repeats,
        "n_repeat_words": repeated_words(words),
        "lines": [{"line": k, "words": words, "at": at} for k, (words, at) in lines.items()],
    }


def furniture(common: list[tuple[int, list[int]]]) -> tuple[int, list[int]]:
    """The words and numbers of the lines to remove, from the words and places of a text's common lines."""
    words = {at: n for n, places in common for at in places}
    removed, run = [], []
    for at in [*sorted(words), None]:
        if run and at != run[-1] + 1:
            removed += run if len(run) >= LONG_RUN else [line for line in run if words[line] >= LONG_LINE]
            run = []
        run.append(at)
    return sum(words[line] for line in removed), removed


def _identity(key: str, host: str, text: str) -> F.Column:
    """Tells rows apart also where keys are null or repeated; equal rows share it."""
    return F.concat_ws(":", F.coalesce(F.col(key).cast("string"), F.lit("")), F.hex(F.xxhash64(host, text)))


def judge_documents(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """One row per distinct document: ``row_id``, the key, the measures, ``base_failed``, ``common_lines`` and ``kept``.

    ``common_lines`` has the numbers of the lines to remove, among those that
    have words.  A null text counts
    as empty and fails for its length.  Documents without a host form a host of
    their own.
    """

    @arrow_udf(f"struct<{','.join(f'{m}:bigint' for m in MEASURES)},lines:array<struct<line:bigint,words:bigint,at:array<int>>>>")
    def measured(texts: pa.Array) -> pa.Array:
        fields = [*[pa.field(m, pa.int64()) for m in MEASURES], pa.field("lines", _LINES)]
        return pa.array([measure(t or b"") for t in texts.to_pylist()], pa.struct(fields))

    @arrow_udf("struct<removed:bigint,lines:array<int>>")
    def to_remove(common: pa.Array) -> pa.Array:
        found = [furniture([(line["words"], line["at"]) for line in lines]) for lines in common.to_pylist()]
        removed, lines = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(lines, pa.list_(pa.int32()))], ["removed", "lines"])

    scratch = Scratch(docs.sparkSession, "quality")
    rows = docs.select(
        _identity(key, host, text).alias("row_id"),
        F.col(key).alias("doc"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.xxhash64(text).alias("digest"),
        measured(F.col(text).cast("binary")).alias("m"),
    )
    rows = scratch.keep(rows.select("row_id", "doc", "host", "digest", "m.*"), "measures")
    lines = rows.select("row_id", "host", "digest", F.explode("lines").alias("l")).select("row_id", "host", "digest", "l.*")
    counts = lines.select("host", "line", "digest").distinct().groupBy("host", "line").agg(F.count("*").alias("texts"), F.min("digest").alias("keeper"))
    hosts = rows.select("host", "digest").distinct().groupBy("host").agg(F.count("*").alias("host_texts"))
    limit = F.least(F.lit(float(COMMON_TEXTS)), COMMON_SHARE * F.col("host_texts"))
    common = counts.where("texts > 1").join(hosts, "host").where(F.col("texts") > limit)
    removed = lines.join(common.select("host", "line", "keeper"), ["host", "line"]).where("digest <> keeper").dropDuplicates(["row_id", "line"])
    removed = removed.groupBy("row_id").agg(F.collect_list(F.struct("words", "at")).alias("common"))
    removed = removed.select("row_id", to_remove("common").alias("r")).select("row_id", "r.removed", F.col("r.lines").alias("common_lines"))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    judged = rows.drop("lines", "host", "digest").dropDuplicates(["row_id"]).join(removed, "row_id", "left")
    return judged.select(
        "row_id",
        F.col("doc").alias(key),
        *MEASURES,
        failed.alias("base_failed"),
        F.coalesce("common_lines", F.array().cast("array<int>")).alias("common_lines"),
        (~failed & (left >= MIN_LEFT * F.col("n_words"))).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """The documents that pass, in their own columns, without the lines they share with too many others."""

    @arrow_udf("string")
    def without(texts: pa.Array, lines: pa.Array) -> pa.Array:
        out = []
        for content, common in zip(texts.to_pylist(), lines.to_pylist()):
            if not common:
                out.append(content)
                continue
            drop, number, kept = set(common), -1, []
            for line in content.split(b"\n"):
                with_words = bool(line.strip())
                number += with_words
                if not with_words or number not in drop:
                    kept.append(line)
            out.append(b"\n".join(kept))
        return pa.array(out, pa.binary()).cast(pa.string())

    good = judge_documents(docs, key, host, text).where("kept").select(F.col("row_id").alias("__row"), F.col("common_lines").alias("__lines"))
    joined = docs.withColumn("__row", _identity(key, host, text)).join(good, "__row")
    return joined.withColumn(text, without(F.col(text).cast("binary"), F.col("__lines"))).select(docs.columns)


def quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its measures, whether it fails the base rules and whether it is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return judge_documents(docs).drop("row_id", "common_lines")
