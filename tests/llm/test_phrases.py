"""Phrase counts and scores against plain Python."""

import collections
import itertools
import re

import pyarrow as pa
import pytest

from millrace.llm import phrases


def plain_counts(rows, longest=5):
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for at, size in itertools.product(range(len(words)), range(1, longest + 1)):
                if at + size <= len(words):
                    counts[lang or "und", tuple(words[at : at + size])] += 1
    return counts, totals


def plain_collocations(counts, totals, least, best):
    found = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    inside = collections.Counter()
    for (lang, words), a in found.items():
        for start, end in itertools.combinations(range(len(words) + 1), 2):
            if 1 < end - start < len(words):
                key = lang, words[start:end]
                inside[key] = max(inside[key], a)
    out = collections.defaultdict(list)
    for (lang, words), a in found.items():
        if inside[lang, words] < a:
            n = totals[lang]
            parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            out[lang].append((-score, -a, " ".join(words).encode(), l, r, n))
    return {(lang, rank, p.decode(), -a, l, r, n, -s) for lang, rows in out.items() for rank, (s, a, p, l, r, n) in enumerate(sorted(rows)[:best], 1)}


@pytest.fixture(params=[1_000_000, 300])
def group_leaves(request, monkeypatch):
    monkeypatch.setattr(phrases, "GROUP_LEAVES", request.param)


def test_phrases_of_the_table(spark, small, group_leaves):
    rows = [tuple(row) for row in spark.read.parquet(f"{small}/documents.parquet").select("lang", "text").collect()]
    counts, totals = plain_counts(rows)
    expected = plain_collocations(counts, totals, 100, 2000)
    assert {tuple(row) for row in phrases.phrases_job(spark, small).collect()} == expected and expected


# Texts made up for the test.
ODD = [
    (None, "New York, New York! new\x01york new york\x0cnew\tyork  is NEW"),
    ("x", None),
    ("x", ""),
    ("x", " .,; "),
    ("x", "a a a a a a a"),
    ("x", "a\x00b c a\x00b c a\x08 a\x00 a b c É é"),
    ("und", "new york is new york"),
    ("y", "of the of the. of the people " * 2000),
    ("y", "of the of the. of the people " * 2000),
    ("y", "very long " * 30_000),
]


def test_blocks_hold_all_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 50)
    texts = ["one two. three four " * 20, "a" * 200, "", "b" * 60 + ". c. " + "d" * 70, "last. words"]
    batch = pa.RecordBatch.from_arrays([pa.array(["x", "y", "x", "y", "x"]), pa.array([t.encode() for t in texts])], ["language", "text"])
    found = collections.defaultdict(collections.Counter)
    for language, pieces in phrases._blocks([batch]):
        found[language].update(pieces.decode().split("\n"))
    plain = lambda chosen: collections.Counter(p for i in chosen for p in phrases.split_pieces(texts[i].encode()).decode().split("\n") if p)
    assert found == {"x": plain([0, 2, 4]), "y": plain([1, 3])}


def test_odd_texts(spark):
    docs = spark.createDataFrame(ODD, "lang string, text string").selectExpr("lang", "text", "1 AS phrase", "2 AS language")
    counts, totals = phrases.count_phrases(docs, min_count=2)
    plain, sums = plain_counts(ODD)
    assert {(r.language, tuple(r.phrase.split(" "))): r["count"] for r in counts.collect()} == {k: v for k, v in plain.items() if v >= 2}
    assert {r.language: r.total for r in totals.collect()} == {k: v for k, v in sums.items() if v}
    assert {tuple(row) for row in phrases.find_collocations(counts, totals, 7).collect()} == plain_collocations(plain, sums, 2, 7)


def test_no_texts_and_large_numbers(spark):
    none = phrases.find_collocations(*phrases.count_phrases(spark.createDataFrame([], "lang string, text string")))
    assert none.collect() == []
    a, l, r, n = 900_000_000_001, 900_000_000_007, 999_000_000_003, 400_000_000_000_003
    counts = spark.createDataFrame([("x", "p", 1, l), ("x", "q", 1, r), ("x", "p q", 2, a)], "language string, phrase string, words int, count bigint")
    found = phrases.find_collocations(counts, spark.createDataFrame([("x", n)], "language string, total bigint")).collect()
    assert [tuple(row) for row in found] == [("x", 1, "p q", a, l, r, n, 1000 * a * n // (l * r))]
