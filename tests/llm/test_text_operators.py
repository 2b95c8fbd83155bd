"""Text operators against plain Python versions, on small rows made up for the tests."""

import collections
import os
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import bpe, decontamination, language_id, licenses, near_duplicates, quality, token_counts

SCHEMA = "doc_id bigint, text string, source string, lang string, text_passages string"
LONG = " ".join(f"word{i % 700}" for i in range(30_000))
ENGLISH = "the weather in the north was cold and the people stayed in their houses for most of the week " * 4
GERMAN = "das wetter im norden war kalt und die leute blieben die meiste zeit der woche in ihren häusern " * 4
ODD_ROWS = [
    (1, ENGLISH, "a", "en", "x"),
    (2, ENGLISH, "a", "en", "x"),
    (3, GERMAN, None, "de", None),
    (4, None, "a", None, None),
    (5, "", "b", "en", None),
    (6, "12 34 !!", None, None, "y"),
    (7, LONG, "b", None, None),
    (None, "no id here", "b", None, None),
    (8, "Released under the MIT License. CC-BY-NC, Apache License, Version 2.0", "a", None, None),
    (9, "<|endoftext|> ΑΣ naïve don't\x1cstop 日本 <|STARTOFTEXT|>", "a", None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_bpe_matches_the_tokenizers_library(docs, none):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    coded = bpe.encode_decode(docs, bpe.load_vocabulary())
    assert coded.columns == [*docs.columns, "token_ids", "decoded_text"]
    for row in coded.collect():
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded_text == reference.decode(ids, skip_special_tokens=False)
    assert bpe.encode_decode(none, bpe.load_vocabulary()).count() == 0


def test_very_long_words_take_little_memory():
    """Made-up words, the shorter ones against the library."""
    encoder = bpe.WordEncoder(bpe.load_vocabulary())
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    letters = np.random.default_rng(1).choice(list("abcdefghijklmnopqrstuvwxyz"), 4000)
    for text in ["".join(letters), "漢字" * 2000]:
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
    counter = token_counts.PieceCounter({"a": -1.0, "aa": -1.5, "▁a": -1.0})
    word = "".join(letters) * 25
    tracemalloc.start()
    ids = encoder.encode([word])[0]
    assert counter.count("a" * 100_001) == (1, 50_001)
    assert tracemalloc.get_traced_memory()[1] < 50_000_000 and len(ids) > 100_000
    tracemalloc.stop()


def test_token_counts_match_a_search_over_all_cuts(docs):
    scores = {"▁a": -1.0, "▁": -2.0, "a": -2.0, "b": -2.5, "ab": -2.0, "abb": -6.0, "▁ab": -3.5}
    counter = token_counts.PieceCounter(scores)

    def best(rest):
        if not rest:
            return (0.0, 0)
        size = len(rest[0].encode())
        options = [(best(rest[1:]), size * counter.byte_score, size)]
        options += [(best(rest[n:]), scores[rest[:n]], 1) for n in range(1, len(rest) + 1) if rest[:n] in scores]
        return max((score + own, count - pieces) for (score, count), own, pieces in options)

    for word in ("a", "ab", "abb", "babab", "aéb", "abbabba"):
        assert counter.count_word(word) == -best("▁" + word)[1], word
    counted = token_counts.count_tokens(docs, scores).collect()
    assert all(r.token_counts.n_words == len((r.text or "").split()) for r in counted)


def test_test_passages_match_a_plain_search(spark, docs, none):
    items = [(1, ENGLISH[100:200]), (2, "under the MIT license"), (3, None), (4, "..."), (None, "no id"), (5, "word1 word2 word3 " * 5), (6, LONG[500:700])]
    tests = spark.createDataFrame(items, "item_id bigint, text string")

    def plain(text):
        found, hit = words(text), set()
        named = set()
        for item, content in items:
            sought = words(content)
            size = min(10, len(sought))
            for i in range(len(sought) - size + 1 if size else 0):
                for j in range(len(found) - size + 1):
                    if found[j : j + size] == sought[i : i + size]:
                        hit.update(range(j, j + size))
                        named |= {str(item)} if item else set()
        return len(found), sorted(hit), sorted(named)

    small = docs.where("doc_id is null or doc_id <> 7")
    for block_bytes in (1_000_000, 100):
        rows = decontamination.find_test_passages(small, tests, block_bytes=block_bytes).collect()
        assert len(rows) == len(ODD_ROWS) - 1
        for row in rows:
            n, hit, named = plain(row.text)
            assert (row.test_passages.hit_words, row.test_passages.items) == (hit, named)
            assert row.test_passages.n_words == n or not hit
    assert decontamination.find_test_passages(none, tests).count() == 0
    assert decontamination.find_test_passages(small, tests.limit(0)).where("size(test_passages.items) > 0").count() == 0


def near_copies():
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(120)]
    rows = [(0, " ".join(base))]
    for i in range(1, 160):
        copy = list(base)
        for place in rng.integers(0, 120, rng.integers(0, 8)):
            copy[place] = f"x{rng.integers(0, 50)}"
        rows.append((i, " ".join(copy)))
    rows += [(200 + i, f"{i} " + " ".join(f"v{i}_{j}" for j in range(60))) for i in range(10)]
    return rows + [(300, None), (301, "  "), (302, "one two"), (303, "One  two"), (304, "two one"), (None, "one two")]


def test_near_duplicate_classes_match_all_pairs(spark):
    rows = near_copies()
    sets = {}
    for key, text in rows:
        found = (text or "").lower().split()
        size = min(5, len(found))
        if key is not None:
            sets[key] = {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if size else set()
    expected = {key: key for key in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    expected[a] = min(expected[a], expected[b])
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(v) for k, v in sets.items()}
    kept = near_duplicates.drop_near_duplicates(docs.unionByName(docs.where("doc_id = 200")))
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({*expected.values()})


def test_texts_of_one_template_rarely_meet(spark):
    """600 made-up texts of one template, each pair just below the threshold, and two copies that are above it."""
    template = [f"t{i}" for i in range(170)]
    texts = [" ".join(template[:80] + [f"own{i}_{j}" for j in range(31)] + template[80:]) for i in range(600)]
    docs = spark.createDataFrame([*enumerate(texts + [texts[5] + " end", "start " + texts[5]])], "doc_id bigint, text string")
    found = near_duplicates.near_duplicate_classes(docs).where("doc_id <> component_id").collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(600, 5), (601, 5)}
    sets = docs.select(F.col("doc_id").alias("class"), near_duplicates._shingles(F.col("text").cast("binary")).alias("shingles"))
    sets = sets.withColumns({"n": F.length("shingles") / 8, "component": F.col("class"), "outside": F.lit(True)})
    pairs = near_duplicates._rare_pairs(sets.withColumn("n", F.col("n").cast("long")), near_duplicates.SIMILARITY)
    assert {(5, 600), (5, 601), (600, 601)} <= {(r.a, r.b) for r in pairs.collect()} and pairs.count() < 2000


def test_rare_pairs_lose_no_similar_pair(spark):
    """Random made-up sets of many sizes against a comparison of all pairs."""
    rng = np.random.default_rng(3)
    base = rng.integers(1, 1 << 62, 400)
    sets = [np.unique(np.append(rng.choice(base[:size], int(size * share), replace=False), rng.integers(1, 1 << 62, extra)))
            for size, share, extra in zip(rng.integers(1, 400, 250), rng.uniform(0.8, 1, 250), rng.integers(0, 20, 250)) if int(size * share) + extra]
    rows = [(i, len(s), i, bool(i % 3), s.tobytes()) for i, s in enumerate(sets)]
    frame = spark.createDataFrame(rows, "class int, n long, component int, outside boolean, shingles binary")
    found = {(r.a, r.b) for r in near_duplicates._rare_pairs(frame, 0.75).collect()}
    common = lambda a, b: len(np.intersect1d(sets[a], sets[b]))
    similar = {(a, b) for b in range(len(sets)) for a in range(b) if (a % 3 or b % 3) and 175 * common(a, b) >= 75 * (len(sets[a]) + len(sets[b]))}
    assert len(similar) > 100 and similar <= found


def test_texts_that_share_a_key_are_documents_of_their_own(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a")), (1, text("b")), (1, text("b")), (2, text("b") + " more"), (2, text("c")), (3, text("a")), (4, None), (None, text("a"))]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame([rows[i] for i in (0, 1, 4, 6, 7)], "doc_id bigint, text string").collect()))


def test_quality_measures_match_plain_counts(docs, none):
    for row in quality.judge_documents(docs).join(docs, "doc_id").collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = collections.Counter(zip(found, found[1:], found[2:]))
        inside = {i + k for i, run in enumerate(zip(found, found[1:], found[2:])) if runs[run] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(found), sum(map(len, found)), len(inside))
        assert row.base_failed == (len(found) < 50 or 2 * len(inside) > len(found))
    assert quality.judge_documents(none).count() == 0


def test_common_lines_go_and_documents_of_little_else_are_rejected(spark):
    menu = " ".join(f"menu{i}" for i in range(60))
    own = lambda i, n: " ".join(f"t{i}_{j}" for j in range(n))
    rows = [(i, "site", f"{menu}\n{own(i, 80 if i % 2 else 10)}") for i in range(60)] + [(99, None, f"{menu}\n{own(99, 10)}")]
    kept = quality.keep_good_documents(spark.createDataFrame(rows, "doc_id int, source string, text string")).collect()
    with_menu = [r.doc_id for r in kept if "menu1" in r.text]
    assert {r.doc_id for r in kept} - {*with_menu} <= {i for i in range(60) if i % 2}
    assert 99 in with_menu and len(with_menu) <= 2 and len(kept) >= 31


def test_common_lines_go_from_hosts_of_any_size(spark):
    own = lambda host, i: " ".join(f"{host}{i}_{j}" for j in range(60))
    notice, rare, menu = "all rights reserved by us", "this one is quite rare", "home news sport weather contact"
    large = [(i, "large", f"{own('l', i)}\n" + (notice if i < 30 else rare if i < 50 else "")) for i in range(1000)]
    small = [(2000 + i, "small", f"{own('s', i)}\n{menu}\nline {i}") for i in range(10)]
    kept = quality.keep_good_documents(spark.createDataFrame(large + small, "doc_id int, source string, text string")).collect()
    lines = collections.Counter(line for r in kept for line in r.text.split("\n"))
    assert len(kept) == 1010
    assert (lines[notice], lines[rare], lines[menu]) == (1, 20, 1)
    assert all(lines[f"line {i}"] == 1 for i in range(10))


def test_programs_keep_their_lines_and_menus_go(spark):
    """Made-up programs that share short lines, and pages with a menu of one word a line."""
    program = lambda i: f"import os\nimport module{i}\n\ntry:\n" + "\n".join(f"    value{j} = call{i}_{j}({j})" for j in range(40))
    menu = ["Home", "News", "", "Sport", "Weather", "Contact"]
    page = lambda i: "\n".join([*menu, " ".join(f"word{i}_{j}" for j in range(60)), "Home"])
    rows = [(i, "code", program(i)) for i in range(60)] + [(100 + i, "pages", page(i)) for i in range(60)]
    kept = {r.doc_id: r.text for r in quality.keep_good_documents(spark.createDataFrame(rows, "doc_id int, source string, text string")).collect()}
    assert len(kept) == 120 and all(kept[i] == program(i) for i in range(60))
    assert sum("News" in kept[100 + i] for i in range(60)) == 1 and all(kept[100 + i].endswith("\nHome") for i in range(60))


def test_licences_are_found_where_they_stand(docs, none):
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(docs).collect()}
    assert [(p.word, p.label) for p in found[8].phrases] == [(1, "mit"), (5, "cc-by-nc"), (8, "apache-2")]
    assert not found[1].phrases and not found[4].notices and found[4].n_words == 0
    assert licenses.scan_licenses(none).count() == 0


def test_versions_and_variants_of_licences_are_told_apart():
    index = licenses.NoticeIndex(licenses.NOTICES, {})
    program = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{}"
    bsd = "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
    expected = {
        "This work is licensed under the GNU General Public License, version 3.": {"gpl-3"},
        "This work is licensed under the GNU General Public License, version 2.": {"gpl-2"},
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": {"lgpl-2.1"},
        "This work is licensed under a Creative Commons Attribution 4.0 International License": {"cc-by"},
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": {"cc-by-nc"},
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": {"cc-by-nc-sa"},
        program.format("General Public License", "; either version 2 of the License, or (at your option) any later version."): {"gpl-2"},
        program.format("Affero General Public License", ", either version 3 of the License, or (at your option) any later version."): {"agpl-3"},
        program.format("General Public License", "."): {"gpl"},
        bsd + "3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products": {"bsd-3"},
        bsd + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS": {"bsd-2"},
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.": {"mit"},
        "Licensed under version 2 of the GNU General Public License. This work is free.": {"gpl-2"},
        "It incorporates the terms and conditions of version 3 of the GNU General Public License.": set(),
        "We read about the GNU General Public License, version 3, yesterday.": set(),
    }
    for text, labels in expected.items():
        for around in ("", "some other words " * 300):
            assert {*index.scan([w.encode() for w in words(around + text + " " + around)])} == labels, text
    both = "This work is licensed under the GNU General Public License, version 2. Its library is licensed under the GNU Lesser General Public License, version 3."
    assert {*index.scan([w.encode() for w in words(both)])} == {"gpl-2", "lgpl-3"}


def test_notice_index_finds_every_block_above_the_threshold():
    index = licenses.NoticeIndex(licenses.NOTICES, collections.Counter({b"the": 9, b"of": 7, b"license": 2}))
    rng = np.random.default_rng(3)
    for label, texts in licenses.NOTICES.items():
        notice = words(texts[0])
        for _ in range(50):
            block = [w.encode() for w in notice if rng.random() < 0.85] + [b"filler"] * 5
            expected = {k for k, v in licenses.NOTICES.items() for t in v if len({*map(str.encode, words(t))} & {*block}) >= 0.8 * len({*words(t)}) - 1e-9}
            assert {*index.match(block)} == expected, label


def test_languages_of_held_out_documents(spark, small, docs, none):
    accuracy = [r.lang_pred == r.lang for r in language_id.languages_job(spark, small).where("held_out").join(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()]
    assert sum(accuracy) >= 0.95 * len(accuracy)
    model = language_id.fit(docs)
    shares = model.proportions(ENGLISH + GERMAN)
    assert set(shares) == {"en", "de"} and min(shares.values()) > 0.3
    found = {r.doc_id: r.languages for r in language_id.identify_languages(docs, model).collect()}
    assert found[4] == found[5] == found[6] == [] and found[3][0].language == "de"
    assert language_id.identify_languages(docs, language_id.fit(none)).where("size(languages) > 0").count() == 0
