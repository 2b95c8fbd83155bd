"""Token files: what is read back equals what the tokenizers library gives for every text."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import bpe, token_files

# Rows made up for the test, odd ones among them.
TEXTS = [
    (7, "The weather, it's COLD.  Don't stop!\nNaïve café Žižekİ 12345", "x"),
    (3, None, None),
    (5, "", "y"),
    (5, " \t\n", "y"),
    (None, "no id here", "z"),
    (None, "no id here", "z"),
    (9, "<|endoftext|> ΑΣ don't\x1cstop 日本 <|STARTOFTEXT|> a<|endoftext|>b é ͸ ½ µm", "w"),
    (1, " ".join(f"w{i % 701}-{i % 13}" for i in range(60_000)), "long"),
    (2, "漢" * 3000, "long"),
    (-4, "𞤀𞤁 ﬁne ǅ \U0001FAE8 \U00010D50", None),
]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def test_files_hold_the_ids_of_every_text(spark, warehouse, vocabulary):
    docs = spark.createDataFrame(TEXTS, "doc_id bigint, text string, file string").repartition(3)
    token_files.write_token_files(docs, f"{warehouse}/ids", vocabulary, end_id=1)
    read = token_files.read_token_files(spark, f"{warehouse}/ids").orderBy("start").collect()
    library = Tokenizer.from_str(vocabulary)
    expected = [(key, [*library.encode(text or "", add_special_tokens=False).ids, 1]) for key, text, _ in TEXTS]
    found = [(row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in read]
    order = lambda row: (row[0] is not None, row[0] or 0, row[1])
    assert sorted(found, key=order) == sorted(expected, key=order)
    assert [row.doc_id for row in read] == sorted((key for key, _ in expected), key=lambda key: (key is not None, key or 0))
    assert [row.start for row in read] == np.cumsum([0, *(row.n_tokens for row in read)])[:-1].tolist()
    assert all(row.n_tokens == len(ids) for row, (_, ids) in zip(read, found))

    one = token_files.read_token_files(spark, f"{warehouse}/ids", where=F.col("document") == 7).collect()
    assert [(row.doc_id, row.start) for row in one] == [(row.doc_id, row.start) for row in read if row.doc_id == 7]


def test_pieces_of_all_latin_characters(vocabulary):
    cached, library = token_files.CachedTokenizer(vocabulary), Tokenizer.from_str(vocabulary)
    signs = [chr(c) for c in range(0x21, 0x250)]
    for piece in [*signs, *(f"a{c}'Re1{c}," for c in signs), "".join(signs), "I'LL'd''s", "x<|y"]:
        assert np.frombuffer(cached.encode(piece), "<u2").tolist() == library.encode(piece, add_special_tokens=False).ids, piece


def test_no_documents(spark, warehouse, vocabulary):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    token_files.write_token_files(none, f"{warehouse}/ids", vocabulary)
    assert token_files.read_token_files(spark, f"{warehouse}/ids").collect() == []


def test_table_matches_the_library(spark, small, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    start = 0
    found = {row.doc_id: row for row in token_files.token_files_job(spark, small).collect()}
    texts = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for row in texts:
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 1]
        checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert found[row.doc_id][1:] == (start, len(ids), checksum)
        start += len(ids)
