"""Archives, URL filters, quotations and the corpus pipeline, on small rows made up for the tests."""

import datetime
import hashlib

import corpus_pipeline
from millrace.llm import quotations, url_filters, warc

# Looks like archive records itself, to test that only lengths delimit records.
NESTED = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n" * 3 + "é\n"


def test_archives_survive_a_round_trip(spark, warehouse):
    pages = [(3, NESTED), (1, NESTED), (2, None), (4, ""), (5, "short"), (6, "short"), (7, "\r\n" * 60), (8, "\r\n" * 60), (9, "x" * 300_000), (None, NESTED)]
    rows = [(i, f"http://example.com/\r\nX: {i}", html) for i, html in pages]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{warehouse}/pages.parquet")
    found = {r.page_id: r for r in warc.archive_pages_job(spark, warehouse).collect()}
    assert len(found) == len(pages)
    for page, html in pages:
        content = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(content), hashlib.sha256(content).hexdigest())
    assert {p: r.refers_to for p, r in found.items() if r.record_type == "revisit"} == {3: 1, 8: 7, None: 1}


def test_lists_hold_as_of_the_day_of_the_fetch(spark):
    day = lambda text: datetime.date.fromisoformat(text)
    changes = [("spam", "bad.example", "2024-01-10", True), ("spam", "bad.example", "2024-03-01", False), ("ads", "x.bad.example", "2024-02-01", True), ("ads", None, "2024-02-01", True)]
    changes = spark.createDataFrame([(a, b, day(c), d) for a, b, c, d in changes], "list string, entry string, changed_at date, listed boolean")
    captures = [
        ("http://bad.example/a", "2024-01-09", []),
        ("http://bad.example/a", "2024-01-10", ["spam"]),
        ("https://u:p@X.bad.example:80/?q", "2024-02-29", ["ads", "spam"]),
        ("http://x.bad.example", "2024-03-01", ["ads"]),
        ("http://notbad.example", "2024-02-01", []),
        ("nonsense", "2024-02-01", []),
        (None, "2024-02-01", []),
    ]
    frame = spark.createDataFrame([(u, day(d), e) for u, d, e in captures], "url string, fetched_at date, expected array<string>")
    rows = url_filters.filter_urls(frame, changes).collect()
    assert len(rows) == len(captures) and all(r.on_lists == r.expected for r in rows)
    assert url_filters.filter_urls(frame.limit(0), changes).count() == 0


def test_lists_may_change_between_two_fetches_of_a_day(spark):
    """Made-up entries, hosts and URLs; times are in UTC."""
    changes = [
        ("spam", "bad.example", "2024-01-10T18:00:00Z", True),
        ("spam", "bad.example", "2024-01-10T20:00:00Z", False),
        ("ads", "https://News.example:443/Shop/", "2024-01-31T23:30:00Z", True),
        ("ads", "news.example/Shop", "2024-03-01T00:00:00Z", False),
    ]
    changes = spark.createDataFrame(changes, "list string, entry string, changed_at string, listed boolean")
    captures = [
        ("http://bad.example/a", "2024-01-10T09:00:00Z", []),
        ("http://bad.example/a", "2024-01-10T18:00:00Z", ["spam"]),
        ("http://bad.example/a", "2024-01-10T19:59:59Z", ["spam"]),
        ("http://bad.example/a", "2024-01-10T20:00:00Z", []),
        ("http://www.news.example/Shop/1?x=2", "2024-02-29T23:59:59Z", ["ads"]),
        ("http://news.example/Shop?x=2", "2024-02-01T00:00:00Z", ["ads"]),
        ("http://news.example/Shop", "2024-01-31T23:00:00Z", []),
        ("http://news.example/Shopping", "2024-02-01T00:00:00Z", []),
        ("http://news.example/", "2024-02-01T00:00:00Z", []),
        ("http://news.example/Shop", None, []),
    ]
    frame = spark.createDataFrame(captures, "url string, fetched_at string, expected array<string>")
    rows = url_filters.filter_urls(frame, changes).collect()
    assert len(rows) == len(captures) and [r for r in rows if r.on_lists != r.expected] == []
    assert url_filters.filter_urls(frame, changes.limit(0)).where("size(on_lists) > 0").count() == 0


def test_quotations_of_anything_else_stay(spark):
    """Made-up messages; two of them share their place in the conversation."""
    turns = [
        (1, 0, "How do I print one?\nAnd two?"),
        (1, 1, "> How do I print one?\nLike this:\n>>> print(1)\n1\n\n> And two?\nAs they say:\n> Practice makes perfect."),
        (1, 1, "First\n> How do I print one?\nlast"),
    ]
    rows = quotations.link_quotations(spark.createDataFrame(turns, "conv_id int, turn int, text string")).collect()
    assert sorted(r.text for r in rows if r.turn) == ["First\nlast", "Like this:\n>>> print(1)\n1\n\nAs they say:\n> Practice makes perfect."]
    assert quotations.link_quotations(spark.createDataFrame([], "conv_id int, turn int, text string")).count() == 0


def test_replies_follow_what_they_quote(spark):
    turns = [
        (1, 0, "Shall we meet?\nOn Monday?"),
        (1, 1, "> Shall we  meet?\nYes."),
        (1, 2, "> > Shall we meet?\n> Yes.\nWhere?"),
        (1, 3, "> On Monday?\nNo, Tuesday."),
        (1, 4, "A new matter"),
        (2, 0, "> quoted from elsewhere\nHello"),
        (None, 1, "> Yes.\nlost"),
        (3, 0, None),
    ]
    rows = quotations.link_quotations(spark.createDataFrame(turns, "conv_id int, turn int, text string")).collect()
    found = {(r.conv_id, r.turn): (r.text, r.reply_to, r.thread, r.depth) for r in rows}
    assert len(rows) == len(turns)
    assert found[1, 1] == ("Yes.", 0, 0, 1) and found[1, 2] == ("Where?", 1, 0, 2)
    assert found[1, 3] == ("No, Tuesday.", 0, 0, 1) and found[1, 4] == ("A new matter", None, 4, 0)
    assert found[2, 0] == ("> quoted from elsewhere\nHello", None, 0, 0) and found[None, 1][0] == "> Yes.\nlost"


def test_parts_and_rewrapped_quotations_are_found(spark):
    # Messages made up for the test.
    turns = [
        (1, 0, "Hi Bob,\nThe pump was replaced on Monday. It has run without\na fault since then. Can we close the order?\n- seal kit\n- gasket"),
        (1, 1, "> It has run without a fault since then.\nGood to hear."),
        (1, 2, "> The pump was replaced\n> on Monday. It has run\n> without a fault since then.\nWho did it?"),
        (1, 3, ">> It has run without\n>> a fault since then.\n> Good to\n> hear.\nIndeed."),
        (1, 4, "> - gasket\nWhich size?"),
        (1, 5, "> Never written by anyone.\nWhat?"),
    ]
    rows = quotations.link_quotations(spark.createDataFrame(turns, "conv_id int, turn int, text string")).collect()
    assert {r.turn: (r.text, r.reply_to, r.depth) for r in rows if r.turn} == {
        1: ("Good to hear.", 0, 1),
        2: ("Who did it?", 0, 1),
        3: ("Indeed.", 1, 2),
        4: ("Which size?", 0, 1),
        5: ("> Never written by anyone.\nWhat?", None, 0),
    }


def test_documents_stay_when_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "日本", None), (3, "12 !", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}


def test_pipeline_keeps_clean_documents_once(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    kept = corpus_pipeline.run(spark, small)
    assert kept.columns == [*docs.columns, "token_ids", "decoded_text"]
    assert 0.5 * docs.count() < kept.count() == kept.select("doc_id").distinct().count()
