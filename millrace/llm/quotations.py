"""Conversations rebuilt from quotations.

Messages answer others by quoting them, with one ``>`` per level before each
line.  Neighbouring lines of one level are joined and cut into sentences, so a
quotation may be a part of a message or be wrapped anew.  Every quoted sentence
is normalised, hashed and joined to the first message of the same conversation
that wrote it; the message that most of the directly quoted text comes from is
the one answered.  Quoted lines go where their text was found; quotations of
anything else stay, since they are nowhere else.  What remains is each message's
own text, in an order in which answers follow what they answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.words import Scratch


# Sentences end after their closing mark and at empty lines.
_ENDS = r"""(?<=[.!?…]["'”’»)\]]{0,2})\s+|(?<=[。！？])|\n\s*\n"""
# Headings, greetings and list items have no closing mark.  A line break may end them or lie within a sentence, so texts
# are cut in three ways: at no line break, at those before a capital letter, and at all.
_CUTS = [_ENDS, rf"{_ENDS}|\n(?=\p{{Lu}})", rf"{_ENDS}|\n"]


def _lines(text: str) -> F.Column:
    """Lines as ``(level, content, line)``: the number of quote marks, what follows them, and both."""
    lines = F.split(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "\r\n?", "\n"), "\n")
    marks = lambda line: F.when(line.startswith(">"), F.regexp_extract(line, "^[> ]+", 0)).otherwise("")
    return F.transform(
        lines,
        lambda line: F.struct(
            F.length(F.regexp_replace(marks(line), " ", "")).alias("level"),
            line.substr(F.length(marks(line)) + 1, F.length(line)).alias("content"),
            line.alias("line"),
        ),
    )


def _sentences(messages: DataFrame, text: str) -> DataFrame:
    """One row per sentence, as ``level``, ``content`` and ``first`` and ``last`` line (from 1) of the run of lines it is in."""
    others = [c for c in messages.columns if c != text]
    # \0 begins a run of lines of one level, \1 ends its level and the number of its first line.
    lines = messages.withColumn(text, F.translate(text, "\0\1", "  ")).select(*others, _lines(text).alias("lines"))
    begin = lambda line, i: F.concat(F.lit("\0"), line["level"].cast("string"), F.lit("\1"), (i + 1).cast("string"), F.lit("\1"))
    same = lambda line, i: line["level"].eqNullSafe(F.get(F.col("lines"), i - 1)["level"])
    joined = F.transform("lines", lambda line, i: F.concat(F.when(same(line, i), "\n").otherwise(begin(line, i)), line["content"]))
    runs = lines.select(*others, F.explode(F.split(F.array_join(joined, ""), "\0")).alias("run")).where("run <> ''")
    part = lambda n: F.split_part("run", F.lit("\1"), F.lit(n))
    runs = runs.select(*others, part(1).try_cast("int").alias("level"), part(2).try_cast("int").alias("first"), part(3).alias("run"))
    runs = runs.withColumn("last", F.col("first") + F.length("run") - F.length(F.translate("run", "\n", "")))
    cut = F.array_distinct(F.flatten(F.array(*[F.split("run", ends) for ends in _CUTS])))
    return runs.select(*others, "level", "first", "last", F.explode(cut).alias("content"))


def link_quotations(messages: DataFrame, conversation: str = "conv_id", order: str = "turn", text: str = "text") -> DataFrame:
    """``messages`` with their own text only, plus ``reply_to``, ``thread`` and ``depth``, sorted for reading.

    ``reply_to`` is the ``order`` value of the message answered, ``thread`` that
    of the message the exchange began with and ``depth`` the number of answers
    in between.  A quotation is known by any whole sentence or line in it and
    then removed; one that no earlier message of the conversation wrote stays.  A
    message that quotes nothing known begins a thread of its
    own, and so does one whose conversation or order is null.  Rows that share
    conversation and order count as one message for links, and all stay.
    Columns of ``messages`` that have the new names are replaced.
    """
    scratch = Scratch(messages.sparkSession, "quotations")
    # Messages may share their place, but lines are only removed from the text they were found in.
    key = [F.col(conversation).alias("conv"), F.col(order).alias("at"), F.xxhash64(text).alias("version")]
    sentences = _sentences(messages.select(*key, F.col(text).alias("text")).where("conv is not null and at is not null"), "text")
    normal = F.lower(F.trim(F.regexp_replace("content", r"\s+", " ")))
    sentences = sentences.withColumn("content", normal).where("content <> ''")
    sentences = scratch.keep(sentences.select("conv", "at", "version", "first", "last", "level", F.xxhash64("content").alias("hash"), F.length("content").alias("size")), "sentences")

    written = sentences.where("level = 0").groupBy("conv", "hash").agg(F.min("at").alias("source"))
    quoted = sentences.where("level > 0").distinct()
    found = scratch.keep(quoted.join(written, ["conv", "hash"]).where("source < at"), "found")
    known = found.groupBy("conv", "at").agg(F.collect_set(F.struct("version", "first", "last")).alias("known"))
    sources = found.select("conv", "at", "level", "source", "hash", "size").distinct().groupBy("conv", "at", "level", "source").agg(F.sum("size").alias("size"))
    # The outermost quotation is of the message answered, deeper ones are of what that one quoted.
    parents = sources.groupBy("conv", "at").agg(F.max_by("source", F.struct(-F.col("level"), "size", "source")).alias("reply_to"))
    parents = scratch.keep(parents, "parents")

    # Each round doubles the steps a message looks back.
    paths = parents.select("conv", "at", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"))
    while True:
        above = paths.select("conv", F.col("at").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("steps"))
        looked = paths.join(above, ["conv", "thread"], "left")
        looked = scratch.keep(looked.select("conv", "at", F.coalesce("next", "thread").alias("thread"), (F.col("depth") + F.coalesce("steps", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")), "paths")
        paths = looked.drop("moved")
        if looked.where("moved").isEmpty():
            break
    links = parents.join(paths, ["conv", "at"]).join(known, ["conv", "at"]).select(F.col("conv").alias("__conv"), F.col("at").alias("__at"), F.struct("reply_to", "thread", "depth", "known").alias("__link"))

    of_text = F.filter("__link.known", lambda run: run["version"] == F.xxhash64(text))
    gone = F.flatten(F.transform(of_text, lambda run: F.sequence(run["first"], run["last"])))
    gone = F.coalesce(gone, F.array().cast("array<int>"))
    # Bound once, so that lines aren't cut anew for each of them.
    kept = lambda lines: F.transform(F.array_except(F.sequence(F.lit(1), F.size(lines)), gone), lambda i: F.get(lines, i - 1)["line"])
    own = F.transform(F.array(_lines(text)), kept)[0]
    joined = messages.join(links, (F.col(conversation) == F.col("__conv")) & (F.col(order) == F.col("__at")), "left")
    threaded = joined.withColumns(
        {
            text: F.trim(F.regexp_replace(F.array_join(own, "\n"), r"^\n+|\n+$", "")),
            "reply_to": F.col("__link.reply_to"),
            "thread": F.coalesce("__link.thread", order),
            "depth": F.coalesce("__link.depth", F.lit(0)),
        }
    )
    return threaded.drop("__conv", "__at", "__link").orderBy(conversation, "thread", order)
