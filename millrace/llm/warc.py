"""Web archives (WARC 1.1) written and read by Spark, with repeated payloads stored once.

Archives are gzip files of records, written through Spark's text sink, so they
go to any store Spark can write to.  Reading runs line by line within a file
and cuts records by their Content-Length; a payload may hold anything, even
other records, and only one record at a time is put together in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.words import Scratch

# Smaller payloads are written again each time: a reference would take as much room.
MIN_SHARED_BYTES = 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = "record_id string, record_type string, target_uri string, date string, payload_digest string, refers_to string, payload binary"
_BATCH_BYTES = 8_000_000


def mark_revisits(records: DataFrame, order: str = "record_id", min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``records(record_id, target_uri, payload, ...)`` with ``payload_digest``, ``payload_bytes``, ``record_type`` and ``refers_to``.

    Of the records with equal payloads of at least ``min_bytes`` bytes, the one
    that is first by ``order`` is a response and the others revisit it.  Rows
    that share that first place are all responses.  A row without a place comes
    after all others.  A null payload is empty; revisits keep none.

    Only heads (ids, digests and sizes) are brought together by digest, so a
    payload that a large share of all records have stays spread.  Payloads move
    by record at most, and not at all while the revisits are few enough for
    Spark to broadcast.
    """
    sized = records.withColumn("payload", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")))
    sized = sized.withColumns({"payload_digest": F.sha2("payload", 256), "payload_bytes": F.length("payload").cast("long")})
    # What tells records apart; those alike in all of it share their fate.
    sized = sized.withColumn("__head", F.struct(F.col("record_id"), F.col(order).alias("place"), F.col("payload_digest").alias("digest")))
    heads = sized.where(F.col("payload_bytes") >= min_bytes).select("__head", F.col("__head.digest").alias("digest"))
    first = F.min(F.when(F.col("__head.place").isNotNull(), F.struct("__head.place", "__head.record_id")))
    originals = heads.groupBy("digest").agg(first.alias("first"), F.count("*").alias("copies")).where("copies > 1 and first is not null")
    revisits = heads.join(originals, "digest").where(~F.col("__head.place").eqNullSafe(F.col("first.place")))
    revisits = revisits.select("__head", F.col("first.record_id").alias("refers_to"), F.lit("revisit").alias("record_type")).distinct()
    marked = sized.drop("refers_to", "record_type").join(revisits, "__head", "left").drop("__head")
    revisit = F.col("record_type").isNotNull()
    return marked.withColumns({"payload": F.when(~revisit, F.col("payload")), "record_type": F.coalesce("record_type", F.lit("response"))})


def write_archives(records: DataFrame, path: str) -> None:
    """Write marked records, with new headers, as ``*.gz`` archives below the new folder ``path``."""
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, "[\r\n]+", " "), F.lit("\r\n")), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    revisit = F.col("record_type") == "revisit"
    block = F.when(revisit, http.cast("binary")).otherwise(F.concat(http.cast("binary"), F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.concat(F.lit("<"), F.col("record_id"), F.lit(">"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("target_uri")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        line("WARC-Refers-To", F.concat(F.lit("<"), F.col("refers_to"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}\r\n")).otherwise(F.lit("")),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
    )
    whole = records.select(head.alias("head"), block.alias("block"))
    sized = F.concat(F.col("head"), F.length("block").cast("string"), F.lit("\r\n\r\n")).cast("binary")
    # As a string, the bytes stay as they are; the sink ends each record with the two line ends the format asks for.
    text = whole.select(F.concat(sized, F.col("block")).cast("string").alias("value"))
    text.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def parse_records(lines: Iterable[bytes]) -> Iterator[dict]:
    """Records from the lines of one or more archives, each given without its line feed."""
    lines = iter(lines)
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue
        headers: dict[str, str] = {}
        for line in lines:
            name, _, value = line.decode("utf-8", "replace").partition(":")
            if not name.strip():
                break
            headers[name.strip().lower()] = value.strip()
        length, size, parts = int(headers.get("content-length", 0)), 0, []
        while size < length and (line := next(lines, None)) is not None:
            parts += [line, b"\n"]
            size += len(line) + 1
        block = b"".join(parts)[:length]
        if headers.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        revisit = headers.get("warc-type") == "revisit"
        yield {
            "record_id": headers.get("warc-record-id", "").strip("<>"),
            "record_type": headers.get("warc-type"),
            "target_uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha256:") or None,
            "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
            "payload": None if revisit else block,
        }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all gzip archives below ``path``; revisits have no payload of their own."""
    schema = pa.schema([(n, pa.binary() if n == "payload" else pa.string()) for n, _ in (c.split() for c in RECORD_SCHEMA.split(", "))])

    def parse(batches):
        rows, size = [], 0
        for record in parse_records(line for batch in batches for line in batch.column(0).to_pylist()):
            rows.append(record)
            size += len(record["payload"] or b"") + 500
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # A gzip file is never split, so each task sees whole archives, in order.
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(parse, RECORD_SCHEMA)


def without_payloads(records: DataFrame) -> DataFrame:
    """Records with the size and digest of their payload in its place."""
    digest = F.coalesce(F.sha2("payload", 256), "payload_digest")
    return records.withColumns({"payload_bytes": F.length("payload").cast("long"), "payload_digest": digest}).drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Records without payloads, where revisits have ``payload_bytes`` and ``payload_digest`` of the original response.

    A revisit whose original isn't among the records keeps its own digest and
    has no size.
    """
    originals = records.where("record_type = 'response'").dropDuplicates(["record_id"])
    originals = originals.select(F.col("record_id").alias("refers_to"), F.struct("payload_bytes", "payload_digest").alias("original"))
    revisit = F.col("record_type") == "revisit"
    revisits = records.where(revisit).join(originals, "refers_to", "left")
    revisits = revisits.withColumn("payload_bytes", F.col("original.payload_bytes"))
    revisits = revisits.withColumn("payload_digest", F.coalesce("original.payload_digest", "payload_digest"))
    return records.where(~revisit).unionByName(revisits.select(records.columns))


def archive_pages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per page: what the deduplicated archive, read back, says about it."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    record_id = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")))
    scratch = Scratch(spark, "archives")
    records = pages.select("page_id", record_id(F.col("page_id")).alias("record_id"), F.col("url").alias("target_uri"), F.col("html").alias("payload"))
    write_archives(mark_revisits(records, "page_id"), f"{scratch.folder}/warc")
    page = lambda column: F.expr(f"try_cast(substring({column}, 10) AS BIGINT)")
    read = scratch.keep(without_payloads(read_archives(spark, f"{scratch.folder}/warc")), "records")
    return resolve_revisits(read).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
