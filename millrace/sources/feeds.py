"""RSS 2.0 alert feeds: one keyed raw row per feed item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RSS_SCHEMA = (
    "channel struct<item array<struct<guid string, title string, description string, link string, "
    "author string, category string, pubDate string>>>, _corrupt_record string"
)
# A guid is compared as written, spaces included.
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "ignoreSurroundingSpaces": "false"}
ITEM_FIELDS = ("title", "description", "link", "author", "category")


def ok_replies(replies: DataFrame, content_type: str) -> DataFrame:
    """Stored replies of one content type with a 2xx status."""
    return replies.filter(
        (F.col("content_type") == content_type) & F.col("http_status").between(200, 299)
    )


def _trim(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_feeds(feeds: DataFrame) -> DataFrame:
    """Feed items with their fetch: ``response_id, requested_at, position, item`` plus ``feed_ok``.

    A body that is not well-formed XML gives one row with ``feed_ok`` false
    and no item.
    """
    parsed = feeds.select(
        "response_id",
        "requested_at",
        F.from_xml("body", RSS_SCHEMA, XML_OPTIONS).alias("x"),
    )
    flagged = parsed.withColumn("feed_ok", F.col("x._corrupt_record").isNull() & F.col("x").isNotNull())
    return flagged.select(
        "response_id", "requested_at", "feed_ok", F.posexplode_outer("x.channel.item").alias("position", "item")
    )


def rss_items(feeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(items, quarantine)``: one row per distinct guid from the newest fetch, and rejected items or feeds."""
    rows = parse_feeds(feeds)
    guid = F.col("item.guid")
    good = rows.filter(F.col("feed_ok") & F.col("item").isNotNull())
    valid = good.filter(guid.isNotNull() & (F.length(guid) > 0))
    quarantine = rows.filter(~F.col("feed_ok")).select(
        "response_id", F.lit(None).cast("int").alias("position"), F.lit("malformed feed").alias("reason")
    ).unionByName(
        good.filter(guid.isNull() | (F.length(guid) == 0)).select(
            "response_id", "position", F.lit("missing guid").alias("reason")
        )
    )
    items = valid.select(
        guid.alias("guid"),
        *[_trim(F.col(f"item.{f}")).alias(f) for f in ITEM_FIELDS],
        F.col("item.pubDate").alias("publish_date_string"),
        F.unix_millis("requested_at").alias("last_updated_time"),
        "response_id",
        "position",
    )
    best = F.max_by(
        F.struct(*ITEM_FIELDS, "publish_date_string", "last_updated_time"),
        F.struct("last_updated_time", "response_id", "position"),
    )
    newest = items.groupBy("guid").agg(best.alias("b")).select(
        "guid", *[F.col(f"b.{f}").alias(f) for f in ITEM_FIELDS], "b.publish_date_string", "b.last_updated_time"
    )
    return newest, quarantine
