"""Files written and read by tasks."""

import os

from pyspark.sql import functions as F
from millrace.sources import files


def test_only_named_files_are_read(spark, warehouse):
    rows = [(1, "same.pdf", b"one"), (2, "same.pdf", b"\x00\xff" * 1000), (3, "empty", b""), (4, "none", None), (5, "unread", b"x")]
    headers = spark.createDataFrame(rows, "id bigint, name string, content binary")
    assert files.write_files(headers, f"{warehouse}/store", F.col("id"), F.col("content")) == 4
    assert sorted(os.listdir(f"{warehouse}/store")) == ["1", "2", "3", "5"]
    found = files.read_files(headers.filter("id < 5"), f"{warehouse}/store", F.col("id")).collect()
    assert {r.id: (r.name, r.content) for r in found} == {i: (name, content) for i, name, content in rows[:4]}
    assert files.write_files(headers.limit(0), f"{warehouse}/none", F.col("id"), F.col("content")) == 0
