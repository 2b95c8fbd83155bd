"""The logbook stream equals the batch job, whatever the batches, stops and replays."""

import glob
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace import catalog
from millrace.plans import logbook as LB
from millrace.streaming import logbook_stream as LS


def normalized(df):
    entries = F.to_json(F.array_sort(F.map_entries("metadata")))
    return sorted(str(r) for r in df.withColumn("metadata", entries).collect())


def test_logbook_stream_with_stop_restart_equals_batch(spark, small, warehouse):
    src = spark.read.parquet(os.path.join(small, "raw_logbook.parquet"))
    # Land the table in five files by landing time; repeat the last file so exact repeats arrive again.
    parts = src.withColumn("__p", F.ntile(5).over(Window.orderBy("landed_at")))
    for i in range(1, 6):
        parts.filter(F.col("__p") == i).drop("__p").coalesce(1).write.parquet(f"{warehouse}/parts/p{i}")
    files = sorted(glob.glob(f"{warehouse}/parts/p*/*.parquet"))
    landing = f"{warehouse}/landing"
    os.makedirs(landing)
    for i, f in enumerate(files + files[-1:]):
        os.link(f, f"{landing}/{i:03d}.parquet")
    assets = catalog.table(spark, small, "asset_store")
    data_sets = catalog.table(spark, small, "data_sets")
    state = f"{warehouse}/state"
    try:
        LS.logbook_events_stream(spark, landing, assets, data_sets, state, max_files_per_trigger=1, stop_after_batches=3)
    except Exception as exc:
        assert "stopped before batch" in str(exc)
    streamed = LS.logbook_events_stream(spark, landing, assets, data_sets, state, max_files_per_trigger=1)
    batch = LB.logbook_events_job(spark, small, f"{warehouse}/batch")
    assert normalized(streamed) == normalized(batch)
