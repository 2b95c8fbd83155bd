"""Tables on plain Parquet that only ever grow.

Each run of a job appends its rows under the run's number, as the partition
``load_run=<number>`` of the table's folder.  A keyed table is reduced to the
newest row per key when it is read, and a side output such as quarantined rows
is read run by run.  Nothing is changed or removed in place, so a job may read
the table it adds to.  Where history grows too long to reduce at each reading,
store the same rows with ``MERGE INTO`` in a table format that has it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

RUN = "load_run"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def last_run(spark: SparkSession, path: str) -> int:
    """The highest run number in the table at ``path``, 0 before the first run."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return 0
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    return max((int(name.split("=")[1]) for name in names if name.startswith(f"{RUN}=")), default=0)


def add_run(df: DataFrame, path: str, run: int | None = None) -> DataFrame:
    """Append ``df`` as the next run of the table at ``path`` (or as ``run``) and return the run's stored rows."""
    spark = df.sparkSession
    target = f"{path}/{RUN}={run or last_run(spark, path) + 1}"
    df.write.mode("append").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


class KeyedTable:
    """A Parquet table at ``path`` with a fixed schema and, when read, one row per ``key``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, key: str = "external_id"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = key

    def last_run(self) -> int:
        return last_run(self.spark, self.path)

    def read(self, before: int | None = None) -> DataFrame:
        """The newest row per key (of the runs below ``before`` if given); rows without a key all stay."""
        if not self.last_run():
            return self.spark.createDataFrame([], self.schema)
        names = self.schema.names
        stored = StructType([*self.schema.fields]).add("_deleted", BooleanType()).add(RUN, LongType())
        rows = self.spark.read.schema(stored).parquet(self.path)
        if before is not None:
            rows = rows.filter(F.col(RUN) < before)
        newest = F.max_by(F.struct(*[c for c in names if c != self.key], "_deleted"), RUN).alias("row")
        keyed = rows.filter(F.col(self.key).isNotNull()).groupBy(self.key).agg(newest).filter(~F.col("row._deleted"))
        return keyed.select(self.key, "row.*").select(*names).unionByName(rows.filter(F.col(self.key).isNull()).select(*names))

    def upsert(
        self,
        updates: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        run: int | None = None,
    ) -> DataFrame:
        """Insert or replace the rows of the keys in ``updates`` and return the table.

        ``updates`` holds one row per key.  ``merge(stored, updates)`` gives
        the new rows where updates don't simply replace stored ones; it sees
        only the stored rows of the updated keys.  A micro-batch passes its
        number as ``run``, so a replay meets the table as it was before.
        """
        if merge is not None:
            stored = self.read(before=run)
            if self.last_run():
                updates = land(updates, f"{self.path}_updates", "updates")
                stored = stored.join(updates.select(self.key), self.key, "left_semi").select(*self.schema.names)
            updates = merge(stored, updates)
        return self.change(updates.withColumn("_deleted", F.lit(False)), run)

    def replace(self, rows: DataFrame, run: int | None = None) -> DataFrame:
        """Make ``rows``, one per key, the whole content: stored keys that they lack are removed."""
        rows = land(rows.select(*self.schema.names), f"{self.path}_updates", "rows")
        gone = self.read(before=run).select(self.key).join(rows, self.key, "left_anti")
        changes = rows.withColumn("_deleted", F.lit(False)).unionByName(gone.withColumn("_deleted", F.lit(True)), allowMissingColumns=True)
        return self.change(changes, run)

    def delete(self, keys: DataFrame) -> DataFrame:
        """Remove the rows of ``keys`` (distinct, in the key column) and return the table."""
        nothing = {f.name: F.lit(None) for f in self.schema.fields if f.name != self.key}
        return self.change(keys.withColumns({**nothing, "_deleted": F.lit(True)}))

    def change(self, rows: DataFrame, run: int | None = None) -> DataFrame:
        """Append changed rows, one per key; a true ``_deleted`` removes the key.  Returns the table."""
        columns = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        add_run(rows.select(*columns, "_deleted"), self.path, run)
        return self.read(before=run and run + 1)


def append(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet folder ``path`` (run records, quarantine rows)."""
    df.write.mode("append").parquet(path)


def read_appended(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet landing folder (or a single Parquet file) as a streaming source.

    The file source watches folders; a single file is read through its folder
    with a name filter, so a table kept as one file can be replayed as a
    stream too.
    """
    fs, jpath = _fs(spark, path)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    folder = str(jpath.getParent().toString())
    return reader.option("pathGlobFilter", jpath.getName()).parquet(folder)


def land(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` once to a new folder below ``folder`` and return it read back.

    Intermediate results are landed this way so later steps read them
    instead of recomputing them; each call takes a fresh folder, so nothing
    written earlier is ever replaced or removed.
    """
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
