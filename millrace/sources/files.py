"""File bytes: written to and read from a folder, one file per row, by the tasks that hold the rows.

Only the files that rows name are opened, and no bytes are shuffled.  Folders
may be local, on HDFS, S3 or GCS, whatever ``pyarrow.fs`` knows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

# Bytes that a task hands on at once, unless a single file is larger.
BATCH_BYTES = 32_000_000


def write_files(rows: DataFrame, folder: str, name: Column, content: Column) -> int:
    """Write one file per row whose ``content`` isn't NULL to ``folder``; returns how many.

    Names must differ and are plain file names.  A task that runs again writes
    the same files with the same bytes.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            for file_name, data in zip(*batch.columns):
                with filesystem.open_output_stream(f"{root}/{file_name}") as file:
                    file.write(data.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["written"])

    files = rows.select(name.cast("string").alias("name"), content.alias("content")).filter(F.col("content").isNotNull())
    return files.mapInArrow(write, "written bigint").agg(F.sum("written")).first()[0] or 0


def read_files(rows: DataFrame, folder: str, name: Column, content: str = "content") -> DataFrame:
    """``rows`` with the bytes of the file that each row names in ``folder``, NULL where there is none.

    A column ``content`` that ``rows`` has already is replaced.
    """
    kept = [c for c in rows.columns if c != content]
    schema = StructType([*rows.select(kept).schema, StructField(content, BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            first, size, found = 0, 0, []
            for at, file_name in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                data = None
                if file_name is not None:
                    try:
                        with filesystem.open_input_stream(f"{root}/{file_name}") as file:
                            data = file.read()
                    except FileNotFoundError:
                        pass
                found.append(data)
                size += len(data or b"")
                if size >= BATCH_BYTES or at == batch.num_rows - 1:
                    columns = batch.slice(first, len(found)).columns[:-1]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.binary())], names=schema.names)
                    first, size, found = at + 1, 0, []

    return rows.select(*kept, name.cast("string").alias("__name")).mapInArrow(read, schema)
