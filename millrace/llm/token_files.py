"""Token ids of a corpus in compressed binary files, from which single documents can be read.

Every document is one zstandard frame, so reading one never unpacks another.
Short frames compress badly by themselves; a dictionary trained on id arrays of
the corpus, which all frames share, makes up for it.  A store is a folder:

- ``frames/``: binary files of frames, in ascending order of the documents' keys,
- ``index/``: Parquet, one row per document with its file, offset, length, number of ids and dictionary hash,
- ``dictionaries/``: Parquet, the dictionaries by their hash, with the width of an id in bytes.

Tasks write frames under names of their own attempt and the index names only
those of attempts that Spark committed, so a lost executor leaves at most files
that nothing refers to.  Frames are read and written through ``pyarrow.fs``,
which knows local paths, HDFS, S3 and GCS.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from millrace.llm.bpe import SEPARATORS, VOCABULARY_FILE, WHITE_SPACE, byte_symbols
from millrace.llm.words import Scratch

# Passages that the dictionary is trained on, their length in characters, and the dictionary's size in bytes.
SAMPLE_PASSAGES, PASSAGE_CHARS, DICTIONARY_BYTES = 2000, 2000, 32_768
COMPRESSION_LEVEL = 3
# A task starts a new file beyond this size, and reads about so much of a file at once.
FILE_BYTES, READ_BYTES = 256_000_000, 8_000_000
# Pieces and words whose ids a worker keeps; beyond that it starts afresh.
MAX_KNOWN = 1_200_000
TEXTS_AT_ONCE = 400

# Pieces of Latin letters and ASCII signs are cut into words here, as the vocabulary's own rule does; others go to the
# library whole, as do those that may hold a special token.
_LATIN = re.compile(r"(?!.*<\|)[!-~À-įı-ſ]+")
_LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-z0-9ß-öø-ſ]+")

INDEX_FIELDS = "part int, file string, offset bigint, bytes bigint, start_in_part bigint, n_tokens bigint, dictionary string"


class _Learned(dict):
    """Works out what it doesn't hold yet."""

    def __init__(self, learn: Callable[[str], bytes]):
        self.learn = learn

    def __missing__(self, key: str) -> bytes:
        self[key] = value = self.learn(key)
        return value


class CachedTokenizer:
    """The ``tokenizers`` library with a memory of the pieces between white space that it has encoded.

    No token of the vocabulary spans white space, so the ids of a text are
    those of its pieces in order.
    """

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        self._start()

    def _start(self) -> None:
        self.tokenizer = Tokenizer.from_str(self.vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        size = self.tokenizer.get_vocab_size()
        self.width = 2 if size <= 1 << 16 else 4
        self.packed = [number.to_bytes(self.width, "little") for number in range(size)]
        self.symbols = dict(enumerate(byte_symbols()))
        self.pieces, self.words = _Learned(self._piece), _Learned(self._word)

    def __getstate__(self) -> str:
        return self.vocabulary

    def __setstate__(self, vocabulary: str) -> None:
        self.vocabulary = vocabulary
        self._start()

    def _word(self, word: str) -> bytes:
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.symbols)
        return b"".join([self.packed[token.id] for token in self.model.tokenize(spelled)])

    def _piece(self, piece: str) -> bytes:
        if _LATIN.fullmatch(piece):
            lowered = piece.lower()
            words = [lowered] if piece.isalpha() else _LATIN_WORDS.findall(lowered)
            return b"".join([self.words[word] for word in words])
        return b"".join([self.packed[i] for i in self.tokenizer.encode(piece, add_special_tokens=False).ids])

    def encode(self, text: str) -> bytes:
        """The ids of a text, each in ``width`` bytes, least significant first."""
        if len(self.pieces) + len(self.words) > MAX_KNOWN:
            self.pieces.clear()
            self.words.clear()
        pieces = WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.pieces.__getitem__, pieces))


def train_dictionary(docs: DataFrame, tokenizer: CachedTokenizer, key: str, text: str) -> bytes:
    """A compression dictionary for id arrays, from a fixed number of passages spread over all documents.

    Which passages are taken depends on keys and texts only.  Too little text
    for training serves as a dictionary as it is.
    """
    place = F.xxhash64(key, text)
    start = (F.pmod(place, F.greatest(F.length(text) - PASSAGE_CHARS, F.lit(1))) + 1).cast("int")
    # Hashes are spread evenly, so about SAMPLE_PASSAGES of them lie below this; repeated rows are taken once.
    below = (1 << 64) * SAMPLE_PASSAGES // max(docs.count(), SAMPLE_PASSAGES) - (1 << 63)
    chosen = docs.where((F.length(text) > 0) & (place <= min(below, (1 << 63) - 1)))
    passages = chosen.select(place.alias("place"), F.substring(F.col(text), start, F.lit(PASSAGE_CHARS)).alias("passage")).distinct()
    samples = [tokenizer.encode(row.passage) for row in passages.orderBy("place").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if len(content) >= 8 else None


class _FrameWriter:
    """Appends frames to files of one task attempt."""

    def __init__(self, folder: str, part: int):
        self.filesystem, self.folder = fs.FileSystem.from_uri(folder)
        self.filesystem.create_dir(self.folder, recursive=True)
        self.name, self.part, self.attempt, self.file, self.size, self.number = "", part, uuid.uuid4().hex[:12], None, 0, 0

    def append(self, frame: bytes) -> tuple[str, int]:
        if self.file is None or self.size >= FILE_BYTES:
            self.close()
            self.name, self.size = f"{self.part:06d}-{self.number:04d}-{self.attempt}.frames", 0
            self.number += 1
            self.file = self.filesystem.open_output_stream(f"{self.folder}/{self.name}")
        offset = self.size
        self.file.write(frame)
        self.size += len(frame)
        return self.name, offset

    def close(self) -> None:
        if self.file is not None:
            self.file.close()


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int | None = None, key: str = "doc_id", text: str = "text") -> None:
    """Encode ``docs`` with a tokenizer file's content and write the ids as a store in the new folder ``path``.

    Every row is a document of its own, also where keys repeat (those stand in
    the order of a hash of their texts) or are null (those come first).  A null
    or empty text has no ids but ``end_id``, if that is given.  Other columns
    are ignored.  A text is encoded as a whole, however long.
    """
    tokenizer = CachedTokenizer(vocabulary)
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer, key, text)
    digest = hashlib.sha256(dictionary).hexdigest()
    row = spark.createDataFrame([(digest, dictionary, tokenizer.width)], "hash string, content binary, id_bytes int")
    row.coalesce(1).write.parquet(f"{path}/dictionaries")
    shared = spark.sparkContext.broadcast(tokenizer)
    end = b"" if end_id is None else tokenizer.packed[end_id]
    width = tokenizer.width

    rows = docs.select(F.col(key).alias("document"), F.xxhash64(text).alias("tie"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("document", "tie").sortWithinPartitions("document", "tie").drop("tie")
    schema = StructType([StructField("document", docs.schema[key].dataType), *spark.createDataFrame([], INDEX_FIELDS).schema])

    def write(batches):
        part = TaskContext.get().partitionId()
        compressor = zstandard.ZstdCompressor(COMPRESSION_LEVEL, dict_data=_dictionary(dictionary))
        writer, start = _FrameWriter(f"{path}/frames", part), 0
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch, entries = whole.slice(at, TEXTS_AT_ONCE), []
                for content in batch.column(1):
                    ids = shared.value.encode(content.as_py()) + end
                    frame = compressor.compress(ids)
                    entries.append((part, *writer.append(frame), len(frame), start, len(ids) // width, digest))
                    start += len(ids) // width
                columns = [pa.array(values) for values in zip(*entries)]
                columns[0] = columns[0].cast(pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)
        writer.close()

    ordered.mapInArrow(write, schema).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id", where: Column | None = None) -> DataFrame:
    """Per document of the store: its key, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_ids``.

    ``token_ids`` are packed as little-endian unsigned 32-bit integers.
    ``where``, a condition on the column ``document``, picks documents in the
    index, and only their frames are read.
    """
    index = spark.read.parquet(f"{path}/index")
    dictionaries = {row.hash: (bytes(row.content), row.id_bytes) for row in spark.read.parquet(f"{path}/dictionaries").collect()}
    # One row per task that wrote the store.
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("total")).orderBy("part").collect()
    before, starts = 0, []
    for row in totals:
        starts.append((row.part, before))
        before += row.total
    chosen = index if where is None else index.where(where)
    placed = chosen.join(F.broadcast(spark.createDataFrame(starts, "part int, before bigint")), "part")
    rows = placed.select("document", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "file", "offset", "bytes", "dictionary")
    schema = StructType([StructField(key, index.schema["document"].dataType), *spark.createDataFrame([], "start bigint, n_tokens bigint, token_ids binary").schema])

    def read(batches):
        filesystem, folder = fs.FileSystem.from_uri(f"{path}/frames")
        unpack = {digest: zstandard.ZstdDecompressor(dict_data=_dictionary(content)) for digest, (content, _) in dictionaries.items()}
        name, file = None, None
        for batch in batches:
            entries = list(zip(*(batch.column(i).to_pylist() for i in range(3, 7))))
            first = 0
            while first < len(entries):
                # Neighbouring frames of a file are fetched together.
                file_name, offset = entries[first][:2]
                last, end = first, offset
                while last < len(entries) and entries[last][:2] == (file_name, end) and end - offset < READ_BYTES:
                    end += entries[last][2]
                    last += 1
                if file_name != name:
                    name, file = file_name, filesystem.open_input_file(f"{folder}/{file_name}")
                data, ids = memoryview(file.read_at(end - offset, offset)), []
                for _, at, size, digest in entries[first:last]:
                    packed = unpack[digest].decompress(data[at - offset : at - offset + size])
                    ids.append(np.frombuffer(packed, f"<u{dictionaries[digest][1]}").astype("<u4").tobytes())
                kept = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*kept.columns[:3], pa.array(ids, pa.binary())], names=schema.names)
                first = last

    return rows.mapInArrow(read, schema)


def token_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, from the files: where its ids begin, how many there are and their checksum."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        vocabulary = file.read()
    path = f"{Scratch(spark, 'token_files').folder}/documents"
    write_token_files(docs, path, vocabulary, end_id=1)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
