"""Byte-pair encoding and decoding with a word-level vocabulary file.

The vocabulary is that of a public tokenizer in the JSON format of the
``tokenizers`` library, of the kind whose tokens carry an end-of-word mark.
Text is brought to composed form and lower case and cut into words; each
distinct word is encoded once per worker and the ids of a text are the ids of
its words in order.

New words go into a trie.  Every node holds the
last token of its prefix's encoding: a token can end a prefix only if
byte-pair merging leaves the pair (last token before it, token) as it is, and
exactly one token does.  A word is followed down from the deepest node known,
so what words share at their start is encoded once.  A word takes memory in
proportion to its length, however long it is.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from millrace.llm.prefix_tree import PrefixTree

NEVER = 1 << 40
VOCABULARY_FILE = "word_bpe_49k.json"

# What the vocabulary's own splitting rule takes as words, for lower-cased text.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# str.split() takes these for white space, the splitting rule doesn't.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")

# Pieces of text, and nodes of the trie, that a worker keeps; whichever is full starts afresh.
MAX_PIECES, MAX_NODES = 400_000, 300_000
# Longer pieces aren't kept once their text is coded.
LONGEST_KEPT = 1000
# Texts that are coded together; what they decode to takes several times their own room.
TEXTS_AT_ONCE = 400


def byte_symbols() -> list[str]:
    """The character that stands for each byte value in vocabularies of byte-level tokenizers.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    symbols, spare = [], 256
    for byte in range(256):
        symbols.append(chr(byte if byte in printable else spare))
        spare += byte not in printable
    return symbols


class WordEncoder:
    """Encodes and decodes texts; sent to the executors once, where it keeps the words it has met."""

    def __init__(self, vocabulary: dict):
        model = vocabulary["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in vocabulary.get("added_tokens", [])}
        self._start()

    def _start(self) -> None:
        self.tokens = [""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, number in [*self.ids.items(), *self.special.items()]:
            self.tokens[number] = token
        self.longest = max(map(len, self.ids))
        self.bytes = dict(enumerate(byte_symbols()))
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.packed = {self.tokens[i]: np.uint32(i).tobytes() for i in range(len(self.tokens)) if self.tokens[i]}
        self.pairs: dict[tuple[str, str], bool] = {}
        # The last token of every prefix met.
        self.trie = PrefixTree("")
        # Ids of pieces of text without white space.  A special token stands among them as its id, not its spelling.
        self.known: dict[str | int, bytes] = {}

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("suffix", "ids", "ranks", "special")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def stay_apart(self, left: list[str], right: list[str]) -> bool:
        """Whether merging (lowest rank first, leftmost of equals) makes one token of each side and none across."""
        while True:
            parts = left + right
            ranks = [self.ranks.get(pair, NEVER) for pair in zip(parts, parts[1:])]
            rank = min(ranks, default=NEVER)
            if rank == NEVER:
                break
            at = ranks.index(rank)
            if at == len(left) - 1:
                return False
            side, at = (left, at) if at < len(left) else (right, at - len(left))
            side[at : at + 2] = [side[at] + side[at + 1]]
        return len(left) <= 1 and len(right) == 1

    def symbols(self, token: str) -> list[str]:
        """The single symbols a token is merged from."""
        if token.endswith(self.suffix):
            bare = token[: -len(self.suffix)]
            return [*bare[:-1], bare[-1] + self.suffix]
        return list(token)

    def follows(self, before: str, token: str) -> bool:
        """Whether merging leaves ``before`` and ``token`` as two tokens (``before`` is empty at the start of a word)."""
        fits = self.stay_apart(self.symbols(before), self.symbols(token))
        if len(self.pairs) >= MAX_NODES:
            self.pairs.clear()
        self.pairs[before, token] = fits
        return fits

    def last_token(self, word: str, end: int, before: list[str], ending: str = "") -> str:
        """The last token of ``word[:end]`` + ``ending``; ``before`` has the last tokens of all shorter prefixes."""
        for start in range(max(0, end - self.longest), end):
            token = word[start:end] + ending
            if token in self.packed:
                fits = self.pairs.get((before[start], token))
                if self.follows(before[start], token) if fits is None else fits:
                    return token
        raise ValueError(f"no token of the vocabulary ends {word[max(0, end - self.longest) : end]!r}")

    def encode_word(self, word: str) -> bytes:
        """The packed ids of a word given in byte symbols.

        The word enters the trie below its longest prefix that is there
        already; only the nodes from there on are worked out.
        """
        ends, node = self.trie.follow(word[:-1])
        for end in range(len(ends), len(word)):
            ends.append(self.last_token(word, end, ends))
            node = self.trie.add(node, end, word[end - 1], ends[end])
        token = self.last_token(word, len(word), ends, self.suffix)
        packed, end = [self.packed[token]], len(word) - len(token) + len(self.suffix)
        while end:
            packed.append(self.packed[ends[end]])
            end -= len(ends[end])
        return b"".join(reversed(packed))

    def learn(self, piece: str | int) -> bytes:
        """The packed ids of a piece, which are kept; a word of a piece is a piece too."""
        if isinstance(piece, int):
            packed = np.uint32(piece).tobytes()
        elif piece.isalpha() or len(words := WORDS.findall(piece)) == 1:
            packed = self.encode_word(piece.encode("utf-8", "replace").decode("latin-1").translate(self.bytes))
        else:
            packed = b"".join([self.known.get(word) or self.learn(word) for word in words])
        self.known[piece] = packed
        return packed

    def pieces(self, text: str) -> list[str]:
        # Capital sigma first: lower() has a form of its own for it at the end of words, the vocabulary hasn't.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut: list[list[str | int]] = []
        for text in texts:
            parts = self.special_split.split(text) if self.special_split else [text]
            cut.append([piece for i, part in enumerate(parts) for piece in ([self.special[part]] if i % 2 else self.pieces(part))])
        if len(self.known) > MAX_PIECES:
            self.known = {}
        new = set().union(*cut).difference(self.known)
        for piece in new:
            if len(self.trie) > MAX_NODES:
                self.trie = PrefixTree("")
            self.learn(piece)
        packed = [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]
        for piece in new:
            if isinstance(piece, str) and len(piece) > LONGEST_KEPT:
                del self.known[piece]
        return packed

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, joined by spaces: the vocabulary names no decoder of its own."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load_vocabulary(path: str | None = None) -> dict:
    """The vocabulary file at ``path``, by default that in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return json.load(file)


def encode_decode(docs: DataFrame, vocabulary: dict, text: str = "text", ids: str = "token_ids", decoded: str = "decoded_text") -> DataFrame:
    """``docs`` followed by the columns ``ids`` (binary: little-endian unsigned 32-bit integers) and ``decoded`` (string).

    A null text counts as empty, and an empty text has no ids and the decoded
    text ''.  Columns of ``docs`` that have the new names are replaced, all
    others stay.  The vocabulary, whose size is fixed, is broadcast.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(vocabulary))
    kept = [c for c in docs.columns if c not in (ids, decoded)]
    schema = StructType([*docs.select(kept).schema, StructField(ids, BinaryType()), StructField(decoded, StringType())])
    # The text goes along under a name of its own, should its column be one that is replaced.
    rows = docs.select(*kept, F.col(text).alias("__text"))

    def code(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                *columns, texts = batch.slice(start, TEXTS_AT_ONCE).columns
                packed = encoder.value.encode([t or "" for t in texts.to_pylist()])
                back = pa.array(map(encoder.value.decode, packed), pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(packed, pa.binary()), back], names=schema.names)

    return rows.mapInArrow(code, schema)


def token_digests_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: number of tokens and SHA-256 of its ids and of its decoded text, to compare tokenizer releases."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_decode(docs, load_vocabulary())
    return coded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
