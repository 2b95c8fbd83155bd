"""Token counts under a unigram model, without writing any tokens down.

A word is cut into the pieces whose log-probabilities sum highest.  The best
score of every prefix depends on shorter prefixes alone, so words go into a trie
and each node is scored once, however many words pass through it; the number of
pieces at a word's last node is its count, and a text's count is the sum over
its words.
"""

from __future__ import annotations

import math
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from millrace.llm.prefix_tree import PrefixTree

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
# Words, and nodes of the trie, that a worker keeps; whichever is full starts afresh.
MAX_WORDS, MAX_NODES = 800_000, 400_000


class PieceCounter:
    """Counts pieces of words; sent to the executors once, where it keeps the words it has met."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        # A character without a piece is spelled in bytes, each less likely than any piece.
        self.byte_score = min(scores.values(), default=0.0) - 10
        self.trie = PrefixTree((0.0, 0))
        self.counts: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"trie": PrefixTree((0.0, 0)), "counts": {}}

    def best(self, word: str, end: int, before: list[tuple[float, int]]) -> tuple[float, int]:
        """Highest score of ``word[:end]`` and the number of pieces that reach it, fewer pieces first among equals.

        ``before`` has both for all shorter prefixes.
        """
        size = len(word[end - 1].encode("utf-8", "replace"))
        score, count = before[end - 1]
        top = (score + size * self.byte_score, -count - size)
        for start in range(max(0, end - self.longest), end):
            own = self.scores.get(word[start:end])
            if own is not None:
                score, count = before[start]
                top = max(top, (score + own, -count - 1))
        return top[0], -top[1]

    def count_word(self, word: str) -> int:
        spelled = WORD_START + word
        scored, node = self.trie.follow(spelled)
        for end in range(len(scored), len(spelled) + 1):
            scored.append(self.best(spelled, end, scored))
            node = self.trie.add(node, end, spelled[end - 1], scored[end])
        return scored[-1][1]

    def count(self, text: str) -> tuple[int, int]:
        """Number of words and of pieces."""
        if len(self.counts) > MAX_WORDS:
            self.counts = {}
        words = text.split()
        for word in set(words).difference(self.counts):
            if len(self.trie) > MAX_NODES:
                self.trie = PrefixTree((0.0, 0))
            self.counts[word] = self.count_word(word)
        return len(words), sum(map(self.counts.__getitem__, words))


def load_scores(path: str | None = None) -> dict[str, float]:
    """Pieces of a vocabulary file with log-probabilities, by default of that in the folder ``TOKENIZER_DIR`` names.

    The file ranks its pieces by how early they were merged; probabilities
    follow from the rank by Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(plain))))
    return {model.id_to_piece(i): -math.log(rank + 1) - total for rank, i in enumerate(plain)}


def count_tokens(docs: DataFrame, scores: dict[str, float], text: str = "text") -> DataFrame:
    """``docs`` with a column ``token_counts``: a struct of ``n_words`` and ``n_tokens``.

    Words stand between white space.  A null text counts as empty.  A column of
    ``docs`` named ``token_counts`` is replaced, all others stay.  The
    vocabulary, whose size is fixed, is broadcast.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(scores))

    @arrow_udf("struct<n_words:bigint,n_tokens:bigint>")
    def counted(texts: pa.Array) -> pa.Array:
        found = [counter.value.count(t or "") for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["n_words", "n_tokens"])

    return docs.withColumn("token_counts", counted(F.col(text)))


def token_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words and tokens, to plan mixtures and training steps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, load_scores()).select("doc_id", "token_counts.*")
