"""Words of texts given as UTF-8 bytes.

Bytes serve better than strings here: lower-casing touches A to Z only, and
every character outside ASCII is part of a word.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from millrace import tables
from millrace.session import new_warehouse

_KEPT = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)}
_ALPHANUMERIC = bytes(b if b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and characters outside ASCII."""
    return text.translate(_ALPHANUMERIC).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of characters between ASCII white space."""
    return text.lower().split()


_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_ODD = _rng.integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
# Words hashed at once; each of their bytes takes some 40 bytes of memory meanwhile.
WORDS_AT_ONCE = 50_000


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _ODD[6]
    return (values ^ (values >> np.uint64(29))) * _ODD[7]


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words of ``data`` that lie between ``starts`` and ``ends``."""
    data, starts, ends = data[starts[0] : ends[-1]], starts - starts[0], ends - starts[0]
    # Position within the word, for a weight that tells anagrams apart.
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    longest = int((ends - starts).max())
    weights = np.cumprod(np.full(longest, _ODD[5]))
    values = _BYTE_VALUES[data] * weights[np.minimum(place, longest - 1)]
    values[_SPACE[data]] = 0
    return _mix(np.add.reduceat(values, starts))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every spaced word, in order and as written."""
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    blocks = range(0, len(starts), WORDS_AT_ONCE)
    return np.concatenate([_hash_words(data, starts[i : i + WORDS_AT_ONCE], ends[i : i + WORDS_AT_ONCE]) for i in blocks])


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` (up to 5) words, from the words' hashes; there must be that many."""
    runs = np.full(len(words) - width + 1, np.uint64(width))
    for k in range(width):
        runs += words[k : len(words) - width + 1 + k] * _ODD[k]
    return _mix(runs)


def shingle_hashes(text: bytes, width: int = 5) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``width`` lower-cased words.

    A text with fewer words, but not none, has its whole word sequence as its
    only shingle.
    """
    words = word_hashes(text.lower())
    return np.unique(run_hashes(words, min(width, len(words)))) if len(words) else words


class Scratch:
    """Tables that one run writes to the cluster's shared folder and reads again, so that no lineage grows long."""

    def __init__(self, spark: SparkSession, job: str):
        self.folder = new_warehouse(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        return tables.land(df, self.folder, name)


def blocks_of(total: int, size: int) -> int:
    """How many blocks of about ``size`` hold ``total``; at least one."""
    return max(1, math.ceil(total / size))
