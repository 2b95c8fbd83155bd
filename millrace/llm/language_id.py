"""Languages of a document as a mixture, inferred from letter n-grams.

Labelled documents give each language a distribution over runs of three
letters (word edges count as letters).  A document is then taken as a blend of
languages: expectation-maximisation finds the proportions that make its own
n-grams most likely.  More languages always fit better, so the set is chosen by
penalised likelihood: from the best single language on, one is added only while
it gains more than the information criterion charges for it.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

NGRAM_BITS = 16
EM_ROUNDS = 20
# Added to every n-gram count, so that unseen n-grams keep a small likelihood.
SMOOTHING = 0.5
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngrams(text: str) -> np.ndarray:
    """The hashed letter trigrams of a text, in order; none if it has no letter."""
    codes = np.frombuffer(f"  {text.lower()}  ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, np.uint32(0))
    # One gap between words, however long.
    codes = codes[(codes != 0) | np.append(True, codes[:-1] != 0)]
    if len(codes) < 3:
        return np.zeros(0, np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA6B) ^ codes[2:] * np.uint32(0xC2B2AE35)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - NGRAM_BITS)


def ngram_counts(docs: DataFrame, text: str, language: str) -> DataFrame:
    """``(language, ngram, n)`` over all labelled documents, summed within each task before the shuffle."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for content, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total = totals.setdefault(label, np.zeros(1 << NGRAM_BITS, np.int64))
                total += np.bincount(ngrams(content), minlength=1 << NGRAM_BITS)
        for label, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())],
                names=["language", "ngram", "n"],
            )

    labelled = docs.select(F.col(text).alias("content"), F.col(language).alias("label")).dropna()
    counts = labelled.mapInArrow(count, "language string, ngram int, n bigint")
    return counts.groupBy("language", "ngram").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Likelihoods of n-grams in each language: ``2 ** NGRAM_BITS`` rows, one column per language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smoothed = counts + SMOOTHING
        self.likelihoods = (smoothed / smoothed.sum(axis=0)).astype(np.float64)

    def mix(self, likelihoods: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Proportions of the given languages and the log-likelihood they reach."""
        shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
        weights = counts / counts.sum()
        for _ in range(EM_ROUNDS):
            shares = shares * ((weights / (likelihoods @ shares)) @ likelihoods)
        return shares, float(counts @ np.log(likelihoods @ shares))

    def proportions(self, text: str | None) -> dict[str, float]:
        """The languages of a text with their proportions, largest first; empty without letters or languages."""
        found = ngrams(text or "")
        if not len(found) or not self.languages:
            return {}
        kinds, counts = np.unique(found, return_counts=True)
        likelihoods = self.likelihoods[kinds]
        alone = counts @ np.log(likelihoods)
        chosen = [int(alone.argmax())]
        shares, best = np.ones(1), alone.max()
        charge = 0.5 * np.log(len(found))
        while len(chosen) < len(self.languages):
            present = likelihoods[:, chosen] @ shares
            # A language can raise the likelihood only if its n-grams are likelier, on average, than the present blend.
            pull = (counts / present) @ likelihoods / counts.sum()
            pull[chosen] = 0
            more = int(pull.argmax())
            if pull[more] <= 1:
                break
            new_shares, reached = self.mix(likelihoods[:, [*chosen, more]], counts)
            if reached - charge <= best:
                break
            chosen, shares, best = [*chosen, more], new_shares, reached - charge
        order = sorted(zip(shares.tolist(), chosen), key=lambda x: (-x[0], self.languages[x[1]]))
        return {self.languages[i]: min(1.0, share) for share, i in order}


def fit(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from every document with a text and a language.

    What comes to the driver is at most ``2 ** NGRAM_BITS`` counts per language.
    """
    counts = ngram_counts(docs, text, language).toPandas()
    languages = sorted(counts["language"].unique())
    table = np.zeros((1 << NGRAM_BITS, len(languages)))
    table[counts["ngram"], np.searchsorted(languages, counts["language"])] = counts["n"]
    return LanguageModel(languages, table)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "languages") -> DataFrame:
    """``docs`` with a column ``out``: an array of ``(language, share)``, largest share first.

    The array is empty if the text is null or has no letter, or if the model
    knows no language.  Languages with equal shares stand in alphabetical
    order.  A column of ``docs`` that has the name already is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<struct<language:string,share:double>>")
    def mixture(texts: pa.Array) -> pa.Array:
        found = [[{"language": k, "share": v} for k, v in known.value.proportions(t).items()] for t in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("language", pa.string()), ("share", pa.float64())])))

    return docs.withColumn(out, mixture(F.col(text)))


def held_out(key: str) -> F.Column:
    """Marks the third of all documents that a model doesn't learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def languages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its main language, learned from two thirds of the labelled documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out("doc_id")))
    return identify_languages(docs.drop("lang"), model).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.coalesce(F.get("languages", F.lit(0))["language"], F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(F.get("languages", F.lit(0))["share"], F.lit(0.0)).alias("score"),
        "languages",
    )
