"""A text corpus made ready for training, in five stages.

Each stage takes the documents that the one before it kept and returns a
DataFrame; ``run`` writes each result as Parquet and reads it again, so a lost
executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import bpe, decontamination, language_id, near_duplicates, quality
from millrace.llm.words import Scratch

# The least share of a document that its main language must have.
MIN_SHARE = 0.5
# Rows that Spark and its Python workers exchange at once.  Texts are long, and both sides hold such a batch more than once.
ROWS_AT_ONCE = 1000


def _exchange_few_rows(spark: SparkSession) -> None:
    """Bounds the memory of Python stages; the session keeps the setting, since stages run only when they are written."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, and from the others the lines that a host repeats everywhere."""
    _exchange_few_rows(spark)
    kept = quality.keep_good_documents(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that no language has at least half of; fills in missing languages.

    If no document names its language there is nothing to learn from, and all documents with letters stay as they are.
    """
    _exchange_few_rows(spark)
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    mixed = language_id.identify_languages(docs, model, out="__languages")
    main = F.get("__languages", F.lit(0))
    return mixed.where(main["share"] >= MIN_SHARE).withColumn("lang", F.coalesce("lang", main["language"])).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    _exchange_few_rows(spark)
    return near_duplicates.drop_near_duplicates(docs)


def without_tests(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    _exchange_few_rows(spark)
    # The search gives its finds in a column that the documents may have too.
    own = docs.withColumnsRenamed({"test_passages": "__own_passages"})
    found = decontamination.find_test_passages(own, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("test_passages.hit_words") == 0).select(own.columns).withColumnsRenamed({"__own_passages": "test_passages"})


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of each text and the text they decode to."""
    _exchange_few_rows(spark)
    return bpe.encode_decode(docs, bpe.load_vocabulary())


STAGES = [
    ("quality rules", good_documents),
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_tests),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table below ``sf_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
