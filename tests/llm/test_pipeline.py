"""Stages of the corpus pipeline on documents that have columns of their own."""

import corpus_pipeline


def test_columns_of_the_user_stay_as_they_are(spark, warehouse):
    """Made-up documents; one holds a passage of the benchmark."""
    words = lambda i: " ".join(f"word{i}x{j}" for j in range(60))
    secret = "one two three four five six seven eight nine ten eleven"
    rows = [(i, f"{words(i)} {secret if i == 3 else ''}", "en", f"own{i}", f"mine{i}") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, languages string, test_passages string")
    spark.createDataFrame([(1, secret)], "item_id bigint, text string").write.parquet(f"{warehouse}/benchmark.parquet")
    known = corpus_pipeline.known_language(spark, docs, warehouse)
    clean = corpus_pipeline.without_tests(spark, known, warehouse)
    assert clean.columns == docs.columns
    assert {tuple(row) for row in clean.collect()} == {row for row in rows if row[0] != 3}
