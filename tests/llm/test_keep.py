"""Filters that give back whole rows."""

from courtline.llm import mixing, simhash
from courtline.llm.labelled import training_documents


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(5, text, "a"), (3, text + " x", "b"), (3, text + " x", "b"), (8, "quite another text with words", None), (None, text, "c"), (9, None, "d"), (10, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = simhash.keep_one_of_each(docs)
    assert found.columns == docs.columns
    assert sorted(str(x.doc_id) for x in found.collect()) == ["3", "8", "9", "None"]


def test_mix_repeats_rows(spark):
    docs = spark.createDataFrame([(k, f"s{k % 2}", "w " * (k + 1)) for k in range(40)], "doc_id long, source string, copies string")
    docs = docs.withColumnRenamed("copies", "text").withColumn("size", docs.doc_id)
    found = mixing.take_mix(docs)
    assert found.columns == docs.columns
    words = sum(len(x.text.split()) for x in found.collect())
    assert abs(words - 1.5 * sum(range(1, 41))) <= 2


def test_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d e", 7, 0), (2, "a b c d e", 7, 1), (2, "a b c d e", 8, 1), (3, "x y z v w", 9, 0)], "doc_id long, text string, known_id int, label int")
    assert sorted((r.doc_id, r.known_id) for r in simhash.keep_one_of_each(docs).collect()) == [(1, 7), (3, 9)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(1, 4)], "doc_id long, toxic int")
    found = {r.doc_id: r.label for r in training_documents(docs, labels, "toxic", 10).collect()}
    assert found and all(label == k % 2 for k, label in found.items())
