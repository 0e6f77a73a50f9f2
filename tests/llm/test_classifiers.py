"""Quality and toxicity: held-out accuracy, odd texts and missing labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.llm import quality, toxicity
from courtline.llm.labelled import held_out
from courtline.sources.tables import read_table

#: Made up for the test: harmless stand-ins for insults.
RUDE = ["snorfle", "grubnik", "blatherskite"]


def accuracy(scored, labels, label):
    rows = scored.join(labels, "doc_id").where("held_out").select("predicted", label).collect()
    return np.mean([x[0] == x[1] for x in rows])


def test_quality_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scored = quality.document_quality(spark, folder)
    assert scored.count() == read_table(spark, folder, "documents").count()
    assert accuracy(scored, read_table(spark, folder, "labels"), "quality") > 0.95


@pytest.fixture(scope="module")
def rude(spark):
    rng = np.random.default_rng(1)
    plain = ["".join(rng.choice(list("etaoinshrdlu"), rng.integers(2, 9))) for _ in range(400)]
    rows = []
    for k in range(900):
        words = rng.choice(plain, 30).tolist()
        if k % 4 == 0:
            words[int(rng.integers(30))] = str(rng.choice(RUDE)) + "."
        rows.append((k, " ".join(words), int(k % 4 == 0), "clash"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


def test_toxicity_on_held_out_documents(spark, rude):
    model = toxicity.train(rude.select("doc_id", "text"), rude.select("doc_id", "toxic"))
    scored = rude.select("doc_id", held_out().alias("held_out"), (toxicity.toxicity_score(model) >= 0.5).cast("int").alias("predicted"))
    assert accuracy(scored, rude, "toxic") > 0.97
    scores = model.score(["you snorrfle", "so s n o r f l e", "a gru-b*nik!", None, "", "tea and rain", "x" * 100_000, "tea " * 50_000 + "grubnik"])
    assert (scores > 0.5).tolist() == [True, True, True, False, False, False, False, True]


def test_labels_that_say_nothing(spark, rude):
    docs = rude.select("doc_id", "text")
    for labels in ("doc_id < 0", "toxic = 0"):
        model = toxicity.train(docs, rude.where(labels).select("doc_id", "toxic"))
        assert (model.score(["snorfle", None]) < 0.6).all()
        known = quality.train(docs, rude.where(labels).select("doc_id", F.col("toxic").alias("quality")))
        assert np.isfinite(known.score(np.zeros((2, len(quality.MEASURES))))).all()
    assert docs.limit(0).select(quality.quality_score(known), toxicity.toxicity_score(model)).count() == 0


def test_equal_texts_with_contradictory_labels_teach_nothing(spark, rude):
    docs, labels = rude.select("doc_id", "text"), rude.select("doc_id", "toxic")
    again = docs.selectExpr("doc_id + 10000 doc_id", "text").where("doc_id % 3 = 0")
    opposite = labels.selectExpr("doc_id + 10000 doc_id", "1 - toxic toxic").where("doc_id % 3 = 0")
    found = [toxicity.train(docs.union(again).repartition(parts), labels.union(opposite)) for parts in (2, 5)]
    assert found[0].words == found[1].words and np.allclose(found[0].weights, found[1].weights)


def test_each_sentence_can_bear_the_label(spark):
    """The one telling sentence comes after many that are alike to other landmarks."""
    rows = [(1, 1, [0.9, 0.0] * 50 + [0.1, 0.8]), (2, 0, [0.5, 0.1]), (3, 0, [])]
    sentences = spark.createDataFrame(rows, "doc_id long, label int, rows array<double>")
    worst, labels = toxicity.worst_sentences(sentences, np.array([0.1, 1.0]))
    assert worst.tolist() == [[0.1, 0.8], [0.5, 0.1], [0.0, 0.0]] and labels.tolist() == [1, 0, 0]


def test_pairs_learn_what_single_tables_cannot():
    rng = np.random.default_rng(2)
    rows = rng.random((4_000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.5)).astype(float)
    model = quality.fit(rows[:3_000], labels[:3_000], rounds=60)
    assert (0, 2) in model.tables
    assert ((model.score(rows[3_000:]) > 0.5) == labels[3_000:]).mean() > 0.95


def test_measures_of_odd_texts():
    for text in (None, "", " \n\n", "\x00", "|||", "\U0001F600 é"):
        assert np.isfinite(quality.measure(text)).all()
