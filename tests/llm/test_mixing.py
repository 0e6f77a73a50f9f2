"""Mixing: targets, fills and the drawn documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.llm import mixing


def plain_targets(sizes, share=1.5, most=2, weights=(3, 1, 2)):
    """Share out, cut at the bound, and share the excess again among the others."""
    weight = {s: weights[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, rest = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    while rest > 1e-9:
        free = [s for s in sizes if target[s] < most * sizes[s] - 1e-9]
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += rest * weight[s] / total
        rest = sum(max(0, target[s] - most * sizes[s]) for s in sizes)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(8)
    rows = []
    for k in range(3_000):  # source "b" holds a third, many of one length
        source = ["b", "a", "é", "zz", None, "b", ""][k % 7]
        n = 12 if source == "b" and k % 2 else int(rng.lognormal(3, 1))
        rows.append((k, source, " ".join(["w"] * n), 7))
    return spark.createDataFrame([*rows, (5_000, "only empty", None, 7), (5_001, "a", "x  \n y z", 7)], "doc_id long, source string, text string, size long")


def test_targets_and_taken_words(docs, monkeypatch):
    monkeypatch.setattr(mixing, "RANKED", 50)
    found = mixing.mix_sources(docs).select("doc.doc_id", "source", "size", "source_size", "target", "copies").collect()
    assert len(found) == 3_002 and {x.size for x in found if x.doc_id > 4_999} == {0, 2}
    sizes, taken = {}, {}
    for x in found:
        sizes[x.source] = sizes.get(x.source, 0) + x.size
        taken[x.source] = taken.get(x.source, 0) + x.size * x.copies
        assert 0 <= x.copies <= 2
    expected = plain_targets(sizes)
    for x in found:
        assert x.source_size == sizes[x.source] and x.target == pytest.approx(expected[x.source])
        assert abs(taken[x.source] - x.target) <= 1
    again = mixing.mix_sources(docs.repartition(5)).select("doc.doc_id", "copies").collect()
    assert sorted(map(tuple, again)) == sorted((x.doc_id, x.copies) for x in found)


def test_closest_fill():
    rng = np.random.default_rng(9)
    for _ in range(200):
        sizes = rng.choice(np.arange(1, 30), 4, replace=False)
        counts, budget = rng.integers(0, 4, 4), int(rng.integers(0, 90))
        sums = {int(np.dot(sizes, x)) for x in np.ndindex(*(counts + 1))}
        taken = mixing.closest_fill(sizes, counts, budget)
        assert (taken <= counts).all() and abs(int(sizes @ taken) - budget) == min(abs(s - budget) for s in sums)


def test_all_lengths_have_the_same_odds():
    sizes = np.arange(1, 201) * 7 % 1_009 + 1  # each length once
    counts = np.ones(len(sizes), "i8")
    target = 0.7 * sizes.sum()
    taken = np.array([mixing.choose_counts(sizes, counts, target, seed)[1] for seed in range(300)])
    assert (abs(taken @ sizes - target) <= 1).all()
    often = taken.mean(axis=0)[np.argsort(sizes)]
    assert often.min() > 0.5 and often.max() < 0.9
    # the last words can only go to documents that fit them, so the shortest gain a little
    assert all(abs(part.mean() - 0.7) < 0.08 for part in np.split(often, 5))


def test_short_documents_are_taken_too(spark):
    docs = spark.range(1, 401).selectExpr("id doc_id", "'a' source", "id words")
    found = mixing.mix_sources(docs, F.col("words"), share=0.8).where("size <= 200").agg(F.sum("copies")).first()[0]
    assert 140 <= found <= 180


def test_empty_table(spark, docs):
    assert mixing.mix_sources(docs.where(F.lit(False))).count() == 0
