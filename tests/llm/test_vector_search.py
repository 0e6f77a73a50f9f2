"""Top-k search against all scores."""

import math

import numpy as np
from pyspark.sql import functions as F

from courtline.llm import vector_search


def test_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 40)
    rng = np.random.default_rng(2)
    vectors = {k: [float(np.float32(x)) for x in (rng.normal(size=6) * (rng.random(6) < 0.6)).round(1)] for k in range(150)}
    vectors |= {k: vectors[20] for k in range(150, 190)}  # ties beyond k
    rows = [(k, v, "x") for k, v in vectors.items()] + [(200, None, "x"), (210, [1.0, None], "x"), (220, [math.inf], "x"), (230, [math.nan], "x"), (None, [1.0], "x"), (30, vectors[30], "y")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").select("vec_id", vector_search.whole_weights().alias("weights"), "score")
    found = {}
    for x in vector_search.top_k(table.where(F.col("vec_id") % 10 == 0), table).orderBy("query_id", "rank").collect():
        found.setdefault(x.query_id, []).append((x.rank, x.vec_id, x.score))
    whole = {k: [math.floor(256 * x) for x in v] for k, v in vectors.items()}
    for query in range(0, 190, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), k) for k, v in whole.items() if k != query)[:5]
        assert found.pop(query) == [(n, k, -s) for n, (s, k) in enumerate(scores, 1)]
    assert not found


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3])], "vec_id long, weights array<long>")
    assert [tuple(x) for x in vector_search.top_k(table.where("vec_id = 0"), table).collect()] == [(0, 1, 1, 3)]
    assert vector_search.top_k(table.where("false"), table.where("false")).count() == 0
