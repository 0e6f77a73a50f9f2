"""Exact top-k search by integer inner product, one term at a time.

Vectors are read as sparse rows: a term is a dimension, its postings are the vectors
that have a weight there.  Each query adds its weighted postings into a dense array of
scores, one for each candidate of a block, and a partition selection finds the best.
Queries meet candidates block by block; the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.shared import settle
from courtline.sources.tables import read_table

QUERY_BLOCK, CANDIDATE_BLOCK = 4_096, 8_192
FOUND = "query_id long, vec_id long, score long"


def whole_weights(vector: str = "embedding", scale: int = 256) -> Column:
    """floor(scale * x) of each component; null where a component is null or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.when(F.forall(vector, lambda x: finite(x.cast("double"))), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def postings(weights: list[np.ndarray]) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each term the candidates that have it, and their weights there."""
    out = []
    for term in range(max(map(len, weights), default=0)):
        column = np.array([x[term] if term < len(x) else 0 for x in weights], "i8")
        where = np.flatnonzero(column)
        out.append((slice(None), column) if len(where) > len(column) // 2 else (where, column[where]))
    return out


def best(query_id: int, weights: np.ndarray, terms: list, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates but the query's own; ties go to the smaller id."""
    scores = np.zeros(len(ids), "i8")
    for term in np.flatnonzero(weights[: len(terms)]):
        where, column = terms[term]
        scores[where] += weights[term] * column
    others = ids != query_id
    scores, ids = scores[others], ids[others]
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        chosen = np.flatnonzero(scores >= least)
        scores, ids = scores[chosen], ids[chosen]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products for each query, of all candidates with another ``vec_id``.

    Both tables need ``vec_id`` and ``weights`` (array of long).  Rows with a null id or null
    weights take no part and rows that repeat both count once.  Missing terms are 0.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; fewer than ``k`` rows if there are
    fewer candidates.  Scores must fit a long.
    """
    queries, candidates = (x.select("vec_id", "weights").where("vec_id is not null and weights is not null").distinct() for x in (queries, candidates))
    queries, candidates = settle(queries, "search-queries"), settle(candidates, "search-candidates")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK)), max(1, -(-candidates.count() // CANDIDATE_BLOCK))
    # a pair of blocks is one group; each side goes to the groups of its block
    numbered = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    asked = queries.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks[0])).cast("int").alias("asking"), F.explode(numbered(blocks[1])).alias("block"), "vec_id", "weights")
    held = candidates.select(F.explode(numbered(blocks[0])).alias("asking"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks[1])).cast("int").alias("block"), "vec_id", "weights")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids = held["vec_id"].to_numpy()
        terms = postings(_rows(held["weights"]))
        found = [(query_id, *best(query_id, weights, terms, ids, k)) for query_id, weights in zip(asked["vec_id"].to_pylist(), _rows(asked["weights"]))]
        columns = [np.repeat([x[0] for x in found], [len(x[1]) for x in found])] + [np.concatenate([x[i] for x in found] or [[]]) for i in (1, 2)]
        return pa.table([pa.array(x.astype("i8")) for x in columns], ["query_id", "vec_id", "score"])

    found = asked.groupBy("asking", "block").cogroup(held.groupBy("asking", "block")).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _rows(column: pa.ChunkedArray) -> list[np.ndarray]:
    lists = column.combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.chunk(0) if lists.num_chunks else pa.array([], lists.type)
    values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    return [values[a:b] for a, b in zip(offsets, offsets[1:])]


def nearest_embeddings(spark: SparkSession, sf_dir: str, every: int = 50) -> DataFrame:
    """The 5 nearest others of each embedding whose id is divisible by ``every``, among all embeddings."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", whole_weights().alias("weights"))
    return top_k(vectors.where(F.col("vec_id") % every == 0), vectors)
