"""Labelled documents for training classifiers, and the rows held out of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of the id; their labels are never learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def training_documents(docs: DataFrame, labels: DataFrame, label: str, each: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``each`` documents of either class.

    The choice is by a hash of the id and the same in each run.  Documents that are held
    out, and those whose labels are null or contradict each other, are left out.
    """
    known = (labels.where(F.col(label).isin(0, 1) & ~held_out()).groupBy("doc_id")
             .agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other"))
    order = F.xxhash64("doc_id")
    chosen = reduce(DataFrame.union, [known.where(F.col("label") == k).orderBy(order, "doc_id").limit(each).select(F.col("doc_id").alias("known_id"), "label") for k in (0, 1)])
    # at most 2 * each rows of two numbers
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("known_id")).select("doc_id", "text", "label")
