"""Mix the documents of several sources to target weights.

Every source gets a target in words.  The documents of a source are counted by exact
length, and whole copies fill most of the target.  A seeded draw shares out the rest over
all lengths, so that short and long documents have the same odds, and a bounded knapsack
fills the last words.  Only then are documents drawn, by a seeded hash within each
length, so no step holds the documents of a source together.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.shared import WORD, settle
from courtline.sources.tables import read_table

#: Most of a budget that is left to the knapsack, in words, and what it is given at first.
LAST_WORDS, FIRST_TRY = 8_192, 128
#: Documents of one source and length that are ranked together.
RANKED = 10_000


def word_count(text: str = "text") -> Column:
    """Words of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def closest_fill(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of each size to take so that their sum comes as close to ``budget`` as can be.

    Bounded knapsack: bit k of ``reached`` says that some choice so far adds up to k.  Sizes are
    tried in the order given, until ``budget`` is reached.
    """
    taken = np.zeros(len(sizes), "i8")
    most = 2 * budget
    reached, steps = [1], []
    for k in range(len(sizes)):
        left, many = min(int(counts[k]), most // int(sizes[k])) if sizes[k] else 0, 1
        while left and not reached[-1] >> budget & 1:
            part = min(left, many)
            steps.append((k, part))
            reached.append((reached[-1] | reached[-1] << part * int(sizes[k])) & ((1 << most + 1) - 1))
            left, many = left - part, 2 * many
    below = (reached[-1] & ((1 << budget + 1) - 1)).bit_length() - 1
    above = reached[-1] >> budget
    above = budget + (above & -above).bit_length() - 1 if above else below
    total = above if above - budget < budget - below else below
    for (k, part), before in zip(reversed(steps), reversed(reached[:-1])):
        if not before >> total & 1:
            taken[k] += part
            total -= part * int(sizes[k])
    return taken


def fair_draw(sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator) -> np.ndarray:
    """How many of each size to take if every document has the same odds.

    The sum is at most ``budget`` and falls short of it by less than one document.  Each size's
    share of documents is rounded down, which leaves a part of one document open.  Then
    words move between the open documents of two sizes until one of them is taken or left
    out; the direction is drawn so that neither gains on average.  All counts are exact, in
    words times ``total``.
    """
    total = int(sizes @ counts)
    shares = [divmod(int(n) * budget, total) for n in counts]
    taken = np.array([whole for whole, _ in shares], "i8")
    held = None
    for k in np.argsort(-sizes).tolist():
        new = k, shares[k][1] * int(sizes[k]), total * int(sizes[k])
        if not new[1]:
            continue
        if held is None:
            held = new
            continue
        (one, words, full), (other, other_words, other_full) = held, new
        gain, loss = min(full - words, other_words), min(words, other_full - other_words)
        moved = gain if rng.random() * (gain + loss) < loss else -loss
        held = None
        for k, words, full in ((one, words + moved, full), (other, other_words - moved, other_full)):
            if words == full:
                taken[k] += 1
            elif words:
                held = k, words, full
    return taken


def choose_counts(sizes: np.ndarray, counts: np.ndarray, target: float, seed: int = 17) -> tuple[int, np.ndarray]:
    """Copies that every document gets, and how many of each size get one more.

    The knapsack gets as few words as it needs to meet the target, since it favours sizes that fit.
    """
    total = int(sizes @ counts)
    if not total:
        return 1, np.zeros(len(sizes), "i8")
    copies, budget = divmod(round(target), total)
    rng = np.random.default_rng(seed % 2**64)
    least, best, last = None, None, FIRST_TRY
    while least != 0 and last <= LAST_WORDS // 2:
        extra = fair_draw(sizes, counts, max(0, budget - last), rng)
        rest = budget - int(sizes @ extra)
        for k in np.argsort(-sizes):  # of a very long document that stayed open
            if rest <= LAST_WORDS or not sizes[k]:
                break
            more = min(int(counts[k] - extra[k]), max(0, rest - LAST_WORDS // 2) // int(sizes[k]))
            extra[k] += more
            rest -= more * int(sizes[k])
        order = rng.permutation(len(sizes))
        extra[order] += closest_fill(sizes[order], (counts - extra)[order], rest)
        missed = abs(budget - int(sizes @ extra))
        if least is None or missed < least:
            least, best = missed, extra
        last *= 2
    return copies, np.where(sizes > 0, best, np.floor(counts * (budget / total) + rng.random()).astype("i8"))


def source_targets(totals: DataFrame, share: float, most_copies: int, weights: Sequence[float]) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, which has a row for each source.

    Targets are in proportion to the weights but stop at ``most_copies`` times the
    source's size: all sources below that bound share one level, and the level is the
    first that the next source to reach its bound allows.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_bound = Window.orderBy("reach", "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")).cast("double")
    bounded = (totals.withColumn("place", F.row_number().over(by_name) - 1).withColumn("weight", weight)
               .withColumn("bound", F.col("source_size") * most_copies).withColumn("reach", F.col("bound") / F.col("weight")))
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("bound").over(by_bound.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_bound.rowsBetween(0, Window.unboundedFollowing))
    levels = bounded.withColumn("level", (F.sum("source_size").over(everything) * share - before) / rest)
    level = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "place", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least("bound", F.coalesce(level * F.col("weight"), "bound")).alias("target"))


def mix_sources(docs: DataFrame, size: Column | None = None, share: float = 1.5, most_copies: int = 2,
                weights: Sequence[float] = (3, 1, 2), seed: int = 17) -> DataFrame:
    """Say for each row of ``docs`` how many copies the mix takes.

    The mix has ``share`` times the words of all documents.  Sources in code-point order,
    null last, get the ``weights`` in turn.  ``size`` is a document's length, by default its
    words.  Returns the row as the struct ``doc`` (so that its columns clash with
    nothing), ``source``, ``size``, ``source_size``, ``target`` and ``copies``.  Documents of all lengths
    have the same odds of one more copy, also those without words.  Reruns choose the same
    documents; rows that repeat a ``doc_id`` count as documents of their own.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / float(2**53)
    sized = docs.select(F.struct("*").alias("doc"), "source", (word_count() if size is None else size).alias("size"), draw.alias("draw"))
    counted = settle(sized.groupBy("source", "size").agg(F.count("*").alias("documents")), "length-counts")
    totals = counted.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = source_targets(totals, share, most_copies, weights)

    def choose(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("length")
        copies, extra = choose_counts(counts["length"].to_numpy("i8"), counts["documents"].to_numpy("i8"), counts["target"].iloc[0], seed)
        return counts.assign(copies=copies, extra=extra)

    lengths = counted.select(F.col("source").alias("of"), F.col("size").alias("length"), "documents")
    chosen = settle(
        lengths.join(targets, F.col("of").eqNullSafe(F.col("source"))).select("of", "length", "documents", "source_size", "target")
        .groupBy("of").applyInPandas(choose, "of string, length long, documents long, source_size long, target double, copies long, extra long"), "length-choices")
    # documents of one source and length are ranked in parts of about RANKED
    part = F.floor(F.col("draw") * F.ceil(F.col("documents") / RANKED))
    placed = sized.join(chosen, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length"))).withColumn("part", part)
    running = Window.partitionBy("of", "length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.where(F.col("documents") > RANKED).groupBy("of", "length", "part").agg(F.count("*").alias("n"))
             .select(F.col("of").alias("part_of"), F.col("length").alias("part_length"), F.col("part").alias("number"), F.coalesce(F.sum("n").over(running), F.lit(0)).alias("earlier")))
    placed = placed.join(parts, F.col("of").eqNullSafe(F.col("part_of")) & (F.col("length") == F.col("part_length")) & (F.col("part") == F.col("number")), "left")
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("draw")) + F.coalesce("earlier", F.lit(0))
    return placed.select("doc", "source", "size", "source_size", "target", (F.col("copies") + (rank <= F.col("extra")).cast("long")).alias("copies"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them."""
    taken = mix_sources(docs).where("copies > 0").select(F.explode(F.array_repeat("doc", F.col("copies").cast("int"))).alias("doc"))
    return taken.select("doc.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of all documents takes of each: its size, its source's size and target, and the words taken."""
    sizes = settle(read_table(spark, sf_dir, "documents").select("doc_id", "source", word_count().alias("words")), "document-sizes")
    return mix_sources(sizes, F.col("words")).select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
