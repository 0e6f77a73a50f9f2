"""Document quality by a generalised additive model with pairwise interactions.

Each measure of a text is cut into bins, and the model is a lookup table for each measure
plus tables for the few pairs of measures that help most.  Boosting goes round the
tables and adds a small tree of at most four leaves to each in turn, so every table can be
read and plotted on its own.  A score is the sum of the looked-up values.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.labelled import held_out, training_documents
from courtline.sources.tables import read_table

MEASURES = ("characters", "word_length", "distinct_words", "commonest_word", "word_repeats", "line_repeats", "capitals", "digits", "marks", "bare_marks")
#: Labelled documents of each class that the model learns from, at most.
LEARNED = 15_000
THRESHOLD = 0.3
_CAPITALS, _DIGITS = np.zeros(256, bool), np.zeros(256, bool)
_CAPITALS[65:91] = _DIGITS[48:58] = True
_MARKS = np.array([33 <= k < 127 and not chr(k).isalnum() for k in range(256)])


def measure(text: str | None) -> tuple[float, ...]:
    """The MEASURES of a whole text; all are 0 for one without words."""
    text = text or ""
    words = text.split()
    if not words:
        return (0.0,) * len(MEASURES)
    data = text.encode()
    letters = np.bincount(np.frombuffer(data, "u1"), minlength=256)
    counts, lines = Counter(words), [x for x in text.split("\n") if x]
    n = len(words)
    return (
        float(np.log1p(len(text))), len(text) / n, len(counts) / n, max(counts.values()) / n, sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines) if lines else 0.0, letters[_CAPITALS].sum() / len(data), letters[_DIGITS].sum() / len(data), letters[_MARKS].sum() / len(data),
        sum(counts[x] for x in counts if len(x) < 4 and not any(map(str.isalnum, x))) / n,
    )


@dataclass
class AdditiveModel:
    """Bin edges by measure, and tables by measure or pair of measures."""

    edges: list[np.ndarray] = field(default_factory=list)
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)
    base: float = 0.0

    def bins(self, measures: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, measures[:, k], "right") for k, e in enumerate(self.edges)]) if self.edges else np.empty((0, len(measures)), int)

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        bins = self.bins(measures)
        return 1 / (1 + np.exp(-self.base - sum(table[tuple(bins[list(at)])] for at, table in self.tables.items()) * np.ones(len(measures))))


def _split(gain: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The cut of a row of bins that explains most, and how much more than no cut."""
    g, w = np.cumsum(gain), np.cumsum(weight) + 1.0
    worth = g**2 / w + (g[-1] - g) ** 2 / (w[-1] - w + 2.0)
    k = int(np.argmax(worth[:-1])) if len(worth) > 1 else 0
    return float(worth[k] - g[-1] ** 2 / w[-1]), k + 1


def _tree(gain: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values over the bins of one or two measures, after at most ``depth`` cuts on each path."""
    if depth:
        cuts = [(*_split(gain.sum(axis=tuple(set(range(gain.ndim)) - {axis})), weight.sum(axis=tuple(set(range(gain.ndim)) - {axis}))), axis) for axis in range(gain.ndim) if gain.shape[axis] > 1]
        if gain.ndim == 2 and depth == 2 and cuts:  # crossed effects show only below the first cut
            cuts = [(sum(_split(g.sum(axis=axis), w.sum(axis=axis))[0] for g, w in zip(np.split(gain, [at], axis), np.split(weight, [at], axis))) + worth, at, axis) for worth, at, axis in cuts]
        worth, at, axis = max(cuts, default=(0, 0, 0))
        if worth > 1e-6:
            return np.concatenate([_tree(g, w, depth - 1) for g, w in zip(np.split(gain, [at], axis), np.split(weight, [at], axis))], axis)
    return np.full(gain.shape, gain.sum() / (weight.sum() + 1.0))


def fit(measures: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, most_bins: int = 32, pairs: int = 4) -> AdditiveModel:
    """Learn from rows of measures with labels 0 or 1; without both classes the score is the same for all."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(base=float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    model.edges = [np.unique(np.quantile(x, np.linspace(0, 1, most_bins + 1)[1:-1])) for x in measures.T]
    bins, margin = model.bins(measures), np.full(len(labels), model.base)

    def sums(at: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        shape = tuple(len(model.edges[k]) + 1 for k in at)
        flat, p = np.ravel_multi_index(tuple(bins[list(at)]), shape), 1 / (1 + np.exp(-margin))
        return tuple(np.bincount(flat, weights=x, minlength=int(np.prod(shape))).reshape(shape) for x in (labels - p, p * (1 - p)))

    def boost(tables: list[tuple[int, ...]]) -> None:
        for _ in range(rounds):
            for at in tables:
                step = rate * _tree(*sums(at))
                model.tables[at] = model.tables.get(at, 0) + step
                margin[:] += step[tuple(bins[list(at)])]

    boost([(k,) for k in range(len(model.edges))])

    def worth(at: tuple[int, ...]) -> float:
        gain, weight = sums(at)
        step = _tree(gain, weight)
        return float((step * gain - step**2 * weight / 2).sum())

    boost(sorted(combinations(range(len(model.edges)), 2), key=worth, reverse=True)[:pairs])
    return model


def train(docs: DataFrame, labels: DataFrame, each: int = LEARNED) -> AdditiveModel:
    """Fit the model to ``labels.quality`` of at most ``each`` documents of either class."""

    def measured(batches):
        for batch in batches:
            rows = pa.array([measure(x.as_py()) for x in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows, batch.column("label")], ["doc_id", "measures", "label"])

    rows = training_documents(docs, labels, "quality", each).selectExpr("cast(doc_id as long) doc_id", "text", "cast(label as int) label")
    known = rows.mapInArrow(measured, "doc_id long, measures array<double>, label int").dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    return fit(np.array(known["measures"].tolist()).reshape(len(known), len(MEASURES)), known["label"].to_numpy("f8"))


def quality_score(model: AdditiveModel, text: str = "text") -> Column:
    """Probability that a whole text is of good quality; null texts score like empty ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([measure(x.as_py()) for x in texts]).reshape(len(texts), len(MEASURES))))

    return score(text)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that a model, trained on them and their ``labels``, rejects."""
    return docs.where(quality_score(train(docs, labels)) >= THRESHOLD)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model that learned from the labels that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = train(docs, read_table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
