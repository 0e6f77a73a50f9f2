"""Toxic documents by a string-kernel support vector machine.

Two words are alike if they share many subsequences of three letters; a gap inside a
subsequence lowers its weight but does not end it, so ``idxiot`` and ``i-d-i-o-t`` stay close
to the word they hide.  A few landmark words stand for the kernel (Nyström): a
sentence is described by its words' greatest likeness to each landmark, and a linear
support vector machine in that space says how toxic it is.  A document is as toxic as
its worst sentence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.labelled import held_out, training_documents
from courtline.llm.shared import kept, settle
from courtline.sources.tables import read_table

#: Labelled documents of each class that the model learns from, at most.
LEARNED = 4_000
LANDMARKS = 64
#: Log-likelihood ratio that a landmark needs; over half a million words, chance rarely gives one.
LEAST_RATIO = 28
THRESHOLD = 0.5
#: Likeness below this counts as none.
LEAST = 0.45
#: Letters that a subsequence may span, and what each letter of a gap multiplies its weight by.
SPAN, DECAY = 6, 0.6
CODES = 1 << 18
KNOWN_WORDS = 200_000
#: Texts that are taken apart at once; few, as some are very long.
TOGETHER = 200
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n")
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def distinct_words(text: str) -> set[str]:
    """Words of a lower-case text, and those spelled out in four or more single letters (``i d i o t``)."""
    words = text.split()
    single = np.flatnonzero(np.fromiter(map(len, words), "i8", len(words)) == 1)
    found = set(words)
    if len(single) > 3 and (single[3:] - single[:-3] == 3).any():
        runs = np.split(single, np.flatnonzero(np.diff(single) > 1) + 1)
        found.update("".join(words[run[0] : run[-1] + 1]) for run in runs if len(run) > 3)
    return found


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, code, weight) of all gapped three-letter subsequences; words begin with a mark of their own."""
    letters = np.array(["^" + x for x in words])
    letters = letters.view("u4").reshape(len(words), -1).astype("u8")
    found = []
    for last in range(2, min(SPAN, letters.shape[1])):
        for middle in range(1, last):
            a, b, c = letters[:, :-last], letters[:, middle : middle - last], letters[:, last:]
            row, at = np.nonzero(c)
            code = (a[row, at] * np.uint64(0x9E3779B97F4A7C15) + b[row, at] * np.uint64(0xC2B2AE3D27D4EB4F) + c[row, at] * np.uint64(0x165667B19E3779F9)) >> np.uint64(46)
            found.append((row, code.astype("i8"), np.full(len(row), DECAY ** (last - 2), "f4")))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0, "f4"))


def _by_length(words: list[str], most: int = 5_000) -> list[list[str]]:
    """Words in groups of similar length, so that one long word does not widen the rest."""
    groups = defaultdict(list)
    for word in words:
        groups[len(word).bit_length(), len(word) // 4 if len(word) < 16 else 0].append(word)
    return [group[at : at + most] for group in groups.values() for at in range(0, len(group), most)]


class Landmarks:
    """Likeness of words to the landmark words; remembers words that are like none."""

    def __init__(self, words: list[str]):
        self.words = words
        row, code, weight = subsequences(words) if words else subsequences(["^"])
        self.slots = np.full(CODES, -1, "i4")
        codes, slot = np.unique(code, return_inverse=True)
        self.slots[codes] = np.arange(len(codes))
        self.features = np.zeros((len(codes), max(1, len(words))), "f4")
        np.add.at(self.features, (slot, row), weight)
        self.features /= np.maximum(1e-9, np.sqrt((self.features**2).sum(axis=0)))
        self.greatest = np.zeros(CODES, "f4")
        self.greatest[codes] = self.features.max(axis=1)
        self.clean: set[str] = set()
        self.alike: dict[str, np.ndarray] = {}

    def likeness(self, words: list[str]) -> np.ndarray:
        """Normalised kernel of each word with each landmark."""
        row, code, weight = subsequences(words)
        pair, at = np.unique(row * CODES + code, return_inverse=True)
        total = np.bincount(at, weights=weight, minlength=len(pair))
        row, slot = pair // CODES, self.slots[pair % CODES]
        norm = np.sqrt(np.bincount(row, weights=total**2, minlength=len(words)))
        out, known = np.zeros((len(words), self.features.shape[1])), np.flatnonzero(slot >= 0)
        if len(known):
            row, first = np.unique(row[known], return_index=True)
            out[row] = np.add.reduceat(total[known, None] * self.features[slot[known]], first)
        return out / np.maximum(norm, 1e-9)[:, None]

    def learn(self, words: set[str]) -> None:
        """Sort new ``words`` into those like some landmark and the others.

        A bound on the likeness, from the greatest weight that any landmark gives a
        subsequence, rules most words out before the kernel is worked out.
        """
        new = words.difference(self.clean).difference(self.alike)
        if len(self.clean) > KNOWN_WORDS:
            self.clean.clear()
        forms = defaultdict(list)
        for word in new:
            forms[word if word.isalpha() else _NOT_LETTERS.sub("", word)].append(word)
        likely = []
        for group in _by_length([x for x in forms if len(x) > 2]):
            row, code, weight = subsequences(group)
            bound = np.bincount(row, weights=weight * self.greatest[code], minlength=len(group))
            norm = np.sqrt(np.bincount(row, weights=weight**2, minlength=len(group)))
            likely += [group[k] for k in np.flatnonzero(bound >= LEAST * norm)]
        for group in _by_length(likely, 2_000):
            values = self.likeness(group)
            values[values < LEAST] = 0
            for k in np.flatnonzero(values.any(axis=1)):
                for word in forms[group[k]]:
                    self.alike[word] = values[k]
                    new.discard(word)
        self.clean |= new

    def sentences(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text the descriptions of its sentences that have some likeness, one in each row."""
        lowered = [(x or "").lower() for x in texts]
        words = [distinct_words(x) for x in lowered]
        self.learn(set().union(*words))
        none, out = np.empty((0, self.features.shape[1])), []
        for text, own in zip(lowered, words):
            if not (hits := own.intersection(self.alike)):
                out.append(none)
                continue
            rows = []
            for sentence in _SENTENCE.split(text):
                if found := hits & distinct_words(sentence):
                    rows.append(np.max([self.alike[x] for x in found], axis=0))
            out.append(np.array(rows) if rows else none)
        if len(self.alike) > KNOWN_WORDS // 4:
            self.alike.clear()
        return out


def landmarks(words: list[str]) -> Landmarks:
    """The landmarks' tables, once for each Python process."""
    return kept(("landmarks", *words), lambda: Landmarks(words))


@dataclass
class KernelModel:
    words: list[str]
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, sentences: np.ndarray) -> float:
        """The worst sentence's distance from the separating plane; other sentences are all zero."""
        return max(self.bias, float((sentences @ self.weights).max()) + self.bias) if len(sentences) else self.bias

    def score(self, texts: list[str | None]) -> np.ndarray:
        margins = np.array([self.margin(x) for x in landmarks(self.words).sentences(texts)])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -500, 500)))


def likely_landmarks(known: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Words and beginnings of words that toxic documents have more often than chance allows, most telling first.

    ``known`` has ``text`` and ``label``; ``toxic`` and ``clean`` are its numbers of documents.  The
    order is by the log-likelihood ratio of the two classes' document counts.
    """
    words = F.array_distinct(F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\s]+", ""), r"\s+"))
    forms = F.array_distinct(F.concat(words, F.transform(words, lambda x: F.left(x, F.lit(5))), F.transform(words, lambda x: F.left(x, F.lit(4)))))
    counts = (known.select("label", F.explode(forms).alias("word")).where("length(word) > 3").groupBy("word")
              .agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b")))
    a, b, share = F.col("a"), F.col("b"), (F.col("a") + F.col("b")) / (toxic + clean)
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    ratio = 2 * (part(a, share * toxic) + part(b, share * clean) + part(toxic - a, (1 - share) * toxic) + part(clean - b, (1 - share) * clean))
    return counts.where(a / toxic > b / clean).withColumn("ratio", ratio).where(F.col("ratio") > LEAST_RATIO).orderBy(F.desc("ratio"), F.desc(F.length("word")), "word")


def choose_landmarks(words: list[str], most: int = LANDMARKS) -> list[str]:
    """The first ``most`` words that are not much like one before them."""
    if not words:
        return []
    likeness, chosen = Landmarks(words).likeness(words), []
    for k in range(len(words)):
        if len(chosen) < most and not (chosen and likeness[k, chosen].max() > 0.8):
            chosen.append(k)
    return [words[k] for k in chosen]


def fit_machine(rows: np.ndarray, labels: np.ndarray, kernel: np.ndarray, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Linear support vector machine (squared hinge, Newton steps) in the whitened landmark space."""
    values, vectors = np.linalg.eigh(kernel)
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    x, y = np.hstack([rows @ whiten, np.ones((len(rows), 1))]), 2 * labels - 1
    balance = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    ridge, w = np.diag([penalty] * (x.shape[1] - 1) + [1e-9]), np.zeros(x.shape[1])
    for _ in range(50):
        inside = y * (x @ w) < 1
        own = x[inside] * balance[inside, None]
        new = np.linalg.solve(ridge + own.T @ x[inside], own.T @ y[inside])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return whiten @ w[:-1], float(w[-1])


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities of label 1."""
    x, w = np.stack([margins, np.ones(len(margins))], axis=1), np.zeros(2)
    goal = np.where(labels > 0, 1 - 1 / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (goal - p))
    return float(w[0]), float(w[1])


def worst_sentences(sentences: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sentence of each document that ``weights`` rate highest, of all it has, and the documents' labels.

    Documents without a sentence like some landmark get a row of zeros.  Only the chosen
    sentences leave the executors: one for each labelled document.
    """

    def choose(batches):
        for batch in batches:
            rows = [np.reshape(x, (-1, len(weights))) for x in batch.column("rows").to_numpy(zero_copy_only=False)]
            worst = [x[np.argmax(x @ weights)] if len(x) else np.zeros(len(weights)) for x in rows]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(worst, pa.list_(pa.float64()))], ["doc_id", "label", "row"])

    found = sentences.mapInArrow(choose, "doc_id long, label int, row array<double>").toPandas().sort_values("doc_id")
    return np.stack(found["row"].to_numpy()), found["label"].to_numpy("f8")


def train(docs: DataFrame, labels: DataFrame, each: int = LEARNED) -> KernelModel:
    """Learn ``labels.toxic`` from the sentences of at most ``each`` documents of either class.

    A document's label goes to its sentence nearest to being toxic.  Equal texts count
    once, and not at all if their labels differ.  Without toxic or clean documents all
    scores are the same.
    """
    known = training_documents(docs, labels, "toxic", each).groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label"))
    known = known.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.min("label").alias("label"), F.max("label").alias("other")).where("label = other")
    known = settle(known.selectExpr("cast(doc_id as long) doc_id", "text", "cast(label as int) label"), "toxicity-documents")
    counts = {x["label"]: x["count"] for x in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return KernelModel([], np.zeros(1), float("-inf" if counts.get(0) else "inf") if counts else 0.0)
    found = likely_landmarks(known, counts[1], counts[0]).limit(10 * LANDMARKS)
    chosen = choose_landmarks([x.word for x in found.select("word").collect()])
    width = max(1, len(chosen))

    def describe(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                rows = [x.reshape(-1) for x in landmarks(chosen).sentences(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "label", "rows"])

    sentences = settle(known.mapInArrow(describe, "doc_id long, label int, rows array<double>"), "toxicity-sentences")
    kernel, model = Landmarks(chosen).likeness(chosen) if chosen else np.eye(1), KernelModel(chosen, np.ones(width), 0.0)
    for _ in range(3):  # the worst sentence depends on the model, and the model on it
        worst, y = worst_sentences(sentences, model.weights)
        model.weights, model.bias = fit_machine(worst, y, kernel)
    worst, y = worst_sentences(sentences, model.weights)
    model.slope, model.offset = calibrate(np.array([model.margin(x[None]) for x in worst]), y)
    return model


def toxicity_score(model: KernelModel, text: str = "text") -> Column:
    """Probability that a whole text is toxic; null texts score like empty ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([[], *(model.score(texts.slice(at, TOGETHER).to_pylist()) for at in range(0, len(texts), TOGETHER))]))

    return score(text)


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that a model, trained on them and their ``labels``, finds toxic."""
    return docs.where(toxicity_score(train(docs, labels)) < THRESHOLD)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model that learned from the labels that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = train(docs, read_table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
