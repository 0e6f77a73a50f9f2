"""Document fingerprints that keep edit distance, by random walks over characters.

A walk goes through a text and, at each step, writes the current character and then stays
or moves on, as a random bit for that step and character says.  All texts share
the bits.  So after an insertion or deletion two walks soon fall into step again, and
texts at a small edit distance get sequences at a small Hamming distance.  A fingerprint
is a sample of the sequence: the same steps for every text, 64 in each range of steps
from one power of two to the next, as far as the text goes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.components import link_by_keys
from courtline.llm.shared import settle

SEED = 29
CLASSES = 64
#: The shared random bits repeat after this many steps.
PERIOD = 1 << 16
SAMPLES = 64
FIRST_RANGE, LAST_RANGE = 8, 40
#: Characters walked through together.
CELLS = 12_000_000
SYMBOLS = np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-_", "u1")
#: Bands of a text, sampled steps in a band, and fingerprints whose keys are made at once.
BANDS, BAND, KEYED = 48, 8, 500


@lru_cache(maxsize=1)
def _shared() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Steps that a walk spends on a character by class and step; sampled steps; steps that each sample stands for."""
    rng = np.random.default_rng(SEED)
    spent = np.empty((CLASSES, PERIOD), "u1")
    steps = np.arange(PERIOD)
    for row in spent:
        moves = np.flatnonzero(rng.integers(0, 2, PERIOD))
        moves = np.append(moves, moves[0] + PERIOD)
        row[:] = moves[np.searchsorted(moves, steps)] - steps + 1
    sampled, width = [], []
    for k in range(FIRST_RANGE - 1, LAST_RANGE):
        low, high = (0, 1 << FIRST_RANGE) if k < FIRST_RANGE else (1 << k, 2 << k)
        edges = np.linspace(low, high, SAMPLES + 1).astype("i8")
        sampled.append(rng.integers(edges[:-1], edges[1:]))
        width.append(np.full(SAMPLES, (high - low) / SAMPLES))
    return spent.reshape(-1), np.concatenate(sampled), np.concatenate(width)


def embed(texts: list[str | None]) -> list[str]:
    """The fingerprint of each whole text; that of an empty or null text is empty."""
    spent, sampled, _ = _shared()
    letters = []
    for text in texts:
        points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
        letters.append(((points * np.uint32(0x9E3779B1)) >> np.uint32(26)).astype("u1"))
    out = [""] * len(texts)
    order = sorted((k for k in range(len(texts)) if len(letters[k])), key=lambda k: -len(letters[k]))
    while order:
        longest = len(letters[order[0]])
        together, order = order[: max(1, CELLS // longest)], order[max(1, CELLS // longest) :]
        lengths = np.array([len(letters[k]) for k in together])
        table = np.zeros((len(together), longest), "i4")
        for row, k in zip(table, together):
            row[: len(letters[k])] = letters[k]
        table = np.ascontiguousarray(table.T) * PERIOD
        starts, at = np.empty_like(table), np.zeros(len(together), "i4" if longest < 1 << 25 else "i8")
        starts = starts.astype(at.dtype, copy=False)
        walking = np.searchsorted(-lengths, -np.arange(longest), "left")  # texts that reach each character
        for base, start, n in zip(table, starts, walking.tolist()):
            now = at[:n]
            start[:n] = now
            now += spent[base[:n] + (now & PERIOD - 1)]
        starts = np.ascontiguousarray(starts.T)
        for row, k, end in zip(starts, together, at.tolist()):
            seen = np.searchsorted(row[: len(letters[k])], sampled[: np.searchsorted(sampled, end)], "right") - 1
            out[k] = SYMBOLS[letters[k][seen]].tobytes().decode()
    return out


def likeness(one: str, other: str) -> float:
    """Estimated share of steps at which the walks of two texts agree, of those of the longer one."""
    if one == other:
        return 1.0
    width, common = _shared()[2], min(len(one), len(other))
    same = np.frombuffer(one[:common].encode(), "u1") == np.frombuffer(other[:common].encode(), "u1")
    return float(width[:common][same].sum() / width[: max(len(one), len(other))].sum())


@F.pandas_udf(T.StringType())
def text_fingerprint(texts: pd.Series) -> pd.Series:
    """``embed`` as a column."""
    return pd.Series(embed(texts.tolist()))


@F.pandas_udf(T.DoubleType())
def fingerprint_likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """``likeness`` of two fingerprint columns; null where one of them is null."""
    return pd.Series([None if a is None or b is None else likeness(a, b) for a, b in zip(one, other)], dtype="float64")


@lru_cache(maxsize=1)
def _band_samples() -> np.ndarray:
    """By length of a fingerprint less one: the samples in each of its bands.

    Every sample has a random time for each place in a band, the sooner the more steps it
    stands for, and the first one within the fingerprint gets the place.  So two texts
    have the same sample and character there with a probability equal to their likeness,
    also if one of them is longer.
    """
    width = _shared()[2]
    times = np.random.default_rng((SEED, BANDS)).exponential(size=(len(width), BANDS * BAND)) / width[:, None]
    first = times == np.minimum.accumulate(times, axis=0)
    return np.maximum.accumulate(np.where(first, np.arange(len(width))[:, None], 0), axis=0).astype("<u2").reshape(-1, BANDS, BAND)


def band_keys(fingerprint: str) -> list[int]:
    """Keys of which texts share one with odds of 99.98% at a likeness of 0.8, and more above.

    Each band is a few samples from the whole walk, however short.  An empty fingerprint is
    like no other and has no key.
    """
    if not fingerprint:
        return []
    samples = _band_samples()[len(fingerprint) - 1]
    seen = np.frombuffer(fingerprint.encode(), "u1")[samples]
    return [xxhash.xxh64_intdigest(at.tobytes() + x.tobytes(), band) for band, (at, x) in enumerate(zip(samples, seen))]


def near_texts(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at least ``least`` likeness.

    Returns a row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``fingerprint`` and
    ``component_id``, the smallest ``doc_id`` of its group.  Candidates share a sampled band and
    every link is verified on the whole fingerprint; empty and null texts are alike.
    """
    marked = settle(docs.select("doc_id", text_fingerprint("text").alias("fingerprint")), "text-fingerprints")
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))

    def keyed(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, KEYED):
                pairs = [(key, x) for x in batch.column("fingerprint").slice(at, KEYED).to_pylist() for key in band_keys(x)]
                keys = np.array([key for key, _ in pairs], "u8").view("i8")
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array([x for _, x in pairs], pa.string())], ["key", "node"])

    alike = np.vectorize(lambda a, b: likeness(a, b) >= least, otypes=[bool])
    roots = link_by_keys(classes.select("fingerprint").mapInArrow(keyed, "key long, node string"), alike)
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root"))
    least_id = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return marked.join(rooted.join(least_id, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
