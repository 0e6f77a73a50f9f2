"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint is cut into segments of 22, 21 and 21 bits.  If two fingerprints
differ in at most 4 bits, then in some two segments together they differ in at most 2:
either one segment is equal, or two segments differ in one bit each.  An equal segment
makes five keys, each with a fifth of the other bits, as one of these is equal too.  For
the other case the binary Golay code helps: it places a codeword within 3 bits of every
23-bit word, and a word has at most 6 codewords within 4 bits.  If x and y differ in one bit, then the codeword nearest to x is within 4 bits
of y, and the reverse.  So pairs (nearest codeword of one segment, nearby codeword of
another), both ways round, match.  The third segment then differs in at most 2 bits, so one
of three parts of it is equal; each part makes such a pair a key of its own.  That keeps
keys so telling that chance meetings stay rare as the number of fingerprints grows.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.components import link_by_keys
from courtline.llm.shared import release, settle
from courtline.sources.tables import read_table

#: Generator polynomial of the binary Golay code (23, 12).
GOLAY = 0b101011100011
SEGMENTS = (0, 22), (22, 21), (43, 21)
MOST_BITS = 4
#: Hashes whose bits are counted at once, and fingerprints whose keys are made at once.
COUNTED, KEYED = 65_536, 2_000


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """SimHash of a whole text: bit b is 1 if it is set in over half of its shingles' XXH64 hashes.

    Shingles are runs of ``words`` words (all of them, if fewer) after A-Z are lowered,
    repeats included.  A text without words (or null) has fingerprint 0.
    """
    own = (text or "").encode().lower().split()  # of bytes, both know ASCII only
    if not own:
        return 0
    shingles = map(b" ".join, zip(*(own[k:] for k in range(words)))) if len(own) >= words else [b" ".join(own)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
    counts = np.zeros(64, "i8")
    for at in range(0, len(hashes), COUNTED):
        counts += np.unpackbits(hashes[at : at + COUNTED].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i4")
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint of its whole text as a (signed) long."""

    def hashed(batches):
        release()
        for batch in batches:
            bits = np.array([fingerprint(x.as_py(), words) for x in batch.column("text")], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(hashed, "doc_id long, bits long")


@lru_cache(maxsize=1)
def _code() -> tuple[np.ndarray, np.ndarray]:
    """Check bits of each 12-bit message; by syndrome, the error patterns of at most 4 bits (filled up with the first)."""
    remainder = np.arange(1 << 12, dtype="i8") << 11
    for bit in range(22, 10, -1):
        remainder ^= np.where(remainder >> bit & 1, GOLAY << bit - 11, 0)
    patterns: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            error = sum(1 << k for k in places)
            patterns[int(remainder[error >> 11]) ^ (error & 2047)].append(error)
    return remainder, np.array([(x + x[:1] * 6)[:6] for x in patterns], "i8")


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """12-bit indices of the codewords within 4 bits of each 23-bit word: six columns, nearest first, repeats if fewer."""
    check, patterns = _code()
    return (words[:, None] ^ patterns[check[words >> 11] ^ (words & 2047)]) >> 11


def search_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint and the rows they belong to; up to 4 differing bits leave a common key."""
    segments = [(bits.view("u8") >> np.uint64(at) & np.uint64((1 << n) - 1)).astype("i8") for at, n in SEGMENTS]
    near = [nearby_codewords(x) for x in segments]
    columns = []
    for k, segment in enumerate(segments):
        one, other = (segments[i] for i in range(3) if i != k)
        rest = one << 21 | other
        columns += [(1 << 60 | 5 * k + part << 40 | (rest >> 9 * part & 511) << 22 | segment)[:, None] for part in range(5)]
    for i, j in combinations(range(len(SEGMENTS)), 2):
        pairs = np.concatenate([near[i][:, :1] << 12 | near[j], near[i] << 12 | near[j][:, :1]], axis=1)
        (rest,) = {0, 1, 2} - {i, j}
        for part in range(3):  # of 7 bits, the last one of what is left
            equal = segments[rest] >> 7 * part & (127 if part < 2 else 255)
            columns.append(3 * rest + part << 32 | equal[:, None] << 24 | pairs)
    keys = np.sort(np.concatenate(columns, axis=1), axis=1)
    new = np.concatenate([np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]], axis=1)
    return keys[new], np.repeat(np.arange(len(keys)), new.sum(axis=1))


def near_duplicates(docs: DataFrame, words: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``most_bits`` (up to 4) bits.

    Returns a row for each row of ``docs``: ``doc_id``, ``bits`` and ``component_id``, the smallest
    ``doc_id`` that it reaches, itself included (null if all of them are null).  Empty and null
    texts have fingerprint 0 and link like any other.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the keys find differences of up to {MOST_BITS} bits")
    marked = settle(fingerprints(docs, words), "fingerprints")
    classes = settle(marked.groupBy("bits").agg(F.min("doc_id").alias("first_doc")), "fingerprint-classes")

    def keyed(batches):
        release()
        for batch in batches:
            for at in range(0, batch.num_rows, KEYED):
                bits = batch.column("bits").slice(at, KEYED).to_numpy()
                keys, rows = search_keys(bits)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(bits[rows])], ["key", "node"])

    keys = classes.select("bits").mapInArrow(keyed, "key long, node long")
    roots = link_by_keys(keys, lambda a, b: np.bitwise_count((a ^ b).view("u8")) <= most_bits)
    rooted = settle(classes.join(roots, F.col("bits") == F.col("node"), "left").select("bits", "first_doc", F.coalesce("root", "bits").alias("root")), "fingerprint-roots")
    least = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return marked.join(rooted.join(least, "root").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row, that of the smallest ``doc_id``, for each group of near duplicates.

    Rows without a ``doc_id`` stay, as nothing tells them apart.
    """
    own = F.col("doc_id") == F.col("component_id")
    ids = settle(near_duplicates(docs).where("doc_id is not null").groupBy(F.col("doc_id").alias("known_id"))
                 .agg(F.bool_or(own).alias("first"), F.count("*").alias("n")).where("not first or n > 1"), "duplicate-ids")
    later, repeated = ids.where("not first").select("known_id"), ids.where("first").select("known_id")
    left = docs.join(later, docs["doc_id"] == later["known_id"], "left_anti")
    match = left["doc_id"] == repeated["known_id"]
    return left.join(repeated, match, "left_anti").union(left.join(repeated, match, "left_semi").dropDuplicates(["doc_id"]))


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex and its group of near duplicates."""
    groups = near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
