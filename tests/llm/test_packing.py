"""Packing: nothing lost, nothing overlaps, little room left."""

import numpy as np

from courtline.llm import packing


def check(rows, lengths, largest=8192):
    """Every document's tokens once, in order; pieces in a sequence side by side; no smaller capacity would do."""
    pieces, sequences = {}, {}
    for x in rows:
        pieces.setdefault(x.doc_id, []).append((x.start, x.length))
        sequences.setdefault(x.sequence, []).append((x.position, x.length, x.capacity))
    for doc_id, length in lengths.items():
        at = 0
        for start, n in sorted(pieces.pop(doc_id)):
            assert start == at
            at += n
        assert at == length
    assert not pieces
    for parts in sequences.values():
        at = 0
        for position, n, _ in sorted(parts):
            assert position == at
            at += n
        assert parts[0][2] == min(c for c in packing.COSTS if c >= at)
    return sum(p[0][2] for p in sequences.values())


def test_packs_every_token(spark):
    rng = np.random.default_rng(4)
    lengths = dict(enumerate([0, 0, 1, 512, 8192, 8193, 100_000, *rng.lognormal(6.5, 1, 3_000).astype(int).tolist()]))
    rows = packing.pack_documents(spark.createDataFrame(list(lengths.items()), "doc_id long, tokens long")).collect()
    assert check(rows, lengths) < 1.02 * sum(lengths.values())


def test_small_partitions_are_packed_together(spark):
    lengths = dict(enumerate(np.random.default_rng(5).lognormal(6.5, 1, 3_000).astype(int).tolist()))
    rows = packing.pack_documents(spark.createDataFrame(list(lengths.items()), "doc_id long, tokens long").repartition(300)).collect()
    assert check(rows, lengths) < 1.01 * sum(lengths.values())


def test_best_fit_takes_the_tightest_room():
    sequences, positions, capacities = packing.best_fit(np.array([900, 700, 300, 120]), {1024: 1.0})
    assert sequences.tolist() == [0, 1, 1, 0] and positions.tolist() == [0, 0, 700, 900] and capacities.tolist() == [1024, 1024]


def test_repeated_null_and_no_rows(spark):
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, tokens long, length long").coalesce(1)
    rows = packing.pack_documents(frame([(1, 5, 0), (1, 5, 0), (None, 7, 0), (2, None, 0)])).collect()
    assert sorted((str(x.doc_id), x.length) for x in rows) == [("1", 5), ("1", 5), ("2", 0), ("None", 7)]
    assert packing.pack_documents(frame([])).count() == 0


def test_token_lengths_count_the_closing_token(spark):
    docs = spark.createDataFrame([(1, None), (2, "the end")], "doc_id long, text string")
    assert {x.doc_id: x.tokens for x in packing.token_lengths(docs).collect()} == {1: 1, 2: 3}
