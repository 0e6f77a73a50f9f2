"""Fingerprints by random walk: against a step-by-step walk, under edits, and in groups."""

import numpy as np
import pytest

from courtline.llm import edit_embedding

RNG = np.random.default_rng(6)


def prose(n):
    return "".join(RNG.choice(list("etaoin shrdlu é"), n))


def plain(text):
    """The walk one step at a time."""
    spent, sampled, _ = edit_embedding._shared()
    steps, at = [], 0
    for c in text:
        kind = (ord(c) * 0x9E3779B1 % 2**32) >> 26
        stay = int(spent[kind * edit_embedding.PERIOD + at % edit_embedding.PERIOD])
        steps += [kind] * stay
        at += stay
    return "".join(chr(edit_embedding.SYMBOLS[steps[k]]) for k in sampled if k < len(steps))


def test_equals_single_steps(monkeypatch):
    texts = ["", None, "a", prose(100), prose(5_000), prose(40), "\U0001F600" * 300, prose(70_000)]
    expected = [plain(x or "") for x in texts]
    assert edit_embedding.embed(texts) == expected
    monkeypatch.setattr(edit_embedding, "CELLS", 5_000)
    assert edit_embedding.embed(texts) == expected


@pytest.mark.parametrize("n", [300, 4_000, 30_000])
def test_likeness_follows_edits(n):
    text, other = prose(n), prose(n)
    few = list(text)
    for k in sorted(RNG.choice(n, max(1, n // 300), replace=False), reverse=True):
        few[k : k + 1] = "" if k % 2 else "xy"
    a, b, c, d = edit_embedding.embed([text, "".join(few), text[: n - n // 4] + other[: n // 4], other])
    near, quarter, none = (edit_embedding.likeness(a, x) for x in (b, c, d))
    assert edit_embedding.likeness(a, a) == 1 and near > 0.75 and 0.65 < quarter < 0.95 and none < 0.35


def test_alike_texts_share_a_key():
    texts = []
    for n in [*range(20, 130, 5), *range(150, 6_000, 150)]:
        text = prose(n)
        texts.append(text)
        for start in np.linspace(0, 0.85, 8):  # a replaced paragraph, from the start to the end
            at, end = int(n * start), int(n * (start + 0.15))
            texts.append(text[:at] + prose(end - at) + text[end:])
    prints = sorted(set(edit_embedding.embed(texts)))
    keys = [set(edit_embedding.band_keys(x)) for x in prints]
    alike = [(i, j) for i in range(len(prints)) for j in range(i) if edit_embedding.likeness(prints[i], prints[j]) >= 0.8]
    found = [not keys[i].isdisjoint(keys[j]) for i, j in alike]
    assert len(alike) > 150 and np.mean(found) > 0.99


def test_groups_of_short_texts(spark):
    one, two = prose(90), prose(100)
    rows = [(1, one), (2, one[:80] + "e" * 10), (3, two), (4, two[:88] + "t" * 12), (5, prose(95))]
    found = edit_embedding.near_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: x.component_id for x in found} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}


def test_groups(spark):
    one, two = prose(3_000), prose(2_500)
    rows = [(9, one), (4, one), (7, one[:1_500] + "!" + one[1_501:]), (2, two), (3, two + " end"), (1, prose(2_800)), (5, None), (6, ""), (None, "short")]
    found = edit_embedding.near_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: x.component_id for x in found} == {9: 4, 4: 4, 7: 4, 2: 2, 3: 2, 1: 1, 5: 5, 6: 5, None: None}
    assert edit_embedding.near_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
