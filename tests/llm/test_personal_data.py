"""Personal data: patterns against plain ones, the tagger against all labellings, new forms, odd rows.

All addresses, numbers and names here are made up for the tests.
"""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from courtline.llm import tagging
from courtline.llm.personal_data import KINDS, document_personal_data, find_spans, labelled_words, passes_luhn, personal_data, trained_tagger, usual_spans

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    """The same spans by one plain search for each kind."""
    for kind, pattern in enumerate(PLAIN):
        for found in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", found[0])
            if (kind == 0 or kind == 1 and all(int(x) <= 255 for x in found[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and passes_luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                yield found.start(), kind, found.end()


def test_usual_spans_equal_plain_patterns():
    rng = random.Random(4)
    parts = ["a", "b.c", "@", "x@y.zz", "_", "é", " ", "-", ".", "+", "(", "1", "25", "256", "1.2.3.4", "4111 1111 1111 1111", "+1 (415) 555-0134", "\n", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert list(usual_spans(text)) == list(plain_spans(text)), text


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_labels_and_expectations_equal_all_paths():
    rng = np.random.default_rng(1)
    free = np.array([0, 1, 1, 1, 0, 1, 0, 1, 1, 0], bool)
    emission, steps = rng.normal(size=(10, 3)), rng.normal(size=(3, 3))
    first, size = tagging.runs(free)
    here, pairs = tagging.expectations(emission, steps, first, size)
    labels = tagging.likeliest(emission, steps, first, size)
    expected_pairs = np.zeros((3, 3))
    for a, n in zip(first, size):
        paths = list(itertools.product(range(3), repeat=int(n)))
        score = [sum(emission[a + k, x] for k, x in enumerate(p)) + sum(steps[x, y] for x, y in zip((0, *p), (*p, 0))) for p in paths]
        odds = np.exp(score) / np.exp(score).sum()
        assert tuple(labels[a : a + n]) == paths[int(np.argmax(score))]
        for p, w in zip(paths, odds):
            for x, y in zip((0, *p), (*p, 0)):
                expected_pairs[x, y] += w
        for k in range(n):
            assert np.allclose(here[a + k], [sum(w for p, w in zip(paths, odds) if p[k] == x) for x in range(3)])
    assert np.allclose(pairs, expected_pairs)


@pytest.fixture(scope="module")
def tagger():
    return trained_tagger()


def test_new_forms_are_found_and_plain_numbers_left_alone(tagger):
    hidden = {"Please ring (212) 555-9981 today": ("phone", "(212) 555-9981"), "write to peter.pan at nowhere dot org please": ("email", "peter.pan at nowhere dot org"),
              "host 10[.]2[.]33[.]4 failed": ("ip", "10[.]2[.]33[.]4"), "card 4539.1488.0343.6467!": ("card", "4539.1488.0343.6467"), "ask anna[at]corp.de": ("email", "anna[at]corp.de")}
    texts = [*hidden, "On 2023-11-30 at 14:30 we met", "thathan 5927243074273351!! of", "Licensed under CC BY-NC 4.0.", "page 12 34 56 78 of 90", "she looked at the dot on the wall"]
    found = find_spans(tagger, tagging.Shapes(tagger.features), texts)
    assert [[(KINDS[kind], text[a:b]) for a, kind, b, _ in own] for text, own in zip(texts, found)] == [*([x] for x in hidden.values()), [], [], [], [], []]


def test_unseen_labelled_rows(tagger):
    words, labels = zip(*labelled_words(seed=99))
    shapes = tagging.Shapes(tagger.features)
    found = {(k, tagger.kinds.index(kind), a, b) for k, kind, a, b in tagger.spans(shapes, words)}
    true = {(k, own[a] // 2, a, a + sum(x > 0 for x in own)) for k, own in enumerate(labels) for a in [next((i for i, x in enumerate(own) if x), None)] if a is not None}
    assert len(found & true) >= 0.9 * len(true) and len(found - true) <= 0.1 * len(true)


def test_odd_rows(spark, tagger):
    long = "word " * 50_000 + "x@y.zz"
    rows = [(1, None, 0), (2, "", 0), (3, long, 0), (3, long, 0), (None, "\U0001f600 1.2.3.4", 0), (4, "1" * 20_000, 0)]
    found = personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans int"), tagger).collect()
    email = [("email", 250_000, 250_006, True)]
    assert sorted(((x.doc_id or 0, [tuple(s) for s in x.spans]) for x in found)) == [(0, [("ip", 2, 9, True)]), (1, []), (2, []), (3, email), (3, email), (4, [])]
    assert personal_data(spark.createDataFrame([], "doc_id long, text string"), tagger).count() == 0


def test_documents(spark, tiny):
    texts = {x.doc_id: x.text or "" for x in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    rows = document_personal_data(spark, tiny).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = sorted(plain_spans(texts[row.doc_id]))
        told = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(told).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(kind == k for _, kind, _ in spans) for k in range(4)]
        assert set(told) <= set(row.spans.split(",")) or not told
