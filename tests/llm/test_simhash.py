"""SimHash groups against all pairs, and the code's promise on its keys."""

import numpy as np
import xxhash

from courtline.llm import components, simhash

# Made up for the test: short, empty and null texts, odd white space and case, a long repeated text.
TEXTS = [None, "", " \n", "One two", "one\x0btwo", "a b c d e f g h", "A  b c\nd e f g h", "É é x y z", "é é x y z", "w " * 70_000] + [
    " ".join(f"w{(k * 7) % 31}" for k in range(200)) + f" tail{k % 5}" for k in range(30)]


def plain_fingerprint(text):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\x0b\x0c\r":
            words, word = words + [word] * bool(word), ""
        else:
            word += c.lower() if "A" <= c <= "Z" else c
    hashes = [xxhash.xxh64(" ".join(words[k : k + 4]), seed=42).intdigest() for k in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, bits, most=4):
    root = list(range(len(ids)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i in range(len(ids)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= most:
                root[find(i)] = find(j)
    groups = {}
    for k in range(len(ids)):
        groups.setdefault(find(k), []).append(ids[k])
    return {i: min(g) for g in groups.values() for i in g}


def test_fingerprints():
    texts = [t if t is None or len(t) < 9_000 else t[:4_000] for t in TEXTS]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    assert simhash.fingerprint(TEXTS[9]) == xxhash.xxh64("w w w w", seed=42).intdigest()


def test_up_to_four_bits_share_a_key():
    rng = np.random.default_rng(3)
    one = rng.integers(0, 2**63, 20_000).astype("u8") * np.uint64(2) + rng.integers(0, 2, 20_000).astype("u8")
    other = one.copy()
    for k in range(len(one)):
        for place in rng.choice(64, k % 5, replace=False):
            other[k] ^= np.uint64(1) << np.uint64(place)
    found = []
    for bits in (one, other):
        keys, rows = simhash.search_keys(bits.view("i8"))
        found.append(set(zip(rows.tolist(), keys.tolist())))
    assert {row for row, _ in found[0] & found[1]} == set(range(len(one)))


def test_groups_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(5)
    bits = []
    for _ in range(12):  # chains, dense groups and single fingerprints
        last = int(rng.integers(0, 2**63))
        bits.append(last)
        for _ in range(int(rng.integers(0, 40))):
            for place in rng.choice(64, int(rng.integers(0, 6)), replace=False):
                last ^= 1 << int(place)
            bits.append(last)
    ids = rng.permutation(len(bits)).tolist()
    signed = np.array(bits, "u8").view("i8").tolist()
    known = spark.createDataFrame(list(zip(ids, signed)), "doc_id long, bits long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, words: docs)
    assert {x.doc_id: x.component_id for x in simhash.near_duplicates(known).collect()} == plain_components(ids, bits)


def test_large_group_of_near_copies(spark, monkeypatch):
    rng = np.random.default_rng(9)
    places = rng.choice(64, 14, replace=False)  # the bits in which the copies of each text differ
    bits = []
    for centre in rng.integers(0, 2**63, 2).tolist():
        bits += [centre ^ sum(1 << int(p) for p in places[rng.random(14) < 0.4]) for _ in range(900)]
    known = spark.createDataFrame(list(enumerate(np.array(bits, "u8").view("i8").tolist())), "doc_id long, bits long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, words: docs)
    assert {x.doc_id: x.component_id for x in simhash.near_duplicates(known).collect()} == plain_components(list(range(len(bits))), bits)


def test_links_within_keys_equal_all_pairs():
    rng = np.random.default_rng(8)
    alike = lambda a, b: np.bitwise_count(a ^ b) <= 2
    for _ in range(200):
        rows = np.unique(np.stack([rng.integers(0, 6, 60), rng.integers(0, 2**9, 60)], axis=1), axis=0)
        links = [(a, b) for x, y in components.shared_key_links(rows[:, 0], rows[:, 1], alike) for a, b in zip(x.tolist(), y.tolist())]
        pairs = [(a, b) for k, a in rows.tolist() for j, b in rows.tolist() if k == j and (a ^ b).bit_count() <= 2]
        assert joined(links, rows[:, 1]) == joined(pairs, rows[:, 1])


def joined(links, nodes):
    """The smallest node that each one reaches."""
    root = {x: x for x in nodes.tolist()}
    while True:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def test_documents(spark):
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(TEXTS)] + [(5, "a b c d e f g h", 0), (None, "alone in the world today", 0)], "doc_id long, text string, bits long")
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(TEXTS) + 2
    bits = [simhash.fingerprint(t) for t in TEXTS]
    assert {x.doc_id: x.component_id for x in found} == {**plain_components(list(range(len(TEXTS))), bits), None: None}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
