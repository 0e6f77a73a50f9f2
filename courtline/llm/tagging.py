"""A linear-chain conditional random field over the shapes of words.

A word's label depends on its own shape, on those of its two neighbours, and on the label
before it.  Labels are 0 (outside) and, for each kind of span, one for its first word and
one for the others.  Words that are neither marked (digits, ``@``, telling words) nor near
a marked one are outside by definition.  So a text falls apart into short runs, which
are decoded together, step by step, in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Container, Sequence

import numpy as np

#: Words that tell of contact details, or that spell out their signs.
TELLING = frozenset("at dot arroba punto punkt tel phone fax mobile call card ip mail email".split())
#: Signs around a word that its shape leaves out; brackets of all kinds count as round ones.
AROUND, BRACKETS = ".,;:!?*#$%&|<>\"'", str.maketrans("[]{}", "()()")
LETTERS, NUMBERS = re.compile(r"[^\W\d_]+"), re.compile("[0-9]+")
NEVER = -1e6
MOST_WORDS = 250_000


def shape(word: str) -> tuple[str, ...]:
    """Features of a word: its shape with and without the lengths of its numbers, how many digits, a telling word."""
    core = word.strip(AROUND)
    inner = core.strip("()[]{}")
    if inner.isalpha():
        return ("a", f"={inner.lower()}") if inner.lower() in TELLING else ("a",)
    if not inner:
        return (".",)
    flat = LETTERS.sub("a", core)[:40].translate(BRACKETS)
    digits = sum(c.isdigit() for c in core)
    sized = NUMBERS.sub(lambda x: f"9{min(len(x[0]), 20)}", flat)
    return sized, NUMBERS.sub("9", flat) + "~", f"#{int(digits > 0) + sum(digits >= n for n in (4, 7, 10, 14, 20))}"


def marked(features: tuple[str, ...]) -> bool:
    """Whether a word of these features may stand in a span: digits, ``@``, telling words, letters joined by brackets."""
    return features != ("a",) and any("9" in x or "@" in x or x[0] == "=" or "(a)a" in x for x in features if x[0] != "#")


class Shapes(dict):
    """The number of each word's shape; equal shapes share one.  Number 0 stands for the edge of a text.

    With ``features`` (those that a tagger knows), shapes that differ in others only are equal, so
    their number stays small however many words come by.
    """

    def __init__(self, features: Container[str] | None = None):
        super().__init__()
        self.features = features
        self.known: dict[tuple[bool, tuple[str, ...]], int] = {(False, ("edge",)): 0}

    def __missing__(self, word: str) -> int:
        if len(self) > MOST_WORDS:
            self.clear()
        features = shape(word)
        known = features if self.features is None else tuple(x for x in features if x in self.features)
        self[word] = number = self.known.setdefault((marked(features), known), len(self.known))
        return number

    def rows(self, texts: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Shape numbers of all words with two edges before, between and after texts, and where each text starts."""
        sizes = np.array([len(x) for x in texts], "i8")
        starts = np.cumsum(np.concatenate([[2], sizes[:-1] + 2])) if len(sizes) else sizes
        out = np.zeros(int(sizes.sum()) + 2 * len(sizes) + 2, "i4")
        for start, words in zip(starts.tolist(), texts):
            out[start : start + len(words)] = np.fromiter(map(self.__getitem__, words), "i4", len(words))
        return out, starts


def open_words(shapes: Shapes, row: np.ndarray) -> np.ndarray:
    """Which words may lie in a span: marked ones and words next to one."""
    hot = np.array([x for x, _ in shapes.known])[row]
    near = hot.copy()
    near[1:] |= hot[:-1]
    near[:-1] |= hot[1:]
    return near & (row != 0)


class Tagger:
    """Weights by feature for the word before, the word itself and the one after it; and by pair of labels."""

    def __init__(self, kinds: Sequence[str]):
        self.kinds, self.labels = tuple(kinds), 1 + 2 * len(kinds)
        self.features: dict[str, int] = {}
        self.weights = np.zeros((3, 0, self.labels))
        self.steps = np.zeros((self.labels, self.labels))
        inside = np.arange(2, self.labels, 2)
        self.barred = np.zeros_like(self.steps)
        self.barred[:, inside] = NEVER
        self.barred[inside, inside] = self.barred[inside - 1, inside] = 0

    def emissions(self, shapes: Shapes, row: np.ndarray) -> np.ndarray:
        table = np.zeros((3, len(shapes.known), self.labels))
        for number, (_, features) in enumerate(shapes.known):
            seen = [self.features[x] for x in features if x in self.features]
            table[:, number] = self.weights[:, seen].sum(axis=1)
        return _around(table, row)

    def fit(self, texts: Sequence[Sequence[str]], labels: Sequence[Sequence[int]], rounds: int = 150, penalty: float = 0.02, rate: float = 0.2) -> Tagger:
        """Maximise the likelihood of a small labelled table, less a penalty on squared weights."""
        shapes = Shapes()
        row, starts = shapes.rows(texts)
        truth = np.zeros(len(row), "i4")
        for start, own in zip(starts.tolist(), labels):
            truth[start : start + len(own)] = own
        free = open_words(shapes, row)
        truth[~free] = 0
        first, size = runs(free)
        self.features = {x: k for k, x in enumerate(dict.fromkeys(x for _, features in shapes.known for x in features))}
        has = np.zeros((len(shapes.known), len(self.features)))
        for number, (_, features) in enumerate(shapes.known):
            has[number, [self.features[x] for x in features]] = 1
        self.weights = np.zeros((3, len(self.features), self.labels))
        at = np.flatnonzero(free)
        before = truth[np.concatenate([at, first + size]) - 1], truth[np.concatenate([at, first + size])]
        seen_steps = np.zeros_like(self.steps)
        np.add.at(seen_steps, before, 1)
        state = [np.zeros_like(self.weights), np.zeros_like(self.weights), np.zeros_like(self.steps), np.zeros_like(self.steps)]
        for turn in range(1, rounds + 1):
            emission = _around(np.einsum("cf,kfl->kcl", has, self.weights), row)
            here, steps = expectations(emission, self.steps + self.barred, first, size)
            left = -here
            left[at, truth[at]] += 1
            slopes = np.zeros((3, len(shapes.known), self.labels))
            for k in range(3):
                np.add.at(slopes[k], row[at + k - 1], left[at])
            moves = np.einsum("cf,kcl->kfl", has, slopes) - penalty * self.weights, seen_steps - steps - penalty * self.steps
            for k, (own, move) in enumerate(zip((self.weights, self.steps), moves)):
                mean, square = state[2 * k], state[2 * k + 1]
                mean += 0.1 * (move - mean)
                square += 0.01 * (move * move - square)
                own += rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        return self

    def spans(self, shapes: Shapes, texts: Sequence[Sequence[str]]) -> list[tuple[int, str, int, int]]:
        """(text, kind, first word, end) of each span in the likeliest labels."""
        row, starts = shapes.rows(texts)
        first, size = runs(open_words(shapes, row))
        if not len(first):
            return []
        labels = likeliest(self.emissions(shapes, row), self.steps + self.barred, first, size)
        begins = np.flatnonzero(labels % 2)
        inside = np.append((labels > 0) & (labels % 2 == 0), False)
        ends = np.flatnonzero(~inside)
        ends = ends[np.searchsorted(ends, begins + 1)]
        text = np.searchsorted(starts, begins, "right") - 1
        return [(k, self.kinds[labels[a] // 2], a - int(starts[k]), b - int(starts[k])) for k, a, b in zip(text.tolist(), begins.tolist(), ends.tolist())]


def _around(table: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Sum of what the word before, the word and the next one say about each place."""
    out = table[1][row]
    out[1:] += table[0][row[:-1]]
    out[:-1] += table[2][row[1:]]
    return out


def runs(free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of runs of true values, the longest first."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype("i1")))
    first, size = edges[::2], edges[1::2] - edges[::2]
    order = np.argsort(-size, kind="stable")
    return first[order], size[order]


def _going(size: np.ndarray) -> np.ndarray:
    """For each step, how many runs are longer."""
    return np.searchsorted(-size, -np.arange(size[0]), "left")


def likeliest(emission: np.ndarray, steps: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Viterbi labels of all runs at once; each run lies between words outside of any span."""
    going, back = _going(size), []
    score = emission[first] + steps[0]
    for t, n in enumerate(going[1:].tolist(), 1):
        ways = score[:n, :, None] + steps
        back.append(ways.argmax(axis=1).astype("u1"))
        score[:n] = ways.max(axis=1) + emission[first[:n] + t]
    label = (score + steps[:, 0]).argmax(axis=1)
    out = np.zeros(len(emission), "i4")
    for t in range(len(going) - 1, -1, -1):
        n = going[t]
        out[first[:n] + t] = label[:n]
        if t:
            label[:n] = back[t - 1][np.arange(n), label[:n]]
    return out


def expectations(emission: np.ndarray, steps: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each place of the runs, and expected numbers of label pairs."""
    going, total = _going(size), lambda x, axis: np.logaddexp.reduce(x, axis=axis)
    ahead = [emission[first] + steps[0]]
    for t, n in enumerate(going[1:].tolist(), 1):
        ahead.append(total(ahead[-1][:n, :, None] + steps, 1) + emission[first[:n] + t])
    behind = np.repeat(steps[None, :, 0], len(first), axis=0)
    here, pairs = np.zeros_like(emission), np.zeros_like(steps)
    whole = np.zeros(len(first))
    for t in range(len(going) - 1, -1, -1):
        n, longer = int(going[t]), int(going[t + 1]) if t + 1 < len(going) else 0
        both = ahead[t] + behind[:n]
        whole[longer:n] = total(both[longer:], 1)
        here[first[:n] + t] = np.exp(both - whole[:n, None])
        pairs[:, 0] += here[first[longer:n] + t].sum(axis=0)
        arriving = behind[:n] + emission[first[:n] + t]
        if t:
            pairs += np.exp(ahead[t - 1][:n, :, None] + steps + arriving[:, None] - whole[:n, None, None]).sum(axis=0)
            behind[:n] = total(steps + arriving[:, None], 2)
        else:
            pairs[0] += here[first].sum(axis=0)
    return here, pairs
