"""Token ids of texts, by way of a public tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtline.llm.shared import kept

WORD_FILE = "word_bpe_49k.json"


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the word-level one in $TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)).read_text(encoding="utf-8")


class Encoder:
    """Encodes whole texts; remembers the ids of words where words are encoded apart.

    Tokenizers that drop white space give a text the ids of its words in order.  So Arrow
    splits the texts and finds the distinct words, which are looked up or go to the
    tokenizer, and numpy puts their ids back in place.  Other tokenizers get whole texts.
    """

    MOST_PIECES = 1_000_000
    #: Texts of about so many bytes are encoded together.
    PORTION = 8_000_000
    _MARKS, _TOGETHER = [*".,;:!?"], 500

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.pieces: dict[str, bytes] = {}
        self.words_apart = self._splits("ab cd", "ab", "cd") and self._splits(" ab\n", "ab")
        self.marks_apart = self._splits("Ab, cd.", "ab", ",", "cd", ".")

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _splits(self, whole: str, *parts: str) -> bool:
        first, *rest = self._ids([whole, *parts])
        return first == sum(rest, [])

    def _packed(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece of a word, as bytes."""
        if len(self.pieces) > self.MOST_PIECES:
            self.pieces.clear()
        new = [x for x in pieces if x not in self.pieces]
        spelled = [x for x in new if x.isalpha()]
        for at in range(0, len(spelled), self._TOGETHER):
            self._learn_letters(spelled[at : at + self._TOGETHER])
        others = [x for x in new if x not in self.pieces]
        self.pieces.update(zip(others, (np.array(ids, "<u4").tobytes() for ids in self._ids(others))))
        return list(map(self.pieces.__getitem__, pieces))

    def _learn_letters(self, pieces: list[str]) -> None:
        """Encode pieces as one text, which costs less, if the tokenizer takes each for one word."""
        found = self.tokenizer.encode(" ".join(pieces), add_special_tokens=False)
        numbers, ids = np.array(found.word_ids), np.array(found.ids, "<u4").tobytes()
        ends = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
        if self.marks_apart and len(ends) == len(pieces) + 1:
            self.pieces.update(zip(pieces, (ids[4 * a : 4 * b] for a, b in zip(ends, ends[1:]))))

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of distinct ``words`` in a row, and how many each has."""
        letters, marks = words, np.full(len(words), len(self._MARKS))
        if self.marks_apart:
            # one capital has a small form of two characters
            small = pc.if_else(pc.match_substring(words, "İ"), words, pc.utf8_lower(words))
            head, last = pc.utf8_slice_codeunits(small, 0, -1), pc.index_in(pc.utf8_slice_codeunits(small, -1), pa.array(self._MARKS))
            closed = pc.and_(pc.is_valid(last), pc.utf8_is_alpha(head))
            letters = pc.if_else(pc.utf8_is_alpha(small), small, pc.if_else(closed, head, words))
            marks = pc.if_else(closed, last, len(self._MARKS)).to_numpy(zero_copy_only=False)
        coded = letters.dictionary_encode()
        pieces = self._packed(coded.dictionary.to_pylist())
        parts = pieces + [*self._packed(self._MARKS), b""]
        sizes = np.fromiter(map(len, parts), "i8", len(parts)) // 4
        both = np.stack([coded.indices.to_numpy(), marks + len(pieces)], axis=1)
        return placed(np.frombuffer(b"".join(parts), "<u4"), sizes, both.reshape(-1)), sizes[both].sum(axis=1)

    def _portions(self, texts: pa.Array) -> Iterator[pa.Array]:
        total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(texts):
            stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + self.PORTION, "right")))
            yield texts.slice(at, stop - at)
            at = stop

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, without special tokens around it; null texts are empty."""
        for some in self._portions(pc.fill_null(texts, "")):
            if not self.words_apart:
                yield from (np.array(ids, "<u4") for ids in self._ids(some.to_pylist()))
                continue
            coded, ends = _words(some)
            ids, sizes = self._word_ids(coded.dictionary)
            codes = coded.indices.to_numpy()
            ends = np.concatenate([[0], np.cumsum(sizes[codes])])[ends]
            yield from np.split(placed(ids, sizes, codes), ends[:-1])

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has."""
        out = [np.empty(0, "i8")]
        for some in self._portions(pc.fill_null(texts, "")):
            if self.words_apart:
                coded, ends = _words(some)
                sizes = self._word_ids(coded.dictionary)[1][coded.indices.to_numpy()]
                out.append(np.diff(np.concatenate([[0], np.cumsum(sizes)])[ends], prepend=0))
            else:
                out.append(np.array([len(ids) for ids in self._ids(some.to_pylist())], "i8"))
        return np.concatenate(out)


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of ``texts`` by number, and how many there are up to the end of each text."""
    words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    return words.flatten().dictionary_encode(), np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))


def placed(ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Concatenate the pieces ``codes`` of ``ids``, which holds pieces of the given sizes one after another."""
    chosen = sizes[codes]
    shift = (np.cumsum(sizes) - sizes)[codes] - (np.cumsum(chosen) - chosen)
    return ids[np.repeat(shift, chosen) + np.arange(int(chosen.sum()))]


def encoder(definition: str) -> Encoder:
    """One encoder for each tokenizer and Python process, so that tasks share its words."""
    return kept(("encoder", definition), lambda: Encoder(definition))
