"""E-mail addresses, IP addresses, payment cards and phone numbers in texts.

Patterns find the usual forms.  A conditional random field over word shapes finds others,
such as spelled-out addresses or phone numbers without a country code; what it finds must
still hold the parts that its kind needs.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.shared import kept
from courtline.llm.tagging import Shapes, Tagger
from courtline.sources.tables import read_table

KINDS = "email", "ip", "card", "phone"
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"\S+")
FOUND = "doc_id long, spans array<struct<kind: string, start: int, end: int, usual: boolean>>"
TOGETHER = 500

#: Forms of each kind and, under "", numbers that are none of them.  All are made up; digits are drawn anew.
FORMS = {
    "email": ["ana.lopez@mail.example.com", "j_smith99@example.org", "maria at example dot com", "tom.b at mail dot example dot org", "info (at) example (dot) net",
              "kim [at] example [dot] com", "lee [at] example.com", "eva (at) example.org", "jo @ example.com", "sam arroba example punto es", "max(at)example.com", "ute[at]example[dot]de"],
    "ip": ["192.168.10.24", "10.0.0.7", "172 . 16 . 4 . 99", "10 . 1 . 2 . 3", "192[.]168[.]4[.]20", "10[.]0[.]12[.]7", "203(.)0(.)113(.)9"],
    "card": ["4111111111111111", "5500 0000 0000 0004", "3400-0000-0000-0009", "4111.1111.1111.1111", "4111_1111_1111_1111", "4111 - 1111 - 1111 - 1111", "5500/0000/0000/0004"],
    "phone": ["+1 (415) 555-0134", "+49 30 5550 1234", "(415) 555-0134", "415-555-0134", "415.555.0134", "(030) 5550 1234", "0171 555 0134", "0049 30 5550123", "020 7946 0123", "415/555-0134"],
    "": ["2024-05-17", "17.05.2024", "17/05/2024", "12:30", "1,234,567", "1 234 567", "3.14", "version 4.0", "v2.10.3", "2019", "120 km", "$45.50", "3-2", "98 76", "1999-2004", "chapter 12 13 14",
         "978-3-16-148410-0", "ISBN 0-306-40615-2", "look at home", "at 5 pm", "the dot above", "0x1f4c9a77", "04dbebab91ab85687d33", "order 55901234", "1. 2. 3.", "10 20 30 40 50", "@home", "meet at noon", "4 x 100 m",
         "12345678901234567890", "call me at home", "a card trick", "mail came at dawn", "stared at the dot near it", "aimed at a dot on top"],
}
#: What stands around them.
PLACES = ["{}", "{} .", "write to {} soon", "my number is {} , thanks", "tel {} or later", "the server {} was down", "it was {} and more", "card {} expires", "Reach us: {}!!", "old words {} new words", "mail {} now", "phone: {}"]


def labelled_words(seed: int = 11, each: int = 6) -> list[tuple[list[str], list[int]]]:
    """The small labelled table that the tagger learns: words and labels, each form in ``each`` places."""
    rng, out = random.Random(seed), []
    for kind, forms in FORMS.items():
        for form in forms:
            for place in rng.sample(PLACES, each):
                value = re.sub("[0-9]", lambda _: str(rng.randrange(10)), form).split()
                before, after = (x.split() for x in place.split("{}"))
                if after and place.split("{}")[1][0] != " ":
                    value, after = [*value[:-1], value[-1] + after[0]], after[1:]
                own = 2 * KINDS.index(kind) + 1 if kind else 0
                labels = [own] + [own + 1 if kind else 0] * (len(value) - 1)
                out.append(([*before, *value, *after], [0] * len(before) + labels + [0] * len(after)))
    return out


def trained_tagger(examples: Sequence[tuple[list[str], list[int]]] | None = None) -> Tagger:
    """Learn from ``examples``, a table small enough for one process; by default ``labelled_words``."""
    words, labels = zip(*(examples or labelled_words()))
    return Tagger(KINDS).fit(words, labels)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def usual_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, number of the kind, end) of all spans in their usual form, kind by kind, in linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            yield start, 0, end
        at = text.find("@", max(at + 1, end))
    for chain in DOTTED.finditer(text):
        if "." in chain[0]:
            start, parts = chain.start(), chain[0].split(".")
            for k in range(0, len(parts) - 3, 4):
                size = len(".".join(parts[k : k + 4]))
                if all(_in_byte(x) for x in parts[k : k + 4]):
                    yield start, 1, start + size
                start += size + 1
    for card in CARD.finditer(text):
        digits = card[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield card.start(), 2, card.end()
    if "+" in text:
        for phone in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, phone[0])) <= 15:
                yield phone.start(), 3, phone.end()


def _in_byte(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) < 4 and int(value or 0) <= 255


def complete(kind: str, found: str) -> bool:
    """Whether a tagged span holds what its kind needs."""
    numbers = re.findall("[0-9]+", found)
    digits = "".join(numbers)
    if kind == "email":
        return bool(re.search(r"\w\W*(@|\b(at|arroba)\b)\W*\w.*(\.|\b(dot|punto|punkt)\b)\W*[A-Za-z]{2,}$", found, re.I))
    if kind == "ip":
        return len(numbers) == 4 and all(map(_in_byte, numbers)) and "." in found
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15 and 2 <= len(numbers) <= 6


def find_spans(tagger: Tagger, shapes: Shapes, texts: Sequence[str]) -> list[list[tuple[int, int, int, bool]]]:
    """Spans of each text by start, then kind; tagged ones only where they touch no usual one."""
    out = [[(*span, True) for span in usual_spans(text)] for text in texts]
    tagged: dict[int, list] = {}
    for row, kind, first, end in tagger.spans(shapes, [text.split() for text in texts]):
        tagged.setdefault(row, []).append((kind, first, end))
    for row, spans in tagged.items():
        text, usual = texts[row], sorted((a, b) for a, _, b, _ in out[row])
        places = [(x.start(), x.end()) for x in WORD.finditer(text)]
        k = 0
        for kind, first, end in spans:
            start, stop = places[first][0], places[end - 1][1]
            while start < stop and not (text[start].isalnum() or text[start] in "(+"):
                start += 1
            while stop > start and not text[stop - 1].isalnum():
                stop -= 1
            while k < len(usual) and usual[k][1] <= start:
                k += 1
            if (k == len(usual) or usual[k][0] >= stop) and complete(kind, text[start:stop]):
                out[row].append((start, KINDS.index(kind), stop, False))
    return [sorted(x) for x in out]


def personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Find personal data in every whole ``text``.

    Returns a row for each row of ``docs``: ``doc_id`` and ``spans``, each with its ``kind``, ``start``
    and ``end`` (in characters, end exclusive) and ``usual``, which is false for those that only the
    tagger found.  Null and empty texts have no spans.
    """
    tagger = tagger or trained_tagger()

    def find(batches):
        shapes = kept(("word shapes", *tagger.features), lambda: Shapes(tagger.features))
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                found = find_spans(tagger, shapes, [x or "" for x in part.column("text").to_pylist()])
                spans = [[{"kind": KINDS[kind], "start": start, "end": end, "usual": usual} for start, kind, end, usual in x] for x in found]
                kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("usual", pa.bool_())]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kinds)], ["doc_id", "spans"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(find, FOUND)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many spans of each kind have a usual form, a digest of these, and all spans as text."""
    usual = F.filter("spans", lambda x: x["usual"])
    told = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    counts = [F.expr(f"cast(size(filter(spans, x -> x.usual and x.kind = '{kind}')) as long) n_{kind}") for kind in KINDS]
    return personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *counts, F.sha2(told(usual), 256).alias("base_sha256"), told("spans").alias("spans"))
