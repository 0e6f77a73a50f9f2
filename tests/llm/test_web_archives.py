"""WARC bundles: round trips, revisits and single-frame reads."""

import base64
import hashlib

from courtline.llm import web_archives
from courtline.llm.shared import new_folder, open_folder

# Made up for the test: equal payloads, line breaks in a URL, nulls, a page longer than a frame.
PAGES = [(1, "http://a/1", "<p>same</p>"), (7, "http://a/7", "<p>same</p>"), (3, "http://a/\r\nX: é", "<p>same</p>"), (4, None, None), (5, "u", ""),
         (6, "u", "é" * 700_000), (8, "u", "WARC/1.1\r\n\r\n"), (None, "u", "only null"), (None, "v", "<p>same</p>"), (9, "w", "twice"), (9, "w", "twice")]


def written(spark, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    folder = new_folder(spark, "test-archives")
    return web_archives.write_archives(pages, folder, **options), folder


def test_round_trip_and_revisits(spark):
    index, folder = written(spark, PAGES)
    found = web_archives.read_archives(index, folder).collect()
    latest = {}
    for page_id, _, html in PAGES:
        latest[html or ""] = max(latest.get(html or "", -1), -1 if page_id is None else page_id)
    expected = []
    for page_id, _, html in PAGES:
        data, top = (html or "").encode(), latest[html or ""]
        refers = None if top in (-1, page_id) else top
        expected.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if refers is None else "revisit", refers, data if refers is None else None))
    assert sorted(map(repr, expected)) == sorted(repr((x.page_id, x.payload_bytes, x.payload_digest, x.record_type, x.refers_to, None if x.payload is None else bytes(x.payload))) for x in found)


def test_small_payloads_are_responses(spark):
    index, folder = written(spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], least_bytes=3)
    assert {x.page_id: x.refers_to for x in web_archives.read_archives(index, folder).collect()} == {1: None, 2: None, 3: 4, 4: None}


def test_one_record_costs_one_frame(spark):
    index, folder = written(spark, [(k, f"u{k}", f"{k} " * 90_000) for k in range(12)])
    store, _ = open_folder(folder)
    entries = index.collect()
    assert max(x.frame for x in entries) > 0
    for entry in entries:
        with store.open_input_file(entry.file) as source:
            row = web_archives.read_record(source, entry)
        assert row[0] == entry.page_id and row[-1].decode() == f"{entry.page_id} " * 90_000


def test_empty_table(spark):
    assert web_archives.read_archives(*written(spark, [])).count() == 0
