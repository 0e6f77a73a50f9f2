"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A skippable frame at
the end of each file is its seek table (the public seekable format), and an index
maps each record to its file, frame and offset within the frame, so one record costs
one frame to read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.shared import new_folder, open_folder, publish, settle
from courtline.sources.tables import read_table

FRAME_BYTES = 1 << 20
BATCH_BYTES = 8_000_000
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, file string, frame int, frame_start long, frame_bytes int, offset int, length int"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_RECORD_TYPES = pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()


def _uri(url: str | None) -> str:
    """``url`` without characters that would end a header line."""
    return "".join(c if c.isprintable() else quote(c) for c in url or "")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which leaves the payload out."""
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {_uri(url)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes | memoryview, at: int = 0) -> tuple[tuple, int]:
    """The record that begins at ``at`` as a row of RECORD, and where the next one begins."""
    stop = bytes(data[at : at + 65_536]).find(b"\r\n\r\n")
    head = bytes(data[at:] if stop < 0 else data[at : at + stop])
    stop = head.find(b"\r\n\r\n") if stop < 0 else stop
    lines = head[:stop].decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    begin = at + stop + 4
    end = begin + int(fields["Content-Length"])
    revisit = fields["WARC-Type"] == "revisit"
    number = lambda name: int(x) if (x := fields.get(name, "<urn:page:>")[10:-1]) else None
    payload = None if revisit else bytes(data[begin + len(HTTP_HEAD) : end])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"), int(fields["X-Payload-Length"]), digest, payload), end + 4


def write_bundle(out, records: Iterator[tuple[int | None, bytes]]) -> list[tuple]:
    """Write (page_id, record) pairs as frames and a seek table; returns index rows without the file."""
    compressor, index, frames = zstandard.ZstdCompressor(level=3), [], []
    waiting, held, at = [], 0, 0

    def flush() -> None:
        nonlocal waiting, held, at
        frame = compressor.compress(b"".join(x for _, x in waiting))
        offset = 0
        for page_id, record in waiting:
            index.append((page_id, len(frames), at, len(frame), offset, len(record)))
            offset += len(record)
        out.write(frame)
        frames.append((len(frame), held))
        waiting, held, at = [], 0, at + len(frame)

    for page_id, record in records:
        if held and held + len(record) > FRAME_BYTES:
            flush()
        waiting.append((page_id, record))
        held += len(record)
    if waiting:
        flush()
    table = b"".join(struct.pack("<II", *x) for x in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
    return index


def seek_table(source) -> list[tuple[int, int]]:
    """(start, compressed length) of each frame of an open bundle."""
    size = source.size()
    source.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    source.seek(size - 9 - 8 * count)
    lengths = [x for x, _ in struct.iter_unpack("<II", source.read(8 * count))]
    starts = [0]
    for x in lengths:
        starts.append(starts[-1] + x)
    return list(zip(starts, lengths))


def read_frame(source, start: int, length: int) -> bytes:
    source.seek(start)
    return zstandard.ZstdDecompressor().decompress(source.read(length))


def read_record(source, entry) -> tuple:
    """One record by its index row, reading only the frame that holds it."""
    return parse_record(read_frame(source, entry.frame_start, entry.frame_bytes), entry.offset)[0]


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``digest`` (hex SHA-1 of the payload) and ``refers_to`` to ``pages``.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the largest
    ``page_id`` is the response and the others refer to it.  Rows that repeat its
    ``page_id`` are responses too, as are all rows of a payload that only has null ids.
    """
    payload = F.coalesce("html", F.lit(""))
    digest = F.sha1(payload)
    repeated = settle(
        pages.where(F.octet_length(payload) >= least_bytes).groupBy(digest.alias("repeated"))
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "repeated-payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id"))
    return (pages.select("page_id", "url", "html").withColumn("digest", digest)
            .join(repeated, F.col("digest") == F.col("repeated"), "left")
            .select("page_id", "url", "html", "digest", refers.alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``.

    Null html is an empty payload.  ``date`` is the records' WARC-Date.  Returns the
    index, a row for each record (see INDEX).  An empty table writes no file.
    """

    def write(batches):
        batches = (x for x in batches if x.num_rows)
        if (first := next(batches, None)) is None:
            return

        def records():
            batch = first
            while batch is not None:
                for at in range(0, batch.num_rows, 200):
                    for x in batch.slice(at, 200).to_pylist():
                        payload = (x["html"] or "").encode()
                        digest = base64.b32encode(bytes.fromhex(x["digest"])).decode()
                        yield x["page_id"], record_bytes(x["page_id"], x["url"], payload, digest, x["refers_to"], date)
                batch = next(batches, None)

        store, inner = open_folder(folder)
        index = []
        path = publish(store, inner, f"pages-{TaskContext.get().partitionId():06d}.warc.zst", lambda out: index.extend(write_bundle(out, records())))
        page_ids, *rest = zip(*index)
        arrays = [pa.array(page_ids, pa.int64()), pa.array([path] * len(index)), *(pa.array(x, kind) for x, kind in zip(rest, (pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32())))]
        yield pa.RecordBatch.from_arrays(arrays, [x.split()[0] for x in INDEX.split(", ")])

    return settle(mark_revisits(pages, least_bytes).mapInArrow(write, INDEX), "page-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Every record of the files in ``index``, as rows of RECORD; checks each payload's digest."""

    def read(batches):
        store, _ = open_folder(folder)
        for batch in batches:
            for path in batch.column("file").to_pylist():
                with store.open_input_file(path) as source:
                    for start, length in seek_table(source):
                        data, at, rows = read_frame(source, start, length), 0, []
                        while at < len(data):
                            row, at = parse_record(data, at)
                            rows.append(row)
                        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), _RECORD_TYPES)], [x.split()[0] for x in RECORD.split(", ")])

    files = index.select("file").distinct()
    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then list each record as the archives hold it."""
    folder = new_folder(spark, "page-archives")
    index = write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
