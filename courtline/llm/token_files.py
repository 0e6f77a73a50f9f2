"""Token ids in files of fixed-width bit packing.

A file holds the ids of many documents as one sequence.  Each id takes as many
bits as the largest id of the vocabulary needs.  Ids are packed in blocks of
65,536, and the footer lists where each block begins, which document owns which
ids, and the bit width, so a reader can unpack any range with a few numpy
operations::

    blocks | block offsets | document ids | null flags | document ends | trailer

Documents lie in ascending ``doc_id`` order, within a file and from file to file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.shared import new_folder, open_folder, publish, settle
from courtline.llm.tokens import encoder, tokenizer_definition
from courtline.sources.tables import read_table

BLOCK = 65_536
TRAILER = struct.Struct("<QQQQ4s4x")
MAGIC = b"IDB1"
BATCH_BYTES = 8_000_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first, filled up to eight ids."""
    lanes = np.zeros((-(-len(ids) // 8), 8), "u8")
    lanes.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(lanes), bits), "u1")
    for lane in range(8):
        first, shift = divmod(lane * bits, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for k in range((shift + bits + 7) // 8):
            out[:, first + k] |= (value >> np.uint64(8 * k)).astype("u1")
    return out.tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of what ``pack`` returned."""
    rows = np.frombuffer(data, "u1").reshape(-1, bits)
    out = np.empty((len(rows), 8), "<u4")
    for lane in range(8):
        first, shift = divmod(lane * bits, 8)
        value = np.zeros(len(rows), "u8")
        for k in range((shift + bits + 7) // 8):
            value |= rows[:, first + k].astype("u8") << np.uint64(8 * k)
        out[:, lane] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[:n]


def write_ids(out, documents: Iterator[tuple[int | None, np.ndarray]], bits: int) -> tuple[int, int]:
    """Write one file from (doc_id, ids) pairs; returns its numbers of documents and ids."""
    doc_ids, ends, offsets, waiting, held, total = [], [], [0], [], 0, 0

    def flush(least: int) -> None:
        nonlocal waiting, held
        if held < least:
            return
        ids = np.concatenate(waiting)
        whole = held if least == 1 else held - held % BLOCK
        for at in range(0, whole, BLOCK):
            offsets.append(offsets[-1] + out.write(pack(ids[at : min(at + BLOCK, whole)], bits)))
        waiting, held = [ids[whole:]], held - whole

    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        total += len(ids)
        ends.append(total)
        waiting.append(ids)
        held += len(ids)
        flush(16 * BLOCK)
    flush(1)
    out.write(np.array(offsets, "<u8").tobytes())
    out.write(np.array([x or 0 for x in doc_ids], "<i8").tobytes())
    out.write(np.array([x is None for x in doc_ids], "u1").tobytes())
    out.write(np.array(ends, "<u8").tobytes())
    out.write(TRAILER.pack(len(doc_ids), total, len(offsets), bits, MAGIC))
    return len(doc_ids), total


class TokenFile:
    """Random access to one file: any document's ids, reading only the blocks that hold them."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        documents, self.total, offsets, self.bits, magic = TRAILER.unpack(self._read(size - TRAILER.size, TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a token-id file")
        lengths = 8 * offsets, 8 * documents, documents, 8 * documents
        at = size - TRAILER.size - sum(lengths)
        parts = []
        for length, kind in zip(lengths, ("<u8", "<i8", "u1", "<u8")):
            parts.append(np.frombuffer(self._read(at, length), kind))
            at += length
        self.offsets, ids, absent, ends = parts
        self.doc_ids = [None if gone else int(x) for x, gone in zip(ids, absent)]
        self.bounds = np.concatenate([[0], ends]).astype("i8")

    def _read(self, at: int, length: int) -> bytes:
        self.source.seek(at)
        return self.source.read(length)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` up to ``stop`` of the whole file."""
        if start >= stop:
            return np.empty(0, "<u4")
        first, last = start // BLOCK, (stop - 1) // BLOCK
        data = self._read(int(self.offsets[first]), int(self.offsets[last + 1] - self.offsets[first]))
        return unpack(data, self.bits, stop - first * BLOCK)[start - first * BLOCK :]

    def document(self, position: int) -> np.ndarray:
        """The ids of the document at ``position`` (from 0)."""
        return self.ids(int(self.bounds[position]), int(self.bounds[position + 1]))

    def documents(self, most: int = 16 * BLOCK) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(doc_id, start, ids) of every document, some blocks at a time."""
        at = 0
        while at < len(self.doc_ids):
            stop = max(at + 1, int(np.searchsorted(self.bounds, self.bounds[at] + most, "right")) - 1)
            low, ids = int(self.bounds[at]), self.ids(int(self.bounds[at]), int(self.bounds[stop]))
            for k in range(at, stop):
                yield self.doc_ids[k], int(self.bounds[k]), ids[int(self.bounds[k]) - low : int(self.bounds[k + 1]) - low]
            at = stop


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int | None = None) -> DataFrame:
    """Encode whole texts and write them as token-id files under ``folder``.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty, a null ``doc_id``
    comes first, and rows that repeat a ``doc_id`` are all written, in the order of a
    hash of their text.  ``end_id`` closes each document.  Returns a row for each
    file: ``file``, ``path``, ``documents``, ``ids`` and ``start``, the number of ids in
    the files before it.  An empty table writes no file.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))

    def write(batches):
        encode = encoder(definition.value)
        end = np.array([] if end_id is None else [end_id], "<u4")
        bits = max(encode.vocabulary - 1, end_id or 0, 1).bit_length()
        batches = (x for x in batches if x.num_rows)
        if (first := next(batches, None)) is None:
            return

        def documents():
            batch = first
            while batch is not None:
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode.encode(batch.column("text"))):
                    yield doc_id, np.concatenate([ids, end])
                batch = next(batches, None)

        number = TaskContext.get().partitionId()
        store, inner = open_folder(folder)
        counts = []
        path = publish(store, inner, f"ids-{number:06d}.idb", lambda out: counts.extend(write_ids(out, documents(), bits)))
        yield pa.RecordBatch.from_pydict({"file": pa.array([number], pa.int32()), "path": [path], "documents": [counts[0]], "ids": [counts[1]]})

    order = F.col("doc_id").asc_nulls_first(), F.xxhash64("text")
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    files = settle(ordered.mapInArrow(write, "file int, path string, documents long, ids long"), "token-files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read back what ``write_token_files`` wrote.

    Returns a row for each document: ``doc_id``, ``start`` (ids of all documents before
    it) and ``ids``, binary, as little-endian unsigned 32-bit integers.
    """

    def read(batches):
        store, _ = open_folder(folder)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(path) as source:
                    rows, size = [], 0
                    for doc_id, at, ids in TokenFile(source).documents():
                        rows.append((doc_id, start + at, ids.tobytes()))
                        size += 4 * len(ids) + 16
                        if size > BATCH_BYTES:
                            yield _batch(rows)
                            rows, size = [], 0
                    yield _batch(rows)

    spread = files.select("file", "path", "start").repartitionByRange(max(1, files.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "ids"])


def document_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token-id files and describe each from what the files hold.

    Per document: ``start``, ``n_tokens`` with the closing id 2, and the CRC-32 of its ids.
    """
    folder = new_folder(spark, "document-ids")
    files = write_token_files(read_table(spark, sf_dir, "documents"), folder, end_id=2)
    return read_token_files(files, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
