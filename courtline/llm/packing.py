"""Pack documents into training sequences of several permitted lengths.

Best fit, longest document first: a document goes to the open sequence with the least
room that still holds it.  If none does, the length opened is the one with the least
cost for each token that it is likely to hold.  In the end every sequence
shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from courtline.llm.shared import settle
from courtline.llm.tokens import encoder, tokenizer_definition
from courtline.sources.tables import read_table

#: Cost of a sequence by its length: its tokens, and attention that grows with their square.
COSTS = {n: n * (1 + n / 32_768) for n in (512, 1024, 2048, 4096, 8192)}
#: Documents packed together; a sequence never holds documents of two such windows.
WINDOW = 50_000
PACKED = "doc_id long, start long, length int, sequence long, position int, capacity int"


def best_fit(lengths: np.ndarray, costs: Mapping[int, float] = COSTS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each length (none over the largest capacity): its sequence, its position there; and each sequence's capacity."""
    capacities = sorted(costs)
    sequences, positions = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    filled: list[int] = []
    size: list[int] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r: some open sequence has room for exactly r more
    shorter = np.cumsum(np.bincount(lengths, weights=lengths, minlength=capacities[-1] + 1)) if len(lengths) else []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            likely = lambda n: min(n, length + shorter[min(n - length, length)]) or 1
            room = min((n for n in capacities if n >= length), key=lambda n: (costs[n] / likely(n), n))
            sequence = len(filled)
            filled.append(0)
            size.append(room)
        sequences[item], positions[item] = sequence, filled[sequence]
        filled[sequence] += length
        with_room[room - length].append(sequence)
        rooms |= 1 << room - length
    return sequences, positions, np.array([capacities[k] for k in np.searchsorted(capacities, filled)], "i8")


def pack_documents(documents: DataFrame, costs: Mapping[int, float] = COSTS) -> DataFrame:
    """Pack rows of ``doc_id`` and ``tokens`` (a length) into sequences; ``costs`` has the permitted lengths.

    Returns a row for each piece of a document: ``doc_id``, ``start`` and ``length`` of the piece in
    its document, the ``sequence`` that holds it, its ``position`` there and the sequence's
    ``capacity``.  Documents over the largest capacity are cut at multiples of it.  Nothing is
    dropped: documents without tokens (or with a null length) have one piece of length 0,
    and repeated rows are packed as often as they come.  Rows are first dealt out by their
    number, so that windows are full however many files or partitions they come from.
    """
    largest = max(costs)

    def pack(batches):
        base, used = TaskContext.get().partitionId() << 33, 0
        doc_ids, tokens, held = [], [], 0

        def flush():
            nonlocal used
            ids, lengths = pa.chunked_array(doc_ids, pa.int64()).combine_chunks(), np.concatenate(tokens)
            pieces = np.maximum(1, -(-lengths // largest))
            row = np.repeat(np.arange(len(lengths)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * largest
            length = np.minimum(lengths[row] - start, largest)
            sequence, position, capacity = best_fit(length, costs)
            columns = ids.take(pa.array(row)), start, length.astype("i4"), sequence + base + used, position.astype("i4"), capacity[sequence].astype("i4")
            used += len(capacity)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [x.split()[0] for x in PACKED.split(", ")])

        for batch in batches:
            doc_ids.append(batch.column("doc_id"))
            tokens.append(batch.column("tokens").fill_null(0).to_numpy(zero_copy_only=False).astype("i8"))
            held += batch.num_rows
            if held >= WINDOW:
                yield flush()
                doc_ids, tokens, held = [], [], 0
        if held:
            yield flush()

    rows = settle(documents.selectExpr("cast(doc_id as long) doc_id", "cast(tokens as long) tokens"), "token-lengths")
    # a tenth less than a window each, as parts differ a little in size
    return rows.repartition(max(1, -(-rows.count() * 10 // (9 * WINDOW)))).mapInArrow(pack, PACKED)


def token_lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and the number of ``tokens`` of each whole text, with one that closes it."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))

    def count(batches):
        for batch in batches:
            lengths = encoder(definition.value).lengths(batch.column("text")) + 1
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths)], ["doc_id", "tokens"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(count, "doc_id long, tokens long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents by their token counts."""
    return pack_documents(token_lengths(read_table(spark, sf_dir, "documents")))
