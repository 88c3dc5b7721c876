"""Packing of token ids into sequences of limited length, in the order of the documents.

A sequence is a window over the documents' joined ids. Windows may end where a document or a
sentence ends and, at a higher penalty, after every 32 ids of a longer sentence. Dynamic programming
chooses the ends with the least total cost: one for each missing id up to the full length, plus a
penalty where a document is cut. The best beginning of a window is the minimum of a sliding range,
held in a monotone queue, so the work grows with the number of possible ends.

Each partition packs its own documents as they come, without moving them, and holds about a million
ids at a time.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import byte_bpe

END_ID = 0
HELD_IDS = 1 << 20
SENTENCE_CUT, INNER_CUT, STEP = 4, 12, 32
_PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def choose_ends(positions: list[int], penalties: list[int], size: int) -> list[int]:
    """The ends of the cheapest windows of at most ``size`` from 0 to the last position.

    ``positions`` rise from 0 in steps of at most ``size``; ending a window at one costs its penalty.
    """
    cost, before = [0] * len(positions), [0] * len(positions)
    queue = deque([(0, 0, 0)])  # (cost + position, position, index), rising; candidates for a beginning
    for j in range(1, len(positions)):
        at = positions[j]
        while queue[0][1] < at - size:
            queue.popleft()
        key, _, before[j] = queue[0]
        cost[j] = total = key + size - at + penalties[j]
        total += at
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, at, j))
    ends, j = [], len(positions) - 1
    while j:
        ends.append(positions[j])
        j = before[j]
    return ends[::-1]


def _possible_ends(ids: np.ndarray, documents: np.ndarray, closes: np.ndarray, size: int) -> tuple[list[int], list[int]]:
    penalties = np.full(len(ids) + 1, -1, dtype=np.int8)  # of every position; -1: no end
    penalties[1:][closes[ids]] = SENTENCE_CUT
    penalties[documents] = penalties[0] = 0
    at = np.flatnonzero(penalties >= 0)
    penalty = penalties[at]
    step = min(STEP, size)
    more = (np.diff(at) - 1) // step  # further ends inside each long sentence
    nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    inner = np.repeat(at[:-1], more) + step * nth
    order = np.argsort(np.concatenate((at, inner)), kind="stable")
    penalty = np.concatenate((penalty, np.full(len(inner), INNER_CUT)))[order]
    return np.concatenate((at, inner))[order].tolist(), penalty.tolist()


class _Packer:
    """Packs a stream of documents; the last window of a flush is packed again with what follows."""

    def __init__(self, closes: np.ndarray, size: int, part: int, with_ids: bool) -> None:
        self.closes, self.size, self.with_ids = closes, size, with_ids
        self.sequence = part << 40
        self.held: list[tuple[int | None, int, int, np.ndarray]] = []  # document, its ids, start, ids
        self.count = 0

    def add(self, document: int | None, ids: np.ndarray) -> None:
        self.held.append((document, len(ids), 0, ids))
        self.count += len(ids)

    def flush(self, last: bool) -> pa.RecordBatch:
        ids = np.concatenate([x[3] for x in self.held])
        begins = np.cumsum([0, *(len(x[3]) for x in self.held)])
        ends = np.array(choose_ends(*_possible_ends(ids, begins[1:], self.closes, self.size), self.size))
        done = len(ids) if last or len(ends) < 2 else int(ends[-2])
        cuts = np.unique(np.concatenate((begins[begins <= done], ends[ends <= done], [0])))
        document = np.searchsorted(begins, cuts[:-1], side="right") - 1
        window = np.searchsorted(ends, cuts[:-1], side="right")
        starts = np.concatenate(([0], ends))
        data, rows = memoryview(ids.tobytes()), [self.held[i] for i in document.tolist()]
        inner = np.array([r[2] for r in rows]) + cuts[:-1] - begins[document]
        columns = [
            pa.array([r[0] for r in rows], pa.int64()), pa.array(inner), pa.array(np.diff(cuts)),
            pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)], pa.int64()),
            pa.array([r[1] for r in rows], pa.int64()), pa.array(self.sequence + window), pa.array(cuts[:-1] - starts[window])]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        if self.with_ids:
            columns.append(pa.ListArray.from_arrays(cuts.astype(np.int32), ids[:done].astype(np.int32)))
            names.append("ids")
        self.sequence += int(np.searchsorted(ends, done)) + 1
        first = int(np.searchsorted(begins, done, side="right")) - 1
        rest = self.held[first:]
        if rest:
            d, total, start, own = rest[0]
            rest[0] = (d, total, start + done - int(begins[first]), own[done - int(begins[first]):])
        self.held, self.count = rest, len(ids) - done
        return pa.RecordBatch.from_arrays(columns, names=names)


def pack_documents(documents: DataFrame, tokenizer_path: str, size: int = 1024, id_column: str = "doc_id",
                   text_column: str = "text", with_ids: bool = True) -> DataFrame:
    """Packs all documents' ids, each document closed by id 0, into sequences of at most ``size``.

    Returns one row for each piece of a document: doc_id, start (ids of the document before it),
    length, ids_crc32 (of its ids as little-endian unsigned 32-bit integers), doc_tokens (ids of the
    whole document), sequence_id, offset in the sequence and, ``with_ids``, the ids. Null texts count
    as empty; every row is packed, also without or with a repeated identifier.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer_path)
        closes = np.array([p.endswith((".", "!", "?", "Ċ")) for p in bpe.pieces])  # Ċ: a line feed
        packer, end = _Packer(closes, size, TaskContext.get().partitionId(), with_ids), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = bpe.encode(part.column("text").to_pylist())
                for document, ids in zip(part.column("id").to_pylist(), texts, strict=True):
                    packer.add(document, np.frombuffer(ids + end, dtype="<u4"))
                    if packer.count >= HELD_IDS:
                        yield packer.flush(last=False)
        if packer.held:
            yield packer.flush(last=True)

    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, _PIECES + ", ids array<int>" * with_ids)
