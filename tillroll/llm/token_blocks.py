"""Token ids in compressed blocks: a static range asymmetric numeral system (rANS).

One table of id frequencies, counted over all documents, serves every block. A block holds the ids
of consecutive documents and decodes on its own. Its ids are dealt in turn to lanes, each with a
state of its own, so that one numpy operation advances all lanes; their output words share one
stream. Checkpoints keep all states and the stream's position, so that decoding can begin inside a
block, and a CRC-32 guards each block.

Block format, little-endian: "TRB1", then unsigned 32-bit counts of ids, lanes, checkpoints and
words, the CRC-32 of what follows, then the words' position at each checkpoint (64 bits), the lanes'
states at each checkpoint (64 bits) and the words (32 bits). The first checkpoint is the start.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.byte_bpe import byte_bpe
from tillroll.llm.scratch import materialise

BLOCK_IDS, LANES, CHECKPOINT_STEPS = 1 << 20, 2048, 256
FREQUENCY_BITS = 20
END_ID = 0
_HEAD = struct.Struct("<4s5I")
_LOW = np.uint64(1 << 31)


class Coder:
    """Encodes and decodes blocks with one table of frequencies, which add up to 2**20."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequency = frequencies.astype(np.uint64)
        self.begin = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        lanes = max(1, min(LANES, len(ids) // 64))
        state = np.full(lanes, _LOW, dtype=np.uint64)
        frequency, begin = self.frequency[ids], self.begin[ids]
        words, states = [], []
        steps = -(-len(ids) // lanes)
        for step in range(steps - 1, -1, -1):
            f, b = frequency[step * lanes:(step + 1) * lanes], begin[step * lanes:(step + 1) * lanes]
            x = state[:len(f)]
            full = x >= f << np.uint64(63 - FREQUENCY_BITS)
            words.append(x[full].astype("<u4"))
            x[full] >>= np.uint64(32)
            high = x // f
            x[:] = (high << np.uint64(FREQUENCY_BITS)) + (x - high * f) + b
            if step % CHECKPOINT_STEPS == 0:
                states.append(state.astype("<u8"))
        words.reverse()
        states.reverse()
        at = np.cumsum([0, *map(len, words)])[:-1][::CHECKPOINT_STEPS].astype("<u8")
        stream = np.concatenate(words) if words else np.zeros(0, dtype="<u4")
        body = b"".join([at.tobytes(), *(s.tobytes() for s in states), stream.tobytes()])
        return _HEAD.pack(b"TRB1", len(ids), lanes, len(states), len(stream), zlib.crc32(body)) + body

    def decode(self, block: bytes, checkpoint: int = 0) -> np.ndarray:
        """The block's ids, from the given checkpoint on; fails if the block is damaged."""
        magic, count, lanes, checkpoints, size, crc = _HEAD.unpack_from(block)
        if magic != b"TRB1" or zlib.crc32(memoryview(block)[_HEAD.size:]) != crc:
            raise ValueError("damaged block of token ids")
        at = np.frombuffer(block, "<u8", checkpoints, _HEAD.size)
        states = np.frombuffer(block, "<u8", checkpoints * lanes, _HEAD.size + 8 * checkpoints)
        words = np.frombuffer(block, "<u4", size, _HEAD.size + 8 * checkpoints * (1 + lanes))
        first = checkpoint * CHECKPOINT_STEPS * lanes
        out = np.empty(max(count - first, 0), dtype="<u4")
        if not len(out):
            return out
        state = states[checkpoint * lanes:(checkpoint + 1) * lanes].astype(np.uint64)
        read, mask = int(at[checkpoint]), np.uint64((1 << FREQUENCY_BITS) - 1)
        for begin in range(0, len(out), lanes):
            x = state[:len(out) - begin]
            slot = x & mask
            ids = self.symbol[slot]
            out[begin:begin + lanes] = ids
            x[:] = self.frequency[ids] * (x >> np.uint64(FREQUENCY_BITS)) + slot - self.begin[ids]
            low = np.flatnonzero(x < _LOW)
            x[low] = (x[low] << np.uint64(32)) | words[read:read + len(low)]
            read += len(low)
        return out


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts in proportion, as whole numbers that add up to 2**20; ids that occur get 1 at least."""
    occurs = counts > 0
    room = (1 << FREQUENCY_BITS) - int(occurs.sum())
    out = (counts * (room / max(int(counts.sum()), 1))).astype(np.int64) + occurs
    out[counts.argmax()] += (1 << FREQUENCY_BITS) - int(out.sum())
    return out


def _tokenise(path: str):
    """Rows (id, ids) of all documents, and one row of id counts for each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, names = byte_bpe(path), ["id", "ids", "counts"]
        counts, end = np.zeros(len(bpe.pieces), dtype=np.int64), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [x + end for x in bpe.encode(part.column("text").to_pylist())]
                flat = np.frombuffer(b"".join(ids), dtype="<u4")
                counts += np.bincount(flat, minlength=len(counts))
                if len(counts) <= 1 << 16:
                    small, ends = flat.astype("<u2").tobytes(), np.cumsum([0, *map(len, ids)]) // 2
                    ids = [small[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(ids, pa.binary()), pa.nulls(len(ids), pa.binary())], names=names)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([counts.tobytes()], pa.binary())],
            names=names)
    return run


def _add_counts(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in tables:
        for x in batch.column("counts").to_pylist():
            one = np.frombuffer(x, dtype=np.int64)
            total = one if total is None else total + one
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["token", "n"])


def _write_blocks(frequencies: np.ndarray, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, start = Coder(frequencies), TaskContext.get().partitionId(), 0
        held_ids: list[int | None] = []
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            lengths = pa.array([[len(x) for x in held]], pa.list_(pa.int64()))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([len(ids)], pa.int64()),
                 pa.array([held_ids], pa.list_(pa.int64())), lengths, pa.array([coder.encode(ids)], pa.binary())],
                names=["part", "start", "n_ids", "doc_ids", "lengths", "block"])

        size = 0
        for batch in batches:
            for i, ids in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                held_ids.append(i)
                held.append(np.frombuffer(ids, dtype=kind))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    start, size = start + size, 0
                    held_ids.clear()
                    held.clear()
        if held:
            yield block()
    return run


def write_token_blocks(documents: DataFrame, path: str, tokenizer_path: str,
                       id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encodes whole texts and writes their ids to ``path``, in ascending order of identifiers.

    Each document ends with id 0; null texts count as empty. Rows without an identifier come first,
    rows that repeat one stay beside each other. ``path`` gets the Parquet tables ``frequencies``
    (token, frequency) and ``blocks``: part, start (ids before the block in its part), n_ids,
    doc_ids, lengths and the block itself.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    encoded = materialise(texts.mapInArrow(
        _tokenise(tokenizer_path), "id bigint, ids binary, counts binary"), "token-ids")
    counted = (encoded.where("counts is not null").select("counts")
               .mapInArrow(_add_counts, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
               .orderBy("token").collect())  # one row for each id of the vocabulary
    frequencies = scaled_frequencies(np.array([r.n for r in counted] or [1], dtype=np.int64))
    spark = documents.sparkSession
    spark.createDataFrame(list(enumerate(frequencies.tolist())), "token int, frequency int").coalesce(1).write.parquet(
        f"{path}/frequencies")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = "<u2" if len(frequencies) <= 1 << 16 else "<u4"
    (encoded.where("ids is not null").select("id", "ids").repartitionByRange(parts, "id").sortWithinPartitions("id")
     .mapInArrow(_write_blocks(frequencies, kind), "part int, start bigint, n_ids bigint, "
                 "doc_ids array<bigint>, lengths array<bigint>, block binary")
     .write.parquet(f"{path}/blocks"))


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Decodes the files of :func:`write_token_blocks`.

    Returns, for each document, doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers).
    """
    table = spark.read.parquet(f"{path}/frequencies").orderBy("token").collect()
    frequencies = np.array([r.frequency for r in table])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for row in batch.to_pylist():
                data = memoryview(coder.decode(row["block"]).tobytes())
                ends = np.cumsum([0, *row["lengths"]])
                crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(crc), pa.int32()),
                     pa.array(ends[:-1] + row["start"], pa.int64()), pa.array(row["lengths"], pa.int64()),
                     pa.array(crc, pa.int64())], names=["doc_id", "part", "start", "n_tokens", "ids_crc32"])

    blocks = spark.read.parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    decoded = blocks.mapInArrow(
        run, "doc_id bigint, part int, start bigint, n_tokens bigint, ids_crc32 bigint")
    return decoded.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
