"""Removes passages that an earlier document also holds, with a run-length index of shared text.

A passage counts when ``WINDOW`` bytes in a row agree. Every window of that many bytes has an anchor:
the smallest hash among its stretches of 24 bytes. Equal windows have equal anchors, and neighbouring
windows mostly share theirs, so a document falls into segments of windows with one anchor. Only
segments whose anchor occurs in several documents can hold a repeated passage.

These segments are dealt by anchor into buckets of limited size. A bucket sorts all suffixes of its
segments and keeps their Burrows-Wheeler transform as runs, cut also where the next ``WINDOW`` bytes
change. The end of a run holds a sample: the smallest identifier among the documents with those bytes.
Then the segments are streamed through the index from their last byte to their first. Each step
extends the match by one byte, and once it is long enough the run it has reached names the first
document with this passage.

Texts travel in chunks of some megabytes. A chunk asks for each anchor and each distinct segment
once, so a passage that very many documents share is a single entry for each chunk. In a large corpus
a chunk asks several neighbouring buckets with one row, so that rows do not become many and tiny.

An anchor with very many different surroundings, such as the end of a common passage, would overfill
its bucket: its windows are dealt one by one, by their own bytes. Most of them reach into text that
occurs once, so their hashes are compared first, and only windows found again are sent.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import materialise
from tillroll.llm.words import mix

WINDOW, ANCHOR = 50, 24
CHUNK_BYTES, SLICE_BYTES = 4 << 20, 1 << 20
LONGEST = WINDOW - ANCHOR + 1  # windows of one segment
#: Surroundings are told apart by 7 bits; from this many different ones on, an anchor is a common one.
COMMON = 120
#: Neighbouring buckets travel together, up to this many, as long as ``SPREAD`` groups of them remain.
TOGETHER, SPREAD = 16, 256
_LAST = np.iinfo(np.int64).max  # documents without an identifier come last
_ALONE, _SHARED, _COMMON = 0, 1, 2
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_KEY_BITS = np.uint64(0xFFFFFFFFFFFFFF80)  # without the surroundings


def words_at_every_byte(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on, as one integer."""
    out = np.empty(max(len(data) - 7, 0), dtype=np.uint64)
    for shift in range(min(8, len(out))):
        out[shift::8] = np.frombuffer(data, "<u8", (len(data) - shift) // 8, shift)
    return out


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, windows, document, key) of all segments of the documents that ``offsets`` bound.

    A key holds 57 bits of its anchor and 7 of the text around it. Long texts are taken in slices, and
    in text that repeats itself one anchor can last very long; a segment may be cut anywhere, as each
    of its windows keeps its anchor.
    """
    found = []
    for at in range(0, len(data) - WINDOW + 1, SLICE_BYTES):
        words = words_at_every_byte(data[at:at + SLICE_BYTES + WINDOW - 1])
        lowest = mix(words[:-16] * _FACTOR + mix(words[8:-8] * _FACTOR + words[16:]))
        reach, wanted = 1, WINDOW - ANCHOR + 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            lowest, reach = np.minimum(lowest[:-step], lowest[step:]), reach + step
        # Segments also end where a document ends, and where its last window begins.
        limits = np.concatenate((offsets, offsets[1:] - WINDOW + 1)) - at
        fresh = np.concatenate(([True], lowest[1:] != lowest[:-1]))
        fresh[limits[(limits >= 0) & (limits < len(lowest))]] = True
        starts = np.flatnonzero(fresh)
        counts = np.diff(starts, append=len(lowest))
        pieces = -(-counts // LONGEST)
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts, counts = np.repeat(starts, pieces) + LONGEST * within, np.minimum(np.repeat(counts, pieces) - LONGEST * within, LONGEST)
        document = np.searchsorted(offsets, starts + at, side="right") - 1
        inside = starts + at + WINDOW <= offsets[document + 1]
        starts, counts, document = starts[inside], counts[inside], document[inside]
        around = mix(words[starts] + mix(words[starts + counts + WINDOW - 9])) >> np.uint64(57)
        found.append((starts + at, counts, document, mix(lowest[starts]) & _KEY_BITS | around))
    if not found:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)


def pack(ids: list[int | None] | np.ndarray, texts: list[str] | list[bytes]) -> bytes:
    """Identifiers and texts as one compressed value."""
    table, sink = pa.table({"id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.large_binary())}), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes | pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all().combine_chunks()


def _states(key: np.ndarray, answers: list[dict]) -> np.ndarray:
    """The state of each key, from the answers for the distinct ones."""
    distinct, number = np.unique(key, return_inverse=True)
    states = np.frombuffer(b"".join([a["states"] for a in sorted(answers, key=lambda a: a["bucket"])]), dtype=np.uint8)
    assert len(states) == len(distinct)
    return states[number]


class Chunk:
    """Some documents with their segments."""

    def __init__(self, packed: bytes) -> None:
        table = unpack(packed)
        self.ids = table.column("id")
        self.order = self.ids.fill_null(int(_LAST)).to_numpy()
        texts = table.column("text").combine_chunks()
        self.offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[:len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[:self.offsets[-1]]

    def judged(self, anchors: list[dict]) -> tuple[np.ndarray, ...]:
        """(start, windows, document, key, state) of all segments."""
        start, count, document, key = segments(self.data, self.offsets)
        return start, count, document, key, _states(key, anchors)

    def common_windows(self, start: np.ndarray, count: np.ndarray, document: np.ndarray,
                       state: np.ndarray) -> tuple[np.ndarray, ...]:
        """(start, document, key) of each window whose anchor is a common one; keys are hashes of all its bytes."""
        common = state == _COMMON
        start, count, document = start[common], count[common], document[common]
        single = np.repeat(start, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        key = np.zeros(len(single), dtype=np.uint64)
        if len(single):
            words = words_at_every_byte(self.data)
            for shift in (*range(0, WINDOW - 8, 8), WINDOW - 8):
                key = mix(key * _FACTOR + words[single + shift])
        return single, np.repeat(document, count), key & _KEY_BITS

    def requested(self, anchors: list[dict], windows: list[dict], buckets: int) -> tuple[np.ndarray, ...]:
        """The distinct segments to look up, and where they occur.

        Returns, sorted by bucket: bucket, bytes and smallest document of each distinct segment; then
        start, windows, document and number of the distinct segment of each occurrence.
        """
        start, count, document, key, state = self.judged(anchors)
        single, owner, hashed = self.common_windows(start, count, document, state)
        again = _states(hashed, windows) == _SHARED
        shared = state == _SHARED
        bucket = bucket_of(key[shared], buckets).tolist()
        document = np.concatenate((document[shared], owner[again]))
        start = np.concatenate((start[shared], single[again]))
        count = np.concatenate((count[shared], np.ones(np.count_nonzero(again), dtype=np.int64)))
        data = self.data.tobytes()
        texts = [data[a:b] for a, b in zip(start.tolist(), (start + count + WINDOW - 1).tolist(), strict=True)]
        bucket += [zlib.crc32(t) % buckets for t in texts[len(bucket):]]
        numbers: dict[tuple[int, bytes], int] = {}
        number = np.array([numbers.setdefault(x, len(numbers)) for x in zip(bucket, texts, strict=True)], dtype=np.int64)
        first = np.full(len(numbers), _LAST)
        np.minimum.at(first, number, self.order[document])
        bucket, texts = np.array([b for b, _ in numbers], dtype=np.int64), [t for _, t in numbers]
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        return bucket[order], [texts[i] for i in order.tolist()], first[order], start, count, document, place[number]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int64()), "packed": pa.array([pack(ids, texts)], pa.binary())})

    for batch in batches:
        for i, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids.append(i)
            texts.append(text or "")
            size += len(texts[-1])
            if size >= CHUNK_BYTES:
                yield row()
                chunk, ids, texts, size = chunk + 1, [], [], 0
    if ids:
        yield row()


def _by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, int, int]]:
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-2)).tolist()
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(bucket[a]), a, b


def _ask(key: np.ndarray, document: np.ndarray, chunk: int, buckets: int, together: int) -> Iterator[pa.RecordBatch]:
    """For each group of buckets, the chunk's distinct keys and whether several of its documents hold them."""
    order = np.argsort(key, kind="stable")
    key, document = key[order], document[order]
    first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    if not len(first):
        return
    several = np.minimum.reduceat(document, first) < np.maximum.reduceat(document, first)
    key = key[first]
    rows = [(b, chunk, key[i:j].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes(),
             np.packbits(several[i:j]).tobytes()) for b, i, j in _by_bucket(bucket_of(key, buckets) // together)]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
        zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
        names=["bucket", "chunk", "keys", "several"])


def _ask_anchors(buckets: int, together: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, packed in zip(batch.column("chunk").to_pylist(), batch.column("packed"), strict=True):
                texts = Chunk(packed.as_buffer())
                _, _, document, key = segments(texts.data, texts.offsets)
                yield from _ask(key, document, chunk, buckets, together)
    return run


def _ask_windows(buckets: int, together: int):
    """Asks for the windows of common anchors, each by itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if any(_COMMON in a["states"] for a in row["anchors"] or []):
                    texts = Chunk(row["packed"])
                    start, count, document, _, state = texts.judged(row["anchors"])
                    _, document, key = texts.common_windows(start, count, document, state)
                    yield from _ask(key, document, row["chunk"], buckets, together)
    return run


def _judge_anchors(asked: pa.Table) -> pa.Table:
    """Whether each key's anchor occurs once, in several documents, or amid very many different texts."""
    parts = asked.column("keys").to_pylist()
    sizes = [len(p) // 5 for p in parts]
    keys = np.zeros((sum(sizes), 8), dtype=np.uint8)
    keys[:, :5] = np.frombuffer(b"".join(parts), dtype=np.uint8).reshape(-1, 5)
    keys = keys.view("<u8").ravel()
    several = np.concatenate([np.unpackbits(np.frombuffer(p, dtype=np.uint8), count=n)
                              for p, n in zip(asked.column("several").to_pylist(), sizes, strict=True)])
    order = np.argsort(keys, kind="stable")
    keys, several = keys[order], several[order]
    anchors = keys >> np.uint64(7)
    first = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))
    rows = np.diff(first, append=len(keys))
    kinds = np.add.reduceat(np.diff(keys, prepend=~keys[:1]) != 0, first, dtype=np.int64)
    state = np.where(kinds >= COMMON, _COMMON, np.where((rows > 1) | (np.maximum.reduceat(several, first) > 0), _SHARED, _ALONE))
    states = np.empty(len(keys), dtype=np.uint8)
    states[order] = np.repeat(state, rows)
    cuts = np.cumsum(sizes)
    return pa.table({"bucket": asked.column("bucket"), "chunk": asked.column("chunk"),
                     "states": pa.array([s.tobytes() for s in np.split(states, cuts[:-1])], pa.binary())})


def sort_suffixes(symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The places of ``symbols`` (one byte each) in the order of the suffixes that begin there.

    ``last`` is the place of the 0 that ends each place's text; equal suffixes keep their texts' order.
    """
    n = len(symbols)
    bits = n.bit_length()
    reach = (64 - bits) // 8
    # The first symbols and the place share one integer, as sorting values is much faster than sorting
    # places by them. Nothing counts behind a text's end.
    kept = np.array([(1 << 64) - (1 << 64 - 8 * k) for k in range(reach + 1)], dtype=np.uint64)
    key = words_at_every_byte(np.concatenate((symbols, np.zeros(7, dtype=np.uint8)))).byteswap()
    key &= kept[np.minimum(last - np.arange(n), reach)]
    key |= np.arange(n, dtype=np.uint64)
    key.sort()
    order = (key & np.uint64((1 << bits) - 1)).astype(np.int64)
    key >>= np.uint64(bits)
    fresh = np.concatenate(([True], key[1:] != key[:-1]))
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    ends = np.flatnonzero(symbols == 0)
    rank[ends] = np.arange(len(ends))
    order[:len(ends)], fresh[:len(ends)] = ends, True
    tied = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
    while len(tied):
        places = order[tied]
        pair = rank[places] << 32 | rank[np.minimum(places + reach, last[places])]
        by = np.argsort(pair)
        places, pair = places[by], pair[by]
        order[tied] = places
        fresh = np.concatenate(([True], pair[1:] != pair[:-1]))
        rank[places] = np.maximum.accumulate(np.where(fresh, tied, 0))
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        reach *= 2
    return order


class RunLengthIndex:
    """The runs of the Burrows-Wheeler transform of many short texts.

    ``first`` is a run's sample: the smallest owner of a text that holds the next ``WINDOW`` bytes.
    ``run_of`` finds the run of a row without a search.
    """

    def __init__(self, texts: list[bytes], owners: np.ndarray) -> None:
        self.lengths = np.array(list(map(len, texts)), dtype=np.int64)
        ends = np.cumsum(self.lengths + 1) - 1
        data = np.frombuffer(b"\0".join(texts) + bytes(WINDOW), dtype=np.uint8)
        symbols = data[:ends[-1] + 1] + np.uint8(1)  # no byte of UTF-8 is 255
        symbols[ends] = 0
        last = np.repeat(ends, self.lengths + 1)
        order = sort_suffixes(symbols, last)
        before = symbols[order - 1]  # a text's first place follows the 0 of the text before it

        words, same = words_at_every_byte(data), order + WINDOW <= last[order]
        same[1:] &= same[:-1]
        same[0] = False
        for shift in (*range(0, WINDOW - 8, 8), WINDOW - 8):
            at = np.flatnonzero(same)
            same[at] = words[order[at] + shift] == words[order[at - 1] + shift]
        passages = np.flatnonzero(~same)
        smallest = np.minimum.reduceat(np.repeat(owners, self.lengths + 1)[order], passages)
        self.starts = np.flatnonzero(~same | (np.concatenate(([True], before[1:] != before[:-1]))))
        self.first = smallest[np.cumsum(~same)[self.starts] - 1]
        self.symbols = before[self.starts]
        sizes = np.diff(self.starts, append=len(order))
        self.run_of = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        by = np.argsort(self.symbols, kind="stable")
        self.moves = np.empty(len(by), dtype=np.int64)  # where the run's rows lead, less its own start
        self.moves[by] = np.cumsum(sizes[by]) - sizes[by]
        self.moves -= self.starts

    def first_owners(self) -> tuple[np.ndarray, np.ndarray]:
        """Streams all texts through the index, backwards and side by side.

        Returns the smallest owner of each window of each text, and where each text's windows begin.
        """
        windows = self.lengths - WINDOW + 1
        begins = np.cumsum(windows) - windows
        out = np.empty(windows.sum(), dtype=np.int64)
        by = np.argsort(-self.lengths, kind="stable")
        lengths, begin = self.lengths[by], begins[by]
        row = by.copy()  # the end of text i is row i
        run = self.run_of[row]
        for matched in range(1, int(lengths[0]) + 1):
            active = int(np.searchsorted(-lengths, -matched, side="right"))
            row = row[:active] + self.moves[run[:active]]
            run = self.run_of[row]
            if matched >= WINDOW:
                out[begin[:active] + lengths[:active] - matched] = self.first[run]
        return out, begins


def _ask_segments(buckets: int, together: int):
    """For each group of buckets, the chunk's distinct segments and the smallest document that holds each.

    ``counts`` are the segments of each bucket; ``packed`` holds, compressed from ``size`` bytes, the
    documents (first all lowest bytes, then the next ones), the lengths and the texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bucket, texts, first, *_ = Chunk(row["packed"]).requested(row["anchors"] or [], row["windows"] or [], buckets)
                first = first.astype("<i8").view(np.uint8).reshape(-1, 8)
                asked = []
                for b, i, j in _by_bucket(bucket // together):
                    raw = b"".join((first[i:j].T.tobytes(), bytes(map(len, texts[i:j])), *texts[i:j]))
                    counts = np.bincount(bucket[i:j] - b * together, minlength=together).astype("<u4")
                    asked.append((b, row["chunk"], counts.tobytes(), len(raw), pa.compress(raw, "zstd", asbytes=True)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in asked], t) for k, t in enumerate(
                        (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.binary()))],
                    names=["bucket", "chunk", "counts", "size", "packed"])
    return run


def _search(asked: pa.Table) -> pa.Table:
    """For each chunk, the first document of every window of its segments, as runs of equal ones."""
    parts = []
    for counts, size, packed in zip(*(asked.column(c).to_pylist() for c in ("counts", "size", "packed")), strict=True):
        cuts = np.concatenate(([0], np.cumsum(np.frombuffer(counts, "<u4"), dtype=np.int64)))
        raw, n = pa.decompress(packed, size, "zstd", asbytes=True), int(cuts[-1])
        claims = np.frombuffer(raw, np.uint8, 8 * n).reshape(8, n).T.copy().view("<i8").ravel()
        ends = np.concatenate(([0], np.cumsum(np.frombuffer(raw, np.uint8, n, 8 * n), dtype=np.int64))) + 9 * n
        parts.append((cuts, raw, claims, ends))
    sizes, firsts = [[] for _ in parts], [[] for _ in parts]
    for bucket in range(len(parts[0][0]) - 1):
        asked_for, claimed, numbers = [], [], {}
        for cuts, raw, claims, ends in parts:
            i, j = cuts[bucket], cuts[bucket + 1]
            at = ends[i:j + 1].tolist()
            asked_for.append(np.array([numbers.setdefault(raw[a:b], len(numbers)) for a, b in pairwise(at)], dtype=np.int64))
            claimed.append(claims[i:j])
        if not numbers:
            continue
        owners = np.full(len(numbers), _LAST)
        np.minimum.at(owners, np.concatenate(asked_for), np.concatenate(claimed))
        index = RunLengthIndex(list(numbers), owners)
        found, begins = index.first_owners()
        windows = index.lengths - WINDOW + 1
        for part, size, firsts_of in zip(asked_for, sizes, firsts, strict=True):
            count = windows[part]
            at = np.repeat(begins[part] - np.cumsum(count) + count, count) + np.arange(count.sum())
            first = found[at]
            cuts = np.flatnonzero(np.diff(first, prepend=~first[:1]))
            size.append(np.diff(cuts, append=len(first)).astype("<u4").tobytes())
            firsts_of.append(first[cuts].astype("<i8").tobytes())
    return pa.table({"bucket": asked.column("bucket"), "chunk": asked.column("chunk"),
                     "sizes": pa.array(map(b"".join, sizes), pa.binary()), "firsts": pa.array(map(b"".join, firsts), pa.binary())})


_RESULT = "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _remove(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row["packed"])
                steps = np.zeros(len(chunk.data) + 1, dtype=np.int64)
                if row["found"]:
                    *_, start, count, document, number = chunk.requested(row["anchors"], row["windows"] or [], buckets)
                    found = sorted(row["found"], key=lambda f: f["bucket"])
                    first = np.repeat(np.frombuffer(b"".join([f["firsts"] for f in found]), dtype="<i8"),
                                      np.frombuffer(b"".join([f["sizes"] for f in found]), dtype="<u4"))
                    windows = np.zeros(int(number.max()) + 1, dtype=np.int64)
                    windows[number] = count
                    begins = np.cumsum(windows) - windows
                    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    earlier = first[np.repeat(begins[number], count) + within] < np.repeat(chunk.order[document], count)
                    places = (np.repeat(start, count) + within)[earlier]
                    steps[places] += 1
                    steps[places + WINDOW] -= 1  # places are distinct
                gone = np.cumsum(steps[:-1]) > 0
                total = np.concatenate(([0], np.cumsum(gone)))
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                inner = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
                opens[inner] = gone[inner]
                spans = np.concatenate(([0], np.cumsum(opens)))
                kept = [sha256(chunk.data[a:b][~gone[a:b]].tobytes()).hexdigest()
                        for a, b in zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [chunk.ids.combine_chunks(), *(pa.array(np.diff(x[chunk.offsets]) if x is not None else np.diff(chunk.offsets), pa.int64())
                                                   for x in (None, total, spans)), pa.array(kept, pa.string())],
                    names=[c.split()[0] for c in _RESULT.split(", ")])
    return run


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of each text without the passages that a document with a smaller identifier holds.

    Every byte of a text goes that lies in ``WINDOW`` bytes which also occur in the text of a smaller
    identifier; texts are compared as they are given, in UTF-8. Returns one row for every row: its
    identifier, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and ``kept_sha256`` of the
    bytes left. Null texts count as empty. Rows that share an identifier are not compared with each
    other, and rows without one come after all others.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    chunks = materialise(texts.mapInArrow(_chunks, "chunk bigint, packed binary"), "chunks")
    buckets = max(1, min(2 * chunks.count(), 1 << 24))
    together = max(1, min(buckets // SPREAD, TOGETHER))

    def judged(asked, name: str) -> DataFrame:
        return (asked.groupBy("bucket").applyInArrow(_judge_anchors, "bucket bigint, chunk bigint, states binary")
                .groupBy("chunk").agg(F.collect_list(F.struct("bucket", "states")).alias(name)))

    keys = "bucket bigint, chunk bigint, keys binary, several binary"
    anchors = materialise(judged(chunks.mapInArrow(_ask_anchors(buckets, together), keys), "anchors"), "anchors")
    known = chunks.join(anchors, "chunk", "left")
    known = known.join(judged(known.mapInArrow(_ask_windows(buckets, together), keys), "windows"), "chunk", "left")
    found = (known.mapInArrow(_ask_segments(buckets, together), "bucket bigint, chunk bigint, counts binary, size bigint, packed binary")
             .groupBy("bucket").applyInArrow(_search, "bucket bigint, chunk bigint, sizes binary, firsts binary")
             .groupBy("chunk").agg(F.collect_list(F.struct("bucket", "sizes", "firsts")).alias("found")))
    return (known.join(found, "chunk", "left").mapInArrow(_remove(buckets), _RESULT)
            .withColumnRenamed("id", id_column))
