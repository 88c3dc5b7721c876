"""Which tokens of two tokenizers share text, and how common each such pair is in the corpus.

Documents are taken in blocks. For every pair of token ids that overlap somewhere in a block, a
bitmap says which documents hold the pair, and further bitmaps, one for each binary digit, say how
often. A bitmap with few documents is stored as a list of their places. Counting the first bitmaps'
documents over all blocks gives each pair's document count; the counts are then joined back to the
bitmaps, which turn them into sums for each document. So no table of single links is ever moved.

Both tokenizers begin a new token at a space that follows a character other than white space. So
texts are cut there, and a block encodes each distinct piece once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm.scratch import materialise

#: A block ends after this many characters or documents; a bitmap's places need 16 bits.
BLOCK_CHARS, BLOCK_TEXTS = 8_000_000, 1 << 16
_JOINED = 1_000
_ID_BITS = 22
_CUT = re.compile(r"(?<=\S) ")
_ODD = re.compile(r"[\s▁]|^$")  # U+2581 stands for a space in the second tokenizer's pieces

_DESCRIBED = ("block bigint, size int, doc int, id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
              "groups_sha256 string, pair bigint, plane int, documents int, bitmap binary")
_NAMES = [c.split()[0] for c in _DESCRIBED.split(", ")]
_TYPES = [pa.int64(), pa.int32(), pa.int32(), *[pa.int64()] * 5, pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]


def _byte_of_character() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies, and its byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class TwoTokenizers:
    """A byte-level BPE file (a) and a SentencePiece file (b), with the bytes of all their tokens.

    Both see a text with a space before it. Strings of special tokens are plain text.
    """

    def __init__(self, bpe_path: str, piece_path: str) -> None:
        self.a = Tokenizer.from_file(bpe_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_path)
        byte_of, pieces = _byte_of_character(), self.a.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * (max(pieces.values()) + 1)
        for piece, i in pieces.items():
            self.bytes_a[i] = bytes(map(byte_of.get, piece))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.size_a, self.size_b = np.array(list(map(len, self.bytes_a))), np.array(list(map(len, self.bytes_b)))
        self.space_b = self.b.piece_to_id("▁")

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """The ids of a space and ``text``, or None if either tokenizer's bytes differ from it."""
        a = self.a.encode(" " + text, add_special_tokens=False).ids
        b = self.b.encode(text) if text else [self.space_b]
        whole = (" " + text).encode()
        if b"".join([self.bytes_a[i] for i in a]) == whole == b"".join([self.bytes_b[i] for i in b]):
            return a, b
        return None


@lru_cache(maxsize=1)
def _tokenizers(bpe_path: str, piece_path: str) -> TwoTokenizers:
    return TwoTokenizers(bpe_path, piece_path)


class Alignment:
    """Groups and links of many pieces of text, found at once from the byte positions of all tokens.

    ``lossless`` tells which pieces have tokens. The links of piece i are ``pairs`` from
    ``first_link[i]`` on, ``n_links[i]`` of them.
    """

    def __init__(self, both: TwoTokenizers, pieces: list[str]) -> None:
        self.lossless = np.ones(len(pieces), dtype=bool)
        order, a, b = [], [], []
        odd = [i for i, p in enumerate(pieces) if _ODD.search(p)]
        single = set(odd)
        plain = [i for i in range(len(pieces)) if i not in single]
        for at in range(0, len(plain), _JOINED):
            some = plain[at:at + _JOINED]
            found = both.encode(" ".join([pieces[i] for i in some]))
            if found is None:
                odd += some
                continue
            order += some
            a += found[0]
            b += found[1]
        for i in odd:
            found = both.encode(pieces[i])
            if found is None:
                self.lossless[i] = False
                continue
            order.append(i)
            a += found[0]
            b += found[1]
        sizes = [len(pieces[i].encode()) + 1 for i in order]
        ids_a, ids_b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
        ends_a, ends_b, ends = np.cumsum(both.size_a[ids_a]), np.cumsum(both.size_b[ids_b]), np.cumsum(sizes)

        # Between two neighbouring token ends lie one token of each kind: one link.
        cuts = np.union1d(ends_a, ends_b)
        self.pairs = (ids_a[np.searchsorted(ends_a, cuts)] << _ID_BITS) | ids_b[np.searchsorted(ends_b, cuts)]
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)

        def counts(positions: np.ndarray) -> np.ndarray:
            out = np.zeros(len(pieces), dtype=np.int64)
            out[order] = np.diff(np.searchsorted(positions, ends, side="right"), prepend=0)
            return out

        self.n_a, self.n_b, self.n_groups, self.n_links = map(counts, (ends_a, ends_b, shared, cuts))
        self.first_link = np.zeros(len(pieces), dtype=np.int64)
        self.first_link[order] = np.cumsum(self.n_links[order]) - self.n_links[order]

        a, b, groups, i, k = list(map(str, a)), list(map(str, b)), [], 0, 0
        for j, m in zip((np.searchsorted(ends_a, shared) + 1).tolist(), (np.searchsorted(ends_b, shared) + 1).tolist(), strict=True):
            groups.append(",".join(a[i:j]) + "|" + ",".join(b[k:m]))
            i, k = j, m
        self.groups, at = [""] * len(pieces), 0
        for i, n in zip(order, self.n_groups[order].tolist(), strict=True):
            self.groups[i] = ";".join(groups[at:at + n])
            at += n


def bitmaps(places: np.ndarray, ends: np.ndarray, size: int) -> list[bytes]:
    """One bitmap of ``size`` bits for each stretch of sorted ``places``; short ones list their places.

    The list takes two bytes a place and is used while it is shorter than the bits.
    """
    data, bound = memoryview(places.astype("<u2").tobytes()), (size + 7) // 8
    out, begin = [], 0
    for end in ends.tolist():
        if 2 * (end - begin) < bound:
            out.append(bytes(data[2 * begin:2 * end]))
        else:
            bits = np.zeros(size, dtype=np.uint8)
            bits[places[begin:end]] = 1
            out.append(np.packbits(bits).tobytes())
        begin = end
    return out


def _postings(pairs: np.ndarray, places: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, int, np.ndarray, list[bytes]]]:
    """(pairs, plane, documents of each, bitmaps) of a block's links.

    Plane 0 holds the documents of a pair; plane k those with digit k - 1 in the number of further links.
    """
    keys, times = np.unique(pairs * size + places, return_counts=True)
    pairs, places, further = keys // size, keys % size, times - 1
    for plane in range(int(times.max(initial=1) - 1).bit_length() + 1):
        chosen = further >> (plane - 1) & 1 == 1 if plane else np.ones(len(keys), dtype=bool)
        some = pairs[chosen]
        if len(some):
            ends = np.append(np.flatnonzero(np.diff(some)) + 1, len(some))
            yield some[ends - 1], plane, np.diff(ends, prepend=0), bitmaps(places[chosen], ends, size)


def _batch(rows: int, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[n], t) if n in columns else pa.nulls(rows, t) for n, t in zip(_NAMES, _TYPES, strict=True)],
        names=_NAMES)


def _align_block(both: TwoTokenizers, block: int, ids: list[int | None], texts: list[str]) -> Iterator[pa.RecordBatch]:
    """A row for each document, then a row for each bitmap."""
    numbers: dict[str, int] = {}
    documents = [np.array([numbers.setdefault(p, len(numbers)) for p in _CUT.split(t)] if t else [], dtype=np.int64)
                 for t in texts]
    found = Alignment(both, list(numbers))
    documents = [d if found.lossless[d].all() else d[:0] for d in documents]
    size = len(texts)
    place, piece = np.repeat(np.arange(size), list(map(len, documents))), np.concatenate(documents)

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(place, values[piece], size).astype(np.int64)

    yield _batch(
        size, block=np.full(size, block), size=np.full(size, size), doc=np.arange(size), id=ids,
        n_a=total(found.n_a), n_b=total(found.n_b), n_groups=total(found.n_groups), n_links=total(found.n_links),
        groups_sha256=[sha256(";".join([found.groups[i] for i in d.tolist()]).encode()).hexdigest() if len(d) else ""
                       for d in documents])
    links = found.n_links[piece]
    within = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
    pairs = found.pairs[np.repeat(found.first_link[piece], links) + within]
    for pair, plane, count, maps in _postings(pairs, np.repeat(place, links), size):
        n = len(pair)
        yield _batch(n, block=np.full(n, block), size=np.full(n, size), pair=pair, plane=np.full(n, plane),
                     documents=count, bitmap=maps)


def _sums(postings: pa.Table) -> pa.Table:
    """Adds up, for each document of one block, the scores of its links."""
    block, size = postings.column("block")[0].as_py(), postings.column("size")[0].as_py()
    plane = postings.column("plane").to_numpy()
    times = 1 << np.maximum(plane - 1, 0).astype(np.int64)
    common, best = postings.column("common").to_numpy() * times, postings.column("best").to_numpy() * times
    maps = postings.column("bitmap").to_pylist()
    lengths = np.array(list(map(len, maps)))
    listed = lengths < (size + 7) // 8
    places = np.frombuffer(b"".join([m for m, few in zip(maps, listed.tolist(), strict=True) if few]), dtype="<u2")
    sums = []
    for score in (common, best):
        out = np.zeros(size, dtype=np.int64)
        np.add.at(out, places, np.repeat(score[listed], lengths[listed] // 2))
        for i in np.flatnonzero(~listed):
            out += score[i] * np.unpackbits(np.frombuffer(maps[i], dtype=np.uint8), count=size)
        sums.append(out)
    return pa.table({"block": np.full(size, block), "doc": np.arange(size, dtype=np.int32), "count_sum": sums[0], "n_best": sums[1]})


def align_tokenizers(documents: DataFrame, bpe_path: str, piece_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE (a) and a SentencePiece file (b) lie on each document.

    Returns one row for every row: its identifier; ``n_a`` and ``n_b`` tokens; ``n_groups``, the
    stretches between places where tokens of both end; ``n_links``, the overlapping token pairs;
    ``n_best``, the links whose pair of ids is held by most documents among the pairs of its a-id
    (ties count); ``count_sum``, the number of documents that hold its pair, added over all links;
    and ``groups_sha256`` over groups written as "a1,a2|b1;a3|b2,b3". Null and empty texts, and texts
    that either tokenizer does not keep byte for byte, have no tokens: zeros and an empty string.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, block = _tokenizers(bpe_path, piece_path), TaskContext.get().partitionId() << 32
        ids, texts, chars = [], [], 0
        for batch in batches:
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids.append(i)
                texts.append(text or "")
                chars += len(texts[-1])
                if chars >= BLOCK_CHARS or len(texts) == BLOCK_TEXTS:
                    yield from _align_block(both, block, ids, texts)
                    ids, texts, chars, block = [], [], 0, block + 1
        if texts:
            yield from _align_block(both, block, ids, texts)

    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    described = materialise(texts.mapInArrow(run, _DESCRIBED), "alignments")
    postings = described.where("pair is not null").select("block", "size", "pair", "plane", "documents", "bitmap")
    counts = materialise(postings.where("plane = 0").groupBy("pair").agg(F.sum("documents").alias("common")), "pair-counts")
    token = F.shiftright("pair", _ID_BITS)
    # One row for each id of the vocabulary, whatever the size of the corpus.
    highest = counts.groupBy(token.alias("token")).agg(F.max("common").alias("highest"))
    scores = counts.join(F.broadcast(highest), token == F.col("token")).select(
        "pair", "common", (F.col("common") == F.col("highest")).cast("bigint").alias("best"))
    sums = (postings.drop("documents").join(scores, "pair").groupBy("block")
            .applyInArrow(_sums, "block bigint, doc int, count_sum bigint, n_best bigint"))
    rows = described.where("pair is null").select("block", "doc", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    zero = F.lit(0).cast("bigint")
    return rows.join(sums, ["block", "doc"], "left").select(
        F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
