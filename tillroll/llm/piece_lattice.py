"""SentencePiece encoding by the best path through a lattice, and decoding.

Every distinct word is a small graph: its substrings are joined to the piece table, and each match is
an edge from its first to its last character. A fold over the edges, by rising start, keeps the best
path to each position (Viterbi). A character without a piece is an edge of byte pieces, so each text
has a path.

Tasks take their documents in blocks. A block's distinct words are encoded together, as columns of
edges, and its documents then take their words' ids. A word costs less to encode than to send to
another task, so nothing is shuffled or written on the way, and a task remembers the words it met first.

A word is a run of spaces with the other characters up to the next space; no piece of such a
vocabulary reaches over a word's end. ASCII characters that no longer piece holds, such as line
feeds and often digits, stand alone. The result is the segmentation with the highest sum of piece scores. That is what
the library returns for a unigram file. For a BPE file, whose scores are ranks of merges, it is a
valid encoding too, but not always the one that merging gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from tillroll.llm.words import blocks

SPACE = "▁"
#: What an edge of byte pieces costs beyond the lowest score of a piece.
UNKNOWN_COST = 10.0
#: Words that a task remembers, and the bytes of the longest one.
FREQUENT, FREQUENT_BYTES = 1 << 17, 128
#: Texts are encoded in blocks of about this many bytes; one longer text is a block of its own.
BLOCK_BYTES = 1 << 22
#: Bytes of a character by its first byte; 0 for a byte within a character.
_WIDTH = np.repeat(np.array([1, 0, 2, 3, 4], dtype=np.int32), [128, 64, 32, 16, 16])


def read_pieces(model_file: str) -> tuple[list[tuple[str, int, float]], list[int]]:
    """(piece, id, score) of the ordinary pieces, and the ids of the 256 byte pieces."""
    model = SentencePieceProcessor(model_file=model_file)
    ordinary = [(model.id_to_piece(i), i, float(model.get_score(i))) for i in range(model.get_piece_size())
                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return ordinary, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]


class PieceTable:
    """The pieces, keyed by their beginnings, so that all places of many words are joined to them at once.

    Beginnings are numbered from 1, those that a longer piece goes on from first. ``links`` holds
    (beginning, next byte, longer beginning); ``ids`` is -1 for a beginning that is no piece.
    """

    def __init__(self, pieces: list[tuple[str, int, float]], byte_ids: list[int]) -> None:
        spelt = [piece.replace(SPACE, " ").encode() for piece, _, _ in pieces]
        inner = dict.fromkeys(p[:n] for p in spelt for n in range(1, len(p)))
        numbers = {p: i for i, p in enumerate([b"", *inner, *(p for p in spelt if p not in inner)])}
        self.inner = len(inner) + 1
        self.links = np.array([(numbers[p[:-1]], p[-1], i) for p, i in numbers.items() if p], dtype=np.int32).T
        places = [numbers[p] for p in spelt]
        self.ids, self.scores = np.full(len(numbers), -1, dtype=np.int32), np.zeros(len(numbers))
        self.ids[places], self.scores[places] = [i for _, i, _ in pieces], [s for _, _, s in pieces]
        self.scores[0] = min(s for _, _, s in pieces) - UNKNOWN_COST
        self.byte_ids = np.array(byte_ids, dtype=np.int32)
        joined = {c for piece, _, _ in pieces if len(piece) > 1 for c in piece}
        self.alone = np.array([b < 128 and b != ord(" ") and chr(b) not in joined for b in range(256)])


class Encoder:
    """Encodes blocks of texts, and remembers up to ``frequent`` words from block to block."""

    def __init__(self, table: PieceTable, frequent: int) -> None:
        self.table, self.frequent = table, frequent
        self.longer = np.zeros((table.inner, 256), dtype=np.int32)
        before, byte, after = table.links
        self.longer[before, byte] = after
        self.words, self.ids = pa.array([], pa.large_binary()), _lists([0], [])

    def _edges(self, data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first byte, last byte, beginning) of all pieces in words; ``room`` counts bytes to the word's end.

        A character that is no piece is an edge too, of the empty beginning.
        """
        width = _WIDTH[data]
        bare = width > 0
        first, found, length = np.flatnonzero(bare).astype(np.int32), [], 0
        piece = np.zeros(len(first), dtype=np.int32)
        while len(first):
            piece = self.longer[piece, data[first + length]]
            length += 1
            edge = np.flatnonzero(self.table.ids[piece] >= 0)
            start = first[edge]
            found.append((start, start + (length - 1), piece[edge]))
            bare[start[width[start] == length]] = False
            further = np.flatnonzero((piece > 0) & (piece < self.table.inner) & (room[first] > length))
            first, piece = first[further], piece[further]
        start = np.flatnonzero(bare).astype(np.int32)
        found.append((start, start + (width[start] - 1), np.zeros(len(start), dtype=np.int32)))
        first, last, piece = map(np.concatenate, zip(*found, strict=True))
        return first, last, piece

    def _best_paths(self, data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, which begin at ``begins``, and where each word's ids begin (one entry more)."""
        sizes = np.diff(begins, append=len(data))
        place = np.arange(len(data), dtype=np.int32)
        within = place - np.repeat(begins, sizes)
        first, last, piece = self._edges(data, np.repeat(sizes, sizes) - within)
        within = within[first]
        order = np.argsort(within.astype(np.min_scalar_type(within.max())), kind="stable")
        first, last, piece = first[order], last[order], piece[order]
        score = self.table.scores[piece]
        # By the last byte of a path: its score, and its last edge.
        best, taken = np.full(len(data), -np.inf), np.zeros(len(data), dtype=np.int32)
        for a, b in pairwise([0, *np.cumsum(np.bincount(within)).tolist()]):
            # No two of these edges end at the same byte: those of one word differ in length.
            end, new = last[a:b], score[a:b] + (best[first[a:b] - 1] if a else 0.0)
            better = np.flatnonzero(new > best[end])
            end = end[better]
            best[end], taken[end] = new[better], a + better
        on_path, inside = np.zeros(len(data), dtype=bool), np.ones(len(data), dtype=bool)
        inside[begins] = False
        end = begins + sizes - 1
        while len(end):
            on_path[end] = True
            start = first[taken[end]]
            end = start[inside[start]] - 1
        ends = np.flatnonzero(on_path)
        path = taken[ends]
        # A character without a piece becomes the pieces of its bytes.
        counts = np.where(piece[path] > 0, 1, ends - first[path] + 1)
        bounds = np.append(0, np.cumsum(counts))
        ids = np.repeat(self.table.ids[piece[path]], counts)
        unknown = np.flatnonzero(ids < 0)
        byte = np.repeat(first[path] - bounds[:-1], counts)[unknown] + unknown
        ids[unknown] = self.table.byte_ids[data[byte]]
        return ids, bounds[np.append(np.searchsorted(ends, begins), len(ends))]

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeListArray:
        """The ids of distinct words."""
        places = pc.index_in(words, value_set=self.words)
        new = words.filter(places.is_null())
        if not len(new):
            return self.ids.take(places)
        _, ends, data = new.buffers()
        ends = np.frombuffer(ends, np.int64, len(new) + 1)
        ids = _lists(*self._best_paths(np.frombuffer(data, np.uint8, ends[-1]), ends[:-1])[::-1])
        places = places.fill_null(-1).to_numpy().copy()
        places[places < 0] = len(self.ids) + np.arange(len(new))
        out = pa.concat_arrays([self.ids, ids]).take(pa.array(places))
        kept = pa.array(np.flatnonzero(np.diff(ends) <= FREQUENT_BYTES)[:self.frequent - len(self.words)])
        self.words = pa.concat_arrays([self.words, new.take(kept)])
        self.ids = pa.concat_arrays([self.ids, ids.take(kept)])
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> pa.LargeListArray:
        """The ids of each of the texts that ``offsets`` bound, with spaces for the marks of spaces."""
        if not len(data):
            return _lists(offsets, [])
        space, alone = data == ord(" "), self.table.alone[data]
        begin = space | alone
        begin[1:] &= alone[1:] | ~space[:-1]
        begin[1:] |= alone[:-1]
        begin[offsets[:-1][np.diff(offsets) > 0]] = True
        places = np.append(np.flatnonzero(begin), len(data))
        words = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
        words = words.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return _lists(np.asarray(ids.offsets)[np.searchsorted(places, offsets)], ids.flatten())


def _lists(ends: np.ndarray | list[int], values: np.ndarray | pa.Array | list[int]) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(values, pa.int32()))


def encode_documents(documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text",
                     frequent: int = FREQUENT) -> DataFrame:
    """Returns the identifier and ``ids`` of every row; null and empty texts have no ids."""
    table = PieceTable(*read_pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(table, frequent)
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(1), BLOCK_BYTES):
                ids = encoder.encode(data, offsets).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], ids], names=[id_column, "ids"])

    text = F.col(text_column)
    # The library puts a space first.
    marked = F.when(text != "", F.concat(F.lit(" "), F.replace(text, F.lit(SPACE), F.lit(" "))))
    schema = T.StructType([T.StructField(id_column, documents.schema[id_column].dataType),
                           T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return documents.select(id_column, marked.alias("marked")).mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, model_file: str, id_column: str = "doc_id") -> DataFrame:
    """The identifier and text of rows with ``ids``; null and empty ids give an empty text."""
    ordinary, byte_ids = read_pieces(model_file)
    pieces = encoded.sparkSession.createDataFrame(ordinary, "piece string, id int, score double")
    codes = encoded.sparkSession.createDataFrame([(i, f"{b:02X}") for b, i in enumerate(byte_ids)], "id int, code string")
    table = F.broadcast(pieces.select("id", F.hex(F.encode(F.replace("piece", F.lit(SPACE), F.lit(" ")), "utf-8"))
                                      .alias("code")).union(codes))
    rows = (encoded.select(F.monotonically_increasing_id().alias("tag"), id_column, "ids")
            .select("tag", id_column, F.posexplode_outer("ids").alias("place", "id")))
    code = F.array_join("parts.code", "")
    return (rows.join(table, "id", "left").groupBy("tag", id_column)
            .agg(F.array_sort(F.collect_list(F.struct("place", "code"))).alias("parts"))
            .select(id_column, F.substring(F.decode(F.unhex(code), "utf-8"), 2, 2**31 - 1).alias("text")))
