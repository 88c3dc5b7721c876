"""Token ids of many texts with a byte-level BPE file of the ``tokenizers`` library.

In this kind of tokenizer a new token always begins at a space before a character that is no white
space, at punctuation after a letter or digit, and at a line feed after a character that is no white
space, whatever surrounds them. So texts are cut there, and each distinct piece is encoded once and
remembered by the worker process, up to a fixed number of pieces. Where a byte does not tell what kind
of character it belongs to, the text is left whole, which gives the same ids.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Pieces a worker remembers, and the bytes of the longest one: some 200 MB at most.
REMEMBERED, LONGEST = 1_000_000, 64
#: Pieces in one text for the library, and in one call.
_JOINED, _TOGETHER = 100, 10_000
_CUT = re.compile(r" (?=\S)")


def cut_at_spaces(text: str) -> list[str]:
    """The pieces between spaces that a character other than white space follows."""
    return _CUT.split(text)


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    for first, last in ranges:
        out[first:last + 1] = True
    return out


_LETTER = _bytes((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))  # or digit
_VISIBLE = _bytes((0x21, 0x7E))
_MARK = np.isin(np.arange(256), list(b"!,.:;?"))
#: The two bytes of U+00C0 to U+027F, which are letters but for the signs of multiplication and division.
_LATIN, _SECOND = _bytes((0xC3, 0xC9)), _bytes((0x80, 0x96), (0x98, 0xB6), (0xB8, 0xBF))
#: First bytes that no white space has.
_NO_SPACE = _VISIBLE | _bytes((0xC3, 0xE0), (0xE4, 0xF4))


def piece_begins(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each byte of the texts that ``offsets`` bound."""
    begins = np.zeros(len(data) + 1, dtype=bool)
    if len(data):
        before, here = data[:-1], data[1:]
        letter = _LETTER[before]
        letter[1:] |= _LATIN[before[:-1]] & _SECOND[before[1:]]
        begins[1:-1] = letter & _MARK[here] | (letter | _VISIBLE[before]) & (here == 0x0A)
        follows = np.append(_NO_SPACE[here], False)
        follows[offsets[1:] - 1] = False  # the next text does not count
        begins[:-1] |= follows & (data == 0x20)
    begins[offsets] = True
    return begins[:-1]


class ByteBpe:
    """Encodes texts exactly as the library does by default, without adding special tokens.

    The string of a special token inside a text thus becomes that token.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        vocabulary = self.tokenizer.get_vocab()
        self.pieces = [""] * (max(vocabulary.values()) + 1)
        for piece, i in vocabulary.items():
            self.pieces[i] = piece
        self.bytes_of = np.array([len(p) for p in self.pieces])  # one character for each byte
        self.known: dict[bytes, bytes] = {}

    def _encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Ids of pieces; many that begin with a space are encoded as one text and cut by their bytes."""
        out = {}
        # The fast call leaves out the tokens' places in the text, which nothing here needs.
        encode = self.tokenizer.encode_batch_fast
        alone = [p for p in pieces if p[:1] != b" "]
        for piece, e in zip(alone, encode([p.decode() for p in alone], add_special_tokens=False), strict=True):
            out[piece] = np.array(e.ids, dtype="<u4").tobytes()
        spaced = [p for p in pieces if p[:1] == b" "]
        for at in range(0, len(spaced), _TOGETHER):
            some = spaced[at:at + _TOGETHER]
            joined = [b"".join(some[i:i + _JOINED]).decode() for i in range(0, len(some), _JOINED)]
            encoded = encode(joined, add_special_tokens=False)
            ids = np.array(list(chain.from_iterable(e.ids for e in encoded)), dtype="<u4")
            cuts = np.searchsorted(np.cumsum(self.bytes_of[ids]), np.cumsum(list(map(len, some)))) + 1
            data = ids.tobytes()
            out.update(zip(some, [data[a:b] for a, b in pairwise([0, *(4 * cuts).tolist()])], strict=True))
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        if not texts:
            return []
        raw = [(t or "").encode() for t in texts]
        offsets, data = np.cumsum([0, *map(len, raw)]), b"".join(raw)
        begins = piece_begins(np.frombuffer(data, dtype=np.uint8), offsets)
        for i, text in enumerate(texts):
            # A special token ends the text before it, which changes how white space there is split.
            if text and self.special.search(text):
                begins[offsets[i] + 1:offsets[i + 1]] = False
        places = np.append(np.flatnonzero(begins), len(data))
        cut = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
        cut = cut.dictionary_encode()
        _, ends, distinct = cut.dictionary.buffers()
        ends, distinct = np.frombuffer(ends, np.int64, len(cut.dictionary) + 1).tolist(), (distinct or pa.py_buffer(b"")).to_pybytes()
        pieces = [distinct[a:b] for a, b in pairwise(ends)]
        ids = list(map(self.known.get, pieces))
        missing = [i for i, v in enumerate(ids) if v is None]
        if missing:
            new = self._encode_pieces([pieces[i] for i in missing])
            for i in missing:
                ids[i] = new[pieces[i]]
            room = REMEMBERED - len(self.known)
            if room > 0:
                self.known.update([x for x in new.items() if len(x[0]) <= LONGEST][:room])
        _, ends, encoded = pa.array(ids, pa.large_binary()).take(cut.indices).buffers()
        ends, encoded = np.frombuffer(ends, np.int64), (encoded or pa.py_buffer(b"")).to_pybytes()
        return [encoded[a:b] for a, b in pairwise(ends[np.searchsorted(places, offsets)].tolist())]


@lru_cache(maxsize=1)
def byte_bpe(path: str) -> ByteBpe:
    """The encoder of a tokenizer file, kept by the worker process."""
    # A task has one core; the library's own threads would compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ByteBpe(path)
