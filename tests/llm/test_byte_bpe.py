"""Token ids from remembered pieces, compared with the library's own."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tillroll.llm.byte_bpe import ByteBpe, cut_at_spaces


@pytest.mark.parametrize(("text", "pieces"), [
    ("one two", ["one", "two"]),
    ("one  two ", ["one ", "two "]),
    (" one \n two", ["", "one \n", "two"]),
    ("one \u00a0two", ["one \u00a0two"]),
    ("", [""]),
])
def test_pieces_begin_after_a_space_before_a_character(text, pieces):
    assert cut_at_spaces(text) == pieces


def test_ids_equal_the_library_whatever_the_white_space():
    bpe = ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["plain words here", " first", "last ", "two  spaces", "a \n b\t c", "a \u00a0b", "", "plain words here"]
    for text, ids in zip(texts, bpe.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == bpe.tokenizer.encode(text, add_special_tokens=False).ids


def test_ids_equal_the_library_wherever_texts_are_cut():
    bpe = ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(4)
    parts = ["a", "B", "é", "×", "ß", "中", "е", "1", "½", "'s", "'", "_", ")", ".", ",", "...", "!", " ", " ", " ", "  ", "\n",
             "\t", "\r", "\x85", "\x1c", "\u00a0", "\u2003", "\u3000", "\0", "<|endoftext|>"]
    texts = [None, *("".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000))]
    for text, ids in zip(texts, bpe.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == bpe.tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)
    assert bpe.encode([]) == []


def test_a_word_is_encoded_once_whatever_follows_it():
    bpe = ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    bpe.encode(["a new word"])
    before = set(bpe.known)
    bpe.encode(["a word, new word.\na new! word"])
    assert set(bpe.known) - before == {b",", b".", b"\na", b"!"}
