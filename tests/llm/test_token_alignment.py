"""Token alignment, compared with a walk over each text's tokens."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np

from tillroll.llm.token_alignment import TwoTokenizers, align_tokenizers, bitmaps

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

# Made-up texts: white space of all kinds, names of special tokens, and characters outside both vocabularies.
TEXTS = [None, "", " ", "a  b   c \n  d\t e", "x▁y z", "<|endoftext|> <s> <0x41> é 日本語 😀", "a\x00b \x1c c", "a " * 3000,
         "   lead", "\n", "tab\there\r\n ok  nb   w   x", "it's  'll x's", "word\n\n  indented\n    more   ",
         "The same words again, and again.", "The same words again, and again."]


def walk(both: TwoTokenizers, text: str | None) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    found = both.encode(text) if text else None
    if found is None:
        return 0, 0, [], []
    a, b = found
    at_a = [i for i, token in enumerate(a) for _ in both.bytes_a[token]]
    at_b = [i for i, token in enumerate(b) for _ in both.bytes_b[token]]
    links = sorted(set(zip(at_a, at_b, strict=True)))
    groups, group_a, group_b = [], [], []
    for n, (i, k) in enumerate(zip(at_a, at_b, strict=True)):
        group_a += [a[i]] if n == 0 or at_a[n - 1] != i else []
        group_b += [b[k]] if n == 0 or at_b[n - 1] != k else []
        if n + 1 == len(at_a) or (at_a[n + 1] != i and at_b[n + 1] != k):
            groups.append(",".join(map(str, group_a)) + "|" + ",".join(map(str, group_b)))
            group_a, group_b = [], []
    return len(a), len(b), groups, [(a[i], b[k]) for i, k in links]


def test_alignment_equals_a_walk_over_the_tokens(spark):
    both = TwoTokenizers(*FILES)
    walked = [walk(both, text) for text in TEXTS]
    held = Counter(pair for *_, links in walked for pair in set(links))
    highest = {}
    for (a, _), n in held.items():
        highest[a] = max(highest.get(a, 0), n)
    expected = [(i % 9, n_a, n_b, len(groups), len(links), sum(held[p] == highest[p[0]] for p in links),
                 sum(held[p] for p in links), sha256(";".join(groups).encode()).hexdigest() if groups else "")
                for i, (n_a, n_b, groups, links) in enumerate(walked)]
    table = spark.createDataFrame([(i % 9, text, 1) for i, text in enumerate(TEXTS)], "doc_id bigint, text string, pair int")
    for partitions in (1, 4):
        got = align_tokenizers(table.repartition(partitions), *FILES).collect()
        assert Counter(map(tuple, got)) == Counter(expected)
    assert align_tokenizers(table.limit(0), *FILES).collect() == []


def test_short_bitmaps_list_their_places():
    listed, dense = bitmaps(np.array([3, 70, *range(0, 80, 2)]), np.array([2, 42]), 80)
    assert np.frombuffer(listed, dtype="<u2").tolist() == [3, 70]
    assert np.flatnonzero(np.unpackbits(np.frombuffer(dense, dtype=np.uint8))).tolist() == list(range(0, 80, 2))
