"""Periodic runs of words, compared with checking every period at every place."""

from __future__ import annotations

import random
from hashlib import sha256

from tillroll.llm.periodic_runs import describe_runs, periodic_runs


def every_run(words: list[bytes]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            smaller = any(stretch[d:] == stretch[:-d] for d in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def test_runs_equal_those_of_a_direct_search():
    rng, texts = random.Random(5), []
    for _ in range(4000):
        letters = rng.choice([b"ab", b"abc", b"abcdefgh"])
        words = [bytes([rng.choice(letters)]) for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(3)):
            repeated = [bytes([rng.choice(letters)]) for _ in range(rng.randrange(1, 6))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (repeated * 9)[:rng.randrange(1, 9 * len(repeated))]
        texts.append(words)
    expected = [every_run(words) for words in texts]
    assert sum(map(len, expected)) > 2000
    assert periodic_runs(texts) == expected


def test_a_run_inside_a_longer_period():
    words = [b"%d" % (i % 3000 * 7 % 101) for i in range(12_000)]
    runs = periodic_runs([words])[0]
    assert (0, 12_000, 3000) in runs
    assert (3000, 3000, 101) in runs


def test_documents_with_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, " \t", "x"), (3, "a b " * 4, "x"), (3, "go " * 6 + "on", "x"),
            (4, "  " * 5, "x")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, length string")
    got = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.runs_sha256, r.collapsed_sha256)
           for r in describe_runs(table).collect()}

    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    empty = (0, None, None, None, None, digest(""), digest(""))
    assert got == {
        (1, *empty), (2, *empty), (None, *empty), (3, 1, 0, 8, 2, 4000, digest("0,8,2\n"), digest("a b")),
        (3, 1, 0, 6, 1, 6000, digest("0,6,1\n"), digest("go on")),
        (4, 0, None, None, None, None, digest(""), digest(" ".join([" "] * 5)))}
    assert describe_runs(table.limit(0)).collect() == []
