"""Removal of repeated passages, compared with looking every window of 50 bytes up in a table."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa

from tillroll.llm import repeated_passages
from tillroll.llm.repeated_passages import WINDOW, RunLengthIndex, remove_repeated_passages


def windows(text: bytes) -> list[bytes]:
    return [text[i:i + WINDOW] for i in range(len(text) - WINDOW + 1)]


def removed(rows: list[tuple[int | None, str | None]]) -> Counter:
    last, first = 1 << 62, {}
    texts = [(i, last if i is None else i, (t or "").encode()) for i, t in rows]
    for _, order, text in texts:
        for w in windows(text):
            first[w] = min(first.get(w, last), order)
    out = []
    for i, order, text in texts:
        gone = [False] * len(text)
        for at, w in enumerate(windows(text)):
            if first[w] < order:
                gone[at:at + WINDOW] = [True] * WINDOW
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        out.append((i, len(text), sum(gone), spans, sha256(kept).hexdigest()))
    return Counter(out)


def test_the_index_names_the_smallest_owner_of_every_window():
    rng = random.Random(3)
    for _ in range(60):
        base = bytes(rng.choice(b"ab\0") for _ in range(300))
        starts = [rng.randrange(200) for _ in range(rng.randrange(1, 30))]
        texts = list({base[a:a + WINDOW + rng.randrange(40)] for a in starts})
        owners = np.array([rng.randrange(9) for _ in texts])
        index = RunLengthIndex(texts, owners)
        assert len(index.starts) <= len(index.run_of)
        found, _ = index.first_owners()
        assert found.tolist() == [min(o for t, o in zip(texts, owners, strict=True) if w in t)
                                  for text in texts for w in windows(text)]


def made_up_documents(rng: random.Random) -> list[tuple[int | None, str | None]]:
    words = [f"w{i}" for i in range(300)]
    passages = [" ".join(rng.choices(words, k=rng.randrange(8, 40))) for _ in range(20)]
    rows = [(None, None), (3, ""), (4, "short"), (5, "a" * 500), (6, "a" * 400)]
    for _ in range(150):
        parts = [rng.choice(passages)[rng.randrange(5):] if rng.random() < 0.5 else " ".join(rng.choices(words, k=9)) + "é"
                 for _ in range(rng.randrange(6))]
        rows.append((rng.choice([None, *range(100)]), "".join(parts)))
    return rows


def test_documents_lose_what_an_earlier_one_holds(spark):
    rows = made_up_documents(random.Random(8))
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, chunk int")
    got = Counter(map(tuple, remove_repeated_passages(table).collect()))
    assert got == removed(rows)
    assert sum(r[2] > 0 for r in got) > 50
    assert remove_repeated_passages(table.limit(0)).collect() == []
    assert Counter(map(tuple, remove_repeated_passages(table.where("doc_id < 5")).collect())) == removed(
        [(i, t) for i, t in rows if i is not None and i < 5])


def test_a_phrase_amid_many_different_texts(spark):
    phrase = "this phrase of forty bytes is everywhere"
    rows = [(i, f"{i * 7919 % 100003:09d} {phrase} {i // 2 * 104729 % 99991:09d} and more {i // 2}") for i in range(1500)]
    data = "".join(t for _, t in rows).encode()
    offsets = np.cumsum([0, *(len(t.encode()) for _, t in rows)])
    *_, keys = repeated_passages.segments(np.frombuffer(data, dtype=np.uint8), offsets)
    kinds = Counter((np.unique(keys) >> np.uint64(7)).tolist())
    assert max(kinds.values()) >= repeated_passages.COMMON  # so this case takes the way of common anchors
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert Counter(map(tuple, remove_repeated_passages(table).collect())) == removed(rows)


def test_only_repeated_windows_of_a_common_phrase_are_looked_up():
    phrase = b"this phrase of forty bytes is everywhere"
    texts = [b"%09d %s %09d and more" % (i * 7919 % 100003, phrase, i * 104729 % 99991) for i in range(1500)]
    texts += [b"the very same text around " + phrase] * 2
    chunk = repeated_passages.Chunk(repeated_passages.pack(list(range(len(texts))), texts))

    def judged(key, document):
        asked = pa.Table.from_batches(repeated_passages._ask(key, document, 0, 1, 1))
        return repeated_passages._judge_anchors(asked).select(["bucket", "states"]).to_pylist()

    _, _, document, key = repeated_passages.segments(chunk.data, chunk.offsets)
    anchors = judged(key, document)
    start, count, document, _, state = chunk.judged(anchors)
    single, document, key = chunk.common_windows(start, count, document, state)
    common = {chunk.data[i:i + WINDOW].tobytes() for i in single.tolist()}
    _, asked, *_ = chunk.requested(anchors, judged(key, document), 1)
    held = Counter(w for t in texts for w in set(windows(t)))
    assert len(common) > 1500
    assert common.intersection(asked) == {w for w in common if held[w] > 1} != set()


def test_buckets_that_travel_together(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SPREAD", 1)
    rows = made_up_documents(random.Random(9))
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert Counter(map(tuple, remove_repeated_passages(table).collect())) == removed(rows)
