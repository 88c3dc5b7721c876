"""Operators over small tables of made-up texts, compared with plain Python statements of the rules."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict
from urllib.parse import urlsplit

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import (
    byte_bpe,
    exact_duplicates,
    hidden_markov,
    near_duplicates,
    packing,
    piece_lattice,
    token_blocks,
    toxicity,
)
from tillroll.session import checkpoint_dir

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i}" for i in range(3000))
# Made up for the test: null, empty, copies, odd white space, control strings and a repeated row.
TEXTS = [(1, "One two three four five six."), (2, "one  TWO three\nfour five six."), (3, None), (4, ""), (5, " \t "),
         (6, LONG), (7, LONG + " end"), (8, "Üben—ñandú 'tis 12's   \n\n x"), (9, "two  <|endoftext|> ### </turn>"),
         (10, "One two three four five six."), (10, "One two three four five six."), (11, "single")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "other") for i, t in TEXTS], "doc_id bigint, text string, score string")


def test_exact_duplicates(documents):
    want = defaultdict(list)
    for i, t in TEXTS:
        want[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    rows = exact_duplicates.exact_duplicate_groups(documents).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == sorted(
        (i, min(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in want.items() for i in ids)
    assert sum(r.kept for r in rows) == len(want)
    kept = exact_duplicates.drop_exact_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(ids) for ids in want.values())


def test_near_duplicates(documents):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i:i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())

    rows = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(documents, shingle_words=2).collect()}
    assert {i: r.n_shingles for i, r in rows.items()} == {i: len(shingles(t)) for i, t in TEXTS}
    assert {i: r.component_id for i, r in rows.items()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9,
                                                            10: 1, 11: 11}


@pytest.mark.parametrize("seed", [1, 2])
def test_no_link_of_a_large_family_is_lost(spark, seed):
    # Made-up texts that all resemble one another, most of them just below the limit.
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    texts = {}
    for i in range(300):
        words = list(base)
        for at in rng.sample(range(400), 13):
            words[at] = f"x{rng.randrange(10**6)}"
        texts[i] = words
    sets = {i: {tuple(w[j:j + 2]) for j in range(len(w) - 1)} for i, w in texts.items()}
    into = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and into[a] != into[b]:
                low, high = sorted((into[a], into[b]))
                into = {i: low if c == high else c for i, c in into.items()}
    assert 1 < len(set(into.values())) < 300
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id bigint, text string")
    rows = near_duplicates.near_duplicate_classes(table, shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in rows} == into


def test_a_crowded_family_gives_no_row_for_each_pair(spark, monkeypatch):
    # Made-up texts that all resemble one another, most of them just below the limit.
    rng = random.Random(3)
    base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    texts = []
    for i in range(400):
        words = list(base)
        for at in rng.sample(range(400), 13):
            words[at] = f"x{rng.randrange(10**6)}"
        texts.append((i, " ".join(words)))
    table = spark.createDataFrame(texts, "doc_id bigint, text string")
    sizes, write = [], near_duplicates.materialise

    def counted(df, purpose):
        written = write(df, purpose)
        sizes.append(written.count())
        return written

    monkeypatch.setattr(near_duplicates, "materialise", counted)
    whole = near_duplicates.near_duplicate_classes(table, shingle_words=2).collect()
    assert max(sizes) <= len(texts) * near_duplicates.BANDS
    monkeypatch.setattr(near_duplicates, "SIDE_ROWS", 150)  # buckets are cut into rectangles
    assert sorted(near_duplicates.near_duplicate_classes(table, shingle_words=2).collect()) == sorted(whole)


def test_exact_copies_go_whatever_the_columns_are_called(spark):
    rows = [(1, "a b", 1, 2), (2, "a  b", 1, 2), (3, "c", 1, 2), (3, "c", 1, 2), (3, "d", 1, 2), (None, "e", 1, 2)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, _id int, rows int")
    kept = exact_duplicates.drop_exact_duplicates(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "e"), (1, "a b"), (3, "c"), (3, "d")]


def test_byte_bpe_equals_the_library():
    texts = [t for _, t in TEXTS] + ["a \n b", "  lead", "trail  ", " ", "\n", "a  b", "x" * 500]
    library = Tokenizer.from_file(BPE)
    encoder = byte_bpe.ByteBpe(BPE)
    for _ in range(2):  # the second time from memory
        got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)]
        assert got == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_many_new_words_are_encoded_like_by_the_library():
    # Made-up words, more than one text or one call for the library holds, some with odd white space.
    words = [f"wörd{i * 7919}" + ("  " if i % 5000 == 17 else "\n" if i % 700 == 3 else "") for i in range(12_000)]
    library = Tokenizer.from_file(BPE)
    for text in (" ".join(words), " ".join(words[18:4000])):
        [ids] = byte_bpe.ByteBpe(BPE).encode([text])
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_blocks_round_trip(spark, documents, scratch):
    token_blocks.write_token_blocks(documents, f"{scratch}/blocks", BPE)
    rows = token_blocks.read_token_blocks(spark, f"{scratch}/blocks").collect()
    start = 0
    for row, (i, t) in zip(sorted(rows, key=lambda r: (r.doc_id, r.start)), sorted(TEXTS, key=lambda x: x[0]), strict=True):
        ids = np.frombuffer(byte_bpe.byte_bpe(BPE).encode([t])[0] + bytes(4), "<u4")
        assert tuple(row) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_blocks_decode_from_checkpoints_and_reject_damage(monkeypatch):
    monkeypatch.setattr(token_blocks, "CHECKPOINT_STEPS", 16)
    ids = np.random.default_rng(1).zipf(1.3, 300_000).clip(0, 999)
    coder = token_blocks.Coder(token_blocks.scaled_frequencies(np.bincount(ids, minlength=1000)))
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    assert (coder.decode(block, checkpoint=2) == ids[2 * 16 * token_blocks.LANES:]).all()
    with pytest.raises(ValueError, match="damaged"):
        coder.decode(block[:-1] + bytes([block[-1] ^ 1]))


def test_packing_keeps_every_id_once(documents):
    rows = packing.pack_documents(documents.dropDuplicates(["doc_id"]), BPE, 64).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        texts[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in dict(TEXTS).items():
        ids = np.frombuffer(byte_bpe.byte_bpe(BPE).encode([t])[0] + bytes(4), "<u4").tolist()
        assert [x for _, part in sorted(texts[i]) for x in part] == ids
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts[:-1])]).tolist()
        assert sum(n for _, n in parts) <= 64


def test_cheapest_windows():
    assert packing.choose_ends([0, 5, 9, 12], [0, 0, 0, 0], 10) in ([5, 12], [9, 12])
    assert packing.choose_ends([0, 8, 10, 18], [0, 0, 50, 0], 10) == [8, 18]


def test_sentence_pieces_round_trip(documents):
    table = documents.where("doc_id <> 6 and doc_id <> 7").dropDuplicates(["doc_id"])
    encoded = piece_lattice.encode_documents(table, PIECES)
    texts = {r.doc_id: r.text for r in piece_lattice.decode_documents(encoded, PIECES).collect()}
    assert texts == {i: t or "" for i, t in TEXTS if i not in (6, 7)}


def test_sentence_pieces_do_not_depend_on_held_words(documents):
    """Words get the same ids whether or not tasks remember them."""
    def encoded(frequent):
        return sorted((r.doc_id, r.ids) for r in piece_lattice.encode_documents(documents, PIECES, frequent=frequent).collect())

    assert encoded(0) == encoded(5) == encoded(100_000)


def test_sentence_pieces_take_the_best_path(spark):
    """The ids are those of a plain search over each text, without disk for texts or words on the way."""
    pieces, byte_ids = piece_lattice.read_pieces(PIECES)
    table = {p: (s, [i]) for p, i, s in pieces}
    worst = min(s for _, _, s in pieces) - piece_lattice.UNKNOWN_COST

    def best_path(text):
        marked = "▁" + text.replace(" ", "▁")
        best = [(0.0, [])]
        for end in range(1, len(marked) + 1):
            paths = []
            for start in range(max(end - 16, 0), end):
                found = table.get(marked[start:end])
                if found is None and end - start == 1:
                    found = worst, [byte_ids[b] for b in marked[start].encode()]
                if found:
                    paths.append((best[start][0] + found[0], best[start][1] + found[1]))
            best.append(max(paths, key=lambda p: p[0]))
        return best[-1][1]

    # Made up for the test: scripts without spaces, characters without a piece, marks of spaces, many spaces.
    texts = ["Straßenbahn reordering  unbelievable\n\n12,345", "東京都に住んでいます。" * 3, "a▁b ▁ c", "   ", "\x00\x7f\t🦜🦜 ꙮ x🦜y",
             "internationalization" * 40, "été ñandú\r\n", "x"]
    documents = spark.createDataFrame([*enumerate(texts), (98, None), (99, "")], "doc_id bigint, text string")
    folder = urlsplit(checkpoint_dir(spark)).path
    written = os.listdir(folder)
    encoded = piece_lattice.encode_documents(documents, PIECES)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: best_path(t) for i, t in enumerate(texts)} | {98: [], 99: []}
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
    assert os.listdir(folder) == written


def test_language_model_prefers_its_own_language(spark, documents):
    rows = hidden_markov.score_texts(documents, documents, passes=2).collect()
    assert len(rows) == len(TEXTS) and all(r.n_known == r.n_tokens and r.score < 0 for r in rows)
    other = spark.createDataFrame([(1, "one two three"), (2, "eno owt eerht")], "doc_id bigint, text string")
    known, unknown = hidden_markov.score_texts(other, documents, passes=2).orderBy("doc_id").collect()
    assert (known.n_known, unknown.n_known) == (4, 1) and known.score > unknown.score
    assert hidden_markov.score_texts(other, documents.limit(0), passes=1).count() == 2


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(3)
    model = hidden_markov.Model(np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]), rng.random((hidden_markov.CLASSES, 2)))
    tokens = [5, 9, 5, 2]
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        p = model.start[path[0]] * model.emit[tokens[0], path[0]]
        for t in range(1, 4):
            p *= model.move[path[t - 1], path[t]] * model.emit[tokens[t], path[t]]
        total += p
    got = model.log_likelihood([np.array(tokens, "<u2").tobytes(), np.array([1], "<u2").tobytes()])
    assert got[0] == pytest.approx(np.log(total))
    assert model.expected_counts([np.array(tokens, "<u2").tobytes()])[:hidden_markov.CLASSES].sum() == pytest.approx(4, rel=1e-4)


def test_toxicity_learns_an_insult(spark, documents):
    labelled = spark.createDataFrame(  # made-up texts; "blork" stands for an insult
        [(f"the word {i} is {'blork' if i % 3 == 0 else 'kind'}", int(i % 3 == 0)) for i in range(200)], "text string, toxic int")
    texts = spark.createDataFrame([(1, "You BLORK, go"), (2, "You are kind"), (3, None)], "doc_id bigint, text string")
    assert [r.predicted for r in toxicity.toxicity_scores(texts, labelled).orderBy("doc_id").collect()] == [1, 0, 0]
    assert toxicity.toxicity_scores(documents, labelled.limit(0)).where("score <> 0").isEmpty()


def test_empty_tables(documents):
    none = documents.limit(0)
    assert exact_duplicates.exact_duplicate_groups(none).isEmpty()
    assert near_duplicates.near_duplicate_classes(none).isEmpty()
    assert packing.pack_documents(none, BPE).isEmpty()
    assert piece_lattice.encode_documents(none, PIECES).isEmpty()
