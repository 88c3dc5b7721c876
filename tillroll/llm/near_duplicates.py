"""Near-duplicate documents: MinHash bands propose pairs, full shingle sets confirm them.

Signatures come from one-permutation hashing: every shingle is hashed once, the hash range is cut
into bins, and a bin keeps its smallest hash. An empty bin borrows from the first filled bin in an
order of its own (optimal densification), so equal sets stay equal and bins stay comparable.

Documents with the same shingle set are one class, represented by its smallest identifier. Classes
that share a band meet in a bucket. Each bucket links its smallest member to the others, a star,
instead of emitting all pairs; confirmed links form components. In a bucket that still holds several
components, every member outside the most frequent one is compared with all members of the others.
A task does this for a whole bucket, or a part of a large one, with one matrix product that counts
the shingles each two texts share. It returns which components belong together, not the pairs, so a
crowded bucket gives no more rows than it has members.

With 42 bands of 6 bins, two documents of similarity 0.8 share no band with probability 3e-6.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.scratch import materialise
from tillroll.llm.words import blocks, mix, shingles, word_hashes

BANDS, ROWS = 42, 6
BINS = BANDS * ROWS
#: Texts on one side of a comparison in one task.
SIDE_ROWS = 1024
#: Shingles whose column of the matrix is held at a time.
HELD_SHINGLES = 4096
_rng = np.random.default_rng(77)
#: _ORDER[i, j]: how late bin i turns to bin j when it is empty.
_ORDER = np.argsort(_rng.random((BINS, BINS)), axis=1).astype(np.uint8)
_ROW_FACTORS = _rng.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin for a sorted, non-empty set of hashes."""
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
    filled = bins[first].astype(np.int64)
    out = np.zeros(BINS, dtype=np.uint64)
    out[filled] = hashes[first]
    empty = np.ones(BINS, dtype=bool)
    empty[filled] = False
    empty = np.flatnonzero(empty)
    if len(empty):
        out[empty] = hashes[first][_ORDER[np.ix_(empty, filled)].argmin(axis=1)]
    return out


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, bands = [], [], []
            for _, _, data, offsets in blocks(batch.column("text")):
                for found in shingles(*word_hashes(data, offsets), size):
                    counts.append(len(found))
                    digests.append(blake2b(found.tobytes(), digest_size=16).digest())
                    if len(found):
                        rows = signature(found).reshape(BANDS, ROWS) * _ROW_FACTORS
                        bands.append(mix(rows.sum(axis=1, dtype=np.uint64)).view(np.int64))
                    else:
                        bands.append(np.zeros(0, dtype=np.int64))
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(ends, np.concatenate([*bands, np.zeros(0, np.int64)]))],
                names=["id", "n_shingles", "digest", "bands"])
    return run


def _similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sets, given as sorted hashes, have ``percent`` % of their union in common."""
    both = np.concatenate((left, right))
    both.sort(kind="stable")  # merges the two runs
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(both) - common)


def _confirm(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [(s for _, _, data, offsets in blocks(batch.column(c))
                      for s in shingles(*word_hashes(data, offsets), size))
                     for c in ("text_a", "text_b")]
            keep = [_similar(left, right, percent) for left, right in zip(*sides, strict=True)]
            yield batch.drop_columns(["text_a", "text_b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough, with all columns of ``pairs``."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(left, "a").join(right, "b").select(*pairs.columns, "text_a", "text_b")
            .mapInArrow(_confirm(size, percent), pairs.schema))


def _shared(sets: list[np.ndarray], asking: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """How many hashes each set of ``asking`` has in common with each of ``asked`` (indices of ``sets``)."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hashes = np.concatenate(sets)
    order = np.argsort(hashes, kind="stable")
    row, hashes = row[order], hashes[order]
    fresh = np.concatenate(([True], hashes[1:] != hashes[:-1]))
    often = ~(fresh & np.append(fresh[1:], True))  # a hash of one set only is in no common part
    row, column = row[often], np.cumsum(fresh[often]) - 1
    common = np.zeros((len(asking), len(asked)), dtype=np.float32)  # exact up to 2**24
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, HELD_SHINGLES):
        a, b = np.searchsorted(column, (first, first + HELD_SHINGLES))
        held = np.zeros((len(sets), column[b - 1] - first + 1), dtype=np.float32)
        held[row[a:b], column[a:b] - first] = 1
        common += held[asking] @ held[asked].T
    return common


def _joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the edges (a, b) that are not the smallest of their component, and that smallest one."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = np.split(ends, 2)
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before, low = label.copy(), np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _join_components(size: int, percent: int):
    """Compares the texts of each bucket of a group; returns pairs of components with a link."""
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("band")
        sets = [s for chunk in group.column("text").chunks for _, _, data, offsets in blocks(chunk)
                for s in shingles(*word_hashes(data, offsets), size)]
        band, component, asks, asked = (group.column(c).to_numpy() for c in ("band", "component", "asks", "asked"))
        lengths, found = np.array([len(s) for s in sets]), [np.zeros((2, 0), dtype=np.int64)]
        bounds = np.flatnonzero(np.concatenate(([True], band[1:] != band[:-1], [True])))
        for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            x, y = np.flatnonzero(asks[first:end]), np.flatnonzero(asked[first:end])
            common = _shared(sets[first:end], x, y)
            x, y = x + first, y + first
            linked = (100 + percent) * common.astype(np.int64) >= percent * (lengths[x][:, None] + lengths[y])
            linked &= (component[x][:, None] != component[y]) & (common > 0)
            i, j = np.nonzero(linked)
            if len(i):
                found.append(np.stack(_joined(component[x[i]], component[y[j]])))
        return pa.table(dict(zip("ab", np.concatenate(found, axis=1), strict=True)))
    return run


def _mixed_buckets(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """The members of buckets that hold several components of ``links`` and more pairs than a star.

    Returns band, id, component, ``main`` (the bucket's most frequent component), ``size`` and
    ``others`` (members outside the main component). Of buckets with the same members one is returned.
    """
    members = (buckets.select("band", "id").distinct()
               .join(connected_components(links), F.col("id") == F.col("node"), "left")
               .select("band", "id", F.coalesce("component", "id").alias("component")))
    members = materialise(members, "members")
    mixed = (members.groupBy("band", "component")
             .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("mark"))
             .groupBy("band").agg(F.sum("n").alias("size"), F.max("n").alias("most"), F.bit_xor("mark").alias("mark"),
                                  F.max_by("component", F.struct("n", "component")).alias("main"))
             .where("size > most and size > 2")
             .groupBy("mark", "size").agg(F.min(F.struct("band", "main", (F.col("size") - F.col("most")).alias("others"))).alias("one"))
             .select("one.*", "size"))
    return members.join(mixed, "band")


def _links_in_buckets(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of components that a link between members of one bucket joins.

    Small buckets share a task's group of some ``SIDE_ROWS`` texts. A large one is cut into rectangles
    of that many texts a side: those outside the main component on one side, all on the other.
    """
    groups = max(members.count() // SIDE_ROWS, 1)
    sides = members.select(
        "*", (F.col("component") != F.col("main")).alias("outside"),
        F.ceil(F.col("others") / SIDE_ROWS).alias("rows"), F.ceil(F.col("size") / SIDE_ROWS).alias("columns")).select(
        "*", F.pmod(F.xxhash64("id"), "rows").alias("row"), F.pmod(F.xxhash64("id", F.lit(1)), "columns").alias("column"))
    asking = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("columns") - 1),
                         lambda c: F.struct(F.col("row").alias("row"), c.alias("column")))
    asked = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("rows") - 1),
                        lambda r: F.struct(r.alias("row"), F.col("column").alias("column")))
    placed = sides.withColumn("at", F.explode(F.when(F.col("outside"), F.array_union(asking, asked)).otherwise(asked))).select(
        F.struct(F.pmod("band", F.lit(groups)).alias("bucket"), "at").alias("home"), "band", "id", "component",
        (F.col("outside") & (F.col("at.row") == F.col("row"))).alias("asks"), (F.col("at.column") == F.col("column")).alias("asked"))
    return (placed.join(texts, "id").groupBy("home")
            .applyInArrow(_join_components(size, percent), "a bigint, b bigint"))


def near_duplicate_classes(documents: DataFrame, id_column: str = "doc_id",
                           text_column: str = "text", shingle_words: int = 5,
                           percent: int = 80) -> DataFrame:
    """Groups documents whose sets of word shingles have at least ``percent`` % in common.

    Returns one row per row with an identifier: the identifier, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest identifier reachable over links, itself included) and ``kept``
    (whether it is that one). Texts without words, and null texts, are linked with nothing. Rows
    without an identifier take no part and are not returned. Rows that repeat an identifier are one
    document: whatever is linked with one of them is linked with all. An empty table gives no rows.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"),
                             F.col(text_column).cast("string").alias("text")).where("id is not null")
    described = materialise(texts.mapInArrow(
        _describe(shingle_words),
        "id bigint, n_shingles bigint, digest binary, bands array<bigint>"), "signatures")
    classes = materialise(described.where("n_shingles > 0").groupBy("digest")
                          .agg(F.min("id").alias("rep")), "classes")
    reps = classes.select(F.col("rep").alias("id")).distinct()
    banded = materialise(
        described.join(reps, "id", "left_semi")
        .select("id", F.explode("bands").alias("band")), "bands")

    shared = banded.groupBy("band").agg(F.min("id").alias("centre"), F.max("id").alias("last"))
    buckets = materialise(banded.join(shared.where("centre < last"), "band").drop("last"), "buckets")
    # Only texts that share a bucket are compared; all others are moved once, here.
    texts = materialise(texts.join(buckets.select("id").distinct(), "id", "left_semi"), "shared-texts")
    tested = materialise(buckets.where("id > centre").select(F.col("centre").alias("a"), F.col("id").alias("b"))
                         .distinct(), "pairs")
    links = materialise(_linked(tested, texts, shingle_words, percent), "links")
    members = materialise(_mixed_buckets(buckets, links), "mixed-buckets")
    links = links.union(materialise(_links_in_buckets(members, texts, shingle_words, percent), "links"))

    # Rows of one class, or of one identifier, belong together without a comparison.
    labelled = described.join(classes, "digest", "left")
    same = labelled.where("id <> rep").select(F.col("rep").alias("a"), F.col("id").alias("b"))
    labels = connected_components(links.union(same))
    return described.join(labels, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component", "id")).alias("kept"))


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` with one document of each group of near duplicates.

    Rows without an identifier stay: nothing is known to link them.
    """
    classes = near_duplicate_classes(documents, id_column, text_column, shingle_words, percent)
    dropped = classes.where("not kept").select(id_column).distinct()
    return documents.join(dropped, id_column, "left_anti")
