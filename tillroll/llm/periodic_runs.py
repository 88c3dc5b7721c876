"""Periodic runs of words: stretches that repeat one sequence of words at least four times.

The words of a stretch go into a suffix automaton, whose suffix links form a tree. The node of a
prefix has all its suffixes above it, so accessing that path in a link-cut tree meets every suffix
that occurred before, in segments that share their last occurrence, and recolours them with the new
one. A segment whose last occurrence ended p words ago, and whose longest suffix is no shorter than
p, closes a square of period p; where the next word no longer repeats the one p words before it, the
square has been extended to a whole run.

Most text holds no such run, and this can be told from the distances between equal words alone:
inside a run of period p every word but the first p has its like at most p words before it. Only
stretches where this holds for long enough go into an automaton.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words and this many times its period.
LEAST_WORDS, LEAST_REPEATS = 6, 4
TEXTS_AT_ONCE = 200

_SCHEMA = ("id bigint, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
           "runs_sha256 string, collapsed_sha256 string")


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest length and suffix link of each automaton state, and the state of each prefix.

    State 0 is the empty word; every other state's link is a state with a shorter longest length.
    """
    moves, links, lengths, prefixes, last = [{}], [-1], [0], [], 0
    for word in words:
        new = len(lengths)
        lengths.append(lengths[last] + 1)
        moves.append({})
        state = last
        while state >= 0 and word not in moves[state]:
            moves[state][word] = new
            state = links[state]
        if state < 0:
            links.append(0)
        else:
            target = moves[state][word]
            if lengths[target] == lengths[state] + 1:
                links.append(target)
            else:
                links += [new + 1, links[target]]
                lengths.append(lengths[state] + 1)
                moves.append(moves[target].copy())
                links[target] = new + 1
                while state >= 0 and moves[state].get(word) == target:
                    moves[state][word] = new + 1
                    state = links[state]
        prefixes.append(new)
        last = new
    return lengths, links, prefixes


class LastOccurrences:
    """A link-cut tree over suffix links; every preferred path carries the end of its last occurrence.

    A path is a splay tree ordered by depth, and its colour is kept at the splay tree's root.
    """

    def __init__(self, links: list[int]) -> None:
        self.up = [max(link, 0) for link in links]  # the empty word is no node: 0 means none
        self.above, self.below = [0] * len(links), [0] * len(links)
        self.colour = [-1] * len(links)

    def _rotate(self, x: int, p: int) -> None:
        up, above, below = self.up, self.above, self.below
        g = up[p]
        if above[p] == x:
            child = above[p] = below[x]
            below[x] = p
        else:
            child = below[p] = above[x]
            above[x] = p
        if child:
            up[child] = p
        up[p], up[x] = x, g
        if above[g] == p:
            above[g] = x
        elif below[g] == p:
            below[g] = x
        else:  # p was the root of its splay tree
            self.colour[x] = self.colour[p]

    def access(self, node: int, now: int) -> Iterator[tuple[int, int]]:
        """Recolours the path above ``node`` with ``now``.

        Yields, for each segment of the path, its deepest node and its colour before.
        """
        up, above, below, colour, rotate = self.up, self.above, self.below, self.colour, self._rotate
        path, x = 0, node
        while x:
            p = up[x]
            while above[p] == x or below[p] == x:
                g = up[p]
                if above[g] == p or below[g] == p:
                    if (above[g] == p) == (above[p] == x):
                        rotate(p, g)
                    else:
                        rotate(x, p)
                        p = g
                rotate(x, p)
                p = up[x]
            yield x, colour[x]
            if below[x]:
                colour[below[x]] = colour[x]
            below[x] = path
            path, x = x, p
        colour[path] = now


def runs_between(words: list[int], begin: int, end: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words`` that lies between two positions."""
    lengths, links, prefixes = suffix_links(words[begin:end])
    tree, n = LastOccurrences(links), len(words)
    for now, prefix in enumerate(prefixes, begin):
        for node, last in tree.access(prefix, now):
            period, again = now - last, lengths[node]
            if last < 0 or again < (LEAST_REPEATS - 1) * period or again + period < LEAST_WORDS:
                continue
            start = last - again + 1
            if (now + 1 == n or words[now + 1] != words[now + 1 - period]) and (
                    start == 0 or words[start - 1] != words[start - 1 + period]):
                yield start, again + period, period


def possible_stretches(words: np.ndarray, begins: np.ndarray) -> list[tuple[int, int]]:
    """Separate stretches of ``words`` that together hold every run as a whole.

    ``words`` joins texts that begin at ``begins`` and have no number in common. A run of period
    p <= q has at least 3 p words in a row, all but its first p, that occurred at most q words
    before. So for each power of two q, stretches of such words count that are long enough for a
    period above q / 2, together with the q words before them.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    back = np.full(n, n)
    same = words[order[1:]] == words[order[:-1]]
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    found, q, longest = [], 1, int(np.diff(begins, append=n).max(initial=0))
    while q < longest:
        edges = np.flatnonzero(np.diff(np.concatenate(([0], (back <= q).view(np.int8), [0]))))
        starts, ends = edges[::2], edges[1::2]
        least = q // 2 + 1 if q > 1 else 1
        long = ends - starts >= max((LEAST_REPEATS - 1) * least, LEAST_WORDS - q)
        starts, ends = starts[long], ends[long]
        first = begins[np.searchsorted(begins, starts, side="right") - 1]
        found += zip(np.maximum(starts - q, first).tolist(), ends.tolist(), strict=True)
        q *= 2
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def periodic_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """For each text, given as its words, (start, length, period) of every run by start and period.

    The period is the smallest one; starts count words from 0.
    """
    known, begins = [], []
    for words in texts:
        begins.append(len(known))
        numbers: dict[bytes, int] = {}
        first = len(known)
        known += [numbers.setdefault(w, first + len(numbers)) for w in words]
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for begin, end in possible_stretches(np.array(known, dtype=np.int64), np.array(begins, dtype=np.int64)):
        text = bisect_right(begins, begin) - 1
        runs[text] += [(start - begins[text], length, period)
                       for start, length, period in runs_between(known, begin, end)]
    return [sorted(r) for r in runs]


def _describe(words: list[bytes], runs: list[tuple[int, int, int]]) -> tuple:
    if not runs:
        return 0, None, None, None, None, sha256().hexdigest(), sha256(b" ".join(words)).hexdigest()
    start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]))
    kept = np.ones(len(words), dtype=bool)
    for a, n, p in runs:
        kept[a + p:a + n] = False
    listed = "".join(f"{a},{n},{p}\n" for a, n, p in runs)
    rest = b" ".join([words[i] for i in np.flatnonzero(kept)])
    return (len(runs), start, length, period, 1000 * length // period,
            sha256(listed.encode()).hexdigest(), sha256(rest).hexdigest())


def describe_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The periodic runs of each document's words, and a digest of the text without the repeats.

    Returns one row for every row: its identifier, ``n_runs``, ``start``, ``length``, ``period`` and
    ``exponent_milli`` (1000 * length / period) of the longest run (ties: the first one, then the
    smallest period; null without runs), ``runs_sha256`` over the lines "start,length,period" of all
    runs, and ``collapsed_sha256`` over the words that are left, joined by spaces, when each run is
    cut to its first period. Null texts count as empty; identifiers may be null or repeat.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                # Splitting bytes cuts at white space of ASCII only.
                texts = [(text or "").encode().split() for text in part.column("text").to_pylist()]
                columns = zip(*map(_describe, texts, periodic_runs(texts)), strict=True)
                types = [pa.int64()] * 5 + [pa.string()] * 2
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                    names=[c.split()[0] for c in _SCHEMA.split(", ")])

    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(run, _SCHEMA).withColumnRenamed("id", id_column)
