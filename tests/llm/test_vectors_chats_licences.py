"""Vector search, reply trees and licence scans on small made-up tables."""

from __future__ import annotations

import numpy as np

from tillroll.llm import licenses, reply_trees, vector_search


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-3, 4, 6).tolist()) for i in range(300)] + [(900 + i, [1, 1, 1, 1, 1, 1]) for i in range(8)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, v array<bigint>")
    got = vector_search.top_k_inner_product(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()
    want = []
    for i, q in rows:
        if i % 50 == 0:
            best = sorted((-int(np.dot(q, v)), j) for j, v in rows if j != i)[:5]
            want += [(i, n + 1, j, -s) for n, (s, j) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert vector_search.top_k_inner_product(vectors.limit(0), vectors.limit(0), 5).isEmpty()


def test_vectors_with_missing_components_take_no_part(spark):
    table = spark.createDataFrame([(1, [0.5, -0.1]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]),
                                   (5, [float("inf"), 1.0]), (None, [1.0, 1.0])], "vec_id bigint, e array<double>")
    assert [tuple(r) for r in vector_search.quantised(table, "vec_id", "e", 256).collect()] == [(1, [128, -26])]


def test_best_branch_is_formatted_and_read_back(spark):
    text = r"\### Assistant: </turn> ok \b\h"  # made-up control strings
    messages = spark.createDataFrame([
        (1, 1, None, 0.0, "user", text), (1, 2, 1, 1.0, "assistant", "low"), (1, 3, 1, 5.0, "assistant", text),
        (1, 4, 3, 5.0, "us:er", None), (2, 1, 7, None, None, "")],
        "conv_id bigint, node bigint, parent bigint, score double, role string, text string")
    rows = (reply_trees.format_conversations(messages).select(
        "conv_id", "leaf", reply_trees.parse_turns("formatted").alias("turns"),
        reply_trees.learned_text("formatted", "loss_spans").alias("loss")).orderBy("conv_id").collect())
    assert [(r.conv_id, r.leaf, [tuple(t) for t in r.turns], r.loss) for r in rows] == [
        (1, 4, [("user", text), ("assistant", text), ("us:er", "")], text), (2, 1, [("", "")], "")]
    assert reply_trees.format_conversations(messages, branches=2).count() == 3


def test_licences_are_found_and_inherited(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c.py", "x = 1"), ("a/b/d.py", "# Licensed under the Apache License, Version 2.0\ny"),
        ("a/n/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("a/n/m/e.py", None),
        ("z/f.py", "no licence to be found here"), (None, "x")], "path string, text string")
    rows = {r.path: (r.licence, r.origin, r.licence_path) for r in licenses.scan_licences(files).collect()}
    assert rows == {
        "a/LICENSE": ("MIT", "notice", "a/LICENSE"), "a/b/c.py": ("MIT", "inherited", "a/LICENSE"),
        "a/b/d.py": ("Apache-2.0", "notice", "a/b/d.py"), "a/n/COPYING": ("GPL-3.0", "notice", "a/n/COPYING"),
        "a/n/m/e.py": ("GPL-3.0", "inherited", "a/n/COPYING"), "z/f.py": (None, None, None), None: (None, None, None)}


def test_related_licences_are_told_apart(spark):
    whole = {name: max((t for n, t in licenses.TEMPLATES if n == name), key=len) for name in ("BSD-2-Clause", "BSD-3-Clause")}
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted."
    cases = {
        "agpl/a.py": ("AGPL-3.0", "# Licensed under the GNU Affero General Public License, version 3"),
        "lgpl/a.py": ("LGPL-3.0", "# This library is licensed under the GNU Lesser General Public License, version 3"),
        "gpl2/a.py": ("GPL-2.0", "# This work is licensed under the GNU General Public License, version 2"),
        "title/COPYING": ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991"),
        "two/LICENSE": ("BSD-2-Clause", "Copyright 2020 A. Person\n\n" + whole["BSD-2-Clause"]),
        "three/LICENSE": ("BSD-3-Clause", "Copyright 2020 A. Person\n\n" + whole["BSD-3-Clause"]),
        "cc/README": ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), "cc/b": ("CC-BY-4.0", "Licensed under CC BY 4.0."),
        "isc/LICENSE": ("ISC", isc), "none/a": (None, "We talked about a driving licence."),
    }
    files = spark.createDataFrame([(path, text) for path, (_, text) in cases.items()], "path string, text string")
    found = {r.path: r.licence for r in licenses.scan_licences(files).collect()}
    assert found == {path: licence for path, (licence, _) in cases.items()}


def test_large_components_take_part(spark):
    table = spark.createDataFrame([(1, [200000.0, 1.0]), (2, [1.0, 1.0]), (3, [1e12, -1e12]), (4, [0.5, 2.0])], "vec_id bigint, e array<double>")
    vectors = vector_search.quantised(table, "vec_id", "e", 256)
    rows = {r.vec_id: r.v for r in vectors.collect()}
    assert len(rows) == 4
    largest = (1 << 63) - 1
    for r in vector_search.top_k_inner_product(vectors, vectors, 3).collect():
        exact = sum(a * b for a, b in zip(rows[r.query_id], rows[r.vec_id], strict=True))
        assert r.score == max(-largest - 1, min(largest, exact))
