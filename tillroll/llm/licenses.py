"""Licences of files: from their own notices, or inherited from the nearest licence file above.

A notice is a line that holds one of the marker words below, the same line joined with the next one,
as titles and headers often wrap, or the whole text of a licence file. Notices and templates are
compared as TF-IDF vectors, with document frequencies over all distinct notices, so the words that tell
related licences apart weigh most. A notice gets the licence of the most similar template from a cosine
of ``LEAST_COSINE`` on. A file takes its best notice. A licence file (LICENSE, COPYING and the like) also
covers its folder and those below, up to the next licence file; files without a notice of their own
inherit from there. DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import materialise

LEAST_COSINE = 0.6
MARKERS = r"(?i)licen[sc]|copying|copyright|permission (is|to use)|redistribution|free software|public domain|spdx"
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense|notice)([.-][^/]*)?$"
#: GNU licences: identifier, name, version and date of the text.
GNU = [
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
]
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """ This software is provided by the copyright holders and contributors "as is" and any express or implied
warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, special,
exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services; loss of use,
data, or profits; or business interruption) however caused and on any theory of liability, whether in contract, strict
liability, or tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the
possibility of such damage."""
#: Notices that name a licence, and whole texts of the short ones.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-2-Clause", _BSD + _BSD_DISCLAIMER),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_DISCLAIMER),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("ISC", "Released under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    *[(name, f"{title} version {version}, {date}") for name, title, version, date in GNU],
    *[(name, f"This work is licensed under the {title}, version {version}") for name, title, version, _ in GNU],
    *[(name, f"SPDX-License-Identifier: {name}-{use}") for name, *_ in GNU for use in ("only", "or-later")],
    *[(name, f"SPDX-License-Identifier: {name}") for name in (
        "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "ISC", "MIT",
        "MPL-2.0", "Unlicense")],
]


def _terms(notices: DataFrame) -> DataFrame:
    """(notice, term, n) of a table of distinct notices."""
    words = F.filter(F.split(F.lower("notice"), r"[^\p{L}\p{N}.]+|\.+(?!\p{N})"), lambda w: w != "")
    return notices.select("notice", F.explode(words).alias("term")).groupBy("notice", "term").agg(F.count("*").alias("n"))


def match_notices(notices: DataFrame) -> DataFrame:
    """(notice, licence, cosine) for each distinct notice that resembles a template."""
    spark = notices.sparkSession
    templates = spark.createDataFrame(TEMPLATES, "licence string, notice string")
    terms = materialise(_terms(notices.unionByName(templates.select("notice")).distinct()), "notice-terms")
    total = terms.select("notice").distinct().count()
    weight = F.col("n") * (1 + F.log(F.lit(total) / F.col("df")))
    vectors = terms.join(terms.groupBy("term").agg(F.count("*").alias("df")), "term").select(
        "notice", "term", weight.alias("w"))
    norms = vectors.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    vectors = materialise(vectors.join(norms, "notice").select("notice", "term", (F.col("w") / F.col("norm")).alias("w")),
                          "notice-vectors")
    wanted = F.broadcast(vectors.join(F.broadcast(templates), "notice").select("licence", F.col("notice").alias("template"),
                                                                              "term", F.col("w").alias("v")))
    return (vectors.join(wanted, "term").groupBy("notice", "licence", "template")
            .agg(F.sum(F.col("w") * F.col("v")).alias("cosine")).where(F.col("cosine") >= LEAST_COSINE)
            .groupBy("notice").agg(F.max(F.struct("cosine", "licence")).alias("best"))
            .select("notice", "best.licence", F.round("best.cosine", 6).alias("cosine")))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def scan_licences(files: DataFrame) -> DataFrame:
    """The licence of every file (path, text).

    Returns path, licence, cosine, origin ("notice", "inherited" or null) and licence_path, the file
    that the licence comes from. Among equally similar notices the later name wins; of two licence
    files in one folder the smaller path counts. Rows with a null path or text have no notice, and
    null paths inherit nothing. Rows that repeat a path share its best notice.
    """
    marked = files.where(F.col("text").rlike(MARKERS))
    split = F.filter(F.transform(F.split("text", r"\R"), F.trim), lambda line: line != "")
    titled = F.transform(split, lambda line, i: F.when(line.rlike(MARKERS), F.array(
        line, F.concat_ws(" ", line, F.get(split, i + 1)))).otherwise(F.array().cast("array<string>")))
    whole = F.when(_name(F.col("path")).rlike(LICENCE_FILE), F.array(F.regexp_replace("text", r"\s+", " ")))
    notices = F.concat(F.flatten(titled), F.coalesce(whole, F.array().cast("array<string>")))
    lines = materialise(marked.select("path", F.explode(notices).alias("notice")).distinct(), "notices")
    found = match_notices(lines.select("notice").distinct())
    own = materialise(lines.join(found, "notice").groupBy("path").agg(F.max(F.struct("cosine", "licence")).alias("own")),
                      "own-licences")
    covers = (own.where(_name(F.col("path")).rlike(LICENCE_FILE))
              .groupBy(_folder(F.col("path")).alias("above")).agg(F.min(F.struct("path", "own")).alias("from")))
    folders = files.where("path is not null").select(_folder(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    # Written, so that Spark can split the files of a very large folder in the last join.
    nearest = materialise(
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(covers, "above")
        .groupBy("folder").agg(F.max_by("from", F.length("above")).alias("from")), "nearest-licences")
    named = files.select("path", _folder(F.col("path")).alias("folder"))
    return named.join(own, "path", "left").join(nearest, "folder", "left").select(
        "path", F.coalesce("own.licence", "from.own.licence").alias("licence"),
        F.coalesce("own.cosine", "from.own.cosine").alias("cosine"),
        F.when(F.col("own").isNotNull(), "notice").when(F.col("from").isNotNull(), "inherited").alias("origin"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("from.path")).alias("licence_path"))
