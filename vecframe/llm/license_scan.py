"""Licences of files, from the notices they carry or the nearest directory that has one.

Whole texts, runs of paragraphs (a header block, say) and single lines are compared
with full licence texts, standard headers and short notices by the cosine of their
TF-IDF vectors; a word's rarity is that among all files. SPDX tags are read as they
are. A file without a notice of its own takes the licence of the licence file in its
directory, or else in the nearest directory above; several licences there all apply. Only Spark expressions are used.
"""

from __future__ import annotations

import re
from importlib import resources
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecframe.runtime import saved

_GNU_HEADER = (
    "{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the "
    "Free Software Foundation, either version {2} of the License, or (at your option) any later version.",
    "{0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details. You should have received a copy "
    "of the GNU {1} along with this program. If not, see <https://www.gnu.org/licenses/>.")
_GNU = (("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
        ("AGPL-3.0", "Affero General Public License", "3"))
#: Short notices and standard headers by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
     "required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
     "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
     "governing permissions and limitations under the License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
     "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms are permitted. BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    *((name, f"This work is licensed under the GNU {title}, version {version}.") for name, title, version in _GNU),
    *((name, _GNU_HEADER[0].format("This program", title, version)) for name, title, version in _GNU),
    *((name, " ".join(_GNU_HEADER).format("This program", title, version)) for name, title, version in _GNU),
)
#: Full texts that differ from another's by a name and a few sentences: licence, the other, what is replaced.
VARIANTS = (
    ("AGPL-3.0", "GPL-3.0", (("GNU General Public License", "GNU Affero General Public License"),
                             ("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE"))),
    ("CC-BY-NC-4.0", "CC-BY-4.0", (("Attribution 4.0", "Attribution-NonCommercial 4.0"),
                                   ("in whole or in part", "in whole or in part, for NonCommercial purposes only"),
                                   ("Share Adapted Material", "Share Adapted Material for NonCommercial purposes only"))),
)
#: A text, paragraph or line with none of these is not a notice.
CUES = r"(?i)licen[sc]e|unencumbered software|permission is hereby|redistribution and use|creative commons"
SPDX_TAG = (r"SPDX-License-Identifier:[ \t]*([(]*[A-Za-z0-9.+-]*[A-Za-z0-9+][)]*"
            r"(?:[ \t]+(?:AND|OR|WITH)[ \t]+[(]*[A-Za-z0-9.+-]*[A-Za-z0-9+][)]*)*)")
#: Lines without letters and digits part paragraphs, in comments too, and so does the end of a comment.
PARAGRAPH_END = r"(?:\n[^\p{L}\p{N}\n]*\n|\*/|-->)[^\p{L}\p{N}]*"
_MARK = r"[ \t]*(?:#|//|;|--|%)"
COMMENT_END = rf"(?m)^({_MARK}.*)\n(?!{_MARK})"
#: Paragraphs of headers and short licences inside a longer text; longer licences are found by their first words.
SHORT = 5
#: What is said not to be licensed in some way; licences themselves say so of rights "under this" licence.
DENIED = r"(?i)\b(?:not|never|no longer)\s+licen[sc]ed\s+under\s+(?!this\b)"
MIN_COSINE = 0.7
#: LICENSE, COPYING.LESSER, LICENSE-MIT.txt, UNLICENSE and the like, but no source code.
LICENSE_FILE = (r"(?i)^(?!.*[.](?:py|js|ts|c|h|cc|cpp|java|go|rs|rb|sh|json|ya?ml|xml)$)"
                r"(?:[a-z0-9.]+-)?(?:(?:un)?licen[sc]es?|copying)(?:[-_.][a-z0-9.+_-]+)?$")


def _full_texts() -> dict[str, tuple[str, int]]:
    """Text and number of paragraphs of each licence that is known in full."""
    full = {}
    for file in (resources.files("vecframe.llm") / "licenses").iterdir():
        text = file.read_text(encoding="utf-8")
        worded = groupby(text.splitlines(), lambda line: any(c.isalnum() for c in line))
        full[file.name.removesuffix(".txt")] = " ".join(text.split()), sum(has_words for has_words, _ in worded)
    for name, other, changes in VARIANTS:
        text, paragraphs = full[other]
        for old, new in changes:
            text = text.replace(old, new)
        full[name] = text, paragraphs
    return full


def known_texts() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of all notices, headers and full licence texts."""
    return [*NOTICES, *sorted((name, text) for name, (text, _) in _full_texts().items())]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|[.](?![0-9])"), lambda w: w != "")


def _weights(texts: DataFrame, key: str, rarity: DataFrame, unseen: float) -> DataFrame:
    """(key, word, weight): TF-IDF of each text's words."""
    counted = texts.select(key, F.explode(_words(F.col("text"))).alias("word")).groupBy(key, "word").count()
    return counted.join(rarity, "word", "left").select(
        key, "word", (F.col("count") * F.coalesce("idf", F.lit(unseen))).alias("weight"))


def word_rarity(files: DataFrame, text: str = "text") -> tuple[DataFrame, float]:
    """(word, idf) over all files, and the idf of a word that none has."""
    words = files.select(F.explode(F.array_distinct(_words(F.col(text)))).alias("word"))
    unseen = F.log(F.lit(1.0 + files.count())) + 1
    found = saved(words.groupBy("word").count().select("word", (unseen - F.log(1.0 + F.col("count"))).alias("idf")), "word-rarity")
    return found, files.sparkSession.range(1).select(unseen).first()[0]


def notice_licenses(notices: DataFrame, rarity: DataFrame, unseen: float) -> DataFrame:
    """(notice, license, cosine): the closest known text of each (notice, text), if it is close enough."""
    texts = known_texts()
    known = notices.sparkSession.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "known int, text string")
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("known")))
    by_word = (_weights(known, "known", rarity, unseen).withColumn("weight", F.col("weight") / length).groupBy("word")
               .agg(F.map_from_entries(F.collect_list(F.struct("known", "weight"))).alias("in_known")))
    by_word = saved(by_word.select("word", F.array(*[F.try_element_at("in_known", F.lit(i)) for i in range(len(texts))]).alias(
        "in_known")), "known-words")
    own = _weights(notices, "notice", rarity, unseen).join(F.broadcast(by_word), "word", "left")
    sums = own.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"), *[
        F.sum(F.col("weight") * F.col("in_known")[i]).alias(f"known_{i}") for i in range(len(texts))])
    cosines = [F.struct(F.round(F.coalesce(F.col(f"known_{i}"), F.lit(0.0)) / F.col("length"), 9).alias("cosine"),
                        F.lit(-i).alias("place"), F.lit(name).alias("license")) for i, (name, _) in enumerate(texts)]
    return (sums.select("notice", F.array_max(F.array(*cosines)).alias("best")).where(F.col("best.cosine") >= MIN_COSINE)
            .select("notice", "best.license", "best.cosine"))


def _notices(text: Column) -> Column:
    """Distinct (whole, text) of the parts of a text that may be notices: all of it, runs of paragraphs, and lines."""
    long = [(known, n) for known, n in _full_texts().values() if n > SHORT]
    openings = {r"[^\p{L}\p{N}]+".join(re.findall(r"\w+", known)[:3]) for known, _ in long}
    opening = rf"(?i)^[^\p{{L}}\p{{N}}]*(?:{'|'.join(sorted(openings))})\b"
    none = F.array().cast("array<int>")
    short_runs, long_runs = (F.array(*map(F.lit, lengths)) for lengths in (range(1, SHORT + 1), sorted({n for _, n in long})))

    def runs(paragraphs: Column) -> Column:
        def from_here(paragraph: Column, i: Column) -> Column:
            lengths = F.concat(F.when(paragraph.rlike(CUES), short_runs).otherwise(none),
                               F.when(paragraph.rlike(opening), long_runs).otherwise(none))
            return F.transform(lengths, lambda n: F.array_join(F.slice(paragraphs, i + 1, n), "\n"))
        return F.flatten(F.transform(paragraphs, from_here))

    # a lambda's argument is computed once, not for each paragraph
    paragraphs = F.split(F.regexp_replace(text, COMMENT_END, "$1\n\n"), PARAGRAPH_END)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(CUES))
    parts = F.array_distinct(F.concat(F.flatten(F.transform(F.array(paragraphs), runs)), lines))
    parts = F.transform(parts, lambda t: F.struct(F.lit(False).alias("whole"), t.alias("text")))
    return F.filter(F.concat(F.array(F.struct(F.lit(True).alias("whole"), text.alias("text"))), parts),
                    lambda part: ~part["text"].rlike(DENIED))


def _together(licenses: Column) -> Column:
    """Several licences as one expression: all apply, as nothing says that one is enough; the LGPL includes its GPL."""
    own = F.array_sort(F.filter(licenses, lambda name: ~F.array_contains(licenses, F.concat(F.lit("L"), name))))
    closed = F.transform(own, lambda name: F.when(name.contains(" OR ") & (F.size(own) > 1), F.concat(F.lit("("), name, F.lit(")")))
                         .otherwise(name))
    return F.nullif(F.array_join(closed, " AND "), F.lit(""))


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc_id, path, license, origin, cosine) for every file.

    ``origin`` is ``notice`` for a licence that the file states, ``directory`` for one
    taken from the nearest licence file at or above it, else null with no licence.
    The whole text is read. An SPDX tag decides, without its ``-only`` or ``-or-later``;
    then a known text that the whole file is close to; then the closest notice in it,
    the last in code point order of equal ones. Null and empty texts state nothing, a
    null path has no directory, and repeated rows are judged alike. A licence file with
    words of its own but no known licence leaves its directory without one, unless another
    file there has one; several licences are joined by AND. A notice that something is
    "not licensed under" a licence does not count; other denials are not understood. Each
    input row gives one row.
    """
    rows = files.select(F.col(key).alias("doc_id"), F.col(path).alias("path"), F.col(text).alias("text"))
    tag = F.regexp_replace(F.regexp_extract("text", SPDX_TAG, 1), r"-only\b|-or-later\b|[+]", "")
    rows = rows.select("doc_id", "path", F.nullif(tag, F.lit("")).alias("tag"),
                       F.coalesce(F.col("text").rlike(r"[\p{L}\p{N}]"), F.lit(False)).alias("worded"),
                       F.when(F.col("text").rlike(CUES), F.col("text")).alias("text"))
    rows = saved(rows.withColumn("row_no", F.monotonically_increasing_id()), "notices")
    parts = rows.where("tag is null and text is not null").select("row_no", F.explode(_notices(F.col("text"))).alias("part"))
    parts = saved(parts.select("row_no", "part.whole", F.md5("part.text").alias("notice"), "part.text"), "notice-parts")
    rarity, unseen = word_rarity(files, text)
    names = saved(notice_licenses(parts.select("notice", "text").dropDuplicates(["notice"]), rarity, unseen), "notice-licenses")
    best = F.struct("whole", "cosine", "license")
    stated = parts.drop("text").join(names, "notice").groupBy("row_no").agg(F.max(best).alias("best"))
    rows = rows.drop("text").join(stated, "row_no", "left").select(
        "doc_id", "path", "worded", F.coalesce("tag", "best.license").alias("stated"),
        F.when(F.col("tag").isNotNull(), 1.0).otherwise(F.col("best.cosine")).alias("cosine"))
    rows = saved(rows, "stated-licenses")

    folders = F.split("path", "/")
    folder = F.array_join(F.slice(folders, 1, F.size(folders) - 1), "/")
    covering = (rows.where(F.element_at(folders, -1).rlike(LICENSE_FILE) & F.col("worded"))
                .groupBy(folder.alias("above")).agg(_together(F.collect_set("stated")).alias("inherited")))
    open_folders = rows.where("stated is null and path is not null").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (open_folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(covering, "above")
               .groupBy("folder").agg(F.max_by("inherited", F.length("above")).alias("inherited")))
    joined = rows.withColumn("folder", F.when(F.col("stated").isNull(), folder)).join(nearest, "folder", "left")
    origin = F.when(F.col("stated").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "directory")
    return joined.select("doc_id", "path", F.coalesce("stated", "inherited").alias("license"), origin.alias("origin"), "cosine")
