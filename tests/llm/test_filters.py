"""Quality, benchmark, URL and licence decisions on small made-up rows."""

import random
from importlib import resources

from pyspark.sql import functions as F

from vecframe.llm.decontamination import contaminated_documents, drop_contaminated
from vecframe.llm.license_scan import NOTICES, known_texts, scan_licenses
from vecframe.llm.quality import drop_low_quality, quality_verdicts
from vecframe.llm.url_filter import judge_urls, page_text


def test_benchmark_words_are_found_in_place(spark, documents):
    item = "The quick brown fox jumps over the lazy dog near a river bank"
    bench = spark.createDataFrame([(10, item), (9, "tiny item"), (8, None), (7, " ,; "), (10, item)], "item_id long, text string")
    texts = [None, "", "nothing here", "so " + item.upper() + " end", " ".join(item.split()[:10]), " ".join(item.split()[:9]),
             "a tiny, item; and TINY item", "tiny items"]
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in contaminated_documents(documents(texts), bench).collect()}
    assert got == {0: (0, 0, 0, False), 1: (0, 0, 0, False), 2: (2, 0, 0, False), 3: (15, 13, 1, True), 4: (10, 10, 1, True),
                   5: (9, 0, 0, False), 6: (6, 4, 1, True), 7: (2, 0, 0, False)}
    clean = drop_contaminated(documents(texts), bench)
    assert sorted(r.doc_id for r in clean.collect()) == [0, 1, 2, 5, 7] and clean.columns == documents(texts).columns
    assert drop_contaminated(documents(texts), bench.limit(0)).count() == len(texts)


def _labelled(spark, documents, n=240):
    rng = random.Random(2)
    texts = []
    for i in range(n):
        words = ["".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 9))) for _ in range(60)]
        texts.append(" ".join(w.upper() + "!!" for w in words) if i % 3 == 0 else " ".join(words))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(n // 2)], "doc_id long, quality int")
    return documents(texts), labels


def test_classifier_holds_on_documents_it_has_not_seen(spark, documents):
    docs, labels = _labelled(spark, documents)
    unseen = quality_verdicts(docs, labels).where("doc_id >= 120").collect()
    assert sum(r.kept == (r.doc_id % 3 > 0) for r in unseen) >= 0.95 * len(unseen)


def test_quality_measures_count_the_whole_text(spark, documents):
    text = "a b c d e\n\na b c d e\nünï #1 <x>\n \n f g h i j k l m n o p q r s t u v w x y z"
    docs = documents([text, None, "", "few words", "same line again\n" * 40])
    none = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc_id: tuple(r)[1:] for r in quality_verdicts(docs, none).collect()}
    assert got[0] == (34, 39, 3, 1, 10, True, False)
    assert got[1] == got[2] == (0, 0, 0, 0, 0, True, False)
    assert got[4][3:] == (39, 120, True, False)
    assert drop_low_quality(docs, none).columns == docs.columns


def test_listed_url_rules_decide_first(spark):
    urls = ["https://A.Example.NET/en/1", "http://x.net/a", "http://x.net", "http://b.example.com/de/2?q#f", "http://c.org/fr/x",
            "no scheme", None, "http://notexample.com/de/1"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in judge_urls(pages).collect()}
    assert got == {0: ("a.example.net", "/en/1", "example.net/en/"), 1: ("x.net", "/a", "net/"), 2: ("x.net", "", None),
                   3: ("b.example.com", "/de/2", "example.com/de/"), 4: ("c.org", "/fr/x", "org/fr/"), 5: ("", "", None),
                   6: ("", "", None), 7: ("notexample.com", "/de/1", None)}
    assert judge_urls(pages.limit(0)).count() == 0


def test_mined_rules_extend_the_list(spark):
    pages = spark.range(200).select(F.col("id").alias("page_id"), F.concat(
        F.lit("http://ads.example.com/"), F.when(F.col("id") % 2 == 0, "de/").otherwise("pt/"), "id").alias("url"))
    assert {(r.rule, r.verdict) for r in judge_urls(pages).collect()} == {("example.com/de/", "block"), (None, "block")}


def test_hosts_with_digits_get_rules(spark):
    urls = [f"http://news24.example.com/de/{i}" for i in range(50)] + [f"http://town.example.org/fr/{i}" for i in range(50)]
    urls += ["http://news24.example.com/a", "http://town.example.org/a", "http://other.example.info/a"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.host: r.verdict for r in judge_urls(pages).where("rule is null").collect()}
    assert got == {"news24.example.com": "block", "town.example.org": "allow", "other.example.info": "allow"}


def test_judged_sites_of_one_domain_are_told_apart(spark):
    # made-up sites: a bad one, a good one with a bad folder, and a host of many labels
    deep = ".".join("abcdefghij") + ".example.com"
    sites = [("http://pills.example.com/x", "block"), ("http://town.example.com/news", "allow"),
             ("http://town.example.com/spam", "block"), (f"http://{deep}/x", "block")]
    judged = spark.createDataFrame([(f"{url}/{i}", verdict) for url, verdict in sites for i in range(40)]
                                   + [(None, "block"), ("no scheme", "block"), ("http://new.example.com", None)], "url string, verdict string")
    urls = {"http://pills.example.com/new": "block", "http://town.example.com/new": "allow", "http://town.example.com/spam/new": "block",
            f"http://{deep}": "block", "http://elsewhere.example.org/": "allow", "http://sub.pills.example.com": "block"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    half = judged.where("url not like '%town.example.com/spam%'").unionByName(judged.where("url like '%town.example.com/spam/1%'"))
    got = {r.page_id: r.verdict for r in judge_urls(pages, half).collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())
    assert {r.verdict for r in judge_urls(pages, judged.limit(0)).collect()} == {"allow"}


def test_page_text_leaves_out_what_is_not_shown(spark):
    html = "<style>p{}</style><p>one<!-- <b>no</b> --> two</p><SCRIPT>var t='</p>';</SCRIPT>3 < 4<script>open"
    pages = spark.createDataFrame([(html,), (None,), ("",)], "html string")
    assert [r.t and r.t.split() for r in pages.select(page_text(F.col("html")).alias("t")).collect()] == [
        ["one", "two", "3", "<", "4"], None, ""]


def test_licences_are_stated_or_inherited(spark):
    # made-up files
    files = [(0, "a/LICENSE", "Released under the MIT License."), (1, "a/b/c/x.txt", "text"), (2, "a/b/LICENSE", "Licensed under CC BY-NC 4.0."),
             (3, "a/y.txt", None), (4, "z.txt", "a licence was discussed at length by the committee of the town"),
             (5, "a/b/w.txt", "x\nLicensed under the Apache License, Version 2.0.\ny"), (6, None, "")]
    docs = spark.createDataFrame(files, "doc_id long, path string, text string")
    got = {r.doc_id: (r.license, r.origin) for r in scan_licenses(docs).collect()}
    assert got == {0: ("MIT", "notice"), 1: ("CC-BY-NC-4.0", "directory"), 2: ("CC-BY-NC-4.0", "notice"), 3: ("MIT", "directory"),
                   4: (None, None), 5: ("Apache-2.0", "notice"), 6: (None, None)}
    assert scan_licenses(docs.limit(0)).count() == 0


_GPL = """/*
 * tool.c - reads a table
 *
 * Copyright (C) 2019 A. Writer
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 */

#include <stdio.h>
"""
_APACHE = """# Licensed to the Owner under one or more contributor license agreements.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#    http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""
_MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""
_CODE = "\n".join(f"total_{i} = read(table_{i}) + offset_{i}" for i in range(150))


def test_wrapped_headers_and_licence_files_are_known(spark):
    # headers and licences as they stand in real files; owners and code are made up
    full = {f.name.removesuffix(".txt"): f.read_text() for f in (resources.files("vecframe.llm") / "licenses").iterdir()}
    comment = lambda text: "".join(f"# {line}".rstrip() + "\n" for line in text.splitlines())
    files = {"LICENSE": "Copyright (c) 2020 A. Writer\n\n" + full["MIT"], "gpl/COPYING": full["GPL-3.0"], "gpl/a.c": "int a;",
             "gpl/own/LICENSE": "All rights are held by the town.", "gpl/own/b.c": "int b;", "c.c": _GPL + _CODE,
             "d.py": _APACHE + _CODE, "e.js": _MPL + _CODE, "f.c": "// SPDX-License-Identifier: GPL-2.0-only\n" + _CODE,
             "g.py": comment(full["BSD-3-Clause"]) + "\n" + _CODE, "h.py": comment(full["BSD-2-Clause"]) + "\n" + _CODE,
             "k.py": "# " + _MPL.strip("/* \n").replace("\n *", "\n#") + "\n" + _CODE,
             "i.rs": "/* SPDX-License-Identifier: MIT OR Apache-2.0 */", "j.py": _CODE}
    docs = spark.createDataFrame(list(enumerate(files.items())), "doc_id long, file struct<path: string, text: string>")
    got = {r.path: (r.license, r.origin) for r in scan_licenses(docs.select("doc_id", "file.*")).collect()}
    assert got == {"LICENSE": ("MIT", "notice"), "gpl/COPYING": ("GPL-3.0", "notice"), "gpl/a.c": ("GPL-3.0", "directory"),
                   "gpl/own/LICENSE": (None, None), "gpl/own/b.c": (None, None), "c.c": ("GPL-2.0", "notice"),
                   "d.py": ("Apache-2.0", "notice"), "e.js": ("MPL-2.0", "notice"), "f.c": ("GPL-2.0", "notice"),
                   "g.py": ("BSD-3-Clause", "notice"), "h.py": ("BSD-2-Clause", "notice"), "i.rs": ("MIT OR Apache-2.0", "notice"),
                   "j.py": ("MIT", "directory"), "k.py": ("MPL-2.0", "notice")}


def test_licence_files_of_a_folder_count_together(spark):
    # licences as they stand in real folders; the code is made up
    full = {f.name.removesuffix(".txt"): f.read_text() for f in (resources.files("vecframe.llm") / "licenses").iterdir()}
    files = {"LICENSE": full["MIT"], "a/LICENSE-APACHE": full["Apache-2.0"], "a/x.py": "x", "b/COPYING": full["GPL-3.0"],
             "b/COPYING.LESSER": full["LGPL-3.0"], "b/x.py": "x", "c/LICENSE-MIT": full["MIT"], "c/LICENSE-APACHE": full["Apache-2.0"],
             "c/x.py": "x", "d/UNLICENSE": full["Unlicense"], "d/x.py": "x", "e/license.py": "print('license')", "e/x.py": "x",
             "f/bundle.txt": _CODE * 9 + "\n\n" + full["MPL-2.0"] + "\n\n" + _CODE * 9,
             "g/x.txt": "This part is not licensed under the Apache License, Version 2.0."}
    docs = spark.createDataFrame(list(enumerate(files.items())), "doc_id long, file struct<path: string, text: string>")
    got = {r.path: r.license for r in scan_licenses(docs.select("doc_id", "file.*")).collect()}
    assert {path: got[path] for path in files if path[-2:] in ("py", "xt")} == {
        "a/x.py": "Apache-2.0", "b/x.py": "LGPL-3.0", "c/x.py": "Apache-2.0 AND MIT", "d/x.py": "Unlicense", "e/license.py": "MIT",
        "e/x.py": "MIT", "f/bundle.txt": "MPL-2.0", "g/x.txt": "MIT"}


def test_every_full_text_is_closest_to_its_own_licence(spark):
    texts = known_texts()[len(NOTICES):]
    docs = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(texts)], "doc_id long, path string, text string")
    assert {r.path: r.license for r in scan_licenses(docs).collect()} == {name: name for name, _ in texts}
