"""Licence scan, replica audit and URL filters on small made-up rows."""

from __future__ import annotations

import gzip
from importlib import resources

from pyspark.sql import functions as F

from eventlens.llm import licence_digests, merkle_audit, path_templates, warc
from eventlens.llm.token_shards import open_store
from eventlens.sources.tables import new_output_dir, stored


def test_licences_are_found_in_any_spelling(spark):
    mit = next(t for name, t in licence_digests.KNOWN if len(t) > 500 and name == "MIT")
    texts = [mit.upper().replace("SUBLICENSE", "sub-licence"), f"Copyright (c) 2020 Someone\n\n{mit}", "A story.\nreleased under the MIT licence\nEnd",
             None, "", "Copyright 1999 X", "The MIT License is discussed."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame(licence_digests.KNOWN, "licence string, text string")
    got = {r.doc_id: (r.licences, r.whole_text) for r in licence_digests.find_licences(docs, known).collect()}
    assert got == {0: (["MIT"], True), 1: (["MIT"], True), 2: (["MIT"], False)}


def test_whole_licences_are_found_in_their_usual_forms(spark):
    shipped = {name: text for name, text in licence_digests.known_texts() if "\n" in text}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "MIT"} <= set(shipped)
    folder = resources.files("eventlens.llm").joinpath("licences")
    apache, bsd, gpl = (folder.joinpath(f"{name}.txt").read_text() for name in ("Apache-2.0", "BSD-3-Clause", "GPL-2.0-only"))
    mit = next(t for name, t in licence_digests.KNOWN if len(t) > 500 and name == "MIT").partition("\n")[2]
    holder = bsd.replace("the copyright holder", "Some Company, Inc.").replace("3. ", "* ").replace("2. ", "* ").replace("1. ", "* ")
    texts = [apache, apache.partition("END OF TERMS")[0], apache.replace("[yyyy] [name of copyright owner]", "2020 Someone"),
             f"Copyright (c) 2020, Someone\nAll rights reserved.\n\n{holder}", f"Copyright (c) 2020 Someone\n\n{mit}", gpl,
             gpl.replace("GNU", "NEW")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame(licence_digests.known_texts(), "licence string, text string")
    got = {r.doc_id: r.licences for r in licence_digests.find_licences(docs, known).where("whole_text").collect()}
    assert got == {0: ["Apache-2.0"], 1: ["Apache-2.0"], 2: ["Apache-2.0"], 3: ["BSD-3-Clause"], 4: ["MIT"], 5: ["GPL-2.0-only"]}


def test_notices_are_found_by_name_and_phrase(spark):
    lines = {"This library is distributed under the terms of the GNU Lesser General Public License, v2.1.": ["LGPL-2.1-only"],
             "This article is published under a Creative Commons Attribution-ShareAlike 4.0 International licence": ["CC-BY-SA-4.0"],
             "// SPDX-License-Identifier: EPL-2.0": ["EPL-2.0"], "Provided under the 3-clause BSD license": ["BSD-3-Clause"],
             "This work is licensed under GPLv3": ["GPL-3.0-only"], "The work is about the GPLv3": None, "MIT": None}
    docs = spark.createDataFrame([(i, f"Some text.\n{line}\nMore.") for i, line in enumerate(lines)], "doc_id long, text string")
    known = spark.createDataFrame(licence_digests.notices(), "licence string, text string")
    got = {r.doc_id: r.licences for r in licence_digests.find_licences(docs, known).collect()}
    assert [got.get(i) for i in range(len(lines))] == list(lines.values())


def test_audit_finds_the_damaged_record(spark):
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i}", "é" * i) for i in range(300)] + [(5, "x", None)],
                                  "page_id long, url string, html string").coalesce(1)
    first, second = new_output_dir(spark, "warc"), new_output_dir(spark, "warc")
    index = warc.write_pages(pages, first)
    store, root = open_store(first)
    _, to = open_store(second)
    store.create_dir(to, recursive=True)
    bad = index.where("page_id in (100, 101, 250)").orderBy("offset").collect()
    for name in {r.file for r in index.collect()}:
        with store.open_input_file(f"{root}/{name}") as file:
            data = bytearray(file.read())
        assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 301
        for r in bad:
            data[r.offset + 30] ^= 1
        with store.open_output_stream(f"{to}/{name}", compression=None) as out:
            out.write(bytes(data))
    levels = merkle_audit.levels_above(index)
    assert levels == 2
    trees = [merkle_audit.build_tree(merkle_audit.hash_records(index, at), levels) for at in (first, second)]
    found = merkle_audit.corrupt_ranges(index, merkle_audit.differing_records(*trees)).orderBy("offset").collect()
    assert [(r.page_ids, r.offset) for r in found] == [([100, 101], bad[0].offset), ([250], bad[2].offset)]
    assert merkle_audit.differing_records(trees[0], trees[0]).count() == 0


def test_addresses_rules_and_templates(spark):
    rows = [f"http://shop.example.com/{kind}/{i}" for i in range(60) for kind in ("ads", "news")]
    rows += [None, "no address", "HTTP://A.ORG", "http://B.org/?q=/x", "https://x.example.org/es/1#a"]
    url = F.col("url")
    pages = (spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
             .withColumn("host", path_templates.host_of(url)).withColumn("path", path_templates.path_of(url)))
    rules = {"org/": "allow", "example.org/es/": "block"}
    ruled = pages.withColumn("rule", path_templates.matching_rule(F.col("host"), F.col("path"), rules))
    got = {r.page_id: r for r in ruled.where("page_id >= 120").collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(120, 125)] == [
        ("", "", None), ("", "", None), ("a.org", "", None), ("b.org", "/", "org/"), ("x.example.org", "/es/1", "example.org/es/")]
    labelled = F.when(F.col("page_id") < 80, F.col("path").startswith("/ads/"))
    judged = path_templates.judge(pages, labelled)
    assert judged.count() == len(rows)
    verdicts = {(r.template, r.rejected) for r in judged.where("page_id < 120").select("template", "rejected").distinct().collect()}
    assert verdicts == {("shop.example.com/ads/*", True), ("shop.example.com/news/*", False)}
    assert not judged.where("rejected AND page_id >= 120").count()
    assert path_templates.judge(pages.limit(0), labelled).count() == 0


def test_templates_reach_deep_segments_and_wide_hosts(spark):
    letters = "abcdefghijkl"
    sections = [a + b for a in letters for b in letters[:5]]
    rows = [("deep", f"/a/b/c/{kind}/{i}", kind == "ads") for i in range(20) for kind in ("ads", "news")]
    rows += [("wide", f"/{name}/{i}", name == "ca") for i in range(10) for name in sections]
    rows += [("deep", "/a/b/c", None), ("deep", "/a/b/c/ads/x/y/z", None), ("wide", "/ca", None)]
    pages = spark.createDataFrame(rows, "host string, path string, bad boolean")
    judged = path_templates.judge(pages, F.col("bad")).collect()
    assert len(judged) == len(rows)
    assert all(r.rejected == r.bad for r in judged if r.bad is not None)
    assert {r.template for r in judged} == {
        "deep/*/*/*", "deep/*/*/*/ads/*", "deep/*/*/*/news/*", "deep/*/*/*/ads/*/*/*", "wide/*/*", "wide/ca/*", "wide/ca"}


def test_audit_finds_bytes_that_no_record_accounts_for(spark):
    pages = spark.createDataFrame([(i, f"http://a/{i}", "text") for i in range(5)], "page_id long, url string, html string")
    folder = new_output_dir(spark, "warc")
    index = warc.write_pages(pages.coalesce(1), folder)
    assert merkle_audit.surplus_ranges(index, folder).count() == 0
    store, root = open_store(folder)
    end = index.selectExpr("max(offset + length)").first()[0]
    name = index.first().file
    with store.open_input_file(f"{root}/{name}") as file:
        data = file.read()
    for target, more in ((name, b"appended"), ("extra.warc.gz", b"")):
        with store.open_output_stream(f"{root}/{target}", compression=None) as out:
            out.write(data + more)
    got = {(r.file, r.offset, r.end_offset) for r in merkle_audit.surplus_ranges(index, folder).collect()}
    assert got == {(name, end, end + 8), ("extra.warc.gz", 0, end)}


def test_long_shared_paths_take_few_rounds(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(path_templates, "stored", lambda df, job: tables.append(job) or stored(df, job))
    shared = "/x" * 25
    rows = [("deep", f"{shared}/{kind}/{i}", kind == "ads", "old", None) for i in range(20) for kind in ("ads", "news")]
    pages = spark.createDataFrame(rows, "host string, path string, bad boolean, template string, rejected boolean")
    judged = path_templates.judge(pages, F.col("bad"))
    assert judged.columns == ["host", "path", "bad", "template", "rejected"]
    assert {(r.bad, r.template, r.rejected) for r in judged.collect()} == {
        (bad, "deep" + "/*" * 25 + f"/{kind}/*", bad) for bad, kind in ((True, "ads"), (False, "news"))}
    assert len(tables) <= 4
