"""Pipeline stages on rows that repeat an id or have none. All texts are made up for the tests."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import corpus_pipeline
from eventlens.llm import jobs
from eventlens.sources.tables import new_output_dir, read_table, stored
from tests.llm.test_text_operators import sentence


def test_repeated_rows_and_rows_without_id_are_judged_like_others(spark):
    one, other, item = sentence(600), sentence(601), sentence(602, 30)
    rows = [(1, one), (1, one), (None, one), (None, other), (None, other), (2, item), (None, f"{sentence(603)} {item}"), (2, sentence(604))]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "documents")
    folder = new_output_dir(spark, "benchmark")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    single = stored(corpus_pipeline.near_duplicates(spark, docs, folder), "documents")
    assert sorted(map(str, single.collect())) == sorted(map(str, docs.distinct().where("doc_id IS NOT NULL OR text <> '%s'" % one).collect()))
    clean = corpus_pipeline.benchmark_decontamination(spark, single, folder)
    assert {tuple(r) for r in clean.collect()} == {(1, one), (None, other), (2, sentence(604))}


def test_stored_documents_pass_all_stages(spark, sf_dir):
    small = os.path.join(os.path.dirname(sf_dir), "sf0.001")
    docs = read_table(spark, small, "documents")
    result = corpus_pipeline.run(spark, small)
    assert result.columns == [*docs.columns, "token_ids", "n_tokens"]
    kept = {r.doc_id: r for r in result.collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert 0 < len(kept) < len(texts)
    assert all(texts[i] == r.text and len(r.token_ids) == 4 * r.n_tokens for i, r in kept.items())
    assert len({r.text for r in kept.values()}) == len(kept)
    hit = {r.doc_id for r in jobs.benchmark_contamination(spark, small).where("contaminated").collect()}
    assert hit and not hit & set(kept)


def test_contamination_matches_brute_force(spark, sf_dir):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))

    small = os.path.join(os.path.dirname(sf_dir), "sf0.001")
    windows = defaultdict(set)
    for r in read_table(spark, small, "benchmark").collect():
        w = words(r.text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(r.item_id)
    sizes = {len(w) for w in windows}
    want = {}
    for r in read_table(spark, small, "documents").collect():
        w, hit, items = words(r.text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if found := windows.get(tuple(w[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        want[r.doc_id] = (len(w), len(hit), len(items), bool(hit))
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in jobs.benchmark_contamination(spark, small).collect()}
    assert got == want
