"""The streaming encoder against the tokenizers library and the token links against a plain count."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlens.llm import jobs, stream_bpe, token_links

DOCS = "doc_id long, text string"


def _read(name, mode="r"):
    with open(jobs.tokenizer_file(name), mode) as f:
        return f.read()


def _odd_texts():
    """Made up for the test: characters of many scripts, white space and marks in any order."""
    r = random.Random(7)
    some = ["".join(chr(r.choice([r.randrange(9, 128), r.randrange(32, 0x3100), 32, 10, 0x300 + r.randrange(80)]))
                    for _ in range(r.randrange(60))) for _ in range(500)]
    return some + ["", " ", "\n", "  a  b \r\n", ";\r\n x", "<|endoftext|>a <s></s>", "'S're l'été", "=" * 5000,
                   "".join(r.choice("aehtinorsl") for _ in range(9000)), "▁ a"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_streamed_ids_and_text_are_the_librarys(spark, name):
    spec, texts = _read(name), _odd_texts()
    library = Tokenizer.from_str(spec)
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], DOCS).select(
        "doc_id", stream_bpe.round_trip("text", spec).alias("c")).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        ids = library.encode(texts[row.doc_id] if row.doc_id >= 0 else "", add_special_tokens=False).ids
        assert row.c.ids == ids
        assert row.c.decoded == library.decode(ids, skip_special_tokens=False)


def test_lookahead_suffices_for_any_split_of_the_text():
    """Merges over few letters make long chains; the window must give what merging at once gives."""
    merges = [("a", "b"), ("b", "a"), ("ab", "ab"), ("ba", "ab"), ("c", "ba"), ("abab", "c"), ("a", "a"), ("cba", "cba")]
    vocab = {t: i for i, t in enumerate([*"abc", *(x + y for x, y in merges)])}
    merger, r = stream_bpe.Merger(vocab, merges), random.Random(3)
    assert merger.lookahead < 20
    merger.step = merger.lookahead
    for _ in range(300):
        text = "".join(r.choice("aabbc") for _ in range(r.randrange(1, 200)))
        cut = r.randrange(len(text))
        assert list(merger.stream([text[:cut], text[cut:]])) == [t for _, t in merger.merge([vocab[c] for c in text])]


def test_decoder_waits_for_whole_characters():
    tokens = {i: c for c, i in stream_bpe.byte_alphabet().items()}
    decoder, coded = stream_bpe.Decoder(tokens, True), "aé€😀".encode() + b"\xff" + "ß".encode()[:1]
    assert "".join([decoder.feed([b]) for b in coded] + [decoder.finish()]) == coded.decode(errors="replace")


def _plain_links(rows, aligner):
    """The same figures, from whole token lists of whole texts."""
    found, docs = [], Counter()
    for doc_id, text in rows:
        groups, sides = [], []
        if text:
            sides = [aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)]
            spelt = [[t[i] for i in ids] for t, ids in zip((aligner.bytes_a, aligner.bytes_b), sides)]
            if {b"".join(s) for s in spelt} == {(" " + text).encode()}:
                ends = [np.cumsum([len(x) for x in s]) for s in spelt]
                cuts = [0, *np.intersect1d(*ends).tolist()]
                groups = [[[i for i, e in zip(ids, end) if lo < e <= hi] for ids, end in zip(sides, ends)]
                          for lo, hi in zip(cuts, cuts[1:])]
        links = [(x, y) for a, b in groups for x in a for y in b]
        docs.update(set(links))
        found.append((doc_id, groups, links))
    best = defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    for doc_id, groups, links in found:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
               sum(docs[p] == best[p[0]] for p in links), sum(docs[p] for p in links),
               hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_links_match_a_plain_count(spark):
    spec, model = _read("byte_bpe_50k.json"), _read("piece_bpe_32k.model", "rb")
    rows = [*enumerate(_odd_texts()), (1, "the same words again"), (1, "the same words again"), (None, "the words"), (2, None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5).selectExpr("*", "1 AS block", "'x' AS part")
    got = [tuple(r) for r in token_links.linked_tokens(docs, spec, model).collect()]
    assert sorted(got, key=str) == sorted(_plain_links(rows, token_links.Aligner(spec, model)), key=str)
    assert token_links.linked_tokens(docs.limit(0), spec, model).count() == 0


def test_stored_documents_keep_all_rows(spark, sf_dir):
    small = os.path.join(os.path.dirname(sf_dir), "sf0.001")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    library = Tokenizer.from_str(_read("word_bpe_49k.json"))
    coded = {r.doc_id: r for r in jobs.streamed_round_trip(spark, small).collect()}
    linked = {r.doc_id: r for r in jobs.tokenizer_alignment(spark, small).collect()}
    for doc in docs.collect():
        ids = library.encode(doc.text or "", add_special_tokens=False).ids
        assert coded[doc.doc_id].n_tokens == len(ids)
        assert coded[doc.doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert linked.pop(doc.doc_id).n_links >= (1 if doc.text else 0)
    assert not linked


def test_byte_pair_round_trip_query(spark, sf_dir):
    """Every stored text comes back whole."""
    small = os.path.join(os.path.dirname(sf_dir), "sf0.001")
    got = {r.doc_id: r for r in jobs.byte_pair_round_trip(spark, small).collect()}
    for doc in spark.read.parquet(f"{small}/documents.parquet").collect():
        assert got.pop(doc.doc_id).decoded_sha256 == hashlib.sha256((doc.text or "").encode()).hexdigest()
    assert not got
