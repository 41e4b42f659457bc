"""Text operators against brute-force versions, exact round trips and held-out labels.

All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from eventlens.llm import (
    byte_cnn, chat_masks, decision_list, parity_join, phrase_index, rank_queue_bpe, token_shards,
)
from eventlens.llm.jobs import tokenizer_file
from eventlens.sources.tables import new_output_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = ["", None, " \n\t ", "a", "A b\nA b\n\nA b", "x\r\nx\r\n", "é É ß 中文 \x85 \x1c", "z" * 3000, "ab " * 900,
       "one two three four five six seven eight one two three four five six seven eight"]


def sentence(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiostrn") for _ in range(rng.randint(2, 8))) for _ in range(words))


def with_ids(spark, texts):
    """Rows with an extra column named like the operators' results."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, size string")


def test_statistics_match_brute_force():
    def count(text):
        text = text or ""
        words = WORD.findall(text)
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))

    texts = ODD + [sentence(1) + " $$ |", sentence(2) + "\n" + sentence(2)]
    got = decision_list._statistics(pa.array(texts)).to_pylist()
    assert [tuple(g.values())[:5] for g in got] == [count(t) for t in texts]


def test_rules_find_planted_thresholds_and_become_conditions(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"a": rng.random(900), "b": rng.random(900)})
    bad = ((rows.a > 0.8) | ((rows.b < 0.2) & (rows.a > 0.4))).to_numpy()
    rules = decision_list.learn_rejections(rows, bad)
    kept = spark.createDataFrame(rows).select(decision_list.verdict(rules, {"a": F.col("a"), "b": F.col("b")})).toPandas()
    assert (kept.iloc[:, 0].to_numpy() == ~bad).mean() > 0.97
    assert decision_list.learn_rejections(rows, np.zeros(900, bool)) == []


def test_rules_keep_clean_rows_with_their_columns(spark):
    docs = with_ids(spark, [*ODD, sentence(4), sentence(4)])
    kept = decision_list.keep_clean(docs, [])
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [10, 11]
    assert decision_list.keep_clean(docs.limit(0), []).count() == 0


def test_byte_pairs_match_tiktoken_and_decode_back(spark):
    lines = rank_queue_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    expected = tiktoken.Encoding("own", pat_str=rank_queue_bpe.PRE_TOKEN, special_tokens={},
                                 mergeable_ranks=rank_queue_bpe.parse_ranks(lines))
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice(" \n\t'aabsthe éñ中12,.!$ \x85\x1c") for _ in range(rng.randint(0, 40)))
                   for _ in range(3000)]
    ids = with_ids(spark, texts).select("doc_id", "text", rank_queue_bpe.encode("text", lines).alias("ids"))
    for row in ids.withColumn("back", rank_queue_bpe.decode("ids", lines)).collect():
        text = row.text or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == expected.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


@pytest.mark.parametrize("values", [[], [5], [0, 0, 0], list(range(0, 40_000, 7)), [-5, -5, 0, 10**15]])
def test_elias_fano_returns_every_value(values):
    coded = token_shards.EliasFano(token_shards.EliasFano.code(np.array(values, np.int64)))
    assert coded.all().tolist() == values
    assert [coded[i] for i in range(0, len(values), 1 + len(values) // 500)] == values[::1 + len(values) // 500]


def test_token_shards_read_back(spark):
    texts = [*ODD, "It's 'S. don't, A.b., 12.5 ½. İstanbul ΑΣ."]
    rows = [(i * 7, t) for i, t in enumerate(texts)] + [(None, "no id"), (7, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folder = new_output_dir(spark, "shards")
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    manifest = token_shards.write_shards(docs, folder, tokenizer, 1)
    got = token_shards.document_table(manifest, folder).orderBy("start").collect()
    plain = token_shards.Tokenizer.from_str(tokenizer)
    want = Counter((i, zlib.crc32(np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()))
                   for i, t in rows)
    assert Counter((r.doc_id, r.ids_crc32) for r in got) == want
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    empty = new_output_dir(spark, "shards")
    assert token_shards.document_table(token_shards.write_shards(docs.limit(0), empty, tokenizer, 1), empty).count() == 0


def test_words_keep_their_ids_when_letters_end_in_marks():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        coder = token_shards.WordIds(f.read())
    texts = ["\u0130. x\u0130,\n", "\u0958., \u0958", "e\u0301. E\u0301,", "12. don't., ...", "\u00b2. \u4e2d."]
    for text, ids in zip(texts, coder.encode(texts)):
        assert np.frombuffer(ids, coder.type).tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_stay_whole_for_tokenizers_that_join_words():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        coder = token_shards.WordIds(f.read())
    texts = [t or "" for t in ODD] + ["One, two.\nThree  four"]
    want = [coder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, coder.type).tolist() for ids in coder.encode(texts)] == want


def test_network_learns_marks_and_repeats():
    texts = [sentence(i) for i in range(150)] + [sentence(i).replace(" ", "$$ ") for i in range(150, 220)]
    texts += [" ".join([sentence(i, 1)] * 40) for i in range(220, 290)]
    good = np.array([1] * 150 + [0] * 140)
    test = np.arange(len(texts)) % 4 == 2
    net = byte_cnn.fit([t for t, held in zip(texts, test) if not held], good[~test])
    scores = np.concatenate([net.score(b) for b in byte_cnn.blocks(pa.array(texts + ODD))])
    assert ((scores[:len(texts)] >= 0.7) == good)[test].mean() > 0.95
    assert len(scores) == len(texts) + len(ODD) and ((scores >= 0) & (scores <= 1)).all()


def test_scores_do_not_depend_on_other_texts():
    texts = [*ODD, *(sentence(i, 1 + i % 4) for i in range(30)), sentence(40)]
    net = byte_cnn.fit([sentence(i) for i in range(20)] + [sentence(i).replace(" ", "$$ ") for i in range(20)],
                       np.repeat([1, 0], 20))
    alone = [float(net.score(b)[0]) for t in texts for b in byte_cnn.blocks(pa.array([t], pa.string()))]
    for after in ["", "$$$$ $$$$ $$$$", "aei ost rnn aei"]:
        together = pa.array([x for t in texts for x in (t, after)], pa.string())
        scores = np.concatenate([net.score(b) for b in byte_cnn.blocks(together)])[::2]
        assert np.allclose(scores, alone, rtol=0, atol=1e-6)


def brute_components(texts):
    sets = []
    for t in texts:
        words = WORD.findall((t or "").translate({i: i + 32 for i in range(65, 91)}))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), root[i]) for i, s in enumerate(sets)]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(9)
    texts = [*ODD, "b", "B", "c"]
    base, passage = sentence(100, 90).split(), sentence(101, 45)
    for i in range(150):  # a large group with more and less similar members
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(30)}"
        texts.append(" ".join(words))
    texts += [f"{passage} {sentence(200 + i, 40)}" for i in range(60)]
    for i in range(60):
        words = sentence(300 + i % 20, rng.randint(4, 60)).split()
        texts.append(" ".join(words[rng.randint(0, 2):]))
    docs = with_ids(spark, texts)
    assert [tuple(r) for r in parity_join.near_duplicates(docs).orderBy("doc_id").collect()] == brute_components(texts)
    assert parity_join.near_duplicates(docs.limit(0)).count() == 0


def test_common_shingles_are_counted_in_every_text(spark):
    line = sentence(700, 12)
    docs = with_ids(spark, [f"{line} {sentence(710 + i, 30)}" for i in range(40)]).repartition(5)
    found = parity_join.common_bins(docs, 40)
    words = pa.array([line, sentence(710, 30)])
    shared, own = (found[parity_join._bins(s)] for block in parity_join.blocks(words) for s in parity_join.shingle_sets(block, 5))
    assert shared.all() and not own.any() and not parity_join.common_bins(docs, 41).any()


def test_texts_that_share_an_id_keep_their_own_links(spark):
    one, other = sentence(500), sentence(501)
    rows = [(5, f"{one} end"), (7, one), (7, other), (7, sentence(502)), (7, ""), (9, f"{other} end"), (11, sentence(503))]
    for some in (rows, rows[::-1]):
        docs = spark.createDataFrame(some, "doc_id long, text string").coalesce(1)
        got = sorted((r.doc_id, r.component_id) for r in parity_join.near_duplicates(docs).collect())
        assert got == [(5, 5), (7, 5), (7, 7), (7, 7), (7, 7), (9, 7), (11, 11)]


def test_sketches_never_lose_a_similar_pair():
    rng = np.random.default_rng(11)
    common = np.sort(rng.integers(0, 1 << 63, 40, dtype=np.uint64))
    for _ in range(1500):
        size = int(rng.integers(4, 120))
        a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        a[:rng.integers(0, min(size, 40) + 1)] = common[:1] if size < 5 else rng.choice(common)
        a = np.unique(np.concatenate([a, rng.choice(common, rng.integers(0, 40), replace=False)]))
        drop = int(len(a) * 0.2)
        b = a[rng.permutation(len(a))[rng.integers(0, drop + 1):]]
        b = np.unique(b)
        if len(b) * 100 >= 80 * len(a) and len(a) != len(b):
            x, y = parity_join.signatures(a, common), parity_join.signatures(b, common)
            _, i, j = np.intersect1d(x >> np.uint64(1), y >> np.uint64(1), return_indices=True)
            assert ((x[i] | y[j]) & np.uint64(1)).any()  # they meet in the band of one's own size


def test_sketches_of_a_large_group_differ_in_few_bits_whatever_their_sign():
    for x in (0, 5, -7, -1):
        y = x ^ (1 - (1 << 63))  # two bits apart, the sign among them
        table = pa.table({"block": [0, 0], "root": [1, 2], "size": [9, 9],
                          **{c: pa.array([x, y] if c == "s0" else [3, 3], pa.int64()) for c in parity_join.SKETCH}})
        assert {(int(a), int(b)) for left, right in parity_join._near_pairs(table, 0, 0) for a, b in zip(left, right)} == {(0, 1), (1, 0)}


def test_phrases_match_brute_force(spark):
    item, short = sentence(20, 30), "Only four words here"
    texts = [*ODD, f"{sentence(21)} {item.upper()} end", " ".join(item.split()[3:13]), " ".join(item.split()[3:12]),
             f"x {short}, {short}!", "only four words"]
    docs = with_ids(spark, texts)
    items = spark.createDataFrame([(7, item), (8, short), (9, None), (7, item)], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, sorted(r.item_ids)) for r in phrase_index.contamination(docs, items).collect()}
    n = len(ODD)
    assert {i: v for i, v in got.items() if v[0]} == {n: (30, [7]), n + 1: (10, [7]), n + 3: (8, [8])}
    assert len(got) == len(texts)
    wins = phrase_index.windows(items)
    index = phrase_index.build_index(docs, wins.select(F.explode("terms").alias("term")))
    near = {tuple(r) for r in phrase_index.find_near(index, wins, 12).collect()}
    assert {(n, 7), (n + 1, 7), (n + 3, 8)} <= near


def test_rows_that_share_an_id_or_have_none_are_one_document(spark):
    item = sentence(20, 12)
    docs = spark.createDataFrame([(1, f"a {item}"), (1, f"{item} b c"), (1, "clean"), (None, f"x {item}"), (None, None), (2, item[:9])],
                                 "doc_id long, text string")
    found = phrase_index.contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found}
    assert len(found) == 3 and got[1] == (28, 24, [7]) and got[None] == (13, 12, [7]) and got[2][1:] == (0, [])


def test_chat_masks_cover_assistant_texts_only(spark):
    said = "</s>[INST] ok [/INST] <|end|> <\\|end|>"
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 2, "assistant", None), (1, 3, "assistant", "\n\nHé 中"),
            (2, 0, None, "hi"), (2, None, "system\n", "first"), (None, 1, "assistant", "x" * 5000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        formatted = chat_masks.format_conversations(turns, f.read())
    got = {r.conv_id: r for r in chat_masks.conversation_digests(formatted).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1].turns_sha256 == sha("".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows[:4]))
    assert got[1].loss_sha256 == sha(said + "\n\nHé 中") and got[1].n_turns == 4
    assert got[2].turns_sha256 == sha("system\n\nfirst\n\nhi\n") and got[2].loss_chars == 0
    assert got[None].loss_chars == 5000 and "TOKENIZER_DIR" in os.environ
