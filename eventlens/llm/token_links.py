"""How two tokenizers cut the same texts, and which of their tokens go together.

The byte offsets at which tokens of both end cut a text into groups. Within a group every token
of one side is linked with every token of the other. A pair of ids counts once for each
document that links it, over the whole corpus.

Counting works on sorted, compressed runs. Texts are read in blocks. Each block writes, for
every part of the first side's ids, one run: its distinct pairs in order of the first side, with
the documents that link them. One task merges the runs of a part through a heap. The pairs of
one id come together there, so their totals and the highest of them are known as soon as the id
has passed, and go back to each run in that run's own order. A run names a pair once, however
many documents link it, so frequent tokens weigh no more than others. Last, each block adds up
what its documents' links count.

Documents whose tokens do not spell the text exactly, and null or empty ones, have no tokens.
Rows that repeat an id, or have none, are documents of their own.
"""

from __future__ import annotations

import hashlib
import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.rank_queue_bpe import CHUNK
from eventlens.llm.stream_bpe import byte_alphabet
from eventlens.llm.words import text_groups
from eventlens.sources.tables import stored

#: Text that one block holds; a longer text is a block of its own.
BLOCK_BYTES = 3 << 20
#: Chunks whose tokens a Python worker remembers from one block to the next, and their length at most.
MAX_REMEMBERED, MAX_REMEMBERED_CHARS = 100_000, 48
SPACE = "▁"  # stands for a space in sentencepiece vocabularies

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUN = "pairs binary, n_docs binary, docs binary, times binary"
#: A document has a slot in its block, a run a part.
RECORD = f"block long, slot int, {DOCUMENT}, part int, {RUN}"
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def unpack(run: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(run), kind)


def _ids(tokens: list[int]) -> bytes:
    return array("i", tokens).tobytes()


def _distinct(group: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, token, times) of the distinct tokens of each group, in order."""
    keys, times = np.unique(group << 32 | token, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places first[i], first[i] + 1 ... of every span, one span after the other."""
    return np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())


class Aligner:
    """Aligns a byte-level vocabulary (a tokenizers file) with a sentencepiece model."""

    def __init__(self, tokenizer_json: str, piece_model: bytes) -> None:
        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        of = byte_alphabet()
        vocab = self.a.get_vocab()
        self.bytes_a = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.bytes_a[i] = bytes(of[c] for c in token) if all(c in of for c in token) else token.encode()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        self.lengths_a, self.lengths_b = (np.array([*map(len, t)], np.int64) for t in (self.bytes_a, self.bytes_b))
        digits = [str(i).encode() for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.digits = np.array(digits).view(np.uint8).reshape(len(digits), -1)  # padded with zeros
        self.dummy = self.b.piece_to_id(SPACE)
        # white space that a piece can hold after other characters: texts with it are not cut into chunks
        self.inner = {" " if c == SPACE else c for p in pieces if p.strip(SPACE) for c in p[1:] if c.isspace() or c == SPACE}
        probe = " a b,  c\n d \n\n e"
        cut = [i for c in CHUNK.findall(probe) for i in self._ids_a([c])[0]]
        self.cuts = cut == self._ids_a([probe])[0]
        self.remembered: dict[str, tuple[bytes, bytes]] = {}

    def _ids_a(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]

    def _cut(self, text: str) -> list[str]:
        """Pieces of the text into which no token runs from the one before."""
        return [text] if not self.cuts or any(c in text[1:] for c in self.inner) else CHUNK.findall(text)

    def _learn(self, chunks: list[str]) -> dict[str, tuple[bytes, bytes]]:
        """Both sides' ids of each chunk; none if they do not spell it."""
        # the model puts a space before what it reads; chunks that begin with another white space lose it again
        ids_b = self.b.encode([c[1:] if c[0] == " " else c for c in chunks], num_threads=1)
        out = {}
        for chunk, a, b in zip(chunks, self._ids_a(chunks), ids_b):
            if chunk == " ":
                b = [self.dummy]  # nothing is left of it to put a space before
            elif chunk[0] != " ":
                b = b[1:] if b[:1] == [self.dummy] else []
            same = b"".join([self.bytes_a[i] for i in a]) == chunk.encode() == b"".join([self.bytes_b[i] for i in b])
            out[chunk] = (_ids(a), _ids(b)) if same else (b"", b"")
        return out

    def align(self, coded: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """(sizes, groups, n_pairs, pairs, times) of chunks with these ids: n_a, n_b, n_groups and
        n_links of each, its groups as text, and its distinct pairs with how often it links them."""
        a, b = (np.frombuffer(b"".join([c[k] for c in coded]), np.int32).astype(np.int64) for k in (0, 1))
        n_a, n_b = (np.array([len(c[k]) // 4 for c in coded], np.int64) for k in (0, 1))
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        to_a, to_b = np.cumsum(in_a), np.cumsum(in_b)
        chunk = np.repeat(np.arange(len(coded)), n_a)[to_a - 1]  # of each group
        sizes = np.stack([n_a, n_b, np.bincount(chunk, minlength=len(coded)),
                          np.bincount(chunk, in_a * in_b, len(coded)).astype(np.int64)], 1)

        (left, x, n), (right, y, m) = _distinct(group_a, a), _distinct(group_b, b)
        some = np.bincount(right, minlength=len(cuts))
        size = some[left]
        other = _spread((np.cumsum(some) - some)[left], size)
        pairs, times = np.repeat(x, size) << 32 | y[other], np.repeat(n, size) * m[other]
        n_pairs = np.bincount(np.repeat(chunk[left], size), minlength=len(coded))

        # "a,a|b;a|b,b": each id with the mark that follows it
        text = np.zeros((len(a) + len(b), self.digits.shape[1] + 1), np.uint8)
        place_a, place_b = np.arange(len(a)) + (to_b - in_b)[group_a], np.arange(len(b)) + to_a[group_b]
        text[place_a, :-1], text[place_b, :-1] = self.digits[a], self.digits[b]
        text[:, -1] = ord(",")
        text[place_a[to_a - 1], -1], text[place_b[to_b - 1], -1] = ord("|"), ord(";")
        written = text != 0
        ends = np.append(0, np.cumsum(written.sum(1)))[np.append(0, np.cumsum(n_a + n_b))].tolist()
        text = text[written].tobytes()
        return sizes, [text[i:j] for i, j in zip(ends, ends[1:])], n_pairs, pairs, times

    def block(self, texts: list[str]) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """(sizes, groups, slot, pair, times): as ``align``, for whole texts; ``slot`` is a pair's text."""
        cut = [self._cut(" " + t) if t else [] for t in texts]
        names = list(set().union(*cut))
        new = self._learn([c for c in names if c not in self.remembered])
        coded = [new.get(c) or self.remembered[c] for c in names]
        if len(self.remembered) < MAX_REMEMBERED:
            self.remembered.update((c, x) for c, x in new.items() if len(c) <= MAX_REMEMBERED_CHARS)
        each, written, n_pairs, pairs, times = self.align(coded)
        place = {c: i for i, c in enumerate(names)}
        chunk = np.fromiter((i for c in cut for i in map(place.__getitem__, c)), np.int64)
        slot = np.repeat(np.arange(len(texts)), [len(c) for c in cut])
        spelt = np.bincount(slot, each[chunk, 0] == 0, len(texts)) == 0
        sizes = np.stack([np.bincount(slot, each[chunk, k], len(texts)) for k in range(4)], 1).astype(np.int64)
        sizes[~spelt] = 0
        written = dict(zip(names, written))
        groups = [b"".join(map(written.__getitem__, c))[:-1] if ok else b"" for c, ok in zip(cut, spelt)]
        one, often = np.unique((slot << 32 | chunk)[spelt[slot]], return_counts=True)
        which = one & 0xFFFFFFFF
        size = n_pairs[which]
        at = _spread((np.cumsum(n_pairs) - n_pairs)[which], size)
        return sizes, groups, np.repeat(one >> 32, size), pairs[at], times[at] * np.repeat(often, size)


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    return Aligner(tokenizer_json, piece_model)


def _heads(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1])[:len(sorted_keys)])


def runs(slot: np.ndarray, pair: np.ndarray, times: np.ndarray, parts: int) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
    """(part, pairs, n_docs, docs, times) of each part that a block has links in."""
    order = np.lexsort((slot, pair, (pair >> 32) % parts))
    slot, pair, times = slot[order], pair[order], times[order]
    first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (slot[1:] != slot[:-1]))[:len(pair)])
    times = np.add.reduceat(times, first) if len(first) else times
    slot, pair = slot[first], pair[first]
    part = (pair >> 32) % parts
    for lo, hi in zip(starts := _heads(part), [*starts[1:], len(part)]):
        heads = _heads(pair[lo:hi])
        yield (int(part[lo]), pack(pair[lo:hi][heads]), pack(np.diff(np.append(heads, hi - lo)).astype(np.uint32)),
               pack(slot[lo:hi].astype(np.uint32)), pack(times[lo:hi].astype(np.uint32)))


def merged_counts(pairs: list[np.ndarray], n_docs: list[np.ndarray]) -> list[np.ndarray]:
    """For each run, in its own order, twice the total of every pair, plus one if no other pair of
    the same first id has a higher total. Runs are read side by side, one first id at a time."""
    heads = [_heads(p >> 32) for p in pairs]
    ends = [[*h[1:].tolist(), len(p)] for h, p in zip(heads, pairs)]
    sides = [(p[h] >> 32).tolist() for h, p in zip(heads, pairs)]
    out = [np.zeros(len(p), np.int64) for p in pairs]
    heap = [(s[0], run, 0) for run, s in enumerate(sides) if s]
    heapq.heapify(heap)
    while heap:
        side, spans = heap[0][0], []
        while heap and heap[0][0] == side:
            _, run, k = heap[0]
            spans.append((run, ends[run][k - 1] if k else 0, ends[run][k]))
            if k + 1 < len(sides[run]):
                heapq.heapreplace(heap, (sides[run][k + 1], run, k + 1))
            else:
                heapq.heappop(heap)
        keys, place = np.unique(np.concatenate([pairs[r][i:j] for r, i, j in spans]), return_inverse=True)
        total = np.bincount(place, np.concatenate([n_docs[r][i:j] for r, i, j in spans]), len(keys)).astype(np.int64)
        back, at = (2 * total + (total == total.max()))[place], 0
        for r, i, j in spans:
            out[r][i:j] = back[at:at + j - i]
            at += j - i
    return out


def _read_blocks(tokenizer_json: str, piece_model: bytes, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, number = None, TaskContext.get().partitionId() << 32
        for batch in batches:
            aligner, done = _aligner(tokenizer_json, piece_model), 0
            for texts in text_groups(batch.column(1), BLOCK_BYTES):
                sizes, groups, *links = aligner.block(texts)
                n = len(texts)
                rows = list(runs(*links, parts))
                none, blank = pa.nulls(n), pa.nulls(len(rows))
                digests = [hashlib.sha256(g).hexdigest() if g else "" for g in groups]
                columns = [(pa.array(np.arange(n, dtype=np.int32)), blank), (batch.column(0)[done:done + n], blank),
                           *((pa.array(c), blank) for c in sizes.T), (pa.array(digests, pa.string()), blank),
                           *((none, pa.array(c, t)) for c, t in zip(zip(*rows) if rows else [[]] * 5,
                                                                   [pa.int32()] + [pa.binary()] * 4))]
                schema = schema or [pa.int32(), *[pa.int64()] * 5, pa.string(), pa.int32(), *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n + len(rows), number)),
                     *(pa.concat_arrays([x.cast(t), y.cast(t)]) for (x, y), t in zip(columns, schema))],
                    [c.split()[0] for c in RECORD.split(", ")])
                number, done = number + 1, done + n

    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, part, counts) of the runs of some whole parts."""
    keys, pairs, n_docs = [], [], []
    for batch in batches:
        keys.append(batch.select(["block", "part"]))
        pairs += [unpack(x, "<i8") for x in batch["pairs"].to_pylist()]
        n_docs += [unpack(x, "<u4") for x in batch["n_docs"].to_pylist()]
    if keys:
        counts = merged_counts(pairs, n_docs)
        table = pa.Table.from_batches(keys).append_column("counts", pa.array(map(pack, counts), pa.binary()))
        yield from table.to_batches(max_chunksize=1000)


def _add_up(table: pa.Table) -> pa.Table:
    """The documents of one block with what their links count."""
    docs = table.filter(table["slot"].is_valid()).sort_by("slot")
    best, total = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    answers = table.filter(table["counts"].is_valid())
    counts = dict(zip(answers["part"].to_pylist(), answers["counts"].to_pylist()))
    run = table.filter(table["docs"].is_valid())
    for part, n_docs, slots, times in zip(*(run[c].to_pylist() for c in ("part", "n_docs", "docs", "times"))):
        slots, times = unpack(slots, "<u4"), unpack(times, "<u4").astype(np.int64)
        count = np.repeat(unpack(counts[part], "<i8"), unpack(n_docs, "<u4"))
        np.add.at(total, slots, times * (count >> 1))
        np.add.at(best, slots, times * (count & 1))
    out = docs.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))
    return out.select([c.split()[0] for c in COUNTED.split(", ")])


def linked_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its tokens on both sides, groups and links, the links
    whose count is the highest of their first id, and the sum of all links' counts."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    records = stored(docs.select(F.col("doc_id").cast("long"), "text")
                     .mapInArrow(_read_blocks(tokenizer_json, piece_model, parts), RECORD), "token_runs")
    counts = (records.where("part IS NOT NULL").select("block", "part", "pairs", "n_docs").repartition(parts, "part")
              .mapInArrow(_count, "block long, part int, counts binary"))
    both = records.drop("pairs").unionByName(counts, allowMissingColumns=True)
    return both.groupBy("block").applyInArrow(_add_up, COUNTED)
