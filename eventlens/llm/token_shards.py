"""Token ids in binary shard files with Elias-Fano coded document boundaries.

A shard file holds the ids of many documents one after the other, in ascending order of
document id, then two monotone sequences: the documents' ids and where each one begins.
Both are Elias-Fano coded: the low bits of each value are packed, the high bits stand in
unary in a bit vector, and the position of every 256th set bit is kept, so that any value
is found by reading a few bytes. That takes about 2 + log2(ids per document) bits for a
boundary instead of 64.

Layout, little-endian: ids, boundaries, document ids, footer. The ids are unsigned 16-bit
integers if the vocabulary allows it, else 32-bit ones.

Tasks write whole files under names of their own; the returned manifest lists those of the
attempts that succeeded, so a lost executor or a repeated attempt leaves at most an unlisted
file. A document without an id comes first and reads back with a null id; equal ids stay
separate documents; a null text counts as empty.
"""

from __future__ import annotations

import struct
import unicodedata
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.words import text_groups

MAGIC = b"IDSHARD1"
SELECT_EVERY = 256
FOOTER = "<6Q8s"
SEQUENCE = "<qQQQQ"
#: Words remembered by a Python worker; beyond this, new ones are forgotten after their batch.
MAX_REMEMBERED = 500_000
MANIFEST = "file string, first_doc long, n_docs long, n_tokens long"


class EliasFano:
    """A non-decreasing sequence of integers, read from its coded bytes."""

    def __init__(self, coded: bytes) -> None:
        self.base, self.size, self.low_bits, low_bytes, high_bytes = struct.unpack_from(SEQUENCE, coded)
        at = struct.calcsize(SEQUENCE)
        self.low = coded[at:at + low_bytes]
        self.high = coded[at + low_bytes:at + low_bytes + high_bytes]
        self.samples = np.frombuffer(coded, "<u8", offset=at + low_bytes + high_bytes)

    @staticmethod
    def code(values: np.ndarray) -> bytes:
        size = len(values)
        base = int(values[0]) if size else 0
        rest = values.astype(np.uint64) - np.uint64(base & (1 << 64) - 1)
        low_bits = max(0, (int(rest[-1]) // size).bit_length() - 1) if size else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        packed = [np.packbits((rest[i:i + 8192, None] >> shifts & np.uint64(1)).astype(np.uint8), bitorder="little")
                  for i in range(0, size, 8192)] if low_bits else []
        ones = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)
        bits = np.zeros(int(ones[-1]) + 1 if size else 0, np.uint8)
        bits[ones] = 1
        low, high = b"".join(p.tobytes() for p in packed), np.packbits(bits, bitorder="little").tobytes()
        return (struct.pack(SEQUENCE, base, size, low_bits, len(low), len(high)) + low + high
                + ones[::SELECT_EVERY].astype("<u8").tobytes())

    def __getitem__(self, i: int) -> int:
        """Value ``i``, from the set bit sampled before it."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        at, left = int(self.samples[i // SELECT_EVERY]), i % SELECT_EVERY
        byte = at >> 3
        word = self.high[byte] >> (at & 7) << (at & 7)
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        one = byte * 8 + (word & -word).bit_length() - 1
        start = i * self.low_bits
        field = int.from_bytes(self.low[start >> 3:(start + self.low_bits + 7) >> 3], "little")
        low = field >> (start & 7) & (1 << self.low_bits) - 1
        return self.base + ((one - i) << self.low_bits | low)

    def all(self) -> np.ndarray:
        """Every value, in order."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:self.size]
        out = (ones - np.arange(self.size)) << self.low_bits
        low = np.frombuffer(self.low, np.uint8)
        step = 8192  # groups that begin on a whole byte
        for i in range(0, self.size if self.low_bits else 0, step):
            n = min(step, self.size - i)
            bits = np.unpackbits(low[i * self.low_bits // 8:((i + n) * self.low_bits + 7) // 8], bitorder="little")
            fields = bits[:n * self.low_bits].reshape(n, self.low_bits).astype(np.int64)
            out[i:i + n] += fields @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return out + self.base


def _ends_in_letter(word: str) -> bool:
    """Whether the normalised word ends in a letter or digit. Some letters become a letter and a
    mark, and marks belong with the punctuation after them."""
    return unicodedata.normalize("NFC", word[-1:].lower())[-1:].isalnum()


class WordIds:
    """Ids of whole texts. Where the tokenizer lower-cases words and drops the blanks between
    them, each distinct word goes to it once and its ids are remembered; else whole texts do."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        one, comma, two, stop, three = self._ids(["one", ",", "two", ".", "three"])
        self.by_word = self._ids(["One, two.\nThree"]) == [one + comma + two + stop + three]
        self.remembered: dict[str, bytes] = {}
        self.bare: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(coded.ids, self.type).tobytes()
                for coded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remembers the ids of new words. The tokenizer lower-cases and parts letters from
        punctuation, so it sees the bare word only if that is new as well."""
        parts = []
        for word in words:
            core = word.rstrip(".,")
            if core == word or not _ends_in_letter(core):
                core = word
            tail = word[len(core):]
            parts.append((core.lower() if core.isascii() else core, tail))
        new = list({p for pair in parts for p in pair}.difference(self.bare))
        for i in range(0, len(new), 10_000):
            some = new[i:i + 10_000]
            self.bare.update(zip(some, self._ids(some)))
        for word, (core, tail) in zip(words, parts):
            self.remembered[word] = self.bare[core] + self.bare[tail]
        if len(self.bare) > MAX_REMEMBERED:
            for part in new:
                del self.bare[part]

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._ids(texts)
        words = [t.replace("\n", " ").split(" ") for t in texts]
        new = list(set().union(*words).difference(self.remembered))
        self._learn(new)
        get = self.remembered.__getitem__
        out = [b"".join(map(get, w)) for w in words]
        full = len(self.remembered) > MAX_REMEMBERED
        for word in new:
            if full or len(word) > 48:
                del self.remembered[word]
        return out


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location that all executors share."""
    if "://" not in path:
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_shards(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Writes the ids of ``docs`` (doc_id, text), each document's followed by ``end_id``, to
    files in ``folder``, and returns the stored manifest: one row per file. Files follow each
    other by document id; their sizes follow Spark's shuffle partitions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, store, out = None, None, None
        ids, sizes = [], []
        name = f"ids-{uuid.uuid4().hex}.bin"
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                coder = _word_ids(tokenizer_json)
                store, root = open_store(folder)
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}")
            end = np.array([end_id], coder.type).tobytes()
            ids.append(batch.column(0))
            for some in text_groups(batch.column(1)):
                coded = coder.encode(some)
                sizes += [len(c) // coder.type.itemsize + 1 for c in coded]
                out.write(b"".join(x for c in coded for x in (c, end)))
        if out is None:
            return
        keys = pa.chunked_array(ids).combine_chunks()
        known = keys.drop_null().to_numpy()
        starts = np.concatenate([[0], np.cumsum(sizes)])
        tables = [EliasFano.code(starts), EliasFano.code(known)]
        for coded in tables:
            out.write(coded)
        out.write(struct.pack(FOOTER, coder.type.itemsize, int(starts[-1]), len(tables[0]), len(tables[1]),
                              keys.null_count, len(sizes), MAGIC))
        out.close()
        yield pa.RecordBatch.from_pydict({
            "file": [name], "first_doc": pa.array([int(known[0]) if len(known) else None], pa.int64()),
            "n_docs": [len(sizes)], "n_tokens": [int(starts[-1])]})

    manifest = f"{folder}/manifest"
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, MANIFEST).write.parquet(manifest))
    return docs.sparkSession.read.schema(MANIFEST).parquet(manifest)


@dataclass
class Shard:
    """One shard file, open for reading."""

    file: pa.NativeFile

    def __post_init__(self) -> None:
        size = self.file.size()
        self.file.seek(size - struct.calcsize(FOOTER))
        width, self.n_tokens, starts, docs, self.without_id, self.n_docs, magic = struct.unpack(
            FOOTER, self.file.read())
        if magic != MAGIC:
            raise ValueError("not a shard file")
        self.type = np.dtype(f"<u{width}")
        self.file.seek(self.n_tokens * width)
        self.starts = EliasFano(self.file.read(starts))
        self.doc_ids = EliasFano(self.file.read(docs))

    def ids(self, start: int, end: int) -> np.ndarray:
        self.file.seek(start * self.type.itemsize)
        return np.frombuffer(self.file.read((end - start) * self.type.itemsize), self.type)

    def document(self, i: int) -> np.ndarray:
        """Ids of the file's document ``i``."""
        return self.ids(self.starts[i], self.starts[i + 1])


def document_table(manifest: DataFrame, folder: str, most_ids: int = 1 << 22) -> DataFrame:
    """Per document, read from the files: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32 (checksum of its ids as 32-bit integers)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for batch in batches:
            for name, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(f"{root}/{name}") as file:
                    shard = Shard(file)
                    starts = shard.starts.all()
                    docs = pa.concat_arrays([pa.nulls(shard.without_id, pa.int64()),
                                             pa.array(shard.doc_ids.all(), pa.int64())])
                    i = 0
                    while i < shard.n_docs:
                        j = max(i + 1, int(np.searchsorted(starts, starts[i] + most_ids, "right")) - 1)
                        ids = memoryview(shard.ids(int(starts[i]), int(starts[j])).astype("<u4").tobytes())
                        cuts = ((starts[i:j + 1] - starts[i]) * 4).tolist()
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": docs[i:j], "start": starts[i:j] + base, "n_tokens": np.diff(starts[i:j + 1]),
                            "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64())})
                        i = j

    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    tasks = max(1, manifest.count())
    return placed.repartition(tasks).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
