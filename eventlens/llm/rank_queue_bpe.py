"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

A text is split into pre-tokens; each is merged on its own, always joining the adjacent
pair of lowest rank, the leftmost of equals. The pairs wait in one bucket per rank, and a
tree of 64-bit words marks the buckets in use, so the next rank is found by a few
find-first-set steps however many pairs wait. Entries whose pair has changed since are
skipped when they come up. All new pre-tokens of a batch share one queue, and a bucket is
merged with a few numpy steps, so neither many short pre-tokens nor a very long one cost a
Python step per byte.

Null and empty texts have no ids and decode to nothing.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.llm.words import text_groups

#: Every match of this pattern is a pre-token.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that \s stands for in PRE_TOKEN.
WHITE = r"\t-\r \x85\xa0  -     　"
#: White space and the run of other characters after it. Every pre-token lies in one match.
CHUNK = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: Chunks that a Python worker remembers; beyond this, new ones are forgotten after their batch.
MAX_REMEMBERED = 100_000
MAX_REMEMBERED_CHARS = 48


class RankQueue:
    """Buckets of positions by rank. Bit r of the lowest level says that bucket r is in use;
    a bit of a higher level, that a 64-bit word below it has a bit set."""

    def __init__(self, ranks: int) -> None:
        self.levels: list[list[int]] = []
        while not self.levels or ranks > 1:
            ranks = (ranks + 63) >> 6
            self.levels.append([0] * ranks)
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, rank: int, positions: np.ndarray) -> None:
        if rank in self.buckets:
            self.buckets[rank].append(positions)
            return
        self.buckets[rank] = [positions]
        for level in self.levels:
            word, bit = rank >> 6, 1 << (rank & 63)
            used = level[word]
            level[word] = used | bit
            if used:
                break
            rank = word

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank in use, with its positions in ascending order."""
        if not self.levels[-1][0]:
            return None
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank << 6 | (word & -word).bit_length() - 1
        at = rank
        for level in self.levels:
            word = at >> 6
            level[word] ^= 1 << (at & 63)
            if level[word]:
                break
            at = word
        found = self.buckets.pop(rank)
        return rank, found[0] if len(found) == 1 else np.unique(np.concatenate(found))

    def push_all(self, pair: np.ndarray, positions: np.ndarray) -> None:
        """Adds each position to the bucket of its rank in ``pair``."""
        if not len(positions):
            return
        ranks = pair[positions]
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)]
        for a, b in zip(cuts, cuts[1:]):
            self.push(int(ranks[a]), positions[a:b])


class _Partners:
    """For each token the sorted tokens that it can be joined with, and the joint ranks."""

    def __init__(self, own: np.ndarray, other: np.ndarray, joint: np.ndarray) -> None:
        order = np.lexsort((other, own))
        self.other, self.joint = other[order], joint[order]
        self.bounds = np.searchsorted(own[order], np.arange(own.max(initial=0) + 2)).tolist()

    def __getitem__(self, token: int) -> tuple[np.ndarray, np.ndarray]:
        if token + 1 >= len(self.bounds):
            return self.other[:0], self.joint[:0]
        part = slice(self.bounds[token], self.bounds[token + 1])
        return self.other[part], self.joint[part]


class BytePairs:
    """Encoder and decoder for a table of token bytes to ranks.

    The bytes of every token must themselves merge to that token, as in any trained table.
    A merge then never opens a pair of lower rank, so that all places where the lowest pair
    stands can be merged at once.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.byte_pairs = np.full(1 << 16, -1, np.int32)
        splits = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                  if t[:i] in ranks and t[i:] in ranks]
        left, right, joint = np.array(splits, np.int32).reshape(-1, 3).T
        for token, rank in ranks.items():
            if len(token) == 2:
                self.byte_pairs[token[0] << 8 | token[1]] = rank
        # for each token the tokens that can follow or precede it, with the joint ranks
        self.next, self.previous = _Partners(left, right, joint), _Partners(right, left, joint)
        self.pre_token = regex.compile(PRE_TOKEN)
        self.remembered: dict[str, bytes] = {}
        longer = [t for t in ranks if len(t) > 1]
        ids, _ = self.merge(b"".join(longer), np.cumsum([0, *map(len, longer)]))
        if ids.tolist() != [ranks[t] for t in longer]:
            raise ValueError("some tokens' bytes do not merge to the token")

    def merge(self, joined: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first byte of each) of the pre-tokens joined[starts[i]:starts[i + 1]].

        Their parts form one linked list, in which no pair crosses from one pre-token to the next.
        """
        data = np.frombuffer(joined, np.uint8)
        n = len(data)
        opens = np.zeros(n + 1, bool)
        opens[starts] = True
        token = np.append(self.of_byte[data], 0)
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        pair = np.full(n + 1, -1, np.int32)  # rank of the part at a position joined with the next part
        if n > 1:
            pair[:n - 1] = self.byte_pairs[data[:-1].astype(np.int32) << 8 | data[1:]]
        pair[:n][opens[1:]] = -1
        alive = np.ones(n, bool)
        queue = RankQueue(len(self.tokens))
        queue.push_all(pair, np.flatnonzero(pair >= 0).astype(np.int32))
        while item := queue.pop():
            rank, at = item
            at = at[pair[at] == rank]  # entries whose pair has changed are stale
            if not len(at):
                continue
            overlaps = after[at[:-1]] == at[1:]
            if overlaps.any():  # of a run of overlapping pairs every second one, from the left
                index = np.arange(len(at))
                head = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, index))
                at = at[(index - head) % 2 == 0]
            gone = after[at]
            following = after[gone]
            after[at], before[following] = following, at
            token[at], alive[gone] = rank, False
            pair[gone] = pair[at] = -1
            right = at[~opens[following]]
            left = before[at[~opens[at]]]
            for places, others, (partners, joint) in (
                    (right, after[right], self.next[rank]), (left, left, self.previous[rank])):
                if len(places):
                    pair[places] = -1
                    if len(partners):
                        found = np.searchsorted(partners, token[others])
                        found[found == len(partners)] = 0
                        joins = partners[found] == token[others]
                        pair[places[joins]] = joint[found[joins]]
            changed = np.concatenate([right, left])
            queue.push_all(pair, changed[pair[changed] >= 0])
        kept = np.flatnonzero(alive)
        return token[kept], kept

    def _learn(self, chunks: list[str]) -> None:
        """Remembers the ids of new chunks."""
        joined = "".join(chunks)
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        if any(c[-1].isspace() or not c[0].isspace() for c in chunks):  # might run into a neighbour
            pieces = [p for c in chunks for p in self.pre_token.findall(c)]
        else:
            pieces = self.pre_token.findall(joined)
        data = joined.encode()
        first_bytes = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        at_byte = np.append(first_bytes, len(data))
        starts = at_byte[np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))]
        ids, places = self.merge(data, np.append(0, starts))
        cuts = np.searchsorted(places, at_byte[np.append(0, np.cumsum(lengths))]) * 4
        packed, cuts = ids.astype("<u4").tobytes(), cuts.tolist()
        self.remembered.update(zip(chunks, [packed[a:b] for a, b in zip(cuts, cuts[1:])]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        chunks = [CHUNK.findall(t) for t in texts]
        new = set().union(*chunks).difference(self.remembered)
        usual = [c for c in new if c[0].isspace() and not c[-1].isspace()]
        for some in (usual, list(new.difference(usual)) if len(usual) < len(new) else []):
            if some:
                self._learn(some)
        get = self.remembered.__getitem__
        out = [b"".join(map(get, c)) for c in chunks]
        full = len(self.remembered) > MAX_REMEMBERED
        for chunk in new:
            if full or len(chunk) > MAX_REMEMBERED_CHARS:
                del self.remembered[chunk]
        return out


def parse_ranks(lines: str) -> dict[bytes, int]:
    """Ranks from lines of a token's bytes in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines())}


@lru_cache(maxsize=1)
def _codec(lines: str) -> BytePairs:
    return BytePairs(parse_ranks(lines))


def decode_ids(ids: bytes, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> str:
    """Text of a rank file. It is read once, where the job is defined, and travels with the
    tasks, so executors need no file of their own."""
    with open(path, encoding="ascii") as f:
        return f.read()


def encode(text: Column | str, rank_lines: str) -> Column:
    """Ids of a text column: a binary of little-endian unsigned 32-bit integers."""
    def run(texts: pa.Array) -> pa.Array:
        codec, out = _codec(rank_lines), []
        for some in text_groups(texts):
            out += codec.encode(some)
        return pa.array(out, pa.binary())

    return F.arrow_udf(run, "binary").asNondeterministic()(text)


def decode(ids: Column | str, rank_lines: str) -> Column:
    """Bytes of the text that ``encode`` turned into ``ids``."""
    def run(rows: pa.Array) -> pa.Array:
        tokens = _codec(rank_lines).tokens
        return pa.array([decode_ids(r.as_py() or b"", tokens) for r in rows], pa.binary())

    return F.arrow_udf(run, "binary").asNondeterministic()(ids)


def round_trip(text: Column | str, rank_lines: str) -> Column:
    """(ids, decoded): what ``encode`` gives and what ``decode`` makes of it, in one Python worker
    with one vocabulary, where two columns would keep two of each alive."""
    def run(texts: pa.Array) -> pa.Array:
        codec, ids, decoded = _codec(rank_lines), [], []
        for some in text_groups(texts):
            found = codec.encode(some)
            ids.append(pa.array(found, pa.binary()))
            decoded.append(pa.array([decode_ids(i, codec.tokens) for i in found], pa.binary()))
        none = [pa.array([], pa.binary())]
        return pa.StructArray.from_arrays([pa.concat_arrays(ids or none), pa.concat_arrays(decoded or none)], ["ids", "decoded"])

    return F.arrow_udf(run, "struct<ids: binary, decoded: binary>").asNondeterministic()(text)
