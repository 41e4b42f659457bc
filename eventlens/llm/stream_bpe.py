"""Byte-pair encoding as a streaming transducer, and the decoder that reverses it.

Merges apply in the order of the merge list. Text that follows can only change earlier tokens
by a chain: a token joins its right neighbour where it otherwise would not, which frees the
token before it for a later merge, and so on. Every link of such a chain needs a merge further
down the list, whose right part begins with the token of the link before. The longest chain is
found once per vocabulary; it is the lookahead. A token that ends at least so many bytes before
the end of what was read is final and leaves at once, so a word of any length is merged in a
window of fixed size.

Texts are read word by word where the tokenizer treats words apart. The distinct words of some
texts are merged once, and a fixed number of words is remembered from one batch to the next. Added tokens in a text (such as an end-of-text
mark) are found as the tokenizer file says. Null and empty texts have no ids and decode to
empty text.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
import string
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.words import text_groups

#: Words whose ids a Python worker remembers, and how long such a word is at most.
MAX_REMEMBERED, MAX_REMEMBERED_CHARS = 300_000, 48
#: New words that go to the pre-tokenizer together.
WORDS_AT_ONCE = 20_000
#: Least number of bytes that the window moves on by.
STEP = 1024


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Bytes of following text that can change a token's end, for these merges in order.

    ``reach`` of a merge is how far back a change can run that starts with it: the length of its
    left part, plus the longest reach of a later merge whose right part begins with that left
    part. The two left parts stand side by side until the first merge applies, so a later merge
    does not count if the pair of them would have been merged before.
    """
    order = {pair: rank for rank, pair in enumerate(merges)}
    farthest: dict[str, int] = defaultdict(int)
    waiting: dict[int, list[tuple[str, int]]] = defaultdict(list)  # by the rank that opens them
    most = 0
    for rank in range(len(merges) - 1, -1, -1):
        left, right = merges[rank]
        reach = len(left) + farthest[left]
        most = max(most, reach)
        for size in range(1, len(right) + 1):
            start = right[:size]
            opens = order.get((left, start), rank)
            if opens >= rank:
                farthest[start] = max(farthest[start], reach)
            else:
                waiting[opens].append((start, reach))
        for start, far in waiting.pop(rank, ()):
            farthest[start] = max(farthest[start], far)
    return most


class Merger:
    """Merges the symbols of pre-tokens. ``suffix`` marks the last symbol of each."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str = "") -> None:
        made: set[str] = set()
        parts = {p for pair in merges for p in pair}
        for left, right in merges:
            if left + right in made:
                raise ValueError(f"two merges give {left + right!r}")
            made.add(left + right)
        known = parts - made  # symbols that no merge makes
        for left, right in merges:
            if left not in known or right not in known:
                raise ValueError(f"{left!r} and {right!r} are merged before they are made")
            known.add(left + right)
        self.inner = {c: i for c, i in vocab.items() if len(c) == 1}
        self.last = {c: vocab[c + suffix] for c in self.inner if c + suffix in vocab}
        self.joins = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        self.made = np.array([vocab[a + b] for a, b in merges], np.int64)
        order = sorted((a << 32 | b, rank) for (a, b), (rank, _) in self.joins.items())
        self.pairs, self.pair_ranks = np.array(order, np.int64).reshape(-1, 2).T.copy()
        self.of_inner, self.of_last = (np.zeros(max(map(ord, self.inner)) + 1, np.int64) for _ in range(2))
        for ids, table in ((self.inner, self.of_inner), (self.last, self.of_last)):
            table[list(map(ord, ids))] = list(ids.values())
        self.lookahead = sufficient_lookahead(merges)
        self.step = max(STEP, self.lookahead)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), max(0, len(self.pairs) - 1))
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], len(self.made)) if len(self.pairs) else at

    def words(self, pieces: list[str]) -> list[bytes]:
        """Ids of short pre-tokens as 32-bit integers. All are merged side by side: in each round
        every one of them joins its next pair, and those without any are done."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        token, word = self.of_inner[codes], np.repeat(np.arange(len(pieces)), lengths)
        ends = np.cumsum(lengths) - 1
        token[ends] = self.of_last[codes[ends]]
        none, done = len(self.made), []
        rank = np.full(len(token), none)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self._ranks(token[inside], token[inside + 1])
        while n := len(token):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            next_ = np.minimum.reduceat(rank * n + np.arange(n), first)  # lowest rank, then leftmost
            ready = next_ >= none * n
            keep = ~np.repeat(ready, np.diff(np.append(first, n)))
            done.append((word[~keep], token[~keep]))
            at = next_[~ready] % n
            token[at] = self.made[rank[at]]
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            token, word, rank = token[keep], word[keep], rank[keep]
            rank[at] = none
            for left in (at[at + 1 < len(token)], at[at > 0] - 1):
                left = left[word[left] == word[left + 1]]
                rank[left] = self._ranks(token[left], token[left + 1])
        word = np.concatenate([w for w, _ in done]) if done else ends
        order = np.argsort(word, kind="stable")
        ids = np.concatenate([t for _, t in done])[order].astype("<i4").tobytes() if done else b""
        cuts = (4 * np.searchsorted(word[order], np.arange(len(pieces) + 1))).tolist()
        return [ids[i:j] for i, j in zip(cuts, cuts[1:])]

    def merge(self, symbols: list[int]) -> list[tuple[int, int]]:
        """(first symbol, id) of every token: always the pair earliest in the list, then leftmost."""
        joins, parts, n = self.joins, list(symbols), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(joins[pair][0], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in joins]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            found = joins.get((parts[i], parts[j])) if j < n else None
            if not found or found[0] != rank:  # one of the two has changed since
                continue
            parts[i], parts[j] = found[1], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := joins.get((parts[i], parts[k])):
                    heapq.heappush(heap, (found[0], i))
            if (h := before[i]) >= 0 and (found := joins.get((parts[h], parts[i]))):
                heapq.heappush(heap, (found[0], h))
        return [(i, p) for i, p in enumerate(parts) if p >= 0]

    def stream(self, pieces: Iterable[str]) -> Iterator[int]:
        """Ids of one pre-token that arrives in ``pieces``; each leaves once no further text can change it."""
        window: list[int] = []
        end = ""
        for piece in pieces:
            for at in range(0, len(piece), self.step):
                symbols = end + piece[at:at + self.step]
                end = symbols[-1]  # held back: it may be the last
                window += [self.inner[c] for c in symbols[:-1]]
                if len(window) >= 2 * self.step:
                    stable = 0
                    tokens = self.merge(window)
                    for (_, token), (following, _) in zip(tokens, tokens[1:]):
                        if following > len(window) - self.lookahead:
                            break
                        yield token
                        stable = following
                    del window[:stable]
        if end:
            window.append(self.last[end])
        for _, token in self.merge(window):
            yield token


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies: printable
    Latin-1 characters for themselves, the others from U+0100 on, in order."""
    own = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b <= 0xFF]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Decoder:
    """Turns ids into text as they come. Bytes of a character that is not complete yet wait for
    the next ids; bytes that are no UTF-8 become U+FFFD. A vocabulary whose file names no
    decoder gives its tokens with spaces between."""

    def __init__(self, tokens: dict[int, str], byte_level: bool) -> None:
        self.byte_level = byte_level
        self.tokens: dict[int, str] | dict[int, bytes] = tokens
        if byte_level:
            of = byte_alphabet()
            self.tokens = {i: bytes(map(of.__getitem__, t)) if all(c in of for c in t) else t.encode()
                           for i, t in tokens.items()}
        self.restart()

    def restart(self) -> None:
        self.state, self.begun = codecs.getincrementaldecoder("utf-8")("replace"), False

    def feed(self, ids: Iterable[int]) -> str:
        found = map(self.tokens.__getitem__, ids)
        if self.byte_level:
            return self.state.decode(b"".join(found))
        text = " ".join(found)
        if self.begun and text:
            text = " " + text
        self.begun = self.begun or bool(text)
        return text

    def finish(self) -> str:
        rest = self.state.decode(b"", final=True)
        self.restart()
        return rest


class StreamCodec:
    """Encoder and decoder for a tokenizer file with a byte-pair model."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.merger = Merger(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)  # for its normalizer and pre-tokenizer
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.decoder = Decoder({i: t for t, i in (model["vocab"] | self.added).items()}, spec["decoder"] is not None)
        self.words_apart = self._pieces("a b\nc") == [p for w in "abc" for p in self._pieces(w)]
        letters = string.ascii_letters + string.ascii_lowercase
        self.letters_whole = self._pieces(letters) == [letters.lower()]  # such words need no splitting
        self.remembered = {mark: array("i", [i]).tobytes() for mark, i in self.added.items()}

    def _split(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(text) if text else []

    def _normal(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def _pieces(self, text: str) -> list[str]:
        return [p for p, _ in self._split(self._normal(text))]

    def _learn(self, words: list[str]) -> None:
        """Remembers the ids of new words, which are split together if that keeps them apart."""
        plain = {w: w.lower() for w in words if self.letters_whole and w.isascii() and w.isalpha()}
        words = [w for w in words if w not in plain]
        usual = [w for w in words if self.words_apart and w.isprintable()]
        normal = self._normal(" ".join(usual))
        lengths = [len(w) for w in normal.split(" ")]
        if len(lengths) != len(usual):
            usual = []
        pieces: dict[str, list[str]] = {w: [] for w in usual}
        owner = np.repeat(np.arange(len(lengths)), np.array(lengths) + 1).tolist()
        for piece, (start, _) in self._split(normal) if usual else ():
            pieces[usual[owner[start]]].append(piece)
        pieces |= {w: self._pieces(w) for w in words if w not in pieces}
        distinct = set(plain.values()).union(*pieces.values())
        short = [p for p in distinct if len(p) <= MAX_REMEMBERED_CHARS]
        coded = dict(zip(short, self.merger.words(short)))
        for piece in distinct.difference(short):
            coded[piece] = array("i", self.merger.stream([piece])).tobytes()
        self.remembered.update((w, coded[p]) for w, p in plain.items())
        for word, found in pieces.items():
            self.remembered[word] = coded[found[0]] if len(found) == 1 else b"".join([coded[p] for p in found])

    def _words(self, text: str) -> list[str]:
        parts = self.marks.split(text) if any(mark in text for mark in self.added) else [text]
        if not self.words_apart:
            return parts
        return [w for p in parts for w in ([p] if p in self.added else p.replace("\n", " ").split(" "))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        words = [self._words(t) for t in texts]
        new = list(set().union(*words).difference(self.remembered))
        for i in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[i:i + WORDS_AT_ONCE])
        get = self.remembered.__getitem__
        out = [np.frombuffer(b"".join(map(get, w)), np.int32) for w in words]
        full = len(self.remembered) > MAX_REMEMBERED
        for word in new:
            if full or len(word) > MAX_REMEMBERED_CHARS:
                del self.remembered[word]
        return out

    def decode(self, ids: np.ndarray, step: int = 1 << 16) -> str:
        out = [self.decoder.feed(ids[i:i + step].tolist()) for i in range(0, len(ids), step)]
        return "".join([*out, self.decoder.finish()])


@lru_cache(maxsize=1)
def _codec(tokenizer_json: str) -> StreamCodec:
    return StreamCodec(tokenizer_json)


def round_trip(text: Column | str, tokenizer_json: str) -> Column:
    """(ids, decoded) of a text column: its token ids and the text that they decode to."""
    def run(texts: pa.Array) -> pa.Array:
        codec = _codec(tokenizer_json)
        ids, sizes, decoded = [], [0], []
        for some in text_groups(texts):
            for found in codec.encode(some):
                ids.append(found)
                sizes.append(len(found))
                decoded.append(codec.decode(found))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), np.concatenate([*ids, np.zeros(0, np.int32)]))
        return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])

    return F.arrow_udf(run, "struct<ids: array<int>, decoded: string>").asNondeterministic()(text)
