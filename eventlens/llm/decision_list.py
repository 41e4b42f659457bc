"""Quality rules: text statistics and decision lists learned from labelled statistics.

``text_statistics`` counts words, symbols, repeated lines and repeated passages of whole
texts. ``learn_rejections`` then learns an ordered list of readable threshold rules by
sequential covering: it grows a conjunction of thresholds on one part of the labelled rows,
prunes it on the other part, removes the rows it covers and goes on with the rest.
``verdict`` turns the list into one Spark conditional expression.

Null and empty texts have zero for every statistic. A statistic that a rule needs but
that is null never meets a threshold, so such a row is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.words import SPACE, blocks, mix, span_hashes, windows

SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_upper", "n_marks")
#: A passage counts as repeated when this many words in a row occur twice in a text.
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Labelled rows that the rules are learned from, at most; picked by a hash of the row's id.
MAX_TRAINING_ROWS = 20_000


def _bytes(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))


_SYMBOL, _MARK = _bytes(SYMBOLS), _bytes(b"!?")
_UPPER = _bytes(bytes(range(ord("A"), ord("Z") + 1)))
_CHAR_START = (np.arange(256) & 0xC0) != 0x80


def _statistics(texts: pa.Array) -> pa.Array:
    parts = []
    for block in blocks(texts):
        data, offsets = block.data, block.offsets
        starts, ends, hashes, bounds = block.words()

        def per_text(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[cuts])

        of_text = np.arange(len(offsets) - 1)
        # lines that hold a word, beyond the first of each kind in their text
        breaks = np.flatnonzero(data == 10)
        line_starts = np.union1d(offsets[:-1][offsets[:-1] < offsets[1:]], breaks + 1)
        line_starts = line_starts[line_starts < len(data)]
        text_of_line = np.searchsorted(offsets, line_starts, "right") - 1
        following = np.searchsorted(breaks, line_starts)
        line_ends = np.append(breaks, len(data))[following]
        line_ends = np.minimum(line_ends, offsets[text_of_line + 1])
        worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends, text_of_line = (x[worded] for x in (line_starts, line_ends, text_of_line))
        keys = span_hashes(data, line_starts, line_ends) ^ mix(text_of_line.astype(np.uint64))
        _, kept = np.unique(keys, return_index=True)
        extra = np.ones(len(keys), np.int64)
        extra[kept] = 0
        dup_lines = np.bincount(text_of_line, extra, len(of_text)).astype(np.int64)
        # words inside a window that occurs at least twice in its text
        first, runs = windows(hashes, bounds, REPEAT_WORDS)
        text_of_run = np.searchsorted(bounds, first, "right") - 1
        _, group, size = np.unique(runs ^ mix(text_of_run.astype(np.uint64)),
                                   return_inverse=True, return_counts=True)
        repeated = first[size[group] > 1]
        depth = np.zeros(len(starts) + 1, np.int64)
        np.add.at(depth, repeated, 1)
        np.add.at(depth, repeated + REPEAT_WORDS, -1)
        covered = np.cumsum(depth[:-1]) > 0
        parts.append(np.stack([
            np.diff(bounds), per_text(_CHAR_START[data] & ~SPACE[data], offsets),
            per_text(_SYMBOL[data], offsets), dup_lines, per_text(covered, bounds),
            per_text(_UPPER[data], offsets), per_text(_MARK[data], offsets)]))
    columns = np.concatenate(parts, axis=1) if parts else np.zeros((len(STATISTICS), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(STATISTICS))


def text_statistics(text: str) -> Column:
    """Struct of the statistics of the column ``text``."""
    schema = ", ".join(f"{name} long" for name in STATISTICS)

    def run(texts: pa.Array) -> pa.Array:
        return _statistics(texts)

    return F.arrow_udf(run, schema).asNondeterministic()(F.col(text))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short, or mostly repeated passages."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def rates(n_words: Column, word_chars: Column, n_symbols: Column, n_dup_lines: Column,
          n_repeat_words: Column, n_upper: Column, n_marks: Column) -> dict[str, Column]:
    """The measures that rules set thresholds on; null where a text has no words."""
    per_word, per_char = F.nullif(n_words, F.lit(0)), F.nullif(word_chars, F.lit(0))
    return {
        "mean_word_chars": word_chars / per_word,
        "symbols_per_word": n_symbols / per_word,
        "repeated_lines_per_word": n_dup_lines / per_word,
        "repeated_share": n_repeat_words / per_word,
        "upper_share": n_upper / per_char,
        "marks_per_word": n_marks / per_word,
    }


@dataclass(frozen=True)
class Threshold:
    measure: str
    above: bool
    value: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        x = rows[self.measure].to_numpy(float)
        return x > self.value if self.above else x <= self.value

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.value:.6g}"


Rule = tuple[Threshold, ...]


def _covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    hit = np.ones(len(rows), bool)
    for t in rule:
        hit &= t.holds(rows)
    return hit


def _grow(rows: pd.DataFrame, bad: np.ndarray, measures: list[str]) -> Rule:
    """Adds the threshold with the highest information gain until no good row is covered."""
    rule: Rule = ()
    hit = np.ones(len(rows), bool)
    while (hit & ~bad).any():
        p, n = (hit & bad).sum(), (hit & ~bad).sum()
        best, gain = None, 1e-9
        for m in measures:
            x = rows[m].to_numpy(float)
            use = hit & np.isfinite(x)
            order = np.argsort(x[use], kind="stable")
            values, flags = x[use][order], bad[use][order]
            cut = np.flatnonzero(np.diff(values))
            below = np.cumsum(flags)[cut]
            for above in (False, True):
                good_hits = flags.sum() - below if above else below
                size = len(values) - cut - 1 if above else cut + 1
                with np.errstate(divide="ignore", invalid="ignore"):
                    score = good_hits * (np.log2(good_hits / size) - np.log2(p / (p + n)))
                score = np.nan_to_num(score, nan=-1.0, neginf=-1.0)
                if len(score) and score.max() > gain:
                    i = int(score.argmax())
                    gain = score[i]
                    best = Threshold(m, above, float((values[cut[i]] + values[cut[i] + 1]) / 2))
        if best is None:
            break
        rule += (best,)
        hit &= best.holds(rows)
    return rule


def _prune(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Drops final thresholds as long as that does not worsen the rule on rows kept aside."""
    def worth(r: Rule) -> float:
        hit = _covers(r, rows)
        return ((hit & bad).sum() - (hit & ~bad).sum()) / max(1, hit.sum())

    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth)


def learn_rejections(rows: pd.DataFrame, rejected: np.ndarray, min_precision: float = 0.9,
                     min_covered: int = 3) -> list[Rule]:
    """Ordered rules for the rows marked in ``rejected``.

    ``rows`` holds one measure per column. Every third row is kept aside for pruning. A rule
    enters the list if it covers at least ``min_covered`` rejected rows and that share of its
    rows is ``min_precision`` or more; the first one that fails ends the list. Without
    labelled rows of both kinds the list is empty, which rejects nothing.
    """
    rules: list[Rule] = []
    measures = list(rows.columns)
    rejected = np.asarray(rejected, bool)
    aside = np.arange(len(rows)) % 3 == 2
    while rejected.any() and not rejected.all():
        grown = _grow(rows[~aside], rejected[~aside], measures)
        if not grown:
            break
        rule = _prune(grown, rows[aside], rejected[aside])
        hit = _covers(rule, rows)
        if (hit & rejected).sum() < max(min_covered, min_precision * hit.sum()):
            break
        rules.append(rule)
        rows, rejected, aside = rows[~hit], rejected[~hit], aside[~hit]
    return rules


def verdict(rules: list[Rule], measures: dict[str, Column]) -> Column:
    """True where no rule rejects: ``CASE WHEN rule THEN false ... ELSE true END``."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        met = F.lit(True)
        for t in rule:
            x = measures[t.measure]
            met = met & ((x > t.value) if t.above else (x <= t.value))
        out = out.when(met, F.lit(False))
    return out.otherwise(F.lit(True))


def learn_from_labels(statistics: DataFrame, labels: DataFrame,
                      max_rows: int = MAX_TRAINING_ROWS) -> list[Rule]:
    """Rules for documents labelled 0, from ``statistics`` (doc_id and the statistics) and
    ``labels`` (doc_id, quality). Only numbers reach the driver: ``max_rows`` rows at most."""
    measured = rates(*(F.col(name) for name in STATISTICS))
    sample = (statistics.join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
              .where(~base_failed(F.col("n_words"), F.col("n_repeat_words")))
              .select(F.xxhash64("doc_id").alias("pick"), "doc_id", "quality",
                      *(c.alias(name) for name, c in measured.items()))
              .orderBy("pick", "doc_id", *measured).limit(max_rows).toPandas())
    return learn_rejections(sample[list(measured)], (sample["quality"] == 0).to_numpy())


def keep_clean(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that neither the base rules nor ``rules`` reject, unchanged."""
    values = [F.col(f"statistics.{name}") for name in STATISTICS]
    failed = base_failed(values[0], values[STATISTICS.index("n_repeat_words")])
    judged = docs.select(F.struct("*").alias("doc"), text_statistics("text").alias("statistics"))
    return judged.where(~failed & verdict(rules, rates(*values))).select("doc.*")
