"""Quality classifier: a small convolutional network over the bytes of whole texts.

Filters ``WIDTH`` bytes long slide over the text in steps of ``STEP``, so that their chunks
overlap and cover every byte. Each filter's strongest answer is kept (max pooling), and a
logistic unit combines these into one probability. A byte enters as one of 512 symbols: its
value, and whether its word repeats the word before it.

With symbols as input, a filter is a table of one weight per place and symbol, and a
convolution a few table look-ups. Training follows the gradient through the strongest chunk
of each filter only. Null and empty texts are one chunk of padding and get a score like others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.words import Block, blocks

WIDTH, STEP, FILTERS = 16, 4, 12
#: Labelled texts that the network is fitted on, at most; picked by a hash of the row's id.
MAX_TRAINING_ROWS = 3000
#: Gradient steps, whatever the number of texts; texts in a step; size of the first step.
STEPS, BATCH, RATE = 600, 32, 0.02


def _symbols(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts and their chunks: text i has chunks spans[2 * i]:spans[2 * i + 1].

    After each text there is room for its last chunk, so that no chunk reaches into the next text."""
    starts, ends, hashes, bounds = block.words(lower=True)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[bounds[:-1][bounds[:-1] < len(hashes)]] = False
    change = np.zeros(len(block.data) + 1, np.int8)
    change[starts[again]] += 1
    change[ends[again]] -= 1
    symbols = block.data + (np.cumsum(change[:-1], dtype=np.int8).astype(np.int16) << 8)
    sizes = np.diff(block.offsets)
    chunks = np.maximum(1, -(-sizes // STEP))
    taken = chunks + -(-(WIDTH - STEP) // STEP)
    first = np.cumsum(taken) - taken
    out = np.zeros(int(taken.sum()) * STEP, np.int16)
    out[np.arange(len(symbols)) + np.repeat(first * STEP - block.offsets[:-1], sizes)] = symbols
    return out, np.stack([first, first + chunks], 1).ravel()


@dataclass
class Network:
    filters: np.ndarray  # place, symbol, filter
    weights: np.ndarray
    bias: float

    def answers(self, symbols: np.ndarray, chunks: int) -> np.ndarray:
        """Every filter's answer to every chunk."""
        out = np.zeros((chunks, self.filters.shape[2]), np.float32)
        for place, table in enumerate(self.filters):
            out += table[symbols[place:place + chunks * STEP:STEP]]
        return out

    def score(self, block: Block) -> np.ndarray:
        symbols, spans = _symbols(block)
        strongest = np.maximum.reduceat(self.answers(symbols, int(spans[-1])), spans[:-1])[::2]
        return 1 / (1 + np.exp(-(np.tanh(strongest) @ self.weights + self.bias)))


def fit(texts: list[str | None], good: np.ndarray, seed: int = 7) -> Network:
    """Fits the network to labelled texts by stochastic gradient steps (Adam).

    Without texts of both kinds the score is the same for all: the share of good ones."""
    rng = np.random.default_rng(seed)
    good = np.asarray(good, np.float32)
    share = (good.sum() + 1) / (len(good) + 2)
    net = Network((rng.normal(size=(WIDTH, 512, FILTERS)) * 0.05).astype(np.float32),
                  rng.normal(size=FILTERS).astype(np.float32) * 0.5, float(np.log(share / (1 - share))))
    if not len(good) or good.min() == good.max():
        net.weights[:] = 0
        return net
    values = [net.filters, net.weights, np.array([net.bias], np.float32)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    while step < STEPS:
        order = rng.permutation(len(texts))
        for some in np.split(order, range(BATCH, len(order), BATCH))[:STEPS - step]:
            grads = [np.zeros_like(v) for v in values]
            at = 0
            for block in blocks(pa.array([texts[i] for i in some], pa.string())):
                symbols, spans = _symbols(block)
                answers = net.answers(symbols, int(spans[-1]))
                for first, end in spans.reshape(-1, 2):
                    own = answers[first:end]
                    best = own.argmax(0)
                    squashed = np.tanh(own[best, np.arange(FILTERS)])
                    p = 1 / (1 + np.exp(-(squashed @ net.weights + values[2][0])))
                    off = (p - good[some[at]]) / len(some)
                    at += 1
                    grads[1] += off * squashed
                    grads[2] += off
                    back = off * net.weights * (1 - squashed ** 2)
                    places = (first + best) * STEP
                    for place in range(WIDTH):
                        grads[0][place, symbols[places + place], np.arange(FILTERS)] += back
            step += 1
            rate = RATE * (1 - (step - 1) / STEPS)
            for value, grad, (mean, square) in zip(values, grads, moments):
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                value -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    net.bias = float(values[2][0])
    return net


def fit_from_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Network:
    """Fits on documents (doc_id, text) with a ``labels`` row (doc_id, quality); only these
    ``max_rows`` texts at most reach the driver."""
    chosen = (labels.where("quality IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    return fit(rows["text"].to_pylist(), rows["quality"].to_numpy() == 1)


def score(text: str, net: Network) -> Column:
    """Probability that the text in column ``text`` is good."""
    def run(texts: pa.Array) -> pa.Array:
        parts = [net.score(block) for block in blocks(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return F.arrow_udf(run, "double").asNondeterministic()(F.col(text))
