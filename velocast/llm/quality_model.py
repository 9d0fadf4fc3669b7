"""Text quality classifier from trusted good documents and unlabelled text.

Positive-unlabelled learning: a small neural network minimises the non-negative
unbiased risk, which needs no bad examples but the share of good documents among
the unlabelled ones. That share is estimated first: no region of scores can hold a
smaller part of the unlabelled texts than the share times its part of the good ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.signals import MORE, SHARES, text_signals
from velocast.llm.words import blocks

FEATURES = [*SHARES, *MORE]


def features(texts: pa.Array) -> np.ndarray:
    signals = text_signals(texts)
    x = np.stack([signals[f] for f in FEATURES], axis=1).astype(np.float64)
    # Small shares matter more than differences between large ones.
    x[:, : len(SHARES)] = np.sqrt(x[:, : len(SHARES)])
    return x


class Network:
    """One hidden layer, trained with Adam on gradients of the score's logit."""

    def __init__(self, x: np.ndarray, hidden: int = 24, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        d = x.shape[1]
        self.w = [rng.normal(0, d**-0.5, (d, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        self.moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.w]
        self.steps = 0

    def _hidden(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return z, np.tanh(z @ self.w[0] + self.w[1])

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._hidden(x)[1] @ self.w[2] + self.w[3], -30, 30)))

    def step(self, x: np.ndarray, slope: np.ndarray, rate: float = 0.01) -> None:
        """`slope` is the loss's derivative by each row's logit."""
        z, h = self._hidden(x)
        back = np.outer(slope, self.w[2]) * (1 - h**2)
        self.steps += 1
        for i, g in enumerate((z.T @ back, back.sum(axis=0), h.T @ slope, slope.sum(keepdims=True))):
            g = g + 1e-4 * self.w[i]
            m, v = self.moments[i]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            self.w[i] -= rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.999**self.steps)) + 1e-8)


def class_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good documents among the mixed ones, from the scores of both."""
    at = np.quantile(good, np.linspace(0.05, 0.8, 40))
    ratio = [(mixed >= t).mean() / max((good >= t).mean(), 1e-9) for t in at]
    return float(np.clip(min(ratio), 0.05, 0.99))


def fit(good: np.ndarray, mixed: np.ndarray, steps: int = 1500, size: int = 512) -> tuple[Network, float]:
    """The trained network and the estimated class prior."""
    rng = np.random.default_rng(3)

    def sample(x: np.ndarray) -> np.ndarray:
        return x[rng.integers(0, len(x), size)]

    # Half of both sets trains a plain good-against-mixed model; the other half gives the prior.
    first = Network(mixed)
    for _ in range(steps // 3):
        a, b = sample(good[::2]), sample(mixed[::2])
        x = np.concatenate([a, b])
        first.step(x, (first.score(x) - np.repeat([1.0, 0.0], size)) / (2 * size))
    prior = class_prior(first.score(good[1::2]), first.score(mixed[1::2]))

    net = Network(mixed, seed=2)
    for k in range(steps):
        a, b = sample(good), sample(mixed)
        p, u = net.score(a), net.score(b)
        bad_risk = -np.log(1 - u + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
        rate = 0.01 * (1 - k / steps) + 1e-4
        if bad_risk >= 0:
            slope = np.concatenate([prior * (p - 1) - prior * p, u]) / size
        else:  # the bad documents' risk can't be negative: step back from the overfit
            slope = np.concatenate([prior * p, -u]) / size
        net.step(np.concatenate([a, b]), slope, rate)
    return net, prior


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in blocks(batch.column("text")):
            x = features(texts)
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64()))], names=["x"])


def _score(net: Network) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in blocks(batch.column("text")):
                score = net.score(features(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, len(texts)), pa.array(score)], names=["doc_id", "score"]
                )

    return run


def _matrix(docs: DataFrame) -> np.ndarray:
    rows = docs.select("text").mapInArrow(_measure, "x array<double>").toArrow().column("x")
    return np.array(rows.to_pylist(), np.float64).reshape(-1, len(FEATURES))


def held_out(doc_id: Column) -> Column:
    """True for the third of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of `docs` (doc_id, text).

    Learns from the texts alone: about `sample` documents labelled good in `labels`
    (doc_id, quality) and about `sample` others whose labels are not looked at,
    both chosen by a hash of doc_id and none held out. Every document is then scored
    from 0 to 1. Null and empty texts are scored as texts without words. Without
    any good document to learn from, every score is 0.5.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    learn = docs.where(~held_out(F.col("doc_id")))
    trusted = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    trusted = trusted.where(~held_out(F.col("doc_id")))

    def part(rows: DataFrame, salt: str) -> DataFrame:
        share = min(1.0, sample / max(1, rows.count()))
        return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1_000_000)) < share * 1_000_000)

    good = _matrix(learn.join(part(trusted, "good"), "doc_id", "left_semi"))
    mixed = _matrix(part(learn, "mixed"))
    if len(good) > 1 and len(mixed) > 1:
        net, _ = fit(good, mixed)
        scored = docs.mapInArrow(_score(net), "doc_id long, score double")
    else:
        scored = docs.select("doc_id", F.lit(0.5).alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
