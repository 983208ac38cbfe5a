"""Supervised subword embeddings: hashed word and character n-gram vectors, averaged, with a softmax output.

A text is the bag of its words, its pairs of neighbouring words and the
character n-grams inside its words. Each is hashed to a row of one embedding
table; the mean of the rows feeds a two-class softmax. Table and output are
trained together by stochastic gradient descent. Because the output is linear,
a trained model scores with one number per table row, which is all that tasks
need.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from riskframe.llm.textcodes import mix, pieces, word_hashes

_STEP, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Features:
    """What a bag holds. Pairs of equal words share one row, so repetition can be learned."""

    bits: int = 18
    shortest: int = 3
    longest: int = 5
    pairs: bool = True
    lower: bool = False


def _bags(texts: Sequence[str | None], f: Features) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """For a bounded stretch of texts at a time: the owner of each piece, and for
    each kind of n-gram its table rows in order and where each piece's begin."""
    shift = np.uint64(64 - f.bits)
    if f.lower:
        texts = [t.lower() if t else t for t in texts]
    for codes, starts, owners in pieces(texts, 50_000):
        at, words = word_hashes(codes)
        first = np.searchsorted(at, starts)
        kinds = [((words >> shift).astype(np.int32), first)]
        if f.pairs and len(at) > 1:
            pair = ((mix(words[1:] ^ words[:-1]) + _STEP) >> shift).astype(np.int32)
            same = np.ones(len(pair), bool)
            same[first[(first > 0) & (first < len(at))] - 1] = False
            kinds.append((pair[same], np.r_[0, np.cumsum(same)][np.minimum(first, len(pair))]))
        space = (codes == 32) | ((codes >= 9) & (codes <= 13))
        blank = np.cumsum(space, dtype=np.int32)
        letters = mix(codes.astype(np.uint64) + np.uint64(1))
        gram = letters
        for n in range(2, f.longest + 1):
            gram = gram[:-1] * _STEP + letters[n - 1 :]
            if n >= f.shortest:  # an n-gram may begin or end with the blank beside its word, not span one
                inside = np.flatnonzero(blank[n - 2 : len(codes) - 1] == blank[: len(gram)])
                rows = ((gram[inside] * _SPREAD) >> shift).astype(np.int32)
                kinds.append((rows, np.searchsorted(inside, starts - 1)))
        yield owners, kinds


@dataclass(frozen=True)
class SubwordScorer:
    """A trained model folded to one weight per table row, and the output's bias."""

    features: Features
    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of class 1 for each whole text; an empty or null text has the bias alone."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for owners, kinds in _bags(texts, self.features):
            for rows, first in kinds:
                ends = np.r_[first[1:], len(rows)]
                weights = np.append(self.weights[rows], np.float32(0))
                np.add.at(total, owners, np.where(ends > first, np.add.reduceat(weights, first, dtype=np.float64), 0))
                np.add.at(count, owners, ends - first)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -60, 60)))


def _training_bags(texts: Sequence[str | None], f: Features) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text its distinct table rows and their shares of the bag."""
    held: list[list[np.ndarray]] = [[np.zeros(0, np.int32)] for _ in texts]
    for owners, kinds in _bags(texts, f):
        for rows, first in kinds:
            for owner, part in zip(owners, np.split(rows, first[1:])):
                held[owner].append(part)
    counted = (np.unique(np.concatenate(own), return_counts=True) for own in held)
    return [(rows, (counts / max(1, counts.sum())).astype(np.float32)) for rows, counts in counted]


def train(
    texts: Sequence[str | None],
    labels: Iterable[int],
    features: Features = Features(),
    dim: int = 8,
    epochs: int = 12,
    rate: float = 0.5,
    seed: int = 3,
) -> SubwordScorer:
    """Fit table and output by stochastic gradient descent, one document a step.

    Steps are scaled by each row's past gradients, so that rare n-grams learn
    as well as common ones. The result depends on the inputs and seed alone.
    """
    y = np.asarray(list(labels), np.int64)
    if not len(y):
        return SubwordScorer(features, np.zeros(1 << features.bits, np.float32), 0.0)
    bags = _training_bags(texts, features)
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (1 << features.bits, dim)).astype(np.float32)
    out = rng.normal(0, 0.1, (dim, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen, seen_out, seen_bias = np.full(len(table), 1e-8, np.float32), np.full(out.shape, 1e-4, np.float32), 1e-4
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(bags)):
            rows, share = bags[i]
            vectors = table[rows]
            mean = share @ vectors
            logits = mean @ out + bias
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[y[i]] -= 1
            back = out @ p
            seen[rows] += share**2 * (back @ back)
            table[rows] = vectors - step * (share / np.sqrt(seen[rows]))[:, None] * back
            slope = np.outer(mean, p)
            seen_out += slope**2
            out -= 0.2 * step * slope / np.sqrt(seen_out)
            seen_bias += p @ p
            bias -= 0.2 * step * p / np.sqrt(seen_bias)
    return SubwordScorer(features, (table @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0]))
