"""Logistic regression on hashed n-gram features, trained with FTRL-Proximal."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from undertone.llm.tasks.arrays import mix64, sigmoid, unique_counts
from undertone.llm.tasks.words import ngrams, split_words, text_slices
from undertone.tasks.batches import Batches

# A word repeated within this many positions adds a feature keyed only by the repeat distance.
ECHO_DISTANCE = 3


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. Features are n-grams of up to ``order`` words, hashed to ``bits`` bits.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    order: int = 2
    bits: int = 18
    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.01

    @property
    def size(self) -> int:
        """The number of weights; the last is the intercept."""
        return 2**self.bits + 1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the sums of adjusted gradients ``z`` and squared gradients ``n``."""
        numerator = np.clip(z, -self.l1, self.l1) - z
        return numerator / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def extract_features(
    texts: pa.Array, settings: FtrlSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return unit-norm sparse feature vectors in COO format, as ``(row, index, value)``.

    Each value is the square root of the feature's relative frequency in its text.
    """
    words = split_words(texts, marks=True)
    features = [ngrams(words, n) for n in range(1, settings.order + 1)]
    for distance in range(1, ECHO_DISTANCE + 1):
        repeats = np.flatnonzero(words.hashes[distance:] == words.hashes[:-distance])
        rows = words.rows[
            repeats[words.rows[repeats] == words.rows[repeats + distance]]
        ]
        features.append((rows, mix64(np.full(len(rows), distance, np.uint64))))
    rows, hashes = map(np.concatenate, zip(*features))
    buckets = (hashes >> np.uint64(64 - settings.bits)).view(np.int64)
    keys, counts = unique_counts(rows << settings.bits | buckets)
    key_rows = keys >> settings.bits
    return (
        key_rows,
        keys & (2**settings.bits - 1),
        np.sqrt(counts / np.bincount(rows)[key_rows]),
    )


def score(weights: np.ndarray, settings: FtrlSettings, texts: pa.Array) -> pa.Array:
    """Predict the probability of label 1 for each text using a sparse dot product."""
    logits = np.full(len(texts), weights[-1], np.float64)
    for chunk in text_slices(texts):
        rows, indices, values = extract_features(texts[chunk], settings)
        logits[chunk] += np.bincount(
            rows, weights[indices] * values, chunk.stop - chunk.start
        )
    return pa.array(sigmoid(logits))


def train_shards(
    state: np.ndarray, settings: FtrlSettings, batches: Batches
) -> Batches:
    """Train independently on each ``shard`` of ``(text, label)``; yield ``z`` and ``n`` deltas."""
    for _, examples in groupby(_iter_examples(batches, settings), itemgetter(0)):
        z, n = shard_state = state.copy()
        for _, label, indices, values in examples:
            old_n = n[indices]
            weights = settings.weights(z[indices], old_n)
            gradient = (sigmoid(weights @ values) - label) * values
            n[indices] = new_n = old_n + gradient**2
            z[indices] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / settings.alpha * weights
            )
        changed = np.flatnonzero((shard_state != state).any(axis=0))
        z_delta, n_delta = (shard_state - state)[:, changed]
        yield pa.record_batch({"index": changed, "z": z_delta, "n": n_delta})


def _iter_examples(batches: Batches, settings: FtrlSettings) -> Iterator[tuple]:
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            rows, indices, values = extract_features(batch["text"][chunk], settings)
            splits = np.searchsorted(rows, np.arange(1, chunk.stop - chunk.start))
            yield from zip(
                batch["shard"][chunk].to_pylist(),
                batch["label"][chunk].to_pylist(),
                (
                    np.append(row, settings.size - 1)
                    for row in np.split(indices, splits)
                ),
                (np.append(row, 1.0) for row in np.split(values, splits)),
            )
