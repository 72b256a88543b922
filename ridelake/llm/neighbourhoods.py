"""Dividing documents into shards of bounded size in which like documents meet.

A document becomes a short vector: the sum of its terms' fixed random
directions by BM25 weight, so documents that share heavy terms lie close.
A tree of cuts deals the vectors out. Each cut lies across the direction in
which its part of a sample spreads most, where few documents are. The sample
and the tree grow with the number of shards. Documents that no cut can part
are alike, so they are dealt to several shards by number.
"""

from __future__ import annotations

import numpy as np

DIMENSIONS = 128
#: Sampled documents for each shard.
SAMPLED = 32


class TermWeights:
    """BM25 weights of terms in documents, with document frequencies of the whole corpus."""

    def __init__(self, found: dict[int, int], documents: int, mean_size: float, k1: float = 1.2, b: float = 0.75):
        """``found`` has the number of documents that hold each term."""
        held = np.zeros(max(found, default=0) + 1)
        held[list(found)] = list(found.values())
        self.rare = np.log1p((documents - held + 0.5) / (held + 0.5)).astype(np.float32)
        self.mean_size, self.k1, self.b = max(mean_size, 1), k1, b

    def __call__(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Weights of one document's terms."""
        length = 1 - self.b + self.b * counts.sum() / self.mean_size
        return self.rare[terms] * (counts * (self.k1 + 1) / (counts + self.k1 * length)).astype(np.float32)

    def directions(self) -> np.ndarray:
        return np.random.default_rng(5).standard_normal((len(self.rare), DIMENSIONS), np.float32)

    def vectors(self, terms: list[np.ndarray], counts: list[np.ndarray], directions: np.ndarray) -> np.ndarray:
        """Each document's vector, of length one."""
        out = np.zeros((len(terms), DIMENSIONS), np.float32)
        for i, (t, c) in enumerate(zip(terms, counts)):
            out[i] = self(t, c) @ directions[t]
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


class ShardTree:
    """Cuts that deal vectors to shards."""

    def __init__(self, sample: np.ndarray, shards: int):
        """``sample`` stands for the documents of ``shards`` full shards."""
        self.across, self.cuts, self.below = [], [], []
        #: First shard and number of shards of each leaf.
        self.leaves: list[tuple[int, int]] = []
        self.shards = 0
        self._grow(sample, shards / max(len(sample), 1))
        self.across = np.array(self.across, np.float32).reshape(-1, DIMENSIONS)
        self.cuts, self.below = np.array(self.cuts, np.float32), np.array(self.below, np.int64).reshape(-1, 2)
        self.leaves = np.array(self.leaves, np.int64)

    def _grow(self, sample: np.ndarray, share: float) -> int:
        """Number of the new node; leaves have negative ones."""
        full = len(sample) * share
        if full > 1 and (cut := _widest_gap(sample)):
            across, at = cut
            node = len(self.cuts)
            self.across.append(across)
            self.cuts.append(at)
            self.below.append((0, 0))
            right = sample @ across > at
            self.below[node] = (self._grow(sample[~right], share), self._grow(sample[right], share))
            return node
        parts = max(1, int(np.ceil(full - 0.5)))
        self.leaves.append((self.shards, parts))
        self.shards += parts
        return -len(self.leaves)

    def deal(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The shard of each vector; ``numbers`` divide those that are alike."""
        node = np.full(len(vectors), 0 if len(self.cuts) else -1)
        while (open_ := np.flatnonzero(node >= 0)).size:
            at = node[open_]
            right = np.einsum("ij,ij->i", vectors[open_], self.across[at]) > self.cuts[at]
            node[open_] = self.below[at, right.astype(int)]
        first, parts = self.leaves[-node - 1].T
        return first + numbers % parts


def _widest_gap(sample: np.ndarray) -> tuple[np.ndarray, float] | None:
    """The direction in which ``sample`` spreads most, and the emptiest place in its middle half."""
    across = np.linalg.eigh(np.cov(sample.T))[1][:, -1].astype(np.float32)
    places = np.sort(sample @ across)
    n, step = len(places), max(1, len(places) // 20)
    low, high = n // 4, max(n // 4 + 1, 3 * n // 4)
    at = low + int(np.argmax(places[low + step:high + step] - places[low:high][:n - low - step]))
    if places[at + step] - places[at] > 1e-4:
        return across, float(places[at] + places[at + step]) / 2
    # Most are alike: part them from the larger side of the others, if there are any.
    low, high = np.searchsorted(places, places[n // 2] + np.array([-1e-4, 1e-4]))
    if low == 0 and high == n:
        return None
    at = low if low >= n - high else high
    return across, float(places[at - 1] + places[at]) / 2
