"""A linear-chain conditional random field over word shapes, in numpy.

Sentences are lists of words.  Training maximises the likelihood of labelled
sentences by gradient ascent with forward and backward sums; decoding finds the
best labels by Viterbi's algorithm.  Both work on padded batches.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

BUCKETS = 4096
# Words in a padded batch, at most, unless one sentence alone has more.
BATCH_CELLS = 100_000


@lru_cache(maxsize=100_000)
def _shape(word: str) -> str:
    """The word with letters as a and A, digits as 9 and runs of them cut to two."""
    flat = re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", re.sub(r"\d", "9", word[:200]))
    return re.sub(r"(.)\1{2,}", r"\1\1", flat)


def _features(words: Sequence[str]) -> list[tuple[int, ...]]:
    shapes = ["<", *map(_shape, words), ">"]
    bucket = lambda *parts: zlib.crc32("\0".join(parts).encode("utf-8", "replace")) % BUCKETS
    return [
        (
            bucket("own", own),
            bucket("before", before),
            bucket("after", after),
            bucket("pair", before, own),
            bucket("digits", str(min(20, sum(map(str.isdigit, word[:200]))))),
        )
        for word, before, own, after in zip(words, shapes, shapes[1:], shapes[2:])
    ]


def _batches(sentences: Sequence[Sequence[str]]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Positions of sentences of like length, their padded features and their lengths."""
    order, start = sorted(range(len(sentences)), key=lambda i: len(sentences[i])), 0
    while start < len(order):
        end = start + 1
        while end < len(order) and (end + 1 - start) * len(sentences[order[end]]) <= BATCH_CELLS:
            end += 1
        rows = order[start:end]
        lengths = np.array([len(sentences[i]) for i in rows])
        features = np.zeros((len(rows), max(1, lengths.max()), 5), np.int32)
        for k, i in enumerate(rows):
            if sentences[i]:
                features[k, : lengths[k]] = _features(sentences[i])
        yield rows, features, lengths
        start = end


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Labels words; label 0 is that of ordinary words."""

    def __init__(self, labels: int):
        self.words = np.zeros((BUCKETS, labels))
        self.moves = np.zeros((labels, labels))

    def fit(self, sentences: Sequence[Sequence[str]], labels: Sequence[Sequence[int]], steps: int = 80) -> Tagger:
        """Fits to labelled sentences; without any the tagger labels everything 0."""
        batches = []
        for rows, features, lengths in _batches(sentences):
            truth = np.zeros(features.shape[:2], int)
            for k, i in enumerate(rows):
                truth[k, : lengths[k]] = labels[i]
            batches.append((features, lengths, truth))
        total = max(1, sum(map(len, sentences)))
        weights = [self.words, self.moves]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            slopes = [-1e-4 * w for w in weights]
            for batch in batches:
                for slope, part in zip(slopes, self._slopes(*batch)):
                    slope += part / total
            for w, g, m, v in zip(weights, slopes, mean, square):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def _slopes(self, features: np.ndarray, lengths: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of features and moves in the truth, less their expected counts under the model."""
        scores = self.words[features].sum(axis=2)
        n, width, k = scores.shape
        inside = np.arange(width) < lengths[:, None]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, width):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + self.moves, 1)
        for t in range(width - 2, -1, -1):
            after = _log_sum(self.moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(inside[:, t + 1, None], after, 0.0)
        whole = _log_sum(ahead[np.arange(n), np.maximum(lengths - 1, 0)], 1)[:, None, None]
        error = (np.eye(k)[truth] - np.exp(ahead + behind - whole)) * inside[:, :, None]
        words, moves = np.zeros_like(self.words), np.zeros_like(self.moves)
        for f in range(features.shape[2]):
            np.add.at(words, features[:, :, f], error)
        for t in range(1, width):
            on = inside[:, t]
            both = ahead[:, t - 1, :, None] + self.moves + (scores[:, t] + behind[:, t])[:, None, :] - whole
            moves -= np.exp(both[on]).sum(axis=0)
            np.add.at(moves, (truth[on, t - 1], truth[on, t]), 1.0)
        return words, moves

    def tag(self, sentences: Sequence[Sequence[str]]) -> list[np.ndarray]:
        """The best labels of each sentence."""
        out: list[np.ndarray] = [np.zeros(0, int)] * len(sentences)
        for rows, features, lengths in _batches(sentences):
            scores = self.words[features].sum(axis=2)
            n, width, _ = scores.shape
            best, came = scores[:, 0], np.zeros(scores.shape, np.int8)
            for t in range(1, width):
                paths = best[:, :, None] + self.moves
                came[:, t] = paths.argmax(axis=1)
                best = np.where((t < lengths)[:, None], scores[:, t] + paths.max(axis=1), best)
            tags = np.zeros((n, width), int)
            last = best.argmax(axis=1)
            for t in range(width - 1, -1, -1):
                tags[:, t] = last
                last = np.where((t < lengths) & (t > 0), came[np.arange(n), t, last], last)
            for k, i in enumerate(rows):
                out[i] = tags[k, : lengths[k]]
        return out
