"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures (Ertl, 2020)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from chainsieve.llm.texts import Texts, lengths_to_offsets, concat_ranges, mix64
from chainsieve.llm.words import Words, rabin_karp

# Counter increment for each element's random number stream, as in SplitMix64.
_STEP = np.uint64(0x9E3779B97F4A7C15)

# Maximum number of texts per signature batch, regardless of text length.
_TEXTS_PER_BATCH = 256

WeightedSet = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Shingles:
    """Sorted, distinct shingle hashes for a batch of texts, weighted by their frequency within each text."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, size: int) -> "Shingles":
        """Build word n-grams of length ``size``. A shorter or empty text yields a single shingle."""
        words = Words.of(texts)
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - size + 1, 1)
        starts = concat_ranges(words.offsets[:-1], counts)
        widths = np.repeat(np.minimum(lengths, size), counts)
        hashes = rabin_karp(words.hashes()[0], starts, widths)
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[offsets] = True
        run_offsets = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_offsets[:-1]],
            np.diff(run_offsets),
            np.searchsorted(run_offsets, offsets),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, text: int) -> WeightedSet:
        text_slice = slice(self.offsets[text], self.offsets[text + 1])
        return self.hashes[text_slice], self.weights[text_slice]

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    @property
    def shares(self) -> np.ndarray:
        """Shingle weights, normalised to sum to 1 within each text."""
        text_indices = self.owners
        return self.weights / np.bincount(text_indices, self.weights)[text_indices]

    def parts(self, batch_size: int) -> Iterator["Shingles"]:
        """Yield the shingles in batches of at most ``batch_size`` texts."""
        for start in range(0, len(self), batch_size):
            offsets = self.offsets[start : start + batch_size + 1]
            batch_slice = slice(offsets[0], offsets[-1])
            yield Shingles(
                self.hashes[batch_slice],
                self.weights[batch_slice],
                offsets - offsets[0],
            )


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Compute probability Jaccard similarity: the sum over shared i of 1 / sum_j max(x[j] / x[i], y[j] / y[i]).

    This reduces to standard Jaccard similarity when all weights are equal. After sorting by x / y, the maximum is the
    y term up to i and the x term after it, so two cumulative sums give all the inner sums.
    """
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    x = left[1][left_indices]
    y = right[1][right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sums = left[1].sum() - np.cumsum(x)
    y_prefix_sums = right[1].sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))


def _earliest_arrivals(shingles: Shingles, registers: int) -> np.ndarray:
    min_times = np.full((len(shingles), registers), np.inf)
    signatures = np.zeros((len(shingles), registers), np.uint64)
    seeds = mix64(shingles.hashes)
    rates = shingles.weights
    text_indices = shingles.owners
    elapsed = 0.0
    num_drawn = 0
    while len(seeds):
        # Later iterations sample more arrivals at once. Surplus arrivals are too late to update any register.
        counters = np.arange(
            num_drawn + 1, num_drawn + 2 + num_drawn // 3, dtype=np.uint64
        )
        random_bits = mix64(seeds + _STEP * counters[:, None])
        interarrival_times = -np.log(((random_bits >> 24) + 0.5) / 2**40)
        interarrival_times[0] += elapsed
        unit_times = np.cumsum(interarrival_times, axis=0)
        times = (unit_times / rates).ravel()
        slots = (
            text_indices * registers
            + ((random_bits.view(np.int64) & 0xFFFFFF) * registers >> 24)
        ).ravel()
        np.minimum.at(min_times.ravel(), slots, times)
        min_indices = np.flatnonzero(times == min_times.ravel()[slots])
        signatures.ravel()[slots[min_indices]] = seeds[min_indices % len(seeds)]
        active = np.flatnonzero(
            times[-len(seeds) :] < min_times.max(axis=1)[text_indices]
        )
        seeds = seeds[active]
        rates = rates[active]
        text_indices = text_indices[active]
        elapsed = unit_times[-1, active]
        num_drawn += len(counters)
    return signatures


def compute_signatures(shingles: Shingles, registers: int) -> Iterator[np.ndarray]:
    """Yield batches of signatures, one row per text. The per-register collision probability is `probability_jaccard`.

    Each shingle generates arrivals at random registers, following a Poisson process whose rate is its weight. Each
    register stores the shingle with the earliest arrival. Sampling for a shingle stops once it can no longer update
    any register, so n shingles and m registers need O(n + m log m) arrivals instead of n * m.
    """
    return (
        _earliest_arrivals(batch, registers)
        for batch in shingles.parts(_TEXTS_PER_BATCH)
    )


def band_buckets(shingles: Shingles, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Return one LSH bucket per text and band. Two texts share a bucket if all registers in that band match."""
    batches = []
    for signatures in compute_signatures(shingles, num_bands * rows_per_band):
        buckets = np.arange(num_bands, dtype=np.uint64)
        for row in range(rows_per_band):
            buckets = mix64(buckets) + signatures[:, row::rows_per_band]
        batches.append(buckets.view(np.int64))
    return np.concatenate(batches)
