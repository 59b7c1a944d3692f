"""Word-level utilities for chunks of texts: word splitting, rolling hashes and cached tokenization."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from chainsieve.llm.texts import Texts, byte_strings, lengths_to_offsets

# Word delimiters, for use inside a regex character class: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Base of the polynomial hash. It must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C13

# A task clears its word cache once it exceeds this many entries (about 50 MB).
MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_BYTES = 64


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that match `WHITESPACE_CHARS`."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Maximal runs of non-whitespace bytes. Text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``."""

    spellings: Texts
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Split all texts into words using vectorized operations."""
        is_word_byte = ~is_whitespace(texts.data)
        follows_word_byte = np.concatenate([[False], is_word_byte])
        follows_word_byte[texts.offsets] = False
        is_word_start = is_word_byte & ~follows_word_byte[:-1]
        starts = np.flatnonzero(is_word_start)
        word_bytes = texts.data[is_word_byte]
        words = Texts(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        )
        return cls(words, starts, np.searchsorted(starts, texts.offsets))

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two independent 64-bit hashes of each word."""
        encoded = self.spellings.to_arrow().dictionary_encode()
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, byte_strings(encoded.dictionary))),
            "<u8",
        )
        return (
            digests[0::2][encoded.indices.to_numpy()],
            digests[1::2][encoded.indices.to_numpy()],
        )


def rabin_karp(
    values: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute the polynomial hash modulo 2**64 of each window of ``values``, in constant time per window.

    The rolling update is expressed as a difference of prefix sums so that it can be vectorized across windows.
    """
    powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(values) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    return (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]


class CachedWordTokenizer:
    """Tokenizes texts word by word, caching the result for each distinct word.

    ``find_split_points`` maps n bytes to n - 1 flags that mark where a text can be split between adjacent bytes
    without changing its tokens. ``compute`` maps a list of words to their results.
    """

    def __init__(
        self,
        find_split_points: Callable[[np.ndarray], np.ndarray],
        compute: Callable[[list[bytes]], Iterable],
    ):
        self._cuts = find_split_points
        self._compute = compute
        self._known = {}

    def _look_up(self, texts: Texts) -> tuple[list, pa.Array, np.ndarray]:
        """Return the results for the distinct words, each word's index into them, and each text's word offset."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = self._cuts(texts.data)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        distinct_words = byte_strings(encoded.dictionary)
        cache = self._known
        if len(cache) > MAX_CACHED_WORDS:
            cache.clear()
        results = list(map(cache.get, distinct_words))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        uncached_words = [distinct_words[index] for index in miss_indices]
        for index, word, result in zip(
            miss_indices, uncached_words, self._compute(uncached_words), strict=True
        ):
            results[index] = result
            if len(word) <= _MAX_CACHED_WORD_BYTES:
                cache[word] = result
        return results, encoded.indices, np.searchsorted(boundaries, texts.offsets)

    def sums(self, texts: Texts) -> np.ndarray:
        """Sum the per-word results for each text. Results must be integers."""
        results, indices, word_offsets = self._look_up(texts)
        return np.diff(
            lengths_to_offsets(np.array(results, np.int64)[indices.to_numpy()])[
                word_offsets
            ]
        )

    def ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Results must be packed 32-bit ids."""
        results, indices, word_offsets = self._look_up(texts)
        packed = Texts.of(pa.array(results, pa.large_binary()).take(indices))
        return packed.data.view(np.int32), packed.offsets[word_offsets] // 4
