"""Count byte-pair encoding (BPE) tokens without materializing them.

A word's symbols are stored in a linked list, and its mergeable pairs in a min-heap ordered by rank. Each merge removes
one symbol, so the token count is the initial symbol count minus the number of merges. An n-byte word takes O(n log n).
"""

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from chainsieve.llm.texts import Texts, map_texts, utf8
from chainsieve.llm.vocabularies import BytePairVocabulary
from chainsieve.llm.words import CachedWordTokenizer

# A heap entry packs a pair's rank into the high bits and its left symbol's position, the tiebreaker, into the low bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1

# Marks both ends of the linked list and symbols removed by a merge. Never part of a mergeable pair.
_SENTINEL = -1


class BpeTokenCounter:
    """Computes token counts that match ``tokenizers``, using that library only to normalize and pre-tokenize."""

    def __init__(self, vocabulary: BytePairVocabulary):
        model = json.loads(vocabulary.json)["model"]
        if any(
            model.get(key)
            for key in (
                "continuing_subword_prefix",
                "ignore_merges",
                "byte_fallback",
                "unk_token",
            )
        ):
            raise ValueError("only plain byte-level merging can be counted")
        tokenizer = Tokenizer.from_str(vocabulary.json)
        self._symbols = model["vocab"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._plain_word = vocabulary.plain_word
        self._word_end = model.get("end_of_word_suffix")
        added_tokens = sorted(vocabulary.added_tokens, key=len, reverse=True)
        self._added_token = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(max(self._symbols.values()) + 2)
        ]
        self._merged = [_SENTINEL]
        for rank, merge in enumerate(model["merges"], start=1):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[self._symbols[left]][self._symbols[right]] = (
                rank << _POSITION_BITS
            )
            self._merged.append(self._symbols[left + right])

    def _count_word(self, word: str) -> int:
        ranks, merged_symbols, count = self._ranks, self._merged, len(word)
        symbols = [*map(self._symbols.__getitem__, word), _SENTINEL]
        if self._word_end:
            symbols[-2] = self._symbols[word[-1] + self._word_end]
        next_positions = list(range(1, count + 1))
        prev_positions = list(range(-1, count))
        heap = [
            rank + left
            for left in range(count - 1)
            if (rank := ranks[symbols[left]].get(symbols[left + 1]))
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left = entry & _POSITION_MASK
            right = next_positions[left]
            if ranks[symbols[left]].get(symbols[right]) != entry - left:
                continue
            count -= 1
            symbols[left] = symbol = merged_symbols[entry >> _POSITION_BITS]
            symbols[right] = _SENTINEL
            prev_pos = prev_positions[left]
            next_pos = next_positions[right]
            next_positions[left], prev_positions[next_pos] = next_pos, left
            if rank := ranks[symbols[prev_pos]].get(symbol):
                heappush(heap, rank + prev_pos)
            if rank := ranks[symbol].get(symbols[next_pos]):
                heappush(heap, rank + left)
        return count

    def count(self, text: bytes) -> int:
        """Return the number of tokens in the text. Each occurrence of an added token counts as one."""
        if word := self._plain_word(text):
            return self._count_word(word)
        parts = self._added_token.split(text.decode(errors="replace"))
        total = len(parts) - 1
        for part in parts:
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            for word, _ in self._splitter.pre_tokenize_str(normalized):
                total += self._count_word(word)
        return total


def token_count(text: Column | str, vocabulary: BytePairVocabulary) -> Column:
    """Count the tokens in a text of any length, excluding BOS/EOS tokens. Return 0 for null or empty text.

    This is a row-wise column expression: it reads no other columns and requires no shuffle.
    """

    def count_tokens(chunks: Iterator[Texts]) -> Iterator[pa.Array]:
        counter = BpeTokenCounter(vocabulary)
        cached_tokenizer = CachedWordTokenizer(
            vocabulary.cuts, lambda words: map(counter.count, words)
        )
        return (pa.array(cached_tokenizer.sums(texts)) for texts in chunks)

    return map_texts(utf8(text), count_tokens, "long")
