"""Byte-level transducer for SentencePiece normalization rules, such as NFKC or case folding."""

import numpy as np
import pyarrow as pa

from chainsieve.llm.texts import Texts, lengths_to_offsets


class CharacterMap:
    """Normalizes text from left to right, applying the longest matching rule at each position.

    The serialized map contains the size of a double-array trie (Aoe, 1989), the trie itself, and the null-terminated
    replacements. The transition for a byte is at ``state ^ byte`` and is valid if that unit's label equals the byte.
    """

    def __init__(self, serialized: bytes):
        trie_size = int.from_bytes(serialized[:4], "little")
        if not 0 < trie_size < len(serialized) - 4:
            raise ValueError("the character map is cut short")
        units = np.frombuffer(serialized, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        # Unpack each unit's bit fields as defined by the model format.
        self._labels = units & 0x800000FF
        self._ends_rule = (units & 0x100) != 0
        self._targets = np.arange(len(units)) ^ (
            (units >> 10) << np.where(units & 0x200, 8, 0)
        )
        self._outputs = units & 0x7FFFFFFF
        self._replacements = serialized[4 + trie_size :]

    def _longest_rules(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match length (0 if none) and its replacement offset for each byte position.

        Trie traversal is vectorized over all characters. Each stops at a missing transition or the end of its text.
        """
        lengths, replacement_offsets = np.zeros((2, len(texts.data)), np.int32)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero((texts.data & 0xC0) != 0x80)
        states = np.full(len(starts), self._targets[0])
        depth = 0
        while len(starts):
            symbols = texts.data[starts + depth]
            arcs = states ^ symbols
            has_arc = self._labels[arcs] == symbols
            starts = starts[has_arc]
            arcs = arcs[has_arc]
            depth = depth + 1
            states = self._targets[arcs]
            is_match = self._ends_rule[arcs]
            has_next = ~is_boundary[starts + depth]
            lengths[starts[is_match]], replacement_offsets[starts[is_match]] = (
                depth,
                self._outputs[states[is_match]],
            )
            starts = starts[has_next]
            states = states[has_next]
        return lengths, replacement_offsets

    def rewrite(self, texts: Texts) -> pa.Array:
        """Return the normalized bytes of each text. Rules are not reapplied to replacements."""
        lengths, replacement_offsets = self._longest_rules(texts)
        starts = np.flatnonzero(lengths)
        data = texts.data.tobytes()
        parts = []
        cursor = 0
        length_deltas = np.zeros(len(data), np.int32)
        for start, length, offset in zip(
            starts.tolist(),
            lengths[starts].tolist(),
            replacement_offsets[starts].tolist(),
        ):
            if start >= cursor:
                replacement = self._replacements[
                    offset : self._replacements.index(0, offset)
                ]
                parts += data[cursor:start], replacement
                length_deltas[start], cursor = len(replacement) - length, start + length
        normalized = np.frombuffer(b"".join([*parts, data[cursor:]]), np.uint8)
        return Texts(
            normalized, texts.offsets + lengths_to_offsets(length_deltas)[texts.offsets]
        ).to_arrow()
