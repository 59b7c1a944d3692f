"""Locate and load tokenizer files. They are read on the driver and shipped to executors with the tasks."""

import codecs
import json
import os
import re
from pathlib import Path

import numpy as np

from chainsieve.llm.words import is_whitespace

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# A byte-level vocabulary maps visible Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte).isspace()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class BytePairVocabulary:
    """A BPE model in the JSON format of the ``tokenizers`` library, with truncation and padding disabled."""

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if spec["model"]["type"] != "BPE" or spec["model"].get("dropout"):
            raise ValueError(f"{path} is no deterministic byte-pair model")
        if any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError(
                f"{path} has added tokens that depend on their surroundings"
            )
        self.json = json.dumps({**spec, "truncation": None, "padding": None})
        self.added_tokens = [token["content"] for token in spec["added_tokens"]]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        self.has_standard_splitter = (
            pre_tokenizer.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
            and spec["normalizer"] is None
            and not any(
                token.isalpha() or re.search(r"[\s.,]", token)
                for token in self.added_tokens
            )
        )

    def plain_word(self, text: bytes) -> str | None:
        """Return the byte-level encoding of a word that can skip pre-tokenization, or None for any other text.

        This requires the standard pre-tokenizer and a text of only letters, with at most one leading space.
        """
        if (
            self.has_standard_splitter
            and text.decode(errors="replace").removeprefix(" ").isalpha()
        ):
            return codecs.charmap_decode(text, "strict", _BYTE_TO_UNICODE)[0]
        return None

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: positions between adjacent bytes that no token can span.

        With the standard byte-level pre-tokenizer, these are before ASCII whitespace that follows non-whitespace, and
        between a lowercase ASCII letter and a period or comma. With any other pre-tokenizer, texts are not split.
        """
        is_space = is_whitespace(data)
        may_end_space = is_space.copy()
        # Non-ASCII whitespace is encoded as two bytes starting with C2, or three bytes starting with E1 to E3.
        may_end_space[1:] |= data[:-1] == 0xC2
        may_end_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        is_punctuation = (data == ord(".")) | (data == ord(","))
        return (
            (~may_end_space[:-1] & is_space[1:]) | (is_letter[:-1] & is_punctuation[1:])
        ) & self.has_standard_splitter
