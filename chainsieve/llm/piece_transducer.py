"""SentencePiece encoding as a shortest-path search over a weighted finite-state transducer, and decoding.

A model is compiled into three transducers over the tropical semiring, which are lazily composed with the input:

- the *normaliser* applies the model's character rules, if any, adds the dummy prefix, escapes spaces and optionally
  removes extra ones;
- the *lexicon* matches pieces in a trie, and returns to the root through an arc that emits the matched piece. An
  out-of-vocabulary character takes a fallback arc, which emits its UTF-8 bytes;
- the *transitions* assign a weight to each piece given the previous piece.

A unigram model puts its scores on the lexicon arcs and has zero-cost transitions. BPE scores are merge ranks, so
summing them is meaningless. However, a segmentation matches the BPE output if and only if every adjacent pair,
encoded in isolation, yields that same pair (Berglund et al., "Constructing a BPE Tokenization DFA", 2024). All other
transitions get infinite weight, so the shortest path produces the same ids as the ``sentencepiece`` library.
"""

import re
from array import array
from collections.abc import Iterator, Mapping
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from chainsieve.llm.character_map import CharacterMap
from chainsieve.llm.texts import Texts, byte_strings, map_texts, utf8
from chainsieve.llm.words import CachedWordTokenizer

SPACE_MARKER = "▁"

# Sentinel prepended to each text to identify its first word. This byte never occurs in valid UTF-8.
_TEXT_START = b"\xff"

_ROOT = 0
_NO_PIECE = -1
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class Normaliser:
    """Sequential transducer for whitespace. Each state has one arc for a space and one that copies other characters."""

    START, IN_WORD, AFTER_SPACE = range(3)

    def __init__(self, add_prefix: bool, drop_extra_spaces: bool):
        prefix = SPACE_MARKER if add_prefix else ""
        self._before_character = {
            self.START: prefix,
            self.IN_WORD: "",
            self.AFTER_SPACE: SPACE_MARKER,
        }
        if drop_extra_spaces:
            defer_space = ("", self.AFTER_SPACE)
            self._on_space = {
                self.START: ("", self.START),
                self.IN_WORD: defer_space,
                self.AFTER_SPACE: defer_space,
            }
        else:
            self._on_space = {
                self.START: (prefix + SPACE_MARKER, self.IN_WORD),
                self.IN_WORD: (SPACE_MARKER, self.IN_WORD),
            }

    def transduce(self, word: bytes) -> str:
        """Normalise a text fragment. The fragment must not directly follow a space."""
        state = self.START if word.startswith(_TEXT_START) else self.IN_WORD
        output = []
        for i, characters in enumerate(
            word.removeprefix(_TEXT_START).decode(errors="replace").split(" ")
        ):
            if i:
                markers, state = self._on_space[state]
                output.append(markers)
            if characters:
                output += self._before_character[state], characters
                state = self.IN_WORD
        return "".join(output)


class TransitionWeights(dict):
    """Bounded cache of lazily computed transition weights into one piece, keyed by the previous piece's id."""

    KEPT = 1000

    def __init__(
        self, piece: str, pieces: Mapping[int, str], ranks: Mapping[str, float] | None
    ):
        super().__init__()
        self._piece = piece
        self._pieces = pieces
        self._ranks = ranks

    def __missing__(self, previous_id: int) -> float:
        if len(self) > self.KEPT:
            self.clear()
        sequence = (
            [self._piece]
            if previous_id == _NO_PIECE
            else [self._pieces[previous_id], self._piece]
        )
        self[previous_id] = (
            0.0
            if self._ranks is None or self._merge("".join(sequence)) == sequence
            else inf
        )
        return self[previous_id]

    def _merge(self, text: str) -> list[str]:
        symbols = list(text)
        while True:
            ranks = [
                self._ranks.get(left + right, inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            if (min_rank := min(ranks, default=inf)) == inf:
                return symbols
            merge_index = ranks.index(min_rank)
            symbols[merge_index] += symbols.pop(merge_index + 1)


class PieceTransducer:
    """A compiled unigram or BPE model with byte fallback."""

    def __init__(self, model_file: str | Path):
        model = model_format.ModelProto.FromString(Path(model_file).read_bytes())
        piece_types = model.SentencePiece
        trainer = model.trainer_spec
        rules = model.normalizer_spec
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or not trainer.byte_fallback
        ):
            raise ValueError(
                f"{model_file} is no unigram or byte-pair model with byte fallback"
            )
        if trainer.treat_whitespace_as_suffix or not rules.escape_whitespaces:
            raise ValueError(f"{model_file} does not mark the starts of words")
        if model.denormalizer_spec.precompiled_charsmap:
            raise ValueError(f"{model_file} maps characters after decoding")
        if any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        ):
            raise ValueError(f"{model_file} has user-defined or unused pieces")
        self._character_map = (
            CharacterMap(rules.precompiled_charsmap)
            if rules.precompiled_charsmap
            else None
        )
        self._normaliser = Normaliser(
            rules.add_dummy_prefix, rules.remove_extra_whitespaces
        )
        self._prefix = " " if rules.add_dummy_prefix else ""
        self._pieces = {
            i: entry.piece
            for i, entry in enumerate(model.pieces)
            if entry.type == piece_types.NORMAL
        }
        self._byte_ids = {
            int(e.piece[1:-1], 16): i
            for i, e in enumerate(model.pieces)
            if e.type == piece_types.BYTE
        }
        costs = {piece: -model.pieces[i].score for i, piece in self._pieces.items()}
        self._ranks = costs if trainer.model_type == trainer.BPE else None
        self._compile_lexicon(dict.fromkeys(costs, 1.0) if self._ranks else costs)
        self._compile_cuts()
        surfaces = {
            i: piece.replace(SPACE_MARKER, " ").encode()
            for i, piece in self._pieces.items()
        }
        surfaces |= {i: bytes([byte]) for byte, i in self._byte_ids.items()}
        surfaces[trainer.unk_id] = trainer.unk_surface.encode()
        self._surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(len(model.pieces))], pa.binary()
        )

    def _compile_lexicon(self, weights: Mapping[str, float]) -> None:
        """Build the trie. Each state has arcs keyed by character and an optional (piece id, weight) output arc."""
        self._arcs: list[dict[str, int]] = [{}]
        self._closing: list[tuple[int, float] | None] = [None]
        for piece_id, piece in self._pieces.items():
            state = _ROOT
            for character in piece:
                state = self._arcs[state].setdefault(character, len(self._arcs))
                if state == len(self._arcs):
                    self._arcs.append({})
                    self._closing.append(None)
            self._closing[state] = piece_id, weights[piece]
        # SentencePiece fixes the cost of an unknown character at the highest piece cost plus 10.
        self._fallback_weight = max(weights.values()) + 10

    def _compile_cuts(self) -> None:
        """Precompute safe split points: character boundaries whose adjacent byte pair occurs in no piece."""
        can_split = np.ones((256, 256), bool)
        for piece_bytes in (
            piece.replace(SPACE_MARKER, " ").encode() for piece in self._pieces.values()
        ):
            can_split[list(piece_bytes[:-1]), list(piece_bytes[1:])] = False
        marker_first_byte, _, marker_last_byte = SPACE_MARKER.encode()
        can_split[[*_TEXT_START, ord(" "), marker_last_byte], :] = False
        can_split[:, [*range(0x80, 0xC0), marker_first_byte]] = False
        self._separate = can_split.ravel()

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return self._separate.take((data[:-1].astype(np.uint16) << 8) | data[1:])

    def _extend(
        self,
        lattice: list[tuple],
        characters: str,
        transitions: Mapping[int, TransitionWeights],
    ) -> None:
        """Extend the lattice with more input, relaxing the new arcs. Input order is a topological order of the states.

        The lattice has one entry per input position: the minimum cost of reaching the root there, the piece id and
        start position of the best arc, and the (trie state, start position) pairs of all active partial matches.
        """
        arcs, output_arcs = self._arcs, self._closing
        for position, character in enumerate(characters, start=len(lattice) - 1):
            best_cost = inf
            best_piece_id = _NO_PIECE
            best_start = position
            active_states = []
            last_match_start = None
            for state, start in lattice[-1][3]:
                if state := arcs[state].get(character):
                    active_states.append((state, start))
                    if arc := output_arcs[state]:
                        (piece_id, weight), source, last_match_start = (
                            arc,
                            lattice[start],
                            start,
                        )
                        if (
                            cost := source[0]
                            + weight
                            + transitions[piece_id][source[1]]
                        ) < best_cost:
                            best_cost = cost
                            best_piece_id = piece_id
                            best_start = start
            if (
                last_match_start != position
                and (cost := lattice[-1][0] + self._fallback_weight) < best_cost
            ):
                best_cost = cost
                best_piece_id = _NO_PIECE
                best_start = position
            active_states.append((_ROOT, position + 1))
            lattice.append((best_cost, best_piece_id, best_start, active_states))

    def _output(self, lattice: list[tuple], characters: str) -> bytes:
        """Backtrack along the shortest path and return its token ids as packed bytes."""
        ids, position = array("i"), len(characters)
        while position:
            _, piece_id, position, _ = lattice[position]
            if piece_id == _NO_PIECE:
                ids.extend(
                    self._byte_ids[byte]
                    for byte in reversed(characters[position].encode())
                )
            else:
                ids.append(piece_id)
        ids.reverse()
        return ids.tobytes()

    def _shortest_paths(
        self, words: list[bytes], transitions: Mapping[int, TransitionWeights]
    ) -> list[bytes]:
        """Return packed token ids per word. Words are processed in sorted order to reuse the common prefix's lattice."""
        normalised = list(map(self._normaliser.transduce, words))
        outputs = {}
        lattice = [(0.0, _NO_PIECE, 0, [(_ROOT, 0)])]
        previous_word = ""
        for word in sorted(normalised):
            prefix_length = 0
            for character, previous_character in zip(word, previous_word):
                if character != previous_character:
                    break
                prefix_length += 1
            del lattice[prefix_length + 1 :]
            self._extend(lattice, word[prefix_length:], transitions)
            outputs[word], previous_word = self._output(lattice, word), word
        return [outputs[word] for word in normalised]

    def _rewritten(self, texts: Texts) -> Texts:
        """Apply the character normalisation rules. A text that becomes empty still gets its dummy prefix."""
        rewritten = self._character_map.rewrite(texts)
        marker_size = len(_TEXT_START)
        is_emptied = (pc.binary_length(rewritten).to_numpy() == marker_size) & (
            np.diff(texts.offsets) > marker_size
        )
        return Texts.of(
            pc.if_else(
                is_emptied, pa.scalar(self._prefix.encode(), rewritten.type), rewritten
            )
        )

    def encode(self, chunks: Iterator[Texts]) -> Iterator[pa.Array]:
        """Yield the token id lists for each chunk of texts. Each text must begin with the start marker."""
        transitions = {
            i: TransitionWeights(piece, self._pieces, self._ranks)
            for i, piece in self._pieces.items()
        }
        tokenizer = CachedWordTokenizer(
            self._cuts, lambda words: self._shortest_paths(words, transitions)
        )
        if self._character_map:
            chunks = map(self._rewritten, chunks)
        for ids, offsets in map(tokenizer.ids, chunks):
            yield pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. The inverse transducer has one arc per id, so no search is needed."""
        surfaces = pa.ListArray.from_arrays(
            ids.offsets, self._surfaces.take(ids.values).fill_null(b"")
        )
        texts = []
        for text_bytes in byte_strings(pc.binary_join(surfaces, b"")):
            try:
                text = text_bytes.decode()
            except UnicodeDecodeError:
                text = _ESCAPED_BYTE.sub(
                    "\ufffd", text_bytes.decode(errors="surrogateescape")
                )
            texts.append(text.removeprefix(self._prefix))
        return pa.array(texts, pa.string())


def _prepend_start_marker(text: Column | str) -> Column:
    return F.concat(F.lit(_TEXT_START), utf8(text))


def encode_pieces(text: Column | str, transducer: PieceTransducer) -> Column:
    """Encode text to token ids, without truncation or BOS/EOS tokens. Null or empty text yields an empty array.

    Like `decode_pieces` and `encode_and_decode`, this is a row-wise column expression and needs no shuffle. Ties
    between equal-cost paths are broken in favour of the longest final piece.
    """
    return map_texts(_prepend_start_marker(text), transducer.encode, "array<int>")


def decode_pieces(ids: Column | str, transducer: PieceTransducer) -> Column:
    """Decode token ids to text. Control and null ids are skipped, and each invalid UTF-8 byte becomes U+FFFD."""

    def decode(id_lists: pa.Array) -> pa.Array:
        return transducer.decode(id_lists)

    return F.arrow_udf(decode, "string")(F.coalesce(ids, F.array().cast("array<int>")))


def encode_and_decode(text: Column | str, transducer: PieceTransducer) -> Column:
    """Round-trip text in a single pass, returning a struct of its token ``ids`` and the ``decoded`` text."""

    def round_trip(chunks: Iterator[Texts]) -> Iterator[pa.Array]:
        for ids in transducer.encode(chunks):
            yield pa.StructArray.from_arrays(
                [ids, transducer.decode(ids)], ["ids", "decoded"]
            )

    return map_texts(
        _prepend_start_marker(text),
        round_trip,
        "struct<ids: array<int>, decoded: string>",
    )
