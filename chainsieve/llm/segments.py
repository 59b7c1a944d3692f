"""Partition a corpus's byte windows so that identical windows are co-located, without shuffling each one separately.

A window's *anchor* is its short substring with the smallest hash (a minimizer; Roberts et al., 2004). Identical
windows have the same anchor, and consecutive windows usually do too, so each run is shuffled as one text *segment*.
For 50-byte windows, this shuffles about 3.7 bytes per input byte before compression, instead of 50.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from chainsieve.llm.texts import Texts, lengths_to_offsets, mix64

ANCHOR_BYTES = 16

# A segment's source document and start offset, its window count, and the offset of its anchor within the segment.
LOCATION_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("anchor", "<i4"),
    ]
)

# Sentinel anchor values. WHOLE_WINDOW marks a single window partitioned by a hash of all its bytes. RESOLVED marks a
# known duplicate of a segment in an earlier document, which is shuffled without its text.
WHOLE_WINDOW = -1
RESOLVED = -2

# Block sizes for segmenting windows and computing segment keys, chosen to keep the arrays in the CPU cache.
_BLOCK_WINDOWS = 2**16
_BLOCK_SEGMENTS = 2**14


class RadixKeyReader:
    """Reads up to eight bytes at arbitrary positions as integers that preserve lexicographic byte order."""

    def __init__(self, texts: pa.Array):
        """Positions are relative to the first text. Reads are zero-copy if the buffer has eight spare trailing bytes."""
        _, offsets, data = texts.buffers()
        start, end = np.frombuffer(offsets, np.int64)[
            [texts.offset, texts.offset + len(texts)]
        ]
        data = memoryview(data or b"")
        padded = (
            data[start:]
            if len(data) >= end + 8
            else b"".join([data[start:end], bytes(8)])
        )
        self._eights = np.ndarray(end - start + 1, ">u8", padded, strides=(1,))

    def at(self, positions: np.ndarray | slice, offset: int, size: int) -> np.ndarray:
        """Read ``size`` bytes starting ``offset`` bytes after each position."""
        return self._eights[offset:][positions].astype(np.uint64) >> (64 - 8 * size)

    def hashes(self, positions: np.ndarray | slice, size: int) -> np.ndarray:
        """Hash the ``size`` bytes at each position."""
        hashes = np.zeros(1, np.uint64)
        for offset in range(0, size, 8):
            hashes = mix64(hashes + self.at(positions, offset, min(8, size - offset)))
        return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class Segments:
    """Runs of consecutive ``width``-byte windows, each with a `LOCATION_DTYPE` record and its text."""

    places: np.ndarray
    texts: pa.Array
    width: int

    @classmethod
    def cut(
        cls, texts: Texts, ids: np.ndarray, variants: np.ndarray, width: int
    ) -> Iterator["Segments"]:
        """Split the texts into segments that cover every window exactly once."""
        anchor_bytes = min(ANCHOR_BYTES, width)
        position_mask = np.uint64(2 ** (_BLOCK_WINDOWS + width).bit_length() - 1)
        boundaries = np.concatenate([texts.offsets, texts.offsets - width + 1])
        for offset in range(0, len(texts.data) - width + 1, _BLOCK_WINDOWS):
            block = texts.data[offset : offset + _BLOCK_WINDOWS + width - 1]
            block_bytes = block.tobytes()
            hashes = RadixKeyReader(pa.array([block_bytes], pa.large_binary())).hashes(
                slice(len(block) - anchor_bytes + 1), anchor_bytes
            )
            tagged_hashes = (hashes & ~position_mask) | np.arange(
                len(hashes), dtype=np.uint64
            )
            anchors = _sliding_minimum(tagged_hashes, width - anchor_bytes + 1)
            is_start = np.concatenate(
                [[True], (anchors[1:] ^ anchors[:-1]) > position_mask]
            )
            is_start[
                boundaries[
                    (boundaries >= offset) & (boundaries < offset + len(is_start))
                ]
                - offset
            ] = True
            starts = np.flatnonzero(is_start)
            window_counts = np.diff(starts, append=len(is_start))
            rows = np.searchsorted(texts.offsets, offset + starts, "right") - 1
            in_bounds = offset + starts + width <= texts.offsets[rows + 1]
            starts, window_counts, rows = (
                starts[in_bounds],
                window_counts[in_bounds],
                rows[in_bounds],
            )
            doc_offsets = offset + starts - texts.offsets[rows]
            anchor_pos = (anchors[starts] & position_mask).astype(np.int64)
            locations = np.rec.fromarrays(
                [
                    ids[rows],
                    variants[rows],
                    doc_offsets,
                    window_counts,
                    anchor_pos - starts,
                ],
                dtype=LOCATION_DTYPE,
            )
            ends = starts + window_counts + width - 1
            segment_texts = [
                block_bytes[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield cls(
                np.asarray(locations), pa.array(segment_texts, pa.large_binary()), width
            )

    @classmethod
    def joined(cls, batches: Sequence["Segments"]) -> "Segments":
        """Concatenate batches of segments."""
        locations = np.concatenate([batch.places for batch in batches])
        texts = [batch.texts for batch in batches]
        return cls(locations, pa.concat_arrays(texts), batches[0].width)

    def take(self, rows: np.ndarray) -> "Segments":
        """Select segments by row index."""
        return Segments(self.places.take(rows), self.texts.take(rows), self.width)

    def keys(self) -> np.ndarray:
        """Return each segment's partition key. Unresolved segments that share a window get the same key."""
        if len(self.places) > _BLOCK_SEGMENTS:
            blocks = (
                slice(start, start + _BLOCK_SEGMENTS)
                for start in range(0, len(self.places), _BLOCK_SEGMENTS)
            )
            return np.concatenate(
                [
                    Segments(self.places[rows], self.texts[rows], self.width).keys()
                    for rows in blocks
                ]
            )
        reader = RadixKeyReader(self.texts)
        starts = Texts.of(self.texts).offsets[:-1]
        anchors = self.places["anchor"]
        has_anchor = anchors >= 0
        is_whole_window = anchors == WHOLE_WINDOW
        keys = mix64(self.places["id"].astype(np.uint64)) + self.places["start"].astype(
            np.uint64
        )
        anchor_hashes = reader.hashes(
            starts[has_anchor] + anchors[has_anchor], min(ANCHOR_BYTES, self.width)
        )
        keys[has_anchor] = anchor_hashes >> (_BLOCK_WINDOWS + self.width).bit_length()
        keys[is_whole_window] = reader.hashes(starts[is_whole_window], self.width)
        return mix64(keys).view(np.int64)

    def split(self, hot_keys: np.ndarray) -> "Segments":
        """Reduce skew by splitting hot-key segments into separately keyed windows. ``hot_keys`` must be sorted."""
        if not len(hot_keys):
            return self
        keys = self.keys()
        is_hot = hot_keys.take(np.searchsorted(hot_keys, keys), mode="clip") == keys
        hot = self.take(np.flatnonzero(is_hot))
        starts = [
            (text, offset)
            for text in hot.texts.to_pylist()
            for offset in range(len(text) - self.width + 1)
        ]
        locations = np.repeat(hot.places, hot.places["windows"])
        locations["start"] += np.array([offset for _, offset in starts], np.int32)
        locations["windows"], locations["anchor"] = 1, WHOLE_WINDOW
        windows = pa.array(
            [text[offset : offset + self.width] for text, offset in starts],
            pa.large_binary(),
        )
        return Segments.joined(
            [
                self.take(np.flatnonzero(~is_hot)),
                Segments(locations, windows, self.width),
            ]
        )

    def combined(self) -> "Segments":
        """Mark duplicates of an earlier document's segments as `RESOLVED`, so their text is not shuffled again."""
        _, key_indices, key_counts = np.unique(
            self.keys(), return_inverse=True, return_counts=True
        )
        rows = np.flatnonzero(
            (key_counts[key_indices] > 1) & (self.places["anchor"] != RESOLVED)
        )
        text_codes = self.texts.take(rows).dictionary_encode().indices.to_numpy()
        ids = self.places["id"][rows]
        min_ids = np.full(len(ids), np.iinfo(np.int64).max)
        locations = self.places.copy()
        np.minimum.at(min_ids, text_codes, ids)
        locations["anchor"][rows[ids > min_ids[text_codes]]] = RESOLVED
        return Segments(locations, self.texts, self.width)

    def packets(self, groups: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
        """Serialize the segments by group, yielding (group id, compressed locations, compressed text)."""
        compress = zstandard.ZstdCompressor(level=1).compress
        order = np.argsort(groups, kind="stable")
        group_ids, group_starts = np.unique(groups[order], return_index=True)
        for group_id, rows in zip(
            group_ids.tolist(), np.split(order, group_starts[1:])
        ):
            locations = self.places.take(rows)
            byte_planes = (
                locations.view(np.uint8).reshape(-1, LOCATION_DTYPE.itemsize).T
            )
            unresolved_texts = Texts.of(
                self.texts.take(rows[locations["anchor"] != RESOLVED])
            )
            yield group_id, compress(byte_planes.tobytes()), compress(
                unresolved_texts.data
            )

    @classmethod
    def unpacked(cls, packets: Iterable[tuple[bytes, bytes]], width: int) -> "Segments":
        """Deserialize segments from the compressed locations and texts produced by `packets`."""
        decompress, (location_blobs, text_blobs) = (
            zstandard.ZstdDecompressor().decompress,
            zip(*packets),
        )
        planes = (
            np.frombuffer(decompress(blob), np.uint8).reshape(
                LOCATION_DTYPE.itemsize, -1
            )
            for blob in location_blobs
        )
        locations = np.frombuffer(
            b"".join(plane.T.tobytes() for plane in planes), LOCATION_DTYPE
        )
        offsets = lengths_to_offsets(
            np.where(
                locations["anchor"] == RESOLVED, 0, locations["windows"] + width - 1
            )
        )
        data = np.empty(offsets[-1] + 8, np.uint8)
        write_offset = 0
        for text in map(decompress, text_blobs):
            data[write_offset : write_offset + len(text)] = memoryview(text)
            write_offset += len(text)
        return cls(locations, Texts(data, offsets).to_arrow(), width)
