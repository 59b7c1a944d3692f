"""Deduplicate repeated passages with a depth-limited suffix array (based on Lee et al., 2022).

Suffixes only need to be sorted by their first ``width`` bytes: the remaining ties are exactly the duplicate windows.
The sort is an MSD radix sort. The leading digits come from a window's anchor (see `segments`) and are sorted by
Spark's shuffle. Each bucket is then refined with radix passes over the raw bytes, so hash collisions cannot affect
the result. A group is pruned from the sort once all its suffixes belong to a single document.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.llm.documents import Corpus, unnest_rows
from chainsieve.llm.segments import RESOLVED, RadixKeyReader, Segments
from chainsieve.llm.spans import (
    RANGES_SCHEMA,
    span_list,
    with_maximal_spans,
    remove_spans,
)
from chainsieve.llm.texts import (
    Texts,
    byte_strings,
    iter_chunks,
    lengths_to_offsets,
    iter_bounded_slices,
    concat_ranges,
    utf8,
)
from chainsieve.operators.joins import MAX_HOT_KEYS
from chainsieve.session import get_shuffle_partitions

WINDOW_BYTES = 50
BUCKET_WINDOWS = 2**23
FAN_OUT = 8192

_PACKETS_SCHEMA = "bucket int, places binary, text binary"

# Bytes of segments a task buffers before partitioning them, so that its packets are large enough to compress well.
_BUFFER_BYTES = 2**24

# Approximate number of suffixes per sort batch. Keeps the arrays in CPU cache and leaves six bytes per radix digit.
_SUFFIXES_PER_SORT = 2**16

# An anchor is a hot key once it has one distinct segment per this many windows in a bucket, about a quarter of the
# bucket's load. At that threshold, about `_HOT_KEY_SAMPLE_COUNT` of its segments appear in the hot key sample.
_WINDOWS_PER_HOT_SEGMENT = 64
_HOT_KEY_SAMPLE_COUNT = 32


def _shared_groups(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run one radix pass: sort by key and return the row indices and group ids of groups spanning multiple documents."""
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = keys[1:] != keys[:-1]
    groups = np.cumsum(is_group_start) - 1
    is_shared = np.zeros(len(keys), bool)
    is_shared[groups[1:][~is_group_start[1:] & (ids[1:] != ids[:-1])]] = True
    keep_mask = is_shared[groups]
    return order[keep_mask], groups[keep_mask]


def _find_duplicate_suffixes(
    key_reader: RadixKeyReader,
    width: int,
    suffixes: np.ndarray,
    ids: np.ndarray,
    groups: np.ndarray,
) -> np.ndarray:
    """Refine suffix groups up to ``width`` bytes and return the suffixes that match one with a smaller document id."""
    depth = 0
    while depth < width and len(suffixes):
        digit_bytes = min((63 - int(groups[-1]).bit_length()) // 8, width - depth)
        rows, groups = _shared_groups(
            (groups.view(np.uint64) << 8 * digit_bytes)
            | key_reader.at(suffixes, depth, digit_bytes),
            ids,
        )
        suffixes = suffixes[rows]
        ids = ids[rows]
        depth = depth + digit_bytes
    group_starts = np.flatnonzero(np.diff(groups, prepend=-1))
    return suffixes[
        ids
        > np.repeat(
            np.minimum.reduceat(ids, group_starts),
            np.diff(group_starts, append=len(ids)),
        )
    ]


def _find_suffix_runs(
    segments: Segments, offsets: np.ndarray, suffixes: np.ndarray
) -> np.ndarray:
    """Locate runs of consecutive suffixes. No window starts at a segment's end, so runs never cross segments."""
    suffixes = np.sort(suffixes)
    run_starts = np.flatnonzero(np.diff(suffixes, prepend=-2) > 1)
    segment_indices = np.searchsorted(offsets, suffixes[run_starts], "right") - 1
    runs = segments.places.take(segment_indices)
    runs["start"] += suffixes[run_starts] - offsets[segment_indices]
    runs["windows"] = np.diff(run_starts, append=len(suffixes))
    return runs


def _repeated_ranges(segments: Segments) -> pa.Table:
    """Return the byte ranges covered by the duplicate windows in one bucket."""
    locations = segments.places
    texts = Texts.of(segments.texts)
    is_resolved = segments.places["anchor"] == RESOLVED
    rows, groups = _shared_groups(segments.keys(), locations["id"])
    window_counts = np.where(is_resolved, 0, locations["windows"])[rows]
    group_offsets = np.append(np.flatnonzero(np.diff(groups, prepend=-1)), len(rows))
    key_reader = RadixKeyReader(segments.texts)
    duplicate_runs = [locations[is_resolved]]
    for group_slice in iter_bounded_slices(
        lengths_to_offsets(window_counts)[group_offsets], _SUFFIXES_PER_SORT
    ):
        batch = slice(group_offsets[group_slice.start], group_offsets[group_slice.stop])
        suffixes = concat_ranges(texts.offsets[rows[batch]], window_counts[batch])
        ids = locations["id"][rows[batch]].repeat(window_counts[batch])
        leading_digits = (groups[batch] - groups[batch.start]).repeat(
            window_counts[batch]
        )
        duplicate_runs.append(
            _find_suffix_runs(
                segments,
                texts.offsets,
                _find_duplicate_suffixes(
                    key_reader, segments.width, suffixes, ids, leading_digits
                ),
            )
        )
    runs = np.concatenate(duplicate_runs)
    columns = {name: runs[name].copy() for name in ("id", "variant", "start")}
    return pa.table(
        {**columns, "end": runs["start"] + runs["windows"] + (segments.width - 1)}
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Segments]:
    for batch in batches:
        for rows, texts in iter_chunks(batch["text"]):
            yield from Segments.cut(
                texts,
                batch["id"].to_numpy()[rows],
                batch["variant"].to_numpy()[rows],
                width,
            )


def _buffer_segments(parts: Iterator[Segments]) -> Segments | None:
    """Concatenate the next parts until the buffer is full. Return None once the iterator is exhausted."""
    buffer, buffered_bytes = [], 0
    while buffered_bytes < _BUFFER_BYTES and (part := next(parts, None)):
        buffer.append(part)
        buffered_bytes += part.texts.nbytes
    return Segments.joined(buffer) if buffer else None


def _find_hot_keys(corpus: Corpus, width: int, bucket_windows: int) -> np.ndarray:
    """Sample the corpus for anchors with very many distinct segments. Hot keys affect partitioning, not results."""

    def to_keyed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _split_into_segments(batches, width):
            yield pa.record_batch(
                {"key": segments.keys(), "text": segments.texts.cast(pa.binary())}
            )

    hot_threshold = bucket_windows / _WINDOWS_PER_HOT_SEGMENT
    fraction = min(1.0, _HOT_KEY_SAMPLE_COUNT / hot_threshold)
    sample_df = corpus.texts.sample(fraction, seed=0).mapInArrow(
        to_keyed_batches, "key long, text binary"
    )
    counts_df = sample_df.groupBy("key").agg(
        F.count_distinct(F.xxhash64("text")).alias("segments")
    )
    hot_keys_df = (
        counts_df.where(F.col("segments") >= fraction * hot_threshold)
        .orderBy(F.desc("segments"))
        .limit(MAX_HOT_KEYS)
    )
    return np.sort([row.key for row in hot_keys_df.collect()])


@dataclass(frozen=True)
class _SegmentPartitioner:
    """Routes segments to buckets in shuffle passes. Each pass narrows a segment to ``span`` consecutive buckets."""

    width: int
    buckets: int
    hot_keys: np.ndarray

    def _deal(self, segments: Segments, span: int) -> pa.RecordBatch:
        segments = segments.combined()
        packets = [
            {
                "bucket": group * span + crc32(locations) % span,
                "places": locations,
                "text": text,
            }
            for group, locations, text in segments.packets(
                segments.keys() % self.buckets // span
            )
        ]
        schema = pa.schema(
            {"bucket": pa.int32(), "places": pa.binary(), "text": pa.binary()}
        )
        return pa.RecordBatch.from_pylist(packets, schema)

    def _unpack(self, packets: pa.Table) -> Segments:
        """Deserialize packets, sorting them first so that the output does not depend on shuffle order."""
        sorted_packets = sorted(
            zip(byte_strings(packets["places"]), byte_strings(packets["text"]))
        )
        return Segments.unpacked(sorted_packets, self.width)

    def first_pass(
        self, span: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            part.split(self.hot_keys)
            for part in _split_into_segments(batches, self.width)
        )
        for packets in map(
            partial(self._deal, span=span), iter(partial(_buffer_segments, parts), None)
        ):
            yield packets
            pa.default_memory_pool().release_unused()

    def next_pass(self, span: int, packets: pa.Table) -> pa.Table:
        return pa.Table.from_batches([self._deal(self._unpack(packets), span)])

    def sort_bucket(self, packets: pa.Table) -> pa.Table:
        ranges = _repeated_ranges(self._unpack(packets))
        pa.default_memory_pool().release_unused()
        return ranges


def _with_repeated_spans(
    docs: DataFrame, width: int, bucket_windows: int, fan_out: int
) -> DataFrame:
    if width < 2 or fan_out < 2:
        raise ValueError("width and fan_out must be at least 2")
    corpus = Corpus.of(docs)
    num_buckets = max(
        math.ceil(corpus.size / bucket_windows),
        get_shuffle_partitions(docs.sparkSession),
    )
    partitioner = _SegmentPartitioner(
        width, num_buckets, _find_hot_keys(corpus, width, bucket_windows)
    )
    spans = [1]
    while spans[0] * fan_out < num_buckets:
        spans.insert(0, spans[0] * fan_out)

    def apply_per_bucket(
        packets_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        grouped = packets_df.repartitionById(num_buckets, "bucket").groupBy("bucket")
        return grouped.applyInArrow(lambda table: func(table), schema)

    packets_df = corpus.ordered_texts.mapInArrow(
        partial(partitioner.first_pass, spans[0]), _PACKETS_SCHEMA
    )
    for span in spans[1:]:
        packets_df = apply_per_bucket(
            packets_df, partial(partitioner.next_pass, span), _PACKETS_SCHEMA
        )
    return with_maximal_spans(
        corpus, apply_per_bucket(packets_df, partitioner.sort_bucket, RANGES_SCHEMA)
    )


def _align_to_char_boundaries(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink byte ranges so that they cover only complete UTF-8 characters."""
    boundaries = np.append(
        np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80), len(text)
    )
    starts = boundaries[np.searchsorted(boundaries, starts)]
    return starts, np.maximum(
        starts, boundaries[np.searchsorted(boundaries, ends, "right") - 1]
    )


def remove_repeated_bytes(
    docs: DataFrame,
    width: int = WINDOW_BYTES,
    bucket_windows: int = BUCKET_WINDOWS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that also occurs in a document with a smaller id.

    Adds ``spans``, the maximal removed UTF-8 byte ranges; ``kept_bytes``, the exact remaining bytes; and
    ``kept_text``, which preserves characters that are only partially covered. Existing columns with these names are
    overwritten. Substrings are matched against the original input and never cross document boundaries.

    Each task sorts about ``bucket_windows`` suffixes. Each shuffle splits the data at most ``fan_out`` ways, so a
    corpus with more buckets needs additional shuffles.

    Null text is treated as empty, and texts may have any length. Null ids sort last. Rows that share an id are not
    deduplicated against each other, and each gets its own result. Empty input returns no rows.
    """
    spans_df = _with_repeated_spans(docs, width, bucket_windows, fan_out)
    kept_text = remove_spans(_align_to_char_boundaries).cast("string")
    return unnest_rows(
        spans_df, spans=span_list(), kept_bytes=remove_spans(), kept_text=kept_text
    )


def drop_repeated_passages(docs: DataFrame, width: int = WINDOW_BYTES) -> DataFrame:
    """Deduplicate ``text`` as in `remove_repeated_bytes`, keeping the input columns. Drop fully duplicated rows."""
    is_fully_duplicated = (F.col("starts") == F.array(F.lit(0))) & (
        F.col("ends") == F.array(F.length(utf8("row.text")))
    )
    spans_df = _with_repeated_spans(docs, width, BUCKET_WINDOWS, FAN_OUT).where(
        ~is_fully_duplicated
    )
    text = remove_spans(_align_to_char_boundaries).cast("string")
    return unnest_rows(
        spans_df.select(F.col("row").withField("text", text).alias("row"))
    )
