"""Remove repeated passages by counting the Rabin-Karp fingerprints of all sliding word windows (n-grams).

Each 96-bit fingerprint combines two independent rolling hashes. Across the 2e13 windows in 100 TB of text, the
probability of any collision is below one percent.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsieve.llm.documents import Corpus, unnest_rows
from chainsieve.llm.spans import (
    span_list,
    store_and_clean_shuffles,
    with_maximal_spans,
    remove_spans,
)
from chainsieve.llm.texts import Texts, iter_chunks, concat_ranges
from chainsieve.llm.words import Words, is_whitespace, rabin_karp
from chainsieve.session import get_shuffle_partitions

# Windows from the same chunk and bucket are shuffled as a single row of arrays, which halves the shuffle size.
_WINDOW_FIELDS = {
    "hash": "long",
    "check": "int",
    "seen": "tinyint",
    "id": "long",
    "variant": "long",
    "start": "int",
}
_PACKETS_SCHEMA = "bucket int, " + ", ".join(
    f"{name} array<{kind}>" for name, kind in _WINDOW_FIELDS.items()
)


def _fingerprints(texts: Texts, width: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each window's text index, along with its ``hash``, ``check`` and ``start``."""
    words = Words.of(texts)
    window_counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
    rows = np.repeat(np.arange(len(texts)), window_counts)
    first_word_indices = concat_ranges(words.offsets[:-1], window_counts)
    primary, secondary = (
        rabin_karp(hashes, first_word_indices, width) for hashes in words.hashes()
    )
    starts = (first_word_indices - words.offsets[rows]).astype(np.int32)
    return rows, {
        "hash": primary.view(np.int64),
        "check": (secondary >> 32).astype(np.int32),
        "start": starts,
    }


def _count_locally(
    hashes: np.ndarray, checks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's fingerprint count within its chunk, capped at 2, and its index among those occurrences."""
    order = np.argsort(hashes)
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (np.diff(hashes[order]) != 0) | (np.diff(checks[order]) != 0)
    sizes = np.diff(np.flatnonzero(is_group_start), append=len(order))
    counts = np.empty(len(order), np.int8)
    occurrence_indices = np.empty(len(order), np.int64)
    counts[order], occurrence_indices[order] = np.repeat(
        np.minimum(sizes, 2), sizes
    ), concat_ranges(np.zeros_like(sizes), sizes)
    return counts, occurrence_indices


def _partition_windows(
    width: int,
    buckets: int,
    passes: int,
    this_pass: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition the windows assigned to this pass by fingerprint.

    Only one occurrence per chunk must be co-located with those from other chunks. The rest are known duplicates and
    are salted across the subsequent buckets, so that very common passages do not cause skew.
    """
    for batch in batches:
        for chunk, texts in iter_chunks(batch["text"]):
            rows, windows = _fingerprints(texts, width)
            pass_indices = np.flatnonzero(windows["check"] % passes == this_pass)
            rows, windows = rows[pass_indices], {
                name: values[pass_indices] for name, values in windows.items()
            }
            windows |= {
                name: batch[name].to_numpy()[chunk][rows] for name in ("id", "variant")
            }
            windows["seen"], salts = _count_locally(windows["hash"], windows["check"])
            bucket_ids = (((windows["hash"] >> 16) + salts) % buckets).astype(
                np.min_scalar_type(buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            bucket_ids = bucket_ids[order].astype(np.int32)
            offsets = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=buckets))
            columns = {
                name: pa.ListArray.from_arrays(offsets, windows[name][order])
                for name in _WINDOW_FIELDS
            }
            yield pa.record_batch({"bucket": bucket_ids[offsets[:-1]], **columns})


def _find_repeated_windows(
    corpus: Corpus, width: int, bucket_bytes: int, passes: int, this_pass: int
) -> DataFrame:
    buckets = max(
        math.ceil(corpus.size / passes / bucket_bytes),
        get_shuffle_partitions(corpus.docs.sparkSession),
    )
    packets_df = corpus.ordered_texts.mapInArrow(
        partial(_partition_windows, width, buckets, passes, this_pass), _PACKETS_SCHEMA
    )
    windows_df = packets_df.repartitionById(buckets, "bucket").select(
        "bucket", F.inline(F.arrays_zip(*_WINDOW_FIELDS))
    )
    counts_df = windows_df.withColumn(
        "seen", F.sum("seen").over(Window.partitionBy("hash", "check", "bucket"))
    )
    duplicates = store_and_clean_shuffles(
        counts_df.where("seen > 1").select("id", "variant", "start")
    )
    return duplicates.df.withColumn("end", F.col("start") + width)


def _word_to_byte_ranges(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert word ranges to byte ranges, including trailing whitespace."""
    is_space = np.concatenate([[True], is_whitespace(np.frombuffer(text, np.uint8))])
    boundaries = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    return boundaries[starts], boundaries[ends]


def remove_repeated_words(
    docs: DataFrame, width: int = 35, bucket_bytes: int = 2**24, passes: int = 2
) -> DataFrame:
    """Remove every word covered by a ``width``-word window that also occurs elsewhere, in any document.

    All occurrences are removed, including the first. Words are compared exactly, ignoring the whitespace between
    them, and windows are matched against the original input. Adds ``spans``, the maximal removed word index ranges,
    and ``kept_text``, which preserves its original spaces and line breaks. Existing columns with these names are
    overwritten. Each task counts the windows in about ``bucket_bytes`` of text. Fingerprints are counted in
    ``passes`` sequential passes: each rescans the input, and only one pass's shuffle files (17 bytes per window) are
    on disk at a time.

    Null text is treated as empty, and texts may have any length. Every row is a separate document with its own
    result, even if its id is null or shared, so duplicate rows are matched against each other. Empty input returns
    no rows.
    """
    if width < 1 or passes < 1:
        raise ValueError("width and passes must be positive")
    corpus = Corpus.of(docs)
    duplicate_dfs = [
        _find_repeated_windows(corpus, width, bucket_bytes, passes, this_pass)
        for this_pass in range(passes)
    ]
    spans_df = with_maximal_spans(corpus, reduce(DataFrame.union, duplicate_dfs))
    return unnest_rows(
        spans_df,
        spans=span_list(),
        kept_text=remove_spans(_word_to_byte_ranges).cast("string"),
    )
