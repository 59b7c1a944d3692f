"""Flat byte array representation of texts, so that tasks can process a few megabytes at a time with NumPy."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Texts are processed in chunks of about this size to bound the memory used by a task's temporary arrays.
CHUNK_BYTES = 2**21

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already configures a batch size.

    Spark's default is 64 MB, and every task holds several copies of a batch outside the executor's heap.
    """
    spark.conf.set(
        _ARROW_BATCH_BYTES_KEY,
        spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) or 8_000_000,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive runs with a total length of at most ``max_size``. A longer run gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def byte_strings(array: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes without allocating an Arrow scalar per value."""
    return array.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Texts":
        """Create a view of a binary or string array, which must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return an Arrow binary array backed by the same buffers."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def iter_chunks(array: pa.Array) -> Iterator[tuple[slice, Texts]]:
    """Yield (row slice, texts) chunks of about `CHUNK_BYTES` each, without splitting any text."""
    for rows in iter_bounded_slices(Texts.of(array).offsets, CHUNK_BYTES):
        yield rows, Texts.of(array[rows])


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_texts(
    text: Column,
    func: Callable[[Iterator[Texts]], Iterator[pa.Array]],
    result_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to non-null bytes. It is called once per task and yields one array per chunk."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(texts for batch in batches for _, texts in iter_chunks(batch))
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    # Marked nondeterministic only to stop the optimizer from duplicating the expensive UDF in every filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(text)
