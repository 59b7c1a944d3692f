"""Merge overlapping ranges into spans and remove those spans from documents."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.llm.documents import Corpus, join_results
from chainsieve.llm.texts import byte_strings, utf8
from chainsieve.session import changed_settings
from chainsieve.sources.scratch import Measured, materialize

RANGES_SCHEMA = "id long, variant long, start int, end int"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

SpanLocator = Callable[[bytes, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def store_and_clean_shuffles(df: DataFrame) -> Measured:
    """Materialize a small result and immediately delete its large upstream shuffle files."""
    with changed_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def with_maximal_spans(corpus: Corpus, ranges: DataFrame) -> DataFrame:
    """Merge each document's half-open ranges and add the result as ``starts`` and ``ends`` columns.

    With starts and ends sorted independently, a gap occurs exactly where a start is greater than the previous end.
    Array sizes depend only on the length of the individual document.
    """
    packed_df = ranges.groupBy("id", "variant").agg(
        F.expr("collect_set(shiftleft(bigint(start), 32) | end) AS ranges")
    )
    sorted_df = packed_df.selectExpr(
        "struct(id, variant) AS document",
        "sort_array(transform(ranges, pair -> int(shiftright(pair, 32)))) AS all_starts",
        "sort_array(transform(ranges, pair -> int(pair & 4294967295))) AS all_ends",
    )
    merged_df = sorted_df.selectExpr(
        "document",
        "filter(all_starts, (start, i) -> nvl(start > get(all_ends, i - 1), true)) AS starts",
        "filter(all_ends, (stop, i) -> nvl(get(all_starts, i + 1) > stop, true)) AS ends",
    )
    span_columns = {
        name: F.coalesce(name, F.array().cast("array<int>"))
        for name in ("starts", "ends")
    }
    return join_results(
        corpus.docs, store_and_clean_shuffles(merged_df), corpus.key
    ).withColumns(span_columns)


def span_list() -> Column:
    """Return the spans as an array of structs with ``start`` and ``end`` fields."""
    return F.arrays_zip("starts", "ends").cast("array<struct<start: int, end: int>>")


def remove_spans(to_byte_ranges: SpanLocator | None = None) -> Column:
    """Return the text as bytes with its spans removed. ``to_byte_ranges`` converts spans given in other units."""

    def remove_from_batch(
        texts: pa.Array, batch_starts: pa.Array, batch_ends: pa.Array
    ) -> pa.Array:
        results = byte_strings(texts)
        for row in np.flatnonzero(batch_starts.value_lengths()):
            text, spans = results[row], (
                batch_starts[row].values.to_numpy(),
                batch_ends[row].values.to_numpy(),
            )
            starts, ends = to_byte_ranges(text, *spans) if to_byte_ranges else spans
            results[row] = b"".join(
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            )
        return pa.array(results, pa.binary())

    return F.arrow_udf(remove_from_batch, "binary")(utf8("row.text"), "starts", "ends")
