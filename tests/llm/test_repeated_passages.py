"""Test suffix and window deduplication against brute-force references that index every window."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from chainsieve.llm import jobs
from chainsieve.llm.segments import RESOLVED, Segments
from chainsieve.llm.suffix_dedup import drop_repeated_passages, remove_repeated_bytes
from chainsieve.llm.texts import Texts
from chainsieve.llm.window_dedup import remove_repeated_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def build_overlapping_rows() -> list[tuple]:
    rng = random.Random(0)
    source = generate_text(0, 400, "south")
    frequent_passage = generate_text(1, 40)
    rows = list(enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]))
    for i in range(30, 150):
        start = rng.randrange(len(source))
        parts = [
            generate_text(i, 10),
            source[start : start + rng.randint(0, 400)],
            frequent_passage * (i % 3 == 0),
        ]
        rows.append(
            (rng.choice([-i, i]), rng.choice([" ", "\n"]).join(rng.sample(parts, 3)))
        )
    duplicate_text = generate_text(2, 50)
    self_repeating_text = f"{generate_text(3, 40)} {generate_text(3, 40)}"
    return [
        *rows,
        (200, duplicate_text),
        (200, duplicate_text),
        (201, self_repeating_text),
        (201, frequent_passage),
        (None, frequent_passage),
        (None, generate_text(4, 40)),
    ]


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    )
    return [(run[0], run[-1] + 1) for run in runs]


def build_coverage_mask(length: int, width: int, starts) -> list[bool]:
    mask = [False] * length
    for start in starts:
        mask[start : start + width] = [True] * width
    return mask


def reference_byte_spans(rows, width):
    texts = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(texts, key=lambda row: row[1]):
        for start in range(len(data) - width + 1):
            first_seen.setdefault(data[start : start + width], sort_key)
    for doc_id, sort_key, data in texts:
        starts = [
            start
            for start in range(len(data) - width + 1)
            if first_seen[data[start : start + width]] < sort_key
        ]
        mask = build_coverage_mask(len(data), width, starts)
        yield doc_id, mask_to_spans(mask), bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )


def reference_word_spans(rows, width):
    texts = [(doc_id, tuple((text or "").encode().split())) for doc_id, text in rows]
    window_counts = Counter(
        words[start : start + width]
        for _, words in texts
        for start in range(len(words) - width + 1)
    )
    for doc_id, words in texts:
        mask = build_coverage_mask(
            len(words),
            width,
            [
                i
                for i in range(len(words) - width + 1)
                if window_counts[words[i : i + width]] > 1
            ],
        )
        yield doc_id, mask_to_spans(mask), [
            word for word, is_removed in zip(words, mask) if not is_removed
        ]


def collect_byte_spans(docs_df, **options):
    rows = (
        remove_repeated_bytes(docs_df, **options)
        .select("doc_id", "spans", "kept_bytes")
        .collect()
    )
    return sort_rows(
        (doc_id, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in rows
    )


@pytest.mark.parametrize("width", [7, 50])
def test_removes_repeated_bytes(spark, width):
    rows = build_overlapping_rows()
    assert collect_byte_spans(
        with_conflicting_columns(create_documents_df(spark, rows)), width=width
    ) == sort_rows(reference_byte_spans(rows, width))


def test_removes_repeated_bytes_with_multiple_passes_and_skewed_anchors(
    spark, large_scale, unusual_session
):
    rows = build_overlapping_rows()
    actual = collect_byte_spans(
        create_documents_df(spark, rows), bucket_windows=1000, fan_out=4
    )
    assert actual == sort_rows(reference_byte_spans(rows, 50))


def test_minimum_removed_span_is_fifty_bytes(spark):
    passage = generate_text(5, 30).encode("ascii", "ignore").decode()
    rows = [
        (1, passage),
        (2, f"<{passage[:49]}>"),
        (3, f"[{passage[60:110]}]"),
        (4, passage[120:150]),
        (5, passage[150:180]),
    ]
    assert [
        spans for _, spans, _ in collect_byte_spans(create_documents_df(spark, rows, 1))
    ] == [[], [], [(1, 51)], [], []]


def test_frequent_passage_is_split_across_buckets():
    passage = generate_text(1, 40)
    ids = np.arange(300)
    texts = Texts.of(
        pa.array(
            [
                f"{generate_text(10 + seed, 6)} {passage} {generate_text(1000 + seed, 6)}"
                for seed in ids.tolist()
            ]
        )
    )
    segments = Segments.joined(list(Segments.cut(texts, ids, ids * 0, 50)))
    combined = segments.combined()
    keys, key_counts = np.unique(combined.keys(), return_counts=True)
    assert (
        np.mean(combined.places["anchor"] == RESOLVED) > 0.5 and key_counts.max() > 100
    )
    assert (
        np.unique(
            segments.split(keys[key_counts > 10]).combined().keys(), return_counts=True
        )[1].max()
        <= 10
    )


def test_cleaned_text_preserves_multibyte_characters(spark):
    passage = "x" * 30 + "y" * 30
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(1, f"é{passage}ä"), (2, f"©{passage}ö"), (3, passage), (4, None)]
        )
    )
    cleaned_df = drop_repeated_passages(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert sort_rows(cleaned_df.select("doc_id", "text")) == [
        (1, f"é{passage}ä"),
        (2, "©ö"),
        (4, ""),
    ]


def test_repeated_byte_spans_job_on_sample_documents(spark, tiny_dir):
    rows = jobs.read_corpus_table(spark, tiny_dir).select("doc_id", "text").collect()
    byte_lengths = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            byte_lengths[doc_id],
            byte_lengths[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in reference_byte_spans(rows, 50)
    ]
    assert sort_rows(jobs.repeated_byte_spans(spark, tiny_dir)) == sort_rows(expected)


@pytest.mark.parametrize("width", [1, 4, 35])
def test_removes_repeated_words(spark, large_scale, unusual_session, width):
    rows = build_overlapping_rows()
    cleaned_df = remove_repeated_words(
        with_conflicting_columns(create_documents_df(spark, rows)),
        width,
        bucket_bytes=5000,
    )
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), row.kept_text.encode().split())
        for row in cleaned_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(reference_word_spans(rows, width))


def test_preserves_whitespace_around_remaining_words(spark):
    docs_df = create_documents_df(
        spark, [(1, " one\ttwo\na b  c three\n"), (2, "a\nb c")]
    )
    assert sort_rows(
        remove_repeated_words(docs_df, 3).select("doc_id", "kept_text")
    ) == [(1, " one\ttwo\nthree\n"), (2, "")]


def test_removes_passage_at_end_of_very_long_text(spark):
    passage = generate_text(6, 60)
    long_text = " ".join(f"w{i}" for i in range(400_000))
    docs_df = create_documents_df(spark, [(1, passage), (2, f"{long_text} {passage}")])
    assert dict(
        remove_repeated_bytes(docs_df).select("doc_id", "kept_text").collect()
    ) == {1: passage, 2: f"{long_text} "}
    assert dict(
        remove_repeated_words(docs_df).select("doc_id", "kept_text").collect()
    ) == {1: "", 2: f"{long_text} "}


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_empty_table_and_texts_shorter_than_window(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []
    short_docs_df = create_documents_df(
        spark, [(1, None), (2, "x" * 30), (3, "x" * 30)], 1
    )
    assert sort_rows(operator(short_docs_df).select("spans", "kept_text")) == [
        ([], ""),
        ([], "x" * 30),
        ([], "x" * 30),
    ]
