import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from chainsieve.llm import jobs
from chainsieve.llm.language import (
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from chainsieve.llm.texts import Texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    (seed, generate_text(seed, 60, language), language)
    for language in SYLLABLES
    for seed in range(8)
]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits using byte-level PPM with method C and full exclusion."""

    def iter_contexts(symbols: bytes):
        padded = [None] * order + list(symbols)
        for end, symbol in enumerate(symbols, start=order):
            yield symbol, [
                tuple(padded[end - length : end]) for length in range(order, -1, -1)
            ]

    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for symbol, suffixes in (
        entry
        for training_text in training_texts
        for entry in iter_contexts(training_text.encode())
    ):
        for context in suffixes:
            counts_by_context[context][symbol] += 1
    for symbol, suffixes in iter_contexts(text.encode()):
        excluded = set()
        for symbol_counts in filter(None, map(counts_by_context.get, suffixes)):
            total = len(symbol_counts) + sum(
                count for other, count in symbol_counts.items() if other not in excluded
            )
            bits -= math.log2((symbol_counts[symbol] or len(symbol_counts)) / total)
            if symbol in symbol_counts:
                break
            excluded |= set(symbol_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(
            create_documents_df(
                spark, [*TRAINING_ROWS, (90, None, "north"), (91, "text", None)]
            )
        )
    )


@pytest.mark.parametrize("order", [0, 4])
def test_code_lengths_match_reference(spark, order):
    fitted_model = fit_language_model(
        create_documents_df(spark, TRAINING_ROWS * 2), order
    )
    texts = [*filter(None, EDGE_CASE_TEXTS), "", "k", generate_text(50, 40, "south")]
    (bits,) = fitted_model.code_lengths(iter([Texts.of(pa.array(texts))]))
    texts_by_language = {
        language: [text for _, text, label in TRAINING_ROWS if label == language]
        for language in fitted_model.trees
    }
    np.testing.assert_allclose(
        bits,
        [
            [
                reference_code_length(training_texts, text, order)
                for training_texts in texts_by_language.values()
            ]
            for text in texts
        ],
    )


def test_prediction_uses_full_text(spark, model):
    text = generate_text(1, 2000, "north") + generate_text(2, 2000, "east") * 100
    (row,) = identify_languages(
        create_documents_df(spark, [(1, text, "north")]), model
    ).collect()
    assert (row.lang_pred, row.score) == ("east", 1.0)


def test_edge_case_rows(spark, model):
    south_text = generate_text(70, 20, "south")
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                (1, None),
                (2, ""),
                (3, "12 + 3"),
                (None, south_text),
                (5, south_text),
                (5, south_text),
            ],
        )
    )
    predictions_df = identify_languages(docs_df, model)
    assert predictions_df.columns == [
        *docs_df.drop("score").columns,
        "lang_pred",
        "score",
        "bits_per_byte",
    ]
    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (None, "south", 1.0),
        *[(5, "south", 1.0)] * 2,
    ]
    assert sort_rows(
        predictions_df.select("doc_id", "lang_pred", "score")
    ) == sort_rows(expected)


def test_ties_are_broken_alphabetically(spark):
    docs_df = create_documents_df(spark, [(1, "same text", "b"), (2, "same text", "a")])
    assert (
        sort_rows(
            identify_languages(docs_df, fit_language_model(docs_df)).select(
                "lang_pred", "score"
            )
        )
        == [("a", 0.5)] * 2
    )


def test_filter_drops_unknown_languages(spark, model):
    rows = [
        (1, generate_text(80, 30, "east"), None),
        (2, generate_text(81, 3), "north"),
        (3, "日本語のテキストです", "north"),
        (4, "1 2 3"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    filtered_df = filter_known_languages(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(filtered_df.select("doc_id", "lang", "score")) == [
        (1, "east", "extra"),
        (2, "north", "extra"),
    ]


def test_untrained_model_identifies_no_languages(spark):
    empty_df = create_documents_df(spark, [])
    docs_df = create_documents_df(spark, [(1, "words"), (2, "42")])
    untrained_model = fit_language_model(empty_df)
    assert identify_languages(empty_df, untrained_model).collect() == []
    assert (
        sort_rows(
            identify_languages(docs_df, untrained_model).select("lang_pred", "score")
        )
        == [("und", 0.0)] * 2
    )
    assert sort_rows(
        filter_known_languages(docs_df, untrained_model).select("doc_id")
    ) == [(1,)]


@pytest.mark.parametrize(
    "bound", [{"sample_documents": 10}, {"sample_bytes": 10}], ids=str
)
def test_training_sample_is_bounded(spark, bound):
    single_bytes = [chr(code) for code in range(33, 127)]
    fitted_model = fit_language_model(
        create_documents_df(spark, [(0, text, "any") for text in single_bytes]),
        order=0,
        **bound
    )
    (bits,) = fitted_model.code_lengths(iter([Texts.of(pa.array(single_bytes))]))
    assert 0 < np.count_nonzero(bits < 8) <= 10


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(
        jobs.read_corpus_table(spark, sample_dir).select("doc_id", "lang").collect()
    )
    rows = jobs.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(str(i).encode()) % 3 == 1 for i in labels
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.96
    )
