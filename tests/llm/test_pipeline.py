import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chainsieve.llm.vocabularies import BYTE_BPE_FILE, tokenizer_file
from chainsieve.sources.scratch import materialize
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

CLEAN_TEXTS = {
    doc_id: generate_text(doc_id, 150, ("north", "south")[doc_id % 2])
    for doc_id in range(12)
}
TEXT_WITH_REPEATED_PASSAGE = f"{generate_text(50, 90)}|{CLEAN_TEXTS[4][100:700]}"
ROWS = [
    *(
        (doc_id, text, ("north", "south")[doc_id % 2])
        for doc_id, text in CLEAN_TEXTS.items()
    ),
    (0, CLEAN_TEXTS[0], "north"),
    (20, None, "north"),
    (21, "12 34 !?", None),
    (22, CLEAN_TEXTS[1].replace(" ", "\n"), "south"),
    (23, replace_random_words(CLEAN_TEXTS[2], 1, 0), "north"),
    (24, TEXT_WITH_REPEATED_PASSAGE, None),
    (None, generate_text(60, 30_000), None),
]
EXPECTED_TEXTS = {**CLEAN_TEXTS, 24: f"{generate_text(50, 90)}|", None: ROWS[-1][1]}


def test_cleaning_stages_produce_expected_rows(spark, tmp_path):
    docs_df, row_counts = with_conflicting_columns(create_documents_df(spark, ROWS)), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs_df, str(tmp_path)))
        assert result.df.dtypes == docs_df.dtypes
        docs_df = result.df
        row_counts.append(result.rows)
    assert row_counts == [17, 15, 14, 14]
    assert {
        row.doc_id: row.text
        for row in docs_df.collect()
        if row.n_chars == len(row.text) and row.lang
    } == EXPECTED_TEXTS


def test_packed_sequences_decode_to_cleaned_texts(spark, tmp_path):
    create_documents_df(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(str(tokenizer_file(BYTE_BPE_FILE)))
    ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == EXPECTED_TEXTS


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_on_empty_table(spark, tmp_path, name, stage):
    assert stage(spark, create_documents_df(spark, []), str(tmp_path)).collect() == []
