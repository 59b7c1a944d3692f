"""Test SentencePiece encoding and decoding, token counts and packing against the reference tokenizer libraries."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format
from tokenizers import Tokenizer

from chainsieve.llm import jobs
from chainsieve.llm.packing import binary_pieces, pack_documents
from chainsieve.llm.piece_transducer import (
    PieceTransducer,
    decode_pieces,
    encode_pieces,
)
from chainsieve.llm.token_counts import token_count
from chainsieve.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    BytePairVocabulary,
    tokenizer_file,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan


def jumble(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(
        rng.choices(
            [*"aeinst'.,1 é\n\t\u00a0語▁", "  ", "the", "<|endoftext|>"],
            k=rng.randint(1, 40),
        )
    )


TEXTS = [
    *EDGE_CASE_TEXTS,
    *map(jumble, range(1500)),
    generate_text(1, 300),
    generate_text(1, 300),
    generate_text(2, 2000, "east") * 100,
]


def reference_bpe_ids(texts: list, filename: str = BYTE_BPE_FILE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(filename)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def write_modified_model(output_dir, unigram=False, **normalizer_options):
    model = model_format.ModelProto.FromString(
        tokenizer_file(SENTENCEPIECE_FILE).read_bytes()
    )
    model.normalizer_spec.MergeFrom(model_format.NormalizerSpec(**normalizer_options))
    if unigram:
        # Use synthetic integer scores so that sums have no rounding error and many paths tie.
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        for piece_id, piece in enumerate(model.pieces):
            piece.score = -(3 + piece_id % 7)
    (output_dir / "changed.model").write_bytes(model.SerializeToString())
    return output_dir / "changed.model"


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"unigram": True},
        {"add_dummy_prefix": False},
        {"remove_extra_whitespaces": True},
    ],
    ids=str,
)
def test_encode_and_decode_match_sentencepiece(spark, tmp_path, changes):
    path = write_modified_model(tmp_path, **changes)
    texts = (
        TEXTS
        if not changes
        else [text for text in TEXTS[:-1] if "▁" not in (text or "")]
    )
    reference = sentencepiece.SentencePieceProcessor(model_file=str(path))
    transducer = PieceTransducer(path)
    docs_df = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    encoded_df = docs_df.select("text", encode_pieces("text", transducer).alias("ids"))
    rows = encoded_df.withColumn("decoded", decode_pieces("ids", transducer)).collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert ids == reference.encode(text or ""), repr(text)
        assert decoded == reference.decode(ids), repr(text)


@pytest.mark.parametrize(
    "rules, drop_spaces", [("nmt_nfkc", True), ("nmt_nfkc_cf", False), ("nfkc", False)]
)
def test_normalization_matches_sentencepiece(spark, tmp_path, rules, drop_spaces):
    serialized_model = sentencepiece.SentencePieceNormalizer(
        rule_name=rules
    ).serialized_model_proto()
    character_map = model_format.ModelProto.FromString(
        serialized_model
    ).normalizer_spec.precompiled_charsmap
    path = write_modified_model(
        tmp_path,
        precompiled_charsmap=character_map,
        remove_extra_whitespaces=drop_spaces,
    )
    unicode_blocks = [
        "".join(map(chr, range(start, start + 128)))
        for start in [*range(0, 0x3400, 128), 0xFB00, 0xFD80]
    ]
    # A combining accent must not compose with the last letter of the previous row's text.
    texts = [
        "e",
        "\u0301",
        "\x01",
        "\x01 a \x02",
        "Ａ\u0302\u0301 ㍿ ½",
        "\u1100\u1161\u11a8",
        *unicode_blocks,
        *TEXTS[:200],
    ]
    reference = sentencepiece.SentencePieceProcessor(model_file=str(path))
    docs_df = create_df(spark, [(text,) for text in texts], "text string")
    encoded = [
        ids
        for (ids,) in docs_df.select(
            encode_pieces("text", PieceTransducer(path))
        ).collect()
    ]
    assert encoded == [reference.encode(text or "") for text in texts]


def test_decodes_special_tokens_truncated_utf8_and_nulls(spark):
    transducer = PieceTransducer(tokenizer_file(SENTENCEPIECE_FILE))
    reference = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_file(SENTENCEPIECE_FILE))
    )
    with_bos_eos = [1, *reference.encode("some words"), 2]
    with_unk = [272, 0, 272]
    truncated_utf8 = [272, 3 + 0xE2, 3 + 0x96]
    ids_df = create_df(
        spark,
        [(ids,) for ids in (with_bos_eos, with_unk, truncated_utf8, None, [None, 272])],
        "ids array<int>",
    )
    decoded = [
        text for (text,) in ids_df.select(decode_pieces("ids", transducer)).collect()
    ]
    assert decoded == [
        *reference.decode([with_bos_eos, with_unk, truncated_utf8]),
        "",
        "the",
    ]


@pytest.mark.parametrize(
    "changes, reason",
    [
        ({"precompiled_charsmap": b"made up"}, "cut short"),
        ({"escape_whitespaces": False}, "starts of words"),
    ],
)
def test_rejects_model_that_cannot_be_compiled(tmp_path, changes, reason):
    with pytest.raises(ValueError, match=reason):
        PieceTransducer(write_modified_model(tmp_path, **changes))


def test_sample_documents_round_trip(spark, tiny_dir):
    reference = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_file(SENTENCEPIECE_FILE))
    )
    texts = dict(
        jobs.read_corpus_table(spark, tiny_dir).select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, ids, len(ids), text, True)
        for doc_id, text in texts.items()
        for ids in [reference.encode(text)]
    ]
    assert sort_rows(jobs.sentence_pieces(spark, tiny_dir)) == sort_rows(expected)


@pytest.mark.parametrize(
    "name, texts",
    [(BYTE_BPE_FILE, TEXTS), ("word_bpe_49k.json", TEXTS[:-1])],
    ids=["bytes", "words"],
)
def test_token_counts_match_reference(spark, name, texts):
    docs_df = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    counts = dict(
        docs_df.select(
            "doc_id", token_count("text", BytePairVocabulary(tokenizer_file(name)))
        ).collect()
    )
    assert counts == dict(enumerate(map(len, reference_bpe_ids(texts, name))))


def test_pre_tokenization_matches_reference_for_all_unicode_letters():
    letters = " " + "".join(filter(str.isalpha, map(chr, range(0x110000))))
    path = tokenizer_file(BYTE_BPE_FILE)
    ((word, _),) = Tokenizer.from_file(str(path)).pre_tokenizer.pre_tokenize_str(
        letters
    )
    assert BytePairVocabulary(path).plain_word(letters.encode()) == word


def test_token_count_job_runs_in_one_pass_without_shuffle(spark, tiny_dir):
    doc_ids, texts = zip(
        *jobs.read_corpus_table(spark, tiny_dir).select("doc_id", "text").collect()
    )
    counts = map(len, reference_bpe_ids(texts))
    result_df = jobs.token_counts(spark, tiny_dir)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count(") ArrowEvalPython") == 1
    )
    assert sort_rows(result_df) == sort_rows(
        (i, len(t.encode()), n, n > 1024) for i, t, n in zip(doc_ids, texts, counts)
    )


def test_piece_lengths_follow_binary_decomposition():
    doc_indices, lengths = binary_pieces(np.array([2700, 1, 1024]), 1024)
    assert list(zip(doc_indices, lengths)) == [
        (0, 1024),
        (0, 1024),
        (0, 512),
        (0, 128),
        (0, 8),
        (0, 4),
        (1, 1),
        (2, 1024),
    ]


@pytest.mark.parametrize(
    "name, texts",
    [(BYTE_BPE_FILE, TEXTS), ("word_bpe_49k.json", EDGE_CASE_TEXTS)],
    ids=["bytes", "words"],
)
def test_packed_pieces_reconstruct_documents(spark, tmp_path, name, texts):
    docs_df = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    pieces = pack_documents(
        docs_df, BytePairVocabulary(tokenizer_file(name)), 256, output_dir=tmp_path
    ).collect()
    expected = [[*ids, 0] for ids in reference_bpe_ids(texts, name)]
    reconstructed = defaultdict(list)
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            len(reconstructed[piece.doc_id]),
            len(expected[piece.doc_id]),
        )
        assert (
            piece.length.bit_count() == 1
            and 4 * piece.length == len(piece.ids)
            and piece.offset == 0
        )
        reconstructed[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert reconstructed == dict(enumerate(expected))
    sequence_ids, lengths = zip(
        *sorted((piece.sequence_id, piece.length) for piece in pieces)
    )
    assert list(sequence_ids) == list(range(len(pieces))) and list(lengths) == sorted(
        lengths, reverse=True
    )
    assert lengths[0] == 256 and {
        path.name for path in tmp_path.glob("*/length=*")
    } == {f"length={n}" for n in lengths}


def test_packs_duplicate_rows_and_null_ids_separately(spark, large_scale):
    docs_df = create_documents_df(spark, [(1, "the"), (1, "the"), (None, None)])
    pieces_df = pack_documents(
        docs_df, BytePairVocabulary(tokenizer_file(BYTE_BPE_FILE))
    )
    assert sort_rows(pieces_df.select("doc_id", "length", "sequence_id")) == [
        (1, 2, 0),
        (1, 2, 1),
        (None, 1, 2),
    ]


def test_packing_job_reports_checksums(spark, tiny_dir):
    doc_ids, texts = zip(
        *jobs.read_corpus_table(spark, tiny_dir).select("doc_id", "text").collect()
    )
    ids_by_doc = {
        doc_id: np.array([*token_ids, 0], "<u4")
        for doc_id, token_ids in zip(doc_ids, reference_bpe_ids(texts))
    }
    pieces = jobs.packed_sequences(spark, tiny_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    assert all(
        p.ids_crc32 == zlib.crc32(ids_by_doc[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )


def test_empty_table(spark):
    docs_df = create_documents_df(spark, [])
    vocabulary = BytePairVocabulary(tokenizer_file(BYTE_BPE_FILE))
    transducer = PieceTransducer(tokenizer_file(SENTENCEPIECE_FILE))
    assert (
        docs_df.select(
            token_count("text", vocabulary), encode_pieces(F.col("text"), transducer)
        ).collect()
        == []
    )
    assert pack_documents(docs_df, vocabulary).collect() == []
