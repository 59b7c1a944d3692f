"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A document is split into maximum-length sequences, and the remainder by its binary representation: 2,700 tokens
become 1024 + 1024 + 512 + 128 + 8 + 4. Pieces are bucketed by length, so a trainer can sample batches without
padding. Each sequence is a single piece and never crosses a document boundary. Token order is preserved.
"""

from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainsieve.llm.texts import (
    Texts,
    iter_chunks,
    limit_arrow_batch_size,
    lengths_to_offsets,
    utf8,
)
from chainsieve.llm.vocabularies import BytePairVocabulary
from chainsieve.llm.words import CachedWordTokenizer
from chainsieve.operators.joins import lookup_join
from chainsieve.sources.scratch import resolve_output_folder, materialize
from chainsieve.sources.versions import resolve_current_version, new_version

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def binary_pieces(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each power-of-two piece, longest first within each document."""
    lengths = max_length >> np.arange(max_length.bit_length())
    piece_counts = token_counts[:, None] // lengths
    piece_counts[:, 1:] %= 2
    doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts.sum(axis=1))
    return doc_idx, np.repeat(np.tile(lengths, len(token_counts)), piece_counts.ravel())


def _build_encoder(vocabulary: BytePairVocabulary) -> CachedWordTokenizer:
    tokenizer = Tokenizer.from_str(vocabulary.json)
    model = tokenizer.model

    def encode(words: list[bytes]) -> Iterator[bytes]:
        for word in words:
            if plain_word := vocabulary.plain_word(word):
                ids = [token.id for token in model.tokenize(plain_word)]
            else:
                ids = tokenizer.encode(
                    word.decode(errors="replace"), add_special_tokens=False
                ).ids
            yield array("i", ids).tobytes()

    return CachedWordTokenizer(vocabulary.cuts, encode)


def _tokenize_and_split(
    docs: DataFrame, vocabulary: BytePairVocabulary, max_length: int, end_id: int
) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _build_encoder(vocabulary)
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"]):
                ids, offsets = encoder.ids(texts)
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                token_counts = np.diff(offsets) + 1
                doc_idx, lengths = binary_pieces(token_counts, max_length)
                piece_offsets = lengths_to_offsets(lengths)
                pieces = {
                    "doc_id": batch["doc_id"][rows].take(doc_idx),
                    "start": piece_offsets[:-1]
                    - lengths_to_offsets(token_counts)[doc_idx],
                    "length": lengths,
                    "doc_tokens": token_counts[doc_idx],
                    "ids": Texts(ids.view(np.uint8), 4 * piece_offsets)
                    .to_arrow()
                    .cast(pa.binary()),
                }
                yield pa.record_batch(pieces)
            pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("long"), utf8("text").alias("text")
    ).mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def _assign_piece_indices(stored_pieces: DataFrame) -> DataFrame:
    """Assign a consecutive, zero-based ``sequence_id``, ordered by length (descending), file name and row index."""
    pieces = stored_pieces.select(
        "*",
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("place"),
    )
    rows_before = F.sum("count").over(
        Window.partitionBy("length").orderBy("file")
    ) - F.col("count")
    file_offsets = materialize(
        pieces.groupBy("length", "file").count().withColumn("before", rows_before)
    )
    bucket_sizes = dict(
        sorted(file_offsets.df.groupBy("length").sum("count").collect(), reverse=True)
    )
    bucket_offsets = list(accumulate(bucket_sizes.values(), initial=0))[:-1]
    offset_by_length = F.map_from_arrays(
        F.lit(list(bucket_sizes)).cast("array<long>"),
        F.lit(bucket_offsets).cast("array<long>"),
    )
    sequence_id = offset_by_length[F.col("length")] + F.col("before") + F.col("place")
    return lookup_join(pieces, file_offsets, ["length", "file"]).select(
        *stored_pieces.columns, sequence_id.alias("sequence_id")
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: BytePairVocabulary,
    max_length: int = 1024,
    end_id: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Tokenise each text in full, append ``end_id``, and write the pieces as Parquet partitioned by ``length``.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` (position in the sequence, always 0).
    Sequence ids are consecutive, longest sequences first.

    A null or empty text produces the single token ``end_id``. Each row is packed independently, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces no pieces.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    spark = docs.sparkSession
    output_path = resolve_output_folder(docs.sparkSession, output_dir)
    with new_version(spark, output_path) as staging_path:
        pieces = _tokenize_and_split(docs, vocabulary, max_length, end_id)
        pieces.write.parquet(
            staging_path, mode="append", partitionBy="length", compression="zstd"
        )
    indexed_pieces = _assign_piece_indices(
        spark.read.schema(_PIECES_SCHEMA).parquet(
            resolve_current_version(spark, output_path)
        )
    )
    return indexed_pieces.select(
        *pieces.columns, "sequence_id", F.lit(0).cast("long").alias("offset")
    )
