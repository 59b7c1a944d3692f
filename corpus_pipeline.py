"""Build training sequences from raw documents: filter by language, deduplicate documents and passages, and pack.

Every stage takes ``(spark, docs, sf_dir)`` and processes all rows of ``docs``. All but the last preserve the input
columns. Null text is treated as empty, null IDs sort last, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.llm.exact_dedup import drop_exact_duplicates
from chainsieve.llm.jobs import CONTEXT_TOKENS, read_corpus_table
from chainsieve.llm.language import fit_language_model, filter_known_languages
from chainsieve.llm.near_dedup import drop_near_duplicates
from chainsieve.llm.packing import pack_documents
from chainsieve.llm.suffix_dedup import drop_repeated_passages
from chainsieve.llm.vocabularies import (
    BYTE_BPE_FILE,
    BytePairVocabulary,
    tokenizer_file,
)
from chainsieve.sources.scratch import short_lived_tables


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled rows, drop documents in unknown languages, and fill null labels."""
    return filter_known_languages(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the longest text and breaking ties by smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in a document with a smaller ID; drop documents this empties."""
    return drop_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and split it into sequences with power-of-two lengths, each with a checksum."""
    sequences = pack_documents(
        docs, BytePairVocabulary(tokenizer_file(BYTE_BPE_FILE)), CONTEXT_TOKENS
    )
    return sequences.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("suffix_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a data directory.

    Each stage's output is materialized as Parquet in shared storage and deleted once the next stage
    completes. The last stage writes its own output.
    """
    *cleaning_stages, (_, packing_stage) = STAGES

    def apply_stages(docs: DataFrame, stages: list) -> DataFrame:
        if not stages:
            return docs
        *upstream_stages, (_, stage) = stages
        with short_lived_tables(spark) as materialize_in_parent:
            return materialize_in_parent(
                stage(spark, apply_stages(docs, upstream_stages), sf_dir)
            ).df

    return packing_stage(
        spark, apply_stages(read_corpus_table(spark, sf_dir), cleaning_stages), sf_dir
    )
