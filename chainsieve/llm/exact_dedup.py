"""Whitespace-insensitive exact deduplication using only built-in Spark functions.

A unique digest implies a unique text, so only texts with a repeated digest are shuffled. They are aggregated in
three stages: per input partition, per salted digest, and across salts. Every stage groups by the full content, so
hash collisions cannot merge different texts. This also limits skew: even for the largest group, a task receives
at most one row per partition or salt.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.llm.documents import (
    join_results,
    document_key,
    doc_id_from_key,
    filter_representatives,
)
from chainsieve.llm.words import WHITESPACE_CHARS
from chainsieve.operators.joins import lookup_join
from chainsieve.sources.scratch import Measured, short_lived_tables, materialize

# Number of salt buckets used to merge each text's per-partition results before the final aggregation.
NUM_SALTS = 256

Digest = Callable[[Column], Column]


def remove_whitespace(text: Column | str) -> Column:
    """Remove spaces, tabs and line breaks before comparison. Null is treated as an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{WHITESPACE_CHARS}]+", "")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return F.sha2(content, 256)


def _aggregate_duplicates(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy("digest", "content", *keys).agg(
        F.min("rank").alias("rank"), F.sum("size").alias("size")
    )


def _select_representatives(candidates_df: DataFrame, salts: int) -> DataFrame:
    """Return the representative (``leader``) and ``group_size`` for each distinct ``content``."""
    rank = F.struct(-F.col("length"), "document")
    salted_df = candidates_df.withColumns(
        {"rank": rank, "size": F.lit(1), "salt": F.spark_partition_id() % salts}
    )
    # Spark partially aggregates before the shuffle, so the first groupBy covers the per-partition and salted stages.
    merged_df = _aggregate_duplicates(_aggregate_duplicates(salted_df, "salt"))
    return merged_df.selectExpr(
        "digest", "content", "rank.document AS leader", "size AS group_size"
    )


def _find_duplicate_groups(docs: DataFrame, digests: Measured, salts: int) -> DataFrame:
    """Return the ``leader`` and ``group_size`` for each ``document`` whose digest occurs more than once."""
    duplicate_digests = materialize(
        digests.df.groupBy("digest").count().where("count > 1").select("digest")
    )
    candidate_keys = materialize(
        lookup_join(
            digests.df, duplicate_digests, ["digest"], "left_semi", like=digests
        ).distinct()
    )
    texts_df = docs.select(document_key(), F.coalesce("text", F.lit("")).alias("text"))
    candidates_df = lookup_join(texts_df, candidate_keys, ["document"]).select(
        "document",
        "digest",
        remove_whitespace("text").alias("content"),
        F.length("text").alias("length"),
    )
    representatives = materialize(_select_representatives(candidates_df, salts))
    if representatives.rows > duplicate_digests.rows:
        members_df = lookup_join(candidates_df, representatives, ["digest", "content"])
    else:
        # There are no hash collisions, so the digest alone is a sufficient join key.
        members_df = lookup_join(
            candidate_keys.df,
            materialize(representatives.df.drop("content")),
            ["digest"],
            like=candidate_keys,
        )
    return members_df.select("document", "leader", "group_size").distinct()


def _compute_digests(docs: DataFrame, digest: Digest) -> DataFrame:
    return docs.select(
        document_key(), digest(remove_whitespace("text")).alias("digest")
    )


def exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Digest = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the content ``digest`` for each input row.

    Among texts that match after `remove_whitespace`, the longest in code points is kept, with ties broken by smallest
    ID (nulls last). Null, empty and whitespace-only texts form one group. Rows with the same ID and text are counted
    separately and get the same result. Other columns are ignored, and empty input produces empty output.
    """
    with short_lived_tables(docs.sparkSession) as materialize_result:
        digests = materialize_result(_compute_digests(docs, digest))
        groups = materialize_result(_find_duplicate_groups(docs, digests, salts))
    doc_key = F.col("document")
    representative_key = F.coalesce("leader", "document")
    return lookup_join(digests.df, groups, ["document"], "left", like=digests).select(
        doc_id_from_key(doc_key).alias("doc_id"),
        doc_id_from_key(representative_key).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (representative_key == doc_key).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Return the rows kept by `exact_duplicates` with all their columns, deduplicated by ID and text."""
    with short_lived_tables(docs.sparkSession) as materialize_result:
        groups = materialize_result(
            _find_duplicate_groups(
                docs, materialize(_compute_digests(docs, sha256)), salts
            )
        )
    return filter_representatives(join_results(docs, groups, document_key()))
