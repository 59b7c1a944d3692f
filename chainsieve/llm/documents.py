"""Document keys, and helpers for joining operator results back to the input rows.

Documents are rows with an integer ``doc_id`` and a ``text``. While an operator runs, all input columns are
nested in a single struct, ``row``, to avoid name collisions with the operator's own columns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.llm.texts import limit_arrow_batch_size, utf8
from chainsieve.operators.joins import lookup_join
from chainsieve.sources.scratch import Measured

# Sentinel for a null ``doc_id``, so that nulls sort last.
MAX_DOC_ID = 2**63 - 1


def document_key(ids_are_unique: bool = False) -> Column:
    """Build a non-null ``document`` key that sorts by ``id``; ``variant`` distinguishes texts that share an id."""
    variant = F.lit(0).cast("long") if ids_are_unique else F.xxhash64(utf8("text"))
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
    return F.struct(doc_id.alias("id"), variant.alias("variant")).alias("document")


def doc_id_from_key(key: Column) -> Column:
    """Extract the original ``doc_id`` from a `document_key`."""
    return F.nullif(key["id"], F.lit(MAX_DOC_ID))


@dataclass(frozen=True)
class Corpus:
    """Documents with their key and total text size, for operators that shuffle many small chunks per document."""

    docs: DataFrame
    key: Column
    size: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Build a corpus and sum its text bytes. With unique ids the variant is constant and adds no shuffle cost."""
        limit_arrow_batch_size(docs.sparkSession)
        stats_by_id = docs.groupBy("doc_id").agg(
            F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("size")
        )
        max_rows_per_id, total_bytes = stats_by_id.agg(
            F.max("rows"), F.sum("size")
        ).first()
        return cls(
            docs, document_key(ids_are_unique=max_rows_per_id == 1), total_bytes or 0
        )

    @property
    def texts(self) -> DataFrame:
        """The ``id``, ``variant`` and ``text`` (as UTF-8 bytes) of every row."""
        return self.docs.select(self.key, utf8("text").alias("text")).select(
            "document.*", "text"
        )

    @property
    def ordered_texts(self) -> DataFrame:
        """`texts` sorted within partitions, so that tasks that combine rows are deterministic on retry."""
        return self.texts.sortWithinPartitions("id", "variant")


def join_results(docs: DataFrame, results: Measured, *keys: Column) -> DataFrame:
    """Nest each document in ``row`` alongside the given keys, then left join the results on the first key."""
    rows = docs.select(*keys, F.struct("*").alias("row"))
    return lookup_join(rows, results, rows.columns[:1], "left")


def unnest_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and append the result columns, replacing any fields of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    columns = {**{name: F.col("row")[name] for name in names}, **results}
    return rows.select([column.alias(name) for name, column in columns.items()])


def filter_representatives(rows: DataFrame) -> DataFrame:
    """Deduplicate and unnest `join_results` output, keeping rows with a null ``leader`` and one row per leader."""
    representatives = rows.where(F.col("leader") == F.col("document")).dropDuplicates(
        ["document"]
    )
    return unnest_rows(
        rows.where(F.col("leader").isNull()).unionByName(representatives)
    )
