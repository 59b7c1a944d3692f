"""Near-duplicate detection: group texts into classes connected by high probability Jaccard similarity of shingles.

1. Collapse exact duplicates into one *node*, and assign nodes to LSH buckets using ProbMinHash bands.
2. Compare each node with one pivot per bucket. This takes linear time and fully connects most classes.
3. In buckets that still span several classes, prune nodes with too little shingle weight in common with other
   classes. This filters out texts that only share a passage.
4. Compare the remaining nodes across classes in bounded-size tiles, which emit a spanning forest, not all pairs.

Every edge is verified on the exact weighted shingles. Similar texts that share a bucket always get the same class.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsieve.llm.documents import (
    join_results,
    document_key,
    doc_id_from_key,
    filter_representatives,
)
from chainsieve.llm.probminhash import Shingles, band_buckets, probability_jaccard
from chainsieve.llm.texts import (
    CHUNK_BYTES,
    Texts,
    map_texts,
    iter_bounded_slices,
    utf8,
)
from chainsieve.operators.graph.components import ConnectedComponents, DisjointSets
from chainsieve.operators.joins import lookup_join, salted_join
from chainsieve.sources.scratch import Measured, short_lived_tables, materialize

# Prevent rounding errors from rejecting pairs exactly at the threshold. The float32 upper bounds need more slack.
_SIMILARITY_TOLERANCE = 1e-9
_BOUND_TOLERANCE = 1e-3

_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    With 40 bands of 6 registers, the LSH false negative probability is 5e-6 at similarity 0.8 and 6e-9 at 0.85.
    A tile is a pair of blocks, each limited to roughly ``block_texts`` texts and ``block_bytes`` bytes.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 6
    block_texts: int = 512
    block_bytes: int = 2**21

    def buckets(self, text: Column) -> Column:
        """Return the LSH buckets of a text, one per band."""

        def hash_bands(chunks: Iterator[Texts]) -> Iterator[pa.Array]:
            for texts in chunks:
                buckets = band_buckets(
                    Shingles.of(texts, self.shingle_words), self.bands, self.band_rows
                )
                yield pa.ListArray.from_arrays(
                    np.arange(len(texts) + 1) * self.bands, buckets.ravel()
                )

        return map_texts(text, hash_bands, "array<long>")

    def shingles(self, text: Column) -> Column:
        """Return each distinct ``shingle`` of a text with its normalised weight (``share``)."""

        def compute_weighted_shingles(chunks: Iterator[Texts]) -> Iterator[pa.Array]:
            for shingles in (
                Shingles.of(texts, self.shingle_words) for texts in chunks
            ):
                entries = pa.StructArray.from_arrays(
                    [shingles.hashes.view(np.int64), shingles.shares],
                    ["shingle", "share"],
                )
                yield pa.ListArray.from_arrays(shingles.offsets, entries)

        return map_texts(
            text,
            compute_weighted_shingles,
            "array<struct<shingle: long, share: double>>",
        )

    def holds(self, left_col: str, right_col: str) -> Column:
        """Return a boolean column indicating whether two texts meet the similarity threshold."""

        def meets_threshold(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            similarities = []
            for rows in iter_bounded_slices(
                Texts.of(left_texts).offsets + Texts.of(right_texts).offsets,
                CHUNK_BYTES,
            ):
                left, right = (
                    Shingles.of(Texts.of(side[rows]), self.shingle_words)
                    for side in (left_texts, right_texts)
                )
                similarities += [
                    probability_jaccard(left[row], right[row])
                    for row in range(len(left))
                ]
            return pa.array(
                np.array(similarities) >= self.threshold - _SIMILARITY_TOLERANCE
            )

        return F.arrow_udf(meets_threshold, "boolean").asNondeterministic()(
            left_col, right_col
        )

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return the edges of a spanning forest connecting the tile's classes that have near-duplicate texts."""
        shingles = Shingles.of(
            Texts.of(tile["text"].combine_chunks()), self.shingle_words
        )
        classes = tile["class"].to_numpy()
        union_find = DisjointSets()
        edges = []
        candidate_mask = (
            _similarity_upper_bounds(shingles, classes)
            >= self.threshold - _BOUND_TOLERANCE
        ) & (classes[:, None] < classes)
        for i, j in np.argwhere(candidate_mask):
            edge = int(classes[i]), int(classes[j])
            if union_find.find(edge[0]) == union_find.find(edge[1]):
                continue
            if (
                probability_jaccard(shingles[i], shingles[j])
                >= self.threshold - _SIMILARITY_TOLERANCE
            ):
                union_find.join(*edge)
                edges.append(edge)
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
        )


def _similarity_upper_bounds(shingles: Shingles, classes: np.ndarray) -> np.ndarray:
    """Return pairwise upper bounds on the probability Jaccard similarity of texts in different classes.

    With shared weight fractions a and b, the bound is 1 / (1/a + 1/b - 1). It is exact when all weights are equal.
    """
    text_idx = shingles.owners
    weights = shingles.shares
    _, first_idx, shingle_idx = np.unique(
        shingles.hashes, return_index=True, return_inverse=True
    )
    is_shared = (
        np.bincount(
            shingle_idx, classes[text_idx] != classes[text_idx[first_idx]][shingle_idx]
        )
        > 0
    )
    batch_ids, columns = np.divmod(
        np.where(is_shared, np.cumsum(is_shared) - 1, -1)[shingle_idx], _MATRIX_COLUMNS
    )
    overlap = np.full((len(shingles), len(shingles)), _SIMILARITY_TOLERANCE, np.float32)
    for batch_id in range(batch_ids.max() + 1):
        in_batch = batch_ids == batch_id
        matrix = np.zeros((len(shingles), _MATRIX_COLUMNS), np.float32)
        matrix[text_idx[in_batch], columns[in_batch]] = weights[in_batch]
        overlap += matrix @ np.sign(matrix).T
    return 1 / (1 / overlap + 1 / overlap.T - 1)


def _digest() -> Column:
    return F.unhex(F.sha2(utf8("text"), 256)).alias("digest")


def _nodes(docs: DataFrame, near: NearDedupSettings) -> Measured:
    """Return one ``node`` per distinct text, with its ``digest``, minimum ``document``, ``copies`` and ``buckets``."""
    hashed = docs.select(
        _digest(), document_key(), near.buckets(utf8("text")).alias("buckets")
    )
    deduplicated = hashed.groupBy("digest").agg(
        F.min("document").alias("document"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    return materialize(deduplicated.withColumn("node", F.monotonically_increasing_id()))


def _shared_bucket_members(nodes: Measured) -> Measured:
    """Return the members of multi-node buckets. A node's ``centrality`` is the total size of its shared buckets."""
    members = nodes.df.select("node", F.explode("buckets").alias("bucket"))
    shared = lookup_join(
        members,
        materialize(members.groupBy("bucket").count().where("count > 1")),
        ["bucket"],
    )
    return materialize(
        shared.select(
            "bucket",
            "node",
            F.sum("count").over(Window.partitionBy("node")).alias("centrality"),
        )
    )


def _candidate_texts(docs: DataFrame, nodes: Measured, members: Measured) -> DataFrame:
    """Return the ``text`` of each ``node`` that shares a bucket."""
    candidates = materialize(
        nodes.df.select("node", "document").join(
            members.df.select("node").distinct(), "node"
        )
    )
    texts = lookup_join(
        docs.select(document_key(), utf8("text").alias("text")),
        candidates,
        ["document"],
    )
    return materialize(texts.select("node", "text").dropDuplicates(["node"])).df


def _find_pivot_edges(
    members: Measured, texts: DataFrame, near: NearDedupSettings
) -> Measured:
    """Return verified edges to each bucket's most central node, which tends to be the original of edited copies."""
    pivot_expr = F.max_by("node", F.struct("centrality", "node")).alias("pivot")
    pivots = materialize(members.df.groupBy("bucket").agg(pivot_expr))
    pairs = materialize(
        lookup_join(members.df, pivots, ["bucket"])
        .select("node", "pivot")
        .where("node != pivot")
        .distinct()
    )
    with_texts = salted_join(
        pairs.df.join(texts, "node"),
        texts.toDF("pivot", "pivot_text"),
        ["pivot"],
        like=pairs,
    )
    return materialize(
        with_texts.where(near.holds("text", "pivot_text")).selectExpr(
            "node AS source", "pivot AS target"
        )
    )


def _find_cross_class_keys(df: DataFrame, key: str) -> Measured:
    """Return the keys that occur in more than one ``class``, with the minimum class as ``first_class``."""
    class_ranges = df.groupBy(key).agg(
        F.min("class").alias("first_class"), F.max("class").alias("last_class")
    )
    return materialize(
        class_ranges.where("first_class != last_class").drop("last_class")
    )


def _filter_cross_class_buckets(members: DataFrame) -> DataFrame:
    return lookup_join(members, _find_cross_class_keys(members, "bucket"), ["bucket"])


def _find_unresolved_candidates(
    members: DataFrame, texts: DataFrame, near: NearDedupSettings
) -> Measured | None:
    """Return nodes that may still match another class, or None. ``cluster`` groups classes connected by buckets."""
    cross_class_members = materialize(
        _filter_cross_class_buckets(members).drop("first_class")
    )
    if not cross_class_members.rows:
        return None
    candidates = materialize(
        cross_class_members.df.select("node", "class").distinct().join(texts, "node")
    ).df
    shingle_arrays = candidates.select(
        "node", "class", near.shingles(F.col("text")).alias("shingles")
    )
    shingles = shingle_arrays.select("node", "class", F.inline("shingles"))
    shared_shingles = salted_join(
        shingles, _find_cross_class_keys(shingles, "shingle").df, ["shingle"]
    )
    overlapping_nodes = shared_shingles.groupBy("node").agg(
        F.sum("share").alias("share")
    )
    overlapping_nodes = materialize(
        overlapping_nodes.where(
            F.col("share") >= near.threshold - _SIMILARITY_TOLERANCE
        ).select("node")
    )
    remaining = materialize(
        _filter_cross_class_buckets(
            lookup_join(cross_class_members.df, overlapping_nodes, ["node"])
        )
    )
    if not remaining.rows:
        return None
    clusters = ConnectedComponents(
        remaining.df.selectExpr("class AS source", "first_class AS target")
    )
    unresolved = candidates.join(
        remaining.df.select("node").distinct(), "node"
    ).withColumn("cluster", F.col("class"))
    return materialize(clusters.relabel(unresolved, "cluster"))


def _find_tile_edges(unresolved: Measured, near: NearDedupSettings) -> DataFrame:
    """Find edges between the classes of each cluster by comparing pairs of blocks.

    The cluster's largest class is assigned to the last blocks, which are never paired with each other. This keeps
    the cost linear for a skewed cluster with one huge class and few other nodes.
    """
    load = F.sum(
        F.greatest(F.lit(1 / near.block_texts), F.length("text") / near.block_bytes)
    ).alias("load")
    class_loads = unresolved.df.groupBy("cluster", "class").agg(load)
    layouts = class_loads.groupBy("cluster").agg(
        F.max_by("class", "load").alias("largest"),
        F.ceil(F.sum("load") - F.max("load")).alias("outer"),
        F.ceil(F.max("load")).alias("inner"),
    )
    block = F.expr(
        "if(class = largest, `outer` + pmod(hash(node), `inner`), pmod(hash(node), `outer`))"
    )
    paired_blocks = F.expr(
        "array_remove(sequence(0L, if(block < `outer`, `outer` + `inner`, `outer`) - 1), block)"
    )
    with_blocks = lookup_join(
        unresolved.df, materialize(layouts), ["cluster"]
    ).withColumn("block", block)
    tiles = with_blocks.withColumn("partner", F.explode(paired_blocks)).selectExpr(
        "cluster",
        "least(block, partner) AS first",
        "greatest(block, partner) AS second",
        "class",
        "text",
    )
    by_tile = tiles.groupBy("cluster", "first", "second")
    return by_tile.applyInArrow(
        lambda tile: near.spanning_links(tile), "source long, target long"
    )


def _find_duplicate_classes(docs: DataFrame, near: NearDedupSettings) -> Measured:
    """Return the representative (``leader``) and ``class_size`` for each ``digest`` in a class with multiple rows."""
    with short_lived_tables(docs.sparkSession) as keep:
        nodes = _nodes(docs, near)
        members = _shared_bucket_members(nodes)
        texts = _candidate_texts(docs, nodes, members)
        pivot_edges = _find_pivot_edges(members, texts, near).df
        components = ConnectedComponents(pivot_edges)
        labelled_members = components.relabel(
            members.df.selectExpr("bucket", "node", "node AS class"), "class"
        )
        if unresolved := _find_unresolved_candidates(labelled_members, texts, near):
            components = ConnectedComponents(
                pivot_edges.unionByName(_find_tile_edges(unresolved, near))
            )
        labelled_nodes = components.relabel(
            nodes.df.selectExpr("digest", "document", "copies", "node AS class"),
            "class",
        )
        class_stats = labelled_nodes.groupBy("class").agg(
            F.min("document").alias("leader"), F.sum("copies").alias("class_size")
        )
        duplicates = lookup_join(
            labelled_nodes.select("digest", "class"),
            materialize(class_stats.where("class_size > 1")),
            ["class"],
        )
        return keep(duplicates.drop("class"))


def near_duplicates(
    docs: DataFrame, near: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the class's smallest id), ``class_size`` and ``kept`` for each input row.

    Texts are compared by word, without truncation or normalisation, and the threshold is inclusive. Null, empty and
    blank texts form one class. Null ids sort last. Rows with the same id and text are counted separately and get
    the same result. Other columns are ignored, and empty input produces no rows.
    """
    doc_key = F.col("document")
    representative_key = F.coalesce("leader", "document")
    return join_results(
        docs.select("doc_id", "text"),
        _find_duplicate_classes(docs, near),
        _digest(),
        document_key(),
    ).select(
        doc_id_from_key(doc_key).alias("doc_id"),
        doc_id_from_key(representative_key).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (representative_key == doc_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, near: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep one row per `near_duplicates` class, choosing the smallest id and preserving all columns."""
    return filter_representatives(
        join_results(
            docs, _find_duplicate_classes(docs, near), _digest(), document_key()
        )
    )
