"""Boilerplate removal with a site style tree (Yi, Liu and Li, "Eliminating Noisy Information in Web Pages", 2003).

All pages from a host are merged into one tree, stored as a table with one row per node so that it scales to any number
of pages. A node is important if its *presentation* (its child elements) or its *content* (its text blocks) varies
across pages; both are measured by entropy. Subtrees with low importance are treated as the site's template.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from chainsieve.llm.documents import join_results, unnest_rows
from chainsieve.llm.html_outline import Outline
from chainsieve.llm.page_tree import PageTree, PruningSettings, StyledNode
from chainsieve.llm.texts import Texts, byte_strings, iter_chunks, map_texts, utf8
from chainsieve.operators.joins import lookup_join
from chainsieve.sources.scratch import short_lived_tables, materialize

_NODE_SCHEMA = "path: long, style: long, parent: int, role: int, elements: int, chars: int, link_chars: int"
_SUMMARY_SCHEMA = f"struct<nodes: array<struct<{_NODE_SCHEMA}>>, blocks: array<struct<path: long, block: long, chars: int>>>"


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _summarise(html: bytes) -> dict:
    outline = Outline(html.decode(errors="replace"))
    nodes = []
    for node in outline.nodes:
        path_hash = _hash(node.label, seed=nodes[node.parent][0] if nodes else 0)
        style_hash = _hash("/".join(node.children))
        nodes.append(
            (
                path_hash,
                style_hash,
                node.parent,
                node.role,
                node.elements,
                node.chars,
                node.link_chars,
            )
        )
    blocks = [
        (nodes[node][0], _hash(text), len(text))
        for node, text in dict.fromkeys(outline.blocks)
    ]
    return {"nodes": nodes, "blocks": blocks}


def _host() -> Column:
    return F.lower(
        F.regexp_extract(F.coalesce("url", F.lit("")), r"//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    )


def _page_key() -> Column:
    return F.unhex(F.md5(F.concat(utf8(_host()), F.lit(b"/"), utf8("html")))).alias(
        "page"
    )


def page_summaries(pages: DataFrame) -> DataFrame:
    """Return the ``nodes`` and hashed text ``blocks`` of each distinct ``page`` per ``site``. No text is shuffled."""
    summary_type = to_arrow_type(DataType.fromDDL(_SUMMARY_SCHEMA))

    def summarise(chunks: Iterator[Texts]) -> Iterator[pa.Array]:
        return (
            pa.array(map(_summarise, byte_strings(texts.to_arrow())), summary_type)
            for texts in chunks
        )

    site = (
        F.when(_host() != "", F.xxhash64(_host()))
        .otherwise(F.xxhash64("html"))
        .alias("site")
    )
    summary_df = pages.select(
        _page_key(),
        site,
        map_texts(utf8("html"), summarise, _SUMMARY_SCHEMA).alias("summary"),
    )
    return summary_df.select("page", "site", "summary.*").dropDuplicates(["page"])


def build_site_style_tree(
    summaries: DataFrame, template_pages: int = PruningSettings.template_pages
) -> DataFrame:
    """Compute ``pages`` and ``styles`` counts and two importance scores for nodes shared by pages of a ``site``.

    For a node on m pages, ``presentation`` is the base-m entropy of its styles. ``content`` is 1 minus the
    length-weighted mean entropy of its blocks across pages, where a block on n pages has entropy log(n) / log(m).
    """
    by_style = summaries.select("site", F.inline("nodes")).groupBy(
        "site", "path", "style"
    )
    styles_df = by_style.agg(
        F.count("*").alias("count"), F.max("elements").alias("elements")
    )
    presentation_df = styles_df.groupBy("site", "path").agg(
        F.sum("count").alias("pages"),
        F.max("elements").alias("most_elements"),
        F.count("*").alias("styles"),
        F.expr(
            "1 - try_divide(sum(count * ln(count)), sum(count) * ln(sum(count)))"
        ).alias("presentation"),
    )
    blocks_df = (
        summaries.select("site", F.inline("blocks"))
        .groupBy("site", "path", "block", "chars")
        .count()
    )
    entropy = F.sum(
        F.col("chars") * F.ln(F.least("count", F.lit(template_pages)))
    ) / F.sum("chars")
    entropy_df = blocks_df.groupBy("site", "path").agg(entropy.alias("entropy"))
    content_score = 1 - F.coalesce("entropy", F.lit(0.0)) / F.ln(
        F.least("pages", F.lit(template_pages))
    )
    tree_df = presentation_df.where("pages > 1").join(
        entropy_df, ["site", "path"], "left"
    )
    return tree_df.withColumn("content", content_score).drop("entropy")


def _find_boilerplate_nodes(
    summaries: DataFrame, pruning: PruningSettings
) -> DataFrame:
    """Return the boilerplate nodes to remove from each ``page``. Nodes unique to one page get maximum importance."""

    def prune(pages: pa.Array) -> pa.Array:
        columns = (
            pages.flatten().field(name).to_numpy().tolist()
            for name in StyledNode._fields
        )
        nodes = map(StyledNode._make, zip(*columns))
        trees = (
            PageTree([next(nodes) for _ in range(size)])
            for size in pages.value_lengths().to_numpy()
        )
        return pa.array([tree.noise(pruning) for tree in trees], pa.list_(pa.int32()))

    nodes_df = (
        summaries.select("page", "site", F.posexplode("nodes"))
        .select("page", "site", "pos", "col.*")
        .drop("style")
    )
    tree = materialize(build_site_style_tree(summaries, pruning.template_pages))
    styled_df = lookup_join(nodes_df, tree, ["site", "path"], "left").fillna(
        1, ["styles", "presentation", "content"]
    )
    styled_df = styled_df.withColumn(
        "most_elements", F.coalesce("most_elements", "elements")
    )
    sorted_nodes = F.sort_array(
        F.collect_list(F.struct("pos", *StyledNode._fields))
    ).alias("nodes")
    return (
        styled_df.groupBy("page")
        .agg(sorted_nodes)
        .select("page", F.arrow_udf(prune, "array<int>")("nodes").alias("noise"))
    )


def _extract_text_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for pages, batch_boilerplate in batches:
        for rows, chunk in iter_chunks(pages):
            texts = []
            for html, boilerplate in zip(
                byte_strings(chunk.to_arrow()),
                map(set, batch_boilerplate[rows].to_pylist()),
            ):
                blocks = Outline(html.decode(errors="replace")).blocks
                texts.append(
                    "\n".join(text for node, text in blocks if node not in boilerplate)
                )
            yield pa.array(texts, pa.string())


def extract_main_text(
    pages: DataFrame, pruning: PruningSettings = PruningSettings()
) -> DataFrame:
    """Extract the main content of each row's ``html`` into a ``text`` column, replacing any existing one.

    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are joined
    with newlines. There is no limit on page length or nesting depth. Null or empty HTML yields an empty string. A page
    whose ``url`` is null or has no host is treated as its own site. Duplicate pages count once in the site's tree and
    all get the same text. Empty input yields no rows.
    """
    with short_lived_tables(pages.sparkSession) as persist_result:
        boilerplate = persist_result(
            _find_boilerplate_nodes(materialize(page_summaries(pages)).df, pruning)
        )
    text = F.arrow_udf(_extract_text_batches, "string")(utf8("row.html"), "noise")
    return unnest_rows(join_results(pages, boilerplate, _page_key()), text=text)
