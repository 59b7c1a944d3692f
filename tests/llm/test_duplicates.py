"""Test exact and near deduplication against brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chainsieve.llm import jobs
from chainsieve.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, sha256
from chainsieve.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    near_duplicates,
)
from chainsieve.llm.probminhash import Shingles, probability_jaccard, compute_signatures
from chainsieve.llm.texts import Texts
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

LONG_TEXT = " ".join(f"w{i}" for i in range(350_000))


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda content: F.length(content) % 2],
    ids=["sha256", "colliding"],
)
def test_groups_exact_duplicates(spark, large_scale, digest):
    rows = [
        (1, "a b"),
        (2, "a\t\nb"),
        (3, " a b"),
        (4, "a\u00a0b"),
        (5, "A b"),
        (6, None),
        (7, ""),
        (8, " \x0b"),
    ]
    rows += [
        (None, "tie"),
        (9, "tie"),
        (10, "twice"),
        (10, "twice"),
        (10, "other"),
        (11, LONG_TEXT),
        (12, f"{LONG_TEXT}."),
    ]
    rows += [(100 + i, "popular") for i in range(200)]
    result_df = exact_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows, 7)),
        salts=3,
        digest=digest,
    ).drop("digest")
    expected = [
        (1, 2, 3),
        (2, 2, 3),
        (3, 2, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 8, 3),
        (7, 8, 3),
        (8, 8, 3),
        (None, 9, 2),
    ]
    expected += [
        (9, 9, 2),
        (10, 10, 2),
        (10, 10, 2),
        (10, 10, 1),
        (11, 11, 1),
        (12, 12, 1),
    ]
    expected += [(100 + i, 100, 200) for i in range(200)]
    assert sort_rows(result_df) == sort_rows(
        (*row, row[0] == row[1]) for row in expected
    )


def test_exact_dedup_uses_no_python_udfs(spark, tiny_dir, monkeypatch):
    plans, writer_cls = [], type(spark.range(1).write)
    write_parquet = writer_cls.parquet

    def record_plan_and_write(self, *args, **kwargs):
        plans.append(get_physical_plan(self._df))
        write_parquet(self, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", record_plan_and_write)
    plans.append(get_physical_plan(jobs.exact_copies(spark, tiny_dir)))
    assert len(plans) > 1 and not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_keeps_one_row_per_duplicate_group(spark, drop):
    rows = [
        (1, "a b"),
        (2, "a b"),
        (3, "c"),
        (3, "c"),
        (3, "a b"),
        (None, "d"),
        (None, "c"),
        (4, None),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == [
        (1, "a b"),
        (3, "c"),
        (4, None),
        (None, "d"),
    ]


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates])
def test_empty_table(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []


def reference_shingles(text: str | None) -> Counter:
    words = tuple((text or "").encode().split())
    return Counter(words[start : start + 5] for start in range(max(len(words) - 4, 1)))


def reference_similarity(x: Counter, y: Counter) -> Fraction:
    weights = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    shared = {pair: count for pair, count in weights.items() if all(pair)}
    denominators = {
        (a, b): sum(
            n * max(Fraction(c, a), Fraction(d, b)) for (c, d), n in weights.items()
        )
        for a, b in shared
    }
    return sum(count / denominators[pair] for pair, count in shared.items())


def reference_duplicate_clusters(rows) -> list[tuple]:
    shingles = {doc_id: reference_shingles(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, x), (right_id, y) in combinations(shingles.items(), 2):
        if (
            right_id not in clusters[left_id]
            and not x.keys().isdisjoint(y)
            and reference_similarity(x, y) >= Fraction(4, 5)
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    )


def test_signatures_estimate_weighted_similarity():
    text = generate_text(1, 80)
    repeated_phrase = f"{generate_text(2, 6)} "
    texts = [
        text,
        replace_random_words(text, 3, 0),
        repeated_phrase * 20 + text,
        repeated_phrase * 3 + text,
        "short one",
        generate_text(3, 9),
    ]
    shingles = Shingles.of(Texts.of(pa.array(texts)), 5)
    (signatures,) = compute_signatures(shingles, 4096)
    for i, j in combinations(range(len(texts)), 2):
        expected = float(
            reference_similarity(
                reference_shingles(texts[i]), reference_shingles(texts[j])
            )
        )
        assert probability_jaccard(shingles[i], shingles[j]) == pytest.approx(expected)
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.03
        )
    (single_signature,) = compute_signatures(
        Shingles.of(Texts.of(pa.array(texts[2:3])), 5), 4096
    )
    assert (single_signature == signatures[2]).all()


def build_near_duplicate_rows() -> list[tuple]:
    """Build near-threshold variants, a transitive chain, texts sharing a passage, and a pair with similarity exactly 0.8."""
    original = generate_text(1, 120)
    passage = generate_text(2, 70)
    chain = [generate_text(3, 100)]
    boundary_text = generate_text(4, 14)
    variants = [
        replace_random_words(original, 1 + seed % 4, seed) for seed in range(90)
    ]
    second_hop_variants = [
        replace_random_words(text, 1, 500 + seed)
        for seed, text in enumerate(variants[:24])
    ]
    for seed in range(15):
        chain.append(replace_random_words(chain[-1], 2, 1000 + seed))
    overlapping_texts = [
        f"{passage} {generate_text(2000 + seed, 5 + seed)}" for seed in range(40)
    ]
    edge_cases = [
        None,
        "",
        " \n",
        "two words",
        "two  words",
        "two",
        boundary_text,
        boundary_text.rsplit(" ", 2)[0],
    ]
    return list(
        enumerate(
            [
                *variants,
                *second_hop_variants,
                *chain,
                *overlapping_texts,
                *edge_cases,
                *[variants[3]] * 60,
            ]
        )
    )


def test_near_duplicate_clusters_match_reference(spark):
    rows = build_near_duplicate_rows()
    assert sort_rows(
        near_duplicates(with_conflicting_columns(create_documents_df(spark, rows)))
    ) == reference_duplicate_clusters(rows)


def test_near_duplicate_clusters_with_small_blocks_and_no_broadcast(
    spark, large_scale, unusual_session
):
    rows = build_near_duplicate_rows()
    assert sort_rows(
        near_duplicates(
            create_documents_df(spark, rows), NearDedupSettings(block_texts=10)
        )
    ) == reference_duplicate_clusters(rows)


def test_near_dedup_compares_full_texts(spark):
    same_prefix_text = LONG_TEXT[: len(LONG_TEXT) // 2] + LONG_TEXT[
        len(LONG_TEXT) // 2 :
    ].replace("w", "v")
    docs_df = create_documents_df(
        spark,
        [
            (1, LONG_TEXT),
            (2, f"{generate_text(1, 3000)} {LONG_TEXT}"),
            (3, same_prefix_text),
        ],
    )
    assert sort_rows(near_duplicates(docs_df).select("doc_id", "class_id")) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_near_dedup_job_on_sample_documents(spark, tiny_dir):
    rows = jobs.read_corpus_table(spark, tiny_dir).select("doc_id", "text").collect()
    assert sort_rows(jobs.near_copies(spark, tiny_dir)) == reference_duplicate_clusters(
        rows
    )
