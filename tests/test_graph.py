"""Tests for graph jobs on difficult topologies: long paths, cycles, hubs and sparse random graphs."""

import random
from itertools import pairwise

import pytest

from chainsieve.operators.graph import components, reach
from chainsieve.plans import graph, graph_sql
from chainsieve.session import TASK_ROWS_KEY, changed_settings
from tests.support import (
    START,
    assert_matches_sql,
    assert_same_rows,
    transaction,
    write_tables,
)

PATH_VERTICES = [f"{i * 7919 % 2003:04d}" for i in range(1, 2001)]


@pytest.fixture(scope="module", params=["once", "repeated", "both_ways"])
def relay_dir(request, tmp_path_factory):
    rows = []
    for hop, (sender, receiver) in enumerate(pairwise(PATH_VERTICES)):
        rows.append(transaction(f"t{hop}", sender, receiver, offset=hop // 2))
        if request.param != "once":
            extra_edge = (
                (sender, receiver)
                if request.param == "repeated"
                else (receiver, sender)
            )
            rows.append(transaction(f"u{hop}", *extra_edge, offset=hop // 2 + 1))
    return write_tables(
        tmp_path_factory.mktemp("relay"),
        block_transactions=rows,
        watchlist=[(PATH_VERTICES[0], "ethereum")],
    )


@pytest.fixture(scope="module")
def tangle_dir(tmp_path_factory):
    """Write variable-length, mostly chronological paths that branch, merge and form cycles between a few junctions."""
    rng, rows = random.Random(3), []
    for path_id in range(70):
        vertices = [
            f"j{rng.randrange(40)}",
            *(f"r{path_id}.{n}" for n in range(rng.randrange(25))),
            f"j{rng.randrange(45)}",
        ]
        offset = path_id * 60
        for sender, receiver in zip(vertices, vertices[1:]):
            offset += rng.choice([0, 1, 5] * 25 + [-3])
            for delay in rng.choice([[0]] * 12 + [[0, 900]]):
                rows.append(
                    transaction(
                        f"t{len(rows)}", sender, receiver, offset=offset + delay
                    )
                )
    rows += [
        transaction(f"ring{n}", f"ring{n}", f"ring{(n + 1) % 9}") for n in range(9)
    ]
    watchlist_rows = [(f"j{i}", "ethereum") for i in range(5)]
    return write_tables(
        tmp_path_factory.mktemp("tangle"),
        block_transactions=rows,
        watchlist=watchlist_rows,
    )


def count_calls(monkeypatch, module, name: str) -> list:
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module,
        name,
        lambda *args, **kwargs: calls.append(name) or original(*args, **kwargs),
    )
    return calls


def test_watchlist_hops_converge_in_few_iterations_on_long_path(
    spark, relay_dir, monkeypatch
):
    iterations = count_calls(monkeypatch, reach, "_push")
    expected = [
        ("ethereum", address, hops, PATH_VERTICES[0])
        for hops, address in enumerate(PATH_VERTICES)
    ]
    assert_same_rows(graph.watchlist_hops(spark, relay_dir), expected)
    assert len(iterations) <= 12


def test_flagged_funds_are_traced_to_end_of_long_path(spark, relay_dir, monkeypatch):
    iterations = count_calls(monkeypatch, reach, "_push")
    expected = [
        ("ethereum", address, START + hop // 2, hop == 0)
        for hop, address in enumerate(PATH_VERTICES[1:])
    ]
    assert_same_rows(graph.trace_flagged_funds(spark, relay_dir), expected)
    assert len(iterations) <= 12


@pytest.mark.parametrize("relay_dir", ["once"], indirect=True)
def test_connected_components_converge_in_few_iterations_on_long_path(
    spark, relay_dir, monkeypatch
):
    iterations = count_calls(monkeypatch, components, "_merges")
    expected = [
        ("ethereum", address, min(PATH_VERTICES), len(PATH_VERTICES), 1)
        for address in PATH_VERTICES
    ]
    with changed_settings(spark, {TASK_ROWS_KEY: 10}):
        assert_same_rows(graph.address_components(spark, relay_dir), expected)
    assert 0 < len(iterations) <= 20


@pytest.mark.parametrize(
    "job, sql",
    [
        (graph.watchlist_hops, graph_sql.HOPS_FROM_LISTED),
        (graph.trace_flagged_funds, graph_sql.EARLIEST_FLAGGED_FUNDS),
        (graph.address_components, graph_sql.CONNECTED_ADDRESSES),
        (graph.risk_propagation, graph_sql.PROPAGATED_RISK),
    ],
    ids=["hops", "funds", "components", "risk"],
)
def test_graph_jobs_match_reference_sql_on_random_graph(spark, tangle_dir, job, sql):
    assert_matches_sql(job(spark, tangle_dir), sql, tangle_dir)
