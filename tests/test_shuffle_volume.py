"""Tests for the shuffle volume of the heaviest jobs when broadcast joins are disabled."""

import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from chainsieve.operators.detection.neighbours import nearest_neighbours
from chainsieve.plans import detection
from chainsieve.plans.incremental import FeatureTable
from chainsieve.session import BROADCAST_BYTES_KEY, changed_settings
from chainsieve.sources.scratch import materialize
from chainsieve.streaming.behaviour import stream_address_features
from chainsieve.streaming.runner import Pace
from tests import brute_force, support

NUM_ADDRESSES = 400


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Disable broadcast joins and record the row count of each shuffle in the test's Parquet writes."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        writer._df.collect()
        stages = re.findall(
            r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([^)]+)",
            support.get_physical_plan(writer._df),
        )
        row_counts.extend(map(float, stages))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    with changed_settings(
        spark, {BROADCAST_BYTES_KEY: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield row_counts


@pytest.fixture
def shuffled_columns(spark, monkeypatch):
    """Disable broadcast joins and record the columns of each shuffle executed for the test's Parquet writes."""
    columns = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        writer._df.collect()
        pattern = r"\) Exchange\nInput \[\d+\]: (.*)\n.*\n\n\(\d+\) ShuffleQueryStage"
        columns.extend(
            set(re.findall(r"(\w+)#", names))
            for names in re.findall(pattern, support.get_physical_plan(writer._df))
        )
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    with changed_settings(
        spark, {BROADCAST_BYTES_KEY: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield columns


def build_ring_transactions(step: int = 1) -> list[dict]:
    """Build one transaction from each address in a ring to the address ``step`` positions ahead."""
    amounts = np.random.default_rng(step).lognormal(5, 2, NUM_ADDRESSES)
    return [
        support.transaction(
            f"t{step}-{n}",
            f"a{n}",
            f"a{(n + step) % NUM_ADDRESSES}",
            str(amount),
            n + step,
        )
        for n, amount in enumerate(amounts)
    ]


@pytest.mark.parametrize(
    "job",
    [
        detection.local_outlier_factor,
        detection.detector_agreement,
        detection.evaluate_detectors,
    ],
)
def test_lof_jobs_do_not_shuffle_one_row_per_neighbour(spark, tmp_path, shuffles, job):
    assert job(
        spark,
        support.write_tables(tmp_path, block_transactions=build_ring_transactions()),
    ).collect()
    assert NUM_ADDRESSES <= max(shuffles) <= 5 * NUM_ADDRESSES


def test_neighbour_search_shuffles_fewer_bytes_than_its_output(spark):
    k = 200
    points = np.random.default_rng(0).normal(size=(4000, 4))
    rows = [("a", f"a{n}", n, point) for n, point in enumerate(points.tolist())]
    table = materialize(
        spark.createDataFrame(
            rows, "chain string, user_address string, id long, vector array<double>"
        )
    )
    result_df = nearest_neighbours(table, "chain", k, cell_rows=500)
    sorted_neighbours = [
        [n for _, n in sorted(zip(row.distances, row.neighbours))]
        for row in sorted(result_df.collect())
    ]
    assert sorted_neighbours == brute_force.find_nearest_neighbors(points, k)
    stages = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=(\S+) (\w)",
        support.get_physical_plan(result_df),
    )
    shuffle_bytes = sum(
        float(size) * 1024 ** "BKMG".index(unit) for size, unit in stages
    )
    assert table.size < shuffle_bytes < 16 * k * len(points)


def test_evaluate_detectors_does_not_shuffle_distances(spark, tmp_path, monkeypatch):
    exchange_inputs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        exchange_inputs.extend(
            re.findall(
                r"\) Exchange\nInput \[\d+\]: (.*)",
                support.get_physical_plan(writer._df),
            )
        )
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    metrics_df = detection.evaluate_detectors(
        spark,
        support.write_tables(tmp_path, block_transactions=build_ring_transactions()),
    )
    expected = [(detector, NUM_ADDRESSES) for detector in ("degree", "forest", "lof")]
    support.assert_same_rows(metrics_df.select("detector", "addresses"), expected)
    columns = set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))
    assert "vector" in columns and "distances" not in columns


def test_evaluate_detectors_shuffles_neighbourhoods_once_and_avoids_per_detector_address_shuffles(
    spark, tmp_path, shuffled_columns
):
    watchlist = [
        {"chain": "ethereum", "user_address": address}
        for address in ("a1", "a2", "a2", "absent", "", None)
    ]
    data_dir = support.write_tables(
        tmp_path, block_transactions=build_ring_transactions(), watchlist=watchlist
    )
    metrics_df = detection.evaluate_detectors(spark, data_dir)
    expected = [
        (detector, NUM_ADDRESSES, 2) for detector in ("degree", "forest", "lof")
    ]
    support.assert_same_rows(
        metrics_df.select("detector", "addresses", "listed"), expected
    )
    assert sum("places" in columns for columns in shuffled_columns) == 1
    detector_shuffles = [
        columns for columns in shuffled_columns if "detector" in columns
    ]
    assert detector_shuffles and not any(
        "user_address" in columns for columns in detector_shuffles
    )


def test_streaming_features_reuse_shuffles(spark, tmp_path, shuffles):
    for step in (1, 2, 3):
        support.write_rows(
            tmp_path / "landed" / f"{step}.parquet",
            "block_transactions",
            build_ring_transactions(step),
        )
    job = stream_address_features(
        spark, str(tmp_path / "landed"), str(tmp_path / "out"), Pace(1)
    )
    support.assert_same_rows(
        job.result().select("user_in_degree", "user_unique_out_degree"),
        [(3, 3)] * NUM_ADDRESSES,
    )
    assert 1 <= sum(shuffles) / (3 * NUM_ADDRESSES) <= 18


def test_large_batch_shuffles_stored_daily_rows_only_to_merge_and_aggregate(
    spark, tmp_path, shuffles
):
    days = 20
    history = [
        {**row, "block_timestamp": row["block_timestamp"] + 86400 * day}
        for row in build_ring_transactions()
        for day in range(days)
    ]
    table = FeatureTable(spark, str(tmp_path))
    for batch_name in ("first", "second"):
        shuffles.clear()
        table.merge(support.create_df(spark, history, "block_transactions"), batch_name)
    # The third shuffle of this size computes the incoming batch's daily aggregates.
    assert sum(row_count >= NUM_ADDRESSES * days for row_count in shuffles) == 3
    degrees_df = table.read().select("user_in_degree", "user_unique_out_degree")
    support.assert_same_rows(degrees_df, [(2 * days, 1)] * NUM_ADDRESSES)
