"""Test transaction CSV ingestion with different column layouts and unusual line endings."""

import csv

import pytest

from chainsieve.operators.ingest import FIELDS, NEEDED_FIELDS
from chainsieve.plans import features, ingestion
from chainsieve.schemas import BLOCK_TRANSACTIONS
from chainsieve.sources.versions import resolve_current_version
from chainsieve.streaming.ingestion import stream_ingest_transaction_files
from tests.support import assert_same_rows, transaction, write_tables

ROWS = [
    transaction("t", "a", 'b,"c"', "10", 0),
    transaction("u", "a", None, "30", 5),
    transaction("v", "d", "a", "2", 9),
]
LAYOUTS = {
    "usual": FIELDS,
    "reversed": FIELDS[::-1],
    "five": NEEDED_FIELDS,
    "twenty": [name for name in BLOCK_TRANSACTIONS.names if name != "chain"],
}


def write_file(csv_dir, chain: str, name: str, columns) -> None:
    (csv_dir / f"chain={chain}").mkdir(parents=True, exist_ok=True)
    with open(csv_dir / f"chain={chain}" / f"{name}.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(ROWS)


def test_all_layouts_produce_same_features(spark, tmp_path):
    csv_dir = tmp_path / "raw"
    loaded_dir = str(tmp_path / "loaded")
    for name, columns in LAYOUTS.items():
        write_file(csv_dir, name, "only", columns)
        write_file(csv_dir, "mixed", name, columns)
    rows = [
        {**row, "chain": chain}
        for chain in [*LAYOUTS, *["mixed"] * len(LAYOUTS)]
        for row in ROWS
    ]
    expected = features.address_features(
        spark, write_tables(tmp_path / "typed", block_transactions=rows)
    )
    assert_same_rows(features.address_features_from_csv(spark, str(csv_dir)), expected)
    ingestion.load_transactions_by_header(spark, str(csv_dir), loaded_dir)
    assert_same_rows(features.address_features(spark, loaded_dir), expected)


def test_rejects_file_missing_required_columns(spark, tmp_path):
    write_file(tmp_path / "raw", "polygon", "whole", NEEDED_FIELDS)
    write_file(tmp_path / "raw", "polygon", "lacking", ["value", "_id", "from_address"])
    with pytest.raises(ValueError, match="lacking.csv lacks .*to_address"):
        features.address_features_from_csv(spark, str(tmp_path / "raw"))
    assert ingestion.load_transactions_by_header(
        spark, str(tmp_path / "raw"), str(tmp_path)
    ).count() == len(ROWS)
    ((path, missing),) = spark.read.parquet(
        resolve_current_version(spark, str(tmp_path / "refused_files"))
    ).collect()
    assert path.endswith("lacking.csv") and missing == ["to_address", "block_timestamp"]


def test_preserves_embedded_carriage_returns(spark, tmp_path):
    (tmp_path / "raw" / "chain=polygon").mkdir(parents=True)
    (tmp_path / "raw" / "chain=polygon" / "export.csv").write_bytes(
        b'1,1,10,A,1,1,"h\rx",B\rC,5,1\r\n'
    )
    actual = features.address_features_from_csv(spark, str(tmp_path / "raw"))
    assert_same_rows(
        actual.select("user_address", "user_mean_in", "user_mean_out"),
        [("A", 0.0, 5.0), ("B\rC", 5.0, 0.0)],
    )
    streamed_df = stream_ingest_transaction_files(
        spark, str(tmp_path / "raw"), str(tmp_path / "out")
    ).result()
    assert_same_rows(
        streamed_df.select("hash", "to_address", "receipt_status"),
        [("h\rx", "B\rC", 1)],
    )
