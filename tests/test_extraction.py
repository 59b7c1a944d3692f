"""Tests for exports, row limits and quarantining of malformed records."""

import json

import pytest
from pyspark.sql import functions as F
from chainsieve.plans import features, incremental, ingestion
from chainsieve.schemas import AMOUNTS, STRING, TABLES, make_schema
from chainsieve.sources.tables import read_table
from chainsieve.sources.versions import resolve_current_version
from tests.awkward_tables import MALFORMED_JSON_BODIES
from tests.support import assert_same_rows, create_df, get_physical_plan, write_tables

CHAIN_FILTER_SQL = "chain_id IN ('0x1', '0x38', '0x89')"


def read_current_version(spark, path):
    return spark.read.parquet(resolve_current_version(spark, str(path)))


def test_stores_valid_lines_and_quarantines_malformed_lines(
    spark, awkward_dir, tmp_path
):
    parsed_df = ingestion.ingest_transaction_lines(spark, awkward_dir, str(tmp_path))
    valid_df = parsed_df.where("status = 'ok'").drop("line_id", "status")
    assert_same_rows(
        read_current_version(spark, tmp_path / "transactions").select(valid_df.columns),
        valid_df,
    )
    malformed_df = read_table(spark, awkward_dir, "transaction_lines").join(
        parsed_df.where("status = 'malformed'"), "line_id", "semi"
    )
    assert malformed_df.count() > 10
    assert_same_rows(
        read_current_version(spark, tmp_path / "malformed_lines"), malformed_df
    )


def test_stores_typed_documents_and_quarantines_malformed_dumps(
    spark, awkward_dir, tmp_path
):
    ingestion.extract_wallet_documents(spark, awkward_dir, str(tmp_path))
    typed_df = read_current_version(spark, tmp_path / "wallet_documents")
    assert typed_df.drop("dump_id", "dumped_at").schema == TABLES["wallets"]
    assert typed_df.where(F.size("lendings") > 0).count() > 0
    assert_same_rows(
        read_current_version(spark, tmp_path / "unreadable_dumps").select("body"),
        [(body,) for body in MALFORMED_JSON_BODIES],
    )


@pytest.mark.parametrize(
    "source_format, text",
    [
        (
            "json",
            '{"keyABI": "erc20", "_id": "a", "extra": 1, "priceChangeLogs": {"7": 2}}\n{"_id": "b", "price": "?"}',
        ),
        (
            "csv",
            'keyABI,_id,extra,priceChangeLogs,price\r\nerc20,a,1,"{""7"": 2}",\r\n,b,,,?\r\n',
        ),
    ],
)
def test_import_maps_source_field_names_to_schema(spark, tmp_path, source_format, text):
    (tmp_path / "dump").write_bytes(text.encode())
    imported_df = ingestion.import_table(
        spark, "smart_contracts", str(tmp_path), str(tmp_path / "dump"), source_format
    )
    assert imported_df.schema == TABLES["smart_contracts"]
    actual_df = imported_df.select(
        "_id", "key_abi", "price_change_logs", "price", "tags"
    )
    assert_same_rows(
        actual_df,
        [("a", "erc20", {"7": 2.0}, None, None), ("b", None, None, None, None)],
    )


def test_per_chain_imports_combine_into_one_table(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    source_path = tmp_path / "export.csv"
    source_path.write_text("value,to_address,_id,from_address\n5,b,t,a\n")
    for chain in ("polygon", "fantom"):
        ingestion.import_table(
            spark, "block_transactions", data_dir, str(source_path), "csv", chain=chain
        )
    source_path.write_text("value,to_address,_id,from_address\n7,b,t,a\n")
    ingestion.import_table(
        spark, "block_transactions", data_dir, str(source_path), "csv", chain="fantom"
    )
    senders_df = features.address_features(spark, data_dir).where("user_out_degree = 1")
    assert_same_rows(
        senders_df.select("chain", "user_mean_out"), [("polygon", 5.0), ("fantom", 7.0)]
    )


def test_import_skips_and_quarantines_malformed_documents(spark, tmp_path):
    # Synthetic lines, intentionally malformed.
    malformed_lines = [
        '{"_id": "cut", "name": "x',
        "not json",
        "[1]",
        '{"name": "no id"}',
    ]
    (tmp_path / "dump").write_text(
        "\n".join(['{"_id": "a", "price": "?"}', *malformed_lines, "", '{"_id": "b"}'])
    )
    for _ in range(2):
        imported_df = ingestion.import_table(
            spark, "tokens", str(tmp_path), str(tmp_path / "dump")
        )
    assert_same_rows(imported_df.select("_id"), [("a",), ("b",)])
    assert_same_rows(
        read_current_version(spark, tmp_path / "broken_documents" / "tokens").select(
            "line"
        ),
        zip(malformed_lines),
    )


def test_parses_documents_with_duplicate_json_keys(spark, tmp_path):
    body = """{"_id": "w", "chainId": "0x1", "dailyAllTransactions": {}, "balanceChangeLogs": {"1": 2},
               "extra": {"a": 1, "a": 1}, "address": "first", "address": "last"}"""
    data_dir = write_tables(tmp_path / "data", wallet_documents=[(1, 1, body)])
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", False)
    assert_same_rows(
        ingestion.extract_wallet_documents(spark, data_dir),
        [(1, "w", "0x1", "last", None, 0, 1)],
    )
    assert (
        ingestion.wallet_document_fields(spark, data_dir).where("share = 1").count()
        == 6
    )
    merged_df = incremental.merge_wallet_dumps(
        spark, data_dir, str(tmp_path / "out"), "night"
    )
    assert_same_rows(merged_df, [("w", "0x1", "last", None, 1, "inserted", 1)])
