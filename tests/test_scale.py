"""Tests for query plan and join properties that matter at scale: shuffles, broadcasts and skew."""

import re

import pytest
from pyspark.sql import functions as F
from chainsieve.operators.features import address_features
from chainsieve.operators.joins import SALT, HotKeys, lookup_join
from chainsieve.sources.scratch import measure
from chainsieve.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame split evenly between duplicates of one row, null keys and unique keys."""
    return spark.range(0, 3000, 1, 30).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key",
        "if(id % 3 = 0, 0, id) AS payload",
    )


@pytest.mark.parametrize("strategy, shuffles", [("spark", 1), ("large_scale", 5)])
def test_features_need_one_shuffle_unless_addresses_are_hot(
    spark, tiny_dir, request, strategy, shuffles
):
    request.getfixturevalue(strategy)
    features_df = address_features(read_table(spark, tiny_dir, "block_transactions"))
    assert get_plan_operators(features_df).count("Exchange") == shuffles
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(features_df)
    )
    scanned_columns = set(
        re.findall(
            r"(\w+):",
            ",".join(re.findall("ReadSchema: (.*)", get_physical_plan(features_df))),
        )
    )
    assert scanned_columns - {"key_hash", "slices"} == {
        "_id",
        "chain",
        "from_address",
        "to_address",
        "value",
        "block_timestamp",
    }


def test_lookup_table_is_broadcast_only_within_threshold(spark, skewed, request):
    lookup_table = measure(spark.range(100).selectExpr("id AS key"))
    assert "BroadcastHashJoin" in get_plan_operators(
        lookup_join(skewed, lookup_table, ["key"])
    )
    request.getfixturevalue("large_scale")
    joined_df = lookup_join(skewed, lookup_table, ["key"])
    assert "SortMergeJoin" in get_plan_operators(joined_df)
    assert set(
        re.findall(
            r"BroadcastExchange\nInput \[\d+\]: \[(\w+)", get_physical_plan(joined_df)
        )
    ) == {"key_hash"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_match_unsalted_joins(spark, skewed, large_scale, how):
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS found")
    assert_same_rows(
        lookup_join(skewed, measure(lookup_df), ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_hot_key_salting_distributes_null_keys_and_duplicate_rows(skewed, large_scale):
    bucket_counts_df = (
        HotKeys(skewed, ["key"]).spread(skewed).groupBy("key", SALT).count()
    )
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 200
