"""Tests for column functions on hand-picked and generated strings. Malformed inputs are synthetic."""

import csv
import io
import json
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainsieve.functions import csv_lines, messages, numbers, times
from chainsieve.functions.addresses import fold_address
from chainsieve.functions.wide_integers import join_limbs, split_limbs
from chainsieve.schemas import COUNTS, NESTED_AMOUNTS, STRING
from chainsieve.session import changed_settings
from tests.support import create_df


def evaluate_column_function(spark, column_fn, values, data_type="string") -> list:
    df = create_df(spark, list(enumerate(values)), f"position int, x {data_type}")
    return [
        row[1] for row in sorted(df.select("position", column_fn(F.col("x"))).collect())
    ]


def assert_function_outputs(spark, column_fn, cases: dict, data_type="string") -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, column_fn, cases, data_type)))
        == cases
    )


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with changed_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_finite_number_parses_only_finite_decimal_strings(spark, either_mode):
    valid_cases = {
        "0": 0.0,
        " -1.5e+3 ": -1500.0,
        "+.5": 0.5,
        "7.": 7.0,
        str(2**256 - 1): float(2**256),
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "e5",
        "0x10",
        "0x1p3",
        "1,000",
        "1d",
        "1f",
        "NaN",
        "Infinity",
        "1e999",
        "\t1",
        "1\n",
        "١",
    ]
    assert_function_outputs(
        spark, numbers.finite_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_whole_number_parses_only_integers_in_bigint_range(spark, either_mode):
    valid_cases = {" +007 ": 7, str(-(2**63)): -(2**63)}
    assert_function_outputs(
        spark,
        numbers.whole_number,
        valid_cases | dict.fromkeys(["1.0", "1e3", "", "-", str(2**63), "1L", None]),
    )


def test_time_functions_use_utc_regardless_of_session_time_zone(
    spark, either_mode, unusual_session
):
    epoch_seconds = [
        0,
        -1,
        1678588200,
        1697399920,
        1709251199,
        times.MIN_EPOCH_SECONDS,
        times.MAX_EPOCH_SECONDS,
    ]
    iso_strings = [
        (datetime(1970, 1, 1) + timedelta(seconds=seconds)).isoformat() + "Z"
        for seconds in epoch_seconds
    ]
    assert_function_outputs(
        spark,
        times.iso_text,
        dict(zip(epoch_seconds, iso_strings))
        | dict.fromkeys([None, 2**63 - 1, -(2**63)]),
        "bigint",
    )
    invalid_inputs = [
        "2023-02-29T00:00:00Z",
        "2023-13-01T00:00:00Z",
        "2023-01-01T00:00:60Z",
        "2023-01-01 00:00:00Z",
        "",
    ]
    assert_function_outputs(
        spark,
        times.iso_seconds,
        dict(zip(iso_strings, epoch_seconds)) | dict.fromkeys(invalid_inputs),
    )
    assert_function_outputs(
        spark,
        times.week_start,
        {1698019199: date(2023, 10, 16), 1698019200: date(2023, 10, 23)},
        "bigint",
    )


def test_address_normalization_changes_only_spaces_and_ascii_letters(spark):
    assert_function_outputs(
        spark,
        fold_address,
        {" 0XAb ": "0xab", "ÉA": "Éa", "\tA": "\ta", "  ": None, None: None},
    )


@given(
    st.lists(st.tuples(*[st.text('a,"\\ \né')] * 3), min_size=1),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    def to_csv_line(fields) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(fields)
        return buffer.getvalue()[:-1]

    def parse(line):
        return F.struct(
            csv_lines.classify_line(line, "xyz"),
            F.transform(csv_lines.split_raw_fields(line), csv_lines.unquote),
        )

    expected = [("ok", [field or None for field in fields]) for fields in records]
    assert evaluate_column_function(spark, parse, map(to_csv_line, records)) == expected


def test_classify_line_returns_expected_status(spark):
    malformed_cases = dict.fromkeys(
        ["1", "1,2,3", '"1,2', 'a"b,2', '"a"b,2', ' "a",2', "\t"], "malformed"
    )
    other_cases = {
        None: "blank",
        "  ": "blank",
        "x,y": "header",
        '"x",y': "ok",
        ",": "ok",
        '"' + 'a""' * 50_000 + '",': "ok",
    }
    assert_function_outputs(
        spark,
        lambda line: csv_lines.classify_line(line, "xy"),
        malformed_cases | other_cases,
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from([1, -1]), st.integers(0, 10**78 - 1) | st.just(10**78 - 1)
        ),
        min_size=1,
    )
)
def test_wide_integer_sums_are_exact(spark, terms):
    df = create_df(
        spark,
        [(sign, str(magnitude)) for sign, magnitude in terms],
        "sign int, digits string",
    )
    total = join_limbs(
        [
            F.sum(F.when(F.col("sign") > 0, limb).otherwise(-limb))
            for limb in split_limbs(F.col("digits"))
        ]
    )
    assert df.agg(total).first()[0] == str(
        sum(sign * magnitude for sign, magnitude in terms)
    )


def test_warning_message_supports_custom_templates(spark):
    templates = messages.MessageTemplates(
        incoming="{chain}: {address} {{!}}", outgoing="Stop"
    )

    def render_warning(direction):
        return messages.warning_message(
            direction, F.lit("{chain}"), F.lit("bsc"), templates
        )

    assert_function_outputs(
        spark, render_warning, {"in": "bsc: {chain} {!}", "out": "Stop"}
    )
