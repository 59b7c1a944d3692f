"""Test the CLI and the conventions shared by all jobs."""

import csv
import inspect
import re
from pathlib import Path

import pytest

from chainsieve.cli import JOBS, build_parser, main
from tests.support import transaction, write_rows, write_tables


def requires_only_data_dir(job) -> bool:
    parameters = inspect.signature(job).parameters.values()
    return [
        param.name for param in parameters if param.default is inspect.Parameter.empty
    ] == ["spark", "data_dir"]


@pytest.mark.parametrize("arguments", [[], *([name] for name in JOBS)], ids=" ".join)
def test_help_is_available(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([*arguments, "--help"])
    assert "usage: chainsieve" in capsys.readouterr().out


def test_every_job_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^### (\w+)", text, re.MULTILINE) == list(JOBS)


def test_streaming_job_processes_available_data_and_exits(spark, tmp_path, capsys):
    write_rows(
        tmp_path / "in" / "one.parquet",
        "block_transactions",
        [transaction("t", "payer", "payee")],
    )
    main(
        [
            "stream_address_features",
            "--transactions-dir",
            str(tmp_path / "in"),
            "--output-dir",
            str(tmp_path / "out"),
        ]
    )
    assert "payee" in capsys.readouterr().out
