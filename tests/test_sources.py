"""Tests for CSV datasets, watchlist files, databases, the outbox, the journal and shared scratch storage."""

import csv
import re
import uuid
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from chainsieve.schemas import LONG, STRING, make_schema
from chainsieve.sources import csv_files
from chainsieve.sources.daily import DailyTable
from chainsieve.sources.files import Folder
from chainsieve.sources.journal import (
    Journal,
    Table,
    build_bucket_filter,
    build_key_filter,
)
from chainsieve.sources.outbox import Outbox
from chainsieve.sources.scratch import (
    run_iterations,
    measure,
    get_shared_root,
    short_lived_tables,
    materialize,
)
from chainsieve.sources.watchlists import (
    load_watchlists,
    replace_watchlists,
    scan_watchlist,
)
from tests.support import assert_same_rows, create_df, get_physical_plan

KEY_NUMBER_SCHEMA = make_schema(key=STRING, number=LONG)
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.none() | st.text("a,\" \\#\t\r\n'\0é🚀\ufeff", max_size=5), min_size=15
)


def inject_failure(df):
    return df.where("raise_error('made-up failure') IS NULL")


@given(EDGE_CASE_TEXTS_STRATEGY)
@example(["\r", "a\rb", "\r\n", '"', '""', " ", "\\", '\\"', "\0", "\ufeff", "#"])
def test_csv_dataset_round_trips_any_text(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("dataset"))
    rows = [(text, number) for number, text in enumerate(texts)]
    csv_files.sink_csv_append(create_df(spark, rows, KEY_NUMBER_SCHEMA), path)
    assert_same_rows(
        csv_files.scan_csv_typed(spark, path, KEY_NUMBER_SCHEMA, keep_empty=True), rows
    )
    assert_same_rows(
        csv_files.scan_csv_typed(spark, path, KEY_NUMBER_SCHEMA),
        [(text or None, number) for text, number in rows],
    )


@given(EDGE_CASE_TEXTS_STRATEGY)
@example(["\r", "\n", '"', '""', " ", "user_address", "#a", "\t"])
def test_watchlist_file_round_trips_any_address(spark, tmp_path_factory, addresses):
    path = str(tmp_path_factory.mktemp("lists"))
    entries = [("_a/b é+%", address) for address in addresses]
    replace_watchlists(
        create_df(spark, entries, "chain string, user_address string"), path
    )
    assert_same_rows(
        load_watchlists(spark, path).where("user_address != ''"),
        [entry for entry in entries if entry[1]],
    )


@pytest.mark.parametrize("text", ["number,key\n1,2\n", "key,number\na,many\n"])
def test_csv_schema_mismatch_raises(spark, tmp_path, text):
    (tmp_path / "pairs.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.scan_csv_typed(
            spark, str(tmp_path / "pairs.csv"), KEY_NUMBER_SCHEMA
        ).collect()


@pytest.mark.parametrize(
    "sink", [csv_files.sink_csv_overwrite, csv_files.sink_single_csv]
)
def test_overwrite_is_atomic_and_preserves_unrelated_files(spark, tmp_path, sink):
    target = str(tmp_path / "result.csv")
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    for number in (1, 2):
        sink(
            create_df(
                spark, [("a", number), ("b", number)], KEY_NUMBER_SCHEMA
            ).repartition(2),
            target,
        )
    with pytest.raises(Exception, match="made-up failure"):
        sink(inject_failure(create_df(spark, [("a", 3)], KEY_NUMBER_SCHEMA)), target)
    assert_same_rows(
        csv_files.scan_csv_typed(spark, target, KEY_NUMBER_SCHEMA), [("a", 2), ("b", 2)]
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "notes.txt",
        "result.csv",
    ]


@pytest.mark.parametrize("splices", [False, True])
def test_each_chain_keeps_one_watchlist_file_even_when_empty(
    spark, tmp_path, monkeypatch, splices
):
    monkeypatch.setattr(Folder, "can_splice", lambda _: splices)
    replace_watchlists(
        create_df(spark, [("a", "ethereum"), ("b", "fantom")], "watchlist"),
        str(tmp_path),
    )
    replace_watchlists(
        create_df(
            spark, [("c", "ethereum"), ("d", "ethereum")], "watchlist"
        ).repartition(2),
        str(tmp_path),
    )
    rows_by_file = {
        file.name: sorted(csv.reader(file.read_text().splitlines()))
        for file in tmp_path.iterdir()
    }
    assert rows_by_file == {
        "watchlist_ethereum.csv": [["c"], ["d"], ["user_address"]],
        "watchlist_fantom.csv": [["user_address"]],
    }
    assert_same_rows(
        load_watchlists(spark, str(tmp_path)), [("ethereum", "c"), ("ethereum", "d")]
    )


def test_replaces_watchlists_on_file_system_without_splice_support(spark, tmp_path):
    mount = f"mount{uuid.uuid4().hex}"
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./data", tmp_path.as_uri()
    )
    for address in ("old", "new"):
        replace_watchlists(
            create_df(spark, [(address, "ethereum")], "watchlist"),
            f"viewfs://{mount}/data/lists",
        )
    assert_same_rows(
        load_watchlists(spark, f"viewfs://{mount}/data/lists"), [("ethereum", "new")]
    )


def test_scan_watchlist_reads_first_column_regardless_of_header_and_line_endings(
    spark, tmp_path
):
    (tmp_path / "wide.csv").write_bytes(b"account,score\r\n0xaa,0.9\r\n0xbb,0.8\r\n")
    (tmp_path / "narrow.csv").write_bytes(b"account\r\n0xcc\r\n")
    result_df = scan_watchlist(
        spark,
        {"polygon": str(tmp_path / "wide.csv"), "fantom": str(tmp_path / "narrow.csv")},
    )
    assert_same_rows(
        result_df, [("polygon", "0xaa"), ("polygon", "0xbb"), ("fantom", "0xcc")]
    )


def test_missing_watchlist_directory_raises_instead_of_returning_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_watchlists(spark, str(tmp_path / "mistyped"))


def test_outbox_deduplicates_alerts(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path))
    for rows in ([("a", 1)], [("a", 1), ("b", 2)], [("b", 2)]):
        outbox.post(create_df(spark, rows, KEY_NUMBER_SCHEMA), ["key"], "number")
    assert_same_rows(outbox.read(KEY_NUMBER_SCHEMA), [("a", 1, 0), ("b", 2, 1)])
    with pytest.raises(FileExistsError):
        outbox.write_batch(create_df(spark, [], KEY_NUMBER_SCHEMA), 1)


def test_journal_upserts_appends_and_compacts(spark, tmp_path):
    tables = {
        "latest": Table(KEY_NUMBER_SCHEMA, ["key"]),
        "all": Table(KEY_NUMBER_SCHEMA),
        "unused": Table(KEY_NUMBER_SCHEMA),
    }
    journal = Journal(spark, str(tmp_path), tables, compact_after=2)
    rows = [("a", 0), ("b", 1), ("a", 2), ("c", 3), ("b", 4)]
    for row in rows:
        with journal.run(f"run */{row[1]}") as run:
            run.write("latest", create_df(spark, [row], KEY_NUMBER_SCHEMA))
            run.write("all", create_df(spark, [row], KEY_NUMBER_SCHEMA))
    assert_same_rows(journal.read("latest"), rows[2:])
    assert_same_rows(journal.read("all"), rows)
    assert journal.read("unused").isEmpty()
    assert "run */0" in journal and "run *" not in journal
    assert not any("/000000001-" in file for file in journal.read("all").inputFiles())


def count_parquet_rows(folder: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def test_journal_compaction_bounds_storage_without_rewriting_largest_run(
    spark, tmp_path
):
    journal = Journal(
        spark,
        str(tmp_path),
        {"latest": Table(KEY_NUMBER_SCHEMA, ["key"])},
        compact_after=2,
    )
    for number, size in enumerate([3000] + [100] * 14):
        with journal.run(f"run {number}") as run:
            run.write(
                "latest",
                create_df(
                    spark,
                    [(f"key{key}", number) for key in range(size)],
                    KEY_NUMBER_SCHEMA,
                ).coalesce(1),
            )
    assert_same_rows(
        journal.read("latest").groupBy("number").count(), [(0, 2900), (14, 100)]
    )
    assert count_parquet_rows(tmp_path) < 3700
    assert any("/000000001-" in file for file in journal.read("latest").inputFiles())


def test_journal_key_lookup_prunes_to_one_bucket(spark, tmp_path):
    journal = Journal(
        spark,
        str(tmp_path),
        {"latest": Table(KEY_NUMBER_SCHEMA, ["key"], bucket_by="key")},
    )
    for number in range(2):
        with journal.run(f"run {number}") as run:
            run.write(
                "latest",
                create_df(
                    spark,
                    [(f"key{key}", number) for key in range(9)],
                    KEY_NUMBER_SCHEMA,
                ),
            )
    with journal.run("lookup") as run:
        keys = measure(create_df(spark, [("key7",)], "key string"))
        result_df = run.read(
            "latest", build_key_filter(keys, build_bucket_filter(keys, "key"))
        )
        assert re.search(
            r"PartitionFilters: .*\(bucket#\d+ = \d+\)", get_physical_plan(result_df)
        )
        assert_same_rows(result_df, [("key7", 1)])


def test_daily_table_deduplicates_rows_and_prunes_partitions(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), KEY_NUMBER_SCHEMA, "number", ["key"])
    rows = [
        ("a", 90_000),
        ("b", 90_001),
        ("c", 900_000),
        (None, None),
        ("d", -(2**63)),
        ("e", 2**63 - 1),
    ]
    for batch in (rows[:1] * 3, rows, rows):
        table.add(create_df(spark, batch, KEY_NUMBER_SCHEMA))
    assert_same_rows(table.read(), rows)
    assert count_parquet_rows(tmp_path) == len(rows)
    scanned_files = table.unseen(
        create_df(spark, [("f", 90_002)], KEY_NUMBER_SCHEMA)
    ).inputFiles()
    assert set(re.findall(r"epoch_day=(\d+)", " ".join(scanned_files))) == {"1"}


def test_run_iterations_retains_only_last_two_results(spark):
    def generate_iterations():
        files, df = [], spark.range(1, numPartitions=1)
        for _ in range(4):
            df = materialize(df.selectExpr("id + 1 AS id")).df
            files.append(Path(urlparse(df.inputFiles()[0]).path))
            assert [file for file in files if file.exists()] == files[-2:]
            yield df

    assert_same_rows(run_iterations(spark, generate_iterations()).df, [(4,)])


def test_interrupted_journal_run_is_not_committed(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), {"all": Table(KEY_NUMBER_SCHEMA)})
    with pytest.raises(InterruptedError), journal.run("first") as run:
        run.write("all", create_df(spark, [("a", 1)], KEY_NUMBER_SCHEMA))
        raise InterruptedError
    assert "first" not in journal and journal.read("all").isEmpty()


def test_folder_listing_ignores_orphaned_staging_directory(spark, tmp_path):
    (tmp_path / "_draft-0123").mkdir()
    assert Folder(spark, str(tmp_path)).names() == []


def test_materialize_reports_size_and_writes_under_shared_root(spark):
    with short_lived_tables(spark):
        materialized = materialize(
            create_df(spark, [("x" * 1000, 1), (None, None)], KEY_NUMBER_SCHEMA)
        )
        file = Path(urlparse(materialized.df.inputFiles()[0]).path)
        assert (
            file.is_relative_to(urlparse(get_shared_root(spark)).path) and file.exists()
        )
        assert materialized.rows == 2 and 1000 < materialized.size < 1200
    assert not file.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
