"""Tests for versioned tables, catalog registration, the high-water mark and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from starload.operators.frames import create_local_df
from starload.scratch import materialise, get_scratch_root, unique_name
from starload.sources.csv_files import csv_table
from starload.sources.files import FileSystem
from starload.sources.rewrites import merge_into
from starload.sources.tables import VersionedTable
from starload.sources.watermark import HighWaterMark
from starload.warehouse.star import Star
from tests.builders import with_failing_column
from tests.comparison import to_multiset


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, "value string, part int")


def test_table_can_be_overwritten_by_query_on_itself(star, rows):
    table = star.table("notes")
    table.overwrite(rows(("a", 1)))
    previous_df = table.read()
    table.overwrite(previous_df.union(rows(("b", 2))))
    assert (
        to_multiset(table.read())
        == to_multiset(star.spark.table(table.name))
        == to_multiset([("a", 1), ("b", 2)])
    )
    assert to_multiset(previous_df) == to_multiset([("a", 1)])


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_failed_merge_leaves_previous_version_readable(star, rows, partition_by):
    table = star.table("notes", partition_by)
    merge_into(table, rows(("a", 1)), ["part"])
    with pytest.raises(Exception, match="staged failure"):
        merge_into(table, with_failing_column(rows(("b", 1)), "value"), ["part"])
    assert (
        to_multiset(table.read())
        == to_multiset(star.spark.table(table.name))
        == to_multiset([("a", 1)])
    )
    merge_into(table, rows(("b", 1)), ["part"])
    assert (
        to_multiset(table.read())
        == to_multiset(star.spark.table(table.name))
        == to_multiset([("b", 1)])
    )


def test_partitioned_table_catalog_update_is_atomic(spark, star, rows, monkeypatch):
    table = star.table("notes", "part")
    original_sql = type(spark).sql

    def write_and_count_statements(
        value: str, num_partitions: int = 3, fail_at: int | None = None
    ) -> int:
        statements = []

        def sql_spy(session, statement):
            if len(statements) == fail_at:
                raise OSError("staged failure")
            statements.append(statement)
            return original_sql(session, statement)

        with monkeypatch.context() as patch:
            patch.setattr(type(spark), "sql", sql_spy)
            table.overwrite_partitions(
                rows(*((value, part) for part in range(num_partitions)))
            )
        return len(statements)

    *_, statement_count = (write_and_count_statements("old") for _ in range(3))
    for step in range(statement_count):
        rows_before = to_multiset(spark.table(table.name))
        with pytest.raises(OSError):
            write_and_count_statements(f"new {step}", fail_at=step)
        assert to_multiset(spark.table(table.name)) in (
            rows_before,
            to_multiset(table.read()),
        )
        table.register()
        assert to_multiset(spark.table(table.name)) == to_multiset(table.read())
    assert write_and_count_statements("wide", num_partitions=20) == statement_count


def test_write_does_not_relist_earlier_versions(star, rows, monkeypatch):
    table = star.table("notes", "part")
    for part in range(3):
        table.overwrite_partitions(rows(("a", part)))
    patterns, original_glob = [], FileSystem.glob
    monkeypatch.setattr(
        FileSystem, "glob", lambda fs, p: patterns.append(p) or original_glob(fs, p)
    )
    table.overwrite_partition(3, rows(("a", 3)).drop("part"))
    assert {pattern.partition("=")[2] for pattern in patterns} == {"*", "000000004/*"}


def test_staged_rows_are_not_visible_before_commit(star, rows):
    table = star.table("notes")
    staged_version = table.stage(rows(("a", 1)))
    assert not table.exists() and not star.spark.catalog.tableExists(table.name)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert to_multiset(table.read_draft(staged_version)) == to_multiset([("a", 1)])


def test_supports_partition_and_full_table_overwrites(star, rows):
    table = star.table("notes", "part")
    table.overwrite(rows(("a", 1), ("b", -2)))
    unchanged_partition = table.partitions()["1"]
    table.overwrite_partitions(rows(("c", -2), ("d", 3)))
    table.overwrite_partition(3, rows().drop("part"))
    assert table.partitions()["1"] == unchanged_partition
    assert (
        to_multiset(table.read())
        == to_multiset(star.spark.table(table.name))
        == to_multiset([("a", 1), ("c", -2)])
    )
    table.overwrite(rows(("e", 3)))
    assert (
        to_multiset(table.read())
        == to_multiset(star.spark.table(table.name))
        == to_multiset([("e", 3)])
    )


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_table_is_recovered_from_storage_without_catalog_entry(
    spark, star, rows, partition_by
):
    star.table("notes", partition_by).overwrite(rows(("a", 1)))
    star.table("notes", partition_by).stage(rows(("half-written", 1)))
    reopened = Star(spark, star.location, unique_name("gold")).table(
        "notes", partition_by
    )
    reopened.register()
    assert to_multiset(spark.table(reopened.name)) == to_multiset([("a", 1)])


def test_unused_folders_lists_only_superseded_and_abandoned_data(star, rows):
    table = star.table("notes", "part")
    table.overwrite(rows(("a", 1)))
    table.overwrite(rows(("b", 1), ("c", 2)))
    table.stage(rows(("abandoned", 2)))
    table.overwrite_partitions(rows(("d", 2)))
    table.stage(rows(("still being written", 1)))
    unused = [
        path.partition("table_version=")[2].lstrip("0")
        for path in table.unused_folders()
    ]
    assert unused == ["1", "2/part=2", "3"]


def test_read_rejects_mismatched_partition_column(star, rows):
    star.table("notes", "part").overwrite(rows(("a", 1)))
    with pytest.raises(ValueError, match="not partitioned by"):
        star.table("notes", "other").read()


def test_csv_table_round_trips_special_characters(spark, tmp_path):
    chars = ["", " ", '"', ",", "\\", "\r", "\n", "\t", "#", "\0", "é", "\ufeff"]
    strings = sorted({a + b + c for a in chars for b in chars for c in chars} - {""})
    input_rows = [*zip(strings, reversed(strings)), (None, None), ("first", "second")]
    table = csv_table(spark, str(tmp_path / "export"))
    table.overwrite(create_local_df(spark, input_rows, "first string, second string"))
    assert to_multiset(table.read()) == to_multiset(input_rows)


def test_high_water_mark_starts_at_seed_and_never_decreases(spark, tmp_path):
    watermark = HighWaterMark(
        VersionedTable(spark, str(tmp_path / "mark")), seed="DT00000"
    )
    assert watermark.read() == "DT00000" and watermark.table.exists()
    watermark.advance("DT00005")
    watermark.advance("DT00003")
    assert watermark.read() == "DT00005"


@pytest.mark.parametrize(
    ("stored", "expected"),
    [([], "DT00000"), ([None], "DT00000"), ([""], ""), (["B", None, "a"], "a")],
)
def test_high_water_mark_is_max_stored_value(spark, tmp_path, stored, expected):
    table = VersionedTable(spark, str(tmp_path / "mark"))
    table.overwrite(
        create_local_df(spark, [(value,) for value in stored], "last_load string")
    )
    assert HighWaterMark(table, seed="DT00000").read() == expected


def test_scratch_tables_are_written_under_scratch_root(spark):
    scratch_root = Path(get_scratch_root(spark).removeprefix("file:"))
    files = materialise(spark.range(3)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file:")).is_relative_to(scratch_root) for file in files
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
