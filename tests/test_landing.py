"""Tests for CSV ingestion into Parquet and database landing tables. Malformed lines are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from starload.operators.frames import create_local_df
from starload.session import setting
from starload.sources.csv_files import CRLF, write_lines
from starload.sources.database import embedded_database
from starload.sources.tables import VersionedTable
from starload.warehouse.landing import (
    Landing,
    audit_files,
    landing_table,
    load_database,
    get_rejected_lines,
)
from tests.builders import HEADER, file_mtimes, make_landing_df, make_sale, write_csv
from tests.comparison import to_multiset

SAMPLE_CSV_LINE = "BR01,DLR01,Alp-M1,100,1,DT00001,1,1,2020,North,Cole Cars,Alpha"
COLLATIONS = ["", "territory=en_US;collation=TERRITORY_BASED:PRIMARY"]
DATE_IDS = [
    *(f"DT{number:05d}" for number in range(40)),
    *("DT00030 ", "DT00030\t", "DT0003", " DT00035", "dt00001", "DT00035 "),
    *("O'x", "Ｚ", "😀", "", None),
]


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def set_aside(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "too_long"), partition_by="delivery_no")


def to_row_multiset(*sales):
    return to_multiset(tuple(row.values()) for row in sales)


def test_each_file_is_parsed_with_its_own_header(landing, tmp_path):
    delivery_dir = tmp_path / "in box" / "delivery_no=1"
    write_csv(delivery_dir / "with mark.csv", ["\ufeff" + HEADER, SAMPLE_CSV_LINE])
    reordered_lines = [
        ",".join(reversed(line.split(",")))
        for line in (HEADER.upper(), SAMPLE_CSV_LINE)
    ]
    write_csv(delivery_dir / "turned.csv", reordered_lines)
    write_csv(
        delivery_dir / "short.csv",
        [text.partition(",")[2] for text in (HEADER, SAMPLE_CSV_LINE)],
    )
    write_csv(delivery_dir / "empty.csv", [])
    landing.load(str(delivery_dir.parent))
    assert to_multiset(landing.read()) == to_row_multiset(make_sale(), make_sale())
    (rejected_row,) = landing.refused.read().collect()
    assert (
        rejected_row.source_file.endswith("short.csv")
        and rejected_row.reason == "missing_column"
    )


def test_rejected_lines_keep_line_numbers_across_file_splits(spark, landing, tmp_path):
    lines = [HEADER] + [SAMPLE_CSV_LINE] * 400
    malformed_lines = {
        5: SAMPLE_CSV_LINE + ",x",
        150: HEADER,
        151: SAMPLE_CSV_LINE.replace("North", '"North'),
        401: "TOTAL",
    }
    for line_no, line in (malformed_lines | {100: "", 300: "  "}).items():
        lines[line_no - 1] = line
    write_csv(tmp_path / "inbox" / "delivery_no=1" / "large.csv", lines)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        landing.load(str(tmp_path / "inbox"))
    assert to_multiset(landing.read()) == to_row_multiset(*[make_sale()] * 394)
    assert (
        dict(landing.refused.read().select("line_no", "line_text").collect())
        == malformed_lines
    )


def test_delivery_load_is_idempotent(landing, tmp_path):
    inbox = tmp_path / "inbox"
    write_csv(inbox / "delivery_no=1" / "a.csv", [HEADER, SAMPLE_CSV_LINE])
    assert landing.load(str(inbox)) == [1]
    mtimes_before = file_mtimes(tmp_path / "landing")
    assert landing.load(str(inbox)) == []
    assert file_mtimes(tmp_path / "landing") == mtimes_before
    write_csv(
        inbox / "delivery_no=02" / "a.csv", [HEADER, SAMPLE_CSV_LINE], line_end="\n"
    )
    assert landing.load(str(inbox)) == [2]
    assert to_multiset(landing.read()) == to_row_multiset(
        make_sale(), make_sale(delivery_no=2)
    )


def test_file_added_to_loaded_delivery_is_ingested_or_raises(landing, tmp_path):
    delivery_dir = tmp_path / "inbox" / "delivery_no=1"
    write_csv(delivery_dir / "a.csv", [HEADER, SAMPLE_CSV_LINE])
    landing.load(str(delivery_dir.parent))
    write_csv(delivery_dir / "b.csv", [HEADER, SAMPLE_CSV_LINE.replace("100", "7")])
    assert landing.load(str(delivery_dir.parent)) == [1]
    (delivery_dir / "a.csv").unlink()
    assert landing.load(str(delivery_dir.parent)) == []
    write_csv(delivery_dir / "c.csv", [HEADER, SAMPLE_CSV_LINE])
    with pytest.raises(ValueError, match="c.csv"):
        landing.load(str(delivery_dir.parent))
    assert to_multiset(landing.read()) == to_row_multiset(
        make_sale(), make_sale(revenue=7)
    )


def test_audit_and_quarantine_accept_byte_order_mark(spark):
    schema = "delivery_no int, file_id long, line_no long, line_text string"
    lines_df = create_local_df(
        spark, [(1, 1, 1, "\ufeff" + HEADER), (1, 1, 2, SAMPLE_CSV_LINE)], schema
    )
    assert (
        audit_files(lines_df).first().loadable
        and get_rejected_lines(lines_df).isEmpty()
    )


def test_crlf_separator_preserves_embedded_line_feeds(landing, tmp_path):
    inbox = tmp_path / "inbox"
    write_csv(
        inbox / "delivery_no=1" / "a.csv",
        [HEADER, SAMPLE_CSV_LINE.replace("North", "North\nHub")],
    )
    landing.load(str(inbox), CRLF)
    assert to_multiset(landing.read()) == to_row_multiset(
        make_sale(branch_name="North\nHub")
    )


def test_write_lines_splits_long_file_and_repeats_header(spark, tmp_path):
    rows = [
        (1, 10 + index, text) for index, text in enumerate(["head", "a", "", "c", "d"])
    ]
    lines_df = create_local_df(
        spark, reversed(rows), "file_id int, line_no long, line_text string"
    )
    write_lines(lines_df, ["file_id"], str(tmp_path / "out"), lines_per_file=3)
    parts = [
        path.read_bytes() for path in sorted((tmp_path / "out").rglob("part-*.txt"))
    ]
    assert parts == [b"head\r\na\r\n\r\n", b"head\r\nc\r\nd\r\n"]


def test_database_load_is_idempotent_and_never_truncates_text(spark, set_aside):
    valid_sales = [
        make_sale(branch_id="😀" * 200),
        make_sale(branch_name=None, dealer_name=""),
        make_sale(),
        make_sale(),
    ]
    oversized_sale = make_sale(model_id="m" * 200 + " ")
    later_sale = make_sale(delivery_no=2)
    with embedded_database(spark) as database:
        table = landing_table(database, "landing")
        load_database(
            table, make_landing_df(spark, *valid_sales, oversized_sale), set_aside
        )
        load_database(
            table,
            make_landing_df(spark, *valid_sales, oversized_sale, later_sale),
            set_aside,
        )
        assert to_multiset(table.read("date_id")) == to_row_multiset(
            *valid_sales, later_sale
        )
    assert to_multiset(set_aside.read()) == to_row_multiset(oversized_sale)


def test_repeated_task_commit_does_not_duplicate_rows(spark, set_aside, monkeypatch):
    original_write = DataFrameWriter.jdbc
    attempts = []

    def duplicate_first_write(*args):
        attempts.append(original_write(*args))
        if len(attempts) == 1:
            original_write(*args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    with embedded_database(spark) as database:
        table = landing_table(database, "landing")
        load_database(
            table, make_landing_df(spark, make_sale(), make_sale()), set_aside
        )
        assert to_multiset(table.read("date_id")) == to_row_multiset(
            make_sale(), make_sale()
        )
    assert len(attempts) == 2


@pytest.mark.parametrize("collation", COLLATIONS)
def test_extract_compares_by_code_point_for_any_collation_and_reader_count(
    spark, collation
):
    with embedded_database(spark, collation) as database:
        table = landing_table(database, "landing")
        table.create()
        table.append(
            make_landing_df(
                spark, *(make_sale(date_id=date_id) for date_id in DATE_IDS * 2)
            )
        )
        for num_readers, watermark in [
            (1, "DT00030"),
            (5, "DT00030"),
            (3, "DT00030 "),
            (3, ""),
            (2, "Ｚ"),
        ]:
            parallel_table = replace(
                table, database=replace(database, readers=num_readers)
            )
            extracted_df = parallel_table.read("date_id", above=watermark)
            expected = [
                (date_id,)
                for date_id in DATE_IDS * 2
                if date_id is not None and date_id > watermark
            ]
            assert to_multiset(extracted_df.select("date_id")) == to_multiset(expected)


@pytest.mark.parametrize("collation", COLLATIONS)
def test_extract_pushes_down_range_filter_and_partitions_read(
    spark, monkeypatch, collation
):
    fetched_dfs = []
    original_read = type(spark.read).jdbc

    def record_read(*args, **kwargs):
        fetched_dfs.append(original_read(*args, **kwargs))
        return fetched_dfs[-1]

    monkeypatch.setattr(type(spark.read), "jdbc", record_read)
    with embedded_database(spark, collation) as database:
        table = landing_table(replace(database, readers=4), "landing")
        table.create()
        table.append(
            make_landing_df(
                spark, *(make_sale(date_id=f"DT{n:05d}") for n in range(1000))
            )
        )
        extracted_df, high_watermark, row_count = table.extract(
            "date_id", above="DT00900"
        )
        table.append(make_landing_df(spark, make_sale(date_id="DT02000")))
        assert (extracted_df.count(), high_watermark, row_count) == (99, "DT00999", 99)
        assert fetched_dfs[-1].count() == 100
        assert fetched_dfs[-1].rdd.getNumPartitions() == 4
