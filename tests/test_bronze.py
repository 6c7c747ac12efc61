"""Tests for bronze ingestion: watermarks, restarts, idempotency, corrections and compaction."""

import pytest
from pyspark.sql.functions import col

from starload.model import SALE_COLUMNS
from starload.plans.bronze import bronze_compaction
from starload.sources.datasets import DataFolder
from starload.sources.tables import VersionedTable
from starload.warehouse.bronze import Batch, Bronze, CorrectedBronze
from starload.warehouse.layout import (
    DateBlocks,
    cluster_by_token,
    filter_to_incoming_dates,
)
from tests.builders import (
    with_failing_column,
    file_mtimes,
    make_landing_df,
    generate_sales,
    random_text_sql,
    get_physical_plan,
    make_sale,
    make_sales_df,
    measure_shuffle_bytes,
    corrupt_parquet_pages,
)
from tests.comparison import assert_matches_sql, to_multiset


@pytest.fixture
def bronze(spark, tmp_path):
    return Bronze(spark, str(tmp_path))


def make_landing_for_tokens(spark, *date_ids):
    return make_landing_df(spark, *(make_sale(date_id=date_id) for date_id in date_ids))


def get_sorted_date_ids(bronze):
    return sorted((row.date_id for row in bronze.read().collect()), key=str)


def test_load_appends_above_watermark_without_rewriting_files(spark, bronze, tmp_path):
    assert bronze.load(
        make_landing_for_tokens(spark, "DT00002", "DT00000", None)
    ) == Batch("DT00000", "DT00002", 1)
    first_load_mtimes = file_mtimes(tmp_path)
    landing_df = make_landing_for_tokens(
        spark, "DT00002", "DT00001", "DT00003", "DT00003"
    )
    assert bronze.load(landing_df) == Batch("DT00002", "DT00003", 2)
    second_load_mtimes = file_mtimes(tmp_path)
    assert first_load_mtimes.items() <= second_load_mtimes.items()
    assert bronze.load(landing_df) == Batch("DT00003", "DT00003", 0)
    assert file_mtimes(tmp_path) == second_load_mtimes
    assert get_sorted_date_ids(bronze) == ["DT00002", "DT00003", "DT00003"]


def test_failed_write_does_not_advance_watermark(spark, bronze):
    with pytest.raises(Exception, match="staged failure"):
        bronze.load(
            with_failing_column(make_landing_for_tokens(spark, "DT00001"), "revenue")
        )
    assert bronze.mark.read() == "DT00000" and get_sorted_date_ids(bronze) == []


def test_restart_before_watermark_commit_loads_rows_exactly_once(
    spark, bronze, tmp_path
):
    bronze.load(make_landing_for_tokens(spark, "DT00001"))
    bronze.copy_above_mark(make_landing_for_tokens(spark, "DT00001", "DT00003"))
    restarted = Bronze(spark, str(tmp_path))
    restarted.load(
        make_landing_for_tokens(spark, "DT00001", "DT00003", "DT00002", "DT00004")
    )
    assert get_sorted_date_ids(restarted) == [
        "DT00001",
        "DT00002",
        "DT00003",
        "DT00004",
    ]
    assert restarted.mark.read() == "DT00004"


def test_load_pushes_down_both_watermark_bounds(spark, bronze, small_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        VersionedTable,
        "overwrite_partition",
        lambda _, __, df: plans.append(get_physical_plan(df)),
    )
    bronze.copy_above_mark(DataFolder(spark, small_dir).landing())
    assert "GreaterThan(date_id,DT00000), LessThanOrEqual(date_id," in plans[0]


def test_insert_new_only_is_idempotent(spark, bronze):
    bronze.adopt(make_sales_df(spark, make_sale(), make_sale()))
    landing_df = make_landing_for_tokens(spark, "DT00001", None, None, "DT00002")
    bronze.insert_new_only(landing_df)
    version = bronze.table.version()
    bronze.insert_new_only(landing_df)
    assert bronze.table.version() == version
    assert get_sorted_date_ids(bronze) == ["DT00001", "DT00001", "DT00002", None]


def test_insert_new_only_scans_only_incoming_date_ids(spark, bronze, tmp_path):
    bronze.adopt(
        make_landing_for_tokens(spark, "DT00005", "DT00006").drop("delivery_no")
    )
    corrupt_parquet_pages(tmp_path)
    bronze.insert_new_only(
        make_landing_for_tokens(spark, "DT00001", "DT00009", "dt1", None)
    )
    assert bronze.read().filter("batch <> 'adopted'").count() == 4
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        bronze.insert_new_only(make_landing_for_tokens(spark, "DT00005"))


def test_filter_to_incoming_dates_handles_non_contiguous_date_ids(spark):
    date_ids = [
        *(f"DT{number:05d}" for number in range(200)),
        "DT1",
        "DT00003 ",
        "",
        None,
    ]
    incoming_ids = [*date_ids[:200:3], "DT1", None]
    filtered_df = filter_to_incoming_dates(
        make_landing_for_tokens(spark, *incoming_ids),
        cluster_by_token(make_landing_for_tokens(spark, *date_ids)),
    )
    assert to_multiset(filtered_df.select("date_id")) == to_multiset(zip(incoming_ids))


def test_late_row_recovery_is_idempotent_and_preserves_watermark(spark, bronze):
    bronze.load(make_landing_for_tokens(spark, "DT00002"))
    landing_df = make_landing_for_tokens(
        spark, "DT00002", "DT00002", "DT00001", None, "DT00003"
    )
    assert bronze.recover_late_rows(landing_df).count() == 3
    assert bronze.recover_late_rows(landing_df).isEmpty()
    assert get_sorted_date_ids(bronze) == ["DT00001", "DT00002", "DT00002", None]
    assert bronze.mark.read() == "DT00002"


def test_corrections_are_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    data = DataFolder(spark, odd_dir)
    single_batch, incremental = (
        CorrectedBronze(spark, str(tmp_path / name)) for name in "ab"
    )
    for bronze in (single_batch, incremental):
        bronze.adopt(data.table("stored_bronze"))
    single_batch.apply(data.landing())
    for delivery_no in (2, 1, 7, 4, 7, 1):
        incremental.apply(data.landing().filter(col("delivery_no") == delivery_no))
    assert to_multiset(incremental.read()) == to_multiset(single_batch.read())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_compaction_writes_one_file_per_year_for_small_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected_sql = """
        SELECT sale_year, count(*) AS sale_rows, sum(revenue)::BIGINT AS total_revenue,
               sum(units_sold)::BIGINT AS total_units, min(date_id) AS min_date_id,
               max(date_id) AS max_date_id, 1::BIGINT AS data_files
        FROM landing GROUP BY sale_year
    """
    assert_matches_sql(bronze_compaction(spark, data_dir), expected_sql, data_dir)


def test_compaction_respects_target_file_size_and_allows_later_loads(
    spark, bronze, small_dir
):
    landing_df = DataFolder(spark, small_dir).landing()
    bronze.load(landing_df.filter("delivery_no < 5"))
    rows_before = to_multiset(bronze.read().select(*SALE_COLUMNS))
    bronze.compact(target_file_bytes=2000)
    assert to_multiset(bronze.read().select(*SALE_COLUMNS)) == rows_before
    assert len(bronze.read().inputFiles()) > 2 * len(bronze.table.partitions())
    added_count = bronze.load(landing_df).rows
    assert added_count and bronze.read().count() == rows_before.total() + added_count


def test_compaction_is_not_published_on_row_loss(spark, bronze, monkeypatch):
    bronze.load(make_landing_for_tokens(spark, "DT00001", "DT00001"))
    original_stage = VersionedTable.stage
    monkeypatch.setattr(
        VersionedTable, "stage", lambda table, df: original_stage(table, df.distinct())
    )
    with pytest.raises(RuntimeError, match="not published"):
        bronze.compact()
    assert get_sorted_date_ids(bronze) == ["DT00001", "DT00001"]


def test_compaction_raises_after_interrupted_load(spark, bronze):
    bronze.copy_above_mark(make_landing_for_tokens(spark, "DT00001"))
    with pytest.raises(RuntimeError, match="run it again first"):
        bronze.compact()


def test_corrections_shuffle_only_potentially_superseded_rows(
    spark, without_broadcasts, tmp_path
):
    existing_df = generate_sales(
        spark, 2000, dealer_id="nullif(id, 1990)", dealer_name=random_text_sql(1024)
    )
    incoming_df = generate_sales(
        spark,
        2000,
        dealer_id="nullif(id + 1980, 1990)",
        dealer_name=random_text_sql(1024),
    )
    bronze = CorrectedBronze(spark, str(tmp_path))
    assert (
        measure_shuffle_bytes(spark, lambda: bronze.adopt(existing_df))
        < 2000 * 1024 / 4
    )
    assert (
        measure_shuffle_bytes(spark, lambda: bronze.apply(incoming_df))
        < 2000 * 1024 / 4
    )
    assert to_multiset(bronze.read().select("delivery_no")) == {
        (None,): 1980,
        (1,): 2000,
    }


def test_file_count_is_bounded_for_input_not_sorted_by_date(spark, tmp_path):
    sales_df = generate_sales(
        spark, 4000, revenue="id", date_id="format_string('DT%05d', id % 20)"
    )
    bronze = CorrectedBronze(spark, str(tmp_path), DateBlocks(1))
    bronze.adopt(sales_df.repartition(16, "revenue"))
    assert bronze.read().count() == 4000 and len(bronze.read().inputFiles()) <= 20 * 8
