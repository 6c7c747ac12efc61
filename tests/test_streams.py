"""Tests for streaming jobs: late-arriving data, restarts, and micro-batch replay."""

from datetime import date

import pytest

from starload.model import DEALER, SALE_SCHEMA
from starload.operators.frames import create_local_df
from starload.scratch import unique_name
from starload.session import setting
from starload.streaming import loads, reports, runner
from starload.warehouse.bronze import Bronze
from starload.warehouse.layout import BATCH
from starload.warehouse.silver import add_derived_columns
from starload.warehouse.star import Star
from starload.warehouse.summaries import DealerSessions
from tests.builders import HEADER, make_sale, make_sales_df, write_csv
from tests.comparison import to_multiset


@pytest.fixture(autouse=True)
def every_batch_twice(monkeypatch):
    """Fail each query after its first batch is processed but not committed, then restart it."""

    def run_with_restart(stream_df, checkpoint, batch_handler, *output_mode):
        def process_then_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise OSError("staged failure")

        with pytest.raises(Exception, match="staged failure"):
            runner.run_available(stream_df, checkpoint, process_then_fail, *output_mode)
        runner.run_available(stream_df, checkpoint, batch_handler, *output_mode)

    for module in (loads, reports):
        monkeypatch.setattr(module, "run_available", run_with_restart)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends sales batches to the inbox and runs a job after each."""

    def run(job, targets, *batches):
        for sales in batches:
            make_sales_df(spark, *sales).write.mode("append").parquet(
                str(tmp_path / "inbox")
            )
            stream_df = runner.read_parquet_stream(
                spark, str(tmp_path / "inbox"), SALE_SCHEMA
            )
            job(stream_df, *targets, str(tmp_path / "checkpoint"))

    return run


def on(day, **changes):
    return make_sale(
        sale_year=day.year, sale_month=day.month, sale_day=day.day, **changes
    )


def test_each_file_is_ingested_once(spark, star, tmp_path, monkeypatch):
    bronze = star.table("bronze", BATCH)
    rejected = star.table("refused", BATCH)
    ingest_args = (
        spark,
        str(tmp_path / "inbox"),
        bronze,
        rejected,
        str(tmp_path / "checkpoint"),
    )
    for filename in ("a.csv", "b.csv"):
        write_csv(
            tmp_path / "inbox" / filename, [HEADER, "BR01,,,5,1,,,,,,,", "too,short"]
        )
        loads.ingest_files(*ingest_args)
    monkeypatch.undo()
    loads.ingest_files(*ingest_args)
    assert to_multiset(bronze.read().select("revenue", "date_id")) == {(5, None): 2}
    assert to_multiset(rejected.read().select("line_no", "reason")) == {
        (3, "malformed"): 2
    }


def test_validation_replay_does_not_duplicate_silver_or_quarantine_rows(star, feed):
    silver = star.table("silver", BATCH)
    quarantine = star.table("quarantine", BATCH)
    feed(
        loads.validate_sales,
        [silver, quarantine],
        [make_sale(), make_sale(revenue=-1)],
        [make_sale()],
    )
    assert to_multiset(silver.read().select("rev_per_unit")) == {(100.0,): 2}
    assert to_multiset(quarantine.read().select("reasons")) == {("bad_revenue",): 1}


def test_deduplicates_sales_within_and_across_batches(spark, feed, tmp_path):
    bronze = Bronze(spark, str(tmp_path / "bronze"))
    undated_sale = make_sale(date_id=None)
    feed(
        loads.admit_new_sales,
        [bronze],
        [undated_sale, undated_sale],
        [make_sale(), undated_sale],
    )
    assert to_multiset(bronze.read().select("date_id")) == to_multiset(
        [(None,), ("DT00001",)]
    )


def test_late_rows_do_not_overwrite_newer_dealer_names(spark, star, feed):
    existing_dealers = [("D1", "Stored", 4), ("D2", "Stored", 9), ("D3", "Stored", 2)]
    schema = "dealer_id string, dealer_name string, dim_dealer_key long"
    star.adopt({DEALER: create_local_df(spark, existing_dealers, schema)})
    name_updates = [
        [("D1", "DT00005", "New"), ("D2", None, "Better"), ("D4", "DT00001", "First")],
        [("D1", "DT00004", "Old"), ("D2", None, "Another"), ("D4", "DT00002", None)],
    ]
    batches = [
        [make_sale(dealer_id=i, date_id=t, dealer_name=n) for i, t, n in b]
        for b in name_updates
    ]
    feed(loads.upsert_dealers, [star], *batches)
    assert to_multiset(star.dimension(DEALER).select(*DEALER.columns)) == to_multiset(
        [("D1", "New", 4), ("D2", "Better", 9), ("D3", "Stored", 2), ("D4", None, 10)]
    )


def test_star_replay_does_not_duplicate_dimension_or_fact_rows(spark, star, feed):
    feed(
        loads.load_star,
        [star],
        [make_sale(), make_sale()],
        [make_sale(), make_sale(dealer_id="A")],
    )
    reopened = Star(spark, star.location, unique_name("gold"))
    assert to_multiset(reopened.dimension(DEALER).drop("dealer_name")) == to_multiset(
        [("DLR01", 1), ("A", 2)]
    )
    assert to_multiset(reopened.fact.read().select("dim_dealer_key")) == {
        (1,): 3,
        (2,): 1,
    }

    reopened.load(add_derived_columns(make_sales_df(spark, make_sale(revenue=7))))
    reopened.fact.append(0, reopened.fact.read())
    assert to_multiset(
        reopened.fact.read().select("dim_dealer_key", "revenue")
    ) == to_multiset([(1, 7), (2, 100)])


def test_warehouse_load_is_idempotent_and_keeps_latest_branch_name(warehouse, tmp_path):
    files = {
        "new.csv": ["BR01,D1,A-1,5,1,DT00009,,,,Hub,,", "too,short"],
        "late.csv": [
            "BR01,D1,A-1,6,1,DT00002,,,,North,,",
            "BR01,D1,A-1,5,1,DT00009,,,,Hub,,",
        ],
    }
    for filename, lines in files.items():
        write_csv(tmp_path / "inbox" / filename, [HEADER, *lines])
        loads.load_warehouse(warehouse, str(tmp_path / "inbox"))
    assert (warehouse.bronze.read().count(), warehouse.silver.read().count()) == (3, 3)
    facts_df = warehouse.star.described_facts().select("branch_name", "revenue")
    assert to_multiset(facts_df) == {("Hub", 5): 2, ("Hub", 6): 1}


def test_late_sale_updates_yearly_aggregate(star, feed):
    report = star.table("report")
    batches = [make_sale(), make_sale(sale_year=2025, units_sold=None)], [
        make_sale(units_sold=4)
    ]
    feed(reports.units_by_year_branch, [report], *batches)
    assert to_multiset(report.read()) == to_multiset(
        [(2020, "North", 2, 5), (2025, "North", 1, None)]
    )


def test_windows_start_on_mondays_in_any_time_zone(spark, star, feed):
    report = star.table("report")
    with setting(spark, "spark.sql.session.timeZone", "America/Los_Angeles"):
        monday_sale = on(date(2024, 4, 1))
        sunday_sale = on(date(2024, 3, 31))
        feed(reports.rolling_category_sales, [report], [monday_sale], [sunday_sale])
    shared_window_counts = {date(2024, 3, day): 2 for day in (11, 18, 25)}
    expected_counts = {date(2024, 3, 4): 1, date(2024, 4, 1): 1} | shared_window_counts
    assert (
        dict(report.read().select("window_start", "sale_rows").collect())
        == expected_counts
    )


def test_late_sale_merges_two_sessions(spark, feed, tmp_path):
    report = DealerSessions(spark, str(tmp_path / "spells"))
    start_date = date(2021, 4, 1)
    late_date = date(2021, 5, 1)
    end_date = date(2021, 5, 31)
    isolated_date = date(2021, 7, 1)
    feed(
        reports.dealer_activity_spells,
        [report],
        map(on, (start_date, end_date, isolated_date)),
        [on(late_date)],
    )
    expected = [
        ("DLR01", start_date, end_date, 3, 3),
        ("DLR01", isolated_date, isolated_date, 1, 1),
    ]
    assert to_multiset(report.read()) == to_multiset(expected)
