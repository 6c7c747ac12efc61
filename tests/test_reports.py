"""Tests for reports and audits on small synthetic sales datasets with hand-computed results."""

from pathlib import Path

import pytest

from starload.analytics import (
    drift,
    fact_audits,
    landing_audits,
    member_audits,
    reports,
)
from starload.analytics.star_reports import star_report
from starload.model import BRANCH, FACT_SCHEMA
from starload.operators.frames import create_local_df
from starload.operators.history import build_scd2_versions
from starload.plans.directory import discover_jobs
from starload.scratch import get_scratch_root
from tests.builders import make_landing_df, make_sale, make_sales_df
from tests.comparison import to_multiset


@pytest.fixture
def yearly(spark):
    sales = [
        (2020, "A", 2),
        (2020, "A", 2),
        (2020, "B", 4),
        (2020, "C", 1),
        (2021, "A", 6),
    ]
    rows = (
        make_sale(sale_year=y, branch_name=n, units_sold=u)
        for y, n, u in [*sales, (2022, "B", 1)]
    )
    return make_sales_df(spark, *rows)


@pytest.fixture
def branches(spark):
    rows = [("BR01", "North", 8), ("BR01", "North", 3), ("BR02", "South", 5)]
    schema = "branch_id string, branch_name string, dim_branch_key long"
    return {BRANCH: create_local_df(spark, rows, schema)}


def create_facts_df(spark, *facts):
    rows = [
        (revenue, units, None, branch_key, 1, 1, 1)
        for branch_key, revenue, units in facts
    ]
    return create_local_df(spark, rows, FACT_SCHEMA)


def test_top_branches_break_ties_by_name(yearly):
    assert to_multiset(reports.top_branches(yearly, k=2)) == to_multiset(
        [(2020, 1, "A", 4), (2020, 2, "B", 4), (2021, 1, "A", 6), (2022, 1, "B", 1)]
    )


def test_branch_trend_is_null_when_prior_year_is_missing(yearly):
    assert to_multiset(
        reports.branch_trend(yearly).filter("sale_year > 2020")
    ) == to_multiset([("A", 2021, 6, 4, 2, 0.5), ("B", 2022, 1, None, None, None)])


def test_star_report_groups_by_name_and_keeps_orphan_facts(spark, branches):
    facts_df = create_facts_df(
        spark, (3, 100, 1), (8, 200, 3), (99, 7, 0), (None, 1, 0)
    )
    assert to_multiset(star_report(facts_df, branches, ["branch_name"])) == to_multiset(
        [("North", 2, 300, 4, 75.0), (None, 2, 8, 0, None)]
    )


def test_cube_distinguishes_null_year_from_all_years_total(spark):
    cube_df = reports.sales_cube(
        make_sales_df(
            spark, make_sale(), make_sale(sale_year=None), make_sale(dealer_id="D2")
        )
    )
    by_year_df = cube_df.filter("all_categories AND all_branches")
    assert to_multiset(
        by_year_df.select("sale_year", "all_years", "total_revenue", "dealers")
    ) == to_multiset(
        [(2020, False, 200, 2), (None, False, 100, 1), (None, True, 300, 2)]
    )


def test_merge_preview_counts_each_change_type(spark):
    target_df = create_facts_df(spark, (1, 10, 1), (2, 10, 1), (3, 10, 1), (4, 10, 1))
    source_df = create_facts_df(
        spark, (1, 10, 1), (2, 11, 1), (3, 10, 1), (3, 10, 1), (5, 10, 1)
    )
    assert fact_audits.fact_merge_preview(
        target_df, source_df
    ).first().asDict() == dict(
        dim_date_key=1, inserted=1, changed=2, unchanged=1, kept=1, ambiguous=1
    )


@pytest.mark.parametrize("name", ["fact_merge_preview", "star_report"])
def test_report_on_large_dimensions_writes_no_scratch_files(
    spark, without_broadcasts, odd_dir, name
):
    scratch_dir = Path(get_scratch_root(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.iterdir())
    assert discover_jobs()[name](spark, odd_dir).collect()
    assert set(scratch_dir.iterdir()) <= paths_before


def test_name_changes_are_logged_and_tracked_as_scd2_versions(spark):
    name_history = [
        (1, "DT00001", "A"),
        (1, "DT00002", "A"),
        (2, "DT00005", "B"),
        (3, "DT00003", "C"),
    ]
    sales = (
        make_sale(delivery_no=delivery_no, date_id=date_id, dealer_name=name)
        for delivery_no, date_id, name in name_history
    )
    landing_df = make_landing_df(spark, *sales)
    changes_df = member_audits.find_name_changes(landing_df).filter(
        "dimension = 'dealer'"
    )
    assert to_multiset(changes_df.drop("dimension", "member_id")) == to_multiset(
        [(1, "inserted", None, "A"), (2, "updated", "A", "B")]
    )
    assert to_multiset(
        build_scd2_versions(landing_df, "dealer_id", "dealer_name", "date_id").drop(
            "dealer_id"
        )
    ) == to_multiset(
        [
            (1, "A", "DT00001", "DT00003", False),
            (2, "C", "DT00003", "DT00005", False),
            (3, "B", "DT00005", None, True),
        ]
    )


def test_key_lookup_returns_smallest_key_or_flags_new_member(spark, branches):
    sales_df = make_sales_df(
        spark, make_sale(), make_sale(branch_id="BR07"), make_sale(branch_id=None)
    )
    assert to_multiset(
        member_audits.lookup_member_keys(sales_df, branches)
    ) == to_multiset(
        [("branch", "BR01", "North", 3, False), ("branch", "BR07", "North", None, True)]
    )


def test_malformed_token_audit_reports_watermark_impact(spark):
    date_ids = ["DT00001", None, "2020-01-01", "DT7", "dt00001", "dt00001"]
    landing_df = make_landing_df(
        spark, *(make_sale(date_id=date_id) for date_id in date_ids)
    )
    assert to_multiset(
        landing_audits.find_malformed_tokens(landing_df, "DT00005")
    ) == to_multiset(
        [
            ("2020-01-01", 1, 1, "skipped"),
            ("DT7", 1, 1, "loaded"),
            ("dt00001", 2, 1, "blocks_mark"),
        ]
    )


def test_drift_compares_delivery_with_all_prior_deliveries(spark):
    baseline_sales = [make_sale(revenue=revenue) for revenue in (100, 200, 300, 400)]
    new_sales = [
        make_sale(revenue=350, model_id=None),
        make_sale(revenue=500, model_id=None, branch_id="BR02"),
    ]
    landing_df = make_landing_df(
        spark, *baseline_sales, *(row | {"delivery_no": 5} for row in new_sales)
    )
    assert to_multiset(drift.compute_delivery_drift(landing_df)) == to_multiset(
        [
            (5, "branch_id", 2, 4, 0.5),
            (5, "dealer_id", 2, 4, 0.0),
            (5, "model_id", 0, 4, None),
            (5, "units_sold", 2, 4, 0.0),
            (5, "rev_per_unit", 2, 4, 0.75),
        ]
    )
