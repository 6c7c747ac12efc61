"""Test sketches, persisted aggregates and the price index against exact computations."""

import numpy as np
import pandas as pd
import pytest

from starload.analytics import prices
from starload.plans import audits, reports
from starload.warehouse.summaries import (
    ActiveMemberSketches,
    DealerSessions,
    YearlyTotals,
)
from tests.builders import file_mtimes, make_sale, make_sales_df, corrupt_parquet_pages
from tests.comparison import to_multiset, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_active_member_estimates_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT sale_year, string_split(model_id, '-')[1] AS category, grouping(sale_year) = 1,
               count(*), count(DISTINCT branch_id), count(DISTINCT dealer_id)
        FROM landing GROUP BY GROUPING SETS ((sale_year, category), (category))
    """
    exact = {row[:4]: row[4:] for row in run_exact_query(sql, data_dir)}
    result_df = reports.approx_active_members(spark, data_dir)
    estimated = {row[:4]: row[4:] for row in result_df.collect()}
    assert estimated.keys() == exact.keys()
    for group, counts in exact.items():
        assert estimated[group] == pytest.approx(counts, rel=0.05)


def test_high_cardinality_sketches_stay_small_and_do_not_double_count(spark, tmp_path):
    landing_df = spark.range(300_000).selectExpr(
        "CAST(id % 3 AS INT) AS delivery_no",
        "2020 AS sale_year",
        "'A-1' AS model_id",
        "CAST(id % 100000 AS STRING) AS branch_id",
        "CAST(NULL AS STRING) AS dealer_id",
    )
    active_members = ActiveMemberSketches(spark, str(tmp_path))
    active_members.summarise(landing_df)
    active_members.summarise(landing_df.where("delivery_no = 2"))
    total = active_members.estimate().where("all_years").first()
    assert (total.sale_rows, total.dealers) == (300_000, 0)
    assert total.branches == pytest.approx(100_000, rel=0.03)
    assert active_members.sketches.read().where("length(branches) > 17000").isEmpty()


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT sale_year, string_split(model_id, '-')[1], list(revenue / units_sold)
        FROM landing WHERE revenue > 0 AND units_sold > 0 GROUP BY ALL
    """
    groups = {row[:2]: np.array(row[2]) for row in run_exact_query(sql, data_dir)}
    estimated = reports.approx_unit_price_quantiles(spark, data_dir).collect()
    assert {row[:3] for row in estimated} == {
        (*key, len(group)) for key, group in groups.items()
    }
    for row in estimated:
        group = groups[row[:2]]
        for quantile, price in zip((0.1, 0.5, 0.9, 0.99), row[3:], strict=True):
            assert price in group
            assert (
                (group < price).mean() - 0.005
                <= quantile
                <= (group <= price).mean() + 0.005
            )


def test_frequent_keys_include_all_heavy_hitters_and_exclude_rare_keys(spark, data_dir):
    landing_pdf = pd.read_parquet(f"{data_dir}/landing.parquet")
    frequencies = {
        (dimension, member_id): row_count / len(landing_pdf)
        for dimension in ("branch", "dealer", "model", "date")
        for member_id, row_count in landing_pdf[f"{dimension}_id"]
        .value_counts()
        .items()
    }
    estimated = {
        row[:2]: row[2]
        for row in audits.approx_frequent_keys(spark, data_dir).collect()
    }
    assert {
        key for key, frequency in frequencies.items() if frequency >= 0.01
    } <= estimated.keys()
    for key, row_count in estimated.items():
        assert frequencies[key] >= 0.005
        assert row_count / len(landing_pdf) == pytest.approx(
            frequencies[key], abs=0.005
        )


def test_price_index_matches_least_squares_solution(spark, small_dir):
    sales_pdf = pd.read_parquet(f"{small_dir}/landing.parquet").dropna(
        subset=["model_id", "sale_year"]
    )
    sales_pdf = sales_pdf.query(
        "revenue > 0 and units_sold > 0 and 1 <= sale_month <= 12"
    )
    month_dummies = pd.get_dummies(sales_pdf.sale_year * 100 + sales_pdf.sale_month)
    base_month = month_dummies.sum().idxmax()
    non_base_dummies = month_dummies.drop(columns=base_month)
    design_matrix = np.hstack(
        [non_base_dummies, pd.get_dummies(sales_pdf.model_id)]
    ).astype(float)
    effects = np.linalg.lstsq(
        design_matrix, np.log(sales_pdf.revenue / sales_pdf.units_sold)
    )[0]
    expected = {base_month: 100} | dict(
        zip(non_base_dummies.columns, 100 * np.exp(effects))
    )

    index = reports.monthly_price_index(spark, small_dir).collect()
    assert {
        y * 100 + m: count for y, m, count, _ in index
    } == month_dummies.sum().to_dict()
    assert {y * 100 + m: value for y, m, _, value in index} == pytest.approx(
        expected, rel=1e-9
    )


def test_price_index_chains_shared_models_and_is_null_for_disconnected_months(spark):
    observations = [
        ("A", 1, 100),
        ("A", 2, 110),
        ("B", 2, 500),
        *[("B", 3, 1000)] * 2,
        ("C", 4, 7),
    ]
    sales_df = make_sales_df(
        spark,
        *(make_sale(model_id=i, sale_month=m, revenue=r) for i, m, r in observations),
    )
    index = [
        row.price_index
        for row in sorted(prices.compute_monthly_price_index(sales_df).collect())
    ]
    assert index == pytest.approx([100 / 1.1, 100, 200, None])


def test_price_index_scales_to_thousands_of_months(spark):
    def make_monthly_sale(model_id, month_index, revenue):
        year, month = divmod(month_index, 12)
        return make_sale(
            model_id=model_id, sale_year=year, sale_month=month + 1, revenue=revenue
        )

    rising_price_sales = [
        make_monthly_sale("AB"[n % 2], n, (1000 + n) * (1 + n % 2)) for n in range(5100)
    ]
    sales_df = make_sales_df(
        spark,
        *rising_price_sales,
        make_monthly_sale("B", 0, 2000),
        make_monthly_sale("unlinked", 6000, 1),
    )
    index = [
        row.price_index
        for row in sorted(prices.compute_monthly_price_index(sales_df).collect())
    ]
    assert index == pytest.approx([*(100 + n / 10 for n in range(5100)), None])


def test_yearly_totals_handle_out_of_order_deliveries(spark, tmp_path):
    totals = YearlyTotals(spark, str(tmp_path))
    totals.apply(2, make_sales_df(spark, make_sale(revenue=7)))
    totals.apply(
        1, make_sales_df(spark, make_sale(), make_sale(date_id="DT00002", revenue=20))
    )
    assert to_multiset(totals.read()) == to_multiset([(2020, "North", 2, 2, 27)])
    corrupt_parquet_pages(tmp_path / "ledger")
    totals.apply(3, make_sales_df(spark, make_sale(date_id="DT00003", revenue=300)))
    assert to_multiset(totals.read()) == to_multiset([(2020, "North", 3, 3, 327)])


def test_dealer_sessions_rewrite_only_changed_year_partitions(spark, tmp_path):
    sessions = DealerSessions(spark, str(tmp_path))
    year_end_sale = make_sale(sale_year=2020, sale_month=12, sale_day=31)
    sessions.apply(0, make_sales_df(spark, make_sale(sale_year=2018), year_end_sale))
    partition_before = sessions.table.partitions()["2018"]
    sessions.apply(1, make_sales_df(spark, make_sale(sale_year=2021)))
    assert sessions.table.partitions()["2018"] == partition_before
    years_df = sessions.read().selectExpr(
        "year(first_date)", "year(last_date)", "sale_rows"
    )
    assert to_multiset(years_df) == to_multiset([(2018, 2018, 1), (2020, 2021, 2)])


def test_yearly_totals_drop_empty_groups_and_ignore_replayed_delivery(spark, tmp_path):
    totals = YearlyTotals(spark, str(tmp_path))
    totals.apply(
        1,
        make_sales_df(
            spark, make_sale(), make_sale(), make_sale(date_id=None, branch_name="East")
        ),
    )
    correction_df = make_sales_df(spark, make_sale(branch_name="South", revenue=None))
    totals.apply(2, correction_df)
    mtimes_before = file_mtimes(tmp_path)
    totals.apply(2, correction_df)
    assert file_mtimes(tmp_path) == mtimes_before
    assert to_multiset(totals.read()) == to_multiset(
        [(2020, "East", 1, 1, 100), (2020, "South", 1, 1, 0)]
    )
