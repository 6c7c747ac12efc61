"""Tests for building and validating the silver layer."""

from starload.sources.tables import VersionedTable
from starload.warehouse import silver
from starload.warehouse.bronze import Bronze
from starload.warehouse.quality import validate
from tests.builders import (
    generate_sales,
    random_text_sql,
    make_sale,
    make_sales_df,
    measure_shuffle_bytes,
)
from tests.comparison import to_multiset


def test_rebuild_overwrites_silver(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "silver"))
    bronze_df = make_sales_df(
        spark, make_sale(), make_sale(), make_sale(units_sold=0, model_id="GAMM9")
    )
    assert [silver.build(bronze_df, table), silver.build(bronze_df, table)] == [3, 3]
    derived_df = table.read().select("units_sold", "model_category", "rev_per_unit")
    assert to_multiset(derived_df) == to_multiset(
        [(1, "Alp", 100.0), (1, "Alp", 100.0), (0, "GAMM9", None)]
    )


def test_rejected_sale_lists_all_failed_rules_in_order(spark):
    multi_error_sale = make_sale(
        dealer_id=" ", branch_id="b" * 201, units_sold=0, revenue=-1, sale_month=13
    )
    boundary_sale = make_sale(branch_id=f" {'b' * 200} ", revenue=0, branch_name=None)
    invalid_date_sale = make_sale(sale_day=31, sale_month=2)
    valid_df, rejected_df = validate(
        make_sales_df(spark, multi_error_sale, boundary_sale, invalid_date_sale)
    )
    assert [row.branch_id for row in valid_df.collect()] == ["b" * 200]
    assert [row.reasons for row in rejected_df.collect()] == [
        "missing_id,too_long,bad_units,bad_revenue,bad_date",
        "bad_date",
    ]


def test_clean_silver_row_counts_reconcile(spark, tmp_path):
    table, quarantine = (VersionedTable(spark, str(tmp_path / name)) for name in "ab")
    invalid_sale = make_sale(revenue=None)
    bronze_df = make_sales_df(
        spark,
        make_sale(),
        make_sale(branch_name=" North "),
        make_sale(revenue=5),
        invalid_sale,
        invalid_sale,
    )
    row_counts = silver.build_clean(bronze_df, table, quarantine)
    assert row_counts == silver.RowCounts(kept=2, duplicates=1, rejected=2)
    assert (table.read().count(), quarantine.read().count()) == (2, 2)


def test_deduplication_shuffles_only_candidate_duplicates(
    spark, without_broadcasts, tmp_path
):
    landing_df = generate_sales(
        spark, 2000, revenue="id", dealer_name=random_text_sql(1024)
    )
    duplicates_df = landing_df.filter("revenue < 10")
    landing_df = landing_df.union(duplicates_df).union(
        duplicates_df.replace("BR01", " BR01")
    )
    bronze = Bronze(spark, str(tmp_path))
    table = VersionedTable(spark, str(tmp_path / "silver"))

    def build_silver():
        table.overwrite(silver.deduplicate_and_validate(bronze.read(), None)[0])

    assert (
        measure_shuffle_bytes(spark, lambda: bronze.insert_new_only(landing_df))
        < 2000 * 1024 / 4
    )
    assert measure_shuffle_bytes(spark, build_silver) < 2000 * 1024 / 4
    assert bronze.read().count() == 2010
    assert to_multiset(table.read().select("revenue")) == to_multiset(zip(range(2000)))
