"""Test alternative warehouse flows on small synthetic inputs with hand-computed results."""

import pytest

from starload.model import BRANCH, DEALER, DIMENSIONS, FACT_SCHEMA
from starload.operators.dimensions import create_empty_dimension
from starload.operators.frames import create_local_df
from starload.scratch import unique_name
from starload.warehouse.facts import FactTable
from starload.warehouse.refresh import Warehouse
from starload.warehouse.silver import add_derived_columns
from starload.warehouse.star import Star
from tests.builders import (
    HEADER,
    file_mtimes,
    make_landing_df,
    make_sale,
    make_sales_df,
    corrupt_parquet_pages,
    write_csv,
)
from tests.comparison import to_multiset


@pytest.fixture
def opened(spark, tmp_path):
    def open_warehouse(**options) -> Warehouse:
        schemas = unique_name("silver"), unique_name("gold")
        return Warehouse(spark, str(tmp_path / "warehouse"), *schemas, **options)

    return open_warehouse


def collect_facts(warehouse, *columns):
    return to_multiset(warehouse.star.described_facts().select(*columns))


def dying(*_):
    raise OSError("staged failure")


def test_compaction_and_null_date_recovery_preserve_existing_fact_partitions(
    spark, warehouse, tmp_path
):
    dated_sales = [make_sale(), make_sale(date_id="DT00300", branch_name="Hub")]
    warehouse.refresh_from(make_landing_df(spark, *dated_sales))
    partitions_before = warehouse.star.fact.table.partitions()
    warehouse.bronze.compact()
    warehouse.refresh_from(make_landing_df(spark, *dated_sales))
    warehouse.compact()
    assert (
        warehouse.silver.partitions().keys()
        == warehouse.bronze.table.partitions().keys()
    )

    corrupt_parquet_pages(tmp_path / "warehouse" / "silver")
    warehouse.recover_from(
        make_landing_df(
            spark, *dated_sales, make_sale(date_id=None, branch_name="Zone")
        )
    )
    assert partitions_before.items() < warehouse.star.fact.table.partitions().items()
    assert collect_facts(warehouse, "branch_name") == {("Hub",): 3}


def test_compacting_unpropagated_batch_loses_no_rows(spark, warehouse):
    warehouse.refresh_from(make_landing_df(spark, make_sale()))
    warehouse.bronze.load(make_landing_df(spark, make_sale(date_id="DT00002")))
    warehouse.bronze.compact()
    warehouse.propagate()
    assert (warehouse.silver.read().count(), warehouse.star.fact.read().count()) == (
        2,
        2,
    )


def test_unseen_intake_with_cleaning_loads_each_valid_sale_once_regardless_of_date_id(
    opened, tmp_path
):
    line = "BR01,DLR01,Alp-M1,100,1,DT00001,1,1,2020,North,Cole Cars,Alpha"
    deliveries = [
        [line, line, line.replace("DT00001", "dt00001"), line.replace("100", "-1")],
        [line, line.replace("DT00001", " DT00001"), line.replace("DT00001", "DT00002")],
    ]
    warehouse = opened(intake="unseen", clean=True)
    inbox = tmp_path / "inbox"
    for delivery_no, lines in enumerate(deliveries):
        write_csv(inbox / f"delivery_no={delivery_no}" / "sales.csv", [HEADER, *lines])
        audit = warehouse.refresh(str(inbox))
    assert (audit.bronze_rows, audit.silver_rows) == (5, 3)
    assert collect_facts(warehouse, "date_id") == to_multiset(
        zip(["DT00001", "DT00002", "dt00001"])
    )
    assert to_multiset(warehouse.quarantine.read().select("reasons")) == {
        ("bad_revenue",): 1
    }
    mtimes_before = file_mtimes(tmp_path)
    assert (
        warehouse.refresh(str(inbox)) == audit
        and file_mtimes(tmp_path) == mtimes_before
    )
    with pytest.raises(ValueError, match="is loaded with intake='unseen'"):
        opened().refresh(str(inbox))


def test_corrections_propagate_to_star_schema_and_survive_replay(
    spark, opened, monkeypatch
):
    initial_df = make_landing_df(
        spark, *[make_sale(dealer_name="Typo")] * 2, make_sale(date_id=None)
    )
    correction_df = make_landing_df(
        spark, make_sale(revenue=7, dealer_name="Cole", delivery_no=2)
    )
    warehouse = opened(intake="corrections")
    warehouse.refresh_from(initial_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FactTable, "merge", dying)
        warehouse.refresh_from(correction_df)
    warehouse.refresh_from(initial_df)
    assert to_multiset(warehouse.silver.read().select("revenue")) == to_multiset(
        [(7,), (100,)]
    )
    assert collect_facts(warehouse, "dealer_name", "revenue") == to_multiset(
        [("Cole", 7), ("Cole", 100)]
    )


def test_full_rebuild_purges_stale_facts_and_preserves_surrogate_keys(spark, warehouse):
    bronze_df = make_sales_df(spark, make_sale(), make_sale())
    dimensions = {
        dimension: create_empty_dimension(add_derived_columns(bronze_df), dimension)
        for dimension in DIMENSIONS
    }
    dimensions[BRANCH] = create_local_df(
        spark, [("BR01", "Old", 40)], dimensions[BRANCH].schema
    )
    stale_facts_df = create_local_df(spark, [(5, 1, 5.0, 40, 9, 9, 9)], FACT_SCHEMA)
    warehouse.adopt(bronze_df, None, dimensions, stale_facts_df)
    warehouse.propagate(full=True)
    facts = collect_facts(warehouse, "dim_branch_key", "branch_name", "revenue")
    assert facts == {(40, "North", 100): 2}


@pytest.mark.parametrize("clean", [False, True])
def test_withdraw_rolls_back_rows_attributes_and_dimension_members(
    spark, opened, tmp_path, monkeypatch, clean
):
    bad_sale = make_sale(
        date_id="DT00009", branch_name="Wrong", dealer_id="DLR00", delivery_no=2
    )
    landing_df = make_landing_df(
        spark,
        make_sale(delivery_no=2),
        bad_sale,
        make_sale(delivery_no=3),
        make_sale(revenue=5),
    )
    warehouse = opened(intake="deliveries", clean=clean)
    warehouse.refresh_from(landing_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Star, "_upsert", dying)
        warehouse.withdraw(2)
    warehouse.withdraw(2)
    mtimes_before = file_mtimes(tmp_path)
    warehouse.withdraw(2)
    assert file_mtimes(tmp_path) == mtimes_before

    assert collect_facts(warehouse, "branch_name", "revenue") == to_multiset(
        [("North", 100), ("North", 5)]
    )
    assert to_multiset(warehouse.star.dimension(DEALER)) == to_multiset(
        [("DLR01", "Cole Cars", 2)]
    )
    warehouse.bronze.append_deliveries(landing_df)
    assert (warehouse.bronze.read().count(), warehouse.silver.read().count()) == (2, 2)


def test_correction_merges_only_affected_sales_into_fact_table(
    spark, opened, monkeypatch
):
    warehouse = opened(intake="corrections")
    warehouse.refresh_from(
        make_landing_df(
            spark, make_sale(), make_sale(model_id="Alp-M2", dealer_name="Zed")
        )
    )
    merge_inputs, original_merge = [], FactTable.merge
    monkeypatch.setattr(
        FactTable,
        "merge",
        lambda *args: merge_inputs.append(args[1]) or original_merge(*args),
    )
    warehouse.refresh_from(make_landing_df(spark, make_sale(revenue=7, delivery_no=2)))
    assert [to_multiset(sales_df.select("revenue")) for sales_df in merge_inputs] == [
        {(7,): 1}
    ]
    assert collect_facts(warehouse, "dealer_name", "revenue") == to_multiset(
        [("Zed", 7), ("Zed", 100)]
    )
