"""Tests for dimension and fact tables: stable surrogate keys, reloads, restarts and maintenance."""

import pytest

from starload.analytics.fact_audits import audit_referential_integrity
from starload.model import BRANCH, DATE, DEALER, DIMENSIONS, FACT_SCHEMA
from starload.operators.dimensions import create_empty_dimension
from starload.operators.frames import create_local_df
from starload.scratch import unique_name
from starload.sources.datasets import DataFolder
from starload.sources.tables import VersionedTable
from starload.warehouse import upkeep
from starload.warehouse.facts import build_facts
from starload.warehouse.silver import add_derived_columns
from starload.warehouse.star import Star
from tests.builders import file_mtimes, make_sale, make_sales_df
from tests.comparison import to_multiset


@pytest.fixture
def silver_of(spark):
    return lambda *sales: add_derived_columns(make_sales_df(spark, *sales))


def test_dimension_load_preserves_surrogate_keys_and_applies_latest_name(
    star, silver_of, tmp_path
):
    star.load_dimension(
        BRANCH,
        silver_of(make_sale(), make_sale(branch_id="BR02"), make_sale(branch_id=None)),
    )
    updates_df = silver_of(
        make_sale(date_id="DT00009", branch_name="Hub"),
        make_sale(date_id="DT00008", branch_name="Zone"),
        make_sale(date_id="DT00009", branch_name=None),
        make_sale(branch_id="AA09", branch_name=None),
    )
    star.load_dimension(BRANCH, updates_df)
    expected = [("BR01", "Hub", 1), ("BR02", "North", 2), ("AA09", None, 3)]
    assert to_multiset(star.dimension(BRANCH)) == to_multiset(expected)
    mtimes_before = file_mtimes(tmp_path)
    star.load_dimension(BRANCH, updates_df)
    assert file_mtimes(tmp_path) == mtimes_before


def test_reload_preserves_duplicate_sales_and_null_keys(star, silver_of):
    silver_df = silver_of(make_sale(), make_sale(), make_sale(dealer_id=None))
    star.load(silver_df)
    star.load(silver_df)
    assert star.row_counts() == {
        "branch": 1,
        "dealer": 1,
        "model": 1,
        "date": 1,
        "fact": 3,
    }
    assert to_multiset(star.fact.read().select("dim_dealer_key")) == to_multiset(
        [(1,), (1,), (None,)]
    )


def test_merge_keeps_unmatched_facts_and_overwrite_drops_them(spark, star, silver_of):
    assert spark.catalog.currentDatabase() != star.schema
    star.load(silver_of(make_sale(), make_sale(date_id="DT00002")))
    corrected_df = silver_of(make_sale(date_id="DT00002", revenue=7))
    star.load(corrected_df)
    assert to_multiset(star.fact.read().select("revenue")) == to_multiset(
        [(100,), (7,)]
    )
    star.load(corrected_df, replace_fact=True)
    assert to_multiset(star.fact.read().select("revenue")) == to_multiset([(7,)])


def test_new_member_does_not_reuse_orphan_foreign_key(spark, star, silver_of):
    silver_df = silver_of(make_sale())
    orphan_df = create_local_df(spark, [(5, 1, 5.0, 1, 1, 1, 40)], FACT_SCHEMA)
    star.adopt(
        {
            dimension: create_empty_dimension(silver_df, dimension)
            for dimension in DIMENSIONS
        },
        orphan_df,
    )
    star.load(silver_df)
    assert to_multiset(star.fact.read()) == to_multiset(orphan_df) + to_multiset(
        [(100, 1, 100.0, 2, 2, 2, 41)]
    )


def test_load_resumes_after_publish_failure(spark, star, silver_of, monkeypatch):
    star.load(silver_of(make_sale()))
    new_members_sale = make_sale(
        branch_id="A", dealer_id="B", model_id="C-1", date_id="DT00002"
    )
    silver_df = silver_of(make_sale(), new_members_sale)
    original_publish = VersionedTable.publish

    def failing_publish(table, draft):
        if table.location.endswith("dim_model"):
            raise OSError("staged failure")
        original_publish(table, draft)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "publish", failing_publish)
        star.load(silver_df)
    assert star.row_counts() == {
        "branch": 2,
        "dealer": 2,
        "model": 1,
        "date": 2,
        "fact": 1,
    }

    restarted_star = Star(spark, star.location, unique_name("gold"))
    restarted_star.load(silver_df)
    assert all(
        to_multiset(restarted_star.dimension(d)) == to_multiset(star.dimension(d))
        for d in (BRANCH, DEALER)
    )
    natural_keys = [dimension.natural_key for dimension in DIMENSIONS]
    assert to_multiset(
        restarted_star.described_facts().select(natural_keys)
    ) == to_multiset(silver_df.select(natural_keys))


def test_refresh_dates_rewrites_only_affected_partitions(star, silver_of):
    existing_sales = [
        make_sale(date_id=date_id) for date_id in ("DT00001", "DT00300", "DT00301")
    ]
    new_sales = [make_sale(date_id="DT00300", revenue=7), make_sale(date_id=None)]
    star.load(silver_of(*existing_sales))
    first_partition = star.fact.table.partitions()["0"]
    silver_df = silver_of(*existing_sales, *new_sales)
    for _ in range(2):
        star.fact.refresh_dates(silver_df, silver_of(*new_sales), star.dimensions())
        assert to_multiset(star.fact.read()) == to_multiset(
            build_facts(silver_df, star.dimensions())
        )
    assert star.fact.table.partitions()["0"] == first_partition


def test_repair_restores_referential_integrity_and_is_idempotent(spark, star, odd_dir):
    dataset = DataFolder(spark, odd_dir)
    star.adopt(dataset.dimensions(), dataset.facts())
    repaired_rows = to_multiset(upkeep.repair_duplicates(star).drop("changed_keys"))
    assert to_multiset(star.fact.read()) == repaired_rows
    audit_df = audit_referential_integrity(star.fact.read(), star.dimensions())
    assert audit_df.filter("dangling_facts + null_id_rows + repeated_ids > 0").isEmpty()
    tables = [*star.tables(), star.table("key_repairs")]
    versions = [table.version() for table in tables]
    assert upkeep.repair_duplicates(star).filter("changed_keys > 0").isEmpty()
    assert [table.version() for table in tables] == versions


def test_added_dimension_columns_are_preserved_by_later_loads(star, silver_of):
    star.load_dimension(DATE, silver_of(make_sale()))
    upkeep.add_calendar(star, silver_of(make_sale()))
    star.load_dimension(DATE, silver_of(make_sale(date_id="DT00002")))
    years_df = star.dimension(DATE).select("date_id", "dim_date_key", "calendar_year")
    assert to_multiset(years_df) == to_multiset(
        [("DT00001", 1, 2020), ("DT00002", 2, None)]
    )


def test_wide_table_category_read_prunes_other_partitions(star, silver_of, tmp_path):
    model_by_category = {"A": "A-1", "a": "a-1", "A ": "A -1", "": "-1", None: None}
    star.load(
        silver_of(*(make_sale(model_id=model) for model in model_by_category.values()))
    )
    wide_table = upkeep.WideSales(star)
    wide_table.publish(star.fact.read(), star.dimensions())
    (corrupt_file,) = tmp_path.rglob("category_folder=a_*/*.parquet")
    corrupt_file.write_bytes(b"made unreadable for the test")
    for category in model_by_category.keys() - {"a"}:
        assert to_multiset(wide_table.read_category(category).select("model_id")) == {
            (model_by_category[category],): 1
        }
