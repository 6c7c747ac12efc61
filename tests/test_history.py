"""Tests for the star schema with an SCD Type 2 dealer dimension."""

import pytest

from starload.plans.refreshes import POINT_IN_TIME_FACTS_SQL, fact_point_in_time_load
from starload.scratch import unique_name
from starload.sources.watermark import CompletionMarkers
from starload.warehouse.history import VERSION_KEY, Scd2Star
from tests.builders import (
    file_mtimes,
    generate_sales,
    random_text_sql,
    make_sale,
    make_sales_df,
    measure_shuffle_bytes,
)
from tests.comparison import assert_matches_sql, to_multiset


def test_late_arriving_row_splits_version_and_rekeys_facts(
    spark, tmp_path, monkeypatch
):
    def make_dealer_names_df(*dated_names):
        return make_sales_df(
            spark,
            *(
                make_sale(date_id=date_id, dealer_name=name)
                for date_id, name in dated_names
            )
        )

    def inject_failure(*_):
        raise OSError("staged failure")

    star = Scd2Star(spark, str(tmp_path), unique_name("gold"))
    star.load(
        1,
        make_dealer_names_df(
            ("DT00001", None), ("DT00002", "A"), ("DT00400", None), ("DT00900", "A")
        ),
    )
    first_partition = star.fact.partitions()["0"]
    late_df = make_dealer_names_df(("DT00300", "B"), (None, "C"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Scd2Star, "_publish_facts", inject_failure)
        star.load(2, late_df)
    star.load(2, late_df)
    mtimes_before = file_mtimes(tmp_path)
    star.load(2, late_df)
    assert (
        file_mtimes(tmp_path) == mtimes_before
        and star.fact.partitions()["0"] == first_partition
    )
    assert to_multiset(
        star.read().select("date_id", VERSION_KEY, "dealer_name", "valid_to")
    ) == to_multiset(
        [
            (None, None, None, None),
            ("DT00001", None, None, None),
            ("DT00002", 1, "A", "DT00300"),
            ("DT00300", 3, "B", "DT00900"),
            ("DT00400", 3, "B", "DT00900"),
            ("DT00900", 2, "A", None),
        ]
    )


def test_incremental_load_matches_full_load_except_for_surrogate_keys(spark, odd_dir):
    facts_df = fact_point_in_time_load(spark, odd_dir)
    assert_matches_sql(facts_df.drop(VERSION_KEY), POINT_IN_TIME_FACTS_SQL, odd_dir)
    versions = set(
        facts_df.select(VERSION_KEY, "dealer_id", "valid_from").dropna().collect()
    )
    assert (
        len(versions)
        == len({row[0] for row in versions})
        == len({row[1:] for row in versions})
    )


def test_load_does_not_shuffle_dealer_names_for_every_historical_date(spark, tmp_path):
    num_dealers, num_dates = 200, 100
    sales_df = generate_sales(
        spark, num_dealers, dealer_id="id", dealer_name=random_text_sql(1024)
    )
    dates_df = spark.range(1, num_dates + 1).selectExpr(
        "format_string('DT%05d', id) AS date_id"
    )
    star = Scd2Star(spark, str(tmp_path), unique_name("gold"))
    star.load(1, sales_df.drop("date_id").crossJoin(dates_df))
    incoming_df = sales_df.replace("DT00001", "DT00200")
    assert (
        measure_shuffle_bytes(spark, lambda: star.load(2, incoming_df))
        < num_dealers * num_dates * 1024 / 10
    )
    assert to_multiset(star.read().select("valid_from")) == {
        ("DT00001",): num_dealers * (num_dates + 1)
    }


def test_retry_after_fact_write_does_not_duplicate_facts(spark, tmp_path, monkeypatch):
    def inject_failure(*_):
        raise OSError("staged failure")

    star = Scd2Star(spark, str(tmp_path), unique_name("gold"))
    sales_df = make_sales_df(spark, make_sale(), make_sale(), make_sale(dealer_id=None))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CompletionMarkers, "record", inject_failure)
        star.load(1, sales_df)
    star.load(1, sales_df)
    assert to_multiset(star.read().select(VERSION_KEY)) == {(1,): 2, (None,): 1}


def test_dealers_missing_from_delivery_keep_their_versions(spark, tmp_path):
    star = Scd2Star(spark, str(tmp_path), unique_name("gold"))
    star.load(1, make_sales_df(spark, make_sale()))
    star.load(2, make_sales_df(spark, make_sale(dealer_id="DLR02")))
    assert to_multiset(star.read().select("dealer_id", VERSION_KEY)) == to_multiset(
        [("DLR01", 1), ("DLR02", 2)]
    )
