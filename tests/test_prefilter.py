"""Tests that prefiltering rows before a shuffle does not change results."""

import pytest

from starload.operators import prefilter
from starload.sources.rewrites import merge_into
from starload.sources.tables import VersionedTable
from tests.builders import random_text_sql, measure_shuffle_bytes
from tests.comparison import to_multiset


@pytest.mark.parametrize("words", [1, 1000])
def test_anti_join_is_exact_even_with_saturated_filter(
    spark, without_broadcasts, monkeypatch, words
):
    monkeypatch.setattr(prefilter, "_MAX_WORDS", words)
    df = spark.range(600).selectExpr("nullif(id % 300, 0) AS key")
    excluded_df = spark.range(400).selectExpr("nullif(id % 200, 0) AS key")
    assert to_multiset(prefilter.anti_join(df, excluded_df, ["key"])) == {
        (key,): 2 for key in range(200, 300)
    }


def test_merge_does_not_shuffle_unmatched_target_rows(
    spark, without_broadcasts, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), partition_by="part")
    table.overwrite(
        spark.range(2000).selectExpr(
            "id", f"{random_text_sql(1024)} AS text", "id % 2 AS part"
        )
    )
    source_df = spark.range(1980, 2020).selectExpr(
        "id", "'new' AS text", "id % 2 AS part"
    )
    assert (
        measure_shuffle_bytes(spark, lambda: merge_into(table, source_df, ["id"]))
        < 2000 * 1024 / 4
    )
    merged_df = table.read().selectExpr("id", "text = 'new'")
    assert to_multiset(merged_df) == to_multiset(
        (row_id, row_id >= 1980) for row_id in range(2020)
    )
