"""Tests for joins, row numbering, medians, deduplication and merges against plain Python results."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from starload.operators.dimensions import Dimension, describe_keys, resolve_keys
from starload.operators.duplicates import find_missing_copies, find_new_rows
from starload.operators.frames import create_local_df
from starload.operators.joins import HotKeys, lookup_join
from starload.operators.merge import get_latest_rows, upsert
from starload.operators.ordering import number_rows, running_totals, top_per_group
from starload.operators.statistics import exact_median, majority_vote
from starload.session import setting
from tests.builders import random_text_sql, get_physical_plan, measure_shuffle_bytes
from tests.comparison import to_multiset


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles are partitioned like large ones."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, without_broadcasts, how, null_safe):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(600, numPartitions=12).selectExpr("id", key_expr)
    lookup_df = spark.range(300).selectExpr("nullif(id, 0) AS key", "-id AS value")
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if null_safe else df.key == lookup_df.key
    )
    expected_df = df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    assert to_multiset(
        lookup_join(df, lookup_df, ["key"], how, null_safe=null_safe)
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_spreads_duplicate_hot_key_rows_across_partitions(
    spark, without_broadcasts, many_tasks, hot_key
):
    df = spark.range(12_000, numPartitions=40).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(12_000).selectExpr("id AS key", "-id AS value")
    with setting(spark, "spark.sql.shuffle.partitions", "32"):
        assert largest_task_share(lookup_join(df, lookup_df, ["key"])) < 0.15


def test_lookup_rejects_mismatched_key_types_even_on_small_tables(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            spark.range(3), spark.range(3).selectExpr("CAST(id AS INT) AS id"), ["id"]
        )


def test_lookup_writes_no_files_and_broadcasts_small_table_at_runtime(spark):
    df = spark.range(2_000_000).selectExpr("id % 10 AS key", "id")
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"]).agg(F.sum("count"))
    assert joined_df.collect() == [(2_000_000 * 200_000,)]
    assert (
        "BroadcastHashJoin" in get_physical_plan(joined_df)
        and not joined_df.inputFiles()
    )


def test_chained_lookups_detect_hot_keys_in_one_scan(
    spark, without_broadcasts, monkeypatch
):
    df = spark.range(99).selectExpr("id % 2 AS a", "id % 3 AS b")
    lookup_df = spark.range(3)
    scans, original_collect = [], type(df).collect
    monkeypatch.setattr(
        type(df), "collect", lambda self: scans.append(1) or original_collect(self)
    )
    hot_keys = HotKeys(df, ["a"], ["b"])
    for key in "ab":
        df = lookup_join(df, lookup_df.toDF(key), [key], "inner", key_source=hot_keys)
    assert len(scans) == 1 and df.count() == 99


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_and_ordered_for_any_partitioning(
    spark, many_tasks, partitions
):
    df = spark.range(2000, numPartitions=partitions).selectExpr(
        "concat('BR', id) AS member"
    )
    members = sorted(f"BR{number}" for number in range(2000))
    expected = [(member, key) for key, member in enumerate(members, start=2**40)]
    numbered_df = number_rows(df, ["member"], "key", start=2**40)
    assert to_multiset(numbered_df) == to_multiset(expected)
    assert largest_task_share(numbered_df) < 0.25


def test_running_totals_accumulate_across_partitions(spark, many_tasks):
    df = spark.range(1000).selectExpr("id", "id * 7 % 13 - 3 AS value")
    values = [i * 7 % 13 - 3 for i in reversed(range(1000))]
    totals_df, grand_totals = running_totals(df, [desc("id")], {"total": col("value")})
    assert to_multiset(totals_df) == to_multiset(
        zip(reversed(range(1000)), values, accumulate(values))
    )
    assert grand_totals == {"total": sum(values)}
    assert "SinglePartition" not in get_physical_plan(totals_df)


def test_top_per_group_applies_group_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS half"), ["half"], ["id"], 2
    )
    assert to_multiset(top_df) == to_multiset(
        [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)]
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_exact_median_of_tiny_tied_and_large_groups(spark, many_tasks):
    rng = random.Random(3)
    groups = {
        size: [rng.random() for _ in range(size)] for size in (1, 2, 3, 4, 2001, 30_000)
    }
    groups[None] = [1.0] * 3000 + [2.0] * 3000
    groups[0] = [float(rng.randrange(5)) for _ in range(5001)]
    rows = [(group, value) for group, values in groups.items() for value in values]
    rng.shuffle(rows)
    medians_df = exact_median(
        create_local_df(spark, rows, "g int, v double"), ["g"], "v", "median"
    )
    assert dict(medians_df.collect()) == {
        g: statistics.median(values) for g, values in groups.items()
    }


def test_majority_vote_breaks_ties_by_smallest_value_and_ignores_nulls(spark):
    groups = {"a": [2, 1, None, None], "b": [5, 5, 4], "c": [None]}
    votes = [(group, vote) for group in groups for vote in groups[group]]
    modes_df = majority_vote(
        create_local_df(spark, votes, "g string, v int"), ["g"], "v"
    )
    assert to_multiset(modes_df) == to_multiset([("a", 1, 1, 2), ("b", 5, 2, 2)])


def test_find_new_rows_is_null_safe(spark):
    incoming_df = create_local_df(spark, [(None,), ("",), ("",), ("a",)], "text string")
    existing_df = create_local_df(spark, [(None,), ("a",), ("b",)], "text string")
    assert to_multiset(find_new_rows(incoming_df, existing_df)) == to_multiset([("",)])


def test_find_missing_copies_spreads_duplicates_across_partitions(spark):
    incoming_df = spark.range(150_003).selectExpr("IF(id < 3, id, NULL) AS value")
    existing_df = create_local_df(
        spark, [(None,)] * 5 + [(1,), (1,), (9,)], "value long"
    )
    missing_df = find_missing_copies(incoming_df, existing_df)
    assert to_multiset(missing_df) == {(None,): 149_995, (0,): 1, (2,): 1}
    assert largest_task_share(missing_df) < 0.5


def test_upsert_replaces_all_rows_for_matching_key(spark):
    schema = "key int, value string"
    target_df = create_local_df(
        spark, [(1, "a"), (1, "b"), (None, "c"), (2, "d"), (2, "d")], schema
    )
    source_df = create_local_df(
        spark, [(1, "x"), (None, "y"), (3, "z"), (3, "z")], schema
    )
    assert to_multiset(upsert(target_df, source_df, ["key"])) == to_multiset(
        source_df
    ) + to_multiset([(2, "d"), (2, "d")])
    with pytest.raises(ValueError, match="repeats a key"):
        upsert(target_df, source_df, ["key"], require_unique=True)


def test_get_latest_rows_keeps_all_rows_with_max_version(spark):
    rng = random.Random(5)
    keys = [None, *range(40)]
    rows = [(rng.choice(keys), rng.randrange(3), rng.randrange(2)) for _ in range(120)]
    max_versions = defaultdict(int)
    for key, version, _ in rows:
        max_versions[key] = max(max_versions[key], version)
    versioned_df = create_local_df(spark, rows, "key int, version int, value int")
    latest_df = get_latest_rows(versioned_df, ["key"], "version")
    assert to_multiset(latest_df) == to_multiset(
        row for row in rows if row[1] == max_versions[row[0]]
    )


def create_two_dimensions(spark):
    return {
        Dimension(name, f"{name}_id", f"{name}_key"): spark.range(40).selectExpr(
            f"id AS {name}_id", f"id AS {name}_key"
        )
        for name in "ab"
    }


@pytest.mark.parametrize("join, given", [(resolve_keys, "id"), (describe_keys, "key")])
def test_two_large_dimensions_share_one_shuffle(spark, without_broadcasts, join, given):
    a_key_expr = "IF(id % 2 = 0, 7, nullif(id % 47, 0))"
    b_key_expr = "IF(id % 3 = 0, NULL, id % 43)"
    df = spark.range(2000).selectExpr(a_key_expr, b_key_expr, random_text_sql(1024))
    df, joined_rows = df.toDF(f"a_{given}", f"b_{given}", "text"), Counter()
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: joined_rows.update(to_multiset(join(df, create_two_dimensions(spark)))),
    )
    assert shuffle_bytes < 1.5 * 2000 * 1024
    assert joined_rows == to_multiset(
        (*row, *(key if key in range(40) else None for key in row[:2]))
        for row in df.collect()
    )


def test_hot_dimension_key_pair_is_spread_across_partitions(
    spark, without_broadcasts, many_tasks
):
    key_exprs = (f"IF(id % 2 = 0, 7, id) AS {name}_key" for name in "ab")
    facts_df = spark.range(12_000, numPartitions=40).selectExpr(*key_exprs)
    assert (
        largest_task_share(describe_keys(facts_df, create_two_dimensions(spark))) < 0.25
    )
