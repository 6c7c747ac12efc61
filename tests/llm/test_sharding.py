"""Tests that shards are balanced by byte size and numbered contiguously."""

import zlib
from collections import defaultdict
from itertools import accumulate

import pytest

from starload.llm import queries
from starload.llm.sharding import shard_documents
from starload.session import setting
from tests.builders import get_physical_plan
from tests.comparison import to_multiset
from tests.llm.builders import (
    make_docs_df,
    edge_case_documents,
    random_text,
    with_placeholder_columns,
)


def size(row) -> int:
    return len((row.text or "").encode()) + 1


def assert_well_sharded(rows, num_shards: int, tolerance_bytes: float) -> None:
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in rows_by_shard
    )
    offsets = list(accumulate(sum(map(size, shard)) for shard in rows_by_shard))
    assert all(
        abs(offset - offsets[-1] * n / num_shards) <= tolerance_bytes
        for n, offset in enumerate(offsets, 1)
    )


def test_shard_boundaries_meet_tolerance_and_colocate_duplicate_texts(spark):
    docs = [(n, random_text(n % 2800, 5 + n % 2800 % 40)) for n in range(3000)]
    rows = shard_documents(make_docs_df(spark, docs), 3, tolerance=0.0001).collect()
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(docs)
    assert_well_sharded(rows, 3, max(map(size, rows)))
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_hot_key_is_split_across_shards(spark):
    docs = [(n, random_text(n if n % 2 else "hot", 20)) for n in range(1500)]
    rows = shard_documents(make_docs_df(spark, docs), 8).collect()
    assert_well_sharded(rows, 8, max(map(size, rows)))


def test_sharding_depends_on_seed_but_not_partition_count(spark):
    docs_df = make_docs_df(spark, [(n, random_text(n, 10)) for n in range(300)])
    baseline = to_multiset(shard_documents(docs_df, 2))
    with setting(spark, "spark.sql.shuffle.partitions", 3):
        assert to_multiset(shard_documents(docs_df.repartition(2), 2)) == baseline
    assert to_multiset(shard_documents(docs_df, 2, seed=1)) != baseline


def test_preserves_edge_case_rows_and_colliding_columns(spark):
    docs_df = with_placeholder_columns(
        make_docs_df(spark, edge_case_documents()), "key size range shard slot"
    )
    rows = shard_documents(docs_df, 4).collect()
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        edge_case_documents()
    )
    assert {(row.key, row.size, row.range) for row in rows} == {("mine",) * 3}
    assert_well_sharded(rows, 4, max(map(size, rows)))


def test_empty_corpus_and_invalid_shard_count(spark):
    assert shard_documents(make_docs_df(spark, []), 4).collect() == []
    with pytest.raises(ValueError):
        shard_documents(make_docs_df(spark, []), 0)


def test_job_reports_sizes_and_checksums_with_one_shuffle(spark, small_dir):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")["doc_id", "text"].collect()
    )
    result_df = queries.balanced_shards(spark, small_dir)
    assert get_physical_plan(result_df).count(") Exchange") == 1
    assert {row.doc_id: (row.size, row.text_crc32) for row in result_df.collect()} == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
