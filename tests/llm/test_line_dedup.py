"""Tests for line-level deduplication, including correctness under Bloom filter false positives."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, concat, lit, unhex, xxhash64

from starload.llm import queries
from starload.llm.bloom import split_by_keys, find_candidate_duplicates
from starload.llm.expected import DEDUPLICATED_LINES_SQL
from starload.llm.line_dedup import drop_repeated_lines
from tests.comparison import assert_matches_sql, to_multiset
from tests.llm.builders import (
    make_docs_df,
    edge_case_documents,
    random_text,
    with_placeholder_columns,
)

FOOTER = "All rights reserved by the Example Company, Inc."


def brute_force_dedup(docs, select_doc_id):
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        k: select_doc_id(ids)
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 40 and len(ids) >= 5
    }
    for doc_id, text in docs:
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_keeps_repeated_footer_only_in_first_document(spark):
    docs = [
        (1, f"{FOOTER}\none\n{FOOTER}"),
        (2, f"two\n  {FOOTER.upper()}\r"),
        (3, f"{FOOTER}\n\n{FOOTER}\nshort"),
        (4, FOOTER),
        (5, f"short\n {FOOTER}"),
    ]
    assert sorted(
        drop_repeated_lines(make_docs_df(spark, docs), min_documents=2).collect()
    ) == [
        (1, docs[0][1], 3, 0),
        (2, "two", 2, 1),
        (3, "\nshort", 4, 2),
        (4, "", 1, 1),
        (5, docs[4][1], 2, 0),
    ]


@pytest.mark.parametrize(("keep", "filter_bytes"), [("first", 2**20), ("last", 8)])
def test_matches_brute_force_even_with_saturated_bloom_filters(
    spark, without_broadcasts, keep, filter_bytes
):
    rng = random.Random(0)
    line_pool = (
        [random_text(n, 4 + n % 9) for n in range(250)]
        + [FOOTER] * 120
        + ["", "É" * 40, "é" * 40] * 3
    )
    docs = [(n, "\n".join(rng.choices(line_pool, k=n % 12))) for n in range(300)]
    result_df = drop_repeated_lines(
        make_docs_df(spark, docs), keep=keep, max_filter_bytes=filter_bytes
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_dedup(docs, min if keep == "first" else max)
    )


def test_bloom_filters_find_all_duplicates_with_few_false_positives(spark):
    hashes_df = spark.range(0, 22_000, 1, 4).select(
        xxhash64(col("id") % 20_000).alias("hash")
    )
    candidate_counts = Counter(
        row.hash
        for row in find_candidate_duplicates(hashes_df, "hash", 2**20).collect()
    )
    histogram = Counter(candidate_counts.values())
    assert histogram[2] == 2000 and histogram[1] < 0.02 * 18_000


@pytest.mark.parametrize(
    ("filter_bytes", "most_suspects"), [(2**20, 2400), (8, 20_000)]
)
def test_split_by_keys_preserves_rows_and_has_no_false_negatives(
    spark, filter_bytes, most_suspects
):
    df = spark.range(0, 20_000, 1, 4)
    keys_df = spark.range(0, 20_000, 10, 3)
    splits = split_by_keys(df, col("id"), keys_df, filter_bytes)
    candidate_ids, other_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + other_ids) == list(range(20_000))
    assert (
        set(range(0, 20_000, 10)) <= set(candidate_ids)
        and len(candidate_ids) <= most_suspects
    )


def test_edge_cases_and_column_name_collisions(spark):
    footer_docs = [
        (None, FOOTER),
        (1, FOOTER),
        (1, FOOTER),
        (1, f"x\n{FOOTER}"),
        (2, FOOTER),
    ]
    docs_df = make_docs_df(spark, edge_case_documents() + footer_docs)
    result_df = drop_repeated_lines(
        with_placeholder_columns(docs_df, "line document digest n_lines"),
        min_documents=3,
        keep="last",
    )
    deduped_docs = [(None, ""), (1, ""), (1, ""), (1, "x"), (2, FOOTER)]
    rows = result_df.collect()
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        edge_case_documents() + deduped_docs
    )
    assert {(row.line, row.document, row.digest) for row in rows} == {("mine",) * 3}
    assert {(row.n_lines, row.n_dropped) for row in rows if row.text is None} == {
        (1, 0)
    }


def test_length_is_in_characters_and_normalization_is_ascii_only(spark):
    lines = ["é" * 39, "世" * 40, f"\x0b\x0c{FOOTER}\t"]
    docs = [
        (1, "\n".join([*lines, "É" * 40, FOOTER[::-1]])),
        (2, "\n".join([*lines[:2], FOOTER.upper(), "é" * 40, f"\xa0{FOOTER[::-1]}"])),
    ]
    first, second = sorted(
        drop_repeated_lines(make_docs_df(spark, docs), min_documents=2).collect()
    )
    assert first.text == docs[0][1]
    assert second.text.split("\n") == ["é" * 39, "é" * 40, f"\xa0{FOOTER[::-1]}"]


def test_invalid_utf8_lines_are_compared_bytewise(spark):
    # These bytes are intentionally invalid UTF-8.
    line = concat(lit(FOOTER), unhex(lit("FF80C3")).cast("string"))
    docs_df = spark.range(3).select(col("id").alias("doc_id"), line.alias("text"))
    result_df = drop_repeated_lines(docs_df, min_documents=3)
    assert to_multiset(result_df.select("doc_id", "n_dropped")) == to_multiset(
        [(0, 0), (1, 1), (2, 1)]
    )


def test_empty_corpus(spark):
    assert drop_repeated_lines(make_docs_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    result_df = queries.deduplicated_lines(spark, medium_dir)
    assert_matches_sql(result_df, DEDUPLICATED_LINES_SQL, medium_dir)
