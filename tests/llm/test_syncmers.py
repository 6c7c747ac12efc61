"""Tests for closed-syncmer fingerprinting and shared passage detection."""

from collections import Counter

import numpy as np
import pytest

from starload.llm import syncmers
from starload.llm.arrays import SpanHasher
from starload.operators.frames import create_local_df
from tests.llm.builders import (
    make_docs_df,
    edge_case_documents,
    random_text,
    with_placeholder_columns,
)


def hash_text(text: str) -> int:
    code_points = np.array([ord(char) for char in text], np.uint32)
    return int(SpanHasher(code_points)([0], [len(text)])[0])


def brute_force_syncmers(text: str, k: int = 24, s: int = 8) -> list[tuple[int, int]]:
    smer_hashes = [hash_text(text[n : n + s]) for n in range(len(text) - s + 1)]
    closed_syncmers = [
        (n, hash_text(text[n : n + k]))
        for n in range(len(text) - k + 1)
        if min(smer_hashes[n : n + k - s + 1])
        in (smer_hashes[n], smer_hashes[n + k - s])
    ]
    return closed_syncmers or [(0, hash_text(text))]


def anchors(fingerprint) -> list[tuple[int, int]]:
    return list(
        zip(fingerprint.positions, np.frombuffer(fingerprint.hashes, "<u8").tolist())
    )


def collect_matches(spark, pairs) -> list:
    pairs_df = create_local_df(spark, pairs, "text string, other string")
    matches_df = pairs_df.select(syncmers.compare_texts("text", {"other": "other"}))
    return [row[0].other for row in matches_df.collect()]


@pytest.mark.parametrize(("k", "s"), [(24, 8), (5, 4), (12, 1)])
def test_anchors_match_brute_force_across_blocks(spark, monkeypatch, k, s):
    monkeypatch.setattr(syncmers, "HASHED_AT_ONCE", 50)
    docs = [(n, random_text(n, n)) for n in range(25)] + [
        (25, "ab" * 40),
        (26, ""),
        (27, "🙂世" * 20),
    ]
    rows = (
        make_docs_df(spark, docs)
        .select("text", syncmers.fingerprint("text", k, s))
        .collect()
    )
    assert all(
        anchors(fingerprint) == brute_force_syncmers(text, k, s)
        for text, fingerprint in rows
    )


def test_locates_shared_passage_regardless_of_surrounding_text(spark):
    passages = [random_text(f"passage {n}", 200)[: 39 + 10 * n] for n in range(30)]
    pairs = [
        (f"{random_text(n, n)}<{p}>", f"[{p}]{random_text(-n, 9)}")
        for n, p in enumerate(passages)
    ]
    for (text, other), passage, match in zip(
        pairs, passages, collect_matches(spark, pairs)
    ):
        assert all(text[a : a + n] == other[b : b + n] for a, b, n in match.spans)
        assert max(span.length for span in match.spans) >= len(passage) - 30


def test_similarity_is_weighted_jaccard_of_anchors(spark):
    text = random_text("text", 150)
    pairs = [
        (text, text),
        (text, text[:400]),
        (text, random_text("other", 150)),
        ("x" * 99, "x" * 50),
    ]
    for pair, match in zip(pairs, collect_matches(spark, pairs)):
        left_counts, right_counts = (
            Counter(value for _, value in brute_force_syncmers(side)) for side in pair
        )
        assert (
            match.likeness
            == (left_counts & right_counts).total()
            / (left_counts | right_counts).total()
        )


def test_null_is_treated_as_empty_text(spark):
    pairs = [
        (None, ""),
        (None, None),
        ("", "a"),
        ("a", "a"),
        ("a" * 10**6, "a" * 10**6),
    ]
    assert [match.likeness for match in collect_matches(spark, pairs)] == [
        1,
        1,
        0,
        1,
        1,
    ]


def test_edge_cases_and_column_name_collisions(spark):
    docs_df = with_placeholder_columns(
        make_docs_df(spark, edge_case_documents()), "hashes positions"
    )
    rows = docs_df.withColumn("anchors", syncmers.fingerprint("text")).collect()
    assert [(row.doc_id, row.text, row.hashes) for row in rows] == [
        (*doc, "mine") for doc in edge_case_documents()
    ]
    assert len({row.anchors.hashes for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert all(len(row.text or "") - row.anchors.positions[-1] < 40 for row in rows)


def test_empty_corpus_and_invalid_parameters(spark):
    assert make_docs_df(spark, []).select(syncmers.fingerprint("text")).collect() == []
    with pytest.raises(ValueError):
        syncmers.fingerprint("text", k=4, s=4)
