"""Tests for SimHash near-duplicate detection against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starload.llm import pigeonring, queries
from starload.llm.pigeonring import Ring, find_hamming_edges
from starload.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from starload.operators.frames import create_local_df
from tests.builders import get_physical_plan
from tests.comparison import to_multiset
from tests.llm.builders import (
    make_docs_df,
    edge_case_documents,
    random_text,
    with_placeholder_columns,
)


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[n : n + 4] for n in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def component_by_node(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def hamming_groups(fingerprints, max_distance: int) -> dict[int, frozenset]:
    pairs = combinations(set(fingerprints), 2)
    return component_by_node(
        fingerprints, ((a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance)
    )


def brute_force_dedup(docs):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    groups = hamming_groups([fingerprint for _, fingerprint in fingerprints], 4)
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            n
            for n, other in fingerprints
            if other in groups[fingerprint] and n is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def random_bit_mask(rng: random.Random, num_bits: int) -> int:
    return sum(1 << bit for bit in rng.sample(range(64), num_bits))


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
def test_pairs_within_distance_share_a_key_and_pass_its_chain_filter(distance):
    ring = Ring(distance)
    rng = random.Random(distance)
    diffs = np.array([random_bit_mask(rng, distance) for _ in range(5000)], np.uint64)
    for key_length in {ring.key_length(10**power) for power in (3, 8, 11)}:
        matched = np.zeros(len(diffs), bool)
        for start in range(ring.segments):
            masks = np.array(ring.key_masks(start, key_length), np.uint64)
            viable = ring.viable(diffs, np.full(len(diffs), start))
            matched[viable] |= (diffs[viable, None] & masks == 0).any(axis=1)
        assert matched.all()


def test_chain_filter_prunes_nearly_all_unrelated_candidates():
    ring = Ring(4)
    random_diffs = np.random.default_rng(0).integers(0, 2**64, 10_000, np.uint64)
    same_key_diffs = random_diffs & ~np.uint64(ring.key_masks(0, 2)[0])
    assert len(ring.viable(same_key_diffs, np.zeros(10_000, int))) < 10


def test_tiling_a_skewed_bucket_preserves_connected_components(
    spark, without_broadcasts
):
    rng = random.Random(1)
    centre = current = rng.getrandbits(64)
    cluster = {centre ^ random_bit_mask(rng, rng.randint(1, 6)) for _ in range(400)}
    chain = {
        current := current ^ random_bit_mask(rng, rng.choice([4, 4, 5]))
        for _ in range(200)
    }
    signed_fingerprints = (
        np.array(list(cluster | chain), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = create_local_df(
        spark, zip(signed_fingerprints), "fingerprint bigint"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_hamming_edges(fingerprints_df, 4, tile_size=16).collect()
    ]
    assert component_by_node(cluster | chain, edges) == hamming_groups(
        cluster | chain, 4
    )


def test_connects_dense_group_without_comparing_all_pairs(monkeypatch):
    rng = random.Random(2)
    comparisons = []
    original_viable = Ring.viable
    monkeypatch.setattr(
        Ring,
        "viable",
        lambda *args: comparisons.extend(args[1]) or original_viable(*args),
    )
    group = np.array(
        list({random_bit_mask(rng, 1 + n % 3) & -8192 for n in range(9000)}), np.uint64
    )
    single_cell = np.zeros(len(group), int)
    nodes, roots = pigeonring._find_edges_within_cells(
        Ring(4), single_cell, single_cell, group
    )
    assert len(nodes) == len(group) - 1 and len(set(roots)) == 1
    assert len(comparisons) < 50 * len(group)


def test_edge_cases_match_brute_force(spark):
    base_text = random_text("base", 3000)
    docs = [
        *edge_case_documents(),
        (1, base_text),
        (2, base_text.upper().replace("É", "é")),
        (3, f"{base_text} more"),
    ]
    docs_df = with_placeholder_columns(
        make_docs_df(spark, docs), "fingerprint component_id document"
    )
    rows = find_near_duplicate_groups(docs_df).collect()
    assert to_multiset(
        (n, fingerprint % 2**64, group) for n, fingerprint, group in rows
    ) == to_multiset(brute_force_dedup(docs))
    assert {row.component_id for row in rows if row.doc_id in (1, 2, 3)} == {1}


@pytest.mark.parametrize("filter_bytes", [2**20, 8])
def test_keeps_one_row_per_group_and_preserves_columns(
    spark, without_broadcasts, filter_bytes
):
    docs = edge_case_documents() + [
        (n, random_text("copied", 30)) for n in range(1, 40)
    ]
    docs_df = with_placeholder_columns(
        make_docs_df(spark, docs), "document keeper copy"
    )
    deduped_df = drop_near_duplicates(docs_df, max_filter_bytes=filter_bytes)
    assert deduped_df.columns == docs_df.columns
    assert (
        len(re.findall(r"\) Exchange\nInput .*\btext#", get_physical_plan(deduped_df)))
        == 1
    )
    expected_ids = [-(2**63), 1, 9001, 9002, 9003, 9004, 9005, 9005, None, 2**63 - 1]
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(zip(expected_ids))


def test_empty_corpus(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents")["doc_id", "text"].collect()
    expected = [
        (n, f"{fingerprint:016x}", group)
        for n, fingerprint, group in brute_force_dedup(docs)
    ]
    assert to_multiset(queries.simhash_groups(spark, small_dir)) == to_multiset(
        expected
    )
