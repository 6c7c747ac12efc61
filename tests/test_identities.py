"""Tests for fuzzy matching, connected components and entity resolution. All names are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest

from starload.analytics import matching
from starload.analytics.matching import resolve_dealer_masters
from starload.operators import components, similarity
from starload.operators.frames import create_local_df
from starload.plans import dealers
from starload.sources.datasets import DataFolder
from tests import brute_force
from tests.builders import make_sale, make_sales_df, measure_shuffle_bytes
from tests.comparison import to_multiset


def is_valid_member_id(member_id):
    is_non_blank = member_id is not None and member_id.strip(" ") != ""
    return is_non_blank and member_id != "UNKNOWN" and len(member_id) <= 200


def create_text_df(spark, texts):
    return create_local_df(spark, [(text,) for text in texts], "text string")


def add_typos(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("crowd", [1, 64])
def test_similar_pairs_match_brute_force_for_short_long_and_repetitive_texts(
    spark, crowd
):
    rng = random.Random(crowd)
    texts = {
        "".join(chars) for size in range(1, 7) for chars in product("aé", repeat=size)
    }
    for size in (9, 16, 17, 40, 65, 2100):
        original = "".join(rng.choices("abc 😀", k=size))
        texts |= {add_typos(rng, original, rng.randrange(4)) for _ in range(25)}
    pairs_df = similarity.find_similar_pairs(create_text_df(spark, texts), crowd)
    assert to_multiset(pairs_df) == to_multiset(brute_force.near_pairs(texts))


def test_shared_boilerplate_does_not_make_every_pair_a_candidate(spark, monkeypatch):
    rng = random.Random(2)
    texts = {
        f"{rng.getrandbits(32):08x} vehicle trading company, head office"
        for _ in range(1500)
    }
    comparison_counts = []
    original_candidates = similarity._candidates

    def count_comparisons(hashed_df):
        comparison_counts.append(hashed_df.groupBy().sum("anchors").first()[0] or 0)
        return original_candidates(hashed_df)

    monkeypatch.setattr(similarity, "_candidates", count_comparisons)
    similarity.find_similar_pairs(create_text_df(spark, texts))
    assert sum(comparison_counts) < len(texts) ** 2 / 20


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_similar_dealer_names_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw_names = [
        row.dealer_name or "" for row in DataFolder(spark, data_dir).sales().collect()
    ]
    name_counts = Counter(
        filter(None, (re.sub(" +", " ", name.lower()).strip(" ") for name in raw_names))
    )
    expected = [
        (a, b, distance, name_counts[a], name_counts[b])
        for a, b, distance in brute_force.near_pairs(name_counts)
    ]
    assert to_multiset(
        dealers.dealer_name_near_matches(spark, data_dir)
    ) == to_multiset(expected)


def test_connected_components_converge_in_few_iterations_on_chains_and_hubs(
    spark, monkeypatch
):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(2000)] + [
        (3000, n) for n in range(3000, 5000)
    ]
    edges += [
        (rng.randrange(6000, 7000), rng.randrange(6000, 7000)) for _ in range(500)
    ]
    expected_components = [*brute_force.connected_components(edges), {9999}]
    iterations = []
    original_nearby_leaders = components._nearby_leaders

    def record_iteration(edges_df, seed):
        iterations.append(seed)
        return original_nearby_leaders(edges_df, seed)

    monkeypatch.setattr(components, "_nearby_leaders", record_iteration)
    nodes_df = create_local_df(
        spark,
        [(node,) for component in expected_components for node in component],
        "id int",
    )
    components_df = components.find_connected_components(
        nodes_df, create_local_df(spark, edges, "a int, b int")
    )
    assert to_multiset(components_df) == to_multiset(
        (node, min(component), len(component))
        for component in expected_components
        for node in component
    )
    assert len(iterations) <= 12


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_branch_dealer_networks_match_brute_force_components(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    id_pairs = (
        DataFolder(spark, data_dir).sales().select("branch_id", "dealer_id").collect()
    )
    edges = [
        (("branch", b), ("dealer", d))
        for b, d in id_pairs
        if is_valid_member_id(b) and is_valid_member_id(d)
    ]
    expected = []
    for network in brute_force.connected_components(edges):
        type_counts = Counter(node_type for node_type, _ in network)
        expected += [
            (*node, min(network)[1], type_counts["branch"], type_counts["dealer"])
            for node in network
        ]
    assert to_multiset(dealers.branch_dealer_networks(spark, data_dir)) == to_multiset(
        expected
    )


def make_dealer_sales(dealer_id, name, branch_id, years):
    columns = {"dealer_id": dealer_id, "dealer_name": name, "branch_id": branch_id}
    return [
        make_sale(**columns, sale_year=year, sale_month=m)
        for year in years
        for m in (1, 12)
    ]


def get_master_id_mapping(spark, sales) -> dict[str, str]:
    empty_dealers_df = create_local_df(
        spark, [], "dealer_id string, dealer_name string"
    )
    masters_df = resolve_dealer_masters(make_sales_df(spark, *sales), empty_dealers_df)
    return dict(masters_df.select("dealer_id", "master_id").collect())


def test_larger_same_name_dealer_stays_separate_and_does_not_prevent_match(spark):
    sales = [
        *make_dealer_sales("DLR01", "Ames Motors", "BR01", range(2019, 2022)),
        *make_dealer_sales("DLR77", "Ames Motrs", "BR01", [2022]),
        *make_dealer_sales("DLR50", "Ames Motors", "BR09", range(2017, 2025)),
        make_sale(dealer_id="DLR50", dealer_name="Ames Motors", branch_id="BR01"),
    ]
    assert get_master_id_mapping(spark, sales) == {
        "DLR01": "DLR01",
        "DLR77": "DLR01",
        "DLR50": "DLR50",
    }


def test_small_dealer_matches_successor_among_larger_same_name_dealers(spark):
    def make_monthly_sales(dealer_id, *months):
        columns = {
            "dealer_id": dealer_id,
            "dealer_name": "Ames Motors",
            "branch_id": "BR01",
        }
        return [
            make_sale(**columns, sale_year=year, sale_month=month)
            for year, month in months
        ]

    large_dealer_ids = [
        f"DLR{number}" for number in random.Random(0).sample(range(10**5, 10**6), 20)
    ]
    sales = make_monthly_sales(
        "OLD7", (2020, 1), (2022, 1), (2024, 11)
    ) + make_monthly_sales("NEW42", (2024, 12))
    for large_id in large_dealer_ids:
        sales += make_dealer_sales(
            large_id, "Ames Motors", f"BR{large_id[3:]}", range(2012, 2025)
        )
        sales += make_monthly_sales(large_id, (2024, 12))
    expected = {large_id: large_id for large_id in large_dealer_ids} | {
        "OLD7": "OLD7",
        "NEW42": "OLD7",
    }
    assert get_master_id_mapping(spark, sales) == expected


def test_oversized_blocks_compare_all_pairs_across_tiles(spark, monkeypatch):
    ids = [
        f"DLR{number}" for number in random.Random(1).sample(range(10**5, 10**6), 150)
    ]
    sales = [
        row
        for dealer_id in ids[:140]
        for row in make_dealer_sales(dealer_id, "Ames Motors", "BR01", [2020])
    ]
    sales += [
        row
        for dealer_id in ids[140:]
        for row in make_dealer_sales(dealer_id, "Ames Motrs", "BR01", [2020])
    ]
    compare_args = []
    original_compare = matching._compare
    monkeypatch.setattr(
        matching,
        "_compare",
        lambda *args: compare_args.extend(args) or original_compare(*args),
    )

    get_master_id_mapping(spark, sales)
    assert to_multiset(compare_args[0]["leader_id", "dealer_id"]) == to_multiset(
        combinations(sorted(ids), 2)
    )


def test_finds_injected_duplicates_among_same_name_dealers_without_comparing_all_pairs(
    spark, monkeypatch
):
    rng, sales, ground_truth = random.Random(0), [], {}
    for n, number in enumerate(rng.sample(range(10**5, 10**6), 400)):
        name = "Ames Motors" if n % 2 else "".join(rng.choices("abcdefgh ", k=14))
        master_id, branch_id, start_year = (
            f"DLR{number}",
            f"BR{n}",
            rng.randint(2010, 2016),
        )
        duplicate_id, duplicate_sales = [
            (master_id, []),
            (
                master_id.lower(),
                make_dealer_sales(master_id.lower(), name, branch_id, [start_year + 1]),
            ),
            (
                master_id[:-1],
                make_dealer_sales(master_id[:-1], name, branch_id, [start_year + 2]),
            ),
            (
                f"NEW{n}",
                make_dealer_sales(f"NEW{n}", name, branch_id, [start_year + 6]),
            ),
            (
                f"NEW{n}",
                make_dealer_sales(f"NEW{n}", f"{name}x", branch_id, [start_year + 6]),
            ),
        ][n % 5]
        sales += (
            make_dealer_sales(
                master_id, name, branch_id, range(start_year, start_year + 6)
            )
            + duplicate_sales
        )
        ground_truth |= {master_id: master_id, duplicate_id: master_id}
    compare_args = []
    original_compare = matching._compare
    monkeypatch.setattr(
        matching,
        "_compare",
        lambda *args: compare_args.extend(args) or original_compare(*args),
    )

    actual_pairs = {
        pair
        for pair in get_master_id_mapping(spark, sales).items()
        if pair[0] != pair[1]
    }
    expected_pairs = {pair for pair in ground_truth.items() if pair[0] != pair[1]}
    id_variant_pairs = {
        (dealer_id, master_id)
        for dealer_id, master_id in expected_pairs
        if dealer_id.strip().upper() == master_id
    }
    assert (
        actual_pairs == expected_pairs
        and len(id_variant_pairs) == len(expected_pairs) / 4
    )
    assert compare_args[0].count() < 3 * len(ground_truth)


def test_master_matching_merges_duplicates_and_separates_unrelated_same_name_dealers(
    spark,
):
    sales_df = make_sales_df(
        spark,
        *make_dealer_sales("DLR01", "Ames Motors", "BR01", range(2018, 2023)),
        *make_dealer_sales("dlr01 ", "AMES  MOTRS", "BR01", [2020]),
        *make_dealer_sales("DLR77", "Ames Motors", "BR01", [2023]),
        *make_dealer_sales("DLR02", "Ames Motors", "BR09", range(2019, 2022)),
        *make_dealer_sales("AQ01", "Dunn Cars", "BR05", [2020]),
        *make_dealer_sales("UNKNOWN", "Ames Motors", "BR01", [2020]),
    )
    existing_dealers_df = create_local_df(
        spark, [(" DLR02", "Ames Motors")], "dealer_id string, dealer_name string"
    )
    assert dict(
        resolve_dealer_masters(sales_df, existing_dealers_df)
        .select("dealer_id", "master_id")
        .collect()
    ) == {
        "DLR01": "DLR01",
        "dlr01 ": "DLR01",
        "DLR77": "DLR01",
        "DLR02": "DLR02",
        " DLR02": "DLR02",
        "AQ01": "AQ01",
    }


def test_master_matching_merges_id_case_and_whitespace_variants(spark, medium_dir):
    rows = dealers.dealer_master_matching(spark, medium_dir).collect()
    master_by_id = {row.dealer_id: row.master_id for row in rows}
    assert len(master_by_id) == len(rows)
    assert all(
        master_by_id[master_id] == master_id for master_id in master_by_id.values()
    )
    assert {row.master_id: row.master_records for row in rows} == Counter(
        master_by_id.values()
    )

    normalised_ids = {
        dealer_id: dealer_id.strip().upper() for dealer_id in master_by_id
    }
    variants = [
        d
        for d in master_by_id
        if d != normalised_ids[d] and normalised_ids[d] in master_by_id
    ]
    merged = [d for d, master_id in master_by_id.items() if d != master_id]
    assert (
        sum(master_by_id[d] == master_by_id[normalised_ids[d]] for d in variants)
        >= 0.95 * len(variants)
        > 0
    )
    assert sum(
        normalised_ids[d] == normalised_ids[master_by_id[d]] for d in merged
    ) >= 0.95 * len(merged)


def test_unmatched_texts_are_not_shuffled_per_bucket(spark, without_broadcasts):
    rng, actual_pairs = random.Random(4), Counter()
    texts = [rng.randbytes(256).hex() for _ in range(1000)]
    texts_df = create_text_df(spark, {*texts, f"{texts[0]}x"})
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual_pairs.update(
            to_multiset(similarity.find_similar_pairs(texts_df))
        ),
    )
    assert actual_pairs == {(texts[0], f"{texts[0]}x", 1): 1}
    assert shuffle_bytes < 5 * 1000 * 512
