"""Tests for benchmark contamination detection and the block-max WAND index."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from starload.llm import queries
from starload.llm.arrays import RaggedArray, lengths_to_offsets
from starload.llm.decontamination import drop_contaminated, find_leaks
from starload.llm.wand import BlockMaxIndex
from starload.operators.frames import create_local_df
from tests.builders import get_physical_plan
from tests.comparison import to_multiset
from tests.llm.builders import (
    make_docs_df,
    edge_case_documents,
    random_text,
    with_placeholder_columns,
)

ITEMS = [
    (n, f"{random_text(f'question {n}', 25)}?", random_text(f"answer {n}", 10))
    for n in range(30)
]


def make_items_df(spark, items):
    return create_local_df(
        spark, items, "item_id bigint, question string, answer string"
    )


def make_text_with_quotes(*quotes: str, after_words: int = 100) -> str:
    return " ".join(
        [random_text("before", after_words), *quotes, random_text("after", 70)]
    )


def classify_leak(text: str, question: str, answer: str) -> str:
    """Return the leak type for one document and item under the default rules, without an index."""
    parts = {"question": question.split(), "answer": answer.split()}
    words = parts["question"] + parts["answer"]
    ngram_size = min(5, len(words))
    matched = np.zeros(len(words))
    for start in range(len(words) - ngram_size + 1):
        if f" {' '.join(words[start : start + ngram_size])} " in f" {text} ":
            matched[start : start + ngram_size] = 1
    part_masks = zip(parts, np.split(matched, [len(parts["question"])]))
    meets_threshold = {
        part: mask.mean() >= 0.7 for part, mask in part_masks if len(mask)
    }
    eligible_parts = (
        part
        for part in meets_threshold
        if all(meets_threshold.values()) or len(parts[part]) >= 8
    )
    return "+".join(part for part in eligible_parts if meets_threshold[part])


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.9])
def test_index_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    frequency = 1 / np.arange(1, 301) ** 0.7
    impacts = rng.random((203, 300)) * (rng.random((203, 300)) < frequency)
    impacts /= impacts.sum(axis=1, keepdims=True)
    query_terms = rng.random((900, 300)) < frequency * rng.random((900, 1)) * 20
    entries, terms = impacts.nonzero()
    index = BlockMaxIndex.of_postings(terms, entries, impacts[entries, terms])
    indexed_terms = query_terms[:, index.terms]
    hits = index.search(
        RaggedArray(
            indexed_terms.nonzero()[1], lengths_to_offsets(indexed_terms.sum(axis=1))
        ),
        threshold,
    )
    actual = np.zeros((900, 203))
    for hit in hits:
        actual[hit.queries, hit.entries] += hit.scores
    scores = query_terms @ impacts.T
    assert actual.any() and np.allclose(actual, scores * (scores >= threshold))


def test_questions_and_answers_are_verified_separately(spark):
    _, question, answer = ITEMS[0]
    edited = question.split()
    edited[12] = "otherwise"
    docs = [
        (1, make_text_with_quotes(question.upper(), "-- Answer:", answer)),
        (2, make_text_with_quotes(question, random_text("wrong answer", 10))),
        (3, make_text_with_quotes(*edited, answer)),
        (4, make_text_with_quotes(*sorted(f"{question} {answer}".split()))),
        (5, make_text_with_quotes(*question.split()[:8])),
    ]
    leaks_df = find_leaks(make_docs_df(spark, docs), make_items_df(spark, ITEMS))
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert sorted(leaks_df.drop("score").collect()) == [
        (1, 0, 1.0, 1.0, "question+answer"),
        (2, 0, 1.0, 0.0, "question"),
        (3, 0, 0.96, 1.0, "question+answer"),
    ]


def test_detects_partial_leaks_despite_low_item_score(spark):
    items = [
        *ITEMS,
        (30, random_text("short question", 8), random_text("long answer", 200)),
    ]
    texts = [
        make_text_with_quotes(ITEMS[0][2]),
        make_text_with_quotes(items[30][1]),
        make_text_with_quotes(),
    ]
    docs_df = make_docs_df(spark, list(enumerate(texts)))
    leaks = find_leaks(docs_df, make_items_df(spark, items)).collect()
    assert sorted((row.doc_id, row.item_id, row.leak) for row in leaks) == [
        (0, 0, "answer"),
        (1, 30, "question"),
    ]
    assert all(0 < row.score < 0.5 for row in leaks)
    assert drop_contaminated(docs_df, make_items_df(spark, items)).collect() == [
        (2, texts[2])
    ]


def test_leaks_match_brute_force(spark):
    rng, items, texts = random.Random(0), [], []
    lengths = [
        (q, a) for q in (0, 3, 7, 8, 10, 40, 150) for a in (0, 4, 8, 20, 90) if q + a
    ]
    for n, (question, answer) in enumerate(lengths):
        items.append(
            (
                n,
                random_text(f"question {n}", question),
                random_text(f"answer {n}", answer),
            )
        )
    # A 70% overlap is a leak, even if the matched words are common to many items and have the lowest weights.
    shared_prefix = random_text("stem", 7)
    items += [
        (n, f"{shared_prefix} {random_text(n, 3)}", random_text(f"answer {n}", 12))
        for n in range(100, 130)
    ]
    items.append(
        (200, f"{'la ' * 7}{random_text('refrain', 3)}", random_text("verse", 30))
    )
    for _, question, answer in items:
        for words in (question.split(), answer.split(), f"{question} {answer}".split()):
            mid = len(words) // 2
            cutoff = round(len(words) * rng.uniform(0.6, 0.9))
            texts += [make_text_with_quotes(*words), " ".join(words[:cutoff])]
            texts.append(
                make_text_with_quotes(
                    *words[:mid], random_text("digression", 300), *words[mid:]
                )
            )
    docs = list(enumerate(texts))
    labeled_pairs = (
        (n, item_id, classify_leak(text, *parts))
        for n, text in docs
        for item_id, *parts in items
    )
    expected = [pair for pair in labeled_pairs if pair[2]]
    leaks_df = find_leaks(
        make_docs_df(spark, docs), make_items_df(spark, items), index_words=2000
    )
    assert {leak for _, _, leak in expected} == {
        "question",
        "answer",
        "question+answer",
    }
    assert to_multiset(leaks_df["doc_id", "item_id", "leak"]) == to_multiset(expected)


def test_score_is_bm25_normalized_by_item_self_score(spark):
    term_counts = [
        Counter(f"{question[:-1]} {answer}".split()) for _, question, answer in ITEMS
    ]

    def bm25_weight(word: str) -> float:
        doc_freq = sum(word in counts for counts in term_counts)
        idf = math.log(1 + (len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * term_counts[0][word] * 2.2 / (term_counts[0][word] + 1.2)

    question = ITEMS[0][1]
    expected = sum(map(bm25_weight, set(question[:-1].split()))) / sum(
        map(bm25_weight, term_counts[0])
    )
    (leak,) = find_leaks(
        make_docs_df(spark, [(1, question)]), make_items_df(spark, ITEMS)
    ).collect()
    assert leak.score == pytest.approx(expected)


def test_sharded_index_finds_long_items_at_any_offset(spark):
    items = [*ITEMS, (30, random_text("long question", 300), "yes")]
    docs = [
        (n, make_text_with_quotes(*items[-1 - n % 4][1:], after_words=n))
        for n in range(140)
    ]
    leaks_df = find_leaks(
        make_docs_df(spark, docs), make_items_df(spark, items), index_words=500
    )
    assert to_multiset(leaks_df["doc_id", "item_id", "score"]) == to_multiset(
        (n, 30 - n % 4, 1.0) for n in range(140)
    )


def test_edge_cases_and_column_name_collisions(spark):
    items = [
        *ITEMS,
        ITEMS[1],
        (None, "Why so short", None),
        (50, None, None),
        (51, "One?", ""),
    ]
    contaminated = [
        (None, make_text_with_quotes(*ITEMS[1][1:], after_words=50_000)),
        (9005, "Why, so short!"),
    ] * 2
    docs_df = with_placeholder_columns(
        make_docs_df(spark, edge_case_documents() + contaminated),
        "document item_id score",
    )
    leaks_df = find_leaks(docs_df, make_items_df(spark, items))
    assert to_multiset(leaks_df["doc_id", "item_id", "answer_overlap"]) == to_multiset(
        [(None, 1, 1.0), (9005, None, None)] * 2
    )
    clean_df = drop_contaminated(docs_df, make_items_df(spark, items), index_words=600)
    assert "Exchange" not in get_physical_plan(clean_df)
    assert to_multiset(clean_df) == to_multiset(
        (*doc, "mine", "mine", "mine") for doc in edge_case_documents()
    )


def test_empty_corpus_or_benchmark(spark):
    assert (
        find_leaks(make_docs_df(spark, []), make_items_df(spark, ITEMS)).collect() == []
    )
    assert (
        find_leaks(
            make_docs_df(spark, [(1, "text")]), make_items_df(spark, [])
        ).collect()
        == []
    )


def test_job_finds_exactly_the_injected_items(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents").collect()
    items = queries.read_table(spark, medium_dir, "benchmark").collect()
    expected = [
        (doc.doc_id, item_id)
        for doc in docs
        for item_id, text in items
        if text in doc.text
    ]
    leaks_df = queries.benchmark_leaks(spark, medium_dir)["doc_id", "item_id"]
    assert expected and to_multiset(leaks_df) == to_multiset(expected)
