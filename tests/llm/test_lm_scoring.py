"""Tests for distributed PPM scoring against a textbook reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from starload.llm import queries
from starload.llm.lm_scoring import score_documents
from tests.llm.builders import (
    make_docs_df,
    edge_case_documents,
    random_text,
    with_placeholder_columns,
)


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b"\xff"]


def grams(text: str | None, order: int) -> list[bytes]:
    data = b"\xff" * order + b" ".join(tokens(text))
    return [data[n : n + order + 1] for n in range(len(data) - order)]


def reference_scores(train_texts: list, texts: list, order: int):
    counts_by_context = defaultdict(Counter)
    for ngram, count in Counter(
        ngram for text in train_texts for ngram in grams(text, order)
    ).items():
        for start in range(order + 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += count

    @cache
    def probability(ngram: bytes) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            symbol_counts = {
                s: n
                for s, n in counts_by_context[ngram[start:-1]].items()
                if s not in excluded
            }
            total = sum(symbol_counts.values()) + len(symbol_counts)
            if ngram[-1] in symbol_counts:
                return escape_prob * symbol_counts[ngram[-1]] / total
            escape_prob *= len(symbol_counts) / total if symbol_counts else 1
            excluded |= symbol_counts.keys()
        return escape_prob / (256 - len(excluded))

    token_counts = Counter(token for text in train_texts for token in tokens(text))
    total = token_counts.total()
    for text in texts:
        frequencies = [token_counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(token_counts) + 1))
            for count in frequencies
        )
        score = sum(math.log10(probability(ngram)) for ngram in grams(text, order))
        yield len(frequencies), sum(map(bool, frequencies)), total, base_score, score


def assert_matches_reference(rows, docs, train_texts: list, order: int) -> None:
    def sort_rows(scored_rows):
        return sorted(scored_rows, key=lambda row: (str(row[0]), row[-1]))

    scores = reference_scores(train_texts, [text for _, text in docs], order)
    expected = sort_rows((doc_id, *score) for (doc_id, _), score in zip(docs, scores))
    columns = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    actual = sort_rows(tuple(row[column] for column in columns) for row in rows)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-9) for row in expected
    ]


@pytest.mark.parametrize(("order", "broadcast_items"), [(1, 10**5), (4, 20), (5, 0)])
def test_scores_are_independent_of_broadcast_size(spark, order, broadcast_items):
    docs = [(n, random_text(n, n)) for n in range(40)] + [(41, "Unseen bytes: ÿ€ XYZ")]
    scores_df = score_documents(
        make_docs_df(spark, docs), col("doc_id") % 2 == 0, order, broadcast_items
    )
    assert_matches_reference(
        scores_df.collect(), docs, [text for n, text in docs if n % 2 == 0], order
    )


def test_edge_cases_and_column_name_collisions(spark):
    docs = edge_case_documents()
    docs_df = with_placeholder_columns(
        make_docs_df(spark, docs), "score item counted row_no"
    )
    rows = score_documents(docs_df, col("doc_id") != 9002).collect()
    assert_matches_reference(
        rows, docs, [text for n, text in docs if n not in (None, 9002)], 4
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    rows = score_documents(
        make_docs_df(spark, [(1, "some text"), (2, None)]), lit(False)
    ).collect()
    assert {(row.bits_per_byte, row.n_known, row.base_score) for row in rows} == {
        (8.0, 0, 0.0)
    }


def test_empty_corpus(spark):
    assert score_documents(make_docs_df(spark, []), lit(True)).collect() == []


def test_job_scores_held_out_text_higher_than_shuffled_characters(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents")["doc_id", "text"].collect()
    held_out = {n: text for n, text in docs if zlib.crc32(str(n).encode()) % 7 == 2}
    train_texts = [text for n, text in docs if n not in held_out]
    rows = queries.language_model_scores(spark, small_dir).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out.keys()
    assert_matches_reference(rows, docs, train_texts, 4)
    shuffled_texts = [
        "".join(random.Random(0).sample(text, len(text))) for text in held_out.values()
    ]
    shuffled_score = sum(
        scores[-1] for scores in reference_scores(train_texts, shuffled_texts, 4)
    )
    assert sum(row.score for row in rows if row.held_out) > shuffled_score / 2
