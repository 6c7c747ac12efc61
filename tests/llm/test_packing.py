"""Tests for length-bucketed batching: minimal padding, token budgets and lossless tokenization."""

from collections import defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm import queries
from starload.llm.packing import collate, find_optimal_boundaries, pack_documents
from starload.llm.tokenizer import Tokenizer
from starload.session import setting
from tests.comparison import to_multiset
from tests.llm.builders import (
    make_docs_df,
    edge_case_documents,
    random_text,
    with_placeholder_columns,
)

SMALL_CONFIG = {"max_length": 64, "buckets": 4, "token_budget": 256}


def assert_batched(rows, token_budget: int) -> None:
    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    boundaries = sorted({row.bucket_length for row in rows})
    partial_batch_buckets = []
    for batch in batches.values():
        (bucket_length,) = {row.bucket_length for row in batch}
        assert sorted(row.position for row in batch) == list(range(len(batch)))
        assert all(
            min(b for b in boundaries if b >= row.n_tokens) == bucket_length
            for row in batch
        )
        assert len(batch) * bucket_length <= token_budget
        partial_batch_buckets += [bucket_length] * (
            len(batch) < token_budget // bucket_length
        )
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 99), min_size=1, max_size=10),
    st.data(),
)
def test_bucket_boundaries_minimize_padding(histogram, data):
    def padded_size(boundaries) -> int:
        return sum(
            count * min(b for b in boundaries if b >= n)
            for n, count in histogram.items()
        )

    num_buckets = data.draw(st.integers(1, 5))
    lengths = sorted(histogram)
    actual = find_optimal_boundaries(
        *np.array(sorted(histogram.items())).T, num_buckets
    )
    inner_boundary_sets = combinations(lengths[:-1], min(num_buckets, len(lengths)) - 1)
    assert len(actual) <= num_buckets
    assert padded_size(actual) == min(
        padded_size([*inner, lengths[-1]]) for inner in inner_boundary_sets
    )


def test_batches_are_full_and_independent_of_partition_count(spark):
    docs_df = make_docs_df(
        spark, [(n, random_text(n, n % 50 if n % 3 else 2)) for n in range(400)]
    )
    rows = pack_documents(docs_df, Tokenizer.load(), **SMALL_CONFIG).collect()
    assert_batched(rows, 256)
    with setting(spark, "spark.sql.shuffle.partitions", 2):
        assert to_multiset(
            pack_documents(docs_df, Tokenizer.load(), **SMALL_CONFIG)
        ) == to_multiset(rows)


def test_collate_pads_sequences_to_bucket_length(spark):
    docs = {n: random_text(n, n) for n in range(12)}
    tokenizer = Tokenizer.load()
    packed_df = pack_documents(
        make_docs_df(spark, docs.items()), tokenizer, **SMALL_CONFIG
    )
    batches = collate(packed_df, tokenizer).collect()
    assert sorted(doc_id for batch in batches for doc_id in batch.doc_ids) == list(docs)
    for batch in batches:
        for doc_id, length, ids in zip(batch.doc_ids, batch.lengths, batch.input_ids):
            assert ids[:length] == tokenizer.encode(docs[doc_id]).tolist()
            assert ids[length:] == [tokenizer.end_of_text] * (
                batch.bucket_length - length
            )


def test_edge_cases_and_column_name_collisions(spark):
    docs = [*edge_case_documents(), (1, "<|endoftext|>")]
    tokenizer = Tokenizer.load()
    docs_df = with_placeholder_columns(
        make_docs_df(spark, docs), "piece bucket lane batch_id"
    )
    rows = pack_documents(docs_df, tokenizer).collect()
    assert_batched(rows, 32_768)
    encoded = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in docs]
    assert all((ids == tokenizer.end_of_text).sum() == 1 for _, ids in encoded)
    assert to_multiset(
        (row.doc_id, row.piece, row.token_ids) for row in rows
    ) == to_multiset(
        (doc_id, start // 2048, ids[start : start + 2048].tobytes())
        for doc_id, ids in encoded
        for start in range(0, len(ids), 2048)
    )


def test_chunked_encoding_of_large_texts_preserves_tokens():
    tokenizer = Tokenizer.load()
    text = random_text("long", 60_000).replace("a ", "a \n  ")
    assert tokenizer.encode(text)[:-1].tolist() == tokenizer.encoding.encode_ordinary(
        text
    )
    repeated_chars = " " * 2_000_000 + "é" * 150_000
    assert (
        tokenizer.encoding.decode(tokenizer.encode(repeated_chars)[:-1].tolist())
        == repeated_chars
    )


def test_empty_corpus(spark):
    assert pack_documents(make_docs_df(spark, []), Tokenizer.load()).collect() == []


def test_job_output_decodes_to_original_texts(spark, small_dir):
    rows = queries.packed_batches(spark, small_dir).collect()
    tokenizer = Tokenizer.load()
    assert_batched(rows, 32_768)
    tokens_by_doc = defaultdict(list)
    for row in sorted(rows):
        tokens_by_doc[row.doc_id] += np.frombuffer(
            row.token_ids, tokenizer.dtype
        ).tolist()
    texts = {
        doc_id: tokenizer.encoding.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    docs_df = queries.read_table(spark, small_dir, "documents")
    assert texts == dict(docs_df["doc_id", "text"].collect())
