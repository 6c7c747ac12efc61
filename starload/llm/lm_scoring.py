"""Document likelihood scoring with language models trained on the corpus."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10

from starload.llm.item_tables import ItemTable, count_items, sum_weights
from starload.llm.ppm import MAX_ORDER, byte_grams, add_code_lengths
from starload.llm.words import Words
from starload.scratch import materialise


def score_documents(
    docs: DataFrame, training: Column, order: int = 4, max_broadcast_items: int = 2**18
) -> DataFrame:
    """Train language models on the rows where `training` is true, and score every row.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    The result contains `doc_id` and:

    - `score`: the log10 probability under a PPM model with contexts of up to `order` bytes.
    - `bits_per_byte`: the PPM code length per byte, comparable across texts of different lengths.
    - `base_score`: the log10 probability under a unigram model with add-one smoothing.
    - `n_tokens`, `n_known`: the document's total and in-vocabulary token counts.
    - `train_tokens`: the number of tokens in the training set.

    Counts are never pruned: up to `max_broadcast_items` entries of each count table are
    broadcast, and the rest are joined.

    A null or empty text yields only the end-of-text token. Null ids and duplicate rows are scored
    and counted normally, and a null `training` is treated as false. With no training rows, every
    byte costs eight bits. Long texts are not truncated, empty input returns no rows, and other
    columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {MAX_ORDER}")
    extract_ngrams = partial(byte_grams, order=order)
    ngram_counts = materialise(count_items(docs, training, extract_ngrams, "bigint"))
    word_counts = count_items(docs, training, _extract_word_items, "binary").filter(
        "occurrences > 0"
    )
    word_weights = materialise(word_counts).withColumns(
        {"known": lit(1.0), "log_count": log10(col("occurrences") + 1)}
    )
    tables = {
        "n_bytes": ItemTable(
            extract_ngrams,
            materialise(add_code_lengths(ngram_counts, order)),
            ("bits",),
        ),
        "n_words": ItemTable(_extract_word_items, word_weights, ("known", "log_count")),
    }

    n_train_docs = docs.filter(training).count()
    words, distinct_words = word_weights.agg(F.sum("occurrences"), count("*")).first()
    train_tokens = (words or 0) + n_train_docs
    vocab_size = distinct_words + min(n_train_docs, 1)
    n_tokens = col("n_words") + 1
    log_counts = col("log_count") + math.log10(n_train_docs + 1)
    return sum_weights(docs, tables, max_broadcast_items).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("known").cast("long") + min(n_train_docs, 1)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
        (-col("bits") * math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _extract_word_items(words: Words) -> tuple[pa.Array, np.ndarray]:
    return words.to_binary(), words.offsets
