"""Train a toxicity classifier on labelled documents and use it to score and filter corpora."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
)

from starload.llm.corpus import long_array, make_text_udf, text_or_empty
from starload.llm.window_classifier import ClassifierConfig, WindowClassifier
from starload.operators.frames import union_all
from starload.scratch import materialise


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_label: int = 3000,
    bytes_per_label: int = 8_000_000,
    settings: ClassifierConfig = ClassifierConfig(),
) -> WindowClassifier:
    """Train a recurrent network on a bounded sample of the labelled documents.

    `labels` has columns `doc_id` and `toxic` (0 or 1). For each class, the sample takes the first
    `documents_per_label` documents in hash order, up to `bytes_per_label` of untruncated text.

    Null labels and null ids are ignored, and a document with conflicting labels counts as toxic.
    If the sample has no discriminative features, all texts containing words get the same score.
    """
    doc_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64(lit(settings.seed), "doc_id"))
    )
    sampled_labels = union_all(
        doc_labels.filter(col("toxic") == label)
        .orderBy("draw")
        .limit(documents_per_label)
        for label in (False, True)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = _collect_within_byte_budget(materialise(texts.distinct()), bytes_per_label)
    is_toxic = sample["toxic"].to_numpy()
    return WindowClassifier.fit(sample["text"].combine_chunks(), is_toxic, settings)


def toxicity_score(model: WindowClassifier, text: Column | str = "text") -> Column:
    """Return the maximum toxicity score, from 0 to 1, over a text's overlapping windows.

    The score depends only on the text, so duplicate texts score the same regardless of other
    columns. Long texts are not truncated. Texts that are null, empty or have no words score 0.
    """
    return make_text_udf(lambda texts: pa.array(model.probabilities(texts)), "double")(
        text
    )


def drop_toxic(
    docs: DataFrame, model: WindowClassifier, threshold: float = 0.7
) -> DataFrame:
    """Keep rows scoring below `threshold`, with all columns. Empty input gives empty output."""
    return docs.filter(toxicity_score(model) < threshold)


def _collect_within_byte_budget(candidates: DataFrame, max_bytes: int) -> pa.Table:
    """Collect texts to the driver in hash (`draw`) order, up to `max_bytes` per label."""
    sizes_df = candidates.groupBy("toxic", "draw").agg(
        F.sum(octet_length("text")).alias("size")
    )
    eligible = sizes_df.filter(col("size") <= max_bytes).toArrow().sort_by("draw")
    is_toxic, hashes, sizes = (column.to_numpy() for column in eligible.columns)
    cumulative_bytes = np.where(
        is_toxic, np.cumsum(sizes * is_toxic), np.cumsum(sizes * ~is_toxic)
    )
    within_budget = array_contains(
        long_array(hashes[cumulative_bytes <= max_bytes]), col("draw")
    )
    sample = candidates.filter(within_budget).toArrow()
    return sample.sort_by([("draw", "ascending"), ("text", "ascending")])
