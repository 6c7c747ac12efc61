"""Tests for GRU gradients and toxicity classification of unseen text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starload.llm import gru, queries
from starload.llm.toxicity import drop_toxic, fit_toxicity_model, toxicity_score
from starload.llm.window_classifier import ClassifierConfig
from starload.operators.frames import create_local_df
from tests.comparison import to_multiset
from tests.llm.builders import (
    make_docs_df,
    edge_case_documents,
    random_text,
    with_placeholder_columns,
)

# Made-up insults that share a stem.
INSULTS = ["zwoxhead", "zwoxface", "zwoxling", "zwoxer"]
FAST_SETTINGS = ClassifierConfig(window_words=24, stride_words=16)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = [
        (
            n,
            f"{random_text(n, n % 60)} {rng.choice(INSULTS) * (n % 4 == 0)} {random_text(-n, 20)}",
        )
        for n in range(300)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = with_placeholder_columns(
        make_docs_df(spark, docs + edge_case_documents()), "toxic draw"
    )
    return fit_toxicity_model(
        docs_df, make_labels_df(spark, labels), settings=FAST_SETTINGS
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        n: rng.normal(0, 0.7, w.shape) for n, w in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    labels = np.array([1, 0, 0, 1])
    mask = np.arange(5)[:, None] < np.array([5, 3, 1, 4])

    def compute_loss() -> float:
        logits = gru.compute_logits(weights, inputs, mask)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, input_grads = gru.compute_gradients(weights, inputs, mask, labels)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_detects_unseen_insult_variant_anywhere_in_long_text(model):
    words = random_text("unseen", 5000).split()
    positions = (0, 15, 16, 2345, 5000)
    toxic_texts = [
        " ".join([*words[:pos], "ZWOXFACES!", *words[pos:]]) for pos in positions
    ]
    clean_score, *toxic_scores = model.probabilities(
        pa.array([" ".join(words), *toxic_texts])
    )
    assert clean_score < 0.3 and min(toxic_scores) >= 0.7


def test_edge_cases_and_column_name_collisions(spark, model):
    docs = [
        *edge_case_documents(),
        (None, "you zwoxer"),
        (9005, f"{random_text(1, 200)} zwoxling"),
    ]
    docs_df = with_placeholder_columns(make_docs_df(spark, docs), "score toxic")
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(
        (*doc, "mine", "mine") for doc in edge_case_documents()
    )
    scores = set(docs_df.select("text", toxicity_score(model)).collect())
    assert len(scores) == len(dict(scores))
    assert dict(scores)[None] == dict(scores)[""] == 0


def test_empty_corpus(spark, model):
    assert drop_toxic(make_docs_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 0), (2, 1)], 1 / 3), ([(1, 0), (3, 1), (4, 0)], 0.4)],
)
def test_uninformative_training_sample_gives_constant_score(spark, labels, score):
    docs_df = make_docs_df(
        spark, [(1, "short"), (2, "beyond the bound on bytes"), (3, "short"), (4, None)]
    )
    constant_model = fit_toxicity_model(
        docs_df, make_labels_df(spark, labels), bytes_per_label=10
    )
    assert constant_model.probabilities(
        pa.array(["short", "other words"])
    ) == pytest.approx([score] * 2)


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    scores = queries.toxicity_scores(spark, medium_dir).collect()
    labels = dict(
        queries.read_table(spark, medium_dir, "labels")["doc_id", "toxic"].collect()
    )
    assert len(scores) == queries.read_table(spark, medium_dir, "documents").count()
    held_out = [row for row in scores if row.held_out and row.doc_id in labels]
    confusion_matrix = to_multiset(
        (labels[row.doc_id], row.predicted) for row in held_out
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 49 * confusion_matrix[0, 1]
    )
