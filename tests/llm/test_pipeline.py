"""Tests that each corpus pipeline stage removes exactly the content it targets."""

import pytest

import corpus_pipeline
from starload.llm.queries import read_table
from starload.operators.frames import create_local_df
from starload.scratch import materialise
from tests.comparison import to_multiset
from tests.llm.builders import (
    edge_case_documents,
    random_text,
    with_placeholder_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = random_text("footer", 60)
ITEM = f"{random_text('question', 30)}? {random_text('answer', 8)}."
CLEAN_DOCS = [(n, random_text(n, 80)) for n in range(120)]
# "zwoxer" is a made-up insult.
TOXIC_DOCS = [
    (n, f"{random_text(n, n % 50)} zwoxer {random_text(-n, 30)} zwoxer")
    for n in range(200, 230)
]
FOOTER_DOCS = [(n, f"{random_text(n, 80)}\n{FOOTER}") for n in range(300, 306)]
DUPLICATE_DOCS = [(400, CLEAN_DOCS[0][1].replace(" ", "  ")), (401, CLEAN_DOCS[0][1])]
CONTAMINATED_DOCS = [(500, f"{random_text(500, 300)} {ITEM}")]


def write_corpus(spark, corpus_dir, docs) -> str:
    rows = [(n, text, None, "web", text and len(text) or 0) for n, text in docs]
    labels = [(n, 0) for n, _ in CLEAN_DOCS] + [(n, 1) for n, _ in TOXIC_DOCS]
    tables = {
        "documents": with_placeholder_columns(
            create_local_df(spark, rows, DOCUMENTS_SCHEMA), "row n_lines score"
        ),
        "labels": create_local_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_local_df(
            spark, [(1, ITEM), (2, None)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    docs = (
        CLEAN_DOCS
        + TOXIC_DOCS
        + FOOTER_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + edge_case_documents()
    )
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), docs)
    stage_dfs = [read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialise(stage(spark, stage_dfs[-1], corpus_dir)))
    return stage_dfs


def test_each_filter_removes_expected_content(outputs):
    raw, non_toxic, line_deduped, doc_deduped, decontaminated = (
        to_multiset(df["doc_id", "text"]) for df in outputs[:-1]
    )
    assert non_toxic == raw - to_multiset(TOXIC_DOCS)
    without_footer = [(n, random_text(n, 80)) for n, _ in FOOTER_DOCS[:-1]]
    assert line_deduped == non_toxic - to_multiset(FOOTER_DOCS[:-1]) + to_multiset(
        without_footer
    )
    duplicate_ids = {-2, -1, 9004}
    edge_case_duplicates = {
        doc for doc in edge_case_documents() if doc[0] in duplicate_ids
    } | {(None, None)}
    assert doc_deduped == line_deduped - to_multiset(DUPLICATE_DOCS) - to_multiset(
        edge_case_duplicates
    )
    assert decontaminated == doc_deduped - to_multiset(CONTAMINATED_DOCS)


def test_filters_preserve_schema_and_all_remaining_documents_are_packed(outputs):
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])
    rows = outputs[-2].collect()
    assert all(row.n_chars == len(row.text or "") for row in rows)
    assert {(row.row, row.n_lines, row.score) for row in rows} == {("mine",) * 3}
    assert to_multiset(outputs[-1].filter("piece = 0")[["doc_id"]]) == to_multiset(
        row[:1] for row in rows
    )


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(spark, tmp_path, [])).collect()
        == []
    )
