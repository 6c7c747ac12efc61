"""Pipeline that turns raw documents into training batches.

Removes toxic documents, repeated lines, near duplicates and benchmark-contaminated documents, in
that order, then tokenises and batches the rest. Each stage takes `(spark, docs, sf_dir)`, where
`sf_dir` is a corpus directory as described in `starload.llm.queries`.

Every stage processes the full text, accepts nulls in any column, and returns empty output for empty
input. Duplicate rows are retained until the near-duplicate stage deduplicates them. Extra columns,
whatever their names, pass through unchanged until packing, which ignores them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from starload.llm import queries
from starload.llm.decontamination import drop_contaminated
from starload.llm.line_dedup import drop_repeated_lines
from starload.llm.packing import pack_documents
from starload.llm.simhash import drop_near_duplicates
from starload.llm.tokenizer import Tokenizer
from starload.llm.toxicity import drop_toxic
from starload.scratch import materialise
from starload.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Keep null and empty texts."""
    return drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by many documents and recompute `n_chars` for the affected rows.

    All rows are kept, even those that lose every line.
    """
    cleaned = drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row")),
        **queries.LINE_DEDUP_PARAMS
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_dropped") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return cleaned.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs, **queries.NEAR_DEDUP_PARAMS)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item from `sf_dir`. Keep null and empty texts."""
    return drop_contaminated(docs, queries.load_benchmark_items(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into batched token sequences. A null or empty text yields one end token."""
    return pack_documents(docs, Tokenizer.load())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materialising to a shared Parquet table between stages."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialise(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line or under spark-submit."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training batches."
    )
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the batched token sequences")
    args = parser.parse_args()
    run_pipeline(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
