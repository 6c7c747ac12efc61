"""Ready-to-run jobs that each apply one operator to a corpus folder with production settings.

The folder is never modified. It contains one `NAME.parquet` for each of these tables:

- `documents` (doc_id, text, lang, source, n_chars), and `labels` (doc_id, toxic) for a subset;
- `benchmark` (item_id, text), the test items that must be excluded from training;
- `conversations` (conv_id, turn, role, text);
- `pages` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    sha2,
    substr,
)

from starload.llm.corpus import in_fold, text_or_empty
from starload.llm.decontamination import find_leaks
from starload.llm.line_dedup import drop_repeated_lines
from starload.llm.lm_scoring import score_documents
from starload.llm.packing import pack_documents
from starload.llm.sharding import document_size, shard_documents
from starload.llm.simhash import find_near_duplicate_groups
from starload.llm.tokenizer import Tokenizer
from starload.llm.toxicity import fit_toxicity_model, toxicity_score
from starload.llm.warc import (
    chunk_pages,
    read_archives,
    build_record_index,
    write_archives,
)
from starload.llm.window_classifier import WindowClassifier
from starload.scratch import new_scratch_folder

LINE_DEDUP_PARAMS = {"min_chars": 40, "min_documents": 5, "keep": "last"}
NEAR_DEDUP_PARAMS = {"shingle_words": 4, "max_distance": 4}
NUM_SHARDS = 8
TOXICITY_THRESHOLD = 0.7
# Folds held out from each model's training set for evaluation.
TOXICITY_HOLDOUT = {"folds": 3, "fold": 1}
LANGUAGE_MODEL_HOLDOUT = {"folds": 7, "fold": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load benchmark items, treating the last sentence of a multi-sentence item as its answer."""
    leading_sentences = regexp_extract("text", r"(?s)^(.*[.?!\n])\s+\S", 1)
    question = coalesce(nullif(leading_sentences, lit("")), "text")
    return read_table(spark, data_dir, "benchmark").select(
        "item_id",
        question.alias("question"),
        substr("text", length(question) + 1).alias("answer"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> WindowClassifier:
    """Train a toxicity classifier on the labelled documents, excluding the holdout fold."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity_model(docs, labels.filter(~in_fold(**TOXICITY_HOLDOUT)))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document quotes the item."""
    return find_leaks(
        read_table(spark, data_dir, "documents"), load_benchmark_items(spark, data_dir)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and its deduplicated text's SHA-256."""
    deduplicated_df = drop_repeated_lines(
        read_table(spark, data_dir, "documents"), **LINE_DEDUP_PARAMS
    )
    digest = sha2(text_or_empty(), 256)
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes."""
    docs = read_table(spark, data_dir, "documents")
    docs_with_stats = docs.withColumns(
        {"size": document_size(), "text_crc32": crc32(text_or_empty())}
    )
    return shard_documents(docs_with_stats, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of them from training."""
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        in_fold(**TOXICITY_HOLDOUT).alias("held_out"),
        toxicity_score(train_toxicity_model(spark, data_dir)).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive pages to a scratch folder, deduplicating payloads, then read and index them."""
    archive_dir = new_scratch_folder(spark, "archives")
    write_archives(
        chunk_pages(read_table(spark, data_dir, "pages")),
        archive_dir,
        min_revisit_bytes=0,
    )
    return build_record_index(read_archives(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents and assign each sequence a length bucket, batch and position."""
    return pack_documents(read_table(spark, data_dir, "documents"), Tokenizer.load())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), **NEAR_DEDUP_PARAMS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's log probability, holding out a seventh of them from training."""
    is_held_out = in_fold(**LANGUAGE_MODEL_HOLDOUT)
    scores = score_documents(
        read_table(spark, data_dir, "documents"), training=~is_held_out
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])
