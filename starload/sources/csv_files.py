"""Line-level I/O for source CSV files, and CSV exports."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id, when
from pyspark.sql.streaming import DataStreamReader

from starload.operators.joins import lookup_join
from starload.operators.records import get_first_lines
from starload.scratch import materialise
from starload.sources.tables import VersionedTable

CRLF = "\r\n"
LINES_PER_FILE = 1_000_000

# These options let any string round-trip through CSV. The line separator is LF because with any
# other separator Spark rewrites the line breaks inside quoted values.
_LOSSLESS_CSV = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV files are not splittable, so cap their size.
    "maxRecordsPerFile": str(LINES_PER_FILE),
}


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    line_sep: str | None = None,
) -> DataFrame:
    """Recursively read the files under `paths` as lines, using `spark.read` or `spark.readStream`.

    CRLF, LF and CR are all line separators by default. If `line_sep` is set, only that one is used.
    Large files are split across tasks; `split_start` is the byte offset of a line's input split.
    """
    text_df = reader.schema("value string").text(
        paths, lineSep=line_sep, recursiveFileLookup=True
    )
    return text_df.selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def with_read_order(lines_df: DataFrame) -> DataFrame:
    """Add `read_order`, which increases within a split and is comparable only within one scan."""
    return lines_df.withColumn("read_order", monotonically_increasing_id())


def read_headers(lines_df: DataFrame, required_col: str) -> DataFrame:
    """Return each file's header from `read_lines` output, or null if it lacks `required_col`.

    Lines without that column name collapse into one group per file, minimizing sort and shuffle.
    """
    is_candidate = col("line_text").rlike(f"(?i){re.escape(required_col)}")
    candidates_df = (
        with_read_order(lines_df.filter("split_start = 0"))
        .groupBy("source_file", when(is_candidate, col("line_text")).alias("line_text"))
        .agg(F.min("read_order").alias("read_order"))
    )
    return get_first_lines(candidates_df, ["source_file"], "read_order")


def with_line_numbers(subset_df: DataFrame, all_lines_df: DataFrame) -> DataFrame:
    """Add a 1-based, per-file `line_no` to a subset of persisted `with_read_order` output."""
    split_keys = ["source_file", "split_start"]
    window = Window.partitionBy("source_file").orderBy("split_start")
    offsets_df = (
        all_lines_df.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("read_order").alias("last_read"))
        .select(
            *split_keys, (F.sum("lines").over(window) - col("last_read")).alias("shift")
        )
    )
    line_no = col("read_order") + col("shift")
    return (
        lookup_join(subset_df, offsets_df, split_keys)
        .withColumn("line_no", line_no)
        .drop("shift")
    )


def write_lines(
    lines_df: DataFrame,
    file_keys: Sequence[str],
    path: str,
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Write `line_text` to CRLF files in `line_no` order, with one subdirectory per source file.

    Files longer than `lines_per_file` are split into parts, each starting with the header, so
    that no single task has to write the whole file.
    """
    headers_df = materialise(get_first_lines(lines_df, file_keys, "line_no"))
    part_index = expr(f"(line_no - header_position) DIV {lines_per_file}")
    parts_df = lookup_join(lines_df, headers_df, file_keys).withColumn(
        "part", part_index
    )
    repeated_headers_df = (
        parts_df.filter("part > 0")
        .selectExpr(
            *file_keys, "part", "header_position AS line_no", "header_text AS line_text"
        )
        .distinct()
    )
    partition_cols = [*file_keys, "part"]
    (
        parts_df.select(repeated_headers_df.columns)
        .union(repeated_headers_df)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
        .write.partitionBy(*partition_cols)
        .text(path, lineSep=CRLF)
    )


def csv_table(spark: SparkSession, location: str) -> VersionedTable:
    """Return a UTF-8 CSV table with headers. Nulls and empty strings both read back as null."""
    return VersionedTable(spark, location, file_format="csv", options=_LOSSLESS_CSV)
