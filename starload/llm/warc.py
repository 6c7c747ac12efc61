"""Read and write web archives as a chunked record table, so payloads need not fit in memory.

The table has one row per (`record_id`, `chunk_no`). Each row holds its `data` and the running size
and digest of the payload, so the `is_last` row has the totals for the whole payload. Record-level
queries therefore read only the last chunks and never reassemble a payload.
"""

import io
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starload.llm.corpus import text_or_empty
from starload.llm.warc_format import (
    LINE_END,
    REVISIT_PROFILE,
    VERSION,
    Chunk,
    read_payload,
    read_records,
    write_record,
)
from starload.operators.joins import lookup_join
from starload.scratch import materialise
from starload.sources.files import FileSystem

CHUNK_BYTES = 2**16

_PAGE_ID_FIELD = "WARC-Page-ID"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 2**21
_ROW_BYTES = 256
_PAGE_COLUMNS = [
    ("record_id", pa.string()),
    ("page_id", pa.int64()),
    ("url", pa.string()),
]
_RECORD_COLUMNS = [
    (name, pa.string()) for name in ("record_type", "original_id", "stated_digest")
]
_CHUNK_COLUMNS = list(
    zip(Chunk._fields, (pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()))
)


def chunk_pages(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split pages (`page_id`, `url`, `html`) into a chunk table with UTF-8 HTML payloads.

    Null HTML becomes an empty payload, and null ids and URLs stay null. Spaces and control
    characters in URLs are percent-encoded. `record_id` is derived from all three columns, so
    duplicate rows share an id. Long pages are not truncated, empty input gives empty output, and
    other columns are ignored.
    """
    schema = pa.schema(_PAGE_COLUMNS + _CHUNK_COLUMNS)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batch_chunks(
            (row for batch in batches for row in _iter_page_chunks(batch, chunk_bytes)),
            schema,
        )

    payload = text_or_empty("html").cast("binary")
    record_hash = md5(to_json(struct("page_id", "url", xxhash64(payload))))
    # Name-based UUID: replace two hex digits of the MD5 with the version (3) and variant (8).
    uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    records = pages.select(
        format_string("<urn:uuid:%s>", uuid).alias("record_id"),
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
    )
    return records.mapInArrow(chunk_partition, from_arrow_schema(schema))


def write_archives(
    chunks: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 10**9,
    compression_level: int = 4,
) -> None:
    """Write a chunk table to a new folder as `.warc.gz` files of up to roughly `file_bytes` each.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the record with the largest
    `page_id` is written as a response and the rest as revisits. Null ids sort lowest and
    `record_id` breaks ties. Duplicate rows are written once. Files get their final name only when
    complete, so readers never see a failed task's partial output. The folder must be on a file
    system that PyArrow can access.
    """
    file_system = FileSystem(chunks.sparkSession, folder)
    if file_system.glob(f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    file_system.make_folder(folder)
    headers = _build_record_headers(
        chunks, captured_at or datetime.now(timezone.utc), min_revisit_bytes
    )
    all_chunks = headers.unionByName(
        chunks.select("record_id", "chunk_no", "data"), True
    )
    sorted_chunks = all_chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    write_partition = partial(
        _write_files, file_system.qualified(folder), file_bytes, compression_level
    )
    sorted_chunks.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()
    file_system.create_text(f"{folder}/_SUCCESS", "")


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files in a folder into a chunk table, streaming each file.

    The table also includes each record's `record_type`, the `original_id` it refers to, and its
    `stated_digest`. Payloads exclude HTTP headers. A corrupt or truncated file fails the job.
    """
    schema = pa.schema(_PAGE_COLUMNS + _RECORD_COLUMNS + _CHUNK_COLUMNS)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return _batch_chunks(
            (row for path in paths for row in _read_file(path, chunk_bytes)), schema
        )

    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    return files.select("path").mapInArrow(read_partition, from_arrow_schema(schema))


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record from `read_archives`, with its full payload size and digest.

    Revisits take the size and digest of the original response, whose `page_id` is in `refers_to`.
    All three are null if that response is missing. `intact` indicates whether the computed digest
    matches the SHA-1 declared in the record header.
    """
    records = materialise(_select_last_chunks(chunks))
    originals = records.where("record_type = 'response'").select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved_revisits = lookup_join(revisits, originals.distinct(), ["original_id"])
    expected_digest = nullif(
        regexp_extract("stated_digest", "^(?i)sha1:(.+)", 1), lit("")
    )
    return (
        records.where(~is_revisit)
        .unionByName(resolved_revisits, allowMissingColumns=True)
        .withColumn("intact", col("payload_digest") == upper(expected_digest))
        .drop("stated_digest")
    )


def _iter_page_chunks(
    pages: pa.RecordBatch, chunk_bytes: int
) -> Iterator[tuple[tuple, Chunk]]:
    """Yield payload chunks directly from the Arrow buffer, copying only one chunk at a time."""
    for page, payload in zip(
        pages.drop_columns("payload").to_pylist(), pages["payload"]
    ):
        url = page["url"] and _UNSAFE_IN_URL.sub(
            lambda match: quote(match[0]), page["url"]
        )
        data = payload.as_buffer()
        for chunk in read_payload(pa.BufferReader(data), data.size, chunk_bytes):
            yield (page["record_id"], page["page_id"], url), chunk


def _select_last_chunks(chunks: DataFrame) -> DataFrame:
    renames = {"bytes_so_far": "payload_bytes", "digest_so_far": "payload_digest"}
    return (
        chunks.where("is_last")
        .drop("chunk_no", "data", "is_last")
        .withColumnsRenamed(renames)
    )


def _build_record_headers(
    chunks: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    """Build a header row per record, with `is_revisit` and `chunk_no` -1 so that it sorts first."""
    payload_keys = ["payload_digest", "payload_bytes"]
    records = materialise(
        _select_last_chunks(chunks).select("record_id", "page_id", "url", *payload_keys)
    )
    originals = (
        records.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy(*payload_keys)
        .agg(F.max(struct("page_id", "record_id", "url")).alias("original"))
    )
    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    date = lit(captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return lookup_join(records, originals, payload_keys).select(
        "record_id",
        lit(-1).cast("long").alias("chunk_no"),
        _format_record_header(is_revisit, date).cast("binary").alias("data"),
        is_revisit.alias("is_revisit"),
    )


def _format_record_header(is_revisit: Column, date: Column) -> Column:
    def format_header_block(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (
            concat(lit(f"{key}: "), value.cast("string"))
            for key, value in fields.items()
        )
        return concat_ws(LINE_END, lit(first_line), *lines, lit(LINE_END))

    def uri_or_blank(url_col: str) -> Column:
        return coalesce(url_col, lit("about:blank"))

    size = col("payload_bytes")
    http_header = format_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": lit("text/html; charset=utf-8"), "Content-Length": size},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": uri_or_blank("url"),
        _PAGE_ID_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "payload_digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, uri_or_blank("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(size),
    }
    return concat(format_header_block(VERSION, fields), http_header)


def _write_files(
    folder: str, file_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition's sorted chunks. Idempotent: retries produce the same names and bytes."""
    task_context = TaskContext.get()
    file_system, root = _resolve_uri(folder)
    rows = (zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    records = (
        _iter_record_bytes(record)
        for _, record in groupby(chain.from_iterable(rows), itemgetter(0))
    )
    for file_no, first_record in enumerate(records):
        file_name = f"part-{task_context.partitionId():05d}-{file_no:03d}.warc.gz"
        temp_path = f"{root}/.{file_name}.{task_context.taskAttemptId()}"
        with file_system.open_output_stream(temp_path, None, _BATCH_BYTES) as stream:
            for record in chain([first_record], records):
                write_record(stream, record, level)
                if stream.tell() >= file_bytes:
                    break
        file_system.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch({"file": [file_name]})


def _iter_record_bytes(rows: Iterator[tuple]) -> Iterator[bytes]:
    """Yield a record's header, then its deduplicated payload chunks unless it is a revisit."""
    _, prev_chunk_no, header, is_revisit = next(rows)
    yield header
    for _, chunk_no, data, _ in () if is_revisit else rows:
        if chunk_no != prev_chunk_no:
            yield data
        prev_chunk_no = chunk_no


def _read_file(uri: str, chunk_bytes: int) -> Iterator[tuple[tuple, Chunk]]:
    file_system, path = _resolve_uri(uri)
    with io.BufferedReader(file_system.open_input_stream(path), CHUNK_BYTES) as stream:
        for fields, chunk in read_records(stream, chunk_bytes):
            page_id = fields.get(_PAGE_ID_FIELD.lower())
            record = (
                fields.get("warc-record-id"),
                int(page_id) if page_id else None,
                fields.get("warc-target-uri"),
                fields.get("warc-type"),
                fields.get("warc-refers-to"),
                fields.get("warc-payload-digest"),
            )
            yield record, chunk


def _resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe=":/@")
    )


def _batch_chunks(
    rows: Iterable[tuple[tuple, Chunk]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Flatten (record columns, chunk) pairs into rows and yield size-bounded Arrow batches."""
    buffer, buffered_bytes = [], 0
    for record, chunk in rows:
        buffer.append((*record, *chunk))
        buffered_bytes += _ROW_BYTES + len(chunk.data)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
