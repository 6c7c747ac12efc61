"""Tests for WARC round trips and for reading and writing without buffering a whole record."""

import gzip
import hashlib
import io
import tracemalloc
from base64 import b32encode
from collections import defaultdict
from datetime import datetime, timezone
from itertools import repeat

import pytest

from starload.llm import queries
from starload.llm.expected import ARCHIVED_PAGES_SQL
from starload.llm.warc import (
    chunk_pages,
    read_archives,
    build_record_index,
    write_archives,
)
from starload.llm.warc_format import read_records, write_record
from starload.operators.frames import create_local_df
from tests.comparison import assert_matches_sql, to_multiset
from tests.llm.builders import random_text, with_placeholder_columns

# Synthetic page content that mimics a WARC record boundary.
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\né"


def make_pages_df(spark, rows):
    return create_local_df(spark, rows, "page_id bigint, url string, html string")


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def test_payloads_round_trip_in_chunks_with_running_digests(spark, tmp_path):
    pages = [
        (n, f"http://example.org/{n}", random_text(n, 60 * n) + FAKE_WARC_RECORD)
        for n in range(12)
    ]
    archive_dir = str(tmp_path / "with space")
    write_archives(
        chunk_pages(make_pages_df(spark, pages), 700), archive_dir, file_bytes=2000
    )
    assert len(list(tmp_path.glob("*/*.warc.gz"))) > 3
    payloads = defaultdict(bytes)
    for chunk in read_archives(spark, archive_dir, 500).orderBy("chunk_no").collect():
        payloads[chunk.page_id, chunk.url] += chunk.data
        payload_prefix = payloads[chunk.page_id, chunk.url]
        assert len(chunk.data) <= 500
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload_prefix),
            digest(payload_prefix),
        )
    assert payloads == {(n, url): html.encode() for n, url, html in pages}


def test_record_layout_matches_warc_spec(spark, tmp_path):
    chunks_df = chunk_pages(make_pages_df(spark, [(1, "http://example.org/", "<p>é")]))
    write_archives(chunks_df, str(tmp_path), datetime(2024, 5, 6, tzinfo=timezone.utc))
    (archive_path,) = tmp_path.glob("*.warc.gz")
    assert gzip.decompress(archive_path.read_bytes()).decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: {chunks_df.first().record_id}",
        "WARC-Date: 2024-05-06T00:00:00Z",
        "WARC-Target-URI: http://example.org/",
        "WARC-Page-ID: 1",
        f"WARC-Payload-Digest: sha1:{digest('<p>é'.encode())}",
        "Content-Type: application/http; msgtype=response",
        "Content-Length: 83",
        "",
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: 5",
        *("", "<p>é", "", ""),
    ]
    with pytest.raises(FileExistsError):
        write_archives(chunks_df, str(tmp_path))


def test_only_duplicates_meeting_min_size_become_revisits_of_max_page_id(
    spark, without_broadcasts, tmp_path
):
    pages = [
        (n, "http://example.org/", "tiny" if n < 2 else "shared") for n in range(40)
    ]
    write_archives(
        chunk_pages(make_pages_df(spark, pages)), str(tmp_path), min_revisit_bytes=5
    )
    index_df = build_record_index(read_archives(spark, str(tmp_path)))
    assert sorted(
        index_df["page_id", "record_type", "refers_to", "payload_bytes"].collect()
    ) == [
        *((n, "response", None, 4) for n in range(2)),
        *((n, "revisit", 39, 6) for n in range(2, 39)),
        (39, "response", None, 6),
    ]


def test_edge_cases_and_column_name_collisions(spark, tmp_path):
    long_text = random_text("long", 300_000)
    pages = [
        (1, None, None),
        (2, "a b\r\nX: 1", ""),
        (None, "u", long_text),
        *[(3, "u", long_text)] * 2,
    ]
    pages_df = with_placeholder_columns(
        make_pages_df(spark, pages), "record_id payload data"
    )
    write_archives(chunk_pages(pages_df), str(tmp_path))
    index_df = build_record_index(read_archives(spark, str(tmp_path)))
    assert to_multiset(
        index_df["page_id", "url", "refers_to", "payload_digest", "intact"]
    ) == to_multiset(
        [
            (1, "about:blank", 2, digest(b""), True),
            (2, "a%20b%0D%0AX:%201", None, digest(b""), True),
            (None, "u", 3, digest(long_text.encode()), True),
            (3, "u", None, digest(long_text.encode()), True),
        ]
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(chunk_pages(make_pages_df(spark, [])), str(tmp_path))
    assert build_record_index(read_archives(spark, str(tmp_path))).collect() == []


def test_streams_large_record_with_bounded_memory(tmp_path):
    chunk, num_chunks = bytes(2**16), 1000
    header = (
        f"WARC/1.0\r\nContent-Length:\r\n {len(chunk) * num_chunks}\r\n\r\n".encode()
    )
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as stream:
        write_record(stream, [header, *repeat(chunk, num_chunks)], level=1)
    with gzip.open(tmp_path / "huge.warc.gz") as stream:
        cumulative_sizes = [
            payload_chunk.bytes_so_far
            for _, payload_chunk in read_records(stream, len(chunk))
        ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert cumulative_sizes[-1] == len(chunk) * num_chunks and peak_bytes < 2**21


# Synthetic inputs: a truncated record, a record without Content-Length, and non-WARC data.
@pytest.mark.parametrize(
    "damaged",
    [b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort", b"WARC/1.1\r\n\r\n", b"<html>"],
)
def test_rejects_malformed_archive(damaged):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(damaged), 4))


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.archived_pages(spark, small_dir), ARCHIVED_PAGES_SQL, small_dir
    )
