"""Round-trip and reference SQL tests for WARC archives. The corrupt archives are synthetic."""

import base64
import gzip
import io
import tracemalloc
from collections import Counter
from hashlib import sha1, sha256

import duckdb
import pytest

from panelstats.llm import queries, warc
from panelstats.llm.warc_format import read_chunks, write_record
from tests.llm.corpora import make_edge_case_rows, make_pages_df, passage
from tests.support import assert_same_rows, connect_duckdb, collect_sorted, sample_dir

COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def make_external_record(payload: bytes, digest_input: bytes) -> bytes:
    digest = base64.b32encode(sha1(digest_input).digest()).decode()
    header = f"""WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:{len(payload)}>\r
WARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(payload)}\r\n\r\n"""
    return header.encode() + payload + b"\r\n\r\n"


def test_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    expected = (
        connect_duckdb(data_dir)
        .sql(queries.get_reference_sql("warc_round_trip"))
        .to_arrow_table()
    )
    assert_same_rows(queries.warc_round_trip(spark, data_dir), expected)


def test_revisits_and_edge_cases_round_trip_across_segments_and_files(spark, tmp_path):
    html_rows = [
        *make_edge_case_rows(),
        (7, "é" * 50),
        (3, "é" * 50),
        (7, "é" * 50),
        (4, "x" * 99),
        (5, "x" * 99),
    ]
    html_rows += [(20 + n, "\r\n\r\nWARC/1.1\r\n" * 20) for n in range(40)]
    urls = [None, "", "http://a.example/é b\r\nWARC-Type: x", "http://a.example/1"]
    pages_df = make_pages_df(
        spark,
        [(page_id, urls[i % 4], html) for i, (page_id, html) in enumerate(html_rows)],
    )
    segments_df = warc.write_archives(
        pages_df, tmp_path / "a b", segment_size=1000, archive_size=4000
    )
    actual = (
        warc.describe_records(warc.read_archives(segments_df))
        .select(*COLUMNS)
        .toArrow()
    )
    connection = duckdb.connect().register("pages", pages_df.toArrow())
    expected = connection.sql(
        queries.get_reference_sql("warc_round_trip")
    ).to_arrow_table()
    assert_same_rows(actual, expected)
    assert Counter(actual["refers_to"].drop_null().to_pylist()) == {
        20: 39,
        3: 2,
        9050: 1,
    }
    assert segments_df.count() > len(list((tmp_path / "a b").glob("*.warc.gz"))) > 3


def test_query_matches_python_reference_regardless_of_url_length(spark, tmp_path):
    htmls = [None, "short", "short", *(passage(n % 4, 30) for n in range(12))]
    rows = [(90 - i, f"http://a.example/{i}", html) for i, html in enumerate(htmls)]
    rows.append((1, "http://a.example/" + "x" * 1_200_000, htmls[-1]))
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *record_fields)
        )
    assert collect_sorted(queries.warc_round_trip(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("line_bytes", [2**20 - 1, 2**20, 3 * 2**20 + 5])
def test_oversized_http_header_is_excluded_from_payload(line_bytes):
    buffer = io.BytesIO()
    header = b"HTTP/1.1 200 OK\r\n" + b"X: ".ljust(line_bytes) + b"\r\n\r\n"
    write_record(buffer, {"Content-Type": "application/http"}, header, b"body")
    (chunk,) = read_chunks(gzip.open(io.BytesIO(buffer.getvalue())), 2**16)
    assert chunk.data == b"body"


def test_chunks_reassemble_payload_and_include_running_digest(spark, tmp_path):
    payload = f"é{passage(1, 500)}".encode()
    segments_df = warc.write_archives(
        make_pages_df(spark, [(1, None, payload.decode())]), tmp_path
    )
    chunks = sorted(
        warc.read_archives(segments_df, 1000).collect(),
        key=lambda chunk: chunk.chunk_no,
    )
    assert b"".join(chunk.data for chunk in chunks) == payload and len(chunks) > 3
    assert [chunk.is_last for chunk in chunks] == [False] * (len(chunks) - 1) + [True]
    assert all(
        c.digest_so_far == sha256(payload[: c.bytes_so_far]).hexdigest() for c in chunks
    )
    header, block = gzip.decompress(next(tmp_path.glob("*.gz")).read_bytes()).split(
        b"\r\n\r\n", 1
    )
    assert header.startswith(b"WARC/1.1\r\n")
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))


def test_ignores_files_from_failed_task_attempts(spark, tmp_path):
    truncated_archive = gzip.compress(make_external_record(b"a", b"a"))[:-9]
    (tmp_path / "part-00000-lost.warc.gz").write_bytes(truncated_archive)
    warc.write_archives(make_pages_df(spark, [(1, None, "kept")]), tmp_path)
    assert collect_sorted(
        warc.read_archives(warc.read_manifest(spark, tmp_path)), "data"
    ) == [(b"kept",)]


def test_reads_large_record_with_bounded_memory():
    buffer = io.BytesIO()
    write_record(buffer, {"WARC-Type": "resource"}, *[bytes(2**20)] * 64)
    tracemalloc.start()
    sizes = [
        c.bytes_so_far
        for c in read_chunks(gzip.open(io.BytesIO(buffer.getvalue())), 2**16)
    ]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes[-1] == 64 * 2**20 and peak < 2 * 2**20


def test_reads_archives_from_external_writers(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(
        make_external_record(b"one", b"one") + make_external_record(b"", b"")
    )
    (tmp_path / "packed.warc.gz").write_bytes(
        gzip.compress(make_external_record(b"three", b"three"))
    )
    chunks_df = warc.read_archives(warc.list_archives(spark, tmp_path))
    expected = [("<urn:x:0>", b""), ("<urn:x:3>", b"one"), ("<urn:x:5>", b"three")]
    assert collect_sorted(chunks_df, "record_id", "data") == expected


@pytest.mark.parametrize(
    ("archive", "message"),
    [
        (make_external_record(b"changed", b"declared"), "digest"),
        (make_external_record(b"payload", b"payload")[:-6], "cut short"),
        (b"<html>", "starts with"),
        (b"WARC/1.1\r\n\r\n", "length"),
    ],
)
def test_corrupt_archive_raises(archive, message):
    with pytest.raises(ValueError, match=message):
        list(read_chunks(io.BytesIO(archive), 4))


def test_empty_input(spark, tmp_path):
    segments_df = warc.write_archives(make_pages_df(spark, []), tmp_path)
    assert warc.describe_records(warc.read_archives(segments_df)).collect() == []
