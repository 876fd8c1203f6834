"""Write web pages to WARC archives, and read archives as a table of payload chunks.

A record of any size is read as rows keyed by (record id, chunk number) that include the payload's
running digest, so no task or row has to hold a whole record in memory. Tasks open the archives
through PyArrow's file systems, and the folder must be accessible from all executors.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    least,
    lit,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelstats.llm.joins import join_results
from panelstats.llm.warc_format import read_chunks, write_record
from panelstats.operators.joins import with_group_summary
from panelstats.sources.folders import Location, PathLike
from panelstats.sources.scratch import ScratchFolder, materialize

MIN_REVISIT_BYTES = 100
CHUNK_SIZE = 2**16
SEGMENT_SIZE = 8 * 2**20
ARCHIVE_SIZE = 2**30
BATCH_SIZE = 4 * 2**20
PAGE_ID_HEADER = "warc-page-id"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_PUNCTUATION = ":/?#[]@!$&'()*+,;=%"
GZIP_MAGIC = b"\x1f\x8b"
SEGMENT_SCHEMA = "path string, offset long, length long"
CHUNK_SCHEMA = """record_id string, chunk_no int, is_last boolean, headers map<string, string>,
    data binary, bytes_so_far long, digest_so_far string"""


def write_archives(
    pages_df: DataFrame,
    folder: PathLike,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    segment_size: int = SEGMENT_SIZE,
    archive_size: int = ARCHIVE_SIZE,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the manifest.

    The payload is the UTF-8 encoded html, with null treated as empty. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: pages with the smallest id (nulls last) are written as
    response records and the rest as revisit records. Duplicate rows produce duplicate records, a
    null url becomes ``about:blank``, and empty input produces no archive.

    The manifest lists record-aligned segments that can be read in parallel. It is stored in
    ``folder/_manifest``, which must not exist yet. Each task attempt writes its own files, and only
    those of the attempt that Spark commits are listed, so retries do not duplicate records.
    """
    spark = pages_df.sparkSession
    output_path = _qualify_path(spark, folder)
    records = _build_records(pages_df)
    records = join_results(
        records, _find_revisits(records, min_revisit_bytes), ["record_id"], sparse=True
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_partition,
        folder=output_path,
        date=date,
        segment=segment_size,
        archive=archive_size,
    )
    records.mapInArrow(write, SEGMENT_SCHEMA).write.parquet(
        f"{output_path}/_manifest/segments"
    )
    return read_manifest(spark, output_path)


def read_manifest(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Read the segment manifest that ``write_archives`` wrote to the folder."""
    return spark.read.schema(SEGMENT_SCHEMA).parquet(f"{folder}/_manifest/segments")


def list_archives(spark: SparkSession, folder: PathLike) -> DataFrame:
    """List each ``.warc`` and ``.warc.gz`` file under a folder without a manifest as one segment."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files_df = spark.read.load(str(folder), "binaryFile", **options)
    return files_df.selectExpr("path", "0L AS offset", "length")


def read_archives(segments: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Read the segments' records as a table of chunks with the columns of ``warc_format.Chunk``.

    An empty payload produces one empty chunk. A corrupt archive fails the job with an error that
    names the file.
    """
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))
    total_bytes = (
        segments.agg(F.sum(least("length", lit(SEGMENT_SIZE)))).first()[0] or 0
    )
    repartitioned_df = segments.select("path", "offset", "length").repartition(
        1 + total_bytes // SEGMENT_SIZE
    )
    return repartitioned_df.mapInArrow(
        partial(_read_partition, size=chunk_size, schema=schema), CHUNK_SCHEMA
    )


def describe_records(chunks_df: DataFrame) -> DataFrame:
    """Return one row per record, with the full payload's size and digest taken from its last chunk.

    For a revisit record, both come from the referenced record, whose page id is in ``refers_to``.
    If the referenced record is missing, all three are null.
    """
    get_header = col("headers").getItem
    is_revisit = col("record_type").eqNullSafe("revisit")
    records = chunks_df.where("is_last").select(
        "record_id",
        get_header(PAGE_ID_HEADER).try_cast("long").alias("page_id"),
        get_header("warc-target-uri").alias("url"),
        get_header("warc-type").alias("record_type"),
        when(is_revisit, get_header("warc-refers-to"))
        .otherwise(col("record_id"))
        .alias("source"),
        (col("chunk_no") + 1).alias("n_chunks"),
        "bytes_so_far",
        "digest_so_far",
    )
    source_record = F.min(
        when(~is_revisit, struct("page_id", "bytes_so_far", "digest_so_far"))
    )
    resolved_df = with_group_summary(
        materialize(records), ["source"], {"full": source_record}, ["record_id"]
    )
    return resolved_df.select(
        "page_id",
        col("full.bytes_so_far").alias("payload_bytes"),
        col("full.digest_so_far").alias("payload_digest"),
        "record_type",
        when(is_revisit, col("full.page_id")).alias("refers_to"),
        "record_id",
        "url",
        "n_chunks",
    )


def _qualify_path(spark: SparkSession, folder: PathLike) -> str:
    fs, path = Location(spark, folder).hadoop()
    return fs.makeQualified(path).toString()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@"))


def _build_records(pages_df: DataFrame) -> DataFrame:
    """Return each page with its payload, digest and a record id hashed from page id, url and digest."""
    payload = coalesce("html", lit("")).cast("binary")
    payloads_df = pages_df.select("page_id", "url", payload.alias("payload"))
    record_hash = sha2(to_json(struct("page_id", "url", "digest")), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    record_id = regexp_replace(record_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")
    return payloads_df.withColumn("digest", sha2("payload", 256)).withColumn(
        "record_id", record_id
    )


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Return a materialized table mapping each revisit record to its original's id and url."""
    eligible_df = records.where(F.length("payload") >= min_bytes).drop("payload")
    aggregates = {
        "first": F.min(struct(isnull("page_id"), "page_id", "url", "record_id"))
    }
    with ScratchFolder(records.sparkSession) as scratch:
        grouped_df = with_group_summary(
            scratch.hold(eligible_df), ["digest"], aggregates, ["record_id"]
        )
        duplicates_df = grouped_df.where("NOT page_id <=> first.page_id")
        revisits_df = duplicates_df.selectExpr(
            "record_id", "first.record_id first_id", "first.url first_url"
        )
        return materialize(revisits_df.distinct())


def _write_partition(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    date: str,
    segment: int,
    archive: int,
) -> Iterator[pa.RecordBatch]:
    records = chain.from_iterable(
        zip(batch.drop_columns("payload").to_pylist(), batch["payload"])
        for batch in batches
    )
    for first_record in records:
        filename = (
            f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        )
        fs, fs_path = _resolve_filesystem(folder)
        fs.create_dir(fs_path)
        offsets = [0]
        with fs.open_output_stream(f"{fs_path}/{filename}", None, BATCH_SIZE) as file:
            for record, payload in chain([first_record], records):
                if file.tell() - offsets[-1] >= segment:
                    offsets.append(file.tell())
                _write_page(file, record, memoryview(payload.as_buffer()), date)
                if file.tell() >= archive:
                    break
            offsets.append(file.tell())
        lengths = [end - start for start, end in zip(offsets, offsets[1:])]
        paths = [f"{folder}/{filename}"] * len(lengths)
        yield pa.record_batch(
            {"path": paths, "offset": offsets[:-1], "length": lengths}
        )


def _write_page(
    file: pa.NativeFile, record: dict, payload: memoryview, date: str
) -> None:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _as_uri(record["url"]),
        "WARC-Payload-Digest": f"sha256:{record['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if record["page_id"] is not None:
        headers["WARC-Page-ID"] = record["page_id"]
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = [f"{http_headers}Content-Length: {len(payload)}\r\n\r\n".encode()]
    if record["first_id"] is None:
        block.append(payload)
    else:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record["first_id"],
            "WARC-Refers-To-Target-URI": _as_uri(record["first_url"]),
            "WARC-Refers-To-Date": date,
        }
    write_record(file, headers, *block)


def _as_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=URI_PUNCTUATION)


def _read_partition(
    batches: Iterable[pa.RecordBatch], size: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
        for chunk in _read_segment(**segment, size=size):
            buffer.append(chunk)
            buffered_bytes += len(chunk.data) + sum(map(len, chunk.headers.values()))
            if buffered_bytes >= BATCH_SIZE:
                yield pa.record_batch(list(zip(*buffer)), schema=schema)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _read_segment(path: str, offset: int, length: int, size: int) -> Iterator:
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_file(fs_path) as file:
        stream = file.get_stream(offset, length)
        if file.read_at(len(GZIP_MAGIC), offset) == GZIP_MAGIC:
            stream = pa.CompressedInputStream(stream, "gzip")
        try:
            yield from read_chunks(io.BufferedReader(stream, CHUNK_SIZE), size)
        except (OSError, ValueError) as error:
            raise ValueError(
                f"Could not read {path} from byte {offset}: {error}"
            ) from error
