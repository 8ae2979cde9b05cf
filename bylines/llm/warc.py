"""Read and write WARC archives using a chunk table.

Each WARC record is stored as one or more rows keyed by (``record_id``, ``chunk_no``). A row holds one payload chunk
plus the cumulative payload length and SHA-1. The last row therefore has everything needed for the record header, and
payloads of any size can be streamed between archives and tables without being fully loaded into memory.

Tasks open the archives directly, so directories must be on a file system supported by PyArrow: a shared mount, HDFS,
S3, Google Cloud Storage or Azure.
"""

import io
import math
import re
import uuid
import zlib
from collections import namedtuple
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from itertools import chain, groupby
from operator import attrgetter
from urllib.parse import quote, unquote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, regexp_extract

from bylines.llm.arrays import map_rows
from bylines.llm.warc_format import (
    END_OF_RECORD,
    HTTP_RESPONSE_CONTENT_TYPE,
    IDENTICAL_PAYLOAD_PROFILE,
    DamagedArchiveError,
    format_digest,
    iter_chunks,
    format_header,
    iter_records,
    escape_target_uri,
)
from bylines.operators.skew import Lookup
from bylines.sources import folders
from bylines.workspace import Workspace

CHUNK_BYTES = 2**16

CHUNK_SCHEMA = (
    "record_id string, position long, record_type string, url string, date string, refers_to string, "
    "declared_digest string, http_head binary, "
    "chunk_no int, last boolean, payload_bytes long, digest string, data binary"
)

_HTML_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_Piece = namedtuple("_Piece", "record_id chunk_no digest data head")


def chunk_pages(
    pages: DataFrame, fetched_at: datetime, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Convert pages (``page_id``, ``url``, ``html``) to a chunk table of response records.

    ``position`` is the page ID and the payload is the UTF-8 encoded HTML. Null HTML is treated as empty and produces
    one empty chunk. Rows share a record ID only if all three columns match, even when the page ID is null. Other
    columns are ignored.
    """
    date = fetched_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def add_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for record_id, page_id, url, length, chunk_no, data in rows:
            if chunk_no == 0:
                record = (
                    record_id,
                    page_id,
                    "response",
                    url,
                    date,
                    None,
                    None,
                    _HTML_HEAD % length,
                )
                digest = sha1()
            digest.update(data)
            end = chunk_no * chunk_bytes + len(data)
            yield *record, chunk_no, end == length, end, format_digest(digest), data

    # Split the payload in Spark so Python only receives chunks. The single-element array ensures it is encoded once.
    chunks_sql = f"""transform(array(binary(coalesce(html, ''))), payload -> transform(
        sequence(1, greatest(length(payload), 1), {chunk_bytes}), start -> substr(payload, start, {chunk_bytes})))[0]"""
    chunks = pages.selectExpr(
        "concat('urn:page:', coalesce(string(page_id), ''), ':', hex(xxhash64(isnull(url), url, html))) AS record_id",
        "bigint(page_id)",
        "string(url)",
        "coalesce(octet_length(html), 0) AS length",
        f"posexplode({chunks_sql})",
    )
    return map_rows(chunks, add_digests, CHUNK_SCHEMA)


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page ID from a record ID generated by ``chunk_pages``."""
    return regexp_extract(record_id_col, r"^urn:page:(-?\d+):", 1).try_cast("long")


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**30,
    level: int = 3,
) -> DataFrame:
    """Write a chunk table's responses to a new directory as ``.warc.gz`` files; return ``file`` and ``records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by length and digest. The record with the lowest
    position (nulls last, ties broken by record ID) stores the payload, and the rest become revisit records. Duplicate
    chunks are ignored; a missing or corrupt chunk fails the job. A null URL is written as ``about:blank``. Empty input
    produces a directory with no archives.

    Each record is a separate gzip member, and each file holds up to roughly ``archive_bytes`` of payload. Files are
    moved to their final name only when complete, and a retried task writes identical bytes. ``_manifest/_SUCCESS``
    marks the directory as complete.
    """
    spark = chunks.sparkSession
    if folders.entries(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    output_dir = folders.qualify_path(spark, output_dir)
    responses = chunks.filter("record_type = 'response'")
    with Workspace(spark, "warc-heads") as workspace:
        headers, stats = workspace.keep_measured(
            responses.filter("last").drop("data"), size=F.sum("payload_bytes")
        )
        # Emit each header as chunk -1 so it sorts ahead of its record's chunks, which avoids joining the payloads.
        header_rows = _mark_revisits(headers, min_revisit_bytes, workspace).selectExpr(
            "record_id",
            "-1 AS chunk_no",
            "digest",
            "struct(url, date, http_head, payload_bytes, original) AS head",
        )
        combined = responses.select(*_Piece._fields[:-1]).unionByName(
            header_rows, allowMissingColumns=True
        )
        num_files = max(
            math.ceil((stats["size"] or 0) / archive_bytes),
            spark.sparkContext.defaultParallelism,
        )
        sorted_chunks = combined.repartition(
            num_files, "record_id"
        ).sortWithinPartitions("record_id", "chunk_no")
        manifest = map_rows(
            sorted_chunks,
            lambda rows: _write_archive(rows, output_dir, level),
            "file string, records long",
        )
        manifest.write.parquet(f"{output_dir}/_manifest")
    return spark.read.schema(manifest.schema).parquet(f"{output_dir}/_manifest")


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files at ``path`` into a chunk table.

    ``position`` is the record's index within its file. The payload of an HTTP record is the raw bytes after its
    ``http_head``. A truncated or malformed file fails the job with an error that names the file.
    """

    def read_partition(files: Iterator[tuple]) -> Iterator[tuple]:
        for (uri,) in files:
            try:
                yield from _read_archive(unquote(uri), chunk_bytes)
            except (DamagedArchiveError, OSError) as error:
                raise DamagedArchiveError(f"{uri}: {error}") from error

    archive_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return map_rows(
        archive_files.select("_metadata.file_path"), read_partition, CHUNK_SCHEMA
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row of metadata per record.

    Columns include ``record_id``, ``record_type``, ``url``, ``refers_to``, ``payload_bytes`` and ``payload_digest``.
    Length and digest are computed from the bytes read. A revisit takes them from the record it refers to, or has
    nulls if that record is missing. ``intact`` indicates whether the digest matches the one declared in the header,
    and ``chunks`` is the record's number of chunks.
    """
    workspace = Workspace(chunks.sparkSession, "warc-records")
    records = workspace.keep(chunks.filter("last").drop("data", "http_head"))
    revisits = records.filter("record_type <=> 'revisit'")
    non_revisits = records.filter("NOT record_type <=> 'revisit'")
    payloads = non_revisits.selectExpr(
        "record_id AS refers_to", "struct(payload_bytes, digest) AS payload"
    )
    referenced = (
        revisits.groupBy("refers_to")
        .count()
        .join(payloads, "refers_to")
        .groupBy("refers_to", "count")
    )
    lookup = Lookup(
        workspace, referenced.agg(F.min("payload").alias("payload")), "refers_to"
    )
    resolved = lookup.attach(
        revisits.drop("payload_bytes", "digest"),
        "payload.*",
        spread_by="record_id",
        how="left",
    )
    return non_revisits.unionByName(resolved).selectExpr(
        "record_id",
        "record_type",
        "url",
        "refers_to",
        "payload_bytes",
        "digest AS payload_digest",
        "digest = declared_digest AS intact",
        "chunk_no + 1 AS chunks",
    )


def _mark_revisits(
    headers: DataFrame, min_bytes: int, workspace: Workspace
) -> DataFrame:
    """Add an ``original`` column with the record each duplicate refers to, or null for all other records."""
    keyed = headers.withColumn("payload", concat_ws(":", "digest", "payload_bytes"))
    first = expr(
        "min(struct(isnull(position) AS unplaced, position, record_id, url, date)) AS first"
    )
    groups = (
        keyed.filter(col("payload_bytes") >= min_bytes)
        .groupBy("payload")
        .agg(first, count("*").alias("count"))
    )
    lookup = Lookup(workspace, groups.filter("count > 1"), "payload")
    joined = lookup.attach(keyed, "first", spread_by="record_id", how="left")
    return joined.withColumn(
        "original", expr("if(first.record_id <> record_id, first, null)")
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def _write_archive(
    rows: Iterator[tuple], output_dir: str, level: int
) -> Iterator[tuple]:
    if (first_row := next(rows, None)) is None:
        return
    file_system, path = _resolve_filesystem(output_dir)
    file_name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(path)
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        for _, chunks in groupby(
            map(_Piece._make, chain([first_row], rows)), attrgetter("record_id")
        ):
            compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
            for data in _serialise_record(
                next(group) for _, group in groupby(chunks, attrgetter("chunk_no"))
            ):
                file.write(compressor.compress(data))
            file.write(compressor.flush())
            record_count += 1
    file_system.move(temp_path, f"{path}/{file_name}")
    yield file_name, record_count


def _serialise_record(chunks: Iterator[_Piece]) -> Iterator[bytes]:
    header_row = next(chunks)
    if header_row.head is None:
        raise DamagedArchiveError(f"{header_row.record_id} lacks its last chunk")
    original = header_row.head["original"]
    http_header = header_row.head["http_head"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{header_row.record_id}>",
        "WARC-Date": header_row.head["date"],
        "WARC-Target-URI": escape_target_uri(header_row.head["url"]),
        "WARC-Payload-Digest": f"sha1:{header_row.digest}",
        "Content-Type": (
            HTTP_RESPONSE_CONTENT_TYPE if http_header else "application/octet-stream"
        ),
        "Content-Length": len(http_header)
        + (0 if original else header_row.head["payload_bytes"]),
    }
    if original:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = f"<{original['record_id']}>"
        fields["WARC-Refers-To-Target-URI"] = escape_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = original["date"]
    yield format_header(fields) + http_header
    if not original:
        digest = sha1()
        for chunk in chunks:
            digest.update(chunk.data)
            yield chunk.data
        if format_digest(digest) != header_row.digest:
            raise DamagedArchiveError(
                f"the chunks of {header_row.record_id} do not match their digest"
            )
    yield END_OF_RECORD


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[tuple]:
    file_system, path = _resolve_filesystem(uri)
    with io.BufferedReader(
        file_system.open_input_stream(path, compression="detect"), 2**18
    ) as stream:
        for position, (fields, http_header, length) in enumerate(iter_records(stream)):
            algorithm, _, declared_digest = fields.get(
                "warc-payload-digest", ""
            ).partition(":")
            record = (
                fields.get("warc-record-id", "").strip("<>"),
                position,
                fields.get("warc-type"),
                fields.get("warc-target-uri", "").strip("<>") or None,
                fields.get("warc-date"),
                fields.get("warc-refers-to", "").strip("<>") or None,
                declared_digest if algorithm.lower() == "sha1" else None,
                http_header,
            )
            yield from (
                record + chunk for chunk in iter_chunks(stream, length, chunk_bytes)
            )
