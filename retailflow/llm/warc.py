"""Write web pages to compressed WARC archives, and read archives of any size in parallel.

Each record is a separate gzip member, which makes the files splittable. A task scans its byte range
for the gzip magic number, validates each candidate by decoding it, and reads the records that start
in its range. Tasks open files with PyArrow, so a folder may be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    length,
    lit,
    sequence,
    sha2,
    struct,
    when,
)

from retailflow.llm.frames import broadcast_if_small, unpacked
from retailflow.llm.warc_format import ArchiveReader, encode_record
from retailflow.operators.joins import lookup_join
from retailflow.operators.tasks import map_rows
from retailflow.sources import files
from retailflow.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_PAGE_ID_PATTERN = re.compile(r"-?[0-9]{1,19}")
_RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, refers_to_id string, "
    "page_id long, url string, captured_at string, declared_digest string, payload binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per `page_id`, `url` and `html` row to a new folder; return a file manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the one with the lowest
    `page_id` is stored as a response and the rest as revisits of it. Duplicate rows produce
    duplicate records, and a page with a null id is always a response. Null html is written as
    empty, a null url as `about:blank`, and spaces and control characters in a url are
    percent-encoded. Empty input produces an empty folder.

    Each task writes to a hidden temporary file and renames it to its partition's file name when
    done, so failed or retried tasks leave no partial files or duplicate records.
    """
    spark = pages.sparkSession
    files.create_folder(spark, folder)
    output_path = files.qualify_path(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = coalesce("html", lit("")).cast("binary")
    payloads = pages.select("page_id", "url", payload.alias("payload"))
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    originals = materialize(
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("latest"))
        .filter("original < latest")
        .drop("latest")
    )
    original_id = when(col("original") < col("page_id"), col("original")).alias(
        "original"
    )
    records = lookup_join(payloads, broadcast_if_small(originals), "digest").select(
        "page_id", "url", "payload", "digest", original_id
    )

    def write_partition(rows):
        return _write_file(output_path, (_encode_page(date, *row) for row in rows))

    return materialize(
        map_rows(records, write_partition, "file string, records long, bytes long")
    )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 32 * 1024 * 1024
) -> DataFrame:
    """Read all records from the `.warc.gz` files under `folder`, with one task per `split_bytes`.

    Returns `file`, `offset`, `record_type`, `record_id`, `refers_to_id`, `page_id`, `url`,
    `captured_at`, `declared_digest` and `payload`; missing headers are null. Corrupt bytes produce
    a row of type `damaged`, and reading resumes at the next valid record.
    """
    warc_files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    split_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes).cast("long"))
    splits = warc_files.filter("length > 0").select(
        "path", explode(split_offsets).alias("start")
    )

    def read_splits(rows):
        for path, start in rows:
            yield from _read_range(path, start, start + split_bytes)

    return map_rows(
        splits.repartition(max(splits.count(), 1)), read_splits, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, *inherited_columns: str) -> DataFrame:
    """Copy `inherited_columns` from each response to its revisits, and its page id to `refers_to`.

    These columns are null if the response is missing from `records`. The input is scanned three
    times.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = (
        records.filter("record_type = 'response'")
        .groupBy(col("record_id").alias("refers_to_id"))
        .agg(
            first(struct(col("page_id").alias("refers_to"), *inherited_columns)).alias(
                "response"
            )
        )
    )
    revisits = records.filter(is_revisit).select(
        struct("*").alias("row"), "refers_to_id"
    )
    response_columns = {
        name: col("response")[name] for name in (*inherited_columns, "refers_to")
    }
    non_revisits = records.filter(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return non_revisits.unionByName(
        unpacked(lookup_join(revisits, responses, "refers_to_id"), response_columns)
    )


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def _make_record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}/{date}').urn}>"


def _encode_page(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_id: int | None,
) -> bytes:
    is_revisit = original_id is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(original_id, digest, date) if is_revisit else None
        ),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _write_file(folder: str, gzip_members: Iterator[bytes]) -> Iterator[tuple]:
    first_member = next(gzip_members, None)
    if first_member is None:
        return
    file_system, path = _locate(folder)
    file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{path}/.{uuid4().hex}.draft"
    record_count = 0
    bytes_written = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        for member in chain([first_member], gzip_members):
            record_count, bytes_written = record_count + 1, bytes_written + file.write(
                member
            )
    file_system.move(temp_path, f"{path}/{file_name}")
    yield f"{folder}/{file_name}", record_count, bytes_written


def _read_range(file_uri: str, start: int, end: int) -> Iterator[tuple]:
    file_system, path = _locate(file_uri)
    with file_system.open_input_file(path) as file:
        for offset, record in ArchiveReader(file).records(start, end):
            get_header = record.headers.get if record else {"warc-type": "damaged"}.get
            page_id_match = _PAGE_ID_PATTERN.fullmatch(get_header("page-id", ""))
            yield (
                file_uri,
                offset,
                get_header("warc-type"),
                get_header("warc-record-id"),
                get_header("warc-refers-to"),
                int(page_id_match[0]) if page_id_match else None,
                get_header("warc-target-uri"),
                get_header("warc-date"),
                get_header("warc-payload-digest"),
                record.payload if record else None,
            )
