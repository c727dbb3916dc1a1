"""Read and write directories of `.warc.zst` web archives on the executors.

Files are streamed through Arrow's file systems (local, HDFS, S3, GCS and Azure), so they need not fit in memory.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_extract,
    sha2,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.llm.arrays import sub_batch_slices
from cupel.llm.frames import MAX_BROADCAST_BYTES, join_lookup
from cupel.llm.warc_format import (
    Record,
    WarcError,
    compute_digest,
    format_record,
    read_records,
    start_archive,
)
from cupel.locations import Location

_SUFFIX = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URL_CHARACTERS = "%:/?#[]@!$&'()*+,;="

# Each file's compression dictionary is trained on its first records, up to this many bytes.
_TRAINING_BYTES = 2**20

# Decoded records are flushed to Spark at this batch size, which includes a fixed per-record overhead for headers.
_BATCH_BYTES = 8 * 2**20
_RECORD_OVERHEAD = 1_024

_RECORD_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http_headers", pa.string()),
        ("payload", pa.binary()),
        ("error", pa.string()),
    ]
)


def read_archives(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Recursively read all archives in a directory, returning one row per record.

    Each row has `file`, `offset`, the WARC `headers` keyed by lowercased name, any `http_headers`, and `payload`.
    A corrupt frame, or a record with invalid headers, length or digest, yields a row with an `error` instead and
    does not affect other records. With `strict`, it fails the job. A directory without archives yields no rows.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            filesystem, fs_path = _open_storage(path)
            with io.BufferedReader(
                filesystem.open_input_file(fs_path), _BATCH_BYTES
            ) as stream:
                yield from _iter_record_batches(path, read_records(stream), strict)

    files_df = spark.read.load(
        input_dir, "binaryFile", recursiveFileLookup=True, pathGlobFilter=f"*{_SUFFIX}"
    )
    return files_df.select("path").mapInArrow(decode, from_arrow_schema(_RECORD_SCHEMA))


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    level: int = 3,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a directory that must not already exist.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a response,
    and the others as revisits that refer to it. Null HTML is written as empty and a null URL as `about:blank`.
    Duplicate rows each get a record, and a page without an id is always a response. Other columns are ignored.

    Each task writes one file and renames it on completion, so a retried task overwrites its own output. The
    directory becomes visible only once all files are written. Payloads are shuffled only if the digests of the
    duplicated payloads exceed `max_broadcast_bytes`.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(output_dir)

    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select(
        col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    captures = captures.withColumn("content", unhex(sha2("payload", 256)))
    responses = (
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    refers_to = when(col("page_id") < col("response_id"), col("response_id")).alias(
        "refers_to"
    )
    joined = join_lookup(captures, responses, "content", "page_id", max_broadcast_bytes)
    records = joined.select("page_id", "url", "payload", refers_to)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    parent, _, name = target.qualified().rpartition("/")
    Location(target.spark, parent).write_once(
        name, lambda staging_dir: _write_files(records, staging_dir, date, level)
    )


def records_to_pages(records: DataFrame) -> DataFrame:
    """Convert the response and revisit records written by `write_archives` back to pages.

    The columns are `page_id`, `url`, `html`, `record_type`, `refers_to` (the page a revisit references), and the
    `payload_bytes` and unprefixed `payload_digest` of the full payload. `html` is null for revisits.
    """
    headers = col("headers")
    is_response = headers["warc-type"] == "response"
    content_length = regexp_extract(
        "http_headers", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("bigint")
    return records.where(headers["warc-type"].isin("response", "revisit")).select(
        _parse_page_id(headers["warc-record-id"]).alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        when(is_response, col("payload").cast("string")).alias("html"),
        headers["warc-type"].alias("record_type"),
        _parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
        when(is_response, length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
    )


def _write_files(
    records: DataFrame, output_dir: Location, date: str, level: int
) -> None:
    output_dir.make_folder()
    path = output_dir.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in sub_batch_slices(batch["payload"])
        )
        serialized = (
            _format_page(date=date, **row)
            for sub_batch in sub_batches
            for row in sub_batch.to_pylist()
        )
        samples, sample_bytes = [], 0
        while sample_bytes < _TRAINING_BYTES and (record := next(serialized, None)):
            samples.append(record)
            sample_bytes += len(record)
        if samples:
            dictionary_frame, compressor = start_archive(
                [record[: 2**16] for record in samples], level
            )
            filesystem, base = _open_storage(path)
            temp_path = f"{base}/_{uuid.uuid4().hex}"
            name = f"part-{TaskContext.get().partitionId():06d}{_SUFFIX}"
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as stream:
                stream.write(dictionary_frame)
                stream.writelines(map(compressor.compress, chain(samples, serialized)))
            filesystem.move(temp_path, f"{base}/{name}")
            yield pa.record_batch({"file": [name]})

    records.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()


def _format_page(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": (
            f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URL_CHARACTERS),
        "WARC-Payload-Digest": compute_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEAD.format(len(payload)).encode()
    if refers_to is None:
        return format_record(headers, http_head + payload)
    revisit = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{refers_to}>",
    }
    return format_record(headers | revisit, http_head)


def _parse_page_id(record_id: Column) -> Column:
    return regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")


def _open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe=':/@')}"
    )


def _iter_record_batches(
    path: str, records: Iterator[Record], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for record in records:
        if strict and record.error:
            raise WarcError(f"{path} at byte {record.offset}: {record.error}")
        rows.append({"file": path, **record._asdict()})
        buffered_bytes += len(record.payload or b"") + _RECORD_OVERHEAD
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
