"""Write, normalize and read WARC 1.1 web archives.

An archive compressed as one gzip stream is not splittable, so a single task must read it from the
start. `normalize_archives` decompresses it once, rewrites each record as a separate gzip member,
and writes a sidecar offset index. This allows random access and parallel reads of one file.

Tasks stream files through PyArrow, so folders must be on a filesystem that it also supports: a
shared mount, HDFS, S3 or GCS. Files are moved to their final path only when complete, so a failed
and retried task leaves only a hidden temporary file behind.
"""

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, groupby, takewhile
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallhouse.llm.batches import flatten_bytes, iter_chunks, slice_batch
from stallhouse.llm.tables import join_by_size, deduplicate_by_key, stored
from stallhouse.operators.joins import lookup_join
from stallhouse.storage.files import HadoopFileSystem

INDEX_SUFFIX = ".index.jsonl"
ID_HEADER = "capture-id"

# WARC headers copied to the sidecar index, keyed by index column name.
_INDEXED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
}
_INDEX_SCHEMA = (
    "archive string, offset bigint, length bigint, "
    + " string, ".join(_INDEXED_HEADERS)
    + " string"
)
_REPORT_SCHEMA = "source string, archive string, records bigint, error string"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b", 31
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 20
_TASK_BYTES = 32 << 20


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://"), safe=":/@"))


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    fs, target_path = _resolve_filesystem(path)
    temp_path = f"{target_path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, target_path)


def _ensure_folder(spark: SparkSession, folder: str) -> str:
    folder = HadoopFileSystem(spark, folder).qualified(folder)
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    return folder


def _record_id(id_column: str) -> Column:
    digest = F.md5(F.col(id_column).cast("string"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_headers(first_line: str, headers: dict[str, Column]) -> Column:
    """Serialize a header section to bytes, omitting null values and escaping line breaks."""
    lines = []
    for name, value in headers.items():
        text = F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D"))
        lines.append(
            F.concat(F.lit(f"{name}: "), F.replace(text, F.lit("\n"), F.lit("%0A")))
        )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _build_records(captures: DataFrame) -> DataFrame:
    is_revisit = F.col("original").isNotNull()
    http_headers = {
        "Content-Type": F.col("content_type"),
        "Content-Length": F.length("payload"),
    }
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fetched_at_utc = F.expr(
        "convert_timezone('UTC', cast(fetched_at AS timestamp_ntz))"
    )
    timestamp = F.coalesce(fetched_at_utc.cast("string"), F.lit("1970-01-01 00:00:00"))
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("capture_id"),
        "WARC-Date": F.concat(F.translate(timestamp, " ", "T"), F.lit("Z")),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("original"),
        ID_HEADER: F.col("capture_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    blocks = captures.withColumn(
        "block", F.concat(_format_headers("HTTP/1.1 200 OK", http_headers), body)
    )
    return blocks.select(
        F.concat(
            _format_headers("WARC/1.1", headers), "block", F.lit(_BLANK_LINE)
        ).alias("record")
    )


def write_archives(
    captures: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 28,
    gzip_level: int = 1,
) -> DataFrame:
    """Write one record per capture to single-stream gzip archives and return each file's `path`.

    Captures have `capture_id`, `url`, `fetched_at`, `content_type` and `payload`. Payloads of at
    least `min_revisit_bytes` are deduplicated: the capture with the highest id is written as a
    response record and the rest as revisit records. Files roll over after about `file_bytes` of
    uncompressed records. Use only the returned paths, as task retries may leave orphaned files.

    Null payloads are written as empty, null timestamps as the epoch, and a null URL or content type
    omits that header. Null and duplicate ids are handled as in `tables.deduplicate_by_key`, and
    other columns are ignored. Empty input writes no files.
    """
    folder = _ensure_folder(captures.sparkSession, folder)
    captures = deduplicate_by_key(
        captures, "capture_id", "payload", "url", "fetched_at", "content_type"
    )
    captures = captures.withColumn("payload", F.expr("coalesce(binary(payload), X'')"))
    candidates = captures.filter(F.length("payload") >= min_revisit_bytes)
    digests = stored(
        candidates.selectExpr("capture_id", "unhex(sha2(payload, 256)) AS digest")
    )
    originals = digests.groupBy("digest").agg(F.max("capture_id").alias("original"))
    revisits = (
        lookup_join(digests, originals, "digest")
        .filter("capture_id != original")
        .drop("digest")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = (
            flatten_bytes(chunk["record"])[0]
            for chunk in iter_chunks(batches, "record")
        )
        for first_buffer in buffers:
            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            with (
                _atomic_write(path) as file,
                gzip.GzipFile("", "wb", gzip_level, file, mtime=0) as stream,
            ):
                for buffer in chain([first_buffer], buffers):
                    stream.write(buffer)
                    if stream.offset >= file_bytes:
                        break
            yield pa.record_batch({"path": [path]})

    records = _build_records(join_by_size(captures, stored(revisits), "capture_id"))
    return stored(records.mapInArrow(write_partition, "path string"))


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse a header section into a dict keyed by lowercase name, joining folded lines."""
    headers, name = {}, ""
    for line in raw_headers.decode(errors="replace").split("\n")[1:]:
        if line.startswith((" ", "\t")) and name:
            headers[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            headers[name := name.strip().lower()] = value.strip()
    return headers


def _iter_gzip_members(
    stream: BinaryIO, gzip_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record of a decompressed archive as its parsed headers and one gzip member."""
    while line := stream.readline(_CHUNK_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a record, found {line[:40]!r}")
        lines = [line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        raw_headers = b"".join(lines)
        headers = _parse_headers(raw_headers)
        if not lines[-1] or not headers.get("content-length", "").isdecimal():
            raise ValueError("A record's header is cut off or has no length")
        compressor = zlib.compressobj(gzip_level, wbits=_GZIP_FORMAT)
        parts = [compressor.compress(raw_headers)]
        remaining = int(headers["content-length"])
        while remaining:
            chunk = stream.read(min(remaining, _CHUNK_BYTES))
            if not chunk:
                raise EOFError("The archive ends within a record")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield headers, b"".join(
            [*parts, compressor.compress(_BLANK_LINE), compressor.flush()]
        )


def _normalize_archive(source: str, folder: str, gzip_level: int) -> dict:
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
    fs, path = _resolve_filesystem(source)
    num_records, offset, error = 0, 0, None
    with (
        fs.open_input_file(path) as file,
        _atomic_write(f"{folder}/{name}{INDEX_SUFFIX}") as sidecar,
        _atomic_write(f"{folder}/{name}") as archive,
    ):
        is_gzipped = file.read(2) == _GZIP_MAGIC
        file.seek(0)
        stream = (
            gzip.GzipFile("", "rb", fileobj=file)
            if is_gzipped
            else io.BufferedReader(file)
        )
        try:
            for headers, member in _iter_gzip_members(stream, gzip_level):
                entry = {
                    column: headers.get(header)
                    for column, header in _INDEXED_HEADERS.items()
                }
                entry |= {"archive": name, "offset": offset, "length": len(member)}
                archive.write(member)
                sidecar.write(f"{json.dumps(entry)}\n".encode())
                num_records, offset = num_records + 1, offset + len(member)
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {"source": source, "archive": name, "records": num_records, "error": error}


def normalize_archives(
    sources: DataFrame, folder: str, gzip_level: int = 3
) -> DataFrame:
    """Rewrite the archive at each `path` (a URI) into `folder`, with one gzip member per record.

    Returns one row per `source` with the new `archive` name, the number of `records`, and any
    `error` that stopped the read of a corrupt archive. Records before the error are kept, and
    record bytes and order are preserved. A source may be single-member gzip, multi-member gzip,
    uncompressed or empty. Each task holds one compressed record in memory at a time. Null and
    duplicate paths and other columns are ignored. Reruns are idempotent and rewrite the same files.
    """
    folder = _ensure_folder(sources.sparkSession, folder)
    paths = stored(sources.select("path").dropna().distinct())
    schema = to_arrow_schema(StructType.fromDDL(_REPORT_SCHEMA))

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalize_archive(path, folder, gzip_level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, schema)

    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    return stored(partitioned_paths.mapInArrow(normalize_partition, _REPORT_SCHEMA))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `archive`, `offset`, `length` and main headers from all sidecar files."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def _decompress_record(member: bytes) -> tuple[dict[str, str], bytes]:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_FORMAT))
    headers = _parse_headers(
        b"".join(takewhile(lambda line: line.strip(b"\r\n"), stream))
    )
    block = stream.read(int(headers["content-length"]))
    if headers.get("content-type", "").startswith("application/http"):
        separator = re.search(rb"\r?\n\r?\n", block)
        block = block[separator.end() :] if separator else b""
    return headers, block


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the record for each given index row, adding `headers` and `payload` columns.

    Header names are lowercased. The payload is the record block with any HTTP headers stripped, so
    it is empty for revisit records. Large files are split across tasks by offset.
    """
    folder = HadoopFileSystem(index.sparkSession, folder).qualified(folder)
    index = index.drop("headers", "payload")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, batch["length"].to_numpy(), _CHUNK_BYTES):
                locations = chunk.select(["archive", "offset", "length"]).to_pylist()
                records = []
                for name, group in groupby(locations, itemgetter("archive")):
                    fs, path = _resolve_filesystem(f"{folder}/{name}")
                    with fs.open_input_file(path) as file:
                        records += [
                            _decompress_record(
                                file.read_at(loc["length"], loc["offset"])
                            )
                            for loc in group
                        ]
                headers, payloads = zip(*records)
                headers = pa.array(headers, pa.map_(pa.string(), pa.string()))
                chunk = chunk.append_column("headers", headers)
                yield chunk.append_column("payload", pa.array(payloads, pa.binary()))

    record_schema = StructType.fromDDL("headers map<string, string>, payload binary")
    total_bytes = index.agg(F.zeroifnull(F.sum("length"))).first()[0]
    num_partitions = max(
        total_bytes // _TASK_BYTES, index.sparkSession.sparkContext.defaultParallelism
    )
    partitioned_index = index.repartitionByRange(num_partitions, "archive", "offset")
    sorted_index = partitioned_index.sortWithinPartitions("archive", "offset")
    return sorted_index.mapInArrow(
        read_partition, StructType(index.schema.fields + record_schema.fields)
    )
