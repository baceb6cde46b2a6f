"""Write pages to WARC archives, normalise whole-file gzip for random access, and read records by index.

An archive compressed as a single gzip stream can only be read sequentially. Normalisation
decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of offsets.
Payloads are streamed between files within tasks; only digests and offsets are shuffled.

Folders must be shared by all executors and readable by `pyarrow.fs`. A file is moved to its final path only
when complete, and a retried task writes to the same path, so executor loss leaves no partial archive.
"""

import base64
import gzip
import hashlib
import io
import itertools
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import PurePosixPath
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.llm.batches import SLICE_BYTES, slice_by_bytes
from daybook.llm.columns import text_or_empty
from daybook.operators.frames import join_skewed_lookup
from daybook.session import materialize
from daybook.sources import folders

_MANIFEST_SCHEMA = "archive STRING, record_id STRING, page_id BIGINT, payload_bytes BIGINT, payload_sha256 BINARY"
_NORMALISED_SCHEMA = "source STRING, archive STRING, n_records BIGINT"
_INDEX_SCHEMA = "archive STRING, offset BIGINT, length BIGINT, record_id STRING, record_type STRING, url STRING"
_RECORD_SCHEMA = (
    "archive STRING, offset BIGINT, record_id STRING, record_type STRING, url STRING, page_id BIGINT, "
    "refers_to BIGINT, payload_bytes BIGINT, payload_digest STRING, payload BINARY"
)
_INDEX_SUFFIX = ".index.jsonl"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 20
_COMPRESSION_LEVEL = 4


class Record(NamedTuple):
    """A WARC record: ordered header fields and a content block whose chunks can be consumed once."""

    fields: list[tuple[str, str]]
    block: Iterable[bytes]
    version: str = "WARC/1.1"

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        return next(
            (value for key, value in self.fields if key.lower() == name.lower()), None
        )

    def chunks(self) -> Iterator[bytes]:
        """Yield the serialised record in chunks."""
        lines = [self.version, *(f"{name}: {value}" for name, value in self.fields)]
        yield "\r\n".join(lines).encode(errors="surrogateescape") + _BLANK_LINE
        yield from self.block
        yield _BLANK_LINE


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime | None = None
) -> DataFrame:
    """Write one response record per row of `pages` (page_id, url, html) to whole-file gzip archives.

    Each archive holds one Arrow batch, so `spark.sql.execution.arrow.maxRecordsPerBatch` and
    `maxBytesPerBatch` limit its size. Returns the manifest: each record's `archive`, `record_id`, `page_id`,
    `payload_bytes` and `payload_sha256`.

    Null html becomes an empty payload and a null url becomes `about:blank`. A null page id is omitted from its
    record. Rows are not deduplicated. Other columns are ignored, and empty input produces no archive.
    """
    folder = _ensure_folder(pages.sparkSession, folder)
    date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name = hashlib.sha256(
                "".join(batch["identity"].to_pylist()).encode()
            ).hexdigest()[:32]
            archive, manifest = f"{folder}/{name}.warc.gz", []
            with (
                _open_atomic_writer(archive) as file,
                gzip.GzipFile("", "wb", _COMPRESSION_LEVEL, file, mtime=0) as stream,
            ):
                for page in (
                    page
                    for chunk in slice_by_bytes(batch["payload"])
                    for page in batch[chunk].to_pylist()
                ):
                    record = _build_response_record(page, date)
                    stream.write(b"".join(record.chunks()))
                    manifest.append(
                        {
                            "archive": archive,
                            "record_id": record.get("WARC-Record-ID"),
                            "page_id": page["page_id"],
                            "payload_bytes": len(page["payload"]),
                            "payload_sha256": hashlib.sha256(page["payload"]).digest(),
                        }
                    )
            yield pa.RecordBatch.from_pylist(manifest, schema)

    prepared_pages = pages.select(
        F.col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
        F.concat_ws(
            "/",
            F.lit(date),
            F.monotonically_increasing_id(),
            F.xxhash64("page_id", "url", "html"),
        ).alias("identity"),
    )
    return materialize(prepared_pages.mapInArrow(write_partition, _MANIFEST_SCHEMA))


def plan_revisits(manifest: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Return the records (`archive`, `record_id`, `original`) that duplicate the payload of a page with a lower id.

    Payloads under `min_payload_bytes` and records without a page id are never revisits or originals.
    """
    records = manifest.where(
        F.col("page_id").isNotNull() & (F.col("payload_bytes") >= min_payload_bytes)
    )
    payload_groups = records.groupBy("payload_sha256").agg(
        F.min(F.struct("page_id", "record_id")).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicates = join_skewed_lookup(
        records, payload_groups.where("copies > 1"), ["payload_sha256"]
    )
    return duplicates.where("page_id > original.page_id").select(
        "archive", "record_id", "original"
    )


def normalise_archives(
    archives: DataFrame, folder: str, revisits: DataFrame | None = None
) -> DataFrame:
    """Rewrite each distinct `archive` into `folder` with one gzip member per record and a sidecar index.

    The input may be whole-file or multi-member gzip. It is streamed, so neither an archive nor a
    record has to fit in memory. Records listed in `revisits` (see `plan_revisits`) have their payload
    replaced with a reference to the original. A truncated or non-WARC archive fails the job with an error
    that names the file. Returns each `source`, its new `archive` and `n_records`.
    """
    spark = archives.sparkSession
    folder = _ensure_folder(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(_NORMALISED_SCHEMA))

    def normalise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            originals = {
                entry["record_id"]: entry["original"]
                for entry in row.get("revisits") or []
            }
            yield pa.RecordBatch.from_pylist(
                [_normalise_archive(row["archive"], folder, originals)], schema
            )

    sources = archives.select("archive").dropna().distinct()
    if revisits is not None:
        grouped = revisits.groupBy("archive").agg(
            F.collect_list(F.struct("record_id", "original")).alias("revisits")
        )
        sources = sources.join(grouped, "archive", "left")
    # Repartition explicitly: each row represents a whole file, a cost AQE cannot infer from the row's size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return materialize(
        sources.repartition(num_partitions).mapInArrow(
            normalise_partition, _NORMALISED_SCHEMA
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in `folder`: each record's `archive`, `offset`, `length`, id, type and `url`."""
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        folder, mode="FAILFAST", pathGlobFilter=f"*{_INDEX_SUFFIX}"
    )
    return entries.withColumn(
        "archive", F.concat(F.lit(f"{folders.qualify_path(spark, folder)}/"), "archive")
    )


def read_records(entries: DataFrame) -> DataFrame:
    """Read the records referenced by index entries. Filter the entries first to read a subset.

    `payload` is the content block without its HTTP headers. `payload_bytes` and `payload_digest` (base32 SHA-1)
    are computed from it, except for revisit records, whose headers declare the values for the omitted payload.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_entries = (entry for batch in batches for entry in batch.to_pylist())
        for archive, archive_entries in itertools.groupby(
            partition_entries, lambda entry: entry["archive"]
        ):
            file_system, path = _resolve_filesystem(archive)
            with file_system.open_input_file(path) as raw:
                file, rows, batch_bytes = io.BufferedReader(raw, _CHUNK_BYTES), [], 0
                for entry in archive_entries:
                    file.seek(entry["offset"])
                    rows.append(
                        entry
                        | _parse_member(gzip.decompress(file.read(entry["length"])))
                    )
                    batch_bytes += len(rows[-1]["payload"]) + entry["length"]
                    if batch_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, batch_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return entries.select("archive", "offset", "length").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a decompressed archive. Advancing to the next record skips any unread block content."""
    for version in iter(stream.readline, b""):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {version[:40]!r}")
        fields: list[tuple[str, str]] = []
        while line := stream.readline().decode(errors="surrogateescape").rstrip("\r\n"):
            if line[0] in " \t" and fields:
                fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields.append((name, value.strip()))
        record = Record(fields, (), version.decode().strip())
        block = _read_block(stream, int(record.get("Content-Length") or ""))
        yield record._replace(block=block)
        for _ in block:
            pass


def _read_block(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length > 0:
        chunk = stream.read(min(length, _CHUNK_BYTES))
        if not chunk:
            raise EOFError("the archive ends inside a record")
        length -= len(chunk)
        yield chunk


def _build_response_record(page: Mapping, date: str) -> Record:
    payload = page["payload"]
    http_headers = _HTTP_HEADER_TEMPLATE % len(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, page['identity']).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URL_SAFE_CHARS) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Payload-Length": len(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + len(payload),
    }
    return Record(
        [(name, str(value)) for name, value in fields.items() if value is not None],
        (http_headers, payload),
    )


def _build_revisit_record(response: Record, original: Mapping) -> Record:
    http_headers = next(iter(response.block)).partition(_BLANK_LINE)[0] + _BLANK_LINE
    overrides = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "Refers-To-Page-ID": str(original["page_id"]),
        "Content-Length": str(len(http_headers)),
    }
    return response._replace(
        fields=list((dict(response.fields) | overrides).items()), block=(http_headers,)
    )


def _normalise_archive(
    source: str, folder: str, originals: Mapping[str, Mapping]
) -> dict:
    # Prefix a hash of the path, since sources in different folders may share a file name.
    name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{PurePosixPath(source).name}"
    file_system, path = _resolve_filesystem(source)
    n_records = 0
    try:
        with (
            file_system.open_input_stream(path, compression="gzip") as decompressed,
            _open_atomic_writer(f"{folder}/{name}{_INDEX_SUFFIX}") as index,
            _open_atomic_writer(f"{folder}/{name}") as archive,
        ):
            for n_records, record in enumerate(
                parse_records(io.BufferedReader(decompressed, _CHUNK_BYTES)), 1
            ):
                if original := originals.get(record.get("WARC-Record-ID")):
                    record = _build_revisit_record(record, original)
                offset, compressor = archive.tell(), zlib.compressobj(
                    _COMPRESSION_LEVEL, wbits=16 + zlib.MAX_WBITS
                )
                for chunk in record.chunks():
                    archive.write(compressor.compress(chunk))
                archive.write(compressor.flush())
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": archive.tell() - offset,
                } | _extract_record_identifiers(record)
                index.write(json.dumps(entry).encode() + b"\n")
    except (EOFError, OSError, ValueError) as error:
        raise OSError(f"Cannot normalise {source}: {error}") from error
    return {"source": source, "archive": f"{folder}/{name}", "n_records": n_records}


def _extract_record_identifiers(record: Record) -> dict:
    header_names = {
        "record_id": "WARC-Record-ID",
        "record_type": "WARC-Type",
        "url": "WARC-Target-URI",
    }
    values = {column: record.get(name) for column, name in header_names.items()}
    return {
        column: value and value.encode(errors="replace").decode()
        for column, value in values.items()
    }


def _parse_member(member: bytes) -> dict:
    record = next(parse_records(io.BytesIO(member)))
    payload = b"".join(record.block)
    if (record.get("Content-Type") or "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]

    def get_int_header(name: str) -> int | None:
        return int(value) if (value := record.get(name)) else None

    row = _extract_record_identifiers(record) | {
        "page_id": get_int_header("Page-ID"),
        "refers_to": get_int_header("Refers-To-Page-ID"),
        "payload": payload,
    }
    if row["record_type"] == "revisit":
        declared_digest = (record.get("WARC-Payload-Digest") or "").removeprefix(
            "sha1:"
        )
        return row | {
            "payload_bytes": get_int_header("Payload-Length"),
            "payload_digest": declared_digest or None,
        }
    return row | {"payload_bytes": len(payload), "payload_digest": _digest(payload)}


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _ensure_folder(spark: SparkSession, folder: str) -> str:
    folders.make_folder(spark, folder)
    return folders.qualify_path(spark, folder)


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path. Hadoop paths are unescaped, while Arrow expects an encoded URI."""
    return pyarrow.fs.FileSystem.from_uri(
        path if path.startswith("/") else quote(path.replace("s3a:", "s3:"), "/:@")
    )


@contextmanager
def _open_atomic_writer(destination: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, and move it to `destination` on success."""
    file_system, path = _resolve_filesystem(destination)
    temp_path = str(PurePosixPath(path).with_name(f".{uuid.uuid4().hex}.attempt"))
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)
