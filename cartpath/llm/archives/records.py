"""Read and write WARC files (ISO 28500) as DataFrames of records.

Each task streams one file at a time, so memory usage depends only on the largest record.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpath.llm.support.files import resolve_filesystem
from cartpath.llm.support.tasks import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    slice_batches,
)
from cartpath.plans.scratch import freeing_shuffles
from cartpath.plans.skew import get_salt_count
from cartpath.sources.folders import Location

RECORD_SCHEMA = """
    record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, declared_digest string,
    start_line string, fields map<string, string>,
    payload binary, payload_bytes long, payload_digest string
"""

_CRLF = "\r\n"
_GZIP_WBITS = 31
_BUFFER_BYTES = 1 << 20

# Matches the previous chunk's terminator, the hex chunk size and optional extensions (RFC 9112).
_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n"
)


def format_header_fields(fields: dict[str, Column | str]) -> Column:
    """Format fields as ``name: value`` lines, skipping nulls and percent-encoding line breaks."""

    def format_line(name: str, value: Column | str) -> Column:
        text = F.lit(value).cast("string")
        for character, escaped in (("\r", "%0D"), ("\n", "%0A")):
            text = F.replace(text, F.lit(character), F.lit(escaped))
        return F.concat(F.lit(f"{name}: "), text, F.lit(_CRLF))

    return F.concat_ws(
        "", *(format_line(name, value) for name, value in fields.items())
    )


def serialize_record(headers: dict[str, Column | str], block: Column) -> Column:
    """Serialize headers and a content block into a complete WARC record."""
    header_text = format_header_fields(
        {**headers, "Content-Length": F.octet_length(block)}
    )
    parts = (f"WARC/1.1{_CRLF}", header_text, _CRLF, block, 2 * _CRLF)
    return F.concat(*(F.lit(part).cast("binary") for part in parts))


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest that identifies a payload in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_records(record_groups: DataFrame, folder: str, level: int = 1) -> None:
    """Write a single column of :func:`serialize_record` arrays to a new or empty folder.

    Each record is a separate gzip member. A task writes to a hidden temporary file and renames it
    on completion, so failed or retried tasks produce no partial or duplicate output files.
    """
    target = Location(record_groups.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    write = partial(_write_partition, folder=target.qualified_path(), level=level)
    with freeing_shuffles(record_groups.sparkSession):
        map_partitions(record_groups, write, "file string").write.format("noop").mode(
            "append"
        ).save()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files at ``path``, returning one row per record.

    HTTP messages are parsed into ``start_line``, ``fields`` and ``payload``, and ``warc-fields``
    blocks into ``fields``; field names are lowercased. Chunked transfer encoding is decoded, but
    content encoding is preserved. The payload's size and digest are computed, not taken from the
    headers. A malformed or truncated file raises an error.
    """
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}"
    )
    repartitioned_paths = files.select("path").repartition(get_salt_count(spark))
    return map_partitions(repartitioned_paths, _read_files, RECORD_SCHEMA)


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[Columns]:
    slices = slice_batches(batches)
    if (first_slice := next(slices, None)) is None:
        return
    fs, folder = resolve_filesystem(folder)
    filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_path = f"{folder}/.{filename}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for batch in chain([first_slice], slices):
            for record in batch.column(0).flatten().to_pylist():
                file.write(zlib.compress(record, level, _GZIP_WBITS))
    fs.move(temp_path, f"{folder}/{filename}")
    yield {"file": [filename]}


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            fs, fs_path = resolve_filesystem(path)
            with io.BufferedReader(
                fs.open_input_stream(fs_path), _BUFFER_BYTES
            ) as file:
                while records := _read_record_batch(file, path):
                    yield {
                        name: [record[name] for record in records]
                        for name in records[0]
                    }


def _read_record_batch(file: BinaryIO, path: str) -> list[dict[str, Any]]:
    """Read the next batch of records, or return an empty list at end of file."""
    records, batch_bytes = [], 0
    while batch_bytes < SLICE_BYTES and (version := file.readline()):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"{path} has {version[:40]!r} where a record should start")
        lines = []
        while (line := file.readline()).rstrip(b"\r\n"):
            lines.append(line)
        raw_headers = b"".join(lines)
        headers = _parse_fields(raw_headers)
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := file.read(int(length))) < int(length):
            raise ValueError(f"{path} has a truncated record")
        records.append(_record_to_row(headers, block))
        batch_bytes += len(raw_headers) + len(block)
    return records


def _parse_fields(content: bytes) -> dict[str, str]:
    """Parse header fields, lowercasing names, unfolding lines and comma-joining repeated fields."""
    fields, name = {}, None
    for line in content.decode("utf-8", "replace").split("\n"):
        if line.startswith((" ", "\t")) and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it is not a complete chunk sequence.

    Some crawlers store the decoded body but keep the ``Transfer-Encoding: chunked`` header.
    """
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, position):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        position = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : position])
    return body


def _record_to_row(headers: dict[str, str], block: bytes) -> dict[str, Any]:
    content_type = headers.get("content-type", "")
    start_line = None
    fields = {}
    if content_type.startswith("application/http"):
        first_line = block[: block.find(b"\n") + 1]
        blank_line = b"\r\n\r\n" if first_line.endswith(b"\r\n") else b"\n\n"
        http_header, _, block = block.partition(blank_line)
        start_line = first_line.strip().decode("utf-8", "replace")
        fields = _parse_fields(http_header[len(first_line) :])
        if fields.get("transfer-encoding", "").lower().endswith("chunked"):
            block = _decode_chunked_body(block)
    elif content_type.startswith("application/warc-fields"):
        fields = _parse_fields(block)
    concurrent_to = headers.get("warc-concurrent-to")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": concurrent_to.split(", ") if concurrent_to else [],
        "refers_to": headers.get("warc-refers-to"),
        "declared_digest": headers.get("warc-payload-digest"),
        "start_line": start_line,
        "fields": list(fields.items()),
        "payload": block,
        "payload_bytes": len(block),
        "payload_digest": payload_digest(block),
    }
