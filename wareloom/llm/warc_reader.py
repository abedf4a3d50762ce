"""Read ``.warc.gz`` archives (ISO 28500) in parallel, splitting files of any size across tasks.

Each record is a separate gzip member, but there is no index of member offsets. A task scans its byte range for the
gzip magic bytes and decodes each candidate until it finds a valid WARC record. From there, it reads every record
that starts inside the range in full.

A payload may itself be an archive, whose members deflate can store verbatim. A stored block holds at most 65,535
bytes, so a candidate is accepted only if consecutive records extend beyond that length or to the end of the file.
"""

import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wareloom.llm.part_files import open_file
from wareloom.operators.columns import ColumnNames, as_list

SPLIT_BYTES = 32 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_MAX_STORED_BLOCK_BYTES = 65_535
_VERSION_PREFIX = b"WARC/"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_BATCH_BYTES = 4 << 20

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": _HEADERS_TYPE,
        "http_status": pa.int32(),
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing one complete WARC record."""


def read_warc(
    spark: SparkSession,
    paths: ColumnNames,
    split_bytes: int = SPLIT_BYTES,
    skip_corrupt: bool = False,
) -> DataFrame:
    """Read the archives in the given files, folders or glob patterns, returning one row per record.

    Each row has the record's ``file``, its ``offset`` and ``length`` in compressed bytes, ``record_type``,
    ``record_id``, ``url``, and all ``headers`` keyed by lowercase name. HTTP messages are parsed into
    ``http_status``, ``http_headers`` and the raw ``payload``; any other block becomes the payload unchanged.
    Repeated header values are joined with commas. Empty files and folders produce no rows.

    Corrupt data fails the job. With ``skip_corrupt``, reading resumes after the corruption, and only records that
    start within the preceding 64 KiB may also be lost.
    """
    archives = (
        spark.read.format("binaryFile").load(as_list(paths)).where(F.col("length") > 0)
    )
    split_offsets = F.sequence(
        F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(split_bytes)
    )
    splits = archives.select("path", F.explode(split_offsets).alias("start"))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*batch.to_pydict().values(), strict=True):
                with open_file(path) as source:
                    yield from _batch_records(
                        path,
                        WarcReader(source, path).split(
                            start, start + split_bytes, skip_corrupt
                        ),
                    )

    return splits.repartition(max(1, splits.count())).mapInArrow(
        read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


@dataclass(frozen=True)
class WarcRecord:
    """A decoded record and the byte range of its gzip member."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


class WarcReader:
    """Buffered reader for an open WARC archive."""

    def __init__(self, source: pa.NativeFile, name: str):
        self.source = source
        self.name = name
        self.size = source.size()
        self.window, self.window_start = b"", 0

    def split(
        self, start: int, end: int, skip_corrupt: bool = False
    ) -> Iterator[WarcRecord]:
        """Yield the records that start in the byte range ``[start, end)``."""
        end = min(end, self.size)
        offset = self._first_record(start, end) if start else 0
        if offset is None:
            return
        while offset is not None and offset < end:
            try:
                record = self.record_at(offset)
            except CorruptArchiveError:
                if not skip_corrupt:
                    raise
                offset = self._first_record(offset + 1, end)
            else:
                yield record
                offset = record.end
        if not skip_corrupt:
            # The next task would treat corruption near its start as a false positive and silently skip it.
            self._follow(offset)

    def record_at(self, offset: int) -> WarcRecord:
        """Decode the gzip member at ``offset``, validating its checksum and the record's Content-Length."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        content = bytearray()
        position = offset
        with suppress(zlib.error):
            while (
                not decompressor.eof
                and position < self.size
                and _VERSION_PREFIX.startswith(content[: len(_VERSION_PREFIX)])
            ):
                chunk = self._read(position, _INFLATE_BYTES)
                content += decompressor.decompress(chunk)
                position += len(chunk)
        if decompressor.eof and content.startswith(_VERSION_PREFIX):
            _, headers, body = _parse_message(bytes(content))
            length = headers.get("content-length", "")
            if (
                length.isdecimal()
                and int(length) <= len(body)
                and not body[int(length) :].strip()
            ):
                return WarcRecord(
                    offset,
                    position - len(decompressor.unused_data),
                    headers,
                    body[: int(length)],
                )
        raise CorruptArchiveError(
            f"{self.name} has no gzip member with one whole WARC record at byte {offset}"
        )

    def _first_record(self, start: int, end: int) -> int | None:
        for window_start in range(start, end, _READ_BYTES):
            window = self._read(
                window_start,
                min(_READ_BYTES, end - window_start) + len(_GZIP_MAGIC) - 1,
            )
            for candidate in re.finditer(re.escape(_GZIP_MAGIC), window):
                with suppress(CorruptArchiveError):
                    self._follow(window_start + candidate.start())
                    return window_start + candidate.start()
        return None

    def _follow(self, offset: int) -> None:
        """Raise unless valid records run from ``offset`` to EOF or for longer than a nested archive's stored block."""
        lookahead_end = min(self.size, offset + _MAX_STORED_BLOCK_BYTES + 1)
        while offset < lookahead_end:
            offset = self.record_at(offset).end

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self.size - offset)
        if offset < self.window_start or offset + size > self.window_start + len(
            self.window
        ):
            self.window, self.window_start = (
                self.source.read_at(max(size, _READ_BYTES), offset),
                offset,
            )
        return self.window[
            offset - self.window_start : offset - self.window_start + size
        ]


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Parse a WARC record or HTTP message into its start line, headers and body."""
    head, *body = _HEADER_END_PATTERN.split(message, maxsplit=1)
    start_line, *header_lines = _HEADER_FOLD_PATTERN.sub(
        " ", head.decode(errors="replace")
    ).split("\n")
    headers = {}
    for line in header_lines:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return start_line, headers, b"".join(body)


def _record_to_row(path: str, record: WarcRecord) -> dict:
    headers = record.headers
    status_match = None
    http_headers = None
    payload = record.block
    if headers.get("content-type", "").lower().startswith("application/http"):
        start_line, http_headers, payload = _parse_message(record.block)
        status_match = re.match(r"HTTP/\S+ +([0-9]{3})", start_line)
    return {
        "file": path,
        "offset": record.offset,
        "length": record.end - record.offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_status": status_match and int(status_match[1]),
        "http_headers": http_headers,
        "payload": payload,
    }


def _batch_records(
    path: str, records: Iterator[WarcRecord]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for record in records:
        rows.append(_record_to_row(path, record))
        batch_bytes += len(record.block) + record.end - record.offset
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
