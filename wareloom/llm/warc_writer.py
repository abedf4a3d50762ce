"""Write pages as WARC 1.1 archives with one gzip member per record, deduplicating payloads."""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.llm.part_files import write_part_files
from wareloom.operators.joins import join_by_size
from wareloom.workspace import materialize, scratch_folder

MIN_REVISIT_BYTES = 100
# Extension headers that link a record to its source row, and a revisit to the row of the original response.
PAGE_ID_HEADER = "WARC-Page-ID"
REFERS_TO_PAGE_ID_HEADER = "WARC-Refers-To-Page-ID"

# The standard WARC profile for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]~"
_COMPRESSION_LEVEL = 6
_ROWS_PER_BATCH = 256


def write_warc(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    content_type: str = "text/html; charset=utf-8",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page to archives in a new ``folder`` and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is the ``response``,
    and the others are ``revisit`` records that refer to it and keep only the HTTP headers. Smaller payloads are
    always responses. Text is stored as UTF-8, and records are timestamped with ``captured_at`` (default: now).

    A null payload is written as empty, and a null or empty URL as ``about:blank``. Invalid URI characters are
    percent-encoded. A page with a null id is never a revisit target. Duplicate rows each get a record of the same
    type. Empty input produces no archives.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    records = pages.select(
        F.col(key).cast("bigint").alias("id"),
        F.col(url).alias("url"),
        body.alias("payload"),
        F.length(body).alias("size"),
        F.unhex(F.sha2(body, 256)).alias("digest"),
    )
    duplicate_payloads = (
        records.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    is_revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(
        F.col("id")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with scratch_folder(pages.sparkSession) as scratch:
        output_df = join_by_size(
            records, materialize(duplicate_payloads, scratch), "digest", "left"
        ).select(
            "id",
            "url",
            "size",
            "digest",
            F.when(is_revisit, F.col("first_id")).alias("refers_to"),
            F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        )
        return write_part_files(
            output_df,
            folder,
            ".warc.gz",
            partial(_write_archive, date, content_type),
            "records bigint",
        )


def _write_archive(
    date: str, content_type: str, batches: Iterator[pa.RecordBatch], sink: pa.NativeFile
) -> dict:
    record_count = 0
    for batch in batches:
        record_count += batch.num_rows
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist():
                sink.write(
                    gzip.compress(
                        _record(page, date, content_type), _COMPRESSION_LEVEL, mtime=0
                    )
                )
    return {"records": record_count}


def _record(page: dict, date: str, content_type: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{date} {page_id} {digest}').urn}>"

    digest = page["digest"].hex()
    refers_to = page["refers_to"]
    block = (
        _encode_headers(
            "HTTP/1.1 200 OK",
            {"Content-Type": content_type, "Content-Length": page["size"]},
        )
        + page["payload"]
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_record_id(page["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID_HEADER: page["id"],
    }
    if refers_to is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers |= {
            "WARC-Refers-To": make_record_id(refers_to),
            REFERS_TO_PAGE_ID_HEADER: refers_to,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_headers("WARC/1.1", headers) + block + b"\r\n\r\n"


def _encode_headers(start_line: str, headers: dict) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"{start_line}\r\n{header_lines}\r\n".encode()
