import gzip
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal
from wareloom.llm.part_files import get_data_folder
from wareloom.llm.queries import archived_pages
from wareloom.llm.warc_reader import WarcReader, CorruptArchiveError, read_warc
from wareloom.llm.warc_writer import write_warc
from wareloom.operators import joins, skew
from wareloom.sources.tables import create_literal_table


def create_pages_df(spark, rows):
    return create_literal_table(spark, rows, "page_id bigint, url string, html string")


def make_gzip_member(block, level=6, fields=b""):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\n%bContent-Length: %d\r\n\r\n" % (
        fields,
        len(block),
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def read_blocks_by_split(data, split_bytes, skip_damaged=False):
    reader = WarcReader(pa.BufferReader(data), "archive")
    splits = (
        reader.split(start, start + split_bytes, skip_damaged)
        for start in range(0, len(data), split_bytes)
    )
    return [record.block for records in splits for record in records]


@pytest.mark.parametrize("split_bytes", [1, 2, 3, 50, 1000, 10**6])
def test_reads_each_record_once_when_payloads_resemble_gzip_members(split_bytes):
    nested_archive = make_gzip_member(b"inner one") + make_gzip_member(b"inner two")
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"no record"),
        nested_archive,
        b"WARC/1.0\r\n\r\n",
        nested_archive,
    ]
    assert (
        read_blocks_by_split(
            b"".join(make_gzip_member(block, level=0) for block in blocks), split_bytes
        )
        == blocks
    )


@pytest.mark.parametrize("level", [0, 6])
def test_reads_record_with_nested_archive_spanning_multiple_splits(level):
    rng = random.Random(1)
    blocks = [
        b"first",
        b"".join(make_gzip_member(rng.randbytes(3000)) for _ in range(500)),
        b"last",
    ]
    assert (
        read_blocks_by_split(
            b"".join(make_gzip_member(block, level) for block in blocks), 70_001
        )
        == blocks
    )


@pytest.mark.parametrize("split_bytes", [3000, 40_000, 10**7])
def test_corrupt_archive_raises_unless_skip_damaged_is_set(split_bytes):
    rng = random.Random(2)
    blocks = [rng.randbytes(10_000) for _ in range(40)]
    members = [make_gzip_member(block) for block in blocks]
    # These archives are corrupted on purpose for the test.
    corrupt_archive = b"".join(
        [
            *members[:20],
            members[20][:5000] + bytes(20) + members[20][5020:],
            *members[21:],
        ]
    )

    for data in (
        corrupt_archive,
        b"".join(members)[:-3],
        b"plain text" + members[0],
        members[0] + b"junk" + members[1],
    ):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_split(data, split_bytes)
    recovered = read_blocks_by_split(corrupt_archive, split_bytes, skip_damaged=True)
    assert (
        recovered[:13] == blocks[:13]
        and recovered[-19:] == blocks[21:]
        and len(recovered) < 40
    )


def test_reads_records_from_third_party_writers(spark, tmp_path):
    fields = b"content-type: application/http;msgtype=response\r\nX-Note: one\r\n\ttwo\r\nX-Note: three\r\n"
    members = [
        make_gzip_member(
            b"HTTP/1.0 404 Gone\nServer: s\n\nbody\r\n\r\nmore", fields=fields
        ),
        make_gzip_member(b"\xff raw"),
    ]
    (tmp_path / "a b%20.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()

    http, raw = (
        read_warc(spark, str(tmp_path / "*.gz"), split_bytes=64)
        .orderBy("offset")
        .collect()
    )

    assert (http.http_status, http.http_headers, http.payload) == (
        404,
        {"server": "s"},
        b"body\r\n\r\nmore",
    )
    assert http.headers["x-note"] == "one two, three"
    assert (raw.offset, raw.length, raw.http_status, raw.payload) == (
        *map(len, members),
        None,
        b"\xff raw",
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, out, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "LEAST_HOT_ROWS", 5)
    bodies = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        generate_text(random.Random(3), 100_000),
    ] * 2 + ["é" * 50] * 20
    rows = [
        (page_id, f"http://example.org/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    pages_df = with_conflicting_columns(create_pages_df(spark, rows))

    manifest_df = write_warc(pages_df.repartition(3), str(out))
    records = read_warc(spark, get_data_folder(str(out)), split_bytes=20_000).collect()

    responses = {
        record.record_id: record
        for record in records
        if record.record_type == "response"
    }
    assert (
        len(records)
        == sum(row.records for row in manifest_df.collect())
        == len(bodies)
        == len(responses) + 22
    )
    for record in records:
        page_id = int(record.headers["warc-page-id"])
        original = responses[record.headers.get("warc-refers-to", record.record_id)]
        assert (
            original.payload == (bodies[page_id] or "").encode()
            and record.url == f"http://example.org/{page_id}"
        )
        if original is not record:
            assert record.payload == b"" and int(
                original.headers["warc-page-id"]
            ) == bodies.index(bodies[page_id])


def test_handles_null_ids_duplicate_rows_and_unsafe_urls(spark, out):
    body = "b" * 100
    rows = [
        (None, None, body),
        (2, "", body),
        (2, "", body),
        (None, "http://x/ä \r\nWARC-Type: forged", "c" * 100),
    ]

    write_warc(
        create_pages_df(spark, rows),
        str(out),
        captured_at=datetime(2025, 1, 2, tzinfo=UTC),
    )

    records_df = read_warc(spark, get_data_folder(str(out))).filter(
        "headers['warc-date'] = '2025-01-02T00:00:00Z'"
    )
    escaped_url = "http://x/%C3%A4%20%0D%0AWARC-Type:%20forged"
    expected = [
        (None, "about:blank", "revisit"),
        *[("2", "about:blank", "response")] * 2,
        (None, escaped_url, "response"),
    ]
    assert_rows_equal(
        records_df.selectExpr("headers['warc-page-id']", "url", "record_type"), expected
    )


def test_empty_input_writes_no_archive_and_existing_output_is_rejected(spark, out):
    assert write_warc(create_pages_df(spark, []), str(out)).collect() == []
    assert read_warc(spark, get_data_folder(str(out))).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(create_pages_df(spark, []), str(out))


def test_archived_pages_matches_sql(spark, data_root):
    source_dir = str(data_root / "sf0.01")
    assert_matches_sql(archived_pages(spark, source_dir), archived_pages, source_dir)


def test_archived_pages_matches_sql_on_duplicates_and_edge_cases(spark, tmp_path):
    bodies = [*EDGE_CASE_TEXTS, "x" * 99, "é" * 50] * 3
    create_pages_df(
        spark, [(-i, None, body) for i, body in enumerate(bodies)]
    ).write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)), archived_pages, str(tmp_path)
    )
