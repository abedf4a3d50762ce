"""Tests for applying schemas to raw JSON records. The malformed records are synthetic test data."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal, fast_hypothesis_settings, create_input_df
from wareloom.plans.feeds.user_prices import extract_prices, parse_prices
from wareloom.plans.feeds.votes import (
    conform_feed,
    load_votes,
    open_votes_table,
    load_vote_record_schema,
)
from wareloom.sinks.releases import list_unused_releases
from wareloom.sources.records import conform_records, profile_fields
from wareloom.sources.schema_files import read_schema_file, schema_from_json

NOON = datetime(2024, 12, 27, 12)


def records(spark, payloads, table_name="vote_records", first_id=0):
    return create_input_df(
        spark,
        table_name,
        [(record_id, NOON, text) for record_id, text in enumerate(payloads, first_id)],
    )


def vote(vote_id, creation_date="2024-12-27 00:00:00 UTC", vote_type="2"):
    return json.dumps(
        {
            "id": vote_id,
            "creation_date": creation_date,
            "post_id": "5",
            "vote_type_id": vote_type,
        }
    )


def test_price_records_are_extracted_dropped_or_quarantined(spark, out):
    valid = [
        '{"UserID":"22222","Price":20.1}',
        ' { "Price" : 2E1, "x":{"UserID":1}, "User\\u0049D":"22222" } ',
    ]
    incomplete = [
        "{}",
        '{"UserID":"1"}',
        '{"UserID":1,"Price":null}',
        '{"userid":"1","price":1}',
    ]
    mistyped = [
        '{"UserID":1,"Price":1}',
        '{"UserID":"1","Price":"1"}',
        '{"UserID":"1","Price":true}',
    ]
    base_json = '{"UserID":"1","Price":1}'
    unreadable = [
        None,
        "",
        "null",
        f"[{base_json}]",
        base_json[:-1],
        f"{base_json} x",
        f"{base_json}]",
        f'{base_json},"0"',
        base_json * 2,
    ]

    prices_df = extract_prices(
        records(spark, valid + incomplete + mistyped + unreadable, "price_records"),
        str(out),
    )

    assert_rows_equal(prices_df, [("22222", 20.1), ("22222", 20.0)])
    expected = [(text, "mistyped") for text in mistyped] + [
        (text, "unreadable") for text in unreadable
    ]
    assert_rows_equal(
        spark.read.parquet(str(out)).select("record_json", "problem"), expected
    )


def price_by_pythons_parser(text):
    try:
        record = json.loads(text, parse_int=float)
    except ValueError:
        return "unreadable"
    user_id = record.get("UserID")
    price = record.get("Price")
    if user_id is None or price is None:
        return "incomplete"
    return (
        (user_id, price)
        if isinstance(user_id, str) and isinstance(price, float)
        else "mistyped"
    )


json_numbers = st.text("-0123456789.", min_size=1, max_size=4) | st.floats(
    -1e300, 1e300
).map(repr)
high_precision_json_numbers = st.from_regex(
    r"-?[1-9][0-9]{0,24}\.[0-9]{1,24}", fullmatch=True
)
json_strings = st.text('7"\\n ,:}$\t\x7fé🌿', max_size=4).map('"{}"'.format) | st.text(
    max_size=4
).map(json.dumps)
json_price_records = st.builds(
    '{{"UserID":{2}{0},{2}"Price":{2}{1}{3}'.format,
    st.one_of(*[json_strings] * 4, json_numbers, st.just("null")),
    json_numbers | high_precision_json_numbers | json_strings,
    st.sampled_from(["", "", " ", "\n", " "]),
    st.sampled_from([*["}"] * 6, "", "}\n", "}}", ",}", ',"more":[{}]}']),
)


@fast_hypothesis_settings
@given(st.lists(json_price_records, min_size=40, max_size=60))
def test_price_parsing_matches_python_json_parser(spark, payloads):
    parsed_rows = (
        parse_prices(records(spark, payloads, "price_records"))
        .orderBy("record_id")
        .collect()
    )
    assert [row.problem or (row.user_id, row.price) for row in parsed_rows] == list(
        map(price_by_pythons_parser, payloads)
    )


def test_conform_records_flags_mistyped_and_out_of_range_values(spark):
    schema = StructType.fromDDL(
        "n int, flag boolean, day date, tags array<string>, `a.b` string"
    )
    valid_payload = '{"n":2.0,"flag":false,"day":"2024-12-30","tags":["x"],"a.b":"dot"}'
    invalid_payloads = [
        '{"n":2.5}',
        '{"n":3000000000}',
        '{"flag":0}',
        '{"day":"soon"}',
        '{"tags":"x"}',
        '{"a.b":{}}',
    ]

    conformed_rows = (
        conform_records(records(spark, [valid_payload, *invalid_payloads]), schema)
        .orderBy("delivery_id")
        .collect()
    )

    assert conformed_rows[0][3:] == (2, False, date(2024, 12, 30), ["x"], "dot", None)
    assert [row.problem for row in conformed_rows[1:]] == ["mistyped"] * len(
        invalid_payloads
    )


def test_conform_records_rejects_column_name_collision(spark):
    with pytest.raises(ValueError, match="delivery_id"):
        conform_records(records(spark, []), StructType.fromDDL("Delivery_ID string"))


def test_conforming_to_string_schema_preserves_values(spark, out):
    payloads = [vote(" 01", "2019-10-28 00:00:00 UTC"), "{}", '{"id":1}']
    conformed_df = conform_feed(
        records(spark, payloads), load_vote_record_schema(), str(out)
    )
    assert_rows_equal(
        conformed_df,
        [(" 01", "2019-10-28 00:00:00 UTC", "5", "2"), (None, None, None, None)],
    )
    assert_rows_equal(
        spark.read.parquet(str(out)).select("delivery_id", "record_json"),
        [(2, '{"id":1}')],
    )


def test_profile_fields_reports_every_json_type(spark):
    payloads = [
        '{"a":"1","A":1.5,"b":null,"c":[1],"d":{"e":1},"":true}',
        '{"A":1e30}',
        "{}",
        "[]",
        None,
    ]
    field_types = [
        ("a", "string"),
        ("b", "null"),
        ("c", "array"),
        ("d", "object"),
        ("", "boolean"),
    ]
    expected = [(*field_type, 1) for field_type in field_types] + [
        ("A", "number", 2),
        (None, "unreadable", 2),
    ]
    assert_rows_equal(profile_fields(records(spark, payloads)), expected)


def test_reads_avro_and_spark_schema_files(spark, tmp_path):
    fields = [
        {"name": "id", "type": "long"},
        {"name": "tags", "type": ["null", {"type": "array", "items": "string"}]},
        {"name": "sizes", "type": {"type": "map", "values": {"type": "double"}}},
    ]
    expected = StructType.fromDDL(
        "id bigint not null, tags array<string>, sizes map<string,double> not null"
    )
    (tmp_path / "a.avsc").write_text(
        json.dumps({"type": "record", "name": "A", "fields": fields})
    )
    (tmp_path / "a.json").write_text(expected.json())

    assert [
        read_schema_file(spark, str(tmp_path / name)) for name in ("a.avsc", "a.json")
    ] == [expected] * 2
    with pytest.raises(ValueError, match="Unsupported Avro type"):
        schema_from_json(
            json.dumps(
                {"type": "record", "fields": [{"name": "a", "type": ["int", "string"]}]}
            )
        )


def test_incremental_vote_load_is_idempotent(spark, out):
    first_batch_df = records(
        spark, [vote("7"), vote("8"), vote("9", "2025-02-29 00:00:00 UTC")]
    )
    second_batch_df = records(
        spark,
        [vote("007", "2024-12-28 10:00:00 UTC", "3"), vote("8", vote_type="x")],
        first_id=10,
    )

    for batch_df in (first_batch_df, second_batch_df, second_batch_df, first_batch_df):
        load_votes(batch_df, str(out))

    assert_rows_equal(
        open_votes_table(spark, str(out))
        .read()
        .select("vote_id", "vote_type_id", "created_at"),
        [(7, 3, datetime(2024, 12, 28, 10)), (8, 2, datetime(2024, 12, 27))],
    )
    assert_rows_equal(
        spark.read.parquet(str(out / "quarantine")).select("delivery_id"), [(2,), (11,)]
    )
    partition_names = {
        path.name for path in (max(out.glob("votes/release-*")) / "rows").glob("day=*")
    }
    assert partition_names == {"day=2024-12-27", "day=2024-12-28"}


def test_vote_load_rewrites_only_affected_partitions(spark, out):
    def load_batch(first_id, days_by_vote):
        payloads = [
            vote(vote_id, f"2024-12-{day} 00:00:00 UTC")
            for vote_id, day in days_by_vote.items()
        ]
        load_votes(records(spark, payloads, first_id=first_id), str(out))
        return open_votes_table(spark, str(out))

    def collect_vote_days(votes_df):
        return sorted((row.vote_id, row.creation_day.day) for row in votes_df.collect())

    initial_table = load_batch(0, {"1": 25, "2": 26, "3": 27})
    load_batch(10, {"2": 27})
    current_table = load_batch(20, {"4": 27})

    assert collect_vote_days(initial_table.read()) == [(1, 25), (2, 26), (3, 27)]
    assert collect_vote_days(current_table.read()) == [
        (1, 25),
        (2, 27),
        (3, 27),
        (4, 27),
    ]
    assert collect_vote_days(
        current_table.read([date(2024, 12, 25), date(2024, 12, 26)])
    ) == [(1, 25)]
    assert [
        path.name for path in Path(current_table.release.path).glob("rows/day=*")
    ] == ["day=2024-12-27"]
    assert list_unused_releases(spark, current_table.folder) == [
        f"{current_table.folder}/release-000000002"
    ]
    with pytest.raises(Py4JJavaError, match="already exists"):
        initial_table.replace(initial_table.read())
