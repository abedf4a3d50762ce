"""Tests for quarantine replay and schema-based loads, using deliberately malformed lines and records."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import Stop, assert_rows_equal, create_input_df, write_source_folder
from wareloom import files
from wareloom.plans.feeds.schema_loads import convert_feed, feed_schema_load
from wareloom.plans.ingest.repairs import RepairableLoad, quarantine_replay
from wareloom.sources.records import conform_records
from wareloom.sources.schema_files import schema_from_json

NULL_FIELDS = (None,) * 4
EXPECTED_REPLAY_RESULTS = {
    "1,\u00a0Oak\u00a0chair,2,\u00a030": ("recovered", 1, "Oak chair", 2, 30),
    "2;lamp;3;40": ("recovered", 2, "lamp", 3, 40),
    "3;a,b;3;40": ("bad", *NULL_FIELDS),
    '4, "pots, pans", 5, 60': ("recovered", 4, '"pots pans"', 5, 60),
    '5, "a,b" 12" rule, 5, 60': ("recovered", 5, '"ab" 12" rule', 5, 60),
    '6, 12" rule, steel, 5, 60': ("bad", *NULL_FIELDS),
    "\u00a0": ("skipped", *NULL_FIELDS),
    "ProductId; ProductName; ProductTypeId; Price": ("skipped", *NULL_FIELDS),
}
LINES = [
    ("a.csv", line_no, line, date(2025, 1, 2), datetime(2025, 1, 2))
    for line_no, line in enumerate(
        [
            *EXPECTED_REPLAY_RESULTS,
            *EXPECTED_REPLAY_RESULTS,
            "7,valid\u00a0name,1,1",
            "",
        ]
    )
]


def make_schema_from_avro(**field_types):
    fields = [
        {"name": name, "type": avro_type} for name, avro_type in field_types.items()
    ]
    return schema_from_json(json.dumps({"type": "record", "fields": fields}))


def test_replay_marks_each_malformed_line_recovered_skipped_or_bad(spark, tmp_path):
    results_df = quarantine_replay(
        spark, write_source_folder(tmp_path, {"snapshot_lines": LINES})
    )
    expected = [
        (line_no, *result)
        for line_no, result in enumerate([*EXPECTED_REPLAY_RESULTS.values()] * 2)
    ]
    assert_rows_equal(results_df.drop("source_file", "snapshot_date"), expected)


def test_interrupted_or_repeated_replay_does_not_lose_or_duplicate_rows(
    spark, out, monkeypatch
):
    repairable_load = RepairableLoad(spark, str(out))
    repairable_load.load(create_input_df(spark, "snapshot_lines", LINES))

    def simulate_failure(*args):
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(files, "rename", simulate_failure)
        repairable_load.replay()
    assert (repairable_load.table().count(), repairable_load.quarantine().count()) == (
        1,
        16,
    )
    repairable_load.replay()
    repairable_load.replay()

    expected_names = ["Oak chair", "lamp", '"pots pans"', '"ab" 12" rule'] * 2 + [
        "valid\u00a0name"
    ]
    assert_rows_equal(
        repairable_load.table().select("product_name"), zip(expected_names)
    )
    assert_rows_equal(
        repairable_load.quarantine().select("line"),
        zip(["3;a,b;3;40", '6, 12" rule, steel, 5, 60'] * 2),
    )


def test_schema_load_converts_records_or_reports_first_error(spark, tmp_path):
    price_cases = {
        '"UserID": " u", "Price": 1.005, "Channel": null': (
            None,
            (" u", Decimal("1.01"), None),
        ),
        '"UserID": "", "Price": -2675e-3, "Channel": "app"': (
            None,
            ("", Decimal("-2.68"), "app"),
        ),
        f'"UserID": "u", "Price": 0.004{"9" * 40}': (
            None,
            ("u", Decimal("0.00"), None),
        ),
        '"UserID": "u", "Price": 1e-300': (None, ("u", Decimal("0.00"), None)),
        '"UserID": "u", "Price": 9999999999.995': ("Price", None),
        '"UserID": "u", "Price": 1e20': ("Price", None),
        '"UserID": "u", "Price": "1", "Channel": "Web"': ("Price", None),
        '"UserID": "u", "Price": 1, "Channel": "Web"': ("Channel", None),
        '"userid": "u", "Price": 1': ("UserID", None),
        '"UserID": "u"}{': ("unreadable", None),
    }
    id_fields = '"id": "007", "post_id": "1", "vote_type_id": "2"'
    vote_cases = {
        id_fields: (None, (7, None, 1, 2)),
        id_fields
        + ', "creation_date": "2025-03-09 02:30:00 UTC"': (
            None,
            (7, datetime(2025, 3, 9, 2, 30), 1, 2),
        ),
        id_fields
        + ', "creation_date": "2025-02-29 00:00:00 UTC"': ("creation_date", None),
        '"id": 7, "post_id": "1"': ("id", None),
        f'"id": "7", "post_id": "{"1" * 19}"': ("post_id", None),
    }
    tables = {
        name: [
            (record_id, datetime(2025, 1, 1), f"{{{fields}}}")
            for record_id, fields in enumerate(cases)
        ]
        for name, cases in (
            ("price_records", price_cases),
            ("vote_records", vote_cases),
        )
    }

    loaded_df = feed_schema_load(spark, write_source_folder(tmp_path, tables))

    expected = [
        ("price_records", record_id, *result, None)
        for record_id, result in enumerate(price_cases.values())
    ]
    expected += [
        ("vote_records", record_id, error, None, vote)
        for record_id, (error, vote) in enumerate(vote_cases.values())
    ]
    assert_rows_equal(loaded_df, expected)


def test_conform_records_enforces_enum_symbols(spark):
    records_df = create_input_df(
        spark,
        "price_records",
        [(1, None, '{"size": "S"}'), (2, None, '{"size": "XL"}')],
    )
    conformed_df = conform_records(
        records_df, make_schema_from_avro(size={"type": "enum", "symbols": ["S", "M"]})
    )
    assert_rows_equal(
        conformed_df.select("size", "problem"), [("S", None), (None, "mistyped")]
    )


@pytest.mark.parametrize(
    "avro_type",
    [
        {"type": "int", "logicalType": "time-millis"},
        {"type": "bytes", "logicalType": "decimal", "precision": 39},
        {"type": "array", "items": {"type": "enum", "symbols": ["a"]}},
        {"type": "array", "items": "long"},
        ["string", "long"],
    ],
)
def test_rejects_unsupported_avro_types(spark, avro_type):
    with pytest.raises(ValueError, match="Unsupported|cannot hold"):
        convert_feed(
            create_input_df(spark, "price_records", []),
            make_schema_from_avro(value=avro_type),
        )
