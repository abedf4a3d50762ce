"""Tests for reading and writing delimited text. The malformed lines are synthetic test data."""

import csv
import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.shop import PRODUCT_HEADER, PRODUCTS, write_delimited_file
from tests.support import (
    assert_rows_equal,
    fast_hypothesis_settings,
    read_file_lines,
    settings,
    create_input_df,
)
from wareloom.sinks.delimited import write_delimited, write_quoted
from wareloom.sources.delimited import (
    PRODUCT_FORMAT,
    TYPE_FORMAT,
    LineFormat,
    drop_skipped_lines,
    parse_lines,
    pick_fields,
    read_delimited,
)
from wareloom.sources.tables import create_literal_table
from wareloom.sources.text_files import (
    fingerprint_files,
    read_lines,
    read_snapshot_lines,
    list_snapshot_dates,
)

BLANK_CHARS = "".join(map(chr, range(33)))


def create_lines_df(spark, lines):
    return create_input_df(
        spark,
        "product_lines",
        [("f.csv", line_no, line) for line_no, line in enumerate(lines, 1)],
    )


def get_parse_results(spark, lines, line_format):
    parsed_rows = (
        parse_lines(create_lines_df(spark, lines), line_format)
        .table.orderBy("line_no")
        .collect()
    )
    field_names = line_format.schema.names
    return [
        (
            tuple(row[name] for name in field_names)
            if row.status == "valid"
            else row.bad_field
        )
        for row in parsed_rows
    ]


def reference_parse_line(line):
    if not line.strip(BLANK_CHARS) or PRODUCT_HEADER in line:
        return None
    fields = [field.strip(BLANK_CHARS) for field in line.rstrip(",").split(",")] + [
        None
    ] * 3
    values = []
    for name, bits, text in zip(
        PRODUCT_FORMAT.schema.names, (63, None, 63, 31), fields
    ):
        if (
            text is None
            or bits
            and not (
                re.fullmatch("[+-]?[0-9]+", text) and -(2**bits) <= int(text) < 2**bits
            )
        ):
            return name
        values.append(int(text) if bits else text)
    return tuple(values)


def test_parses_product_lines(spark):
    expected = {
        "1, chair, 2, 3": (1, "chair", 2, 3),
        ' +01 ,\t"a  b\\"  ,-2,\x0112,95': (1, '"a  b\\" ', -2, 12),
        "1,,2,2147483647,": (1, "", 2, 2147483647),
        "1, null, 2, 3": (1, "null", 2, 3),
        "": None,
        " \t": None,
        f"# 1, {PRODUCT_HEADER}": None,
        PRODUCT_HEADER.lower(): "product_id",
        ",,,": "product_id",
        "1,,,": "product_name",
        "1, chair": "product_type_id",
        "1, chair, boxed, 2, 3": "product_type_id",
        "1, chair, 2, 2147483648": "price",
        "1, chair, 2, 12.50": "price",
        "1, chair, 2, 3\x7f": "price",
    }
    assert (
        dict(
            zip(
                expected,
                get_parse_results(spark, expected, PRODUCT_FORMAT),
                strict=True,
            )
        )
        == expected
    )


def test_trailing_comma_adds_empty_field_only_when_followed_by_space(spark):
    assert get_parse_results(spark, ["7,", "7, ", "7,,x"], TYPE_FORMAT) == [
        "product_type",
        (7, ""),
        (7, ""),
    ]


def test_line_format_supports_date_double_and_boolean_fields(spark):
    line_format = LineFormat(
        "Day, Weight, Sold", "day date, weight double, sold boolean"
    )
    lines = ["Day, Weight, Sold", "2024-12-30,\t1e3 , true", "2024-12-30, heavy, true"]
    assert get_parse_results(spark, lines, line_format) == [
        None,
        (date(2024, 12, 30), 1000.0, True),
        "weight",
    ]


padding = st.text(" \t\x00\x1f", max_size=2)
integers = st.integers(-(2**31) - 1, 2**31).map(str) | st.integers(
    2**63 - 2, 2**63 + 1
).map(str)
fields = st.tuples(
    padding, integers | integers | st.text("a7+-.!é🌿\x7f   ", max_size=4), padding
).map("".join)


@fast_hypothesis_settings
@given(st.lists(st.lists(fields, max_size=6).map(",".join), min_size=40, max_size=60))
def test_parsing_matches_reference_parser(spark, lines):
    assert get_parse_results(spark, lines, PRODUCT_FORMAT) == [
        reference_parse_line(line) for line in lines
    ]


@pytest.mark.parametrize(
    "action", [lambda df: df.count(), lambda df: df.select("product_name").collect()]
)
def test_strict_read_fails_regardless_of_selected_columns(spark, tmp_path, action):
    path = write_delimited_file(
        tmp_path / "p.csv", PRODUCT_HEADER, [*PRODUCTS, (8, "lamp", 3, "abc")]
    )
    with pytest.raises(PySparkException, match="Bad price in .*p.csv: 8, lamp, 3, abc"):
        action(read_delimited(spark, [path], PRODUCT_FORMAT))
    assert_rows_equal(
        read_delimited(spark, [path], PRODUCT_FORMAT, strict=False), PRODUCTS
    )


def test_strict_read_fails_even_if_downstream_filter_drops_malformed_line(
    spark, tmp_path
):
    path = write_delimited_file(
        tmp_path / "p.csv", PRODUCT_HEADER, [*PRODUCTS, (8, "lamp", 3, "abc")]
    )
    with pytest.raises(PySparkException, match="Bad price"):
        read_delimited(spark, [path], PRODUCT_FORMAT).filter(
            F.col("price") > 550
        ).collect()


def test_pick_fields_selects_by_position(spark):
    lines_df = drop_skipped_lines(
        create_lines_df(spark, [PRODUCT_HEADER, " ", "a, b ,c,d", "e,f"]),
        PRODUCT_HEADER,
    )
    assert_rows_equal(
        pick_fields(lines_df, {"third": 2, "second": 1}).select("third", "second"),
        [("c", "b"), (None, "f")],
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name, line_ending in (("a", "\n"), ("b", "\r\n")):
        (tmp_path / name).write_text(
            "".join(f"{name}{line_no}{line_ending}" for line_no in range(1, 2001)),
            newline="",
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines = read_lines(spark, [str(tmp_path)], numbered=True).collect()
    assert len(lines) == 4000
    assert all(row.line == f"{row.source_file[-1]}{row.line_no}" for row in lines)


def test_snapshot_requires_date(spark, tmp_path):
    dated_path = write_delimited_file(
        tmp_path / "20200101" / "p-20241230-00002.csv", PRODUCT_HEADER, []
    )
    undated_path = write_delimited_file(
        tmp_path / "20200101" / "p.csv", PRODUCT_HEADER, []
    )
    lines_df = read_snapshot_lines(spark, [dated_path, f"2025-01-02={undated_path}"])
    assert_rows_equal(
        lines_df.select("snapshot_date"), [(date(2024, 12, 30),), (date(2025, 1, 2),)]
    )
    with pytest.raises(PySparkException, match="No snapshot date in the file name"):
        read_snapshot_lines(spark, [undated_path]).collect()


@pytest.mark.parametrize(
    "name",
    ["20241230", "shop 20241230.csv", "7-123456789_20241230-20250101.txt", "é20241230"],
)
def test_snapshot_date_is_first_eight_digit_sequence_in_file_name(
    spark, tmp_path, name
):
    write_delimited_file(tmp_path / name, PRODUCT_HEADER, [])
    assert list_snapshot_dates(spark, [str(tmp_path)]) == [date(2024, 12, 30)]
    assert read_snapshot_lines(spark, [str(tmp_path)]).first().snapshot_date == date(
        2024, 12, 30
    )


def test_snapshot_date_filter_prunes_files(spark, tmp_path):
    write_delimited_file(tmp_path / "p-20241231.csv", PRODUCT_HEADER, [])
    (tmp_path / "p-20241230.csv.gz").write_text(
        "made up for the test: not compressed, so reading it fails"
    )

    _, latest_date = list_snapshot_dates(spark, [str(tmp_path)])

    assert (
        read_snapshot_lines(spark, [str(tmp_path)])
        .filter(F.col("snapshot_date") == latest_date)
        .count()
        == 1
    )


def test_fingerprint_changes_when_file_is_added(spark, tmp_path):
    write_delimited_file(tmp_path / "a.csv", PRODUCT_HEADER, PRODUCTS)
    initial_fingerprint = fingerprint_files(spark, [str(tmp_path)])
    assert fingerprint_files(spark, [str(tmp_path)]) == initial_fingerprint
    write_delimited_file(tmp_path / "b.csv", PRODUCT_HEADER, [])
    assert fingerprint_files(spark, [str(tmp_path)]) != initial_fingerprint


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(*[st.none() | st.text("a#\"'\\ \t\x00é🌿﻿;", max_size=5)] * 2),
        min_size=30,
        max_size=50,
    )
)
def test_text_is_written_verbatim(spark, tmp_path_factory, rows):
    path = tmp_path_factory.mktemp("sink") / "rows"
    header = ' "A.b" , `c`'
    write_delimited(
        create_literal_table(spark, rows, "a string, b string"),
        str(path),
        header,
        null_token="NA",
    )

    files = read_file_lines(path)
    expected = [
        ",".join("NA" if value is None else value for value in row) for row in rows
    ]
    assert {file[0] for file in files} == {header}
    assert sorted(line for file in files for line in file[1:]) == sorted(expected)


@pytest.mark.parametrize("suffix", [".txt", ".data", ""])
def test_single_file_output_has_one_header_and_is_overwritten_on_rerun(
    spark, out, suffix
):
    for count in (50, 20, 0):
        ids_df = spark.range(count, numPartitions=4)
        write_result = write_delimited(
            ids_df, str(out / "ids"), "Id", suffix=suffix, single_file=True
        )
        ((header, *lines),) = read_file_lines(out / f"ids{suffix}")
        assert (header, sorted(map(int, lines)), write_result.row_count) == (
            "Id",
            list(range(count)),
            count,
        )
    assert [path.name for path in out.glob("[!.]*")] == [f"ids{suffix}"]


@pytest.mark.parametrize("suffix", [".csv", ".txt", ".data", ""])
def test_suffix_is_applied_to_all_part_files(spark, out, suffix):
    write_delimited(spark.range(8, numPartitions=4), str(out), "Id", suffix=suffix)
    assert [path.suffix for path in out.glob("part-*")] == [suffix] * 4


def test_rows_requiring_quotes_are_quarantined_or_raise(spark, out):
    names = ["a,b", "a\nb", "a\rb", "fine"]
    df = create_literal_table(spark, enumerate(names), "id int, name string")
    quarantine_path = str(out / "quarantine")

    assert (
        write_delimited(
            df, str(out / "rows"), "Id, Name", quarantine=quarantine_path
        ).row_count
        == 1
    )
    assert_rows_equal(spark.read.parquet(quarantine_path), enumerate(names[:3]))
    with pytest.raises(Exception, match="Cannot write unquoted"):
        write_delimited(df, str(out / "rows"), "Id, Name")

    write_delimited(
        df.filter("id = 3"), str(out / "rows"), "Id, Name", quarantine=quarantine_path
    )
    assert spark.read.parquet(quarantine_path).isEmpty()


@pytest.mark.parametrize(
    "names",
    [["a,b", "a\nb", "a\rb", '5" nail', '"', " a\\", "#", "", None], []],
    ids=len,
)
def test_quoted_output_round_trips_through_csv_reader(spark, out, names):
    df = create_literal_table(spark, enumerate(names), "id int, name string")

    write_result = write_quoted(
        df, str(out / "rows"), "Id, Name", null_token="NA", single_file=True
    )

    with open(write_result.path, encoding="utf-8", newline="") as file:
        header, *rows = csv.reader(file)
    assert (header, write_result.row_count) == (["Id", " Name"], len(names))
    assert_rows_equal(
        rows,
        [
            (str(row_id), "NA" if name is None else name)
            for row_id, name in enumerate(names)
        ],
    )
