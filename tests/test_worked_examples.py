"""Tests for reports on small inputs with hand-computed results, covering each report's hardest edge cases."""

import json
from datetime import date, datetime

import pytest

from tests.support import assert_rows_equal, write_input_parquet, write_source_folder
from wareloom.registry import STREAM_JOBS, discover_queries

# There is no snapshot for the day between SECOND and THIRD.
FIRST = date(2024, 12, 30)
SECOND = date(2024, 12, 31)
THIRD = date(2025, 1, 2)
NOON = datetime(2024, 12, 30, 12)
LATE = datetime(2024, 12, 31)

HISTORY = [
    # Missing from the second snapshot, then reappears at a higher price.
    (1, "chair", 1, 550, FIRST, NOON),
    (1, "chair", 1, 551, THIRD, NOON),
    # Reverts to its original price. On the second date, deduplication keeps the higher-priced row.
    (2, "lamp", 1, 200, FIRST, LATE),
    (2, "lamp", 1, 800, SECOND, NOON),
    (2, "lamp", 2, 300, SECOND, NOON),
    (2, "lamp", 1, 200, THIRD, NOON),
    # Has a null price and a duplicate row on the second date, then changes type.
    (3, "rug", 1, 600, FIRST, NOON),
    (3, "rug", 1, None, SECOND, NOON),
    (3, "rug", 1, None, SECOND, LATE),
    (3, "rug", 2, 500, THIRD, NOON),
    # Unchanged in the second snapshot and removed in the third.
    (4, "", 1, 50, FIRST, NOON),
    (4, "", 1, 50, SECOND, NOON),
]
TYPES = [(1, "furniture"), (1, "furniture"), (7, "unused"), (None, "no id")]
EXPECTED_HISTORY_RESULTS = {
    "snapshot_changes": [
        (1, SECOND, "removed", "chair", 1, 550, None, None, None),
        (1, THIRD, "added", None, None, None, "chair", 1, 551),
        (2, SECOND, "changed", "lamp", 1, 200, "lamp", 1, 800),
        (2, THIRD, "changed", "lamp", 1, 800, "lamp", 1, 200),
        (3, SECOND, "changed", "rug", 1, 600, "rug", 1, None),
        (3, THIRD, "changed", "rug", 1, None, "rug", 2, 500),
        (4, THIRD, "removed", "", 1, 50, None, None, None),
    ],
    "product_version_history": [
        (1, 1, "chair", 1, 550, FIRST, THIRD),
        (1, 2, "chair", 1, 551, THIRD, None),
        (2, 1, "lamp", 1, 200, FIRST, SECOND),
        (2, 2, "lamp", 1, 800, SECOND, THIRD),
        (2, 3, "lamp", 1, 200, THIRD, None),
        (3, 1, "rug", 1, 600, FIRST, SECOND),
        (3, 2, "rug", 1, None, SECOND, THIRD),
        (3, 3, "rug", 2, 500, THIRD, None),
        (4, 1, "", 1, 50, FIRST, None),
    ],
    "split_crossings": [
        (1, THIRD, 551, FIRST, 550, "up"),
        (2, SECOND, 800, FIRST, 200, "up"),
        (2, THIRD, 200, SECOND, 800, "down"),
        (3, THIRD, 500, FIRST, 600, "down"),
    ],
    "daily_type_totals": [
        (1, FIRST, 4, 1400, None),
        (1, SECOND, 3, 850, -550),
        (1, THIRD, 2, 751, -99),
        (7, FIRST, 0, 0, None),
        (7, SECOND, 0, 0, 0),
        (7, THIRD, 0, 0, 0),
    ],
    "type_price_movement": [(1, SECOND, 2, 1, 0, 2.0), (1, THIRD, 1, 0, 1, 0.25)],
    "type_total_bridge": [
        (1, SECOND, 0, -550, 0, 0, 0, -550),
        (1, THIRD, 551, -50, 0, 0, -600, -99),
        (2, THIRD, 0, 0, 500, 0, 0, 500),
    ],
    "snapshot_delivery_report": [
        (FIRST, 4, 4, 0, 1, NOON, LATE),
        (SECOND, 5, 3, 2, 0, NOON, LATE),
        (THIRD, 3, 3, 0, 0, NOON, NOON),
    ],
    "duplicate_product_audit": [
        (2, SECOND, 2, 2, 300, 800),
        (3, SECOND, 2, 1, None, None),
    ],
    "stale_products": [(4, "", 1, 50, SECOND, 1)],
    "stream_snapshot_merge": [
        (1, "chair", 1, 551, THIRD),
        (2, "lamp", 1, 200, THIRD),
        (3, "rug", 2, 500, THIRD),
        (4, "", 1, 50, SECOND),
    ],
    "stream_type_totals": [
        (FIRST, 1, 4, 1400),
        (SECOND, 1, 4, 850),
        (SECOND, 2, 1, 300),
        (THIRD, 1, 2, 751),
        (THIRD, 2, 1, 500),
    ],
    "stream_price_changes": [
        (1, THIRD, 551, FIRST, 550),
        (2, SECOND, 800, FIRST, 200),
        (2, THIRD, 200, SECOND, 800),
        (3, THIRD, 500, FIRST, 600),
    ],
}


def vote(delivery_id, vote_id, vote_type, creation_date="2024-12-30"):
    record = {
        "id": vote_id,
        "post_id": "9",
        "vote_type_id": vote_type,
        "creation_date": f"{creation_date} 23:59:59 UTC",
    }
    return delivery_id, NOON, json.dumps(record)


# Vote 1 is corrected, leaving type 5 with no votes. Vote 2's latest record is invalid; vote 3's older one arrives late.
EARLY_VOTES = [vote(1, "1", "5"), vote(2, "2", "2"), vote(7, "3", "3", "2024-12-31")]
LATER_VOTES = [vote(4, "01", "2"), vote(5, "2", "x"), vote(6, "3", "8")]


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_source_folder(tmp_path / "in", tables)
    )


@pytest.fixture
def stream(spark, tmp_path, out):
    def run_stream(name, *batches):
        job = STREAM_JOBS[name.removeprefix("stream_")]
        for batch_id, rows in enumerate(batches):
            write_input_parquet(
                tmp_path / f"{job.source}.parquet" / f"{batch_id}.parquet",
                job.source,
                rows,
            )
            result = job.run_on_folder(spark, str(tmp_path), str(out))
        return result

    return run_stream


@pytest.mark.parametrize(
    "name",
    [name for name in EXPECTED_HISTORY_RESULTS if not name.startswith("stream_")],
)
def test_history_report_returns_expected_rows(query, name):
    assert_rows_equal(
        query(name, product_snapshots=HISTORY, product_types=TYPES),
        EXPECTED_HISTORY_RESULTS[name],
    )


@pytest.mark.parametrize(
    "name", [name for name in EXPECTED_HISTORY_RESULTS if name.startswith("stream_")]
)
def test_stream_handles_out_of_order_snapshots(stream, name):
    batches = (
        [row for row in HISTORY if (row[4] == SECOND) == is_late]
        for is_late in (False, True)
    )
    assert_rows_equal(stream(name, *batches), EXPECTED_HISTORY_RESULTS[name])


def test_top_ten_breaks_ties_by_lowest_product_id(query):
    rows = [
        (product_id, "thing", 1, max(100 - product_id, 90), SECOND, NOON)
        for product_id in range(12, 0, -1)
    ]
    stale_price_rows = [
        (20, "was dear", 1, 999, FIRST, NOON),
        (20, "was dear", 1, None, SECOND, NOON),
    ]
    prices = [99, 98, 97, 96, 95, 94, 93, 92, 91, 90]
    expected = [(1, rank, rank, "thing", price) for rank, price in enumerate(prices, 1)]
    assert_rows_equal(
        query("top_priced_per_type", product_snapshots=rows + stale_price_rows),
        expected,
    )


def test_type_reference_audit_reports_first_matching_finding_per_type_id(query):
    products = [(1, "thing", type_id, 5) for type_id in (None, 1, 2, 2, 3)]
    types = [(1, "fine"), (3, "a"), (3, "A"), (4, "twice"), (4, None), (5, None)]
    expected = [
        (None, "null_id", 1, 0, 0),
        (2, "unlisted", 2, 0, 0),
        (3, "conflicting", 1, 2, 2),
        (4, "repeated", 0, 2, 1),
        (5, "unused", 0, 1, 0),
    ]
    assert_rows_equal(
        query("type_reference_audit", products=products, product_types=types), expected
    )


def test_word_counts_use_full_unicode_uppercasing(query):
    products = [(1, " Maß\tmass mug", 1, 5)] * 2 + [
        (2, "mug, MASS", 1, 5),
        (3, None, 1, 5),
        (4, " ", 1, 5),
    ]
    assert_rows_equal(
        query("name_word_counts", products=products),
        [("MASS", 5, 2, 2), ("MUG", 2, 1, 0), ("MUG,", 1, 1, 1)],
    )


def test_relistings_are_grouped_transitively_by_normalized_name_and_type(query):
    listings = [
        (5, "Maß", 1),
        (3, " MASS\t", 1),
        (3, "mug", 1),
        (9, "MUG", 1),
        (10, "mug", 2),
    ]
    listings += [(11, "mug", None), (12, "mug", None), (13, " ", 1), (14, "", 1)]
    groups = query(
        "relisted_product_groups",
        product_snapshots=[(*row, 5, FIRST, NOON) for row in listings],
    )
    assert_rows_equal(
        groups,
        [
            (3, 3, 3),
            (5, 3, 3),
            (9, 3, 3),
            *((product_id, product_id, 1) for product_id in range(10, 15)),
        ],
    )


def test_invalid_values_are_grouped_by_pattern(query):
    lines = ["1,a,1,12.50", "2,b,1,3.5", "3,pots, pans,1,5", "4,c,1", "5,d,1,5"]
    profile = query(
        "bad_value_profile",
        snapshot_lines=[("f", n, line, FIRST, NOON) for n, line in enumerate(lines)],
    )
    assert_rows_equal(
        profile,
        [
            ("price", "9.9", 2, "12.50"),
            ("product_type_id", "a", 1, "pans"),
            ("price", None, 1, None),
        ],
    )


def test_price_records_are_deduplicated_and_user_ids_match_exactly(query, stream):
    def make_record(record_id, user_id, price, minute_of_day):
        return (
            record_id,
            datetime(2025, 1, 1, *divmod(minute_of_day, 60)),
            json.dumps({"UserID": user_id, "Price": price}),
        )

    first_batch = [
        make_record(1, "7", 1.5, 59),
        make_record(2, "7", 1.5, 60),
        make_record(3, "07", 4, 0),
        make_record(4, 7, 9, 0),
    ]
    second_batch = [
        make_record(1, "7", 1.5, 59),
        make_record(5, "7", 6, 0),
        make_record(6, "7", "9", 0),
    ]

    hourly_totals = [
        ("7", datetime(2025, 1, 1), 2, 7.5),
        ("7", datetime(2025, 1, 1, 1), 1, 1.5),
    ]
    assert_rows_equal(
        stream("stream_user_price_hours", first_batch, second_batch),
        [*hourly_totals, ("07", datetime(2025, 1, 1), 1, 4.0)],
    )
    totals = query("user_price_totals", price_records=first_batch + second_batch)
    assert_rows_equal(totals, [("7", 3, 9.0, 3.0, 6.0), ("07", 1, 4.0, 4.0, 4.0)])


def test_vote_group_is_dropped_when_count_reaches_zero(query, stream):
    assert_rows_equal(
        stream("stream_vote_counts", EARLY_VOTES, LATER_VOTES),
        [(FIRST, 2, 2), (SECOND, 3, 1)],
    )
    assert_rows_equal(
        query("post_vote_counts", vote_records=EARLY_VOTES + LATER_VOTES),
        [(9, 2, 2, 2 / 3), (9, 3, 1, 1 / 3)],
    )
