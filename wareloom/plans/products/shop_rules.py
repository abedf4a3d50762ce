"""User-defined Python business rules for the shop, and the queries that apply them."""

import re
from collections.abc import Iterable, Iterator
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.functions.numbers import mean
from wareloom.functions.text import NON_BLANK_PATTERN
from wareloom.operators.keyed_rules import combine_per_key, combine_rows, map_groups
from wareloom.operators.rules import flat_map_rows, map_rows, with_side_inputs
from wareloom.plans.policies import get_type_labels
from wareloom.sources.tables import load_table

Moments = tuple[int, int, int]
PriceAccumulator = tuple[int, int, list[int]]

TOP_PRICE_COUNT = 3

_WORD = re.compile(f"{NON_BLANK_PATTERN}+")
# Maps each digit to the digit sum of its double, for the Luhn checksum.
_DOUBLED_DIGITS = str.maketrans("0123456789", "0246813579")


def shelf_label(product_id: int, price: int | None) -> tuple[str, str | None]:
    """Return the id's digits with a Luhn check digit appended, and the price as a string."""
    digits = str(abs(product_id))
    weighted = digits[::-2].translate(_DOUBLED_DIGITS) + digits[-2::-2]
    return f"{digits}{-sum(map(int, weighted)) % 10}", (
        None if price is None else str(price)
    )


def numbered_words(name: str | None) -> Iterable[tuple[int, str]]:
    """Tokenize a name into (position, word) pairs, with 1-based positions."""
    return enumerate(_WORD.findall(name or ""), start=1)


def price_in_context(
    price: int | None, mean_price: float | None, label: str | None
) -> tuple:
    """Return the ratio of the price to the mean price, and the label unchanged."""
    return price / mean_price if price is not None and mean_price else None, label


def moments_of(price: int) -> Moments:
    """Return the count, sum and sum of squares for a single price."""
    return 1, price, price * price


def add_moments(left: Moments, right: Moments) -> Moments:
    """Add two sets of moments element-wise. Python integers do not overflow."""
    return left[0] + right[0], left[1] + right[1], left[2] + right[2]


def tally_of(price: int | None) -> PriceAccumulator:
    """Create a (row count, total price, top prices) accumulator for a single row."""
    return (1, 0, []) if price is None else (1, price, [price])


def add_tallies(left: PriceAccumulator, right: PriceAccumulator) -> PriceAccumulator:
    """Merge two accumulators, keeping the ``TOP_PRICE_COUNT`` highest distinct prices."""
    return (
        left[0] + right[0],
        left[1] + right[1],
        sorted({*left[2], *right[2]}, reverse=True)[:TOP_PRICE_COUNT],
    )


def drift_alerts(base: Iterable[dict], days: Iterable[dict]) -> Iterator[tuple]:
    """Yield an alert for each day whose price differs from the reference price by more than 10%.

    The reference starts at the highest base price, or the first day's price if there is none, and resets on each alert.
    """
    reference_price = max((row["price"] for row in base), default=None)
    alert_no = 0
    for day in days:
        if reference_price is None:
            reference_price = day["price"]
        elif 10 * abs(day["price"] - reference_price) > reference_price:
            alert_no += 1
            yield alert_no, day["snapshot_date"], reference_price, day["price"]
            reference_price = day["price"]


def user_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate each product's shelf label: a code with a check digit, and the price as a string."""
    products = load_table(spark, sf_dir, "products").select("product_id", "price")
    return map_rows(
        products, shelf_label, products.columns, "label_code string, price_text string"
    )


def user_flat_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each product name into one row per word, with its position."""
    products = load_table(spark, sf_dir, "products")
    tokens = flat_map_rows(
        products, numbered_words, "product_name", "word_no int, word string"
    )
    return tokens.select("product_id", "word_no", "word")


def user_side_input(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each product with its type label and the ratio of its price to the catalogue mean."""
    products = load_table(spark, sf_dir, "products")
    labels = get_type_labels(
        load_table(spark, sf_dir, "product_types")
    ).withColumnRenamed("product_type", "label")
    enriched = with_side_inputs(
        products,
        {"mean_price": products.agg(mean("price"))},
        {"product_type_id": labels},
    )
    input_columns = ["price", "mean_price", "label"]
    price_ratios = map_rows(
        enriched,
        price_in_context,
        input_columns,
        "price_ratio double, product_type string",
    )
    return price_ratios.select("product_id", "price", "price_ratio", "product_type")


def user_combine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate all snapshot prices into an exact count, sum and sum of squares."""
    return combine_rows(
        load_table(spark, sf_dir, "product_snapshots").select("price").dropna(),
        lift=moments_of,
        combine=add_moments,
        start=(0, 0, 0),
        schema="price_count bigint, total_price bigint, sum_of_squares decimal(38,0)",
        finish=lambda moments: (moments[0], moments[1], Decimal(moments[2])),
        count_repeats=True,
    )


def user_combine_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate snapshots by type into a row count, total price and top three distinct prices."""
    return combine_per_key(
        load_table(spark, sf_dir, "product_snapshots").select(
            "product_type_id", "price"
        ),
        "product_type_id",
        lift=tally_of,
        combine=add_tallies,
        start=(0, 0, []),
        schema="row_count bigint, total_price bigint, top_prices array<int>",
        count_repeats=True,
    )


def user_group_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an alert whenever a product's price drifts by more than 10%, in a single change or cumulatively."""

    def load_max_prices(table_name: str, *extra_keys: str) -> DataFrame:
        positive_prices = load_table(spark, sf_dir, table_name).filter(
            F.col("price") > 0
        )
        return positive_prices.groupBy("product_id", *extra_keys).agg(
            F.max("price").alias("price")
        )

    return map_groups(
        {
            "base": load_max_prices("products"),
            "days": load_max_prices("product_snapshots", "snapshot_date"),
        },
        "product_id",
        drift_alerts,
        "alert_no int, snapshot_date date, reference_price int, price int",
        order={"days": "snapshot_date"},
    )
