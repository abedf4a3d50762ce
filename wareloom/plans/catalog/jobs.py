"""Transformations and output definitions for the eleven catalog jobs."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.functions.text import starts_with_ignoring_case
from wareloom.functions.times import format_date_stamp
from wareloom.operators.aggregates import (
    filter_at_or_above_mean,
    sum_facts_by_dimension,
    sum_per_key,
)
from wareloom.operators.joins import JOIN_TYPES, join_by_size
from wareloom.operators.routing import split_by
from wareloom.plans.catalog.inputs import NEWEST_SNAPSHOT, PRODUCTS, SNAPSHOTS, TYPES
from wareloom.plans.policies import (
    PRICE_LIMIT,
    newest_versions,
    route_by_price,
    get_type_labels,
)
from wareloom.sources.delimited import BAD_LINE, PRODUCT_FORMAT
from wareloom.workspace import materialize

# Header lines expected by downstream consumers of the output files.
PRODUCT_HEADER = PRODUCT_FORMAT.header
PRICE_LIST_HEADER = "ProductId, ProductName, Price, InsertedDate"
LABELLED_HEADER = "ProductId, ProductName, Price, ProductType"
TOTALS_HEADER = "ProductTypeId, ProductTypeName, Sum"
TAGGED_HEADER = "ProductId, ProductName, ProductTypeId, Price, SourceFile"

LABELLED_COLUMNS = ("product_id", "product_name", "price", "product_type")


@dataclass(frozen=True)
class JobOptions:
    """Run parameters. With ``strict``, invalid input fails the run before any output is modified."""

    run_date: date = field(default_factory=date.today)
    prefix: str = "rice"
    price_limit: int = PRICE_LIMIT
    strict: bool = False
    single_file: bool = False


@dataclass(frozen=True)
class Output:
    """An output dataset. ``name`` distinguishes a job's outputs in reports.

    Parsed fields never contain commas. Outputs with other text, such as file names, must set ``quoted``.
    """

    file_name: str
    header: str
    rows: DataFrame
    name: str = "main"
    grouped_by: str | None = None
    quoted: bool = False


@dataclass(frozen=True)
class Job:
    """A job definition. ``build`` takes the named inputs, the large one first, then the options, and returns outputs.

    ``condense`` takes the same arguments and preprocesses the first input for ``build``. It must preserve rows with
    a non-null ``bad_line``. A job without it either reads its first input once or sets ``rereads``.
    ``needs_unique_types`` marks jobs that treat duplicate type ids as invalid input.
    """

    build: Callable[..., list[Output]]
    inputs: tuple[str, ...]
    options: tuple[str, ...] = ()
    condense: Callable[..., DataFrame] | None = None
    rereads: bool = False
    needs_unique_types: bool = False


def build_price_list(products: DataFrame, run_date: date) -> DataFrame:
    """Build a price list with upper-case product names and the load date."""
    upper_name = F.upper("product_name").alias("product_name")
    return products.select(
        "product_id",
        upper_name,
        "price",
        format_date_stamp(run_date).alias("inserted_date"),
    )


def export(products: DataFrame, run_date: date) -> list[Output]:
    """Output the full catalog as a price list."""
    return [
        Output(
            "select_products", PRICE_LIST_HEADER, build_price_list(products, run_date)
        )
    ]


def with_prefix(products: DataFrame, prefix: str, _run_date: date) -> DataFrame:
    """Filter products by a case-insensitive name prefix, preserving malformed lines."""
    return products.filter(
        F.col(BAD_LINE).isNotNull()
        | starts_with_ignoring_case(F.col("product_name"), prefix)
    )


def search(found: DataFrame, _prefix: str, run_date: date) -> list[Output]:
    """Output the matching products as a price list."""
    return [
        Output("where_products", PRICE_LIST_HEADER, build_price_list(found, run_date))
    ]


def with_labels(products: DataFrame, types: DataFrame) -> DataFrame:
    """Left join products to their type labels. Labels in ``types`` are never null, so null means no match."""
    return join_by_size(products, types, "product_type_id", "left")


def join(labelled: DataFrame, _types: DataFrame) -> list[Output]:
    """Output all products with their type labels."""
    return [
        Output("join_products", LABELLED_HEADER, labelled.select(*LABELLED_COLUMNS))
    ]


def four_joins(labelled: DataFrame, types: DataFrame) -> list[Output]:
    """Derive the inner, left, right and full join outputs from the labelled products and the unmatched types."""
    inner_df = labelled.filter(F.col("product_type").isNotNull())
    anti_df = materialize(
        types.join(
            inner_df.select("product_type_id").distinct(),
            "product_type_id",
            "left_anti",
        )
    )
    outputs = []
    for how, (keep_unmatched_types, keep_unmatched_products) in JOIN_TYPES.items():
        joined_df = labelled if keep_unmatched_products else inner_df
        if keep_unmatched_types:
            joined_df = joined_df.unionByName(anti_df, allowMissingColumns=True)
        outputs.append(
            Output(
                f"group_{how}_join_products",
                LABELLED_HEADER,
                joined_df.select(*LABELLED_COLUMNS),
                how,
            )
        )
    return outputs


def by_type(labelled: DataFrame, _types: DataFrame) -> list[Output]:
    """Output the products that have a type label, clustered by type within each file."""
    matched_df = labelled.filter(F.col("product_type").isNotNull()).select(
        "product_type_id", *LABELLED_COLUMNS
    )
    return [
        Output(
            "group_products", LABELLED_HEADER, matched_df, grouped_by="product_type_id"
        )
    ]


def price_sums(products: DataFrame, _types: DataFrame) -> DataFrame:
    """Sum prices by type id."""
    return sum_per_key(
        products.select("product_type_id", BAD_LINE, "price"),
        ["product_type_id", BAD_LINE],
    )


def totals(prices: DataFrame, types: DataFrame) -> list[Output]:
    """Output the total price for each type in ``types``, or 0.0 if it has no products."""
    totals_df = sum_facts_by_dimension(
        types, prices, "product_type_id", "price", "total_price"
    ).select(
        "product_type_id",
        F.col("product_type").alias("product_type_name"),
        F.col("total_price").cast("double"),
    )
    return [Output("type_totals", TOTALS_HEADER, totals_df)]


def above_average(products: DataFrame) -> list[Output]:
    """Output the products priced at or above the catalog-wide mean."""
    return [
        Output(
            "above_average_products",
            PRODUCT_HEADER,
            filter_at_or_above_mean(products, "price"),
        )
    ]


def lookup(products: DataFrame, types: DataFrame) -> list[Output]:
    """Output each product once with its type label. Products with unknown or ambiguous types are dropped."""
    joined_df = join_by_size(
        products, materialize(get_type_labels(types)), "product_type_id"
    ).select(*LABELLED_COLUMNS)
    return [Output("lookup_products", LABELLED_HEADER, joined_df)]


def union(snapshots: DataFrame) -> list[Output]:
    """Output the rows of all snapshots, each tagged with its source file."""
    tagged_df = snapshots.drop("snapshot_date").withColumnRenamed(
        "file_name", "source_file"
    )
    return [Output("union_products", TAGGED_HEADER, tagged_df, quoted=True)]


def newest_only(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each product, including products missing from later snapshots."""
    return newest_versions(snapshots.drop("file_name"), ["product_id", BAD_LINE])


def merge(newest: DataFrame) -> list[Output]:
    """Output the merged catalog."""
    return [Output("merged_products", PRODUCT_HEADER, newest.drop("snapshot_date"))]


def split(newest_snapshot: DataFrame, price_limit: int) -> list[Output]:
    """Split the latest snapshot into two outputs: products above the price limit, and the rest."""
    splits = split_by(newest_snapshot, route_by_price(price_limit), 2)
    return [
        Output(f"partition_products-{number}", PRODUCT_HEADER, df, str(number))
        for number, df in splits.items()
    ]


JOBS = {
    "catalog_export": Job(export, (PRODUCTS,), ("run_date",)),
    "catalog_search": Job(search, (PRODUCTS,), ("prefix", "run_date"), with_prefix),
    "catalog_join": Job(join, (PRODUCTS, TYPES), condense=with_labels),
    "catalog_four_joins": Job(four_joins, (PRODUCTS, TYPES), condense=with_labels),
    "catalog_by_type": Job(by_type, (PRODUCTS, TYPES), condense=with_labels),
    "type_totals": Job(totals, (PRODUCTS, TYPES), condense=price_sums),
    "above_average": Job(above_average, (PRODUCTS,), rereads=True),
    "catalog_lookup": Job(lookup, (PRODUCTS, TYPES), needs_unique_types=True),
    "snapshot_union": Job(union, (SNAPSHOTS,)),
    "snapshot_merge": Job(merge, (SNAPSHOTS,), condense=newest_only),
    "price_split": Job(split, (NEWEST_SNAPSHOT,), ("price_limit",), rereads=True),
}
