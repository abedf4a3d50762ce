"""The merged catalog: incremental upserts, point-in-time rebuilds, stale row checks and price rankings."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wareloom import files
from wareloom.functions.times import timestamp_ntz_literal
from wareloom.operators.bags import union_tagged
from wareloom.operators.calendar import collect_distinct_dates
from wareloom.plans.policies import VERSION_RANKING, newest_versions
from wareloom.sinks.keyed_table import KeyedTable
from wareloom.sources.tables import SCHEMAS, load_table, scan_folders, table_path
from wareloom.workspace import materialize, new_shared_path, scratch_folder


def open_catalog_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of each product's latest version. ``in_base`` flags ids present in the base catalog."""
    schema = f"{SCHEMAS['products']}, snapshot_date date, in_base boolean"
    return KeyedTable(spark, folder, schema, ["product_id"], _merge_versions)


def apply_deliveries(
    catalog: KeyedTable, base: DataFrame, snapshots: DataFrame
) -> None:
    """Upsert ``base`` and then the snapshot rows, one delivery per arrival date, into a stored catalog.

    Deliveries are identified by content hash. Those already applied are skipped, so an interrupted run can resume.
    A changed delivery is reapplied, and its rows are merged with the stored ones using the usual version ranking.
    """
    base_count, base_hash = base.agg(F.count("*"), _content_hash(base)).first()
    if base_count:
        base_rows = base.withColumns(
            {"snapshot_date": F.lit(None).cast("date"), "in_base": F.lit(True)}
        )
        catalog.upsert(base_rows, f"base {base_hash}")
    rows = snapshots.withColumns(
        {"in_base": F.lit(False), "delivery": F.col("arrived_at").cast("date")}
    )
    deliveries = sorted(
        rows.groupBy("delivery").agg(_content_hash(snapshots)).collect()
    )
    catalog.upsert_each(
        rows.drop("arrived_at"),
        "delivery",
        {day.isoformat(): digest for day, digest in deliveries},
    )


def apply_new_files(catalog: KeyedTable, source_folder: str) -> None:
    """Incrementally load ``products`` and ``product_snapshots``, reading only new or modified files.

    Files are checkpointed only after they are applied, so an interrupted run retries the same files.
    """
    spark = catalog.spark
    checkpoint_path = f"{catalog.folder}/applied_files"
    table_names = ("products", "product_snapshots")
    listings = {
        name: spark.read.format("binaryFile").load(table_path(source_folder, name))
        for name in table_names
    }
    source_files = union_tagged(listings, "table").drop("content")
    applied_files = scan_folders(
        spark,
        [checkpoint_path] if files.exists(spark, checkpoint_path) else [],
        source_files.schema.toDDL(),
    )
    with scratch_folder(spark) as scratch:
        new_files = materialize(
            source_files.join(applied_files, source_files.columns, "left_anti"), scratch
        )
        # Collecting is safe: Spark builds the same kind of file list on the driver to plan any scan.
        if file_rows := new_files.select("table", "path").collect():
            paths = {
                name: [row.path for row in file_rows if row.table == name]
                for name in table_names
            }
            apply_deliveries(
                catalog,
                *(
                    scan_folders(spark, paths[name], SCHEMAS[name])
                    for name in table_names
                ),
            )
            new_files.write.parquet(checkpoint_path, mode="append")


def get_catalog_as_of(
    snapshots: DataFrame, as_of_date: date, cutoff: datetime
) -> DataFrame:
    """Merge the snapshots up to and including ``as_of_date``, using only rows that arrived before ``cutoff``."""
    visible = snapshots.filter(
        (F.col("snapshot_date") <= as_of_date)
        & (F.col("arrived_at") < timestamp_ntz_literal(cutoff))
    )
    return newest_versions(visible.drop("arrived_at"))


def find_lapsed_products(snapshots: DataFrame) -> DataFrame:
    """List merged products missing from the latest snapshot, with the number of snapshots since last seen."""
    dates_desc = F.lit(collect_distinct_dates(snapshots, "snapshot_date")[::-1]).cast(
        "array<date>"
    )
    return (
        newest_versions(snapshots.drop("arrived_at"))
        .withColumnRenamed("snapshot_date", "last_seen")
        .withColumn(
            "missed_snapshots", F.array_position(dates_desc, F.col("last_seen")) - 1
        )
        .filter(F.col("missed_snapshots") > 0)
    )


def get_top_priced_per_type(catalog: DataFrame, count: int = 10) -> DataFrame:
    """Rank the highest-priced products per type. Each task keeps only its local top N, so large types stay fast."""
    price_window = Window.partitionBy("product_type_id").orderBy(
        F.desc("price"), "product_id"
    )
    price_rank = F.row_number().over(price_window).alias("place")
    return (
        catalog.dropna(subset=["product_type_id", "price"])
        .select("product_type_id", price_rank, "product_id", "product_name", "price")
        .filter(F.col("place") <= count)
    )


def catalog_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update a stored catalog and report whether each product was kept, replaced or inserted."""
    catalog = open_catalog_table(spark, new_shared_path(spark, "catalog_upsert"))
    apply_new_files(catalog, sf_dir)
    outcome = (
        F.when(F.col("snapshot_date").isNull(), "kept")
        .when(F.col("in_base"), "replaced")
        .otherwise("inserted")
    )
    return catalog.read().withColumn("outcome", outcome).drop("in_base")


def catalog_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the catalog as of 30 December 2024, using only data received by the end of that day."""
    return get_catalog_as_of(
        load_table(spark, sf_dir, "product_snapshots"),
        date(2024, 12, 30),
        datetime(2024, 12, 31),
    )


def stale_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find products that the source no longer sends but that remain because the merge never deletes rows."""
    return find_lapsed_products(load_table(spark, sf_dir, "product_snapshots"))


def top_priced_per_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the ten highest-priced products of each type in the merged catalog."""
    return get_top_priced_per_type(
        newest_versions(
            load_table(spark, sf_dir, "product_snapshots").drop("arrived_at")
        )
    )


def _content_hash(df: DataFrame) -> Column:
    """Compute an order-independent hash of all rows. Null flags are included because ``xxhash64`` skips nulls."""
    row_hash = F.xxhash64(*df.columns, *(F.col(name).isNull() for name in df.columns))
    return F.xxhash64(F.count("*"), F.sum(row_hash.cast("decimal(38, 0)")))


def _merge_versions(rows: DataFrame, keys: list[str]) -> DataFrame:
    # Base rows have a null snapshot date, so they rank below every snapshot row.
    merged = rows.groupBy(*keys).agg(
        F.max(F.struct(*VERSION_RANKING)).alias("newest"),
        F.bool_or("in_base").alias("in_base"),
    )
    return merged.select(*keys, "newest.*", "in_base").select(*rows.columns)
