"""Nightly pipeline that builds and publishes the catalog from raw snapshot files."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wareloom.functions.numbers import mean_ceiling
from wareloom.operators.joins import join_by_size
from wareloom.plans.catalog.inputs import SNAPSHOTS, TYPES, Input, InputPaths
from wareloom.plans.catalog.jobs import newest_only
from wareloom.plans.policies import PRICE_LIMIT, get_type_labels
from wareloom.session import run_concurrently, run_actions_concurrently
from wareloom.sinks.releases import get_latest_release, publish
from wareloom.sinks.tables import write_table
from wareloom.workspace import materialize, scratch_folder


def refresh_catalog(
    spark: SparkSession,
    paths: InputPaths,
    output_dir: str,
    price_limit: int = PRICE_LIMIT,
    strict: bool = False,
) -> DataFrame:
    """Merge the snapshots, join type labels, split by price, and return a summary by type.

    The Parquet tables ``catalog``, ``high_priced``, ``low_priced`` and ``summary`` are published atomically as the
    next release in ``output_dir``. If the run fails, the previous release stays current. Malformed lines are written
    to ``quarantine``, next to the releases, and are available even if nothing is published.
    """
    snapshots, types = (
        Input.open(spark, paths, name, output_dir, strict)
        for name in (SNAPSHOTS, TYPES)
    )
    with publish(
        spark, output_dir, after=get_latest_release(spark, output_dir)
    ) as draft, scratch_folder(spark) as work_dir:
        merged_df, labels_df = run_actions_concurrently(
            spark,
            lambda: snapshots.stored(work_dir, newest_only),
            lambda: materialize(get_type_labels(types.unstored()), work_dir),
        )
        joined_df = join_by_size(
            merged_df, labels_df, "product_type_id", "left"
        ).select(*merged_df.columns, "product_type")
        metrics = Observation()
        catalog = write_table(
            joined_df.observe(metrics, mean_ceiling("price").alias("mean")),
            f"{draft.path}/catalog",
        )
        derived_dfs = {
            "high_priced": catalog.filter(F.col("price") > price_limit),
            "low_priced": catalog.filter(F.col("price") <= price_limit),
            "summary": summarize_types(catalog, price_limit, metrics.get["mean"]),
        }
        run_concurrently(
            spark,
            lambda name: write_table(derived_dfs[name], f"{draft.path}/{name}"),
            derived_dfs,
        )
        draft.manifest.update(tables=["catalog", *derived_dfs], price_limit=price_limit)
    return spark.read.schema(derived_dfs["summary"].schema).parquet(
        f"{output_dir}/{draft.name}/summary"
    )


def summarize_types(
    catalog: DataFrame, price_limit: int, mean_price: int | None
) -> DataFrame:
    """Aggregate by type: product count, total price, and counts above the limit and at or above the overall mean."""
    price = F.col("price")
    return catalog.groupBy("product_type_id", "product_type").agg(
        F.count("*").alias("product_count"),
        F.sum(price).alias("total_price"),
        F.count_if(price > price_limit).alias("high_count"),
        F.count_if(price >= F.lit(mean_price)).alias("above_average_count"),
    )
