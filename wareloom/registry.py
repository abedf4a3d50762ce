"""Registry of built-in queries and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame, SparkSession

from wareloom import models, plans, streaming
from wareloom.streaming.feeds import UserPriceHours, VoteCounts
from wareloom.streaming.lines import CatalogLookup, SnapshotIngest
from wareloom.streaming.snapshots import (
    PriceChanges,
    PriceSplit,
    SnapshotMerge,
    TypeTotals,
)

Query = Callable[[SparkSession, str], DataFrame]

STREAM_JOBS = {
    "snapshot_ingest": SnapshotIngest,
    "catalog_lookup": CatalogLookup,
    "price_split": PriceSplit,
    "snapshot_merge": SnapshotMerge,
    "type_totals": TypeTotals,
    "price_changes": PriceChanges,
    "user_price_hours": UserPriceHours,
    "vote_counts": VoteCounts,
}


def discover_queries() -> dict[str, Query]:
    """Return every public function with signature ``(spark, sf_dir)`` in ``plans``, ``streaming`` and ``models``."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming, models)
        for module in walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
