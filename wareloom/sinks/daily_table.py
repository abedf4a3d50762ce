"""A date-partitioned Parquet table that supports atomic overwrites of multiple partitions."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom import files
from wareloom.sinks.releases import Release, get_latest_release, publish
from wareloom.sinks.tables import write_table
from wareloom.sources.tables import scan_folders

_DAY_PARTITION_PREFIX = "day="


@dataclass(frozen=True)
class DailyTable:
    """A snapshot of the table at one release, partitioned by the date in ``column``.

    A release stores only the partitions it wrote. Its manifest maps each day to the release that stores its data.
    """

    spark: SparkSession
    folder: str
    schema: str
    column: str
    release: Release | None

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, schema: str, column: str
    ) -> "DailyTable":
        """Open the table at its latest release. The table is empty if nothing has been written yet."""
        return cls(spark, folder, schema, column, get_latest_release(spark, folder))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for the given days, or all partitions by default."""
        release_by_day = self._holders()
        days_to_read = (
            release_by_day.keys()
            if days is None
            else release_by_day.keys() & map(date.isoformat, days)
        )
        paths = [
            f"{self.folder}/{release_by_day[day]}/rows/{_DAY_PARTITION_PREFIX}{day}"
            for day in sorted(days_to_read)
        ]
        return scan_folders(self.spark, paths, self.schema)

    def replace(self, df: DataFrame, emptied: Collection[date] = ()) -> None:
        """Overwrite the partitions present in ``df``, and drop any others listed in ``emptied``.

        Fails if the table has changed since it was opened.
        """
        dropped_days = set(map(date.isoformat, emptied))
        release_by_day = {
            day: name
            for day, name in self._holders().items()
            if day not in dropped_days
        }
        with publish(self.spark, self.folder, after=self.release) as draft:
            write_table(
                df.withColumn("day", F.col(self.column)),
                f"{draft.path}/rows",
                "day",
                cluster=True,
            )
            for name in files.list_names(
                self.spark, f"{draft.path}/rows", _DAY_PARTITION_PREFIX
            ):
                release_by_day[name.removeprefix(_DAY_PARTITION_PREFIX)] = draft.name
            draft.manifest.update(
                days=release_by_day, parts=sorted(set(release_by_day.values()))
            )

    def _holders(self) -> dict[str, str]:
        return self.release.manifest["days"] if self.release else {}
