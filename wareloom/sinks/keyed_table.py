"""A Parquet table with atomic, exactly-once upserts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom import files
from wareloom.operators.hot_keys import apply_with_single_shuffle
from wareloom.operators.joins import filter_matching_rows
from wareloom.operators.skew import estimate_shuffle_partitions
from wareloom.sinks.releases import Release, get_latest_release, publish
from wareloom.sources.tables import scan_folders

MAX_PARTS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where ``merge(rows, keys)`` resolves duplicate keys.

    The merge must be commutative and associative, like keeping the latest record or summing. An upsert then only
    appends its rows as a new part, without rewriting existing data. Parts are merged on read and compacted once
    there are more than ``MAX_PARTS``.

    Each commit publishes a release whose manifest lists the active parts and the last applied offset per source.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: list[str]
    merge: Callable[[DataFrame, list[str]], DataFrame]

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later upserts."""
        release = self._latest()
        df = self._scan(_get_parts(release))
        return self._merged(df) if _may_have_duplicate_keys(release) else df

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, whose columns must be a subset of the key columns."""
        return self.merge(self.lookup_unmerged(keys_df), self.keys)

    def lookup_unmerged(self, keys_df: DataFrame) -> DataFrame:
        """Return unmerged matching rows from all parts, avoiding a shuffle if the caller merges them anyway."""
        parts = _get_parts(self._latest())
        return (
            filter_matching_rows(self._scan(parts), keys_df)
            if parts
            else self._scan(parts)
        )

    def has_applied(self, source: str, position: int) -> bool:
        """Return whether a source (e.g. a stream) has been applied up to ``position`` (e.g. a batch ID)."""
        return _is_already_applied(self._latest(), source, position)

    def upsert(
        self,
        rows: DataFrame,
        source: str,
        position: int = 0,
        unique: bool = False,
        ordered: bool = False,
    ) -> None:
        """Upsert rows into the table, unless ``source`` has already been applied up to ``position``.

        Set ``unique`` to skip the merge when ``rows`` has no duplicate keys. If they are also ``ordered`` (in long
        runs sorted by key), they are written as is. Otherwise they are counted before sorting, so materialize
        expensive inputs first.
        """
        release = self._latest()
        if not _is_already_applied(release, source, position):
            if not (unique and ordered):
                rows = self._sorted(
                    self._spread(rows) if unique else self._merged(rows)
                )
            self._add_part(release, rows.write.parquet, {source: position}, unique=True)

    def upsert_each(
        self, rows: DataFrame, source_column: str, fingerprints: Mapping[str, int]
    ) -> None:
        """Apply a backlog as one upsert per source, in the given order, using a single scan and no shuffle.

        ``source_column`` holds each row's source, a simple name such as a date. Every source must have rows. A
        source whose fingerprint has changed is reapplied in full, so the merge must be idempotent.
        """
        applied = _get_applied_offsets(self._latest())
        pending = [
            source
            for source, fingerprint in fingerprints.items()
            if applied.get(source) != fingerprint
        ]
        if not pending:
            return
        with files.staging_folder(self.spark, self.folder) as staging:
            rows.filter(F.col(source_column).isin(pending)).write.parquet(
                f"{staging}/backlog", partitionBy=source_column
            )
            for source in pending:
                move_partition = partial(
                    files.rename,
                    self.spark,
                    f"{staging}/backlog/{source_column}={source}",
                )
                self._add_part(
                    self._latest(),
                    move_partition,
                    {source: fingerprints[source]},
                    unique=False,
                )

    def compact(self) -> None:
        """Compact all parts into one that any Parquet reader can use without merging."""
        if _may_have_duplicate_keys(release := self._latest()):
            self._fold(release, _get_parts(release))

    def _add_part(
        self,
        base_release: Release | None,
        write_part: Callable[[str], None],
        progress: Mapping[str, int],
        unique: bool,
    ) -> None:
        release = self._commit(
            base_release, write_part, unique, replaced={}, progress=progress
        )
        parts = _get_parts(release)
        if len(parts) > MAX_PARTS:
            # Rewrite the largest part only once the other parts add up to its size.
            largest = max(parts, key=parts.get)
            other_parts = {
                name: size for name, size in parts.items() if name != largest
            }
            self._fold(
                release,
                other_parts if sum(other_parts.values()) < parts[largest] else parts,
            )

    def _fold(self, base_release: Release, parts: Mapping[str, int]) -> None:
        compacted_df = self._sorted(self._merged(self._scan(parts)))
        self._commit(
            base_release,
            compacted_df.write.parquet,
            unique=True,
            replaced=parts,
            progress={},
        )

    def _commit(
        self,
        base_release: Release | None,
        write_part: Callable[[str], None],
        unique: bool,
        replaced: Mapping[str, int],
        progress: Mapping[str, int],
    ) -> Release:
        with publish(self.spark, self.folder, after=base_release) as draft:
            write_part(f"{draft.path}/rows")
            retained_parts = {
                name: size
                for name, size in _get_parts(base_release).items()
                if name not in replaced
            }
            draft.manifest["parts"] = {
                **retained_parts,
                draft.name: files.get_size_in_bytes(self.spark, draft.path),
            }
            draft.manifest["applied"] = {
                **_get_applied_offsets(base_release),
                **progress,
            }
            draft.manifest["unique_keys"] = unique and not retained_parts
        return replace(draft, path=f"{self.folder}/{draft.name}")

    def _latest(self) -> Release | None:
        return get_latest_release(self.spark, self.folder)

    def _scan(self, parts: Mapping[str, int]) -> DataFrame:
        return scan_folders(
            self.spark, [f"{self.folder}/{name}/rows" for name in parts], self.schema
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        """Merge rows by key, scaling the number of shuffle partitions with the input size."""
        return apply_with_single_shuffle(
            rows, self.keys, lambda df: self.merge(df, self.keys)
        )

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Range-partition a large input with unique keys so each partition is small enough for one task to sort.

        Scan partitions are sized by compressed bytes, so a single one may hold many millions of narrow rows.
        """
        num_partitions = estimate_shuffle_partitions(self.spark, rows.count())
        return (
            rows.repartitionByRange(num_partitions, *self.keys)
            if num_partitions
            else rows
        )

    def _sorted(self, rows: DataFrame) -> DataFrame:
        """Sort each partition by key so lookups can skip Parquet pages that cannot contain their keys."""
        return rows.sortWithinPartitions(*self.keys)


def _get_parts(release: Release | None) -> dict[str, int]:
    return release.manifest["parts"] if release else {}


def _get_applied_offsets(release: Release | None) -> dict[str, int]:
    return release.manifest["applied"] if release else {}


def _is_already_applied(release: Release | None, source: str, position: int) -> bool:
    return _get_applied_offsets(release).get(source, -1) >= position


def _may_have_duplicate_keys(release: Release | None) -> bool:
    return release is not None and not release.manifest["unique_keys"]
