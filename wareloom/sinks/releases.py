"""Atomic publishing of versioned outputs.

A release is a numbered folder that is written to a hidden staging path and then renamed. Like streaming
checkpoints, this requires a file system with atomic renames. The highest-numbered release is current. Earlier
releases are immutable, so readers are isolated from later runs. A release that depends on others lists them as
``parts`` in its manifest.

A bookmark lets readers avoid listing all releases. It is an empty marker file named after a recent release, and
it only ever advances. Releases at or after the bookmark are never deleted, so probing forward from it finds the
current release even if a writer stopped before advancing it.

If ``spark.wareloom.keepUnusedReleases`` is set, a process retains that many unused releases and deletes the
older ones that it published itself. Releases from earlier runs are always retained.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from wareloom import files

RETENTION_SETTING = "spark.wareloom.keepUnusedReleases"

_PREFIX = "release-"
_MANIFEST = "_manifest.json"
_BOOKMARK_FOLDER = "_bookmark"


@dataclass(frozen=True)
class Release:
    """A release's folder name, current path and manifest metadata."""

    name: str
    path: str
    manifest: dict = field(default_factory=dict)


def get_latest_release(spark: SparkSession, folder: str) -> Release | None:
    """Return the current release in a folder, if there is one."""
    name = _get_current_release_name(spark, folder)
    if not name:
        return None
    path = f"{folder}/{name}"
    return Release(
        name, path, json.loads(files.read_text(spark, f"{path}/{_MANIFEST}"))
    )


def list_unused_releases(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of releases that the current one does not reference, for a retention job to delete."""
    current = get_latest_release(spark, folder)
    if current is None:
        return []
    cutoff_name = min(current.name, _bookmark(spark, folder) or current.name)
    older_names = (
        name for name in files.list_names(spark, folder, _PREFIX) if name < cutoff_name
    )
    return [
        f"{folder}/{name}"
        for name in older_names
        if name not in current.manifest.get("parts", ())
    ]


@contextmanager
def publish(
    spark: SparkSession, folder: str, after: Release | None
) -> Iterator[Release]:
    """Yield a draft release to write to, and publish it as the successor of ``after`` if the block succeeds.

    Publishing fails if a concurrent writer has published a release in the meantime.
    """
    name = _get_next_release_name(after.name if after else "")
    with files.staging_folder(spark, folder) as staging:
        draft = Release(name, staging)
        yield draft
        files.write_text(
            spark, f"{staging}/{_MANIFEST}", json.dumps(draft.manifest, indent=2)
        )
        # The rename fails if the target already exists.
        # Retention may have deleted the target, so its absence does not rule out a newer release.
        has_newer_release = _get_current_release_name(spark, folder) > name
        if not has_newer_release or files.exists(spark, f"{folder}/{name}"):
            files.publish_folder(spark, staging, f"{folder}/{name}")
        if has_newer_release:
            raise FileExistsError(
                f"A later release than {name} already exists in {folder}"
            )
    _move_bookmark(spark, folder, name)
    if retention_count := spark.conf.get(RETENTION_SETTING, None):
        for path in list_unused_releases(spark, folder)[::-1][int(retention_count) :]:
            files.unpublish_folder(spark, path)


def _get_next_release_name(name: str) -> str:
    return f"{_PREFIX}{int(name.removeprefix(_PREFIX) or 0) + 1:09d}"


def _get_max_release_name(spark: SparkSession, folder: str) -> str:
    return max(files.list_names(spark, folder, _PREFIX), default="")


def _bookmark(spark: SparkSession, folder: str) -> str:
    return _get_max_release_name(spark, f"{folder}/{_BOOKMARK_FOLDER}")


def _get_current_release_name(spark: SparkSession, folder: str) -> str:
    """Return the current release name, or an empty string. Lists all releases if there is no valid bookmark."""
    name = _bookmark(spark, folder)
    if not name or not files.exists(spark, f"{folder}/{name}"):
        return _get_max_release_name(spark, folder)
    while files.exists(spark, f"{folder}/{_get_next_release_name(name)}"):
        name = _get_next_release_name(name)
    return name


def _move_bookmark(spark: SparkSession, folder: str, name: str) -> None:
    """Try to advance the bookmark to a published release. A write conflict only leaves the bookmark stale."""
    old_name = _bookmark(spark, folder)
    bookmark_folder = f"{folder}/{_BOOKMARK_FOLDER}"
    with suppress(Py4JJavaError, OSError):
        if not old_name:
            files.write_text(spark, f"{bookmark_folder}/{name}", "")
        elif old_name < name:
            files.rename(
                spark, f"{bookmark_folder}/{old_name}", f"{bookmark_folder}/{name}"
            )
