"""Intermediate tables stored in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wareloom import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCOPE_SETTING = "spark.wareloom.scratchScope"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes. A checkpoint directory must be configured except in local mode."""
    if scope_dir := spark.conf.get(_SCOPE_SETTING, None):
        return scope_dir
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wareloom-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/wareloom"


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that yields a temporary shared folder and deletes it on exit."""
    return files.staging_folder(spark, get_shared_folder(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Redirect the session's shared folder to a temporary folder that is deleted when the ``with`` block exits.

    Results must be written elsewhere before exit. The scope applies to all threads that use the session.
    """
    previous_scope = spark.conf.get(_SCOPE_SETTING, "")
    with scratch_folder(spark) as scratch_dir:
        spark.conf.set(_SCOPE_SETTING, scratch_dir)
        try:
            yield
        finally:
            spark.conf.set(_SCOPE_SETTING, previous_scope)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet under ``folder`` (by default the shared folder) and read it back.

    This truncates lineage, avoids recomputation across consumers and gives Spark accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{folder or get_shared_folder(spark)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
