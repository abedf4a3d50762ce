"""File utilities for any Hadoop-compatible file system, resolved from the path."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Entries in a Spark output folder: part files, partition folders, checksums, and committer markers and temp files.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d+.*|[^=]+=.*|\..+\.crc|_SUCCESS|_temporary|__magic.*|\.spark-staging-.+"
)
# Folders published by this process. Only these and staging folders may be deleted.
_published: set[str] = set()


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path. Fails if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names in a folder that start with ``prefix``, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_hadoop_class(spark, "FileUtil").stat2Paths(fs.listStatus(hadoop_path))
    # Fetch the listing as one string; a Py4J call per name would slow down a stream with many releases.
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(
        name for name in map(basename, listing.splitlines()) if name.startswith(prefix)
    )


def validate_overwrite_path(spark: SparkSession, path: str) -> str:
    """Check that a path contains nothing but previous Spark output, and return it for Spark to overwrite.

    This makes a mistyped output path fail the job instead of deleting unrelated files.
    """
    for name in list_names(spark, path):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"Refusing to replace {path}: {name} is not part of an earlier output"
            )
    return path


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the content of a small UTF-8 file, such as a schema or a manifest."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(
    spark: SparkSession, source: str, target: str, replace: bool = False
) -> None:
    """Rename a file or folder, atomically where supported. Fails if the target exists, unless ``replace`` is set."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if hadoop_conf.get(f"fs.AbstractFileSystem.{fs.getUri().getScheme()}.impl"):
        rename_option = _get_hadoop_class(spark, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE if replace else rename_option.NONE
        file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
            fs.getUri(), hadoop_conf
        )
        file_context.rename(
            fs.makeQualified(source_path), fs.makeQualified(target_path), options
        )
        return
    # Some connectors only implement the older FileSystem API, which cannot check the target and rename atomically.
    if not replace and fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden staging folder in ``parent`` and delete it on exit if it still exists."""
    path = f"{parent}/_staging-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def publish_folder(spark: SparkSession, staging: str, target: str) -> None:
    """Rename a staging folder to its final path, which must not already exist."""
    rename(spark, staging, target)
    _published.add(target)


def unpublish_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder if this process published it; otherwise do nothing."""
    if path in _published:
        _published.discard(path)
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
