"""Task-level file I/O for formats that have no Spark data source.

Tasks access files through PyArrow, so the folder must be on a shared mount, HDFS, S3, GCS or Azure.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wareloom import files

_HADOOP_PATH_PATTERN = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3"}
_WRITE_BUFFER_BYTES = 1 << 20

PartitionWriter = Callable[[Iterator[pa.RecordBatch], pa.NativeFile], Mapping[str, int]]


def write_part_files(
    df: DataFrame, folder: str, suffix: str, writer: PartitionWriter, counts_schema: str
) -> DataFrame:
    """Write each non-empty partition to a file in ``folder/data`` and return the file manifest.

    ``folder`` must not already exist. Each file is written to a temporary path and renamed when complete, and a
    retried task overwrites its own output. The ``folder/manifest`` table is committed last and contains each
    file's name and the counts that ``writer`` returned for it.
    """
    spark = df.sparkSession
    data_folder = files.create_folder(
        spark, get_data_folder(files.create_folder(spark, folder))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        task_context = TaskContext.get()
        file_name = f"part-{task_context.partitionId():07d}{suffix}"
        fs, path = _resolve_arrow_path(data_folder)
        temp_path = f"{path}/_{file_name}.{task_context.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
        ) as sink:
            counts = writer(chain([first_batch], batches), sink)
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.RecordBatch.from_pylist([{"file": file_name, **counts}])

    df.mapInArrow(write_partition, f"file string, {counts_schema}").write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file written by ``write_part_files``. File names sort in partition order."""
    return spark.read.parquet(f"{folder}/manifest")


def get_data_folder(folder: str) -> str:
    """Return the folder where ``write_part_files`` writes its data files."""
    return f"{folder}/data"


def open_file(path: str) -> pa.NativeFile:
    """Open the file at a fully qualified Hadoop path for random access."""
    fs, arrow_path = _resolve_arrow_path(path)
    return fs.open_input_file(arrow_path)


def _resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    parts = _HADOOP_PATH_PATTERN.fullmatch(path)
    scheme = _ARROW_SCHEMES.get(parts["scheme"], parts["scheme"])
    return FileSystem.from_uri(
        f"{scheme}://{parts['authority'] or ''}{quote(parts['path'])}"
    )
