"""Input tables and vocabulary files for the built-in corpus queries."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def load_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    limit_arrow_batches(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def limit_arrow_batches(spark: SparkSession, max_batch_size: str = "4m") -> None:
    """Lower the Arrow batch size limit from Spark's default, unless the session already configures it.

    Each task holds several copies of a batch in off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, max_batch_size)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the local ``TOKENIZER_DIR`` folder."""
    if folder is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def is_held_out() -> Column:
    """Flag the holdout set, the third of the documents excluded from training. A null id is not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
