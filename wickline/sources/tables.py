"""Readers for raw tables stored as ``<table>.parquet`` files or directories."""

from pyspark.sql import DataFrame, SparkSession

from wickline.schemas import TABLE_SCHEMAS
from wickline.sources.files import StorageDirectory

_BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_files: int | None = None
) -> DataFrame:
    """Read a raw table as a file stream.

    Each micro-batch is limited to ``batch_files`` files, or to 64 GiB by default.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if batch_files:
        reader = reader.option("maxFilesPerTrigger", batch_files)
    else:
        reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
    # The file source requires a directory or a glob, so match a single file with a glob.
    is_single_file = StorageDirectory(spark, data_dir).has_file(f"{name}.parquet")
    return reader.parquet(
        f"{data_dir}/{name}.{'{parquet}' if is_single_file else 'parquet'}"
    )
