"""Parquet datasets bucketed by ``coin_id``, so that Spark can join on it without a shuffle.

Spark reads bucketing metadata only from its catalog, so a directory is temporarily registered as
an external table while writing it or planning a read. Dropping that table leaves the files intact.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BUCKET_COLUMN = "coin_id"


def write_bucketed(rows: DataFrame, buckets: int, path: str) -> None:
    """Write one file per bucket to a new directory, sorted by date to enable data skipping."""
    writer = rows.repartition(buckets, BUCKET_COLUMN).write.bucketBy(
        buckets, BUCKET_COLUMN
    )
    with _temporary_catalog_table(rows.sparkSession) as table_name:
        writer.sortBy("date").saveAsTable(table_name, format="parquet", path=path)


def read_bucketed(
    spark: SparkSession, schema: StructType, buckets: int, path: str
) -> DataFrame:
    """Read the output of :func:`write_bucketed`, preserving its partitioning by ``coin_id``."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({BUCKET_COLUMN}) INTO {buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        # Drop the table qualifier, because a union loses the partitioning of qualified columns.
        return spark.table(table_name).toDF(*schema.names)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"wickline_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
