"""The warehouse directory that holds a job's outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.errors import RejectedInputError
from wickline.schemas import CANDLE_KEY
from wickline.session import new_scratch_path
from wickline.sources.csv import CsvOutput
from wickline.sources.files import StorageDirectory
from wickline.sources.stored import TableLayout, StoredTable
from wickline.sources.versions import VersionedDirectory


class Warehouse:
    """Named tables, CSV outputs and stream checkpoints under one root directory.

    ``root`` defaults to a new scratch directory on the cluster's shared storage. Daily tables use
    ``spark.wickline.buckets`` buckets, which defaults to the number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)
        shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        self.buckets = int(spark.conf.get("spark.wickline.buckets", shuffle_partitions))

    def table(
        self, name: str, key: Sequence[str] = (), partition_by: str | None = None
    ) -> StoredTable:
        """Return the named Parquet table. Upserts require a ``key``."""
        return StoredTable(
            self.spark, f"{self.root}/tables/{name}", TableLayout(key, partition_by)
        )

    def daily_table(self, name: str) -> StoredTable:
        """Return a bucketed table that supports upserts and has one row per coin and date."""
        layout = TableLayout(CANDLE_KEY, buckets=self.buckets)
        return StoredTable(self.spark, f"{self.root}/tables/{name}", layout)

    def csv(self, name: str) -> CsvOutput:
        """Return the named CSV export."""
        return CsvOutput(self.spark, f"{self.root}/csv/{name}")

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location, under the same root as its output tables."""
        return f"{self.root}/streams/{name}"

    def register_views(self) -> None:
        """Register each published table's current version as a temp view of the same name."""
        for name in StorageDirectory(self.spark, f"{self.root}/tables").names():
            table = self.table(name)
            if table.version:
                table.read().createOrReplaceTempView(name)

    def obsolete_paths(self, keep: int = 2) -> list[str]:
        """List the directories that no output needs for its latest ``keep`` versions."""
        base_dirs = (
            StorageDirectory(self.spark, f"{self.root}/{subdir}")
            for subdir in ("tables", "csv")
        )
        paths = sorted(
            base_dir.child(name) for base_dir in base_dirs for name in base_dir.names()
        )
        outputs = (VersionedDirectory(self.spark, path) for path in paths)
        return [path for output in outputs for path in output.obsolete_paths(keep)]

    def quarantine(self, name: str, rejected: DataFrame, strict: bool = False) -> None:
        """Overwrite a quarantine table, then raise if ``strict`` and any rows were rejected."""
        table = self.table(name)
        quarantined = table.replace(rejected)
        if strict and not quarantined.isEmpty():
            reason_counts = dict(quarantined.groupBy("reason").count().collect())
            raise RejectedInputError(
                f"Rejected input {reason_counts}; see {table.folder.path}"
            )
