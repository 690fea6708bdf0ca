"""Parquet tables that support atomic overwrites and merge-on-read upserts."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.operators.latest import get_latest_per_key, get_rows_to_upsert
from wickline.session import cached
from wickline.sources.buckets import BUCKET_COLUMN, read_bucketed, write_bucketed
from wickline.sources.versions import Version, VersionedDirectory

# Metadata columns that delta batches carry in addition to the table's schema.
_BATCH_COLUMN = "_batch"
_TOMBSTONE_COLUMN = "_withdrawn"


def filter_by_periods(
    df: DataFrame, periods_df: DataFrame, column: str = "date"
) -> DataFrame:
    """Filter ``df`` to the dates or hour indexes present in ``periods_df``.

    The number of periods is bounded by the calendar, so they are collected into a literal
    predicate that lets Spark skip the other files.
    """
    data_type = df.schema[column].dataType.simpleString()
    periods = (
        periods_df.select(F.col(column).cast("string")).dropna().distinct().collect()
    )
    literals = ", ".join(f"CAST('{period}' AS {data_type})" for (period,) in periods)
    return df.where(f"{column} IN ({literals})" if periods else "false")


def filter_by_coins(
    df: DataFrame, coins_df: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Filter ``df`` to the coins in ``coins_df``, with an optional extra join condition.

    Unlike an inner join, this semi join is pushed down to the scan of a table bucketed by coin,
    which avoids shuffling the stored rows.
    """
    join_condition = F.col(BUCKET_COLUMN) == F.col("_wanted")
    join_condition = join_condition if condition is None else join_condition & condition
    return df.join(
        coins_df.withColumnRenamed(BUCKET_COLUMN, "_wanted"),
        join_condition,
        "left_semi",
    )


class TableLayout(NamedTuple):
    """A table's key, and the partitioning or bucketing that keeps its updates cheap.

    ``partition_by`` may name a date or hour column in the key to enable partition pruning.
    If corrections span all dates, a table with few rows per coin can use ``buckets`` instead;
    its key must then be the coin and date, both non-null.
    """

    key: Sequence[str] = ()
    partition_by: str | None = None
    buckets: int = 0

    def match(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        """Semi or anti join on the key, using predicates that let Spark exploit the layout."""

        def build_key_condition(name: str) -> Column:
            left, right = F.col(name), F.col(f"_{name}")
            if self.buckets:
                # A second equality would become a join key and force a shuffle of the buckets.
                return (
                    left == right
                    if name == BUCKET_COLUMN
                    else left.between(right, right)
                )
            # Spark propagates a partition filter across the join only for plain equality.
            return (
                left == right if name == self.partition_by else left.eqNullSafe(right)
            )

        join_keys = keys_df.select(
            *(F.col(name).alias(f"_{name}") for name in self.key)
        )
        return df.join(join_keys, list(map(build_key_condition, self.key)), how)

    def newest(self, changes: DataFrame) -> DataFrame:
        """Return each key's rows from the latest batch that contains the key."""
        with_last_batch = changes.withColumn(
            "_last", F.max(_BATCH_COLUMN).over(Window.partitionBy(*self.key))
        )
        return with_last_batch.where(F.col(_BATCH_COLUMN) == F.col("_last")).drop(
            "_last"
        )

    def in_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's buckets, so a union preserves the bucketing."""
        return df.repartition(self.buckets, BUCKET_COLUMN) if self.buckets else df

    def overlay(self, df: DataFrame, *patches: DataFrame) -> DataFrame:
        """Apply partial updates to ``df``, each covering a subset of columns and keys.

        Keys must be unique within each input. Later patches take precedence, even with null
        values, and new keys and columns are added. Unlike a join on the key, this does not
        shuffle a bucketed ``df``.
        """
        packed_dfs, value_exprs = [], {}
        for index, input_df in enumerate([df, *map(self.in_buckets, patches)]):
            value_cols = [name for name in input_df.columns if name not in self.key]
            struct_col = f"_{index}"
            packed_dfs.append(
                input_df.select(*self.key, F.struct(*value_cols).alias(struct_col))
            )
            for name in value_cols:
                input_value = F.when(F.isnotnull(struct_col), F.col(struct_col)[name])
                value_exprs[name] = input_value.otherwise(value_exprs.get(name))
        unioned = reduce(lambda left, right: left.unionByName(right, True), packed_dfs)
        agg_exprs = (
            F.first(name, True).alias(name) for name in unioned.columns[len(self.key) :]
        )
        merged = unioned.groupBy(*self.key).agg(*agg_exprs)
        return merged.select(
            *self.key, *(expr.alias(name) for name, expr in value_exprs.items())
        )


UNKEYED_LAYOUT = TableLayout()


class StoredTable(VersionedDirectory):
    """A merge-on-read table: a full snapshot plus the delta batches written after it.

    Corrections can be arbitrarily old, so rewriting the affected partitions would rewrite most of
    the table. Instead, a batch writes only its own rows, which supersede older rows with the same
    key at read time. Batches are compacted once there are more than ``max_batches``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout = UNKEYED_LAYOUT,
        max_batches: int = 8,
    ):
        super().__init__(spark, path)
        self.layout = layout
        self.max_batches = max_batches

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest version, or version ``as_of``, using the layout in its metadata."""
        snapshot, *batches = self._chain(as_of)
        snapshot_df = self._scan([snapshot])
        if not batches:
            return snapshot_df
        layout = TableLayout(**self._details(batches[-1])["layout"])
        changes = self._scan(batches)
        bucketed_changes = layout.in_buckets(changes)
        latest_changes = (
            layout.newest(bucketed_changes) if len(batches) > 1 else bucketed_changes
        )
        upserts = latest_changes.where(~F.col(_TOMBSTONE_COLUMN)).select(
            *snapshot_df.columns
        )
        return layout.match(snapshot_df, changes, "left_anti").unionByName(upserts)

    def changes(self, since: int, as_of: int | None = None) -> DataFrame:
        """Return the rows written after version ``since``; deleted keys have null values."""
        return self._scan(self._chain(as_of, since)).drop(
            _BATCH_COLUMN, _TOMBSTONE_COLUMN
        )

    @property
    def reflects(self) -> int:
        """The source version recorded by the last write, defaulting to the table's own version."""
        version = self.version
        return version and (self._details(self._chain()[-1]).get("reflects") or version)

    def is_mostly_hidden_by(self, new_row_count: int) -> bool:
        """Return whether existing and new delta rows would exceed half the snapshot's row count.

        Every read shuffles the deltas, so past that point writing a new snapshot is cheaper.
        """
        snapshot, *batches = self._chain()
        delta_row_count = self._scan(batches).count() if batches else 0
        return 2 * (delta_row_count + new_row_count) > self._scan([snapshot]).count()

    def replace(self, df: DataFrame, reflects: int | None = None) -> DataFrame:
        """Atomically overwrite the table with ``df`` and return the stored result."""
        self._write(df, self.version + 1, 0, reflects)
        return self.read()

    def upsert(
        self,
        df: DataFrame,
        withdrawn: DataFrame | None = None,
        reflects: int | None = None,
    ) -> None:
        """Delete the stored rows whose key is in ``df`` or ``withdrawn``, and insert ``df``."""
        if not self.layout.key:
            raise ValueError(f"{self.folder.path} has no key to update by")
        current_version = self.version
        next_version = current_version + 1
        if not current_version:
            self._write(df, next_version, 0, reflects)
            return
        batch = df.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        if withdrawn is not None:
            tombstones = withdrawn.select(
                *self.layout.key, F.lit(True).alias(_TOMBSTONE_COLUMN)
            )
            batch = batch.unionByName(tombstones, allowMissingColumns=True)
        self._write(
            batch.withColumn(_BATCH_COLUMN, F.lit(next_version)),
            next_version,
            current_version,
            reflects,
        )
        self._fold_batches(reflects)

    def merge(self, updates: DataFrame, order: Sequence[str]) -> None:
        """Merge ``updates`` into the table, keeping the greatest row by ``order`` for each key.

        The merge is idempotent and independent of how rows are batched or ordered, so it is safe
        to retry after a failure.
        """
        key, partition_by, buckets = self.layout
        if not self.version:
            self.upsert(get_latest_per_key(updates, key, order))
            return
        period_col = "date" if buckets else partition_by
        with cached(updates):
            existing = (
                filter_by_periods(self.read(), updates, period_col)
                if period_col
                else self.read()
            )
            matched = self.layout.match(
                existing, updates.select(*key).distinct(), "left_semi"
            )
            self.upsert(get_rows_to_upsert(matched, updates, key, order))

    def _fold_batches(self, reflects: int | None) -> None:
        """Compact the batches if there are more than ``max_batches``.

        Compaction starts at the oldest write no larger than all later writes combined, so large
        writes are rarely rewritten. If there is none, the last two batches are compacted.
        """
        chain = self._chain()
        if len(chain) - 1 <= self.max_batches:
            return
        sizes = [self.folder.size(version.name) for version in chain]
        start_indexes = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        to_compact = chain[next(start_indexes, -2) :]
        since = to_compact[0].since
        compacted = self.layout.newest(self._scan(to_compact)) if since else self.read()
        self._write(compacted, to_compact[-1].number, since, reflects)

    def _write(
        self, df: DataFrame, number: int, since: int, reflects: int | None
    ) -> None:
        if self.layout.buckets and not since:
            write_fn = partial(write_bucketed, df, self.layout.buckets)
        elif self.layout.partition_by:
            # Rebalance to write few files per partition while still splitting oversized ones.
            partition_col = self.layout.partition_by
            rebalanced = df.hint("rebalance", partition_col).sortWithinPartitions(
                partition_col, *self.layout.key
            )
            write_fn = rebalanced.write.partitionBy(partition_col).parquet
        else:
            write_fn = df.write.parquet
        metadata = {"schema": df.schema.jsonValue(), "layout": self.layout._asdict()}
        self._publish(write_fn, number, since, reflects=reflects, **metadata)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        """Read either the snapshot or any number of delta batches in a single scan."""
        metadata = self._details(versions[-1])
        schema = StructType.fromJson(metadata["schema"])
        buckets = metadata["layout"]["buckets"]
        paths = [self.folder.child(version.name) for version in versions]
        if buckets and not versions[0].since:
            return read_bucketed(self.spark, schema, buckets, *paths)
        # This option allows each batch to have its own partition directories.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*paths).select(*schema.names)
