"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.session import new_scratch_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLE_HASH_RANGE = 2**52


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.size(split_words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, plus one per row. Jobs use this to partition work."""
    return documents.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 0


def sort_partitions_deterministically(df: DataFrame) -> DataFrame:
    """Sort each partition by row hash, so that a retried task produces the same batches."""
    return df.sortWithinPartitions(F.xxhash64(*df.columns))


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Return a deterministic, uniform sample of at most ``max_rows`` rows by hashing ``key_cols``.

    Rows are prefiltered to about twice that number, so the final task's input size depends on
    neither the table size nor the partition count.
    """
    sample_hash = F.pmod(F.xxhash64(*key_cols), F.lit(_SAMPLE_HASH_RANGE))
    fraction = (2 * max_rows + 20) / max(df.count(), 1)
    return (
        df.where(sample_hash < fraction * _SAMPLE_HASH_RANGE)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialized(df: DataFrame) -> DataFrame:
    """Write a large DataFrame to compressed Parquet in shared scratch storage and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
