"""Row-level audits that identify the raw rows and keys behind a failed check or missing candle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.models.staging import (
    CANDLE_PRECEDENCE,
    candle_rejection_reason,
    normalise_rows,
    valid_candles,
)
from wickline.operators.joins import filter_duplicate_keys, skew_join
from wickline.quality.checks import (
    REQUIRED_COIN_COLUMNS,
    REQUIRED_PRICE_COLUMNS,
    is_missing,
)
from wickline.schemas import CANDLE_KEY, CANDLE_NUMBERS, COIN_ATTRIBUTES, PRICES_SCHEMA

_HEATS = 4096
_COPIES_PER_PIECE = 100_000


def missing_required_values(prices: DataFrame, coins: DataFrame) -> DataFrame:
    """Return one row per missing required value, with its column name and the row's raw key."""

    def find_missing(
        table_name: str, df: DataFrame, required_columns: Sequence[str]
    ) -> DataFrame:
        missing_columns = F.array(
            *(F.when(is_missing(df, name), name) for name in required_columns)
        )
        return df.select(
            F.lit(table_name).alias("table_name"),
            F.explode(missing_columns).alias("column_name"),
            *CANDLE_KEY,
            "extracted_at",
        ).where(F.col("column_name").isNotNull())

    return find_missing(
        "historical_prices", prices, REQUIRED_PRICE_COLUMNS
    ).unionByName(
        find_missing("coin_metadata", _with_null_date(coins), REQUIRED_COIN_COLUMNS)
    )


def repeated_keys(staged_prices: DataFrame, staged_coins: DataFrame) -> DataFrame:
    """Return one row per duplicate key in the staging tables.

    ``n_versions`` is 1 for duplicates with identical values, and greater when they conflict.
    """

    def find_duplicates(
        table_name: str, df: DataFrame, value_columns: Sequence[str]
    ) -> DataFrame:
        versions = df.groupBy(*CANDLE_KEY, *value_columns).agg(
            F.count("*").alias("copies"),
            F.min("extracted_at").alias("first_at"),
            F.max("extracted_at").alias("last_at"),
        )
        key_stats = versions.groupBy(
            F.lit(table_name).alias("table_name"), *CANDLE_KEY
        ).agg(
            F.sum("copies").alias("n_records"),
            F.count("*").alias("n_versions"),
            F.min("first_at").alias("first_extracted_at"),
            F.max("last_at").alias("last_extracted_at"),
        )
        return key_stats.where(F.col("n_records") > 1)

    prices = staged_prices.dropna(subset=CANDLE_KEY)
    coins = _with_null_date(staged_coins.dropna(subset="coin_id"))
    return find_duplicates("stg_prices", prices, CANDLE_NUMBERS).unionByName(
        find_duplicates("stg_coins", coins, COIN_ATTRIBUTES)
    )


def shared_tickers(coins: DataFrame) -> DataFrame:
    """Return the current coins that share a ticker, along with that ticker's best-ranked coin.

    A report that filters by ticker silently mixes these coins.
    """
    with_symbol = coins.where(F.col("symbol").isNotNull())
    precedence = F.struct(F.isnull("market_cap_rank"), "market_cap_rank", "coin_id")
    tickers = with_symbol.groupBy("symbol").agg(
        F.count("*").alias("coins"),
        F.min(precedence)["coin_id"].alias("primary_coin_id"),
    )
    return skew_join(
        with_symbol, tickers.where(F.col("coins") > 1), ["symbol"], "inner"
    ).select("symbol", "coin_id", "name", "market_cap_rank", "coins", "primary_coin_id")


def find_invalid_candles(prices: DataFrame) -> DataFrame:
    """Return the raw price rows that fail candle validation, with the rejection ``reason``."""
    validated = normalise_rows(prices).select(
        *PRICES_SCHEMA.names, candle_rejection_reason().alias("reason")
    )
    return validated.where(F.col("reason").isNotNull())


def find_superseded_candles(prices: DataFrame) -> DataFrame:
    """Return the valid rows dropped by deduplication, including extra copies of a current candle.

    Using ``row_number`` would send all rows of a hot key to one task. Instead, identical rows are
    collapsed into counts and the latest version is found in two stages: per salt bucket, then per
    key. Its count is reduced by one, and the counts are exploded back into rows in chunks.
    """
    duplicates = filter_duplicate_keys(valid_candles(prices), CANDLE_KEY)
    version = F.struct(*CANDLE_PRECEDENCE)
    is_latest_in_bucket = version == F.max(version).over(
        Window.partitionBy(*CANDLE_KEY, "heat")
    )
    is_current = is_latest_in_bucket & F.col("heat").isNull()
    superseded_counts = (
        duplicates.groupBy(*PRICES_SCHEMA.names)
        .agg(F.count("*").alias("copies"))
        .withColumn("heat", F.pmod(F.xxhash64(*CANDLE_PRECEDENCE), F.lit(_HEATS)))
        .withColumn("heat", F.when(~is_latest_in_bucket, F.col("heat")))
        .withColumn("copies", F.col("copies") - is_current.cast("long"))
    )

    copies = F.col("copies")
    chunk_starts = F.sequence(F.lit(1), copies, F.lit(_COPIES_PER_PIECE))
    chunks = superseded_counts.where(copies > 0).withColumn(
        "start", F.explode(chunk_starts)
    )
    copy_indices = F.sequence(
        "start", F.least(copies, F.col("start") + (_COPIES_PER_PIECE - 1))
    )
    exploded = chunks.repartition(*PRICES_SCHEMA.names, "start").withColumn(
        "copy", F.explode(copy_indices)
    )
    return exploded.select(*PRICES_SCHEMA.names, F.lit("superseded").alias("reason"))


def rejected_candles(prices: DataFrame) -> DataFrame:
    """Return every raw price row excluded from the marts, with the first applicable reason."""
    return find_invalid_candles(prices).unionByName(find_superseded_candles(prices))


def _with_null_date(coins: DataFrame) -> DataFrame:
    return coins.withColumn("date", F.lit(None).cast("date"))
