"""Point-in-time analytics: attribute history, price revisions, and metrics without look-ahead bias."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.numeric import percent_change
from wickline.functions.time import month_number
from wickline.models.marts import period_return
from wickline.operators.joins import filter_duplicate_keys
from wickline.operators.latest import get_latest_per_key
from wickline.operators.long_series import TimeSeriesPartitioner
from wickline.operators.ranking import with_range_partition_ids
from wickline.operators.windows import coin_window
from wickline.schemas import CANDLE_KEY, CANDLE_NUMBERS, CANDLE_PRICES

TRACKED_ATTRIBUTES = ("symbol", "name", "market_cap_rank")


def _build_extraction_series(
    df: DataFrame, *key_cols: str
) -> tuple[TimeSeriesPartitioner, DataFrame]:
    """Return a partitioner ordered by extraction time, and ``df`` with range partition IDs.

    Extractions per key are unbounded in count and frequency, so boundaries are derived from the data.
    """
    partitioned = with_range_partition_ids(df, [*key_cols, "extracted_at"])
    return TimeSeriesPartitioner(key_cols, "extracted_at", F.col("piece")), partitioned


def build_attribute_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each coin's ticker, name and rank from staged snapshots.

    ``valid_to`` is exclusive, and null for the current version.
    """

    def flag_changes(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "opens_version": ~F.col("values").eqNullSafe(
                    F.lag("values").over(window)
                ),
                "next_at": F.lead("extracted_at").over(window),
            }
        )

    packed = snapshots.withColumn("values", F.struct(*TRACKED_ATTRIBUTES))
    deduplicated = get_latest_per_key(packed, ["coin_id", "extracted_at"], ["values"])
    partitioner, partitioned = _build_extraction_series(deduplicated, "coin_id")
    flagged = partitioner.slide(partitioned, flag_changes, before=1, after=1)
    versioned = partitioner.with_running_count(flagged, "opens_version", "version_no")
    valid_to = F.max_by("next_at", "extracted_at")
    unpacked = versioned.select("*", "values.*")
    return unpacked.groupBy("coin_id", "version_no", *TRACKED_ATTRIBUTES).agg(
        F.min("extracted_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        F.count("*").alias("snapshots"),
    )


def price_revisions(versions: DataFrame) -> DataFrame:
    """Return each extraction that revised a valid candle, with the numeric columns that changed."""

    def with_previous(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "old", F.lag(F.struct("extracted_at", *CANDLE_NUMBERS)).over(window)
        )

    def name_if_changed(name: str) -> Column:
        return F.when(~F.col(name).eqNullSafe(F.col(f"old.{name}")), name)

    reextracted = filter_duplicate_keys(versions, CANDLE_KEY)
    deduplicated = get_latest_per_key(
        reextracted, [*CANDLE_KEY, "extracted_at"], CANDLE_NUMBERS
    )
    partitioner, partitioned = _build_extraction_series(deduplicated, *CANDLE_KEY)
    lagged = partitioner.slide(partitioned, with_previous, before=1)
    diffs = lagged.where(F.col("old").isNotNull()).select(
        *CANDLE_KEY,
        "extracted_at",
        F.col("old.extracted_at").alias("prev_extracted_at"),
        F.concat_ws(",", *map(name_if_changed, CANDLE_NUMBERS)).alias(
            "changed_columns"
        ),
        F.col("old.close_usd").alias("prev_close_usd"),
        "close_usd",
        percent_change("close_usd", "old.close_usd").alias("close_change_pct"),
    )
    return diffs.where(F.col("changed_columns") != "")


def summary_as_known_at(
    versions: DataFrame, first_cutoff: date, last_cutoff: date
) -> DataFrame:
    """Summarize each coin as of each month start, using only candles extracted before it.

    Candles are first deduplicated to the latest version per cutoff, and only then exploded across
    the cutoffs at which that version is current.
    """
    first_month = F.lit(first_cutoff.replace(day=1))
    num_cutoffs = month_number(F.lit(last_cutoff)) - month_number(first_month) + 1
    next_cutoff = (
        month_number(F.col("extracted_at").cast("date")) - month_number(first_month) + 1
    )
    with_start_cutoff = versions.withColumn("since", F.greatest(next_cutoff, F.lit(0)))
    latest_versions = get_latest_per_key(
        with_start_cutoff.where(F.col("since") < num_cutoffs),
        [*CANDLE_KEY, "since"],
        ["extracted_at", *CANDLE_PRICES],
    )
    superseded_at = F.lead("since").over(
        Window.partitionBy(*CANDLE_KEY).orderBy("since")
    )
    as_of_candles = (
        latest_versions.select(*CANDLE_KEY, "since", "close_usd")
        .repartition("coin_id")
        .withColumn("until", F.coalesce(superseded_at, num_cutoffs) - 1)
        .withColumn("cutoff", F.explode(F.sequence("since", "until")))
    )
    summary = as_of_candles.groupBy("cutoff", "coin_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("trading_days"),
        F.max_by("close_usd", "date").alias("last_close_usd"),
        period_return().alias("period_total_return_pct"),
    )
    return summary.select(
        F.add_months(first_month, "cutoff").alias("known_on"), "*"
    ).drop("cutoff")


def with_as_of_rank(returns: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the ticker and rank from the latest staged snapshot on or before each candle's date.

    Snapshots are deduplicated by coin and day, unioned with the candles and forward-filled, so this
    as-of join never fans a candle out to all of its coin's snapshots.
    """
    snapshot = F.struct(
        F.col("extracted_at").alias("snapshot_at"), "symbol", "market_cap_rank"
    )
    daily_snapshots = snapshots.groupBy(
        "coin_id", F.col("extracted_at").cast("date").alias("date")
    ).agg(F.max(snapshot).alias("snapshot"))
    candle_cols = (*CANDLE_KEY, "close_usd", "daily_return_pct")
    unioned = returns.select(*candle_cols).unionByName(
        daily_snapshots, allowMissingColumns=True
    )
    as_of_window = coin_window().rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        unioned.withColumn("known", F.max("snapshot").over(as_of_window))
        .where(F.col("close_usd").isNotNull())
        .select(
            *candle_cols, "known.symbol", "known.market_cap_rank", "known.snapshot_at"
        )
    )
