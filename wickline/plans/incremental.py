"""Incrementally update the marts as new, late and corrected candles arrive.

Updates are merged into the candle store, and each mart is then refreshed from the changed keys.
Stale and invalid updates change no keys, so they trigger no work in the marts. Each revision gives
exactly the same results as a full rebuild. Stored history is matched only through bucketed semi
joins, so shuffle volume scales with the batch rather than the history.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numeric import (
    decimal_sums,
    from_ticks,
    mean_from_sums,
    merge_decimal_sums,
    rounded_percent_change,
    to_ticks,
)
from wickline.models import marts
from wickline.models.returns import daily_returns, ranged_returns
from wickline.operators.latest import get_latest_per_key
from wickline.operators.windows import rolling_window
from wickline.plans.monthly import MonthlyAggregates
from wickline.plans.upsert import CandleStore, CoinStore
from wickline.schemas import CANDLE_KEY
from wickline.session import checkpoint_to_parquet, run_concurrently
from wickline.sources.derived import DerivedTable, Revision
from wickline.sources.stored import StoredTable, filter_by_periods, filter_by_coins
from wickline.sources.warehouse import Warehouse

_RANK_COLUMN = "daily_volatility_rank"


class EnrichedMart(DerivedTable):
    """A mart enriched with attributes from the current ``coins`` metadata."""

    def __init__(self, table: StoredTable, coins_df: DataFrame, labels: Sequence[str]):
        super().__init__(table)
        self.coins, self.labels = coins_df, labels

    def relabel(self, coins_df: DataFrame) -> None:
        """Update coin attributes, rewriting only the coins that changed and preserving metrics."""
        self.coins = coins_df
        if not self.table.version:
            return
        stored_df = self.table.read()
        labels = F.struct(*self.labels)
        stored_labels_df = stored_df.select(
            "coin_id", labels.alias("written")
        ).distinct()
        joined_df = stored_labels_df.join(coins_df, "coin_id", "left")
        changed_labels_df = checkpoint_to_parquet(
            joined_df.where(labels != F.col("written")).select("coin_id", *self.labels)
        )
        if not changed_labels_df.isEmpty():
            metrics_df = filter_by_coins(
                stored_df, changed_labels_df.select("coin_id")
            ).drop(*self.labels)
            updates_df = metrics_df.join(changed_labels_df, "coin_id").select(
                *stored_df.columns
            )
            self.table.upsert(updates_df, reflects=self.table.reflects)


class DailyReturnsMart(EnrichedMart):
    """Daily returns mart that recomputes each affected coin from its earliest changed date.

    The table also stores unrounded cumulative growth, so compounding resumes from the last
    unchanged row instead of from the coin's first candle.
    """

    def __init__(self, warehouse: Warehouse, coins_df: DataFrame):
        super().__init__(
            warehouse.daily_table("live_daily_returns"),
            coins_df,
            marts.COIN_LABEL_COLUMNS,
        )

    def read(self) -> DataFrame:
        return super().read().drop("growth")

    def build(self, source_df: DataFrame) -> DataFrame:
        return marts.build_cumulative_returns(
            marts.with_cumulative_growth(daily_returns(source_df)), self.coins
        )

    def revise(self, source_df: DataFrame, changes_df: DataFrame) -> Revision:
        start_dates_df, is_revised = _earliest_changed_dates(changes_df)
        unchanged_df = filter_by_coins(self.table.read(), start_dates_df, ~is_revised)
        seed_cols = ["date", "close_usd", "volume_usd", "growth"]
        seed_df = get_latest_per_key(unchanged_df, ["coin_id"], seed_cols)
        affected_df = filter_by_coins(source_df, start_dates_df, is_revised).withColumn(
            "is_revised", F.lit(True)
        )
        series_df = affected_df.unionByName(seed_df, allowMissingColumns=True)

        growth_df = marts.with_cumulative_growth(
            daily_returns(series_df, "growth", "is_revised")
        )
        return Revision(
            marts.build_cumulative_returns(growth_df.where("is_revised"), self.coins)
        )


class PriceVolatilityMart(DerivedTable):
    """Volatility mart that recomputes affected rolling metrics, then re-ranks their dates.

    One changed intraday range can shift every rank on its date, so only keys, ranges and ranks are
    shuffled between coin and date partitions; other stored metrics stay in their buckets. Once most
    rows have changed, the table is fully rewritten, with unchanged rows copied, not recomputed.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.daily_table("live_price_volatility"))

    def build(self, source_df: DataFrame) -> DataFrame:
        returns_df = ranged_returns(source_df)
        ranks_df = marts.price_volatility_mart(returns_df).select(
            *CANDLE_KEY, _RANK_COLUMN
        )
        return self.table.layout.overlay(marts.rolling_volatility(returns_df), ranks_df)

    def revise(self, source_df: DataFrame, changes_df: DataFrame) -> Revision:
        stored_df = self.table.read()
        layout = self.table.layout
        revised_df = checkpoint_to_parquet(self._rolling_values(source_df, changes_df))
        same_dates_df = filter_by_periods(stored_df, revised_df)
        rank_updates_df = checkpoint_to_parquet(
            self._moved_ranks(
                revised_df, layout.match(same_dates_df, revised_df, "left_anti")
            )
        )
        is_full_rewrite = self.table.is_mostly_hidden_by(rank_updates_df.count())
        base_df = (
            stored_df
            if is_full_rewrite
            else layout.match(same_dates_df, rank_updates_df, "left_semi")
        )
        return Revision(
            layout.overlay(base_df, revised_df, rank_updates_df),
            is_whole=is_full_rewrite,
        )

    @staticmethod
    def _moved_ranks(revised_df: DataFrame, unchanged_df: DataFrame) -> DataFrame:
        """Return new ranks for revised rows and for other same-date rows whose rank changed."""
        combined_df = revised_df.unionByName(unchanged_df, allowMissingColumns=True)
        ranges_df = combined_df.select(
            *CANDLE_KEY, "intraday_range_pct", F.col(_RANK_COLUMN).alias("old_rank")
        )
        ranked_df = marts.with_volatility_rank(ranges_df)
        return ranked_df.where(
            ~F.col(_RANK_COLUMN).eqNullSafe(F.col("old_rank"))
        ).select(*CANDLE_KEY, _RANK_COLUMN)

    @staticmethod
    def _rolling_values(source_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Recompute rolling metrics for the rows affected by changed candles.

        A close is used in two returns, so it affects its own row and the next ``LONG_WINDOW`` rows.
        Only one window of candles before a coin's first change is kept as lookback.
        """
        start_dates_df, is_revised = _earliest_changed_dates(changes_df)
        recency_rank = F.row_number().over(
            Window.partitionBy("coin_id").orderBy(F.desc("date"))
        )
        history_df = filter_by_coins(source_df, start_dates_df, ~is_revised).withColumn(
            "steps_back", recency_rank
        )
        lookback_df = history_df.where(F.col("steps_back") <= marts.LONG_WINDOW).drop(
            "steps_back"
        )
        is_affected = F.bool_or("is_changed").over(
            rolling_window(marts.LONG_WINDOW + 1)
        )
        changed_dates_df = changes_df.groupBy("coin_id").agg(
            F.collect_set("date").alias("touched")
        )
        series_df = (
            lookback_df.unionByName(
                filter_by_coins(source_df, start_dates_df, is_revised)
            )
            .join(changed_dates_df, "coin_id", "left")
            .withColumn("is_changed", F.array_contains("touched", F.col("date")))
            .drop("touched")
            .withColumn("is_reached", is_affected)
        )
        rolling_df = marts.rolling_volatility(ranged_returns(series_df), "is_reached")
        return rolling_df.where("is_reached").drop("is_reached")


class CoinSummaryMart(MonthlyAggregates, EnrichedMart):
    """Summary mart that re-aggregates changed months, since a min or max cannot be retracted."""

    def __init__(self, warehouse: Warehouse, coins_df: DataFrame):
        table = warehouse.table("live_coin_summary", ["coin_id"])
        super().__init__(table, coins_df, [*marts.COIN_LABEL_COLUMNS, "genesis_date"])

    def of_month(self) -> dict[str, Column]:
        return_ticks = to_ticks("daily_return_pct")
        return {
            "first_date": F.min("date"),
            "low": F.min("low_usd"),
            "high": F.max("high_usd"),
            "closes": decimal_sums("close_usd"),
            "volumes": decimal_sums("volume_usd"),
            "top_volume": F.max("volume_usd"),
            "ticks": F.sum(return_ticks),
            "variance": F.var_pop(return_ticks),
            "best": F.max("daily_return_pct"),
            "worst": F.min("daily_return_pct"),
            "ups": F.count_if("is_up_day"),
            "downs": F.count_if(~F.col("is_up_day")),
        }

    def of_coin(self, monthly_df: DataFrame) -> DataFrame:
        def sum_partials(intra_month: Column, first_day: Column) -> Column:
            return F.sum(
                F.coalesce(intra_month, F.lit(0)) + F.coalesce(first_day, F.lit(0))
            )

        window = Window.partitionBy("coin_id")
        num_returns = F.col("candles") - 1
        tick_sum = F.col("ticks")
        first_day_ticks = to_ticks("daily_return_pct")
        mean = F.col("mean")
        mean_ticks = F.try_divide(
            sum_partials(tick_sum, first_day_ticks).over(window),
            F.sum("candles").over(window) - 1,
        )
        intra_month_sum_sq = num_returns * (
            F.col("variance") + F.pow(F.try_divide(tick_sum, num_returns) - mean, 2)
        )
        degrees_of_freedom = F.sum("candles") - 2
        variance = F.when(
            degrees_of_freedom > 0,
            sum_partials(intra_month_sum_sq, F.pow(first_day_ticks - mean, 2))
            / degrees_of_freedom,
        )
        first_close = F.min_by("first_close", "month")
        last_close = F.max_by("last_close", "month")
        agg_exprs = {
            "first_date": F.min("first_date"),
            "last_date": F.max("last_date"),
            "trading_days": F.sum("candles"),
            "period_low_usd": F.round(F.min("low"), 4),
            "period_high_usd": F.round(F.max("high"), 4),
            "avg_close_usd": mean_from_sums(merge_decimal_sums("closes"), 4),
            "avg_daily_return_pct": from_ticks(F.max(mean)),
            "stddev_daily_return_pct": from_ticks(F.sqrt(variance)),
            "best_day_return_pct": F.max(F.greatest("best", "daily_return_pct")),
            "worst_day_return_pct": F.min(F.least("worst", "daily_return_pct")),
            "up_days": F.sum("ups") + F.count_if("is_up_day"),
            "down_days": F.sum("downs") + F.count_if(~F.col("is_up_day")),
            "avg_daily_volume_usd": mean_from_sums(merge_decimal_sums("volumes"), 0),
            "max_daily_volume_usd": F.round(F.max("top_volume"), 0),
            "period_total_return_pct": rounded_percent_change(
                last_close, first_close, 2
            ),
        }
        stats_df = self.per_coin(monthly_df.withColumn("mean", mean_ticks), agg_exprs)
        return marts.enrich_summary(stats_df, self.coins)


def apply_updates(
    store: CandleStore,
    derived_tables: Sequence[DerivedTable],
    batches: Iterable[DataFrame],
) -> None:
    """Merge each batch into an initialized candle store, refreshing the derived tables after each.

    Published versions are immutable, so the next batch is merged while the derived tables process
    the previous one.
    """

    def create_refresh_tasks() -> list[Callable[[], None]]:
        return [
            partial(table.catch_up, store.table, store.table.version)
            for table in derived_tables
        ]

    for batch_df in batches:
        run_concurrently(
            store.table.spark, *create_refresh_tasks(), partial(store.merge, batch_df)
        )
    run_concurrently(store.table.spark, *create_refresh_tasks())


def apply_interleaved(
    candle_store: CandleStore,
    coin_store: CoinStore,
    enriched_marts: Sequence[EnrichedMart],
    price_batches: Iterable[DataFrame],
    coin_batches: Iterable[DataFrame],
) -> None:
    """Alternately merge metadata and price batches into initialized stores and update the marts."""

    def refresh_labels() -> None:
        coins_df = coin_store.read()
        run_concurrently(
            coins_df.sparkSession,
            *(partial(mart.relabel, coins_df) for mart in enriched_marts)
        )

    apply_updates(candle_store, enriched_marts, [])
    for snapshots_df, prices_df in zip_longest(coin_batches, price_batches):
        if snapshots_df is not None:
            coin_store.merge(snapshots_df)
            refresh_labels()
        if prices_df is not None:
            apply_updates(candle_store, enriched_marts, [prices_df])


def _earliest_changed_dates(changes_df: DataFrame) -> tuple[DataFrame, Column]:
    """Return each affected coin's earliest changed date and a predicate for rows on or after it."""
    start_dates_df = changes_df.groupBy("coin_id").agg(
        F.min("date").alias("first_changed")
    )
    return start_dates_df, F.col("date") >= F.col("first_changed")
