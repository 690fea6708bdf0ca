"""Trading strategy backtests on historical candles, with no fees and no look-ahead bias."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numeric import percent_change, rounded_percent_change
from wickline.functions.time import month_number
from wickline.operators.histories import pack_histories
from wickline.operators.ranking import with_position
from wickline.operators.windows import coin_window, rolling_window

# Equal moving averages can differ by floating-point error, which must not count as a signal.
_CROSSOVER_TOLERANCE = 1e-9


def moving_average_backtest(
    closes: DataFrame,
    window_pairs: Sequence[tuple[int, int]] = ((3, 7), (7, 30), (30, 90)),
) -> DataFrame:
    """Backtest a moving average crossover for each ``(fast, slow)`` pair of window sizes.

    A coin is held while its fast average is above its slow average. All pairs share one sort of
    the history. A coin is included only if it has more candles than the slow window size.
    """
    history_window = coin_window()
    window_sizes = sorted({size for pair in window_pairs for size in pair})
    moving_averages = closes.withColumns(
        {
            "candle_no": F.row_number().over(history_window),
            "step": F.lead("close_usd").over(history_window) / F.col("close_usd"),
            **{
                f"mean_{size}": F.avg("close_usd").over(rolling_window(size))
                for size in window_sizes
            },
        }
    )
    holding_flags = {}
    entry_flags = {}
    result_structs = []
    for fast, slow in window_pairs:
        holding_col = f"held_{fast}_{slow}"
        entry_col = f"enters_{fast}_{slow}"
        spread = F.col(f"mean_{fast}") - F.col(f"mean_{slow}")
        holding_flags[holding_col] = (
            (F.col("candle_no") >= slow)
            & F.col("step").isNotNull()
            & (spread > F.col(f"mean_{slow}") * _CROSSOVER_TOLERANCE)
        )
        entry_flags[entry_col] = F.col(holding_col) & ~F.lag(
            holding_col, default=False
        ).over(history_window)
        growth = F.product(F.when(F.col(holding_col), F.col("step")).otherwise(1.0))
        first_close = F.max(F.when(F.col("candle_no") == slow, F.col("close_usd")))
        result_structs.append(
            F.struct(
                F.lit(fast).cast("long").alias("fast"),
                F.lit(slow).cast("long").alias("slow"),
                F.count_if(entry_col).alias("entries"),
                F.count_if(holding_col).alias("periods_held"),
                ((growth - 1) * 100).alias("strategy_return_pct"),
                percent_change(F.max_by("close_usd", "date"), first_close).alias(
                    "hold_return_pct"
                ),
            )
        )
    per_coin = (
        moving_averages.withColumns(holding_flags)
        .withColumns(entry_flags)
        .groupBy("coin_id")
        .agg(F.count("*").alias("candles"), F.array(*result_structs).alias("results"))
    )
    per_pair = per_coin.select("coin_id", "candles", F.inline("results"))
    return per_pair.where(F.col("candles") > F.col("slow")).drop("candles")


def momentum_backtest(closes: DataFrame) -> DataFrame:
    """Rank coins into quintiles by weekly return and average each quintile's next-week return."""
    week_window = Window.partitionBy("coin_id").orderBy("week_start")
    weekly_closes = (
        closes.repartition("coin_id")
        .groupBy("coin_id", F.trunc("date", "week").alias("week_start"))
        .agg(F.max_by("close_usd", "date").alias("close_usd"))
    )
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(week_window)) == 7
    )
    weekly_returns = (
        weekly_closes.withColumn(
            "base", F.when(is_consecutive_week, F.lag("close_usd").over(week_window))
        )
        .select(
            "coin_id",
            "week_start",
            rounded_percent_change("close_usd", "base").alias("change"),
        )
        .withColumn("next_change", F.lead("change").over(week_window))
        .where(F.col("change").isNotNull())
    )
    ranked = with_position(
        weekly_returns, ["week_start"], [F.desc("change"), "coin_id"]
    )
    quintile = F.floor(5 * F.col("position") / F.col("group_size")) + 1
    return (
        ranked.where(F.col("group_size") >= 5)
        .groupBy("week_start", quintile.alias("quintile"))
        .agg(
            F.count("*").alias("coins"),
            F.avg("change").alias("avg_return_pct"),
            F.count("next_change").alias("coins_followed"),
            F.avg("next_change").alias("avg_next_return_pct"),
        )
    )


def inverse_volatility_backtest(volatility: DataFrame) -> DataFrame:
    """Compute the daily value (base 100) of an inverse-volatility portfolio, rebalanced monthly.

    Each coin is bought at its last close of the previous month and valued at its latest close.
    """
    quote = F.struct("close_usd", F.col("rolling_30d_volatility").alias("volatility"))
    prev_month_window = (
        Window.partitionBy("coin_id").orderBy("month").rangeBetween(-1, -1)
    )
    # Forward-fill each close until the next one, at most to the end of the following month.
    last_day = F.least(
        F.date_sub(F.lead("date").over(coin_window()), 1),
        F.last_day(F.add_months("date", 1)),
    )
    price_intervals = volatility.withColumn("month", month_number("date")).withColumns(
        {
            "opening": F.max_by(quote, "date").over(prev_month_window),
            "last_day": last_day,
        }
    )
    offsets = F.sequence(F.lit(0), F.datediff("last_day", "date"))
    valuation_date = F.date_add("date", "offset")
    entry_quote = F.when(
        month_number(valuation_date) > F.col("month"), quote
    ).otherwise(F.col("opening"))
    daily_prices = price_intervals.withColumn("offset", F.explode(offsets)).select(
        valuation_date.alias("date"), "offset", "close_usd", entry_quote.alias("entry")
    )

    weight = F.when(
        F.col("entry.volatility") > 0, F.try_divide(F.lit(1), "entry.volatility")
    )
    weighted_growth = F.sum(weight * F.col("close_usd") / F.col("entry.close_usd"))
    daily_portfolio = daily_prices.groupBy("date").agg(
        F.count(weight).alias("holdings"),
        F.try_divide(weighted_growth, F.sum(weight)).alias("growth"),
        F.bool_or(F.col("offset") == 0).alias("has_candles"),
    )
    return _compound_monthly_growth(daily_portfolio)


def _compound_monthly_growth(daily_portfolio: DataFrame) -> DataFrame:
    """Compound month-to-date growth across months. Expects one row per calendar day."""
    date, growth = F.col("date"), F.col("growth")
    date_window = Window.orderBy("date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    compounded = daily_portfolio.withColumns(
        {
            "carried": F.product(F.when(date == F.last_day(date), growth)).over(
                preceding_window
            ),
            "latest": F.max(F.when(F.col("has_candles"), date)).over(full_window),
        }
    )
    return compounded.where((F.col("holdings") > 0) & (date <= F.col("latest"))).select(
        "date",
        "holdings",
        ((growth - 1) * 100).alias("month_to_date_pct"),
        (100 * growth * F.coalesce("carried", F.lit(1.0))).alias("portfolio_value"),
    )


def trailing_stop_backtest(closes: DataFrame, stop_pct: float = 10) -> DataFrame:
    """Backtest a trailing stop with re-entry and return one row per trade.

    Buy at the first close, sell once ``stop_pct`` below the high since entry, and buy again once
    ``stop_pct`` above the low since exit. An open trade is valued at the last close.
    """

    def update_state(state: Column, candle: Column) -> Column:
        close = candle["close_usd"]
        extreme = state["extreme"]
        is_holding = state["is_holding"]
        change_pct = rounded_percent_change(close, extreme)
        new_extreme = F.when(is_holding, F.greatest(close, extreme)).otherwise(
            F.least(close, extreme)
        )
        return F.when(
            F.when(is_holding, -change_pct).otherwise(change_pct) >= stop_pct,
            _build_stop_state(
                ~is_holding, close, F.array_append(state["deals"], candle)
            ),
        ).otherwise(_build_stop_state(is_holding, new_extreme, state["deals"]))

    histories = pack_histories(closes, "close_usd").select(
        "coin_id", F.arrays_zip("date", "close_usd").alias("candles")
    )
    first_candle = F.col("candles")[0]
    initial_state = _build_stop_state(
        F.lit(True), first_candle["close_usd"], F.array(first_candle)
    )
    fills_by_coin = histories.select(
        "coin_id",
        F.aggregate("candles", initial_state, update_state)["deals"].alias("deals"),
        F.element_at("candles", -1)["close_usd"].alias("last_close"),
    )

    # The fills in the "deals" array alternate between entries and exits.
    trade_numbers = F.sequence(F.lit(1), F.ceil(F.size("deals") / 2))
    end_index = (F.col("trade_no") * 2).cast("int")
    entry_fill = F.get("deals", end_index - 2)
    exit_fill = F.get("deals", end_index - 1)
    final_price = F.coalesce(exit_fill["close_usd"], "last_close")
    return fills_by_coin.withColumn("trade_no", F.explode(trade_numbers)).select(
        "coin_id",
        "trade_no",
        entry_fill["date"].alias("entry_date"),
        entry_fill["close_usd"].alias("entry_price_usd"),
        exit_fill["date"].alias("exit_date"),
        exit_fill["close_usd"].alias("exit_price_usd"),
        rounded_percent_change(final_price, entry_fill["close_usd"]).alias(
            "trade_return_pct"
        ),
    )


def _build_stop_state(is_holding: Column, extreme: Column, fills: Column) -> Column:
    return F.struct(
        is_holding.alias("is_holding"), extreme.alias("extreme"), fills.alias("deals")
    )
