"""Cross-sectional analytics: market breadth, top movers, index, tiers and beta to major coins.

Each date contains every coin, so these metrics use partial aggregation. Unpartitioned windows run
only on results already aggregated to one row per date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numeric import rounded_percent_change, has_variation
from wickline.functions.time import year_month
from wickline.models.returns import drop_null_returns
from wickline.operators.ranking import exact_medians
from wickline.operators.windows import coin_window

# Maximum market-cap rank (inclusive) for each tier.
TIERS = {"top_10": 10, "top_100": 100}


def market_overview(returns: DataFrame) -> DataFrame:
    """Compute advancer and decliner counts, median return, totals and dominance for each date."""
    volume = F.when(F.col("volume_usd") > 0, F.col("volume_usd"))
    market_cap = F.when(F.col("market_cap_usd") > 0, F.col("market_cap_usd"))
    largest_coin = F.min(
        F.when(market_cap.isNotNull(), F.struct(-market_cap, "coin_id"))
    )
    breadth_aggs = [
        F.count("*").alias("coins"),
        F.count_if("is_up_day").alias("advancers"),
        F.count_if(~F.col("is_up_day")).alias("decliners"),
    ]
    size_aggs = [
        F.sum(volume).alias("total_volume_usd"),
        F.sum(market_cap).alias("total_market_cap_usd"),
        largest_coin["coin_id"].alias("largest_coin_id"),
        (F.max(market_cap) / F.sum(market_cap) * 100).alias("dominance_pct"),
    ]
    totals = returns.groupBy("date").agg(
        F.struct(*breadth_aggs).alias("breadth"), F.struct(*size_aggs).alias("size")
    )
    medians = exact_medians(returns, "date", "daily_return_pct", "median_return_pct")
    return totals.join(medians, "date", "left").select(
        "date", "breadth.*", "median_return_pct", "size.*"
    )


def daily_top_movers(returns: DataFrame, coins: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` gainers and losers for each date.

    Spark pushes the limit on ``place`` below the shuffle, so only each task's top rows are
    shuffled rather than the whole market.
    """
    daily_return = F.col("daily_return_pct")
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(daily_return).desc(), "coin_id"
    )
    top_movers = (
        returns.where(daily_return != 0)
        .withColumn("side", F.when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
    )
    return top_movers.join(coins, "coin_id", "left").select(
        "date",
        "side",
        F.col("place").cast("long").alias("place"),
        "coin_id",
        "name",
        "symbol",
        "close_usd",
        "daily_return_pct",
    )


def market_index(returns: DataFrame) -> DataFrame:
    """Compute a base-100 index, weighting one-day returns by the previous day's market cap."""
    daily_return = F.col("daily_return_pct")
    weight = F.col("weight")
    constituents = returns.withColumn(
        "weight", F.lag("market_cap_usd").over(coin_window())
    ).where((weight > 0) & (F.datediff("date", "prev_date") == 1))
    index_returns = constituents.groupBy("date").agg(
        F.count("*").alias("members"),
        (F.sum(weight * daily_return) / F.sum(weight)).alias("index_return_pct"),
        F.avg(daily_return).alias("equal_weight_return_pct"),
    )
    growth = F.product(1 + F.col("index_return_pct") / 100).over(Window.orderBy("date"))
    return index_returns.withColumn("index_level", 100 * growth)


def get_major_coin_ids(
    candles: DataFrame, coins: DataFrame, top_n: int = 10
) -> list[str]:
    """Return the ids of the ``top_n`` coins by market-cap rank, among those with candles."""
    ranked_coins = coins.where(F.col("market_cap_rank").isNotNull())
    coins_with_candles = ranked_coins.join(
        candles.select("coin_id").distinct(), "coin_id", "left_semi"
    )
    top_coins = (
        coins_with_candles.orderBy("market_cap_rank", "coin_id")
        .select("coin_id")
        .limit(top_n)
    )
    return [row.coin_id for row in top_coins.collect()]


def beta_to_majors(
    returns: DataFrame, major_closes: DataFrame, min_pairs: int = 10
) -> DataFrame:
    """Compute each coin's beta and correlation against a small set of major coins.

    Each return is paired with the major coin's return between the same two dates, so coins with
    different candle intervals are comparable. Major closes are broadcast as one row per date,
    a table that does not grow with the market; the returns stay partitioned by coin throughout.
    """
    close_map = F.map_from_entries(F.collect_list(F.struct("coin_id", "close_usd")))
    closes_by_date = major_closes.groupBy("date").agg(close_map.alias("closes"))
    returns_with_majors = (
        drop_null_returns(returns)
        .join(F.broadcast(closes_by_date), "date")
        .join(F.broadcast(closes_by_date.toDF("prev_date", "prev_closes")), "prev_date")
    )
    return_pairs = (
        returns_with_majors.select(
            "*", F.explode("closes").alias("major_id", "major_close")
        )
        .withColumn("major_base", F.try_element_at("prev_closes", F.col("major_id")))
        .where(
            F.col("major_base").isNotNull() & (F.col("major_id") != F.col("coin_id"))
        )
        .withColumn("major_return", rounded_percent_change("major_close", "major_base"))
    )
    coin_col = "daily_return_pct"
    major_col = "major_return"
    covariance = F.covar_samp(coin_col, major_col)
    coin_variance, major_variance = (
        F.when(has_variation(column), F.var_samp(column))
        for column in (coin_col, major_col)
    )
    pair_stats = return_pairs.groupBy("coin_id", "major_id").agg(
        F.count("*").alias("n_pairs"),
        F.try_divide(covariance, major_variance).alias("beta"),
        F.try_divide(covariance, F.sqrt(coin_variance * major_variance)).alias(
            "correlation"
        ),
    )
    return pair_stats.where(F.col("n_pairs") >= min_pairs)


def rank_tier_rollup(returns: DataFrame, coins: DataFrame) -> DataFrame:
    """Aggregate returns and volume by month and market-cap tier, with subtotals labelled ``all``.

    Each coin belongs to one tier, so counting only its first candle (per month or overall) gives
    exact distinct counts without shuffling coin ids.
    """
    rank = F.col("market_cap_rank")
    tier = F.when(rank.isNull(), "unranked")
    for tier_name, max_rank in TIERS.items():
        tier = tier.when(rank <= max_rank, tier_name)
    candles = returns.join(coins.select("coin_id", rank), "coin_id", "left").select(
        year_month("date").alias("month"),
        tier.otherwise("other").alias("rank_tier"),
        F.col("prev_date").isNull().alias("opens_history"),
        F.coalesce(F.col("prev_date") < F.trunc("date", "month"), F.lit(True)).alias(
            "opens_month"
        ),
        "daily_return_pct",
        "volume_usd",
    )
    coin_count = F.when(F.grouping("month") == 1, F.count_if("opens_history"))
    cube = candles.cube("month", "rank_tier").agg(
        coin_count.otherwise(F.count_if("opens_month")).alias("coins"),
        F.count("*").alias("candles"),
        F.avg("daily_return_pct").alias("avg_return_pct"),
        F.stddev_samp("daily_return_pct").alias("stddev_return_pct"),
        F.sum("volume_usd").alias("total_volume_usd"),
    )
    renamed = cube.withColumnsRenamed({"month": "year_month", "rank_tier": "tier"})
    return renamed.fillna("all", ["year_month", "tier"])


def monthly_liquidity(returns: DataFrame) -> DataFrame:
    """Compute monthly liquidity metrics per coin, to assess whether backtested trades are feasible.

    ``price_impact`` is the Amihud (2002) illiquidity measure: the mean absolute one-day percentage
    return per million dollars traded. It is null if no candle has both a return and positive volume.
    """
    volume = F.col("volume_usd")
    market_cap = F.col("market_cap_usd")
    abs_daily_return = F.abs("daily_return_pct") / F.sqrt(
        F.datediff("date", "prev_date")
    )
    return returns.groupBy("coin_id", year_month("date").alias("year_month")).agg(
        F.count("*").alias("candles"),
        F.count_if(volume == 0).alias("zero_volume_candles"),
        F.avg(
            F.when((volume >= 0) & (market_cap > 0), volume / market_cap * 100)
        ).alias("avg_turnover_pct"),
        F.avg(F.when(volume > 0, abs_daily_return / volume * 1e6)).alias(
            "price_impact"
        ),
    )
