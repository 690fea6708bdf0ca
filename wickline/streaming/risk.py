"""Latest risk metrics per coin, updated from a stream of candles and corrections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.numeric import (
    compounded_return,
    from_ticks,
    growth_factor,
    to_ticks,
)
from wickline.models.marts import LONG_WINDOW, SHORT_WINDOW
from wickline.plans.monthly import MonthlyAggregates
from wickline.plans.upsert import CandleStore
from wickline.sources.warehouse import Warehouse
from wickline.streaming.job import StreamJob


class CoinRisk(StreamJob):
    """Merges price updates into the stored history and recomputes metrics for affected coins."""

    def __init__(self, warehouse: Warehouse, history: DataFrame):
        super().__init__(warehouse, "coin_risk")
        self.history = history
        self.candles = CandleStore(warehouse, "coin_risk_candles")
        self.risk = _LatestRiskTable(warehouse.table("coin_risk", ["coin_id"]))

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        self.candles.start_from(self.history)
        self.risk.catch_up(self.candles.table)
        return super().start(stream, every)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.candles.merge(batch)
        self.risk.catch_up(self.candles.table)

    def read(self) -> DataFrame:
        return self.risk.read()


class _LatestRiskTable(MonthlyAggregates):
    """Daily return, cumulative return and rolling volatility as of each coin's latest candle."""

    def of_month(self) -> dict[str, Column]:
        sorted_returns = F.sort_array(
            F.collect_list(F.struct("date", "daily_return_pct")), asc=False
        )
        return {
            "growth": F.product(growth_factor("daily_return_pct")),
            "returns": sorted_returns["daily_return_pct"],
        }

    def of_coin(self, months: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy("coin_id").orderBy(F.desc("month"))
        with_offsets = months.withColumn(
            "later", F.sum("candles").over(newest_first) - F.col("candles")
        )
        # Candles are never deleted, so returns outside the long window can safely be dropped.
        recent_returns = F.when(F.col("later") < LONG_WINDOW, F.col("returns"))
        exploded = with_offsets.select(
            "*", F.posexplode_outer(recent_returns).alias("step", "inner_return")
        )
        is_first_row = F.coalesce("step", F.lit(0)) == 0
        exploded = exploded.withColumn(
            "kept",
            F.when(is_first_row, F.col("kept").withField("returns", recent_returns)),
        )

        offset = F.col("later") + F.col("step")
        daily_return = F.coalesce("inner_return", "daily_return_pct")
        monthly_growth = F.when(
            is_first_row, F.col("growth") * growth_factor("daily_return_pct")
        )
        metrics = {
            "last_date": F.max("last_date"),
            "candles": F.max(F.col("later") + F.col("candles")),
            "close_usd": F.max_by("last_close", "month"),
            "daily_return_pct": F.min_by(daily_return, offset),
            "cumulative_return_pct": compounded_return(F.product(monthly_growth)),
        }
        for window_size in (SHORT_WINDOW, LONG_WINDOW):
            stddev_ticks = F.stddev_samp(
                F.when(offset < window_size, to_ticks(daily_return))
            )
            metrics[f"rolling_{window_size}d_volatility"] = from_ticks(stddev_ticks)
        return self.per_coin(exploded, metrics)
