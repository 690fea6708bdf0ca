"""Access to a directory of raw tables and the cleaned models that most queries build on."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wickline.models import marts, staging
from wickline.models.catalog import RAW_TABLES
from wickline.models.returns import daily_returns, ranged_returns, with_returns
from wickline.schemas import CANDLE_PRICES
from wickline.sources.tables import read_table


@dataclass(frozen=True)
class Market:
    """Exposes market data as lazy DataFrames that read only the columns they need."""

    spark: SparkSession
    data_dir: str

    def raw(self, name: str) -> DataFrame:
        """Read a raw table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the models' two raw source tables, keyed by name."""
        return {name: self.raw(name) for name in RAW_TABLES}

    def all_extracts(self) -> DataFrame:
        """Return the union of the raw price history and all subsequent updates."""
        return self.raw("historical_prices").unionByName(self.raw("price_updates"))

    def coins(self) -> DataFrame:
        """Return the latest staged row per coin."""
        return staging.current_coins(self.raw("coin_metadata"))

    def candles(self) -> DataFrame:
        """Return the latest valid candle per coin and date."""
        return staging.current_candles(self.raw("historical_prices"))

    def candle_prices(self) -> DataFrame:
        """Return the current candles without volume or market cap."""
        return staging.current_candles(self.raw("historical_prices"), CANDLE_PRICES)

    def closes(self) -> DataFrame:
        """Return the closing price of each current candle."""
        return staging.current_closes(self.raw("historical_prices"))

    def close_returns(self) -> DataFrame:
        """Return closing prices with their daily returns."""
        return with_returns(self.closes())

    def ranged_returns(self) -> DataFrame:
        """Return candles with daily returns and intraday range, without volume or market cap."""
        return ranged_returns(self.candle_prices())

    def candle_returns(self) -> DataFrame:
        """Return all candle columns with daily returns."""
        return with_returns(self.candles())

    def daily_returns(self) -> DataFrame:
        """Return candles with intraday range, daily return, direction and volume change."""
        return daily_returns(self.candles())

    def rolling_volatility(self) -> DataFrame:
        """Return the volatility mart without the rank column."""
        return marts.rolling_volatility(self.ranged_returns())

    def coin_summary(self) -> DataFrame:
        """Return the coin summary mart."""
        return marts.coin_summary_mart(self.candle_returns(), self.coins())

    def points(self) -> DataFrame:
        """Return valid intraday points, deduplicated by coin and millisecond timestamp."""
        return staging.deduplicate_points(
            staging.valid_points(self.raw("chart_points"))
        )

    def delivered_prices(self) -> DataFrame:
        """Return valid intraday prices, including duplicates, without volume or market cap."""
        return staging.valid_points(self.raw("chart_points"), ["price_usd"])
