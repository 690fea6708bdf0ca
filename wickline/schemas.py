"""Explicit schemas for the raw tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CANDLE_KEY = ("coin_id", "date")
CANDLE_PRICES = ("open_usd", "high_usd", "low_usd", "close_usd")
CANDLE_NUMBERS = (*CANDLE_PRICES, "volume_usd", "market_cap_usd")

POINT_KEY = ("coin_id", "ts_ms")
POINT_NUMBERS = ("price_usd", "volume_usd", "market_cap_usd")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


COINS_SCHEMA = _build_schema(
    coin_id=StringType(),
    symbol=StringType(),
    name=StringType(),
    market_cap_rank=LongType(),
    description=StringType(),
    genesis_date=DateType(),
    hashing_algorithm=StringType(),
    homepage=StringType(),
    extracted_at=TimestampNTZType(),
)

PRICES_SCHEMA = _build_schema(
    coin_id=StringType(),
    date=DateType(),
    **dict.fromkeys(CANDLE_NUMBERS, DoubleType()),
    extracted_at=TimestampNTZType(),
)

POINTS_SCHEMA = _build_schema(
    coin_id=StringType(),
    ts_ms=LongType(),
    **dict.fromkeys(POINT_NUMBERS, DoubleType()),
    fetched_at=TimestampNTZType(),
)

RESPONSES_SCHEMA = _build_schema(
    response_id=LongType(),
    coin_id=StringType(),
    endpoint=StringType(),
    http_status=IntegerType(),
    payload=StringType(),
    fetched_at=TimestampNTZType(),
)

UNIVERSE_SCHEMA = _build_schema(coin_id=StringType())

CSV_FILES_SCHEMA = _build_schema(
    file_id=LongType(), target_table=StringType(), csv_text=StringType()
)

COIN_ATTRIBUTES = tuple(
    name for name in COINS_SCHEMA.names if name not in ("coin_id", "extracted_at")
)

TABLE_SCHEMAS = {
    "api_responses": RESPONSES_SCHEMA,
    "chart_points": POINTS_SCHEMA,
    "coin_metadata": COINS_SCHEMA,
    "coin_snapshots": COINS_SCHEMA,
    "coin_universe": UNIVERSE_SCHEMA,
    "csv_files": CSV_FILES_SCHEMA,
    "historical_prices": PRICES_SCHEMA,
    "price_updates": PRICES_SCHEMA,
}
