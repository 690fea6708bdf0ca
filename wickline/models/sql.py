"""DuckDB SQL definitions of the models and reports."""

from wickline import defaults
from wickline.functions.sql import (
    BY_DATE,
    NUMERIC_COLUMNS_SQL,
    change,
    exact_stddev,
    exact_mean,
    finite_or_null,
    order_desc_nulls_last,
    round_half_up,
)
from wickline.schemas import CANDLE_NUMBERS, COIN_ATTRIBUTES, POINT_NUMBERS


def _staged_coins(table: str) -> str:
    return f"""
    SELECT * REPLACE (
        lower(coin_id) AS coin_id,
        upper(symbol) AS symbol,
        array_to_string(
            list_transform(string_split(lower(name), ' '), lambda word: upper(word[1]) || word[2:]),
            ' '
        ) AS name,
        regexp_replace(description, '<[^>]+>', '', 'g') AS description
    )
    FROM {table}"""


STAGED_COINS = _staged_coins("coin_metadata")
STAGED_SNAPSHOTS = _staged_coins("coin_snapshots")

LATEST_COIN_ROW = f"""
row_number() OVER (
    PARTITION BY coin_id ORDER BY {order_desc_nulls_last("extracted_at", *COIN_ATTRIBUTES)}
) = 1"""

CURRENT_COINS = f"""
SELECT * FROM ({STAGED_COINS}) WHERE coin_id IS NOT NULL QUALIFY {LATEST_COIN_ROW}"""

NORMALISED_PRICES = f"""
SELECT lower(coin_id) AS coin_id, date,
    {", ".join(f"{finite_or_null(name)} AS {name}" for name in CANDLE_NUMBERS)}, extracted_at
FROM historical_prices"""

STAGED_PRICES = f"""
SELECT coin_id, date, {NUMERIC_COLUMNS_SQL},
    {round_half_up("high_usd - low_usd", 6)} AS intraday_range_usd,
    {round_half_up("(high_usd - low_usd) / nullif(open_usd, 0) * 100")} AS intraday_range_pct,
    extracted_at
FROM ({NORMALISED_PRICES})
WHERE close_usd > 0 AND high_usd >= low_usd"""

VALID_CANDLES = (
    f"SELECT * FROM ({STAGED_PRICES}) WHERE coin_id IS NOT NULL AND date IS NOT NULL"
)

LATEST_CANDLE_FIRST = order_desc_nulls_last("extracted_at", *CANDLE_NUMBERS)

CURRENT_CANDLES = f"""
SELECT * FROM ({VALID_CANDLES})
QUALIFY row_number() OVER (PARTITION BY coin_id, date ORDER BY {LATEST_CANDLE_FIRST}) = 1"""

CURRENT_POINTS = f"""
SELECT * FROM (
    SELECT lower(coin_id) AS coin_id, ts_ms,
        {", ".join(f"{finite_or_null(name)} AS {name}" for name in POINT_NUMBERS)}, fetched_at
    FROM chart_points
)
WHERE price_usd > 0
QUALIFY row_number() OVER (
    PARTITION BY coin_id, ts_ms ORDER BY {order_desc_nulls_last("fetched_at", *POINT_NUMBERS)}
) = 1"""

DAILY_RETURNS = f"""
SELECT *,
    {round_half_up(change("close_usd", "prev_close_usd"))} AS daily_return_pct,
    CASE WHEN close_usd <> prev_close_usd THEN close_usd > prev_close_usd END AS is_up_day,
    {round_half_up(change("volume_usd", "prev_volume_usd"))} AS volume_change_pct
FROM (
    SELECT coin_id, date, {NUMERIC_COLUMNS_SQL}, intraday_range_pct,
        lag(close_usd) OVER history AS prev_close_usd,
        lag(volume_usd) OVER history AS prev_volume_usd
    FROM ({CURRENT_CANDLES})
    WINDOW history AS ({BY_DATE})
)"""

NON_NULL_RETURNS = f"SELECT * FROM ({DAILY_RETURNS}) WHERE daily_return_pct IS NOT NULL"

DAILY_RETURNS_MART = f"""
SELECT date, coin_id, name, symbol, market_cap_rank, {NUMERIC_COLUMNS_SQL},
    intraday_range_pct, daily_return_pct, is_up_day, volume_change_pct,
    {round_half_up("round((growth - 1) * 100, 11)")} AS cumulative_return_pct
FROM (
    SELECT *, product(ifnull(round(100 + daily_return_pct, 4) / 100, 1)) OVER ({BY_DATE}) AS growth
    FROM ({DAILY_RETURNS})
)
LEFT JOIN ({CURRENT_COINS}) USING (coin_id)"""

PRICE_VOLATILITY_MART = f"""
SELECT coin_id, date, close_usd, daily_return_pct, intraday_range_pct,
    {exact_stddev("daily_return_pct", "OVER last_7")} AS rolling_7d_volatility,
    {exact_stddev("daily_return_pct", "OVER last_30")} AS rolling_30d_volatility,
    {exact_mean("daily_return_pct", over="OVER last_7")} AS rolling_7d_avg_return,
    rank() OVER widest_first AS daily_volatility_rank
FROM ({NON_NULL_RETURNS})
WINDOW last_7 AS ({BY_DATE} ROWS 6 PRECEDING),
    last_30 AS ({BY_DATE} ROWS 29 PRECEDING),
    widest_first AS (PARTITION BY date ORDER BY {order_desc_nulls_last("intraday_range_pct")})"""

PERIOD_RETURN = round_half_up(
    change("arg_max(close_usd, date)", "arg_min(close_usd, date)"), 2
)

COIN_SUMMARY_MART = f"""
SELECT coin_id, name, symbol, market_cap_rank, genesis_date, figures.* EXCLUDE (coin_id)
FROM (
    SELECT coin_id, min(date) AS first_date, max(date) AS last_date, count(*) AS trading_days,
        {round_half_up("min(low_usd)")} AS period_low_usd,
        {round_half_up("max(high_usd)")} AS period_high_usd,
        {exact_mean("close_usd")} AS avg_close_usd,
        {exact_mean("daily_return_pct")} AS avg_daily_return_pct,
        {exact_stddev("daily_return_pct")} AS stddev_daily_return_pct,
        max(daily_return_pct) AS best_day_return_pct,
        min(daily_return_pct) AS worst_day_return_pct,
        count(*) FILTER (is_up_day) AS up_days,
        count(*) FILTER (NOT is_up_day) AS down_days,
        {exact_mean("volume_usd", 0)} AS avg_daily_volume_usd,
        {round_half_up("max(volume_usd)", 0)} AS max_daily_volume_usd,
        {PERIOD_RETURN} AS period_total_return_pct
    FROM ({DAILY_RETURNS})
    GROUP BY coin_id
) AS figures
LEFT JOIN ({CURRENT_COINS}) USING (coin_id)"""

TOP_PERFORMERS = f"""
SELECT coin_id, name, symbol, period_total_return_pct FROM ({COIN_SUMMARY_MART})
ORDER BY period_total_return_pct DESC, coin_id LIMIT 5"""

RISK_VS_RETURN = f"""
SELECT coin_id, name, avg_daily_return_pct, stddev_daily_return_pct, period_total_return_pct
FROM ({COIN_SUMMARY_MART})"""

VOLATILITY_HISTORY = f"""
SELECT coin_id, date, rolling_30d_volatility, rolling_7d_volatility
FROM ({PRICE_VOLATILITY_MART}) JOIN ({CURRENT_COINS}) USING (coin_id)
WHERE symbol = '{defaults.SYMBOL}'"""

LOOKBACK_COIN_SUMMARY = f"""
WITH historical_prices AS (
    SELECT * FROM main.historical_prices
    WHERE DATE '{defaults.LAST_DATE}' - date BETWEEN 0 AND 90
        AND lower(coin_id) IN (SELECT lower(coin_id) FROM coin_universe)
)
SELECT * FROM ({COIN_SUMMARY_MART})"""


def with_price_updates(statement: str) -> str:
    """Wrap a SQL statement so that ``historical_prices`` also includes ``price_updates``."""
    return f"""
    WITH historical_prices AS (
        SELECT * FROM main.historical_prices UNION ALL SELECT * FROM price_updates
    )
    SELECT * FROM ({statement})"""
