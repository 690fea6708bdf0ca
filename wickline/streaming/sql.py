"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from wickline.analytics.sql import CANDLE_AGGREGATIONS
from wickline.functions.sql import change, finite_or_null, round_half_up
from wickline.models.sql import (
    CURRENT_COINS,
    CURRENT_POINTS,
    DAILY_RETURNS_MART,
    PRICE_VOLATILITY_MART,
    with_price_updates,
)

LATEST_COIN_RISK = with_price_updates(f"""
SELECT coin_id, date AS last_date, count(*) OVER coin AS candles, daily.close_usd,
    daily.daily_return_pct, cumulative_return_pct, rolling_7d_volatility, rolling_30d_volatility
FROM ({DAILY_RETURNS_MART}) AS daily LEFT JOIN ({PRICE_VOLATILITY_MART}) USING (coin_id, date)
WINDOW coin AS (PARTITION BY coin_id)
QUALIFY date = max(date) OVER coin""")

HOURLY_CANDLES = f"""
SELECT coin_id, date_trunc('hour', epoch_ms(ts_ms)) AS hour_start, {CANDLE_AGGREGATIONS},
    count(*) AS points
FROM ({CURRENT_POINTS}) GROUP BY coin_id, hour_start"""

LATEST_QUOTES = f"""
SELECT coin_id, name, symbol, market_cap_rank, points.* EXCLUDE (coin_id)
FROM ({CURRENT_POINTS}) AS points LEFT JOIN ({CURRENT_COINS}) USING (coin_id)
QUALIFY ts_ms = max(ts_ms) OVER (PARTITION BY coin_id)"""

MOVE_ALERTS = f"""
SELECT *, {round_half_up(change("price_usd", "prev_price_usd"))} AS move_pct
FROM (
    SELECT coin_id, ts_ms, price_usd, lag(ts_ms) OVER series AS prev_ts_ms,
        lag(price_usd) OVER series AS prev_price_usd
    FROM ({CURRENT_POINTS}) WINDOW series AS (PARTITION BY coin_id ORDER BY ts_ms)
)
WHERE ts_ms - prev_ts_ms <= 3600000 AND abs(move_pct) >= 5"""

FEED_SESSIONS = """
WITH silences AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY coin_id ORDER BY ts_ms) AS silence
    FROM (SELECT DISTINCT lower(coin_id) AS coin_id, ts_ms FROM chart_points)
), numbered AS (
    SELECT *, count(*) FILTER (silence > 900000) OVER (PARTITION BY coin_id ORDER BY ts_ms) AS run
    FROM silences
)
SELECT coin_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS points,
    first(silence ORDER BY ts_ms) AS outage_before_ms
FROM numbered GROUP BY coin_id, run"""

FEED_QUALITY = f"""
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS rows_received,
    count(*) FILTER (({finite_or_null("price_usd")} > 0) IS NOT TRUE) AS bad_prices,
    count(*) FILTER (delay > 3600000) AS late_rows, max(delay) AS max_delay_ms,
    count(*) FILTER (delivery > 1) AS redeliveries
FROM (
    SELECT *, epoch_us(fetched_at) // 1000 - ts_ms AS delay,
        row_number() OVER (PARTITION BY lower(coin_id), ts_ms ORDER BY fetched_at) AS delivery
    FROM chart_points
)
GROUP BY hour_start"""
