"""DuckDB SQL definitions of the data quality checks and audits."""

from wickline import defaults
from wickline.functions.sql import (
    BY_DATE,
    NUMERIC_COLUMNS_SQL,
    change,
    finite_or_null,
    round_half_up,
    utc_date,
)
from wickline.models.sql import (
    COIN_SUMMARY_MART,
    CURRENT_CANDLES,
    CURRENT_COINS,
    CURRENT_POINTS,
    DAILY_RETURNS_MART,
    NON_NULL_RETURNS,
    LATEST_CANDLE_FIRST,
    NORMALISED_PRICES,
    PRICE_VOLATILITY_MART,
    STAGED_COINS,
    STAGED_PRICES,
    VALID_CANDLES,
)
from wickline.quality.checks import DECLARED_CHECKS, UNIQUE, Check
from wickline.schemas import CANDLE_NUMBERS, COIN_ATTRIBUTES


def _build_check_sql(check: Check) -> str:
    layer, table, column, check_name = check
    value = finite_or_null(column) if column in CANDLE_NUMBERS else column
    failures_sql = f"SELECT 1 FROM {table} WHERE {value} IS NULL"
    if check_name == UNIQUE:
        failures_sql = (
            f"SELECT 1 FROM {table} GROUP BY {column} HAVING count({column}) > 1"
        )
    return f"""
    SELECT '{layer}' AS layer, '{table}' AS table_name, '{column}' AS column_name,
        '{check_name}' AS check_name, (SELECT count(*) FROM {table}) AS rows_checked,
        (SELECT count(*) FROM ({failures_sql})) AS failures"""


QUALITY_REPORT = f"""
WITH stg_coins AS ({STAGED_COINS}),
    stg_prices AS ({STAGED_PRICES}),
    mart_coin_summary AS ({COIN_SUMMARY_MART}),
    mart_price_volatility AS ({PRICE_VOLATILITY_MART}),
    mart_daily_returns AS ({DAILY_RETURNS_MART})
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM ({" UNION ALL ".join(map(_build_check_sql, DECLARED_CHECKS))})"""

_AS_OF = f"TIMESTAMP '{defaults.AS_OF}'"

SOURCE_FRESHNESS = f"""
SELECT *, trunc(date_diff('microsecond', max_loaded_at, {_AS_OF}) / 1e6)::BIGINT AS age_seconds,
    CASE WHEN age_seconds <= 90000 THEN 'pass' WHEN age_seconds <= 176400 THEN 'warn'
        ELSE 'error' END AS status
FROM (
    SELECT 'coin_metadata' AS table_name, max(extracted_at) AS max_loaded_at FROM coin_metadata
    UNION ALL SELECT 'historical_prices', max(extracted_at) FROM historical_prices
)"""

COIN_COVERAGE = f"""
WITH listed AS (SELECT DISTINCT lower(coin_id) AS coin_id, true AS is_listed FROM coin_universe),
    known AS (SELECT DISTINCT lower(coin_id) AS coin_id, true AS is_known FROM coin_metadata),
    priced AS (
        SELECT lower(coin_id) AS coin_id, count(*) AS candles, max(date) AS last_date,
            max(extracted_at) AS last_extracted_at
        FROM historical_prices GROUP BY 1
    )
SELECT coin_id, is_listed IS TRUE AS in_universe, is_known IS TRUE AS has_metadata,
    coalesce(candles, 0) AS price_rows, last_date, last_extracted_at,
    CASE WHEN last_extracted_at >= {_AS_OF} - INTERVAL 25 HOUR THEN 'pass'
        WHEN last_extracted_at >= {_AS_OF} - INTERVAL 49 HOUR THEN 'warn'
        ELSE 'error' END AS freshness
FROM listed FULL JOIN known USING (coin_id) FULL JOIN priced USING (coin_id)
WHERE coin_id IS NOT NULL"""

MISSING_REQUIRED_VALUES = f"""
SELECT * FROM (
    SELECT 'coin_metadata' AS table_name,
        unnest([if(coin_id IS NULL, 'coin_id', NULL), if(symbol IS NULL, 'symbol', NULL),
            if(name IS NULL, 'name', NULL)]) AS column_name,
        coin_id, NULL::DATE AS date, extracted_at
    FROM coin_metadata
    UNION ALL
    SELECT 'historical_prices',
        unnest([if(coin_id IS NULL, 'coin_id', NULL), if(date IS NULL, 'date', NULL),
            if({finite_or_null("close_usd")} IS NULL, 'close_usd', NULL)]),
        coin_id, date, extracted_at
    FROM historical_prices
)
WHERE column_name IS NOT NULL"""

REPEATED_KEYS = f"""
SELECT 'stg_coins' AS table_name, coin_id, NULL::DATE AS date, count(*) AS n_records,
    count(DISTINCT row({", ".join(COIN_ATTRIBUTES)})) AS n_versions,
    min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
FROM ({STAGED_COINS}) GROUP BY coin_id HAVING count(coin_id) > 1
UNION ALL
SELECT 'stg_prices', coin_id, date, count(*), count(DISTINCT row({NUMERIC_COLUMNS_SQL})),
    min(extracted_at), max(extracted_at)
FROM ({VALID_CANDLES}) GROUP BY coin_id, date HAVING count(*) > 1"""

REJECTED_CANDLES = f"""
WITH graded AS (
    SELECT *, CASE
        WHEN close_usd IS NULL THEN 'null_close'
        WHEN close_usd <= 0 THEN 'nonpositive_close'
        WHEN high_usd IS NULL OR low_usd IS NULL THEN 'null_range'
        WHEN high_usd < low_usd THEN 'high_below_low'
        WHEN coin_id IS NULL OR date IS NULL THEN 'null_key'
        ELSE 'superseded' END AS reason
    FROM ({NORMALISED_PRICES})
)
SELECT * FROM graded
QUALIFY reason <> 'superseded'
    OR row_number() OVER (PARTITION BY coin_id, date, reason ORDER BY {LATEST_CANDLE_FIRST}) > 1"""


def _is_series(json_path: str, entry_length: int) -> str:
    number_pattern = r"-?\d[\d.eE+-]*"
    entry_pattern = rf"\[-?\d+(\.0+)?(,({number_pattern}|null)){{{entry_length - 1}}}\]"
    return rf"regexp_full_match((body -> '{json_path}')::VARCHAR, '\[({entry_pattern},?)*\]')"


CLASSIFIED_RESPONSES = f"""
SELECT *, CASE
    WHEN http_status = 429 THEN 'rate_limited'
    WHEN http_status <> 200 THEN 'http_error'
    WHEN body IS NULL THEN 'not_json'
    WHEN endpoint = 'coin' AND json_type(body, '$.id') = 'VARCHAR'
            AND json_type(body, '$.symbol') = 'VARCHAR'
        OR endpoint = 'ohlc' AND {_is_series("$", 5)}
        OR endpoint = 'market_chart' AND {_is_series("$.total_volumes", 2)}
            AND {_is_series("$.market_caps", 2)}
        THEN 'sound'
    ELSE 'wrong_shape' END AS outcome
FROM (SELECT *, TRY_CAST(payload AS JSON) AS body FROM api_responses)"""

RESPONSE_AUDIT = f"""
SELECT response_id, coin_id, endpoint, outcome, CASE
    WHEN outcome <> 'sound' THEN NULL
    WHEN endpoint = 'coin' THEN 1
    WHEN endpoint = 'ohlc' THEN json_array_length(body)
    ELSE json_array_length(body, '$.total_volumes') + json_array_length(body, '$.market_caps')
    END::BIGINT AS entries
FROM ({CLASSIFIED_RESPONSES})"""

CALENDAR_GAPS = f"""
WITH steps AS (
    SELECT coin_id, lag(date) OVER ({BY_DATE}) AS prev_date, date AS next_date,
        next_date - prev_date AS gap_days
    FROM ({CURRENT_CANDLES})
), usual AS (
    SELECT coin_id, gap_days AS usual_days FROM steps WHERE gap_days > 0 GROUP BY coin_id, gap_days
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY count(*) DESC, gap_days) = 1
)
SELECT *, (gap_days - 1) // usual_days AS missing_candles
FROM steps JOIN usual USING (coin_id) WHERE gap_days > usual_days"""

STALE_PRICE_RUNS = f"""
SELECT coin_id, min(date) AS start_date, max(date) AS end_date, count(*) AS candles, close_usd,
    count(*) FILTER (volume_usd = 0) AS zero_volume_candles, max(date) = max(latest) AS is_ongoing
FROM (
    SELECT *, max(date) OVER (PARTITION BY coin_id) AS latest,
        row_number() OVER ({BY_DATE})
            - row_number() OVER (PARTITION BY coin_id, close_usd ORDER BY date) AS run
    FROM ({CURRENT_CANDLES})
)
GROUP BY coin_id, close_usd, run HAVING count(*) >= 5"""

RETURN_OUTLIERS = f"""
WITH centred AS (
    SELECT coin_id, date, daily_return_pct,
        median(daily_return_pct) OVER (PARTITION BY coin_id) AS median_return_pct
    FROM ({NON_NULL_RETURNS}) QUALIFY count(*) OVER (PARTITION BY coin_id) >= 10
), scaled AS (
    SELECT *,
        median(abs(daily_return_pct - median_return_pct)) OVER (PARTITION BY coin_id) AS mad_pct
    FROM centred
)
SELECT *, 0.6745 * (daily_return_pct - median_return_pct) / nullif(mad_pct, 0) AS score
FROM scaled WHERE abs(score) > 3.5"""

CANDLE_FEED_RECONCILIATION = f"""
SELECT *, {change("last_price_usd", "close_usd")} AS close_gap_pct,
    CASE WHEN close_usd IS NULL THEN 'no_candle' WHEN points_outside > 0 THEN 'outside'
        ELSE 'consistent' END AS status
FROM (
    SELECT coin_id, date, count(*) AS points, arg_max(price_usd, ts_ms) AS last_price_usd,
        close_usd, sum((price_usd NOT BETWEEN low_usd AND high_usd)::INT)::BIGINT AS points_outside
    FROM (SELECT *, {utc_date("ts_ms")} AS date FROM ({CURRENT_POINTS}))
    LEFT JOIN ({CURRENT_CANDLES}) USING (coin_id, date)
    GROUP BY coin_id, date, close_usd
)"""

REQUEST_OUTCOMES = """
WITH waits AS (
    SELECT *, CASE WHEN lag(http_status) OVER request = 429
        AND fetched_at - lag(fetched_at) OVER request <= INTERVAL 1 HOUR
        THEN epoch(fetched_at - lag(fetched_at) OVER request) END AS wait
    FROM api_responses
    WINDOW request AS (PARTITION BY coin_id, endpoint ORDER BY fetched_at, response_id)
), dated AS (
    SELECT *, max(fetched_at::DATE) FILTER (wait IS NULL)
        OVER (PARTITION BY coin_id, endpoint ORDER BY fetched_at, response_id) AS date
    FROM waits
)
SELECT coin_id, endpoint, date, count(*) AS attempts,
    count(*) FILTER (http_status = 429) AS rate_limited,
    ifnull(sum(wait), 0) AS waited_seconds,
    CASE WHEN first(http_status ORDER BY fetched_at, response_id) = 200 THEN 'first_try'
        WHEN bool_or(http_status = 200) THEN 'after_retry'
        WHEN last(http_status ORDER BY fetched_at, response_id) = 429 THEN 'rate_limited'
        ELSE 'http_error' END AS outcome
FROM dated GROUP BY coin_id, endpoint, date"""

SHARED_TICKERS = f"""
SELECT symbol, coin_id, name, market_cap_rank, count(*) OVER ticker AS coins,
    first_value(coin_id) OVER (ticker ORDER BY market_cap_rank NULLS LAST, coin_id)
        AS primary_coin_id
FROM ({CURRENT_COINS}) WHERE symbol IS NOT NULL
WINDOW ticker AS (PARTITION BY symbol) QUALIFY coins > 1"""


def _supply_differs(baseline: str) -> str:
    return f"abs({round_half_up(change('supply', baseline))}) >= 5"


SUPPLY_JUMPS = f"""
WITH supplies AS (
    SELECT coin_id, date, market_cap_usd / close_usd AS supply,
        lag(supply) OVER ({BY_DATE}) AS prev_supply,
        median(supply) OVER ({BY_DATE} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS earlier,
        median(supply) OVER ({BY_DATE} ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS later
    FROM ({CURRENT_CANDLES}) WHERE market_cap_usd > 0
), marked AS (
    SELECT *, ({_supply_differs("earlier")} AND {_supply_differs("later")}
        AND (supply > earlier) = (supply > later)) IS TRUE AS is_spike
    FROM supplies
), levelled AS (
    SELECT *, arg_max(supply, date) FILTER (NOT is_spike) OVER past AS level,
        count(*) FILTER (NOT is_spike) OVER past AS sound
    FROM marked WINDOW past AS ({BY_DATE} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT coin_id, date, supply, prev_supply,
    {round_half_up(change("supply", "prev_supply"))} AS supply_change_pct,
    CASE WHEN is_spike THEN 'spike' WHEN NOT {_supply_differs("level")} THEN 'rebound'
        WHEN sound < 2 OR later IS NULL THEN 'unconfirmed' ELSE 'shift' END AS kind
FROM levelled WHERE is_spike OR abs(supply_change_pct) >= 5"""
