"""DuckDB reference queries for the batch job outputs."""

from wickline.functions.sql import NUMERIC_COLUMNS_SQL, utc_date
from wickline.models.sql import (
    COIN_SUMMARY_MART,
    CURRENT_CANDLES,
    CURRENT_COINS,
    DAILY_RETURNS,
    DAILY_RETURNS_MART,
    LATEST_COIN_ROW,
    PRICE_VOLATILITY_MART,
    STAGED_COINS,
    STAGED_PRICES,
    STAGED_SNAPSHOTS,
    with_price_updates,
)
from wickline.quality.sql import CLASSIFIED_RESPONSES
from wickline.schemas import COIN_ATTRIBUTES

_VALID_RESPONSES = f"SELECT * FROM ({CLASSIFIED_RESPONSES}) WHERE outcome = 'sound'"
_LATEST_RESPONSES = f"""{_VALID_RESPONSES} QUALIFY
row_number() OVER (PARTITION BY coin_id, endpoint ORDER BY fetched_at DESC, response_id DESC) = 1"""
_REQUESTED_RESPONSES = f"SELECT * FROM ({_LATEST_RESPONSES}) WHERE coin_id IN (SELECT coin_id FROM coin_universe)"
_ARCHIVED_RESPONSES = (
    f"SELECT * REPLACE (lower(coin_id) AS coin_id) FROM ({_VALID_RESPONSES})"
)
_IS_VALID_CANDLE = "close_usd > 0 AND high_usd >= low_usd"


def _entries(endpoint: str, json_path: str) -> str:
    return f"""
    SELECT *, {utc_date("entry[1]")} AS date, row(fetched_at, response_id, place) AS recency
    FROM (
        SELECT coin_id, fetched_at, response_id,
            unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
        FROM (
            SELECT *, TRY_CAST(body -> '{json_path}' AS DOUBLE[][]) AS entries
            FROM chosen WHERE endpoint = '{endpoint}'
        )
    )"""


_CANDLES = f"""
SELECT coin_id, date, entry[2] AS open_usd, entry[3] AS high_usd, entry[4] AS low_usd,
    entry[5] AS close_usd, date_trunc('second', fetched_at) AS extracted_at, recency
FROM ({_entries("ohlc", "$")})"""

_CHART_DAYS = f"""
SELECT coin_id, date, volume_usd, market_cap_usd,
    coalesce(volumes, 0) AS volume_points, coalesce(caps, 0) AS market_cap_points
FROM (
    SELECT coin_id, date, last(entry[2] ORDER BY recency) AS volume_usd, count(*) AS volumes
    FROM ({_entries("market_chart", "$.total_volumes")}) GROUP BY coin_id, date
) FULL JOIN (
    SELECT coin_id, date, last(entry[2] ORDER BY recency) AS market_cap_usd, count(*) AS caps
    FROM ({_entries("market_chart", "$.market_caps")}) GROUP BY coin_id, date
) USING (coin_id, date)"""

EXTRACTED_COINS = f"""
SELECT nullif(body ->> 'id', '') AS coin_id,
    nullif(upper(body ->> 'symbol'), '') AS symbol,
    nullif(body ->> 'name', '') AS name,
    TRY_CAST(regexp_extract(body ->> 'market_cap_rank', '^-?[0-9]+$') AS BIGINT) AS market_cap_rank,
    nullif(left(body ->> '$.description.en', 500), '') AS description,
    TRY_CAST(body ->> 'genesis_date' AS DATE) AS genesis_date,
    nullif(body ->> 'hashing_algorithm', '') AS hashing_algorithm,
    nullif(body ->> '$.links.homepage[0]', '') AS homepage,
    date_trunc('second', fetched_at) AS extracted_at
FROM ({_REQUESTED_RESPONSES}) WHERE endpoint = 'coin'"""

EXTRACTED_PRICES = f"""
WITH chosen AS ({_REQUESTED_RESPONSES})
SELECT coin_id, date, {NUMERIC_COLUMNS_SQL}, extracted_at
FROM ({_CANDLES}) LEFT JOIN ({_CHART_DAYS}) USING (coin_id, date)
WHERE {_IS_VALID_CANDLE}"""

EXTRACT_COUNTS = f"""
WITH chosen AS ({_REQUESTED_RESPONSES})
SELECT table_name, (SELECT count(DISTINCT coin_id) FROM coin_universe) AS coins_requested,
    (SELECT count(DISTINCT coin_id) FROM coin_universe) - delivered AS coins_missing,
    rows_found, rows_found - closed AS dropped_null_close,
    closed - rows_saved AS dropped_impossible, rows_saved
FROM (
    SELECT 'coin_metadata' AS table_name, count(*) AS delivered, count(*) AS rows_found,
        count(*) AS closed, count(*) AS rows_saved
    FROM chosen WHERE endpoint = 'coin'
    UNION ALL
    SELECT 'historical_prices', (SELECT count(*) FROM chosen WHERE endpoint = 'ohlc'),
        count(*), count(close_usd), count(*) FILTER ({_IS_VALID_CANDLE})
    FROM ({_CANDLES})
)"""

CHART_DAILY_VALUES = f"WITH chosen AS ({_LATEST_RESPONSES}) {_CHART_DAYS}"

STITCHED_PRICE_HISTORY = f"""
WITH chosen AS ({_ARCHIVED_RESPONSES})
SELECT coin_id, date, {NUMERIC_COLUMNS_SQL}, extracted_at
FROM ({_CANDLES}) LEFT JOIN ({_CHART_DAYS}) USING (coin_id, date)
WHERE {_IS_VALID_CANDLE}
QUALIFY row_number() OVER (PARTITION BY coin_id, date ORDER BY recency DESC) = 1"""

COIN_SUMMARY_FROM_RESPONSES = f"""
WITH coin_metadata AS ({EXTRACTED_COINS}), historical_prices AS ({EXTRACTED_PRICES})
SELECT * FROM ({COIN_SUMMARY_MART})"""

MODEL_DESCRIPTIONS = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, '{materialized}' AS materialized, count(*) AS row_count,
        count(DISTINCT coin_id) AS coins, min({first}) AS first_date, max({last}) AS last_date
    FROM ({statement})"""
    for model, materialized, statement, first, last in (
        ("stg_coins", "view", STAGED_COINS, "NULL::DATE", "NULL::DATE"),
        ("stg_prices", "view", STAGED_PRICES, "date", "date"),
        ("int_daily_returns", "view", DAILY_RETURNS, "date", "date"),
        ("mart_daily_returns", "table", DAILY_RETURNS_MART, "date", "date"),
        ("mart_price_volatility", "table", PRICE_VOLATILITY_MART, "date", "date"),
        ("mart_coin_summary", "table", COIN_SUMMARY_MART, "first_date", "last_date"),
    )
)

MERGED_PRICES = with_price_updates(
    f"SELECT coin_id, date, {NUMERIC_COLUMNS_SQL}, extracted_at FROM ({CURRENT_CANDLES})"
)

MERGED_COINS = f"""
SELECT merged.*, CASE
    WHEN initial.coin_id IS NULL THEN 'inserted'
    WHEN {" OR ".join(f"merged.{col} IS DISTINCT FROM initial.{col}" for col in COIN_ATTRIBUTES)}
        THEN 'updated'
    ELSE 'unchanged' END AS merge_action
FROM (
    SELECT * FROM ({STAGED_COINS} UNION ALL {STAGED_SNAPSHOTS})
    WHERE coin_id IS NOT NULL QUALIFY {LATEST_COIN_ROW}
) AS merged
LEFT JOIN ({CURRENT_COINS}) AS initial ON merged.coin_id = initial.coin_id"""

UPDATED_DAILY_RETURNS = with_price_updates(DAILY_RETURNS_MART)
UPDATED_PRICE_VOLATILITY = with_price_updates(PRICE_VOLATILITY_MART)
UPDATED_COIN_SUMMARY = with_price_updates(COIN_SUMMARY_MART)


def _with_price_and_metadata_updates(statement: str) -> str:
    """Wrap a statement so its source tables include the price updates and metadata snapshots."""
    return f"""
    WITH coin_metadata AS (SELECT * FROM main.coin_metadata UNION ALL SELECT * FROM coin_snapshots)
    SELECT * FROM ({with_price_updates(statement)})"""


RELABELLED_DAILY_RETURNS = _with_price_and_metadata_updates(
    f"""
SELECT mart.*, coins.name AS summary_name, coins.symbol AS summary_symbol,
    coins.market_cap_rank AS summary_market_cap_rank, genesis_date AS summary_genesis_date
FROM ({DAILY_RETURNS_MART}) AS mart LEFT JOIN ({CURRENT_COINS}) AS coins USING (coin_id)"""
)

_MARTS = {
    "mart_daily_returns": DAILY_RETURNS_MART,
    "mart_price_volatility": PRICE_VOLATILITY_MART,
    "mart_coin_summary": COIN_SUMMARY_MART,
}
_MODELS = {
    "stg_coins": STAGED_COINS,
    "stg_prices": STAGED_PRICES,
    "int_daily_returns": DAILY_RETURNS,
    **_MARTS,
}
_ALL_MODEL_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{model}' AS model, * FROM ({statement})"
    for model, statement in _MODELS.items()
)

COIN_TRACE = with_price_updates(f"""
SELECT coin_id, {", ".join(f"count(*) FILTER (model = '{model}') AS {model}_rows" for model in _MODELS)},
    max(name) FILTER (model = 'mart_coin_summary') AS name,
    max(symbol) FILTER (model = 'mart_coin_summary') AS symbol,
    max(period_total_return_pct) AS period_total_return_pct,
    last(cumulative_return_pct ORDER BY date) FILTER (model = 'mart_daily_returns')
        AS cumulative_return_pct,
    last(rolling_30d_volatility ORDER BY date) FILTER (model = 'mart_price_volatility')
        AS rolling_30d_volatility
FROM ({_ALL_MODEL_ROWS}) GROUP BY coin_id""")

_MART_ROWS_AS_JSON = " UNION ALL ".join(
    f"""SELECT '{model}' AS model, coin_id, to_json(mart) AS fields,
        ifnull(fields->>'date', '') AS day
    FROM ({statement}) AS mart""" for model, statement in _MARTS.items()
)

MART_CHANGES = f"""
SELECT model, coin_id, nullif(day, '')::DATE AS date,
    CASE WHEN old.fields IS NULL THEN 'inserted' WHEN new.fields IS NULL THEN 'deleted'
        ELSE 'updated' END AS change,
    CASE WHEN change = 'updated' THEN array_to_string([
        name FOR name IN json_keys(old.fields)
        IF replace(old.fields->>name, '-0.0', '0.0') IS DISTINCT FROM
            replace(new.fields->>name, '-0.0', '0.0')
        OR TRY_CAST(old.fields->>name AS DOUBLE) <> TRY_CAST(new.fields->>name AS DOUBLE)
    ], ',') END AS changed_columns
FROM ({_MART_ROWS_AS_JSON}) AS old
FULL JOIN ({_with_price_and_metadata_updates(_MART_ROWS_AS_JSON)}) AS new USING (model, coin_id, day)
WHERE changed_columns IS DISTINCT FROM ''"""
