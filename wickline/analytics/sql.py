"""DuckDB reference queries for the analytics that have exact expected results."""

from wickline import defaults
from wickline.functions.sql import (
    BY_DATE,
    change,
    order_desc_nulls_last,
    round_half_up,
    utc_date,
)
from wickline.models.sql import (
    CURRENT_CANDLES,
    CURRENT_COINS,
    CURRENT_POINTS,
    DAILY_RETURNS,
    NON_NULL_RETURNS,
    LATEST_CANDLE_FIRST,
    PERIOD_RETURN,
    PRICE_VOLATILITY_MART,
    STAGED_SNAPSHOTS,
    VALID_CANDLES,
    with_price_updates,
)
from wickline.schemas import CANDLE_NUMBERS

_RETURNS_WITH_PREV_DATE = (
    f"SELECT *, lag(date) OVER ({BY_DATE}) AS prev_date FROM ({DAILY_RETURNS})"
)

RISK_ADJUSTED_RETURNS = f"""
SELECT coin_id, count(*) AS n_returns, avg(daily_return_pct) AS mean_return_pct,
    stddev_samp(daily_return_pct) AS stddev_return_pct,
    sqrt(avg(least(daily_return_pct, 0) ** 2)) AS downside_deviation_pct,
    mean_return_pct / nullif(stddev_return_pct, 0) AS sharpe_ratio,
    mean_return_pct / nullif(downside_deviation_pct, 0) AS sortino_ratio
FROM ({NON_NULL_RETURNS}) GROUP BY coin_id"""

ROLLING_SHARPE = f"""
SELECT *, CASE WHEN rolling_sharpe IS NOT NULL
    THEN rank() OVER (PARTITION BY date ORDER BY rolling_sharpe DESC NULLS LAST) END AS sharpe_rank
FROM (
    SELECT coin_id, date, rolling_7d_avg_return, rolling_7d_volatility,
        {round_half_up("rolling_7d_avg_return / nullif(rolling_7d_volatility, 0)")} AS rolling_sharpe
    FROM ({PRICE_VOLATILITY_MART})
)"""

RISING_VOLATILITY_SPELLS = f"""
WITH marked AS (
    SELECT *, rolling_7d_volatility > rolling_30d_volatility AS is_rising
    FROM ({PRICE_VOLATILITY_MART})
), numbered AS (
    SELECT *, count(*) FILTER (is_rising IS NOT TRUE) OVER ({BY_DATE}) AS spell,
        max(date) OVER (PARTITION BY coin_id) AS latest
    FROM marked
)
SELECT coin_id, min(date) AS start_date, max(date) AS end_date, count(*) AS candles,
    max(rolling_7d_volatility) AS peak_7d_volatility,
    first(date ORDER BY rolling_7d_volatility DESC, date) AS peak_date,
    max(date) = max(latest) AS is_ongoing
FROM numbered WHERE is_rising GROUP BY coin_id, spell"""

CALENDAR_VOLATILITY = f"""
SELECT *,
    count(*) OVER days_7 AS returns_7d,
    stddev_samp(scaled_return_pct) OVER days_7 AS volatility_7d,
    count(*) OVER days_30 AS returns_30d,
    stddev_samp(scaled_return_pct) OVER days_30 AS volatility_30d
FROM (
    SELECT coin_id, date, date - prev_date AS gap_days,
        daily_return_pct / sqrt(gap_days) AS scaled_return_pct
    FROM ({_RETURNS_WITH_PREV_DATE}) WHERE prev_date IS NOT NULL
)
WINDOW days_7 AS ({BY_DATE} RANGE INTERVAL 6 DAY PRECEDING),
    days_30 AS ({BY_DATE} RANGE INTERVAL 29 DAY PRECEDING)"""

MAX_DRAWDOWN = f"""
WITH falls AS (
    SELECT *, {round_half_up(change("close_usd", "peak"))} AS drawdown
    FROM (SELECT *, max(close_usd) OVER ({BY_DATE}) AS peak FROM ({CURRENT_CANDLES}))
), troughs AS (
    SELECT coin_id, date AS trough_date, peak AS lost_peak FROM falls WHERE drawdown < 0
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY drawdown, date) = 1
)
SELECT coin_id, min(drawdown) AS max_drawdown_pct,
    max(date) FILTER (date < trough_date AND close_usd = lost_peak) AS peak_date, trough_date,
    min(date) FILTER (date > trough_date AND close_usd >= lost_peak) AS recovery_date,
    arg_max(drawdown, date) AS current_drawdown_pct
FROM falls LEFT JOIN troughs USING (coin_id) GROUP BY coin_id, trough_date"""

ROLLING_VALUE_AT_RISK = f"""
WITH numbered AS (
    SELECT coin_id, date, daily_return_pct, row_number() OVER ({BY_DATE}) AS step
    FROM ({NON_NULL_RETURNS})
), tails AS (
    SELECT today.*, past.daily_return_pct AS loss, least(today.step - 1, 90) AS n_history
    FROM numbered AS today JOIN numbered AS past
        ON today.coin_id = past.coin_id AND today.step - past.step BETWEEN 1 AND 90
    WHERE today.step > 20
    QUALIFY row_number() OVER (PARTITION BY today.coin_id, today.step ORDER BY loss)
        <= ceil(n_history / 20)
)
SELECT coin_id, date, daily_return_pct, n_history, max(loss) AS var_95_pct,
    avg(loss) AS expected_shortfall_pct, daily_return_pct < max(loss) AS is_breach
FROM tails GROUP BY coin_id, date, daily_return_pct, n_history"""

DIRECTION_STREAKS = f"""
WITH streaks AS (
    SELECT coin_id, is_up_day AS is_up, count(*) AS size, min(date) AS began
    FROM (
        SELECT *, row_number() OVER ({BY_DATE})
            - row_number() OVER (PARTITION BY coin_id, is_up_day ORDER BY date) AS run
        FROM ({DAILY_RETURNS})
    )
    GROUP BY coin_id, is_up_day, run
)
SELECT coin_id,
    coalesce(max(size) FILTER (is_up), 0) AS longest_up,
    first(began ORDER BY size DESC, began) FILTER (is_up) AS longest_up_start,
    coalesce(max(size) FILTER (NOT is_up), 0) AS longest_down,
    first(began ORDER BY size DESC, began) FILTER (NOT is_up) AS longest_down_start,
    arg_max(CASE WHEN is_up THEN size WHEN NOT is_up THEN -size ELSE 0 END, began) AS current_streak
FROM streaks GROUP BY coin_id"""

TRAILING_RETURNS = f"""
WITH candles AS ({CURRENT_CANDLES})
SELECT now.coin_id, now.date, now.close_usd,
    {change("now.close_usd", "d7.close_usd")} AS return_7d_pct,
    {change("now.close_usd", "d30.close_usd")} AS return_30d_pct,
    {change("now.close_usd", "d90.close_usd")} AS return_90d_pct
FROM candles AS now
ASOF LEFT JOIN candles AS d7 ON now.coin_id = d7.coin_id AND now.date - 7 >= d7.date
ASOF LEFT JOIN candles AS d30 ON now.coin_id = d30.coin_id AND now.date - 30 >= d30.date
ASOF LEFT JOIN candles AS d90 ON now.coin_id = d90.coin_id AND now.date - 90 >= d90.date"""

RESAMPLED_CANDLES = f"""
WITH periods AS (
    SELECT coin_id, grain, date_trunc(grain, date)::DATE AS period_start, count(*) AS candles,
        first(open_usd ORDER BY date) AS open_usd, max(high_usd) AS high_usd,
        min(low_usd) AS low_usd, last(close_usd ORDER BY date) AS close_usd,
        avg(volume_usd) AS avg_volume_usd, last(market_cap_usd ORDER BY date) AS market_cap_usd
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM ({CURRENT_CANDLES}))
    GROUP BY coin_id, grain, period_start
)
SELECT *, {change("close_usd", "lag(close_usd) OVER in_order")} AS return_pct
FROM periods WINDOW in_order AS (PARTITION BY coin_id, grain ORDER BY period_start)"""

FILLED_DAILY_PRICES = f"""
WITH candles AS ({CURRENT_CANDLES}), days AS (
    SELECT coin_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM candles GROUP BY coin_id
)
SELECT days.*, latest.date AS source_date, latest.close_usd, capped.market_cap_usd,
    if(latest.date = days.date, latest.volume_usd, NULL) AS volume_usd,
    latest.date < days.date AS is_filled
FROM days
ASOF JOIN candles AS latest ON days.coin_id = latest.coin_id AND days.date >= latest.date
ASOF LEFT JOIN (SELECT * FROM candles WHERE market_cap_usd IS NOT NULL) AS capped
    ON days.coin_id = capped.coin_id AND days.date >= capped.date"""

VOLUME_SURGES = f"""
SELECT coin_id, date, volume_usd, avg(volume_usd) OVER recent AS baseline_volume_usd,
    volume_usd / nullif(baseline_volume_usd, 0) AS volume_ratio, daily_return_pct,
    lead(daily_return_pct) OVER ({BY_DATE}) AS next_return_pct
FROM ({DAILY_RETURNS})
WINDOW recent AS ({BY_DATE} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(volume_usd) OVER recent >= 7 AND baseline_volume_usd > 0 AND volume_ratio > 3"""

EWMA_TREND_AND_VOLATILITY = f"""
SELECT coin_id, date, close_usd,
    list_reduce(closes, lambda mean, close: 2 / 8 * close + 6 / 8 * mean) AS ema_7,
    list_reduce(closes, lambda mean, close: 2 / 31 * close + 29 / 31 * mean) AS ema_30,
    sqrt(list_reduce(squares, lambda mean, square: coalesce(0.94 * mean + 0.06 * square, square)))
        AS ewma_volatility_pct
FROM (
    SELECT *, list(close_usd) OVER ({BY_DATE}) AS closes,
        list(daily_return_pct ** 2) OVER ({BY_DATE}) AS squares
    FROM ({DAILY_RETURNS})
)"""

MARKET_OVERVIEW = f"""
SELECT date, count(*) AS coins, count(*) FILTER (is_up_day) AS advancers,
    count(*) FILTER (NOT is_up_day) AS decliners, median(daily_return_pct) AS median_return_pct,
    sum(volume_usd) FILTER (volume_usd > 0) AS total_volume_usd,
    sum(market_cap_usd) FILTER (market_cap_usd > 0) AS total_market_cap_usd,
    first(coin_id ORDER BY market_cap_usd DESC, coin_id) FILTER (market_cap_usd > 0)
        AS largest_coin_id,
    max(market_cap_usd) / total_market_cap_usd * 100 AS dominance_pct
FROM ({DAILY_RETURNS}) GROUP BY date"""

DAILY_TOP_MOVERS = f"""
SELECT date, if(daily_return_pct > 0, 'gainer', 'loser') AS side,
    row_number() OVER (PARTITION BY date, side ORDER BY -abs(daily_return_pct), coin_id) AS place,
    coin_id, name, symbol, close_usd, daily_return_pct
FROM ({DAILY_RETURNS}) LEFT JOIN ({CURRENT_COINS}) USING (coin_id)
WHERE daily_return_pct <> 0 QUALIFY place <= 5"""

MARKET_INDEX = f"""
SELECT *, 100 * product(1 + index_return_pct / 100) OVER (ORDER BY date) AS index_level
FROM (
    SELECT today.date, count(*) AS members,
        sum(eve.market_cap_usd * daily_return_pct) / sum(eve.market_cap_usd) AS index_return_pct,
        avg(daily_return_pct) AS equal_weight_return_pct
    FROM ({DAILY_RETURNS}) AS today
    JOIN ({CURRENT_CANDLES}) AS eve ON today.coin_id = eve.coin_id AND today.date = eve.date + 1
    WHERE eve.market_cap_usd > 0 GROUP BY today.date
)"""

BETA_TO_MAJORS = f"""
WITH spans AS ({_RETURNS_WITH_PREV_DATE}), majors AS (
    SELECT coin_id FROM ({CURRENT_COINS})
    WHERE market_cap_rank IS NOT NULL AND coin_id IN (SELECT coin_id FROM spans)
    ORDER BY market_cap_rank, coin_id LIMIT 10
), major_closes AS (
    SELECT coin_id AS major_id, date, close_usd FROM spans JOIN majors USING (coin_id)
), pairs AS (
    SELECT coin_id, ending.major_id, daily_return_pct AS own,
        {round_half_up(change("ending.close_usd", "opening.close_usd"))} AS major
    FROM spans JOIN major_closes AS ending ON ending.date = spans.date
    JOIN major_closes AS opening ON opening.date = prev_date AND opening.major_id = ending.major_id
    WHERE coin_id <> ending.major_id
)
SELECT coin_id, major_id, count(*) AS n_pairs,
    if(min(major) < max(major), regr_slope(own, major), NULL) AS beta,
    if(min(major) < max(major) AND min(own) < max(own), corr(own, major), NULL) AS correlation
FROM pairs GROUP BY coin_id, major_id HAVING count(*) >= 10"""

RANK_TIER_ROLLUP = f"""
SELECT coalesce(period, 'all') AS year_month, coalesce(band, 'all') AS tier,
    count(DISTINCT coin_id) AS coins, count(*) AS candles, avg(daily_return_pct) AS avg_return_pct,
    stddev_samp(daily_return_pct) AS stddev_return_pct, sum(volume_usd) AS total_volume_usd
FROM (
    SELECT *, strftime(date, '%Y-%m') AS period,
        CASE WHEN market_cap_rank <= 10 THEN 'top_10' WHEN market_cap_rank <= 100 THEN 'top_100'
            WHEN market_cap_rank > 100 THEN 'other' ELSE 'unranked' END AS band
    FROM ({DAILY_RETURNS}) LEFT JOIN ({CURRENT_COINS}) USING (coin_id)
)
GROUP BY CUBE (period, band) HAVING count(*) > 0"""

MOVING_AVERAGE_BACKTEST = " UNION ALL ".join(
    f"""
    SELECT coin_id, {fast}::BIGINT AS fast, {slow}::BIGINT AS slow,
        count(*) FILTER (is_held AND was_held IS NOT TRUE) AS entries,
        count(*) FILTER (is_held) AS periods_held,
        100 * (product(if(is_held, next_close / close_usd, 1)) - 1) AS strategy_return_pct,
        {change("arg_max(close_usd, date)", "arg_min(close_usd, date)")} AS hold_return_pct
    FROM (
        SELECT *, lag(is_held) OVER ({BY_DATE}) AS was_held
        FROM (
            SELECT *, lead(close_usd) OVER ({BY_DATE}) AS next_close,
                next_close IS NOT NULL AND avg(close_usd) OVER ({BY_DATE} ROWS {fast - 1} PRECEDING)
                    > avg(close_usd) OVER ({BY_DATE} ROWS {slow - 1} PRECEDING) * (1 + 1e-9)
                    AS is_held
            FROM ({CURRENT_CANDLES}) QUALIFY row_number() OVER ({BY_DATE}) >= {slow}
        )
    )
    GROUP BY coin_id HAVING count(*) > 1"""
    for fast, slow in ((3, 7), (7, 30), (30, 90))
)

MOMENTUM_BACKTEST = f"""
WITH weeks AS (
    SELECT coin_id, date_trunc('week', date)::DATE AS week_start, arg_max(close_usd, date) AS price
    FROM ({CURRENT_CANDLES}) GROUP BY coin_id, week_start
), changes AS (
    SELECT this.coin_id, this.week_start, {round_half_up(change("this.price", "past.price"))} AS gain
    FROM weeks AS this
    JOIN weeks AS past ON this.coin_id = past.coin_id AND this.week_start = past.week_start + 7
), sorted AS (
    SELECT *, 1 + 5 * (row_number() OVER (peers ORDER BY gain DESC, coin_id) - 1)
        // count(*) OVER peers AS quintile
    FROM changes WINDOW peers AS (PARTITION BY week_start) QUALIFY count(*) OVER peers >= 5
)
SELECT sorted.week_start, quintile, count(*) AS coins, avg(sorted.gain) AS avg_return_pct,
    count(later.gain) AS coins_followed, avg(later.gain) AS avg_next_return_pct
FROM sorted LEFT JOIN changes AS later
    ON later.coin_id = sorted.coin_id AND later.week_start = sorted.week_start + 7
GROUP BY sorted.week_start, quintile"""

INVERSE_VOLATILITY_BACKTEST = f"""
WITH mart AS ({PRICE_VOLATILITY_MART}), held AS (
    SELECT coin_id, close_usd AS entry_price, 1 / rolling_30d_volatility AS weight,
        unnest(generate_series(last_day(date) + 1, last_day(last_day(date) + 1), INTERVAL 1 DAY))
            ::DATE AS date
    FROM (SELECT * FROM mart QUALIFY date = max(date) OVER (PARTITION BY coin_id, last_day(date)))
    WHERE rolling_30d_volatility > 0
), days AS (
    SELECT held.date, count(*) AS holdings,
        sum(weight * close_usd / entry_price) / sum(weight) AS growth
    FROM held ASOF JOIN mart ON held.coin_id = mart.coin_id AND held.date >= mart.date
    WHERE held.date <= (SELECT max(date) FROM mart) GROUP BY held.date
)
SELECT date, holdings, (growth - 1) * 100 AS month_to_date_pct,
    100 * growth * (
        SELECT coalesce(product(earlier.growth), 1) FROM days AS earlier
        WHERE earlier.date < days.date AND earlier.date = last_day(earlier.date)
    ) AS portfolio_value
FROM days"""

TRAILING_STOP_BACKTEST = f"""
WITH RECURSIVE candles AS MATERIALIZED (
    SELECT coin_id, date, close_usd, row_number() OVER ({BY_DATE}) AS step,
        arg_max(close_usd, date) OVER (PARTITION BY coin_id) AS last_close
    FROM ({CURRENT_CANDLES})
), replay AS (
    SELECT *, close_usd AS extreme, true AS is_holding, true AS is_deal FROM candles WHERE step = 1
    UNION ALL
    SELECT coin_id, date, close_usd, step, last_close,
        if(turns OR (close_usd > extreme) = is_holding, close_usd, extreme),
        is_holding <> turns, turns
    FROM (
        SELECT candles.*, extreme, is_holding,
            if(is_holding, -1, 1) * {round_half_up(change("candles.close_usd", "extreme"))} >= 10 AS turns
        FROM replay
        JOIN candles ON candles.coin_id = replay.coin_id AND candles.step = replay.step + 1
    )
), deals AS (
    SELECT *, lead(date) OVER ({BY_DATE}) AS exit_date,
        lead(close_usd) OVER ({BY_DATE}) AS exit_price_usd
    FROM replay WHERE is_deal
)
SELECT coin_id, row_number() OVER ({BY_DATE}) AS trade_no, date AS entry_date,
    close_usd AS entry_price_usd, exit_date, exit_price_usd,
    {round_half_up(change("coalesce(exit_price_usd, last_close)", "close_usd"))} AS trade_return_pct
FROM deals WHERE is_holding"""

CANDLE_AGGREGATIONS = """
first(price_usd ORDER BY ts_ms) AS open_usd, max(price_usd) AS high_usd, min(price_usd) AS low_usd,
last(price_usd ORDER BY ts_ms) AS close_usd, last(volume_usd ORDER BY ts_ms) AS volume_usd,
last(market_cap_usd ORDER BY ts_ms) AS market_cap_usd"""

_POINTS_WITH_DATE = f"SELECT *, {utc_date('ts_ms')} AS date FROM ({CURRENT_POINTS})"

DAILY_CANDLES_FROM_POINTS = f"""
SELECT coin_id, date, {CANDLE_AGGREGATIONS}, sum(price_usd * held) / sum(held) AS twap_usd,
    count(*) AS points, max(fetched_at) AS extracted_at
FROM (
    SELECT *, coalesce(
        lead(ts_ms) OVER (PARTITION BY coin_id, date ORDER BY ts_ms), epoch_ms(date + 1)
    ) - ts_ms AS held
    FROM ({_POINTS_WITH_DATE})
)
GROUP BY coin_id, date"""

INTRADAY_RETURNS_VOLATILITY = f"""
SELECT coin_id, ts_ms, price_usd, return_pct,
    stddev_samp(return_pct) OVER (series ROWS 6 PRECEDING) AS rolling_7_volatility,
    stddev_samp(return_pct) OVER (series ROWS 29 PRECEDING) AS rolling_30_volatility,
    {change("price_usd", "first_value(price_usd) OVER series")} AS change_since_first_pct
FROM (
    SELECT *, {round_half_up(change("price_usd", "lag(price_usd) OVER by_time"))} AS return_pct
    FROM ({CURRENT_POINTS}) WINDOW by_time AS (PARTITION BY coin_id ORDER BY ts_ms)
)
WINDOW series AS (PARTITION BY coin_id ORDER BY ts_ms)"""

REALIZED_VOLATILITY = f"""
WITH slots AS (
    SELECT coin_id, date, ts_ms // 300000 AS slot, arg_max(price_usd, ts_ms) AS price
    FROM ({_POINTS_WITH_DATE}) GROUP BY coin_id, date, slot
), moves AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY coin_id, date ORDER BY slot)) AS step
    FROM slots
), days AS (
    SELECT coin_id, date, count(*) AS slots,
        {round_half_up("100 * sqrt(sum(step * step))")} AS realized_volatility_pct
    FROM moves GROUP BY coin_id, date HAVING count(*) > 1
)
SELECT *, rank() OVER (PARTITION BY date ORDER BY realized_volatility_pct DESC) AS volatility_rank
FROM days"""

BENCHMARK_PRICED_POINTS = f"""
WITH points AS ({CURRENT_POINTS})
SELECT own.coin_id, own.ts_ms, own.price_usd,
    if(own.ts_ms - mark.ts_ms <= 3600000, mark.ts_ms, NULL) AS benchmark_ts_ms,
    if(own.ts_ms - mark.ts_ms <= 3600000, mark.price_usd, NULL) AS benchmark_price_usd,
    own.price_usd / benchmark_price_usd AS price_in_benchmark
FROM points AS own
ASOF LEFT JOIN (SELECT * FROM points WHERE coin_id = '{defaults.BENCHMARK_COIN}') AS mark
    ON own.ts_ms >= mark.ts_ms
WHERE own.coin_id <> '{defaults.BENCHMARK_COIN}'"""

COIN_ATTRIBUTE_HISTORY = f"""
WITH distinct_times AS (
    SELECT * FROM ({STAGED_SNAPSHOTS}) WHERE coin_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, extracted_at
        ORDER BY {order_desc_nulls_last("symbol", "name", "market_cap_rank")}
    ) = 1
), openings AS (
    SELECT *, row_number() OVER by_time AS step, count(*) OVER (PARTITION BY coin_id) AS steps
    FROM distinct_times WINDOW by_time AS (PARTITION BY coin_id ORDER BY extracted_at)
    QUALIFY row(symbol, name, market_cap_rank)
        IS DISTINCT FROM lag(row(symbol, name, market_cap_rank)) OVER by_time
)
SELECT coin_id, row_number() OVER versions AS version_no, symbol, name, market_cap_rank,
    extracted_at AS valid_from, lead(extracted_at) OVER versions AS valid_to,
    valid_to IS NULL AS is_current,
    coalesce(lead(step) OVER versions, steps + 1) - step AS snapshots
FROM openings WINDOW versions AS (PARTITION BY coin_id ORDER BY extracted_at)"""

_CHANGED_COLUMN_NAMES = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER versions, '{name}', NULL)"
    for name in CANDLE_NUMBERS
)

PRICE_REVISIONS = with_price_updates(f"""
SELECT coin_id, date, extracted_at, lag(extracted_at) OVER versions AS prev_extracted_at,
    concat_ws(',', {_CHANGED_COLUMN_NAMES}) AS changed_columns,
    lag(close_usd) OVER versions AS prev_close_usd, close_usd,
    {change("close_usd", "prev_close_usd")} AS close_change_pct
FROM (
    SELECT * FROM ({VALID_CANDLES}) QUALIFY
    row_number() OVER (PARTITION BY coin_id, date, extracted_at ORDER BY {LATEST_CANDLE_FIRST}) = 1
)
WINDOW versions AS (PARTITION BY coin_id, date ORDER BY extracted_at)
QUALIFY prev_extracted_at IS NOT NULL AND changed_columns <> ''""")

SUMMARY_AS_KNOWN_AT = with_price_updates(f"""
WITH cutoffs AS (
    SELECT unnest(generate_series(
        DATE '{defaults.FIRST_CUTOFF}', DATE '{defaults.LAST_CUTOFF}', INTERVAL 1 MONTH
    ))::DATE AS known_on
), known AS (
    SELECT * FROM ({VALID_CANDLES}) JOIN cutoffs ON extracted_at < known_on QUALIFY
    row_number() OVER (PARTITION BY known_on, coin_id, date ORDER BY {LATEST_CANDLE_FIRST}) = 1
)
SELECT known_on, coin_id, min(date) AS first_date, max(date) AS last_date, count(*) AS trading_days,
    arg_max(close_usd, date) AS last_close_usd, {PERIOD_RETURN} AS period_total_return_pct
FROM known GROUP BY known_on, coin_id""")

RETURNS_WITH_PAST_RANK = f"""
SELECT candle.coin_id, date, close_usd, daily_return_pct, symbol, market_cap_rank,
    extracted_at AS snapshot_at
FROM ({DAILY_RETURNS}) AS candle
LEFT JOIN ({STAGED_SNAPSHOTS}) AS past
    ON past.coin_id = candle.coin_id AND extracted_at::DATE <= date
QUALIFY row_number() OVER (
    PARTITION BY candle.coin_id, date
    ORDER BY {order_desc_nulls_last("extracted_at", "symbol", "market_cap_rank")}
) = 1"""

VALUE_AT_RISK_COVERAGE = f"""
SELECT *, breaches / n_estimates AS breach_rate,
    2 * n_estimates * ln(
        (breach_rate / 0.05) ** breach_rate * ((1 - breach_rate) / 0.95) ** (1 - breach_rate)
    ) AS likelihood_ratio,
    CASE WHEN likelihood_ratio <= 3.841459 THEN 'consistent'
        WHEN breach_rate > 0.05 THEN 'understates_risk' ELSE 'overstates_risk' END AS verdict
FROM (
    SELECT coin_id, count(*) AS n_estimates, count(*) FILTER (is_breach) AS breaches
    FROM ({ROLLING_VALUE_AT_RISK}) GROUP BY coin_id
)"""

RANGE_VOLATILITY = f"""
SELECT coin_id, date, count(*) OVER recent AS candles,
    100 * sqrt(avg(ln(high_usd / low_usd) ** 2 / (4 * ln(2))) OVER recent)
        AS parkinson_volatility_pct,
    100 * sqrt(avg(
        ln(high_usd / low_usd) ** 2 / 2 - (2 * ln(2) - 1) * ln(close_usd / open_usd) ** 2
    ) OVER recent) AS garman_klass_volatility_pct
FROM ({CURRENT_CANDLES})
WHERE low_usd > 0 AND open_usd BETWEEN low_usd AND high_usd
    AND close_usd BETWEEN low_usd AND high_usd
WINDOW recent AS ({BY_DATE} ROWS 29 PRECEDING)"""

DEPEG_EPISODES = f"""
WITH deviations AS (
    SELECT coin_id, date, {round_half_up("(close_usd - 1) * 100")} AS deviation FROM ({CURRENT_CANDLES})
), pegged AS (
    SELECT coin_id, min(date) FILTER (near = 7) AS since, max(date) AS latest
    FROM (
        SELECT *, count(*) FILTER (abs(deviation) <= 0.5) OVER ({BY_DATE} ROWS 6 PRECEDING) AS near
        FROM deviations
    ) GROUP BY coin_id
), numbered AS (
    SELECT *, count(*) FILTER (abs(deviation) <= 1) OVER ({BY_DATE}) AS episode
    FROM deviations JOIN pegged USING (coin_id) WHERE date >= since
)
SELECT coin_id, min(date) AS start_date, max(date) AS end_date, count(*) AS candles,
    first(deviation ORDER BY abs(deviation) DESC, date) AS worst_deviation_pct,
    max(date) = max(latest) AS is_ongoing
FROM numbered WHERE abs(deviation) > 1 GROUP BY coin_id, episode"""

MONTHLY_LIQUIDITY = f"""
SELECT coin_id, strftime(date, '%Y-%m') AS year_month, count(*) AS candles,
    count(*) FILTER (volume_usd = 0) AS zero_volume_candles,
    avg(volume_usd / nullif(market_cap_usd, 0) * 100)
        FILTER (volume_usd >= 0 AND market_cap_usd > 0) AS avg_turnover_pct,
    avg(abs(daily_return_pct) / sqrt(date - prev_date) / nullif(volume_usd, 0) * 1e6)
        FILTER (volume_usd > 0) AS price_impact
FROM ({_RETURNS_WITH_PREV_DATE}) GROUP BY coin_id, year_month"""
