"""DuckDB equivalents of the shared column expressions, used by the reference queries.

Each package's ``sql`` module defines the expected results of its queries and is not meant to scale.
The tests run these reference queries on small datasets and compare them with the Spark results.
"""

from wickline.schemas import CANDLE_NUMBERS


def finite_or_null(column: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def round_half_up(value: str, decimals: int = 4) -> str:
    """Build SQL that rounds a double's shortest decimal representation, ties away from zero."""
    decimal_expr = f"TRY_CAST(({value})::VARCHAR AS DECIMAL(38, 24))"
    return f"coalesce(round({decimal_expr}, {decimals})::VARCHAR::DOUBLE, round({value}, {decimals}))"


def change(value: str, base: str) -> str:
    """Build SQL for the unrounded percent change from ``base`` to ``value``."""
    return f"(({value} - {base}) / nullif({base}, 0) * 100)"


def exact_mean(value: str, decimals: int = 4, over: str = "") -> str:
    """Build SQL for the mean of the values as decimals, rounded using integer arithmetic."""
    unscaled_value = (
        f"replace({value}::VARCHAR::DECIMAL(38, 18)::VARCHAR, '.', '')::HUGEINT"
    )
    total = f"sum({unscaled_value}) {over}"
    divisor = f"(count({value}) {over} * {10 ** (18 - decimals)}::HUGEINT)"
    return f"(sign({total}) * ((2 * abs({total}) + {divisor}) // (2 * {divisor})) / 1e{decimals})"


def exact_stddev(percent: str, over: str = "") -> str:
    """Build SQL for the rounded sample stddev of four-decimal values, using exact integer sums."""
    ticks = f"round({percent} * 1e4)::HUGEINT"
    count = f"count({percent}) {over}"
    total = f"sum({ticks}) {over}"
    sum_squares = f"sum({ticks} * {ticks}) {over}"
    variance = f"({count} * {sum_squares} - {total} * {total}) / nullif({count} * ({count} - 1), 0)"
    return f"(floor(sqrt({variance}) + 0.5) / 1e4)"


def order_desc_nulls_last(*columns: str) -> str:
    """Build an ``ORDER BY`` list that sorts each column descending with nulls last."""
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


def utc_date(epoch_ms: str) -> str:
    """Build SQL that converts epoch milliseconds to a UTC date."""
    return f"epoch_ms({epoch_ms}::BIGINT)::DATE"


NUMERIC_COLUMNS_SQL = ", ".join(CANDLE_NUMBERS)
BY_DATE = "PARTITION BY coin_id ORDER BY date"
