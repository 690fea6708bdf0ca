"""Repair close prices that have a misplaced decimal point."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.schemas import CANDLE_KEY, CANDLE_NUMBERS

# Tolerance for the range check, as multipliers of the candle's low and high.
_LOWEST, _HIGHEST = 0.99, 1.01


def repair_closes(candles: DataFrame) -> DataFrame:
    """Repair decimal errors in closes, adding ``original_close_usd``, ``power_of_ten`` and ``status``.

    An out-of-range close is ``repaired`` if exactly one power of ten scales it into its candle's
    range, and is otherwise left ``unresolved``. When the nearest in-range candles provide a
    reference supply, the repaired close must also imply a supply within 0.5x to 2x of one of them.
    """
    close = F.col("close_usd")
    market_cap = F.when(F.col("market_cap_usd") > 0, F.col("market_cap_usd"))

    def is_in_range(price: Column) -> Column:
        return price.between(_LOWEST * F.col("low_usd"), _HIGHEST * F.col("high_usd"))

    def scale_close(exponent: Column) -> Column:
        return F.when(exponent < 0, close / F.pow(10, -exponent)).otherwise(
            close * F.pow(10, exponent)
        )

    last_valid_supply = F.last(
        F.when(is_in_range(close), market_cap / close), ignorenulls=True
    )
    reference_supplies = {
        name: last_valid_supply.over(
            Window.partitionBy("coin_id").orderBy(order("date"))
        )
        for name, order in (("earlier", F.asc), ("later", F.desc))
    }
    can_check_supply = (
        market_cap.isNotNull() & F.coalesce(*reference_supplies).isNotNull()
    )

    def is_valid_exponent(exponent: Column) -> Column:
        supply = F.try_divide(market_cap, scale_close(exponent))
        matches_prev, matches_next = (
            supply.between(F.col(name) / 2, F.col(name) * 2)
            for name in reference_supplies
        )
        return is_in_range(scale_close(exponent)) & (
            ~can_check_supply | matches_prev | matches_next
        )

    # Each reference supply allows at most one exponent. Without any, the highest few settle uniqueness.
    implied_exponents = (
        F.rint(F.log10(market_cap / close) - F.log10(name)) + 0.0
        for name in reference_supplies
    )
    max_exp = F.rint(F.log10("high_usd") - F.log10(close))
    candidates = F.when(can_check_supply, F.array_distinct(F.array(*implied_exponents)))
    valid_exponents = F.filter(
        candidates.otherwise(F.array(max_exp, max_exp - 1, max_exp - 2)),
        is_valid_exponent,
    )

    checked = candles.withColumns(reference_supplies).withColumn(
        "powers", F.when(~is_in_range(close), valid_exponents)
    )
    is_repaired = F.size("powers") == 1
    exponent = F.when(is_repaired, F.get("powers", 0)).otherwise(0.0)
    status = (
        F.when(is_in_range(close), "in_range")
        .when(is_repaired, "repaired")
        .otherwise("unresolved")
    )
    audit_columns = {
        "original_close_usd": close,
        "power_of_ten": exponent.cast("long"),
        "status": status,
    }
    repaired = checked.withColumns(
        {"close_usd": scale_close(exponent), **audit_columns}
    )
    return repaired.select(*CANDLE_KEY, *CANDLE_NUMBERS, *audit_columns)


def list_repairs(repaired: DataFrame) -> DataFrame:
    """Return the original and corrected close of each repaired candle."""
    return repaired.where(F.col("status") == "repaired").select(
        *CANDLE_KEY,
        F.col("original_close_usd").alias("old_close_usd"),
        F.col("close_usd").alias("new_close_usd"),
    )
