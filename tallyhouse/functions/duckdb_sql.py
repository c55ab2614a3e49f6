"""DuckDB SQL versions of the money rules, used to cross-check each query.

They operate on 128-bit integer micros (millionths) and are implemented independently of `money`.
"""


def to_micros(amount: str) -> str:
    """Return SQL that converts an amount to integer micros, or null if it is null or non-finite."""
    decimal_amount = (
        f"CAST(CASE WHEN isfinite({amount}) THEN {amount} END AS DECIMAL(30, 6))"
    )
    return f"CAST({decimal_amount} * 1000000 AS HUGEINT)"


def round_half_up(total: str, count: str = "1") -> str:
    """Return SQL for `total` (in micros) / `count`, rounded to cents with ties away from zero."""
    divisor = f"(10000 * nullif({count}, 0))"
    return f"CAST(sign({total}) * ((2 * abs({total}) + {divisor}) // (2 * {divisor})) AS DOUBLE) / 100"


def round_half_even(total: str, count: str = "1") -> str:
    """Return SQL for `total` (in micros) / `count`, rounded to cents with ties to even."""
    divisor = f"(10000 * nullif({count}, 0))"
    half_up_cents = f"(2 * abs({total}) + {divisor}) // (2 * {divisor})"
    tie_adjustment = (
        f"CAST((2 * abs({total})) % (4 * {divisor}) = {divisor} AS INTEGER)"
    )
    return f"CAST(sign({total}) * ({half_up_cents} - {tie_adjustment}) AS DOUBLE) / 100"


AMOUNT = to_micros("amount")
AMOUNT_SUM = round_half_up(f"sum({AMOUNT})")
AMOUNT_MEAN = round_half_up(f"sum({AMOUNT})", f"count({AMOUNT})")

ORDER_VALUE = to_micros("total_amount")
ORDER_VALUE_SUM = round_half_even(f"sum({ORDER_VALUE})")
ORDER_VALUE_MEAN = round_half_even(f"sum({ORDER_VALUE})", f"count({ORDER_VALUE})")

PRICE = to_micros("unit_price")
PRICE_MEAN = round_half_even(f"sum({PRICE})", f"count({PRICE})")
REVENUE_SUM = round_half_even(f"sum(quantity * {PRICE})")
