"""Exact sums and means of monetary amounts.

Amounts are stored as doubles and interpreted as the nearest six-place decimal. Null, NaN and
infinity are treated as *missing* and skipped. Summing doubles would make the last cent depend on
partitioning, so amounts are summed as integers and rounded once, at the end.

Arguments are column names or SQL expressions, which lets the DataFrame reports and the SQL
reports share one definition.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data type of unrounded totals. Addition and multiplication by an integer lose no precision.
MONEY_DECIMAL_TYPE = "decimal(38, 6)"


def is_finite(amount: str) -> Column:
    """Return whether the amount is neither null, NaN nor infinite."""
    return F.expr(f"{_finite_or_null_sql(amount)} IS NOT NULL")


def count_finite(amount: str) -> Column:
    """Count the finite amounts in a group."""
    return F.expr(count_finite_sql(amount))


def count_finite_sql(amount: str) -> str:
    """Return `count_finite` as a Spark SQL expression."""
    return f"count({_finite_or_null_sql(amount)})"


def exact_sum(amount: str) -> Column:
    """Return a group's unrounded decimal sum, or null if every amount is missing."""
    return F.expr(exact_sum_sql(amount))


def exact_sum_sql(amount: str) -> str:
    """Return `exact_sum` as a Spark SQL expression."""
    # Two 64-bit sums, of whole units and of micros (millionths), are about five times as fast as
    # one decimal sum. Outside ANSI mode Spark would let them overflow silently, hence the guard.
    finite_amount = _finite_or_null_sql(amount)
    units = f"bigint(rint({finite_amount}))"
    micros = f"bigint(rint(({finite_amount} - rint({amount})) * 1e6))"
    return f"""
        if(sum(abs({finite_amount})) >= 9e18, raise_error('Overflow: amounts add up to 9e18 or more'),
           CAST(sum({units}) + sum({micros}) * 0.000001 AS {MONEY_DECIMAL_TYPE}))"""


def exact_revenue(price: str, quantity: str) -> Column:
    """Return a group's unrounded decimal sum of `price` times the integer `quantity`."""
    # Use decimals because the products can overflow 64 bits. Casting a double directly goes through
    # a string, so it is reserved for prices too large to scale to micros without losing precision.
    micros = f"""
        if(abs({price}) < 1e9,
           CAST(bigint(rint({price} * 1e6)) AS decimal(38, 0)),
           CAST(CAST({_finite_or_null_sql(price)} AS {MONEY_DECIMAL_TYPE}) * 1000000 AS decimal(38, 0)))"""
    return F.expr(
        f"CAST(sum({micros} * ({quantity})) * 0.000001 AS {MONEY_DECIMAL_TYPE})"
    )


@dataclass(frozen=True)
class Rounding:
    """A rounding mode that rounds exact amounts to cents. All results are doubles."""

    sql_function: str

    def total(self, amount: str) -> Column:
        """Return the rounded sum of a group's amounts."""
        return self.cents(exact_sum_sql(amount))

    def mean(self, amount: str) -> Column:
        """Return the rounded mean of a group's finite amounts."""
        return self.quotient(exact_sum_sql(amount), count_finite_sql(amount))

    def cents(self, exact_total: str) -> Column:
        """Round a decimal total to cents."""
        return F.expr(self.cents_sql(exact_total))

    def quotient(self, exact_total: str, count: str) -> Column:
        """Divide a decimal total by `count` and round to cents; null if `count` is zero."""
        return F.expr(self.quotient_sql(exact_total, count))

    def cents_sql(self, exact_total: str) -> str:
        """Return `cents` as a Spark SQL expression."""
        return f"double({self.sql_function}({exact_total}, 2))"

    def quotient_sql(self, exact_total: str, count: str) -> str:
        """Return `quotient` as a Spark SQL expression."""
        # Decimal division rounds to six places, which would turn 0.1250004 into a tie. Instead,
        # divide exactly to three places and put the remainder's sign in the fourth as a tiebreaker.
        remainder = f"try_mod({exact_total}, ({count}) * 0.001)"
        truncated_quotient = f"try_divide(({exact_total}) - {remainder}, {count})"
        return self.cents_sql(f"{truncated_quotient} + int(sign({remainder})) * 0.0001")


# Payment amounts round ties away from zero; order amounts round ties to even (banker's rounding).
HALF_UP = Rounding("round")
HALF_EVEN = Rounding("bround")


def _finite_or_null_sql(amount: str) -> str:
    return f"if(abs({amount}) < double('Infinity'), {amount}, NULL)"
