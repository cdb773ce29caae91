"""Exact monetary arithmetic. Segments are assigned from rounded values, so rounding must be exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount column, or null if it has no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def divide_rounded(dividend: str, divisor: str, scale: int) -> Column:
    """Divide two SQL expressions and round once, half away from zero; null on a zero divisor.

    Spark's decimal division already rounds, so rounding again can change the last digit.
    Integer division in half-units of the last decimal place avoids this double rounding.
    """
    half_units = f"(({dividend}) * {2 * 10**scale}BD) DIV nullif({divisor}, 0)"
    return F.expr(f"CAST(({half_units}) * 5E-{scale + 1}BD AS DECIMAL(18, {scale}))")


def rounded_mean(column: str, scale: int = 2) -> Column:
    """Return the exact mean of the non-null values, rounded once to `scale` decimal places."""
    return divide_rounded(f"sum({column})", f"count({column})", scale)


def divide_as_double(dividend: str, divisor: str) -> Column:
    """Divide two SQL expressions as doubles; null on a zero divisor."""
    return F.expr(f"try_divide(DOUBLE({dividend}), DOUBLE({divisor}))")


def unrounded_mean(column: str) -> Column:
    """Return the mean as a double. For decimals, `avg` keeps only four extra decimal places."""
    return divide_as_double(f"sum({column})", f"count({column})")
