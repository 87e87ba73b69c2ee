"""Arithmetic for monetary amounts stored as doubles, and for counts whose products would overflow 64-bit integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIE_TOLERANCE = 1e-9


def is_finite(column: str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.expr(f"abs({column}) < double('Infinity')")


def finite_or_null(column: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(column), F.col(column))


def to_cents(column: str) -> Column:
    """Convert an amount to whole cents, rounding half away from zero. Non-finite amounts become null.

    ``rint`` handles everything except exact ties and avoids the decimal that ``round`` allocates for every value.
    """
    scaled = f"({column} * 100D)"
    rounded = f"if(abs({scaled} - rint({scaled})) = 0.5D, {scaled} + signum({scaled}) / 2, rint({scaled}))"
    return F.when(is_finite(column), F.expr(f"CAST({rounded} AS BIGINT)"))


def rounded_sql(expr: str) -> str:
    """Return SQL that rounds an expression to two decimal places, half away from zero.

    Depending on row order, floating-point summation can land just short of an exact tie. Adding a small tolerance
    makes the result independent of that order.
    """
    return f"round({expr} + signum({expr}) * {TIE_TOLERANCE}, 2)"


def rounded_mean_sql(column: str) -> str:
    """Return SQL for a column's mean, rounded with :func:`rounded_sql`."""
    return rounded_sql(f"avg({column})")


def rounded_mean(column: str) -> Column:
    """Return :func:`rounded_mean_sql` as an aggregate column."""
    return F.expr(rounded_mean_sql(column))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts without overflow, for comparing fractions by cross-multiplication."""
    return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")


def floor_div(column: str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without the precision loss of doubles."""
    return F.expr(f"({column} - pmod({column}, {divisor})) div {divisor}")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
