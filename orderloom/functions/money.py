"""Exact arithmetic on monetary amounts stored as doubles.

Floating-point sums depend on row order, and therefore on partitioning and retries, so amounts are
summed as decimals. Values that do not fit the decimal type (NaN, infinities, magnitudes of 1e28 or
more) are summed separately and added at the end. They propagate to the result without failing the
job or affecting the other amounts.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def total(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Aggregate amounts with two decimal places into an exact sum, or 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    sums = [F.sum(_to_decimal(amount)), F.sum(_overflow_amount(amount))]
    decimal_sum, overflow_sum = (
        sums if over is None else [expr.over(over) for expr in sums]
    )
    return F.zeroifnull(decimal_sum.cast("double")) + F.zeroifnull(overflow_sum)


def mean_price(name: str) -> Column:
    """Aggregate non-negative prices into an exact mean, rounded half up to two decimal places.

    No decimal type fits both large prices and a high scale, so the residual beyond two decimal
    places is summed separately. Only whole half cents of that sum can affect the rounded mean.
    """
    price, count = F.col(name), F.count(name)
    residual = price.try_cast("decimal(36,20)") - price.try_cast("decimal(18,2)")
    has_residual = F.rint(price * 100) / 100 != price
    residual_sum = F.sum(F.when(has_residual, residual.cast("decimal(21,20)")))
    half_cents = F.sum(_to_decimal(price)) * 200 + F.zeroifnull(
        F.floor(residual_sum * 200)
    )
    mean = _divide_half_up(half_cents, count)
    overflow_mean = F.try_divide(F.sum(_overflow_amount(price)), count)
    return F.coalesce(mean + overflow_mean, mean, overflow_mean)


def divide_amount(amount: str, count_col: str) -> Column:
    """Divide a non-negative amount by a count exactly, rounding half up to two decimal places."""
    quotient = _divide_half_up(_to_decimal(F.col(amount)) * 200, F.col(count_col))
    return F.coalesce(
        quotient, F.try_divide(_overflow_amount(F.col(amount)), count_col)
    )


def _to_decimal(amount: Column) -> Column:
    return amount.try_cast("decimal(30,2)")


def _overflow_amount(amount: Column) -> Column:
    """Return the amount if it overflows ``_to_decimal``. Spark orders NaN above all numbers."""
    return F.when(F.abs(amount) >= 1e28, amount)


def _divide_half_up(half_cents: Column, count: Column) -> Column:
    """Divide a non-negative amount by a count, rounding half up; return null if the count is 0."""
    numerator = half_cents + count
    cents = F.try_divide(numerator - F.try_mod(numerator, 2 * count), 2 * count)
    return (cents / 100).cast("double")
