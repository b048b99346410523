"""Money arithmetic as Spark column expressions.

All amounts are decimals. Averages are rounded half away from zero to two
places with exact integer arithmetic: Spark's ``round(avg(x), 2)`` rounds
twice (first to the average's own scale) and can be a cent out, and decimal
division loses scale once precision reaches 38 digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def revenue(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """Quantity times unit price, exact: ``int * decimal(10,2)`` is ``decimal(21,2)``."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def rounded_mean(total: Column, count: Column, precision: int = 18) -> Column:
    """``total / count`` rounded half away from zero to 2 places, exactly.

    ``total`` is a decimal with scale 2 (or an integer), ``count`` a positive
    integer. With ``c`` the total in cents and ``n`` the count, the result in
    cents is ``sign(c) * ((2|c| + n) div 2n)``, computed by Spark's exact
    integral division. Null when either input is null or the count is zero.
    """
    cents = (total.cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")
    n = count.cast("decimal(20,0)")
    numerator = F.abs(cents) * F.lit(2) + n
    denominator = n * F.lit(2)
    quotient = F.when(n > 0, _integral_divide(numerator, denominator))
    signed = F.when(cents < 0, -quotient).otherwise(quotient)
    return (signed.cast("decimal(38,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def _integral_divide(left: Column, right: Column) -> Column:
    # ``div`` is Spark's exact integral division (a long); it has no named helper.
    return F.call_function("div", left, right)


def rounded_ratio(numerator: Column, count: Column, precision: int = 18) -> Column:
    """An integer count divided by another, rounded half away from zero to 2 places."""
    return rounded_mean(numerator.cast("decimal(38,0)"), count, precision)
