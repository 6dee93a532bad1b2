"""Exact decimal arithmetic.

Spark reduces a result's scale when its precision would exceed 38 digits. Amounts therefore use
`MONEY_TYPE`, or `SUBTOTAL_TYPE` for intermediate sums that are added and subtracted further, and
are widened to `TOTAL_TYPE` only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, log1p, rint, when

MONEY_TYPE = "decimal(23,8)"
SUBTOTAL_TYPE = "decimal(33,8)"
TOTAL_TYPE = "decimal(38,8)"

_NARROW_RATE_TYPE = "decimal(14,8)"
_NARROW_RATE_LIMIT = 1_000_000


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def sum_or_zero(amount: Column | str) -> Column:
    """Aggregate to an exact sum, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(amount))


def convert_amount(amount: Column, rate: Column) -> Column:
    """Return `amount * rate`, rounded once, half away from zero, to 8 decimal places.

    Multiplying two `MONEY_TYPE` values directly keeps only 7 decimal places. The product is exact
    when the rate is narrowed to six integer digits, so a larger rate is split into whole millions,
    whose product needs no rounding, and a remainder.
    """

    def multiply_by_narrow_rate(factor: Column) -> Column:
        return (amount * factor.cast(_NARROW_RATE_TYPE)).cast(MONEY_TYPE)

    remainder = rate % _NARROW_RATE_LIMIT
    millions = ((rate - remainder) / _NARROW_RATE_LIMIT).cast("decimal(9,0)")
    split_product = (amount * millions).cast(
        MONEY_TYPE
    ) * _NARROW_RATE_LIMIT + multiply_by_narrow_rate(remainder)
    return (
        when(rate == 1, amount)
        .when(F.abs(rate) < _NARROW_RATE_LIMIT, multiply_by_narrow_rate(rate))
        .otherwise(split_product.cast(MONEY_TYPE))
    )


def format_amount(amount: Column | str) -> Column:
    """Format an amount with exactly 8 decimal places.

    Outside ANSI mode, casting to string would render small amounts in scientific notation.
    """
    return call_function("format_number", amount, lit("0.00000000"))


def log_magnitude(amount: Column) -> Column:
    """Return `log1p(abs(amount))`, quantized to multiples of 1/32.

    These doubles sum exactly, so anything fitted on them is independent of row order.
    """
    return rint(log1p(F.abs(amount)) * 32) / 32


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two decimals as doubles, since decimal division would reduce the scale to 6."""
    return numerator.cast("double") / denominator.cast("double")
