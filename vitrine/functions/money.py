"""Money arithmetic.

Events store amounts as doubles, but they are summed as decimals. This makes totals independent
of task completion order, and floating-point error never pushes a cart of exactly 200 below 200.

No decimal type covers the range of a double, so an amount is a struct of two fields that are summed separately:
``exact``, and ``huge`` for values so large that a double has no cent precision anyway.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    regexp_replace,
    struct,
    try_divide,
    when,
)

# The widest decimal that can be multiplied by a 32-bit quantity without losing precision.
AMOUNT_TYPE = "decimal(27, 10)"
# Ten trillion values below this threshold can be summed without decimal overflow.
OVERFLOW_THRESHOLD = 1e15


def _amount_struct(exact: Column, overflow: Column) -> Column:
    return struct(exact.alias("exact"), overflow.alias("huge"))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _split_amount(value: Column | str) -> tuple[Column, Column]:
    return _to_column(value)["exact"], _to_column(value)["huge"]


def _amount_by_magnitude(decimal_col: Column, double_col: Column) -> Column:
    in_range = F.abs(double_col) < OVERFLOW_THRESHOLD
    return _amount_struct(
        when(in_range, decimal_col).when(~in_range, 0),
        when(in_range, 0.0).otherwise(double_col),
    )


def to_amount(value: Column | str) -> Column:
    """Convert a double column to an amount struct. Both fields are null if the input is null."""
    return _amount_by_magnitude(
        _to_column(value).try_cast(AMOUNT_TYPE), _to_column(value)
    )


def line_value() -> Column:
    """Return price times quantity as an amount. Both fields are null if either input is null."""
    price = col("price")
    quantity = col("quantity")
    return _amount_by_magnitude(
        coalesce(price.try_cast(AMOUNT_TYPE), lit(0)) * quantity, price * quantity
    )


def total(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum amounts as an aggregate, or over ``window`` if given. Both fields are null if all amounts are missing."""
    return _amount_struct(
        *(
            F.sum(part) if window is None else F.sum(part).over(window)
            for part in _split_amount(value)
        )
    )


def as_double(value: Column | str) -> Column:
    """Convert an amount to the nearest double, or null if it is missing."""
    exact, overflow = _split_amount(value)
    return exact.cast("double") + overflow


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: the unrounded sum of amounts as a double, or 0 if there are none."""
    return coalesce(as_double(total(value)), lit(0.0))


def round_to_cents(value: Column | str) -> Column:
    """Round an amount half up to two decimal places."""
    exact, overflow = _split_amount(value)
    return _amount_struct(F.round(exact, 2), overflow)


def is_at_least(value: Column | str, threshold: int) -> Column:
    """Check whether an amount is at least ``threshold``."""
    exact, overflow = _split_amount(value)
    return when(overflow == 0, exact >= threshold).otherwise(
        as_double(value) >= threshold
    )


def is_under_percent(value: Column | str, base: Column | str, percent: int) -> Column:
    """Check whether the amount ``value`` is less than the given percentage of the amount ``base``."""
    (value_exact, value_overflow), (base_exact, base_overflow) = _split_amount(
        value
    ), _split_amount(base)
    return (
        as_double(
            _amount_struct(
                value_exact * 100 - base_exact * percent,
                value_overflow * 100 - base_overflow * percent,
            )
        )
        < 0
    )


def amounts_differ(left: Column, right: Column) -> Column:
    """Check whether two amounts differ by more than half a cent; null if either is missing."""
    difference = _amount_struct(
        *(a - b for a, b in zip(_split_amount(left), _split_amount(right)))
    )
    return F.abs(as_double(difference)) > 0.005


def rounded_ratio(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide a two-place decimal or a count by a count, rounding half up in decimal; null if the divisor is 0."""
    quotient = try_divide(
        dividend.cast("decimal(24, 2)"), divisor.cast("decimal(19, 0)")
    )
    return F.round(quotient, scale).cast("double")


def average_per_item(amount: Column | str, item_count: Column) -> Column:
    """Divide a cent-rounded amount by a count, returning a double rounded half up to cents; null if the count is 0."""
    exact, overflow = _split_amount(amount)
    approx_average = F.round(try_divide(as_double(amount), item_count), 2)
    return when(
        (overflow == 0) & (F.abs(exact) < OVERFLOW_THRESHOLD),
        rounded_ratio(exact, item_count, 2),
    ).otherwise(approx_average)


def format_amount(value: Column | str) -> Column:
    """Round an amount to cents and format it like ``250.0`` or ``312.45``, never in scientific notation."""
    exact, overflow = _split_amount(round_to_cents(value))
    exact_str = regexp_replace(exact.cast("string"), "0$", "")
    return when(overflow == 0, exact_str).when(
        overflow != 0, format_string("%.1f", as_double(value))
    )
