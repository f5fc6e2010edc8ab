"""Exact decimal arithmetic and strict numeral parsing.

KPIs are decimals with two places.  Means are taken over integer hundredths
so that rounding happens exactly once: a true mean of 1.00499975 must become
1.00, where a decimal ``avg`` (rounded to six places first) would give 1.01.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

# A plain decimal numeral: optional sign, digits, optional fraction.
NUMERAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def hundredths(c: Column) -> Column:
    """A two-place decimal (or an integer) as an exact bigint count of 0.01."""
    return (c * F.lit(100).cast("bigint")).cast("bigint")


def integer_divide(a: Column, b: Column) -> Column:
    """Exact integral division of two integer columns (SQL ``div``)."""
    return F.call_function("div", a, b)


def half_up_ratio(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to an integer, exactly.

    NULL when ``count`` is 0.
    """
    twice = F.abs(total) * 2 + count
    magnitude = integer_divide(twice, count * 2)
    return F.when(count > 0, F.when(total < 0, -magnitude).otherwise(magnitude))


def exact_mean(c: Column, dtype: T.DecimalType) -> Column:
    """Aggregate: mean of the non-NULL values of ``c``, rounded half up to 2 places.

    ``c`` holds two-place decimals or integers.  Returns ``dtype`` (scale 2),
    NULL when no value is present.
    """
    total = F.sum(hundredths(c))
    count = F.count(c)
    return (half_up_ratio(total, count).cast(T.DecimalType(38, 0)) / F.lit(100)).cast(dtype)


def mean_from_parts(total_hundredths: Column, count: Column, dtype: T.DecimalType) -> Column:
    """Same rounding as :func:`exact_mean` from a pre-aggregated sum and count."""
    return (half_up_ratio(total_hundredths, count).cast(T.DecimalType(38, 0)) / F.lit(100)).cast(dtype)


def round_half_up(v: Column, places: int) -> Column:
    """Round a double half up (towards +inf on a tie) at ``places`` decimals."""
    scale = float(10 ** places)
    return F.floor(v * scale + 0.5) / scale


def round_decimal(v: Column, places: int, dtype: T.DecimalType) -> Column:
    """Round a double half up and store it as a decimal."""
    return round_half_up(v, places).cast(dtype)


WHITE_SPACE = " \t\n\r\f\v"


def trim_text(c: Column) -> Column:
    """Strip leading and trailing white space; an empty result becomes NULL."""
    t = F.btrim(c, F.lit(WHITE_SPACE))
    return F.when(t != "", t)


def is_numeral(text: Column) -> Column:
    return text.rlike(NUMERAL_PATTERN)


def fraction_digits(text: Column) -> Column:
    """Number of digits after the decimal point of a numeral (0 when none)."""
    point = F.instr(text, ".")
    return F.when(point > 0, F.length(text) - point).otherwise(F.lit(0))


def integer_text(text: Column) -> Column:
    """The integral part of a numeral whose fraction is all zeros, else NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.0+)?$"),
                  F.regexp_replace(text, r"\.0+$", ""))


def parse_integer(text: Column, dtype: T.DataType) -> Column:
    """Numeral -> integer type; NULL if it has a fraction or does not fit."""
    return integer_text(text).try_cast(dtype)


def parse_decimal(text: Column, dtype: T.DecimalType) -> Column:
    """Numeral with at most ``scale`` places -> decimal; NULL if it does not fit."""
    return F.when(fraction_digits(text) <= dtype.scale, text.try_cast(dtype))
