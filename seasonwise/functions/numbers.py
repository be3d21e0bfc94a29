"""Numeric expressions: the quantity ceiling, rounding, discounting, lenient parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonwise.functions._cols import ColumnOrName, as_col

# Scaled magnitudes at or above 2^52 already hold no fraction in a double, so
# rounding them would only risk overflow; they are returned unchanged.
_EXACT_DOUBLE_LIMIT = float(2**52)

# A plain decimal number: optional sign, digits, optional point and digits,
# optional exponent.  Anything else, ``.5`` and ``5.`` included, is not a number here.
_PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def cap_at(value: ColumnOrName, ceiling: float) -> Column:
    """Replace values above ``ceiling`` with the ceiling.

    There is no lower bound: negatives (returns) and zero pass unchanged, null
    stays null and NaN stays NaN.  ``least`` is not used because it would turn
    both null and NaN into the ceiling, and Spark orders NaN above every number,
    hence the explicit NaN guard.
    """
    v = as_col(value)
    cap = F.lit(float(ceiling))
    return F.when((v > cap) & ~F.isnan(v), cap).otherwise(v)


def round_half_up(value: ColumnOrName, digits: int = 2) -> Column:
    """Round to ``digits`` places with exact halves going toward +infinity.

    Computed as ``floor(x * 10^d + 0.5) / 10^d`` in doubles, so 0.125 gives 0.13
    and -0.125 gives -0.12 (Spark's ``round`` would give -0.13).  NaN, the
    infinities and values whose scaled size is 2^52 or more come back unchanged;
    null stays null.
    """
    x = as_col(value).cast("double")
    scale = float(10**digits)
    scaled = x * F.lit(scale)
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(x) | (F.abs(scaled) >= F.lit(_EXACT_DOUBLE_LIMIT)), x)
        .otherwise(F.floor(scaled + F.lit(0.5)).cast("double") / F.lit(scale))
    )


def discounted(price: ColumnOrName, rate: ColumnOrName | float) -> Column:
    """``price - price * rate`` in doubles, in that form (``price * (1 - rate)`` can differ in the last bit)."""
    p = as_col(price).cast("double")
    r = F.lit(float(rate)) if isinstance(rate, (int, float)) else as_col(rate).cast("double")
    return p - p * r


def lenient_double(text: ColumnOrName) -> Column:
    """Parse measure text into a double without ever failing.

    Leading and trailing white space is removed.  A plain decimal number
    converts; ``NaN`` and ``Infinity`` (any case, infinity with an optional
    sign) give the special values; anything else (empty text, ``N/A``, a
    thousands comma such as ``1,012``) gives null.
    """
    t = F.regexp_replace(as_col(text), r"^\s+|\s+$", "")
    low = F.lower(t)
    return (
        F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("double"))
        .when(low == "nan", F.lit(float("nan")))
        .when(low.isin("infinity", "+infinity"), F.lit(float("inf")))
        .when(low == "-infinity", F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )
