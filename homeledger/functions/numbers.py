"""Number coercion and percentages.

``try_cast`` alone is too lenient for text numbers (it accepts ``1d`` and
``3f``) and NaN compares greater than every number in Spark, so text is
shape-checked first and NaN becomes null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A signed decimal number with an optional exponent: ``-5``, ``3.0``, ``.5``, ``1e3``.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Digits with at most one point and nothing else; ``.`` and empty text fail.
PLAIN_DECIMAL_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    c = _as_column(col)
    return F.when(~F.isnan(c), c)


def parse_number(col: Column | str, spaces: bool = True) -> Column:
    """Text to double; null unless the text is a plain number, with ``spaces`` around it or without."""
    c = F.trim(_as_column(col)) if spaces else _as_column(col)
    return nan_to_null(F.when(c.rlike(PLAIN_NUMBER_PATTERN), c.try_cast("double")))


def parse_whole(col: Column | str, dtype: str = "bigint") -> Column:
    """Text to a whole number with all of its digits; ``3.0`` and ``3e2`` are whole, ``3.5`` gives null."""
    c = F.trim(_as_column(col))
    digits = F.regexp_extract(c, r"^([+-]?[0-9]+)(\.0*)?\z", 1)
    number = parse_number(c)
    return F.when(digits != "", digits.try_cast(dtype)).when(number == F.floor(number), number.try_cast(dtype))


def is_plain_decimal(col: Column | str) -> Column:
    """True for digits with at most one point; never null."""
    return F.coalesce(_as_column(col).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Coerce listed columns to double; absent columns are skipped.

    Text columns are shape-checked and cast; numeric columns are cast to
    double with NaN turned into null.
    """
    types = dict(df.dtypes)
    out = {}
    for c in columns:
        if c not in types:
            continue
        if types[c] == "string":
            out[c] = parse_number(F.col(c))
        else:
            out[c] = nan_to_null(F.col(c).cast("double"))
    return df.withColumns(out)


def is_missing(col: Column | str) -> Column:
    return _as_column(col).isNull()


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round half to even (a tie goes to the even neighbour), as for rates and percentages."""
    return F.bround(_as_column(col), digits)


def percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as a double; null when ``whole`` is zero or null."""
    return F.try_divide(F.lit(100) * _as_column(part), _as_column(whole))


def rounded_percent(part: Column | str, whole: Column | str, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half-even to ``digits`` decimals, exactly.

    Both operands are non-negative counts. The rounding is done on integers so
    that a tie such as 12.345 is decided on the true ratio, not on its nearest
    double. Null when ``whole`` is zero or null.
    """
    scale = 10**digits
    num = _as_column(part).cast("long") * F.lit(100 * scale)
    den = _as_column(whole).cast("long")
    safe_den = F.when(den > 0, den)
    rem = num % safe_den
    quot = ((num - rem) / safe_den).cast("long")
    up = (F.lit(2) * rem > safe_den) | ((F.lit(2) * rem == safe_den) & (quot % 2 == 1))
    return (quot + F.when(up, 1).otherwise(0)).cast("double") / F.lit(scale)
