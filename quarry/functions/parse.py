"""Lenient typing of text fields: a value that does not parse becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number with optional sign, optionally padded with spaces.
_WHOLE_NUMBER = r"^ *[+-]?[0-9]+ *\z"
# Full date and time with an optional fraction of up to nine digits.
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"
ORDER_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def whole_number(col: Column, type_name: str) -> Column:
    """Parse a whole number of the given integral type; anything else is NULL.

    '1.5', 'n/a', '' and out-of-range values such as '2147483648' for an int
    give NULL; surrounding spaces are allowed.
    """
    return F.when(col.rlike(_WHOLE_NUMBER), F.trim(col).try_cast(type_name))


def strict_timestamp(col: Column, pattern: str = TIMESTAMP_PATTERN) -> Column:
    """Parse a full 'yyyy-MM-dd HH:mm:ss[.f]' UTC time; impossible dates give NULL."""
    return F.try_to_timestamp(col, F.lit(pattern))


def fitting_decimal(col: Column, precision: int = 18, scale: int = 2) -> Column:
    """Parse a plain decimal number that fits DECIMAL(precision, scale), else NULL."""
    integer_digits = precision - scale
    pattern = rf"^[+-]?[0-9]{{1,{integer_digits}}}(\.[0-9]{{1,{scale}}})?\z"
    return F.when(col.rlike(pattern), col.try_cast(f"decimal({precision},{scale})"))
