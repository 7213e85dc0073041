"""Numeric coercion of raw text cells.

Landed cells are text.  A value is a number only when its stripped text has
the shape of one; ``NaN``, infinities, comma decimals and thousands separators
are never numbers, so they become NULL instead of surprising values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantlake.functions.text import _col, clean_text

# An optional sign, digits with an optional decimal point, an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# An optional sign and a decimal number without exponent.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)$"


def is_number_text(c: Column | str) -> Column:
    """True when the stripped text is a plain or exponent decimal."""
    return F.coalesce(clean_text(c).rlike(DECIMAL_PATTERN), F.lit(False))


def to_number(c: Column | str, *, cleaned: bool = False) -> Column:
    """Text to DOUBLE; anything that is not a plain or exponent decimal is NULL."""
    t = _col(c) if cleaned else clean_text(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def to_integer(c: Column | str, *, cleaned: bool = False) -> Column:
    """Text to BIGINT: integer text, or decimal text truncated toward zero.

    ``' 12 '`` gives 12, ``'36.0'`` gives 36, ``'-12.9'`` gives -12; exponent
    forms, words and overflowing values give NULL.
    """
    t = _col(c) if cleaned else clean_text(c)
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    whole = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    truncated = F.concat(sign, F.when(whole == "", F.lit("0")).otherwise(whole))
    return (
        F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))
        .when(t.rlike(PLAIN_DECIMAL_PATTERN), truncated.try_cast("bigint"))
    )


def is_integer_text(c: Column | str) -> Column:
    """True when the stripped text is integer or plain decimal text."""
    t = clean_text(c)
    return F.coalesce(t.rlike(INTEGER_PATTERN) | t.rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))
