"""Column expressions that parse raw request text and clean numbers.

Everything here is a built-in Spark expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1

# An integer text: surrounding white space, an optional sign, one or more ASCII digits.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# A number text: surrounding white space, an optional sign, digits with an optional fraction
# (or a fraction alone), and an optional exponent.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# A usable lot size typed into the form: ASCII digits with at most one dot, nothing else
# (anchored with \z, since $ would also accept a trailing line break).
LOT_TEXT = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def finite_or_null(c: Column) -> Column:
    """The value if it is a finite number, else null (NaN and both infinities become null)."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parse_integer_text(c: Column) -> Column:
    """A 32-bit integer from integer text, or null when the text is not one."""
    as_long = F.regexp_replace(c, r"^\s+|\s+$", "").try_cast("bigint")
    ok = c.rlike(INTEGER_TEXT) & as_long.between(INT32_MIN, INT32_MAX)
    return F.when(ok, as_long.cast("int"))


def parse_number_text(c: Column) -> Column:
    """A finite double from number text, or null (bad text, NaN and infinity give null)."""
    value = F.regexp_replace(c, r"^\s+|\s+$", "").try_cast("double")
    return F.when(c.rlike(NUMBER_TEXT), finite_or_null(value))


def parse_lot_text(c: Column) -> Column:
    """The lot size typed into a form when usable: plain digits with one dot, above zero."""
    value = c.try_cast("double")
    return F.when(c.rlike(LOT_TEXT) & (value > 0), value)
