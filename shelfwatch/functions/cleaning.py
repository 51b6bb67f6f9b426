"""Typed values from the text fields of listing pages.

Every function maps Column -> Column with built-in expressions, so the
cleaning of a whole snapshot stays one projection inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type used to add up money: sums of doubles depend on the order
# the rows arrive in, sums of decimals do not.
MONEY = "decimal(38,6)"

# Text patterns of the page fields.
SOLD_PATTERN = r"^([0-9]+(?:\.[0-9]+)?)([KM]?) sold$"      # '87 sold', '1.2K sold', '2.1M sold'
DISCOUNT_PATTERN = r"^([0-9]+)% Off$"                      # '35% Off'
INTEGER_PATTERN = r"^-?[0-9]+$"
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def money(col) -> Column:
    """A price as an exact decimal, for sums that do not depend on row order."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def money_sum(col) -> Column:
    """Order-independent sum of a money column, as a double (null if all null)."""
    return F.sum(money(col)).cast("double")


def money_mean(col) -> Column:
    """Order-independent mean of a money column, as a double (null if all null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(money(c)).cast("double"), F.count(c))


def sold_count(text: Column) -> Column:
    """Counter text to a count: 'N sold' -> N, 'xK sold' -> x*1000, 'xM sold' -> x*1e6.

    The product is rounded half-up to an integer.  Any other text (including
    the empty string), or a number too large for a counter, gives null; callers
    decide what an absent value means.
    """
    number = F.regexp_extract(text, SOLD_PATTERN, 1)
    unit = F.regexp_extract(text, SOLD_PATTERN, 2)
    scale = (F.when(unit == "K", F.lit(1000)).when(unit == "M", F.lit(1000000))
             .otherwise(F.lit(1)))
    value = F.round(F.try_multiply(number.try_cast("decimal(27,6)"), scale), 0).try_cast("bigint")
    return F.when(text.rlike(SOLD_PATTERN), value)


def sold_count_legacy(text: Column) -> Column:
    """The legacy reading of a counter text, kept so older snapshots can be matched.

    Deletes every '.', turns 'K sold' into '00', deletes ' sold', trims blanks
    and reads an integer: '1.2K sold' -> 1200, '5K sold' -> 500 and
    '1.25K sold' -> 12500.  Null when the remainder is not an integer.
    """
    cleaned = F.trim(F.replace(F.replace(F.replace(text, F.lit("."), F.lit("")),
                                         F.lit("K sold"), F.lit("00")),
                               F.lit(" sold"), F.lit("")))
    return F.when(cleaned.rlike(INTEGER_PATTERN), cleaned.try_cast("bigint"))


def discount_pct(text: Column) -> Column:
    """'35% Off' -> 35; any other text gives null."""
    return F.when(text.rlike(DISCOUNT_PATTERN),
                  F.regexp_extract(text, DISCOUNT_PATTERN, 1).try_cast("int"))


def number(text: Column) -> Column:
    """A decimal number written as text; null when the text is not one."""
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def integer(text: Column) -> Column:
    """An integer written as text; null when the text is not one."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def empty_as_zero(text: Column, parsed: Column) -> Column:
    """'' reads as 0, anything else as ``parsed``; an absent value stays null."""
    return F.when(text == "", F.lit(0)).otherwise(parsed)
