"""Typed values from the raw texts of cards and detail pages.

Malformed input never raises: a field that cannot be read becomes NULL and
the rest of the record survives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotscope.functions.text import strip_space

# Dollars charged per mile of distance when estimating shipping.
SHIPPING_RATE_PER_MILE = 0.75

# ``\z`` is the very end; ``$`` would also match before a final line break.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_DIGITS = r"^[0-9]+\z"

# Day numbers (from 1970-01-01) of the first and last date of the DATE type.
_FIRST_DAY, _LAST_DAY = -719162, 2932896


def _to_long(text: Column, pattern: str) -> Column:
    return F.when(F.regexp_like(text, F.lit(pattern)), text.try_cast("bigint"))


def parse_price(text: Column) -> Column:
    """``'$31,500'`` -> 31500; NULL without ``$`` or when not a whole number."""
    cleaned = strip_space(F.translate(text, "$,", ""))
    return F.when(text.contains("$"), _to_long(cleaned, _SIGNED_DIGITS))


def parse_msrp(text: Column) -> Column:
    """``'MSRP $33,900'`` -> 33900; NULL unless the text says ``MSRP``."""
    cleaned = strip_space(F.translate(F.replace(text, F.lit("MSRP"), F.lit("")), "$,", ""))
    return F.when(text.contains("MSRP"), _to_long(cleaned, _SIGNED_DIGITS))


def parse_mileage(text: Column) -> Column:
    """``'1,204 mi.'`` -> 1204; only plain digits count (``'-3 mi.'`` is NULL)."""
    cleaned = F.translate(F.replace(text, F.lit(" mi."), F.lit("")), ",", "")
    return _to_long(cleaned, _DIGITS)


def parse_days(text: Column) -> Column:
    """Days on site: an optional sign and digits after stripping, else NULL."""
    return _to_long(strip_space(text), _SIGNED_DIGITS)


def parse_distance(location: Column) -> Column:
    """``'Town (West), TX (1,204 mi.)'`` -> 1204.

    Takes the text after the last ``(`` and before the first ``mi.`` (either
    may be missing), strips it and drops commas; only digits give a value.
    """
    after_paren = F.substring_index(location, "(", -1)
    before_unit = F.substring_index(after_paren, "mi.", 1)
    cleaned = F.translate(strip_space(before_unit), ",", "")
    return _to_long(cleaned, _DIGITS)


def shipping_cost(distance: Column, rate: float = SHIPPING_RATE_PER_MILE) -> Column:
    """Distance times the per-mile rate, to cents; NULL for a NULL or 0 distance."""
    return F.when(
        distance.isNotNull() & (distance != 0),
        F.bround(distance.cast("double") * F.lit(rate), 2),
    )


def listed_on(days_on_market: Column, observed_on: Column) -> Column:
    """The site's listing date: observation date minus days on market.

    NULL when the day count is NULL or 0, and when the result is no date from
    year 1 to 9999.
    """
    day = F.try_subtract(F.unix_date(observed_on).cast("bigint"), days_on_market.cast("bigint"))
    usable = (days_on_market != 0) & day.between(_FIRST_DAY, _LAST_DAY)
    return F.when(usable, F.date_from_unix_date(F.when(usable, day).cast("int")))
