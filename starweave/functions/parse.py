"""Lenient readers for values that extracts deliver as text.

Each reader returns NULL for text it cannot read instead of failing, so one bad value never stops
a job; the timestamp reader also has a strict mode that fails on the first unreadable value. All
of them are built-in Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally a space or T and H:mm:ss with an optional fraction of a second.
# Month, day and hour may have one digit.
TIMESTAMP_TEXT = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2}):(\d{2})(\.\d+)?)?\z"
# Optional minus sign, digits, optionally a dot with one or two digits.
MONEY_TEXT = r"^-?\d+(\.\d{1,2})?\z"
# Decimal number with optional sign, fraction and exponent.
NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# Digits with an optional minus sign; a fraction may only be zeros.
WHOLE_NUMBER_TEXT = r"^-?\d+(\.0+)?\z"
# A calendar date written yyyy-MM-dd.
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_timestamp(text, strict: bool = False) -> Column:
    """Read ``yyyy-MM-dd[( |T)H:mm:ss[.fraction]]`` as a UTC timestamp; NULL when unreadable.

    Outer spaces are ignored, a date alone is midnight, fractions are kept to the microsecond and
    dates or times that do not exist (2023-02-30, 25:00:00) give NULL. The text is checked against
    the exact form once, then read by Spark's datetime parser with an explicit UTC offset, so the
    result does not depend on the session time zone. With ``strict`` the query fails on the first
    non-NULL text that gives NULL.
    """
    c = _col(text)
    t = F.trim(c)
    micros = F.regexp_replace(F.translate(t, "T", " "), r"(\.\d{6})\d+$", "$1")
    parsed = F.when(t.rlike(TIMESTAMP_TEXT),
                    F.try_to_timestamp(F.concat(micros, F.lit(" Z")), F.lit("y-M-d[ H:mm:ss[.SSSSSS]] X")))
    if strict:
        return F.when(c.isNotNull() & parsed.isNull(),
                      F.raise_error(F.concat(F.lit("unreadable time text: "), c))).otherwise(parsed)
    return parsed


def read_money(text) -> Column:
    """Read money text as ``decimal(18,2)``: optional minus, digits, optional dot and 1-2 digits."""
    t = F.trim(_col(text))
    return F.when(t.rlike(MONEY_TEXT), t.try_cast("decimal(18,2)"))


def read_number(text) -> Column:
    """Read a decimal number with optional sign, fraction and exponent as a double."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def read_whole_number(text) -> Column:
    """Read a whole number as a ``bigint``; ``19.0`` is 19, ``19.5`` gives NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(WHOLE_NUMBER_TEXT), F.substring_index(t, ".", 1).try_cast("bigint"))


def read_date(text) -> Column:
    """Read ``yyyy-MM-dd`` naming a real day as a date; anything else gives NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def month_start(ts) -> Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def micros_between(start, end) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def whole_days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(86_400_000_000)).cast("bigint")
