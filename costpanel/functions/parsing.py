"""Column expressions that read filed text into typed values.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction. No grouping commas,
# currency signs, parentheses or exponents.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Month/day/year with one- or two-digit month and day and a four-digit year.
MDY_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MDY_FORMAT = "M/d/yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(text: str | Column) -> Column:
    """True when the text, without surrounding blanks, is a plain decimal number; NULL text is false."""
    t = F.trim(_col(text))
    return F.coalesce(t.rlike(PLAIN_NUMBER), F.lit(False))


def parse_number(text: str | Column) -> Column:
    """The text as a double if it is a plain decimal number (blanks around it allowed), else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def is_mdy_date(text: str | Column) -> Column:
    """True when the text is a real calendar date written month/day/year; NULL text is false."""
    return parse_mdy_date(text).isNotNull()


def parse_mdy_date(text: str | Column) -> Column:
    """Parse month/day/year text leniently: malformed text or impossible dates give NULL."""
    t = _col(text)
    return F.when(t.rlike(MDY_DATE), F.try_to_date(t, MDY_FORMAT))


def is_unreadable_date(text: str | Column) -> Column:
    """True when the text is neither missing, nor empty, nor a month/day/year date."""
    t = _col(text)
    return t.isNotNull() & (t != "") & parse_mdy_date(t).isNull()


def require_mdy_date(text: str | Column) -> Column:
    """Parse month/day/year text; missing or empty text gives NULL and any other text fails the job."""
    t = _col(text)
    fail = F.raise_error(F.concat(F.lit("unreadable date: "), t)).cast("date")
    return F.when(F.coalesce(is_unreadable_date(t), F.lit(False)), fail).otherwise(parse_mdy_date(t))
