"""Casts and text rules that turn raw feed text into typed values.

All of them return NULL for text they cannot read; none raises, whatever
the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caskflow.schema import MEASURE_TYPE

# An integer, optionally followed by a dot and a fraction that is dropped.
INT_PART_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?\z"
# A plain decimal numeral: sign, digits, optional dot and digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?\z"
# White space stripped from either end of a measure: space, tab, line feed,
# vertical tab, form feed, carriage return.
END_SPACE_CHARS = " \t\n\x0b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_part(c) -> Column:
    """Integer part of a year or month text, after trimming end spaces.

    ``2019.0`` and `` 2019`` give 2019; tab-padded or lettered text and
    values outside INT give NULL.  No range check.
    """
    digits = F.regexp_extract(F.trim(_col(c)), INT_PART_PATTERN, 1)
    return digits.try_cast("int")


def measure_value(c, measure_type: str = MEASURE_TYPE) -> Column:
    """A measure text read as a number, rounded half up to the type's scale.

    End white space is removed first; words, thousand separators and
    values too large for the type give NULL.
    """
    text = F.btrim(_col(c), F.lit(END_SPACE_CHARS))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(measure_type))


def lower_trim_spaces(c) -> Column:
    """Lower-case by Unicode rules, then strip U+0020 at both ends only."""
    return F.trim(F.lower(_col(c)))


def month_text(month) -> Column:
    """Month as text, zero-padded to at least two digits; NULL stays NULL."""
    m = _col(month)
    return F.when(m.isNotNull(), F.format_string("%02d", m))


def period_text(year, month) -> Column:
    """``yyyy-MM-01`` text of a year and month, or NULL if either is NULL."""
    y, m = _col(year), _col(month)
    return F.when(
        y.isNotNull() & m.isNotNull(),
        F.concat_ws("-", y.cast("string"), month_text(m), F.lit("01")),
    )


def first_of_month(year, month) -> Column:
    """First day of the month when it is a real date, else NULL."""
    y, m = _col(year), _col(month)
    valid = m.between(1, 12) & y.between(1, 9999)
    return F.when(valid, F.make_date(y, m, F.lit(1)))


def month_index(year="year", month="month") -> Column:
    """Months since year 0: ``year*12 + month - 1``, as BIGINT."""
    return _col(year).cast("bigint") * 12 + _col(month).cast("bigint") - 1
