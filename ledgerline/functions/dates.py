"""Date cells: one fixed grammar for reading, one format for display.

Exports and edits carry dates as text in several spellings.  Every reader in
the library goes through ``parse_date_text`` so that the same cell always
gives the same date:

* ``M/D/YYYY`` or ``M-D-YYYY`` (one separator used twice),
* ``M/D/YY`` or ``M-D-YY``, where 00-69 is 2000-2069 and 70-99 is 1970-1999,
* ``YYYY-MM-DD``, optionally followed by ``T``, a time and an offset; the
  date is taken as written.

Month and day take one or two digits.  Outer white space is ignored.
Impossible dates, spreadsheet serial numbers, words and blanks give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATE = r"^\d{1,2}([/-])\d{1,2}\1(\d{4}|\d{2})$"
ISO_DATE = (
    r"^\d{4}-\d{1,2}-\d{1,2}"
    r"(T\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
)
# White space dropped from both ends of a cell before reading it.
OUTER_SPACE = " \t\n\r\f\u000b\u00a0"
# Two-digit years below this value belong to the 2000s, the rest to the 1900s.
TWO_DIGIT_YEAR_PIVOT = 70


def parse_date_text(col: Column | str) -> Column:
    """Text to ``date`` under the grammar above; NULL when it does not apply.

    Two pattern checks pick the spelling, ``split`` takes the numbers apart
    and ``make_date`` builds the date once the day is known to exist in its
    month, so no formatter runs per row.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = F.btrim(c, F.lit(OUTER_SPACE))
    us = s.rlike(US_DATE)
    iso = s.rlike(ISO_DATE)
    parts = F.when(us, F.split(s, "[/-]")).when(iso, F.split(F.substring_index(s, "T", 1), "-"))
    y_text = F.when(us, parts[2]).otherwise(parts[0])
    m = F.when(us, parts[0]).otherwise(parts[1]).cast("int")
    d = F.when(us, parts[1]).otherwise(parts[2]).cast("int")
    y = y_text.cast("int")
    year = F.when(F.length(y_text) == 2, F.when(y < TWO_DIGIT_YEAR_PIVOT, y + 2000).otherwise(y + 1900)).otherwise(y)
    month_ok = m.between(1, 12) & (d >= 1)
    last_day = F.dayofmonth(F.last_day(F.make_date(year, m, F.lit(1))))
    return F.when(month_ok, F.when(d <= last_day, F.make_date(year, m, d)))


def format_us_date(col: Column | str) -> Column:
    """A date as ``M/D/YYYY`` without padding, ``''`` when NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.date_format(c, "M/d/yyyy"), F.lit(""))
