"""Proposed follow-up dates for rows that have none.

Nothing is stored: the edit form proposes these dates and only a save
writes one.  ``as_of`` is the day the proposal is made.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE_FOLLOW_UP_MONTHS = 3


def as_of_literal(as_of: dt.date | str) -> Column:
    return F.lit(str(as_of)).cast("date")


def proposed_action_date(stored: Column, as_of: dt.date | str) -> Column:
    """The stored action date, else ``as_of``."""
    return F.coalesce(stored, as_of_literal(as_of))


def months_later_overflowing(day: Column, months: int) -> Column:
    """Same day number ``months`` later; a day past the month's end rolls over.

    30 Nov + 3 months is 2 Mar (not 28 Feb): the first of the target month
    plus the original day number minus one.
    """
    first = F.add_months(F.trunc(day, "MM"), months)
    return F.date_add(first, F.dayofmonth(day) - 1)


def quote_follow_up_date(stored: Column, as_of: dt.date | str, months: int = QUOTE_FOLLOW_UP_MONTHS) -> Column:
    return F.coalesce(stored, months_later_overflowing(as_of_literal(as_of), months))
