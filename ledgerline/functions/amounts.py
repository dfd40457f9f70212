"""Money cells: parse text into ``decimal(10,2)``, render for display.

Parsing deletes every character except digits, ``.`` and ``-``.  What is left
must be a number: an optional ``-``, then digits with at most one ``.``, with
at least one digit.  In ``strict`` mode the whole remainder must be a number;
in ``prefix`` mode the longest number at its start is taken.  Values round
half away from zero to two places; absolute values of 10^8 or more and
failures give NULL.  ``(45.00)`` therefore reads as a positive 45.00.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"
NOT_NUMERIC = r"[^0-9.\-]"
WHOLE_NUMBER = r"^-?(\d+\.?\d*|\.\d+)$"
LEADING_NUMBER = r"^-?(\d+(\.\d*)?|\.\d+)"


def parse_amount(col: Column | str, mode: str = "strict") -> Column:
    """Money text to ``decimal(10,2)``; ``mode`` is ``strict`` or ``prefix``."""
    c = F.col(col) if isinstance(col, str) else col
    kept = F.regexp_replace(c, NOT_NUMERIC, "")
    if mode == "strict":
        number = F.when(kept.rlike(WHOLE_NUMBER), kept)
    elif mode == "prefix":
        number = F.nullif(F.regexp_extract(kept, LEADING_NUMBER, 0), F.lit(""))
    else:
        raise ValueError(f"unknown amount mode {mode!r}")
    # The cast rounds half away from zero and yields NULL on overflow.
    return number.try_cast(MONEY_TYPE)


def format_amount(col: Column | str) -> Column:
    """``$`` and two decimals, no grouping; ``$0.00`` when NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("$"), F.coalesce(c.cast(MONEY_TYPE).cast("string"), F.lit("0.00")))
