"""Small text predicates and key renderings shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a serial number.
SERIAL_PADDING = " \t\r\n\u00a0"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col: Column | str) -> Column:
    """NULL, empty, or only Unicode white space (U+00A0 included)."""
    c = _c(col)
    return c.isNull() | ~c.rlike(r"(?U)\S")


def trim_outer(col: Column | str, chars: str = SERIAL_PADDING) -> Column:
    """Remove the given characters from both ends, nothing inside."""
    cls = "".join("\\u%04x" % ord(ch) for ch in chars)
    return F.regexp_replace(_c(col), f"^[{cls}]+|[{cls}]+$", "")


def key_text(*cols: Column | str, sep: str = "|") -> Column:
    """Key parts joined by ``sep``, each NULL part written as ``''``."""
    return F.concat_ws(sep, *[F.coalesce(_c(c), F.lit("")) for c in cols])


def collated(col: Column | str, collation: str | None) -> Column:
    """A comparison key: the column itself, or what a case and accent blind collation compares.

    Such a collation also equates digits and spaces of different widths and skips
    control characters.  The text left without letters and marks is therefore added
    to the key, spelled out, so only letters may differ in case or accents.
    """
    c = _c(col)
    if not collation:
        return c
    other = F.regexp_replace(c, r"[\p{L}\p{M}]", "")
    return F.collate(F.concat(c, F.lit("|"), F.hex(other)), collation)
