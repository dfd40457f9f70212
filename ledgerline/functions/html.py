"""Visible text of HTML fragments, computed with native string functions.

Quote exports wrap names and quote numbers in markup such as
``<a href="/q?a>b">77</a>`` or ``<b>Elm &amp; Ash</b>&nbsp;``.  A tag starts
with ``<`` followed by a letter, ``/`` or ``!`` and ends at the next ``>``
outside a quoted attribute value; tags are removed.  A ``<`` that starts no
tag stays.  Entities are then decoded exactly once.  White space is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = r"""<[A-Za-z/!](?:[^>"']|"[^"]*"|'[^']*')*+>"""

# Named entities that are decoded, with their characters.
NAMED_ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "nbsp": "\u00a0",
}

_ENTITY = r"^&(#0*[0-9]{1,7}|#[xX]0*[0-9a-fA-F]{1,6}|[a-z]+);"
_LARGEST_CODE_POINT = 0x10FFFF


def _code_point_char(cp: Column) -> Column:
    """The character of a Unicode code point, via its UTF-32 bytes."""
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")


def _decode_leading_entity(piece: Column) -> Column:
    body = F.regexp_extract(piece, _ENTITY, 1)
    rest = F.substring(piece, F.length(body) + 3, 1 << 30)
    decimal = F.when(body.rlike("^#[0-9]+$"), F.right(body, F.least(F.length(body) - 1, F.lit(7))).cast("int"))
    hexa = F.when(
        body.rlike("^#[xX][0-9a-fA-F]+$"),
        F.conv(F.right(body, F.least(F.length(body) - 2, F.lit(6))), 16, 10).cast("int"),
    )
    cp = F.coalesce(decimal, hexa)
    valid_cp = (cp > 0) & (cp <= _LARGEST_CODE_POINT) & ~cp.between(0xD800, 0xDFFF)
    named = None
    for name, char in NAMED_ENTITIES.items():
        named = (F.when if named is None else named.when)(body == name, F.lit(char))
    decoded = F.when(cp.isNotNull() & valid_cp, _code_point_char(cp)).otherwise(named)
    return F.when(decoded.isNotNull(), F.concat(decoded, rest)).otherwise(piece)


def decode_entities(col: Column) -> Column:
    """Decode each entity once; unknown entities stay as written.

    The text is split in front of every ``&`` so that each piece holds at
    most one candidate entity at its start, which is decoded on its own.
    The output of one decoding is never decoded again.
    """
    pieces = F.split(col, "(?=&)", -1)
    return F.array_join(F.transform(pieces, _decode_leading_entity), "")


def strip_html(col: Column | str) -> Column:
    """Text content of an HTML fragment; NULL gives ``''``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(decode_entities(F.regexp_replace(c, TAG, "")), F.lit(""))
