"""Column expressions that clean and render values, all JVM-side."""

from ledgerline.functions.amounts import format_amount, parse_amount
from ledgerline.functions.dates import format_us_date, parse_date_text
from ledgerline.functions.html import strip_html
from ledgerline.functions.text import is_blank, key_text, trim_outer

__all__ = [
    "format_amount", "parse_amount", "format_us_date", "parse_date_text",
    "strip_html", "is_blank", "key_text", "trim_outer",
]
