"""Expressions that split one CSV line into fields and read typed values from field text.

They let Spark parse CSV exports line by line inside whole-stage code, so files with different
header orders can be bound by name in one distributed job instead of one read per layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: digits with an optional fraction, or a bare fraction; optional sign.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A whole number, possibly written with a zero fraction such as 5.0.
_WHOLE_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A comma and the field after it: pairs of quotes with what they enclose, an open quote up to the line's end, or
# anything but commas. The quantifiers never give back what they took, so a line is read once.
_FIELD = r''',((?=")(?:[^",]++|"[^"]*+")*+(?:"[^"]*+)?+|[^,]*+)'''


def clean_line(line: Column, first_line: Column) -> Column:
    """Drop trailing carriage returns, and a byte-order mark at the start of a file's first line."""
    no_cr = F.regexp_replace(line, "\r+$", "")
    return F.when(first_line, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def split_fields(line: Column) -> Column:
    """Split a CSV line into its fields, keeping empty ones; quoted fields are unquoted.

    A field that starts with a double quote goes on, over commas, until its quotes are even in number
    or the line ends; it loses the outer quotes, and a doubled quote inside stands for one. A quote
    inside any other field is plain text. Lines without a quote, nearly all of them, take a plain
    split; the others are matched field by field in one pass, whatever their length.
    """
    # With a comma before the first field too, every field is one match that is never empty.
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(F.transform(fields, _unquoted))


def _unquoted(text: Column) -> Column:
    """A quoted field's text without its outer quotes (the closing one may be missing)."""
    closed = text.endswith('"') & (F.length(text) > 1)
    inner = F.substring(text, F.lit(2), F.length(text) - F.when(closed, 2).otherwise(1))
    return F.when(text.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(text)


def field(fields: Column, position: Column) -> Column:
    """Field at a 1-based ``position``; NULL when the position is 0 (column absent) or past the end."""
    return F.when(position > 0, F.try_element_at(fields, position))


def text_or_null(value: Column) -> Column:
    """Field text unchanged; the empty field is NULL."""
    return F.when(value != "", value)


def whole_number(value: Column) -> Column:
    """Trimmed text read as a BIGINT; ``5.0`` counts as 5. Anything else, or an overflow, is NULL."""
    t = F.trim(value)
    return F.when(
        t.rlike(_WHOLE_TEXT), F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("bigint")
    )


def cents(value: Column) -> Column:
    """Trimmed decimal text rounded half away from zero to cents as DECIMAL(18, 2), else NULL."""
    t = F.trim(value)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("decimal(18,2)"))


def iso_date(value: Column) -> Column:
    """A valid ``yyyy-mm-dd`` calendar date, else NULL."""
    return F.when(value.rlike(_DATE_TEXT), value.try_cast("date"))


def is_blank_text(value: Column) -> Column:
    """True for a NULL or empty field (after trimming spaces, as numbers are read)."""
    return F.coalesce(F.trim(value) == "", F.lit(True))
