"""Column expressions for the vendor's comma-separated daily price lines.

A data line has nine fields::

    timestamp,open,high,low,close,adjusted_close,volume,dividend_amount,split_coefficient

Fields are counted the way a Java-style string split counts them: split
on commas, drop trailing empty fields, so ``a,b,,`` has 2 fields and an empty
line 1.  Quotes carry no meaning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names of a vendor data line, in file order (the vendor's header).
VENDOR_FIELDS = (
    "timestamp", "open", "high", "low", "close", "adjusted_close",
    "volume", "dividend_amount", "split_coefficient",
)
N_VENDOR_FIELDS = len(VENDOR_FIELDS)

# Reasons a landed line is not ingested, in the order they are checked.
REJECT_REASONS = ("blank", "field_count", "header", "bad_date", "bad_number", "out_of_range")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line="line") -> Column:
    """The line without a trailing carriage return (files with CRLF ends)."""
    text = _col(line)
    return F.when(text.endswith("\r"), F.regexp_replace(text, "\r$", "")).otherwise(text)


def fields(line="line") -> Column:
    """The comma fields of a line with trailing empty fields dropped."""
    return F.split(F.rtrim(_col(line), F.lit(",")), ",", -1)


def field_count(line="line") -> Column:
    return F.size(fields(line))


def field(arr: Column, index: int) -> Column:
    """0-based field of a ``fields`` array; null past its end."""
    return F.get(arr, index)


def is_blank(line="line") -> Column:
    return _col(line).rlike(r"^\s*$")


def strip_ws(c) -> Column:
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_date(text) -> Column:
    """A strict ``yyyy-MM-dd`` date: zero-padded, no day overflow, else null."""
    t = _col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}\z"), t.try_cast("date"))


# Digits with an optional sign, decimal point and exponent.  Type suffixes
# (12.5d), hexadecimal digits, NaN and Infinity are no prices.  A cast ignores
# the white space around a number by itself.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_number(text, data_type: str) -> Column:
    """The decimal number in ``text``, white space around it allowed, else null."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast(data_type))


def parse_double(text) -> Column:
    return parse_number(text, "double")


def parse_doubles(arr: Column, *indexes: int) -> Column:
    """The numbers in these fields of a ``fields`` array, as an array.

    One expression for them all: written out for every field, the code that
    Spark generates grows too long for the JVM to compile it.
    """
    return F.transform(F.array(*[field(arr, i) for i in indexes]), parse_double)


def parse_float(text) -> Column:
    """Like ``parse_double`` but as a 32-bit float, as the ingest stores it."""
    return parse_number(text, "float")


def parse_long(text) -> Column:
    return parse_number(text, "bigint")


def symbol_from_file(file_name="file_name") -> Column:
    """``<SYMBOL>.csv`` -> upper-cased symbol."""
    return F.upper(F.regexp_replace(_col(file_name), r"\.csv$", ""))


def normalize_symbol(c) -> Column:
    """Symbols compare case-insensitively after trimming white space."""
    return F.upper(strip_ws(c))
