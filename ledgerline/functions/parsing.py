"""Parsing delivered CSV text lines into typed fields, JVM-side.

A delivered file is comma separated; a field holding a comma is wrapped in
double quotes, and a double quote inside such a field is doubled.  Splitting,
unquoting and type checks are regular expressions and higher-order functions
evaluated by Spark, so no line crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: text outside quotes without commas, and quoted runs, which may hold
# commas; a quote left open runs to the end of the line.  The line is matched
# with a comma put in front of it, so every field is preceded by exactly one
# comma and no match is ever empty.  Nothing is tried twice, however long a field is.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'

# Strict text forms accepted for typed fields (``\z`` is the absolute end, so a
# stray line terminator never passes).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

BYTE_ORDER_MARK = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return (CRLF files)."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(line: Column | str) -> Column:
    """Raw fields of a line (quotes still on), split on commas outside quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """A field wrapped in quotes loses them and ``""`` becomes ``"``."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def parse_fields(line: Column | str) -> Column:
    """Unquoted fields of a line; empty fields become NULL."""
    return F.transform(
        split_fields(line), lambda f: F.when(unquote(f) != "", unquote(f))
    )


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a let-binding).

    ``body(v)`` may use ``v`` many times; because ``v`` is a lambda variable
    of a higher-order function, Spark's optimizer cannot inline the
    expression behind it into each use (as it does with aliased columns
    when collapsing projections or pushing filters).
    """
    return F.get(F.transform(F.array(value), body), 0)


def has_open_quote(line: Column | str) -> Column:
    """True when the line leaves a double quote open (odd number of quotes)."""
    c = _col(line)
    quotes = F.length(c) - F.length(F.regexp_replace(c, '"', ""))
    return (quotes % 2) == 1


def to_long_strict(text: Column) -> Column:
    """Optional sign and digits within the 64-bit range, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def to_date_strict(text: Column) -> Column:
    """A real calendar date written ``yyyy-MM-dd``, else NULL."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def to_double_strict(text: Column) -> Column:
    """Optional sign, digits, optionally a point and digits, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_bad_long(text: Column) -> Column:
    return text.isNotNull() & to_long_strict(text).isNull()


def is_bad_date(text: Column) -> Column:
    return text.isNotNull() & to_date_strict(text).isNull()


def is_bad_double(text: Column) -> Column:
    return text.isNotNull() & to_double_strict(text).isNull()


PARSERS = {"bigint": to_long_strict, "date": to_date_strict, "double": to_double_strict}
BAD_CHECKS = {"bigint": is_bad_long, "date": is_bad_date, "double": is_bad_double}
