"""Text keys and cleanup expressions (all JVM-side column expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction type codes the bank books, compared trimmed and case-insensitively.
KNOWN_TRANSACTION_TYPES = ("Deposito", "Retiro", "Transferencia")

# A national id is exactly eight ASCII digits.
NATIONAL_ID_PATTERN = r"^[0-9]{8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first_name), F.lit(" "), _col(last_name))


def strip_spaces(c: Column | str) -> Column:
    """Remove surrounding white space (any Unicode white space, not just blanks)."""
    return F.regexp_replace(_col(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def city_key(city: Column | str) -> Column:
    """City folded for grouping: surrounding white space removed, lower case."""
    return F.lower(strip_spaces(city))


def type_key(transaction_type: Column | str) -> Column:
    """Transaction type folded for grouping: trimmed and upper case."""
    return F.upper(strip_spaces(transaction_type))


def account_type_key(account_type: Column | str) -> Column:
    return F.upper(strip_spaces(account_type))


def normalized_action(action: Column | str) -> Column:
    """Permission statement verb, trimmed and upper case (``GRANT``/``REVOKE``)."""
    return F.upper(strip_spaces(action))


def is_known_type(transaction_type: Column | str) -> Column:
    return type_key(transaction_type).isin([t.upper() for t in KNOWN_TRANSACTION_TYPES])


def national_id_is_valid(national_id: Column | str) -> Column:
    """True when the id is exactly eight digits; NULL ids are not valid."""
    c = _col(national_id)
    return F.coalesce(c.rlike(NATIONAL_ID_PATTERN), F.lit(False))


def repaired_national_id(national_id: Column | str) -> Column:
    """The id without spaces and hyphens when that leaves eight digits, else NULL."""
    stripped = F.regexp_replace(_col(national_id), "[ -]", "")
    return F.when(stripped.rlike(NATIONAL_ID_PATTERN), stripped)


def month_key(d: Column | str) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_col(d), "yyyy-MM")
