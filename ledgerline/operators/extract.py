"""Extracts that leave out who the customers are."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 64


def token(secret: str, kind: str, value: Column) -> Column:
    """Keyed digest (HMAC-SHA-256) of ``value``, as hexadecimal text; NULL stays NULL.

    Without the secret it can neither be undone nor tested against guesses.  The same value
    has another token for another ``kind``.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{kind}:"), value.cast("string")).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def analyst_extract(silver: DataFrame, secret: str) -> DataFrame:
    """Silver transactions with tokens for customers, persons and accounts, and no names.

    Spaces and hyphens in a national id make no difference to its token.
    """
    person = F.translate("national_id", " -", "")
    return silver.select(
        "transaction_id",
        token(secret, "customer", F.col("customer_id")).alias("customer_token"),
        token(secret, "person", person).alias("person_token"),
        token(secret, "account", F.col("account_id")).alias("account_token"),
        "account_type",
        "transaction_date",
        "transaction_type",
        "amount",
        "city",
    )
