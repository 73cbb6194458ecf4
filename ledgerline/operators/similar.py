"""Likely duplicate customers: same day of birth, names a typing error or two apart.

Comparing all customers born on one day with each other would grow with the square of their number.
Instead each name is listed under a few of its pieces, and only names that share one are compared
letter by letter.

Take two names at most two edits apart, and cut the longer one into a start and an end of ``size``
letters and a longer middle.  If no edit touches the start, both names start alike; if none touches
the end, they end alike.  Otherwise there is one edit in each, so the middle is whole in both
names, moved by one place at most.  A name is therefore listed under its start, its end, and two
pieces of its middle that begin one place apart.

The table of pieces is far larger than Spark estimates from the customers.  It is therefore always
shuffled, once for both sides of the join: a broadcast would gather it in the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import full_name, strip_spaces

#: Stands for a birth date that nobody knows.
UNKNOWN_BIRTH_DATE = dt.date(1900, 1, 1)
#: The pieces of a name are chosen for two edits.
MAX_EDITS = 2

# The longer name of a pair has up to two letters more than this one, and its length gives the size of the pieces.
# Pieces of the start and the end are marked as such.
_PIECES = """array_distinct(flatten(transform(
    array_distinct(transform(sequence(length(name), length(name) + 2), longer -> int((longer - 1) div 3))),
    size -> array(
        concat('^', left(name, size)),
        concat(right(name, size), '$'),
        substring(name, size + 1, size),
        substring(name, size + 2, size)))))"""


def similar_customers(holders: DataFrame) -> DataFrame:
    """Pairs of customer ids whose records have one birth date and names at most two edits apart.

    ``edits`` is the least number between any two of their records.  Case and surrounding spaces
    don't count, accents do.  Records without an id, a name or a known birth date are left out.
    """
    name = full_name(F.lower(strip_spaces("first_name")), F.lower(strip_spaces("last_name")))
    records = (
        holders.select("holder_id", "birth_date", name.alias("name"))
        .where(F.col("holder_id").isNotNull() & F.col("name").isNotNull() & (F.col("birth_date") != F.lit(UNKNOWN_BIRTH_DATE)))
        .distinct()
    )
    pieces = records.select("*", F.posexplode(F.expr(_PIECES)).alias("number", "piece"))
    # Equal names have all pieces in common, and are paired under the first.
    first = (F.col("a.number") == 0) & (F.col("b.number") == 0)
    paired = (F.col("a.holder_id") < F.col("b.holder_id")) & (first | (F.col("a.name") != F.col("b.name")))
    return (
        pieces.alias("a")
        .join(pieces.alias("b").hint("merge"), ["birth_date", "piece"])
        .where(paired)
        .select(
            F.col("a.holder_id").alias("holder_a"),
            F.col("b.holder_id").alias("holder_b"),
            F.levenshtein("a.name", "b.name", MAX_EDITS).alias("edits"),
        )
        .where(F.col("edits") >= 0)
        .groupBy("holder_a", "holder_b")
        .agg(F.min("edits").alias("edits"))
    )
