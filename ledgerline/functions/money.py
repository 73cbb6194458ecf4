"""Exact, order-independent sums of money amounts.

Floating-point addition is not associative, so a distributed ``sum`` of
doubles can differ in its last bits between runs and partitionings - enough
to break exact ties between customers (and so ranks and top-k cut-offs).
Amounts are therefore summed in three parts, all of which are exact:

* ``_i``: the whole part ``floor(x)`` of ordinary amounts, which are those that
  are whole numbers of millionths and smaller than 10^9, as a 64-bit integer sum;
* ``_f``: their fraction in millionths, as a 64-bit integer sum;
* ``_r``: anything else (finer or larger amounts, NaN, infinities) as a double.

Integer sums are plain code-generated long additions, so this costs about as
much as a double sum.  The parts are partial aggregates themselves, so they
can be summed again at a coarser grain; :func:`total` turns them back into
one DOUBLE (NULL when every amount was NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts below this magnitude are summed exactly (to a millionth).
EXACT_LIMIT = 1e9
MICROS = 1_000_000
PARTS = ("i", "f", "r")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _split(amount: Column | str) -> tuple[Column, Column, Column]:
    x = _col(amount)
    micros = F.floor(x * MICROS + 0.5)
    ordinary = (F.abs(x) < EXACT_LIMIT) & (micros / MICROS == x)
    whole = F.floor(x)
    frac = F.floor((x - whole) * MICROS + 0.5)
    return (
        F.when(ordinary, whole.cast("bigint")),
        F.when(ordinary, frac),
        F.when(~ordinary, x),
    )


def sum_parts(amount: Column | str, name: str) -> list[Column]:
    """Aggregates ``<name>_i``, ``<name>_f`` and ``<name>_r`` of ``amount``."""
    return [F.sum(p).alias(f"{name}_{s}") for p, s in zip(_split(amount), PARTS)]


def _combine(i: Column, f: Column, r: Column) -> Column:
    exact = i.cast("double") + f.cast("double") / MICROS
    return (
        F.when(i.isNull() & r.isNull(), F.lit(None).cast("double"))
        .when(r.isNull(), exact)
        .when(i.isNull(), r)
        .otherwise(exact + r)
    )


def total(name: str) -> Column:
    """The DOUBLE total of already-summed parts (row expression)."""
    return _combine(*[F.col(f"{name}_{s}") for s in PARTS])


def total_of_parts(name: str) -> Column:
    """Aggregate expression: re-sum parts and return the DOUBLE total."""
    return _combine(*[F.sum(f"{name}_{s}") for s in PARTS])


def exact_sum(amount: Column | str) -> Column:
    """Aggregate expression: the exact DOUBLE sum of ``amount`` in one step."""
    return _combine(*[F.sum(p) for p in _split(amount)])
