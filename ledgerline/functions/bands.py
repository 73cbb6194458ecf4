"""Banding of customer measures into the dashboard's labelled segments.

All bands are plain ``CASE WHEN`` column expressions, so they stay inside
whole-stage code generation.  Lower bounds are inclusive; a NULL measure falls
through to the last (lowest) label, except the balance category where NULL
stays NULL.  Thresholds and labels are arguments, with the dashboard's values
as defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value segment of a customer's total amount: at least 1000, at least 500, else.
VALUE_SEGMENT_LABELS = ("Alto valor", "Valor medio", "Valor base")
VALUE_SEGMENT_BOUNDS = (1000.0, 500.0)

# Activity band of a customer's transaction count: at least 3, exactly 2, else.
ACTIVITY_BAND_LABELS = ("Alta", "Media", "Baja")

# Ticket band of a customer's average amount: at least 500, at least 250, else.
TICKET_BAND_LABELS = ("Ticket alto", "Ticket medio", "Ticket bajo")
TICKET_BAND_BOUNDS = (500.0, 250.0)

# Balance category of an account: under 500, under 2000, otherwise.
BALANCE_CATEGORY_LABELS = ("Bajo", "Medio", "Alto")
BALANCE_CATEGORY_BOUNDS = (500.0, 2000.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_segment(
    total_amount: Column | str,
    bounds: tuple[float, float] = VALUE_SEGMENT_BOUNDS,
    labels: tuple[str, str, str] = VALUE_SEGMENT_LABELS,
) -> Column:
    x = _col(total_amount)
    return (
        F.when(x >= bounds[0], labels[0])
        .when(x >= bounds[1], labels[1])
        .otherwise(labels[2])
    )


def activity_band(
    transaction_count: Column | str,
    labels: tuple[str, str, str] = ACTIVITY_BAND_LABELS,
) -> Column:
    x = _col(transaction_count)
    return F.when(x >= 3, labels[0]).when(x == 2, labels[1]).otherwise(labels[2])


def ticket_band(
    avg_amount: Column | str,
    bounds: tuple[float, float] = TICKET_BAND_BOUNDS,
    labels: tuple[str, str, str] = TICKET_BAND_LABELS,
) -> Column:
    x = _col(avg_amount)
    return (
        F.when(x >= bounds[0], labels[0])
        .when(x >= bounds[1], labels[1])
        .otherwise(labels[2])
    )


def balance_category(
    balance: Column | str,
    bounds: tuple[float, float] = BALANCE_CATEGORY_BOUNDS,
    labels: tuple[str, str, str] = BALANCE_CATEGORY_LABELS,
) -> Column:
    """Under the first bound, under the second, otherwise; NULL stays NULL.

    Spark orders NaN above every number, so a NaN balance lands in the top
    category.
    """
    x = _col(balance)
    return (
        F.when(x < bounds[0], labels[0])
        .when(x < bounds[1], labels[1])
        .when(x.isNotNull(), labels[2])
    )
