"""Scalar column expressions: bands, text keys and CSV field parsing."""

from ledgerline.functions.bands import (
    activity_band,
    balance_category,
    ticket_band,
    value_segment,
)
from ledgerline.functions.text import (
    city_key,
    full_name,
    month_key,
    national_id_is_valid,
    normalized_action,
    repaired_national_id,
    type_key,
)

__all__ = [
    "activity_band",
    "balance_category",
    "ticket_band",
    "value_segment",
    "city_key",
    "full_name",
    "month_key",
    "national_id_is_valid",
    "normalized_action",
    "repaired_national_id",
    "type_key",
]
