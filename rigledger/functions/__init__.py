"""Column expressions shared by the operators."""

from rigledger.functions.calendar import calendar_columns, epoch_to_date
from rigledger.functions.labels import miner_id, normalize_model, price_band, price_band_label
from rigledger.functions.numeric import (
    divide_or_null,
    divide_or_zero,
    packed_order,
    round_half_away,
    round_half_even,
    strict_double,
)

__all__ = [
    "calendar_columns",
    "divide_or_null",
    "divide_or_zero",
    "epoch_to_date",
    "miner_id",
    "normalize_model",
    "packed_order",
    "price_band",
    "price_band_label",
    "round_half_away",
    "round_half_even",
    "strict_double",
]
