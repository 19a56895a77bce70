"""Parameters of the mining economics model."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class DateRange:
    """Inclusive range of UTC dates kept from the feeds."""

    start: dt.date = dt.date(2022, 1, 1)
    end: dt.date = dt.date(2028, 12, 31)


@dataclass(frozen=True)
class MiningParams:
    """Fee rates, reward schedule and analysis constants.

    ``reward_schedule`` lists (first date not covered, reward) pairs in date
    order; the last pair's date is ``None`` and covers everything after.
    The defaults are the published Bitcoin schedule: 6.25 BTC before the
    2024-04-20 halving, 3.125 until 2028-03-01, then 1.5625.
    """

    pool_fee_rate: float = 0.02
    other_opex_rate: float = 0.05
    reward_schedule: tuple = (
        (dt.date(2024, 4, 20), 6.25),
        (dt.date(2028, 3, 1), 3.125),
        (None, 1.5625),
    )
    halving_date: dt.date = dt.date(2024, 4, 20)
    band_width: int = 5000
    dates: DateRange = field(default_factory=DateRange)


DEFAULT_PARAMS = MiningParams()
