"""Mining-fleet economics on Spark.

The package turns landed market, candle and network feeds and miner inventory
reports into a daily fact table per fleet (coins mined, revenue, costs, profit,
break-even price) and derives the analyses, dashboard measures and what-if
scenarios that read it.  Every operator is a DataFrame-to-DataFrame function
built from Spark's own expressions, keyed by ``fleet_id`` so one plan serves one
fleet or a hundred thousand.
"""

from rigledger.config import DEFAULT_PARAMS, DateRange, MiningParams

__all__ = ["DEFAULT_PARAMS", "DateRange", "MiningParams"]
