"""Composition of the feeds into the daily tables, from landed inputs or stored tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from rigledger.config import DEFAULT_PARAMS, MiningParams
from rigledger.operators import economics, fleet, network, prices
from rigledger.sources.candles import candle_rows
from rigledger.sources.landed import Landed
from rigledger.sources.market_chart import market_ticks
from rigledger.sources.network_chart import network_points


class DailyTables(NamedTuple):
    price_history: DataFrame
    network_history: DataFrame
    fleet_totals: DataFrame


def daily_price_chart(landed: Landed) -> DataFrame:
    # Copies of a pull carry identical values, so the latest-value aggregation
    # absorbs them without a separate de-duplication shuffle.
    return prices.daily_price_chart(market_ticks(landed.market_pulls, dedupe=False))


def daily_price_candles(landed: Landed, params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    return prices.daily_price_candles(candle_rows(landed.candle_pages), params.dates)


def price_history(landed: Landed, params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    return prices.price_with_fallback(daily_price_chart(landed),
                                      daily_price_candles(landed, params))


def network_history(landed: Landed, params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    return network.network_history(network_points(landed.network_pulls, dedupe=False),
                                   params.dates)


def daily_tables(landed: Landed, params: MiningParams = DEFAULT_PARAMS) -> DailyTables:
    return DailyTables(price_history(landed, params), network_history(landed, params),
                       fleet.fleet_totals(fleet.current_capacity(landed.miner_reports)))


def master_facts(landed: Landed, params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    t = daily_tables(landed, params)
    return economics.build_master(t.price_history, t.network_history, t.fleet_totals, params)
