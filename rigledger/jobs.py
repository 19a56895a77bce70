"""Runnable jobs: each takes a SparkSession and the folder holding the landed tables.

Every job reads the whole landed tables (``<root>/<table>.parquet``), builds
the daily fact table or whatever part of it it needs, and returns a DataFrame.
Jobs named after a stored table write it when called and return the stored rows; the others are lazy.
Written tables lie in the cluster's shared checkpoint folder (see :mod:`rigledger.plans.workspace`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigledger.config import DEFAULT_PARAMS
from rigledger.operators import (
    analytics,
    capital,
    economics,
    fleet,
    forecast,
    history,
    measures,
    quality,
    scenarios,
)
from rigledger.plans import build
from rigledger.plans.workspace import published, run_dir
from rigledger.sources.candles import candle_rows as _candle_rows
from rigledger.sources.landed import Landed, read_all, read_landed
from rigledger.sources.market_chart import market_ticks as _market_ticks
from rigledger.sources.network_chart import network_points as _network_points


def _master(spark: SparkSession, root: str) -> DataFrame:
    return build.master_facts(read_all(spark, root))


# Feeds flattened -----------------------------------------------------------

def market_ticks(spark: SparkSession, root: str) -> DataFrame:
    pulls = read_all(spark, root).market_pulls
    published(spark, "quarantined_market_pulls", quality.quarantined_market_pulls(pulls))
    return _market_ticks(pulls)


def candle_rows(spark: SparkSession, root: str) -> DataFrame:
    return _candle_rows(read_all(spark, root).candle_pages)


def network_points(spark: SparkSession, root: str) -> DataFrame:
    pulls = read_all(spark, root).network_pulls
    published(spark, "quarantined_network_pulls", quality.quarantined_network_pulls(pulls))
    return _network_points(pulls)


# Daily tables ---------------------------------------------------------------

def daily_price_chart(spark: SparkSession, root: str) -> DataFrame:
    return build.daily_price_chart(read_all(spark, root))


def daily_price_candles(spark: SparkSession, root: str) -> DataFrame:
    return build.daily_price_candles(read_all(spark, root))


def price_history(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, "price_history", build.price_history(read_all(spark, root)))


def network_history(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, "network_history", build.network_history(read_all(spark, root)))


def miner_fleet(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, "miner_fleet", fleet.miner_fleet(read_all(spark, root).miner_reports))


def fleet_totals(spark: SparkSession, root: str) -> DataFrame:
    return fleet.fleet_totals(fleet.current_capacity(read_all(spark, root).miner_reports))


def fleet_by_model(spark: SparkSession, root: str) -> DataFrame:
    return fleet.fleet_by_model(fleet.miner_fleet(read_all(spark, root).miner_reports))


def inventory_validation(spark: SparkSession, root: str) -> DataFrame:
    return fleet.inventory_validation(read_all(spark, root).miner_reports)


def master_facts(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, "master_facts", _master(spark, root))


def fact_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = build.daily_tables(read_all(spark, root))
    from rigledger.operators.economics import build_master
    master = build_master(t.price_history, t.network_history, t.fleet_totals)
    return quality.fact_coverage(t.price_history, t.network_history, t.fleet_totals, master)


def pull_validation(spark: SparkSession, root: str) -> DataFrame:
    landed = read_all(spark, root)
    quarantined_pulls(spark, root)
    return quality.pull_validation(landed.market_pulls, landed.candle_pages,
                                   landed.network_pulls, build.daily_price_chart(landed))


def quarantined_pulls(spark: SparkSession, root: str) -> DataFrame:
    """Which pulls failed or can't be read?  The stored table also keeps their payloads."""
    landed = read_all(spark, root)
    found = quality.quarantined_pulls(landed.market_pulls, landed.candle_pages, landed.network_pulls)
    return published(spark, "quarantined_pulls", found).drop("payload")


def backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Which days must be pulled again, and which facts would that restore?"""
    t = build.daily_tables(read_all(spark, root))
    return history.backfill_plan(t.price_history, t.network_history, t.fleet_totals)


def month_restatement(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """What did late and corrected data change in the months reported at `as_of` (UTC)?"""
    landed, moment = read_all(spark, root), F.lit(f"{as_of:%Y-%m-%d %H:%M:%S}+00:00").cast("timestamp")
    times = {"miner_reports": "reported_at"}
    then = Landed(*(getattr(landed, name).filter(F.col(times.get(name, "landed_at")) < moment) for name in Landed._fields))
    return history.month_restatement(build.master_facts(then), build.master_facts(landed), as_of)


# Analyses -------------------------------------------------------------------

def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """The records are also written as JSON, one object per line, fields without a value included."""
    records = published(spark, "kpi_summary", analytics.kpi_summary(_master(spark, root)))
    records.write.option("ignoreNullFields", False).json(run_dir(spark, "kpi-records"))
    return records


def extreme_days(spark: SparkSession, root: str) -> DataFrame:
    return analytics.extreme_days(_master(spark, root))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, "monthly_summary", analytics.monthly_summary(_master(spark, root)))


def profitability_bands(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, "profitability_bands", analytics.profitability_bands(_master(spark, root)))


def top_price_bands(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_price_bands(analytics.profitability_bands(_master(spark, root)))


def cost_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, "cost_breakdown", analytics.cost_breakdown(_master(spark, root)))


def cost_breakdown_long(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, "cost_breakdown_long", analytics.cost_breakdown_long(analytics.cost_breakdown(_master(spark, root))))


def difficulty_impact(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, "difficulty_impact", analytics.difficulty_impact(_master(spark, root)))


def halving_comparison(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, "halving_comparison", analytics.halving_comparison(_master(spark, root)))


def halving_revenue_change(spark: SparkSession, root: str) -> DataFrame:
    return analytics.halving_revenue_change(analytics.halving_comparison(_master(spark, root)))


def band_by_halving(spark: SparkSession, root: str) -> DataFrame:
    return analytics.band_by_halving(_master(spark, root))


def reward_era_comparison(spark: SparkSession, root: str) -> DataFrame:
    return analytics.reward_era_comparison(_master(spark, root))


def latest_days(spark: SparkSession, root: str) -> DataFrame:
    return analytics.latest_days(_master(spark, root))


def fleet_profit_top(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fleet_profit_top(analytics.kpi_summary(_master(spark, root)))


def price_vs_breakeven_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_vs_breakeven_daily(_master(spark, root))


def price_profit_correlation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_profit_correlation(_master(spark, root))


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.revenue_forecast(_master(spark, root))


# Measures -------------------------------------------------------------------

def overview_cards(spark: SparkSession, root: str) -> DataFrame:
    return measures.overview_cards(_master(spark, root))


def overview_cards_by_year(spark: SparkSession, root: str) -> DataFrame:
    return measures.overview_cards_by_year(_master(spark, root))


def cost_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures.cost_measures(_master(spark, root))


def measure_matrix(spark: SparkSession, root: str) -> DataFrame:
    return measures.measure_matrix(_master(spark, root))


def cumulative_profit_measure(spark: SparkSession, root: str) -> DataFrame:
    return measures.cumulative_profit_measure(_master(spark, root))


def revenue_mom_measure(spark: SparkSession, root: str) -> DataFrame:
    return measures.revenue_mom_measure(_master(spark, root))


def revenue_yoy_measure(spark: SparkSession, root: str) -> DataFrame:
    return measures.revenue_yoy_measure(_master(spark, root))


def moving_average_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures.moving_average_measures(_master(spark, root))


def daily_trend_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures.daily_trend_measures(_master(spark, root))


def cost_mix(spark: SparkSession, root: str) -> DataFrame:
    return measures.cost_mix(_master(spark, root))


def profitability_cards_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return measures.profitability_cards_by_quarter(_master(spark, root))


def measures_under_slicers(spark: SparkSession, root: str, years: tuple[int, ...] = (2023, 2024),
                           quarters: tuple[str, ...] = ("2023Q1", "2024Q1", "2024Q2", "2025Q1")) -> DataFrame:
    """The profitability page for chosen years and quarters; an empty choice selects all."""
    return measures.measures_under_slicers(_master(spark, root), years, quarters)


def time_measures(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's figures that look back in time, at every grain."""
    return measures.time_measures(_master(spark, root))


# Miners, sites and capital ------------------------------------------------------

def tariff_by_site(spark: SparkSession, root: str) -> DataFrame:
    current = fleet.current_reports(read_all(spark, root).miner_reports)
    return capital.tariff_by_site(current, fleet.fleet_totals(current))


def miner_economics(spark: SparkSession, root: str) -> DataFrame:
    current = fleet.current_reports(read_all(spark, root).miner_reports)
    return capital.miner_economics(_master(spark, root), current, fleet.fleet_totals(current))


def fleet_payback(spark: SparkSession, root: str) -> DataFrame:
    current = fleet.current_reports(read_all(spark, root).miner_reports)
    return capital.fleet_payback(_master(spark, root), current, read_landed(spark, root, "hardware_prices"))


def curtailment_gain(spark: SparkSession, root: str) -> DataFrame:
    """How many miners lost money on each day, and what would switching off just those have saved?"""
    landed = read_all(spark, root)
    current = fleet.current_reports(landed.miner_reports)
    return capital.curtailment_gain(build.master_facts(landed), current, fleet.fleet_totals(current))


def hardware_purchase_payback(spark: SparkSession, root: str) -> DataFrame:
    """Would one more unit of each model have earned back the price that the fleet was told?"""
    landed = read_all(spark, root)
    t = build.daily_tables(landed)
    days = economics.every_day_facts(t.price_history, t.network_history, t.fleet_totals)
    return capital.hardware_purchase_payback(days, fleet.current_reports(landed.miner_reports), t.fleet_totals,
                                             read_landed(spark, root, "hardware_prices"))


def facts_as_installed(spark: SparkSession, root: str) -> DataFrame:
    """What did the miners installed by each day earn, and how far does the fact table overstate it?"""
    landed = read_all(spark, root)
    return economics.facts_as_installed(build.master_facts(landed), fleet.current_reports(landed.miner_reports))


def every_day_facts(spark: SparkSession, root: str) -> DataFrame:
    """Daily economics without the gaps of the sampled network feed."""
    t = build.daily_tables(read_all(spark, root))
    return economics.every_day_facts(t.price_history, t.network_history, t.fleet_totals)


def revenue_drivers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_drivers(_master(spark, root))


def faulty_miners(spark: SparkSession, root: str) -> DataFrame:
    return fleet.faulty_miners(fleet.current_reports(read_all(spark, root).miner_reports))


# What-if ----------------------------------------------------------------------

def breakeven_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, "breakeven_sensitivity", scenarios.breakeven_sensitivity(_master(spark, root), DEFAULT_PARAMS))


def scenario_what_if(spark: SparkSession, root: str) -> DataFrame:
    return scenarios.scenario_what_if(_master(spark, root))


def scenario_by_year(spark: SparkSession, root: str) -> DataFrame:
    return scenarios.scenario_by_year(_master(spark, root))


def scenario_compare(spark: SparkSession, root: str) -> DataFrame:
    return scenarios.scenario_compare(_master(spark, root))


def profit_at_price(spark: SparkSession, root: str) -> DataFrame:
    return scenarios.profit_at_price(_master(spark, root))


def named_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return scenarios.named_scenarios(_master(spark, root))


# Jobs that write tables -------------------------------------------------------

def _landed_paths(root: str, names) -> dict[str, str]:
    from rigledger.sources.landed import table_path
    return {n: table_path(root, n) for n in names}


def collect_mining_data(spark: SparkSession, root: str) -> DataFrame:
    from rigledger.plans import outputs, workspace
    return outputs.collect_mining_data(spark, root, workspace.run_dir(spark, "collect"))


def mining_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    from rigledger.plans import outputs, workspace
    out = workspace.run_dir(spark, "analysis")
    outputs.collect_mining_data(spark, root, out)
    return outputs.mining_analysis_run(spark, f"{out}/master_facts", out)


def dashboard_model_load(spark: SparkSession, root: str) -> DataFrame:
    from rigledger.plans import outputs, workspace
    out = workspace.run_dir(spark, "dashboard")
    outputs.collect_mining_data(spark, root, out)
    outputs.mining_analysis_run(spark, f"{out}/master_facts", out)
    return outputs.dashboard_model_load(spark, out)


def rebuild_selected_fleets(spark: SparkSession, root: str) -> DataFrame:
    """Stores the fact table, then rebuilds every fleet found in the landed tables."""
    from rigledger.plans import outputs, workspace
    from rigledger.sources.store import Store
    facts = workspace.run_dir(spark, "facts")
    Store(spark, facts).replace("master_facts", _master(spark, root))
    landed = read_all(spark, root)
    fleets = (landed.market_pulls.select("fleet_id")
              .unionByName(landed.candle_pages.select("fleet_id"))
              .unionByName(landed.network_pulls.select("fleet_id"))
              .unionByName(landed.miner_reports.select("fleet_id")).distinct())
    return outputs.rebuild_selected_fleets(spark, root, facts, fleets)


def price_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    from rigledger.plans import workspace
    from rigledger.streaming import upserts
    run = workspace.run_dir(spark, "price-stream")
    p = _landed_paths(root, ["market_pulls", "candle_pages"])
    return upserts.price_stream_upsert(spark, p["market_pulls"], p["candle_pages"], f"{run}/store",
                                       f"{run}/checkpoint")


def network_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    from rigledger.plans import workspace
    from rigledger.streaming import upserts
    run = workspace.run_dir(spark, "network-stream")
    return upserts.network_stream_upsert(spark, _landed_paths(root, ["network_pulls"])["network_pulls"],
                                         f"{run}/store", f"{run}/checkpoint")


def inventory_upsert(spark: SparkSession, root: str) -> DataFrame:
    from rigledger.plans import workspace
    from rigledger.streaming import upserts
    run = workspace.run_dir(spark, "inventory-stream")
    return upserts.inventory_upsert(spark, _landed_paths(root, ["miner_reports"])["miner_reports"],
                                    f"{run}/store", f"{run}/checkpoint")


def master_stream_refresh(spark: SparkSession, root: str) -> DataFrame:
    from rigledger.plans import workspace
    from rigledger.streaming import upserts
    run = workspace.run_dir(spark, "master-stream")
    paths = _landed_paths(root, ["market_pulls", "candle_pages", "network_pulls", "miner_reports"])
    stored = upserts.master_stream_refresh(spark, paths, f"{run}/store", f"{run}/checkpoint")
    return stored.select("fleet_id", "date", "daily_revenue_usd", "total_cost_usd",
                         "gross_profit_usd", "is_profitable")
