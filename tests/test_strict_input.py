"""Hand-written payloads and reports at the edges of what each feed accepts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rigledger.operators import analytics, fleet, measures, network, prices
from rigledger.operators.aggregates import accurate_mean
from rigledger.plans import build
from rigledger.sources.candles import candle_rows
from rigledger.sources.landed import Landed
from rigledger.sources.market_chart import market_ticks
from rigledger.sources.network_chart import network_points

T0 = dt.datetime(2024, 1, 1)
DAY = dt.date(2024, 1, 1)


def pulls(spark, *payloads, metric=""):
    rows = [(i, 1, metric, T0, 200, payload) for i, payload in enumerate(payloads)]
    return spark.createDataFrame(rows, "pull_id long, fleet_id long, metric string, landed_at timestamp, http_status int, payload string")


def test_network_body_must_be_one_object(spark):
    df = pulls(spark, '{"values": [[86400, 7]]}', '{"values": [[86400, 7]]} x', metric="difficulty")
    assert [(r.pull_id, r.value) for r in network_points(df).collect()] == [(0, 7.0)]


def test_mean_of_many_equal_values_is_exact(spark):
    assert spark.range(20_000_000).select(F.lit(0.05).alias("x")).agg(accurate_mean("x")).first()[0] == 0.05


def test_moved_miner_counts_for_the_fleet_of_each_report(spark):
    fields = "miner_key long, fleet_id long, model string, unit_no int, hashrate_ths double, power_watts double," \
             " location string, elec_cost_kwh double, install_date date, reported_at timestamp"
    later = T0 + dt.timedelta(days=1)
    reports = spark.createDataFrame([
        (1, 10, "A  1", 1, None, 5.0, "x", 0.1, DAY, T0), (1, 10, "A  1", 1, None, 5.0, "x", 0.1, DAY, T0),
        (1, 20, "A 1", 1, 0.0, 5.0, None, 0.1, DAY, later)], fields)
    rows = {r.fleet_id: r for r in fleet.inventory_validation(reports).collect()}
    assert tuple(rows[10])[1:] == (2, 1, 1, 0, 2, 0, 0, 0, 0, 0)
    assert tuple(rows[20])[1:] == (1, 1, 0, 0, 0, 0, 1, 0, 1, 0)


def test_profit_needs_a_known_cost(spark):
    facts = spark.createDataFrame([(1, DAY, 2024, 1, 100.0, None), (2, DAY, 2024, 1, 100.0, 30.0)],
                                  "fleet_id long, date date, year int, month int, daily_revenue_usd double, total_cost_usd double")
    profit = {r.fleet_id: r.cumulative_profit for r in measures.cumulative_profit_measure(facts).collect()}
    assert profit == {1: None, 2: 70.0}


def test_fleet_without_complete_pairs_keeps_its_row(spark):
    facts = spark.createDataFrame([(1, 5.0, None)], "fleet_id long, btc_price_usd double, gross_profit_usd double")
    assert [tuple(r) for r in analytics.price_profit_correlation(facts).collect()] == [(1, 0, None)]


def test_numbers_beyond_their_type_are_null(spark):
    """One absurd number costs its own value, not the query."""
    far = 10**18
    market = pulls(spark, f'{{"prices": [[1e30, 5], [{far}, 6], [86400000, 1e999]], "total_volumes": [[{far}, 1], [86400000, 2]]}}')
    ticks = market_ticks(market)
    rows = ticks.orderBy("series", "position").select("timestamp_ms", "value").collect()
    assert [tuple(r) for r in rows] == [(None, 5.0), (far, 6.0), (86400000, None), (far, 1.0), (86400000, 2.0)]
    assert [r.date for r in prices.daily_price_chart(ticks).select("date").collect()] == [dt.date(1970, 1, 2)]
    points = network_points(pulls(spark, f'{{"values": [[1e30, 5], {{"x": "{far}", "y": 7}}, {{"x": 1, "y": "n/a"}}]}}', metric="difficulty"))
    assert [(r.timestamp_s, r.value) for r in points.orderBy("position").collect()] == [(None, 5.0), (far, 7.0), (1, None)]
    assert network.network_history(points).count() == 0
    body = f'[[0,"1","1","1","9","1",1e30,"3"],[0,"1","1","1","9","1",{far},"3"],[0,1]]'
    pages = spark.createDataFrame([(1, 1, T0, 1, body)], "page_id long, fleet_id long, landed_at timestamp, page_no int, payload string")
    assert [(r.close_time, r.volume_usd) for r in candle_rows(pages).orderBy("position").collect()] == [(None, 3.0), (far, 3.0), (None, 0.0)]
    assert prices.daily_price_candles(candle_rows(pages)).count() == 0


def test_daily_tables_parse_once_and_aggregate_by_hash(spark, capsys):
    build.daily_price_chart(Landed(pulls(spark, "{}"), None, None, None)).explain()
    plan = capsys.readouterr().out
    assert plan.count("parseJson") == 1 and "SortAggregate" not in plan and "HashAggregate" in plan
