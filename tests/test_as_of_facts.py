"""Facts of installed miners, of every day, and the checks and drivers beside them, on small hand-worked fleets."""

import datetime as dt

import pytest

from rigledger.operators import analytics, economics, fleet
from rigledger.operators.asof import with_latest_state

T0 = dt.datetime(2024, 1, 1)
REPORTS = ("miner_key long, fleet_id long, model string, unit_no int, hashrate_ths double, power_watts double, location string,"
           " elec_cost_kwh double, install_date date, reported_at timestamp")


def day(n):
    return dt.date(2024, 1, n)


def miner(key, hashrate, installed=None, model="A 1", fleet_id=1, tariff=0.05, power=3000.0):
    return key, fleet_id, model, key, hashrate, power, "x", tariff, installed, T0


def feeds(spark, prices, network):
    price = spark.createDataFrame([(1, day(n), p, 1) for n, p in prices], "fleet_id long, date date, btc_price_usd double, volume_usd long")
    return price, spark.createDataFrame([(1, day(n), h, d) for n, h, d in network], "fleet_id long, date date, network_hashrate_ths double, difficulty double")


def test_latest_state_at_or_before(spark):
    rows = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 2, "c"), (2, 9, "d")], "k int, t int, x string")
    states = spark.createDataFrame([(1, 3, None), (1, 5, "new"), (1, 6, "late"), (3, 1, "other")], "k int, since int, s string")
    got = with_latest_state(rows, states, "k", "t", "since")
    assert got.columns == ["k", "t", "x", "since", "s"]
    assert sorted(map(tuple, got.collect())) == [(1, 5, "a", 5, "new"), (1, 5, "b", 5, "new")]


def test_only_installed_miners_earn(spark):
    current = spark.createDataFrame([miner(1, 100.1), miner(2, 33.3, day(5)), miner(3, None, day(5), tariff=None), miner(4, 0.7, day(9))], REPORTS)
    days = [1, 4, 5, 5, 9]
    price, network = feeds(spark, [(n, 40000.0) for n in sorted(set(days))], [(n, 5e8, 7e13 + i) for i, n in enumerate(days)])
    master = economics.build_master(price, network, fleet.fleet_totals(current))
    rows = sorted(economics.facts_as_installed(master, current).collect(), key=lambda x: (x.date, x.installed_miners))
    assert [(x.date.day, x.installed_miners) for x in rows] == [(1, 1), (4, 1), (5, 3), (5, 3), (9, 4)]
    first, last = rows[0], rows[-1]
    mined = 100.1e12 * 86400 / (7e13 * 2**32) * 6.25
    revenue = round(mined * 40000, 2)
    cost = round(round(3 * 24 * 0.05, 2) + round(revenue * 0.02, 2) + round(revenue * 0.05, 2), 2)
    assert (first.daily_revenue_usd, first.total_cost_usd, first.gross_profit_usd) == (revenue, cost, round(revenue - cost, 2))
    stated = {(x.date, x.daily_revenue_usd): x for x in master.collect()}
    assert last.gross_profit_usd == stated[last.date, last.daily_revenue_usd].gross_profit_usd and last.overstated_profit_usd == 0
    late = economics.facts_as_installed(master, current.filter("miner_key = 4")).collect()
    assert [x.date.day for x in late] == [9]  # no miner before


def test_every_priced_day_takes_the_latest_network_values(spark):
    price, network = feeds(spark, [(1, 1.0), (2, 40000.0), (3, None), (6, 41000.0)], [(2, 5e8, 7e13), (2, 6e8, 7e13), (2, 9e8, 6e13), (5, 5e8, 8e13)])
    totals = fleet.fleet_totals(spark.createDataFrame([miner(1, 100.0)], REPORTS))
    rows = {x.date.day: x for x in economics.every_day_facts(price, network, totals).collect()}
    assert {n: (x.network_date.day, x.network_hashrate_ths, x.difficulty) for n, x in rows.items()} == {
        2: (2, 6e8, 7e13), 3: (2, 6e8, 7e13), 6: (5, 5e8, 8e13)}
    assert (rows[3].btc_price_usd, rows[3].gross_profit_usd, rows[3].is_profitable) == (None, None, 0) and rows[3].btc_mined_daily > 0
    same = {x.date.day: x for x in economics.build_master(price, network.filter("network_hashrate_ths = 6e8"), totals).collect()}
    assert rows[2].gross_profit_usd == same[2].gross_profit_usd


def test_miners_below_their_model(spark):
    rows = [miner(1, 100.0), miner(2, 101.0, model=" A  1 "), miner(3, 99.0, fleet_id=2), miner(4, 93.0), miner(5, 92.0), miner(6, 0.0), miner(7, None),
            miner(8, 150.0), miner(9, 0.0, model="a 1")]
    found = {x.miner_key: x for x in fleet.faulty_miners(spark.createDataFrame(rows, REPORTS)).collect()}
    typical = 99.5  # of 92, 93, 99, 100, 101 and 150
    assert set(found) == {5, 6, 7, 9}
    assert (found[5].typical_ths, found[5].lost_ths, found[5].miner_id) == (typical, typical - 92.0, "A_1_005")
    assert (found[7].hashrate_ths, found[7].lost_ths) == (None, typical)
    assert (found[9].typical_ths, found[9].lost_ths) == (None, None)


def test_drivers_multiply_to_the_change_in_revenue(spark):
    fields = "fleet_id long, year int, month int, btc_price_usd double, difficulty double, btc_mined_daily double, block_reward_btc double"
    facts = [(1, 2024, 3, 100.0, 4.0, 2.0, 6.25), (1, 2024, 3, 400.0, 4.0, 2.0, 6.25), (1, 2024, 3, None, 4.0, 2.0, 6.25),
             (1, 2024, 5, 300.0, 8.0, 0.5, 3.125), (1, 2024, 6, 300.0, 8.0, 0.0, 3.125)]
    rows = [tuple(x)[2:] for x in analytics.revenue_drivers(spark.createDataFrame(facts, fields)).orderBy("month").collect()]
    assert rows == [(3, 400.0, None, None, None, None), (5, 150.0, -62.5, 50.0, -50.0, -50.0)]
    assert (1 + 0.5) * (1 - 0.5) * (1 - 0.5) == pytest.approx(1 - 0.625)
