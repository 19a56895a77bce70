"""Hand-worked results for sites, miners, payback, restated months and missing days."""

import datetime as dt

import pytest

from rigledger.operators import capital, history

T0 = dt.datetime(2024, 1, 1)
MINERS = ("miner_key long, fleet_id long, model string, hashrate_ths double, power_watts double, location string,"
          " elec_cost_kwh double")


@pytest.fixture
def current(spark):
    return spark.createDataFrame([(1, 1, "A  1", 100.0, 1000.0, "n", 0.10), (2, 1, "A 1", None, 3000.0, "n", 0.20),
                                  (3, 1, "B", 50.0, 1000.0, None, None)], MINERS)


def test_site_tariff_is_weighted_by_power(spark, current):
    totals = spark.createDataFrame([(1, 0.15)], "fleet_id long, avg_elec_cost_kwh double")
    rows = {r.location: r for r in capital.tariff_by_site(current, totals).collect()}
    assert tuple(rows["n"])[2:] == (2, 96.0, 0.175, 0.15, 16.8, 14.4, 2.4)
    assert tuple(rows[None])[2:] == (1, 24.0, None, 0.15, None, 3.6, None)


def test_payback_month_and_unpriced_hardware(spark, current):
    day = lambda month, d: dt.date(2024, month, d)
    facts = spark.createDataFrame([(1, day(1, 5), 10.0), (1, day(1, 9), 30.0), (1, day(2, 1), None), (1, day(3, 1), 100.0)],
                                  "fleet_id long, date date, gross_profit_usd double")
    schema = "price_id long, fleet_id long, model string, unit_price_usd double, stated_at timestamp"
    prices = [(1, 1, "A 1", 999.0, T0), (2, 1, " A 1", 1000.0, T0), (3, 1, "A 1", None, T0 + dt.timedelta(days=1)), (4, 1, "B", 500.0, T0)]
    row = capital.fleet_payback(facts, current, spark.createDataFrame(prices, schema)).first()
    assert tuple(row) == (1, 2500.0, 0, 20.0 * 31 + 100.0 * 31, day(3, 1), 3)
    row = capital.fleet_payback(facts, current, spark.createDataFrame(prices[:3], schema)).first()
    assert (row.capital_cost_usd, row.unpriced_miners, row.payback_month) == (2000.0, 1, None)


def test_curtailment_equals_the_sum_over_single_miners(spark, current):
    """Miner economics, computed one day at a time, state what the losing miners cost."""
    more = [(4, 1, "dead", 0.0, 500.0, "n", 0.1), (5, 1, "idle", 0.0, 0.0, "n", 0.1), (6, 1, "unknown", 90.0, None, "n", 0.1),
            (7, 2, "A 1", 100.0, 1000.0, "n", None)] + [(i, 1, "C", 7.0 * i, 1000.0 + i, "n", 0.1) for i in range(10, 60)]
    miners = current.union(spark.createDataFrame(more, MINERS))
    totals = spark.createDataFrame([(1, 0.15), (2, None)], "fleet_id long, avg_elec_cost_kwh double")
    days = [(f, dt.date(2024, 1, d), difficulty, price, 6.25) for f in (1, 2)
            for d, difficulty, price in [(1, 8e13, 4e4), (1, 9e13, 4e4), (2, 8e13, 1e4), (3, 8e13, 9e4), (4, 8e13, 1e4), (5, 8e13, None), (6, 0.0, 1e4), (7, 8e13, 1.0)]]
    schema = "fleet_id long, date date, difficulty double, btc_price_usd double, block_reward_btc double"
    got = {(r.fleet_id, r.date): tuple(r)[2:] for r in capital.curtailment_gain(spark.createDataFrame(days, schema), miners, totals).collect()}
    expected = {}
    for day in {d[1] for d in days if d[3] is not None}:
        one_day = spark.createDataFrame([d for d in days if d[1] == day], schema)
        for fleet_id in (1, 2):
            rows = capital.miner_economics(one_day, miners, totals).filter(f"fleet_id = {fleet_id}").collect()
            watts = {r.miner_key: r.power_watts for r in miners.collect()}
            profits = [(r.profit_usd or 0.0, watts[r.miner_key]) for r in rows]
            lost = [(p, w) for p, w in profits if p < 0]
            every, loss = sum(p for p, _ in profits), sum(p for p, _ in lost)
            expected[fleet_id, day] = (len(rows), len(lost), every, every - loss, -loss, sum(w for _, w in lost) * 0.024)
    assert got.keys() == expected.keys() and len({x[1] for x in expected.values()}) > 3
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, abs=0.0051), key


def test_one_more_unit_pays_back_on_the_day_its_price_is_earned(spark, current):
    working = current.union(spark.createDataFrame([(9, 2, "A 1", 300.0, 3000.0, "n", 0.1)], MINERS))  # mean of A 1: 200 TH/s, 2000 W
    totals = spark.createDataFrame([(1, 0.1), (3, 0.1)], "fleet_id long, avg_elec_cost_kwh double")
    # 200 TH/s earn 1 coin a day at this difficulty: 93 after fees, less 4.8 for electricity.
    difficulty = 200e12 * 86400 / 2**32
    days = [(1, dt.date(2024, 1, d), difficulty, price, 1.0) for d, price in [(1, 1e6), (2, 100.0), (3, None), (4, 0.0), (5, 100.0), (6, 0.0)]]
    days = spark.createDataFrame(days, "fleet_id long, date date, difficulty double, btc_price_usd double, block_reward_btc double")
    late = dt.datetime(2024, 2, 1)
    prices = [(1, 1, "A  1", None, T0), (2, 1, "A 1", 150.0, T0 + dt.timedelta(days=2)), (3, 1, "B", 10.0, late), (4, 1, "nobody's", 1.0, T0),
              (5, 3, "A 1", 1.0, T0), (6, 1, "unpriced", None, T0)]
    prices = spark.createDataFrame(prices, "price_id long, fleet_id long, model string, unit_price_usd double, stated_at timestamp")
    rows = {tuple(r) for r in capital.hardware_purchase_payback(days, working, totals, prices).collect()}
    assert rows == {(1, "A 1", T0.date(), 150.0, 166.8, dt.date(2024, 1, 5), 4), (1, "B", late.date(), 10.0, 0.0, None, None)}


def test_restated_month(spark):
    schema = "fleet_id long, date date, year int, month int, daily_revenue_usd double, gross_profit_usd double"
    then = spark.createDataFrame([(1, dt.date(2023, 12, 1), 2023, 12, 10.0, 5.0)], schema)
    now = spark.createDataFrame([(1, dt.date(2023, 12, 1), 2023, 12, 12.0, None), (1, dt.date(2024, 1, 1), 2024, 1, 1.0, 1.0)], schema)
    rows = history.month_restatement(then, now, T0).collect()
    assert [tuple(r) for r in rows] == [(1, 2023, 12, 1, 1, 10.0, 12.0, 2.0, 5.0, 0.0, -5.0)]


def test_runs_of_missing_days_skip_calendar_gaps(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 5, 9)]
    price = spark.createDataFrame([(1, d, 1.0) for d in days] + [(2, days[0], 1.0), (2, days[3], None)],
                                  "fleet_id long, date date, btc_price_usd double")
    network = spark.createDataFrame([(1, days[0]), (2, days[0]), (2, days[1])], "fleet_id long, date date")
    fleets = spark.createDataFrame([(1,), (2,), (3,)], "fleet_id long")
    rows = {tuple(r) for r in history.backfill_plan(price, network, fleets).collect()}
    assert rows == {(2, "price", days[1], days[3], 3, 1), (1, "network", days[1], days[1], 1, 1),
                    (3, "price", days[0], days[3], 4, 0), (3, "network", days[0], days[1], 2, 0)}
