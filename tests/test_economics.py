import datetime as dt

import pytest

from rigledger.operators.economics import MASTER_COLUMNS, build_master


def test_hand_worked_days(spark):
    # A fleet of 10,000 TH/s and 300,000 W at $0.05/kWh: 7,200 kWh and $360.00 a day.
    price = spark.createDataFrame(
        [(1, dt.date(2024, 4, 19), 40000.0, 1), (1, dt.date(2024, 4, 20), 64000.0, 1),
         (1, dt.date(2024, 4, 21), 16000.0, 1)],
        "fleet_id long, date date, btc_price_usd double, volume_usd long")
    network = spark.createDataFrame(
        [(1, dt.date(2024, 4, 19), 5e8, 4e13), (1, dt.date(2024, 4, 20), 5e8, 8e13),
         (1, dt.date(2024, 4, 21), 5e8, 8e13)],
        "fleet_id long, date date, network_hashrate_ths double, difficulty double")
    totals = spark.createDataFrame([(1, 10000.0, 300000.0, 0.05, 7)],
                                   "fleet_id long, total_hashrate_ths double, total_power_w double,"
                                   " avg_elec_cost_kwh double, total_miners long")
    m = build_master(price, network, totals)
    assert m.columns == MASTER_COLUMNS
    rows = {r.date: r for r in m.collect()}
    expected = {
        dt.date(2024, 4, 19): dict(block_reward_btc=6.25, daily_revenue_usd=1257.29,
                                   pool_fee_usd=25.15, opex_other_usd=62.86, total_cost_usd=448.01,
                                   gross_profit_usd=809.28, profit_margin_pct=64.37, is_profitable=1,
                                   breakeven_btc_price=14253.25, btc_premium_pct=180.64,
                                   roi_annualized_pct=65933.17, revenue_per_kwh=0.1746),
        dt.date(2024, 4, 20): dict(block_reward_btc=3.125, daily_revenue_usd=502.91,
                                   pool_fee_usd=10.06, opex_other_usd=25.15, total_cost_usd=395.21,
                                   gross_profit_usd=107.70, profit_margin_pct=21.42, is_profitable=1,
                                   breakeven_btc_price=50293.75, btc_premium_pct=27.25,
                                   roi_annualized_pct=9946.74, revenue_per_kwh=0.0698),
        dt.date(2024, 4, 21): dict(block_reward_btc=3.125, daily_revenue_usd=125.73,
                                   pool_fee_usd=2.51, opex_other_usd=6.29, total_cost_usd=368.80,
                                   gross_profit_usd=-243.07, profit_margin_pct=-193.33,
                                   is_profitable=0, breakeven_btc_price=46932.86,
                                   btc_premium_pct=-65.91, roi_annualized_pct=-24056.55,
                                   revenue_per_kwh=0.0175),
    }
    for day, cols in expected.items():
        r = rows[day]
        assert r.daily_power_kwh == 7200.0 and r.daily_elec_cost_usd == 360.0
        for c, v in cols.items():
            assert r[c] == v, (day, c, r[c], v)
    assert rows[dt.date(2024, 4, 19)].btc_mined_daily == pytest.approx(0.0314321369, abs=1e-10)
    assert rows[dt.date(2024, 4, 19)].month_name == "Apr 2024"
    assert rows[dt.date(2024, 4, 19)].quarter == "2024Q2"


def test_zero_revenue_and_zero_coins(spark):
    price = spark.createDataFrame([(1, dt.date(2023, 1, 1), 0.0, 1), (2, dt.date(2023, 1, 1), 100.0, 1)],
                                  "fleet_id long, date date, btc_price_usd double, volume_usd long")
    network = spark.createDataFrame([(1, dt.date(2023, 1, 1), 1e8, 4e13), (2, dt.date(2023, 1, 1), 1e8, 4e13)],
                                    "fleet_id long, date date, network_hashrate_ths double,"
                                    " difficulty double")
    totals = spark.createDataFrame([(1, 100.0, 3000.0, 0.05, 1), (2, 0.0, 3000.0, 0.05, 1)],
                                   "fleet_id long, total_hashrate_ths double, total_power_w double,"
                                   " avg_elec_cost_kwh double, total_miners long")
    rows = {r.fleet_id: r for r in build_master(price, network, totals).collect()}
    assert rows[1].profit_margin_pct is None and rows[1].is_profitable == 0
    assert rows[2].btc_mined_daily == 0.0 and rows[2].breakeven_btc_price is None


def test_reward_schedule_second_halving(spark):
    days = [dt.date(2028, 2, 29), dt.date(2028, 3, 1)]
    price = spark.createDataFrame([(1, d, 1000.0, 1) for d in days],
                                  "fleet_id long, date date, btc_price_usd double, volume_usd long")
    network = spark.createDataFrame([(1, d, 1e8, 4e13) for d in days],
                                    "fleet_id long, date date, network_hashrate_ths double,"
                                    " difficulty double")
    totals = spark.createDataFrame([(1, 100.0, 3000.0, 0.05, 1)],
                                   "fleet_id long, total_hashrate_ths double, total_power_w double,"
                                   " avg_elec_cost_kwh double, total_miners long")
    got = {r.date: r.block_reward_btc for r in build_master(price, network, totals).collect()}
    assert got == {days[0]: 3.125, days[1]: 1.5625}
