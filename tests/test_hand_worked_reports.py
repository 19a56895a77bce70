"""Reports over three made-up fact days whose results were worked out by hand.

Fleet 1 earns well on two days in March 2024 and loses on one in May, after the halving.
"""

import datetime as dt

import pytest

from rigledger.operators import analytics, economics, fleet, measures, network, scenarios
from rigledger.plans.outputs import MASTER_SCHEMA

FIELDS = ("date btc_price_usd difficulty network_hashrate_ths btc_mined_daily daily_revenue_usd pool_fee_usd opex_other_usd total_cost_usd"
          " gross_profit_usd profit_margin_pct is_profitable breakeven_btc_price roi_annualized_pct revenue_per_kwh block_reward_btc").split()
DAYS = [
    (dt.date(2024, 3, 10), 20000.0, 1e13, 1e8, 0.05, 1000.0, 20.0, 50.0, 370.0, 630.0, 63.0, 1, 7400.0, 100.0, 0.1, 6.25),
    (dt.date(2024, 3, 20), 24000.0, 2e13, 2e8, 0.025, 600.0, 12.0, 30.0, 342.0, 258.0, 43.0, 1, 13680.0, 50.0, 0.06, 6.25),
    (dt.date(2024, 5, 5), 30000.0, 4e13, 4e8, 0.005, 150.0, 3.0, 7.5, 310.5, -160.5, -107.0, 0, 62100.0, -40.0, 0.015, 3.125),
]
A, B, C = (x[0] for x in DAYS)


def fact(values, fleet_id=1, **other):
    row = {"fleet_id": fleet_id, "daily_elec_cost_usd": 300.0, "daily_power_kwh": 10000.0, "fleet_hashrate_ths": 100.0, "avg_elec_cost_kwh": 0.03,
           **dict(zip(FIELDS, values)), **other}
    date = row["date"]
    row |= {"year": date.year, "month": date.month, "month_name": f"{date:%b %Y}", "quarter": f"{date.year}Q{(date.month + 2) // 3}"}
    return tuple(row.get(name) for name in MASTER_SCHEMA.names)


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame([fact(x) for x in DAYS], MASTER_SCHEMA).cache()


def rows(df, *order):
    return [tuple(x)[1:] for x in (df.orderBy(*order) if order else df).collect()]  # without the fleet


def near(*values):
    return pytest.approx(values, rel=1e-9)


def test_top_line_record(facts):
    assert rows(analytics.kpi_summary(facts)) == [(
        "2024-03-10 to 2024-05-05", 3, 2, 1, 66.7, 1750.0, 1022.5, 727.5, 0.08, 41.57, 24666.67, 27726.67, -11.0, 36.7, 0.0583,
        A, 630.0, C, -160.5, 30000.0, C, 20000.0, A)]
    assert rows(analytics.extreme_days(facts)) == [(A, 630.0, C, -160.5, 30000.0, C, 20000.0, A)]


def test_months(facts):
    march, may = rows(analytics.monthly_summary(facts), "month")
    assert march == (2024, 3, "Mar 2024", 2, 2, 1600.0, 712.0, 600.0, 32.0, 80.0, 888.0, 0.075, 22000.0, 24000.0, 20000.0, 10540.0, 100.0, 1.5e8,
                     75.0, 20000.0, 0.08, 55.5, 100.0, 84.3, 9493.33, 21333.33, 108.7, None, None, None, 888.0, 1600.0)
    assert may == (2024, 5, "May 2024", 1, 0, 150.0, 310.5, 300.0, 3.0, 7.5, -160.5, 0.005, 30000.0, 30000.0, 30000.0, 62100.0, 100.0, 4e8,
                   -40.0, 10000.0, 0.015, -107.0, 0.0, 96.6, 62100.0, 30000.0, -51.7, -90.6, -118.1, 36.4, 727.5, 1750.0)


def test_price_bands(facts):
    bands = analytics.profitability_bands(facts)
    low, high = (20000, "$20,000–$25,000"), (30000, "$30,000–$35,000")
    assert rows(bands, "price_band") == [(*low, 2, 2, 444.0, 53.0, 10540.0, 75.0, 100.0), (*high, 1, 0, -160.5, -107.0, 62100.0, -40.0, 0.0)]
    assert rows(analytics.top_price_bands(bands), "rank") == [(1, *low, 444.0, 53.0, 100.0), (2, *high, -160.5, -107.0, 0.0)]
    assert rows(analytics.top_price_bands(bands, 1)) == [(1, *low, 444.0, 53.0, 100.0)]
    assert rows(analytics.band_by_halving(facts), "price_band") == [(analytics.PRE_HALVING, *low, 2, 2, 444.0, 100.0), (analytics.POST_HALVING, *high, 1, 0, -160.5, 0.0)]


def test_costs(facts):
    costs = analytics.cost_breakdown(facts)
    assert rows(costs, "month") == [("Mar 2024", 600.0, 32.0, 80.0, 712.0, 1600.0, 2024, 3, 84.3, 4.5, 11.2), ("May 2024", 300.0, 3.0, 7.5, 310.5, 150.0, 2024, 5, 96.6, 1.0, 2.4)]
    assert rows(analytics.cost_breakdown_long(costs.filter("month = 5")), "cost_type") == [
        ("May 2024", 2024, 5, "electricity", 300.0), ("May 2024", 2024, 5, "other_opex", 7.5), ("May 2024", 2024, 5, "pool_fees", 3.0)]
    mix = rows(measures.cost_mix(facts), "cost_type")
    assert [x[:2] for x in mix] == [("electricity", 900.0), ("other_opex", 87.5), ("pool_fees", 35.0)]
    assert tuple(x[2] for x in mix) == near(900 / 10.225, 87.5 / 10.225, 35 / 10.225)


def test_difficulty_against_the_first_day(facts):
    first, _, last = rows(analytics.difficulty_impact(facts), "date")
    assert first[4:10] == (100.0, 100.0, 100.0, 100.0, 0.0, 0.0005)
    assert last == (C, 30000.0, 4e13, 4e8, 400.0, 400.0, 15.0, 150.0, -135.0, 0.00005, 0.005, 150.0)


def test_around_the_halving(facts):
    compared = analytics.halving_comparison(facts)
    assert rows(compared, "days") == [(analytics.POST_HALVING, 1, 150.0, 310.5, -160.5, -107.0, 30000.0, 0.005, 62100.0, 0.0, 3.125),
                                      (analytics.PRE_HALVING, 2, 800.0, 356.0, 444.0, 53.0, 22000.0, 0.0375, 10540.0, 100.0, 6.25)]
    assert rows(analytics.halving_revenue_change(compared)) == [(800.0, 150.0, -81.2)]  # -81.25, half to even
    assert analytics.halving_revenue_change(compared.filter("days = 1")).count() == 0
    assert rows(analytics.reward_era_comparison(facts), "days") == [(3.125, 1, C, C, 150.0, 310.5, -160.5, 0.005, 0.0), (6.25, 2, A, B, 800.0, 356.0, 444.0, 0.0375, 100.0)]


def test_days_in_lists(spark, facts):
    assert [x[:2] for x in rows(analytics.latest_days(facts, 2), "rank")] == [(1, C), (2, B)]
    assert rows(analytics.price_vs_breakeven_daily(facts), "date")[2][1:3] == (30000.0, 62100.0)
    two = spark.createDataFrame([(1, 5.0, 9.0, 1.0, 3), (2, 7.0, 9.0, 1.0, 3), (3, 5.0, 9.0, 1.0, 3)],
                                "fleet_id long, gross_profit_usd double, total_revenue_usd double, avg_profit_margin_pct double, total_days long")
    assert [(x.rank, x.fleet_id) for x in analytics.fleet_profit_top(two, 2).orderBy("rank").collect()] == [(1, 2), (2, 1)]
    line = spark.createDataFrame([(1, 1.0, 5.0), (1, 2.0, 3.0), (1, 3.0, 1.0), (1, None, 9.0), (2, 1.0, 1.0), (2, 1.0, 2.0)],
                                 "fleet_id long, btc_price_usd double, gross_profit_usd double")
    assert rows(analytics.price_profit_correlation(line), "fleet_id") == [(3, pytest.approx(-1.0)), (2, None)]


def test_cards(facts):
    overview = (1750.0, 1022.5, 727.5, 727.5 / 17.5, 0.08, 2, 74000 / 3, 83180 / 3, -9180 / 83180 * 100, 110 / 3, -1 / 3)
    assert rows(measures.overview_cards(facts))[0] == near(*overview)
    assert rows(measures.overview_cards_by_year(facts))[0] == near(2024, *overview)
    assert rows(measures.cost_measures(facts))[0] == near(900.0, 35.0, 87.5, 900 / 10.225, 12781.25, 10000.0, 0.03, 0.175 / 3)
    cards = rows(measures.profitability_cards_by_quarter(facts), "quarter")
    assert cards[0][0] == "2024Q1" and cards[0][1:] == near(888.0, 10540.0, 11460 / 105.4, 75.0)
    assert cards[1][0] == "2024Q2" and cards[1][1:] == near(727.5, 62100.0, -32100 / 621, -40.0)


def test_matrix_with_subtotals(facts):
    got = {x[:3]: x[4:] for x in rows(measures.measure_matrix(facts))}
    assert got == {("month", 2024, 3): near(1600.0, 712.0, 888.0, 53.0), ("month", 2024, 5): near(150.0, 310.5, -160.5, -107.0),
                   ("year", 2024, None): near(1750.0, 1022.5, 727.5, -1 / 3), ("total", None, None): near(1750.0, 1022.5, 727.5, -1 / 3)}


def test_page_under_slicers(facts):
    march = (1600.0, 712.0, 888.0, 55.5, 53.0, 10540.0, 11460 / 105.4, 75.0, 888.0)
    chosen = {x[0]: x[1:] for x in rows(measures.measures_under_slicers(facts, (2024,), ("2024Q1", "2025Q1")))}
    assert chosen["month"][:2] == (2024, 3) and chosen["month"][2:] == near(*march, 0.0)
    assert chosen["total"][:2] == (None, None) and chosen["total"][2:-1] == near(*march) and chosen["total"][-1] is None
    every = rows(measures.measures_under_slicers(facts), "level", "month")
    assert [x[:3] for x in every] == [("month", 2024, 3), ("month", 2024, 5), ("total", None, None)] and every[1][-2] == pytest.approx(727.5)
    assert measures.measures_under_slicers(facts, (2023,)).count() == 0


def test_running_and_prior_periods(spark, facts):
    assert [x[2:] for x in rows(measures.cumulative_profit_measure(facts), "month")] == [(B, 888.0), (C, 727.5)]
    trend = rows(measures.daily_trend_measures(facts), "date")
    assert [x[3:] for x in trend] == [(1000.0, 630.0, 630.0), (800.0, 444.0, 888.0), (150.0, -160.5, 727.5)]
    years = spark.createDataFrame([fact(DAYS[0], date=dt.date(2023, 3, 15), daily_revenue_usd=400.0), fact(DAYS[0], date=dt.date(2024, 3, 1), daily_revenue_usd=500.0)], MASTER_SCHEMA)
    assert rows(measures.revenue_yoy_measure(years), "year") == [(2023, 3, 400.0, None, 0.0), (2024, 3, 500.0, 400.0, 25.0)]


def test_scenarios(spark):
    """A hundredth of a coin and 100 kWh a day."""
    means = spark.createDataFrame([fact(DAYS[0], btc_mined_daily=x, daily_power_kwh=y) for x, y in ((0.015, 50.0), (0.005, 150.0))], MASTER_SCHEMA)
    grid = scenarios.breakeven_sensitivity(means)
    assert grid.count() == 17 * 8
    assert rows(grid.filter("btc_price = 20000 AND electricity_cost_kwh = 0.03")) == [(20000, 0.03, 200.0, 17.0, 183.0, 91.5, 1700.0, 1)]
    default = near(300.0, 5.0, 274.0, 27400 / 300, 535.0, 100010.0)
    sliders = scenarios.scenario_what_if(means)
    assert sliders.count() == 91 * 11 and rows(sliders.filter("btc_price = 30000 AND rate_cents = 5"))[0][2:] == default
    assert rows(scenarios.scenario_by_year(means))[0][1:] == default
    bars = rows(scenarios.scenario_compare(means), "sort_order")
    assert [x[:2] for x in bars] == [("Revenue", 1), ("Cost", 2), ("Profit", 3)] and tuple(x[2] for x in bars) == near(300.0, 5.0, 274.0)
    curve = scenarios.profit_at_price(means)
    assert curve.count() == 19 * 11 and rows(curve.filter("btc_price = 10000 AND rate_cents = 2"))[0][2] == pytest.approx(91.0)
    named = rows(scenarios.named_scenarios(means).filter("rate_cents = 5"), "sort_order")
    assert named == [("Bear Market", 20000, 1, 5, 200.0, 181.0, 66065.0), ("Base Case", 40000, 2, 5, 400.0, 367.0, 133955.0), ("Bull Market", 80000, 3, 5, 800.0, 739.0, 269735.0)]


def test_inventory(spark):
    t = dt.datetime(2024, 1, 1)
    reports = [(7, 1, " Rig  X ", 5, 100.126, 3000.5, "n", 0.05004, None, t), (7, 1, "Rig X", 5, 90.0, 3000.0, "n", 0.04, None, t - dt.timedelta(1)),
               (8, 1, "Rig X", 1234, 0.0, 1000.0, "n", None, None, t), (9, 1, "Rig Y", 1, None, 500.0, None, 0.07, None, t)]
    schema = ("miner_key long, fleet_id long, model string, unit_no int, hashrate_ths double, power_watts double, location string,"
              " elec_cost_kwh double, install_date date, reported_at timestamp")
    reports = spark.createDataFrame(reports, schema)
    current = fleet.miner_fleet(reports)
    assert rows(current, "miner_key") == [(7, "Rig_X_005", "Rig X", 100.13, 3000.0, 29.97, "n", 0.05, None), (8, "Rig_X_1234", "Rig X", 0.0, 1000.0, None, "n", None, None),
                                          (9, "Rig_Y_001", "Rig Y", None, 500.0, None, None, 0.07, None)]
    totals = fleet.fleet_totals(fleet.current_reports(reports))
    assert rows(totals) == [(100.126, 4500.5, pytest.approx(0.06002), 3)]
    assert rows(fleet.fleet_by_model(current), "model") == [(None, 3, pytest.approx(50.065), 1500.0, 100.13, 4500.0),
                                                          ("Rig X", 2, pytest.approx(50.065), 2000.0, 100.13, 4000.0), ("Rig Y", 1, None, 500.0, 0.0, 500.0)]
    price = spark.createDataFrame([(1, A, 1.0, 1)], "fleet_id long, date date, btc_price_usd double, volume_usd long")
    day = economics.build_master(price, spark.createDataFrame([(1, A, 1.0, 1.0)], "fleet_id long, date date, network_hashrate_ths double, difficulty double"), totals).first()
    assert (day.fleet_hashrate_ths, day.fleet_power_mw, day.avg_elec_cost_kwh, day.total_miners) == (100.13, 0.0045, 0.06, 3)


def test_network_days_outside_the_range_are_left_out(spark):
    t = dt.datetime(2030, 1, 1)
    noon = lambda *date: int(dt.datetime(*date, 12, tzinfo=dt.timezone.utc).timestamp())
    points = [(1, i, metric, t, at, 5.0) for metric in ("hash-rate", "difficulty") for i, at in enumerate((noon(2021, 12, 31), noon(2022, 1, 1), noon(2028, 12, 31), noon(2029, 1, 1)))]
    found = network.network_history(spark.createDataFrame(points, "fleet_id long, pull_id long, metric string, landed_at timestamp, timestamp_s long, value double"))
    assert [x[0] for x in rows(found, "date")] == [dt.date(2022, 1, 1), dt.date(2028, 12, 31)]
