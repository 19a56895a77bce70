"""Measure rules on small hand-built fact rows."""

import datetime as dt

from rigledger.operators import measures, scenarios

COLS = ("fleet_id long, date date, year int, month int, month_name string, quarter string,"
        " daily_revenue_usd double, total_cost_usd double, is_profitable int,"
        " btc_mined_daily double, daily_power_kwh double, profit_margin_pct double,"
        " btc_price_usd double, breakeven_btc_price double, roi_annualized_pct double")


def facts(spark, rows):
    full = []
    for fid, d, rev, cost in rows:
        full.append((fid, d, d.year, d.month, d.strftime("%b %Y"), f"{d.year}Q{(d.month - 1) // 3 + 1}",
                     rev, cost, 1 if rev - cost > 0 else 0, 0.01, 100.0, None, 100.0, 50.0, 1.0))
    return spark.createDataFrame(full, COLS)


def test_month_on_month_gap_gives_zero(spark):
    m = facts(spark, [(1, dt.date(2023, 1, 5), 100.0, 1.0), (1, dt.date(2023, 3, 5), 150.0, 1.0)])
    rows = {(r.year, r.month): r for r in measures.revenue_mom_measure(m).collect()}
    assert rows[(2023, 3)].prior_revenue is None and rows[(2023, 3)].revenue_mom_pct == 0.0
    assert rows[(2023, 1)].revenue_mom_pct == 0.0


def test_thirty_day_frame_counts_dates_present(spark):
    m = facts(spark, [(1, dt.date(2023, 1, 1), 10.0, 0.0), (1, dt.date(2023, 1, 30), 20.0, 0.0),
                      (1, dt.date(2023, 1, 31), 40.0, 0.0)])
    got = [r.revenue_30d_ma for r in measures.moving_average_measures(m).orderBy("date").collect()]
    assert got == [10.0, 15.0, 30.0]


def test_profitable_days_blank_when_none(spark):
    m = facts(spark, [(1, dt.date(2023, 1, 1), 1.0, 5.0)])
    assert measures.overview_cards(m).first().profitable_days is None


def test_year_filter_changes_scenario_means_only_where_it_should(spark):
    m = facts(spark, [(1, dt.date(2022, 1, 1), 1.0, 0.0), (1, dt.date(2023, 1, 1), 1.0, 0.0)])
    m = m.withColumn("btc_mined_daily", (m.year - 2021).cast("double"))
    by_year = {r.year: r.scenario_daily_revenue for r in scenarios.scenario_by_year(m).collect()}
    assert by_year == {2022: 30000.0, 2023: 60000.0}
    whole = scenarios.profit_at_price(m).filter("btc_price = 10000 AND rate_cents = 2").first()
    assert abs(whole.profit_at_price - (10000 * 1.5 * 0.93 - 100 * 0.02)) < 1e-9
