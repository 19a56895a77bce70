"""The revenue forecast on growth that is known exactly, across a halving."""

import datetime as dt
import math

import pytest

from rigledger.operators.forecast import revenue_forecast

START = dt.date(2024, 1, 1)


def test_trend_continues_within_the_reward_schedule(spark):
    def revenue(day):
        reward = 6.25 if day < dt.date(2024, 4, 20) else 3.125
        return reward * math.exp(5 + 0.001 * (day - START).days)

    days = [START + dt.timedelta(days=k) for k in range(0, 200, 4)]
    rows = [(1, day, revenue(day)) for day in days] + [(2, START, 50.0), (3, START, 0.0)]
    out = revenue_forecast(spark.createDataFrame(rows, "fleet_id long, date date, daily_revenue_usd double"), 10).collect()
    first = [r for r in out if r.fleet_id == 1]
    assert sorted(r.horizon_day for r in first) == list(range(1, 11))
    for r in first:
        assert r.date == days[-1] + dt.timedelta(days=r.horizon_day)
        assert r.forecast_revenue_usd == pytest.approx(revenue(r.date), rel=1e-6)
        assert 0 < r.lower_95_usd <= r.forecast_revenue_usd * (1 + 1e-9) and r.upper_95_usd >= r.lower_95_usd
    single = [r for r in out if r.fleet_id == 2]
    assert all(r.forecast_revenue_usd == pytest.approx(50) and r.upper_95_usd is None for r in single)
    assert not [r for r in out if r.fleet_id == 3]
