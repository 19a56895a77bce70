"""Time measures against plain sums over dates, for made-up facts with gaps, nulls and repeated dates."""

import datetime as dt
import random

import pytest

from rigledger.operators.measures import time_measures

FIELDS = "fleet_id long, date date, daily_revenue_usd double, total_cost_usd double"


def month(date):
    return date.year * 12 + date.month - 1


def plain(facts, first, last):
    """Each figure straight from its definition."""
    out = {}
    for fleet in {f[0] for f in facts}:
        own = [f[1:] for f in facts if f[0] == fleet]
        between = lambda a, b: sum(r or 0 for d, r, _ in own if a <= month(d) < b)
        for grain, size in (("month", 1), ("quarter", 3), ("year", 12), ("total", last - first + 1)):
            for start in range(first, last + 1) if grain != "total" else [first]:
                dates = [d for d, _, _ in own if start <= month(d) < start + size]
                if (grain != "total" and start % size) or start + size - 1 > last or not dates:
                    continue
                end = max(dates)
                days = {}
                for d, r, c in own:
                    if end - dt.timedelta(days=29) <= d <= end:
                        days.setdefault(d, [0, 0])
                        days[d][0] += r or 0
                        days[d][1] += (r or 0) - c
                total, back = between(start, start + size), lambda n: between(start - n, start - n + size)
                change = lambda prior: (total - prior) / prior * 100 if prior else 0
                out[fleet, grain, dt.date(start // 12, start % 12 + 1, 1)] = (
                    end, total, sum((r or 0) - c for d, r, c in own if d <= end), sum(x for x, _ in days.values()) / len(days),
                    sum(x for _, x in days.values()) / len(days), change(back(1)), change(back(12)))
    return out


@pytest.mark.parametrize("start, end", [(dt.date(2022, 1, 1), dt.date(2028, 12, 31)), (dt.date(2023, 2, 1), dt.date(2024, 6, 30))])
def test_equals_plain_sums(spark, start, end):
    rng = random.Random(4)
    facts = [(fleet, dt.date(2022, 1, 1) + dt.timedelta(days=rng.randrange(1100)), round(rng.random() * 100, 2), round(rng.random() * 80, 2))
             for fleet in (1, 2) for _ in range(150)]
    facts += [facts[0], (3, dt.date(2023, 5, 5), 7.0, 2.0)]
    got = {(x.fleet_id, x.grain, x.period_start): tuple(x)[3:] for x in time_measures(spark.createDataFrame(facts, FIELDS), start, end).collect()}
    want = plain(facts, month(start), month(end))
    assert set(got) == set(want)
    for key in want:
        assert got[key][0] == want[key][0] and got[key][1:] == pytest.approx(want[key][1:], rel=1e-9, abs=1e-9)


def test_facts_without_values(spark):
    facts = spark.createDataFrame([(1, dt.date(2024, 1, 1), None, None)], FIELDS)
    assert {(x.grain, x.total_revenue, x.revenue_mom_pct) for x in time_measures(facts).collect()} == {
        (grain, None, 0.0) for grain in ("month", "quarter", "year", "total")}
    assert time_measures(facts.limit(0)).count() == 0
