"""Properties that hold between the queries over the landed tables."""

from pyspark.sql import functions as F

from rigledger.operators import analytics, measures, scenarios
from rigledger.operators.aggregates import accurate_sum
from rigledger.plans import build
from rigledger.sources.landed import read_all


def master(spark, root):
    return build.master_facts(read_all(spark, root)).cache()


def test_cost_components_and_day_counts(spark, sf0001):
    m = master(spark, sf0001)
    bad = m.filter(F.abs(F.col("daily_elec_cost_usd") + F.col("pool_fee_usd") + F.col("opex_other_usd")
                         - F.col("total_cost_usd")) > 0.0100001).count()
    assert bad == 0
    kpi = {r.fleet_id: r.total_days for r in analytics.kpi_summary(m).collect()}
    for table in (analytics.monthly_summary(m), analytics.halving_comparison(m),
                  analytics.reward_era_comparison(m)):
        days = {r.fleet_id: r.d for r in table.groupBy("fleet_id").agg(F.sum("days").alias("d")).collect()}
        assert days == kpi
    priced = {r.fleet_id: r.c for r in m.filter(F.col("btc_price_usd").isNotNull())
              .groupBy("fleet_id").agg(F.count("*").alias("c")).collect()}
    bands = {r.fleet_id: r.d for r in analytics.profitability_bands(m).groupBy("fleet_id")
             .agg(F.sum("days").alias("d")).collect()}
    assert bands == priced


def test_last_cumulative_profit_is_total_profit(spark, sf0001):
    m = master(spark, sf0001)
    total = {r.fleet_id: r.gross_profit for r in measures.overview_cards(m).collect()}
    cum = measures.cumulative_profit_measure(m)
    last = {r.fleet_id: r.v for r in cum.groupBy("fleet_id").agg(
        F.max_by("cumulative_profit", F.struct("year", "month")).alias("v")).collect()}
    assert set(total) == set(last)
    for k in total:
        assert abs(total[k] - last[k]) < 1e-6


def test_scenario_profit_monotone(spark, sf0001):
    s = scenarios.scenario_what_if(master(spark, sf0001))
    from pyspark.sql import Window
    by_price = Window.partitionBy("fleet_id", "rate_cents").orderBy("btc_price")
    by_rate = Window.partitionBy("fleet_id", "btc_price").orderBy("rate_cents")
    d = s.select(
        (F.col("scenario_daily_profit") - F.lag("scenario_daily_profit").over(by_price)).alias("dp"),
        (F.col("scenario_daily_profit") - F.lag("scenario_daily_profit").over(by_rate)).alias("dr"))
    assert d.filter(F.col("dp") <= 0).count() == 0
    assert d.filter(F.col("dr") >= 0).count() == 0


def test_accurate_sum_is_exact_and_partition_free(spark):
    import math
    import random
    rnd = random.Random(7)
    values = [round(rnd.uniform(-1e5, 1e5), 2) for _ in range(3000)] + [86138.18, 87539.89]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    want = math.fsum(values)
    for parts in (1, 3, 17):
        got = df.repartition(parts).agg(accurate_sum("x")).first()[0]
        assert got == want
    pair = spark.createDataFrame([(86138.18,), (87539.89,)], "x double").agg(accurate_sum("x"))
    assert pair.first()[0] == 86138.18 + 87539.89


def test_keyed_run_equals_separate_runs(spark, sf0001):
    m = master(spark, sf0001)
    together = {tuple(r) for r in analytics.monthly_summary(m).collect()}
    fleets = [r.fleet_id for r in m.select("fleet_id").distinct().collect()]
    apart = set()
    for f in fleets:
        apart |= {tuple(r) for r in analytics.monthly_summary(m.filter(F.col("fleet_id") == f)).collect()}
    assert together == apart
