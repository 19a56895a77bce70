"""Forecast of daily revenue per fleet: a growth trend within the reward schedule, with a 95% band."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigledger.config import DEFAULT_PARAMS, MiningParams
from rigledger.operators.economics import block_reward


def revenue_forecast(master: DataFrame, horizon_days: int = 90, params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    """Each fleet's revenue for the days after its last fact.

    A halving cuts revenue at a known date, so the trend is fitted to revenue per coin of
    block reward, over all days with revenue, and scaled by the reward of the day forecast.  The
    line is fitted to logarithms: growth is relative, and neither line nor band goes below zero.
    The band is 1.96 residual standard errors wide on each side; a fleet with fewer than three days has none.
    """
    daily = (master.groupBy("fleet_id", "date").agg(F.sum("daily_revenue_usd").alias("revenue")).filter("revenue > 0")
             .withColumn("x", F.unix_date("date").cast("double"))
             .withColumn("y", F.ln(F.col("revenue") / block_reward(F.col("date"), params))))
    fit = daily.groupBy("fleet_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("date").alias("last_date"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    slope = F.coalesce(F.try_divide("sxy", "sxx"), F.lit(0.0))
    error = F.greatest(F.lit(0.0), F.col("syy") - slope * F.col("sxy"))
    fit = fit.withColumn("slope", slope).withColumn("se", F.when(F.col("n") > 2, F.sqrt(F.try_divide(error, F.col("n") - 2))))
    ahead = (fit.withColumn("horizon_day", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
             .withColumn("date", F.date_add("last_date", F.col("horizon_day"))))
    line = F.col("my") + F.col("slope") * (F.unix_date("date") - F.col("mx"))
    revenue = lambda shift: F.exp(line + shift) * block_reward(F.col("date"), params)
    return ahead.select(
        "fleet_id", "date", "horizon_day", revenue(F.lit(0.0)).alias("forecast_revenue_usd"),
        revenue(-1.96 * F.col("se")).alias("lower_95_usd"), revenue(1.96 * F.col("se")).alias("upper_95_usd"),
        F.col("n").alias("fitted_days"))
