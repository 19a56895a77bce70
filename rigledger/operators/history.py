"""How reported results changed since, and which feed days are still to be pulled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigledger.config import DEFAULT_PARAMS, DateRange
from rigledger.functions import round_half_even
from rigledger.operators.aggregates import accurate_sum0


def month_restatement(then: DataFrame, now: DataFrame, as_of) -> DataFrame:
    """Per fleet and month, facts reported at a past moment beside today's, for the days before it."""
    rows = (then.withColumn("old", F.lit(True)).unionByName(now.withColumn("old", F.lit(False)))
            .filter(F.col("date") < F.lit(as_of.date())))
    side = lambda old, column: accurate_sum0(F.when(F.col("old") == old, F.col(column)))
    months = rows.groupBy("fleet_id", "year", "month").agg(
        F.count_if("old").alias("facts_then"), F.count_if(~F.col("old")).alias("facts_now"),
        side(True, "daily_revenue_usd").alias("r0"), side(False, "daily_revenue_usd").alias("r1"),
        side(True, "gross_profit_usd").alias("p0"), side(False, "gross_profit_usd").alias("p1"))
    money = lambda value, name: round_half_even(value, 2).alias(name)
    r0, r1, p0, p1 = map(F.col, ("r0", "r1", "p0", "p1"))
    return months.select(
        "fleet_id", "year", "month", "facts_then", "facts_now", money(r0, "revenue_then"), money(r1, "revenue_now"),
        money(r1 - r0, "revenue_change"), money(p0, "profit_then"), money(p1, "profit_now"), money(p1 - p0, "profit_change"))


def backfill_plan(price: DataFrame, network: DataFrame, fleets: DataFrame,
                  dates: DateRange = DEFAULT_PARAMS.dates) -> DataFrame:
    """Per fleet and feed, runs of days that other fleets have and it lacks.

    A fleet's days of a feed form an array bounded by the calendar, and so do the days expected of
    a feed, so the comparison never pairs fleets with each other.
    """
    present = (price.filter(F.col("btc_price_usd").isNotNull() & F.col("date").between(F.lit(dates.start), F.lit(dates.end)))
               .select("fleet_id", F.lit("price").alias("feed"), "date")
               .unionByName(network.select("fleet_id", F.lit("network").alias("feed"), "date")))
    held = present.groupBy("fleet_id").pivot("feed", ["price", "network"]).agg(F.collect_set("date"))
    expected = present.groupBy("feed").agg(F.array_sort(F.collect_set("date")).alias("expected"))
    none = F.array().cast("array<date>")
    every = fleets.select("fleet_id").join(held, "fleet_id", "left").select(
        "fleet_id", F.inline(F.array(*(F.struct(F.lit(feed).alias("feed"), F.coalesce(feed, none).alias("own"), F.coalesce(other, none).alias("other"))
                                       for feed, other in (("price", "network"), ("network", "price"))))))
    days = every.join(F.broadcast(expected), "feed").select("fleet_id", "feed", "own", "other", F.posexplode("expected").alias("place", "date"))
    days = days.filter(~F.array_contains("own", F.col("date"))).select(
        "fleet_id", "feed", "place", "date", F.array_contains("other", F.col("date")).alias("restorable"))
    run = F.col("place") - F.row_number().over(Window.partitionBy("fleet_id", "feed").orderBy("place"))
    return days.withColumn("run", run).groupBy("fleet_id", "feed", "run").agg(
        F.min("date").alias("from_date"), F.max("date").alias("to_date"), F.count(F.lit(1)).alias("missing_days"),
        F.count_if("restorable").alias("restorable_days")).drop("run")
