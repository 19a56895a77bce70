"""Daily network hashrate and difficulty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigledger.config import DEFAULT_PARAMS, DateRange
from rigledger.functions import epoch_to_date, round_half_even
from rigledger.operators.prices import landing_order

NETWORK_COLUMNS = ["fleet_id", "date", "network_hashrate_ths", "difficulty"]


def latest_points(points: DataFrame) -> DataFrame:
    """Per fleet, metric and instant, the value of the latest landed pull (ties: greater pull_id)."""
    return (points.filter(F.col("timestamp_s").isNotNull())
            .groupBy("fleet_id", "metric", "timestamp_s")
            .agg(F.max_by("value", landing_order()).alias("value")))


def network_history(points: DataFrame, dates: DateRange = DEFAULT_PARAMS.dates) -> DataFrame:
    """Pairs every hashrate point with every difficulty point of the same fleet and date.

    Two points of each metric on one date give four rows; dates lacking a
    metric and points without a value are dropped.  Both metrics are
    rounded to whole numbers, half to even.  One aggregation per fleet and
    date gathers both metrics' values, whose number is bounded by the points
    a feed samples per day, and the pairs are generated beside it, so the
    feed is read once and no join is planned.
    """
    latest = (latest_points(points)
              .filter(F.col("value").isNotNull())
              .withColumn("date", epoch_to_date("timestamp_s", "s"))
              .filter(F.col("date").between(F.lit(dates.start), F.lit(dates.end))))
    metric = F.col("metric")
    per_day = latest.groupBy("fleet_id", "date").agg(
        F.collect_list(F.when(metric == "hash-rate", F.col("value"))).alias("h"),
        F.collect_list(F.when(metric == "difficulty", F.col("value"))).alias("d"))
    pairs = (per_day.withColumn("network_hashrate_ths", F.explode("h"))
             .withColumn("difficulty", F.explode("d")))
    return pairs.select(
        "fleet_id", "date",
        round_half_even("network_hashrate_ths", 0).alias("network_hashrate_ths"),
        round_half_even("difficulty", 0).alias("difficulty"),
    )


def _network_history_sql() -> str:
    from rigledger.functions.sql_text import rnd, utc_date, with_ctes
    from rigledger.sources.network_chart import NETWORK_POINTS_SQL
    latest = f"""
SELECT fleet_id, metric, value, {utc_date("timestamp_s", 86400)} AS date FROM (
  SELECT *, row_number() OVER (PARTITION BY fleet_id, metric, timestamp_s
                               ORDER BY landed_at DESC, pull_id DESC) AS rn
  FROM points WHERE timestamp_s IS NOT NULL
) t WHERE rn = 1"""
    body = f"""
SELECT h.fleet_id, h.date, {rnd("h.value", 0)} AS network_hashrate_ths,
       {rnd("d.value", 0)} AS difficulty
FROM latest h JOIN latest d ON h.fleet_id = d.fleet_id AND h.date = d.date
WHERE h.metric = 'hash-rate' AND d.metric = 'difficulty'
  AND h.value IS NOT NULL AND d.value IS NOT NULL
  AND h.date BETWEEN DATE '2022-01-01' AND DATE '2028-12-31'"""
    return with_ctes(("points", NETWORK_POINTS_SQL), ("latest", latest), body=body)


# Daily network table: every hashrate point paired with every difficulty point of its date.
NETWORK_HISTORY_SQL = _network_history_sql()
