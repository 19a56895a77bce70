"""Daily price tables from the market chart and the candle fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigledger.config import DEFAULT_PARAMS, DateRange
from rigledger.functions import epoch_to_date, packed_order, round_half_even

PRICE_COLUMNS = ["fleet_id", "date", "btc_price_usd", "volume_usd"]


def landing_order() -> F.Column:
    """Orders pulls by landing time, then id, as a number, so that aggregations work by hash."""
    return packed_order((F.unix_micros("landed_at"), 18), ("pull_id", 19))


def latest_instants(ticks: DataFrame) -> DataFrame:
    """Per fleet and instant, the price and volume of the latest landed pull.

    A later landing revises an instant (ties: greater pull_id), and a NULL
    from that pull stands.  Both series come out of one aggregation, keyed
    by (fleet_id, timestamp_ms) and combined map-side, so pulls landed twice
    cost nothing extra.  Instants missing either series are dropped, as an
    inner join on the exact millisecond would.
    """
    order = landing_order()
    is_price = F.col("series") == "price"
    is_volume = F.col("series") == "volume"
    inst = (ticks.filter(F.col("timestamp_ms").isNotNull())
            .groupBy("fleet_id", "timestamp_ms")
            .agg(F.max_by(F.col("value"), F.when(is_price, order)).alias("price"),
                 F.max_by(F.col("value"), F.when(is_volume, order)).alias("volume"),
                 F.max(is_price.cast("int")).alias("has_price"),
                 F.max(is_volume.cast("int")).alias("has_volume")))
    return (inst.filter((F.col("has_price") == 1) & (F.col("has_volume") == 1))
            .select("fleet_id", "timestamp_ms", "price", "volume"))


def daily_price_chart(ticks: DataFrame) -> DataFrame:
    """First instant of each UTC day per fleet, price to cents and volume to whole dollars."""
    first = (latest_instants(ticks)
             .withColumn("date", epoch_to_date("timestamp_ms", "ms")).filter("date IS NOT NULL")
             .groupBy("fleet_id", "date")
             .agg(F.min_by("price", "timestamp_ms").alias("price"), F.min_by("volume", "timestamp_ms").alias("volume")))
    return first.select(
        "fleet_id", "date",
        round_half_even("price", 2).alias("btc_price_usd"),
        round_half_even("volume", 0).cast("bigint").alias("volume_usd"),
    )


def daily_price_candles(candles: DataFrame, dates: DateRange = DEFAULT_PARAMS.dates) -> DataFrame:
    """Per fleet and UTC close date: last non-null close and summed quote volume.

    The last close is ordered by close time, then page number, then position
    in the page.  Distinct pages that overlap both count toward volume.
    """
    order = F.when(F.col("btc_price_usd").isNotNull(),
                   packed_order(("close_time", 15), ("page_no", 10), ("position", 10)))
    days = (candles.filter(F.col("close_time").isNotNull())
            .withColumn("date", epoch_to_date("close_time", "ms"))
            .filter(F.col("date").between(F.lit(dates.start), F.lit(dates.end)))
            .groupBy("fleet_id", "date")
            .agg(F.max_by("btc_price_usd", order).alias("price"),
                 F.sum("volume_usd").alias("volume")))
    return days.select(
        "fleet_id", "date",
        round_half_even("price", 2).alias("btc_price_usd"),
        round_half_even("volume", 0).cast("bigint").alias("volume_usd"),
    )


def price_with_fallback(chart: DataFrame, candles: DataFrame) -> DataFrame:
    """Chart days for fleets the chart covers, candle days for every other fleet.

    A fleet never mixes the two sources.  Both sources are stacked and a
    window over each fleet's days (bounded by the calendar) tells whether
    the fleet has chart rows, so each feed is read and parsed once.
    """
    stacked = (chart.withColumn("source", F.lit("market_chart"))
               .unionByName(candles.withColumn("source", F.lit("candles"))))
    has_chart = F.max((F.col("source") == "market_chart").cast("int")).over(
        Window.partitionBy("fleet_id"))
    return (stacked.withColumn("_has_chart", has_chart)
            .filter((F.col("source") == "market_chart") | (F.col("_has_chart") == 0))
            .drop("_has_chart"))


def _daily_price_sql() -> tuple[str, str, str]:
    from rigledger.functions.sql_text import rnd, utc_date, with_ctes
    from rigledger.sources.candles import CANDLE_ROWS_SQL
    from rigledger.sources.market_chart import MARKET_TICKS_SQL

    chart = f"""
SELECT fleet_id, date, {rnd("price", 2)} AS btc_price_usd,
       CAST({rnd("volume", 0)} AS BIGINT) AS volume_usd
FROM (
  SELECT *, row_number() OVER (PARTITION BY fleet_id, date ORDER BY timestamp_ms) AS rn
  FROM (
    SELECT p.fleet_id, p.timestamp_ms, p.value AS price, v.value AS volume,
           {utc_date("p.timestamp_ms", 86400000)} AS date
    FROM latest p JOIN latest v
      ON p.fleet_id = v.fleet_id AND p.timestamp_ms = v.timestamp_ms
     AND p.series = 'price' AND v.series = 'volume'
  ) inst WHERE date IS NOT NULL
) f WHERE rn = 1"""
    latest = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY fleet_id, series, timestamp_ms
                               ORDER BY landed_at DESC, pull_id DESC) AS rn
  FROM ticks WHERE timestamp_ms IS NOT NULL
) t WHERE rn = 1"""
    candles = f"""
SELECT fleet_id, date,
       {rnd("max(CASE WHEN rn = 1 AND btc_price_usd IS NOT NULL THEN btc_price_usd END)", 2)}
         AS btc_price_usd,
       CAST({rnd("sum(volume_usd)", 0)} AS BIGINT) AS volume_usd
FROM (
  SELECT *, row_number() OVER (PARTITION BY fleet_id, date
           ORDER BY (btc_price_usd IS NULL), close_time DESC, page_no DESC, position DESC) AS rn
  FROM (SELECT *, {utc_date("close_time", 86400000)} AS date FROM candle_rows
        WHERE close_time IS NOT NULL) c
  WHERE date BETWEEN DATE '2022-01-01' AND DATE '2028-12-31'
) c
GROUP BY fleet_id, date"""
    chart_sql = with_ctes(("ticks", MARKET_TICKS_SQL), ("latest", latest), body=chart)
    candles_sql = with_ctes(("candle_rows", CANDLE_ROWS_SQL), body=candles)
    history = with_ctes(
        ("chart", chart_sql), ("candles", candles_sql),
        body="""
SELECT fleet_id, date, btc_price_usd, volume_usd, 'market_chart' AS source FROM chart
UNION ALL
SELECT fleet_id, date, btc_price_usd, volume_usd, 'candles' FROM candles
WHERE fleet_id NOT IN (SELECT DISTINCT fleet_id FROM chart)""")
    return chart_sql, candles_sql, history


# Daily first-instant price per fleet from the market chart, daily candle close
# per fleet, and the price table that falls back to candles per fleet.
DAILY_PRICE_CHART_SQL, DAILY_PRICE_CANDLES_SQL, PRICE_HISTORY_SQL = _daily_price_sql()
