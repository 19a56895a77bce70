"""Market-chart pulls: JSON {"prices": [[ms, v]], "total_volumes": [[ms, v]], ...}."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigledger.sources.json_text import number, parsed, part, whole_number

TICK_COLUMNS = ["fleet_id", "pull_id", "landed_at", "series", "position", "timestamp_ms", "value"]


def _points(series: str, items: F.Column) -> F.Column:
    return F.coalesce(
        F.transform(items, lambda x, i: F.struct(
            F.lit(series).alias("series"), i.alias("position"), x.alias("item"))),
        F.array(),
    )


def good_document() -> F.Column:
    """The parsed payload of a pull answered with status 200, else NULL."""
    return parsed(F.when(F.col("http_status") == 200, F.col("payload")))


def market_ticks(pulls: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per price or volume point of each good pull.

    A payload is parsed once and both its lists are flattened by one generator, an outer one,
    as Spark would otherwise parse again to filter rows without points.  Instants and
    values beyond their type's range are NULL.  Pulls landed twice are identical; ``dedupe``
    keeps one copy of each (pull_id, series, position).  Aggregations that take the
    latest value per instant are insensitive to copies and can skip it.
    """
    documents = pulls.select("fleet_id", "pull_id", "landed_at", good_document().alias("document"))
    points = documents.select(
        "fleet_id", "pull_id", "landed_at",
        F.inline_outer(F.concat(_points("price", part("document", ".prices", "array<variant>")),
                                _points("volume", part("document", ".total_volumes", "array<variant>")))))
    ticks = points.filter("position IS NOT NULL").select(
        "fleet_id", "pull_id", "landed_at", "series",
        F.col("position").cast("int").alias("position"),
        whole_number("item", "$[0]").alias("timestamp_ms"),
        number("item", "$[1]").alias("value"),
    )
    if dedupe:
        ticks = ticks.dropDuplicates(["pull_id", "series", "position"])
    return ticks


def _market_ticks_sql() -> str:
    from rigledger.functions.sql_text import num
    return f"""
SELECT fleet_id, pull_id, landed_at, series, CAST(position AS INTEGER) AS position,
       TRY_CAST({num("json_extract_string(item, '$[0]')")} AS BIGINT) AS timestamp_ms,
       {num("json_extract_string(item, '$[1]')")} AS value
FROM (
  SELECT fleet_id, pull_id, landed_at, series,
         unnest(CAST(arr AS JSON[])) AS item,
         generate_subscripts(CAST(arr AS JSON[]), 1) - 1 AS position
  FROM (
    SELECT fleet_id, pull_id, landed_at, 'price' AS series,
           json_extract(payload, '$.prices') AS arr FROM good
    UNION ALL
    SELECT fleet_id, pull_id, landed_at, 'volume', json_extract(payload, '$.total_volumes') FROM good
  ) lists
  WHERE json_type(arr) = 'ARRAY'
) items"""


# One row per price or volume point of each distinct good market pull.
MARKET_TICKS_SQL = f"""
WITH good AS (
  SELECT DISTINCT pull_id, fleet_id, landed_at, http_status, payload FROM market_pulls
  WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
)
{_market_ticks_sql()}"""
