"""Network-chart pulls: JSON {"values": [{"x": s, "y": v} or [s, v], ...]}."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigledger.sources.json_text import number, part, whole_number
from rigledger.sources.market_chart import good_document

POINT_COLUMNS = ["fleet_id", "pull_id", "metric", "landed_at", "position", "timestamp_s", "value"]


def point_items(document: F.Column | str) -> F.Column:
    """The items of a parsed payload's list of values."""
    return part(document, ".values", "array<variant>")


def instant(item: F.Column | str) -> F.Column:
    """Epoch seconds of an item given as {x, y} or as [x, y]."""
    return F.coalesce(whole_number(item, "$.x"), whole_number(item, "$[0]"))


def reading(item: F.Column | str) -> F.Column:
    return F.coalesce(number(item, "$.y"), number(item, "$[1]"))


def network_points(pulls: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per item of the values list of each good pull; numbers beyond their type's range are NULL."""
    documents = pulls.select("fleet_id", "pull_id", "metric", "landed_at", good_document().alias("document"))
    items = documents.select("fleet_id", "pull_id", "metric", "landed_at",
                             F.posexplode_outer(point_items("document")).alias("position", "item"))
    points = items.filter("position IS NOT NULL").select(
        "fleet_id", "pull_id", "metric", "landed_at",
        F.col("position").cast("int").alias("position"),
        instant("item").alias("timestamp_s"),
        reading("item").alias("value"),
    )
    if dedupe:
        points = points.dropDuplicates(["pull_id", "position"])
    return points


def _network_points_sql() -> str:
    from rigledger.functions.sql_text import num
    x = ("(CASE WHEN json_type(item) = 'ARRAY' THEN json_extract_string(item, '$[0]') "
         "ELSE json_extract_string(item, '$.x') END)")
    y = ("(CASE WHEN json_type(item) = 'ARRAY' THEN json_extract_string(item, '$[1]') "
         "ELSE json_extract_string(item, '$.y') END)")
    return f"""
SELECT fleet_id, pull_id, metric, landed_at, CAST(position AS INTEGER) AS position,
       TRY_CAST({num(x)} AS BIGINT) AS timestamp_s, {num(y)} AS value
FROM (
  SELECT fleet_id, pull_id, metric, landed_at,
         unnest(CAST(json_extract(payload, '$.values') AS JSON[])) AS item,
         generate_subscripts(CAST(json_extract(payload, '$.values') AS JSON[]), 1) - 1 AS position
  FROM (SELECT DISTINCT pull_id, fleet_id, metric, landed_at, http_status, payload
        FROM network_pulls
        WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT') g
  WHERE json_type(payload, '$.values') = 'ARRAY'
) items"""


# One row per sampled point of each distinct good network pull.
NETWORK_POINTS_SQL = _network_points_sql()
