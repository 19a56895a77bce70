"""Candle pages: JSON arrays of 12-item daily candles (fallback price feed)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigledger.sources.json_text import number, parsed, part, whole_number

# Positions inside one candle, in the feed's order.
CLOSE = 4
CLOSE_TIME = 6
QUOTE_VOLUME = 7

CANDLE_COLUMNS = ["fleet_id", "page_id", "page_no", "position", "close_time", "btc_price_usd",
                  "volume_usd"]


def candle_items(document: F.Column | str) -> F.Column:
    """The candles of a parsed payload; NULL unless it is one array that holds only arrays."""
    items = part(document, "", "array<array<variant>>")
    return F.when(F.forall(items, lambda candle: candle.isNotNull()), items)


def candle_rows(pages: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per candle: close price, close time (ms) and USD quote volume.

    A payload that is not a JSON array of arrays yields nothing.  An
    unparseable close is NULL, and so is a close time beyond BIGINT; an unparseable volume counts as 0.
    """
    documents = pages.select("fleet_id", "page_id", "page_no", parsed("payload").alias("document"))
    rows = documents.select("fleet_id", "page_id", "page_no",
                            F.posexplode_outer(candle_items("document")).alias("position", "c"))
    out = rows.filter("position IS NOT NULL").select(
        "fleet_id", "page_id", "page_no",
        F.col("position").cast("int").alias("position"),
        whole_number(F.get("c", F.lit(CLOSE_TIME))).alias("close_time"),
        number(F.get("c", F.lit(CLOSE))).alias("btc_price_usd"),
        F.coalesce(number(F.get("c", F.lit(QUOTE_VOLUME))), F.lit(0.0)).alias("volume_usd"),
    )
    if dedupe:
        out = out.dropDuplicates(["page_id", "position"])
    return out


def _candle_rows_sql() -> str:
    from rigledger.functions.sql_text import num
    return f"""
SELECT fleet_id, page_id, page_no, CAST(position AS INTEGER) AS position,
       TRY_CAST({num("json_extract_string(c, '$[6]')")} AS BIGINT) AS close_time,
       {num("json_extract_string(c, '$[4]')")} AS btc_price_usd,
       coalesce({num("json_extract_string(c, '$[7]')")}, 0.0) AS volume_usd
FROM (
  SELECT fleet_id, page_id, page_no,
         unnest(CAST(CAST(payload AS JSON) AS JSON[])) AS c,
         generate_subscripts(CAST(CAST(payload AS JSON) AS JSON[]), 1) - 1 AS position
  FROM (SELECT DISTINCT page_id, fleet_id, page_no, payload FROM candle_pages) p
  WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'
) items"""


# One row per candle of each distinct page.
CANDLE_ROWS_SQL = _candle_rows_sql()
