"""Declared schemas and readers of the four landed input tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKET_PULLS = T.StructType([
    T.StructField("pull_id", T.LongType()),
    T.StructField("fleet_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

CANDLE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fleet_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

NETWORK_PULLS = T.StructType([
    T.StructField("pull_id", T.LongType()),
    T.StructField("fleet_id", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

MINER_REPORTS = T.StructType([
    T.StructField("miner_key", T.LongType()),
    T.StructField("fleet_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("unit_no", T.IntegerType()),
    T.StructField("hashrate_ths", T.DoubleType()),
    T.StructField("power_watts", T.DoubleType()),
    T.StructField("location", T.StringType()),
    T.StructField("elec_cost_kwh", T.DoubleType()),
    T.StructField("install_date", T.DateType()),
    T.StructField("reported_at", T.TimestampType()),
])

HARDWARE_PRICES = T.StructType([
    T.StructField("price_id", T.LongType()),
    T.StructField("fleet_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("unit_price_usd", T.DoubleType()),
    T.StructField("stated_at", T.TimestampType()),
])

SCHEMAS = {
    "hardware_prices": HARDWARE_PRICES,
    "market_pulls": MARKET_PULLS,
    "candle_pages": CANDLE_PAGES,
    "network_pulls": NETWORK_PULLS,
    "miner_reports": MINER_REPORTS,
}


class Landed(NamedTuple):
    market_pulls: DataFrame
    candle_pages: DataFrame
    network_pulls: DataFrame
    miner_reports: DataFrame


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table under ``root`` with its declared schema; a missing table is an error."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_all(spark: SparkSession, root: str) -> Landed:
    return Landed(*(read_landed(spark, root, name) for name in Landed._fields))
