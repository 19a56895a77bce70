"""Streaming upserts of the daily tables as landed pulls and reports arrive.

Each job reads its landed tables with the Parquet file stream source, in any
number of micro-batches.  ``foreachBatch`` merges a batch into small state
tables (the latest value per instant, the distinct candles, the current
report per miner) and recomputes the output only for the fleets, or fleets
and dates, that the batch touches.  State and output are stored in buckets of
fleets: a batch reads and writes only the buckets of its own fleets, and all its
tables appear together as one version.  The source offsets live in the query
checkpoint.  A batch replayed after a stop finds that its version is already
there and changes nothing, so restarts neither lose nor duplicate input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigledger.config import DEFAULT_PARAMS, MiningParams
from rigledger.functions import epoch_to_date
from rigledger.operators import economics, fleet, network, prices
from rigledger.operators.quality import quarantined_market_pulls, quarantined_pages
from rigledger.plans.outputs import FLEET_SCHEMA, MASTER_SCHEMA, NETWORK_SCHEMA, PRICE_SCHEMA
from rigledger.sources.candles import candle_rows
from rigledger.sources.landed import SCHEMAS
from rigledger.sources.market_chart import market_ticks
from rigledger.sources.network_chart import network_points
from rigledger.sources.store import Store, Version

INSTANTS = T.StructType([
    T.StructField("fleet_id", T.LongType()), T.StructField("pull_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("series", T.StringType()),
    T.StructField("timestamp_ms", T.LongType()), T.StructField("value", T.DoubleType())])

CANDLES = T.StructType([
    T.StructField("fleet_id", T.LongType()), T.StructField("page_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()), T.StructField("position", T.IntegerType()),
    T.StructField("close_time", T.LongType()), T.StructField("btc_price_usd", T.DoubleType()),
    T.StructField("volume_usd", T.DoubleType())])

POINTS = T.StructType([
    T.StructField("fleet_id", T.LongType()), T.StructField("pull_id", T.LongType()),
    T.StructField("metric", T.StringType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("timestamp_s", T.LongType()), T.StructField("value", T.DoubleType())])

REPORTS = SCHEMAS["miner_reports"]

# Every landed table rides one stream in a common envelope; columns a table lacks are NULL.
ENVELOPE = T.StructType([T.StructField("feed", T.StringType())] + [
    T.StructField(f.name, f.dataType) for f in (
        list(SCHEMAS["market_pulls"].fields)
        + [f for f in SCHEMAS["candle_pages"].fields if f.name in ("page_id", "page_no")]
        + [f for f in SCHEMAS["network_pulls"].fields if f.name == "metric"]
        + [f for f in REPORTS.fields if f.name not in ("fleet_id",)])])


def _enveloped(df: DataFrame, feed: str) -> DataFrame:
    cols = set(df.columns)
    return df.select(F.lit(feed).alias("feed"), *[
        (F.col(f.name) if f.name in cols else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in ENVELOPE.fields[1:]])


def landed_stream(spark: SparkSession, paths: dict[str, str], max_files: int | None) -> DataFrame:
    """One stream of the landed tables named in ``paths`` (table name -> folder, or one file).

    A folder streams every Parquet file that lands in it.  A single file is
    given to the source as a glob matching only that file, so that the
    source's base path is its folder.
    """
    streams = []
    for name, path in paths.items():
        reader = spark.readStream.schema(SCHEMAS[name])
        path = path.rstrip("/")
        if path.endswith(".parquet"):
            path = path[:-1] + "[t]"
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        streams.append(_enveloped(reader.parquet(path), name))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def _part(batch: DataFrame, feed: str) -> DataFrame:
    names = [f.name for f in SCHEMAS[feed].fields]
    return batch.filter(F.col("feed") == feed).select(*names)


def merge_instants(old: DataFrame, market: DataFrame) -> DataFrame:
    """Latest value per fleet, series and instant over the stored state and the new pulls."""
    ticks = market_ticks(market, dedupe=False).filter(F.col("timestamp_ms").isNotNull())
    both = old.unionByName(ticks.select(*INSTANTS.fieldNames()))
    latest = both.groupBy("fleet_id", "series", "timestamp_ms").agg(
        F.max_by(F.struct("pull_id", "landed_at", "value"), F.struct("landed_at", "pull_id")).alias("v"))
    return latest.select("fleet_id", "v.pull_id", "v.landed_at", "series", "timestamp_ms", "v.value")


def merge_candles(old: DataFrame, pages: DataFrame) -> DataFrame:
    return old.unionByName(candle_rows(pages, dedupe=False)).dropDuplicates(["page_id", "position"])


def merge_points(old: DataFrame, pulls: DataFrame) -> DataFrame:
    pts = network_points(pulls, dedupe=False).filter(F.col("timestamp_s").isNotNull())
    both = old.unionByName(pts.select(*POINTS.fieldNames()))
    latest = both.groupBy("fleet_id", "metric", "timestamp_s").agg(
        F.max_by(F.struct("pull_id", "landed_at", "value"), F.struct("landed_at", "pull_id")).alias("v"))
    return latest.select("fleet_id", "v.pull_id", "metric", "v.landed_at", "timestamp_s", "v.value")


def merge_reports(old: DataFrame, reports: DataFrame) -> DataFrame:
    """The latest report per miner over the stored reports and the new ones."""
    cur = fleet.current_reports(old.unionByName(reports.select(*REPORTS.fieldNames())))
    return cur.select(*REPORTS.fieldNames())


def _replace(old: DataFrame, fresh: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    return old.join(keys, on, "left_anti").unionByName(fresh)


class Batch:
    """One micro-batch's changes to a store: the buckets of its fleets, read as they were and written anew."""

    def __init__(self, store: Store, base: Version, fleets: DataFrame):
        self.store, self.base, self.touched, self.changes = store, base, store.buckets_of(fleets), {}

    def old(self, table: str, schema: T.StructType) -> DataFrame:
        return self.store.read(table, schema, self.base, self.touched)

    def keep(self, table: str, schema: T.StructType, rows: DataFrame) -> DataFrame:
        """Stages the touched buckets' new rows and returns them read back, which cuts the lineage."""
        places = self.store.stage(table, rows)
        self.changes[table] = self.touched, places
        return self.store.at(places, schema)


def _run(spark: SparkSession, stream: DataFrame, checkpoint: str, store_root: str, change: Callable[[Batch, DataFrame, DataFrame], None],
         affected: Callable[[Store, Version, DataFrame], DataFrame] | None = None) -> Store:
    """Runs the stream to the end of what has landed; `change` gets the batch's changes, its rows and the fleets it affects."""
    store = Store(spark, store_root)

    def step(rows: DataFrame, batch_id: int) -> None:
        base, name = store.latest(), f"batch {batch_id}"
        if base.step == name:
            return
        fleets = rows.select("fleet_id")
        fleets = (fleets.union(affected(store, base, rows)) if affected else fleets).distinct().persist()
        try:
            changes = Batch(store, base, fleets)
            change(changes, rows, fleets)
            if not store.commit(base, changes.changes, name):
                raise RuntimeError(f"another run writes to {store_root}")
        finally:
            fleets.unpersist()

    query = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step).trigger(availableNow=True).start())
    query.awaitTermination()
    return store


def _former_fleets(store: Store, base: Version, rows: DataFrame) -> DataFrame:
    """Fleets that a miner of the batch was stored with; a miner reported by another fleet leaves them."""
    reported = _part(rows, "miner_reports").select("miner_key").distinct()
    return store.read("reports", REPORTS, base).join(reported, "miner_key", "left_semi").select("fleet_id")


QUARANTINE = T.StructType([T.StructField(name, kind()) for name, kind in (
    ("feed", T.StringType), ("pull_id", T.LongType), ("fleet_id", T.LongType), ("landed_at", T.TimestampType),
    ("http_status", T.IntegerType), ("reason", T.StringType), ("payload", T.StringType))])


def price_stream_upsert(spark: SparkSession, market_path: str, candle_path: str, store_root: str,
                        checkpoint: str, params: MiningParams = DEFAULT_PARAMS,
                        max_files: int | None = None) -> DataFrame:
    """Keeps the daily price table current; returns the stored table after all input is processed.

    A fleet's days are recomputed whenever a batch carries any of its pulls
    or pages, so a fleet whose first market pull arrives after its candles
    switches wholly to the market chart.  Pulls and pages that failed or can't be read are kept apart in `quarantine`.
    """
    def change(batch: Batch, rows: DataFrame, fleets: DataFrame) -> None:
        pulls, pages = _part(rows, "market_pulls"), _part(rows, "candle_pages")
        inst = batch.keep("instants", INSTANTS, merge_instants(batch.old("instants", INSTANTS), pulls))
        cand = batch.keep("candles", CANDLES, merge_candles(batch.old("candles", CANDLES), pages))
        bad = quarantined_market_pulls(pulls).unionByName(quarantined_pages(pages))
        batch.keep("quarantine", QUARANTINE, batch.old("quarantine", QUARANTINE).unionByName(bad).dropDuplicates(["feed", "pull_id"]))
        fresh = prices.price_with_fallback(
            prices.daily_price_chart(inst.join(fleets, "fleet_id", "left_semi")),
            prices.daily_price_candles(cand.join(fleets, "fleet_id", "left_semi"), params.dates))
        batch.keep("price_history", PRICE_SCHEMA, _replace(batch.old("price_history", PRICE_SCHEMA), fresh, fleets, ["fleet_id"]))

    stream = landed_stream(spark, {"market_pulls": market_path, "candle_pages": candle_path}, max_files)
    return _run(spark, stream, checkpoint, store_root, change).read("price_history", PRICE_SCHEMA)


def network_stream_upsert(spark: SparkSession, network_path: str, store_root: str, checkpoint: str,
                          params: MiningParams = DEFAULT_PARAMS,
                          max_files: int | None = None) -> DataFrame:
    """Keeps the daily network table current, recomputing only the fleet dates a batch touches."""
    def change(batch: Batch, rows: DataFrame, fleets: DataFrame) -> None:
        pulls, day = _part(rows, "network_pulls"), epoch_to_date("timestamp_s", "s")
        points = batch.keep("points", POINTS, merge_points(batch.old("points", POINTS), pulls))
        touched = (network_points(pulls, dedupe=False).select("fleet_id", day.alias("date")).filter("date IS NOT NULL").distinct())
        fresh = network.network_history(
            points.withColumn("date", day).join(touched, ["fleet_id", "date"], "left_semi").drop("date"), params.dates)
        old = batch.old("network_history", NETWORK_SCHEMA)
        batch.keep("network_history", NETWORK_SCHEMA, _replace(old, fresh, touched, ["fleet_id", "date"]))

    stream = landed_stream(spark, {"network_pulls": network_path}, max_files)
    return _run(spark, stream, checkpoint, store_root, change).read("network_history", NETWORK_SCHEMA)


def inventory_upsert(spark: SparkSession, reports_path: str, store_root: str, checkpoint: str,
                     max_files: int | None = None) -> DataFrame:
    """Merges miner reports into the stored inventory by miner_key; a later report wins.

    The stored state keeps each miner's reported_at, so an equal or older
    report changes nothing and the order of batches does not matter.
    """
    def change(batch: Batch, rows: DataFrame, fleets: DataFrame) -> None:
        reports = batch.keep("reports", REPORTS, merge_reports(batch.old("reports", REPORTS), _part(rows, "miner_reports")))
        batch.keep("miner_fleet", FLEET_SCHEMA, fleet.publish_fleet(reports))

    stream = landed_stream(spark, {"miner_reports": reports_path}, max_files)
    return _run(spark, stream, checkpoint, store_root, change, _former_fleets).read("miner_fleet", FLEET_SCHEMA)


def master_stream_refresh(spark: SparkSession, paths: dict[str, str], store_root: str,
                          checkpoint: str, params: MiningParams = DEFAULT_PARAMS,
                          max_files: int | None = None) -> DataFrame:
    """Keeps the fact table current as any of the four landed tables grows.

    ``paths`` maps each landed table name to its file or folder.  Every
    fleet that a batch touches, through a feed pull, a candle page or an
    inventory report, has its fact rows rebuilt from the merged state; the
    rows of all other fleets stay, and so do the files of buckets without such a fleet.
    """
    def change(batch: Batch, rows: DataFrame, fleets: DataFrame) -> None:
        def merged(table, schema, merge, feed):
            return batch.keep(table, schema, merge(batch.old(table, schema), _part(rows, feed))).join(fleets, "fleet_id", "left_semi")

        instants = merged("instants", INSTANTS, merge_instants, "market_pulls")
        candles = merged("candles", CANDLES, merge_candles, "candle_pages")
        points = merged("points", POINTS, merge_points, "network_pulls")
        reports = merged("reports", REPORTS, merge_reports, "miner_reports")
        price = prices.price_with_fallback(prices.daily_price_chart(instants), prices.daily_price_candles(candles, params.dates))
        fresh = economics.build_master(price, network.network_history(points, params.dates), fleet.fleet_totals(reports), params)
        batch.keep("master_facts", MASTER_SCHEMA, _replace(batch.old("master_facts", MASTER_SCHEMA), fresh, fleets, ["fleet_id"]))

    return _run(spark, landed_stream(spark, paths, max_files), checkpoint, store_root, change, _former_fleets).read("master_facts", MASTER_SCHEMA)
