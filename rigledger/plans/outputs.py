"""Batch jobs that write tables: collection, the analysis run, the dashboard model and fleet rebuilds."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigledger.config import DEFAULT_PARAMS, MiningParams
from rigledger.operators import analytics, economics, fleet, scenarios
from rigledger.plans import build
from rigledger.sources.landed import Landed, read_all
from rigledger.sources.store import Store

PRICE_SCHEMA = T.StructType([
    T.StructField("fleet_id", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("btc_price_usd", T.DoubleType()), T.StructField("volume_usd", T.LongType()),
    T.StructField("source", T.StringType())])

NETWORK_SCHEMA = T.StructType([
    T.StructField("fleet_id", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("network_hashrate_ths", T.DoubleType()), T.StructField("difficulty", T.DoubleType())])

FLEET_SCHEMA = T.StructType([
    T.StructField("fleet_id", T.LongType()), T.StructField("miner_key", T.LongType()),
    T.StructField("miner_id", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("hashrate_ths", T.DoubleType()), T.StructField("power_watts", T.DoubleType()),
    T.StructField("efficiency_w_th", T.DoubleType()), T.StructField("location", T.StringType()),
    T.StructField("elec_cost_kwh", T.DoubleType()), T.StructField("install_date", T.DateType())])

_MASTER_TYPES = {"fleet_id": T.LongType(), "date": T.DateType(), "volume_usd": T.LongType(),
                 "is_profitable": T.IntegerType(), "total_miners": T.LongType(),
                 "year": T.IntegerType(), "month": T.IntegerType(), "month_name": T.StringType(),
                 "quarter": T.StringType()}
MASTER_SCHEMA = T.StructType([T.StructField(c, _MASTER_TYPES.get(c, T.DoubleType()))
                              for c in economics.MASTER_COLUMNS])

_MONTHLY_INTS = {"fleet_id": T.LongType(), "year": T.IntegerType(), "month": T.IntegerType(),
                 "month_name": T.StringType(), "days": T.LongType(), "profitable_days": T.LongType()}
MONTHLY_COLUMNS = [
    "fleet_id", "year", "month", "month_name", "days", "profitable_days", "total_revenue",
    "total_cost", "elec_cost", "pool_fees", "other_opex", "gross_profit", "btc_mined",
    "avg_btc_price", "max_btc_price", "min_btc_price", "avg_breakeven", "avg_hashrate",
    "avg_difficulty", "avg_roi", "total_kwh", "avg_rev_kwh", "profit_margin_pct",
    "profitability_rate_pct", "elec_pct_of_cost", "cost_per_btc", "revenue_per_btc",
    "breakeven_gap_pct", "revenue_mom_pct", "profit_mom_pct", "price_mom_pct",
    "cumulative_profit", "cumulative_revenue"]
MONTHLY_SCHEMA = T.StructType([T.StructField(c, _MONTHLY_INTS.get(c, T.DoubleType()))
                               for c in MONTHLY_COLUMNS])

COST_SCHEMA = T.StructType(
    [T.StructField("fleet_id", T.LongType()), T.StructField("month_name", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in
       ["electricity", "pool_fees", "other_opex", "total_cost", "revenue"]]
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in ["elec_pct", "pool_pct", "other_pct"]])

SENSITIVITY_SCHEMA = T.StructType(
    [T.StructField("fleet_id", T.LongType()), T.StructField("btc_price", T.LongType()),
     T.StructField("electricity_cost_kwh", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in
       ["daily_revenue", "daily_cost", "daily_profit", "margin_pct", "breakeven_price"]]
    + [T.StructField("is_profitable", T.IntegerType())])

COUNT_SCHEMA = "output string, rows bigint"


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _counts(spark: SparkSession, counts: list[tuple[str, int]], first: str = "output") -> DataFrame:
    return spark.createDataFrame(counts, f"{first} string, rows bigint")


def collect_mining_data(spark: SparkSession, landed_root: str, out_root: str,
                        params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    """Turns the landed tables into the price, network, fleet and fact tables and writes them.

    Each table replaces its earlier version.  The fact table is built from
    the price and network tables just written, so the JSON feeds are parsed
    once; the fleet totals come from the raw (unrounded) current reports.
    A missing landed table fails before anything is written.
    """
    landed = read_all(spark, landed_root)
    paths = {n: _path(out_root, n) for n in
             ("price_history", "network_history", "miner_fleet", "master_facts")}
    build.price_history(landed, params).write.mode("overwrite").parquet(paths["price_history"])
    build.network_history(landed, params).write.mode("overwrite").parquet(paths["network_history"])
    current = fleet.current_reports(landed.miner_reports)
    fleet.publish_fleet(current).write.mode("overwrite").parquet(paths["miner_fleet"])
    price = spark.read.schema(PRICE_SCHEMA).parquet(paths["price_history"])
    network = spark.read.schema(NETWORK_SCHEMA).parquet(paths["network_history"])
    master = economics.build_master(price, network, fleet.fleet_totals(current), params)
    master.write.mode("overwrite").parquet(paths["master_facts"])
    return _counts(spark, [(n, spark.read.parquet(p).count()) for n, p in paths.items()])


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact table with its declared schema; a missing table is an error."""
    return spark.read.schema(MASTER_SCHEMA).parquet(path)


def fleet_report(kpis: DataFrame, halving: DataFrame, bands: DataFrame) -> DataFrame:
    """One row per fleet with a summary in sentences: result, coin price, halving and the best price ranges."""
    ranges = analytics.top_price_bands(bands).groupBy("fleet_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "price_band_label", "avg_profit"))),
        lambda x: F.format_string("%s (%,.0f USD a day)", x["price_band_label"], x["avg_profit"])), ", ").alias("ranges"))
    rows = kpis.join(analytics.halving_revenue_change(halving), "fleet_id", "left").join(ranges, "fleet_id", "left")
    sentence = lambda text, *columns: F.when(sum(F.col(x).isNull().cast("int") for x in columns) == 0, F.format_string(text, *columns))
    return rows.select("fleet_id", F.concat_ws(
        " ",
        sentence("Over %s this fleet mined %.4f coins.", "period", "total_btc_mined"),
        sentence("It took in %,.2f USD, spent %,.2f USD and was left with %,.2f USD.",
                 "total_revenue_usd", "total_cost_usd", "gross_profit_usd"),
        sentence("%d of %d days paid off.", "profitable_days", "total_days"),
        sentence("Coins sold at %,.2f USD on average and had to reach %,.2f USD.", "avg_btc_price_usd", "avg_breakeven_price"),
        sentence("The halving changed daily revenue by %.1f%%.", "revenue_change_pct"),
        sentence("Most was earned at these coin prices: %s.", "ranges")).alias("report"))


def mining_analysis_run(spark: SparkSession, facts_path: str, out_root: str,
                        params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    """From the stored fact table, writes the KPI JSON, seven analysis tables and a table of reports.

    The fact table is read once and kept in memory (spilling to disk) for
    the eight outputs.  Each output replaces its earlier version.
    """
    master = read_master(spark, facts_path).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kpis = analytics.kpi_summary(master)
        costs = analytics.cost_breakdown(master)
        bands = analytics.profitability_bands(master, params.band_width)
        halving = analytics.halving_comparison(master, params)
        tables = {
            "monthly_summary": analytics.monthly_summary(master),
            "profitability_bands": bands,
            "cost_breakdown": costs,
            "cost_breakdown_long": analytics.cost_breakdown_long(costs),
            "difficulty_impact": analytics.difficulty_impact(master),
            "halving_comparison": halving,
            "breakeven_sensitivity": scenarios.breakeven_sensitivity(master, params),
        }
        kpis.write.mode("overwrite").option("ignoreNullFields", False).json(_path(out_root, "kpi_summary"))
        for name, df in tables.items():
            df.write.mode("overwrite").option("header", True).csv(_path(out_root, name))
        fleet_report(kpis, halving, bands).write.mode("overwrite").parquet(_path(out_root, "reports"))
        counts = [("kpi_summary", spark.read.json(_path(out_root, "kpi_summary")).count())]
        counts += [(n, spark.read.option("header", True).csv(_path(out_root, n)).count())
                   for n in tables]
        return _counts(spark, counts)
    finally:
        master.unpersist()


MODEL_TABLES = {
    "MiningData": ("master_facts", "parquet", MASTER_SCHEMA),
    "MonthlySummary": ("monthly_summary", "csv", MONTHLY_SCHEMA),
    "CostBreakdown": ("cost_breakdown", "csv", COST_SCHEMA),
    "BreakevenScenarios": ("breakeven_sensitivity", "csv", SENSITIVITY_SCHEMA),
    "MinerFleet": ("miner_fleet", "parquet", FLEET_SCHEMA),
}


def dashboard_model_load(spark: SparkSession, out_root: str) -> DataFrame:
    """Reads the five dashboard tables with declared types and registers them by model name."""
    counts = []
    for model, (name, fmt, schema) in MODEL_TABLES.items():
        reader = spark.read.schema(schema)
        df = (reader.parquet(_path(out_root, name)) if fmt == "parquet"
              else reader.option("header", True).option("mode", "FAILFAST").csv(_path(out_root, name)))
        df.createOrReplaceTempView(model)
        counts.append((model, df.count()))
    return _counts(spark, counts, first="model")


def rebuild_selected_fleets(spark: SparkSession, landed_root: str, facts_root: str,
                            fleet_ids: DataFrame, params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    """Replaces the selected fleets' rows of the stored fact table with freshly computed rows.

    ``fleet_ids`` is a DataFrame with a ``fleet_id`` column.  Only the buckets that hold these fleets are
    written; other fleets in them keep their rows, and all other files stay.  Rerunning gives the same table.
    Returns the row count of each selected fleet in the new version.
    """
    selected, facts = fleet_ids.select("fleet_id").distinct(), Store(spark, facts_root)
    landed = read_all(spark, landed_root)
    feeds = [getattr(landed, name).join(selected, "fleet_id", "left_semi") for name in landed._fields[:-1]]
    # A miner may have moved, so its latest report is found among those of all fleets.
    fresh = build.master_facts(Landed(*feeds, landed.miner_reports), params).join(selected, "fleet_id", "left_semi")
    facts.change("master_facts", MASTER_SCHEMA, selected, lambda old: old.join(selected, "fleet_id", "left_anti").unionByName(fresh))
    stored = facts.read("master_facts", MASTER_SCHEMA, buckets=facts.buckets_of(selected))
    counts = stored.groupBy("fleet_id").agg(F.count(F.lit(1)).alias("rows"))
    return (selected.join(counts, "fleet_id", "left")
            .select("fleet_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
