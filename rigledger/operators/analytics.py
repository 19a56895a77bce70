"""Analyses of the daily fact table: KPIs, monthly summary, price bands, costs, halving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigledger.config import DEFAULT_PARAMS, MiningParams
from rigledger.functions import (
    divide_or_null,
    divide_or_zero,
    price_band,
    price_band_label,
    round_half_even,
)
from rigledger.operators.aggregates import accurate_mean, accurate_sum0

r = round_half_even

PRE_HALVING = "Pre-Halving (6.25 BTC)"
POST_HALVING = "Post-Halving (3.125 BTC)"


def extreme_day_columns() -> list:
    """Best and worst profit days and the price extremes; ties go to the earliest date."""
    day = F.unix_date("date")

    def highest(v):
        return F.max_by("date", F.when(F.col(v).isNotNull(), F.struct(F.col(v), -day)))

    def lowest(v):
        return F.min_by("date", F.when(F.col(v).isNotNull(), F.struct(F.col(v), day)))

    return [
        highest("gross_profit_usd").alias("best_day"),
        F.max("gross_profit_usd").alias("best_day_profit"),
        lowest("gross_profit_usd").alias("worst_day"),
        F.min("gross_profit_usd").alias("worst_day_profit"),
        F.max("btc_price_usd").alias("peak_btc_price"),
        highest("btc_price_usd").alias("peak_price_date"),
        F.min("btc_price_usd").alias("lowest_btc_price"),
        lowest("btc_price_usd").alias("lowest_price_date"),
    ]


EXTREME_COLUMNS = ["best_day", "best_day_profit", "worst_day", "worst_day_profit",
                   "peak_btc_price", "peak_price_date", "lowest_btc_price", "lowest_price_date"]


def extreme_days(master: DataFrame) -> DataFrame:
    return master.groupBy("fleet_id").agg(*extreme_day_columns())


def kpi_summary(master: DataFrame) -> DataFrame:
    """Top-line KPI record per fleet over all its fact rows, in one aggregation."""
    agg = master.groupBy("fleet_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("total_days"),
        F.coalesce(F.sum("is_profitable"), F.lit(0)).cast("bigint").alias("profitable_days"),
        accurate_sum0("daily_revenue_usd").alias("revenue"),
        accurate_sum0("total_cost_usd").alias("cost"),
        accurate_sum0("gross_profit_usd").alias("profit"),
        accurate_sum0("btc_mined_daily").alias("btc"),
        accurate_mean("btc_price_usd").alias("mean_price"),
        accurate_mean("breakeven_btc_price").alias("mean_breakeven"),
        accurate_mean("roi_annualized_pct").alias("mean_roi"),
        accurate_mean("revenue_per_kwh").alias("mean_rev_kwh"),
        *extreme_day_columns(),
    )
    return agg.select(
        "fleet_id",
        F.concat(F.col("first_date").cast("string"), F.lit(" to "),
                 F.col("last_date").cast("string")).alias("period"),
        "total_days",
        "profitable_days",
        (F.col("total_days") - F.col("profitable_days")).alias("unprofitable_days"),
        r(divide_or_null("profitable_days", "total_days") * 100.0, 1).alias("profitability_rate"),
        r("revenue", 2).alias("total_revenue_usd"),
        r("cost", 2).alias("total_cost_usd"),
        r("profit", 2).alias("gross_profit_usd"),
        r("btc", 6).alias("total_btc_mined"),
        r(divide_or_zero("profit", "revenue") * 100.0, 2).alias("avg_profit_margin_pct"),
        r("mean_price", 2).alias("avg_btc_price_usd"),
        r("mean_breakeven", 2).alias("avg_breakeven_price"),
        r(divide_or_null(F.col("mean_price") - F.col("mean_breakeven"), F.col("mean_breakeven"))
          * 100.0, 1).alias("breakeven_gap_pct"),
        r("mean_roi", 1).alias("avg_annualized_roi"),
        r("mean_rev_kwh", 4).alias("avg_revenue_per_kwh"),
        *EXTREME_COLUMNS,
    )


def _carried(x: str, w) -> F.Column:
    """The latest non-null x up to this row."""
    return F.last(F.col(x), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _pct_change(filled: str, w) -> F.Column:
    """(x / previous x - 1) * 100 against the previous row; NULL on the first row."""
    return (divide_or_null(F.col(filled), F.lag(filled).over(w)) - F.lit(1.0)) * 100.0


def revenue_drivers(master: DataFrame) -> DataFrame:
    """Per fleet and month, how much of the change in typical daily revenue came from coin price, difficulty and block reward.

    Typical is the geometric mean, as revenue is a product: its change is then exactly the product of its drivers' changes.
    Sampled days count alike, and a fleet's size cancels out of every change.
    """
    factors = {"revenue": F.col("btc_mined_daily") * F.col("btc_price_usd"), "price": F.col("btc_price_usd"),
               "difficulty": 1 / F.col("difficulty"), "reward": F.col("block_reward_btc")}
    months = (master.filter("btc_price_usd > 0 AND difficulty > 0 AND btc_mined_daily > 0").groupBy("fleet_id", "year", "month")
              .agg(*(F.avg(F.ln(x)).alias(name) for name, x in factors.items())))
    before = Window.partitionBy("fleet_id").orderBy("year", "month")
    change = lambda name: r(F.expm1(F.col(name) - F.lag(name).over(before)) * 100.0, 2)
    return months.select(
        "fleet_id", "year", "month", r(F.exp("revenue"), 2).alias("typical_revenue_usd"), change("revenue").alias("revenue_change_pct"),
        *(change(x).alias(f"{x}_effect_pct") for x in ("price", "difficulty", "reward")))


def monthly_summary(master: DataFrame) -> DataFrame:
    """Per fleet and calendar month: counts, sums, means, ratios, month-on-month changes, running totals.

    Ratios use the unrounded monthly aggregates; every column is rounded
    last.  The month-on-month and running columns are windows over the
    fleet's months, at most one row per calendar month.
    """
    monthly = master.groupBy("fleet_id", "year", "month", "month_name").agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("is_profitable"), F.lit(0)).cast("bigint").alias("profitable_days"),
        accurate_sum0("daily_revenue_usd").alias("total_revenue"),
        accurate_sum0("total_cost_usd").alias("total_cost"),
        accurate_sum0("daily_elec_cost_usd").alias("elec_cost"),
        accurate_sum0("pool_fee_usd").alias("pool_fees"),
        accurate_sum0("opex_other_usd").alias("other_opex"),
        accurate_sum0("gross_profit_usd").alias("gross_profit"),
        accurate_sum0("btc_mined_daily").alias("btc_mined"),
        accurate_mean("btc_price_usd").alias("avg_btc_price"),
        F.max("btc_price_usd").alias("max_btc_price"),
        F.min("btc_price_usd").alias("min_btc_price"),
        accurate_mean("breakeven_btc_price").alias("avg_breakeven"),
        accurate_mean("fleet_hashrate_ths").alias("avg_hashrate"),
        accurate_mean("network_hashrate_ths").alias("avg_difficulty"),
        accurate_mean("roi_annualized_pct").alias("avg_roi"),
        accurate_sum0("daily_power_kwh").alias("total_kwh"),
        accurate_mean("revenue_per_kwh").alias("avg_rev_kwh"),
    )
    w = Window.partitionBy("fleet_id").orderBy("year", "month")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    monthly = monthly.select(
        "*",
        _carried("total_revenue", w).alias("_rev_filled"),
        _carried("gross_profit", w).alias("_profit_filled"),
        _carried("avg_btc_price", w).alias("_price_filled"))
    return monthly.select(
        "fleet_id", "year", "month", "month_name", "days", "profitable_days",
        r("total_revenue", 2).alias("total_revenue"),
        r("total_cost", 2).alias("total_cost"),
        r("elec_cost", 2).alias("elec_cost"),
        r("pool_fees", 2).alias("pool_fees"),
        F.col("other_opex"),
        r("gross_profit", 2).alias("gross_profit"),
        r("btc_mined", 6).alias("btc_mined"),
        r("avg_btc_price", 2).alias("avg_btc_price"),
        r("max_btc_price", 2).alias("max_btc_price"),
        r("min_btc_price", 2).alias("min_btc_price"),
        r("avg_breakeven", 2).alias("avg_breakeven"),
        "avg_hashrate",
        "avg_difficulty",
        r("avg_roi", 1).alias("avg_roi"),
        r("total_kwh", 0).alias("total_kwh"),
        "avg_rev_kwh",
        r(divide_or_null("gross_profit", "total_revenue") * 100.0, 2).alias("profit_margin_pct"),
        r(divide_or_null("profitable_days", "days") * 100.0, 1).alias("profitability_rate_pct"),
        r(divide_or_null("elec_cost", "total_cost") * 100.0, 1).alias("elec_pct_of_cost"),
        r(divide_or_null("total_cost", "btc_mined"), 2).alias("cost_per_btc"),
        r(divide_or_null("total_revenue", "btc_mined"), 2).alias("revenue_per_btc"),
        r(divide_or_null(F.col("avg_btc_price") - F.col("avg_breakeven"), F.col("avg_breakeven"))
          * 100.0, 1).alias("breakeven_gap_pct"),
        r(_pct_change("_rev_filled", w), 1).alias("revenue_mom_pct"),
        r(_pct_change("_profit_filled", w), 1).alias("profit_mom_pct"),
        r(_pct_change("_price_filled", w), 1).alias("price_mom_pct"),
        r(F.sum("gross_profit").over(running), 2).alias("cumulative_profit"),
        r(F.sum("total_revenue").over(running), 2).alias("cumulative_revenue"),
    )


def with_price_band(master: DataFrame, width: int = DEFAULT_PARAMS.band_width) -> DataFrame:
    """Adds price_band and price_band_label; rows without a price get no band and are dropped."""
    return (master.filter(F.col("btc_price_usd").isNotNull())
            .withColumn("price_band", price_band("btc_price_usd", width))
            .withColumn("price_band_label", price_band_label("price_band", width)))


def profitability_bands(master: DataFrame, width: int = DEFAULT_PARAMS.band_width) -> DataFrame:
    """Per fleet and non-empty price band: day counts, profitability rate and means."""
    bands = with_price_band(master, width).groupBy("fleet_id", "price_band", "price_band_label").agg(
        F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("is_profitable"), F.lit(0)).cast("bigint").alias("profitable_days"),
        accurate_mean("gross_profit_usd").alias("avg_profit"),
        accurate_mean("profit_margin_pct").alias("avg_margin"),
        accurate_mean("breakeven_btc_price").alias("avg_breakeven"),
        accurate_mean("roi_annualized_pct").alias("avg_roi"),
    )
    return bands.select(
        "fleet_id", "price_band", "price_band_label", "days", "profitable_days",
        r("avg_profit", 2).alias("avg_profit"),
        r("avg_margin", 2).alias("avg_margin"),
        r("avg_breakeven", 2).alias("avg_breakeven"),
        r("avg_roi", 1).alias("avg_roi"),
        r(divide_or_null("profitable_days", "days") * 100.0, 1).alias("profitability_rate_pct"),
    )


def top_price_bands(bands: DataFrame, n: int = 3) -> DataFrame:
    """Per fleet, the n bands with the highest rounded mean profit; lower band first on ties."""
    w = Window.partitionBy("fleet_id").orderBy(F.desc_nulls_last("avg_profit"), "price_band")
    return (bands.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("fleet_id", F.col("rank").cast("int").alias("rank"), "price_band",
                    "price_band_label", "avg_profit", "avg_margin", "profitability_rate_pct"))


COST_COMPONENTS = ["electricity", "pool_fees", "other_opex"]


def cost_breakdown(master: DataFrame) -> DataFrame:
    """Per fleet and month: rounded cost components, total and revenue, with shares of the rounded total."""
    monthly = master.groupBy("fleet_id", "month_name", "year", "month").agg(
        accurate_sum0("daily_elec_cost_usd").alias("electricity"),
        accurate_sum0("pool_fee_usd").alias("pool_fees"),
        accurate_sum0("opex_other_usd").alias("other_opex"),
        accurate_sum0("total_cost_usd").alias("total_cost"),
        accurate_sum0("daily_revenue_usd").alias("revenue"),
    )
    rounded = monthly.select(
        "fleet_id", "month_name",
        *[r(c, 2).alias(c) for c in ["electricity", "pool_fees", "other_opex", "total_cost",
                                     "revenue"]],
        "year", "month")
    return rounded.select(
        "*",
        r(divide_or_null("electricity", "total_cost") * 100.0, 1).alias("elec_pct"),
        r(divide_or_null("pool_fees", "total_cost") * 100.0, 1).alias("pool_pct"),
        r(divide_or_null("other_opex", "total_cost") * 100.0, 1).alias("other_pct"),
    )


def cost_breakdown_long(costs: DataFrame) -> DataFrame:
    """The three cost components of each fleet-month as rows, for stacked charts."""
    return costs.unpivot(["fleet_id", "month_name", "year", "month"], COST_COMPONENTS,
                         "cost_type", "amount_usd")


def difficulty_impact(master: DataFrame) -> DataFrame:
    """Difficulty, hashrate, revenue and price as indices of the fleet's first day.

    The base row is the earliest date, then least difficulty, then least
    network hashrate, found by a window over the fleet's rows (bounded by
    its number of days).
    """
    base = F.min_by(
        F.struct("difficulty", "network_hashrate_ths", "daily_revenue_usd", "btc_price_usd"),
        F.struct("date", "difficulty", "network_hashrate_ths"),
    ).over(Window.partitionBy("fleet_id"))
    d = master.withColumn("base", base)

    def index(c):
        return r(divide_or_null(F.col(c), F.col(f"base.{c}")) * 100.0, 2)

    out = d.select(
        "fleet_id", "date", "btc_price_usd", "difficulty", "network_hashrate_ths",
        index("difficulty").alias("difficulty_index"),
        index("network_hashrate_ths").alias("hashrate_index"),
        index("daily_revenue_usd").alias("revenue_index"),
        index("btc_price_usd").alias("revenue_vs_price"),
        r(divide_or_null("btc_mined_daily", "fleet_hashrate_ths"), 10).alias("btc_per_ths"),
        "btc_mined_daily", "daily_revenue_usd",
    )
    return out.select(
        "fleet_id", "date", "btc_price_usd", "difficulty", "network_hashrate_ths",
        "difficulty_index", "hashrate_index", "revenue_index", "revenue_vs_price",
        r(F.col("revenue_index") - F.col("revenue_vs_price"), 2).alias("difficulty_drag"),
        "btc_per_ths", "btc_mined_daily", "daily_revenue_usd")


def halving_period(params: MiningParams = DEFAULT_PARAMS) -> F.Column:
    return (F.when(F.col("date") < F.lit(params.halving_date), F.lit(PRE_HALVING))
            .otherwise(F.lit(POST_HALVING)))


def _period_means() -> list:
    return [
        accurate_mean("daily_revenue_usd").alias("avg_daily_revenue"),
        accurate_mean("total_cost_usd").alias("avg_daily_cost"),
        accurate_mean("gross_profit_usd").alias("avg_daily_profit"),
    ]


def halving_comparison(master: DataFrame, params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    """Mean daily economics per fleet before and after the halving date.

    The post-halving side also covers later reward eras.
    """
    g = master.withColumn("period", halving_period(params)).groupBy("fleet_id", "period").agg(
        F.count(F.lit(1)).alias("days"),
        *_period_means(),
        accurate_mean("profit_margin_pct").alias("avg_margin_pct"),
        accurate_mean("btc_price_usd").alias("avg_btc_price"),
        accurate_mean("btc_mined_daily").alias("avg_btc_mined"),
        accurate_mean("breakeven_btc_price").alias("avg_breakeven_price"),
        accurate_mean("is_profitable").alias("rate"),
        accurate_mean("block_reward_btc").alias("block_reward"),
    )
    return g.select(
        "fleet_id", "period", "days",
        r("avg_daily_revenue", 2).alias("avg_daily_revenue"),
        r("avg_daily_cost", 2).alias("avg_daily_cost"),
        r("avg_daily_profit", 2).alias("avg_daily_profit"),
        r("avg_margin_pct", 2).alias("avg_margin_pct"),
        r("avg_btc_price", 2).alias("avg_btc_price"),
        r("avg_btc_mined", 6).alias("avg_btc_mined"),
        r("avg_breakeven_price", 2).alias("avg_breakeven_price"),
        r(F.col("rate") * 100.0, 1).alias("profitability_rate"),
        r("block_reward", 4).alias("block_reward"),
    )


def halving_revenue_change(comparison: DataFrame) -> DataFrame:
    """Percent change of rounded mean daily revenue from the pre to the post side, per fleet with both."""
    g = comparison.groupBy("fleet_id").agg(
        F.max(F.when(F.col("period") == PRE_HALVING, F.col("avg_daily_revenue"))).alias("pre_revenue"),
        F.max(F.when(F.col("period") == POST_HALVING, F.col("avg_daily_revenue"))).alias(
            "post_revenue"),
        F.count_if(F.col("period") == PRE_HALVING).alias("n_pre"),
        F.count_if(F.col("period") == POST_HALVING).alias("n_post"),
    )
    return g.filter((F.col("n_pre") > 0) & (F.col("n_post") > 0)).select(
        "fleet_id", "pre_revenue", "post_revenue",
        r(divide_or_null(F.col("post_revenue") - F.col("pre_revenue"), F.col("pre_revenue"))
          * 100.0, 1).alias("revenue_change_pct"))


def band_by_halving(master: DataFrame, params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    """Per fleet, halving period and price band: days, profitable days, mean profit, rate."""
    g = (with_price_band(master, params.band_width)
         .withColumn("period", halving_period(params))
         .groupBy("fleet_id", "period", "price_band", "price_band_label")
         .agg(F.count(F.lit(1)).alias("days"),
              F.coalesce(F.sum("is_profitable"), F.lit(0)).cast("bigint").alias("profitable_days"),
              accurate_mean("gross_profit_usd").alias("avg_profit")))
    return g.select(
        "fleet_id", "period", "price_band", "price_band_label", "days", "profitable_days",
        r("avg_profit", 2).alias("avg_profit"),
        r(divide_or_null("profitable_days", "days") * 100.0, 1).alias("profitability_rate_pct"))


def reward_era_comparison(master: DataFrame) -> DataFrame:
    """Mean daily economics per fleet and block-reward era."""
    g = master.groupBy("fleet_id", "block_reward_btc").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *_period_means(),
        accurate_mean("btc_mined_daily").alias("avg_btc_mined"),
        accurate_mean("is_profitable").alias("rate"),
    )
    return g.select(
        "fleet_id", "block_reward_btc", "days", "first_date", "last_date",
        r("avg_daily_revenue", 2).alias("avg_daily_revenue"),
        r("avg_daily_cost", 2).alias("avg_daily_cost"),
        r("avg_daily_profit", 2).alias("avg_daily_profit"),
        r("avg_btc_mined", 6).alias("avg_btc_mined"),
        r(F.col("rate") * 100.0, 1).alias("profitability_rate"))


def latest_days(master: DataFrame, n: int = 5) -> DataFrame:
    """Each fleet's n most recent fact rows (a top-k per fleet, planned as a window group limit)."""
    w = Window.partitionBy("fleet_id").orderBy(
        F.desc("date"), F.desc("gross_profit_usd"), F.desc("daily_revenue_usd"))
    return (master.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("fleet_id", F.col("rank").cast("int").alias("rank"), "date", "btc_price_usd",
                    "daily_revenue_usd", "total_cost_usd", "gross_profit_usd",
                    "breakeven_btc_price"))


def fleet_profit_top(kpis: DataFrame, n: int = 10) -> DataFrame:
    """The n fleets with the highest rounded gross profit, ties by smaller fleet_id.

    The limit runs first as a distributed top-k, so only n rows reach the
    ranking window.
    """
    top = kpis.orderBy(F.desc("gross_profit_usd"), F.asc("fleet_id")).limit(n)
    w = Window.orderBy(F.desc("gross_profit_usd"), F.asc("fleet_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "fleet_id", "gross_profit_usd", "total_revenue_usd", "avg_profit_margin_pct", "total_days")


def price_vs_breakeven_daily(master: DataFrame) -> DataFrame:
    """Price against the daily break-even and the cushion between them, per fact row."""
    cushion = F.col("btc_price_usd") - F.col("breakeven_btc_price")
    return master.select(
        "fleet_id", "date", "btc_price_usd", "breakeven_btc_price", "btc_premium_pct",
        cushion.alias("cushion_usd"), (cushion > 0).alias("above_breakeven"))


def price_profit_correlation(master: DataFrame) -> DataFrame:
    """Sample Pearson correlation of daily price and gross profit per fleet, on complete pairs.

    One row per fleet with facts, with 0 pairs if none is complete.  NULL with
    fewer than two pairs or a constant column; clamped to [-1, 1]
    against float noise.
    """
    complete = F.col("btc_price_usd").isNotNull() & F.col("gross_profit_usd").isNotNull()
    price, profit = F.when(complete, F.col("btc_price_usd")), F.when(complete, F.col("gross_profit_usd"))
    g = master.groupBy("fleet_id").agg(
        F.count_if(complete).alias("pairs"),
        F.covar_samp(price, profit).alias("cov"),
        F.stddev_samp(price).alias("sx"),
        F.stddev_samp(profit).alias("sy"),
    )
    raw = divide_or_null(F.col("cov"), F.col("sx") * F.col("sy"))
    corr = F.when((F.col("pairs") >= 2) & raw.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    return g.select("fleet_id", "pairs", corr.alias("correlation"))


def _analysis_sql() -> dict[str, str]:
    from rigledger.functions.sql_text import div0, exact_sums, nz, rnd, with_ctes
    from rigledger.operators.economics import MASTER_FACTS_SQL

    def on_master(body: str, *ctes) -> str:
        return with_ctes(("master_facts", MASTER_FACTS_SQL), *ctes, body=body)

    extremes = """
arg_min(date, struct_pack(v := -gross_profit_usd, d := date))
  FILTER (WHERE gross_profit_usd IS NOT NULL) AS best_day,
max(gross_profit_usd) AS best_day_profit,
arg_min(date, struct_pack(v := gross_profit_usd, d := date))
  FILTER (WHERE gross_profit_usd IS NOT NULL) AS worst_day,
min(gross_profit_usd) AS worst_day_profit,
max(btc_price_usd) AS peak_btc_price,
arg_min(date, struct_pack(v := -btc_price_usd, d := date))
  FILTER (WHERE btc_price_usd IS NOT NULL) AS peak_price_date,
min(btc_price_usd) AS lowest_btc_price,
arg_min(date, struct_pack(v := btc_price_usd, d := date))
  FILTER (WHERE btc_price_usd IS NOT NULL) AS lowest_price_date"""
    sql = {}
    sql["extreme_days"] = on_master(f"SELECT fleet_id, {extremes} FROM master_facts GROUP BY fleet_id")
    sql["kpi_summary"] = on_master(f"""
SELECT fleet_id, CAST(min(date) AS VARCHAR) || ' to ' || CAST(max(date) AS VARCHAR) AS period,
       count(*) AS total_days, CAST(coalesce(sum(is_profitable), 0) AS BIGINT) AS profitable_days,
       count(*) - CAST(coalesce(sum(is_profitable), 0) AS BIGINT) AS unprofitable_days,
       {rnd("coalesce(sum(is_profitable), 0) / count(*) * 100", 1)} AS profitability_rate,
       {rnd("coalesce(fsum(daily_revenue_usd), 0)", 2)} AS total_revenue_usd,
       {rnd("coalesce(fsum(total_cost_usd), 0)", 2)} AS total_cost_usd,
       {rnd("coalesce(fsum(gross_profit_usd), 0)", 2)} AS gross_profit_usd,
       {rnd("coalesce(fsum(btc_mined_daily), 0)", 6)} AS total_btc_mined,
       {rnd(div0("coalesce(fsum(gross_profit_usd), 0)", "coalesce(fsum(daily_revenue_usd), 0)")
            + " * 100", 2)} AS avg_profit_margin_pct,
       {rnd("(fsum(btc_price_usd) / count(btc_price_usd))", 2)} AS avg_btc_price_usd,
       {rnd("(fsum(breakeven_btc_price) / count(breakeven_btc_price))", 2)} AS avg_breakeven_price,
       {rnd(f"((fsum(btc_price_usd) / count(btc_price_usd)) - (fsum(breakeven_btc_price) / count(breakeven_btc_price))) / {nz('(fsum(breakeven_btc_price) / count(breakeven_btc_price))')}"
            " * 100", 1)} AS breakeven_gap_pct,
       {rnd("(fsum(roi_annualized_pct) / count(roi_annualized_pct))", 1)} AS avg_annualized_roi,
       {rnd("(fsum(revenue_per_kwh) / count(revenue_per_kwh))", 4)} AS avg_revenue_per_kwh,
       {extremes}
FROM master_facts GROUP BY fleet_id""")
    monthly = f"""
SELECT fleet_id, year, month, month_name, count(*) AS days,
       CAST(coalesce(sum(is_profitable), 0) AS BIGINT) AS profitable_days,
       coalesce(fsum(daily_revenue_usd), 0) AS total_revenue,
       coalesce(fsum(total_cost_usd), 0) AS total_cost,
       coalesce(fsum(daily_elec_cost_usd), 0) AS elec_cost,
       coalesce(fsum(pool_fee_usd), 0) AS pool_fees,
       coalesce(fsum(opex_other_usd), 0) AS other_opex,
       coalesce(fsum(gross_profit_usd), 0) AS gross_profit,
       coalesce(fsum(btc_mined_daily), 0) AS btc_mined,
       (fsum(btc_price_usd) / count(btc_price_usd)) AS avg_btc_price, max(btc_price_usd) AS max_btc_price,
       min(btc_price_usd) AS min_btc_price, (fsum(breakeven_btc_price) / count(breakeven_btc_price)) AS avg_breakeven,
       (fsum(fleet_hashrate_ths) / count(fleet_hashrate_ths)) AS avg_hashrate, (fsum(network_hashrate_ths) / count(network_hashrate_ths)) AS avg_difficulty,
       (fsum(roi_annualized_pct) / count(roi_annualized_pct)) AS avg_roi, coalesce(fsum(daily_power_kwh), 0) AS total_kwh,
       (fsum(revenue_per_kwh) / count(revenue_per_kwh)) AS avg_rev_kwh
FROM master_facts GROUP BY fleet_id, year, month, month_name"""
    filled = """
SELECT *,
  last_value(total_revenue IGNORE NULLS) OVER w AS rev_f,
  last_value(gross_profit IGNORE NULLS) OVER w AS profit_f,
  last_value(avg_btc_price IGNORE NULLS) OVER w AS price_f
FROM monthly
WINDOW w AS (PARTITION BY fleet_id ORDER BY year, month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

    def mom(c):
        return rnd(f"({c} / {nz(f'lag({c}) OVER (PARTITION BY fleet_id ORDER BY year, month)')} - 1)"
                   " * 100", 1)

    def running(c):
        return rnd(f"sum({c}) OVER (PARTITION BY fleet_id ORDER BY year, month "
                   "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)", 2)

    sql["monthly_summary"] = on_master(f"""
SELECT fleet_id, year, month, month_name, days, profitable_days,
       {rnd("total_revenue", 2)} AS total_revenue, {rnd("total_cost", 2)} AS total_cost,
       {rnd("elec_cost", 2)} AS elec_cost, {rnd("pool_fees", 2)} AS pool_fees, other_opex,
       {rnd("gross_profit", 2)} AS gross_profit, {rnd("btc_mined", 6)} AS btc_mined,
       {rnd("avg_btc_price", 2)} AS avg_btc_price, {rnd("max_btc_price", 2)} AS max_btc_price,
       {rnd("min_btc_price", 2)} AS min_btc_price, {rnd("avg_breakeven", 2)} AS avg_breakeven,
       avg_hashrate, avg_difficulty, {rnd("avg_roi", 1)} AS avg_roi,
       {rnd("total_kwh", 0)} AS total_kwh, avg_rev_kwh,
       {rnd(f"gross_profit / {nz('total_revenue')} * 100", 2)} AS profit_margin_pct,
       {rnd("profitable_days / days * 100", 1)} AS profitability_rate_pct,
       {rnd(f"elec_cost / {nz('total_cost')} * 100", 1)} AS elec_pct_of_cost,
       {rnd(f"total_cost / {nz('btc_mined')}", 2)} AS cost_per_btc,
       {rnd(f"total_revenue / {nz('btc_mined')}", 2)} AS revenue_per_btc,
       {rnd(f"(avg_btc_price - avg_breakeven) / {nz('avg_breakeven')} * 100", 1)}
         AS breakeven_gap_pct,
       {mom("rev_f")} AS revenue_mom_pct, {mom("profit_f")} AS profit_mom_pct,
       {mom("price_f")} AS price_mom_pct,
       {running("gross_profit")} AS cumulative_profit,
       {running("total_revenue")} AS cumulative_revenue
FROM filled""", ("monthly", monthly), ("filled", filled))
    band = "CAST(floor(btc_price_usd / 5000) * 5000 AS BIGINT)"
    label = ("'$' || format('{:,}', price_band) || '–$' || format('{:,}', price_band + 5000)")
    banded = f"""
SELECT *, {label} AS price_band_label FROM (
  SELECT *, {band} AS price_band FROM master_facts WHERE btc_price_usd IS NOT NULL) b"""
    sql["profitability_bands"] = on_master(f"""
SELECT fleet_id, price_band, price_band_label, count(*) AS days,
       CAST(coalesce(sum(is_profitable), 0) AS BIGINT) AS profitable_days,
       {rnd("(fsum(gross_profit_usd) / count(gross_profit_usd))", 2)} AS avg_profit,
       {rnd("(fsum(profit_margin_pct) / count(profit_margin_pct))", 2)} AS avg_margin,
       {rnd("(fsum(breakeven_btc_price) / count(breakeven_btc_price))", 2)} AS avg_breakeven,
       {rnd("(fsum(roi_annualized_pct) / count(roi_annualized_pct))", 1)} AS avg_roi,
       {rnd("coalesce(sum(is_profitable), 0) / count(*) * 100", 1)} AS profitability_rate_pct
FROM banded GROUP BY fleet_id, price_band, price_band_label""", ("banded", banded))
    sql["top_price_bands"] = with_ctes(("bands", sql["profitability_bands"]), body="""
SELECT fleet_id, CAST(rank AS INTEGER) AS rank, price_band, price_band_label, avg_profit,
       avg_margin, profitability_rate_pct
FROM (SELECT *, row_number() OVER (PARTITION BY fleet_id
        ORDER BY avg_profit DESC NULLS LAST, price_band) AS rank FROM bands) b
WHERE rank <= 3""")
    costs = f"""
SELECT fleet_id, month_name, {rnd("coalesce(fsum(daily_elec_cost_usd), 0)", 2)} AS electricity,
       {rnd("coalesce(fsum(pool_fee_usd), 0)", 2)} AS pool_fees,
       {rnd("coalesce(fsum(opex_other_usd), 0)", 2)} AS other_opex,
       {rnd("coalesce(fsum(total_cost_usd), 0)", 2)} AS total_cost,
       {rnd("coalesce(fsum(daily_revenue_usd), 0)", 2)} AS revenue,
       min(year) AS year, min(month) AS month
FROM master_facts GROUP BY fleet_id, month_name"""
    sql["cost_breakdown"] = on_master(f"""
SELECT *, {rnd(f"electricity / {nz('total_cost')} * 100", 1)} AS elec_pct,
       {rnd(f"pool_fees / {nz('total_cost')} * 100", 1)} AS pool_pct,
       {rnd(f"other_opex / {nz('total_cost')} * 100", 1)} AS other_pct
FROM costs""", ("costs", costs))
    sql["cost_breakdown_long"] = on_master("""
SELECT fleet_id, month_name, year, month, 'electricity' AS cost_type, electricity AS amount_usd
FROM costs
UNION ALL SELECT fleet_id, month_name, year, month, 'pool_fees', pool_fees FROM costs
UNION ALL SELECT fleet_id, month_name, year, month, 'other_opex', other_opex FROM costs""",
                                           ("costs", costs))
    base = """
SELECT fleet_id, difficulty AS b_diff, network_hashrate_ths AS b_hash,
       daily_revenue_usd AS b_rev, btc_price_usd AS b_price FROM (
  SELECT *, row_number() OVER (PARTITION BY fleet_id
            ORDER BY date, difficulty, network_hashrate_ths) AS rn FROM master_facts) m
WHERE rn = 1"""
    idx = f"""
SELECT m.fleet_id, date, btc_price_usd, difficulty, network_hashrate_ths,
       {rnd(f"difficulty / {nz('b_diff')} * 100", 2)} AS difficulty_index,
       {rnd(f"network_hashrate_ths / {nz('b_hash')} * 100", 2)} AS hashrate_index,
       {rnd(f"daily_revenue_usd / {nz('b_rev')} * 100", 2)} AS revenue_index,
       {rnd(f"btc_price_usd / {nz('b_price')} * 100", 2)} AS revenue_vs_price,
       {rnd(f"btc_mined_daily / {nz('fleet_hashrate_ths')}", 10)} AS btc_per_ths,
       btc_mined_daily, daily_revenue_usd
FROM master_facts m JOIN base b ON m.fleet_id = b.fleet_id"""
    sql["difficulty_impact"] = on_master(f"""
SELECT fleet_id, date, btc_price_usd, difficulty, network_hashrate_ths, difficulty_index,
       hashrate_index, revenue_index, revenue_vs_price,
       {rnd("revenue_index - revenue_vs_price", 2)} AS difficulty_drag,
       btc_per_ths, btc_mined_daily, daily_revenue_usd
FROM idx""", ("base", base), ("idx", idx))
    period = (f"CASE WHEN date < DATE '2024-04-20' THEN '{PRE_HALVING}' "
              f"ELSE '{POST_HALVING}' END")
    sql["halving_comparison"] = on_master(f"""
SELECT fleet_id, {period} AS period, count(*) AS days,
       {rnd("(fsum(daily_revenue_usd) / count(daily_revenue_usd))", 2)} AS avg_daily_revenue,
       {rnd("(fsum(total_cost_usd) / count(total_cost_usd))", 2)} AS avg_daily_cost,
       {rnd("(fsum(gross_profit_usd) / count(gross_profit_usd))", 2)} AS avg_daily_profit,
       {rnd("(fsum(profit_margin_pct) / count(profit_margin_pct))", 2)} AS avg_margin_pct,
       {rnd("(fsum(btc_price_usd) / count(btc_price_usd))", 2)} AS avg_btc_price,
       {rnd("(fsum(btc_mined_daily) / count(btc_mined_daily))", 6)} AS avg_btc_mined,
       {rnd("(fsum(breakeven_btc_price) / count(breakeven_btc_price))", 2)} AS avg_breakeven_price,
       {rnd("(fsum(is_profitable) / count(is_profitable)) * 100", 1)} AS profitability_rate,
       {rnd("(fsum(block_reward_btc) / count(block_reward_btc))", 4)} AS block_reward
FROM master_facts GROUP BY fleet_id, {period}""")
    sql["halving_revenue_change"] = with_ctes(("h", sql["halving_comparison"]), body=f"""
SELECT fleet_id, pre_revenue, post_revenue,
       {rnd(f"(post_revenue - pre_revenue) / {nz('pre_revenue')} * 100", 1)} AS revenue_change_pct
FROM (SELECT fleet_id,
        max(avg_daily_revenue) FILTER (WHERE period = '{PRE_HALVING}') AS pre_revenue,
        max(avg_daily_revenue) FILTER (WHERE period = '{POST_HALVING}') AS post_revenue,
        count(*) FILTER (WHERE period = '{PRE_HALVING}') AS n_pre,
        count(*) FILTER (WHERE period = '{POST_HALVING}') AS n_post
      FROM h GROUP BY fleet_id) x
WHERE n_pre > 0 AND n_post > 0""")
    sql["band_by_halving"] = on_master(f"""
SELECT fleet_id, {period} AS period, price_band, price_band_label, count(*) AS days,
       CAST(coalesce(sum(is_profitable), 0) AS BIGINT) AS profitable_days,
       {rnd("(fsum(gross_profit_usd) / count(gross_profit_usd))", 2)} AS avg_profit,
       {rnd("coalesce(sum(is_profitable), 0) / count(*) * 100", 1)} AS profitability_rate_pct
FROM banded GROUP BY fleet_id, {period}, price_band, price_band_label""", ("banded", banded))
    sql["reward_era_comparison"] = on_master(f"""
SELECT fleet_id, block_reward_btc, count(*) AS days, min(date) AS first_date,
       max(date) AS last_date, {rnd("(fsum(daily_revenue_usd) / count(daily_revenue_usd))", 2)} AS avg_daily_revenue,
       {rnd("(fsum(total_cost_usd) / count(total_cost_usd))", 2)} AS avg_daily_cost,
       {rnd("(fsum(gross_profit_usd) / count(gross_profit_usd))", 2)} AS avg_daily_profit,
       {rnd("(fsum(btc_mined_daily) / count(btc_mined_daily))", 6)} AS avg_btc_mined,
       {rnd("(fsum(is_profitable) / count(is_profitable)) * 100", 1)} AS profitability_rate
FROM master_facts GROUP BY fleet_id, block_reward_btc""")
    sql["latest_days"] = on_master("""
SELECT fleet_id, CAST(rank AS INTEGER) AS rank, date, btc_price_usd, daily_revenue_usd,
       total_cost_usd, gross_profit_usd, breakeven_btc_price
FROM (SELECT *, row_number() OVER (PARTITION BY fleet_id
        ORDER BY date DESC, gross_profit_usd DESC NULLS LAST, daily_revenue_usd DESC NULLS LAST)
        AS rank FROM master_facts) m
WHERE rank <= 5""")
    sql["fleet_profit_top"] = with_ctes(("k", sql["kpi_summary"]), body="""
SELECT CAST(rank AS INTEGER) AS rank, fleet_id, gross_profit_usd, total_revenue_usd,
       avg_profit_margin_pct, total_days
FROM (SELECT *, row_number() OVER (ORDER BY gross_profit_usd DESC, fleet_id) AS rank FROM k) x
WHERE rank <= 10""")
    sql["price_vs_breakeven_daily"] = on_master("""
SELECT fleet_id, date, btc_price_usd, breakeven_btc_price, btc_premium_pct,
       btc_price_usd - breakeven_btc_price AS cushion_usd,
       btc_price_usd - breakeven_btc_price > 0 AS above_breakeven
FROM master_facts""")
    sql["price_profit_correlation"] = on_master(f"""
SELECT fleet_id, count(*) AS pairs,
       CASE WHEN count(*) >= 2 THEN greatest(-1.0, least(1.0,
         covar_samp(btc_price_usd, gross_profit_usd)
         / {nz("stddev_samp(btc_price_usd) * stddev_samp(gross_profit_usd)")})) END AS correlation
FROM master_facts WHERE btc_price_usd IS NOT NULL AND gross_profit_usd IS NOT NULL
GROUP BY fleet_id""")
    return {name: exact_sums(text) for name, text in sql.items()}


ANALYSIS_SQL = _analysis_sql()
# Each analysis stated in DuckDB SQL over the landed tables.
KPI_SUMMARY_SQL = ANALYSIS_SQL["kpi_summary"]
EXTREME_DAYS_SQL = ANALYSIS_SQL["extreme_days"]
MONTHLY_SUMMARY_SQL = ANALYSIS_SQL["monthly_summary"]
PROFITABILITY_BANDS_SQL = ANALYSIS_SQL["profitability_bands"]
TOP_PRICE_BANDS_SQL = ANALYSIS_SQL["top_price_bands"]
COST_BREAKDOWN_SQL = ANALYSIS_SQL["cost_breakdown"]
COST_BREAKDOWN_LONG_SQL = ANALYSIS_SQL["cost_breakdown_long"]
DIFFICULTY_IMPACT_SQL = ANALYSIS_SQL["difficulty_impact"]
HALVING_COMPARISON_SQL = ANALYSIS_SQL["halving_comparison"]
HALVING_REVENUE_CHANGE_SQL = ANALYSIS_SQL["halving_revenue_change"]
BAND_BY_HALVING_SQL = ANALYSIS_SQL["band_by_halving"]
REWARD_ERA_COMPARISON_SQL = ANALYSIS_SQL["reward_era_comparison"]
LATEST_DAYS_SQL = ANALYSIS_SQL["latest_days"]
FLEET_PROFIT_TOP_SQL = ANALYSIS_SQL["fleet_profit_top"]
PRICE_VS_BREAKEVEN_DAILY_SQL = ANALYSIS_SQL["price_vs_breakeven_daily"]
PRICE_PROFIT_CORRELATION_SQL = ANALYSIS_SQL["price_profit_correlation"]
