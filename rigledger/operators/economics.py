"""The daily fact table: coins mined, revenue, costs, profit and break-even per fleet and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigledger.config import DEFAULT_PARAMS, MiningParams
from rigledger.functions import calendar_columns, divide_or_null, round_half_even
from rigledger.operators.asof import with_latest_state
from rigledger.operators.fleet import totals_by_install_date

MASTER_COLUMNS = [
    "fleet_id", "date", "btc_price_usd", "volume_usd", "network_hashrate_ths", "difficulty",
    "block_reward_btc", "blocks_per_day_expected", "btc_mined_daily", "daily_revenue_usd",
    "daily_power_kwh", "daily_elec_cost_usd", "pool_fee_usd", "opex_other_usd", "total_cost_usd",
    "gross_profit_usd", "profit_margin_pct", "is_profitable", "breakeven_btc_price",
    "btc_premium_pct", "roi_annualized_pct", "revenue_per_kwh", "fleet_hashrate_ths",
    "fleet_power_mw", "avg_elec_cost_kwh", "total_miners", "year", "month", "month_name", "quarter",
]

SECONDS_PER_DAY = 86400.0
TWO_POW_32 = 4294967296.0


def block_reward(date_col: Column, params: MiningParams = DEFAULT_PARAMS) -> Column:
    """Block subsidy in force on a date, looked up in the reward schedule."""
    expr = None
    for until, reward in params.reward_schedule:
        if until is None:
            expr = F.lit(reward) if expr is None else expr.otherwise(F.lit(reward))
        elif expr is None:
            expr = F.when(date_col < F.lit(until), F.lit(reward))
        else:
            expr = expr.when(date_col < F.lit(until), F.lit(reward))
    return expr


def fleet_days(price: DataFrame, network: DataFrame, totals: DataFrame) -> DataFrame:
    """Days with both a price and a network row, with the fleet's totals attached.

    Price and network join on (fleet_id, date); repeated network dates
    repeat the day.  The totals have one row per fleet, so adaptive
    execution broadcasts them while they measure under the threshold.
    """
    days = price.select("fleet_id", "date", "btc_price_usd", "volume_usd").join(
        network.select("fleet_id", "date", "network_hashrate_ths", "difficulty"),
        ["fleet_id", "date"], "inner")
    return days.join(totals, "fleet_id", "inner")


def daily_economics(days: DataFrame, params: MiningParams = DEFAULT_PARAMS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Derives the fact columns from fleet days; each money column is rounded where it is made.  Columns in ``keep`` stay.

    The order of rounding and of arithmetic is part of the result: revenue
    is rounded to cents before fees are taken from it, and so on.
    """
    H, W, E = F.col("total_hashrate_ths"), F.col("total_power_w"), F.col("avg_elec_cost_kwh")
    c = F.col
    steps = [
        ("block_reward_btc", block_reward(c("date"), params)),
        ("blocks_per_day_expected", divide_or_null(
            H * F.lit(1e12) * F.lit(SECONDS_PER_DAY), c("difficulty") * F.lit(TWO_POW_32))),
        ("btc_mined_daily", c("blocks_per_day_expected") * c("block_reward_btc")),
        ("daily_revenue_usd", round_half_even(c("btc_mined_daily") * c("btc_price_usd"), 2)),
        ("daily_power_kwh", round_half_even(W * F.lit(24.0) / F.lit(1000.0), 2)),
        ("daily_elec_cost_usd", round_half_even(c("daily_power_kwh") * E, 2)),
        ("pool_fee_usd", round_half_even(c("daily_revenue_usd") * F.lit(params.pool_fee_rate), 2)),
        ("opex_other_usd",
         round_half_even(c("daily_revenue_usd") * F.lit(params.other_opex_rate), 2)),
        ("total_cost_usd", round_half_even(
            c("daily_elec_cost_usd") + c("pool_fee_usd") + c("opex_other_usd"), 2)),
        ("gross_profit_usd", round_half_even(c("daily_revenue_usd") - c("total_cost_usd"), 2)),
        ("profit_margin_pct", round_half_even(
            divide_or_null("gross_profit_usd", "daily_revenue_usd") * F.lit(100.0), 2)),
        ("is_profitable", F.when(c("gross_profit_usd") > 0, F.lit(1)).otherwise(F.lit(0))),
        ("breakeven_btc_price", round_half_even(
            divide_or_null("total_cost_usd", "btc_mined_daily"), 2)),
        ("btc_premium_pct", round_half_even(divide_or_null(
            c("btc_price_usd") - c("breakeven_btc_price"), c("breakeven_btc_price")) * F.lit(100.0),
            2)),
        ("roi_annualized_pct", round_half_even(
            divide_or_null("gross_profit_usd", "total_cost_usd") * F.lit(365.0) * F.lit(100.0), 2)),
        ("revenue_per_kwh", round_half_even(
            divide_or_null("daily_revenue_usd", "daily_power_kwh"), 4)),
        ("fleet_hashrate_ths", round_half_even(H, 2)),
        ("fleet_power_mw", round_half_even(W / F.lit(1e6), 4)),
        ("avg_elec_cost_kwh", round_half_even(E, 4)),
    ]
    out = days
    for name, expr in steps:
        out = out.withColumn(name, expr)
    out = out.withColumns(calendar_columns("date"))
    return out.select(*MASTER_COLUMNS, *keep)


def build_master(price: DataFrame, network: DataFrame, totals: DataFrame,
                 params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    """The daily fact table: one row per fleet and day found in both feeds."""
    return daily_economics(fleet_days(price, network, totals), params)


FEED_COLUMNS = ["fleet_id", "date", "btc_price_usd", "volume_usd", "network_hashrate_ths", "difficulty"]


def facts_as_installed(master: DataFrame, current: DataFrame, params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    """Economics of only the miners installed by each fact day, and how far the fact table overstates profit.

    The fact table counts every miner on every day.  Here each day takes the fleet totals of the
    latest install date up to it.  Days before a fleet's first miner are left out.
    """
    days = with_latest_state(master.select(*FEED_COLUMNS, F.col("gross_profit_usd").alias("stated_profit")),
                             totals_by_install_date(current), "fleet_id", "date", "since")
    facts = daily_economics(days, params, keep=("stated_profit",))
    return facts.select("fleet_id", "date", F.col("total_miners").alias("installed_miners"), "daily_revenue_usd", "total_cost_usd", "gross_profit_usd",
                        round_half_even(F.col("stated_profit") - F.col("gross_profit_usd"), 2).alias("overstated_profit_usd"))


def every_day_facts(price: DataFrame, network: DataFrame, totals: DataFrame, params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    """The fact table for every priced day, with the latest network values up to it.

    The network feed is sampled, so the fact table has one day in four.  ``network_date`` tells how old the values
    are.  Of several network rows on a date, that of the greatest difficulty counts, then that of the greatest hashrate.
    """
    latest = network.groupBy("fleet_id", F.col("date").alias("network_date")).agg(
        F.max(F.struct("difficulty", "network_hashrate_ths")).alias("x")).select("fleet_id", "network_date", "x.*")
    in_range = F.col("date").between(F.lit(params.dates.start), F.lit(params.dates.end))
    days = with_latest_state(price.filter(in_range).select("fleet_id", "date", "btc_price_usd", "volume_usd"), latest, "fleet_id", "date", "network_date")
    facts = daily_economics(days.join(totals, "fleet_id"), params, keep=("network_date",))
    return facts.select("fleet_id", "date", "network_date", "btc_price_usd", "network_hashrate_ths", "difficulty", "block_reward_btc", "btc_mined_daily",
                        "daily_revenue_usd", "total_cost_usd", "gross_profit_usd", "is_profitable")


def _master_facts_sql() -> str:
    from rigledger.functions.sql_text import nz, rnd, with_ctes
    from rigledger.operators.fleet import FLEET_TOTALS_SQL
    from rigledger.operators.network import NETWORK_HISTORY_SQL
    from rigledger.operators.prices import PRICE_HISTORY_SQL
    days = """
SELECT p.fleet_id, p.date, p.btc_price_usd, p.volume_usd, n.network_hashrate_ths, n.difficulty,
       t.total_hashrate_ths AS H, t.total_power_w AS W, t.avg_elec_cost_kwh AS E, t.total_miners,
       CAST(CASE WHEN p.date < DATE '2024-04-20' THEN 6.25
                 WHEN p.date < DATE '2028-03-01' THEN 3.125 ELSE 1.5625 END AS DOUBLE)
         AS block_reward_btc
FROM price_history p
JOIN network_history n ON p.fleet_id = n.fleet_id AND p.date = n.date
JOIN fleet_totals t ON p.fleet_id = t.fleet_id"""
    s1 = f"""
SELECT *, H * 1e12 * 86400 / {nz("difficulty * 4294967296")} AS blocks_per_day_expected,
       {rnd("W * 24 / 1e3", 2)} AS daily_power_kwh
FROM days"""
    s2 = f"""
SELECT *, blocks_per_day_expected * block_reward_btc AS btc_mined_daily FROM s1"""
    s3 = f"""
SELECT *, {rnd("btc_mined_daily * btc_price_usd", 2)} AS daily_revenue_usd,
       {rnd("daily_power_kwh * E", 2)} AS daily_elec_cost_usd FROM s2"""
    s4 = f"""
SELECT *, {rnd("daily_revenue_usd * 2e-2", 2)} AS pool_fee_usd,
       {rnd("daily_revenue_usd * 5e-2", 2)} AS opex_other_usd FROM s3"""
    s5 = f"""
SELECT *, {rnd("daily_elec_cost_usd + pool_fee_usd + opex_other_usd", 2)} AS total_cost_usd
FROM s4"""
    s6 = f"""
SELECT *, {rnd("daily_revenue_usd - total_cost_usd", 2)} AS gross_profit_usd,
       {rnd(f"total_cost_usd / {nz('btc_mined_daily')}", 2)} AS breakeven_btc_price FROM s5"""
    body = f"""
SELECT fleet_id, date, btc_price_usd, volume_usd, network_hashrate_ths, difficulty,
       block_reward_btc, blocks_per_day_expected, btc_mined_daily, daily_revenue_usd,
       daily_power_kwh, daily_elec_cost_usd, pool_fee_usd, opex_other_usd, total_cost_usd,
       gross_profit_usd,
       {rnd(f"gross_profit_usd / {nz('daily_revenue_usd')} * 100", 2)} AS profit_margin_pct,
       CAST(CASE WHEN gross_profit_usd > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_profitable,
       breakeven_btc_price,
       {rnd(f"(btc_price_usd - breakeven_btc_price) / {nz('breakeven_btc_price')} * 100", 2)}
         AS btc_premium_pct,
       {rnd(f"gross_profit_usd / {nz('total_cost_usd')} * 365 * 100", 2)} AS roi_annualized_pct,
       {rnd(f"daily_revenue_usd / {nz('daily_power_kwh')}", 4)} AS revenue_per_kwh,
       {rnd("H", 2)} AS fleet_hashrate_ths, {rnd("W / 1e6", 4)} AS fleet_power_mw,
       {rnd("E", 4)} AS avg_elec_cost_kwh, total_miners,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       strftime(date, '%b %Y') AS month_name,
       CAST(year(date) AS VARCHAR) || 'Q' || CAST(quarter(date) AS VARCHAR) AS quarter
FROM s6"""
    return with_ctes(("price_history", PRICE_HISTORY_SQL), ("network_history", NETWORK_HISTORY_SQL),
                     ("fleet_totals", FLEET_TOTALS_SQL), ("days", days), ("s1", s1), ("s2", s2),
                     ("s3", s3), ("s4", s4), ("s5", s5), ("s6", s6), body=body)


# The daily fact table.
MASTER_FACTS_SQL = _master_facts_sql()

# The columns of the fact table that the streaming refresh reports.
MASTER_STREAM_RESULT_SQL = f"""
WITH master_facts AS ({MASTER_FACTS_SQL})
SELECT fleet_id, date, daily_revenue_usd, total_cost_usd, gross_profit_usd, is_profitable
FROM master_facts"""
