"""What-if analysis: profit under chosen coin prices and electricity tariffs.

Every scenario needs only two per-fleet means of the facts: B, the mean
coins mined per day, and K, the mean energy per day.  They are aggregated
first (one row per fleet, or per fleet and year) and the price and tariff
grid is generated beside each row by ``explode`` over literal sequences, so
no join is planned and the output grows with the number of fleets only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigledger.config import DEFAULT_PARAMS, MiningParams
from rigledger.functions import divide_or_zero, round_half_away, round_half_even
from rigledger.operators.aggregates import accurate_mean

# Sensitivity grid of the analysis: coin prices 20,000 to 100,000 by 5,000 and
# tariffs in USD per kWh.
SENSITIVITY_PRICES = (20000, 100000, 5000)
SENSITIVITY_TARIFFS = (0.03, 0.04, 0.05, 0.06, 0.07, 0.08, 0.09, 0.10)

# Slider parameters of the what-if page: price 10,000 to 100,000 by 1,000
# (default 30,000) and tariff 2 to 12 cents by 1 (default 5).
PRICE_SLIDER = (10000, 100000, 1000)
RATE_SLIDER = (2, 12, 1)
DEFAULT_PRICE = 30000
DEFAULT_RATE_CENTS = 5

# Price axis of the profit curve: 10,000 to 100,000 by 5,000.
PRICE_RANGE = (10000, 100000, 5000)

# Comparison bars, with their sort order.
SCENARIO_CATEGORIES = (("Revenue", 1), ("Cost", 2), ("Profit", 3))

# Named market scenarios: name, coin price, sort order.
NAMED_SCENARIOS = (("Bear Market", 20000, 1), ("Base Case", 40000, 2), ("Bull Market", 80000, 3))

# Electricity cost over this factor of coins is the measure's break-even.
BREAKEVEN_COST_FACTOR = 1.07


def scenario_means(master: DataFrame, by: Sequence[str] = ("fleet_id",)) -> DataFrame:
    """B = mean btc_mined_daily and K = mean daily_power_kwh per group."""
    return master.groupBy(*by).agg(accurate_mean("btc_mined_daily").alias("B"),
                                   accurate_mean("daily_power_kwh").alias("K"))


def _series(lo: int, hi: int, step: int) -> Column:
    return F.sequence(F.lit(lo), F.lit(hi), F.lit(step))


def breakeven_sensitivity(master: DataFrame, params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    """Per fleet: daily revenue, cost, profit, margin and break-even over prices x tariffs.

    Nothing is rounded until the output; is_profitable uses the unrounded profit.
    """
    grid = (scenario_means(master)
            .withColumn("btc_price", F.explode(_series(*SENSITIVITY_PRICES)))
            .withColumn("btc_price", F.col("btc_price").cast("bigint"))
            .withColumn("electricity_cost_kwh",
                        F.explode(F.array(*[F.lit(t) for t in SENSITIVITY_TARIFFS]))))
    revenue = F.col("btc_price") * F.col("B")
    cost = (F.col("K") * F.col("electricity_cost_kwh") + revenue * F.lit(params.pool_fee_rate)
            + revenue * F.lit(params.other_opex_rate))
    g = grid.withColumn("revenue", revenue).withColumn("cost", cost).withColumn(
        "profit", F.col("revenue") - F.col("cost"))
    return g.select(
        "fleet_id", "btc_price", "electricity_cost_kwh",
        round_half_even("revenue", 2).alias("daily_revenue"),
        round_half_even("cost", 2).alias("daily_cost"),
        round_half_even("profit", 2).alias("daily_profit"),
        round_half_even(divide_or_zero("profit", "revenue") * 100.0, 1).alias("margin_pct"),
        round_half_even(divide_or_zero("cost", "B"), 2).alias("breakeven_price"),
        F.when(F.col("profit") > 0, F.lit(1)).otherwise(F.lit(0)).alias("is_profitable"),
    )


def _scenario_profit(price: Column, rate_cents: Column,
                     params: MiningParams = DEFAULT_PARAMS) -> Column:
    revenue = price * F.col("B")
    elec = F.col("K") * (rate_cents / F.lit(100.0))
    return (revenue - elec - revenue * F.lit(params.pool_fee_rate)
            - revenue * F.lit(params.other_opex_rate))


def _scenario_columns(price: Column, rate_cents: Column,
                      params: MiningParams = DEFAULT_PARAMS) -> list[Column]:
    revenue = price * F.col("B")
    elec = F.col("K") * (rate_cents / F.lit(100.0))
    profit = _scenario_profit(price, rate_cents, params)
    return [
        revenue.alias("scenario_daily_revenue"),
        elec.alias("scenario_elec_cost"),
        profit.alias("scenario_daily_profit"),
        (divide_or_zero(profit, revenue) * 100.0).alias("scenario_margin_pct"),
        divide_or_zero(elec * F.lit(BREAKEVEN_COST_FACTOR), F.col("B")).alias(
            "scenario_breakeven_price"),
        (profit * 365.0).alias("scenario_annual_profit"),
    ]


def scenario_what_if(master: DataFrame, params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    """Scenario measures over every price and tariff of the two sliders, per fleet."""
    grid = (scenario_means(master)
            .withColumn("btc_price", F.explode(_series(*PRICE_SLIDER)))
            .withColumn("rate_cents", F.explode(_series(*RATE_SLIDER))))
    return grid.select("fleet_id", "btc_price", "rate_cents",
                       *_scenario_columns(F.col("btc_price"), F.col("rate_cents"), params))


def scenario_by_year(master: DataFrame, price: int = DEFAULT_PRICE,
                     rate_cents: int = DEFAULT_RATE_CENTS,
                     params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    """Scenario measures at one price and tariff, with B and K from each year's facts only."""
    return scenario_means(master, ("fleet_id", "year")).select(
        "fleet_id", "year", *_scenario_columns(F.lit(price), F.lit(rate_cents), params))


def scenario_compare(master: DataFrame, price: int = DEFAULT_PRICE,
                     rate_cents: int = DEFAULT_RATE_CENTS,
                     params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    """Revenue, electricity-only cost and profit bars at one price and tariff, per fleet."""
    s = scenario_means(master).select(
        "fleet_id", *_scenario_columns(F.lit(price), F.lit(rate_cents), params))
    bars = F.array(*[F.struct(F.lit(name).alias("category"), F.lit(order).alias("sort_order"))
                     for name, order in SCENARIO_CATEGORIES])
    s = s.withColumn("bar", F.explode(bars))
    value = (F.when(F.col("bar.category") == "Revenue", F.col("scenario_daily_revenue"))
             .when(F.col("bar.category") == "Cost", F.col("scenario_elec_cost"))
             .when(F.col("bar.category") == "Profit", F.col("scenario_daily_profit")))
    return s.select("fleet_id", F.col("bar.category").alias("category"),
                    F.col("bar.sort_order").alias("sort_order"), value.alias("scenario_bar_value"))


def profit_at_price(master: DataFrame, params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    """Daily profit per fleet at each price of the curve and each tariff, means over all facts."""
    grid = (scenario_means(master)
            .withColumn("btc_price", F.explode(_series(*PRICE_RANGE)))
            .withColumn("rate_cents", F.explode(_series(*RATE_SLIDER))))
    return grid.select("fleet_id", "btc_price", "rate_cents",
                       _scenario_profit(F.col("btc_price"), F.col("rate_cents"), params)
                       .alias("profit_at_price"))


def named_scenarios(master: DataFrame, params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    """Revenue, profit and annual profit under the bear, base and bull prices for each tariff.

    Revenue and profit round half away from zero to cents; the annual
    figure is the rounded profit times 365.
    """
    scen = F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(p).alias("btc_price"),
                              F.lit(o).alias("sort_order")) for n, p, o in NAMED_SCENARIOS])
    grid = (scenario_means(master)
            .withColumn("s", F.explode(scen))
            .withColumn("rate_cents", F.explode(_series(*RATE_SLIDER))))
    price = F.col("s.btc_price")
    profit = round_half_away(_scenario_profit(price, F.col("rate_cents"), params), 2)
    return grid.select(
        "fleet_id", F.col("s.scenario").alias("scenario"), price.alias("btc_price"),
        F.col("s.sort_order").alias("sort_order"), "rate_cents",
        round_half_away(price * F.col("B"), 2).alias("scenario_revenue"),
        profit.alias("scenario_profit"),
        (profit * 365.0).alias("scenario_annual"))


def _scenario_sql() -> dict[str, str]:
    from rigledger.functions.sql_text import div0, exact_sums, rnd, with_ctes
    from rigledger.operators.economics import MASTER_FACTS_SQL

    means = """
SELECT fleet_id, fsum(btc_mined_daily) / count(btc_mined_daily) AS B,
       fsum(daily_power_kwh) / count(daily_power_kwh) AS K
FROM master_facts GROUP BY fleet_id"""
    year_means = means.replace("fleet_id,", "fleet_id, year,", 1).replace(
        "GROUP BY fleet_id", "GROUP BY fleet_id, year")

    def on_means(body: str, m: str = means) -> str:
        return exact_sums(with_ctes(("master_facts", MASTER_FACTS_SQL), ("means", m), body=body))

    def cols(price: str, rate: str) -> str:
        rev = f"({price} * B)"
        elec = f"(K * ({rate} / 1e2))"
        profit = f"({rev} - {elec} - {rev} * 2e-2 - {rev} * 5e-2)"
        return (f"{rev} AS scenario_daily_revenue, {elec} AS scenario_elec_cost, "
                f"{profit} AS scenario_daily_profit, {div0(profit, rev)} * 100 AS scenario_margin_pct, "
                f"{div0(elec + ' * 1.07e0', 'B')} AS scenario_breakeven_price, "
                f"{profit} * 365 AS scenario_annual_profit")

    sql = {}
    rev, cost = "(btc_price * B)", "(K * electricity_cost_kwh + (btc_price * B) * 2e-2 + (btc_price * B) * 5e-2)"
    profit = f"({rev} - {cost})"
    sql["breakeven_sensitivity"] = on_means(f"""
SELECT fleet_id, CAST(btc_price AS BIGINT) AS btc_price, electricity_cost_kwh,
       {rnd(rev, 2)} AS daily_revenue, {rnd(cost, 2)} AS daily_cost, {rnd(profit, 2)} AS daily_profit,
       {rnd(div0(profit, rev) + " * 100", 1)} AS margin_pct, {rnd(div0(cost, "B"), 2)} AS breakeven_price,
       CAST(CASE WHEN {profit} > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_profitable
FROM means, (SELECT unnest(range(20000, 100001, 5000)) AS btc_price) p,
     (SELECT unnest([3e-2, 4e-2, 5e-2, 6e-2, 7e-2, 8e-2, 9e-2, 1e-1]) AS electricity_cost_kwh) t""")
    sql["scenario_what_if"] = on_means(f"""
SELECT fleet_id, CAST(btc_price AS INTEGER) AS btc_price, CAST(rate_cents AS INTEGER) AS rate_cents,
       {cols("btc_price", "rate_cents")}
FROM means, (SELECT unnest(range(10000, 100001, 1000)) AS btc_price) p,
     (SELECT unnest(range(2, 13)) AS rate_cents) r""")
    sql["scenario_by_year"] = on_means(f"""
SELECT fleet_id, year, {cols("30000", "5")} FROM means""", year_means)
    sql["scenario_compare"] = on_means(f"""
SELECT fleet_id, category, sort_order,
       CASE category WHEN 'Revenue' THEN scenario_daily_revenue WHEN 'Cost' THEN scenario_elec_cost
                     WHEN 'Profit' THEN scenario_daily_profit END AS scenario_bar_value
FROM (SELECT fleet_id, {cols("30000", "5")} FROM means) s,
     (VALUES ('Revenue', 1), ('Cost', 2), ('Profit', 3)) c(category, sort_order)""")
    p = "(btc_price * B - K * (rate_cents / 1e2) - btc_price * B * 2e-2 - btc_price * B * 5e-2)"
    sql["profit_at_price"] = on_means(f"""
SELECT fleet_id, CAST(btc_price AS INTEGER) AS btc_price, CAST(rate_cents AS INTEGER) AS rate_cents,
       {p} AS profit_at_price
FROM means, (SELECT unnest(range(10000, 100001, 5000)) AS btc_price) p,
     (SELECT unnest(range(2, 13)) AS rate_cents) r""")
    sql["named_scenarios"] = on_means(f"""
SELECT fleet_id, scenario, CAST(btc_price AS INTEGER) AS btc_price,
       CAST(sort_order AS INTEGER) AS sort_order, CAST(rate_cents AS INTEGER) AS rate_cents,
       round(CAST(btc_price * B AS DECIMAL(38, 10)), 2)::DOUBLE AS scenario_revenue,
       round(CAST({p} AS DECIMAL(38, 10)), 2)::DOUBLE AS scenario_profit,
       round(CAST({p} AS DECIMAL(38, 10)), 2)::DOUBLE * 365 AS scenario_annual
FROM means, (VALUES ('Bear Market', 20000, 1), ('Base Case', 40000, 2),
                    ('Bull Market', 80000, 3)) s(scenario, btc_price, sort_order),
     (SELECT unnest(range(2, 13)) AS rate_cents) r""")
    return sql


SCENARIO_SQL = _scenario_sql()
# Each what-if table stated in DuckDB SQL over the landed tables.
BREAKEVEN_SENSITIVITY_SQL = SCENARIO_SQL["breakeven_sensitivity"]
SCENARIO_WHAT_IF_SQL = SCENARIO_SQL["scenario_what_if"]
SCENARIO_BY_YEAR_SQL = SCENARIO_SQL["scenario_by_year"]
SCENARIO_COMPARE_SQL = SCENARIO_SQL["scenario_compare"]
PROFIT_AT_PRICE_SQL = SCENARIO_SQL["profit_at_price"]
NAMED_SCENARIOS_SQL = SCENARIO_SQL["named_scenarios"]
