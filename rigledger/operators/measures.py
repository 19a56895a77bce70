"""Dashboard measures: named aggregates evaluated per fleet and any grouping.

A measure is an aggregate Column over fact rows.  ``evaluate`` filters the
facts, groups them and computes the chosen measures in one aggregation;
measures that divide other measures are projections after it.  Time
measures (running totals, moving averages, prior-period comparisons) first
reduce the facts to one row per fleet and period and then use windows, so
no period is ever joined against all earlier periods.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigledger.config import DEFAULT_PARAMS
from rigledger.functions import divide_or_zero
from rigledger.operators.aggregates import accurate_mean, accurate_sum, exact_sums, rounded_total


def base_measures() -> dict[str, Column]:
    """Base measures: aggregates straight over fact rows."""
    return {
        "total_revenue": accurate_sum("daily_revenue_usd"),
        "total_cost": accurate_sum("total_cost_usd"),
        "total_btc_mined": accurate_sum("btc_mined_daily"),
        "profitable_days": F.nullif(F.count_if(F.col("is_profitable") == 1), F.lit(0)),
        "avg_btc_price": accurate_mean("btc_price_usd"),
        "avg_breakeven_price": accurate_mean("breakeven_btc_price"),
        "annualized_roi_pct": accurate_mean("roi_annualized_pct"),
        "profit_margin_pct": accurate_mean("profit_margin_pct"),
        "total_electricity_cost": accurate_sum("daily_elec_cost_usd"),
        "total_pool_fees": accurate_sum("pool_fee_usd"),
        "total_other_opex": accurate_sum("opex_other_usd"),
        "avg_daily_kwh": accurate_mean("daily_power_kwh"),
        "avg_electricity_rate": accurate_mean("avg_elec_cost_kwh"),
        "revenue_per_kwh": accurate_mean("revenue_per_kwh"),
    }


def derived_measures() -> dict[str, tuple[Column, tuple[str, ...]]]:
    """Derived measures: expressions over base measures, with the base measures they need."""
    return {
        "gross_profit": (F.col("total_revenue") - F.col("total_cost"),
                         ("total_revenue", "total_cost")),
        "overall_margin_pct": (
            divide_or_zero(F.col("total_revenue") - F.col("total_cost"), F.col("total_revenue"))
            * 100.0, ("total_revenue", "total_cost")),
        "breakeven_gap_pct": (
            divide_or_zero(F.col("avg_btc_price") - F.col("avg_breakeven_price"),
                           F.col("avg_breakeven_price")) * 100.0,
            ("avg_btc_price", "avg_breakeven_price")),
        "electricity_pct_of_cost": (
            divide_or_zero(F.col("total_electricity_cost"), F.col("total_cost")) * 100.0,
            ("total_electricity_cost", "total_cost")),
        "cost_per_btc_mined": (divide_or_zero(F.col("total_cost"), F.col("total_btc_mined")),
                               ("total_cost", "total_btc_mined")),
    }


BASE_NAMES = ("total_revenue", "total_cost", "total_btc_mined", "profitable_days", "avg_btc_price",
              "avg_breakeven_price", "annualized_roi_pct", "profit_margin_pct",
              "total_electricity_cost", "total_pool_fees", "total_other_opex", "avg_daily_kwh",
              "avg_electricity_rate", "revenue_per_kwh")
DERIVED_NAMES = ("gross_profit", "overall_margin_pct", "breakeven_gap_pct", "electricity_pct_of_cost",
                 "cost_per_btc_mined")
MEASURES = BASE_NAMES + DERIVED_NAMES


def evaluate(master: DataFrame, names: Sequence[str], by: Sequence[str] = ("fleet_id",),
             where: Column | None = None) -> DataFrame:
    """The named measures per group of ``by`` over the facts that pass ``where``."""
    facts = master if where is None else master.filter(where)
    base, derived = base_measures(), derived_measures()
    needed = []
    for name in names:
        if name in base:
            needed.append(name)
        elif name in derived:
            needed.extend(derived[name][1])
        else:
            raise KeyError(f"unknown measure {name!r}")
    needed = list(dict.fromkeys(needed))
    agg = facts.groupBy(*by).agg(*[base[b].alias(b) for b in needed])
    return agg.select(*by, *[
        (F.col(n) if n in base else derived[n][0]).alias(n) for n in names])


OVERVIEW = ["total_revenue", "total_cost", "gross_profit", "overall_margin_pct", "total_btc_mined",
            "profitable_days", "avg_btc_price", "avg_breakeven_price", "breakeven_gap_pct",
            "annualized_roi_pct", "profit_margin_pct"]

COST_PAGE = ["total_electricity_cost", "total_pool_fees", "total_other_opex",
             "electricity_pct_of_cost", "cost_per_btc_mined", "avg_daily_kwh",
             "avg_electricity_rate", "revenue_per_kwh"]


def overview_cards(master: DataFrame, by: Sequence[str] = ("fleet_id",)) -> DataFrame:
    return evaluate(master, OVERVIEW, by)


def overview_cards_by_year(master: DataFrame) -> DataFrame:
    return evaluate(master, OVERVIEW, ("fleet_id", "year"))


def cost_measures(master: DataFrame) -> DataFrame:
    return evaluate(master, COST_PAGE)


def measure_matrix(master: DataFrame) -> DataFrame:
    """Revenue, cost, profit and mean daily margin at month, year and fleet level.

    All three levels come from one grouping-sets aggregation over the
    facts, so a subtotal is never the sum of the rows below it.
    """
    keys = ["fleet_id", "year", "month", "month_name"]
    base = base_measures()
    g = master.groupingSets([keys, ["fleet_id", "year"], ["fleet_id"]], *keys).agg(
        base["total_revenue"].alias("total_revenue"),
        base["total_cost"].alias("total_cost"),
        base["profit_margin_pct"].alias("profit_margin_pct"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, F.lit("month"))
             .when(F.col("gid") == 3, F.lit("year")).otherwise(F.lit("total")))
    return g.select(
        "fleet_id", level.alias("level"), "year", "month", "month_name", "total_revenue",
        "total_cost", (F.col("total_revenue") - F.col("total_cost")).alias("gross_profit"),
        "profit_margin_pct")


def _period_totals(master: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Revenue and cost per fleet and period, with the last fact date of the period."""
    return master.groupBy("fleet_id", *keys).agg(
        F.max("date").alias("last_date"),
        accurate_sum("daily_revenue_usd").alias("revenue"),
        accurate_sum("total_cost_usd").alias("cost"),
        accurate_sum("daily_revenue_usd").alias("total_revenue"))


def _running_profit(order: Sequence[str]) -> Column:
    w = (Window.partitionBy("fleet_id").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.sum("revenue").over(w) - F.sum("cost").over(w)


def cumulative_profit_measure(master: DataFrame) -> DataFrame:
    """Gross profit over all of a fleet's facts up to each month's last fact date.

    Months partition the dates, so the running sum of monthly totals in
    month order equals the sum over all dates up to the month's last date.
    """
    m = _period_totals(master, ["year", "month"])
    return m.select("fleet_id", "year", "month", "last_date",
                    _running_profit(["year", "month"]).alias("cumulative_profit"))


def _prior_period(master: DataFrame, months_back: int, name: str) -> DataFrame:
    m = _period_totals(master, ["year", "month"]).withColumn(
        "month_index", F.col("year") * 12 + F.col("month") - 1)
    w = (Window.partitionBy("fleet_id").orderBy("month_index")
         .rangeBetween(-months_back, -months_back))
    m = m.withColumn("prior_revenue", F.first("total_revenue").over(w))
    return m.select(
        "fleet_id", "year", "month", "total_revenue", "prior_revenue",
        (divide_or_zero(F.col("total_revenue") - F.col("prior_revenue"), F.col("prior_revenue"))
         * 100.0).alias(name))


def revenue_mom_measure(master: DataFrame) -> DataFrame:
    """Revenue against the previous calendar month; 0 when that month has no revenue."""
    return _prior_period(master, 1, "revenue_mom_pct")


def revenue_yoy_measure(master: DataFrame) -> DataFrame:
    """Revenue against the same month a year earlier; 0 when that month has no revenue."""
    return _prior_period(master, 12, "revenue_yoy_pct")


def _daily(master: DataFrame) -> DataFrame:
    d = _period_totals(master, ["date"])
    return d.select("fleet_id", "date", F.col("total_revenue"),
                    (F.col("total_revenue") - F.col("cost")).alias("gross_profit"),
                    "revenue", "cost")


def moving_average_measures(master: DataFrame, days: int = 30) -> DataFrame:
    """Means of daily revenue and profit over the dates present in the last ``days`` calendar days."""
    d = _daily(master)
    w = (Window.partitionBy("fleet_id").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), 0))
    return d.select("fleet_id", "date",
                    F.avg("total_revenue").over(w).alias("revenue_30d_ma"),
                    F.avg("gross_profit").over(w).alias("profit_30d_ma"))


def daily_trend_measures(master: DataFrame, days: int = 30) -> DataFrame:
    """Daily revenue and profit with their moving averages and the running profit."""
    d = _daily(master)
    w = (Window.partitionBy("fleet_id").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), 0))
    return d.select("fleet_id", "date", "total_revenue", "gross_profit",
                    F.avg("total_revenue").over(w).alias("revenue_30d_ma"),
                    F.avg("gross_profit").over(w).alias("profit_30d_ma"),
                    _running_profit(["date"]).alias("cumulative_profit"))


GRAIN_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def _month_index(date: dt.date) -> int:
    return date.year * 12 + date.month - 1


def time_measures(master: DataFrame, start: dt.date = DEFAULT_PARAMS.dates.start, end: dt.date = DEFAULT_PARAMS.dates.end,
                  days: int = 30) -> DataFrame:
    """Running profit, moving averages and prior-period changes of each month, quarter and year, and of the whole range.

    Measures look beyond their period: profit runs from a fleet's first fact, averages over the ``days``
    before the period's last fact, and changes compare with equally many months one month and one year
    earlier.  The range of whole months therefore only selects periods, those wholly inside it, and is itself the period ``total``.

    Facts are reduced to days and then months.  Each month then counts three times: for the period it lies in, and
    for those it precedes by a month and by a year.  So all grains and comparisons come out of one aggregation, without a join.
    """
    revenue = {f"part_{i}": x for i, x in enumerate(exact_sums("daily_revenue_usd"))}
    daily = master.groupBy("fleet_id", "date").agg(accurate_sum("daily_revenue_usd").alias("revenue"), accurate_sum("total_cost_usd").alias("cost"),
                                                   *(x.alias(name) for name, x in revenue.items()))
    recent = Window.partitionBy("fleet_id").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    at_end = {"cumulative_profit": _running_profit(["date"]), "revenue_30d_ma": F.avg("revenue").over(recent),
              "profit_30d_ma": F.avg(F.col("revenue") - F.col("cost")).over(recent)}
    months = daily.withColumns(at_end).groupBy("fleet_id", (F.year("date") * 12 + F.month("date") - 1).alias("own_month")).agg(
        F.max("date").alias("last_date"), *(F.max_by(x, "date").alias(x) for x in at_end), *(F.sum(x).alias(x) for x in revenue))

    first, last = _month_index(start), _month_index(end)
    months = months.withColumn("ahead", F.explode(F.array(*map(F.lit, (0, 1, 12))))).withColumn("month", F.col("own_month") + F.col("ahead"))
    kinds = [F.struct(F.lit(grain).alias("grain"), (F.col("month") - F.col("month") % size).alias("first"), F.lit(size).alias("size"))
             for grain, size in GRAIN_MONTHS.items()]
    whole = F.struct(F.lit("total").alias("grain"), F.lit(first).alias("first"), F.lit(last - first + 1).alias("size"))
    periods = (months.filter(F.col("month").between(first, last)).select("*", F.inline(F.array(*kinds, whole)))
               .filter((F.col("first") >= first) & (F.col("first") + F.col("size") - 1 <= last)))
    own = F.col("ahead") == 0
    total = lambda ahead: rounded_total([F.sum(F.when(F.col("ahead") == ahead, F.col(x))) for x in revenue])
    found = periods.groupBy("fleet_id", "grain", "first").agg(
        F.max(F.when(own, F.col("last_date"))).alias("last_date"), total(0).alias("total_revenue"), total(1).alias("month_before"), total(12).alias("year_before"),
        *(F.max_by(x, F.when(own, F.col("last_date"))).alias(x) for x in at_end)).filter("last_date IS NOT NULL")
    change = lambda prior: divide_or_zero(F.col("total_revenue") - F.col(prior), F.col(prior)) * 100.0
    return found.select("fleet_id", "grain", F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("period_start"),
                        "last_date", "total_revenue", *at_end, change("month_before").alias("revenue_mom_pct"), change("year_before").alias("revenue_yoy_pct"))


def profitability_cards_by_quarter(master: DataFrame) -> DataFrame:
    """Per fleet and quarter: running profit to quarter end, mean break-even, gap and ROI."""
    q = master.groupBy("fleet_id", "quarter").agg(
        accurate_sum("daily_revenue_usd").alias("revenue"),
        accurate_sum("total_cost_usd").alias("cost"),
        accurate_mean("btc_price_usd").alias("avg_btc_price"),
        accurate_mean("breakeven_btc_price").alias("avg_breakeven_price"),
        accurate_mean("roi_annualized_pct").alias("annualized_roi_pct"))
    return q.select(
        "fleet_id", "quarter",
        _running_profit(["quarter"]).alias("cumulative_profit"),
        "avg_breakeven_price",
        (divide_or_zero(F.col("avg_btc_price") - F.col("avg_breakeven_price"),
                        F.col("avg_breakeven_price")) * 100.0).alias("breakeven_gap_pct"),
        "annualized_roi_pct")


def measures_under_slicers(master: DataFrame, years: Sequence[int] = (), quarters: Sequence[str] = ()) -> DataFrame:
    """Per fleet, a row for each month and one in total, from the facts of the chosen years and quarters alone.

    Running profit and the change on the month before also see only those facts.
    """
    for column, chosen in (("year", years), ("quarter", quarters)):
        master = master.filter(F.col(column).isin(list(chosen))) if chosen else master
    names = ["total_revenue", "total_cost", "gross_profit", "overall_margin_pct", "profit_margin_pct",
             "avg_breakeven_price", "breakeven_gap_pct", "annualized_roi_pct"]
    keys = ["fleet_id", "year", "month"]
    months = (evaluate(master, names, keys)
              .join(cumulative_profit_measure(master).drop("last_date"), keys)
              .join(revenue_mom_measure(master).select(*keys, "revenue_mom_pct"), keys))
    none = F.lit(None)
    total = evaluate(master, names).withColumns({
        "year": none.cast("int"), "month": none.cast("int"), "cumulative_profit": F.col("gross_profit"),
        "revenue_mom_pct": none.cast("double")})
    return (months.withColumn("level", F.lit("month")).unionByName(total.withColumn("level", F.lit("total")))
            .select("fleet_id", "level", "year", "month", *names, "cumulative_profit", "revenue_mom_pct"))


def cost_mix(master: DataFrame) -> DataFrame:
    """Whole-period amount and share of total cost of each cost component, per fleet."""
    g = master.groupBy("fleet_id").agg(
        accurate_sum("daily_elec_cost_usd").alias("electricity"),
        accurate_sum("pool_fee_usd").alias("pool_fees"),
        accurate_sum("opex_other_usd").alias("other_opex"),
        accurate_sum("total_cost_usd").alias("total"))
    long = g.unpivot(["fleet_id", "total"], ["electricity", "pool_fees", "other_opex"],
                     "cost_type", "amount_usd")
    return long.select("fleet_id", "cost_type", "amount_usd",
                       (divide_or_zero(F.col("amount_usd"), F.col("total")) * 100.0)
                       .alias("share_pct"))


def _measure_sql() -> dict[str, str]:
    from rigledger.functions.sql_text import div0, exact_sums, with_ctes
    from rigledger.operators.economics import MASTER_FACTS_SQL

    def on_master(body: str, *ctes) -> str:
        return exact_sums(with_ctes(("master_facts", MASTER_FACTS_SQL), *ctes, body=body))

    avg = "(fsum({0}) / count({0}))".format
    overview = f"""
fsum(daily_revenue_usd) AS total_revenue, fsum(total_cost_usd) AS total_cost,
fsum(daily_revenue_usd) - fsum(total_cost_usd) AS gross_profit,
{div0("fsum(daily_revenue_usd) - fsum(total_cost_usd)", "fsum(daily_revenue_usd)")} * 100
  AS overall_margin_pct,
fsum(btc_mined_daily) AS total_btc_mined,
NULLIF(count(*) FILTER (WHERE is_profitable = 1), 0) AS profitable_days,
{avg("btc_price_usd")} AS avg_btc_price, {avg("breakeven_btc_price")} AS avg_breakeven_price,
{div0(avg("btc_price_usd") + " - " + avg("breakeven_btc_price"), avg("breakeven_btc_price"))}
  * 100 AS breakeven_gap_pct,
{avg("roi_annualized_pct")} AS annualized_roi_pct, {avg("profit_margin_pct")} AS profit_margin_pct"""
    sql = {
        "overview_cards": on_master(f"SELECT fleet_id, {overview} FROM master_facts GROUP BY fleet_id"),
        "overview_cards_by_year": on_master(
            f"SELECT fleet_id, year, {overview} FROM master_facts GROUP BY fleet_id, year"),
        "cost_measures": on_master(f"""
SELECT fleet_id, fsum(daily_elec_cost_usd) AS total_electricity_cost,
       fsum(pool_fee_usd) AS total_pool_fees, fsum(opex_other_usd) AS total_other_opex,
       {div0("fsum(daily_elec_cost_usd)", "fsum(total_cost_usd)")} * 100 AS electricity_pct_of_cost,
       {div0("fsum(total_cost_usd)", "fsum(btc_mined_daily)")} AS cost_per_btc_mined,
       {avg("daily_power_kwh")} AS avg_daily_kwh, {avg("avg_elec_cost_kwh")} AS avg_electricity_rate,
       {avg("revenue_per_kwh")} AS revenue_per_kwh
FROM master_facts GROUP BY fleet_id"""),
        "measure_matrix": on_master(f"""
SELECT fleet_id,
       CASE WHEN GROUPING(month) = 0 THEN 'month' WHEN GROUPING(year) = 0 THEN 'year'
            ELSE 'total' END AS level,
       year, month, month_name, fsum(daily_revenue_usd) AS total_revenue,
       fsum(total_cost_usd) AS total_cost,
       fsum(daily_revenue_usd) - fsum(total_cost_usd) AS gross_profit,
       {avg("profit_margin_pct")} AS profit_margin_pct
FROM master_facts
GROUP BY GROUPING SETS ((fleet_id, year, month, month_name), (fleet_id, year), (fleet_id))"""),
    }
    periods = """
SELECT fleet_id, year, month, max(date) AS last_date,
       fsum(daily_revenue_usd) AS revenue, fsum(total_cost_usd) AS cost,
       fsum(daily_revenue_usd) AS total_revenue, year * 12 + month - 1 AS month_index
FROM master_facts GROUP BY fleet_id, year, month"""
    running = ("(sum(revenue) OVER w - sum(cost) OVER w)")
    sql["cumulative_profit_measure"] = on_master(f"""
SELECT fleet_id, year, month, last_date, {running} AS cumulative_profit FROM periods
WINDOW w AS (PARTITION BY fleet_id ORDER BY year, month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""", ("periods", periods))
    for name, back, col in (("revenue_mom_measure", 1, "revenue_mom_pct"),
                            ("revenue_yoy_measure", 12, "revenue_yoy_pct")):
        sql[name] = on_master(f"""
SELECT c.fleet_id, c.year, c.month, c.total_revenue, p.total_revenue AS prior_revenue,
       {div0("c.total_revenue - p.total_revenue", "p.total_revenue")} * 100 AS {col}
FROM periods c LEFT JOIN periods p
  ON c.fleet_id = p.fleet_id AND p.month_index = c.month_index - {back}""", ("periods", periods))
    daily = """
SELECT fleet_id, date, fsum(daily_revenue_usd) AS total_revenue,
       fsum(daily_revenue_usd) - fsum(total_cost_usd) AS gross_profit,
       fsum(daily_revenue_usd) AS revenue, fsum(total_cost_usd) AS cost
FROM master_facts GROUP BY fleet_id, date"""
    ma = """
WINDOW m AS (PARTITION BY fleet_id ORDER BY date
             RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW),
       w AS (PARTITION BY fleet_id ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
    sql["moving_average_measures"] = on_master(f"""
SELECT fleet_id, date, avg(total_revenue) OVER m AS revenue_30d_ma,
       avg(gross_profit) OVER m AS profit_30d_ma FROM daily {ma}""", ("daily", daily))
    sql["daily_trend_measures"] = on_master(f"""
SELECT fleet_id, date, total_revenue, gross_profit, avg(total_revenue) OVER m AS revenue_30d_ma,
       avg(gross_profit) OVER m AS profit_30d_ma, {running} AS cumulative_profit
FROM daily {ma}""", ("daily", daily))
    quarters = f"""
SELECT fleet_id, quarter, fsum(daily_revenue_usd) AS revenue,
       fsum(total_cost_usd) AS cost, {avg("btc_price_usd")} AS avg_btc_price,
       {avg("breakeven_btc_price")} AS avg_breakeven_price,
       {avg("roi_annualized_pct")} AS annualized_roi_pct
FROM master_facts GROUP BY fleet_id, quarter"""
    sql["profitability_cards_by_quarter"] = on_master(f"""
SELECT fleet_id, quarter, {running} AS cumulative_profit, avg_breakeven_price,
       {div0("avg_btc_price - avg_breakeven_price", "avg_breakeven_price")} * 100
         AS breakeven_gap_pct, annualized_roi_pct
FROM quarters
WINDOW w AS (PARTITION BY fleet_id ORDER BY quarter
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""", ("quarters", quarters))
    mix = """
SELECT fleet_id, fsum(daily_elec_cost_usd) AS electricity, fsum(pool_fee_usd) AS pool_fees,
       fsum(opex_other_usd) AS other_opex, fsum(total_cost_usd) AS total
FROM master_facts GROUP BY fleet_id"""
    sql["cost_mix"] = on_master(f"""
SELECT fleet_id, cost_type, amount_usd, {div0("amount_usd", "total")} * 100 AS share_pct FROM (
  SELECT fleet_id, 'electricity' AS cost_type, electricity AS amount_usd, total FROM mix
  UNION ALL SELECT fleet_id, 'pool_fees', pool_fees, total FROM mix
  UNION ALL SELECT fleet_id, 'other_opex', other_opex, total FROM mix) x""", ("mix", mix))
    return sql


MEASURE_SQL = _measure_sql()
# Each dashboard measure table stated in DuckDB SQL over the landed tables.
OVERVIEW_CARDS_SQL = MEASURE_SQL["overview_cards"]
OVERVIEW_CARDS_BY_YEAR_SQL = MEASURE_SQL["overview_cards_by_year"]
COST_MEASURES_SQL = MEASURE_SQL["cost_measures"]
MEASURE_MATRIX_SQL = MEASURE_SQL["measure_matrix"]
CUMULATIVE_PROFIT_MEASURE_SQL = MEASURE_SQL["cumulative_profit_measure"]
REVENUE_MOM_MEASURE_SQL = MEASURE_SQL["revenue_mom_measure"]
REVENUE_YOY_MEASURE_SQL = MEASURE_SQL["revenue_yoy_measure"]
MOVING_AVERAGE_MEASURES_SQL = MEASURE_SQL["moving_average_measures"]
DAILY_TREND_MEASURES_SQL = MEASURE_SQL["daily_trend_measures"]
PROFITABILITY_CARDS_BY_QUARTER_SQL = MEASURE_SQL["profitability_cards_by_quarter"]
COST_MIX_SQL = MEASURE_SQL["cost_mix"]
