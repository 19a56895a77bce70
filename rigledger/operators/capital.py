"""Economics below the fleet and over its capital: single miners, sites, hardware payback."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigledger.config import DEFAULT_PARAMS, MiningParams
from rigledger.functions import normalize_model, round_half_even
from rigledger.functions.calendar import epoch_to_date
from rigledger.operators.aggregates import accurate_mean, accurate_sum, accurate_sum0
from rigledger.operators.economics import SECONDS_PER_DAY, TWO_POW_32


SEARCH_STEPS = [2**i for i in reversed(range(22))]  # reach every day of the years 1 to 9999


def _btc_mined(hashrate_ths: Column, day: dict[str, Column]) -> Column:
    hashes = F.coalesce(hashrate_ths, F.lit(0.0)) * 1e12 * SECONDS_PER_DAY
    return F.try_divide(hashes, day["difficulty"] * TWO_POW_32) * day["block_reward_btc"]


def _total_cost(revenue: Column, electricity: Column, params: MiningParams) -> Column:
    return electricity + revenue * params.pool_fee_rate + revenue * params.other_opex_rate


def _profit(hashrate_ths: Column, electricity: Column, day: dict[str, Column], params: MiningParams) -> Column:
    """A day's profit of some hashrate, given the day's difficulty, block reward and price."""
    revenue = _btc_mined(hashrate_ths, day) * day["btc_price_usd"]
    return revenue - _total_cost(revenue, electricity, params)


def _electricity(tariff: Column) -> Column:
    return F.col("power_watts") * 24 / 1000 * tariff


def _unit_prices(hardware_prices: DataFrame) -> DataFrame:
    """Per fleet and model, the latest price stated, and when the fleet first made a statement; unpriced models are left out."""
    stated = F.when(F.col("unit_price_usd").isNotNull(), F.struct("stated_at", "price_id"))
    return (hardware_prices.groupBy("fleet_id", normalize_model("model").alias("model"))
            .agg(F.max_by("unit_price_usd", stated).alias("price"), F.min("stated_at").alias("first_stated_at")).filter("price IS NOT NULL"))


def tariff_by_site(current: DataFrame, totals: DataFrame) -> DataFrame:
    """Per fleet and site, the tariff weighted by power, and what the fleet's plain mean tariff misses in daily cost."""
    kwh = F.col("power_watts") * 24 / 1000
    known = F.when(F.col("elec_cost_kwh").isNotNull(), F.col("power_watts"))
    sites = current.groupBy("fleet_id", "location").agg(
        F.count(F.lit(1)).alias("miners"), accurate_sum0(kwh).alias("kwh"),
        F.try_divide(accurate_sum(F.col("power_watts") * F.col("elec_cost_kwh")), accurate_sum(known)).alias("t"))
    sites = sites.join(totals.select("fleet_id", F.col("avg_elec_cost_kwh").alias("e")), "fleet_id")
    kwh, site, fleet = F.col("kwh"), F.col("t"), F.col("e")
    return sites.select(
        "fleet_id", "location", "miners", round_half_even(kwh, 2).alias("daily_power_kwh"),
        round_half_even(site, 4).alias("weighted_tariff_kwh"), round_half_even(fleet, 4).alias("fleet_tariff_kwh"),
        round_half_even(kwh * site, 2).alias("weighted_cost_usd"), round_half_even(kwh * fleet, 2).alias("fleet_rate_cost_usd"),
        round_half_even(kwh * site - kwh * fleet, 2).alias("cost_effect_usd"))


def miner_economics(master: DataFrame, current: DataFrame, totals: DataFrame,
                    params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    """What each current miner earned on its fleet's latest priced day, showing which units to switch off."""
    day = F.struct("date", "difficulty", "btc_price_usd", "block_reward_btc")
    latest = (master.filter("btc_price_usd IS NOT NULL").groupBy("fleet_id").agg(F.max(day).alias("day"))
              .select("fleet_id", "day.*").join(totals.select("fleet_id", "avg_elec_cost_kwh"), "fleet_id"))
    day = {c: F.col(c) for c in ("difficulty", "block_reward_btc")}
    rows = (current.join(latest, "fleet_id")
            .withColumn("btc_mined", _btc_mined(F.col("hashrate_ths"), day))
            .withColumn("revenue_usd", F.col("btc_mined") * F.col("btc_price_usd"))
            .withColumn("elec_cost_usd", _electricity(F.coalesce("elec_cost_kwh", "avg_elec_cost_kwh")))
            .withColumn("total_cost_usd", _total_cost(F.col("revenue_usd"), F.col("elec_cost_usd"), params))
            .withColumn("profit_usd", F.col("revenue_usd") - F.col("total_cost_usd")))
    return rows.select(
        "miner_key", "fleet_id", normalize_model("model").alias("model"), "date", "btc_mined", "revenue_usd", "elec_cost_usd",
        "total_cost_usd", "profit_usd", F.when(F.col("profit_usd") > 0, 1).otherwise(0).alias("is_profitable"),
        F.try_divide("total_cost_usd", "btc_mined").alias("breakeven_btc_price"))


def fleet_payback(master: DataFrame, current: DataFrame, hardware_prices: DataFrame) -> DataFrame:
    """Months until a fleet's gross profit has covered its hardware.

    Facts are sampled, so a month's profit is its mean daily profit times its days.  A
    month without facts adds nothing, so only fact months can reach the cost.
    """
    unit = _unit_prices(hardware_prices).drop("first_stated_at")
    owned = current.groupBy("fleet_id", normalize_model("model").alias("model")).agg(F.count(F.lit(1)).alias("units"))
    capital = owned.join(unit, ["fleet_id", "model"], "left").groupBy("fleet_id").agg(
        accurate_sum0(F.col("units") * F.col("price")).alias("capital"),
        F.sum(F.when(F.col("price").isNull(), F.col("units")).otherwise(0)).alias("unpriced_miners"))
    month = F.trunc("date", "month")
    profits = master.groupBy("fleet_id", month.alias("month")).agg(accurate_mean("gross_profit_usd").alias("daily"))
    so_far = Window.partitionBy("fleet_id").orderBy("month")
    profits = profits.withColumn("total", F.sum(F.coalesce(F.col("daily") * F.day(F.last_day("month")), F.lit(0.0))).over(so_far))
    covered = (F.col("total") >= F.col("capital")) & (F.col("unpriced_miners") == 0)
    found = profits.join(capital, "fleet_id").groupBy("fleet_id").agg(
        F.first("capital").alias("capital"), F.first("unpriced_miners").alias("unpriced_miners"), F.min("month").alias("first"),
        F.max_by("total", "month").alias("total"), F.min(F.when(covered, F.col("month"))).alias("payback_month"))
    return found.select(
        "fleet_id", round_half_even("capital", 2).alias("capital_cost_usd"), "unpriced_miners",
        round_half_even("total", 2).alias("total_profit_usd"), "payback_month",
        (F.months_between("payback_month", "first") + 1).cast("int").alias("payback_months"))


def curtailment_gain(master: DataFrame, current: DataFrame, totals: DataFrame, params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    """Per fleet and priced day, what switching off just the miners that lose money would have saved.

    A miner that loses money on one day also does on every day on which a terahash earns less.  So with a fleet's days
    sorted by those earnings, a binary search finds on how many of them a miner loses.  Miners are then summed by that
    number, and no miner is ever paired with all days.  A day without difficulty has no known profits; they count as 0.
    """
    facts = ("difficulty", "btc_price_usd", "block_reward_btc")
    days = master.filter("btc_price_usd IS NOT NULL").groupBy("fleet_id", "date").agg(F.max(F.struct(*facts)).alias("x")).select(
        "fleet_id", "date", "x.*")
    earnings = _btc_mined(F.lit(1.0), {c: F.col(c) for c in facts}) * F.col("btc_price_usd")
    ladder = days.withColumn("earnings", F.coalesce(earnings, F.lit(float("inf")))).groupBy("fleet_id").agg(
        F.array_sort(F.collect_list(F.struct("earnings", *facts, "date"))).alias("ladder"))

    def further(lost: Column, step: Column) -> Column:
        day = F.get("ladder", lost + step - 1)
        loses = _profit(F.col("hashrate_ths"), F.col("electricity"), {c: day[c] for c in facts}, params) < 0
        return F.when(loses, lost + step).otherwise(lost)

    miners = (current.join(totals.select("fleet_id", "avg_elec_cost_kwh"), "fleet_id").join(ladder, "fleet_id")
              .withColumn("electricity", _electricity(F.coalesce("elec_cost_kwh", "avg_elec_cost_kwh")))
              .withColumn("days_lost", F.aggregate(F.array(*map(F.lit, SEARCH_STEPS)), F.lit(0), further)))
    known = F.col("electricity").isNotNull()
    groups = miners.groupBy("fleet_id", "days_lost").agg(
        F.count(F.lit(1)).alias("miners"), accurate_sum0(F.when(known, F.col("hashrate_ths"))).alias("hashrate"),
        accurate_sum0("electricity").alias("cost"), accurate_sum0(F.when(known, F.col("power_watts") * 24 / 1000)).alias("kwh"))
    sums = ("miners", "hashrate", "cost", "kwh")
    fleets = groups.groupBy("fleet_id").agg(*(F.sum(c).alias(f"all_{c}") for c in sums))
    losing = Window.partitionBy("fleet_id").orderBy(F.desc("days_lost"))
    rows = (ladder.select("fleet_id", F.posexplode("ladder").alias("place", "day"))
            .select("fleet_id", (F.col("place") + 1).alias("days_lost"), "day.*").join(groups, ["fleet_id", "days_lost"], "left")
            .select("fleet_id", "date", *facts, *(F.coalesce(F.sum(c).over(losing), F.lit(0)).alias(c) for c in sums))
            .join(fleets, "fleet_id"))
    profit = lambda hashrate, cost: F.coalesce(_profit(F.col(hashrate), F.col(cost), {c: F.col(c) for c in facts}, params), F.lit(0.0))
    every, lost = profit("all_hashrate", "all_cost"), profit("hashrate", "cost")
    return rows.select(
        "fleet_id", "date", F.col("all_miners").alias("miners"), F.col("miners").alias("losing_miners"),
        round_half_even(every, 2).alias("profit_all_usd"), round_half_even(every - lost, 2).alias("profit_best_usd"),
        round_half_even(-lost, 2).alias("saved_usd"), round_half_even("kwh", 2).alias("saved_kwh"))


def hardware_purchase_payback(days: DataFrame, current: DataFrame, totals: DataFrame, hardware_prices: DataFrame,
                              params: MiningParams = DEFAULT_PARAMS) -> DataFrame:
    """Per fleet and model it priced, when one unit bought on the day of its first statement has earned its price.

    ``days`` has one row per fleet and day.  A unit performs like the mean working miner of its model in all fleets;
    models that nobody runs are left out.  Losses count, and days without a known profit add nothing.
    """
    units = current.filter("hashrate_ths > 0").groupBy(normalize_model("model").alias("model")).agg(
        accurate_mean("hashrate_ths").alias("hashrate_ths"), accurate_mean("power_watts").alias("power_watts"))
    offers = (_unit_prices(hardware_prices).withColumn("bought_on", epoch_to_date(F.unix_millis("first_stated_at")))
              .join(units, "model").join(totals.select("fleet_id", "avg_elec_cost_kwh"), "fleet_id"))
    facts = {c: F.col(c) for c in ("difficulty", "btc_price_usd", "block_reward_btc")}
    owned = F.col("date") > F.col("bought_on")
    profit = _profit(F.col("hashrate_ths"), _electricity(F.col("avg_elec_cost_kwh")), facts, params)
    so_far = Window.partitionBy("fleet_id", "model").orderBy("date")
    earned = (offers.join(days.select("fleet_id", "date", *facts), "fleet_id")
              .withColumn("earned", F.sum(F.coalesce(F.when(owned, profit), F.lit(0.0))).over(so_far)))
    found = earned.groupBy("fleet_id", "model", "bought_on", "price").agg(
        F.max_by("earned", "date").alias("earned"), F.min(F.when(owned & (F.col("earned") >= F.col("price")), F.col("date"))).alias("payback_date"))
    return found.select(
        "fleet_id", "model", "bought_on", F.col("price").alias("unit_price_usd"), round_half_even("earned", 2).alias("earned_usd"),
        "payback_date", F.date_diff("payback_date", "bought_on").alias("payback_days"))
