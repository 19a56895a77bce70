"""Miner inventory: current fleet, fleet totals and per-model summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigledger.functions import divide_or_null, miner_id, normalize_model, round_half_even
from rigledger.operators.aggregates import accurate_mean, accurate_sum0, exact_sums, rounded_total

REPORT_FIELDS = ["fleet_id", "model", "unit_no", "hashrate_ths", "power_watts", "location",
                 "elec_cost_kwh", "install_date", "reported_at"]

FLEET_COLUMNS = ["fleet_id", "miner_key", "miner_id", "model", "hashrate_ths", "power_watts",
                 "efficiency_w_th", "location", "elec_cost_kwh", "install_date"]


def current_reports(reports: DataFrame) -> DataFrame:
    """The latest report of each miner_key, raw values.

    Keyed by miner_key, which spreads evenly however skewed fleet sizes are.
    Reports equal in miner_key and reported_at are copies, so ties are moot.
    """
    latest = (reports.groupBy("miner_key")
              .agg(F.max_by(F.struct(*REPORT_FIELDS), F.col("reported_at")).alias("r")))
    return latest.select("miner_key", *[F.col(f"r.{c}").alias(c) for c in REPORT_FIELDS])


def current_capacity(reports: DataFrame) -> DataFrame:
    """What fleet totals need of each miner's latest report; numbers alone, so Spark aggregates by hash."""
    fields = ["fleet_id", "hashrate_ths", "power_watts", "elec_cost_kwh"]
    return reports.groupBy("miner_key").agg(*[F.max_by(x, "reported_at").alias(x) for x in fields])


def publish_fleet(current: DataFrame) -> DataFrame:
    """Derived miner id and efficiency from raw values, then published rounding."""
    model = normalize_model("model")
    return current.select(
        "fleet_id", "miner_key",
        miner_id(model, F.col("unit_no")).alias("miner_id"),
        model.alias("model"),
        round_half_even("hashrate_ths", 2).alias("hashrate_ths"),
        round_half_even("power_watts", 0).alias("power_watts"),
        round_half_even(divide_or_null("power_watts", "hashrate_ths"), 2).alias("efficiency_w_th"),
        "location",
        round_half_even("elec_cost_kwh", 4).alias("elec_cost_kwh"),
        "install_date",
    )


def miner_fleet(reports: DataFrame) -> DataFrame:
    """Current inventory per fleet, one row per miner_key."""
    return publish_fleet(current_reports(reports))


def fleet_totals(current: DataFrame) -> DataFrame:
    """Per fleet: summed hashrate and power, plain mean tariff and unit count.

    Every miner counts every day regardless of install date or site, and
    the tariff is not weighted by power.  The aggregation combines
    map-side, so a fleet holding a large share of all miners costs one
    partial row per task.  The sums are exact before one rounding, so the
    totals, and every fact row built on them, do not depend on partitioning.
    """
    return current.groupBy("fleet_id").agg(
        accurate_sum0("hashrate_ths").alias("total_hashrate_ths"),
        accurate_sum0("power_watts").alias("total_power_w"),
        accurate_mean("elec_cost_kwh").alias("avg_elec_cost_kwh"),
        F.count(F.lit(1)).alias("total_miners"),
    )


def totals_by_install_date(current: DataFrame) -> DataFrame:
    """Fleet totals as of each date on which a fleet installed miners; those without a date were always there.

    Miners are summed per fleet and date before the running total, which adds exact parts and rounds
    them once.  So the totals of the last date equal those of :func:`fleet_totals` to the last digit.
    """
    values = {"total_hashrate_ths": "hashrate_ths", "total_power_w": "power_watts", "avg_elec_cost_kwh": "elec_cost_kwh"}
    parts = {f"{name}_{i}": x for name, column in values.items() for i, x in enumerate(exact_sums(column))}
    since = F.coalesce("install_date", F.to_date(F.lit("0001-01-01"))).alias("since")
    steps = current.groupBy("fleet_id", since).agg(
        *(x.alias(name) for name, x in parts.items()), F.count("elec_cost_kwh").alias("tariffs"), F.count(F.lit(1)).alias("miners"))
    so_far = Window.partitionBy("fleet_id").orderBy("since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = {name: rounded_total([F.sum(f"{name}_{i}").over(so_far) for i in range(4)]) for name in values}
    return steps.select(
        "fleet_id", "since", *(F.coalesce(total[x], F.lit(0.0)).alias(x) for x in ("total_hashrate_ths", "total_power_w")),
        F.try_divide(total["avg_elec_cost_kwh"], F.sum("tariffs").over(so_far)).alias("avg_elec_cost_kwh"),
        F.sum("miners").over(so_far).alias("total_miners"))


def faulty_miners(current: DataFrame, least_share: float = 0.93) -> DataFrame:
    """Current miners without hashrate, or with less than `least_share` of what is typical of their model, for repair.

    Typical is the median over the running miners of all fleets.  It comes from the distinct hashrates of a model with
    their counts, so a model that most miners share is neither gathered nor sorted in one task row by row.
    """
    miners = current.withColumn("model", normalize_model("model"))
    values = miners.filter("hashrate_ths > 0").groupBy("model", "hashrate_ths").agg(F.count(F.lit(1)).alias("n"))
    typical = values.groupBy("model").agg(F.expr("percentile(hashrate_ths, 0.5D, n)").alias("typical_ths"))
    delivered = F.coalesce("hashrate_ths", F.lit(0.0))
    return (miners.join(typical, "model", "left")
            .filter((delivered <= 0) | (delivered < F.col("typical_ths") * F.lit(least_share)))
            .select("miner_key", "fleet_id", miner_id("model", F.col("unit_no")).alias("miner_id"), "model", "location", "hashrate_ths",
                    "typical_ths", (F.col("typical_ths") - delivered).alias("lost_ths")))


def fleet_by_model(fleet: DataFrame) -> DataFrame:
    """Units, mean and total hashrate and power per fleet and model, plus a fleet row.

    The fleet row (model NULL) comes from its own grouping set over the
    miners, not from adding up the model rows.
    """
    return fleet.groupingSets([["fleet_id", "model"], ["fleet_id"]], "fleet_id", "model").agg(
        F.count(F.lit(1)).alias("units"),
        F.avg("hashrate_ths").alias("avg_hashrate_ths"),
        F.avg("power_watts").alias("avg_power_watts"),
        F.coalesce(F.sum("hashrate_ths"), F.lit(0.0)).alias("total_hashrate_ths"),
        F.coalesce(F.sum("power_watts"), F.lit(0.0)).alias("total_power_watts"),
    )


def inventory_validation(reports: DataFrame) -> DataFrame:
    """Per fleet data-quality counts of the miner reports and of the current inventory.

    Reports count for the fleet that made them.  A miner that changed fleets
    belongs to the inventory of the fleet with its latest report.
    """
    per_miner = reports.groupBy("fleet_id", "miner_key").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("reported_at").alias("instants"),
        F.count_if(normalize_model("model") != F.col("model")).alias("renamed"),
        F.max("reported_at").alias("last"),
        F.max_by(F.struct("hashrate_ths", "elec_cost_kwh", "location", "install_date"), "reported_at").alias("r"))
    current = F.col("last") == F.max("last").over(Window.partitionBy("miner_key"))
    is_null = lambda field: F.count_if(F.col("current") & F.col(f"r.{field}").isNull())
    return per_miner.withColumn("current", current).groupBy("fleet_id").agg(
        F.sum("reports").alias("reports"),
        F.count(F.lit(1)).alias("miners"),
        F.sum(F.col("reports") - F.col("instants")).alias("repeated_reports"),
        F.count_if(F.col("instants") > 1).alias("re_reported_miners"),
        F.sum("renamed").alias("renamed_models"),
        is_null("hashrate_ths").alias("null_hashrate"),
        F.count_if(F.col("current") & (F.col("r.hashrate_ths") == 0)).alias("zero_hashrate"),
        is_null("elec_cost_kwh").alias("null_tariff"),
        is_null("location").alias("null_location"),
        is_null("install_date").alias("null_install_date"))


def _fleet_sql() -> tuple[str, str, str]:
    from rigledger.functions.sql_text import exact_sums, rnd
    current = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY miner_key ORDER BY reported_at DESC) AS rn
  FROM miner_reports
) r WHERE rn = 1"""
    model = r"trim(regexp_replace(model, '\s+', ' ', 'g'))"
    fleet_sql = f"""
WITH current AS ({current})
SELECT fleet_id, miner_key, printf('%s_%03d', replace({model}, ' ', '_'), unit_no) AS miner_id,
       {model} AS model, {rnd("hashrate_ths", 2)} AS hashrate_ths,
       {rnd("power_watts", 0)} AS power_watts,
       {rnd("power_watts / NULLIF(hashrate_ths, 0)", 2)} AS efficiency_w_th,
       location, {rnd("elec_cost_kwh", 4)} AS elec_cost_kwh, install_date
FROM current"""
    totals_sql = exact_sums(f"""
WITH current AS ({current})
SELECT fleet_id, coalesce(fsum(hashrate_ths), 0.0) AS total_hashrate_ths,
       coalesce(fsum(power_watts), 0.0) AS total_power_w,
       fsum(elec_cost_kwh) / count(elec_cost_kwh) AS avg_elec_cost_kwh,
       count(*) AS total_miners
FROM current GROUP BY fleet_id""")
    by_model_sql = f"""
WITH fleet AS ({fleet_sql})
SELECT fleet_id, model, count(*) AS units, avg(hashrate_ths) AS avg_hashrate_ths,
       avg(power_watts) AS avg_power_watts, coalesce(sum(hashrate_ths), 0.0) AS total_hashrate_ths,
       coalesce(sum(power_watts), 0.0) AS total_power_watts
FROM fleet GROUP BY GROUPING SETS ((fleet_id, model), (fleet_id))"""
    return fleet_sql, totals_sql, by_model_sql


# Current inventory, per-fleet totals of the raw values, and the per-model table.
MINER_FLEET_SQL, FLEET_TOTALS_SQL, FLEET_BY_MODEL_SQL = _fleet_sql()

# Per fleet quality counts of the miner reports.
INVENTORY_VALIDATION_SQL = r"""
WITH per_miner AS (
  SELECT fleet_id, miner_key, count(*) AS reports, count(DISTINCT reported_at) AS instants,
         count(*) FILTER (WHERE trim(regexp_replace(model, '\s+', ' ', 'g')) <> model) AS renamed
  FROM miner_reports GROUP BY fleet_id, miner_key
), current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY miner_key ORDER BY reported_at DESC) AS rn
    FROM miner_reports) r WHERE rn = 1
), missing AS (
  SELECT fleet_id, count(*) FILTER (WHERE hashrate_ths IS NULL) AS null_hashrate,
         count(*) FILTER (WHERE hashrate_ths = 0) AS zero_hashrate,
         count(*) FILTER (WHERE elec_cost_kwh IS NULL) AS null_tariff,
         count(*) FILTER (WHERE location IS NULL) AS null_location,
         count(*) FILTER (WHERE install_date IS NULL) AS null_install_date
  FROM current GROUP BY fleet_id
), counts AS (
  SELECT fleet_id, sum(reports) AS reports, count(*) AS miners, sum(reports - instants) AS repeated_reports,
         count(*) FILTER (WHERE instants > 1) AS re_reported_miners, sum(renamed) AS renamed_models
  FROM per_miner GROUP BY fleet_id
)
SELECT c.*, coalesce(null_hashrate, 0) AS null_hashrate, coalesce(zero_hashrate, 0) AS zero_hashrate,
       coalesce(null_tariff, 0) AS null_tariff, coalesce(null_location, 0) AS null_location,
       coalesce(null_install_date, 0) AS null_install_date
FROM counts c LEFT JOIN missing USING (fleet_id)"""
