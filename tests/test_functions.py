import datetime as dt

from pyspark.sql import functions as F

from rigledger.functions import (
    divide_or_null,
    divide_or_zero,
    epoch_to_date,
    miner_id,
    normalize_model,
    price_band,
    price_band_label,
    round_half_away,
    round_half_even,
    strict_double,
)


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_round_half_even_on_binary_value(spark):
    rows = spark.createDataFrame([(v,) for v in [0.125, 1.015, 0.545, 2.675, -0.001]], "x double")
    got = [r[0] for r in rows.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 1.01, 0.55, 2.68, 0.0]
    assert str(got[-1]) == "0.0"


def test_round_half_away(spark):
    r = one(spark, round_half_away(F.lit(2.5), 0), round_half_away(F.lit(-2.5), 0),
            round_half_away(F.lit(1.005), 2))
    assert list(r) == [3.0, -3.0, 1.01]


def test_divisions(spark):
    r = one(spark, divide_or_null(F.lit(1.0), F.lit(0.0)), divide_or_zero(F.lit(1.0), F.lit(0.0)),
            divide_or_zero(F.lit(1.0), F.lit(None).cast("double")), divide_or_null(F.lit(3.0), F.lit(2.0)))
    assert list(r) == [None, 0.0, 0.0, 1.5]


def test_end_of_day_is_utc_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            r = one(spark, epoch_to_date(F.lit(1641081599999), "ms"),
                    epoch_to_date(F.lit(1641081600), "s"))
            assert list(r) == [dt.date(2022, 1, 1), dt.date(2022, 1, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_price_band_edges_and_label(spark):
    df = spark.createDataFrame([(19999.99,), (20000.0,), (100.0,)], "p double")
    rows = df.select(price_band("p").alias("b")).select("b", price_band_label("b")).collect()
    assert [tuple(r) for r in rows] == [(15000, "$15,000–$20,000"), (20000, "$20,000–$25,000"),
                                         (0, "$0–$5,000")]


def test_miner_id_and_model_cleanup(spark):
    df = spark.createDataFrame([(" Tundra \t T11\t", 12), ("Vireo V5", 1234)], "m string, u int")
    rows = df.select(normalize_model("m").alias("m"), "u").select(
        "m", miner_id("m", "u")).collect()
    assert [tuple(r) for r in rows] == [("Tundra T11", "Tundra_T11_012"),
                                         ("Vireo V5", "Vireo_V5_1234")]


def test_strict_numbers(spark):
    vals = ["1.5", "-2e3", ".5", "1.", "1.5d", " 1", "x", "", "n/a", "NaN", "Infinity", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(strict_double("s")).collect()]
    assert got == [1.5, -2000.0, 0.5, 1.0, None, None, None, None, None, None, None, None]
