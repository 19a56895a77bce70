"""Tells most rows without a match in a join before it moves them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
MOST_BITS = 1 << 26


def mark_likely(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows with `likely`: false if `column` surely isn't among that of `keys`, so that only the others need a join.

    Each key sets a bit of a bitmap, which is broadcast.  About one in `BITS_PER_KEY` of the other rows meets
    a set bit too.  The bitmap stays below 8 MB; with over 4 million keys more rows pass for likely.
    """
    bits = min(MOST_BITS, BITS_PER_KEY * keys.count() + 1)
    place = F.pmod(F.xxhash64(column), F.lit(bits)) + 1
    maps = keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_map"))
    at = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("_map", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(maps), "_part", "left")
            .withColumn("likely", F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))).drop("_part", "_map"))
