"""Price bands, hardware names and miner ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_band(price, width: int = 5000) -> Column:
    """Lower edge of the half-open band [k*width, (k+1)*width) holding the price."""
    price = F.col(price) if isinstance(price, str) else price
    return (F.floor(price / F.lit(float(width))) * F.lit(width)).cast("bigint")


def price_band_label(band, width: int = 5000) -> Column:
    """Band label such as '$15,000–$20,000' (thousands commas, en dash U+2013)."""
    band = F.col(band) if isinstance(band, str) else band
    return F.format_string("$%,d–$%,d", band, band + F.lit(width))


def normalize_model(model) -> Column:
    """Hardware model name with white space trimmed and inner runs made one space."""
    model = F.col(model) if isinstance(model, str) else model
    return F.trim(F.regexp_replace(model, r"\s+", " "))


def miner_id(model, unit_no) -> Column:
    """Model with spaces as underscores, '_', unit number padded to at least 3 digits."""
    model = F.col(model) if isinstance(model, str) else model
    unit_no = F.col(unit_no) if isinstance(unit_no, str) else unit_no
    return F.format_string("%s_%03d", F.replace(model, F.lit(" "), F.lit("_")), unit_no)
