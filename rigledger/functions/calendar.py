"""Date helpers: epoch instants to UTC dates and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
S_PER_DAY = 86_400
FIRST_DAY, LAST_DAY = -719_162, 2_932_896  # 0001-01-01 and 9999-12-31, in days from 1970-01-01


def epoch_to_date(c, unit: str = "ms") -> Column:
    """UTC date of an epoch instant in 'ms' or 's', independent of the session time zone.

    Instants outside the years 1 to 9999 have no date.
    """
    per_day = MS_PER_DAY if unit == "ms" else S_PER_DAY
    c = F.col(c) if isinstance(c, str) else c
    day = F.floor(c / F.lit(per_day))
    return F.when(day.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(day.try_cast("int")))


def calendar_columns(date_col: str = "date") -> dict[str, Column]:
    """year, month, month_name ('Apr 2022') and quarter ('2022Q2') of a date."""
    d = F.col(date_col)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMM yyyy"),
        "quarter": F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string")),
    }
