"""As-of joins: each row with the latest state known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest_state(rows: DataFrame, states: DataFrame, key: str, time: str, state_time: str) -> DataFrame:
    """The rows that have a state at or before their time, with that state's columns.

    ``states`` has at most one row per key and time.  Both tables are stacked and one window per key carries
    the last state forward, so no row meets all earlier states as in a range join.  A key's rows are sorted by one task;
    use it where their number is bounded, as the days of a fleet are.  Column names must differ but for the key.
    """
    state_columns = [c for c in states.columns if c != key]
    row, state = F.struct(*rows.columns), F.struct(*state_columns)
    stacked = (rows.select(key, F.col(time).alias("_time"), F.lit(1).alias("_after"), row.alias("_row"))
               .unionByName(states.select(key, F.col(state_time).alias("_time"), F.lit(0).alias("_after"), state.alias("_state")),
                            allowMissingColumns=True))
    so_far = Window.partitionBy(key).orderBy("_time", "_after").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = stacked.select("_row", F.last("_state", ignorenulls=True).over(so_far).alias("_state"))
    return known.filter("_row IS NOT NULL AND _state IS NOT NULL").select("_row.*", *(f"_state.{c}" for c in state_columns))
