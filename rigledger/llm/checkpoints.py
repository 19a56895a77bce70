"""Cuts a plan by writing its rows to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rigledger.plans.workspace import run_dir


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once as Parquet and read back.

    A lost executor costs no recomputation of what lies before, and a join on
    the result sees a plain scan, so that adaptive execution can split a hot key.
    """
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
