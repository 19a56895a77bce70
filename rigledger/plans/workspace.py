"""Where jobs keep the tables they write: a folder under the cluster's shared checkpoint dir."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from rigledger.sources.store import Store


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with the setting unset, a fresh temporary folder is
    made and set, since a local run has no other machine to share with.
    A cluster without the setting is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="rigledger-")
        spark.sparkContext.setCheckpointDir(path)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder for one run of a job."""
    return f"{shared_dir(spark)}/rigledger/{name}-{uuid.uuid4().hex[:12]}"


def published(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Stores the rows as the next version of table `name` in the shared folder and returns them read back.

    Readers of the table see the new version in place of the earlier one once it is complete.
    A run that ends at the same time stores a version of its own, and each gets its own rows back.
    """
    table = Store(spark, f"{shared_dir(spark)}/rigledger/tables/{name}", key=None)
    return table.at(table.replace(name, rows), rows.schema)
