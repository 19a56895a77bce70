"""Stored tables that change in whole versions and are kept in buckets of their key.

A store is a folder with the data files of its tables and a manifest for each version, which names the folder of
every table's every bucket.  A change writes new files for the buckets that it touches; the manifest of the next version
points to them and, for all other buckets, to the files there already were.  Readers take the latest manifest, so a job
that stops half-way leaves the earlier version in force.

A manifest appears under its number at once and never replaces another.  Of two runs that change the same
version, the second therefore learns that it must start again from what the first one stored.  Files of earlier
versions stay, and with them every earlier state of the tables.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 32

Places = dict[int, str]


class Version(NamedTuple):
    """A number, the name of the step that wrote it, and per table the folder of each bucket that has rows."""

    number: int
    step: str | None
    tables: dict[str, Places]


class Store:
    def __init__(self, spark: SparkSession, root: str, key: str | None = "fleet_id", buckets: int = BUCKETS):
        """``key`` and ``buckets`` must stay the same for the life of a store; without a key there is one bucket."""
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets if key else 1

    def latest(self) -> Version:
        """The version in force; before the first one, number 0 without tables."""
        jvm, folder = self.spark.sparkContext._jvm, self._path("versions")
        files = folder.getFileSystem(self._conf())
        names = [x.getPath().getName() for x in files.listStatus(folder)] if files.exists(folder) else []
        numbers = [int(name[1:-5]) for name in names if name.startswith("v") and name.endswith(".json")]
        if not numbers:
            return Version(0, None, {})
        stream = files.open(self._path(f"versions/v{max(numbers):06d}.json"))
        try:
            number, step, tables = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Version(number, step, {name: {int(i): path for i, path in places.items()} for name, places in tables.items()})

    def read(self, table: str, schema: StructType, version: Version | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """A table of a version (default: the latest), or only some of its buckets; without files, no rows."""
        places = (version or self.latest()).tables.get(table, {})
        return self.at(places if buckets is None else {i: places[i] for i in buckets if i in places}, schema)

    def at(self, places: Places, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*places.values()) if places else self.spark.createDataFrame([], schema)

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """The buckets in which rows with these keys lie."""
        return [x[0] for x in keys.select(self._bucket()).distinct().collect()]

    def stage(self, table: str, rows: DataFrame) -> Places:
        """Writes rows to new files, which no version names yet.  A bucket with many rows is written by several tasks."""
        folder = f"data/{uuid.uuid4().hex}/{table}"
        dealt = rows.withColumn("_bucket", self._bucket())
        (dealt.hint("rebalance", "_bucket") if self.key else dealt).write.partitionBy("_bucket").parquet(f"{self.root}/{folder}")
        found = self._path(folder).getFileSystem(self._conf()).listStatus(self._path(folder))
        parts = [x.getPath().getName() for x in found if x.isDirectory()]
        return {int(name.split("=")[1]): f"{self.root}/{folder}/{name}" for name in parts if name.startswith("_bucket=")}

    def commit(self, base: Version, changes: dict[str, tuple[Iterable[int] | None, Places]], step: str | None = None) -> bool:
        """Makes the next version of `base`; False if another run has made one since.

        Each change names a table's buckets to replace (None: all) and the staged files that take their place.
        """
        tables = dict(base.tables)
        for table, (touched, places) in changes.items():
            kept = {} if touched is None else {i: x for i, x in tables.get(table, {}).items() if i not in set(touched)}
            tables[table] = kept | places
        draft, final = self._path(f"drafts/{uuid.uuid4().hex}"), self._path(f"versions/v{base.number + 1:06d}.json")
        files = final.getFileSystem(self._conf())
        files.mkdirs(final.getParent())
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps([base.number + 1, step, tables]).encode()))
        stream.close()
        context = self.spark.sparkContext
        options = context._gateway.new_array(context._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context._jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), self._conf()).rename(draft, final, options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
                raise
            files.delete(draft, False)
            return False
        return True

    def change(self, table: str, schema: StructType, keys: DataFrame, rows: Callable[[DataFrame], DataFrame]) -> None:
        """Stores `rows(old)` in place of the buckets that hold `keys`, whose rows are `old`; starts again if another run was faster."""
        touched = self.buckets_of(keys)
        while True:
            base = self.latest()
            if self.commit(base, {table: (touched, self.stage(table, rows(self.read(table, schema, base, touched))))}):
                return

    def replace(self, table: str, rows: DataFrame) -> Places:
        """Stores rows as the whole table and returns where they lie."""
        places = self.stage(table, rows)
        while not self.commit(self.latest(), {table: (None, places)}):
            pass
        return places

    def _bucket(self) -> Column:
        return (F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int") if self.key else F.lit(0)).alias("_bucket")

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _conf(self):
        return self.spark.sparkContext._jsc.hadoopConfiguration()
