"""Packs sequences into batches of like lengths under a token budget."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 16
BATCH_TOKENS = 1 << 16
LENGTH_BITS = 6
SHARD_ROWS = 8192


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """The `buckets` upper bounds, among the sorted `lengths`, that minimise padding when each sequence fills up to its bound.

    best[j] is the least padded size of the first j lengths; each round allows one more bucket.
    """
    below = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    n = len(lengths)
    best, cuts = np.full(n + 1, np.inf), []
    best[0] = 0
    for _ in range(min(buckets, n)):
        after, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        after[0] = 0
        for j in range(1, n + 1):
            sizes = best[:j] + (below[j] - below[:j]) * lengths[j - 1]
            cut[j] = sizes.argmin()
            after[j] = sizes[cut[j]]
        best, cuts = after, [*cuts, cut]
    bounds, j = [], n
    for cut in reversed(cuts):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = cut[j]
    return bounds[::-1]


def pack(docs: DataFrame, length_column: str, id_column: str = "doc_id", buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """The documents with `bucket` (the padded length), `batch` (a name) and `slot` (place in the batch, from 0).

    Bounds come from a histogram of all lengths, whose bins are at most 1/32 of a length wide;
    each bin counts with its greatest length, so every document fits its bucket.  A batch holds as
    many rows as fit `batch_tokens` at the padded length, or a single longer one.  Buckets are
    dealt by id into shards of about `SHARD_ROWS`; only a shard's last batch may be short.
    Columns of these names are replaced.  A null length counts as 0; repeated rows take slots of their own.
    """
    docs = docs.drop("bucket", "batch", "slot").withColumn("_n", F.coalesce(F.col(length_column), F.lit(0)).cast("long"))
    step = F.expr(f"greatest(0, char_length(bin(_n)) - {LENGTH_BITS})").cast("int")
    bins = docs.withColumn("_s", step).groupBy("_s", F.expr("shiftright(_n, _s)"))
    histogram = bins.agg(F.max("_n").alias("length"), F.count("*").alias("n")).orderBy("length").toPandas()
    bounds = bucket_bounds(histogram["length"].to_numpy(), histogram["n"].to_numpy(), buckets) or [0]
    of = np.searchsorted(bounds, histogram["length"])
    rows = np.bincount(of, histogram["n"], len(bounds))
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("_k"))
    index = F.lit(1) + sum((F.col("_n") > bound).cast("int") for bound in bounds[:-1]) if len(bounds) > 1 else F.lit(1)
    shards = [int(n // SHARD_ROWS) + 1 for n in rows]
    fits = [max(1, batch_tokens // max(1, bound)) for bound in bounds]
    place = Window.partitionBy("bucket", "_shard").orderBy("_n", id_column)
    return (docs.withColumn("_k", index).withColumn("bucket", pick(bounds).cast("long"))
            .withColumn("_shard", F.pmod(F.xxhash64(id_column), pick(shards)))
            .withColumn("_row", F.row_number().over(place) - 1)
            .withColumn("batch", F.concat_ws("-", "bucket", "_shard", F.floor(F.col("_row") / pick(fits))))
            .withColumn("slot", (F.col("_row") % pick(fits)).cast("long"))
            .drop("_n", "_k", "_shard", "_row"))
