"""Documents whose word shingles overlap: an LSH forest of MinHash signatures proposes pairs, exact Jaccard decides.

Each of `TREES` prefix tries holds every document under a path of up to `DEPTH` MinHash values.  Documents with
equal whole paths are compared first.  Then the matched prefixes are shortened value by value, and the documents
that meet in a node through different branches are compared, until the links found so far show that few can be missing.

The pairs of a node with few documents are listed; a crowded node is compared block by block inside tasks,
which return each document's number of links and one link towards its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigledger.llm.byte_blocks import SubstringHashes, byte_blocks, mix, word_bounds
from rigledger.llm.checkpoints import written
from rigledger.llm.components import connected_components
from rigledger.llm.key_filter import mark_likely

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 24
DEPTH = 7
RECALL = 0.999
SHARES = 50  # steps of similarity in which links are counted
CROWD = 16  # documents from which a trie node is compared in blocks
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1 << 21


def found_share(similarity: float | np.ndarray, depth: int, trees: int = TREES) -> float | np.ndarray:
    """How likely two documents of this similarity agree on `depth` MinHash values in some tree."""
    return 1 - (1 - similarity**depth) ** trees


def shortest_prefix(similarity: float, recall: float = RECALL) -> int:
    """The most values of a prefix that finds even pairs of the least similarity often enough."""
    return next((depth for depth in range(DEPTH, 1, -1) if found_share(similarity, depth) >= recall), 1)


def estimated_recall(links: np.ndarray, depth: int, similarity: float) -> float:
    """The share of all links that prefixes of `depth` values have found, judged by the similarities of those found.

    `links` counts them in `SHARES` even steps of similarity.  Each stands for all that are as hard to find,
    and one more of the least similarity is assumed, so that few links never pass for all.
    """
    steps = np.maximum(np.arange(SHARES) / SHARES, similarity)
    return (links.sum() + 1) / ((links / found_share(steps, depth)).sum() + 1 / found_share(similarity, depth))


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of rows: the first row, the sorted distinct shingle hashes of each row, and the rows' offsets in them.

    A text of fewer words is one shingle; a text without words has none.
    """
    for first, data, offsets in byte_blocks(texts):
        start, end, row = word_bounds(data, offsets)
        word = SubstringHashes(data)(start, end)
        counts = np.bincount(row, minlength=len(offsets) - 1)
        size = np.minimum(counts, words)[row]  # words in a shingle of this row
        begins = np.concatenate([[0], np.cumsum(counts)])
        hashes = np.zeros(len(word), np.uint64)
        for k in range(words):
            ahead = np.minimum(np.arange(len(word)) + k, max(len(word) - 1, 0))
            hashes += np.where(k < size, mix(word[ahead] + np.uint64(k)), np.uint64(0)) * np.uint64(2 * k + 1)
        whole = np.arange(len(word)) + size <= begins[row + 1]
        hashes, row = mix(hashes[whole]), row[whole]
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        sizes = np.bincount(row[new], minlength=len(offsets) - 1)
        yield first, hashes[new], np.concatenate([[0], np.cumsum(sizes)])


def _set_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.add.reduceat(mix(hashes), offsets).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text a hash of its shingle set, the set's size and the paths in all tries, two bytes for each value."""
    factors = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    names = ["id", "key", "size", "paths"]
    for batch in batches:
        for first, hashes, offsets in shingle_sets(batch.column(1)):
            sizes = np.diff(offsets)
            rows, empty = np.flatnonzero(sizes), np.flatnonzero(sizes == 0)
            ids = [batch.column(0).take(pa.array(first + x)) for x in (rows, empty)]
            if len(empty):
                yield pa.RecordBatch.from_arrays([ids[1], pa.nulls(len(empty), pa.int64()), pa.array(sizes[empty]), pa.nulls(len(empty), pa.binary())], names)
            if not len(rows):
                continue
            folded = (hashes >> np.uint64(32)).astype(np.uint32)
            least = np.empty((len(rows), TREES * DEPTH), np.uint32)
            for i, factor in enumerate(factors):
                x = folded * factor
                least[:, i] = np.minimum.reduceat(x ^ (x >> np.uint32(15)), offsets[rows])
            paths = (least * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * (2 * TREES * DEPTH)
            packed = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(paths)])
            yield pa.RecordBatch.from_arrays([ids[0], pa.array(_set_keys(hashes, offsets[rows])), pa.array(sizes[rows]), packed], names)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, hashes, offsets in shingle_sets(batch.column(0)):
            offsets = np.append(offsets[:-1][np.diff(offsets) > 0], offsets[-1])
            if len(offsets) > 1:
                packed = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
                    None, pa.py_buffer((offsets * 8).astype(np.int64)), pa.py_buffer(hashes)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_set_keys(hashes, offsets[:-1])), packed.cast(pa.binary())], ["key", "hashes"])


def _overlap(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                if min(len(a), len(b)) < similarity * max(len(a), len(b)) * (1 - 1e-9):
                    shares.append(0.0)
                    continue
                either = len(np.union1d(a, b))
                shares.append((len(a) + len(b) - either) / either)
            shares = np.array(shares, np.float64)
            found = batch.select(["a", "b"]).append_column("share", pa.array(shares))
            yield found.filter(pa.array((shares >= similarity) & (shares > 0)))

    return run


def common_counts(lists: list[np.ndarray], left: np.ndarray, right: np.ndarray, width: int = 2048) -> np.ndarray:
    """How many values each list of `left` shares with each of `right` (indexes into `lists`, whose values are distinct).

    Lists become rows of 0 and 1 over the values that recur, `width` values at a time, and are multiplied.
    """
    common = np.zeros((len(left), len(right)))
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    _, value, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    recurs = counts[value] > 1
    owner, value = owner[recurs], (np.cumsum(counts > 1) - 1)[value[recurs]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    for low in range(0, int(value[-1]) + 1 if len(value) else 0, width):
        i, j = np.searchsorted(value, [low, low + width])
        has = np.zeros((len(lists), width), np.float32)
        has[owner[i:j], value[i:j] - low] = 1
        common += has[left] @ has[right].T
    return common


def _compare_blocks(similarity: float):
    """Counts the links between two blocks of a trie node, or within one, and hangs each linked set on the least it reaches."""

    def run(rows: pa.Table) -> pa.Table:
        node, i, j = (rows.column(name)[0].as_py() for name in ("node", "i", "j"))
        key, block, copies = (rows.column(name).to_numpy() for name in ("key", "block", "copies"))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("hashes")]
        earlier = [np.array([*(x for x in nodes if x < node), *longer], np.int64)
                   for nodes, longer in zip(rows.column("nodes").to_pylist(), rows.column("longer").to_pylist())]
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        size = np.array([len(x) for x in sets])
        common = common_counts(sets, left, right)
        share = common / (size[left][:, None] + size[right] - common)
        close = (share >= similarity) & (common_counts(earlier, left, right) == 0)  # each pair counts in the first node that it shares
        if i == j:
            np.fill_diagonal(close, False)
        steps = np.bincount((share[close] * SHARES).astype(int).clip(0, SHARES - 1), minlength=SHARES) / (2 if i == j else 1)
        links = np.zeros(len(key), np.int64)
        links[right] = copies[left] @ close
        links[left] = close @ copies[right]
        least, before = key.copy(), None
        while before is None or (least != before).any():
            before = least.copy()
            for a, b, linked in ((left, right, close), (right, left, close.T)):
                if len(a) and len(b):
                    reached = np.where(linked, least[b], np.iinfo(np.int64).max).min(axis=1)
                    least[a] = np.minimum(least[a], reached)
        found = np.flatnonzero(links)
        steps = pa.array([steps.tolist()] + [None] * (len(found) - 1) if len(found) else [], pa.list_(pa.float64()))
        return pa.table({"a": key[found], "b": least[found], "links": links[found], "steps": steps})

    return run


def _shared_nodes(heads: DataFrame, depth: int) -> DataFrame:
    """Every set (`key`) with each node of `depth` values that it shares with another one, and what the node holds.

    `met` tells that the node joins several branches, so that new pairs meet in it.
    """
    node = lambda depth: F.xxhash64("tree", F.lit(depth), F.substring("paths", F.col("tree") * (2 * DEPTH) + 1, F.lit(2 * depth)))
    tries = heads.select("key", "size", "paths", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        "key", "size", node(depth).alias("node"), node(depth + 1 if depth < DEPTH else depth).alias("branch"))
    met = F.lit(True) if depth == DEPTH else F.min("branch") != F.max("branch")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("size") / BLOCK_SHINGLES))
    nodes = tries.groupBy("node").agg(F.count("*").alias("n"), blocks.alias("blocks"), met.alias("met")).filter("n > 1")
    return written(tries.select("key", "node").join(nodes, "node"), f"nodes-of-{depth}")


def _links_at(depth: int, shared: DataFrame, longer: DataFrame, heads: DataFrame, sets: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Links between sets that meet in a node of `depth` values and in none of the `longer` prefixes: single ones, and those of crowded nodes."""
    fresh = shared.filter("met")
    crowds = written(fresh.filter(F.col("n") > CROWD).select("key", "node", "blocks"), "crowds")
    own = crowds.select("key", "node", F.lit(True).alias("own")).union(longer.select("key", "node", F.lit(False)))
    known = own.groupBy("key").agg(F.collect_list(F.when(F.col("own"), F.col("node"))).alias("nodes"),
                                   F.collect_list(F.when(~F.col("own"), F.col("node"))).alias("longer"))
    known = written(known, "known-nodes")

    few = fresh.filter(F.col("n") <= CROWD).groupBy("node").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    later = lambda a, i: F.transform(F.slice("keys", i + 2, F.size("keys")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = few.select(F.explode(F.flatten(F.transform("keys", later))).alias("x")).select("x.*").distinct()
    met_before = F.coalesce(F.arrays_overlap("known_a", "known_b"), F.lit(False))  # or meet in a crowded node
    every = known.select("key", F.concat("nodes", "longer").alias("known"))
    pairs = pairs.join(every.toDF("a", "known_a"), "a", "left").join(every.toDF("b", "known_b"), "b", "left").filter(~met_before).select("a", "b")
    single = written(pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
                     .mapInArrow(_overlap(similarity), "a long, b long, share double"), "links")

    placed = crowds.withColumn("block", F.pmod(F.xxhash64("key"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "key", "node", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    crowded = written(placed.join(known, "key").join(heads.select("key", "copies"), "key").join(sets, "key").groupBy("node", "i", "j")
                      .applyInArrow(_compare_blocks(similarity), "a long, b long, links long, steps array<double>"), "crowded-links")
    return single, crowded


def _in_steps(single: DataFrame, crowded: DataFrame) -> np.ndarray:
    """Links by similarity."""
    step = F.least(F.floor(F.col("share") * SHARES), F.lit(SHARES - 1))
    counts = single.groupBy(step.alias("step")).agg(F.count("*").cast("double").alias("n")).union(
        crowded.select(F.posexplode("steps").alias("step", "n")).groupBy("step").agg(F.sum("n")))
    total = np.zeros(SHARES)
    for x in counts.collect():
        total[x["step"]] += x["n"]
    return total


def ngram_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of `docs`: id, `class_id` (the least id of its class) and `n_links`.

    Two documents are linked if the Jaccard similarity of their sets of five-word
    shingles is at least `similarity`; a class is what links connect, and `n_links`
    is the number of other documents that a document is linked to.  Documents with
    equal sets are compared once and counted each.

    Prefixes get shorter until the links found are an estimated `RECALL` of all, or until they are so
    short that pairs of the least similarity are found as often.  All documents that meet in a node are compared, however
    many they are: a crowded node is split into blocks of about `BLOCK_ROWS` documents and `BLOCK_SHINGLES` shingles, and
    each two blocks meet in a group of their own.  Numbers of links need every pair of a class, so different near copies cost time by pairs.

    Ids are whole numbers.  Equal rows count as one document; rows of one id with
    different texts are classed each by its text.  Null, empty and blank texts and rows without
    an id link to nothing.  Other columns are ignored.  An empty table gives no rows.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = written(docs.mapInArrow(_signatures, "id long, key long, size long, paths binary"), "signatures")
    heads = written(signed.filter("key is not null and id is not null").groupBy("key").agg(
        F.min_by(F.struct("id", "size", "paths"), "id").alias("head"), F.count_distinct("id").alias("copies"))
        .select("key", "head.*", "copies"), "distinct-sets")

    shortest = shortest_prefix(similarity)
    last = _shared_nodes(heads, shortest)
    near = written(heads.join(last.select("key").distinct(), "key", "left_semi"), "near-sets")  # all others meet nobody
    # Merged at every size: the ids grow with the texts, so a broadcast would only suit small tables.
    likely = mark_likely(docs, near, "id").filter("likely")
    sets = written(likely.join(near.select("id").hint("merge"), "id", "left_semi").select("text").mapInArrow(_sets, "key long, hashes binary")
                   .dropDuplicates(["key"]), "sets")
    longer, found, by_step = last.limit(0), [], np.zeros(SHARES)
    for depth in range(DEPTH, shortest - 1, -1):
        shared = last if depth == shortest else _shared_nodes(near, depth)
        found.append(_links_at(depth, shared, longer, near, sets, similarity))
        by_step += _in_steps(*found[-1])
        if estimated_recall(by_step, depth, similarity) >= RECALL:
            break
        longer = shared
    single, crowded = (reduce(DataFrame.union, x) for x in zip(*found))

    single = single.select("a", "b")
    both = single.union(single.select("b", "a")).toDF("key", "other")
    counts = both.join(heads.select(F.col("key").alias("other"), F.col("copies").alias("links")), "other").select("key", "links")
    counts = counts.union(crowded.select("a", "links")).groupBy("key").agg(F.sum("links").alias("links"))
    components = connected_components(single.union(crowded.select("a", "b"))).withColumnRenamed("node", "key")
    linked = written(heads.select("key", "id", "copies").join(components, "key", "left").join(counts, "key", "left").select(
        "key", "id", F.coalesce("component", "key").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "linked-sets")
    classes = linked.groupBy("component").agg(F.min("id").alias("class_id"))
    classes = written(linked.join(classes, "component").select("key", "class_id", "n_links"), "classes")
    known = F.when(F.col("id").isNotNull(), F.col("key")).alias("key")
    return signed.select("id", known).join(classes, "key", "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
