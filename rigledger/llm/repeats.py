"""Removes passages that occur more than once anywhere in a corpus, found by enhanced suffix arrays.

A repeat of `length` bytes always holds the same anchor: the least hash among the
`ANCHOR_BYTES`-grams of a window.  The windows that share an anchor form a run, and
the bytes under a run form its snippet.  Only snippets whose anchor recurs can hold
repeats.  Equal snippets are counted; the different snippets of an anchor meet in one
suffix array, whose common-prefix intervals are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigledger.llm.byte_blocks import SubstringHashes, byte_blocks
from rigledger.llm.checkpoints import written

REPEAT_BYTES = 200
ANCHOR_BYTES = 48
ARRAY_BYTES = 1 << 18
GROUP_SNIPPETS = 4096
WINDOWS = "window long, doc long, start long, at long"
_LOW = np.uint64(0xFFFFFFFF)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` values in a row."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for first, data, offsets in byte_blocks(batch.column(1)):
                if len(data) < length:
                    continue
                hashes = SubstringHashes(data)
                grams = hashes.windows(ANCHOR_BYTES)
                # The position in the low half makes the leftmost of equal grams the least.
                ranked = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
                anchors = (_window_minimum(ranked, length - ANCHOR_BYTES + 1) & _LOW).astype(np.int64)
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchors)]
                starts = np.flatnonzero(np.arange(len(anchors)) + length <= offsets[row + 1])
                if not len(starts):
                    continue
                anchors = anchors[starts]
                cuts = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(starts) != 1)) + 1
                firsts, lasts = np.append(0, cuts), np.append(cuts - 1, len(starts) - 1)
                start, end, anchor = starts[firsts], starts[lasts], anchors[firsts]
                snippet = hashes(start, end + length) + (anchor - start).astype(np.uint64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(grams[anchor].view(np.int64)), pa.array(snippet.view(np.int64)),
                    pa.array(docs[first + row[start]]), pa.array((start - offsets[row[start]]) * 1024 + end - start + 1),
                ], ["anchor", "snippet", "doc", "run"])

    return run


def maximal_repeats(text: bytes, starts: np.ndarray, limits: np.ndarray, firsts: np.ndarray,
                    length: int) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of suffixes (indexes into `starts`) that share a longest common prefix of at least `length` bytes.

    Each suffix runs from `starts` to `limits`.  A stack scan of the suffix array's
    common prefixes closes an interval where the prefix gets shorter.  An interval
    counts only if its suffixes can't all be extended to the left by the same byte;
    a suffix at `firsts`, where its snippet begins, can't be extended.
    """
    order = np.array(sorted(range(len(starts)), key=lambda i: text[starts[i] : limits[i]]), np.int64)
    hashes = SubstringHashes(np.frombuffer(text, np.uint8))
    a, b = starts[order[:-1]], starts[order[1:]]
    most = np.minimum(limits[order[:-1]] - a, limits[order[1:]] - b)
    near = np.flatnonzero(most >= length)
    near = near[hashes(a[near], a[near] + length) == hashes(b[near], b[near] + length)]
    a, b, low, high = a[near], b[near], np.full(len(near), length), most[near]
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes(a, a + middle) == hashes(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    prefixes = np.zeros(len(order) + 1, np.int64)
    prefixes[near + 1] = low
    left = np.where(starts > firsts, np.frombuffer(text, np.uint8)[starts - 1].astype(np.int64), -1 - np.arange(len(starts)))[order]
    changes = np.concatenate([[0], np.cumsum(left[1:] != left[:-1])])  # equal at both ends: one left byte throughout
    stack: list[tuple[int, int]] = []
    for i in np.flatnonzero(prefixes[1:] + prefixes[:-1]).tolist():
        i, shared, begin = i + 1, int(prefixes[i + 1]), i
        while stack and stack[-1][0] > shared:
            value, begin = stack.pop()
            if changes[begin] != changes[i - 1]:
                yield order[begin:i], value
        if shared and (not stack or stack[-1][0] < shared):
            stack.append((shared, begin))


def _suffixes(rows: list[tuple[np.ndarray, ...]]) -> tuple:
    """Of each suffix its document and its snippet's place there, then the joined text and each suffix's start, limit and snippet start in it."""
    doc, at, count, text = (np.concatenate(x) for x in zip(*rows))
    ends = np.cumsum([len(x) for x in text])
    begins = ends - [len(x) for x in text]
    which = np.repeat(np.arange(len(doc)), count)
    starts = begins[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    return doc[which], at[which], b"".join(text), starts, ends[which], begins[which]


def _cover(rows: list[tuple[np.ndarray, ...]], length: int) -> pa.RecordBatch:
    """Spans of the snippets' documents that repeat within these snippets."""
    doc, at, text, starts, limits, firsts = _suffixes(rows)
    covered = np.zeros(len(starts), np.int64)
    for group, shared in maximal_repeats(text, starts, limits, firsts, length):
        covered[group] = np.maximum(covered[group], shared)
    hit = np.flatnonzero(covered)
    start = at[hit] + starts[hit] - firsts[hit]
    return pa.RecordBatch.from_arrays([pa.array(doc[hit]), pa.array(start), pa.array(start + covered[hit])], ["doc", "start", "end"])


def _members(rows: list[tuple[np.ndarray, ...]], length: int) -> pa.RecordBatch:
    """The repeats within these snippets, a row for each occurrence."""
    doc, at, text, starts, limits, firsts = _suffixes(rows)
    groups = list(maximal_repeats(text, starts, limits, firsts, length))
    sizes = [len(x) for x, _ in groups]
    shared = np.array([x for _, x in groups], np.int64)
    heads = starts[np.array([x[0] for x, _ in groups], np.int64)]
    repeat = SubstringHashes(np.frombuffer(text, np.uint8))(heads, heads + shared).view(np.int64)
    found = np.concatenate([np.zeros(0, np.int64), *(x for x, _ in groups)])
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (np.repeat(repeat, sizes), np.repeat(shared, sizes), doc[found], at[found], starts[found] - firsts[found])],
        ["repeat", "length", "doc", "at", "offset"])


def _suffix_arrays(length: int, report=_cover):
    """Takes snippets sorted by anchor; an anchor's snippets always share an array, of which `report` makes rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None
        for batch in batches:
            anchor, doc, at, count = (batch.column(i).to_numpy() for i in range(4))
            text = np.array(batch.column(4).to_pylist() + [None], object)[:-1]
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1, [len(anchor)]])
            for i, j in zip(cuts[:-1], cuts[1:]):
                if i == j:
                    continue
                if size >= ARRAY_BYTES and anchor[i] != last:
                    yield report(rows, length)
                    rows, size = [], 0
                rows.append((doc[i:j], at[i:j], count[i:j], text[i:j]))
                size, last = size + sum(map(len, text[i:j])), anchor[i]
        if rows:
            yield report(rows, length)

    return run


def _snippets(length: int, text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, runs in zip(batch.column("_doc").to_pylist(), batch.column(text_column), batch.column("_runs").to_pylist()):
                text = (text.as_py() or "").encode()
                for x in runs:
                    at, count = divmod(x["run"], 1024)
                    out.append((x["anchor"], doc, at, count, text[at : at + count - 1 + length], x["members"]))
            columns = list(zip(*out)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.binary() if i == 4 else pa.int64()) for i, x in enumerate(columns)],
                ["anchor", "doc", "at", "count", "bytes", "members"])

    return run


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, at, text in zip(*(batch.column(i).to_pylist() for i in (1, 2, 4))):
                hashes = SubstringHashes(np.frombuffer(text, np.uint8))
                values = hashes(np.arange(len(text) - length + 1), np.arange(length, len(text) + 1))
                yield pa.RecordBatch.from_arrays([
                    pa.array(values.view(np.int64)), pa.array(np.full(len(values), doc)), pa.array(np.arange(len(values)) + at),
                    pa.array(np.full(len(values), at)),
                ], ["window", "doc", "start", "at"])

    return run


def _cut(text_column: str, as_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch.column(text_column), batch.column("_spans").to_pylist()):
                text, joined = (text.as_py() or "").encode(), []
                for start, end in sorted((x["start"], x["end"]) for x in spans or ()):
                    if joined and start <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], end)
                    else:
                        joined.append([start, end])
                edges = [0, *(x for span in joined for x in span), len(text)]
                kept.append(b"".join(text[i:j] for i, j in zip(edges[::2], edges[1::2])))
                removed.append([{"start": i, "end": j} for i, j in joined])
            if as_text:
                kept = [x.decode(errors="ignore") for x in kept]
            names = [x for x in batch.schema.names if x not in ("_doc", "_spans")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x) for x in names), pa.array(kept, pa.string() if as_text else pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                [*names, "kept", "removed"])

    return run


def _found_snippets(keyed: DataFrame, text_column: str, length: int) -> tuple[DataFrame, DataFrame]:
    """The runs whose anchor recurs, and their different snippets with the number of copies and one place of each."""
    runs = keyed.select("_doc", text_column).mapInArrow(_runs(length), "anchor long, snippet long, doc long, run long")
    recurring = written(runs.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor"), "anchors")
    runs = written(runs.join(recurring, "anchor"), "runs")
    return runs, written(runs.groupBy("anchor", "snippet").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "run")).alias("head")), "snippets")


def _with_bytes(keyed: DataFrame, text_column: str, snippets: DataFrame, groups: DataFrame, length: int, windows: bool = False) -> DataFrame:
    """The snippets of the anchors in `groups`, cut from their documents, or all windows of these snippets.

    Windows are taken in the same Python step, as each further one in a task holds a process of its own in memory.
    The join takes all columns of `keyed`, so that Spark moves the texts once for all joins with them.
    """
    cut, columns = _snippets(length, text_column), "anchor long, doc long, at long, count long, bytes binary, members long"
    run = (lambda batches: _windows(length)(cut(batches))) if windows else cut
    wanted = snippets.join(groups, "anchor").select(F.col("head.doc").alias("_doc"), F.struct("anchor", "head.run", "members").alias("x"))
    wanted = wanted.groupBy("_doc").agg(F.collect_list("x").alias("_runs"))
    return keyed.join(wanted, "_doc").mapInArrow(run, WINDOWS if windows else columns)


def repeat_table(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = REPEAT_BYTES) -> DataFrame:
    """Which passages repeat where: a row (repeat, length, document id, start) for every occurrence of every repeat.

    `repeat` is a hash of the passage; length and start count UTF-8 bytes.  Each string of `length` bytes that occurs
    twice lies in a repeat with just as many occurrences.  A passage that reaches over several anchors is told in
    overlapping pieces, one for each anchor, and that of an anchor with over `GROUP_SNIPPETS` snippets in pieces of
    `length` bytes.  Together the rows cover what `remove_repeats` cuts.  Null counts as empty, repeated rows are
    copies of each other, and an empty table gives no rows.
    """
    keyed = docs.select(id_column, text_column).withColumn("_doc", F.xxhash64(id_column, text_column))
    runs, snippets = _found_snippets(keyed, text_column, length)
    # A snippet with copies enters its array twice, so that it repeats there too; the other copies join afterwards.
    twice = snippets.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.least("copies", F.lit(2)).cast("int"))))
    groups = written(twice.groupBy("anchor").agg(F.count("*").alias("members")).filter("members > 1"), "groups")
    once = keyed.dropDuplicates(["_doc"])
    compared = written(_with_bytes(once, text_column, twice, groups, length), "compared")
    arrays = (compared.filter(F.col("members") <= GROUP_SNIPPETS).repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_suffix_arrays(length, _members), "repeat long, length long, doc long, at long, offset long"))
    windows = compared.filter(F.col("members") > GROUP_SNIPPETS).mapInArrow(_windows(length), WINDOWS)
    recurring = windows.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1").select("window")
    counted = windows.join(recurring, "window").select(
        F.col("window").alias("repeat"), F.lit(length).cast("long").alias("length"), "doc", "at", (F.col("start") - F.col("at")).alias("offset"))
    at = F.floor(F.col("run") / 1024)
    heads = snippets.select("anchor", "snippet", F.col("head.doc").alias("doc"), F.floor(F.col("head.run") / 1024).alias("at"))
    places = arrays.union(counted).distinct().join(heads, ["doc", "at"]).select("repeat", "length", "anchor", "snippet", "offset")
    found = places.join(runs.select("anchor", "snippet", F.col("doc").alias("_doc"), at.alias("at")), ["anchor", "snippet"])
    return found.join(keyed.select(id_column, "_doc").distinct(), "_doc").select(
        "repeat", "length", id_column, (F.col("at") + F.col("offset")).alias("start"))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = REPEAT_BYTES, as_text: bool = False) -> DataFrame:
    """The documents with `kept`, their UTF-8 bytes outside repeats, and `removed`, the byte spans cut out.

    A byte goes if some string of `length` bytes that covers it also starts anywhere
    else, in the same document or another; every occurrence goes.  Columns named
    `kept` or `removed` are replaced.  Null counts as empty; repeated rows are copies
    of each other.  An empty table gives no rows.  With `as_text`, `kept` is a string,
    in which a character that loses a byte goes whole.

    Rows are told apart by a 64-bit hash of id and text.  Anchors with up to
    `GROUP_SNIPPETS` different snippets are compared in suffix arrays.  Beyond that,
    the windows themselves are counted by hash, which any number of tasks can share.
    """
    keyed = docs.drop("kept", "removed").withColumn("_doc", F.xxhash64(id_column, text_column))
    runs, snippets = _found_snippets(keyed, text_column, length)
    ends = (F.floor(F.col("run") / 1024) + F.col("run") % 1024 - 1 + length).alias("end")
    copied = runs.join(snippets.filter("copies > 1").select("anchor", "snippet"), ["anchor", "snippet"]).select(
        "doc", F.floor(F.col("run") / 1024).alias("start"), ends)
    groups = written(snippets.groupBy("anchor").agg(F.count("*").alias("members")).filter("members > 1"), "groups")
    few, many = (groups.filter(x) for x in (F.col("members") <= GROUP_SNIPPETS, F.col("members") > GROUP_SNIPPETS))
    arrays = (_with_bytes(keyed, text_column, snippets, few, length).repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_suffix_arrays(length), "doc long, start long, end long"))
    windows = _with_bytes(keyed, text_column, snippets, many, length, windows=True)
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1").select("window")
    counted = windows.join(twice, "window").select("doc", "start", (F.col("start") + length).alias("end"))
    spans = copied.union(arrays).union(counted).groupBy(F.col("doc").alias("_doc")).agg(
        F.collect_list(F.struct("start", "end")).alias("_spans"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop("kept", "removed").schema)
    return keyed.join(spans, "_doc", "left").mapInArrow(
        _cut(text_column, as_text), f"{columns}, kept {'string' if as_text else 'binary'}, removed array<struct<start:bigint,end:bigint>>")
