"""Document fingerprints from spot signatures: chains of content words that follow common words.

Where common words are rare, as in tables or other languages, further chains start at words chosen by hash.
"""

from __future__ import annotations

import base64
import math
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigledger.llm.checkpoints import written

#: Function words of English, German, French and Spanish; they start signatures and never belong to them.
ANCHORS = frozenset("""
    a an and are as at be but by for from had has have he her his in is it of on or said she that the they this to was were which with
    auf das dem den der des die ein eine er es ich im ist mit nicht sich sie und von war wie wird zu
    au aux avec ce dans de du elle en est et il la le les mais ne pas pour qu que qui se sont sur un une
    al como con del el ella era los las lo más no para pero por su sus una y
""".split())
CHAIN = 2
STRETCH = 4  # words between chains up to which they form a single chain
_MARKS = frozenset(x for x in map(chr, range(0x300, 0x1F000)) if unicodedata.category(x)[0] == "M")
_WORD = re.compile(r"[^\W_]+")
_MARKED_WORD = re.compile(rf"[^\W_]+(?:[{''.join(sorted(_MARKS))}]+[^\W_]*)*")  # slower, for texts with combining marks


def _pieces(words: list[str]) -> Iterator[str]:
    """The words in chains that each start where a word's hash is less than those of its neighbours."""
    if len(words) <= STRETCH:
        yield " ".join(words)
        return
    hashes, begin = [zlib.crc32(x.encode()) for x in words], 0
    for i in range(1, len(words) - 1):
        if hashes[i - 1] > hashes[i] <= hashes[i + 1]:
            yield " ".join(words[begin:i])
            begin = i
    yield " ".join(words[begin:])


def signatures(text: str) -> np.ndarray:
    """Sorted distinct hashes of chains that together hold every word.

    A chain is an anchor with the `CHAIN` content words after it; the start of a text is
    an anchor too, and chains at the end may be shorter.  Content words that no such chain
    reaches form chains of their own, cut at words chosen by hash, so that an edit
    changes only the chains around it.  A text without a content word gives one signature,
    of itself, and an empty one gives none.
    """
    content, spots = [], [("", 0)]
    lowered = text.lower()
    for word in (_WORD if _MARKS.isdisjoint(lowered) else _MARKED_WORD).findall(lowered):
        if word in ANCHORS:
            spots.append((word, len(content)))
        else:
            content.append(word)
    if content:
        chains = {" ".join((anchor, *content[i : i + CHAIN])) for anchor, i in spots}
        ends = [i for _, i in spots[1:]] + [len(content)]
        for (_, i), end in zip(spots, ends):
            if i + CHAIN < end:
                chains.update(_pieces(content[i + CHAIN : end]))
    else:
        chains = {text} if text else set()
    return np.unique(np.fromiter((zlib.crc32(x.encode()) for x in chains), np.uint32, len(chains)))


def pruned_jaccard(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """The share of common signatures, or 0 once the sets' sizes rule out `at_least`.  Two empty sets are alike."""
    small, large = sorted((len(a), len(b)))
    if small == large == 0:
        return 1.0
    if small < at_least * large:
        return 0.0
    both = small + large - len(np.union1d(a, b))
    return both / (small + large - both)


def fingerprint(text: Column | str) -> Column:
    """The signatures of a text as a string; equal texts have equal fingerprints, null counts as empty."""

    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([base64.b64encode(signatures(x or "").tobytes()).decode() for x in texts.to_pylist()], pa.string())

    return run(text)


def likeness(left: Column | str, right: Column | str, at_least: float = 0.0) -> Column:
    """The pruned Jaccard similarity of two fingerprints."""

    @F.arrow_udf("double")
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        sets = ([np.frombuffer(base64.b64decode(x or ""), np.uint32) for x in side.to_pylist()] for side in (left, right))
        return pa.array([pruned_jaccard(a, b, at_least) for a, b in zip(*sets)], pa.float64())

    return run(left, right)


def _signature_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [signatures(x.as_py() or "") for x in batch.column(1)]
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        values = pa.array(np.concatenate(sets).astype(np.int64) if sets else [], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, values)], ["id", "set"])


def alike_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", at_least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Documents with alike fingerprints: all documents with the `representative` of their fingerprint, and the alike pairs of representatives.

    The first table has a row per document: id and `representative`, the least id with the same signatures.  The second holds
    (a, b, likeness) for every two representatives whose likeness is `at_least` so, a having no more signatures than b.

    Sets are partitioned by length, so that alike ones lie in the same or in neighbouring partitions.  Within
    them, two sets meet only through one of their rarest signatures: as many as a set can't all miss in an alike one.  Common signatures,
    however many documents have them, thus bring nobody together.  The sets that meet are compared with pruning by size.

    Ids are whole numbers; rows without one are left out.  Null and empty texts have no signatures and are alike to each other only.
    Repeated rows are copies.  Other columns are ignored.  Empty tables give no rows.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).dropna(subset=["id"])
    found = written(rows.mapInArrow(_signature_sets, "id long, set array<long>").withColumn("key", F.xxhash64("set")), "signature-sets")
    heads = found.groupBy("key").agg(F.min("id").alias("representative"))
    members = written(found.select("id", "key").join(heads, "key").select(F.col("id").alias(id_column), "representative"), "members")
    sets = written(found.join(heads, (found["key"] == heads["key"]) & (found["id"] == heads["representative"])).select("id", "set")
                   .filter(F.size("set") > 0).dropDuplicates(["id"]), "distinct-sets")

    size, each = F.size("set"), sets.select("id", F.explode("set").alias("signature"))
    counts = each.groupBy("signature").agg(F.count("*").alias("n"))
    rarest = each.join(counts, "signature").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "signature"))).alias("set"))
    needed = size - F.ceil(size * at_least - 1e-9).cast("int") + 1
    part = F.floor(F.log(size.cast("double")) / -math.log(at_least * (1 - 1e-9)) if at_least < 1 else size)
    probes = written(rarest.select("id", size.alias("size"), part.alias("part"), F.explode(F.slice("set", F.lit(1), needed)).alias("x"))
                     .select("id", "size", "part", "x.signature"), "probes")
    small = probes.select(F.col("id").alias("a"), F.col("size").alias("size_a"), "signature", F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    large = probes.select(F.col("id").alias("b"), F.col("size").alias("size_b"), "signature", "part")
    in_order = (F.struct("size_a", "a") < F.struct("size_b", "b")) & (F.col("size_a") >= F.col("size_b") * at_least * (1 - 1e-9))
    pairs = small.join(large, ["signature", "part"]).filter(in_order).select("a", "b").distinct()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = pa.array([pruned_jaccard(x.values.to_numpy(), y.values.to_numpy(), at_least)
                               for x, y in zip(batch.column("left"), batch.column("right"))], pa.float64())
            yield batch.select(["a", "b"]).append_column("likeness", shares)

    alike = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b").mapInArrow(compared, "a long, b long, likeness double")
    return members, alike.filter(F.col("likeness") >= at_least)
