"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigledger.llm.byte_blocks import byte_blocks
from rigledger.llm.checkpoints import written

CONTEXT = 3
MODEL_GRAMS = 2_000_000


def _grams(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each byte with the `CONTEXT` bytes before it as one number, and the rows' offsets; a text begins after spaces."""
    lead, end = pa.scalar(" " * CONTEXT, pa.large_string()), pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(lead, pc.fill_null(texts.cast(pa.large_string()), ""), end)
    for first, data, offsets in byte_blocks(padded, size):
        grams = np.zeros(len(data), np.uint32)
        for k in range(CONTEXT + 1):
            grams[CONTEXT:] |= data[CONTEXT - k : len(data) - k].astype(np.uint32) << np.uint32(8 * k)
        own = np.ones(len(data), bool)
        own[(offsets[:-1, None] + np.arange(CONTEXT)).ravel()] = False
        yield first, grams[own], offsets - CONTEXT * np.arange(len(offsets))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch.column(1)).to_pylist():
            texts = batch.column(0).filter(pc.equal(batch.column(1), lang))
            for _, grams, _ in _grams(texts, 1 << 23):
                keys, counts = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys.astype(np.int64)), pa.array(counts)],
                                                 ["lang", "gram", "n"])


class ContextTrees:
    """Per language a tree of contexts with frozen counts, and the exact code length of texts under each.

    A byte is coded in the longest context known to the language.  If that context never
    had this byte, an escape is coded and the next shorter one asked; beneath all of them every
    byte is equally likely.  A context's escape counts as often as it had different bytes.

    `counts` are (language, gram, number).  Trees of some contexts only also need `alone`, the same for all bytes without context.
    """

    def __init__(self, counts: list[tuple[str, int, int]], alone: list[tuple[str, int, int]] | None = None):
        self.langs = sorted({x[0] for x in alone or counts})
        place = {x: i for i, x in enumerate(self.langs)}
        columns = lambda rows: [np.array([place[x[0]] for x in rows], np.int64), *(np.array([x[i] for x in rows], np.int64) for i in (1, 2))]
        self.levels: list[tuple[np.ndarray, ...]] = []
        for size in range(1, CONTEXT + 2):  # bytes in context and symbol
            lang, gram, n = columns(alone if alone and size == 1 else counts)
            keys, at = np.unique(gram & ((1 << 8 * size) - 1), return_inverse=True)
            seen = np.zeros((len(keys), len(self.langs)))
            np.add.at(seen, (at, lang), n)
            contexts, of = np.unique(keys >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(self.langs)))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
                bits = np.log2((total + kinds)[of] / seen)
            shorter = self.bits(keys & ((1 << 8 * (size - 1)) - 1), size - 1)
            bits = np.where(seen > 0, bits, escape[of] + shorter)
            self.levels.append((keys.astype(np.uint32), bits, contexts.astype(np.uint32), escape))

    def bits(self, grams: np.ndarray, size: int = CONTEXT + 1) -> np.ndarray:
        """Code length of the last byte of each gram of `size` bytes, by language."""
        if size == 0:
            return np.full((len(grams), len(self.langs)), 8.0)
        keys, bits, contexts, escape = self.levels[size - 1]
        grams = grams.astype(np.uint32)
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        found = bits[at]
        if len(missing := np.flatnonzero(keys[at] != grams)):
            context = grams[missing] >> np.uint32(8)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            escapes = np.where((contexts[at] == context)[:, None], escape[at], 0)
            found[missing] = escapes + self.bits(grams[missing] & np.uint32((1 << 8 * (size - 1)) - 1), size - 1)
        return found


class LanguageModel(NamedTuple):
    """Counts of every gram seen, and ranges of the byte before the last, whose trees fit a task each."""

    counts: DataFrame
    alone: list[tuple[str, int, int]]
    ranges: list[tuple[int, int]]

    def trees(self) -> Iterator[tuple[int, int, ContextTrees]]:
        """The trees of one range after the other.  A gram and all its contexts lie in one range."""
        for low, high in self.ranges:
            rows = self.counts.filter(F.col("before").between(low, high - 1)).select("lang", "gram", "n").toPandas()
            yield low, high, ContextTrees(list(zip(rows["lang"].tolist(), rows["gram"].tolist(), rows["n"].tolist())), self.alone)


def byte_ranges(sizes: dict[int, int], room: int) -> list[tuple[int, int]]:
    """Ranges that cover all 256 bytes, each with at most `room` grams or a single byte."""
    cuts, held = [0], 0
    for byte in range(256):
        size = sizes.get(byte, 0)
        if held and size and held + size > room:
            cuts.append(byte)
            held = 0
        held += size
    return list(zip(cuts, [*cuts[1:], 256]))


def learn(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", room: int = MODEL_GRAMS) -> LanguageModel:
    """A model of every row with text and language.

    Counts cover all rows and are summed before they are shuffled.  No gram is left out: a model of
    more than `room` grams, which bounds what is sent to the tasks, is split by the byte before the last.
    """
    rows = docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna()
    counts = rows.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = written(counts.withColumn("before", F.shiftright("gram", 8) % 256), "grams")
    alone = counts.groupBy("lang", (F.col("gram") % 256).alias("byte")).agg(F.sum("n")).collect()
    sizes = {x["before"]: x["count"] for x in counts.groupBy("before").count().collect()}
    return LanguageModel(counts, [tuple(x) for x in alone], byte_ranges(sizes, room))


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The documents with `lang_pred`, the language of least code length, and `score`, its probability.

    Columns of these names are replaced.  A null text, one without a letter, or a model that
    knows no language give `und` with score 0.  Ties go to the first language by name.
    A model in several ranges takes a pass over the documents for each, which adds the code lengths of the range's bytes.
    """
    docs = docs.drop("lang_pred", "score", "_bits")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    for low, high, trees in model.trees():
        if high < 256:
            docs = written(docs.mapInArrow(_code_lengths(text_column, trees, low, high), f"{columns}, _bits array<double>"), "code-lengths")
    return docs.mapInArrow(_code_lengths(text_column, trees, low, high, choose=True), f"{columns}, lang_pred string, score double")


def _code_lengths(text_column: str, trees: ContextTrees, low: int, high: int, choose: bool = False):
    """Adds each text's code length in every language over the bytes that follow those from `low` to `high`; `choose` ends with the language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, names = batch.column(text_column), [x for x in batch.schema.names if x != "_bits"]
            lengths = np.zeros((len(texts), len(trees.langs)))
            for first, grams, offsets in _grams(texts, 1 << 16) if trees.langs else ():
                before = (grams >> np.uint32(8)) & np.uint32(255)
                own = (before >= low) & (before < high)
                totals = np.zeros((len(grams) + 1, len(trees.langs)))
                totals[1:][own] = trees.bits(grams[own])
                np.cumsum(totals, axis=0, out=totals)
                lengths[first : first + len(offsets) - 1] = np.diff(totals[offsets], axis=0)
            if "_bits" in batch.schema.names and lengths.size:
                lengths += batch.column("_bits").flatten().to_numpy().reshape(lengths.shape)
            kept = [batch.column(x) for x in names]
            if not choose:
                cuts = np.arange(len(texts) + 1, dtype=np.int32) * lengths.shape[1]
                yield pa.RecordBatch.from_arrays([*kept, pa.ListArray.from_arrays(cuts, lengths.ravel())], [*names, "_bits"])
                continue
            langs, scores = ["und"] * len(texts), [0.0] * len(texts)
            if trees.langs and len(texts):
                best, least = lengths.argmin(axis=1), lengths.min(axis=1, keepdims=True)
                chances = 1 / np.exp2(np.maximum(least - lengths, -1000)).sum(axis=1)
                for i, text in enumerate(texts):
                    if any(map(str.isalpha, text.as_py() or "")):
                        langs[i], scores[i] = trees.langs[best[i]], float(chances[i])
            yield pa.RecordBatch.from_arrays([*kept, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], [*names, "lang_pred", "score"])

    return run
