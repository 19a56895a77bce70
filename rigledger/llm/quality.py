"""Heuristic text quality: counts for every document, and a cascade of rejection rules ordered by what they earn."""

from __future__ import annotations

import operator
import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigledger.llm.byte_blocks import SubstringHashes, byte_blocks, mix, word_bounds

SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 2000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Each rule says of a text and its words (one at least) whether to reject it.
RULES: dict[str, Callable[[str, list[str]], bool]] = {
    "symbols": lambda text, words: sum(map(text.count, SYMBOLS)) > 0.3 * len(words),
    "capitals": lambda text, words: sum(map(str.isupper, words)) > 0.5 * len(words),
    "exclamations": lambda text, words: text.count("!") > 0.3 * len(words),
    "stutter": lambda text, words: sum(map(operator.eq, words, words[1:])) > 0.3 * len(words),
    "numbers": lambda text, words: sum(map(str.isdigit, words)) > 0.3 * len(words),
    "word_length": lambda text, words: not 3 <= sum(map(len, words)) / len(words) <= 12,
    "repeated_lines": lambda text, words: 2 * len(set(lines := [x for x in text.split("\n") if x and not x.isspace()])) < len(lines),
}


def _repeated(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal another of their row, and which of those come after it."""
    order = np.lexsort((np.arange(len(row)), hashes, row))
    same = (row[order][1:] == row[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    found, later = np.zeros(len(row), bool), np.zeros(len(row), bool)
    later[order[1:]] = same
    found[order[1:]] = same
    found[order[:-1]] |= same
    return found, later


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The `COUNTS` of each text; null has none of anything."""
    symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    blocks = []
    for _, data, offsets in byte_blocks(texts):
        rows = len(offsets) - 1
        per_row = lambda row, rows=rows: np.bincount(row, minlength=rows)
        start, end, row = word_bounds(data, offsets)
        hashes = SubstringHashes(data)
        totals = np.zeros((2, len(data) + 1), np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=totals[0, 1:])
        np.cumsum(symbol[data], out=totals[1, 1:])
        word = hashes(start, end)
        whole = np.flatnonzero(row[2:] == row[:-2])
        windows = mix(mix(word[whole] * np.uint64(3) + word[whole + 1]) * np.uint64(5) + word[whole + 2])
        whole = whole[_repeated(row[whole], windows)[0]]
        covered = np.zeros(len(word), bool)
        for k in range(3):
            covered[whole + k] = True
        breaks = np.flatnonzero(data == 10)
        begins = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
        begins = begins[begins < len(data)]
        ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, begins)],
                          offsets[np.searchsorted(offsets, begins, "right")] if len(begins) else 0)
        filled = np.searchsorted(start, begins) < np.searchsorted(start, ends)
        begins, ends = begins[filled], ends[filled]
        line_row = np.searchsorted(offsets, begins, "right") - 1
        later = _repeated(line_row, hashes(begins, ends))[1]
        chars = totals[0][end] - totals[0][start]
        blocks.append((per_row(row), np.bincount(row, chars, rows).astype(np.int64), np.diff(totals[1][offsets]),
                       per_row(line_row[later]), per_row(row[covered])))
    return dict(zip(COUNTS, map(np.concatenate, zip(*blocks)) if blocks else [np.zeros(0, np.int64)] * 5))


def measured_order(docs: DataFrame, text_column: str = "text", rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules by rejections per second on a random sample of about `rows` documents, most first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text, words) for text in batch.column(0).to_pylist() if text and (words := text.split())]
            spent, hits = [], []
            for rule in RULES.values():
                began = time.thread_time()
                hits.append(sum(rule(*text) for text in texts))
                spent.append(time.thread_time() - began)
            yield pa.RecordBatch.from_arrays([pa.array(list(RULES)), pa.array(spent), pa.array(hits)], ["rule", "spent", "hits"])

    share = min(1.0, rows / max(1, docs.count()))
    found = (docs.select(text_column).sample(share, seed=7).mapInArrow(run, "rule string, spent double, hits long")
             .groupBy("rule").agg(F.sum("spent").alias("spent"), F.sum("hits").alias("hits")).collect())
    earned = {x.rule: x.hits / max(x.spent, 1e-9) for x in found}
    return sorted(RULES, key=lambda rule: -earned.get(rule, 0))


def assess(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with the `COUNTS`, `base_failed` and `kept`; columns of these names are replaced.

    `base_failed` holds for fewer than 50 words, or if more than half of the words lie in
    three-word windows that recur in the text.  Other documents pass the rules one by one,
    up to the first that rejects them.  The order affects the time taken, never the verdict.
    Null and empty texts fail.  Every row is kept, repeated ones too.
    """
    docs = docs.drop(*COUNTS, "base_failed", "kept")
    rules = [RULES[name] for name in measured_order(docs, text_column)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_column)
            counts = text_counts(texts)
            failed = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
            kept = []
            for text, bad in zip(texts, failed.tolist()):
                words = None if bad else (text := text.as_py()).split()
                kept.append(bool(words) and not any(rule(text, words) for rule in rules))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(counts[x].astype(np.int64)) for x in COUNTS), pa.array(failed), pa.array(kept, pa.bool_())],
                [*batch.schema.names, *COUNTS, "base_failed", "kept"])

    columns = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *(f"{x} long" for x in COUNTS)])
    return docs.mapInArrow(run, f"{columns}, base_failed boolean, kept boolean")
