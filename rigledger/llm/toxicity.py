"""Toxicity of texts and of their sentences, learned from labels of whole documents only."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigledger.llm.byte_blocks import SubstringHashes, byte_blocks, word_bounds

WEIGHTS = 1 << 18
STEMS = (4, 5, 6)  # bytes at the start of a word that may stand for all its forms
SAMPLE_ROWS = 8_000
SAMPLE_CHARS = 20_000
LEAST_TEXTS = 8
SIGNIFICANCE = 5.0
STEPS = 200
_WORDS = np.array([x if x > 127 else ord(chr(x).lower()) if chr(x).isalnum() or x == 39 else 32 for x in range(256)], np.uint8)
_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


def sentence_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of rows: the first row, the sentences' rows, starts and ends in bytes, and sentence and weight index of each sign.

    A word's signs are the word itself and its longer stems.  A sentence ends after `.`, `!`, `?` or a line
    break.  A row without words gets one empty sentence.
    """
    for first, data, offsets in byte_blocks(texts):
        lowered = _WORDS[data]
        start, end, row = word_bounds(lowered, offsets)
        hashes = SubstringHashes(lowered)
        signs = np.full((len(start), 1 + len(STEMS)), WEIGHTS, np.int32)  # the last weight is always 0
        signs[:, 0] = hashes(start, end) % np.uint64(WEIGHTS)
        for i, size in enumerate(STEMS, 1):
            long = np.flatnonzero(end - start > size)
            signs[long, i] = (hashes(start[long], start[long] + size) + np.uint64(i)) % np.uint64(WEIGHTS)
        after = np.flatnonzero(_ENDS[data]) + 1
        edge = np.searchsorted(after, start, "right")
        new = np.ones(len(start), bool)
        new[1:] = (edge[1:] != edge[:-1]) | (row[1:] != row[:-1])
        of, begins = np.cumsum(new) - 1, np.flatnonzero(new)
        rows = row[begins]
        limit = np.append(after, len(data))[edge[begins]]
        starts, ends = start[begins] - offsets[rows], np.minimum(limit, offsets[rows + 1]) - offsets[rows]
        empty = np.flatnonzero(np.bincount(rows, minlength=len(offsets) - 1) == 0)
        place = np.arange(len(rows)) + np.searchsorted(empty, rows)
        n = len(rows) + len(empty)
        every = np.zeros((3, n), np.int64)
        every[:, place] = rows, starts, ends
        every[0, np.setdiff1d(np.arange(n), place)] = empty
        yield first, *every, np.repeat(place[of] if len(of) else of, signs.shape[1]), signs.ravel()


class SentenceModel:
    """A weight for each hashed word.  A sentence's words add up to its odds of being toxic; one toxic sentence makes a toxic text.

    The chance that a text is toxic is that not all its sentences are clean (noisy-or), so labels of
    texts are enough to learn which words make a sentence toxic.
    """

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def odds(self, n: int, of: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Log-odds of `n` sentences."""
        return self.bias + np.bincount(of, self.weights[word], n)


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0) + np.log1p(np.exp(-np.abs(x)))


def fit(blocks: list[tuple[np.ndarray, ...]], labels: np.ndarray, steps: int = STEPS) -> SentenceModel:
    """Weights of greatest likelihood, by Adam steps over all labelled texts.

    `blocks` holds for each text the sentences and weight indexes of its signs.  Only signs that are in at least
    `LEAST_TEXTS` texts count, and whose share among toxic texts is off by `SIGNIFICANCE` standard
    errors; rare words would only be learned by heart.  Each label weighs as much in total.
    """
    sizes = np.array([int(of[-1]) + 1 if len(of) else 1 for of, _ in blocks])
    distinct, toxic = [np.unique(x) for _, x in blocks], labels.astype(bool)
    texts, bad = (np.bincount(np.concatenate([x for x, y in zip(distinct, toxic) if y or every]), minlength=WEIGHTS + 1) for every in (True, False))
    share = texts / len(labels)
    error = np.sqrt(share * (1 - share) * (1 / toxic.sum() + 1 / (~toxic).sum())) + 1e-9
    apart = np.abs(bad / toxic.sum() - (texts - bad) / (~toxic).sum()) / error
    used = np.setdiff1d(np.flatnonzero((texts >= LEAST_TEXTS) & (apart >= SIGNIFICANCE)), [WEIGHTS])
    place = np.full(WEIGHTS + 1, -1, np.int32)
    place[used] = np.arange(len(used))
    known = [(of + begin)[place[word] >= 0] for (of, word), begin in zip(blocks, np.cumsum(sizes, dtype=np.int32) - sizes.astype(np.int32))]
    of, word = np.concatenate(known), np.concatenate([place[x][place[x] >= 0] for _, x in blocks])
    text = np.repeat(np.arange(len(labels)), sizes)
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    values, pace, spread = (np.zeros(len(used) + 1) for _ in range(3))
    values[-1] = -4.0
    for step in range(1, steps + 1):
        odds = values[-1] + np.bincount(of, values[word], len(text))
        clean = np.maximum(np.bincount(text, _softplus(odds), len(labels)), 1e-9)  # minus the log chance that all are clean
        per_text = np.where(toxic, -1 / np.expm1(np.minimum(clean, 500)), 1.0) * share
        slope = per_text[text] / (1 + np.exp(-np.clip(odds, -500, 500)))
        slopes = np.append(np.bincount(word, slope[of], len(used)), slope.sum())
        pace, spread = 0.9 * pace + 0.1 * slopes, 0.999 * spread + 0.001 * slopes**2
        values -= 0.1 * (pace / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-6)
    weights = np.zeros(WEIGHTS + 1)
    weights[used] = values[:-1]
    return SentenceModel(weights, float(values[-1]))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, rows, _, _, of, word in sentence_words(batch.column(0)):
            n = int(rows.max()) + 1
            row = rows[of] if len(of) else np.zeros(0, np.int64)
            cuts = np.searchsorted(row, np.arange(n + 1)).astype(np.int32)
            begin = np.append(of, 0)[np.minimum(cuts[:-1], max(len(of) - 1, 0))]
            inner = (of - begin[row]).astype(np.int32) if len(of) else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(cuts, inner), pa.ListArray.from_arrays(cuts, word),
                                              batch.column(1).slice(first, n)], ["of", "word", "toxic"])


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
          rows: int = SAMPLE_ROWS) -> SentenceModel:
    """A model fitted to the texts of a random sample of about `rows` labels.

    The sample, small whatever the tables' sizes, goes to the documents, so no text is shuffled.  Texts over `SAMPLE_CHARS`
    characters and rows without text or label teach nothing.  Without both labels the model gives every text the same low score.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).dropna()
    chosen = known.sample(min(1.0, rows / max(1, known.count())), seed=11)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter(F.char_length("text") <= SAMPLE_CHARS)
    sample = texts.join(F.broadcast(chosen), "id").select("text", "toxic").mapInArrow(_features, "of array<int>, word array<int>, toxic int").toArrow()
    labels = sample["toxic"].to_numpy()
    if len(np.unique(labels)) < 2:
        return SentenceModel(np.zeros(WEIGHTS + 1), -4.0)
    columns = (sample[x].combine_chunks() for x in ("of", "word"))
    blocks = [(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(*columns)]
    return fit(blocks, labels)


def score(docs: DataFrame, model: SentenceModel, text_column: str = "text") -> DataFrame:
    """The documents with `score` (the chance that the text is toxic) and `offending`, its sentences more likely toxic than not.

    `offending` lists (start, end, score) by start; positions count UTF-8 bytes, ends exclusive.
    Columns of these names are replaced.  Whole texts are scored, whatever their length.  Null counts
    as empty, and an empty text has the score of a sentence without words.  Every row is kept.
    """
    docs = docs.drop("score", "offending")
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)  # of fixed size
    bias = model.bias
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frozen = SentenceModel(weights.value, bias)
        for batch in batches:
            scores, offending = [], []
            for _, rows, start, end, of, word in sentence_words(batch.column(text_column)):
                odds = frozen.odds(len(rows), of, word)
                n = int(rows.max()) + 1
                scores.append(-np.expm1(-np.bincount(rows, _softplus(odds), n)))
                bad = np.flatnonzero(odds > 0)
                spans = pa.StructArray.from_arrays([pa.array(start[bad]), pa.array(end[bad]), pa.array(1 / (1 + np.exp(-odds[bad])))], fields=list(span))
                offending.append(pa.ListArray.from_arrays(np.searchsorted(rows[bad], np.arange(n + 1)).astype(np.int32), spans))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64()),
                 pa.concat_arrays(offending) if offending else pa.array([], pa.list_(span))], [*batch.schema.names, "score", "offending"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{columns}, score double, offending array<struct<start:bigint,end:bigint,score:double>>")
