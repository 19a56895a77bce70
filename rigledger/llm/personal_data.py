"""Finds and redacts personal data: exact formats, and further spans that boosted trees select."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigledger.llm.checkpoints import written

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98
LEAST_CASES = 30
#: Each value of a feature can be a split.  Up to the square of this number of looks, Spark places the splits without a sample.
SPLIT_VALUES = 1024
Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: What may be personal data, broadly; a text may match several of them at one place.
_GENERATORS = (
    ("email", re.compile(r"(?<![^\s@])[^\s@]++@[^\s@]++")),
    ("email", re.compile(r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w.-]++", re.I)),
    ("ip", re.compile(r"(?<![0-9])[0-9]{1,3}(?:[.:-][0-9]{1,3}){3}(?![0-9])")),
    ("card", re.compile(r"(?<![0-9])[0-9](?:[ .-]?[0-9]){11,18}(?![0-9])")),
    ("phone", re.compile(r"(?<![0-9])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}(?![0-9])")),
)
_CUE = re.compile(r"phone|tel|call|fax|mail|card|visa|address|host|contact", re.I)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def exact_spans(text: str) -> list[Span]:
    """Spans of well-formed addresses and numbers, by start: leftmost matches that don't overlap within a kind."""
    spans, free = [], 0
    for match in _DOMAIN.finditer(text):
        start = free + len(text[free : match.start()].rstrip(_LOCAL))
        if start < match.start():
            spans.append(("email", start, free := match.end()))
        else:
            free = max(free, match.start() + 1)
    for match in _IP.finditer(text):
        if all(len(x := part.lstrip("0")) < 4 and int(x or 0) < 256 for part in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            spans.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            spans.append(("phone", *match.span()))
    return sorted(spans, key=_place)


def _place(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def candidates(text: str) -> list[Span]:
    """Overlapping spans that may be personal data."""
    return [(kind, *match.span()) for kind, pattern in _GENERATORS for match in pattern.finditer(text)]


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate.

    What the exact formats test themselves (a leading plus, the check digit) is left out,
    so that the trees learn from everything else what such data look like.
    """
    kind, start, end = span
    found, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 1]
    groups = re.findall("[0-9]+", found)
    return [*(float(kind == x) for x in KINDS), end - start, sum(map(len, groups)), len(groups), max(map(len, groups), default=0),
            len(groups[-1]) if groups else 0, sum(map(str.isalpha, found)), found.count("."), found.count("-"), found.count("("),
            found.count(" "), float(not before or before[-1].isspace()), float(not after or not after.isalnum()),
            float(bool(_CUE.search(before))), sum(map(str.isdigit, before))]


class BoostedTrees:
    """A trained ensemble as nested tuples, small enough to go with each task, with a threshold for each kind."""

    def __init__(self, model):
        self.trees = [self._node(tree._call_java("rootNode")) for tree in model.trees]
        self.weights = model.treeWeights
        self.thresholds: dict[str, float] = {}

    def _node(self, node) -> tuple | float:
        if node.getClass().getSimpleName() == "LeafNode":
            return node.prediction()
        split = node.split()
        return split.featureIndex(), split.threshold(), self._node(node.leftChild()), self._node(node.rightChild())

    def score(self, values: list[float]) -> float:
        total = 0.0
        for weight, node in zip(self.weights, self.trees):
            while isinstance(node, tuple):
                node = node[2] if values[node[0]] <= node[1] else node[3]
            total += weight * node
        return total

    def calibrate(self, looks: DataFrame, number: str) -> None:
        """Per kind, the least score from which on at least `PRECISION` of the candidates that `number` counts are right, if any."""

        @F.arrow_udf("double")
        def score(values: pa.Array) -> pa.Array:
            return pa.array([self.score(x) for x in values.to_pylist()], pa.float64())

        kind = F.array_position(F.slice("values", 1, len(KINDS)), F.lit(1.0))
        scored = (looks.filter(F.col(number) > 0).groupBy(kind.alias("kind"), score("values").alias("score"))
                  .agg(F.sum(number).alias("n"), F.sum(F.col(number) * F.col("label")).alias("right")))
        best = Window.partitionBy("kind").orderBy(F.desc("score"))
        good = (scored.select("kind", "score", F.sum("n").over(best).alias("n"), F.sum("right").over(best).alias("right"))
                .filter((F.col("n") >= LEAST_CASES) & (F.col("right") >= PRECISION * F.col("n"))))
        self.thresholds = {KINDS[x.kind - 1]: x.least for x in good.groupBy("kind").agg(F.min("score").alias("least")).collect()}

    def select(self, text: str, exact: list[Span]) -> list[Span]:
        """Candidates over their threshold that touch no exact span, the best of those that overlap."""
        chosen: list[Span] = []
        scored = ((self.score(features(text, x)), x) for x in candidates(text) if x[0] in self.thresholds and not _touches(x, exact))
        for score, span in sorted(scored, key=lambda x: (-x[0], _place(x[1]), x[1][2])):
            if score >= self.thresholds[span[0]] and not _touches(span, chosen):
                chosen.append(span)
        return chosen


def _touches(span: Span, others: list[Span]) -> bool:
    return any(span[1] < end and start < span[2] for _, start, end in others)


def _side(text_column: str) -> Column:
    """The half of the texts, 0 or 1, to which a text and its copies belong."""
    return F.pmod(F.xxhash64(text_column), F.lit(2)).cast("int")


def candidate_looks(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """How many candidates of all documents share their `features` (`values`) and `label`, in each half of the texts (`n0`, `n1`).

    The label is 1 if an exact span of the candidate's kind touches it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            looks: Counter = Counter()
            for text, side in zip(*(x.to_pylist() for x in batch.columns)):
                spans = candidates(text or "")
                exact = exact_spans(text) if spans else []
                for span in spans:
                    label = float(_touches(span, [x for x in exact if x[0] == span[0]]))
                    looks[label, side, tuple(map(float, features(text, span)))] += 1
            labels, sides, values = zip(*looks) if looks else ((), (), ())
            counts = [pa.array([n * (side == x) for side, n in zip(sides, looks.values())], pa.int64()) for x in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.float64()), pa.array(values, pa.list_(pa.float64())), *counts],
                                             ["label", "values", "n0", "n1"])

    found = docs.select(text_column, _side(text_column)).mapInArrow(run, "label double, values array<double>, n0 long, n1 long")
    return found.groupBy("label", "values").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def train(docs: DataFrame, text_column: str = "text") -> list[BoostedTrees | None]:
    """The trees that judge each half of the texts; None where there are too few candidates.

    They are fitted to all candidates of the other half, so that no text is judged by what was learned
    from itself, and take their thresholds from all of their own half.
    """
    looks = written(candidate_looks(docs, text_column), "candidate-looks")
    judges: list[BoostedTrees | None] = []
    for own, other in (("n0", "n1"), ("n1", "n0")):
        fitted = looks.filter(F.col(other) > 0).select("label", other, array_to_vector("values").alias("features"))
        found = fitted.agg(F.count_distinct("label").alias("labels"), F.sum(other).alias("n")).first()
        trees = None
        if found.labels == 2 and found.n >= 2 * LEAST_CASES:
            trees = BoostedTrees(GBTClassifier(maxIter=12, maxDepth=3, maxBins=SPLIT_VALUES, seed=7, weightCol=other).fit(fitted))
            trees.calibrate(looks, own)
        judges.append(trees)
    return judges


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with `exact` and `spans`, arrays of (kind, start, end) by start, and `redacted`, the text without them.

    Positions count code points, ends exclusive.  `spans` has all exact ones and those that the trees
    add.  Overlapping spans are replaced together by the kind of the first, as in `[PHONE]`.
    Columns of these names are replaced.  Null counts as empty.  Every row is kept.
    """
    docs = docs.drop("exact", "spans", "redacted")
    judges = train(docs, text_column)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, every, clean = [], [], []
            for text, side in zip(batch.column(text_column), batch.column("_side").to_pylist()):
                text, trees = text.as_py() or "", judges[side]
                exact = exact_spans(text)
                spans = sorted(exact + trees.select(text, exact), key=_place) if trees else exact
                parts, at = [], 0
                for name, start, end in spans:
                    if start >= at:
                        parts += text[at:start], f"[{name.upper()}]"
                    at = max(at, end)
                found.append([dict(zip(("kind", "start", "end"), x)) for x in exact])
                every.append([dict(zip(("kind", "start", "end"), x)) for x in spans])
                clean.append("".join((*parts, text[at:])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind), pa.array(every, kind), pa.array(clean, pa.string())],
                                             [*batch.schema.names[:-1], "exact", "spans", "redacted"])

    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.withColumn("_side", _side(text_column)).mapInArrow(run, f"{columns}, exact {spans}, spans {spans}, redacted string")
