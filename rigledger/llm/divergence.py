"""How far the sources of a language differ in their words, for an audit of where a corpus comes from."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigledger.llm.checkpoints import written

LEAST_DOCUMENTS = 30
TERM_RANKS = 50
SMOOTHING = 5
SCALE = 1_000_000_000
HELD_TERMS = 1 << 20
BUCKET_COUNTS = 1 << 18
MATRIX_CELLS = 1 << 21

# Letters become lower case, bytes beyond ASCII stay, and everything else becomes a blank.
_TABLE = bytes(x if x > 127 else ord(chr(x).lower()) if chr(x).isalpha() else 32 for x in range(256))


def term_counts(text: str) -> Counter[bytes]:
    """How often each term occurs in a text: runs of ASCII letters and of characters beyond ASCII."""
    return Counter(text.encode().translate(_TABLE).split(b" ")) if text else Counter()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term; the empty term stands for the documents themselves."""
    groups: dict[tuple[str, str], int] = {}
    of, terms, counts = [], [], []

    def summed() -> Iterator[pa.RecordBatch]:
        rows = pa.table({"of": pa.array(np.repeat([x for x, _ in of], [n for _, n in of]), pa.int32()), "term": pa.array(terms, pa.binary()),
                         "n": pa.array(counts, pa.int64())}).group_by(["of", "term"]).aggregate([("n", "sum"), ("n", "count")])
        langs, sources = (pa.array([x[i] for x in groups], pa.string()) for i in (0, 1))
        of_row = rows["of"].combine_chunks()
        yield from pa.table([langs.take(of_row), sources.take(of_row), rows["term"].cast(pa.string()), rows["n_sum"], rows["n_count"]],
                            ["lang", "source", "term", "n", "docs"]).to_batches(1 << 16)

    for batch in batches:
        for text, lang, source in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            found = term_counts(text.as_py())
            found[b""] = 0
            of.append((groups.setdefault((lang, source), len(groups)), len(found)))
            terms.extend(found)
            counts.extend(found.values())
            if len(terms) >= HELD_TERMS:
                yield from summed()
                of, terms, counts = [], [], []
    if terms:
        yield from summed()


def _share(n: Column, total: Column, kept: Column) -> Column:
    """The smoothed share of a term in parts of `SCALE`, rounded down, plus 1; exact at any size."""
    wide = lambda x, digits: x.cast(f"decimal({digits},0)")
    part = F.call_function("div", wide(n + SMOOTHING, 28) * F.lit(SCALE).cast("decimal(10,0)"), wide(total + kept * SMOOTHING, 28))
    return part.cast("long") + 1


def _distances(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences between each two sources over one bucket of a language's terms.

    A source without a term has its smallest share.  Terms are taken in blocks of dense rows.
    """
    if not sources.num_rows:
        return pa.table({"lang": pa.array([], pa.string()), "a": pa.array([], pa.string()), "b": pa.array([], pa.string()), "value": pa.array([], pa.int64())})
    names, least = sources["source"].combine_chunks(), sources["least"].to_numpy()
    n = len(names)
    total = np.zeros((n, n), np.int64)
    if terms.num_rows:
        row = terms["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        column = pa.compute.index_in(terms["source"].combine_chunks(), names).to_numpy()
        order = np.argsort(row, kind="stable")
        row, column, share = row[order], column[order], terms["share"].to_numpy()[order]
        step = max(1, MATRIX_CELLS // n)
        for low in range(0, int(row[-1]) + 1, step):
            i, j = np.searchsorted(row, [low, low + step])
            shares = np.tile(least, (int(row[j - 1]) + 1 - low, 1))
            shares[row[i:j] - low, column[i:j]] = share[i:j]
            for a in range(n - 1):
                total[a, a + 1 :] += np.abs(shares[:, a + 1 :] - shares[:, a : a + 1]).sum(axis=0)
    a, b = np.triu_indices(n, 1)
    lang = pa.array([sources["lang"][0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "value": total[a, b]})


def source_divergence(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                      least_documents: int = LEAST_DOCUMENTS, term_ranks: int = TERM_RANKS) -> DataFrame:
    """Per language and source, its distance to every other source and the terms that it overuses most.

    Columns: lang, source, part, item, value, rank.  A language keeps the terms found in at
    least `least_documents` of its documents.  Each source, and the language as a whole, gives every
    kept term a smoothed share in parts of 10**9.  Part `pair` has a row for each other source of
    the language: the difference of the two shares, summed over all kept terms.  Part `term` has up to `term_ranks`
    terms that the source uses more than its language does, by that difference.  Ranks start at 1; ties go by name.

    Null texts, languages and sources count as empty strings; repeated rows count each time.  Groups
    without any term still get their pairs.  Other columns are ignored.  An empty table gives no rows.

    Counts are summed per task before they are shuffled.  The terms of a language are dealt into buckets of
    about `BUCKET_COUNTS` counts, each compared in a task of its own beside a list of the language's sources.
    """
    texts = docs.select(*(F.coalesce(F.col(x), F.lit("")).alias(y) for x, y in (
        (text_column, "text"), (lang_column, "lang"), (source_column, "source"))))
    counts = written(texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    words = counts.filter("term <> ''")
    kept = written(words.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.count("*").alias("sources"))
                   .filter(F.col("docs") >= least_documents).drop("docs"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"),
                                     F.ceil(F.sum("sources") / BUCKET_COUNTS).alias("buckets"))
    used = written(words.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "used-terms")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    none = F.lit(0).cast("long")
    groups = (counts.filter("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .select("lang", "source", F.coalesce("total", none).alias("total"), F.coalesce("kept", none).alias("kept"),
                      F.coalesce("lang_total", none).alias("lang_total"), F.coalesce("buckets", none + 1).alias("buckets")))
    groups = written(groups, "sources")
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "buckets", _share(F.col("n"), F.col("total"), F.col("kept")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("kept")).alias("lang_share"))

    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    overused = (shares.filter("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                           (F.col("share") - F.col("lang_share")).alias("value"))
                .withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= term_ranks))

    dealt = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), "buckets").alias("bucket"))
    least = F.when(F.col("kept") > 0, _share(none, F.col("total"), F.col("kept"))).otherwise(none)
    lists = groups.select("lang", "source", least.alias("least"), F.explode(F.sequence(none, F.col("buckets") - 1)).alias("bucket"))
    apart = dealt.groupBy("lang", "bucket").cogroup(lists.groupBy("lang", "bucket")).applyInArrow(
        _distances, "lang string, a string, b string, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    pairs = apart.select("lang", F.explode(both).alias("x"), "value").select("lang", "x.source", F.lit("pair").alias("part"), "x.item", "value")
    return pairs.withColumn("rank", F.row_number().over(ranks)).unionByName(overused)
