"""Turns a table of documents into packed training batches, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigledger.llm import ngram_join, packing, personal_data, quality, repeats, token_counts
from rigledger.llm.checkpoints import written
from rigledger.llm.key_filter import mark_likely
from rigledger.llm.queries import tokenizer_path


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject, those without text among them.  Repeated rows are judged alike."""
    return quality.assess(docs).filter("kept").select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each class of near copies: that of the least id, or any if none has an id.

    Rows are told apart by a 64-bit hash of id and text, as ids can be missing or repeated.
    Of equal rows one stays; a second one would make the next stage cut the text from both.
    Most rows stay, and only those that may go are moved to be looked up.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    rows = written(keyed.groupBy("_row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "rows")
    classes = ngram_join.ngram_classes(keyed, "_row").select("_row", "class_id").distinct()
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("head")
    heads = written(rows.join(classes, "_row").groupBy("class_id").agg(least).select("head._row"), "class-heads")
    surplus = written(rows.join(heads, "_row", "left_anti").union(rows.filter("copies > 1")).select("_row"), "surplus-rows")
    marked = mark_likely(keyed, surplus, "_row")
    looked_up = marked.filter("likely").join(heads, "_row", "left_semi").dropDuplicates(["_row"])
    return marked.filter("not likely").select(docs.columns).union(looked_up.select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that recur anywhere in the remaining documents; a character that loses a byte goes whole.

    Null text becomes empty.  Of repeated rows nothing but short texts would be left, so the stage before drops them.
    """
    return _with_text(docs, repeats.remove_repeats(docs, as_text=True).withColumn("text", F.col("kept")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by the names of their kinds.  Null text becomes empty; every row stays."""
    return _with_text(docs, personal_data.redact(docs).withColumn("text", F.col("redacted")))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The cleaned documents with their number of tokens and their place in a padded batch, ready for training.

    Null text counts as empty; every row takes a slot, repeated ones too.  Places are found without the texts, which
    then move once.  Rows are told apart by a 64-bit hash of id and text; equal ones share out their places.
    """
    keyed = docs.drop("n_tokens", "bucket", "batch", "slot").withColumn("_doc", F.xxhash64("doc_id", "text"))
    counted = keyed.select("_doc", "doc_id", token_counts.token_count("text", tokenizer_path("piece_bpe_32k.model")).alias("n_tokens"))
    packed = packing.pack(written(counted, "token-counts"), "n_tokens")
    places = packed.groupBy("_doc").agg(F.collect_list(F.struct("n_tokens", "bucket", "batch", "slot")).alias("_places"))
    copy = F.row_number().over(Window.partitionBy("_doc").orderBy("_doc"))
    placed = keyed.withColumn("_copy", copy).join(places, "_doc").withColumn("_place", F.element_at("_places", F.col("_copy")))
    return placed.select(*keyed.drop("_doc").columns, "_place.*")


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of `docs` with the changed text, and its length where they hold one."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


STAGES = [
    ("quality rules", keep_good_text),
    ("near copies", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
