"""The corpus pipeline and its stages over odd rows, with ids that are missing or repeated."""

import re
from collections import Counter

import corpus_pipeline
from rigledger.llm.checkpoints import written
from rigledger.plans.workspace import run_dir
from tests.llm.odd_texts import ODD, prose

SCHEMA = "doc_id long, text string, n_chars long"


def test_one_row_of_each_class_stays(spark):
    a, b, c, d, e = (prose(80, i) for i in range(5))
    rows = [(1, a), (1, a), (2, a + " end"), (3, b), (3, c), (4, c), (5, b), (None, d), (None, e), (None, e), (None, a)]
    docs = spark.createDataFrame([(i, x, len(x)) for i, x in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, a), (3, b), (3, c), (None, d), (None, e)], key=str)
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    assert sorted(r.text for r in cut.collect()) == sorted([a, b, c, d, e])


def test_tasks_hold_one_python_process(spark):
    """No Python step of the passages stage reads straight from another one, which would double a task's processes."""
    docs = spark.createDataFrame([(1, prose(80, 1), 9), (2, prose(80, 2), 9)], SCHEMA)
    plan = corpus_pipeline.cut_repeated_passages(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    nodes = [x.lstrip(" :+-").split(" ")[0] for x in plan.splitlines()]
    steps = [x for x in nodes if x not in ("Project", "Filter")]
    assert "MapInArrow" in steps
    assert not [x for x in zip(steps, steps[1:]) if set(x) <= {"MapInArrow", "ArrowEvalPython"}]


def test_passages_stage_moves_texts_once(spark):
    """Where tables are too large to broadcast, finding the passages and cutting them share one shuffle of the texts."""
    shared = " ".join(f"Shared{i}" for i in range(60))
    rows = [(1, f"{prose(80, 1)} {shared}", 9), (2, f"{shared} {prose(80, 2)}", 9), (3, prose(80, 3), 9)]
    docs = written(spark.createDataFrame(rows, SCHEMA), "passages-input")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
        assert not any("Shared30" in x.text for x in cut.collect())
        plan = cut._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sum("*(" in x and "xxhash64(doc_id" in x for x in plan) == 1


def test_packing_stores_no_texts(spark, monkeypatch):
    """Only lengths are stored on the way; repeated rows and rows without id or text still get places of their own."""
    stored = []
    monkeypatch.setattr(corpus_pipeline, "written", lambda rows, name: stored.append(rows.columns) or written(rows, name))
    rows = [(1, "One text.", 9), (1, "One text.", 9), (1, "Another, longer text.", 21), (None, None, None), (None, None, None), (2, "", 0)]
    packed = corpus_pipeline.pack_batches(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert packed.columns == ["doc_id", "text", "n_chars", "n_tokens", "bucket", "batch", "slot"]
    found = packed.collect()
    assert Counter((x.doc_id, x.text, x.n_chars) for x in found) == Counter(rows)
    assert len({(x.batch, x.slot) for x in found}) == len(rows) and all((x.n_tokens > 0) == bool(x.text) for x in found)
    assert stored and not any("text" in x for x in stored)


def test_all_stages_end_with_clean_text(spark):
    """Junk, copies, shared passages and made-up personal data go; the rest is packed whole, with or without a column of lengths."""
    shared = " ".join(f"Shared{i}" for i in range(60))
    clean = [" ".join(f"{prose(9, i + 11 * k).capitalize()}." for k in range(12)) for i in range(6)]
    texts = [*clean, clean[0], clean[1] + " End.", f"{clean[2][::-1]} {shared}", f"{shared} {clean[3][::-1]}", clean[4].replace("Old", "a.b@example.org"), *ODD]
    rows = [(i, x, "en", "src", None if x is None else len(x)) for i, x in enumerate(texts)] + [(None, clean[5] + " Without an id, but not without text.", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.drop("n_chars")):
        folder = run_dir(spark, "pipeline-input")
        table.write.parquet(f"{folder}/documents.parquet")
        packed = corpus_pipeline.run(spark, folder)
        assert packed.columns == [*table.columns, "n_tokens", "bucket", "batch", "slot"]
        rows = packed.collect()
        texts = [x.text for x in rows]
        assert sum(x.startswith(clean[0][:200]) for x in texts) == 1 and not any("Shared30 Shared31" in x or "@" in x for x in texts)
        assert all(x.n_tokens <= x.bucket for x in rows) and max(Counter((x.batch, x.slot) for x in rows).values()) == 1
        assert all(x.n_tokens >= len(re.findall(r"\S+", x.text)) for x in rows)
