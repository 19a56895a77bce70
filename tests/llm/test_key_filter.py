"""The bitmap that spares a join the rows without a match."""

from pyspark.sql import functions as F

from rigledger.llm.key_filter import mark_likely


def test_every_key_is_likely_and_few_others(spark):
    rows = spark.range(50_000).union(spark.createDataFrame([(None,)], "id long"))
    marked = mark_likely(rows, rows.filter("id % 10 = 3"), "id")
    assert marked.columns == ["id", "likely"] and marked.count() == 50_001
    found = {x.key: x.n for x in marked.filter("likely").groupBy(F.expr("coalesce(id % 10 = 3, false)").alias("key")).agg(F.count("*").alias("n")).collect()}
    assert found[True] == 5_000 and found[False] < 4_500
    assert mark_likely(rows, rows.limit(0), "id").filter("likely").count() == 0
