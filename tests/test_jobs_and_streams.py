"""Writing jobs and streaming upserts: reruns, missing inputs, partial rebuilds, batches and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rigledger.plans import build, outputs
from rigledger.plans.workspace import published
from rigledger.sources.landed import read_all, read_landed
from rigledger.sources.store import Store
from rigledger.streaming import upserts


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_collect_twice_gives_same_tables(spark, sf0001):
    out = tempfile.mkdtemp(prefix="collect-")
    first = dict(outputs.collect_mining_data(spark, sf0001, out).collect())
    second = dict(outputs.collect_mining_data(spark, sf0001, out).collect())
    assert first == second and set(first) == {"price_history", "network_history", "miner_fleet",
                                               "master_facts"}
    assert first["master_facts"] == build.master_facts(read_all(spark, sf0001)).count()


def test_missing_input_is_an_error(spark):
    empty = tempfile.mkdtemp(prefix="landed-")
    with pytest.raises(Exception):
        outputs.collect_mining_data(spark, empty, tempfile.mkdtemp(prefix="out-"))


def test_analysis_run_and_dashboard_model(spark, sf0001):
    out = tempfile.mkdtemp(prefix="analysis-")
    with pytest.raises(Exception):
        outputs.mining_analysis_run(spark, f"{out}/master_facts", out)
    outputs.collect_mining_data(spark, sf0001, out)
    written = dict(outputs.mining_analysis_run(spark, f"{out}/master_facts", out).collect())
    again = dict(outputs.mining_analysis_run(spark, f"{out}/master_facts", out).collect())
    assert written == again and len(written) == 8
    model = dict(outputs.dashboard_model_load(spark, out).collect())
    assert model["MiningData"] == spark.table("MiningData").count()
    assert model["MonthlySummary"] == written["monthly_summary"]
    assert dict(spark.table("MiningData").dtypes)["date"] == "date"
    assert os.path.isdir(f"{out}/reports")


def test_rebuild_replaces_only_selected_fleets(spark, sf0001):
    facts = Store(spark, tempfile.mkdtemp(prefix="facts-"))
    master = build.master_facts(read_all(spark, sf0001))
    fleets = sorted(r.fleet_id for r in master.select("fleet_id").distinct().collect())
    # Seed the stored table with altered rows for every fleet, then rebuild only the first.
    seeded = master.withColumn("gross_profit_usd", F.lit(-1.0))
    facts.replace("master_facts", seeded)
    before = facts.latest().tables["master_facts"]
    picked = spark.createDataFrame([(fleets[0],), (123,)], "fleet_id long")
    got = dict(outputs.rebuild_selected_fleets(spark, sf0001, facts.root, picked).collect())
    assert got[123] == 0 and got[fleets[0]] == master.filter(F.col("fleet_id") == fleets[0]).count()
    stored = facts.read("master_facts", outputs.MASTER_SCHEMA)
    assert rows(stored.filter(F.col("fleet_id") == fleets[0])) == rows(
        master.filter(F.col("fleet_id") == fleets[0]))
    assert rows(stored.filter(F.col("fleet_id") != fleets[0])) == rows(
        seeded.filter(F.col("fleet_id") != fleets[0]))
    after, touched = facts.latest().tables["master_facts"], facts.buckets_of(picked)
    assert {i for i in before if before[i] != after.get(i)} == set(touched) & set(before)  # all other files stay
    outputs.rebuild_selected_fleets(spark, sf0001, facts.root, picked)
    assert rows(facts.read("master_facts", outputs.MASTER_SCHEMA)) == rows(stored)


def test_runs_at_once_both_keep_their_rows(spark):
    table = Store(spark, tempfile.mkdtemp(prefix="store-"), key="k", buckets=4)
    start = spark.createDataFrame([(i, "old") for i in range(20)], "k int, x string")
    table.replace("t", start)
    keys = [start.filter(F.col("k") == i) for i in (3, 4)]
    raced = []

    def changed(i):
        def rows_for(old):
            if i == 0 and not raced:  # another run stores its change while this one computes
                raced.append(1)
                table.change("t", start.schema, keys[1], changed(1))
            return old.withColumn("x", F.when(F.col("k") == 3 + i, "new").otherwise(F.col("x")))
        return rows_for

    table.change("t", start.schema, keys[0], changed(0))
    assert rows(table.read("t", start.schema)) == [(i, "new" if i in (3, 4) else "old") for i in range(20)]
    assert table.latest().number == 3 and not table.commit(table.latest()._replace(number=1), {})
    first, second = (published(spark, "runs_at_once", start.filter(F.col("k") == i)) for i in (1, 2))
    assert rows(first) == [(1, "old")] and rows(second) == [(2, "old")]


def _land_in_parts(spark, src_root, name, parts, folder):
    """Splits a landed table into ``parts`` files in a landing folder, in reverse pull order."""
    df = read_landed(spark, src_root, name)
    key = "miner_key" if name == "miner_reports" else ("page_id" if name == "candle_pages" else "pull_id")
    df = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = f"{folder}/{name}/part{i:02d}"
        df.filter(F.col("_part") == parts - 1 - i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_into(spark, paths, landing, prefix):
    """Puts the parquet files of the given parts into the landing folder, one file per part."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for i, p in enumerate(paths):
        src = jvm.org.apache.hadoop.fs.Path(p)
        fs = src.getFileSystem(conf)
        for st in fs.listStatus(src):
            if st.getPath().getName().endswith(".parquet"):
                fs.rename(st.getPath(), jvm.org.apache.hadoop.fs.Path(f"{landing}/{prefix}{i:02d}.parquet"))


def test_streams_match_batch_over_batches_and_restart(spark, sf0001):
    tmp = tempfile.mkdtemp(prefix="stream-")
    landed = read_all(spark, sf0001)
    names = ["market_pulls", "candle_pages", "network_pulls", "miner_reports"]
    landing = {n: f"{tmp}/landing/{n}" for n in names}
    parts = {n: _land_in_parts(spark, sf0001, n, 3, f"{tmp}/parts") for n in names}
    for n in names:
        os.makedirs(landing[n], exist_ok=True)
        _move_into(spark, parts[n][:2], landing[n], "a")
    ck, st = f"{tmp}/ck", f"{tmp}/store"
    upserts.master_stream_refresh(spark, landing, st, ck, max_files=1)
    # Stop, land the rest, restart on the same checkpoint.
    for n in names:
        _move_into(spark, parts[n][2:], landing[n], "b")
    final = upserts.master_stream_refresh(spark, landing, st, ck, max_files=1)
    assert rows(final) == rows(build.master_facts(landed))

    price = upserts.price_stream_upsert(spark, landing["market_pulls"], landing["candle_pages"],
                                        f"{tmp}/pstore", f"{tmp}/pck", max_files=1)
    assert rows(price) == rows(build.price_history(landed))
    net = upserts.network_stream_upsert(spark, landing["network_pulls"], f"{tmp}/nstore",
                                        f"{tmp}/nck", max_files=1)
    assert rows(net) == rows(build.network_history(landed))
    inv = upserts.inventory_upsert(spark, landing["miner_reports"], f"{tmp}/istore", f"{tmp}/ick",
                                   max_files=2)
    from rigledger.operators.fleet import miner_fleet
    assert rows(inv) == rows(miner_fleet(landed.miner_reports))


def test_stream_stopped_in_a_batch_goes_on(spark, sf0001, monkeypatch):
    """A batch that stops before its version is stored is done again; one that stops right after isn't."""
    tmp = tempfile.mkdtemp(prefix="stopped-")
    paths = _land_in_parts(spark, sf0001, "network_pulls", 3, f"{tmp}/parts")
    os.makedirs(f"{tmp}/landing")
    _move_into(spark, paths, f"{tmp}/landing", "a")
    commit, stops = Store.commit, []

    def stopping(self, base, changes, step=None):
        stops.append(step)
        if len(stops) == 2:
            raise RuntimeError("stopped before the version")
        done = commit(self, base, changes, step)
        if len(stops) == 4:
            raise RuntimeError("stopped after the version")
        return done

    monkeypatch.setattr(Store, "commit", stopping)
    run = lambda: upserts.network_stream_upsert(spark, f"{tmp}/landing", f"{tmp}/store", f"{tmp}/checkpoint", max_files=1)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            run()
    assert rows(run()) == rows(build.network_history(read_all(spark, sf0001)))
    assert stops == ["batch 0", "batch 1", "batch 1", "batch 2"]
