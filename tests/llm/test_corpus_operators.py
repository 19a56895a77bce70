"""Operators that compare documents, against brute force over small rows."""

import gzip
import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from rigledger.llm import ngram_join, packing, repeats, warc
from rigledger.plans.workspace import run_dir
from tests.llm.odd_texts import ODD, prose, table


def kept_bytes(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append(np.frombuffer(t, np.uint8)[~gone].tobytes())
    return out


@pytest.mark.parametrize("group", [4096, 2])
def test_repeats_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP_SNIPPETS", group)
    shared = prose(60, 5)
    texts = [x and x[:3000] for x in ODD] + [prose(40, i) + shared[i : 300 + 9 * i] + prose(30, i + 50) for i in range(12)]
    rows = {r.doc_id: r for r in repeats.remove_repeats(table(spark, texts)).collect()}
    want = kept_bytes([(x or "").encode() for x in texts], 200)
    assert [bytes(rows[i].kept) for i in range(len(texts))] == want
    assert all(sum(x.end - x.start for x in rows[i].removed) == len((x or "").encode()) - len(want[i]) for i, x in enumerate(texts))
    assert repeats.remove_repeats(table(spark).limit(0)).count() == 0


@pytest.mark.parametrize("group", [4096, 3])
def test_table_of_repeats_holds_every_occurrence(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP_SNIPPETS", group)
    shared = prose(60, 5)
    texts = [x and x[:1500] for x in ODD] + [prose(40, i) + shared[i : 300 + 9 * i] + prose(30, i + 50) for i in range(8)] + [shared, shared]
    docs = table(spark, texts).union(table(spark, texts).filter("doc_id = 1"))
    found = defaultdict(list)
    for r in repeats.repeat_table(docs).collect():
        found[r.repeat, r.length].append((r.doc_id, r.start))
    data = [(x or "").encode() for x in texts]
    places = defaultdict(list)
    for i in [*range(len(data)), 1]:
        for start in range(len(data[i]) - 199):
            places[data[i][start : start + 200]].append((i, start))
    told = set()
    for (_, length), members in found.items():
        assert len(members) > 1 and len({data[i][start : start + length] for i, start in members}) == 1
        told |= {tuple(sorted((i, start + k) for i, start in members)) for k in range(length - 199)}
    wanted = {tuple(sorted(x)) for x in places.values() if len(x) > 1}
    assert wanted and wanted <= told
    assert repeats.repeat_table(table(spark).limit(0)).count() == 0


def test_maximal_repeats_list_every_occurrence():
    text = b"xabcabcyabcz"
    n = len(text)
    groups = repeats.maximal_repeats(text, np.arange(n), np.full(n, n), np.zeros(n, int), 3)
    assert {(tuple(sorted(group.tolist())), size) for group, size in groups} == {((1, 4, 8), 3)}


def classes_by_brute_force(texts):
    sets = []
    for text in texts:
        w = (text or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label, links = list(range(len(texts))), [0] * len(texts)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) / len(a | b) >= 0.8:
                links[i], links[j] = links[i] + 1, links[j] + 1
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return list(zip(label, links))


def test_near_copies_equal_brute_force(spark):
    texts = list(ODD)
    for i in range(25):
        words = prose(150, i).split()
        texts.append(" ".join(words))
        for k in range(i % 5):
            words[(40 * k + i) % 150] = "edited"
            texts.append(" ".join(words))
    rows = {r.doc_id: r for r in ngram_join.ngram_classes(table(spark, texts)).collect()}
    assert [(rows[i].class_id, rows[i].n_links) for i in range(len(texts))] == classes_by_brute_force(texts)
    assert ngram_join.ngram_classes(table(spark).limit(0)).count() == 0


def test_large_group_reaches_the_target_recall(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(3)
    texts = []
    for i in range(150):  # many pairs lie close to the least similarity
        words = prose(160, 1).split()
        for at in rng.choice(160, i % 5, replace=False):
            words[at] = f"edit{rng.integers(3)}"
        texts += [" ".join(words)] * (1 + (i % 50 == 0))
    rows = {r.doc_id: r for r in ngram_join.ngram_classes(table(spark, texts)).collect()}
    want, links = zip(*classes_by_brute_force(texts))
    assert [rows[i].class_id for i in range(len(texts))] == list(want)
    assert all(rows[i].n_links <= links[i] for i in range(len(texts)))
    assert sum(r.n_links for r in rows.values()) >= ngram_join.RECALL * sum(links)


def test_prefixes_get_as_short_as_the_links_need():
    assert ngram_join.shortest_prefix(0.8) == 6 and ngram_join.shortest_prefix(0.99) == ngram_join.DEPTH
    steps = lambda **links: np.array([links.get(f"at{i}", 0) for i in range(ngram_join.SHARES)])
    alike, close = steps(at49=5000), steps(at40=5000)  # 98 % and 80 % similar
    assert ngram_join.estimated_recall(alike, 7, 0.8) > ngram_join.RECALL > ngram_join.estimated_recall(close, 7, 0.8)
    assert ngram_join.estimated_recall(steps(), 7, 0.8) == pytest.approx(ngram_join.found_share(0.8, 7))
    assert ngram_join.estimated_recall(close, 7, 0.8) == pytest.approx(ngram_join.found_share(0.8, 7))


def test_rows_of_one_id_are_classed_by_their_text(spark):
    text = prose(80)
    docs = spark.createDataFrame([(1, text), (1, text), (1, None), (2, text), (None, text)], "doc_id long, text string")
    found = sorted(ngram_join.ngram_classes(docs).collect(), key=str)
    assert [tuple(x) for x in found] == [(1, 1, 0), (1, 1, 1), (1, 1, 1), (2, 1, 1), (None, None, 0)]


def test_bounds_have_least_padding():
    from itertools import combinations

    lengths, counts = np.array([1, 3, 4, 9, 10, 20]), np.array([5, 1, 7, 2, 2, 1])
    padded = lambda bounds: sum(n * min(b for b in bounds if b >= x) for x, n in zip(lengths, counts))
    best = min(padded((*some, 20)) for some in combinations(lengths[:-1].tolist(), 2))
    bounds = packing.bucket_bounds(lengths, counts, 3)
    assert len(bounds) == 3 and padded(bounds) == best
    assert packing.bucket_bounds(lengths[:2], counts[:2], 9) == [1, 3]


def test_batches_keep_the_budget_and_every_row(spark):
    rows = [(i, (i * i) % 900 or None) for i in range(2000)] + [(7, 49), (9999, 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, n long")
    packed = packing.pack(docs, "n", batch_tokens=4000).collect()
    batches = defaultdict(list)
    for r in packed:
        assert (r.n or 0) <= r.bucket
        batches[r.batch].append(r)
    assert len(packed) == len(rows)
    for batch in batches.values():
        assert len({r.bucket for r in batch}) == 1 and sorted(r.slot for r in batch) == list(range(len(batch)))
        assert len(batch) == 1 or len(batch) * batch[0].bucket <= 4000
    assert packing.pack(docs.limit(0), "n").count() == 0


def test_archives_round_trip_with_revisits(spark):
    big, tricky = "é" * 800, "WARC/1.1\r\n\r\n" + "x" * 990
    html = [big, big, "small", "small", None, tricky, big, tricky]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://e.example/{i} a", x) for i, x in enumerate(html)],
                                  "page_id long, url string, html string")
    path = run_dir(spark, "archive-test")
    warc.write_archives(pages, path)
    rows = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    refers_to = {0: 6, 1: 6, 5: 7}
    for i, text in enumerate(html):
        payload, row = (text or "").encode(), rows[i]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", refers_to[i]) if i in refers_to else ("response", None))
        assert row.payload is None if i in refers_to else bytes(row.payload) == payload
    assert rows[2].url is None and rows[3].url == "http://e.example/3%20a"


def test_archives_keep_pages_without_or_with_repeated_ids(spark):
    copied, own, unnamed = "a" * 1200, "b" * 1200, "c" * 1200
    rows = [(1, copied), (1, own), (2, copied), (None, unnamed), (None, unnamed), (None, copied), (None, None), (3, "last")]
    pages = spark.createDataFrame([(i, "http://e.example/", x) for i, x in rows], "page_id long, url string, html string")
    path = run_dir(spark, "archive-test")
    warc.write_archives(pages.coalesce(1), path)
    found = [(r.page_id, r.refers_to, r.payload and bytes(r.payload).decode()) for r in warc.read_archives(spark, path).collect()]
    want = [(1, 2, None), (1, None, own), (2, None, copied), (None, None, unnamed), (None, None, unnamed), (None, 2, None),
            (None, None, b""), (3, None, "last")]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_archive_reader_fails_on_anything_but_records():
    record = (b"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Payload-Digest: sha1:0\r\nContent-Length: 38\r\n\r\n"
              b"HTTP/1.1 200 OK\r\nContent-Length: 7\r\n\r\n\r\n\r\n")
    assert [x["page_id"] for x in warc.records(gzip.compress(record * 2))] == [1, 1]
    for damaged in (record + b"\r\n\r\n" + record, record[:-2]):  # made up for the test
        with pytest.raises(ValueError):
            list(warc.records(gzip.compress(damaged)))
