"""The source audit against exact fractions in plain Python."""

import re
from collections import Counter, defaultdict

from rigledger.llm.divergence import source_divergence
from tests.llm.odd_texts import ODD, prose

SCHEMA = "doc_id long, text string, lang string, source string, value string, rank string"


def plain(rows, least, ranks):
    found = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = found.findall((text or "").translate(lower))
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        whole = sum((c for (x, _), c in groups.items() if x == lang), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        shares, of_lang = {s: share(c) for (x, s), c in groups.items() if x == lang}, share(whole)
        for source, p in shares.items():
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), other) for other, q in shares.items() if other != source]
            terms = [(p[t] - of_lang[t], t) for t in kept if groups[lang, source][t] and p[t] > of_lang[t]]
            for part, items, top in (("pair", pairs, None), ("term", terms, ranks)):
                for i, (value, item) in enumerate(sorted(items, key=lambda x: (-x[0], x[1].encode()))[:top], 1):
                    out.add((lang, source, part, item, value, i))
    return out


def test_equals_exact_fractions(spark):
    texts = [*ODD, "Ärger ärger ARGER don't É é", "a1b2 \x7f c", *(prose(25, i) for i in range(12))]
    rows = [(x, lang, source) for i, x in enumerate(texts) for lang, source in (
        ("en", f"s{i % 4}"), ("de" if i % 2 else None, None if i % 3 else "only"), ("xx", f"s{i % 2}") if x is None or not x.strip() else ("en", "s9"))]
    docs = spark.createDataFrame([(i, *x, "v", "r") for i, x in enumerate(rows)], SCHEMA)
    for least, ranks in ((3, 4), (1, 50)):
        got = source_divergence(docs, least_documents=least, term_ranks=ranks)
        assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
        got = [tuple(x) for x in got.collect()]
        assert len(got) == len(set(got)) and set(got) == plain(rows, least, ranks)


def test_empty_and_blank_tables(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(1, None, "en", "a", "", ""), (2, "", "en", "b", "", ""), (3, "few words", "en", None, "", "")], SCHEMA)
    rows = source_divergence(docs).collect()
    assert sorted((x.source, x.item, x.value, x.rank) for x in rows) == [
        ("", "a", 0, 1), ("", "b", 0, 2), ("a", "", 0, 1), ("a", "b", 0, 2), ("b", "", 0, 1), ("b", "a", 0, 2)]
