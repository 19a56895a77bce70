"""Quality, personal data, fingerprints and languages against plain Python over small rows."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rigledger.llm import language, personal_data, quality, spot_signatures
from tests.llm.odd_texts import ODD, prose, table


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


LINES = ["one two\nthree\none two\n\n \n \nthree", "a a a a", "x y z x y z", "# | $ é#", "last\nlast", "\nlead\nlead \nlead"]


def test_counts_equal_plain_python():
    texts = [*ODD, *LINES]
    counts = quality.text_counts(pa.array(texts, pa.string()))
    assert [tuple(int(counts[c][i]) for c in quality.COUNTS) for i in range(len(texts))] == [plain_counts(x) for x in texts]


def test_verdicts_keep_prose_and_reject_junk(spark):
    good = prose(80)
    junk = [" ".join(w + "###" for w in good.split()), good.upper(), " ".join(w + " " + w for w in good.split()), "same few words " * 40, "short"]
    docs = table(spark, [good, *junk, None])
    rows = {r.doc_id: r.kept for r in quality.assess(docs).collect()}
    assert rows == {0: True, **{i: False for i in range(1, 7)}}
    assert quality.assess(docs.limit(0)).count() == 0


def test_blank_lines_are_no_repeated_lines(spark):
    paragraphs = [prose(20, i) for i in range(5)]
    docs = table(spark, ["\n\n\n".join(paragraphs), "\n \n\n".join(paragraphs), "\n".join([*paragraphs, *["again"] * 8])])
    assert {r.doc_id: r.kept for r in quality.assess(docs).collect()} == {0: True, 1: True, 2: False}


# Made-up addresses and numbers; the card number is the usual test one.
PERSONAL = ["mail a.b@c.example.org, 1.2.3.4 and 300.1.1.1", "card 4111 1111 1111 1111 or 4111111111111112", "+1 (702) 555-0742 +12",
            "a@b.c@d.e.f @x.y", "1.2.3.4.5.6.7.8", "001.02.3.4 é +49 30 1234567", "9" * 5000, "@" * 5000, "a" * 20000 + "@b.c"]


def plain_spans(text):
    """The formats as regular expressions, without regard to speed."""
    digits = lambda x: re.sub("[^0-9]", "", x)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 12 <= len(digits(x)) <= 19 and personal_data.luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15)}
    found = [(kind, *m.span()) for kind, (pattern, good) in checks.items() for m in re.finditer(pattern, text) if good(m[0])]
    return sorted(found, key=lambda x: (x[1], personal_data.KINDS.index(x[0])))


def test_exact_spans_equal_the_formats():
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")
    for text in PERSONAL[:-1] + [(x or "")[:2000] for x in ODD]:
        assert personal_data.exact_spans(text) == plain_spans(text), text[:40]
    assert personal_data.exact_spans(PERSONAL[-1]) == [("email", 0, 20004)]


def test_trees_add_numbers_of_the_same_look(spark):
    # Made-up numbers: the exact format needs a leading plus, which the last document lacks.
    texts = [f"call +1 (70{i % 10}) 555-0{i:03} now" for i in range(400)] + [f"item {i} costs 12345678 in 2020" for i in range(200)]
    texts += ["call (702) 555-0742 now", None]
    rows = {r.doc_id: r for r in personal_data.redact(table(spark, texts)).collect()}
    assert rows[0].redacted == "call [PHONE] now" and len(rows[0].exact) == 1
    assert rows[450].redacted == texts[450]
    assert not rows[600].exact and rows[600].redacted == "call [PHONE] now"
    assert rows[601].redacted == ""
    assert personal_data.redact(table(spark).limit(0)).count() == 0


def test_trees_learn_from_every_document(spark):
    # Made-up numbers and an address: the 100 telling documents are few among 40,000.
    texts = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 400 == 0, F.concat(
        F.lit("call +1 (702) 555-0"), F.lpad((F.col("id") / 400).cast("int").cast("string"), 3, "0"))).otherwise("nothing").alias("text"))
    looks = personal_data.candidate_looks(texts).agg(F.sum("n0"), F.sum("n1")).first()
    assert sum(looks) == 100 and min(looks) > 0
    copies = texts.withColumn("text", F.lit("mail a.b@example.org"))
    assert [sorted((x.n0, x.n1)) for x in personal_data.candidate_looks(copies).collect()] == [[0, 40_000]]


def test_signatures_follow_anchors():
    a, b = (spot_signatures.signatures(x) for x in ("The cat sat on the mat.", "the CAT sat; on the mat"))
    assert np.array_equal(a, b) and len(a) == 4  # after the start, "the", "on" and "the"
    assert spot_signatures.pruned_jaccard(a, a) == 1 and spot_signatures.pruned_jaccard(a, a[:1], 0.5) == 0
    assert len(spot_signatures.signatures("")) == 0 and len(spot_signatures.signatures("!?")) == 1


def test_signatures_hold_every_word():
    # Made-up texts: a menu, a table, and Finnish and Hindi words, all without common words.
    menu = [f"dish{i} price{i * 7 % 50}" for i in range(60)]
    for text in (" ".join(menu), "the start " + "7 " * 30 + "8", "talo järvi metsä kivi puu lintu kala tuuli sade lumi", "घर पानी किताब सड़क पेड़ नदी"):
        words, whole = text.split(), spot_signatures.signatures(text)
        for i in range(len(words)):
            edited = spot_signatures.signatures(" ".join([*words[:i], "edited", *words[i + 1 :]]))
            assert spot_signatures.pruned_jaccard(whole, edited) < 1, (text, i)
    edited = spot_signatures.signatures(" ".join(["new", *menu[:30], "dish", *menu[30:]]))
    assert spot_signatures.pruned_jaccard(spot_signatures.signatures(" ".join(menu)), edited) > 0.7
    assert not np.array_equal(*map(spot_signatures.signatures, ("लाल की किताब", "लाल का किताब")))


def test_alike_documents_equal_brute_force(spark):
    texts = [*ODD, "", "!?"]
    for i in range(12):
        words = prose(60 + i, i % 3).split()
        words[5 * i % 50] = "edited"
        texts += [" ".join(words), " ".join(words[: 50 + i])]
    sets = [spot_signatures.signatures(x or "") for x in texts]
    members, pairs = spot_signatures.alike_documents(table(spark, texts), at_least=0.7)
    first = {i: next(j for j, y in enumerate(sets) if np.array_equal(x, y)) for i, x in enumerate(sets)}
    assert {r.doc_id: r.representative for r in members.collect()} == first
    heads = [i for i in set(first.values()) if len(sets[i])]
    want = {frozenset((i, j)): spot_signatures.pruned_jaccard(sets[i], sets[j]) for i in heads for j in heads if i < j}
    want = {pair: x for pair, x in want.items() if x >= 0.7}
    got = pairs.collect()
    assert len(got) == len(want) > 10 and {frozenset((r.a, r.b)): r.likeness for r in got} == want
    assert all(x.count() == 0 for x in spot_signatures.alike_documents(table(spark).limit(0)))


def test_languages_of_unseen_texts(spark):
    samples = {"en": "the house of that old man was with them when they sang", "de": "das alte haus und der mann waren nicht mit ihnen als sie sangen",
               "fr": "la vieille maison des hommes est avec nous dans une ville"}
    rows = [(i, " ".join(words[(i * k) % len(words)] for k in range(1, 9)), lang)
            for lang, text in samples.items() for words in [text.split()] for i in range(1, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language.learn(docs.filter("doc_id % 5 > 0"))
    found = language.identify(docs.filter("doc_id % 5 = 0"), trees).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    odd = {r.doc_id: r for r in language.identify(table(spark), trees).collect()}
    assert [odd[i].lang_pred for i in range(4)] == ["und"] * 4 and all(0 <= r.score <= 1 for r in odd.values())
    assert {r.lang_pred for r in language.identify(docs, language.learn(docs.limit(0))).collect()} == {"und"}


def test_split_models_keep_every_gram(spark):
    assert language.byte_ranges({5: 3, 6: 3, 7: 9, 200: 1}, 6) == [(0, 7), (7, 200), (200, 256)]
    assert language.byte_ranges({}, 6) == [(0, 256)]
    rare = "talo järvi metsä"
    docs = spark.createDataFrame([(i, prose(40, i), "en") for i in range(20)] + [(90, rare, "fi"), (91, "²", "fi"), (92, "½ ① 7", "en"), (93, None, "fi")],
                                 "doc_id long, text string, lang string")
    whole, split = language.learn(docs), language.learn(docs, room=300)
    assert len(whole.ranges) == 1 and 3 <= len(split.ranges)
    assert sum(len(trees.levels[-1][0]) for _, _, trees in split.trees()) == len(next(whole.trees())[2].levels[-1][0])
    one, many = ({r.doc_id: r for r in language.identify(docs, x).collect()} for x in (whole, split))
    assert {i: r.lang_pred for i, r in one.items()} == {i: r.lang_pred for i, r in many.items()} == {
        **{i: "en" for i in range(20)}, 90: "fi", 91: "und", 92: "und", 93: "und"}
    assert all(abs(one[i].score - many[i].score) < 1e-9 for i in one)


def test_code_length_of_a_seen_context():
    # After "ab" came c three times and d once: two kinds, so c costs log2(6/3) bits.
    gram = lambda x: int.from_bytes(x.encode(), "big")
    trees = language.ContextTrees([("x", gram(" abc"), 3), ("x", gram(" abd"), 1)])
    assert trees.bits(np.array([gram(" abc")]))[0, 0] == 1.0
    # An escape from " ab", "ab", "b" and the empty context, then one byte of 256.
    assert abs(trees.bits(np.array([gram(" abz")]))[0, 0] - (4 * np.log2(3) + 8)) < 1e-9
