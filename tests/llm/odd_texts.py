"""Texts at the edges of what operators accept, all made up for the tests."""

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards brew strong tea for their old friends".split()


def prose(n: int, seed: int = 0) -> str:
    """`n` words that hardly repeat in order."""
    return " ".join(WORDS[(seed * 7 + i * i + i // 3 + (i * seed) % 11) % len(WORDS)] + str((i * 31 + seed) % 97) for i in range(n))


ODD = [None, "", " ", "\n\n", "a", "  two  spaces ", "é漢字😀 ñ x", "x" * 30_000, "ab " * 9_000, prose(60), prose(60), "▁low ▁ line", "tab\tand\r\nbreak "]


def table(spark, texts=ODD, schema="doc_id long, text string, kept string, score string, lang string"):
    """Rows with columns whose names operators also use for results."""
    return spark.createDataFrame([(i, text, "k", "s", "en") for i, text in enumerate(texts)], schema)
