"""Token counts of whole texts under a SentencePiece model, without keeping the tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 20
KNOWN_PIECES = 1_000_000
_SAFE_SPACE = re.compile(r" (?<=[^ ▁] )(?=[^ ▁])")


def splits_at_spaces(model) -> bool:
    """Whether no token of the model reaches over a word's start, so that words can be encoded apart."""
    return not any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(len(model)))


def safe_pieces(text: str) -> list[str]:
    """The text cut at single spaces between other characters, where each part gets the tokens it has in the whole."""
    if "  " in text or "▁" in text or text[:1] == " " or text[-1:] == " ":
        return _SAFE_SPACE.split(text)
    return text.split(" ")


def _by_bytes(texts: list[str], size: int) -> Iterator[list[str]]:
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= size:
            yield group
            group, held = [], 0
    yield group


def token_count(text: Column | str, model_path: str) -> Column:
    """The number of tokens of a text, as the SentencePiece library gives them without added ones.

    Texts are cut at safe boundaries and taken in batches of about equal size; a part seen
    before in a task isn't encoded again.  Null counts as empty and has 0 tokens.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        cut = safe_pieces if splits_at_spaces(model) else lambda text: [text]
        known: dict[str, int] = {}
        for batch in batches:
            counts: list[int] = []
            for texts in _by_bytes([x or "" for x in batch.to_pylist()], BATCH_BYTES):
                parts = [cut(text) for text in texts]
                new = list(set().union(*parts) - known.keys())
                known.update(zip(new, map(len, model.encode(new, num_threads=1))))
                counts += [sum(map(known.__getitem__, x)) for x in parts]
                if len(known) > KNOWN_PIECES:
                    known.clear()
            yield pa.array(counts, pa.int64())

    return count(text)


def with_token_counts(docs: DataFrame, model_path: str, text_column: str = "text", limit: int = 4096) -> DataFrame:
    """The documents with `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens).

    Columns of these names are replaced.  Every row is kept, an empty table too.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": token_count(text, model_path)}).withColumn(
        "over_limit", F.col("n_tokens") > limit)
