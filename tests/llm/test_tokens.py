"""Token counts and byte-level BPE against the public tokenizer libraries."""

import hashlib
import os
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rigledger.llm import byte_bpe, token_counts
from tests.llm.odd_texts import ODD, prose, table

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    import tiktoken

    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})


@pytest.fixture(scope="module")
def machine():
    return byte_bpe.Transducer(byte_bpe.read_ranks(RANKS))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abetinor'.é漢0 \n😀 ", max_size=40))
def test_transducer_gives_the_library_tokens(library, machine, text):
    import regex

    assert [i for piece in regex.findall(byte_bpe.PATTERN, text) for i in machine.encode(piece.encode())] == library.encode_ordinary(text)


def joined(pieces):
    return np.frombuffer("".join(pieces).encode(), np.uint8), np.cumsum([len(x.encode()) for x in pieces])


def test_pieces_read_together_have_the_library_tokens(library, machine):
    words = prose(3000).split()
    pieces = ["", *words, "", " " * 700, "é漢" * 300, *(x + y for x, y in zip(words, reversed(words))), "😀", ""]
    ids, counts = machine.encode_pieces(*joined(pieces))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [library._encode_single_piece(x) if x else [] for x in pieces]


def test_known_steps_take_no_python_line_for_each_byte(machine):
    data, ends = joined([f"{x}{y}" for x in prose(200).split() for y in "abcdefghij"])
    machine.encode_pieces(data, ends)
    lines = 0

    def count(frame, event, arg):
        nonlocal lines
        lines += event == "line"
        return count

    before = sys.gettrace()
    sys.settrace(count)
    try:
        machine.encode_pieces(data, ends)
    finally:
        sys.settrace(before)
    assert lines < len(data) / 4


def test_blocks_and_forgotten_states_change_no_token(library, monkeypatch):
    for name, value in (("STATES", 50), ("BLOCK_BYTES", 300), ("BLOCK_PIECES", 40)):
        monkeypatch.setattr(byte_bpe, name, value)
    texts = [*ODD, None, prose(500), "", "short", prose(90)]
    found = [ids[a:b].tolist() for ids, offsets in byte_bpe.Encoder(RANKS, byte_bpe.PATTERN).blocks(pa.array(texts, pa.string()))
             for a, b in pairwise(offsets)]
    assert found == [library.encode_ordinary(x or "") for x in texts]


def test_streaming_decoder_waits_for_whole_characters():
    euro = "€".encode()
    assert list(byte_bpe.decode_stream([b"a" + euro[:1], euro[1:2], euro[2:] + b"b"])) == ["a", "€b"]
    assert "".join(byte_bpe.decode_stream([euro[:2]])) == "�"


def test_encoded_column_equals_library_and_decodes_to_the_text(spark, library):
    docs = table(spark).select("text", byte_bpe.encode("text", RANKS).alias("ids"))
    for row in docs.select("text", "ids", byte_bpe.decode("ids", RANKS).alias("back")).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert row.back == (row.text or "")


def test_round_trip_digests_ids_and_decoded_text(spark, library):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in table(spark).select("text", byte_bpe.round_trip("text", RANKS).alias("trip")).collect():
        ids = library.encode_ordinary(row.text or "")
        assert tuple(row.trip) == (len(ids), digest(" ".join(map(str, ids))), digest(row.text or ""))
    assert table(spark).limit(0).select(byte_bpe.round_trip("text", RANKS)).count() == 0


def test_piece_counts_equal_whole_text_encoding(spark):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=PIECES)
    assert token_counts.splits_at_spaces(model)
    docs = table(spark, [*ODD, prose(5000), "<s> and </s> <unk>", " lead", "trail  "])
    for row in token_counts.with_token_counts(docs, PIECES, limit=5000).collect():
        assert row.n_tokens == len(model.encode(row.text or ""))
        assert (row.n_bytes, row.over_limit) == (len((row.text or "").encode()), row.n_tokens > 5000)
    assert token_counts.with_token_counts(docs.limit(0), PIECES).count() == 0
