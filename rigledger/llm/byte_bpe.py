"""Byte-level BPE as a lazily determinised transducer, and its streaming decoder."""

from __future__ import annotations

import base64
import codecs
import hashlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rigledger.llm.byte_blocks import byte_blocks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STATES = 150_000
BLOCK_BYTES = 1 << 19
BLOCK_PIECES = 1 << 17
FEW_TOKENS = 8  # that a guess can still become: all are tried at once
ABREAST_BYTES = 255  # of a piece, read together with those of other pieces
ABREAST_PIECES = 32  # fewer are faster one by one
DECODED_TOKENS = 4096
_NEVER = 1 << 60


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 text and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Reads bytes and writes the tokens that merging by rank gives.

    A token sequence is the merged one exactly if each two neighbours in it are
    what merging gives for their joined bytes.  So a nondeterministic machine may
    guess where tokens end, remembering only the last token and the bytes since.
    A state here is the set of its guesses still open, each with the tokens it
    would write.  What all guesses agree on is written at once; the longest token
    bounds how long they can differ.  Guesses that no token can complete are dropped
    early, which leaves fewer states.  States and steps are made when first needed.
    Many pieces of text are read abreast, one byte of each at a time.

    A token is named by its rank, which must be above those of the tokens that it is
    merged from, and above those of single bytes unless it is one.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.names = {rank: token for token, rank in ranks.items()}
        self.made: dict[int, tuple[int, int] | None] = {ranks[x]: (-1, -1) for i in range(256) if (x := bytes((i,))) in ranks}
        # Bytes since the last token, as nodes of a prefix tree: numbers with the low byte free for the next one.
        self.tree: dict[int, list[int]] = {}
        nodes, below = 0, defaultdict(list)
        for token, rank in ranks.items():
            node = 0
            for byte in token[:-1]:
                entry = self.tree.setdefault(node | byte, [0, -1])
                if not entry[0]:
                    nodes += 256
                    entry[0] = nodes
                node = entry[0]
                below[node].append(rank)
            self.tree.setdefault(node | token[-1], [0, -1])[1] = rank
        self.below = {node: tokens for node, tokens in below.items() if len(tokens) <= FEW_TOKENS}
        self.reset()

    def reset(self) -> None:
        """Forgets all states, which are made again as needed."""
        start = ((-1, 0, ()),)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.lasts: dict[tuple[int, int], int | None] = {}
        self.states = {start: 0}
        self.guesses = [start]
        # The step for each state and byte; 0 if not made yet.
        self.steps = array("i", bytes(1024))
        # Of each step: the state after it, and where its tokens begin in `tokens`, how many it
        # writes, and how many if its byte is the last one.
        self.after, self.first, self.written, self.closing = (array("i", [0]) for _ in range(4))
        self.tokens = array("i")

    def merge(self, data: bytes, until: int = _NEVER) -> list[bytes]:
        """Joins the neighbours of least rank while it is below `until`."""
        parts, rank = [data[i : i + 1] for i in range(len(data))], self.ranks.get
        joined = [rank(data[i : i + 2], _NEVER) for i in range(len(data) - 1)]
        while joined and (least := min(joined)) < until:
            i = joined.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = rank(parts[i - 1] + parts[i], _NEVER)
            if i < len(joined):
                joined[i] = rank(parts[i] + parts[i + 1], _NEVER)
        return parts

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one (-1 for a single byte); None if merging its bytes never does."""
        if token not in self.made:
            parts = self.merge(self.names[token], token)
            self.made[token] = tuple(map(self.ranks.__getitem__, parts)) if len(parts) == 2 else None
        return self.made[token]

    def follows(self, last: int, token: int) -> bool:
        """Whether merging the bytes of both gives just these two.

        Goes back in time from the finished tokens, always undoing the later merge, and
        asks whether the parts beside the border would have been joined before it.
        """
        if self.halves(token) is None:
            return False
        later = _NEVER
        while last >= 0 and token >= 0:
            if self.ranks.get(self.names[last] + self.names[token], _NEVER) < later:
                return False
            if last > token:
                later, last = last, self.halves(last)[1]
            else:
                later, token = token + 1, self.halves(token)[0]
        return True

    def _fits(self, last: int, token: int) -> bool:
        if (fits := self.pairs.get((last, token))) is None:
            fits = self.pairs[last, token] = self.follows(last, token)
        return fits

    def _relevant(self, last: int, node: int) -> int | None:
        """The last token as far as it matters to those below `node`: -1 if all of them may follow it, None if none may."""
        if node not in self.below:
            return last
        if (last, node) not in self.lasts:
            fits = [self._fits(last, token) for token in self.below[node]]
            self.lasts[last, node] = -1 if all(fits) else last if any(fits) else None
        return self.lasts[last, node]

    def _step(self, state: int, byte: int) -> int:
        guesses, closed = [], None
        for last, node, tokens in self.guesses[state >> 8]:
            if not (entry := self.tree.get(node | byte)):
                continue
            node, token = entry
            if closed is None and token >= 0 and self._fits(last, token):
                closed = (token, 0, (*tokens, token))
            if node and (last := self._relevant(last, node)) is not None:
                guesses.append((last, node, tokens))
        guesses.append(closed)
        lead = guesses[0][2]
        agreed = len(lead)
        for _, _, tokens in guesses:
            while tokens[:agreed] != lead[:agreed]:
                agreed -= 1
        key = tuple([(last, node, tokens[agreed:]) for last, node, tokens in guesses] if agreed else guesses)
        if (found := self.states.get(key)) is None:
            found = self.states[key] = len(self.guesses) << 8
            self.guesses.append(key)
            self.steps.frombytes(bytes(1024))
        step = self.steps[state | byte] = len(self.after)
        self.after.append(found)
        self.first.append(len(self.tokens))
        self.written.append(agreed)
        self.closing.append(len(closed[2]))
        self.tokens.extend(closed[2])
        return step

    def _read(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The step taken at each byte of consecutive pieces."""
        taken = np.zeros(len(data), np.int32)
        lengths = np.diff(ends, prepend=0)
        abreast = np.minimum(lengths, ABREAST_BYTES).astype(np.uint8)
        order = np.argsort(ABREAST_BYTES - abreast, kind="stable")
        longer = len(order) - np.cumsum(np.bincount(abreast, minlength=ABREAST_BYTES + 1))
        at, state = (ends - lengths)[order], np.zeros(len(order), np.int32)
        for n in longer[:ABREAST_BYTES].tolist():
            if n < ABREAST_PIECES:
                break
            at, state = at[:n], state[:n]
            keys = state | data[at]
            steps = np.asarray(self.steps)[keys]
            if not steps.all():
                for key in np.unique(keys[steps == 0]).tolist():
                    self._step(key & ~255, key & 255)
                steps = np.asarray(self.steps)[keys]
            taken[at] = steps
            state = np.asarray(self.after)[steps]
            at += 1
        for i, end, now in zip(at.tolist(), ends[order].tolist(), state.tolist()):
            for i, byte in enumerate(data[i:end].tobytes(), i):
                taken[i] = step = self.steps[now | byte] or self._step(now, byte)
                now = self.after[step]
        return taken

    def encode_pieces(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of consecutive pieces of text, given their joined bytes and where each ends, and each one's number of ids."""
        if len(self.guesses) > STATES:
            self.reset()
        taken = self._read(data, ends)
        counts = np.asarray(self.written)[taken]
        last = ends[np.diff(ends, prepend=0) > 0] - 1
        counts[last] = np.asarray(self.closing)[taken[last]]
        written = np.concatenate([[0], np.cumsum(counts)])
        writing = np.flatnonzero(counts)
        places = np.repeat(np.asarray(self.first)[taken[writing]] - written[writing], counts[writing]) + np.arange(written[-1])
        return np.asarray(self.tokens)[places], np.diff(written[ends], prepend=0)

    def encode(self, data: bytes) -> list[int]:
        """The token ids of one piece of text."""
        return self.encode_pieces(np.frombuffer(data, np.uint8), np.array([len(data)]))[0].tolist()


class Encoder:
    """Token ids of whole texts."""

    def __init__(self, ranks_path: str, pattern: str):
        import regex

        self.machine, self.matches = Transducer(read_ranks(ranks_path)), regex.compile(pattern)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and the offsets of each text's ids in them."""
        pieces, last = [], [0]
        for text in texts:
            pieces += self.matches.findall(text or "")
            last.append(len(pieces))
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for i in range(0, len(pieces), BLOCK_PIECES):
            some = pieces[i : i + BLOCK_PIECES]
            data = np.frombuffer("".join(some).encode(), np.uint8)
            characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            found = self.machine.encode_pieces(data, characters[np.cumsum(np.fromiter(map(len, some), np.int64, len(some)))])
            ids.append(found[0])
            counts.append(found[1])
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))[last]

    def blocks(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and offsets as above for runs of whole texts of about `BLOCK_BYTES`."""
        for first, _, offsets in byte_blocks(texts, BLOCK_BYTES):
            yield self(texts.slice(first, len(offsets) - 1).to_pylist())


@cache
def _encoder(ranks_path: str, pattern: str) -> Encoder:
    """One for each Python worker, which runs many tasks: states learnt in one serve the next."""
    return Encoder(ranks_path, pattern)


def encode(text: Column | str, ranks_path: str, pattern: str = PATTERN) -> Column:
    """Token ids (array of int) of a whole text, each match of `pattern` encoded apart; null counts as empty."""

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks_path, pattern)
        for batch in batches:
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)) for ids, offsets in encoder.blocks(batch)]
            yield pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

    return run(text)


def decode_stream(tokens: Iterable[bytes]) -> Iterator[str]:
    """Text as soon as its characters are complete, from token bytes that may end within a character.

    Bytes that can't belong to any character become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for token in tokens:
        if text := machine.decode(token):
            yield text
    if text := machine.decode(b"", final=True):
        yield text


def _decoded(ids: list[int], names: dict[int, bytes]) -> Iterator[str]:
    """The text of token ids in parts, `DECODED_TOKENS` at a time."""
    return decode_stream(b"".join(map(names.__getitem__, ids[i : i + DECODED_TOKENS])) for i in range(0, len(ids), DECODED_TOKENS))


def decode(ids: Column | str, ranks_path: str) -> Column:
    """The text of an array of token ids; null gives an empty text."""

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = {rank: token for token, rank in read_ranks(ranks_path).items()}
        for batch in batches:
            rows = ([] if row.values is None else row.values.to_numpy(zero_copy_only=False).tolist() for row in batch)
            yield pa.array(["".join(_decoded(row, names)) for row in rows], pa.string())

    return run(ids)


def round_trip(text: Column | str, ranks_path: str, pattern: str = PATTERN) -> Column:
    """What encoding a whole text and decoding its tokens gives, as (n_tokens, ids_sha256, decoded_sha256).

    The digests are of the decimal ids joined by spaces and of the decoded bytes.  Both ways
    run in one task, a block of texts at a time, so no tokens are moved.  Null counts as empty.
    """
    kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks_path, pattern)
        names = encoder.machine.names
        decimals = np.array([b"%d " % i for i in range(max(names) + 1)])  # of one width, filled up with zero bytes
        for batch in batches:
            rows = []
            for tokens, offsets in encoder.blocks(batch):
                for start, end in pairwise(offsets.tolist()):
                    ids, decoded = tokens[start:end], hashlib.sha256()
                    for part in _decoded(ids.tolist(), names):
                        decoded.update(part.encode())
                    numbers = decimals[ids].tobytes().translate(None, b"\0")[:-1]
                    rows.append((len(ids), hashlib.sha256(numbers).hexdigest(), decoded.hexdigest()))
            yield pa.StructArray.from_arrays([pa.array(x, y.type) for x, y in zip(zip(*rows) if rows else [[]] * 3, kind)], fields=list(kind))

    return run(text)
