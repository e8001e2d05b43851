"""Byte-level BPE as a finite-state transducer that is determinised while it runs."""

from __future__ import annotations

import base64
import codecs
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.tokenizing import SPACED_CHUNKS

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


NEVER = 1 << 62
BYTES = [bytes((byte,)) for byte in range(256)]


def merge(piece: bytes, ranks: dict[bytes, int], below: int = NEVER) -> list[int]:
    """The ids of ``piece`` by definition: join the neighbours of lowest rank, if under ``below``, until none is left."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank >= below:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[part] for part in parts]


class Transducer:
    """Reads bytes and emits tokens as soon as no later byte can change them.

    The tokens of a text are those of one of its prefixes plus a last token that
    may stand after the token before it.  So all that matters about the text so
    far are its open places: from where a longer token may still be growing, and
    which token ends there.  Each set of open places is a state.  States and
    moves are made when first met and kept for reuse.  A move tells the last
    token of the text so far; tokens are final once no place but the end is open.
    """

    def __init__(self, ranks: dict[bytes, int], most_states: int = 250_000):
        self._ranks = ranks
        self._prefixes = {token[:i] for token in ranks for i in range(1, len(token))}
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._edges: dict[int, tuple[list[int], list[int]] | None] = {}
        self._most_states = most_states
        self._restart()

    def _restart(self) -> None:
        start = ((None, b""),)
        self._open, self._number = [start], {start: 0}
        self._moves: dict[int, int] = {}  # state and byte to next state, whether it settles all before, and last token

    def _grown(self, token: int) -> tuple[list[int], list[int]] | None:
        """What stands at the token's left and right end while it is merged, in order; None if merging never makes it."""
        if token not in self._edges:
            text, edges = self._bytes[token], ([token], [token])
            if len(text) > 1:
                halves = merge(text, self._ranks, below=token)
                left, right = (self._grown(half) for half in halves) if len(halves) == 2 else (None, None)
                edges = (left[0] + [token], right[1] + [token]) if left and right else None
            self._edges[token] = edges
        return self._edges[token]

    def _may_follow(self, before: int | None, token: int) -> bool:
        """Whether both tokens are complete before anything merges across their border."""
        edges = self._grown(token)
        if edges is None or before is None:
            return edges is not None
        left, right = iter(self._grown(before)[1]), iter(edges[0])
        here, there = next(left), next(right)
        next_left, next_right = next(left, NEVER), next(right, NEVER)
        while True:
            across = self._ranks.get(self._bytes[here] + self._bytes[there], NEVER)
            if across < next_left and across <= next_right:
                return False
            if next_left <= next_right:
                if next_left == NEVER:
                    return True
                here, next_left = next_left, next(left, NEVER)
            else:
                there, next_right = next_right, next(right, NEVER)

    def _move(self, state: int, byte: int) -> int:
        places, last = [], None
        for before, part in self._open[state]:
            part += BYTES[byte]
            if part in self._prefixes:
                places.append((before, part))
            if last is None and (token := self._ranks.get(part)) is not None and self._may_follow(before, token):
                last = token
        places = (*places, (last, b""))
        target = self._number.setdefault(places, len(self._open))
        if target == len(self._open):
            self._open.append(places)
        move = self._moves[state << 8 | byte] = target << 33 | (len(places) == 1) << 32 | last
        return move

    def encode(self, piece: bytes) -> list[int]:
        if len(self._open) > self._most_states:
            self._restart()
        state, moves, ids, waiting = 0, self._moves, [], []
        for byte in piece:
            try:
                move = moves[state << 8 | byte]
            except KeyError:
                move = self._move(state, byte)
            state = move >> 33
            waiting.append(move & 0xFFFFFFFF)
            if move & 1 << 32 and len(waiting) > 63:  # short pieces are settled at once
                ids += self._settle(waiting)
                waiting = []
        return ids + self._settle(waiting)

    def _settle(self, last_tokens: list[int]) -> list[int]:
        """The tokens that make up a text, from the last token of each of its prefixes."""
        tokens, end = [], len(last_tokens)
        while end:
            tokens.append(last_tokens[end - 1])
            end -= len(self._bytes[tokens[-1]])
        return tokens[::-1]


class BytePairs:
    """A file of ranks (base64 token and rank per line) with its split pattern.

    The pattern must split the chunks of ``SPACED_CHUNKS`` as it splits the text.
    Ids of chunks and of their pieces are kept, as most recur.
    """

    def __init__(self, path: str, pattern: str, most_kept: int = 150_000):
        self._transducer = Transducer(read_ranks(path))
        self._chunks, self._pieces = re.compile(SPACED_CHUNKS).findall, regex.compile(pattern).findall
        self._most_kept = most_kept
        self._kept: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}  # what was kept before, for chunks that come back
        self._known_pieces: dict[str, bytes] = {}

    def _learn(self, chunk: str) -> bytes:
        if (ids := self._older.get(chunk)) is None:
            known, pieces = self._known_pieces, self._pieces(chunk)
            for piece in pieces:
                if piece not in known:
                    known[piece] = array("i", self._transducer.encode(piece.encode())).tobytes()
            ids = known[pieces[0]] if len(pieces) == 1 else b"".join(map(known.__getitem__, pieces))
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of the text, each match of the pattern on its own."""
        chunks, kept = self._chunks(text), self._kept
        for chunk in set(chunks).difference(kept):
            kept[chunk] = self._learn(chunk)
        ids = b"".join(map(kept.__getitem__, chunks))
        if len(kept) > self._most_kept:
            self._kept, self._older = {}, kept
        if len(self._known_pieces) > 2 * self._most_kept:
            self._known_pieces = {}
        return np.frombuffer(ids, np.int32)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def decode(ids: list[int], tokens: dict[int, bytes], step: int = 4096) -> Iterator[str]:
    """The text of ``ids``, piece by piece; a character cut by a step waits for its other bytes."""
    reader = codecs.getincrementaldecoder("utf-8")("replace")
    for start in range(0, len(ids), step):
        yield reader.decode(b"".join(map(tokens.__getitem__, ids[start : start + step])))
    yield reader.decode(b"", final=True)


@lru_cache(maxsize=1)
def byte_pairs(path: str, pattern: str) -> BytePairs:
    return BytePairs(path, pattern)


def encode_texts(documents: DataFrame, ranks_path: str, pattern: str = SPLIT) -> DataFrame:
    """``doc_id, ids`` (array of int) for the whole text of every row.

    Null texts are empty, repeated rows get a row each, other columns are ignored
    and an empty table gives no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks_path, pattern)
        for batch in batches:
            ids = [coder.encode(text.as_py() or "") for text in batch.column("text")]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.empty(0, np.int32)]))], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids, text`` for every row of ``doc_id, ids``; bytes that are no UTF-8 become U+FFFD."""

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
        for batch in batches:
            texts = ["".join(decode(ids.values.to_numpy().tolist() if ids.is_valid else [], tokens)) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode_rows, "doc_id long, ids array<int>, text string")
