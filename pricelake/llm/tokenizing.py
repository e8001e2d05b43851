"""Token ids of whole texts by a tokenizer file, as rows that later jobs can place globally."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from pricelake.llm.workers import releasing_memory

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: ASCII punctuation but for the apostrophe, which may belong to a word.
PUNCTUATION = r"!-&(-/:-@\[-`{-~"
#: Parts of a text that a tokenizer encodes alike alone and in the text: a word
#: with the space before it, or white space up to such a word.  Letters stand apart
#: from punctuation after them, so that a word is the same chunk before any.
SPACED_CHUNKS = rf" ?[{LETTERS}]+(?![^{PUNCTUATION}{SPACE}])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]"
#: The same for tokenizers that drop white space.
WORD_CHUNKS = rf"[{LETTERS}]+(?![^{PUNCTUATION}\t-\r ])|[^\t-\r ]+"

#: Texts that are encoded together: their new chunks go to the tokenizer in one call.
GROUP = 300
#: New chunks that make up one input of the tokenizer, as each input has a cost of its own.
JOINED = 64

TOKENS = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def _load(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


class ChunkTokenizer:
    """A ``tokenizers`` file whose ids are kept per chunk of text, as most words recur.

    ``encode`` gives each text's ids as little-endian unsigned integers of 32
    bits, or 16 if ``short``.  Names of special tokens inside a text are
    ordinary text.
    """

    def __init__(self, path: str, chunks: str, short: bool = False, most_kept: int = 250_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self._tokenizer, self._joining = _load(path), _load(path)
        # A token of its own keeps joined chunks apart; those that hold a line break are encoded alone.
        self._joining.no_truncation()
        self._joining.add_tokens([AddedToken("\n", normalized=False)])
        self._border = self._joining.token_to_id("\n")
        self._chunks = re.compile(chunks).findall
        self._type = "H" if short else "I"
        self._most_kept = most_kept
        self._kept: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}  # what was kept before, for chunks that come back

    def _learn(self, chunks: set[str]) -> None:
        if len(self._kept) > self._most_kept:
            self._kept, self._older = {}, self._kept
        alone, unknown = [], []
        for chunk in chunks.difference(self._kept):
            if (ids := self._older.get(chunk)) is None:
                (alone if "\n" in chunk else unknown).append(chunk)
            else:
                self._kept[chunk] = ids
        for chunk, found in zip(alone, self._tokenizer.encode_batch_fast(alone, add_special_tokens=False), strict=True):
            self._kept[chunk] = array(self._type, found.ids).tobytes()
        groups = [unknown[start : start + JOINED] for start in range(0, len(unknown), JOINED)]
        for group, found in zip(groups, self._joining.encode_batch_fast(["\n".join(group) for group in groups], add_special_tokens=False), strict=True):
            ids, start = [*found.ids, self._border], 0
            for chunk in group:
                end = ids.index(self._border, start)
                self._kept[chunk] = array(self._type, ids[start:end]).tobytes()
                start = end + 1

    def forget(self) -> None:
        """Give the memory of all kept ids back."""
        self._kept, self._older = {}, {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        texts = iter(texts)
        while some := [self._chunks(text) for text in islice(texts, GROUP)]:
            self._learn(set().union(*some))
            for chunks in some:
                yield b"".join(map(self._kept.__getitem__, chunks))


@lru_cache(maxsize=2)
def chunk_tokenizer(path: str, chunks: str, short: bool) -> ChunkTokenizer:
    """One per worker process, as loading takes a while."""
    return ChunkTokenizer(path, chunks, short)


def tokenize(documents: DataFrame, tokenizer_path: str, chunks: str, end_id: int, short: bool = False) -> DataFrame:
    """``doc_id, part, before, n_tokens, ids`` for every row: the ids of its whole text, then ``end_id``.

    ``part`` is the task that encoded the row and ``before`` the number of ids
    that task had made before it; both hold for one computed copy of the rows,
    so write them down before use.  A null text counts as empty.  ``short`` ids
    take 16 bits instead of 32.
    """
    size = 2 if short else 4
    end = end_id.to_bytes(size, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, before = chunk_tokenizer(tokenizer_path, chunks, short), TaskContext.get().partitionId(), 0
        for batch in (whole.slice(start, GROUP) for whole in batches for start in range(0, len(whole), GROUP)):
            ids = [ids + end for ids in tokenizer.encode(text.as_py() or "" for text in batch.column("text"))]
            counts = [len(x) // size for x in ids]
            *starts, before = accumulate(counts, initial=before)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())], schema=TOKENS)
        tokenizer.forget()  # the process may wait for other work next

    source = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInArrow(releasing_memory(encode), "doc_id long, part int, before long, n_tokens long, ids binary")


def with_global_start(rows: DataFrame) -> DataFrame:
    """Add ``global_start``: the ids of all earlier parts plus ``before``.

    ``rows`` needs ``part``, ``before`` and ``n_tokens``.  One total per part,
    that is per task that wrote the rows, is summed up on the driver.
    """
    totals = rows.groupBy("part").agg(F.sum("n_tokens")).sort("part").collect()
    starts = accumulate((total for _, total in totals), initial=0)
    offsets = rows.sparkSession.createDataFrame([(part, start) for (part, _), start in zip(totals, starts, strict=False)], "part int, part_start long")
    return rows.join(F.broadcast(offsets), "part").withColumn("global_start", F.col("part_start") + F.col("before")).drop("part_start")
