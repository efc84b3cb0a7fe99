"""Pack tokenised documents into fixed windows by minimum bin slack.

Every task packs the documents it reads. Full windows of a long document stand alone; what
remains of each document goes to a pool, from which a subset-sum search over the remaining
lengths picks the multiset that fills the next window closest to its capacity.
"""

from __future__ import annotations

import os
import string
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

POOL_TOKENS = 4_000_000  # remainders that a task holds before it packs them
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many remainders of each length fill a window closest to ``capacity``.

    The longest remainder always goes in, so that none is left to the end. Bit k of
    ``reach`` says that some choice sums to k; going back through the steps finds the choice.
    """
    lengths = sorted(counts, reverse=True)
    reach, mask, steps = 1 << lengths[0], (1 << capacity + 1) - 1, []
    for length in lengths:
        left = min(counts[length] - (length == lengths[0]), capacity // length)
        batch = 1
        while left > 0 and not reach >> capacity:
            batch = min(batch, left)
            steps.append((length, batch, reach))
            reach |= reach << length * batch & mask
            left -= batch
            batch *= 2
        if reach >> capacity:
            break
    at = reach.bit_length() - 1
    chosen = defaultdict(int, {lengths[0]: 1})
    for length, batch, before in reversed(steps):
        if not before >> at & 1:
            at -= length * batch
            chosen[length] += batch
    return chosen


class WordIds(dict):
    """Stretch between spaces -> its token ids as 32-bit integers, encoded when it first appears."""

    remembered = 1_000_000

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        letters = word if "<|" in word else word.rstrip(string.punctuation)  # "<|" may open a special token
        if letters != word and letters[-1:].lower().isalpha():
            ids = self[letters] + self[word[len(letters) :]]  # letters and punctuation never share a token
        elif word.isascii() and word.isalpha():
            ids = array("I", [token.id for token in self.model.tokenize(word.lower())]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= self.remembered:
            self.clear()
        self[word] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        # Tokens never reach over a space or line break in a vocabulary that drops white space.
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """The words that this Python process has met, shared by the tasks that it runs one after another."""
    return WordIds(tokenizer_file)


class Packer:
    """Windows of one task: takes documents, gives pieces."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list] = defaultdict(list)  # length -> (doc_id, start, doc_tokens, ids)
        self.pooled = 0
        self.pieces: list[tuple] = []

    def place(self, items: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in items:
            self.pieces.append((doc_id, start, len(ids) // 4, total, self.sequence, offset, ids))
            offset += len(ids) // 4
        self.sequence += 1

    def add(self, doc_id: int, ids: bytes) -> None:
        total, width = len(ids) // 4, 4 * self.capacity
        for at in range(0, len(ids), width):
            item = (doc_id, at // 4, total, ids[at : at + width])
            if len(item[3]) == width:
                self.place([item])
            else:
                self.pool[len(item[3]) // 4].append(item)
                self.pooled += len(item[3]) // 4

    def pack(self) -> None:
        """Fill windows from the pool; lay end to end what no longer fits exactly."""
        loose = []
        while self.pool:
            chosen = fullest({k: len(v) for k, v in self.pool.items()}, self.capacity)
            full = sum(k * n for k, n in chosen.items()) == self.capacity
            for _ in range(min(len(self.pool[k]) // n for k, n in chosen.items())):
                items = [self.pool[k].pop() for k, n in chosen.items() for _ in range(n)]
                if full:
                    self.place(items)
                else:
                    loose += items
            for k in chosen:
                if not self.pool[k]:
                    del self.pool[k]
        self.pooled = 0
        for items in self.cut(loose, self.capacity):
            if sum(len(x[3]) for x in items) == 4 * self.capacity:
                self.place(items)
            else:
                for item in items:
                    self.pool[len(item[3]) // 4].append(item)
                    self.pooled += len(item[3]) // 4

    @staticmethod
    def cut(items: list[tuple], size: int) -> Iterator[list[tuple]]:
        """Runs of ``size`` tokens from items laid end to end; the last may be shorter."""
        run, room = [], size
        for doc_id, start, total, ids in items:
            while ids:
                part, ids = ids[: 4 * room], ids[4 * room :]
                run.append((doc_id, start, total, part))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    yield run
                    run, room = [], size
        if run:
            yield run

    def finish(self) -> None:
        """Cut the last, partly filled window into sequences whose lengths are powers of two."""
        self.pack()
        rest = [item for items in self.pool.values() for item in items]
        while rest:
            size = 1 << (sum(len(x[3]) // 4 for x in rest).bit_length() - 1)
            runs = list(self.cut(rest, size))
            self.place(runs[0])
            rest = [item for run in runs[1:] for item in run]
        self.pool.clear()


def pack_sequences(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Cut every document into pieces and pack the pieces into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id, start`` (tokens of the document before it), ``length,
    doc_tokens, sequence_id, offset`` (its place in the sequence) and ``ids`` (little-endian
    unsigned 32-bit). Each document is its tokens and ``end_id``, so null and empty texts are one
    token. Only the last window of a task can fall short; it is cut at powers of two, for which
    no padding is needed. Rows are packed one by one, so repeated rows stay repeated.
    ``tokenizer_file`` must be readable on every executor, ignore case and drop white space.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(tokenizer_file)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)

        def ready() -> pd.DataFrame:
            pieces, packer.pieces = packer.pieces, []
            return pd.DataFrame(pieces, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for key, content in zip(batch["doc_id"], batch["text"]):
                packer.add(key, words.of(content) + end)
                if packer.pooled >= POOL_TOKENS:
                    packer.pack()
                if len(packer.pieces) >= 10_000:
                    yield ready()
        packer.finish()
        yield ready()

    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return docs.mapInPandas(run, PIECES)
