"""Pack documents into training sequences of a fixed token length.

Documents longer than a sequence are cut; the pieces are then packed into as
few sequences as possible.  Lengths are whole numbers up to the capacity, so
the packing is planned on the number of pieces of each length, a table with at
most ``capacity`` rows, and the plan is applied to all pieces in parallel.

The plan first fixes sets of pieces that provably dominate every alternative
for their longest piece (the reduction of Martello and Toth), which shrinks the
instance, and packs the rest best-fit by falling length.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from bisect import bisect_right, insort

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditlake.llm.shared import byte_letters, documents, stored

CAPACITY = 1024
END_ID = 2
#: Pieces of one length are numbered in this many parts, so that a very common length has no single owner.
PARTS = 512

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Beyond this many characters, the fast encoder's pattern could meet more blanks in a row than it can hold.
LONG_TEXT = 500_000


@functools.lru_cache(maxsize=2)
def encoding(spec: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary whose JSON is ``spec``; its ids rise in the order of its merges."""
    model, letters = json.loads(spec), byte_letters()
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {
        bytes(map(letters.__getitem__, token)): i for token, i in model["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=2)
def _long_text_encoder(spec: str) -> Tokenizer:
    return Tokenizer.from_str(spec)


def token_ids(text: str, spec: str) -> np.ndarray:
    """The ids of a whole text of any length."""
    if len(text) > LONG_TEXT:
        return np.array(_long_text_encoder(spec).encode(text, add_special_tokens=False).ids, np.int64)
    return encoding(spec).encode_to_numpy(text, allowed_special="all")


def cut(text: Column, spec: str, capacity: int = CAPACITY) -> Column:
    """Pieces of a text's token ids, each ending document closed by ``END_ID``.

    An array of (piece, start, length, ids_crc32).  Only a text longer than
    ``capacity`` is cut; its first piece takes what is left over.  A null text
    is an empty one: a single piece that holds the closing id.
    """

    @F.pandas_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def pieces(batch: pd.Series) -> pd.Series:
        out = []
        for text in batch:
            ids = np.append(token_ids(text or "", spec), END_ID).astype("<u4")
            n = len(ids)
            cuts = [0, *range(n % capacity or capacity, n, capacity), n]
            out.append([
                {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes())}
                for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
            ])
        return pd.Series(out)

    return pieces(text)


class _Plan:
    """Which sequence and offset the pieces of each length get, by their number within the length."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {size: n for size, n in counts.items() if n}
        self.capacity, self.sequences = capacity, 0
        self.used = dict.fromkeys(self.left, 0)
        self.slots: list[tuple[int, int, int, int, int]] = []

    def put(self, size: int, each: int, bins: int, sequence: int, offset: int) -> None:
        """Lay ``each`` pieces of ``size`` end to end into each of ``bins`` sequences."""
        self.slots.append((size, self.used[size], each, sequence, offset))
        self.used[size] += each * bins
        self.left[size] -= each * bins
        if not self.left[size]:
            del self.left[size]

    def reduce(self) -> None:
        """Fix every single piece or pair that no other filling can beat."""
        changed = True
        while changed:
            changed = False
            sizes = sorted(self.left)
            for size in reversed(sizes):
                while size in self.left:
                    room = self.capacity - size
                    self.left[size] -= 1  # the rest is what could join one piece of this size
                    present = [s for s in sizes if self.left.get(s)]
                    self.left[size] += 1
                    at = bisect_right(present, room)
                    if not at:
                        n = self.left[size] if size > room else 1
                        self.put(size, 1, n, self.sequences, 0)
                    else:
                        mate, low = present[at - 1], present[0]
                        # If only one more piece fits at all, the longest is best; so is one that fills the sequence.
                        second = low if self.left[low] - (low == size) > 1 else present[1] if len(present) > 1 else self.capacity
                        if mate != room and low + second <= room:
                            break
                        if mate == size:
                            n = self.left[size] // 2
                            self.put(size, 2, n, self.sequences, 0)
                        else:
                            n = min(self.left[size], self.left[mate])
                            self.put(size, 1, n, self.sequences, 0)
                            self.put(mate, 1, n, self.sequences, size)
                    self.sequences += n
                    changed = True

    def best_fit(self) -> None:
        """Lay the remaining pieces, longest first, where they leave the least room."""
        rooms: list[int] = []
        open_at: dict[int, list[tuple[int, int]]] = {}

        def keep(room: int, sequence: int, bins: int) -> None:
            if room and bins:
                if room not in open_at:
                    insort(rooms, room)
                open_at.setdefault(room, []).append((sequence, bins))

        for size in sorted(self.left, reverse=True):
            while size in self.left:
                at = bisect_right(rooms, size - 1)
                if at < len(rooms):
                    room = rooms[at]
                    sequence, bins = open_at[room].pop()
                    if not open_at[room]:
                        del open_at[room], rooms[at]
                else:
                    room, sequence = self.capacity, self.sequences
                    bins = -(-self.left[size] // (room // size))
                    self.sequences += bins
                each = min(room // size, self.left[size])
                filled = min(bins, self.left[size] // each)
                self.put(size, each, filled, sequence, self.capacity - room)
                keep(room - each * size, sequence, filled)
                keep(room, sequence + filled, bins - filled)


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Rows (length, first number, pieces per sequence, first sequence, offset), sorted."""
    plan = _Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return np.array(sorted(plan.slots), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that each gets.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and is stored data, as
    it is read more than once.  All other columns pass through.
    """
    parted = pieces.withColumn("_part", F.pmod(F.xxhash64(*[c for c in pieces.columns]), F.lit(PARTS)))
    sizes = stored(parted.groupBy("length", "_part").agg(F.count("*").alias("n")), "lengths")
    slots = plan_packing({r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sizes.select("length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")), "starts")
    order = Window.partitionBy("length", "_part").orderBy(*pieces.columns)
    numbered = parted.withColumn("_nth", F.row_number().over(order)).join(starts, ["length", "_part"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        size, n = length.to_numpy(np.int64), number.to_numpy(np.int64)
        at = np.searchsorted((slots[:, 0] << 44) + slots[:, 1], (size << 44) + n, side="right") - 1
        _, first, each, sequence, offset = slots[at].T
        return pd.DataFrame({"sequence_id": sequence + (n - first) // each, "offset": offset + (n - first) % each * size})

    placed = numbered.withColumn("_place", place("length", F.col("_start") + F.col("_nth") - 1))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, vocabulary: str = "byte_bpe_50k.json", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document, with its place in the packed sequences.

    Null and empty texts are packed as a single closing id.  Repeated rows are
    packed as often as they occur; columns beside doc_id and text are not read.
    """
    cuts = docs.select("doc_id", F.inline(cut(F.col("text"), read_vocabulary(vocabulary), capacity)))
    return pack(stored(cuts, "pieces"), capacity)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(documents(spark, source_dir)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
