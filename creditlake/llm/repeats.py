"""Remove long passages that an earlier document already has.

The corpus is seen as a de Bruijn graph: every window of 50 words is an edge,
and a text is a path.  Listing each edge would cost more than the text itself,
so paths are compacted.  Consecutive edges that share their smallest 12-word
k-mer, the anchor, form one run, about one for every twenty words.  Where all
documents that pass an anchor hold the same run, the path does not branch and
the run is judged as a whole.  Only where runs differ are single edges
compared, once for each distinct run.  All joins are Spark joins on hashes,
and what they find goes back to the texts by source coordinates: document and
word position.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.shared import documents, stored, words

WINDOW = 50
ANCHOR = 12

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@functools.lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    """base**i modulo 2**64 for i below ``size``."""
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return steps.cumprod(dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Spans:
    """64-bit hashes of any spans of words of one text, from one pass over it."""

    def __init__(self, tokens: list[bytes]):
        self.n = len(tokens)
        size = 1 << max(16, self.n.bit_length())
        self.down = _powers(_INVERSE, size)
        codes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, self.n)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(codes * _powers(_BASE, size)[: self.n], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while reach * 2 <= width:
        x, reach = np.minimum(x[:-reach], x[reach:]), reach * 2
    return np.minimum(x[: len(x) - (width - reach)], x[width - reach :]) if width > reach else x


def runs(spans: Spans, window: int = WINDOW, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first and last window of each run of windows with the same anchor."""
    at = np.arange(spans.n - anchor + 1)
    anchors = _sliding_min(spans.hashes(at, at + anchor), window - anchor + 1)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    return anchors[first], first, np.append(first[1:], len(anchors)) - 1


def _packed(text: Column) -> Column:
    """Text compressed for a shuffle."""

    @F.pandas_udf("binary")
    def compress(batch: pd.Series) -> pd.Series:
        compressor = zstandard.ZstdCompressor(level=3)
        return batch.map(lambda text: None if text is None else compressor.compress(text.encode()))

    return compress(text)


def _unpacked(data: bytes | None) -> str:
    return zstandard.decompress(data).decode() if data else ""


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, tag, starts, ends): the word spans of each text that an earlier document repeats.

    A word is in a span if some window over it also occurs in a document with a
    smaller doc_id.  ``tag`` tells apart different texts under one doc_id; such
    rows, and repeated ones, are not earlier than each other.
    """
    size = F.lit(window)

    def list_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, tag, text in zip(batch["doc_id"], batch["tag"], batch["text"]):
                tokens = words(text)
                if len(tokens) >= window:
                    spans = Spans(tokens)
                    anchors, first, last = runs(spans, window)
                    out.append((np.full(len(first), doc_id), np.full(len(first), tag), anchors.view(np.int64), first, last,
                                spans.hashes(first, last + window).view(np.int64)))
            if out:
                yield pd.DataFrame(dict(zip(("doc_id", "tag", "anchor", "first", "last", "run"), map(np.concatenate, zip(*out)))))

    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.hash("text").alias("tag"), "text")
    found = texts.mapInPandas(list_runs, "doc_id long, tag int, anchor long, first int, last int, run long")
    # One row for each anchor that two documents pass, and whether the path branches there.
    shared = (
        found.groupBy("anchor")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.min("run").alias("r1"), F.max("run").alias("r2"))
        .filter("low < high")
        .select("anchor", "low", (F.col("r1") != F.col("r2")).alias("branches"))
    )
    passed = stored(found.join(shared, "anchor"), "runs")
    straight = passed.filter("NOT branches AND doc_id > low").select("doc_id", "tag", "first", (F.col("last") + size).alias("end"))

    # Where paths branch, a run that an earlier document holds entirely is repeated ...
    owners = stored(passed.filter("branches").groupBy("anchor", "run").agg(F.min("doc_id").alias("owner")), "owners")
    owned = passed.filter("branches").join(owners, ["anchor", "run"])
    whole = owned.filter("doc_id > owner").select("doc_id", "tag", "first", (F.col("last") + size).alias("end"))

    # ... and the first holder of each run lists its windows one by one.
    wanted = (
        owned.filter("doc_id = owner").groupBy("doc_id", "tag")
        .agg(F.collect_set(F.struct("anchor", "first", "last")).alias("runs"))
    )

    def list_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, tag, packed, listed in zip(batch["doc_id"], batch["tag"], batch["packed"], batch["runs"]):
                spans = Spans(words(_unpacked(packed)))
                counts = [r["last"] - r["first"] + 1 for r in listed]
                starts = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in listed])
                yield pd.DataFrame({
                    "doc_id": doc_id, "tag": tag, "anchor": np.repeat([r["anchor"] for r in listed], counts),
                    "first": starts, "window": spans.hashes(starts, starts + window).view(np.int64),
                })

    windows = stored(
        texts.select("doc_id", "tag", _packed(F.col("text")).alias("packed")).join(wanted, ["doc_id", "tag"])
        .mapInPandas(list_windows, "doc_id long, tag int, anchor long, first int, window long"), "windows"
    )
    earliest = windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("high")).filter("owner < high")
    single = windows.join(earliest, ["anchor", "window"]).filter("doc_id > owner").select("doc_id", "tag", "first", (F.col("first") + size).alias("end"))

    pieces = straight.union(whole).union(single)
    return pieces.groupBy("doc_id", "tag").agg(F.array_sort(F.collect_set(F.struct("first", "end"))).alias("spans")).select(
        "doc_id", "tag", F.col("spans.first").alias("starts"), F.col("spans.end").alias("ends")
    )


def without_words(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[str, int, int]:
    """``text`` without the words in the spans, and its number of words before and of those removed.

    The white space after a removed word goes with it.
    """
    data = text.encode()
    if not len(starts):
        return text, len(data.split()), 0
    at = np.array([m.start() for m in _WORD.finditer(data)] + [len(data)])
    n = len(at) - 1
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, ends, -1)
    gone = np.cumsum(edge[:-1]) > 0
    cuts = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    kept, last = [], 0
    for start, end in zip(cuts[::2], cuts[1::2]):
        kept.append(data[last : at[start]])
        last = at[end]
    return b"".join([*kept, data[last:]]).decode(), n, int(gone.sum())


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_words`` and ``n_removed`` appended.

    Null texts stay null and have no words; rows without a doc_id are neither
    cut nor count as earlier documents.  All other columns pass through.
    """
    spans = stored(repeated_spans(docs, window), "spans").select(
        F.col("doc_id").alias("_id"), F.col("tag").alias("_tag"), "starts", "ends"
    )

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(packed: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for data, first, end in zip(packed, starts, ends):
            text, n, removed = without_words(_unpacked(data), () if first is None else first, () if end is None else end)
            rows.append((None if data is None else text, n, removed))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    names = docs.columns
    row = F.struct(*[F.col(f"`{c}`") for c in names if c != "text"]).alias("_row")
    packed = docs.select(row, F.hash("text").alias("_hash"), _packed(F.col("text")).alias("_packed"))
    joined = packed.join(spans, (F.col("_row.doc_id") == F.col("_id")) & (F.col("_hash") == F.col("_tag")), "left")
    done = joined.select("_row", cut("_packed", "starts", "ends").alias("_cut"))
    return done.select(
        *[(F.col("_cut.text") if c == "text" else F.col("_row")[c]).alias(c) for c in names], "_cut.n_words", "_cut.n_removed"
    )


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many words earlier documents repeat, and a digest of what is left."""
    cut = remove_repeats(documents(spark, source_dir).select("doc_id", "text"))
    blanks = r"[\x20\x09-\x0D]+"
    joined = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), rf"^{blanks}|{blanks}\z", ""), blanks, " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(joined, 256).alias("kept_sha256"))
