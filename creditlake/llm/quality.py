"""Quality rules on how well a text compresses.

Repetitive text compresses far better than prose and random strings far
worse.  How far prose compresses depends on its length, so the limits on the
whole-text ratio come in length bands; chunks of one fixed size share one pair
of limits and find long texts that are mostly junk.  Words strewn with symbols
compress much like prose, so a text's symbols are also compressed by themselves:
drawn at random they take many bytes, and one that separates all words takes
next to none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.shared import documents, words

SYMBOLS = "#*$%&|<>"
#: Runs of one ASCII symbol that neither prose nor links and code samples use much; a run counts as one mark.
_MARK = re.compile(r"([#$%&*+<>@^|~])\1*")


@dataclass(frozen=True)
class CompressionBands:
    """Accepted zstandard ratios (compressed bytes / bytes).

    ``whole`` lists (bytes below, lowest ratio, highest ratio) by rising
    length; the last band has no upper end.  A chunk outside ``chunk`` is an
    outlier, and a text is rejected when more than ``max_outliers`` of its
    chunks are.  The lowest ratios are for one byte a character; letters of
    more bytes repeat their leading ones, so the limits fall with the root of
    the bytes a character takes.  Defaults lie well below manuals, licences and
    tutorials in some twenty languages and five scripts, of which one in a
    hundred is under 0.48 at 800 bytes, 0.33 at 6400 and 0.30 beyond 12800.

    Compressed by themselves, a text's marks may take ``max_marks`` of its bytes;
    manuals and package notes full of code stay under 0.032.  Where marks are at least
    ``many_marks`` of the bytes, they must not compress below ``min_mark_ratio``.
    """

    whole: tuple[tuple[float, float, float], ...] = (
        (400, 0.40, 1.10),
        (800, 0.35, 0.90),
        (1600, 0.30, 0.80),
        (3200, 0.25, 0.75),
        (6400, 0.22, 0.75),
        (12800, 0.20, 0.75),
        (float("inf"), 0.15, 0.75),
    )
    chunk_bytes: int = 2048
    chunk: tuple[float, float] = (0.25, 0.80)
    max_outliers: float = 0.5
    max_marks: float = 0.035
    many_marks: float = 0.05
    min_mark_ratio: float = 0.2
    level: int = 3


def repeated_words(tokens: list[bytes], n: int = 3) -> int:
    """Words that lie in an ``n``-word window occurring twice or more."""
    if len(tokens) <= n:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in tokens), np.int64, len(tokens))
    key = ids
    for i in range(1, n):
        # Renumbering after each word keeps the combined key exact for any vocabulary.
        _, key, counts = np.unique(key[:-1] * len(tokens) + ids[i:], return_inverse=True, return_counts=True)
    again = counts[key] > 1
    covered = np.zeros(len(tokens), bool)
    for i in range(n):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


def duplicate_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if words(line)]
    return len(lines) - len(set(lines))


def marks_within_bands(text: str, size: int, bands: CompressionBands, compressor: zstandard.ZstdCompressor) -> bool:
    """Whether the marks of a text of ``size`` bytes are neither random nor all alike."""
    marks = "".join(_MARK.findall(text)).encode()
    packed = len(compressor.compress(marks)) - len(compressor.compress(b""))
    return packed <= bands.max_marks * size and (len(marks) < bands.many_marks * size or packed >= bands.min_mark_ratio * len(marks))


def within_bands(text: str, bands: CompressionBands, compressor: zstandard.ZstdCompressor) -> bool:
    data = text.encode()
    if not data:
        return False
    ease = (len(text) / len(data)) ** 0.5
    ratio = len(compressor.compress(data)) / len(data)
    low, high = next((low, high) for below, low, high in bands.whole if len(data) < below)
    if not low * ease <= ratio <= high or not marks_within_bands(text, len(data), bands, compressor):
        return False
    size = bands.chunk_bytes
    chunks = [data[i : i + size] for i in range(0, len(data) - size + 1, size)]
    outliers = sum(not bands.chunk[0] * ease <= len(compressor.compress(c)) / size <= bands.chunk[1] for c in chunks)
    return outliers <= bands.max_outliers * len(chunks)


def quality(text: Column, bands: CompressionBands = CompressionBands()) -> Column:
    """Counts and verdict for a text column, as a struct.

    ``base_failed`` marks texts under 50 words or with over half their words in
    repeated three-word windows; ``kept`` also asks for the compression bands.
    Each text is judged by itself, so repeated rows get the same values.  A null or blank text has no words and is not kept.
    """

    @F.pandas_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean"
    )
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=bands.level)
        for batch in batches:
            rows = []
            for value in batch:
                value = value or ""
                tokens = words(value)
                n, again = len(tokens), repeated_words(tokens)
                failed = n < 50 or 100 * again > 50 * n
                rows.append((
                    n,
                    len(b"".join(tokens).decode()),
                    sum(map(value.count, SYMBOLS)),
                    duplicate_lines(value),
                    again,
                    failed,
                    not failed and within_bands(value, bands, compressor),
                ))
            yield pd.DataFrame(rows, columns=[
                "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            ])

    return measure(text)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return documents(spark, source_dir).select("doc_id", quality(F.col("text")).alias("q")).select("doc_id", "q.*")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, unchanged."""
    return docs.filter(quality(F.col("text"))["kept"])
