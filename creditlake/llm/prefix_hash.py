"""Document fingerprints from prefix polynomial hashes.

For a text c0 c1 ... the array H[i] = sum of c_j * B**j over j < i, modulo a
prime, answers whether any two spans are equal by one subtraction and one
multiplication.  Two primes together make a chance match negligible.  Binary
search over spans finds how far two texts agree, from the front or the back,
and an edited text's hash follows from its parts' arrays without rereading it.
Looking up the hashes of one text's spans in the other finds what they share
between and around any number of edits.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.shared import documents

PRIMES = np.array([2147483647, 2147483629], np.uint64)
BASES = (1_000_003, 7_368_787)
#: Texts share what lies in common spans of so many characters; unrelated prose has few that long.
SPAN = 20


def reduce(values: np.ndarray) -> np.ndarray:
    """``values``, a row for each prime, modulo these primes and in place."""
    for row, prime in zip(values, PRIMES):
        # Numpy divides by a single number several times faster than it takes remainders.
        row -= row // prime * prime
    return values


class Powers:
    """Powers of a base for each prime, as far as the longest text so far needs them."""

    def __init__(self, bases: tuple[int, ...]):
        self.bases, self.table = bases, np.ones((2, 1), np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while self.table.shape[1] <= n:
            k = self.table.shape[1]
            step = np.array([[pow(b, k, int(p))] for b, p in zip(self.bases, PRIMES)], np.uint64)
            self.table = np.hstack([self.table, reduce(self.table * step)])
        return self.table


POWERS = Powers(BASES)
INVERSES = Powers(tuple(pow(b, -1, int(p)) for b, p in zip(BASES, PRIMES)))


def longest(agree: Callable[[int], bool], most: int) -> int:
    """The largest length up to ``most`` that agrees, where every shorter one does too.

    Lengths are doubled until one differs, as most texts part within a few characters.
    """
    low, high = 0, 1
    while high <= most and agree(high):
        low, high = high, 2 * high
    high = min(high - 1, most)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if agree(middle) else (low, middle - 1)
    return low


class Prefixes:
    """The prefix hashes of one text."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
        self.n = len(codes)
        self.sums = np.zeros((2, self.n + 1), np.uint64)
        np.cumsum(reduce(codes * POWERS.upto(self.n)[:, : self.n]), axis=1, out=self.sums[:, 1:])
        reduce(self.sums)

    def span(self, start: int, end: int) -> list[int]:
        """Hash of a span times B**start, for each prime."""
        return [(int(self.sums[k, end]) - int(self.sums[k, start])) % int(PRIMES[k]) for k in (0, 1)]

    def same(self, start: int, other: Prefixes, other_start: int, length: int) -> bool:
        """Whether two spans of ``length`` are equal."""
        if start < other_start:
            return other.same(other_start, self, start, length)
        shift = POWERS.upto(start - other_start)[:, start - other_start]
        mine, theirs = self.span(start, start + length), other.span(other_start, other_start + length)
        return all(m == t * int(s) % int(p) for m, t, s, p in zip(mine, theirs, shift, PRIMES))

    def common(self, start: int, other: Prefixes, other_start: int, most: int) -> int:
        """Length of the longest common extension to the right, up to ``most``."""
        return longest(lambda length: self.same(start, other, other_start, length), most)

    def common_back(self, end: int, other: Prefixes, other_end: int, most: int) -> int:
        """Length of the longest common extension to the left, up to ``most``."""
        return longest(lambda length: self.same(end - length, other, other_end - length, length), most)

    @functools.cached_property
    def spans(self) -> np.ndarray:
        """Hashes of all spans of ``SPAN`` characters, the same wherever a span stands."""
        starts = self.n - SPAN + 1
        if starts < 1:
            return np.zeros(0, np.uint64)
        raw = self.sums[:, SPAN:] + PRIMES[:, None] - self.sums[:, :starts]
        # A span's sum carries B**start, which the inverse power takes away.
        both = reduce(reduce(raw) * INVERSES.upto(starts)[:, :starts])
        return both[0] << np.uint64(31) | both[1]


def common_values(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For both arrays of hashes, which of their values the other has too."""
    # Most values of unrelated texts differ from all others in their low bits already; only the rest is looked up.
    size = 1 << min(max(len(one), len(two)).bit_length() + 4, 24)
    lows = [(values & np.uint64(size - 1)).astype(np.int64) for values in (one, two)]
    found = []
    for own, other in (lows, reversed(lows)):
        seen = np.zeros(size, bool)
        seen[other] = True
        found.append(seen[own])
    left = [np.sort(values[maybe]) for values, maybe in zip((one, two), found)]
    for values, maybe, others in zip((one, two), found, reversed(left)):
        if maybe.any():
            wanted = values[maybe]
            maybe[maybe] = others[np.minimum(np.searchsorted(others, wanted), len(others) - 1)] == wanted
    return found[0], found[1]


def shared(mine: Prefixes, theirs: Prefixes) -> int:
    """Characters that two texts have in common: their equal ends and all equal spans of ``SPAN`` or more.

    Passages may stand in any order.  Of a passage that one text repeats, no
    more counts than the other has.
    """
    least = min(mine.n, theirs.n)
    front = mine.common(0, theirs, 0, least)
    if front == least:
        return least
    back = mine.common_back(mine.n, theirs, theirs.n, least - front)
    covered = []
    for text, found in zip((mine, theirs), common_values(mine.spans, theirs.spans)):
        steps = np.zeros(text.n + 1, np.int64)
        steps[: len(found)] += found
        steps[SPAN : SPAN + len(found)] -= found
        inside = np.cumsum(steps)[:-1] > 0
        inside[:front] = True
        inside[text.n - back :] = True
        covered.append(int(inside.sum()))
    return min(covered)


def fingerprint(n: int, values: list[int]) -> str:
    return f"{n:08x}{values[0]:08x}{values[1]:08x}"


def likeness(same: int, n: int, m: int) -> float:
    """Share of the longer text that is common to both; 1 for two empty texts."""
    return min(1.0, same / max(n, m)) if max(n, m) else 1.0


def compare(text: str, mine: Prefixes, following: str, theirs: Prefixes) -> tuple:
    """Fingerprints of a text and of the text whose second half comes from ``following``."""
    n, m = mine.n, theirs.n
    half = n // 2
    kept, taken = n - half, min(half, m)
    joint = mine.span(0, kept), theirs.span(0, taken), POWERS.upto(kept)[:, kept]
    edited = [(a + b * int(s)) % int(p) for a, b, s, p in zip(*joint, PRIMES)]
    front = kept + mine.common(kept, theirs, 0, taken)
    # From the back, the edited text shows the other's letters first, then the kept half.
    back = mine.common_back(n, theirs, taken, taken)
    if back == taken:
        back += mine.common_back(n - taken, mine, kept, kept)
    # Where the lengths differ, the equal ends can overlap.
    near_edited = likeness(min(front + back, kept + taken), n, kept + taken)
    near_next = likeness(shared(mine, theirs), n, m)
    return (
        n,
        hashlib.sha256((text[:kept] + following[:taken]).encode()).hexdigest(),
        fingerprint(n, mine.span(0, n)),
        fingerprint(kept + taken, edited),
        near_edited,
        near_next,
    )


def with_following(docs: DataFrame, ranges: int) -> DataFrame:
    """``docs`` (doc_id, text) dealt into ranges of doc_id, each with a copy of the document that follows it.

    Adds ``range`` and ``guest``; a guest is there to be read, not reported.
    One document follows another in falling doc_id, and the first the last.
    """
    cuts = docs.select(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 100_000)).first()[0] if ranges > 1 else []
    inner = sorted(set(map(float, cuts or [])))
    if inner:
        splits = [-float("inf"), *inner, float("inf")]
        ranged = Bucketizer(splits=splits, inputCol="_id", outputCol="range", handleInvalid="keep").transform(
            docs.withColumn("_id", F.col("doc_id").cast("double"))
        ).drop("_id")
    else:
        ranged = docs.withColumn("range", F.lit(0.0))
    # The largest doc_id of a range follows the smallest of the next one up: one row a range.
    tops = sorted((r["range"], r["top"]) for r in ranged.groupBy("range").agg(F.max("doc_id").alias("top")).collect())
    host = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}
    visits = F.create_map(*[F.lit(x) for pair in host.items() for x in pair]) if host else F.lit(None).cast("map<long,double>")
    both = F.array(F.struct("range", F.lit(False).alias("guest")), F.struct(visits[F.col("doc_id")].alias("range"), F.lit(True).alias("guest")))
    return ranged.withColumn("_at", F.explode(both)).select("doc_id", "text", "_at.range", "_at.guest").filter("range IS NOT NULL")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside those of its edited text and of the next document.

    doc_id must be unique and not null; other columns are not read.  A null
    text is an empty one.  A single document is followed by itself.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = (
        with_following(docs.select("doc_id", "text"), ranges)
        .repartition(ranges, "range")
        .sortWithinPartitions("range", F.col("guest").desc(), "doc_id")
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # By rising doc_id, the document that follows each one has just been read; a range opens with its guest.
        following = None
        for batch in batches:
            rows = []
            for doc_id, text, guest in zip(batch["doc_id"], batch["text"], batch["guest"]):
                text = text or ""
                current = (text, Prefixes(text))
                if not guest:
                    rows.append((doc_id, *compare(*current, *following)))
                following = current
            yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return dealt.mapInPandas(
        read,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prefix-hash fingerprints of all documents."""
    return fingerprint_documents(documents(spark, source_dir))
