"""Near duplicates by SimHash.

A 64-bit fingerprint takes each bit from the majority of the hashes of a
text's word shingles, so similar texts differ in few bits.  To find all pairs
within two bits without comparing all pairs, each fingerprint is cut into two
halves: one half differs by at most one bit, so the two fingerprints share a
half with one bit left out.  Those one-wildcard halves are joined on equality
and the candidates verified.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.components import connected_components
from creditlake.llm.shared import documents, stored

SEED = 42
MAX_BITS = 2
#: Buckets up to this size are compared pair by pair; members of larger ones are matched by two-wildcard keys.
SMALL_BUCKET = 64

_WEIGHTS = np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64))


def simhash(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit fingerprint; 0 for a text without words.

    Only A-Z are lower-cased.  A text shorter than a shingle is one shingle.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - shingle + 1)
    grams = map(b" ".join, zip(*(tokens[i : i + n] for i in range(shingle)))) if n > 1 else [b" ".join(tokens)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), grams), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(_WEIGHTS[2 * ones > n].sum(dtype=np.uint64).astype(np.int64))


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column as a long; a null text has fingerprint 0."""

    @F.pandas_udf("long")
    def hashed(batch: pd.Series) -> pd.Series:
        return pd.Series([simhash(value, shingle) for value in batch], dtype="int64")

    return hashed(text)


def near_pairs(prints: DataFrame) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints ``f`` within two differing bits."""
    # Each fingerprint becomes 64 rows, so they are dealt over all tasks first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = prints.repartition(tasks, "f").select("f", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("i")).select(
        "f",
        # A half without bit i % 32, tagged with which half and which bit.
        F.expr(
            "shiftleft((CASE WHEN i < 32 THEN f & 4294967295L ELSE shiftrightunsigned(f, 32) END)"
            " & ~shiftleft(1L, i % 32), 6) | i"
        ).alias("key"),
    )
    buckets = stored(variants.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "buckets")
    members = stored(variants.join(buckets, "key"), "members")
    # Equal halves share all 32 of their keys, so such a pair counts at bit 0 only; any other
    # pair counts where its halves differ.  Pairs are verified before they become rows.
    pairs = (
        members.filter(F.col("n") <= SMALL_BUCKET)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("f")).alias("fs"))
        .select("key", "fs", F.posexplode("fs").alias("at", "a"))
        .select(
            "a",
            F.explode(F.expr(
                f"filter(slice(fs, at + 2, size(fs)), b -> bit_count(a ^ b) <= {MAX_BITS}"
                " AND (key & 31 = 0 OR shiftright(a ^ b, int(key & 63)) & 1 = 1))"
            )).alias("b"),
        )
    )
    # Equal after leaving out two bits means at most two bits apart, and at most four
    # fingerprints share such a key, so a crowded bucket never yields all its pairs.
    crowded = (
        members.filter(F.col("n") > SMALL_BUCKET)
        .select("f").distinct()
        .select("f", F.explode(F.sequence(F.lit(0), F.lit(62))).alias("i"))
        .select("f", "i", F.explode(F.expr("sequence(i + 1, 63)")).alias("j"))
        .select("f", F.expr("f & ~shiftleft(1L, i) & ~shiftleft(1L, j)").alias("rest"), F.expr("i * 64 + j").alias("ij"))
        .groupBy("rest", "ij")
        .agg(F.sort_array(F.collect_set("f")).alias("fs"))
        .filter(F.size("fs") > 1)
        .select("fs", F.posexplode("fs").alias("at", "a"))
        .select("a", F.explode(F.expr("slice(fs, at + 2, size(fs))")).alias("b"))
    )
    return pairs.union(crowded).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, f, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in two bits or fewer are linked, and
    ``component_id`` is the smallest id reachable over links.  Repeated rows
    stay repeated; rows with a null id keep it, and take the smallest non-null
    id of their component (null if there is none).
    """
    prints = stored(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("f")), "prints"
    )
    classes = stored(prints.groupBy("f").agg(F.min("id").alias("first")), "classes")
    roots = connected_components(near_pairs(classes.select("f")))
    rooted = classes.join(roots.select(F.col("node").alias("f"), "root"), "f", "left").select(
        "f", "first", F.coalesce("root", "f").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    owner = stored(rooted.join(named, "root").select("f", "component_id"), "owners")
    return prints.join(owner, "f").select(F.col("id").alias(id_col), "f", "component_id")


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(documents(spark, source_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_each(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate component: the one with the smallest id.

    Of repeated rows with that id, one stays; rows without an id are kept.
    """
    found = stored(near_duplicates(docs).filter("doc_id IS NOT NULL"), "found")
    # Both lists are far shorter than the documents, whose texts then need no shuffle while the lists are small.
    later = stored(found.filter("doc_id <> component_id").select("doc_id").distinct(), "later")
    twice = stored(found.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "twice")
    once = docs.join(later, "doc_id", "left_anti").join(twice, "doc_id", "left_anti")
    return once.union(docs.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
