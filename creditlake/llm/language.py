"""Language identification with hyperdimensional profiles.

Every letter gets a random vector of +1 and -1.  A letter three-gram is the
product of its letters' vectors, each rotated by its place, so that order
counts.  The sum over a text's three-grams is its profile, the sum over a
language's texts its prototype, and a text is assigned to the language whose
prototype has the highest cosine with its profile.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.shared import Memo, documents

DIMENSIONS = 1024
UNDETERMINED = "und"
#: Documents with this remainder of crc32(doc_id) modulo 4 are kept for measuring accuracy.
HELD_OUT = 2


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@functools.cache
def _letter(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def _bound(gram: int) -> np.ndarray:
    a, b, c = gram >> 42, gram >> 21 & 0x1FFFFF, gram & 0x1FFFFF
    return np.roll(_letter(a), 2) * np.roll(_letter(b), 1) * _letter(c)


_GRAMS = Memo(_bound, 60_000)


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter three-grams of a text, and how often each occurs.

    Letters are lower-cased, and anything between words counts as one blank.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4").astype(np.int64)
    codes = np.concatenate([[0], np.where(_is_letter()[codes], codes, 0), [0]])
    codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)]
    if len(codes) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)


def bundle(keys: list[int], weights: np.ndarray) -> np.ndarray:
    """The weighted sum of the vectors of three-grams."""
    total = np.zeros(DIMENSIONS)
    for start in range(0, len(keys), 4096):
        vectors = np.array(list(map(_GRAMS.__getitem__, keys[start : start + 4096])))
        total += np.asarray(weights[start : start + 4096], np.float32) @ vectors.astype(np.float32)
    return total


def learn_prototypes(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their prototypes of unit length, from (text, lang).

    Every text weighs the same, whatever its length.  What reaches Spark's
    driver is one vector per language.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, dict[int, float]] = {}

        def flushed(langs: list[str]) -> pd.DataFrame:
            vectors = [bundle(list(sums[lang]), np.array(list(sums[lang].values()))) for lang in langs]
            for lang in langs:
                del sums[lang]
            return pd.DataFrame({"lang": langs, "vector": vectors})

        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                keys, counts = grams(text)
                own = sums.setdefault(lang, {})
                for key, weight in zip(keys.tolist(), (counts / max(1, counts.sum())).tolist()):
                    own[key] = own.get(key, 0.0) + weight
            if full := [lang for lang, own in sums.items() if len(own) > 100_000]:
                yield flushed(full)
        if sums:
            yield flushed(list(sums))

    totals = (
        labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
        .mapInPandas(add_up, "lang string, vector array<double>")
        .select("lang", F.posexplode("vector").alias("at", "x"))
        .groupBy("lang", "at").agg(F.sum("x").alias("x"))
        .groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "x"))), lambda p: p["x"]).alias("vector"))
        .orderBy("lang").collect()
    )
    vectors = np.array([r["vector"] for r in totals]).reshape(-1, DIMENSIONS)
    return [r["lang"] for r in totals], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def predict(text: Column, langs: list[str], prototypes: np.ndarray) -> Column:
    """(lang_pred, score) for a text column: the nearest language and the cosine, at least 0.

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything if no language was learned.
    """

    @F.pandas_udf("lang_pred string, score double")
    def nearest(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for text in batch:
            keys, counts = grams(text)
            if not len(keys) or not langs:
                rows.append((UNDETERMINED, 0.0))
                continue
            profile = bundle(keys.tolist(), counts)
            cosines = prototypes @ profile / max(np.linalg.norm(profile), 1e-12)
            best = int(cosines.argmax())
            rows.append((langs[best], float(min(1.0, max(0.0, cosines[best])))))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return nearest(text)


def held_out(parts: int, part: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = documents(spark, source_dir)
    apart = held_out(4, HELD_OUT)
    langs, prototypes = learn_prototypes(docs.filter(~apart))
    found = docs.select("doc_id", apart.alias("held_out"), predict(F.col("text"), langs, prototypes).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")
