"""Group the spelling variants of a corpus's words.

Words are near if they differ by one inserted, deleted or replaced letter.
Each word gets an end mark and is written once for every place where it can be
turned, so that the edited letter comes last: a rotation without its last
letter is then the same for every word that is near at that place.  Sorting
the rotations puts these words side by side, and one scan of each such run
finds their neighbours.  A run holds at most one word per letter of the
alphabet and one shorter word, and no pairs of words are ever written.

Missing texts have no words and a missing id counts as empty.  Repeated rows
count as often as they occur.  An empty table gives no rows, and only the id and
text columns are read, so others may have any name.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.llm.shared import stored

# Runs of Latin letters, those of the Latin-1 block included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
# A form has to be this many times as common as its variant.
FORM_RATIO = 2
# One run in this many loses a letter, which puts known misspellings into the corpus.
DAMAGED_ONE_IN = 97
END = "$"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, run) for every run of letters, with A to Z in lower case."""
    runs = F.explode(F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(LETTERS), F.lit(0)))
    return docs.select(F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")).alias("id"), runs.alias("run")).select(
        "id", F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("run")
    )


def damaged(run: Column, doc_id: Column) -> Column:
    """``run`` without one letter, if a checksum of the document and the run picks it."""
    checksum = F.crc32(F.concat(doc_id, F.lit(":"), run))
    place = (checksum % F.length(run)).cast("int")
    shorter = F.concat(F.substring(run, F.lit(1), place), F.substring(run, place + 2, F.length(run)))
    return F.when(checksum % DAMAGED_ONE_IN == 0, shorter).otherwise(run)


def word_counts(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for the values of the column ``word`` that are long and common enough."""
    long_enough = words.filter(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def _rotations(words: DataFrame) -> DataFrame:
    """(turned, whole, counts, word, n): every rotation, whole and without its last letter.

    Leaving out either letter of a double one gives the same shorter word.
    ``counts`` marks the first, so that the two words are counted as near once.
    """
    word, size = F.col("word"), F.length("word")

    def turned(before: Column, after: Column) -> Column:
        return F.concat(F.substring(word, after, size), F.lit(END), F.substring(word, F.lit(1), before))

    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        turned(i, i + 1).alias("turned"), F.lit(True).alias("whole"), F.lit(False).alias("counts")))
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        turned(i - 1, i + 1).alias("turned"), F.lit(False).alias("whole"),
        ((i == 1) | (F.substring(word, i, F.lit(1)) != F.substring(word, i - 1, F.lit(1)))).alias("counts")))
    return words.select(F.explode(F.concat(whole, without)).alias("r"), "word", "n").select("r.*", "word", "n")


def nearest(words: DataFrame) -> DataFrame:
    """(word, n, n_near, best): how many words are near, and the most common of them as (less, word), or null.

    ``less`` is the negative count, so that the smallest pair is the most common
    word and, among equals, the first in code-point order.
    """
    run = Window.partitionBy("turned")
    ranked = run.orderBy("pair").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = _rotations(words).withColumn("pair", F.struct((-F.col("n")).alias("less"), "word")).select(
        "word", "n", "pair", "whole", "counts",
        F.first("pair").over(ranked).alias("first"),
        F.nth_value("pair", 2).over(ranked).alias("second"),
        F.count_if(F.col("whole")).over(ranked).alias("wholes"),
        F.count_if(F.col("counts")).over(ranked).alias("counted"),
        F.count_if(~F.col("whole")).over(ranked).alias("edited"),
    )
    near = F.when(F.col("whole"), F.col("counted")).otherwise(
        F.col("edited") - 1 + F.when(F.col("counts"), F.col("wholes")).otherwise(0))
    best = F.when(F.col("first") == F.col("pair"), F.col("second")).otherwise(F.col("first"))
    return scanned.groupBy("word").agg(F.first("n").alias("n"), F.sum(near).alias("n_near"), F.min(best).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each word that has a form, following forms to the last one.

    Each round doubles the distance covered.  A form is at least twice as common
    as its variant, so there are few rounds.
    """
    reached = stored(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(reached.join(further, "root", "left"), "forms")
        reached = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.filter("next IS NOT NULL").isEmpty():
            return reached


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each (word, n).

    ``form`` is the most common near word if it is ``ratio`` times as common, and
    ``root`` the last word that forms lead to, or the word itself.
    """
    common = -F.col("best.less") >= ratio * F.col("n")
    forms = stored(nearest(words).select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n", "n_near",
        F.when(common, -F.col("best.less")).alias("form_n")), "variants")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The spelling variants among all words of the documents, some of them damaged on purpose."""
    runs = letter_runs(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return group_variants(stored(word_counts(runs.select(damaged(F.col("run"), F.col("id")).alias("word"))), "words"))
