"""Remove site boilerplate: lines that a large share of a site's pages repeat.

Pages are grouped by host.  For every line, the number of the host's pages that
contain it is divided by the number of the host's pages; lines above a ratio
are navigation, banners or notices, and are dropped from all of its pages.
Copies and near copies of a page count once, so an article that a site shows
many times keeps its text.  Pages are told apart by the lines that few of the
host's pages have, so a menu longer than the articles does not make them copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.shared import documents, stored

#: A line on more than this share of a host's pages is boilerplate.
#: Templates put their lines on at least a tenth of a site; what pages have to say does not recur so often.
MAX_RATIO = 0.1
#: A share says little about a small site, so a line must be on this many different pages as well.
MIN_PAGES = 3
#: With fewer words than this outside the lines that many pages share, a page is compared as a whole.
OWN_WORDS = 20
#: Each host's pages are spread over this many groups when its boilerplate is looked up by a shuffle.
SPREAD = 64


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _described(text: Column) -> Column:
    """For each line that is not blank its key, its number of words, and the smallest hash of any three words in a row.

    Near copies have most of these hashes, so they mostly agree on the smallest.
    """
    trimmed = F.filter(F.transform(_lines(text), F.trim), lambda x: x != "")
    # Each step is its own transform, so that a line is split and hashed once.
    split = F.transform(trimmed, lambda x: F.struct(F.xxhash64(x).alias("key"), F.split(F.translate(x, "\r\t", "  "), " ", -1).alias("words")))

    def smallest(words: Column) -> Column:
        pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.xxhash64(a, b))
        return F.array_min(F.zip_with(pairs, F.slice(words, 3, 1 << 30), lambda a, b: F.xxhash64(a, b)))

    return F.transform(split, lambda x: F.struct(x.key.alias("key"), F.size(x.words).alias("words"), smallest(x.words).alias("sketch")))


def _with_lists(pages: DataFrame, lists: DataFrame, by: str) -> DataFrame:
    """``pages`` with the list of their host from ``lists`` (site, list); a host's pages are dealt out by the column ``by``."""
    spread = lists.select("*", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    part = F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int")
    return pages.join(spread, F.col("host").eqNullSafe(F.col("site")) & (part == F.col("part")), "left").drop("site", "part")


def _frequent(counts: DataFrame, totals: DataFrame, max_ratio: float, min_pages: int, name: str) -> DataFrame:
    """(site, name): the lines of each host whose count ``n`` reaches ``min_pages`` and exceeds the ratio of its ``pages``."""
    found = counts.filter(F.col("n") >= min_pages).join(totals, F.col("host").eqNullSafe(F.col("site")))
    return found.filter(F.col("n") > max_ratio * F.col("pages")).groupBy("site").agg(F.collect_list("line").alias(name))


def boilerplate(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, bad): the hashes of each host's boilerplate lines.

    Every page's lines are counted, and copies and near copies count as one
    page.  First the lines that many pages share are found; what a page has
    besides them then tells whether it is a copy of another.
    """
    texts = pages.select("host", F.xxhash64("text").alias("page"), _described(F.col("text")).alias("lines")).groupBy("host", "page").agg(
        F.first("lines").alias("lines"))
    texts = stored(texts.withColumn("whole", F.array_min("lines.sketch")), "page-lines")

    wholes = texts.select("host", "whole").distinct().groupBy(F.col("host").alias("site")).agg(F.count(F.lit(1)).alias("pages"))
    on_pages = texts.select("host", F.explode(F.array_distinct("lines.key")).alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    shared = stored(_frequent(on_pages, wholes, max_ratio, min_pages, "shared"), "shared-lines")

    known = _with_lists(texts, shared, "page").withColumn("shared", F.coalesce("shared", F.array().cast("array<long>")))
    own = F.filter("lines", lambda x: ~F.array_contains("shared", x.key))
    split = known.select("host", "whole", own.alias("own"), F.array_intersect("lines.key", "shared").alias("common"))
    words = F.aggregate("own", F.lit(0), lambda n, x: n + x.words)
    content = F.when(words >= OWN_WORDS, F.array_min("own.sketch")).otherwise(F.col("whole"))
    # A null entry stands for the page itself, so one pass counts lines and pages.
    page = F.array(F.lit(None).cast("long"))
    seen = split.select("host", content.alias("content"), F.explode(F.coalesce(F.concat(page, "common"), page)).alias("line")).distinct()
    counts = stored(seen.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")), "lines")
    totals = counts.filter("line IS NULL").select(F.col("host").alias("site"), F.col("n").alias("pages"))
    return _frequent(counts.filter("line IS NOT NULL"), totals, max_ratio, min_pages, "bad")


def drop_boilerplate(
    pages: DataFrame, host: Column, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``pages`` with boilerplate lines cut out of ``text``, and ``n_lines`` and ``n_dropped`` appended.

    Lines are compared without surrounding blanks; blank lines always stay.
    Pages without a host form one group.  A null text stays null, with no
    lines.  A text that is all boilerplate becomes empty.
    """
    columns = pages.columns
    keyed = pages.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), host.alias("host"), F.col("text"))
    bad = stored(boilerplate(keyed.select("host", "text"), max_ratio, min_pages), "boilerplate")
    found = _with_lists(keyed, bad, "text")
    lines = _lines(F.col("text"))
    kept = F.when(F.col("bad").isNull(), lines).otherwise(F.filter(lines, lambda x: ~F.array_contains("bad", _key(x))))
    cut = found.select("row", lines.alias("all"), kept.alias("kept"))
    return cut.select(
        *[(F.array_join("kept", "\n") if c == "text" else F.col("row")[c]).alias(c) for c in columns],
        F.coalesce(F.size("all"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("all") - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without its source's boilerplate lines."""
    return drop_boilerplate(documents(spark, source_dir).select("doc_id", "source", "text"), F.col("source"))
