"""Pages of the historic credit-score API.

A page is read from page 1 upwards.  Its content is the body of a
successful (HTTP 200) attempt; failed attempts are retried and never end
the scan.  The scan stops at the first page number with no successful
attempt or with an empty ``scores`` list.

``score_entries`` works on a log of page responses (page, attempt,
http_status, body), so the stop rule is a distributed anti-join rather than
a loop on the driver: the first missing page is the smallest ``p`` such that
page ``p`` is not readable, found among page 1 and the successors of
readable pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake import schemas


def readable_pages(responses: DataFrame) -> DataFrame:
    """(page, scores) of each page with a successful, non-empty response.

    When several attempts succeed, the earliest attempt is used.
    """
    ok = responses.filter(F.col("http_status") == 200).select(
        "page", "attempt", F.from_json("body", schemas.SCORE_PAGE_BODY).alias("b")
    )
    ok = ok.filter(F.col("b.scores").isNotNull() & (F.size("b.scores") > 0))
    return ok.groupBy("page").agg(F.min_by(F.col("b.scores"), F.col("attempt")).alias("scores"))


def first_unreadable_page(pages: DataFrame) -> F.Column:
    """Scalar subquery: the first page number the scan cannot read."""
    spark = pages.sparkSession
    candidates = spark.range(1, 2).select(F.col("id").alias("page")).unionByName(
        pages.select((F.col("page") + 1).alias("page"))
    )
    gaps = candidates.join(pages.select("page"), "page", "left_anti")
    return gaps.agg(F.min("page")).scalar()


def score_entries(responses: DataFrame) -> DataFrame:
    """One row per score entry of every page read: page, position and its fields."""
    pages = readable_pages(responses)
    read = pages.filter(F.col("page") < first_unreadable_page(pages))
    entries = read.select("page", F.posexplode("scores").alias("position", "e"))
    return entries.select(
        "page",
        F.col("position").cast("int").alias("position"),
        F.col("e.customer_id").alias("customer_id"),
        F.col("e.score").alias("score"),
        F.col("e.bureau").alias("bureau"),
        F.col("e.as_of").alias("as_of"),
    )
