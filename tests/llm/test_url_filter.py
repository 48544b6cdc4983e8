"""The dated block list on a few captures and entries made up for the test."""

import datetime

from creditlake.llm.url_filter import judge_captures


def day(n):
    return datetime.datetime(2024, 1, n)


def test_captures_are_judged_by_the_list_of_their_time(spark):
    entries = [("Bad.example", day(5), True), ("bad.example", day(10), False), ("bad.example", day(20), True),
               ("sub.bad.example", day(8), True), ("bad.example", day(5), True), (None, day(1), True), ("x.example", None, True)]
    captures = [
        (1, "http://bad.example/a", day(4), False), (2, "http://bad.example/a", day(5), True),
        (3, "https://user@www.BAD.example:80/", day(9), True), (4, "http://bad.example", day(10), False),
        (5, "http://a.sub.bad.example/", day(12), True), (6, "http://notbad.example/", day(9), False),
        (7, "http://bad.example./", day(25), True), (8, None, day(9), False), (9, "no address", day(9), False),
        (10, "http://bad.example/a", None, False), (2, "http://bad.example/a", day(5), True),
    ]
    pages = spark.createDataFrame([c[:3] for c in captures], "page_id long, url string, fetched_at timestamp")
    listed = spark.createDataFrame(entries, "domain string, changed_at timestamp, listed boolean")
    judged = judge_captures(pages, listed)
    assert sorted((r.page_id, r.blocked) for r in judged.collect()) == sorted((c[0], c[3]) for c in captures)
    assert not any(r.blocked for r in judge_captures(pages, listed.limit(0)).collect())
    assert judge_captures(pages.limit(0), listed).count() == 0
