"""Compare a Spark result with the same computation written as DuckDB SQL."""

import datetime
import math
import os

import duckdb

TABLES = [
    "loan_applications", "loan_updates", "customer_profiles", "customer_updates",
    "transaction_messages", "transaction_updates", "risk_scores", "score_pages",
    "billing_usage", "storage_metrics", "audit_log", "query_history",
]


def duck(source_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, source_dir, sql, columns=None):
    cols, expected = duck(source_dir, sql)
    columns = columns or cols
    actual = [tuple(r[c] for c in columns) for r in spark_df.select(*columns).collect()]
    idx = [cols.index(c) for c in columns]
    expected = [tuple(r[i] for i in idx) for r in expected]
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
