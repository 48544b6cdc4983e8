"""Live partner APIs read by Spark on executors.

``paged_api`` (batch) reads a paged JSON API: page 1, 2, ... until the first
empty page.  The driver only locates the last page, by doubling and then
bisection (a logarithmic number of requests); executors then fetch page
ranges in parallel.  That search can miss an empty page between filled ones, so
a task that meets one says so in a row without a position, and
``before_first_empty_page`` leaves out what lies behind it.  A failed request is
retried with backoff and raises once retries are exhausted, so an outage never
passes for the end of the data.

``api_changes`` (stream) reads records changed since a cursor.  The cursor
is the stream's offset, so the query checkpoint stores it between runs.
Each micro-batch covers the changes up to the moment it is planned, less
``settle_seconds`` for records that the API shows late, and splits that time
over ``tasks`` requests.  They carry ``updated_since`` and ``updated_until``; if
the API ignores the second, the reader leaves out what other tasks read.

Both take the endpoint and an optional bearer token as options.  A
``fetcher`` option (``"package.module:function"``) replaces the HTTP call,
for example to read recorded responses.
"""

from __future__ import annotations

import datetime
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from creditlake import schemas


def http_fetch(url: str, params: dict, token: str | None = None, timeout: float = 30.0) -> tuple[int, str]:
    """GET ``url`` with query ``params``; returns (status, body text)."""
    query = urllib.parse.urlencode(params)
    request = urllib.request.Request(f"{url}?{query}" if query else url)
    if token:
        request.add_header("Authorization", f"Bearer {token}")
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def _fetcher(spec: str | None):
    if not spec:
        return http_fetch
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def _items(body, name: str) -> list:
    """The list ``name`` of a reply, or the reply itself if it is a list."""
    found = body.get(name) if isinstance(body, dict) else body
    if not isinstance(found, list):
        raise ValueError(f"the reply has no list {name!r}")
    return found


def _call(options: dict, params: dict, items: str) -> list:
    """One request with retries; the list ``items`` of the first reply that has one."""
    fetch = _fetcher(options.get("fetcher"))
    retries = int(options.get("retries", "4"))
    backoff = float(options.get("backoff_seconds", "1.0"))
    last = None
    for attempt in range(retries + 1):
        try:
            status, body = fetch(options["url"], params, options.get("token"))
            if status == 200 and body:
                return _items(json.loads(body), items)
            last = f"HTTP {status}"
        except (OSError, ValueError) as err:
            last = repr(err)
        if attempt < retries:
            time.sleep(backoff * (2**attempt))
    raise RuntimeError(f"request {params} to {options['url']} failed after {retries + 1} attempts: {last}")


def _convert(value, kind: T.DataType):
    """A JSON value as the Python value Spark expects for ``kind``; wrong kinds give None."""
    if value is None:
        return None
    if isinstance(kind, T.StringType):
        return value if isinstance(value, str) else None
    if isinstance(kind, (T.LongType, T.IntegerType)):
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    if isinstance(kind, T.DoubleType):
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    if isinstance(kind, T.DateType):
        try:
            return datetime.date.fromisoformat(value)
        except (TypeError, ValueError):
            return None
    if isinstance(kind, T.TimestampType):
        try:
            parsed = datetime.datetime.fromisoformat(value.replace("Z", "+00:00"))
        except (AttributeError, ValueError):
            return None
        return parsed if parsed.tzinfo else parsed.replace(tzinfo=datetime.timezone.utc)
    return value


def _time(text: str) -> datetime.datetime:
    found = _convert(text, T.TimestampType())
    if found is None:
        raise ValueError(f"{text!r} is not a time, so the change cannot be placed")
    return found


def _text(time: datetime.datetime) -> str:
    return time.astimezone(datetime.timezone.utc).isoformat().replace("+00:00", "Z")


def _record_batch(rows: list[tuple], schema: T.StructType):
    """Rows as one Arrow record batch, so Spark receives them as a column batch."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    columns = list(zip(*rows)) if rows else [[] for _ in schema.fields]
    return pa.RecordBatch.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(columns, arrow)], schema=arrow)


# -- paged batch source ---------------------------------------------------------

@dataclass
class PageRange(InputPartition):
    start: int
    end: int  # exclusive


PAGE_ENTRY = T.StructType(
    [T.StructField("page", T.LongType()), T.StructField("position", T.IntegerType())]
    + list(schemas.SCORE_PAGE_BODY["scores"].dataType.elementType.fields)
)


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.options = dict(options)
        self.schema = schema
        self.items = self.options.get("items", "scores")

    def _entries(self, page: int) -> list:
        return _call(self.options, {"page": page}, self.items)

    def last_page(self) -> int:
        """A non-empty page that an empty one follows (0 when page 1 is empty)."""
        if not self._entries(1):
            return 0
        low, high = 1, 2
        while self._entries(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._entries(mid):
                low = mid
            else:
                high = mid
        return low

    def partitions(self):
        last = self.last_page()
        step = max(1, int(self.options.get("pages_per_task", "50")))
        ranges = [PageRange(a, min(a + step, last + 1)) for a in range(1, last + 1, step)]
        return ranges or [PageRange(1, 1)]

    def read(self, partition: PageRange):
        """One Arrow batch per page, up to the first empty one, which gives a row without a position."""
        fields = [f for f in self.schema.fields if f.name not in ("page", "position")]
        for page in range(partition.start, partition.end):
            rows = []
            for position, item in enumerate(self._entries(page)):
                item = item if isinstance(item, dict) else {}
                rows.append((page, position, *[_convert(item.get(f.name), f.dataType) for f in fields]))
            yield _record_batch(rows or [(page, None, *[None] * len(fields))], self.schema)
            if not rows:
                return


def before_first_empty_page(entries: DataFrame) -> DataFrame:
    """The entries of the pages before the first empty one.  ``entries`` should be stored, as it is read twice."""
    empty = entries.filter("position IS NULL").agg(F.min("page")).scalar()
    return entries.filter(F.col("position").isNotNull() & F.coalesce(F.col("page") < empty, F.lit(True)))


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api").option("url", ...).load()``."""

    @classmethod
    def name(cls):
        return "paged_api"

    def schema(self):
        return PAGE_ENTRY

    def reader(self, schema):
        return PagedApiReader(self.options, schema)


# -- changes-since-cursor stream source -------------------------------------------

@dataclass
class CursorRange(InputPartition):
    start: str
    end: str


class ApiChangesReader(DataSourceStreamReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.options = dict(options)
        self.schema = schema
        self.cursor_field = self.options.get("cursor_field", "risk_score_timestamp")
        self.since = self.options.get("updated_since", "1970-01-01T00:00:00Z")
        self.items = self.options.get("items", "records")

    def initialOffset(self) -> dict:
        return {"cursor": self.since}

    def latestOffset(self) -> dict:
        settle = datetime.timedelta(seconds=float(self.options.get("settle_seconds", "0")))
        return {"cursor": _text(max(datetime.datetime.now(datetime.timezone.utc) - settle, _time(self.since)))}

    def partitions(self, start: dict, end: dict):
        first, last = _time(start["cursor"]), _time(end["cursor"])
        tasks = max(1, int(self.options.get("tasks", "8")))
        cuts = [_text(first + (last - first) * i / tasks) for i in range(tasks)] + [end["cursor"]]
        return [CursorRange(a, b) for a, b in zip(cuts, cuts[1:]) if _time(a) < _time(b)]

    def read(self, partition: CursorRange):
        """The changes after ``start``, up to and with ``end``, as one Arrow batch."""
        rows, first, last = [], _time(partition.start), _time(partition.end)
        for record in _call(self.options, {"updated_since": partition.start, "updated_until": partition.end}, self.items):
            if first < _time(record[self.cursor_field]) <= last:
                rows.append(tuple(_convert(record.get(f.name), f.dataType) for f in self.schema.fields))
        if rows:
            yield _record_batch(rows, self.schema)

    def commit(self, end: dict) -> None:
        return None


class ApiChangesDataSource(DataSource):
    """``spark.readStream.format("api_changes").option("url", ...).load()``."""

    @classmethod
    def name(cls):
        return "api_changes"

    def schema(self):
        return schemas.RISK

    def streamReader(self, schema):
        return ApiChangesReader(self.options, schema)


def register(spark: SparkSession) -> None:
    """Make ``paged_api`` and ``api_changes`` available as formats in this session."""
    spark.dataSource.register(PagedApiDataSource)
    spark.dataSource.register(ApiChangesDataSource)
