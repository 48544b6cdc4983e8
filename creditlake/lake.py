"""Where jobs keep their tables, checkpoints and stream state.

Every job writes to a *lake*: a root folder on shared storage holding
``<layer>/<table>`` directories.  The root defaults to a fresh folder under
the session's ``spark.checkpoint.dir``, so a cluster's shared checkpoint
location is used and two runs never collide.  Pass an explicit ``root`` to
keep tables (and stream checkpoints) across runs.

Two kinds of table are supported:

* **Append tables** (``append_stream``): a Structured Streaming file sink at
  a fixed path.  Its ``_spark_metadata`` log makes the table readable both as
  a snapshot and as a stream by a downstream query.
* **Replaced tables** (``replace``): each write goes to a new version folder;
  a new, numbered ``_CURRENT`` file names it only after the write has
  committed, and the highest number counts.  Readers never see a half-written table and a failed rewrite
  leaves the previous version in place.
* **Merged tables** (``merge``): as replaced tables, but the rows are dealt into
  parts by their keys, and ``_CURRENT`` names one folder per part.  A merge reads
  and rewrites only the parts that its keys fall into.

Folders that earlier runs wrote are never deleted here.  ``superseded`` lists
those that no table names any more, for the storage's own clean-up.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_POINTER = "_CURRENT"
# Versions of a table that one run leaves in place: the current one, and the one that earlier frames may still read.
_KEPT_VERSIONS = 2
# The column by which the files of a merged table are foldered, and how many parts it has unless told otherwise.
_PART = "_part"
MERGE_PARTS = 64


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local-mode
    session without that setting falls back to a private temporary folder;
    on a cluster the setting is required, because a machine-local folder is
    not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder)"
            )
        root = tempfile.mkdtemp(prefix="creditlake-")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return jpath.getFileSystem(conf), jpath


def _newest(fs, jpath):
    """The numbered file that holds the current text of ``jpath``, and its number; (None, 0) if there is none."""
    folder, prefix = jpath.getParent(), jpath.getName() + "."
    found = (None, 0)
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        name = status.getPath().getName()
        number = name.removeprefix(prefix)
        if name.startswith(prefix) and number.isdigit() and int(number) > found[1]:
            found = status.getPath(), int(number)
    return found


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    # Each text is a new file with the next number and appears whole, by a rename.  Nothing is
    # deleted, so a crash at any moment leaves the old text or the new one.
    fs, jpath = _hadoop_fs(spark, path)
    draft = jpath.suffix("-" + uuid.uuid4().hex)
    out = fs.create(draft, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    number = _newest(fs, jpath)[1] + 1
    if not fs.rename(draft, jpath.suffix(f".{number}")):
        raise RuntimeError(f"{path} was changed by another job at the same time")


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _hadoop_fs(spark, path)
    newest = _newest(fs, jpath)[0]
    if newest is None and not fs.exists(jpath):
        return None
    jpath = newest or jpath
    stream = fs.open(jpath)
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


@dataclass
class Lake:
    """A set of named tables and stream checkpoints under one root."""

    spark: SparkSession
    root: str
    _written: dict[str, list[str]] = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "run") -> "Lake":
        """A new, empty lake under the session's checkpoint folder."""
        base = checkpoint_root(spark)
        return cls(spark, f"{base}/creditlake/{name}-{uuid.uuid4().hex[:12]}")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None, name: str = "run") -> "Lake":
        return cls.fresh(spark, name) if root is None else cls(spark, root.rstrip("/"))

    # -- locations -------------------------------------------------------
    def table_dir(self, table: str) -> str:
        return f"{self.root}/tables/{table.replace('.', '/')}"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query.replace('.', '/')}"

    def landing(self, feed: str) -> str:
        return f"{self.root}/landing/{feed}"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    # -- replaced tables -------------------------------------------------
    def current_path(self, table: str) -> str | None:
        """The first folder that holds the table now; None if it has none."""
        return next(iter(self.current_folders(table)), None)

    def current_folders(self, table: str) -> list[str]:
        """The folders that hold the table now: one, or one per part of a merged table."""
        pointer = _read_text(self.spark, f"{self.table_dir(table)}/{_POINTER}") or ""
        return [f"{self.table_dir(table)}/{line}" for line in pointer.split()]

    def has(self, table: str) -> bool:
        """Whether ``table`` is stored here, replaced or appended to."""
        return self.current_path(table) is not None or path_exists(self.spark, self.append_path(table))

    def replace(
        self,
        df: DataFrame,
        table: str,
        fmt: str = "parquet",
        partition_by: list[str] | None = None,
        comment: str | None = None,
        options: dict[str, str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the new version of ``table`` and return it as read back.

        Data and schema are both replaced.  The pointer moves only after the
        write job has committed, so a failure keeps the old version.  When one
        run replaces a table many times, as streams do, it deletes the versions
        that it wrote itself, except for the last two.
        """
        self._switch(table, self._write_version(df, table, fmt, partition_by, comment, options))
        return self.read(table, fmt=fmt, schema=df.schema)

    def replace_together(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables, none before the new versions of all are complete."""
        written = {table: self._write_version(df, table) for table, df in tables.items()}
        for table, version in written.items():
            self._switch(table, version)
        return {table: self.read(table) for table in tables}

    def _write_version(self, df: DataFrame, table: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                       comment: str | None = None, options: dict[str, str] | None = None) -> str:
        version = f"v-{uuid.uuid4().hex[:16]}"
        target = f"{self.table_dir(table)}/{version}"
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save(target)
        if comment is not None:
            _write_text(self.spark, f"{target}/_COMMENT", comment)
        return version

    def _switch(self, table: str, version: str) -> None:
        _write_text(self.spark, f"{self.table_dir(table)}/{_POINTER}", version)
        self._drop_own_versions(table, f"{self.table_dir(table)}/{version}")

    def _drop_own_versions(self, name: str, newest: str) -> None:
        """Delete what this run wrote for ``name`` before its last versions."""
        written = self._written.setdefault(name, [])
        written.append(newest)
        while len(written) > _KEPT_VERSIONS:
            fs, folder = _hadoop_fs(self.spark, written.pop(0))
            fs.delete(folder, True)

    def merge(
        self,
        updates: DataFrame,
        table: str,
        keys: list[str],
        combine: Callable[[DataFrame | None, DataFrame], DataFrame],
        parts: int = MERGE_PARTS,
    ) -> DataFrame:
        """Merge ``updates`` into ``table`` and return the table.

        ``combine(current, updates)`` gives the new rows from the current rows, or
        None, and the new ones; it must treat each key by itself.  Only parts that
        hold a key of ``updates`` are read and written.  The number of parts is
        fixed by the first merge.
        """
        root, before, old = self.table_dir(table), None, {}
        for folder in self.current_folders(table):
            _, is_part, number = folder.rpartition(f"/{_PART}=")
            if is_part:
                old[int(number)] = folder
        stored_parts = _read_text(self.spark, f"{root}/_PARTS")
        if stored_parts is None:
            _write_text(self.spark, f"{root}/_PARTS", str(parts))
        part = F.pmod(F.xxhash64(*[F.col(key) for key in keys]), F.lit(int(stored_parts or parts))).cast("int")
        if old:
            touched = {row[0] for row in updates.select(part).distinct().collect()}
            reread = [folder for number, folder in old.items() if number in touched]
            before = self.spark.read.schema(updates.schema).parquet(*reread) if reread else None
        else:  # The first merge writes every part, also of a table that was replaced as a whole before.
            touched = set(range(int(stored_parts or parts)))
            before = self.read(table) if self.current_folders(table) else None
        if touched:
            version = f"v-{uuid.uuid4().hex[:16]}"
            merged = combine(before, updates).withColumn(_PART, part)
            merged.hint("rebalance", _PART).write.partitionBy(_PART).parquet(f"{root}/{version}")
            new = {int(name.split("=")[1]): f"{version}/{name}" for name in self._folders(f"{root}/{version}", f"{_PART}=")}
            kept = {number: folder.removeprefix(f"{root}/") for number, folder in old.items() if number not in touched}
            _write_text(self.spark, f"{root}/{_POINTER}", "\n".join((kept | new).values()))
            for number, folder in new.items():
                self._drop_own_versions(f"{table}/{number}", f"{root}/{folder}")
        if not self.current_folders(table):
            return self.spark.createDataFrame([], updates.schema)
        return self.read(table, schema=updates.schema)

    def _folders(self, path: str, prefix: str, before_ms: float = float("inf")) -> list[str]:
        """Names of the folders in ``path`` that start with ``prefix`` and have not changed since ``before_ms``."""
        fs, folder = _hadoop_fs(self.spark, path)
        found = fs.listStatus(folder) if fs.exists(folder) else []
        return sorted(s.getPath().getName() for s in found
                      if s.getPath().getName().startswith(prefix) and s.getModificationTime() <= before_ms)

    def superseded(self, table: str, older_than_days: float = 7.0) -> list[str]:
        """Folders of ``table`` written at least so long ago that the table no longer names."""
        root, current = self.table_dir(table), set(self.current_folders(table))
        limit = (time.time() - older_than_days * 86_400) * 1000
        found = []
        for version in self._folders(root, "v-", limit):
            parts = self._folders(f"{root}/{version}", f"{_PART}=", limit)
            found += [f"{root}/{version}/{name}" for name in parts] or [f"{root}/{version}"]
        return [folder for folder in found if folder not in current]

    def publish(self, table: str) -> DataFrame:
        """Name the current version of ``table`` in the session's catalog, with its comment.

        ``gold.scores`` can then be queried in SQL.  Publishing again moves the
        name to the newest version.  A name that belongs to a managed table or a
        view is left alone and raises an error.
        """
        catalog, database = self.spark.catalog, table.split(".")[0]
        folder = f"{self.root}/catalog/{database}".replace("'", "\\'")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}'")
        if catalog.tableExists(table):
            if catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} is already the name of something that this lake did not publish")
            self.spark.sql(f"DROP TABLE {table}")
        catalog.createTable(table, path=self.current_path(table), source="parquet", description=self.comment(table) or "")
        return self.spark.table(table)

    def comment(self, table: str) -> str | None:
        path = self.current_path(table)
        return None if path is None else _read_text(self.spark, f"{path}/_COMMENT")

    def read(self, table: str, fmt: str = "parquet", schema=None) -> DataFrame:
        """Snapshot of a replaced table, or of an append table if never replaced."""
        folders = self.current_folders(table)
        reader = self.spark.read.format(fmt)
        if schema is not None and (fmt != "parquet" or len(folders) > 1):
            reader = reader.schema(schema)
        return reader.load(folders or f"{self.table_dir(table)}/data")

    # -- append tables ---------------------------------------------------
    def append_path(self, table: str) -> str:
        return f"{self.table_dir(table)}/data"

    def append_stream(
        self,
        stream: DataFrame,
        table: str,
        query: str | None = None,
        output_mode: str = "append",
        available_now: bool = True,
        every: str = "1 minute",
    ) -> StreamingQuery:
        """Append a stream to ``table`` through a checkpointed file sink.

        With ``available_now`` (the default) the query processes what has
        arrived and stops; rerunning it later resumes from the checkpoint
        without repeating or losing rows.  Otherwise the query keeps
        running, starting a micro-batch ``every`` interval, and is returned
        running.
        """
        writer = (
            stream.writeStream.format("parquet")
            .outputMode(output_mode)
            .option("path", self.append_path(table))
            .option("checkpointLocation", self.checkpoint(query or table))
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
        q = writer.start()
        if available_now:
            q.awaitTermination()
        return q

    def stream(self, table: str, schema) -> DataFrame:
        """Rows appended to an append table, read as a stream."""
        return self.spark.readStream.schema(schema).parquet(self.append_path(table))

    def snapshot(self, table: str, schema=None) -> DataFrame:
        """All rows appended so far; ``schema`` lets an empty table be read."""
        path = self.append_path(table)
        if schema is None:
            return self.spark.read.parquet(path)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text on any Hadoop file system; readers see the old text or the new one."""
    _write_text(spark, path, text)


def read_text(spark: SparkSession, path: str) -> str | None:
    return _read_text(spark, path)
