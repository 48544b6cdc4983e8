"""Batch and streaming readers for landed feed files and stored tables."""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditlake.lake import read_text, write_text


def table_path(source_dir: str, name: str) -> str:
    """Location of a table stored as ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Snapshot of a stored table, read with the declared schema if there is one.

    Columns the schema does not name are pruned at the scan; columns it
    names but the table lacks come back null.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def read_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json", **options) -> DataFrame:
    """Batch-load a folder of feed files with a declared schema (no inference)."""
    return spark.read.format(fmt).schema(schema).options(**options).load(path)


def _stream_path(spark: SparkSession, path: str) -> str:
    # A file stream watches a folder.  A single stored file is watched
    # through a glob that matches only itself.
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    fs = fs_path.getFileSystem(conf)
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def stream_files(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "json",
    max_files_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """Stream newly arrived files of a feed with a declared schema.

    The query's checkpoint remembers which files were processed, so a
    restart picks up only new arrivals.
    """
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(_stream_path(spark, path))


def stream_table(spark: SparkSession, source_dir: str, name: str, schema: T.StructType, **options) -> DataFrame:
    """Stream a stored table's files (a landed feed) with a declared schema."""
    return stream_files(spark, table_path(source_dir, name), schema, fmt="parquet", **options)


def infer_schema(spark: SparkSession, path: str, schema_location: str, fmt: str = "json") -> T.StructType:
    """Infer a feed's columns and types once and keep them for restarts.

    The first call infers from every record (a distributed pass over the
    feed) and stores the schema as JSON at ``schema_location``; later calls
    return the stored schema, so a restarted stream reads the feed the same
    way even if newer files would infer differently.  Whole JSON numbers
    become ``bigint``, other numbers ``double``, ISO-8601 text ``timestamp``.
    """
    stored_at = posixpath.join(schema_location, "schema.json")
    stored = read_text(spark, stored_at)
    if stored is not None:
        return T.StructType.fromJson(json.loads(stored))
    inferred = (
        spark.read.format(fmt)
        .option("inferTimestamp", "true")
        .option("prefersDecimal", "false")
        .option("samplingRatio", "1.0")
        .option("dropFieldIfAllNull", "true")
        .load(path)
        .schema
    )
    inferred = T.StructType([f for f in inferred.fields if f.name != "_corrupt_record"])
    write_text(spark, stored_at, inferred.json())
    return inferred


def stream_inferred(spark: SparkSession, path: str, schema_location: str, fmt: str = "json") -> DataFrame:
    """Stream a feed with the schema inferred once and kept at ``schema_location``."""
    return stream_files(spark, path, infer_schema(spark, path, schema_location, fmt), fmt=fmt)


def schema_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """(column_name, data_type) rows describing a schema."""
    rows = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string")
