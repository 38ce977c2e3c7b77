"""Stream sources, runners and idempotent per-batch sinks."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicflow.schema import PAGES_SCHEMA, RAW_SCHEMA

EPOCH_NTZ = "1970-01-01 00:00:00"
#: Empty file that marks a batch's folder as completely written.
_WRITTEN = "_WRITTEN"


def _file_stream(
    spark: SparkSession, schema: T.StructType, folder: str, pattern: str | None, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def extract_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Raw extract rows arriving as Parquet files in ``folder`` (only file
    names matching ``pattern``, when given), oldest file first."""
    return _file_stream(spark, RAW_SCHEMA, folder, pattern, files_per_batch)


def pages_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Delivery page attempts arriving as Parquet files in ``folder``."""
    return _file_stream(spark, PAGES_SCHEMA, folder, pattern, files_per_batch)


def table_stream(spark: SparkSession, schema: T.StructType, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a table folder as a stream, be it one file or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{tables_dir}/{name}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return _file_stream(spark, schema, path.toString(), None, None)
    return _file_stream(spark, schema, tables_dir, f"{name}.parquet", None)


def newest_batch(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """The folder of the last batch completely written under ``table``, or the last before ``before``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return None
    found = []
    for status in files.listStatus(path):
        name = status.getPath().getName()
        # Spark's own marker counts too, for tables written before this library set one.
        done = (spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), m) for m in (_WRITTEN, "_SUCCESS"))
        if name.startswith("batch_id=") and any(map(files.exists, done)):
            found.append(int(name.partition("=")[2]))
    found = [b for b in found if before is None or b < before]
    return batch_path(table, max(found)) if found else None


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch's folder, replacing an earlier try, and mark it complete last.

    The marker doesn't depend on Spark's ``_SUCCESS`` files, which a cluster may switch off.
    """
    folder = batch_path(table, batch_id)
    df.write.mode("overwrite").parquet(folder)
    marker = df.sparkSession._jvm.org.apache.hadoop.fs.Path(folder, _WRITTEN)
    marker.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).create(marker).close()


def run_available(query: StreamingQuery) -> None:
    """Wait until the query has processed everything available, then fail
    loudly if it stopped with an error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")


def as_instant(ntz: Column | str) -> Column:
    """Zone-less wall-clock time as the instant with that UTC wall clock;
    independent of the session time zone. Watermarks need an instant."""
    c = F.col(ntz) if isinstance(ntz, str) else ntz
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), c)
    return F.timestamp_micros(micros)


def as_wall_clock(instant: Column | str) -> Column:
    """Inverse of :func:`as_instant`."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def batch_path(table: str, batch_id: int) -> str:
    """Folder of one micro-batch's output; rewriting it on replay is idempotent."""
    return os.path.join(table, f"batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Union of every batch folder under ``table``, without the batch column."""
    try:
        return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())
    except Exception as err:  # no batch has written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
