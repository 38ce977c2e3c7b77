"""Parquet tables in a folder, the shared work folder, and schema listing."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name, local (``t``) or catalog-qualified (``cat.db.t``)."""
    return spark.table(name)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def table_replace(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Materialize ``df`` once as the table at ``path``, replacing any earlier
    one, and return the table as read back (its lineage starts at the files)."""
    parquet_sink(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def named_table_replace(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` readable as the catalog table ``name``, in place of an earlier one.

    Rows go to a new folder first; only then does the name move to it. A failed
    write therefore leaves the earlier table as it was. The name becomes a view
    over the folder, and earlier folders stay for readers that still use them.

    The earlier table may be of any kind. A view is replaced in one step. A
    table that holds its own rows is kept as ``<name>_replaced_<id>``, so that
    nothing is deleted that this call did not write; it gets its name back if
    the new one can't be made. A temporary view would hide the new table and goes.
    """
    spark = df.sparkSession
    path = work_path(spark, "named", unique=True)
    df.write.parquet(path)
    full = name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
    aside = None
    if spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType != "VIEW":
        aside = f"{full}_replaced_{uuid.uuid4().hex[:8]}"
        spark.sql(f"ALTER TABLE {full} RENAME TO {aside}")
    try:
        spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT * FROM parquet.`{path}`")
    except Exception:
        if aside:
            spark.sql(f"ALTER TABLE {aside} RENAME TO {full}")
        raise
    if full != name:
        spark.catalog.dropTempView(name)
    return spark.table(name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` as the session names it. Only a local
    session without one gets a fresh folder of its own; a cluster session
    must name a shared one.
    """
    base = spark.conf.get(_CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_CONF} to a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="civicflow-")
        spark.conf.set(_CHECKPOINT_CONF, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared folder; ``unique`` appends a fresh run id."""
    segs = ["civicflow", *parts]
    if unique:
        segs.append(uuid.uuid4().hex[:12])
    return os.path.join(shared_dir(spark), *segs)


def describe_columns(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per column of ``schema``: position from 1, name, Spark SQL type."""
    rows = [
        (i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields, start=1)
    ]
    return spark.createDataFrame(
        rows, "column_position int, column_name string, data_type string"
    )
