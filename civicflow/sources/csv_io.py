"""CSV copies that round-trip NULLs, quotes, line breaks, padding and microseconds.

Spark's CSV defaults trim whitespace and escape quotes with a backslash on
write; these helpers set the options that make a copy read back unchanged.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_WHOLE = r"^-?(0|[1-9][0-9]*)\z"
_DECIMAL = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_INFERRED = ("bigint", "double", "timestamp_ntz", "timestamp")

_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": NTZ_FORMAT,
    "timestampFormat": TS_FORMAT,
    "nullValue": "",
    "emptyValue": '""',
}

_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": NTZ_FORMAT,
    "timestampFormat": TS_FORMAT,
    "mode": "FAILFAST",
}


def csv_sink(df: DataFrame, path: str) -> None:
    """Write comma-separated CSV with a header and no index column, replacing ``path``.

    An empty string and NULL are both read back as NULL.
    """
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def inferred_types(text: DataFrame, keep_text: Collection[str] = ()) -> dict[str, tuple[str, int]]:
    """Type and number of non-empty values of every text column, from all values in one pass.

    The type is the first of bigint, double, timestamp_ntz and timestamp (a
    time ending in Z) that fits every non-empty value, else string. A number
    with a plus sign, white space around it or a leading zero, such as the
    postal code 07030, is text; so are the columns in ``keep_text``.
    """
    aggs = []
    for i, name in enumerate(text.columns):
        c = F.nullif(F.col(f"`{name}`"), F.lit(""))
        fits = (
            F.when(c.isNull(), None)
            .when(c.rlike(_WHOLE) & c.try_cast("bigint").isNotNull(), 0b0011)
            .when(c.rlike(_DECIMAL), 0b0010)
            .when(c.rlike(_TIME + r"\z") & c.try_cast("timestamp_ntz").isNotNull(), 0b0100)
            .when(c.rlike(_TIME + r"Z\z") & c.try_cast("timestamp").isNotNull(), 0b1000)
            .otherwise(0)
        )
        aggs += [F.bit_and(fits).alias(f"fits{i}"), F.count(c).alias(f"filled{i}")]
    found = text.agg(*aggs).first()
    types = {}
    for i, name in enumerate(text.columns):
        fits = 0 if name in keep_text else found[f"fits{i}"] or 0
        first = next((t for bit, t in enumerate(_INFERRED) if fits >> bit & 1), "string")
        types[name] = first, found[f"filled{i}"]
    return types


def typed(text: DataFrame, types: dict[str, tuple[str, int]]) -> DataFrame:
    """``text`` with every column cast to its inferred type; empty values become NULL."""
    return text.select(*[F.nullif(F.col(f"`{n}`"), F.lit("")).cast(t).alias(n) for n, (t, _) in types.items()])


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    infer: bool = False,
    keep_text: Collection[str] = (),
) -> DataFrame:
    """Read CSV written with a header; quoted fields may hold line breaks.

    With a schema the columns are typed by it; with ``infer`` by
    :func:`inferred_types`; otherwise every column is text.
    """
    reader = spark.read.options(**_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    text = reader.csv(path)
    return typed(text, inferred_types(text, keep_text)) if infer and schema is None else text


def land_raw(df: DataFrame, path: str) -> DataFrame:
    """Keep records untyped: every column as text, written as CSV at ``path``.

    Returns the landed text records as read back.
    """
    as_text = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    csv_sink(as_text, path)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in df.columns])
    return csv_scan(df.sparkSession, path, schema=schema)


def matrix_csv_roundtrip(matrix: DataFrame, path: str) -> DataFrame:
    """Write every matrix row with its label column first, then read it back
    with the matrix's own schema."""
    csv_sink(matrix, path)
    return csv_scan(matrix.sparkSession, path, schema=matrix.schema)
