"""Partitioned extract from an open-data (SODA) API as a Spark data source.

The time range is cut into slices; each slice is one input partition,
fetched on an executor page by page until a short page comes back. Slices
are half-open ``[start, end)`` except the last, which is closed, so the
union equals one ``BETWEEN start AND end`` query and a row on a boundary is
read once. Any status other than 200 fails the task, and with it the job.

Rows come back as text, one column per requested field; typing is a Spark
step afterwards (:func:`civicflow.sources.pages.type_raw_records`).
The app token travels in a request header, never in the URL.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from civicflow.schema import RAW_NAMES

Fetch = Callable[[str, dict[str, str]], tuple[int, str]]

# The reader runs in Python workers; ship this module by value so executors
# need only the standard library, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_fetch(url: str, headers: dict[str, str]) -> tuple[int, str]:
    """GET ``url``; returns (status, body text)."""
    req = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=120) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def _fmt(t: dt.datetime) -> str:
    return t.isoformat()  # with fractions of a second, if any


def slice_bounds(start: dt.datetime, end: dt.datetime, step: dt.timedelta) -> list[tuple[dt.datetime, dt.datetime, bool]]:
    """(lo, hi, closed) slices covering [start, end]; only the last is closed."""
    out, lo = [], start
    while lo < end:
        hi = min(lo + step, end)
        out.append((lo, hi, hi == end))
        lo = hi
    if not out:
        out.append((start, end, True))
    return out


def soql_params(columns: list[str], time_col: str, lo: dt.datetime, hi: dt.datetime, closed: bool,
                category: str | None, limit: int, offset: int) -> dict[str, str]:
    """Query parameters for one page of one slice, ordered for stable paging."""
    op = "<=" if closed else "<"
    where = f"{time_col} >= '{_fmt(lo)}' AND {time_col} {op} '{_fmt(hi)}'"
    if category:
        quoted = category.replace("'", "''")
        where += f" AND caseless_one_of(complaint_type, '{quoted}')"
    return {
        "$select": ",".join(columns),
        "$where": where,
        "$order": f"{time_col} DESC NULL FIRST,:id",
        "$limit": str(limit),
        "$offset": str(offset),
    }


class _Slice(InputPartition):
    def __init__(self, lo: str, hi: str, closed: bool):
        super().__init__((lo, hi, closed))
        self.lo, self.hi, self.closed = lo, hi, closed


def open_data_source(fetch: Fetch = http_fetch) -> type[DataSource]:
    """A data source class bound to ``fetch`` (the HTTP client by default).

    Register it with ``spark.dataSource.register(open_data_source())`` and
    read with ``spark.read.format("civicflow_open_data").options(...)``;
    options: ``endpoint``, ``start``, ``end``, ``slice_hours``, ``page_size``,
    ``columns`` (comma list), ``time_column``, ``category``, ``token``.
    """

    class OpenDataReader(DataSourceReader):
        def __init__(self, options: dict[str, str], schema: T.StructType):
            self.options = options
            self.columns = [f.name for f in schema.fields]

        def partitions(self):
            start = dt.datetime.fromisoformat(self.options["start"])
            end = dt.datetime.fromisoformat(self.options["end"])
            step = dt.timedelta(hours=float(self.options.get("slice_hours", "24")))
            return [_Slice(_fmt(lo), _fmt(hi), closed) for lo, hi, closed in slice_bounds(start, end, step)]

        def read(self, partition: _Slice) -> Iterator[tuple]:
            o = self.options
            limit = int(o.get("page_size", "50000"))
            headers = {"User-Agent": "civicflow"}
            if o.get("token"):
                headers["X-App-Token"] = o["token"]
            lo, hi = dt.datetime.fromisoformat(partition.lo), dt.datetime.fromisoformat(partition.hi)
            offset = 0
            while True:
                params = soql_params(self.columns, o.get("time_column", "created_date"), lo, hi,
                                     partition.closed, o.get("category"), limit, offset)
                url = f"{o['endpoint']}?{urllib.parse.urlencode(params)}"
                status, body = fetch(url, headers)
                if status != 200:
                    raise RuntimeError(f"slice {partition.lo}..{partition.hi} offset {offset}: HTTP {status}")
                reader = csv.reader(io.StringIO(body, newline=""))
                header = next(reader, None)
                n = 0
                for rec in reader:
                    if not rec:
                        continue
                    n += 1
                    row = dict(zip(header, rec))
                    yield tuple((row.get(c) or None) for c in self.columns)
                if n < limit:
                    return
                offset += limit

    class OpenDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "civicflow_open_data"

        def schema(self) -> T.StructType:
            cols = self.options.get("columns")
            names = cols.split(",") if cols else RAW_NAMES[:41]
            return T.StructType([T.StructField(n, T.StringType(), True) for n in names])

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return OpenDataReader(dict(self.options), schema)

    return OpenDataSource


def api_extract(
    spark: SparkSession,
    endpoint: str,
    start: str,
    end: str,
    columns: list[str] | None = None,
    category: str | None = None,
    token: str | None = None,
    slice_hours: float = 24.0,
    page_size: int = 50_000,
    fetch: Fetch = http_fetch,
) -> DataFrame:
    """Text rows of every record with ``start <= created_date <= end`` (and
    the category, ignoring case, when given), one partition per slice."""
    spark.dataSource.register(open_data_source(fetch))
    opts = {"endpoint": endpoint, "start": start, "end": end, "slice_hours": str(slice_hours),
            "page_size": str(page_size)}
    if columns:
        opts["columns"] = ",".join(columns)
    if category:
        opts["category"] = category
    if token:
        opts["token"] = token
    return spark.read.format("civicflow_open_data").options(**opts).load()
