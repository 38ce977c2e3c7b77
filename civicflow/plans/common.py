"""Inputs, defaults and output locations shared by the jobs."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators.clean import clean_requests
from civicflow.operators.geo import NoPoints, geo_points, hotspot, require_rows
from civicflow.sources.tables import read_table, work_path

EXTRACT = "request_extract"
HISTORY = "request_history"
PAGES = "extract_pages"
SECOND_CITY = "second_city_requests"


@dataclass(frozen=True)
class Params:
    """The analysis the jobs run by default: 2024 elevator requests, the
    densest Manhattan cell as site, one mile around it, ranked on 2022."""

    category: str = "elevator"
    year: int = 2024
    borough: str = "MANHATTAN"
    point_type: str = "elevator"
    digits: int = 3
    miles: float = 1.0
    rank_year: str = "2022"
    years: tuple[str, ...] = tuple(str(y) for y in range(2010, 2024))


DEFAULT = Params()


def extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXTRACT)


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HISTORY)


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAGES)


def clean(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    return clean_requests(extract(spark, tables_dir), p.category, p.year)


def points(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    return geo_points(clean(spark, tables_dir, p), p.borough, p.point_type)


@dataclass(frozen=True)
class Site:
    lat_bin: float
    lon_bin: float
    complaints_in_bin: int
    lat: float
    lon: float


def find_site(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> Site:
    """The hotspot cell and its unrounded centroid, fetched as one row.

    Fails when there are no points. The site becomes literals downstream, so
    the history scan can skip data outside the radius box.
    """
    row = hotspot(points(spark, tables_dir, p), p.digits).first()
    if row is None:
        raise NoPoints("no points to analyse")
    return Site(row.lat_bin, row.lon_bin, int(row.complaints_in_bin), row.avg_lat, row.avg_lon)


def output_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Where ``job`` writes its tables for the inputs in ``tables_dir``.

    Stable across runs, so a rerun replaces the earlier output.
    """
    absolute = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
    tag = os.path.basename(absolute.rstrip("/")) or "tables"
    digest = hashlib.sha1(absolute.encode()).hexdigest()[:8]
    return work_path(spark, "out", f"{tag}-{digest}", job)


__all__ = [
    "DEFAULT",
    "SECOND_CITY",
    "Params",
    "Site",
    "clean",
    "extract",
    "find_site",
    "history",
    "output_dir",
    "pages",
    "points",
    "require_rows",
]
