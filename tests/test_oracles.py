"""Each job against the DuckDB statement that states what it returns.

A job ``name`` in a plan module has its statement beside it as the
constant ``NAME_SQL``; both run over the same tables.
"""

from __future__ import annotations

import pytest

from civicflow.plans import buildings, cities, cleaning, delivery, placement, reports, site
from civicflow.streaming import jobs as streaming
from conftest import ODD, SF01, assert_matches_sql

MODULES = [buildings, cities, reports, site, cleaning, delivery, placement, streaming]
CASES = [
    (m, n[: -len("_SQL")].lower())
    for m in MODULES
    for n in sorted(vars(m))
    if n.endswith("_SQL") and not n.startswith("_")
]
ORDERED = {"share_by_borough", "share_by_month", "share_by_quarter", "share_by_year", "top_zip_codes",
           "sort_newest_first", "preview_closed", "top_cells", "year_matrix_preview", "top_types_in_year",
           "top_buildings", "export_and_verify", "radius_year_counts"}


@pytest.mark.parametrize("tables_dir", [SF01, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_statement(spark, module, name, tables_dir):
    job = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir, ordered=name in ORDERED)
