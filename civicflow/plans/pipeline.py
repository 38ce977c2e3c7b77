"""The whole batch run: clean, export and verify, then site analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.plans import cleaning, site
from civicflow.plans.common import DEFAULT, Params, extract, history, output_dir


def run_all(spark: SparkSession, tables_dir: str, p: Params = DEFAULT) -> DataFrame:
    """Run the clean, export and site-analysis steps in order.

    Each step reads what the previous one wrote; the first failure stops the
    run and propagates. Returns one row per step with the rows it produced.
    """
    out = output_dir(spark, tables_dir, "run_all")
    steps = []

    clean_table = cleaning.write_clean_table(extract(spark, tables_dir), f"{out}/clean", p)
    steps.append(("clean_requests", clean_table.count()))

    ranking = cleaning.export_clean(clean_table, f"{out}/export")
    steps.append(("export_and_verify", ranking.count()))

    result = site.run_site_analysis(clean_table, history(spark, tables_dir), f"{out}/site", p)
    steps.append(("site_analysis", result.trends.count()))

    rows = [(i, name, n) for i, (name, n) in enumerate(steps, start=1)]
    return spark.createDataFrame(rows, "step int, name string, output_rows bigint")
