"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents that the stage before has kept, and
the folder of tables. :func:`run` stores every stage's result in the shared
folder and reads it back, so that a failed stage restarts from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import decontaminate, line_dedup, near_duplicates, source_mix, toxicity
from civicflow.llm.queries import MIX_SHARE, SOURCE_WEIGHTS
from civicflow.llm.tables import joined_where_found, stored
from civicflow.sources.tables import read_table

#: Share of repeated lines from which a document counts as a copy as a whole.
MOSTLY_COPIED = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts; it learns from the labelled ones."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of three lines or more that occur earlier.

    Documents that are mostly such passages are left out of this and stay whole:
    they may be near copies, which the next stage can only tell from the whole text.
    """
    return _measured(line_dedup.drop_repeated_lines(docs, spared=MOSTLY_COPIED))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class, now without any passage that an earlier one has.

    What goes and what is cut is found from ids and hashes. Only texts that this
    concerns are joined with it.
    """
    rows = near_duplicates.numbered(docs)
    kept = near_duplicates.first_of_each(rows)
    texts = rows.select(F.struct("row.doc_id", "number").alias("id"), F.col("row.text").alias("text"))
    windows = line_dedup.repeated_windows(texts).join(kept.select(F.col("number").alias("kept")), F.col("id.number") == F.col("kept"), "left_semi")
    cuts = line_dedup.repeated_lines(stored(windows, "kept_windows")).select("id.number", "lines")
    gone = rows.select("number", F.lit(True).alias("gone")).join(kept, "number", "left_anti")
    changes = stored(gone.unionByName(cuts, allowMissingColumns=True), "changes")
    judged = joined_where_found(rows, changes, "number").filter("gone IS NULL")
    text = line_dedup.without_lines(F.col("row.text"), F.col("lines"))
    return _measured(judged.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: documents repeated so that sources reach their target weights."""
    return source_mix.mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
