"""Mixing document sources to target weights by repeating documents.

Each source gets a target size and so a repetition rate. A document is taken
``floor(rate)`` times, plus once more with a probability equal to the rest,
decided by a seeded hash of its id, so that reruns agree. A single draw can miss
the target of a source with few or very unequal documents by far. So several
seeds are tried in one pass, and each source keeps the one that comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.tables import stored, whole_row
from civicflow.llm.words import WORD_PATTERN
from civicflow.operators.ordering import global_row_number

#: Seeds that each source chooses from.
SEEDS = 64


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """``sources`` with a ``weight``: the given ones in turn, by name in code point order, null last."""
    ranked = global_row_number(sources, [F.asc_nulls_last("source")], "rank")
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return ranked.withColumn("weight", listed[((F.col("rank") - 1) % len(weights)).cast("int")]).drop("rank")


def source_targets(sources: DataFrame, share: float, max_rate: float) -> DataFrame:
    """Split ``share`` times the total size over ``sources`` by weight.

    ``sources`` has ``source``, ``source_size`` and ``weight``. No target
    exceeds ``max_rate`` times its source's size; what a capped source leaves
    is shared again by weight until none is above. Adds ``target``.
    """
    cap = F.col("source_size") * F.lit(float(max_rate))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0
    while True:
        capped = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(
            F.sum(F.when(capped, cap).otherwise(0.0)).alias("full"),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if not row["open"]:
            break
        raised = (total - row["full"]) / row["open"]
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def document_copies(
    df: DataFrame,
    weights: list[float],
    share: float,
    max_rate: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each row: ``row`` (all columns), ``size``, ``source_size``, ``target``, ``copies``.

    ``seed`` is the first of ``SEEDS`` that are tried. A null source is a source
    of its own and a null text has size 0. Rows that share an id are decided alike.
    """
    slim = [F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")]
    sized = stored(df.select(*slim), "text_sizes")
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")
    targets = source_targets(stored(cyclic_weights(sizes, weights), "source_weights"), share, max_rate)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = stored(targets.select(F.col("source").alias("of"), "source_size", "target", rate.alias("rate")), "source_rates")

    whole, rest = F.floor("rate"), F.col("rate") - F.floor("rate")
    of_source = F.col("source").eqNullSafe(F.col("of"))
    again = [F.sum(F.when(_draw(F.lit(s)) < rest, F.col("size")).otherwise(0)) for s in range(seed, seed + SEEDS)]
    tried = sized.join(rates, of_source).groupBy("of", "source_size", "target", "rate").agg(F.array(*again).alias("again"))
    missed = F.transform("again", lambda n, i: F.struct(F.abs(whole * F.col("source_size") + n - F.col("target")).alias("by"), (i + seed).alias("seed")))
    chosen = stored(tried.select("of", "source_size", "target", "rate", F.array_min(missed)["seed"].alias("seed")), "source_seeds")

    rows = df.select(*slim, whole_row(df).alias("row")).join(chosen, of_source)
    return rows.select("row", "size", "source_size", "target", (whole + (_draw(F.col("seed")) < rest).cast("long")).alias("copies"))


def _draw(seed: Column) -> Column:
    """A number from 0 up to 1 that the row's ``id`` and the seed decide."""
    return F.shiftrightunsigned(F.xxhash64("id", seed), 11) / F.lit(float(2**53))


def mix_sources(df: DataFrame, weights: list[float], share: float, **options) -> DataFrame:
    """The mixed corpus: rows of ``df``, each as often as :func:`document_copies` says."""
    taken = document_copies(df, weights, share, **options).filter("copies > 0")
    repeated = taken.select("row", F.explode(F.expr("sequence(1, copies)")))
    return repeated.select(*[F.col("row")[c].alias(c) for c in df.columns])
