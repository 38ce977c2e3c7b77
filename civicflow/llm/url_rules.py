"""Allow and block rules for web addresses, matched by hash.

An address is expanded into every host suffix (``a.b.c``, ``b.c``, ``c``)
joined with every path prefix as long as some rule's. Expressions and rules meet
in an equi-join on short hash prefixes; the full digest then confirms the match
and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.tables import whole_row

#: Hexadecimal digits of the SHA-256 digest that the join compares.
SHORT_HASH = 8


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rules_frame(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules from pairs like ``("block", "example.org/private/")``."""
    rows = [(verdict, *rule.partition("/")[::2]) for verdict, rule in rules]
    return spark.createDataFrame([(v, h, f"/{p}") for v, h, p in rows], "verdict string, host string, path string")


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(df: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict`` for each row's address.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule fits its host and
    all subdomains where the address's path starts with the rule's. The longest
    rule wins; of equals the longer host, then ``block``. Addresses without a
    rule, and null ones, get ``default`` and a null rule. Input columns of
    these four names are replaced; every input row gives one output row.
    """
    own = rules.select(
        F.col("verdict"),
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        _digest(F.col("host"), F.col("path")).alias("digest"),
    ).withColumn("short", F.substring("digest", 1, SHORT_HASH))
    lengths = sorted(r["n"] for r in rules.select(F.length("path").alias("n")).distinct().collect())
    prefixes = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path"))
    urls = df.select(F.col(url_col).alias("url")).filter(F.col("url").isNotNull()).distinct()
    parts = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    expanded = (
        parts.select("url", F.explode(suffixes).alias("suffix"), "path")
        .select("url", "suffix", "path", F.explode(prefixes).alias("n"))
        .select("url", _digest(F.col("suffix"), F.expr("substring(path, 1, n)")).alias("url_digest"))
        .withColumn("short", F.substring("url_digest", 1, SHORT_HASH))
    )
    rank = F.struct(F.length("rule"), "host_length", (F.col("verdict") == "block").cast("int"))
    matched = (
        expanded.join(own, "short")
        .filter(F.col("url_digest") == F.col("digest"))
        .groupBy("url")
        .agg(F.max_by(F.struct("rule", "verdict"), rank).alias("match"))
        .withColumnRenamed("url", "matched_url")
    )
    rows = df.select(F.col(url_col).alias("url"), whole_row(df).alias("row"))
    new = {
        "host": host_of(F.col("url")),
        "path": path_of(F.col("url")),
        "rule": F.col("match.rule"),
        "verdict": F.coalesce("match.verdict", F.lit(default)),
    }
    return rows.join(matched, F.col("url") == F.col("matched_url"), "left").select(
        *[F.col("row")[c].alias(c) for c in df.columns if c not in new], *[v.alias(k) for k, v in new.items()]
    )
