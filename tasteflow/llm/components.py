"""Connected components of a large graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteflow.llm.common import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with its component's smallest node.

    Alternates two rewrites that hang a node's neighbours on the smallest of
    them (first the larger neighbours, then the smaller ones) until every
    component is a star, which takes a number of passes logarithmic in its
    size.  Minima are taken by partial aggregation and joined back, so a node
    with very many neighbours is never gathered in one task.  Returns
    ``node``, ``component``; the smallest node of a component is listed too.
    Loops and repeated edges do no harm, and no edges give no rows.
    """
    links = cut_lineage(_ordered(edges.select("a", "b")))
    state = _fingerprint(links)
    while True:
        links = cut_lineage(_small_star(_large_star(links)))
        before, state = state, _fingerprint(links)
        if state == before:
            break
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _ordered(pairs: DataFrame) -> DataFrame:
    a, b = (F.col(c) for c in pairs.columns)
    return pairs.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
        links.select(F.col("low").alias("u"), F.col("high").alias("v"))
    )
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _ordered(both.where("v > u").join(least, "u").select("v", "m"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("m"))
    moved = links.join(least, "high").select("low", "m")
    return _ordered(moved.unionByName(least.select(F.col("high").alias("low"), "m")))
