"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has two long columns ``a`` and ``b``; self links and repeated
    links are harmless, links with a null end are ignored. Returns ``node`` and
    ``component``, one row for each node that is linked to another.

    Each step replaces the links of a node by links to its smallest neighbour,
    using one grouped minimum and one join, so a node with very many links
    combines before the shuffle and is never gathered in one place.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "links",
    )
    before = _fingerprint(edges)
    while True:
        edges = stored(_to_smallest(_from_larger(edges)), "links")
        after = _fingerprint(edges)
        if after == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select(F.col("lo"), F.col("lo")).distinct()
            )
        before = after


def _from_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    around = edges.selectExpr("hi AS u", "lo AS v").union(edges.selectExpr("lo AS u", "hi AS v"))
    smallest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return around.where("v > u").join(smallest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    others = edges.join(smallest, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return others.union(smallest.selectExpr("hi", "m AS lo")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    mixed = F.xxhash64("hi", "lo").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())
