"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityflow.llm.tables import Scratch


def _closest(arcs: DataFrame) -> DataFrame:
    """Each ``a`` with the smallest node among itself and its ``b``."""
    return arcs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _are_stars(arcs: DataFrame) -> bool:
    """Whether every ``a`` has one ``b``, and no ``b`` is an ``a``."""
    ends = arcs.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("out")), F.struct(F.col("b").alias("node"), F.lit(0).alias("out")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.out").alias("out"), F.count("*").alias("all"))
    return nodes.where("out > 1 or out = 1 and all > 1").isEmpty()


def connected_components(edges: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (columns ``a``, ``b``).

    Alternates two steps until only stars are left: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. That
    halves distances, so long chains take few rounds. Each round aggregates
    before it joins, so a node with very many neighbours is no hot task. Only the
    last round's table stays in ``scratch``, which the caller removes.
    """
    scratch = scratch or Scratch(edges.sparkSession, "components")
    arcs = scratch.land(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component_arcs")
    while not _are_stars(arcs):
        both = arcs.unionByName(arcs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_closest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = _closest(larger)
        smaller = larger.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        arcs = scratch.land(smaller.unionByName(low.withColumnRenamed("low", "b")).where("a <> b").distinct(), "component_arcs")
        scratch.remove_old("component_arcs", keep=1)
    roots = arcs.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return arcs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
