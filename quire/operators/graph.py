"""Graph jobs on similarity edges: canonical edges, connected components
(alternating large-star / small-star rounds) and degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import cut_lineage


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected edges (src < dst), self loops dropped."""
    return (
        edges.where(F.col(src) != F.col(dst))
        .select(F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        e.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return undirected_edges(out, "a", "b")


def _small_star(e: DataFrame) -> DataFrame:
    o = e.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    m = o.groupBy("u").agg(F.min("v").alias("m"))
    j = o.join(m, "u")
    out = j.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        j.select(F.col("u").alias("a"), F.col("m").alias("b"))
    )
    return undirected_edges(out, "a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component = smallest vertex id reachable).

    Alternates large-star and small-star rounds until the edge set is a set
    of stars around each component's minimum (logarithmic number of rounds
    in practice), however many rounds that takes.  Each round is checkpointed to the session's checkpoint
    folder, so the plan stays short and lost executors recompute one round.
    """
    e = cut_lineage(undirected_edges(edges))
    vertices = e.select(F.col("src").alias("vertex")).unionByName(e.select(F.col("dst").alias("vertex"))).distinct()
    while True:
        nxt = cut_lineage(_small_star(_large_star(e)))
        changed = (
            nxt.withColumn("_new", F.lit(True))
            .join(e.withColumn("_old", F.lit(True)), ["src", "dst"], "full_outer")
            .where(F.col("_new").isNull() | F.col("_old").isNull())
            .limit(1)
            .count()
        )
        e = nxt
        if changed == 0:
            break
    labels = e.select(F.col("dst").alias("vertex"), F.col("src").alias("component")).unionByName(
        e.select(F.col("src").alias("vertex"), F.col("src").alias("component"))
    ).groupBy("vertex").agg(F.min("component").alias("component"))
    return vertices.join(labels, "vertex", "left").select(
        "vertex", F.coalesce("component", "vertex").alias("component")
    )


def degree_stats(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Degree of every vertex with its component's vertex and edge counts."""
    e = undirected_edges(edges)
    deg = (
        e.select(F.col("src").alias("vertex")).unionAll(e.select(F.col("dst").alias("vertex")))
        .groupBy("vertex").agg(F.count("*").alias("degree"))
    )
    comp_v = components.groupBy("component").agg(F.count("*").alias("comp_vertices"))
    comp_e = e.join(components.withColumnRenamed("vertex", "src"), "src").groupBy("component").agg(
        F.count("*").alias("comp_edges")
    )
    return (
        deg.join(components, "vertex")
        .join(comp_v, "component")
        .join(comp_e, "component", "left")
        .select("vertex", "degree", "component", "comp_vertices",
                F.coalesce("comp_edges", F.lit(0)).cast("long").alias("comp_edges"))
    )
