"""Graph jobs over the snippet similarity edges and near-duplicate pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import similarity as sim
from quire.operators import graph
from quire.operators import pairs as pr
from quire.session import new_output_dir, write_and_read
from quire.sources.tables import read_table


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vertex of the similarity graph with the smallest vertex id it can reach."""
    return graph.connected_components(read_table(spark, data_dir, "graph_edges"))


def degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree of every vertex with the vertex and edge counts of its component."""
    e = read_table(spark, data_dir, "graph_edges")
    return graph.degree_stats(e, graph.connected_components(e))


def near_dup_clusters(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Near-duplicate snippet clusters: rare-token candidate pairs whose
    cleaned character jaccard reaches ``threshold``, joined transitively.
    The cluster table is written and returned read back."""
    snippets = read_table(spark, data_dir, "snippets")
    cand = pr.rare_token_pairs(snippets)
    prof = pr.cleaned_profiles(snippets).select("id", "n", "cmap")
    a = prof.select(F.col("id").alias("index1"), F.struct("n", "cmap").alias("a"))
    b = prof.select(F.col("id").alias("index2"), F.struct("n", "cmap").alias("b"))
    p = cand.join(a, "index1").join(b, "index2")
    i = sim.multiset_intersection("a.cmap", "b.cmap")
    jac = sim.qgram_measures(i, F.col("a.n"), F.col("b.n"))["jaccard"]
    edges = p.where(jac >= threshold).select(F.col("index1").alias("src"), F.col("index2").alias("dst"))
    comps = graph.connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count("*").alias("size"))
    out = comps.join(sizes, "component").where(F.col("size") >= 2).select(
        F.col("vertex").alias("snippet_id"), F.col("component").alias("cluster"), "size"
    )
    return write_and_read(out, new_output_dir(spark, "near_dup_clusters"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, used by the tests
# ---------------------------------------------------------------------------

# Every vertex with the smallest vertex reachable from it (recursive closure).
CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM graph_edges WHERE src <> dst),
u AS (SELECT a AS x, b AS y FROM e UNION SELECT b, a FROM e),
r(v, c) AS (SELECT x, x FROM u UNION SELECT u.y, r.c FROM r JOIN u ON r.v = u.x)
SELECT v AS vertex, min(c) AS component FROM r GROUP BY v
"""

DEGREE_STATS_SQL = f"""
WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM graph_edges WHERE src <> dst),
cc AS ({CONNECTED_COMPONENTS_SQL}),
deg AS (SELECT v, count(*) AS degree FROM (SELECT a AS v FROM e UNION ALL SELECT b FROM e) GROUP BY v),
cv AS (SELECT component, count(*) AS comp_vertices FROM cc GROUP BY component),
ce AS (SELECT cc.component, count(*) AS comp_edges FROM e JOIN cc ON e.a = cc.vertex GROUP BY cc.component)
SELECT cc.vertex, deg.degree, cc.component, cv.comp_vertices, ce.comp_edges
FROM cc JOIN deg ON deg.v = cc.vertex JOIN cv USING (component) JOIN ce USING (component)
"""
