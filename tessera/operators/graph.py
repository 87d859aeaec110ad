"""Graph operators on ``vertices(id, name)`` and directed ``edges(src, dst)`` DataFrames.

Iterative searches are DataFrame loops: one join per level or round, the
frontier or label table checkpointed to the shared checkpoint folder after each
round (bounded plans, restart-safe), and a driver-side count as the only stop
test. Connected components raise at their round limit instead of returning partial labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage

WHITESPACE_RUN = r"\s+"
NAME_LINE = r'^([+-]?\d+) [^"]*"(.*)"'
DEFAULT_NAME = "Nobody"


# --- parsing -----------------------------------------------------------------

def adjacency_fields(lines: DataFrame, col: str = "line") -> DataFrame:
    """(id, partners) per non-blank line: trimmed, split on white-space runs, ids as bigint."""
    trimmed = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    parsed = lines.select(trimmed.alias("_l")).filter(F.col("_l") != "")
    parsed = parsed.select(F.transform(F.split("_l", WHITESPACE_RUN), lambda x: x.try_cast("long")).alias("_f"))
    return parsed.select(F.col("_f")[0].alias("id"), F.slice("_f", 2, F.size("_f")).alias("partners"))


def parse_edges(lines: DataFrame, col: str = "line") -> DataFrame:
    """Distinct directed edges (src, dst): the first id of a line points to each later id."""
    adj = adjacency_fields(lines, col)
    edges = adj.select(F.col("id").alias("src"), F.explode("partners").alias("dst"))
    return edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()


def connection_counts(lines: DataFrame, col: str = "line") -> DataFrame:
    """(id, n): partners listed over all lines starting with the id, repeats counted; bare ids add 0."""
    adj = adjacency_fields(lines, col).filter(F.col("id").isNotNull())
    return adj.groupBy("id").agg(F.sum(F.size("partners")).cast("long").alias("n"))


def parse_names(lines: DataFrame, col: str = "line") -> DataFrame:
    """(id, name) per line holding an integer id, a space and a double-quoted name; repeats kept."""
    idv = F.regexp_extract(F.col(col), NAME_LINE, 1).try_cast("long")
    name = F.regexp_extract(F.col(col), NAME_LINE, 2)
    return (lines.filter(F.col(col).rlike(NAME_LINE))
            .select(idv.alias("id"), name.alias("name")).filter(F.col("id").isNotNull()))


def name_table(lines: DataFrame, col: str = "line") -> DataFrame:
    """One name per id: the smallest (binary order) when an id has several."""
    return parse_names(lines, col).groupBy("id").agg(F.min("name").alias("name"))


def vertex_ids(lines: DataFrame, col: str = "line") -> DataFrame:
    """Every id that starts a line or is listed as a partner."""
    adj = adjacency_fields(lines, col)
    ids = adj.select(F.col("id")).unionByName(adj.select(F.explode("partners").alias("id")))
    return ids.filter(F.col("id").isNotNull()).distinct()


def build_vertices(ids: DataFrame, names: DataFrame, default: str = DEFAULT_NAME) -> DataFrame:
    """(id, name) for every id; ids missing from the name table get ``default``."""
    return ids.join(names, "id", "left").select("id", F.coalesce(F.col("name"), F.lit(default)).alias("name"))


def degrees(edges: DataFrame) -> DataFrame:
    """(id, degree) = out-degree plus in-degree over the edges."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


# --- searches ----------------------------------------------------------------

def _seed(spark: SparkSession, vertex: int) -> DataFrame:
    return spark.range(1).select(F.lit(vertex).cast("long").alias("id"))


def _step(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    return (frontier.join(edges, frontier["id"] == edges["src"]).select(F.col("dst").alias("id")).distinct())


def hop_distances(edges: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """(id, distance) for every vertex reached from ``source`` within ``max_depth`` directed hops.

    Level-synchronous search: each level joins the frontier to the edges and
    removes visited vertices with an anti join; the source has distance 0.
    """
    spark = edges.sparkSession
    edges = cut_lineage(edges.select("src", "dst"))
    frontier = _seed(spark, source)
    visited = frontier.withColumn("distance", F.lit(0))
    for depth in range(1, max_depth + 1):
        nxt = cut_lineage(_step(frontier, edges).join(visited.select("id"), "id", "left_anti"))
        if nxt.isEmpty():
            break
        visited = cut_lineage(visited.unionByName(nxt.withColumn("distance", F.lit(depth))))
        frontier = nxt
    return visited.select("id", F.col("distance").cast("int").alias("distance"))


def degrees_of_separation(edges: DataFrame, source: int, target: int, max_depth: int = 10) -> DataFrame:
    """One row: fewest directed hops from source to target and how many last-step vertices touch the target.

    Stops at the first level that reaches the target. n_directions counts the
    distinct vertices at distance depth - 1 with an edge into the target.
    """
    spark = edges.sparkSession
    def row(depth, n_col):
        return spark.range(1).select(F.lit(source).cast("long").alias("source"),
                                     F.lit(target).cast("long").alias("target"),
                                     F.lit(depth).cast("int").alias("depth"), n_col.cast("long").alias("n_directions"))

    if source == target:
        return row(0, F.lit(0))
    edges = cut_lineage(edges.select("src", "dst"))
    frontier = _seed(spark, source)
    visited = frontier
    for depth in range(1, max_depth + 1):
        touching = frontier.join(edges.filter(F.col("dst") == F.lit(target)), frontier["id"] == edges["src"])
        hits = cut_lineage(touching.select(F.col("src").alias("id")).distinct())
        if not hits.isEmpty():
            n = hits.agg(F.count(F.lit(1)).alias("n"))
            return n.select(F.lit(source).cast("long").alias("source"), F.lit(target).cast("long").alias("target"),
                            F.lit(depth).cast("int").alias("depth"), F.col("n").cast("long").alias("n_directions"))
        nxt = cut_lineage(_step(frontier, edges).join(visited, "id", "left_anti"))
        if nxt.isEmpty():
            break
        visited = cut_lineage(visited.unionByName(nxt))
        frontier = nxt
    return row(None, F.lit(0))


# --- components ----------------------------------------------------------------

def _undirected(edges: DataFrame) -> DataFrame:
    """Normalised undirected edges (a < b), self loops removed."""
    return (edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .filter(F.col("a") != F.col("b")).distinct())


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    """Attach every neighbour larger than u to the smallest vertex of u's closed neighbourhood."""
    nb = _both_ways(e)
    m = nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = nb.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    return out.filter(F.col("a") != F.col("b")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Attach u and its smaller neighbours to the smallest of them."""
    nb = _both_ways(e).filter(F.col("v") < F.col("u"))
    m = nb.groupBy("u").agg(F.min("v").alias("m"))
    linked = nb.join(m, "u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    centre = m.select(F.col("m").alias("a"), F.col("u").alias("b"))
    out = linked.unionByName(centre).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return out.filter(F.col("a") != F.col("b")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every leaf has one centre and no centre is a leaf: each star is one component."""
    centre_is_leaf = e.select(F.col("a").alias("b")).distinct().join(e.select("b").distinct(), "b").limit(1).count()
    if centre_is_leaf:
        return False
    return e.groupBy("b").count().filter(F.col("count") > 1).limit(1).count() == 0


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(id, component) with component the smallest id of its undirected component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) until
    the edge set is a forest of stars; isolated vertices label themselves.
    """
    e = cut_lineage(_undirected(edges))
    for _ in range(max_rounds):
        if _is_star_forest(e):
            labels = e.select(F.col("b").alias("id"), F.col("a").alias("component"))
            out = vertices.select("id").distinct().join(labels, "id", "left")
            return out.select("id", F.coalesce(F.col("component"), F.col("id")).alias("component"))
        e = cut_lineage(_small_star(cut_lineage(_large_star(e))))
    raise RuntimeError(f"connected components did not converge within {max_rounds} rounds")


def _propagate_min(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Forward min-label propagation along edges (src -> dst) until nothing changes.

    ``labels`` is (id, color); ``edges`` must only join vertices of one group.
    """
    while True:
        pushed = edges.join(labels.hint("merge"), edges["src"] == labels["id"]).select(F.col("dst").alias("id"), F.col("color"))
        old = labels.select("id", F.col("color").alias("_old"))
        new = labels.unionByName(pushed).groupBy("id").agg(F.min("color").alias("color"))
        new = cut_lineage(new.join(old.hint("merge"), "id"))
        labels = new.select("id", "color")
        if new.filter("color != _old").isEmpty():
            return labels


def _trim_ends(edges: DataFrame) -> DataFrame:
    """Edges left after removing, again and again, vertices that no edge enters or none leaves.

    Such a vertex lies on no cycle, so it is a component of its own.
    """
    while True:
        both = edges.select(F.col("src").alias("id")).distinct().join(edges.select(F.col("dst").alias("id")).distinct().hint("merge"), "id")
        inner = cut_lineage(edges.join(both.withColumnRenamed("id", "src").hint("merge"), "src", "left_semi")
                            .join(both.withColumnRenamed("id", "dst").hint("merge"), "dst", "left_semi"))
        if inner.count() == edges.count():
            return inner
        edges = inner


def strong_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) with component the smallest id among vertices mutually reachable with it.

    Vertices on no cycle are trimmed first. Forward-backward colouring follows: every vertex
    takes the smallest id that reaches it (that vertex is the colour's root); the vertices of
    a colour that reach the root backwards form the root's component. Assigned vertices leave
    the graph, edges between colours are dropped since they cannot lie inside a component,
    and the steps repeat until no edge is left. A component that spans n hops takes n rounds.
    Joins are merged, since a broadcast would collect all labels on the driver in every round.
    """
    ids = cut_lineage(vertices.select("id").distinct())
    e = _trim_ends(cut_lineage(edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()))
    done: DataFrame | None = None
    while not e.isEmpty():
        inside = e.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        colors = _propagate_min(cut_lineage(inside.select("id", F.col("id").alias("color"))), e)
        src_c = colors.select(F.col("id").alias("src"), F.col("color").alias("_cs"))
        dst_c = colors.select(F.col("id").alias("dst"), F.col("color").alias("_cd"))
        same = cut_lineage(e.join(src_c.hint("merge"), "src").join(dst_c.hint("merge"), "dst").filter(F.col("_cs") == F.col("_cd"))
                           .select("src", "dst", F.col("_cs").alias("color")))
        marked = fresh = colors.filter(F.col("id") == F.col("color"))
        while not fresh.isEmpty():
            reached = fresh.withColumnRenamed("id", "dst").hint("merge")
            back = same.join(reached, ["dst", "color"]).select(F.col("src").alias("id"), "color").distinct()
            fresh = cut_lineage(back.join(marked.hint("merge"), ["id", "color"], "left_anti"))
            marked = cut_lineage(marked.select("id", "color").unionByName(fresh.select("id", "color")))
        found = marked.select("id", F.col("color").alias("component"))
        done = found if done is None else cut_lineage(done.unionByName(found))
        e = _trim_ends(cut_lineage(same.select("src", "dst").join(found.select(F.col("id").alias("src")).hint("merge"), "src", "left_anti")
                                   .join(found.select(F.col("id").alias("dst")).hint("merge"), "dst", "left_anti")))
    if done is None:
        return ids.select("id", F.col("id").alias("component"))
    return ids.join(done.hint("merge"), "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def page_rank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """(id, rank): a vertex hands ``damping`` of its rank on along its edges, in equal shares.

    The rest, and what vertices without a leaving edge would hand on, goes to all vertices
    alike; ranks sum to 1. Steps repeat until none changes a rank by more than ``tolerance`` of it.
    Joins are merged, since a broadcast would collect all ranks on the driver in every step.
    """
    leaving = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    shares = cut_lineage(edges.join(leaving, "src").select("src", "dst", (F.lit(damping) / F.col("_out")).alias("_share")))
    ids = cut_lineage(vertices.select("id").distinct().join(leaving, F.col("id") == F.col("src"), "left")
                      .select("id", F.col("_out").isNull().alias("_ends")))
    total = ids.count()
    ranks = ids.withColumn("rank", F.lit(1.0 / max(total, 1))).withColumn("_was", F.lit(0.0))
    while True:
        change = F.max(F.abs(F.col("rank") - F.col("_was")) / F.col("rank"))
        state = ranks.agg(change.alias("change"), F.sum(F.when(F.col("_ends"), F.col("rank"))).alias("ended")).first()
        if state["change"] is None or state["change"] <= tolerance:
            return ranks.select("id", "rank")
        even = (1.0 - damping + damping * (state["ended"] or 0.0)) / total
        arriving = (shares.join(ranks.hint("merge"), F.col("src") == F.col("id"))
                    .groupBy("dst").agg(F.sum(F.col("rank") * F.col("_share")).alias("_in")))
        ranks = cut_lineage(ranks.join(arriving.hint("merge"), F.col("id") == F.col("dst"), "left").select(
            "id", "_ends", (F.coalesce("_in", F.lit(0.0)) + F.lit(even)).alias("rank"), F.col("rank").alias("_was")))


def triangles(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, n_neighbours, triangles): distinct neighbours of each vertex and how many pairs of them are neighbours.

    Directions, repeats and loops don't count. Each undirected edge points from its end with fewer
    neighbours to the other one, and only pairs of such out-edges are closed by a third edge: no
    vertex has more than √(2m) of them, so a vertex linked from everywhere forms no pairs.
    """
    pairs = cut_lineage(edges.filter("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    degree = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n")))
    ends = [degree.select(F.col("id").alias(k), F.struct("n", F.col("id").alias("id")).alias(f"_{k}")) for k in ("a", "b")]
    sized = pairs.join(ends[0], "a").join(ends[1], "b")
    out = cut_lineage(sized.select(F.least("_a", "_b").alias("low"), F.greatest("_a", "_b").alias("high")).select(
        F.col("low.id").alias("u"), F.col("high.id").alias("v"), F.col("high").alias("order")))
    second = out.select("u", F.col("v").alias("w"), F.col("order").alias("later"))
    closing = out.select(F.col("u").alias("v"), F.col("v").alias("w"))
    found = out.join(second, "u").filter(F.col("order") < F.col("later")).join(closing, ["v", "w"])
    counts = found.select(F.explode(F.array("u", "v", "w")).alias("id")).groupBy("id").agg(F.count("*").alias("t"))
    return vertices.select("id").join(degree, "id", "left").join(counts, "id", "left").select(
        "id", F.coalesce("n", F.lit(0)).alias("n_neighbours"), F.coalesce("t", F.lit(0)).alias("triangles"))
