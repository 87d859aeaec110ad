"""Character co-appearance graph jobs: parsing, names, degrees, searches and components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators.relational import top_k
from tessera.session import output_dir
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

SOURCE = 1
TARGET = 2
MAX_DEPTH = 10

# Shared oracle fragments: parsed lines, distinct edges, names and vertices.
HERO_GRAPH_CTE = """
lines AS (
  SELECT string_split_regex(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+') AS f FROM hero_links
  WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''),
edges AS (
  SELECT DISTINCT CAST(f[1] AS BIGINT) AS src, CAST(p AS BIGINT) AS dst
  FROM (SELECT f, unnest(f[2:]) AS p FROM lines)),
names AS (
  SELECT CAST(regexp_extract(line, '^([+-]?\\d+) [^"]*"(.*)"', 1) AS BIGINT) AS id,
         MIN(regexp_extract(line, '^([+-]?\\d+) [^"]*"(.*)"', 2)) AS name
  FROM hero_names WHERE regexp_matches(line, '^([+-]?\\d+) [^"]*"(.*)"') GROUP BY 1),
ids AS (
  SELECT CAST(f[1] AS BIGINT) AS id FROM lines UNION SELECT src FROM edges UNION SELECT dst FROM edges),
vertices AS (SELECT i.id, COALESCE(n.name, 'Nobody') AS name FROM ids i LEFT JOIN names n ON n.id = i.id)
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hero_links")


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.name_table(read_table(spark, data_dir, "hero_names"))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.parse_edges(_lines(spark, data_dir))


def _vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.build_vertices(graph.vertex_ids(_lines(spark, data_dir)), _names(spark, data_dir))


def parse_hero_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed edges from the adjacency lines, written as the edge table."""
    return write_table(_edges(spark, data_dir), output_dir(spark, "hero_graph") + "/edges")


PARSE_HERO_GRAPH_SQL = f"WITH {HERO_GRAPH_CTE} SELECT src, dst FROM edges"


def read_hero_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerant scan of the name lines into (id, name); repeated ids stay repeated."""
    return graph.parse_names(read_table(spark, data_dir, "hero_names"))


READ_HERO_NAMES_SQL = """
SELECT CAST(regexp_extract(line, '^([+-]?\\d+) [^"]*"(.*)"', 1) AS BIGINT) AS id,
       regexp_extract(line, '^([+-]?\\d+) [^"]*"(.*)"', 2) AS name
FROM hero_names WHERE regexp_matches(line, '^([+-]?\\d+) [^"]*"(.*)"')
"""


def hero_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners listed per hero over all its lines, repeats counted."""
    return graph.connection_counts(_lines(spark, data_dir))


HERO_CONNECTION_COUNTS_SQL = f"""
WITH {HERO_GRAPH_CTE} SELECT CAST(f[1] AS BIGINT) AS id, CAST(SUM(len(f) - 1) AS BIGINT) AS n FROM lines GROUP BY 1
"""


def most_popular_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hero with the most listed partners (ties to the larger id), with its name or null."""
    counts = graph.connection_counts(_lines(spark, data_dir))
    best = counts.agg(F.max(F.struct("n", "id")).alias("_b")).select("_b.id", "_b.n")
    named = F.broadcast(best).join(_names(spark, data_dir), "id", "left")
    return named.select("id", "name", "n")


MOST_POPULAR_HERO_SQL = f"""
WITH {HERO_GRAPH_CTE},
c AS (SELECT CAST(f[1] AS BIGINT) AS id, CAST(SUM(len(f) - 1) AS BIGINT) AS n FROM lines GROUP BY 1)
SELECT c.id, names.name, c.n FROM c LEFT JOIN names ON names.id = c.id ORDER BY c.n DESC, c.id DESC LIMIT 1
"""


def least_popular_heroes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named hero tied at the fewest listed partners."""
    counts = graph.connection_counts(_lines(spark, data_dir))
    named = counts.join(_names(spark, data_dir), "id")
    fewest = named.agg(F.min("n")).scalar()
    return named.filter(F.col("n") == fewest).select("id", "name", "n")


LEAST_POPULAR_HEROES_SQL = f"""
WITH {HERO_GRAPH_CTE},
c AS (SELECT CAST(f[1] AS BIGINT) AS id, CAST(SUM(len(f) - 1) AS BIGINT) AS n FROM lines GROUP BY 1),
j AS (SELECT c.id, names.name, c.n FROM c JOIN names ON names.id = c.id)
SELECT * FROM j WHERE n = (SELECT MIN(n) FROM j)
"""


def hero_top_degrees(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten heroes with the highest in-degree plus out-degree over distinct edges, with names."""
    deg = graph.degrees(_edges(spark, data_dir))
    top = top_k(deg, [F.col("degree").desc(), F.col("id").asc()], k)
    named = graph.build_vertices(F.broadcast(top), _names(spark, data_dir))
    return named.join(F.broadcast(top), "id").select("id", "name", "degree")


HERO_TOP_DEGREES_SQL = f"""
WITH {HERO_GRAPH_CTE},
d AS (SELECT id, COUNT(*) AS degree FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY id
      ORDER BY degree DESC, id LIMIT 10)
SELECT d.id, COALESCE(names.name, 'Nobody') AS name, d.degree FROM d LEFT JOIN names ON names.id = d.id
"""


def build_hero_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex table of every hero seen (default name 'Nobody'); writes vertex and edge tables."""
    out = output_dir(spark, "hero_graph")
    write_table(_edges(spark, data_dir), out + "/edges")
    return write_table(_vertices(spark, data_dir), out + "/vertices")


BUILD_HERO_GRAPH_SQL = f"WITH {HERO_GRAPH_CTE} SELECT id, name FROM vertices"


def degrees_of_separation(spark: SparkSession, data_dir: str, source: int = SOURCE, target: int = TARGET,
                          max_depth: int = MAX_DEPTH) -> DataFrame:
    """Fewest directed hops from source to target, and the last-step heroes touching the target."""
    return graph.degrees_of_separation(_edges(spark, data_dir), source, target, max_depth)


DEGREES_OF_SEPARATION_SQL = f"""
WITH RECURSIVE {HERO_GRAPH_CTE},
reach(id, d) AS (
  SELECT CAST({SOURCE} AS BIGINT), 0
  UNION
  SELECT e.dst, r.d + 1 FROM reach r JOIN edges e ON e.src = r.id WHERE r.d < {MAX_DEPTH}),
dist AS (SELECT id, MIN(d) AS d FROM reach GROUP BY id),
depth AS (SELECT (SELECT d FROM dist WHERE id = {TARGET}) AS depth)
SELECT CAST({SOURCE} AS BIGINT) AS source, CAST({TARGET} AS BIGINT) AS target, CAST(depth AS INTEGER) AS depth,
       CAST(CASE WHEN depth IS NULL OR depth = 0 THEN 0 ELSE
         (SELECT COUNT(DISTINCT e.src) FROM edges e JOIN dist ON dist.id = e.src
          WHERE e.dst = {TARGET} AND dist.d = depth - 1) END AS BIGINT) AS n_directions
FROM depth
"""


def hero_hop_distances(spark: SparkSession, data_dir: str, source: int = SOURCE,
                       max_depth: int = MAX_DEPTH) -> DataFrame:
    """Directed hop distance from the source to every hero (null when unreachable), with names."""
    dist = graph.hop_distances(_edges(spark, data_dir), source, max_depth)
    return _vertices(spark, data_dir).join(dist, "id", "left").select("id", "name", "distance")


HERO_HOP_DISTANCES_SQL = f"""
WITH RECURSIVE {HERO_GRAPH_CTE},
reach(id, d) AS (
  SELECT CAST({SOURCE} AS BIGINT), 0
  UNION
  SELECT e.dst, r.d + 1 FROM reach r JOIN edges e ON e.src = r.id WHERE r.d < {MAX_DEPTH}),
dist AS (SELECT id, MIN(d) AS d FROM reach GROUP BY id)
SELECT v.id, v.name, CAST(dist.d AS INTEGER) AS distance FROM vertices v LEFT JOIN dist ON dist.id = v.id
"""


def hero_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected components over all heroes seen or named, labelled by their smallest id."""
    ids = graph.vertex_ids(_lines(spark, data_dir)).unionByName(_names(spark, data_dir).select("id")).distinct()
    return graph.connected_components(ids, _edges(spark, data_dir))


HERO_CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {HERO_GRAPH_CTE},
allv AS (SELECT id FROM ids UNION SELECT id FROM names),
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(a, b) AS (SELECT id, id FROM allv UNION SELECT r.a, u.b FROM reach r JOIN und u ON u.a = r.b)
SELECT a AS id, MIN(b) AS component FROM reach GROUP BY a
"""


def hero_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly connected components of the directed graph, labelled by their smallest id."""
    return graph.strong_components(graph.vertex_ids(_lines(spark, data_dir)), _edges(spark, data_dir))


HERO_STRONG_COMPONENTS_SQL = f"""
WITH RECURSIVE {HERO_GRAPH_CTE},
reach(a, b) AS (SELECT id, id FROM ids UNION SELECT r.a, e.dst FROM reach r JOIN edges e ON e.src = r.b)
SELECT r.a AS id, MIN(r.b) AS component FROM reach r JOIN reach q ON q.a = r.b AND q.b = r.a GROUP BY r.a
"""


def hero_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every hero: more for those whom influential heroes link to."""
    vertices = _vertices(spark, data_dir)
    return vertices.join(graph.page_rank(vertices, _edges(spark, data_dir)), "id").select("id", "name", "rank")


def hero_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close-knit each hero's circle is: the pairs of its partners who appear together themselves."""
    vertices = _vertices(spark, data_dir)
    counts = graph.triangles(vertices, _edges(spark, data_dir))
    pairs = F.col("n_neighbours") * (F.col("n_neighbours") - 1) / 2
    share = F.when(F.col("n_neighbours") > 1, F.col("triangles") / pairs)
    return vertices.join(counts, "id").select("id", "name", "n_neighbours", "triangles", share.alias("closed_share"))


HERO_TRIANGLES_SQL = f"""
WITH {HERO_GRAPH_CTE},
n AS (SELECT DISTINCT a, b FROM (SELECT src AS a, dst AS b FROM edges UNION ALL SELECT dst, src FROM edges) WHERE a != b),
d AS (SELECT a AS id, COUNT(*) AS n FROM n GROUP BY a),
t AS (SELECT x.a AS id, COUNT(*) // 2 AS t FROM n x JOIN n y ON y.a = x.b JOIN n z ON z.a = y.b AND z.b = x.a GROUP BY x.a)
SELECT v.id, v.name, COALESCE(d.n, 0) AS n_neighbours, COALESCE(t.t, 0) AS triangles,
       CASE WHEN d.n > 1 THEN COALESCE(t.t, 0) / (d.n * (d.n - 1) / 2) END AS closed_share
FROM vertices v LEFT JOIN d USING (id) LEFT JOIN t USING (id)
"""
