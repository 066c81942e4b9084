"""Expected-result SQL (DuckDB dialect) for the follower-graph queries.

Iterative results with a fixed number of rounds are unrolled into one CTE
per round; components, shortest paths and PageRank to a tolerance use
recursive CTEs.
"""

from __future__ import annotations

_IDS = """
ids AS (SELECT member_id AS id FROM members UNION SELECT src FROM follow_edges
        UNION SELECT dst FROM follow_edges)"""

_DEGREES = """
ends AS (SELECT src AS id, 0 AS i, 1 AS o FROM follow_edges
         UNION ALL SELECT dst, 1, 0 FROM follow_edges),
deg AS (SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree,
               CAST(sum(i) + sum(o) AS BIGINT) AS degree FROM ends GROUP BY id)"""

GRAPH_WITH_DEFAULTS_SQL = f"""WITH {_IDS.strip()}
SELECT ids.id, CASE WHEN m.member_id IS NULL THEN ['missing'] ELSE m.attrs END AS attrs,
       m.age, CASE WHEN m.member_id IS NULL THEN 'missing' ELSE m.role END AS role,
       m.member_id IS NULL AS is_default
FROM ids LEFT JOIN members m ON m.member_id = ids.id"""

GRAPH_FILTER_COUNTS_SQL = """SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM members WHERE role = 'postdoc') AS postdocs,
  (SELECT CAST(count(*) AS BIGINT) FROM members WHERE age > 30) AS over_30,
  (SELECT CAST(count(*) AS BIGINT) FROM follow_edges WHERE src > dst) AS down_edges,
  (SELECT CAST(count(*) AS BIGINT) FROM follow_edges WHERE weight > 3) AS heavy_edges"""

EDGE_TRIPLETS_SQL = """SELECT e.src, e.dst, e.weight,
       coalesce(s.attrs[1], 'missing') || ' ' || e.relation || ' ' || coalesce(d.attrs[1], 'missing') AS line
FROM follow_edges e LEFT JOIN members s ON s.member_id = e.src
LEFT JOIN members d ON d.member_id = e.dst WHERE e.weight > 5"""

MEMBER_DEGREES_SQL = f"WITH {_DEGREES.strip()}\nSELECT id, in_degree, out_degree, degree FROM deg"

MAX_DEGREE_SQL = f"""WITH {_DEGREES.strip()}
SELECT 'in' AS kind, id, in_degree AS degree FROM (SELECT * FROM deg ORDER BY in_degree DESC, id LIMIT 1)
UNION ALL SELECT 'out', id, out_degree FROM (SELECT * FROM deg ORDER BY out_degree DESC, id LIMIT 1)
UNION ALL SELECT 'total', id, degree FROM (SELECT * FROM deg ORDER BY degree DESC, id LIMIT 1)"""

DEGREE_HISTOGRAM_SQL = f"""WITH {_IDS.strip()},{_DEGREES}
SELECT CAST(coalesce(deg.degree, 0) AS BIGINT) AS degree, CAST(count(*) AS BIGINT) AS n_vertices
FROM ids LEFT JOIN deg ON deg.id = ids.id GROUP BY 1"""

OLDER_FOLLOWERS_SQL = """SELECT e.dst AS id, CAST(count(*) AS BIGINT) AS n_older, avg(s.age) AS mean_age
FROM follow_edges e JOIN members s ON s.member_id = e.src JOIN members d ON d.member_id = e.dst
WHERE s.age IS NOT NULL AND d.age IS NOT NULL AND s.age > d.age GROUP BY e.dst"""

MEMBERS_WITH_DEGREE_SQL = """SELECT m.member_id, m.attrs[1] AS username, CAST(coalesce(o.n, 0) AS BIGINT) AS out_degree
FROM members m LEFT JOIN (SELECT src, count(*) AS n FROM follow_edges GROUP BY src) o ON o.src = m.member_id"""

_TRIANGLES = f"""
{_IDS.strip()},
und AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follow_edges WHERE src <> dst),
tri AS (SELECT x.a AS v1, x.b AS v2, y.b AS v3 FROM und x JOIN und y ON y.a = x.a AND y.b > x.b
        JOIN und z ON z.a = x.b AND z.b = y.b),
per AS (SELECT v, count(*) AS n FROM (SELECT v1 AS v FROM tri UNION ALL SELECT v2 FROM tri
        UNION ALL SELECT v3 FROM tri) GROUP BY v),
triangles AS (SELECT ids.id, CAST(coalesce(per.n, 0) AS BIGINT) AS triangles FROM ids LEFT JOIN per ON per.v = ids.id)"""

TRIANGLE_COUNTS_SQL = f"WITH {_TRIANGLES.strip()}\nSELECT id, triangles FROM triangles"

TRIANGLE_USERNAMES_SQL = f"""WITH {_TRIANGLES.strip()}
SELECT m.member_id, m.attrs[1] AS username, t.triangles FROM members m JOIN triangles t ON t.id = m.member_id"""


def _static_rounds(n: int) -> str:
    parts = ["r0 AS (SELECT id, 1.0::DOUBLE AS rank FROM ids)"]
    for k in range(1, n + 1):
        parts.append(
            f"r{k} AS (SELECT ids.id, 0.15 + 0.85 * coalesce(sum(p.rank / o.n), 0) AS rank "
            f"FROM ids LEFT JOIN follow_edges e ON e.dst = ids.id LEFT JOIN outdeg o ON o.src = e.src "
            f"LEFT JOIN r{k - 1} p ON p.id = e.src GROUP BY ids.id)")
    return ",\n".join(parts)


PAGERANK_STATIC_SQL = f"""WITH {_IDS.strip()},
outdeg AS (SELECT src, count(*) AS n FROM follow_edges GROUP BY src),
{_static_rounds(10)}
SELECT id, rank * (SELECT count(*) FROM r10) / (SELECT sum(rank) FROM r10) AS rank FROM r10"""

_COMPONENTS = f"""
{_IDS.strip()},
und AS (SELECT src AS a, dst AS b FROM follow_edges UNION SELECT dst, src FROM follow_edges),
reach(id, label) AS (
  SELECT id, id FROM ids
  UNION
  SELECT u.b, r.label FROM reach r JOIN und u ON u.a = r.id),
components AS (SELECT id, min(label) AS component FROM reach GROUP BY id)"""

CONNECTED_COMPONENTS_SQL = f"WITH RECURSIVE {_COMPONENTS.strip()}\nSELECT id, component FROM components"

COMPONENT_USERNAMES_SQL = f"""WITH RECURSIVE {_COMPONENTS.strip()}
SELECT m.member_id, m.attrs[1] AS username, c.component FROM members m JOIN components c ON c.id = m.member_id"""

# Least weighted distance from member 1: a keyed recursive CTE keeps one best distance per vertex
# and re-expands only the vertices whose distance improved.
SHORTEST_PATHS_SQL = f"""WITH RECURSIVE {_IDS.strip()},
w AS (SELECT src, dst, min(weight)::DOUBLE AS w FROM follow_edges
      WHERE weight IS NOT NULL AND src <> dst GROUP BY src, dst),
sp(id, dist) USING KEY (id) AS (
  SELECT id, 0.0::DOUBLE FROM ids WHERE id = 1
  UNION
  SELECT c.id, c.nd FROM (
    SELECT e.dst AS id, min(s.dist + e.w) AS nd FROM sp s JOIN w e ON e.src = s.id GROUP BY e.dst) c
  LEFT JOIN recurring.sp r ON r.id = c.id
  WHERE r.dist IS NULL OR c.nd < r.dist)
SELECT ids.id, coalesce(sp.dist, 'inf'::DOUBLE) AS distance FROM ids LEFT JOIN sp ON sp.id = ids.id"""


def _tolerance_rank(vertices: str, edges: str, tol: float) -> str:
    """CTEs ending in ``ranks(id, rank)``: delta PageRank to ``tol``, one iteration number per round."""
    return f"""
v AS ({vertices}),
e AS ({edges}),
outdeg AS (SELECT src, count(*) AS n FROM e GROUP BY src),
pr(it, id, r, d) AS (
  SELECT 0, id, 0.15::DOUBLE, 0.15::DOUBLE FROM v
  UNION ALL
  SELECT p.it + 1, p.id, p.r + 0.85 * coalesce(c.s, 0), 0.85 * coalesce(c.s, 0)
  FROM pr p LEFT JOIN (
      SELECT e.dst, sum(q.d / o.n) AS s FROM pr q JOIN e ON e.src = q.id
      JOIN outdeg o ON o.src = q.id WHERE q.d > {tol} GROUP BY e.dst) c ON c.dst = p.id
  WHERE EXISTS (SELECT 1 FROM pr x WHERE x.d > {tol})),
last AS (SELECT * FROM pr WHERE it = (SELECT max(it) FROM pr)),
ranks AS (SELECT id, r * (SELECT count(*) FROM v) / (SELECT sum(r) FROM last) AS rank FROM last)"""


_ALL_IDS = ("SELECT member_id AS id FROM members UNION SELECT src FROM follow_edges "
            "UNION SELECT dst FROM follow_edges")

PAGERANK_TOLERANCE_SQL = f"""WITH RECURSIVE {_tolerance_rank(_ALL_IDS, "SELECT src, dst FROM follow_edges", 0.0001).strip()}
SELECT id, rank FROM ranks"""

PAGERANK_USERNAMES_SQL = f"""WITH RECURSIVE {_tolerance_rank(_ALL_IDS, "SELECT src, dst FROM follow_edges", 0.0001).strip()}
SELECT m.member_id, m.attrs[1] AS username, r.rank FROM members m JOIN ranks r ON r.id = m.member_id"""

_PAIRS = "SELECT member_id AS id FROM members WHERE len(attrs) = 2"

TOP_RANKED_MEMBERS_SQL = f"""WITH RECURSIVE {_tolerance_rank(
    _PAIRS,
    f"SELECT src, dst FROM follow_edges WHERE src IN ({_PAIRS}) AND dst IN ({_PAIRS})", 0.001).strip()}
SELECT r.id AS member_id, r.rank, m.attrs FROM ranks r JOIN members m ON m.member_id = r.id
ORDER BY r.rank DESC, r.id LIMIT 5"""

FOLLOW_SUGGESTIONS_SQL = """WITH f AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst),
common AS (SELECT a.src AS m, b.dst AS c, count(*) AS n FROM f a JOIN f b ON b.src = a.dst WHERE a.src <> b.dst GROUP BY ALL)
SELECT m, CAST(row_number() OVER (PARTITION BY m ORDER BY n DESC, c) AS INTEGER) AS rank, c, p.attrs[1], n
FROM common JOIN members p ON p.member_id = c
WHERE m IN (SELECT member_id FROM members) AND NOT EXISTS (SELECT 1 FROM f WHERE f.src = m AND f.dst = c)
QUALIFY rank <= 5"""

ROLE_FOLLOWS_SQL = """WITH follows AS (
  SELECT DISTINCT a.role AS src_role, b.role AS dst_role, src, dst
  FROM follow_edges JOIN members a ON a.member_id = src JOIN members b ON b.member_id = dst WHERE src <> dst),
fans AS (SELECT src_role, dst_role, dst, count(*) AS n FROM follows GROUP BY ALL)
SELECT src_role, dst_role, CAST(sum(n) OVER (PARTITION BY src_role, dst_role) AS BIGINT), dst, n, attrs[1]
FROM fans JOIN members ON member_id = dst
QUALIFY row_number() OVER (PARTITION BY src_role, dst_role ORDER BY n DESC, dst) = 1"""
