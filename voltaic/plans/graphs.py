"""Follower-graph jobs: ranking, components, triangles, paths, degrees.

The graph is ``members`` (vertices, ``member_id`` with ``attrs``, ``age``,
``role``) and ``follow_edges`` (``src -> dst`` with ``weight`` and
``relation``).  Vertices are every member plus every edge end point missing
from members; parallel edges and self-loops are kept unless an algorithm
says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph as g
from ..session import read_table, run_folder

HUB = 1


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "members")


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "follow_edges")


def _ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    members = _members(spark, tables_dir).withColumnRenamed("member_id", "id")
    return g.vertex_ids(members, _edges(spark, tables_dir))


def _with_usernames(spark: SparkSession, tables_dir: str, scores: DataFrame, col: str) -> DataFrame:
    names = _members(spark, tables_dir).select(
        F.col("member_id"), F.get(F.col("attrs"), 0).alias("username"))
    return names.join(scores.withColumnRenamed("id", "member_id"), on="member_id", how="inner") \
                .select("member_id", "username", col)


def pagerank_tolerance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every vertex, iterated until no rank changes by more than 0.0001."""
    return g.pagerank_tolerance(_ids(spark, tables_dir), _edges(spark, tables_dir), tol=1e-4)


def pagerank_static(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every vertex after exactly ten rounds."""
    return g.pagerank_static(_ids(spark, tables_dir), _edges(spark, tables_dir), iterations=10)


def pagerank_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tolerance PageRank of members, reported with their usernames."""
    return _with_usernames(spark, tables_dir, pagerank_tolerance(spark, tables_dir), "rank")


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected components labelled by their lowest vertex id."""
    return g.connected_components(_ids(spark, tables_dir), _edges(spark, tables_dir))


def component_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component labels of members with their usernames."""
    return _with_usernames(spark, tables_dir, connected_components(spark, tables_dir), "component")


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles through every vertex, ignoring direction."""
    return g.triangle_counts(_ids(spark, tables_dir), _edges(spark, tables_dir))


def triangle_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangle counts of members with their usernames."""
    return _with_usernames(spark, tables_dir, triangle_counts(spark, tables_dir), "triangles")


def top_ranked_members(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k best-ranked members among those with exactly two attributes.

    Ranks come from PageRank (tolerance 0.001) on the subgraph of those
    members; ties go to the lower id.
    """
    members = _members(spark, tables_dir).withColumnRenamed("member_id", "id")
    kept, edges = g.subgraph(members, _edges(spark, tables_dir), F.size("attrs") == 2)
    ranks = g.pagerank_tolerance(kept.select("id"), edges, tol=1e-3)
    top = ranks.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(k)
    return top.join(kept.select("id", "attrs"), on="id") \
              .select(F.col("id").alias("member_id"), "rank", "attrs")


def graph_with_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex table: members with their attributes, other end points with defaults."""
    members = _members(spark, tables_dir).withColumnRenamed("member_id", "id")
    defaults = {"attrs": F.array(F.lit("missing")), "age": F.lit(None).cast("int"),
                "role": F.lit("missing")}
    return g.with_defaults(members, _edges(spark, tables_dir), defaults)


def graph_filter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postdocs, members over 30, edges to a lower id and heavy edges, in one aggregate.

    Both tables are stacked into one stream of tagged rows so that a single
    aggregation counts all four without joining one-row results.
    """
    m = _members(spark, tables_dir).select(
        F.lit(True).alias("is_member"), "role", "age",
        F.lit(None).cast("long").alias("src"), F.lit(None).cast("long").alias("dst"),
        F.lit(None).cast("int").alias("weight"))
    e = _edges(spark, tables_dir).select(
        F.lit(False).alias("is_member"), F.lit(None).cast("string").alias("role"),
        F.lit(None).cast("int").alias("age"), "src", "dst", "weight")
    both = m.union(e)
    return both.agg(
        F.count_if(F.col("is_member") & (F.col("role") == "postdoc")).alias("postdocs"),
        F.count_if(F.col("is_member") & (F.col("age") > 30)).alias("over_30"),
        F.count_if(~F.col("is_member") & (F.col("src") > F.col("dst"))).alias("down_edges"),
        F.count_if(~F.col("is_member") & (F.col("weight") > 3)).alias("heavy_edges"))


def edge_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each heavy edge (weight above 5) as a line 'source relation target'."""
    names = _members(spark, tables_dir).select(F.col("member_id").alias("id"),
                                               F.get(F.col("attrs"), 0).alias("name"))
    heavy = _edges(spark, tables_dir).where(F.col("weight") > 5)
    t = g.triplets(names, heavy, "name", F.lit("missing"))
    line = F.concat(F.col("src_name"), F.lit(" "), F.col("relation"), F.lit(" "), F.col("dst_name"))
    return t.select("src", "dst", "weight", line.alias("line"))


def member_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-, out- and total degree of every vertex with an edge."""
    return g.degrees(_edges(spark, tables_dir))


def max_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vertex with the highest in-, out- and total degree; ties to the lowest id."""
    return g.max_degrees(g.degrees(_edges(spark, tables_dir)))


def degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices per total degree, vertices without edges at degree zero."""
    deg = g.degrees(_edges(spark, tables_dir)).select("id", "degree")
    all_deg = _ids(spark, tables_dir).join(deg, on="id", how="left") \
        .select(F.coalesce(F.col("degree"), F.lit(0)).cast("long").alias("degree"))
    return all_deg.groupBy("degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def older_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each member, how many followers are older than it, and their mean age."""
    members = _members(spark, tables_dir).select(F.col("member_id").alias("id"), "age")
    msgs = g.aggregate_messages(members, _edges(spark, tables_dir), "age",
                                lambda s, d: s > d, message="src", to="dst")
    return msgs.select("id", F.col("n").alias("n_older"), F.col("mean").alias("mean_age"))


def shortest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted directed distance from the hub member 1 to every vertex."""
    return g.shortest_paths(_ids(spark, tables_dir), _edges(spark, tables_dir), source=HUB)


def members_with_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member with its username and out-degree, zero when it follows nobody."""
    out = _edges(spark, tables_dir).groupBy(F.col("src").alias("member_id")) \
        .agg(F.count(F.lit(1)).alias("out_degree"))
    members = _members(spark, tables_dir).select("member_id", F.get(F.col("attrs"), 0).alias("username"))
    return members.join(out, on="member_id", how="left") \
        .select("member_id", "username", F.coalesce(F.col("out_degree"), F.lit(0)).alias("out_degree"))


def follow_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five accounts for each member to follow, from the graph exchanged as an edge-list text file."""
    path = f"{run_folder(spark, 'follow_suggestions')}/edges"
    g.save_edge_list(_edges(spark, tables_dir), path)
    members = _members(spark, tables_dir)
    found = g.follow_suggestions(members.select(F.col("member_id").alias("id")), g.load_edge_list(spark, path))
    names = members.select(F.col("member_id").alias("suggested"), F.get("attrs", F.lit(0)).alias("username"))
    return found.join(names, on="suggested").select(F.col("id").alias("member_id"), "rank", F.col("suggested").alias("suggested_id"),
                                                    "username", "common")


def role_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follows between every two roles and the favourite member in each, with members loaded from comma-separated text."""
    path = f"{run_folder(spark, 'role_follows')}/members"
    g.save_vertex_attributes(_members(spark, tables_dir).select(F.col("member_id").alias("id"), "role", "attrs"), path)
    members = g.load_vertex_attributes(spark, path, columns=["role"], encoded=True)
    names = members.select(F.col("id").alias("top_id"), F.get("attrs", 0).alias("top_username"))
    return g.follows_between_groups(members, _edges(spark, tables_dir), "role").join(names, on="top_id") \
        .select("src_role", "dst_role", "n_follows", "top_id", "top_follows", "top_username")
