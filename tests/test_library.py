"""Smaller library pieces: loaders, views, format conversion, deltas, pivots, previews."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from voltaic.functions.text import decimal_text, row_to_map
from voltaic.operators import graph as g, reshape
from voltaic.operators.reshape import pivot_dense, pivot_sum
from voltaic.operators.sequences import forward_delta, label_runs
from voltaic.operators.terms import numbered
from voltaic.sources import files
from voltaic.streaming.sources import start_preview


def test_edge_list_and_vertex_loaders(spark, tmp_path):
    (tmp_path / "edges.txt").write_text("# comment\n2 1\n4\t1\n1 2\n1 2\n")
    (tmp_path / "users.txt").write_text("1,ann,Ann Lee\n2,bob\n3,cy,Cy Do,prof\n")
    e = g.load_edge_list(spark, str(tmp_path / "edges.txt"))
    assert sorted(map(tuple, e.collect())) == [(1, 2, 1), (1, 2, 1), (2, 1, 1), (4, 1, 1)]
    c = g.load_edge_list(spark, str(tmp_path / "edges.txt"), canonical=True)
    assert sorted((r.src, r.dst) for r in c.collect()) == [(1, 2), (1, 2), (1, 2), (1, 4)]
    v = {r.id: r.attrs for r in g.load_vertex_attributes(spark, str(tmp_path / "users.txt")).collect()}
    assert v == {1: ["ann", "Ann Lee"], 2: ["bob"], 3: ["cy", "Cy Do", "prof"]}
    ids = spark.createDataFrame([(1,), (2,), (5,)], "id long")
    joined = g.join_vertices(ids, spark.createDataFrame([(1, 3)], "id long, deg long"), {"deg": F.lit(0)})
    assert sorted(map(tuple, joined.collect())) == [(1, 3), (2, 0), (5, 0)]


def test_views_and_format_conversion(spark, tmp_path):
    people = spark.createDataFrame([(None, "Ilse"), (52, "Tomas"), (17, "Priya")], "age long, name string")
    got = files.sql_with_views(spark, "SELECT name FROM people WHERE age BETWEEN 13 AND 19", people=people)
    assert [r.name for r in got.collect()] == ["Priya"]
    shared = files.share_global_view(people, "people_shared")
    assert shared.count() == 3
    people.write.json(str(tmp_path / "people.json"))
    out = files.convert_format(spark, str(tmp_path / "people.json"), "json", ["name", "age"],
                               str(tmp_path / "people.parquet"))
    assert sorted(r.name for r in out.collect()) == ["Ilse", "Priya", "Tomas"]
    described = files.describe_schema(out).collect()
    assert [(r.position, r.name, r.type) for r in described] == [(1, "name", "string"), (2, "age", "bigint")]


def test_forward_delta_and_pivots(spark):
    t0 = datetime(2024, 3, 1, 23, 0)
    df = spark.createDataFrame([("v", t0 + timedelta(hours=h), float(m)) for h, m in [(0, 1), (1, 4), (2, 9)]],
                               "k string, t timestamp, m double").withColumn("b", F.to_date("t"))
    deltas = [r.delta_m for r in forward_delta(df, ["k"], ["t"], ["m"], "b").orderBy("t").collect()]
    assert deltas == [3.0, 5.0, None]
    long = spark.createDataFrame([("a", "x", 1.0), ("a", "x", 1.0), ("a", "y", 2.0), ("b", "x", 5.0)],
                                 "k string, name string, v double")
    dense = {r.k: (r.x, r.y) for r in pivot_dense(long, ["k"], "name", "v", ["x", "y"]).collect()}
    assert dense == {"a": (1.0, 2.0), "b": (5.0, 0.0)}
    summed = {r.k: (r.x, r.y) for r in pivot_sum(long, ["k"], "name", "v", ["x", "y"]).collect()}
    assert summed == {"a": (2.0, 2.0), "b": (5.0, None)}


def test_row_to_map_keeps_nulls(spark):
    df = spark.createDataFrame([("Noor", 41, None)], "name string, age int, salary double")
    assert df.select(row_to_map(["name", "age", "salary"]).alias("m")).first().m == \
        {"name": "Noor", "age": "41", "salary": None}


def test_memory_preview_of_a_stream(spark, tmp_path):
    spark.createDataFrame([(i,) for i in range(5)], "value int").write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("value int").parquet(str(tmp_path / "in"))
    q = start_preview(stream, name="preview_check", to_memory=True)
    q.processAllAvailable()
    q.stop()
    assert spark.table("preview_check").count() == 5


def test_parse_json_strings_with_and_without_schema(spark):
    # Made-up nested document for the test.
    df = spark.createDataFrame([('{"vin": "T-7", "depot": {"hall": "north", "bay": 4}}',)], "doc string")
    given = files.parse_json_strings(df, "doc", "vin string, depot struct<hall string, bay long>")
    assert given.first().parsed.depot.hall == "north"
    inferred = files.parse_json_strings(df, "doc")
    assert inferred.first().parsed.depot.bay == 4


def test_schema_keeps_a_field_of_the_last_document_only(spark):
    # Made-up documents for the test.
    docs = [(f'{{"n": {i}}}',) for i in range(1200)] + [('{"late": "yes"}',)]
    parsed = files.parse_json_strings(spark.createDataFrame(docs, "doc string").coalesce(1), "doc")
    assert parsed.where("parsed.late = 'yes'").count() == 1


def test_decimal_text_is_plain_and_reads_back(spark):
    expected = {1.2345678901234568e-5: "0.000012345678901234568", 1e21: "1" + "0" * 21 + ".0", -1e7: "-10000000.0",
                12345678.25: "12345678.25", -2.5e-9: "-0.0000000025", 0.5: "0.5", 0.0: "0.0", 1.25e300: "125" + "0" * 298 + ".0"}
    rows = spark.createDataFrame([(x,) for x in expected], "x double").select("x", decimal_text(F.col("x")).alias("t")).collect()
    assert {r.x: r.t for r in rows} == expected


def test_transpose_takes_any_number_of_headers(spark):
    wide = reshape.transpose(spark.range(1100).select("id", F.col("id").alias("twice")), "id")
    assert len(wide.columns) == 1101


def test_csv_gives_every_text_and_number_back(spark, tmp_path):
    # Made-up texts that CSV readers tend to change.
    texts = ["", " a ", 'q"x"', "c,d", "b\\", '\\"', "l\nm", "l\r\nm\r", "#x", '"', "\t", "\\N", None]
    df = spark.createDataFrame([(t, i, 0.1 + i * 1e-17 + 1e22 * (i % 2)) for i, t in enumerate(texts)], "t string, i int, x double")
    files.write_csv(df, str(tmp_path / "csv"))
    back = files.read_csv(spark, str(tmp_path / "csv"), df.schema)
    assert sorted(back.collect(), key=lambda r: r.i) == df.collect()


def test_runs_across_buckets_keep_every_row(spark):
    labels = "aabbbbbbacc"
    df = spark.createDataFrame([("v", i, i // 2, x) for i, x in enumerate(labels)] + [("w", 0, 0, "a")], "k string, t int, b int, x string")
    runs = [tuple(r) for r in label_runs(df, ["k"], ["t"], "x", ["t"], "b").orderBy("k", "start_t").collect()]
    assert runs == [("v", "a", 0, 1, 2), ("v", "b", 2, 7, 6), ("v", "a", 8, 8, 1), ("v", "c", 9, 10, 2), ("w", "a", 0, 0, 1)]


def test_numbers_follow_the_order_over_all_tasks(spark):
    df = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("x"))
    assert all(r.x == r.number for r in numbered(df, [F.col("x")]).collect())
