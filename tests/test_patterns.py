"""Itemsets, topics, schemas, text files and trip models, on rows made up for the tests and on the smallest tables."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from compare import tables_dir
from voltaic.functions.json import infer_schema
from voltaic.operators import graph, topics
from voltaic.plans import ml, tables, telemetry
from voltaic.sources import files


def test_sets_liked_together_match_a_plain_count(spark):
    rng = random.Random(4)
    rows = [(u, i, rng.choice([1.0, 3.5, 4.0, 5.0]), rng.randrange(3)) for u in range(60) for i in rng.choices(range(12), k=9)]
    last = {}
    for u, i, r, t in rows:
        last[u, i] = max(last.get((u, i), (-1, 0)), (t, r))
    likes = {}
    for (u, i), (_, r) in last.items():
        if r >= 4:
            likes.setdefault(u, set()).add(i)
    n, single = len(likes), Counter(i for s in likes.values() for i in s)
    want = {}
    for size in range(2, 8):
        for items in combinations(range(12), size):
            freq = sum(s.issuperset(items) for s in likes.values())
            if freq * 10 >= n:
                lift = freq / n
                for i in items:
                    lift /= single[i] / n
                want[items] = (freq, round(lift, 9))
    ratings = spark.createDataFrame(rows, "user_id int, item_id int, rating float, rated_at long")
    got = {tuple(r["items"]): (r.freq, round(r.lift, 9)) for r in tables.sets_liked_together(ratings).collect()}
    assert got == want
    assert tables.sets_liked_together(ratings.limit(0)).count() == 0


def test_topics_part_two_vocabularies(spark):
    rng = random.Random(1)
    rows = [(str(d), f"{'xy'[d % 2]}{rng.randrange(15)}", 3) for d in range(80) for _ in range(12)]
    counts = spark.createDataFrame(rows, "doc string, word string, n long").groupBy("doc", "word").agg(F.sum("n").alias("n"))
    short, long = (topics.fit_topics(counts, 2, rounds, 3) for rounds in (1, 25))
    assert long.log_likelihood > short.log_likelihood and long.tokens == 80 * 36
    first = [{t[0] for t in r.terms} for r in topics.top_terms(long, 10).collect()]
    assert sorted(map(sorted, first)) == [["x"], ["y"]]
    assert all(abs(sum(r.weights) - 1) < 1e-9 for r in long.documents.collect())
    assert long.terms.agg(F.sum(F.col("weights")[0])).first()[0] == pytest.approx(1)


def test_schema_of_all_documents(spark):
    docs = ['{"a": 1, "b": 1.5, "c": [1, 2.5], "d": [{"x": "s"}], "m": 1, "z": true, "n": null, "k b": {"VOID": "t"}}', '{"m": "x", "b": 2, "a": null}',
            '[1]', "{", None, '{"a": 1} {"q": 2}']
    table = spark.createDataFrame([(d,) for d in docs], "doc string")
    schema, invalid = infer_schema(table, "doc")
    assert {f.name: f.dataType.simpleString() for f in schema} == {
        "a": "bigint", "b": "double", "c": "array<double>", "d": "array<struct<x:string>>", "k b": "struct<VOID:string>", "m": "string", "n": "string", "z": "boolean"}
    assert invalid == 4
    parsed = files.parse_json_strings(table, "doc").select("parsed.*").collect()
    assert (parsed[0].a, parsed[1].m) == (1, "x")
    found = {r.path: r.type for r in tables.people_inferred_schema(spark, tables_dir("odd")).collect()}
    assert found["address.city"] == "string" and found["salary"] == "double" and "_corrupt_record" in found


def test_text_files_restore_vertices(spark, tmp_path):
    rows = [(1, "a,b", ["", None, " x ", 'q"\\\n', "%", "é😀"]), (2, None, []), (3, "", [""])]
    graph.save_vertex_attributes(spark.createDataFrame(rows, "id long, role string, attrs array<string>"), str(tmp_path / "v"))
    loaded = graph.load_vertex_attributes(spark, str(tmp_path / "v"), columns=["role"], encoded=True)
    assert sorted(map(tuple, loaded.collect())) == rows
    spark.createDataFrame([("7; 1.5 ;x;y",), ("8;n",)], "value string").write.text(str(tmp_path / "t"))
    typed = files.read_delimited(spark, str(tmp_path / "t"), ["id", "size"], ["int", "double"], ";", rest="more")
    assert sorted(map(tuple, typed.collect())) == [(7, 1.5, ["x", "y"]), (8, None, [])]
    named = files.read_delimited(spark, str(tmp_path / "t"), ["id", "size"], sep=";")
    assert sorted(map(tuple, named.collect())) == [("7", "1.5"), ("8", "n")]


def test_files_follow_the_data_not_the_tasks(spark, tmp_path):
    rows = spark.range(5000).select("id", (F.col("id") % 5).alias("day")).repartition(40)
    files.write_partitioned(rows, str(tmp_path / "t"), ["day"])
    written = [f for _, _, names in os.walk(tmp_path / "t") for f in names if f.endswith(".parquet")]
    assert len(written) == 5 and spark.read.parquet(str(tmp_path / "t")).count() == 5000


def test_trip_predictions_decode_to_vehicles(spark):
    rows = ml.trip_vehicle_predictions(spark, tables_dir("sf0.01")).collect()
    train = [r for r in rows if r.in_training]
    vehicles = Counter(r.SystemNo for r in train)
    assert {r.predicted_SystemNo for r in rows} <= set(vehicles)
    assert sum(r.SystemNo == r.predicted_SystemNo for r in train) >= max(vehicles.values())
    same = {}
    for r in rows:
        assert same.setdefault(tuple(r)[2:7], r.predicted_SystemNo) == r.predicted_SystemNo


def test_place_ranks_add_up(spark):
    rows = telemetry.trip_place_ranks(spark, tables_dir("odd")).collect()
    assert sum(r.rank for r in rows) == pytest.approx(len(rows))
    assert sum(r.n_departures for r in rows) == sum(r.n_arrivals for r in rows) > 0
