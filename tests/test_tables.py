"""Documents, ratings, profiles, reshaping and rules on small made-up inputs."""

from __future__ import annotations

import math

import numpy as np

from voltaic.operators import profile, reshape
from voltaic.plans import tables
from voltaic.sources.people import parse_people


def test_people_documents_are_strictly_typed(spark):
    # Made-up driver documents for the test, including broken and oddly typed ones.
    docs = ['{"name": "Andy", "age": 30, "salary": 4200, "address": {"city": "Wuhan", "state": "HB"}}',
            '{"age": "31", "name": " Bo ", "salary": 3000.5}',
            '{"name": 12, "age": 22.0, "address": {"city": 5}}',
            '{"name": "R\\u00e4n", "age": null',
            '[1, 2]', '', '{"salary": null, "name": "Cy", "age": 19}']
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    got = [tuple(r) for r in parse_people(df).collect()]
    assert got[0] == ("Andy", 30, 4200.0, "Wuhan", "HB", True)
    assert got[1] == (" Bo ", None, 3000.5, None, None, True)
    assert got[2] == (None, None, None, None, None, True)
    assert all(r == (None, None, None, None, None, False) for r in got[3:6])
    assert got[6] == ("Cy", 19, None, None, None, True)


def test_rating_lines_are_validated_and_quarantined(spark, tmp_path):
    lines = ["1::2::3.5::1700000000", " 4 :: 5 :: 4 :: 1700000001\r", "1::2::3", "1::2::3::4::5", "",
             "x::2::3::4", "9999999999::1::1::1", "7::8::abc::9"]
    src = str(tmp_path / "lines")
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(src)
    parsed = tables.ratings_parse_job(spark, src, str(tmp_path / "out"))
    assert sorted(tuple(r) for r in parsed.collect()) == [(1, 2, 3.5, 1700000000), (4, 5, 4.0, 1700000001)]
    table = spark.read.parquet(str(tmp_path / "out"))
    assert table.where("outcome = 'quarantined'").count() == 6


def test_profile_matches_numpy(spark):
    values = [1.0, 2.0, 2.0, 5.0, None, 9.5]
    df = spark.createDataFrame([(v, "t") for v in values], "x double, s string")
    row = profile.profile_column(df, "x").first()
    x = np.array([v for v in values if v is not None])
    m = x - x.mean()
    assert row.max == 9.5 and row.min == 1.0
    assert math.isclose(row.variance, x.var(ddof=1))
    assert math.isclose(row.skewness, (m ** 3).mean() / (m ** 2).mean() ** 1.5)
    assert math.isclose(row.kurtosis, (m ** 4).mean() / (m ** 2).mean() ** 2 - 3)
    table = {r.ColnumName: r for r in profile.profile_table(df).collect()}
    assert table["x"].max == "9.5" and table["x"].min == "1.0"
    assert table["s"].max == "t" and table["s"].avg is None


def test_constant_column_has_null_shape_moments(spark):
    row = profile.profile_column(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x").first()
    assert row.skewness is None and row.kurtosis is None and row.stddev == 0.0


def test_transpose_small_table(spark):
    df = spark.createDataFrame([("feb", 7, 31), ("jan", 12, 5), ("mar", 3, 8)],
                               "month string, trips int, charges int")
    out = {r.vals: tuple(r)[1:] for r in reshape.transpose(df, "month").collect()}
    assert out == {"trips": (7.0, 12.0, 3.0), "charges": (31.0, 5.0, 8.0)}


def test_association_rule_at_exact_confidence(spark):
    sets = spark.createDataFrame([(["p"], 50), (["q"], 90), (["q", "p"], 40), (["p", "q", "r"], 3)],
                                 "items array<string>, freq long")
    rules = [tuple(r) for r in tables.association_rules(sets).collect()]
    assert rules == [(["p"], "q", 0.8)]


def test_word_tokens_follow_single_space_rules(spark):
    rows = [("a b  a",), ("   ",), ("",), (None,), (" x\ty ",), ("Laden laden",)]
    counts = {r.word: r.n for r in tables.word_counts(spark.createDataFrame(rows, "value string")).collect()}
    assert counts == {"a": 2, "b": 1, "": 3, "x\ty": 1, "Laden": 1, "laden": 1}


def test_named_mean_aggregate_skips_nulls_and_is_null_on_empty(spark, tmp_path):
    docs = ['{"name": "a", "salary": 5100}', '{"name": "b", "salary": 2700}', '{"name": "c"}',
            '{"name": "d", "salary": 6000}', '{"name": "e", "salary": 4600}']
    folder = str(tmp_path / "t1")
    import os
    os.makedirs(folder)
    spark.createDataFrame([(d,) for d in docs], "doc string").write.parquet(f"{folder}/person_docs.parquet")
    row = tables.mean_salary(spark, folder).first()
    assert (row.mean_salary, row.n) == (4600.0, 4)
    empty = str(tmp_path / "t2")
    os.makedirs(empty)
    spark.createDataFrame([('{"name": "x"}',)], "doc string").write.parquet(f"{empty}/person_docs.parquet")
    row = tables.mean_salary(spark, empty).first()
    assert row.mean_salary is None and row.n == 0


def test_partition_filter_prunes_folders(spark, tmp_path):
    from datetime import datetime
    df = spark.createDataFrame([(datetime(2024, 3, d, 12), d) for d in (1, 2, 3)], "CurrentTime timestamp, v int")
    back = tables.partitioned_roundtrip(spark, df, str(tmp_path / "by_day"))
    picked = back.where("day = date'2024-03-02'")
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert [r.v for r in picked.collect()] == [2]


def test_profile_table_scans_once_without_python(spark):
    from compare import tables_dir
    samples = spark.read.parquet(f"{tables_dir('sf0.001')}/vehicle_samples.parquet")
    out = profile.profile_table(samples)
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
    assert "EvalPython" not in plan


def test_json_to_parquet_fails_on_existing_target_unless_overwrite(spark, tmp_path):
    import pytest
    # Made-up driver documents for the test.
    src = str(tmp_path / "docs")
    spark.createDataFrame([('{"name": "Andy", "age": 30}',), ('{broken',)], "doc string").write.parquet(src)
    out = str(tmp_path / "people")
    assert tables.json_to_parquet_job(spark, src, out).count() == 1
    with pytest.raises(Exception):
        tables.json_to_parquet_job(spark, src, out)
    assert tables.json_to_parquet_job(spark, src, out, overwrite=True).count() == 1


def test_only_a_single_object_is_a_valid_document(spark):
    # Made-up documents for the test: text after the object, two objects, an array, nothing.
    docs = ['{"name": "a"}', ' {"name": "b"} ', '{"name": "c"} xyz', '{"name": "d"}{"name": "e"}', '{"name": "f"}, {"name": "g"}',
            '{"name": "h"}],[1', '[{"name": "i"}]', "", "null"]
    got = parse_people(spark.createDataFrame([(d,) for d in docs], "doc string")).collect()
    assert [r.valid for r in got] == [True, True] + [False] * 7


def test_mean_salary_of_an_empty_table_is_one_row(spark, tmp_path):
    spark.createDataFrame([], "doc string").write.parquet(str(tmp_path / "person_docs.parquet"))
    assert [tuple(r) for r in tables.mean_salary(spark, str(tmp_path)).collect()] == [(None, 0)]
