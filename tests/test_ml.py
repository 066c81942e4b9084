"""Invariants of the model jobs: they are fitted, so results are checked by property."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from compare import tables_dir
from voltaic.operators import terms, topics
from voltaic.plans import ml


def test_pca_matches_numpy_eigenvectors(spark):
    folder = tables_dir("sf0.001")
    got = ml.telemetry_pca(spark, folder).collect()
    samples = spark.read.parquet(f"{folder}/vehicle_samples.parquet").dropna(subset=ml.PCA_FEATURES)
    x = np.array([[r[c] for c in ml.PCA_FEATURES] for r in samples.select(*ml.PCA_FEATURES).collect()])
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    for comp in range(1, 4):
        v = vecs[:, order[comp - 1]]
        v = v * np.sign(v[np.abs(v).argmax()])
        loadings = [r.loading for r in got if r.component == comp]
        assert np.allclose(loadings, v, atol=1e-6)
        explained = [r.explained for r in got if r.component == comp][0]
        assert np.isclose(explained, vals[order[comp - 1]] / vals.sum())


def test_dct_matches_formula(spark):
    folder = tables_dir("sf0.001")
    got = {r.vec_id: r.dct for r in ml.embedding_dct(spark, folder).collect()}
    emb = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    some = sorted(emb)[:5]
    for vid in some:
        x = np.array(emb[vid], dtype=float)
        n = len(x)
        k = np.arange(n)[:, None]
        basis = np.cos(np.pi * (np.arange(n)[None, :] + 0.5) * k / n)
        scale = np.where(np.arange(n) == 0, np.sqrt(1 / n), np.sqrt(2 / n))
        assert np.allclose(got[vid], scale * (basis @ x), atol=1e-9)


def test_split_is_complete_disjoint_and_reproducible(spark):
    folder = tables_dir("sf0.001")
    a = ml.random_split_samples(spark, folder)
    b = ml.random_split_samples(spark, folder)
    n = spark.read.parquet(f"{folder}/vehicle_samples.parquet").count()
    assert a.count() == n
    train = a.where("split = 'train'").count()
    assert abs(train - 0.7 * n) <= 4 * (0.21 * n) ** 0.5 + 1
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_kmeans_cost_equals_training_cost(spark):
    folder = tables_dir("sf0.001")
    model, data = ml._kmeans_model(spark, folder)
    cost = ml.kmeans_cost(data, [list(c) for c in model.clusterCenters()]).first().cost
    assert np.isclose(cost, model.summary.trainingCost, rtol=1e-9)


def test_one_hot_orders_by_frequency(spark):
    rows = ml.status_one_hot(spark, tables_dir("sf0.001")).orderBy("status_index").collect()
    counts = [r.n for r in rows]
    assert counts == sorted(counts, reverse=True)
    k = len(rows)
    for r in rows:
        expected = [1.0 if i == r.status_index else 0.0 for i in range(k - 1)]
        assert r.one_hot == expected


def test_nearest_vectors_are_best_cosines(spark):
    folder = tables_dir("sf0.001")
    got = ml.nearest_vectors(spark, folder).collect()
    emb = spark.read.parquet(f"{folder}/embeddings.parquet").where(F.col("embedding").isNotNull()).collect()
    first = min(r.vec_id for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect())
    q = np.array([r.embedding for r in emb if r.vec_id == first][0], dtype=float)
    scores = sorted(((-float(np.dot(q, np.array(r.embedding, dtype=float)) /
                      (np.linalg.norm(q) * np.linalg.norm(np.array(r.embedding, dtype=float)))), r.vec_id)
                     for r in emb if r.vec_id != first and len(r.embedding) == len(q)
                     and np.linalg.norm(np.array(r.embedding, dtype=float)) > 0))
    assert [r.vec_id for r in got] == [v for _, v in scores[:5]]
    assert [r.rank for r in got] == [1, 2, 3, 4, 5]


def test_models_fit_and_report(spark):
    folder = tables_dir("sf0.001")
    assert {r.name for r in ml.soc_linear_regression(spark, folder).collect()} >= {"intercept", "rmse", "r2"}
    summary = ml.logistic_threshold_f1(spark, folder)
    assert summary.where("kind = 'auc'").count() == 1
    assert summary.where("kind = 'best_threshold'").count() == 1
    als = {r.name: r.value for r in ml.ratings_als(spark, folder).collect()}
    assert als["scored_rows"] + als["dropped_rows"] == als["test_rows"]
    mixture = ml.trip_gaussian_mixture(spark, folder).collect()
    assert np.isclose(sum(r.weight for r in mixture), 1.0)


def test_split_does_not_depend_on_the_layout(spark):
    rows = spark.range(3000).select((F.col("id") % 1000).alias("a"), F.when(F.col("id") % 7 > 0, "x").alias("b"))
    one, other = (ml.split_copies(df, 0.7, 1).collect() for df in (rows.coalesce(1), rows.repartition(13)))
    assert sorted(one, key=str) == sorted(other, key=str) and len(one) == 3000


def test_one_vector_of_another_length_leaves_the_rest(spark, tmp_path):
    # Made-up vectors: the first slot tells the class.
    rows = [(i, [float(i % 2), 0.1 * (i % 5)], i % 2) for i in range(200)] + [(200, [1.0, 2.0, 3.0], 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    fitted = ml.embedding_multinomial_logistic(spark, str(tmp_path)).collect()
    assert {r.feature for r in fitted} == {-1, 0, 1} and {r.other_lengths for r in fitted} == {1}
    tree = {r.name: r.value for r in ml.embedding_tree_classifier(spark, str(tmp_path)).collect()}
    assert tree["accuracy"] == 1.0 and tree["train_rows"] + tree["test_rows"] == 200 and tree["other_lengths"] == 1


def test_residuals_follow_one_line_and_average_to_zero(spark):
    rows = ml.soc_regression_residuals(spark, tables_dir("sf0.001")).toPandas()
    assert abs(rows.residual.mean()) < 1e-6
    x = np.column_stack([np.ones(len(rows)), rows.Speed, rows.VCU_CruisingRange])
    line = np.linalg.lstsq(x, rows.prediction, rcond=None)[0]
    assert np.allclose(x @ line, rows.prediction)
    best = x @ np.linalg.lstsq(x, rows.BMS_SOC, rcond=None)[0]
    assert np.sqrt((rows.residual ** 2).mean()) <= np.sqrt(((rows.BMS_SOC - best) ** 2).mean()) + 2


def test_topics_cover_every_message_with_words(spark):
    folder = tables_dir("sf0.001")
    rows = ml.message_lda_topics(spark, folder).collect()
    messages = [r for r in rows if r.kind == "message"]
    assert len(messages) == ml._message_tokens(spark, folder).where(F.size("tokens") > 0).count()
    assert all(np.isclose(sum(r.weights), 1.0) for r in messages)
    assert [len(r.terms) for r in rows if r.kind == "topic"] == [3] * 10


def test_topics_are_the_same_for_small_and_large_vocabularies(spark):
    # Made-up counts of 30 words in 40 documents.
    counts = spark.range(1200).selectExpr("concat('d', id % 40) doc", "concat('w', id div 40) word", "1 + id % 3 n").where("n > 1")
    few, many = (topics.fit_topics(counts, 3, 2, seed=1, at_hand=n) for n in (1000, 0))
    assert few.tokens == many.tokens and np.isclose(few.log_likelihood, many.log_likelihood)
    for a, b, key in ((few.terms, many.terms, "word"), (few.documents, many.documents, "doc")):
        a, b = ({r[key]: r.weights for r in df.collect()} for df in (a, b))
        assert {*a} == {*b} and all(np.allclose(a[x], b[x]) for x in a)


def test_words_are_counted_within_their_document(spark):
    # Made-up texts.
    texts = spark.createDataFrame([(1, "b a\tb\n b"), (2, " "), (3, None), (4, "Ä")], "id long, text string")
    found = terms.term_counts(texts, "id", "text")
    assert sorted(map(tuple, found.collect())) == [(1, "a", 1), (1, "b", 3), (4, "Ä", 1)]
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_rows_with_one_key_share_their_term_counts(spark, tmp_path):
    # Made-up texts.
    texts = spark.createDataFrame([(1, "a b a"), (1, "a b a"), (2, "b")], "id long, text string")
    terms.write_term_counts(texts, "id", "text", str(tmp_path / "vocabulary"), str(tmp_path / "vectors"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "vectors")).collect()) == ["1 1:4 2:2", "1 1:4 2:2", "2 2:1"]


def test_word_vectors_list_other_words_nearest_first(spark):
    near = [r.similarity for r in ml.message_word2vec(spark, tables_dir("sf0.001")).collect()]
    assert len(near) == 5 and near == sorted(near, reverse=True) and near[0] <= 1.0 + 1e-6


def test_recommended_items_are_unrated_distinct_and_best_first(spark):
    folder = tables_dir("sf0.001")
    rated = {(r.user_id, r.item_id) for r in ml.parse_ratings(ml.read_table(spark, folder, "rating_lines")).where("valid").collect()}
    items, lists = {i for _, i in rated}, {}
    for r in ml.item_recommendations(spark, folder).orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append(r)
    assert {*lists} == {u for u, _ in rated}
    for user, rows in lists.items():
        left = len(items) - sum((user, i) in rated for i in items)
        assert [r["rank"] for r in rows] == [*range(1, min(5, left) + 1)]
        assert len({r.item_id for r in rows}) == len(rows) and not any((user, r.item_id) in rated for r in rows)
        assert all(a.prediction >= b.prediction for a, b in zip(rows, rows[1:]))


def test_survival_quantiles_follow_the_weibull_formula(spark):
    rows = ml.charge_survival(spark, tables_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        scale = np.exp(r.intercept + r.coefficient * r.start_soc)
        assert np.isclose(r.prediction, scale)
        assert np.allclose([r.q30, r.q60], [scale * (-np.log(1 - q)) ** r.scale for q in (0.3, 0.6)])


def test_trip_classifier_reports_what_it_was_tested_on(spark):
    folder = tables_dir("sf0.01")
    got = {r.name: r for r in ml.trip_tree_classifier(spark, folder).collect()}
    assert 0 <= got["accuracy"].value <= 1 and np.isclose(got["accuracy"].value + got["test_error"].value, 1)
