"""Machine-learning jobs on the fleet tables, all on ``pyspark.ml``.

Every estimator and split takes an explicit seed so reruns agree.  Fitted
parameters are returned as DataFrames: one row per coefficient, centre or
metric, so they can be stored and compared like any other table.  Only
model-sized results (a few centres or coefficients) ever reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import (DCT, PCA, IndexToString, OneHotEncoder,
                                StringIndexer, VectorAssembler, VectorIndexer, Word2Vec,
                                Word2VecModel)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import AFTSurvivalRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import minutes_between, space_tokens
from ..operators import telemetry as tm
from ..operators import terms, topics
from ..operators.graph import cut_lineage
from ..operators.sequences import pair_by_ordinal
from ..session import materialise, read_table, run_folder
from ..sources.files import read_libsvm
from .tables import distinct_messages, parse_ratings

SEED = 42

# Feature sets of the telemetry models, in vector order.
REGRESSION_FEATURES = ["Speed", "VCU_CruisingRange"]
PCA_FEATURES = ["Speed", "VCU_CruisingRange", "BMS_SOC", "IC_Odmeter", "Motor_Temperature"]
KMEANS_FEATURES = PCA_FEATURES + ["Motor_Revolution"]
LOGISTIC_FEATURES = ["Speed", "BMS_SOC", "Motor_Temperature", "VCU_CruisingRange"]
TRIP_FEATURES = ["start_day", "end_day", "delta_Soc", "delta_milige", "delta_time"]

_METRIC_SCHEMA = "name string, value double"


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vehicle_samples")


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Rows without nulls in ``cols``, with the columns packed into a double vector."""
    clean = df.dropna(subset=cols)
    return VectorAssembler(inputCols=cols, outputCol=out).transform(
        clean.select(*[F.col(c).cast("double").alias(c) if c in cols else F.col(c) for c in clean.columns]))


def _metrics(spark: SparkSession, pairs: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame([(k, float(v) if v is not None else None) for k, v in pairs],
                                 _METRIC_SCHEMA)


# ---------------------------------------------------------------- features


def status_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge-status labels indexed by frequency and encoded as indicator vectors.

    Index 0 is the most frequent label, ties in code-point order; the last
    label encodes as all zeros.
    """
    status = _status(spark, tables_dir).select("status")
    indexer = StringIndexer(inputCol="status", outputCol="idx", stringOrderType="frequencyDesc").fit(status)
    counts = status.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    indexed = indexer.transform(counts)
    encoder = OneHotEncoder(inputCols=["idx"], outputCols=["vec"], dropLast=True).fit(indexed)
    return encoder.transform(indexed).select(
        "status", F.col("idx").cast("int").alias("status_index"), "n",
        vector_to_array("vec").alias("one_hot"))


def telemetry_pca(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Top principal components of five telemetry features: loadings and explained variance.

    Components are unit eigenvectors of the sample covariance matrix; each
    is signed so that its largest-magnitude loading is positive.
    """
    data = assemble(_samples(spark, tables_dir), PCA_FEATURES)
    model = PCA(k=k, inputCol="features", outputCol="pca").fit(data)
    pc = model.pc.toArray()
    explained = model.explainedVariance.toArray()
    rows = []
    for j in range(k):
        col = pc[:, j]
        sign = 1.0 if col[abs(col).argmax()] >= 0 else -1.0
        rows += [(j + 1, f, float(sign * col[i]), float(explained[j])) for i, f in enumerate(PCA_FEATURES)]
    return spark.createDataFrame(rows, "component int, feature string, loading double, explained double")


def embedding_dct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orthonormal type-II DCT of every embedding; null or empty vectors give null."""
    emb = read_table(spark, tables_dir, "embeddings")
    ok = F.col("embedding").isNotNull() & (F.size("embedding") > 0)
    usable = emb.where(ok).select("vec_id", array_to_vector(
        F.transform("embedding", lambda x: x.cast("double"))).alias("v"))
    out = DCT(inverse=False, inputCol="v", outputCol="d").transform(usable) \
        .select("vec_id", vector_to_array("d").alias("dct"))
    empty = emb.where(~ok | F.col("embedding").isNull()).select(
        "vec_id", F.lit(None).cast("array<double>").alias("dct"))
    return out.union(empty)


def nearest_vectors(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k embeddings most similar by cosine to the one with the smallest id.

    The query vector is one row, so it is read once and inlined as a literal;
    the similarity of every other row is then a JVM-side array expression,
    and the top k come from a bounded top-k, not a full sort.
    """
    emb = read_table(spark, tables_dir, "embeddings")
    first = emb.agg(F.min("vec_id")).first()[0]
    if first is None:
        return spark.createDataFrame([], "rank int, vec_id bigint, similarity double")
    query = emb.where(F.col("vec_id") == first).select("embedding").first()[0]
    q = [float(x) for x in query] if query else []
    q_norm = math.sqrt(sum(x * x for x in q))
    qv = F.array(*[F.lit(x) for x in q]) if q else F.array().cast("array<double>")
    v = F.transform("embedding", lambda x: x.cast("double"))
    dot = F.aggregate(F.zip_with(v, qv, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    norm = F.sqrt(F.aggregate(F.transform(v, lambda a: a * a), F.lit(0.0), lambda acc, x: acc + x))
    usable = emb.where((F.col("vec_id") != first) & F.col("embedding").isNotNull()
                       & (F.size("embedding") == len(q)) & F.lit(q_norm > 0))
    scored = usable.select("vec_id", (dot / (norm * F.lit(q_norm or 1.0))).alias("similarity"), norm.alias("n")) \
                   .where(F.col("n") > 0)
    top = scored.orderBy(F.col("similarity").desc(), F.col("vec_id").asc()).limit(k).collect()
    rows = [(i + 1, r["vec_id"], r["similarity"]) for i, r in enumerate(top)]
    return spark.createDataFrame(rows, "rank int, vec_id bigint, similarity double")


def split_copies(df: DataFrame, train: float, seed: int) -> DataFrame:
    """Every row once with ``split``: ``train`` with probability ``train``, otherwise ``test``.

    The draw is a hash of the row's values and its number among equal rows, so
    it does not depend on files, partitions or order.
    """
    block = 100_000
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    blocks = counted.withColumn("__from", F.explode(F.sequence(F.lit(0), F.col("__n") - 1, F.lit(block))))
    copies = blocks.withColumn("__copy", F.explode(F.sequence("__from", F.least("__n", F.col("__from") + block) - 1)))
    draw = F.pmod(F.xxhash64(F.lit(seed), "__copy", *df.columns), F.lit(1 << 53)) / float(1 << 53)
    return copies.select(*df.columns, F.when(draw < train, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def _drawn(df: DataFrame, train: float) -> tuple[DataFrame, DataFrame]:
    """The training and test rows of ``split_copies``, drawn once: estimators pass over them many times."""
    rows = cut_lineage(split_copies(df, train, SEED))
    return tuple(rows.where(F.col("split") == part).drop("split") for part in ("train", "test"))


def random_split_samples(spark: SparkSession, tables_dir: str, train: float = 0.7,
                         seed: int = SEED) -> DataFrame:
    """Every sample once, labelled ``train`` (probability ``train``) or ``test``.

    Copies of a repeated row are split independently, and a rerun on the same
    rows gives the same split however they are stored.
    """
    return split_copies(_samples(spark, tables_dir), train, seed)


# ---------------------------------------------------------------- regression and classification


def _soc_model(spark: SparkSession, tables_dir: str):
    data = assemble(_samples(spark, tables_dir).dropna(subset=["BMS_SOC"]), REGRESSION_FEATURES)
    return LinearRegression(featuresCol="features", labelCol="BMS_SOC", maxIter=10, regParam=0.3,
                            elasticNetParam=0.8).fit(data), data


def soc_regression_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted charge and residual of every sample, to find those that the regression explains badly."""
    model, data = _soc_model(spark, tables_dir)
    return model.transform(data).select("SystemNo", "CurrentTime", *REGRESSION_FEATURES, "BMS_SOC", "prediction",
                                        (F.col("BMS_SOC") - F.col("prediction")).alias("residual"))


def soc_linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net regression of BMS_SOC on speed and cruising range, with its training summary."""
    model, _ = _soc_model(spark, tables_dir)
    s = model.summary
    pairs = [(f"coef_{c}", v) for c, v in zip(REGRESSION_FEATURES, model.coefficients.toArray())]
    pairs += [("intercept", model.intercept), ("iterations", s.totalIterations),
              ("rmse", s.rootMeanSquaredError), ("r2", s.r2)]
    pairs += [(f"objective_{i}", v) for i, v in enumerate(s.objectiveHistory)]
    return _metrics(spark, pairs)


def _charging_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = _samples(spark, tables_dir).where(F.col("BMS_ChargeSt").isNotNull())
    labelled = samples.withColumn("label", (F.col("BMS_ChargeSt") == 1).cast("double"))
    return assemble(labelled, LOGISTIC_FEATURES)


def _charging_model(spark: SparkSession, tables_dir: str):
    return LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8) \
        .fit(_charging_data(spark, tables_dir))


def charging_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net logistic regression of charging on speed, charge, temperature and range."""
    model = _charging_model(spark, tables_dir)
    pairs = [(f"coef_{c}", v) for c, v in zip(LOGISTIC_FEATURES, model.coefficients.toArray())]
    return _metrics(spark, pairs + [("intercept", model.intercept)])


def logistic_threshold_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objective history, ROC curve, its area and the F1-best threshold of the charging model.

    Rows are ``(kind, x, y)``: objective (round, loss), roc (fpr, tpr), auc,
    best_threshold (threshold, F1).  Among equal F1 scores the highest
    threshold wins.
    """
    model = _charging_model(spark, tables_dir)
    s = model.summary
    objective = spark.createDataFrame([("objective", float(i), float(v)) for i, v in enumerate(s.objectiveHistory)],
                                      "kind string, x double, y double")
    roc = s.roc.select(F.lit("roc").alias("kind"), F.col("FPR").alias("x"), F.col("TPR").alias("y"))
    best = s.fMeasureByThreshold.orderBy(F.col("F-Measure").desc(), F.col("threshold").desc()).limit(1)
    chosen = best.first()
    if chosen is not None:
        model.setThreshold(float(chosen["threshold"]))
    best = best.select(F.lit("best_threshold").alias("kind"), F.col("threshold").alias("x"),
                       F.col("F-Measure").alias("y"))
    auc = spark.createDataFrame([("auc", None, float(s.areaUnderROC))], "kind string, x double, y double")
    return objective.unionByName(roc).unionByName(auc).unionByName(best)


def _embeddings_labelled(spark: SparkSession, tables_dir: str, dims: int | None = None) -> tuple[DataFrame, int]:
    """Labelled vectors of length ``dims`` (the most common length unless given), and how many have another length."""
    emb = read_table(spark, tables_dir, "embeddings").where(
        F.col("embedding").isNotNull() & F.col("label").isNotNull())
    lengths = {r[0]: r[1] for r in emb.groupBy(F.size("embedding")).count().collect()}
    dims = dims or max(lengths, key=lambda n: (lengths[n], -n), default=0)
    return emb.where(F.size("embedding") == dims).select(
        F.col("label").cast("double").alias("label"),
        array_to_vector(F.transform("embedding", lambda x: x.cast("double"))).alias("features")), \
        sum(lengths.values()) - lengths.get(dims, 0)


def embedding_multinomial_logistic(spark: SparkSession, tables_dir: str, dims: int | None = None) -> DataFrame:
    """Softmax regression of embedding classes: coefficient matrix and intercepts.

    Rows ``(class_index, feature, coefficient, other_lengths)``; feature -1
    holds the intercept, and ``other_lengths`` counts the vectors left out
    because their length is not ``dims`` (by default the most common one).
    """
    data, others = _embeddings_labelled(spark, tables_dir, dims)
    model = LogisticRegression(family="multinomial", maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(data)
    m = model.coefficientMatrix.toArray()
    b = model.interceptVector.toArray()
    rows = [(i, j, float(m[i, j])) for i in range(m.shape[0]) for j in range(m.shape[1])]
    rows += [(i, -1, float(b[i])) for i in range(len(b))]
    return spark.createDataFrame(rows, "class_index int, feature int, coefficient double") \
        .withColumn("other_lengths", F.lit(others).cast("bigint"))


def _tree_report(spark: SparkSession, accuracy: float, rules: str, n_train: int, n_test: int) -> DataFrame:
    return spark.createDataFrame(
        [("accuracy", accuracy, None), ("test_error", 1.0 - accuracy, None),
         ("train_rows", float(n_train), None), ("test_rows", float(n_test), None),
         ("rules", None, rules)], "name string, value double, text string")


def embedding_tree_classifier(spark: SparkSession, tables_dir: str, dims: int | None = None) -> DataFrame:
    """Decision tree (gini, depth 5, 32 bins) on embeddings; test error and printed rules.

    Slots with at most 4 distinct values are indexed as categories first.
    ``other_lengths`` counts the vectors left out because their length is not
    ``dims`` (by default the most common one).
    """
    data, others = _embeddings_labelled(spark, tables_dir, dims)
    indexer = VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=4).fit(data)
    train, test = _drawn(data, 0.7)
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="indexed", impurity="gini",
                                  maxDepth=5, maxBins=32, seed=SEED)
    model = Pipeline(stages=[indexer, tree]).fit(train)
    pred = model.transform(test)
    acc = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(pred)
    return _tree_report(spark, acc, model.stages[-1].toDebugString, train.count(), test.count()) \
        .unionByName(_metrics(spark, [("other_lengths", others)]), allowMissingColumns=True)


def _status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge-status labels, materialised once: estimators pass over their input many times."""
    return cut_lineage(tm.public(tm.label_charge_status(_samples(spark, tables_dir))))


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, materialised once for the same reason."""
    stops = cut_lineage(tm.stop_flags(_status(spark, tables_dir)))
    return cut_lineage(tm.trips(cut_lineage(tm.drive_status(stops))))


def _trip_vehicles(trips: DataFrame) -> tuple[DataFrame, str]:
    """Every trip with ``in_training`` and ``predicted_SystemNo``, and the rules of the decision tree behind it.

    Label and feature indexers are fitted on all trips, the tree on about 70%
    of them.  Predictions are decoded back to vehicle codes.
    """
    drawn = cut_lineage(assemble(split_copies(trips, 0.7, SEED).withColumn("in_training", F.col("split") == "train"), TRIP_FEATURES))
    train = drawn.where("in_training")
    if not train.take(1):
        return drawn.withColumns({"label": F.lit(None).cast("double"), "prediction": F.lit(None).cast("double"),
                                  "predicted_SystemNo": F.lit(None).cast("string")}), ""
    labels = StringIndexer(inputCol="SystemNo", outputCol="label").fit(drawn)
    features = VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=6).fit(drawn)
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="indexed", impurity="gini", maxDepth=5, maxBins=32, seed=SEED)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_SystemNo", labels=labels.labels)
    model = Pipeline(stages=[labels, features, tree, decode]).fit(train)
    return cut_lineage(model.transform(drawn)), model.stages[2].toDebugString


def _held_out_accuracy(predicted: DataFrame) -> float:
    right = F.avg((F.col("predicted_SystemNo") == F.col("SystemNo")).cast("double"))
    found = predicted.where("not in_training").agg(right).first()[0]
    return float("nan") if found is None else found


def trip_tree_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, test error and rules of a decision tree that tells a trip's vehicle from its features."""
    predicted, rules = _trip_vehicles(_trips(spark, tables_dir))
    n_train = predicted.where("in_training").count()
    return _tree_report(spark, _held_out_accuracy(predicted), rules, n_train, predicted.count() - n_train)


def trip_vehicle_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vehicle that each trip's days, distance, duration and charge use suggest.

    Prints the tree's rules and its accuracy on trips outside training.
    """
    predicted, rules = _trip_vehicles(_trips(spark, tables_dir))
    print(f"{rules}accuracy on held-out trips: {_held_out_accuracy(predicted):.3f}")
    whole = ("start_day", "end_day", "delta_time")
    return predicted.select("SystemNo", "start_CurrentTime", *[F.col(c).cast("int" if c in whole else "double") for c in TRIP_FEATURES],
                            "in_training", "predicted_SystemNo")


# ---------------------------------------------------------------- clustering


def _kmeans_model(spark: SparkSession, tables_dir: str):
    data = assemble(_samples(spark, tables_dir), KMEANS_FEATURES)
    return KMeans(k=7, seed=1, maxIter=20).fit(data), data


def telemetry_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means (k 7, seed 1, 20 rounds) on six unscaled features: centres, sizes and cost."""
    model, _ = _kmeans_model(spark, tables_dir)
    sizes = model.summary.clusterSizes
    cost = float(model.summary.trainingCost)
    rows = [(i, [float(x) for x in c], int(sizes[i]), cost) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster int, center array<double>, size bigint, total_cost double")


def kmeans_cost(data: DataFrame, centres: list[list[float]], features: str = "features") -> DataFrame:
    """Sum over rows of the squared distance to the nearest centre, as one aggregate.

    The centres are few and inlined as literals; each row's distance to all
    of them is a JVM-side array expression.
    """
    v = vector_to_array(features)
    dists = [F.aggregate(F.zip_with(v, F.array(*[F.lit(float(x)) for x in c]), lambda a, b: (a - b) * (a - b)),
                         F.lit(0.0), lambda acc, x: acc + x) for c in centres]
    nearest = F.least(*dists) if len(dists) > 1 else dists[0]
    return data.agg(F.sum(nearest).alias("cost"), F.count(F.lit(1)).alias("n"))


def soc_kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared-distance cost of the telemetry samples against the fitted k-means centres."""
    model, data = _kmeans_model(spark, tables_dir)
    return kmeans_cost(data, [list(c) for c in model.clusterCenters()])


def trip_gaussian_mixture(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Three-component Gaussian mixture on trip features: weight, mean and covariance."""
    trips = cut_lineage(assemble(_trips(spark, tables_dir), TRIP_FEATURES))
    model = GaussianMixture(k=k, seed=SEED).fit(trips)
    weights = model.weights
    g = model.gaussiansDF.collect()
    rows = [(i, float(weights[i]), [float(x) for x in r["mean"].toArray()],
             [float(x) for x in r["cov"].toArray().ravel()]) for i, r in enumerate(g)]
    return spark.createDataFrame(rows, "component int, weight double, mean array<double>, covariance array<double>")


# ---------------------------------------------------------------- survival


def charge_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weibull AFT regression of charging minutes on the charge at the start.

    Sessions are paired as the charging-session job pairs them; every
    session is an observed event.  One row per session with its predicted
    0.3 and 0.6 quantiles, and the fitted coefficient, intercept and scale.
    """
    status = tm.with_bucket(_status(spark, tables_dir))
    pairs = pair_by_ordinal(status, tm.VEHICLE, tm.SERIES_ORDER, "status", "charge_start", "charge_end",
                            ["CurrentTime", "BMS_SOC"], tm.BUCKET)
    minutes = minutes_between(F.col("start_CurrentTime"), F.col("end_CurrentTime"))
    sessions = pairs.select("SystemNo", "start_CurrentTime", F.col("start_BMS_SOC").alias("start_soc"),
                            (F.col("end_BMS_SOC") - F.col("start_BMS_SOC")).alias("delta_Soc"),
                            minutes.cast("double").alias("label")) \
        .where((F.col("delta_Soc") > 0) & (F.col("label") > 0) & (F.col("label") < tm.SESSION_MAX_MINUTES)) \
        .withColumn("censor", F.lit(1.0))
    data = cut_lineage(assemble(sessions, ["start_soc"]))
    aft = AFTSurvivalRegression(quantileProbabilities=[0.3, 0.6], quantilesCol="quantiles")
    model = aft.fit(data)
    q = vector_to_array("quantiles")
    return model.transform(data).select(
        "SystemNo", "start_CurrentTime", "start_soc", F.col("label").alias("minutes"),
        F.col("prediction"), F.get(q, 0).alias("q30"), F.get(q, 1).alias("q60"),
        F.lit(float(model.coefficients[0])).alias("coefficient"),
        F.lit(float(model.intercept)).alias("intercept"), F.lit(float(model.scale)).alias("scale"))


# ---------------------------------------------------------------- text models


def _message_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = distinct_messages(read_table(spark, tables_dir, "stream_messages"))
    tokens = F.filter(space_tokens(F.col("value")), lambda t: t != F.lit(""))
    return msgs.select("topic", "partition", "offset", tokens.alias("tokens"))


def message_lda_topics(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Topic model (10 topics, 10 rounds) over message token counts.

    Every message counts in each round, and no word is left out.

    Rows ``(kind, key, terms, weights, log_likelihood, log_perplexity)``: one
    per topic with its top three terms, and one per message with its topic
    mixture.
    """
    words = _message_tokens(spark, tables_dir).select(F.concat_ws("/", "topic", "partition", "offset").alias("doc"), F.explode("tokens").alias("word"))
    model = topics.fit_topics(words.groupBy("doc", "word").agg(F.count(F.lit(1)).alias("n")), k, rounds=10, seed=SEED)
    found = topics.top_terms(model, 3).select(F.lit("topic").alias("kind"), F.col("topic").cast("string").alias("key"), "terms", "weights")
    mixtures = model.documents.select(F.lit("message").alias("kind"), F.col("doc").alias("key"), F.lit(None).cast("array<string>").alias("terms"), "weights")
    fit = model.log_likelihood
    return found.unionByName(mixtures).withColumns({"log_likelihood": F.lit(fit), "log_perplexity": F.lit(-fit / max(1, model.tokens))})


def message_word2vec(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """100-dimensional word vectors from message tokens; the model is saved and reloaded.

    Training runs in as many partitions as the session has cores.  Lists the k nearest words to the most frequent word.
    """
    docs = _message_tokens(spark, tables_dir)
    model = Word2Vec(vectorSize=100, minCount=5, windowSize=5, seed=SEED,
                     numPartitions=spark.sparkContext.defaultParallelism,
                     inputCol="tokens", outputCol="vec").fit(docs)
    path = f"{run_folder(spark, 'word2vec')}/model"
    model.write().save(path)
    loaded = Word2VecModel.load(path)
    top = docs.select(F.explode("tokens").alias("w")).groupBy("w").count() \
              .orderBy(F.col("count").desc(), F.col("w")).limit(1).collect()
    if not top:
        return spark.createDataFrame([], "word string, neighbour string, similarity double")
    word = top[0]["w"]
    return loaded.findSynonyms(word, k).select(F.lit(word).alias("word"), F.col("word").alias("neighbour"),
                                               "similarity")


def _factorisation(spark: SparkSession) -> ALS:
    blocks = max(10, spark.sparkContext.defaultParallelism)
    return ALS(numUserBlocks=blocks, numItemBlocks=blocks, rank=10, maxIter=5, regParam=0.01, userCol="user_id",
               itemCol="item_id", ratingCol="rating", coldStartStrategy="drop", seed=SEED)


def ratings_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit ALS (rank 10, 5 rounds, regularisation 0.01) with RMSE on a held-out fifth.

    Held-out ratings of users or items unseen in training are dropped before
    scoring, and their number is reported.
    """
    ratings = parse_ratings(read_table(spark, tables_dir, "rating_lines")).where("valid") \
        .select("user_id", "item_id", "rating")
    train, test = _drawn(ratings, 0.8)
    model = _factorisation(spark).fit(train)
    scored = model.transform(test)
    rmse = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction").evaluate(scored)
    n_test, n_scored = test.count(), scored.count()
    return _metrics(spark, [("rmse", rmse), ("test_rows", n_test), ("scored_rows", n_scored),
                            ("dropped_rows", n_test - n_scored), ("train_rows", train.count())])


def best_unrated(model: ALSModel, ratings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items with the highest predicted rating that each user has not rated.

    A user with r ratings needs the best r + k items at most.  Users are
    scored in classes of similar r, so one very busy user does not lengthen
    everybody's list, and the lists together grow with the ratings.
    """
    rated = materialise(ratings.select("user_id", "item_id").distinct())
    sizes = rated.groupBy("user_id").agg(F.ceil(F.log2(F.count(F.lit(1)))).cast("int").alias("power"))
    sizes = materialise(sizes)
    scored = [model.recommendForUserSubset(sizes.where(F.col("power") == r.power), k + 2**r.power)
              for r in sizes.select("power").distinct().collect()]  # at most 31 classes
    if not scored:
        return ratings.sparkSession.createDataFrame([], "user_id int, rank int, item_id int, prediction float")
    lists = reduce(DataFrame.union, scored).select("user_id", F.inline("recommendations").alias("item_id", "prediction"))
    best = Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), "item_id")
    return lists.join(rated, on=["user_id", "item_id"], how="left_anti") \
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
                .select("user_id", "rank", "item_id", "prediction")


def item_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five items for every user to try, by a factorisation of all valid ratings."""
    ratings = parse_ratings(read_table(spark, tables_dir, "rating_lines")).where("valid") \
        .select("user_id", "item_id", "rating")
    return best_unrated(_factorisation(spark).fit(ratings), ratings)


def term_counts_libsvm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document over the whole vocabulary, exchanged as LIBSVM text.

    The vocabulary is written beside the vectors, with each word's number.
    """
    folder = run_folder(spark, "term_counts")
    documents = read_table(spark, tables_dir, "documents")
    terms.write_term_counts(documents, "doc_id", "text", f"{folder}/vocabulary", f"{folder}/vectors")
    size = max(1, spark.read.parquet(f"{folder}/vocabulary").count())
    vectors = read_libsvm(spark, f"{folder}/vectors", size).select("label", F.unwrap_udt("features").alias("v"))
    return vectors.select(F.col("label").cast("long").alias("doc_id"), F.col("v.indices").alias("indices"),
                          F.col("v.values").alias("counts"))
