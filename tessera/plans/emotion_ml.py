"""Emotion classification jobs on the standardized set-A segment features (overlap 5 s).

Train rows fit, the one test segment per recording is scored; rows with a null
feature are dropped. Every fit and score is an MLlib or DataFrame job; the
driver only holds parameters and feature-sized matrices.

Where MLlib differs from the classic single-machine learners, the difference is
stated: trees are limited to depth 30 and bin their split points; the
Gaussian-kernel SVM works on Nyström kernel features with a squared hinge loss; the dense
network uses sigmoid hidden layers, a softmax output and L-BFGS (no dropout) instead of ReLU,
dropout and Adam.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ml
from tessera.plans import set_a
from tessera.session import cut_lineage, output_dir
from tessera.sources.sinks import write_table
from tessera.sources.tables import table_path

KEYS = ["rec_day", "label", "seg"]
N_FEATURES = 52
N_CLASSES = 8
SEED = 0
RBF_C = 500.0
RBF_GAMMA = 0.1
FOREST_TREES = 100
MAX_DEPTH = 30
KEEP_FEATURES = 15


_ROWS: dict[tuple, DataFrame] = {}


def _recordings_version(spark: SparkSession, data_dir: str) -> tuple:
    """The application and the names, lengths and times of the recordings' files: what is kept holds for these."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, "physio_a"))
    rows = files.select("path", "length", "modificationTime").collect()
    return (spark.sparkContext.applicationId, *sorted((r.path, r.length, r.modificationTime) for r in rows))


def emotion_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized rows without null features, checkpointed: every learner below iterates over them.

    The table is materialised once per Spark application and state of the recordings and
    shared by the classifier and search jobs run in that application.
    """
    key = _recordings_version(spark, data_dir)
    if key not in _ROWS:
        rows = ml.complete_rows(set_a.standardize_features(spark, data_dir))
        _ROWS[key] = cut_lineage(rows.withColumn("label", F.col("label").cast("int")))
    return _ROWS[key]


def split_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = emotion_rows(spark, data_dir)
    return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")


def _label_double(df: DataFrame) -> DataFrame:
    return df.withColumn("_y", F.col("label").cast("double"))


# --- nearest neighbour and its reports ---------------------------------------------

NEAREST_CTE = f"""
{set_a.STANDARDIZED_ROWS_CTE},
ok AS (SELECT * FROM std WHERE len(list_filter(features, lambda x: x IS NULL OR isnan(x))) = 0),
d AS (
  SELECT te.rec_day, te.label, te.seg, tr.label AS prediction, tr.rec_day AS nearest_day, tr.label AS nl,
         tr.seg AS nearest_seg, list_distance(te.features, tr.features) AS dist
  FROM ok te JOIN ok tr ON te.split = 'test' AND tr.split = 'train'),
nn AS (
  SELECT rec_day, label, seg, CAST(prediction AS INTEGER) AS prediction, nearest_day, nearest_seg FROM (
    SELECT *, row_number() OVER (PARTITION BY rec_day, label, seg ORDER BY dist, nearest_day, nl, nearest_seg) AS rn
    FROM d) WHERE rn = 1)
"""

KNN_CLASSIFY_SQL = f"WITH {NEAREST_CTE} SELECT * FROM nn"

CONFUSION_MATRIX_SQL = f"""
WITH {NEAREST_CTE},
grid AS (SELECT CAST(a.range AS INTEGER) AS label, CAST(b.range AS INTEGER) AS prediction FROM range(8) a CROSS JOIN range(8) b),
c AS (SELECT label, prediction, COUNT(*) AS n FROM nn GROUP BY ALL),
cm AS (SELECT g.label, g.prediction, COALESCE(c.n, 0) AS n FROM grid g LEFT JOIN c USING (label, prediction))
SELECT label, prediction, n,
       CASE WHEN SUM(n) OVER (PARTITION BY label) > 0 THEN 100.0 * n / SUM(n) OVER (PARTITION BY label) END AS row_pct
FROM cm
"""

CLASSIFICATION_SCORES_SQL = f"""
WITH {NEAREST_CTE}
SELECT COUNT(*) AS n, AVG(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
       1.0 - AVG(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS error
FROM nn
"""


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of the nearest training segment (Euclidean, k = 1) for every test segment."""
    train, test = split_rows(spark, data_dir)
    nn = ml.nearest_neighbour(train, test, KEYS)
    return nn.select(*KEYS, "prediction", F.col("nearest_rec_day").alias("nearest_day"), "nearest_seg")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 64 (label, prediction) cells of the nearest-neighbour predictions with row percentages."""
    return ml.confusion_matrix(knn_classify(spark, data_dir), N_CLASSES)


def classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of test rows, accuracy and error rate of the nearest-neighbour predictions."""
    return ml.classification_scores(knn_classify(spark, data_dir))


# --- single models ------------------------------------------------------------------

def softmax_classifier(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Multinomial logistic regression, L2 penalty |w|²/(2C) on the summed log-loss (C = 1).

    MLlib minimises mean log-loss + regParam/2 |w|², so regParam = 1 / (C·n);
    intercepts are not penalised and features are not rescaled again.
    """
    from pyspark.ml.classification import LogisticRegression

    train, test = split_rows(spark, data_dir)
    n = train.count()
    lr = LogisticRegression(featuresCol="vec", labelCol="_y", family="multinomial", regParam=1.0 / (c * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=500, tol=1e-9)
    model = lr.fit(ml.with_vector(_label_double(train)))
    return ml.predictions_table(model.transform(ml.with_vector(test)), KEYS)


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini decision tree, depth at most 30 (MLlib's limit), no other stopping rule."""
    from pyspark.ml.classification import DecisionTreeClassifier

    train, test = split_rows(spark, data_dir)
    dt = DecisionTreeClassifier(featuresCol="vec", labelCol="_y", impurity="gini", maxDepth=MAX_DEPTH, maxBins=256,
                                minInstancesPerNode=1, minInfoGain=0.0, seed=SEED)
    model = dt.fit(ml.with_vector(_label_double(train)))
    return ml.predictions_table(model.transform(ml.with_vector(test)), KEYS)


def linear_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear discriminant with class means, pooled within-class covariance and class-share priors."""
    train, test = split_rows(spark, data_dir)
    model = ml.linear_discriminant_model(train)
    return ml.score_linear(test, model).select(*KEYS, "prediction")


def rbf_svm(spark: SparkSession, data_dir: str, c: float = RBF_C, gamma: float = RBF_GAMMA) -> DataFrame:
    """Gaussian-kernel SVM (C = 500, γ = 0.1), approximated: one class against the rest on Nyström features.

    With at most 512 training rows every row is a landmark and the kernel is exact. The loss
    is the squared hinge, so only rows inside the margin shape the model.
    """
    train, test = split_rows(spark, data_dir)
    fitted = ml.fit_rbf_svm(train, KEYS, c, gamma, seed=SEED)
    return ml.predictions_table(ml.predict_rbf_svm(fitted, test), KEYS)


def _mlp(layers: list[int], seed: int, max_iter: int = 200, initial=None, step: float = 0.03, solver: str = "l-bfgs"):
    from pyspark.ml.classification import MultilayerPerceptronClassifier

    mlp = MultilayerPerceptronClassifier(featuresCol="vec", labelCol="_y", layers=layers, seed=seed,
                                         maxIter=max_iter, solver=solver, stepSize=step, blockSize=128, tol=1e-9)
    if initial is not None:
        mlp.setInitialWeights(initial)
    return mlp


def mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense network 52-128-80-8: sigmoid hidden layers, softmax output, L-BFGS, seeded."""
    train, test = split_rows(spark, data_dir)
    model = _mlp([N_FEATURES, 128, 80, N_CLASSES], SEED).fit(ml.with_vector(_label_double(train)))
    return ml.predictions_table(model.transform(ml.with_vector(test)), KEYS)


# --- forests and feature elimination ----------------------------------------------------

def _forest(trees: int = FOREST_TREES, depth: int = MAX_DEPTH, seed: int = SEED):
    from pyspark.ml.classification import RandomForestClassifier

    return RandomForestClassifier(featuresCol="vec", labelCol="_y", numTrees=trees, maxDepth=min(depth, MAX_DEPTH),
                                  featureSubsetStrategy="sqrt", impurity="gini", seed=seed, maxBins=64,
                                  maxMemoryInMB=1024)


def elimination_order(train: DataFrame, keep: int = 1, test: DataFrame | None = None):
    """Recursive feature elimination with a seeded forest, one feature per step.

    Returns (dropped features in drop order, survivors, accuracy per feature
    count when ``test`` is given: the forest fitted at each step is scored).
    """
    remaining = list(range(N_FEATURES))
    dropped: list[int] = []
    curve: dict[int, float] = {}
    train = _label_double(train)
    while True:
        model = _forest().fit(ml.with_vector(train, keep=remaining))
        if test is not None:
            curve[len(remaining)] = ml.accuracy(model.transform(ml.with_vector(test, keep=remaining)))
        if len(remaining) <= keep:
            break
        imp = model.featureImportances.toArray()
        worst = min(range(len(remaining)), key=lambda i: (imp[i], i))
        dropped.append(remaining.pop(worst))
    return dropped, remaining, curve


_ELIMINATION: dict[tuple, tuple[list[int], dict[int, float]]] = {}


def elimination(spark: SparkSession, data_dir: str) -> tuple[list[int], dict[int, float]]:
    """One full elimination pass down to one feature: (features in drop order, the survivor last;
    test accuracy of the forest fitted at each feature count).

    Every step refits the same seeded forest, so eliminating down to 15 is the
    first 37 steps of this pass; the pass runs once per application and data
    folder and serves the selection, model and curve jobs.
    """
    key = _recordings_version(spark, data_dir)
    if key not in _ELIMINATION:
        train, test = split_rows(spark, data_dir)
        dropped, remaining, curve = elimination_order(train, 1, test)
        _ELIMINATION[key] = (dropped + remaining, curve)
    return _ELIMINATION[key]


def kept_features(spark: SparkSession, data_dir: str, keep: int = KEEP_FEATURES) -> list[int]:
    order, _ = elimination(spark, data_dir)
    return sorted(order[len(order) - keep:])


def eliminate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature ranks from recursive elimination down to 15: survivors rank 1, the last dropped 2, ..."""
    order, _ = elimination(spark, data_dir)
    kept = set(order[len(order) - KEEP_FEATURES:])
    dropped = order[:len(order) - KEEP_FEATURES]
    rank = {f: 1 for f in kept}
    for i, f in enumerate(reversed(dropped)):
        rank[f] = i + 2
    rows = [(f, rank[f], f in kept) for f in range(N_FEATURES)]
    return spark.createDataFrame(rows, "feature int, rank int, kept boolean")


def _select_and_fit(spark: SparkSession, data_dir: str):
    train, test = split_rows(spark, data_dir)
    kept = kept_features(spark, data_dir)
    model = _forest(trees=FOREST_TREES, depth=MAX_DEPTH).fit(ml.with_vector(_label_double(train), keep=kept))
    return model, kept, test


def emotion_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 15 features by elimination, fit a 100-tree forest, predict the test segments.

    Persists the kept feature list, the model, and the confusion matrix and
    scores of the predictions.
    """
    model, kept, test = _select_and_fit(spark, data_dir)
    out = output_dir(spark, "emotion_forest")
    spark.createDataFrame([(i, f) for i, f in enumerate(kept)], "position int, feature int").write.mode(
        "overwrite").parquet(out + "/kept_features")
    model.write().overwrite().save(out + "/model")
    pred = ml.predictions_table(model.transform(ml.with_vector(test, keep=kept)), KEYS)
    pred = write_table(pred, out + "/predictions")
    write_table(ml.confusion_matrix(pred, N_CLASSES), out + "/confusion_matrix")
    write_table(ml.classification_scores(pred), out + "/classification_scores")
    return pred


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the selected-feature forest and its feature list, reload both and predict with each."""
    from pyspark.ml.classification import RandomForestClassificationModel

    model, kept, test = _select_and_fit(spark, data_dir)
    out = output_dir(spark, "save_and_reload_model")
    model.write().overwrite().save(out + "/model")
    spark.createDataFrame([(i, f) for i, f in enumerate(kept)], "position int, feature int").write.mode(
        "overwrite").parquet(out + "/kept_features")
    reloaded = RandomForestClassificationModel.load(out + "/model")
    kept_back = [r["feature"] for r in spark.read.parquet(out + "/kept_features").orderBy("position").collect()]
    first = model.transform(ml.with_vector(test, keep=kept)).select(*KEYS, F.col("prediction").cast("int"))
    second = reloaded.transform(ml.with_vector(test, keep=kept_back)).select(
        *KEYS, F.col("prediction").cast("int").alias("reloaded_prediction"))
    return first.join(second, KEYS)


def feature_count_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of the forest on the k best features, k = 1..52, from one elimination pass."""
    _, curve = elimination(spark, data_dir)
    return spark.createDataFrame(sorted(curve.items()), "k int, accuracy double")


# --- searches -----------------------------------------------------------------------

CV_GAMMAS = [0.01, 0.1, 0.3, 0.5, 0.7]
CV_CS = [10.0, 100.0, 1000.0]
CV_FOLDS = 10
HOLDOUT_CS = [float(c) for c in range(100, 1001, 100)] + [0.1, 1.0, 10.0, 10000.0]
HOLDOUT_GAMMAS = [round(0.1 * i, 1) for i in range(1, 26)]
VALID_SHARE = 0.2
FOREST_TREE_GRID = [64, 100, 200, 300, 400, 500, 600]
FOREST_DEPTH_GRID = [30, 40, 50, 100]
FOREST_FOLDS = 5


def _ranked(rows: list[tuple], score_index: int) -> list[tuple]:
    """Append a rank: 1 = best score, ties share the lower rank."""
    scores = sorted({r[score_index] for r in rows}, reverse=True)
    better = {s: sum(1 for r in rows if r[score_index] > s) for s in scores}
    return [(*r, better[r[score_index]] + 1) for r in rows]


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold stratified cross-validation of the kernel SVM over γ x C; written as the search record.

    For each γ, the models of all folds and C are fitted in the same passes; one more pass
    scores every row with the models that haven't seen its fold.
    """
    train, _ = split_rows(spark, data_dir)
    folded = cut_lineage(ml.stratified_folds(train, KEYS, "label", CV_FOLDS, SEED))
    settings = [(c, f) for f in range(CV_FOLDS) for c in CV_CS]
    rows = []
    for gamma in CV_GAMMAS:
        kernel = ml.KernelMap(ml.kernel_landmarks(folded, KEYS, seed=SEED), gamma)
        fitted = ml.fit_kernel_svms(folded, kernel, settings, fold="fold")
        weights = {f: [w for w, (_, g) in zip(fitted, settings) if g == f] for f in range(CV_FOLDS)}
        hits = ml.kernel_hits(folded, kernel, weights, group="fold")
        for i, c in enumerate(CV_CS):
            accs = [h / n for (f, j), (h, n) in hits.items() if j == i and n > 0]
            rows.append((c, gamma, float(np.mean(accs)) if accs else 0.0))
    record = spark.createDataFrame(_ranked(rows, 2), "c double, gamma double, accuracy double, rank int")
    return write_table(record, output_dir(spark, "grid_search_cv") + "/trials")


def _validation_split(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A fifth of the training recordings (at least one), those with the smallest seeded hash of
    (rec_day, label), hold out for validation; the rest fit."""
    recs = train.select("rec_day", "label").distinct()
    k = max(1, round(VALID_SHARE * recs.count()))
    chosen = recs.orderBy(F.xxhash64(F.lit(SEED + 17), "rec_day", "label"), "rec_day", "label").limit(k)
    return (train.join(chosen, ["rec_day", "label"], "left_anti"),
            train.join(chosen, ["rec_day", "label"], "left_semi"))


def holdout_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel SVM grid scored on one validation holdout; the first best trial wins and is refit on all training rows."""
    train, test = split_rows(spark, data_dir)
    fit_part, valid = _validation_split(train)
    fit_part, valid = cut_lineage(fit_part), cut_lineage(valid)
    acc: dict[tuple[float, float], float] = {}
    for gamma in HOLDOUT_GAMMAS:
        kernel = ml.KernelMap(ml.kernel_landmarks(fit_part, KEYS, seed=SEED), gamma)
        weights = {0: list(ml.fit_kernel_svms(fit_part, kernel, [(c, None) for c in HOLDOUT_CS]))}
        hits = ml.kernel_hits(valid, kernel, weights)
        for i, c in enumerate(HOLDOUT_CS):
            h, n = hits.get((0, i), (0.0, 0.0))
            acc[(c, gamma)] = float(h / n) if n else 0.0
    trials = [(c, g) for c in HOLDOUT_CS for g in HOLDOUT_GAMMAS]
    top = max(acc[t] for t in trials)
    best = next(t for t in trials if acc[t] == top)
    rows = [(i, c, g, float(acc[(c, g)]), (c, g) == best) for i, (c, g) in enumerate(trials)]
    out = output_dir(spark, "holdout_search")
    fitted = ml.fit_rbf_svm(train, KEYS, best[0], best[1], seed=SEED)
    write_table(ml.predictions_table(ml.predict_rbf_svm(fitted, test), KEYS), out + "/test_predictions")
    record = spark.createDataFrame(rows, "trial int, c double, gamma double, accuracy double, best boolean")
    return write_table(record, out + "/trials")


def forest_grid_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified cross-validation of forest size x depth; ``used_depth`` is the depth that MLlib allows."""
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator

    train, _ = split_rows(spark, data_dir)
    folded = ml.stratified_folds(train, KEYS, "label", FOREST_FOLDS, SEED)
    data = ml.with_vector(_label_double(folded)).select("vec", "_y", "fold")
    data = cut_lineage(data)
    forest = _forest(seed=SEED)
    configs = sorted({(t, min(d, MAX_DEPTH)) for t in FOREST_TREE_GRID for d in FOREST_DEPTH_GRID})
    grid = [{forest.numTrees: t, forest.maxDepth: d} for t, d in configs]
    evaluator = MulticlassClassificationEvaluator(labelCol="_y", predictionCol="prediction", metricName="accuracy")
    cv = CrossValidator(estimator=forest, estimatorParamMaps=grid, evaluator=evaluator, foldCol="fold",
                        numFolds=FOREST_FOLDS, parallelism=4, seed=SEED)
    metrics = dict(zip(configs, cv.fit(data).avgMetrics))
    asked = [(t, d, min(d, MAX_DEPTH)) for t in FOREST_TREE_GRID for d in FOREST_DEPTH_GRID]
    rows = [(t, d, used, float(metrics[t, used])) for t, d, used in asked]
    record = spark.createDataFrame(_ranked(rows, 3), "trees int, max_depth int, used_depth int, accuracy double, rank int")
    return write_table(record, output_dir(spark, "forest_grid_cv") + "/trials")


# --- network training and searches ------------------------------------------------------

NET_LAYERS = [N_FEATURES, 128, 80, N_CLASSES]
PATIENCE = 500
MAX_EPOCHS = 10_000
RUNS = 10
SEARCH_EPOCHS = 1_000
SEARCH_TRIALS = 10
SEARCH_PATIENCE = 50
SEARCH_REPEATS = 3
WIDTHS = list(range(8, 33, 4))


def network_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows tagged 'fit' or 'valid' (a fifth of the recordings by seeded hash), persisted."""
    train, _ = split_rows(spark, data_dir)
    fit, valid = _validation_split(train)
    tagged = fit.withColumn("role", F.lit("fit")).unionByName(valid.withColumn("role", F.lit("valid")))
    return cut_lineage(tagged.select("features", "label", "role"))


def _early_stopped(spark: SparkSession, data_dir: str, seeds: list[int]):
    from tessera.operators import nets

    data = network_data(spark, data_dir)
    models = {i: nets.Net(list(NET_LAYERS), 1e-3, seed) for i, seed in enumerate(seeds)}
    return models, nets.train(data, models, MAX_EPOCHS, PATIENCE)


def early_stopping_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 52-128-80-8 network (ReLU, softmax, Adam 1e-3, full batch, no dropout) epoch by epoch.

    Stops 500 epochs after the best validation log-loss (at most 10,000 epochs)
    and restores that epoch's weights, which then score the test rows.
    """
    from tessera.operators import nets

    models, hist = _early_stopped(spark, data_dir, [SEED])
    _, test = split_rows(spark, data_dir)
    out = output_dir(spark, "early_stopping_fit")
    write_table(ml.predictions_table(nets.predict(test, models[0]), KEYS), out + "/test_predictions")
    rows = [(int(e), float(loss), float(acc)) for e, loss, acc in hist[0].epochs]
    return spark.createDataFrame(rows, "epoch int, val_loss double, val_accuracy double")


def summarize_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten early-stopped trainings with different seeds (sharing passes): mean best accuracy and loss."""
    _, hist = _early_stopped(spark, data_dir, list(range(RUNS)))
    best_acc = [max(a for _, _, a in h.epochs) for h in hist.values()]
    best_loss = [min(v for _, v, _ in h.epochs) for h in hist.values()]
    row = (len(hist), float(np.mean(best_acc)), float(np.mean(best_loss)))
    return spark.createDataFrame([row], "runs int, mean_best_accuracy double, mean_best_loss double")


def _draw(rng: np.random.Generator) -> tuple[list[int], float]:
    depth = int(rng.integers(2, 5))
    widths = [int(rng.choice(WIDTHS)) for _ in range(depth)]
    lr = float(10 ** rng.uniform(-4, -2))
    return widths, lr


def _fit_trials(data: DataFrame, trials: list[tuple[list[int], float]], repeats: int, epochs: int,
                seed: int, patience: int | None = None) -> list[float]:
    """Mean final validation accuracy of each trial over ``repeats`` seeds, all models in shared passes.

    With ``patience`` a fit may stop early and counts with the accuracy of its best epoch."""
    from tessera.operators import nets

    models = {}
    for t, (widths, lr) in enumerate(trials):
        for r in range(repeats):
            models[t * repeats + r] = nets.Net([N_FEATURES, *widths, N_CLASSES], lr, seed + 1000 * t + r)
    hist = nets.train(data, models, epochs, patience)
    final = {k: next((a for e, _, a in h.epochs if patience and e == h.best_epoch), h.epochs[-1][2]) for k, h in hist.items()}
    return [float(np.nanmean([final[t * repeats + r] for r in range(repeats)]))
            for t in range(len(trials))]


def random_search(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded random search: 10 trials of depth 2-4, widths 8..32 step 4, log-uniform learning rate; 3 fits each."""
    rng = np.random.default_rng(seed)
    trials = [_draw(rng) for _ in range(SEARCH_TRIALS)]
    scores = _fit_trials(network_data(spark, data_dir), trials, SEARCH_REPEATS, SEARCH_EPOCHS, seed)
    rows = [(i, w, lr, sc) for i, ((w, lr), sc) in enumerate(zip(trials, scores))]
    record = spark.createDataFrame(rows, "trial int, layers array<int>, learning_rate double, score double")
    return write_table(record, output_dir(spark, "random_search") + "/trials")


def hyperband_search(spark: SparkSession, data_dir: str, seed: int = SEED, configs: int = 27, eta: int = 3,
                     min_epochs: int = 9) -> DataFrame:
    """Successive halving: 27 settings get 9 epochs, the best third continues with three times the budget.

    Survivors keep training from their weights, the last one until its validation loss stalls
    or 10,000 epochs are reached; one row per setting and round
    with the cumulative epoch budget and the validation accuracy reached.
    """
    from tessera.operators import nets

    rng = np.random.default_rng(seed)
    trials = [_draw(rng) for _ in range(configs)]
    data = network_data(spark, data_dir)
    models = {t: nets.Net([N_FEATURES, *w, N_CLASSES], lr, seed + t) for t, (w, lr) in enumerate(trials)}
    alive, budget, done, rows, rnd = list(models), min_epochs, 0, [], 0
    while alive:
        hist = nets.train(data, {t: models[t] for t in alive}, budget - done)
        scores = {t: hist[t].epochs[-1][2] if hist[t].epochs else 0.0 for t in alive}
        rows += [(t, trials[t][0], trials[t][1], rnd, budget, float(scores[t])) for t in alive]
        if len(alive) == 1:
            last = nets.train(data, {t: models[t] for t in alive}, MAX_EPOCHS - budget, SEARCH_PATIENCE)[alive[0]]
            rows.append((alive[0], *trials[alive[0]], rnd + 1, budget + len(last.epochs), float(max(a for _, _, a in last.epochs))))
            break
        keep = max(1, len(alive) // eta)
        alive = sorted(alive, key=lambda t: (-scores[t], t))[:keep]
        done, budget, rnd = budget, budget * eta, rnd + 1
    record = spark.createDataFrame(rows, "trial int, layers array<int>, learning_rate double, round int, "
                                         "epochs int, score double")
    return write_table(record, output_dir(spark, "hyperband_search") + "/trials")


def _encode(widths: list[int], lr: float) -> np.ndarray:
    padded = widths + [0] * (4 - len(widths))
    return np.array([len(widths) / 4.0, *[w / 32.0 for w in padded], (np.log10(lr) + 4) / 2.0])


def _expected_improvement(x_seen: np.ndarray, y_seen: np.ndarray, x_new: np.ndarray, length: float = 0.5,
                          noise: float = 1e-4) -> np.ndarray:
    """Gaussian-process (RBF kernel) expected improvement over the trial table."""
    from math import erf, sqrt

    def k(a, b):
        d2 = ((a[:, None, :] - b[None, :, :]) ** 2).sum(-1)
        return np.exp(-d2 / (2 * length ** 2))

    mu0 = y_seen.mean()
    kss = k(x_seen, x_seen) + noise * np.eye(len(x_seen))
    kinv = np.linalg.inv(kss)
    ks = k(x_new, x_seen)
    mu = mu0 + ks @ kinv @ (y_seen - mu0)
    var = np.clip(1.0 - np.einsum("ij,jk,ik->i", ks, kinv, ks), 1e-12, None)
    sd = np.sqrt(var)
    z = (mu - y_seen.max()) / sd
    cdf = np.array([0.5 * (1 + erf(v / sqrt(2))) for v in z])
    pdf = np.exp(-0.5 * z ** 2) / np.sqrt(2 * np.pi)
    return (mu - y_seen.max()) * cdf + sd * pdf


def bayesian_search(spark: SparkSession, data_dir: str, seed: int = SEED, trials: int = 20, together: int = 5,
                    repeats: int = 10) -> DataFrame:
    """Twenty settings of ten fits each, proposed five at a time from the scores of earlier ones.

    After the first five, a proposal is the candidate with the highest expected improvement under
    a Gaussian process fitted to the trials so far; one proposed earlier in the same five counts
    with its expected score. The fits of five settings share their passes over the data and stop
    when the validation loss stalls."""
    rng = np.random.default_rng(seed)
    data = network_data(spark, data_dir)
    done: list[tuple[list[int], float, float]] = []
    while len(done) < trials:
        batch: list[tuple[list[int], float]] = []
        assumed = list(done)
        for _ in range(min(together, trials - len(done))):
            if done:
                cands = [_draw(rng) for _ in range(200)]
                xs, ys = np.stack([_encode(w, lr) for w, lr, _ in assumed]), np.array([score for _, _, score in assumed])
                gain = _expected_improvement(xs, ys, np.stack([_encode(w, lr) for w, lr in cands]))
                batch.append(cands[int(np.argmax(gain))])
                assumed.append((*batch[-1], float(ys.mean())))
            else:
                batch.append(_draw(rng))
        scores = _fit_trials(data, batch, repeats, SEARCH_EPOCHS, seed + len(done), SEARCH_PATIENCE)
        done += [(widths, lr, score) for (widths, lr), score in zip(batch, scores)]
    rows = [(i, w, lr, sc) for i, (w, lr, sc) in enumerate(done)]
    record = spark.createDataFrame(rows, "trial int, layers array<int>, learning_rate double, score double")
    return write_table(record, output_dir(spark, "bayesian_search") + "/trials")
