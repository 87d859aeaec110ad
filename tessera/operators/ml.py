"""Machine-learning building blocks on MLlib.

Every fit and every score is a distributed job; the driver only holds model
parameters and matrices of feature-count size. Splits use seeded hashes of key
columns, so they do not depend on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKETS = 1_000_000


def hash_fraction(keys: Sequence[str], seed: int) -> F.Column:
    """A deterministic value in [0, 1) per key, from a seeded 64-bit hash."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(HASH_BUCKETS)) / F.lit(float(HASH_BUCKETS))


def hash_split(df: DataFrame, keys: Sequence[str], seed: int, train_fraction: float,
               name: str = "split") -> DataFrame:
    """Adds ``name`` = 'train' for about ``train_fraction`` of the keys, else 'test'."""
    side = F.when(hash_fraction(keys, seed) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn(name, side)


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def array_to_vector_col(df: DataFrame, array_col: str = "features", out: str = "vec",
                        keep: Sequence[int] | None = None) -> DataFrame:
    """Array column (optionally a fixed subset of positions) as an MLlib vector column."""
    from pyspark.ml.functions import array_to_vector

    col = F.col(array_col)
    if keep is not None:
        col = F.array(*[col[i] for i in keep])
    return df.withColumn(out, array_to_vector(col))


def elastic_net_predictions(data: DataFrame, features: Sequence[str], reg: float, l1: float,
                            max_iter: int, tol: float, keep: Sequence[str]) -> DataFrame:
    """Fit ``label ~ features`` on the train split; return (keep..., label, prediction) for the test split."""
    from pyspark.ml.regression import LinearRegression

    vec = assemble(data, features, "vec")
    lr = LinearRegression(featuresCol="vec", labelCol="label", regParam=reg, elasticNetParam=l1,
                          maxIter=max_iter, tol=tol)
    model = lr.fit(vec.filter(F.col("split") == "train"))
    scored = model.transform(vec.filter(F.col("split") == "test"))
    return scored.select(*keep, "label", "prediction")


def confusion_matrix(pred: DataFrame, classes: int = 8, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """(label, prediction, n, row_pct) for every cell of the class grid, zero cells included.

    Rows are always the true class; row_pct is the cell's share of its true
    class in percent, null when the class has no rows.
    """
    spark = pred.sparkSession
    counts = pred.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("_n"))
    grid = spark.range(classes * classes).select(
        (F.col("id") / classes).cast("int").alias("label"), (F.col("id") % classes).cast("int").alias("prediction"))
    cells = grid.join(F.broadcast(counts), ["label", "prediction"], "left").withColumn(
        "n", F.coalesce(F.col("_n"), F.lit(0)).cast("long"))
    per_class = F.sum("n").over(Window.partitionBy("label"))
    pct = F.when(per_class > 0, F.lit(100.0) * F.col("n") / per_class)
    return cells.select("label", "prediction", "n", pct.alias("row_pct"))


def classification_scores(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: number of rows, accuracy and error rate."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return pred.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")).withColumn(
        "error", F.lit(1.0) - F.col("accuracy"))


# --- feature tables ---------------------------------------------------------------

def complete_rows(df: DataFrame, features: str = "features") -> DataFrame:
    """Rows whose feature array has no null entry."""
    return df.filter(~F.exists(features, lambda x: x.isNull() | F.isnan(x)))


def with_vector(df: DataFrame, features: str = "features", out: str = "vec",
                keep: Sequence[int] | None = None) -> DataFrame:
    return array_to_vector_col(df, features, out, keep)


def predictions_table(scored: DataFrame, keys: Sequence[str], prediction: str = "prediction") -> DataFrame:
    return scored.select(*keys, F.col(prediction).cast("int").alias("prediction"))


# --- nearest neighbour -----------------------------------------------------------------

PIVOTS = 256


class PivotCells:
    """Rows dealt to their nearest pivot, with the range of distances in each cell: tells which cells can hold a nearest row."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots
        self.gaps = self._distances(pivots)
        self.near, self.far, self.rows = np.full(len(pivots), np.inf), np.full(len(pivots), -np.inf), np.zeros(len(pivots), int)

    def _distances(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.stack([((x - p) ** 2).sum(axis=1) for p in self.pivots], axis=1))

    def own(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest pivot of each row and the distance to it."""
        d = self._distances(x)
        cell = d.argmin(axis=1)
        return cell, d[np.arange(len(x)), cell]

    def first(self, x: np.ndarray) -> np.ndarray:
        """The non-empty cell with the nearest pivot."""
        return np.where(self.rows > 0, self._distances(x), np.inf).argmin(axis=1)

    def others(self, x: np.ndarray, reached: np.ndarray) -> np.ndarray:
        """Which further cells (row, cell) may hold a row as near as ``reached``.

        By the triangle inequality a row lies at least as far away as the distance to its pivot
        differs from its own; and it lies beyond the plane halfway between its pivot and any nearer one.
        """
        d, home = self._distances(x), self.first(x)
        every = np.arange(len(x))
        with np.errstate(divide="ignore", invalid="ignore"):
            plane = np.nan_to_num((d ** 2 - d[every, home, None] ** 2) / (2 * self.gaps[home]), nan=0.0)
        least = np.maximum(np.maximum(d - self.far, self.near - d), plane)
        maybe = (least * (1 - 1e-9) <= reached[:, None]) & (self.rows > 0)
        maybe[every, home] = False
        return maybe


def nearest_neighbour(train: DataFrame, test: DataFrame, keys: Sequence[str], features: str = "features",
                      label: str = "label", test_rows: int = 1024, train_rows: int = 4096, pivots: int = PIVOTS) -> DataFrame:
    """(test keys..., prediction, nearest keys...) by exact Euclidean distance, k = 1.

    Train rows are dealt to the cells of up to ``pivots`` of them. A test row first searches the
    cell of its nearest pivot; the distance found there rules out most other cells (see
    :class:`PivotCells`), and only the rest are searched too. Large cells are compared in blocks.
    Ties go to the smallest train key.
    """
    from pyspark.sql.functions import pandas_udf

    from tessera.session import cut_lineage, ship_package

    ship_package(train.sparkSession)
    keys = list(keys)
    names = [f"n_{k}" for k in keys]
    picked = train.select(features).orderBy(F.xxhash64(*keys), *keys).limit(pivots).collect()
    kind = dict(test.dtypes)
    best_type = "struct<_d:double, " + ", ".join(f"{n}:{kind[k]}" for n, k in zip(names, keys)) + ", _y:int>"
    if not picked:
        return test.limit(0).select(*keys, F.lit(0).alias("prediction"), *[F.col(k).alias(f"nearest_{k}") for k in keys])
    cells = PivotCells(np.array([r[0] for r in picked], np.float64))

    @pandas_udf("struct<cell:int, far:double>")
    def place(x: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(["cell", "far"], cells.own(np.stack(x.to_numpy())))))

    rows = train.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(label).cast("int").alias("_y"), F.col(features).alias("_x"))
    rows = cut_lineage(rows.withColumn("_p", place("_x")).select("*", F.col("_p.cell").alias("_cell")))
    for r in rows.groupBy("_cell").agg(F.min("_p.far").alias("near"), F.max("_p.far").alias("far"), F.count("*").alias("n")).collect():
        cells.near[r["_cell"]], cells.far[r["_cell"]], cells.rows[r["_cell"]] = r.near, r.far, r.n

    @pandas_udf("int")
    def first(x: pd.Series) -> pd.Series:
        return pd.Series(cells.first(np.stack(x.to_numpy())))

    @pandas_udf("array<int>")
    def others(x: pd.Series, reached: pd.Series) -> pd.Series:
        return pd.Series([np.flatnonzero(row) for row in cells.others(np.stack(x.to_numpy()), reached.to_numpy())])

    asked = test.select(*keys, F.col(features).alias("_q"))
    found = cut_lineage(_nearest_in_cells(asked.withColumn("_cell", first("_q")), rows, keys, best_type, test_rows, train_rows))
    again = asked.join(found, keys).withColumn("_cell", F.explode(others("_q", F.col("_b._d")))).drop("_b")
    more = _nearest_in_cells(again, rows, keys, best_type, test_rows, train_rows)
    best = found.unionByName(more).groupBy(*keys).agg(F.min("_b").alias("_b"))
    return best.select(*keys, F.col("_b._y").alias("prediction"), *[F.col(f"_b.{n}").alias(f"nearest_{k}") for n, k in zip(names, keys)])


def _nearest_in_cells(asked: DataFrame, rows: DataFrame, keys: list[str], best_type: str, test_rows: int, train_rows: int) -> DataFrame:
    """(keys..., _b): the nearest of ``rows`` to each of ``asked`` within the cells that it asks for."""
    names = [f"n_{k}" for k in keys]
    asked_blocks, row_blocks = (
        df.groupBy("_cell").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
        for df, size, name in ((asked, test_rows, "_qs"), (rows, train_rows, "_rs")))
    sizes = F.broadcast(asked_blocks.join(row_blocks, "_cell"))  # one row for each pivot at most
    left = asked.join(sizes, "_cell").select(*keys, "_q", "_cell", F.pmod(F.xxhash64(*keys), "_qs").cast("int").alias("_qb"),
                                             F.explode(F.sequence(F.lit(0), F.col("_rs") - 1)).alias("_rb"))
    right = rows.join(sizes, "_cell").select(*names, "_y", "_x", "_cell", F.pmod(F.xxhash64(*names), "_rs").cast("int").alias("_rb"),
                                             F.explode(F.sequence(F.lit(0), F.col("_qs") - 1)).alias("_qb"))

    def run(q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        if q.empty or t.empty:
            return pd.DataFrame(columns=[*keys, "_b"])
        t = t.sort_values(names, ignore_index=True)
        x, found = np.stack(t["_x"].to_numpy()).astype(np.float64), []
        for v in q["_q"]:
            d = np.sqrt(((x - v) ** 2).sum(axis=1))
            at = int(d.argmin())  # the first of equal ones has the smallest key
            found.append({"_d": d[at], **t.loc[at, [*names, "_y"]].to_dict()})
        return q[keys].assign(_b=found)

    types = dict(asked.dtypes)
    schema = ", ".join(f"{k} {types[k]}" for k in keys) + f", _b {best_type}"
    cell = ["_cell", "_qb", "_rb"]
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(run, schema).groupBy(*keys).agg(F.min("_b").alias("_b"))


# --- linear discriminant ---------------------------------------------------------------

def class_moments(df: DataFrame, features: str = "features", label: str = "label"):
    """Per class: row count, feature sums and the Gram matrix Σ x xᵀ, summed from per-partition partials.

    Each task folds its rows into one small (d + d²) partial per class; only
    those partials are aggregated, so the driver receives matrices of
    feature-count size.
    """
    from tessera.session import ship_package

    ship_package(df.sparkSession)

    def partials(batches):
        acc: dict[int, list] = {}
        for b in batches:
            for y, grp in b.groupby("_y"):
                x = np.stack(grp["_x"].to_numpy()).astype(np.float64)
                a = acc.setdefault(int(y), [0, 0.0, 0.0])
                a[0] += len(x)
                a[1] = a[1] + x.sum(axis=0)
                a[2] = a[2] + x.T @ x
        rows = [(y, [n, *s, *g.ravel()]) for y, (n, s, g) in acc.items()]
        yield pd.DataFrame(rows, columns=["label", "v"])

    parts = df.select(F.col(label).alias("_y"), F.col(features).alias("_x")).mapInPandas(
        partials, "label int, v array<double>")
    out = []
    for (y,), v in sorted(sum_partials(parts, ["label"]).items()):
        d = int((np.sqrt(4 * len(v) - 3) - 1) / 2)  # v holds 1 + d + d² numbers
        out.append({"label": y, "n": int(v[0]), "s": v[1:d + 1], "g": v[d + 1:].reshape(d, d)})
    return out


def linear_discriminant_model(train: DataFrame, features: str = "features", label: str = "label"):
    """Weights and intercepts of the pooled-covariance linear discriminant, priors = class shares."""
    moments = class_moments(train, features, label)
    total = sum(r["n"] for r in moments)
    d = len(moments[0]["s"])
    scatter = np.zeros((d, d))
    means = {}
    for r in moments:
        n, s, g = r["n"], np.asarray(r["s"]), np.asarray(r["g"]).reshape(d, d)
        mu = s / n
        means[r["label"]] = (mu, n)
        scatter += g - n * np.outer(mu, mu)
    cov = scatter / max(total - len(moments), 1)
    inv = np.linalg.pinv(cov)
    model = {}
    for c, (mu, n) in means.items():
        w = inv @ mu
        model[c] = (w, float(-0.5 * mu @ inv @ mu + np.log(n / total)))
    return model


def score_linear(df: DataFrame, model: dict, features: str = "features") -> DataFrame:
    """Adds ``prediction``: the class with the highest linear score (smallest class on ties), JVM-side."""
    scores = []
    for c in sorted(model):
        w, b = model[c]
        wl = F.array(*[F.lit(float(v)) for v in w])
        dot = F.aggregate(F.zip_with(F.col(features), wl, lambda x, y: x * y), F.lit(0.0), lambda a, v: a + v)
        scores.append(F.struct((dot + F.lit(b)).alias("s"), F.lit(-c).alias("c")))
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return df.withColumn("prediction", (-best["c"]).cast("int"))


# --- kernel approximation ---------------------------------------------------------------

LANDMARKS = 512
MOMENTS_AT_ONCE = 1 << 23  # matrix cells that a task adds up in one pass


def kernel_landmarks(train: DataFrame, keys: Sequence[str], m: int = LANDMARKS, seed: int = 0,
                     features: str = "features") -> np.ndarray:
    """Up to ``m`` training rows chosen by a seeded hash of their keys (a bounded, deterministic sample)."""
    picked = train.select(features).orderBy(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])).limit(m).collect()
    return np.asarray([r[0] for r in picked], dtype=np.float64)


def _rbf(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    d2 = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * a @ b.T
    return np.exp(-gamma * np.maximum(d2, 0.0))


class KernelMap:
    """Nyström map for the Gaussian kernel exp(-γ|a - b|²) (Williams and Seeger, 2001).

    φ(x) = K(x, L) · K(L, L)^(-1/2) over landmarks L, so φ(a)·φ(b) reproduces the
    kernel on the span of the landmarks; with every training row a landmark, a
    linear model on φ is the kernel machine itself. Applied as an Arrow-batched
    pandas UDF, one matrix product per batch.
    """

    def __init__(self, landmarks: np.ndarray, gamma: float):
        self.landmarks = landmarks
        self.gamma = gamma
        vals, vecs = np.linalg.eigh(_rbf(landmarks, landmarks, gamma))
        keep = vals > 1e-10 * max(vals.max(), 1e-300)
        self.proj = vecs[:, keep] / np.sqrt(vals[keep])

    def transform(self, df: DataFrame, features: str = "features", out: str = "vec") -> DataFrame:
        from pyspark.ml.functions import array_to_vector
        from pyspark.sql.functions import pandas_udf

        from tessera.session import ship_package

        ship_package(df.sparkSession)
        landmarks, gamma, proj = self.landmarks, self.gamma, self.proj

        @pandas_udf("array<double>")
        def phi(col: pd.Series) -> pd.Series:
            x = np.stack(col.to_numpy()).astype(np.float64)
            return pd.Series(list(_rbf(x, landmarks, gamma) @ proj))

        return df.withColumn(out, array_to_vector(phi(F.col(features))))


def sum_partials(parts: DataFrame, keys: Sequence[str], col: str = "v", fan_in: int = 16, tasks: int | None = None,
                 finish: Callable[..., np.ndarray] | None = None) -> dict:
    """Element-wise sums of array partials per key, as NumPy arrays on the driver.

    Partials come one per task and key, a key's from up to ``tasks`` tasks (default: all). In rounds,
    ever fewer tasks each add up those of about ``fan_in`` others; at last one task has all that is left
    of a key, so the driver gets one array for each. ``finish(*key, sums)`` turns a sum into what the
    driver needs of it, still in that task.
    """
    def run(batches, last=False):
        total: dict = {}
        for batch in batches:
            for *key, values in batch[[*keys, col]].itertuples(index=False, name=None):
                values = np.asarray(values, dtype=np.float64)
                total[tuple(key)] = total[tuple(key)] + values if tuple(key) in total else values
        rows = [(*key, finish(*key, values) if last and finish else values) for key, values in total.items()]
        yield pd.DataFrame(rows, columns=[*keys, col])

    parts, tasks = parts.select(*keys, col), tasks or parts.rdd.getNumPartitions()
    schema = parts.schema
    while tasks > fan_in:
        tasks = -(-tasks // fan_in)
        parts = parts.repartition(tasks).mapInPandas(run, schema)
    if tasks > 1:  # in a fixed order, as the last digits depend on it
        parts = parts.withColumn("_from", F.spark_partition_id()).repartition(*keys).sortWithinPartitions(*keys, "_from")
    if tasks > 1 or finish:
        parts = parts.mapInPandas(lambda batches: run(batches, last=True), schema)
    table = parts.toArrow()
    values = (v.values.to_numpy() for v in table[col])
    return dict(zip(zip(*[table[k].to_pylist() for k in keys]), values, strict=True))


BLOCK_ROWS = 4096  # that a task should have at least: what it returns for a model is as large as the model


@dataclass
class RowBlocks:
    """Rows packed into matrices, for many passes that add up something for each of many models.

    There are at most as many tasks as cores. Few rows are not split further; instead the models are
    dealt to ``shares``, each of which reads all ``tasks`` partitions of the rows.
    """

    rows: DataFrame
    tasks: int
    shares: int

    def add_up(self, models: Sequence[int], partial: Callable[..., np.ndarray], finish: Callable[..., np.ndarray] | None = None) -> dict:
        """Per model, the sum of ``partial(models, x, numbers...)`` over all blocks: it returns a row for each model given."""
        models, shares = list(models), self.shares

        def run(batches):
            total: dict[int, np.ndarray] = {}
            for batch in batches:
                for share, width, x, *numbers in batch.itertuples(index=False, name=None):
                    mine = models[share::shares]
                    if mine:
                        found = partial(mine, np.frombuffer(x).reshape(-1, width), *[np.frombuffer(v) for v in numbers])
                        total[share] = total[share] + found if share in total else found
            for share, found in total.items():
                yield pd.DataFrame({"k": models[share::shares], "v": list(found)})

        parts = self.rows.mapInPandas(run, "k long, v array<double>")
        return {k: v for (k,), v in sum_partials(parts, ["k"], tasks=self.tasks, finish=finish).items()}


def row_blocks(df: DataFrame, models: int, features: str, *numbers: Column) -> RowBlocks:
    """``df`` as :class:`RowBlocks` for up to ``models`` models: its feature arrays and some numbers of each row."""
    from tessera.session import cut_lineage

    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(cores, df.count() // BLOCK_ROWS))
    shares = max(1, min(models, cores // tasks))
    names = [f"n{i}" for i in range(len(numbers))]

    def pack(batches):
        for b in batches:
            if len(b):
                x = np.stack(b["x"].to_numpy()).astype(np.float64)
                yield pd.DataFrame({"width": [x.shape[1]], "x": [x.tobytes()], **{n: [b[n].to_numpy(np.float64).tobytes()] for n in names}})

    rows = df.select(F.col(features).alias("x"), *[v.cast("double").alias(n) for v, n in zip(numbers, names)])
    rows = rows.coalesce(1) if tasks == 1 else rows.repartition(tasks).sortWithinPartitions(*names, "x")
    packed = cut_lineage(rows.mapInPandas(pack, ", ".join(["width int", "x binary", *[f"{n} binary" for n in names]])))
    shared = [packed.select(F.lit(i).alias("share"), "*") for i in range(shares)]
    return RowBlocks(reduce(DataFrame.unionAll, shared), tasks, shares)


def ridge_solve(gram: np.ndarray, rhs: np.ndarray, c: float) -> np.ndarray:
    """Solution of (ΦᵀΦ + I/C) w = Φᵀy, the bias unpenalised: a Newton step over the rows inside the margin."""
    reg = np.eye(gram.shape[0]) / c
    reg[-1, -1] = 1e-10
    return np.linalg.solve(gram + reg, rhs)


def kernel_predict(df: DataFrame, kernel: KernelMap, weights: dict, features: str = "features",
                   group: str | None = None) -> DataFrame:
    """Adds ``prediction`` (argmax of the one-vs-rest scores) for each row; ``weights`` maps
    a model key to its (m+1) x classes weight matrix and ``group`` selects the key per row."""
    from pyspark.sql.functions import pandas_udf

    from tessera.session import ship_package

    ship_package(df.sparkSession)
    landmarks, gamma, proj = kernel.landmarks, kernel.gamma, kernel.proj

    @pandas_udf("int")
    def predict(col: pd.Series, key: pd.Series) -> pd.Series:
        x = np.stack(col.to_numpy()).astype(np.float64)
        phi = np.hstack([_rbf(x, landmarks, gamma) @ proj, np.ones((len(x), 1))])
        out = np.empty(len(x), dtype=np.int32)
        for k in np.unique(key.to_numpy()):
            rows = key.to_numpy() == k
            out[rows] = np.argmax(phi[rows] @ weights[int(k)], axis=1)
        return pd.Series(out)

    key = F.col(group).cast("long") if group else F.lit(0).cast("long")
    return df.withColumn("prediction", predict(F.col(features), key))


def _margin_sums(rows: RowBlocks, kernel: KernelMap, weights: np.ndarray, columns: Sequence[int], classes: np.ndarray,
                 left_out: np.ndarray, finish: Callable[..., tuple]) -> dict:
    """Per listed column of ``weights``: what ``finish(column, loss, ΦᵀΦ, Φᵀy)`` makes of its sums, still in a task. One pass."""
    landmarks, gamma, proj = kernel.landmarks, kernel.gamma, kernel.proj
    dim = len(weights)
    upper = np.triu(np.ones((dim, dim), bool))  # the matrices are symmetric

    def partial(models: list[int], x: np.ndarray, label: np.ndarray, fold: np.ndarray) -> np.ndarray:
        phi = np.hstack([_rbf(x, landmarks, gamma) @ proj, np.ones((len(x), 1))])
        out = np.empty((len(models), 1 + dim * (dim + 1) // 2 + dim))
        for row, k in zip(out, models):
            y = np.where(label == classes[k], 1.0, -1.0)
            short = np.where(fold == left_out[k], 0.0, 1.0 - y * (phi @ weights[:, k]))
            inside, near = phi[short > 0], y[short > 0]
            row[:] = np.concatenate([[(short[short > 0] ** 2).sum()], (inside.T @ inside)[upper], inside.T @ near])
        return out

    def whole(k: int, sums: np.ndarray) -> np.ndarray:
        gram = np.zeros((dim, dim))
        gram[upper] = sums[1:-dim]
        return np.concatenate([np.ravel(v) for v in finish(k, sums[0], gram + np.triu(gram, 1).T, sums[-dim:])])

    return rows.add_up(columns, partial, whole)


def margin_moments(df: DataFrame, kernel: KernelMap, weights: np.ndarray, classes: np.ndarray, left_out: np.ndarray,
                   features: str = "features", label: str = "label", fold: str | None = None) -> dict:
    """Per column of ``weights``: squared hinge loss, and ΦᵀΦ and Φᵀy over the rows inside its margin. One pass.

    Column k tells class ``classes[k]`` from the rest and doesn't see the rows of fold ``left_out[k]``.
    """
    dim, count = weights.shape
    rows = row_blocks(df, count, features, F.col(label), F.col(fold) if fold else F.lit(-1))
    sums = _margin_sums(rows, kernel, weights, range(count), classes, left_out, lambda k, *moments: moments)
    return {k: (v[0], v[1:-dim].reshape(dim, dim), v[-dim:]) for k, v in sums.items()}


def newton_steps(rows: RowBlocks, kernel: KernelMap, weights: np.ndarray, columns: Sequence[int], c: np.ndarray,
                 classes: np.ndarray, left_out: np.ndarray) -> dict:
    """Per listed column of ``weights``: its loss and the weights that a Newton step leads to (see :func:`margin_moments`)."""
    steps = _margin_sums(rows, kernel, weights, columns, classes, left_out,
                         lambda k, loss, gram, rhs: (loss, ridge_solve(gram, rhs, 2 * c[k])))
    return {k: (v[0], v[1:]) for k, v in steps.items()}


def fit_kernel_svms(train: DataFrame, kernel: KernelMap, settings: Sequence[tuple[float, int | None]], label: str = "label",
                    fold: str | None = None, classes: int = 8, tolerance: float = 1e-6) -> np.ndarray:
    """Weights (setting, feature, class) of Gaussian-kernel SVMs on Nyström features with the squared hinge loss.

    A setting is (C, fold left out or None). Newton's method runs on |w|²/2 + C Σ max(0, 1 - y f(x))²
    for all settings and classes at once: each pass over the rows sums the matrices of those inside
    each margin, and a step that raises its objective is halved. Models leave the passes when they gain
    no more than ``tolerance`` of their objective.
    """
    from tessera.session import ship_package

    ship_package(train.sparkSession)
    c = np.repeat([s[0] for s in settings], classes)
    left_out = np.repeat([-2 if s[1] is None else s[1] for s in settings], classes)
    target = np.tile(np.arange(classes), len(settings))
    tried = np.zeros((kernel.proj.shape[1] + 1, len(c)))
    best, lowest, moving = tried.copy(), np.full(len(c), np.inf), np.arange(len(c))
    rows = row_blocks(train, len(c), "features", F.col(label), F.col(fold) if fold else F.lit(-1))
    at_once = max(1, MOMENTS_AT_ONCE // len(tried) ** 2) * rows.shares
    while len(moving):
        steps: dict = {}
        for start in range(0, len(moving), at_once):
            steps |= newton_steps(rows, kernel, tried, moving[start:start + at_once].tolist(), c, target, left_out)
        if not steps:
            break
        left = []
        for k in moving:
            loss, further = steps[k]
            value = 0.5 * (tried[:-1, k] ** 2).sum() + c[k] * loss
            if value < lowest[k]:
                done = lowest[k] - value <= tolerance * value
                best[:, k], lowest[k] = tried[:, k], value
                tried[:, k] = further
            else:
                tried[:, k] = (tried[:, k] + best[:, k]) / 2
                done = np.allclose(tried[:, k], best[:, k], rtol=tolerance, atol=tolerance)
            if not done:
                left.append(k)
        moving = np.array(left, int)
    return best.T.reshape(len(settings), classes, -1).swapaxes(1, 2)


def fit_rbf_svm(train: DataFrame, keys: Sequence[str], c: float, gamma: float, seed: int = 0,
                label: str = "label", kernel: KernelMap | None = None, classes: int = 8, tolerance: float = 1e-6):
    """Gaussian-kernel SVM, one class against the rest (see :func:`fit_kernel_svms`): (kernel map, weight matrix)."""
    kernel = kernel or KernelMap(kernel_landmarks(train, keys, seed=seed), gamma)
    return kernel, fit_kernel_svms(train, kernel, [(c, None)], label, classes=classes, tolerance=tolerance)[0]


def predict_rbf_svm(fitted, df: DataFrame) -> DataFrame:
    kernel, weights = fitted
    return kernel_predict(df, kernel, {0: weights})


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    row = pred.agg(F.avg((F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else 0.0


def stratified_folds(df: DataFrame, keys: Sequence[str], label: str, k: int, seed: int, name: str = "fold") -> DataFrame:
    """Adds ``name`` in 0..k-1: within each class, rows in seeded-hash order are dealt to folds in turn.

    Exact stratification without a per-class task: rows are numbered globally in
    (class, hash) order and each class's first position (one row per class) is
    subtracted.
    """
    from tessera.operators.ordered import global_row_number

    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in keys]))
    numbered = global_row_number(hashed, [F.col(label), F.col("_h"), *[F.col(c) for c in keys]], "_pos")
    first = numbered.groupBy(label).agg(F.min("_pos").alias("_first"))
    joined = numbered.join(F.broadcast(first), label)
    return joined.withColumn(name, F.pmod(F.col("_pos") - F.col("_first"), F.lit(k)).cast("int")).drop(
        "_h", "_pos", "_first")


def kernel_hits(df: DataFrame, kernel: KernelMap, weights: dict, group: str | None = None,
                features: str = "features", label: str = "label") -> dict:
    """Per (group, model index): (correct predictions, rows), scoring each row with every weight
    matrix listed for its group in ``weights`` (group -> list of matrices). One pass."""
    from tessera.session import ship_package

    ship_package(df.sparkSession)
    landmarks, gamma, proj = kernel.landmarks, kernel.gamma, kernel.proj
    gcol = F.col(group).cast("long") if group else F.lit(0).cast("long")

    def partials(batches):
        acc: dict[int, np.ndarray] = {}
        for b in batches:
            for g, grp in b.groupby("_g"):
                x = np.stack(grp["_x"].to_numpy()).astype(np.float64)
                y = grp["_y"].to_numpy().astype(int)
                phi = np.hstack([_rbf(x, landmarks, gamma) @ proj, np.ones((len(x), 1))])
                hits = np.array([(np.argmax(phi @ w, axis=1) == y).sum() for w in weights[int(g)]] + [len(x)],
                                dtype=np.float64)
                acc[int(g)] = acc[int(g)] + hits if int(g) in acc else hits
        yield pd.DataFrame({"g": list(acc), "v": [a.tolist() for a in acc.values()]})

    parts = df.select(gcol.alias("_g"), F.col(label).alias("_y"), F.col(features).alias("_x")).mapInPandas(
        partials, "g long, v array<double>")
    out = {}
    for (g,), v in sum_partials(parts, ["g"]).items():
        for i, h in enumerate(v[:-1]):
            out[(g, i)] = (h, v[-1])
    return out
