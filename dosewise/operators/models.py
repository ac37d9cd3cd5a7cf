"""Regression, scaling, correlation and clustering on Spark.

Least squares is solved from moments: one aggregation pass over the rows
yields means and population covariances (a handful of numbers however many
rows), and the small normal system is solved on the driver. Penalised fits
use the same form as MLlib's normal-equation solver with standardisation:
``(C + reg / stddev_pop(y) * diag(C)) b = c`` and
``intercept = mean(y) - b . mean(x)``. In-sample error is a second
aggregation over the same rows, so nothing but coefficients reaches the
driver.

Clustering uses ``pyspark.ml.clustering.KMeans`` with a fixed seed on the
persisted feature table, and numbers clusters by ascending centre
coordinates so labels do not depend on initialisation order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from dosewise.session import materialize


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any listed column is null or NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.where(cond)


@dataclass
class LinearFit:
    """Coefficients of a linear model fitted from moments."""

    features: list[str]
    coefficients: list[float | None]
    intercept: float | None
    n_rows: int
    extra: dict = field(default_factory=dict)

    def prediction(self) -> Column:
        """Column expression of the fitted value."""
        if self.intercept is None or any(b is None for b in self.coefficients):
            return F.lit(None).cast("double")
        expr = F.lit(float(self.intercept))
        for name, b in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(b)) * F.col(name).cast("double")
        return expr


def _moment_columns(cols: list[str]) -> list[Column]:
    """Aggregates ``n``, ``m<i>`` (means) and ``c<i>_<j>`` (population covariances) of ``cols``."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(F.col(a).cast("double"),
                                    F.col(cols[j]).cast("double")).alias(f"c{i}_{j}"))
    return aggs


def moments(df: DataFrame, features: list[str], label: str) -> dict:
    """Count, means and population covariances in one aggregation."""
    cols = features + [label]
    return _moment_values(df.agg(*_moment_columns(cols)).first().asDict(), len(cols))


def _moment_values(row: dict, k: int) -> dict:
    n = int(row["n"])
    mean = np.array([row[f"m{i}"] if row[f"m{i}"] is not None else np.nan for i in range(k)])
    cov = np.full((k, k), np.nan)
    for i in range(k):
        for j in range(i, k):
            v = row[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if v is None else v
    return {"n": n, "mean": mean, "cov": cov}


def _solve_scaled(C: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``C b = c`` after scaling to unit diagonal.

    Features of very different spread (ZIP codes beside 0/1 indicators) make
    ``C`` badly scaled; solving in correlation scale and scaling back keeps
    the coefficients accurate. Least squares (minimum norm) covers
    collinear features.
    """
    scale = np.sqrt(np.diag(C))
    scale = np.where(scale > 0, scale, 1.0)
    bs = np.linalg.lstsq(C / np.outer(scale, scale), c / scale, rcond=None)[0]
    return bs / scale


def fit_least_squares(df: DataFrame, features: list[str], label: str,
                      reg_param: float = 0.0) -> LinearFit:
    """Linear least squares with intercept (ridge when ``reg_param`` > 0).

    Rows must already be complete (see :func:`drop_incomplete`).
    """
    return _fit_moments(moments(df, features, label), features, reg_param)


def _fit_moments(m: dict, features: list[str], reg_param: float) -> LinearFit:
    k = len(features)
    if m["n"] == 0:
        return LinearFit(features, [None] * k, None, 0)
    cov, mean = m["cov"], m["mean"]
    C = cov[:k, :k].copy()
    c = cov[:k, k]
    if reg_param > 0:
        y_std = float(np.sqrt(cov[k, k]))
        if y_std > 0:
            C = C + (reg_param / y_std) * np.diag(np.diag(C))
    if k and not np.diag(C).any():
        return LinearFit(features, [None] * k, None, m["n"])
    b = _solve_scaled(C, c) if k else np.zeros(0)
    intercept = float(mean[k] - b @ mean[:k])
    return LinearFit(features, [float(x) for x in b], intercept, m["n"],
                     {"mean": mean, "cov": cov})


def _pooled(parts: list[dict]) -> dict:
    """The moments of all rows from those of their parts."""
    n = sum(p["n"] for p in parts)
    mean = sum(p["n"] * p["mean"] for p in parts) / n
    cov = sum(p["n"] * (p["cov"] + np.outer(p["mean"] - mean, p["mean"] - mean)) for p in parts) / n
    return {"n": n, "mean": mean, "cov": cov}


def _error_from_moments(fit: LinearFit, m: dict) -> float:
    """Root mean squared error of ``fit`` over the rows that ``m`` describes."""
    slopes = np.array([*(-(b or 0.0) for b in fit.coefficients), 1.0])
    offset = slopes @ m["mean"] - (m["mean"][-1] if fit.intercept is None else fit.intercept)
    return float(np.sqrt(max(offset ** 2 + slopes @ m["cov"] @ slopes, 0.0)))


def held_out_errors(df: DataFrame, features: list[str], label: str, fold: str,
                    reg_param: float = 0.0) -> list[tuple]:
    """``(fold, n_rows, rmse, fitted_rmse)`` for each value of ``fold``, left out of its own fit.

    ``rmse`` is the error over the rows left out and ``fitted_rmse`` that over the others,
    both None if there are no others. The rows are read once: each fold's moments are
    kept, and those of the other folds together give its model. Rows must be complete.
    """
    cols = features + [label]
    rows = df.groupBy(F.col(fold).alias("fold")).agg(*_moment_columns(cols)).collect()
    folds = {r.fold: _moment_values(r.asDict(), len(cols)) for r in rows}
    out = []
    for name, own in sorted(folds.items()):
        others = [m for other, m in folds.items() if other != name]
        if not others:
            out.append((name, own["n"], None, None))
            continue
        fitted = _pooled(others)
        fit = _fit_moments(fitted, features, reg_param)
        if fit.intercept is None:  # no feature varies: the mean is all there is to predict
            fit = LinearFit(features, [0.0] * len(features), float(fitted["mean"][-1]), fitted["n"])
        out.append((name, own["n"], _error_from_moments(fit, own), _error_from_moments(fit, fitted)))
    return out


def fit_with_constants(df: DataFrame, group: str, category: str, feature: str, label: str) -> tuple[DataFrame, float | None]:
    """Least squares of ``label`` on a constant per ``group``, one per ``category``, and ``feature``.

    Returns ``group, category, n_rows, mean_label, mean_fitted`` for each pair that has
    rows, and the root mean squared error (None without rows). There may be any number of
    groups: taking each group's means out of the sums leaves one equation per category,
    of which there must be few. Rows must be complete.
    """
    names = sorted(r[0] for r in df.select(category).distinct().collect())
    design = df.select(group, category, *[(F.col(category) == c).cast("double").alias(f"_x{i}")
                                          for i, c in enumerate(names)],
                       F.col(feature).cast("double").alias("_x"), F.col(label).cast("double").alias("_y"))
    cols = [f"_x{i}" for i in range(len(names))] + ["_x", "_y"]
    k = len(cols) - 1
    groups = materialize(design.groupBy(group).agg(*_moment_columns(cols)))
    sums = groups.agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * F.col(f"c{i}_{j}")).alias(f"c{i}_{j}")
                                               for i in range(k + 1) for j in range(i, k + 1)]).first()
    slopes, rmse = np.zeros(k), None
    if sums.n:
        within = np.array([[sums[f"c{min(i, j)}_{max(i, j)}"] for j in range(k + 1)] for i in range(k + 1)])
        scale = np.sqrt(np.where(np.diag(within)[:k] > 0, np.diag(within)[:k], 1.0))
        # The categories' columns add up to a constant; the shortest solution will do.
        slopes = np.linalg.lstsq(within[:k, :k] / np.outer(scale, scale), within[:k, k] / scale,
                                 rcond=1e-10)[0] / scale
        off = np.array([*-slopes, 1.0])
        rmse = float(np.sqrt(max(off @ within @ off, 0.0) / sums.n))
    cells = design.groupBy(group, category).agg(
        F.count("*").alias("n_rows"), F.avg("_y").alias("mean_label"), *[F.avg(c).alias(c) for c in cols[:k]])
    fitted = F.col(f"m{k}")
    for i, (c, slope) in enumerate(zip(cols, slopes.tolist())):
        fitted = fitted + F.lit(slope) * (F.col(c) - F.col(f"m{i}"))
    return cells.join(groups, group).select(group, category, "n_rows", "mean_label", fitted.alias("mean_fitted")), rmse


def rank_correlations(df: DataFrame, variables: list[str]) -> DataFrame:
    """``variable_1, variable_2, n, correlation``: Spearman's, for each two of ``variables``.

    Equal values share the mean of their ranks. Rows where a variable is null or NaN are left
    out. The correlation is null with fewer than two rows or a variable of a single value.
    """
    names = sorted(variables)
    rows = materialize(drop_incomplete(df.select(*[F.col(c).cast("double").alias(c) for c in names]), names))
    n = rows.count()
    found = np.full((len(names), len(names)), np.nan)
    if n > 1:
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
        found = Correlation.corr(vectors, "features", "spearman").first()[0].toArray()
    pairs = [(a, b, n, None if np.isnan(found[i, j]) else float(found[i, j]))
             for i, a in enumerate(names) for j, b in enumerate(names) if i < j]
    return df.sparkSession.createDataFrame(pairs, "variable_1 string, variable_2 string, n long, correlation double")


def rmse_column(label: str, prediction: Column) -> Column:
    """Root mean squared error aggregate of ``label - prediction``."""
    return F.sqrt(F.avg(F.pow(F.col(label) - prediction, 2)))


def fit_summary(df: DataFrame, fit: LinearFit, label: str) -> DataFrame:
    """One row: n_rows, coefficients array, intercept and in-sample rmse."""
    coef = F.array(*[F.lit(b).cast("double") for b in fit.coefficients])
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        coef.alias("coefficients"),
        F.lit(fit.intercept).cast("double").alias("intercept"),
        rmse_column(label, fit.prediction()).alias("rmse"))


def column_stddevs(df: DataFrame, cols: list[str]) -> list[float]:
    """Sample standard deviation of each column (0 when undefined or 0)."""
    row = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in cols]).first()
    out = []
    for c in cols:
        v = row[c]
        out.append(0.0 if v is None or np.isnan(v) else float(v))
    return out


def scale_columns(df: DataFrame, cols: list[str], prefix: str = "scaled_") -> DataFrame:
    """Divide each column by its sample standard deviation, not centred.

    A column whose deviation is 0 becomes 0.
    """
    stds = column_stddevs(df, cols)
    out = df
    for c, s in zip(cols, stds):
        expr = F.col(c).cast("double") / F.lit(s) if s > 0 else F.lit(0.0)
        out = out.withColumn(prefix + c, expr)
    return out


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Typed count, mean, sample stddev, min and max per column, in order."""
    rows = [F.struct(F.lit(c).alias("feature"),
                     F.count(F.col(c)).alias("n"),
                     F.avg(F.col(c).cast("double")).alias("mean"),
                     F.stddev_samp(F.col(c).cast("double")).alias("stddev"),
                     F.min(F.col(c).cast("double")).alias("min"),
                     F.max(F.col(c).cast("double")).alias("max"))
            for c in cols]
    out = df.agg(F.array(*rows).alias("stats")).select(F.inline("stats"))
    return out.withColumn("stddev", F.when(F.col("n") >= 2, F.nanvl("stddev", F.lit(None))))


def pearson(df: DataFrame, target: str, variables: list[str]) -> DataFrame:
    """Pearson correlation of each variable with ``target``, in one pass.

    One row per variable: n (rows where both are non-null and not NaN) and
    the correlation, null when n < 2 or either side has no variance.
    """
    y = F.col(target).cast("double")
    stats = []
    for v in variables:
        x = F.col(v).cast("double")
        ok = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
        xs, ys = F.when(ok, x), F.when(ok, y)
        n = F.count(xs)
        vx, vy = F.var_pop(xs), F.var_pop(ys)
        corr = F.when((n >= 2) & (vx > 0) & (vy > 0),
                      F.try_divide(F.covar_pop(xs, ys), F.sqrt(vx * vy)))
        stats.append(F.struct(F.lit(v).alias("variable"), n.alias("n"),
                              corr.alias("correlation")))
    return df.agg(F.array(*stats).alias("s")).select(F.inline("s"))


@dataclass
class Clustering:
    """A fitted clustering: labelled rows and a table of centres."""

    assignments: DataFrame
    centres: DataFrame
    n_iter: int
    cost: float


def kmeans_clusters(df: DataFrame, feature_cols: list[str], k: int = 3,
                    seed: int = 1, max_iter: int = 100, tol: float = 1e-9,
                    output_col: str = "cluster") -> Clustering:
    """Euclidean k-means, clusters numbered by sorted centre coordinates.

    The feature table is persisted for the iterations and released after;
    the assignments DataFrame is lazy and recomputes from lineage.
    """
    spark = df.sparkSession
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="_features").transform(df)
    assembled = assembled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol,
                       featuresCol="_features", predictionCol="_raw_cluster").fit(assembled)
        centres = [np.asarray(c, dtype=float) for c in model.clusterCenters()]
        order = sorted(range(len(centres)), key=lambda i: tuple(centres[i]))
        relabel = {old: new for new, old in enumerate(order)}
        n_iter = model.summary.numIter
        cost = float(model.summary.trainingCost)
        if n_iter >= max_iter:
            raise RuntimeError(f"k-means did not converge in {max_iter} iterations; raise max_iter")
    finally:
        assembled.unpersist()
    mapping = F.create_map(*[x for old, new in relabel.items() for x in (F.lit(old), F.lit(new))])
    out = (model.transform(VectorAssembler(inputCols=feature_cols, outputCol="_features").transform(df))
           .withColumn(output_col, mapping[F.col("_raw_cluster")].cast("int"))
           .drop("_features", "_raw_cluster"))
    centre_rows = [(relabel[i], [float(v) for v in centres[i]]) for i in range(len(centres))]
    centre_df = spark.createDataFrame(centre_rows, "cluster int, centre array<double>")
    return Clustering(out, centre_df.orderBy("cluster"), n_iter, cost)
