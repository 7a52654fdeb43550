"""Probability calibration: Platt scaling, isotonic knot maps, applying a
piecewise-linear map, and the quantile score ladder."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.functions.columns import clip, logit
from thinfile.functions.ranking import global_quantiles, value_prefix_sums
from thinfile.operators.scoring import P_CLIP

KNOT_PROBS = [i / 20 for i in range(21)]


def fit_platt(scored: DataFrame, p: str = "p", label: str = "label") -> tuple[float, float, int]:
    """Unpenalised logistic fit of the label on ``logit(clip(p))``; returns
    ``(a, b, rows)``. Only the two coefficients reach the driver."""
    z = logit(clip(F.col(p), P_CLIP[0], P_CLIP[1]))
    d = scored.where(F.col(p).isNotNull()).select(z.alias("z"), F.col(label).cast("double").alias("label"))
    v = VectorAssembler(inputCols=["z"], outputCol="features").transform(d)
    lr = LogisticRegression(regParam=0.0, elasticNetParam=0.0, standardization=False, maxIter=200, tol=1e-10)
    m = lr.fit(v)
    return float(m.coefficients[0]), float(m.intercept), d.count()


def fit_isotonic(train: DataFrame, p: str = "p", label: str = "label"):
    d = train.select(F.col(p).cast("double").alias("p"), F.col(label).cast("double").alias("label"))
    v = VectorAssembler(inputCols=["p"], outputCol="features").transform(d)
    return IsotonicRegression(isotonic=True, featuresCol="features", labelCol="label").fit(v)


def isotonic_cv_predict(train: DataFrame, test: DataFrame, fold: str, p: str = "p", label: str = "label", folds: int = 3) -> DataFrame:
    """Mean of ``folds`` isotonic maps, each fitted without one fold of
    ``train``, applied to ``test``; adds column ``calibrated``."""
    out = test.withColumn("_sum", F.lit(0.0))
    for k in range(folds):
        model = fit_isotonic(train.where(F.col(fold) != k), p, label)
        tv = VectorAssembler(inputCols=["_pv"], outputCol="features").transform(out.withColumn("_pv", F.col(p).cast("double")))
        pred = model.setFeaturesCol("features").setPredictionCol("_pred").transform(tv)
        out = pred.withColumn("_sum", F.col("_sum") + F.col("_pred")).drop("features", "_pv", "_pred")
    return out.withColumn("calibrated", F.col("_sum") / folds).drop("_sum")


def knot_map(test_scored: DataFrame, p: str = "p", calibrated: str = "calibrated") -> DataFrame:
    """21 knots: the 0, 5, ..., 100th percentiles of raw and calibrated."""
    names = [f"k{i}" for i in range(21)]
    raw = global_quantiles(test_scored, p, KNOT_PROBS, names)
    cal = global_quantiles(test_scored, calibrated, KNOT_PROBS, names)
    arr_r = raw.select(F.array(*names).alias("r"))
    arr_c = cal.select(F.array(*names).alias("c"))
    j = arr_r.withColumn("_o", F.lit(1)).join(arr_c.withColumn("_o", F.lit(1)), "_o")
    return j.select(F.posexplode(F.arrays_zip("r", "c")).alias("knot", "z")).select(
        F.col("knot").cast("int"), F.col("z.r").alias("raw"), F.col("z.c").alias("calibrated")
    )


def calibration_expr(p, knots: list[tuple[float, float]]) -> F.Column:
    """Piecewise-linear map through ``knots`` (raw, calibrated) as a
    ``when`` chain: the first segment holding ``p`` interpolates (width
    floored at 1e-10), flat outside, identity with under 2 knots."""
    p = F.col(p) if isinstance(p, str) else p
    if len(knots) < 2:
        return p
    expr = F.lit(float(knots[-1][1]))
    segs = []
    for (r0, c0), (r1, c1) in zip(knots[:-1], knots[1:]):
        val = F.lit(float(c0)) + (p - F.lit(float(r0))) * F.lit(float(c1 - c0)) / F.lit(max(float(r1 - r0), 1e-10))
        segs.append(((p >= F.lit(float(r0))) & (p <= F.lit(float(r1))), val))
    for cond, val in reversed(segs):
        expr = F.when(cond, val).otherwise(expr)
    return F.when(p.isNull(), F.lit(None)).when(p < F.lit(float(knots[0][0])), F.lit(float(knots[0][1]))).otherwise(expr)


def collect_knots(knots: DataFrame) -> list[tuple[float, float]]:
    return [(r["raw"], r["calibrated"]) for r in knots.orderBy("knot").collect()]


def quantile_score_map(scored: DataFrame, q: str = "q", steps: int = 100) -> DataFrame:
    """Sorted ``q`` at zero-based index ``floor(i/steps*(n-1))`` maps to
    ``300 + 6i``; ``i/steps`` when there are no rows.

    Each distinct value with rank range ``[a, b)`` holds exactly the steps
    ``i`` with ``a <= floor(i*(n-1)/steps) < b``, found with integer
    arithmetic, so no join or global sort is needed.
    """
    spark = scored.sparkSession
    d = scored.select(F.lit(0).alias("_k"), F.col(q).alias("v"))
    ranks = value_prefix_sums(d, ["_k"], "v")
    n = ranks.groupBy("_k").agg(F.sum("cnt").alias("n"))
    j = ranks.join(F.broadcast(n), "_k")
    m = F.col("n") - 1
    # ceil(x / d) for non-negative integers is (x + d - 1) div d
    lo = F.when(m == 0, F.lit(0)).otherwise(F.expr(f"({steps} * cnt_below + n - 2) div (n - 1)"))
    hi = F.when(m == 0, F.lit(steps)).otherwise(F.expr(f"({steps} * (cnt_below + cnt) + n - 2) div (n - 1)") - 1)
    lo, hi = lo.cast("int"), F.least(hi, F.lit(steps)).cast("int")
    seq = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    hits = j.select("v", F.explode(seq).alias("i"))
    grid = spark.range(steps + 1).select(F.col("id").cast("int").alias("i"))
    out = grid.join(hits, "i", "left")
    return out.select(
        "i",
        F.coalesce(F.col("v"), F.col("i") / F.lit(float(steps))).alias("repay_prob"),
        (F.lit(300) + F.lit(6) * F.col("i")).cast("int").alias("score"),
    )
