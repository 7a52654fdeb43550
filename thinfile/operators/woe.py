"""Weight-of-evidence binning, transform and information value, and the
logistic scorecard fitted on WoE features.

Bin edges are exact (or approximate) quantiles computed in Spark; only the
edges (a handful of numbers per feature) come to the driver, and applying
the bins is a ``when`` chain per feature.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.columns import finite_or_null, sigmoid
from thinfile.functions.ranking import keyed_quantiles

BINS = 5
BIN_SCHEMA = "feature string, bin int, lower double, upper double, count long, events long, non_events long, woe double, iv double"


def _bin_count(n: int, k: int = BINS) -> int:
    return k if n >= 2 * k else max(2, n // 2)


def _probs(k: int = BINS) -> list[float]:
    ps = sorted({j / kk for kk in range(2, k + 1) for j in range(kk + 1)})
    return ps


def _long(df: DataFrame, features, label: str) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), finite_or_null(F.col(f)).alias("v")) for f in features])
    return df.select(F.col(label).cast("int").alias("y"), F.explode(arr).alias("x")).select("x.feature", "x.v", "y").where(
        F.col("v").isNotNull()
    )


def bin_edges(df: DataFrame, features, label: str, k: int = BINS, approx: bool = False) -> dict[str, list[float]]:
    """Quantile edges per feature, duplicates dropped, outer edges infinite."""
    long = _long(df, features, label)
    probs = _probs(k)
    names = [f"q{i}" for i in range(len(probs))]
    if approx:
        q = long.groupBy("feature").agg(F.percentile_approx("v", probs, 10000).alias("qs"), F.count("v").alias("n"))
        rows = {r["feature"]: (r["n"], list(r["qs"])) for r in q.collect()}
    else:
        q = keyed_quantiles(long, ["feature"], "v", probs, names)
        rows = {r["feature"]: (r["n"], [r[nm] for nm in names]) for r in q.collect()}
    edges = {}
    for f in features:
        if f not in rows:
            edges[f] = [-math.inf, math.inf]
            continue
        n, qs = rows[f]
        kk = _bin_count(int(n), k)
        pick = [qs[probs.index(j / kk)] for j in range(kk + 1)]
        uniq = []
        for e in pick:
            if not uniq or e != uniq[-1]:
                uniq.append(float(e))
        uniq[0], uniq[-1] = -math.inf, math.inf
        if len(uniq) < 2:
            uniq = [-math.inf, math.inf]
        edges[f] = uniq
    return edges


def _bin_expr(v, edges: list[float]) -> F.Column:
    inner = edges[1:-1]
    return sum((F.when(v > F.lit(e), 1).otherwise(0) for e in inner), F.lit(0))


def woe_bins(df: DataFrame, features, label: str = "label", k: int = BINS, approx: bool = False, edges: dict | None = None) -> DataFrame:
    """One row per feature and non-empty ``(lower, upper]`` bin with its
    counts, WoE and IV. A feature seen with one class only gets a single
    zero bin."""
    spark = df.sparkSession
    edges = edges or bin_edges(df, features, label, k, approx)
    long = _long(df, features, label)
    bin_col = F.lit(None).cast("int")
    for f, e in edges.items():
        bin_col = F.when(F.col("feature") == f, _bin_expr(F.col("v"), e)).otherwise(bin_col)
    counted = long.withColumn("raw_bin", bin_col).groupBy("feature", "raw_bin").agg(
        F.count(F.lit(1)).alias("count"), F.count_if(F.col("y") == 1).alias("events")
    )
    rows = counted.collect()
    out = []
    for f in features:
        e = edges[f]
        fr = sorted((r for r in rows if r["feature"] == f), key=lambda r: r["raw_bin"])
        good_t = sum(r["count"] - r["events"] for r in fr)
        bad_t = sum(r["events"] for r in fr)
        if not fr:
            continue
        if good_t == 0 or bad_t == 0:
            n = sum(r["count"] for r in fr)
            out.append((f, 0, -math.inf, math.inf, n, bad_t, good_t, 0.0, 0.0))
            continue
        for i, r in enumerate(fr):
            good = r["count"] - r["events"]
            g = (good + 0.5) / (good_t + 1)
            b = (r["events"] + 0.5) / (bad_t + 1)
            w = math.log(g / b)
            out.append((f, i, e[r["raw_bin"]], e[r["raw_bin"] + 1], r["count"], r["events"], good, w, (g - b) * w))
    return spark.createDataFrame(out, BIN_SCHEMA)


@dataclass
class BinSpec:
    """Bins of one feature as plain numbers: (lower, upper, woe) rows and
    the fallback WoE of the most populous bin."""

    rows: list[tuple[float, float, float]]
    fallback: float


def bin_specs(bins: DataFrame) -> dict[str, BinSpec]:
    specs: dict[str, BinSpec] = {}
    data = sorted(bins.collect(), key=lambda r: (r["feature"], r["bin"]))
    for r in data:
        specs.setdefault(r["feature"], BinSpec([], 0.0)).rows.append((r["lower"], r["upper"], r["woe"], r["count"], r["bin"]))
    for f, s in specs.items():
        best = max(s.rows, key=lambda x: (x[3], -x[4]))
        s.fallback = best[2]
        s.rows = [(lo, hi, w) for lo, hi, w, _c, _b in s.rows]
    return specs


def woe_expr(v, spec: BinSpec) -> F.Column:
    """WoE of the bin with ``lower < v <= upper``; null, NaN, infinite (or a
    value in no bin) take the most populous bin's WoE."""
    x = finite_or_null(v)
    expr = F.lit(spec.fallback)
    for lo, hi, w in reversed(spec.rows):
        cond = F.lit(True)
        if lo != -math.inf:
            cond = cond & (x > F.lit(lo))
        if hi != math.inf:
            cond = cond & (x <= F.lit(hi))
        expr = F.when(x.isNotNull() & cond, F.lit(w)).otherwise(expr)
    return expr


def woe_transform(df: DataFrame, specs: dict[str, BinSpec], keep=("loan_id",), features=None) -> DataFrame:
    order = [f for f in (features or specs) if f in specs]
    return df.select(*keep, *[woe_expr(F.col(f), specs[f]).alias(f"{f}_woe") for f in order])


def information_value(bins: DataFrame, threshold: float = 0.5) -> DataFrame:
    return bins.groupBy("feature").agg(F.sum("iv").alias("iv")).withColumn("suspect", F.col("iv") > threshold)


@dataclass
class Scorecard:
    features: list[str]
    coefficients: list[float]
    intercept: float
    specs: dict[str, BinSpec]
    knots: list[tuple[float, float]] | None = None

    def table(self, spark: SparkSession) -> DataFrame:
        rows = list(zip(self.features, self.coefficients)) + [("intercept", self.intercept)]
        return spark.createDataFrame(rows, "feature string, coefficient double")

    def contributions(self) -> list[F.Column]:
        return [F.lit(c) * F.col(f"{f}_woe") for f, c in zip(self.features, self.coefficients)]

    def margin(self) -> F.Column:
        total = F.lit(self.intercept)
        for c in self.contributions():
            total = total + c
        return total

    def probability(self) -> F.Column:
        return sigmoid(self.margin())


def fit_scorecard(woe: DataFrame, features, label: str = "label", weight: str = "weight", C: float = 1.0) -> tuple[list[float], float]:
    """L2 logistic regression minimising ``0.5*|beta|^2/C + sum w*logloss``
    (intercept unpenalised). MLlib scales the data term by ``1/sum(w)``, so
    ``regParam = 1/(C*sum(w))`` gives the same optimum."""
    cols = [f"{f}_woe" for f in features]
    sw = woe.agg(F.sum(weight)).first()[0]
    v = VectorAssembler(inputCols=cols, outputCol="_x").transform(woe.withColumn(label, F.col(label).cast("double")))
    lr = LogisticRegression(
        featuresCol="_x", labelCol=label, weightCol=weight, regParam=1.0 / (C * sw), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12,
    )
    m = lr.fit(v)
    return [float(x) for x in m.coefficients], float(m.intercept)
