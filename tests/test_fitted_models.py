"""Fitted models and their figures against values worked out in plain numpy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from thinfile.operators import calibration as CAL
from thinfile.operators import sampling as SM
from thinfile.operators import woe as W


def logistic_fit(x: np.ndarray, y: np.ndarray, w: np.ndarray, penalty: float) -> np.ndarray:
    """Newton steps on ``penalty/2 |slopes|^2 + sum of weighted log losses``; the intercept comes last."""
    x1, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    ridge = np.diag([penalty] * x.shape[1] + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x1 @ beta))
        beta -= np.linalg.solve(x1.T * (w * p * (1 - p)) @ x1 + ridge, x1.T @ (w * (p - y)) + ridge @ beta)
    return beta


def expected_output(x: np.ndarray, tree, known: set[int], node: int = 0) -> float:
    feature, threshold, left, right, default_left, weight, cover = (column[node] for column in tree)
    if left < 0:
        return weight
    children = [expected_output(x, tree, known, int(child)) for child in (left, right)]
    if feature in known:
        return children[0 if (default_left if np.isnan(x[feature]) else np.float32(x[feature]) < threshold) else 1]
    shares = tree[6][[left, right]] / cover
    return float(shares @ children)


def test_weight_of_evidence_by_hand(spark):
    rows = [(i, float(i), int(i in (0, 1, 2, 5))) for i in range(20)] + [(20, None, 1), (21, math.nan, 0)]
    df = spark.createDataFrame(rows, "loan_id long, v double, label int")
    bins = W.woe_bins(df, ["v"])
    found = bins.orderBy("bin").collect()
    assert [(r.lower, r.upper) for r in found] == [(-math.inf, pytest.approx(3.8)), (pytest.approx(3.8), pytest.approx(7.6)), (pytest.approx(7.6), pytest.approx(11.4)), (pytest.approx(11.4), pytest.approx(15.2)), (pytest.approx(15.2), math.inf)]
    assert [(r["count"], r.events) for r in found] == [(4, 3), (4, 1), (4, 0), (4, 0), (4, 0)]
    share = [((n - e + 0.5) / 17, (e + 0.5) / 5) for n, e in [(4, 3), (4, 1), (4, 0), (4, 0), (4, 0)]]
    assert [r.woe for r in found] == pytest.approx([math.log(g / b) for g, b in share])
    value = W.information_value(bins).first()
    assert value.iv == pytest.approx(sum((g - b) * math.log(g / b) for g, b in share)) and value.suspect == (value.iv > 0.5)
    moved = {r.loan_id: r.v_woe for r in W.woe_transform(df, W.bin_specs(bins)).collect()}
    assert moved[3] == found[0].woe and moved[4] == found[1].woe and moved[19] == found[4].woe
    assert moved[20] == moved[21] == found[0].woe  # the first of the fullest bins


def test_scorecard_and_platt_fits_equal_newton_steps(spark):
    pick = np.random.default_rng(6)
    x = pick.normal(size=(300, 2))
    y = (pick.random(300) < 1 / (1 + np.exp(-(x @ [1.0, -0.5] - 0.4)))).astype(int)
    w = np.where(y == 1, 2.0, 0.5)
    df = spark.createDataFrame([(*map(float, r), int(t), float(v)) for r, t, v in zip(x, y, w)], "a_woe double, b_woe double, label int, weight double")
    slopes, intercept = W.fit_scorecard(df, ["a", "b"])
    assert [*slopes, intercept] == pytest.approx(list(logistic_fit(x, y, w, 1.0)), abs=1e-4)
    p = 1 / (1 + np.exp(-x[:, 0]))
    a, b, n = CAL.fit_platt(spark.createDataFrame([(float(q), int(t)) for q, t in zip(p, y)] + [(None, 1)], "p double, label int"))
    assert (a, b, n) == (*(pytest.approx(v, abs=1e-4) for v in logistic_fit(x[:, :1], y, np.ones(300), 0.0)), 300)


def test_calibration_map_is_linear_between_knots(spark):
    points = [(0.0, 0.1), (0.1, 0.1), (0.2, 0.2), (0.3, 0.5), (0.4, 0.8), (0.9, 0.8), (None, None)]
    df = spark.createDataFrame([(p,) for p, _ in points], "p double")
    found = [r[0] for r in df.select(CAL.calibration_expr("p", [(0.1, 0.1), (0.2, 0.2), (0.4, 0.8)])).collect()]
    assert found[:-1] == pytest.approx([c for _, c in points[:-1]]) and found[-1] is None
    assert df.select(CAL.calibration_expr("p", [(0.1, 0.5)])).first()[0] == 0.0


def test_class_weights_and_grouped_split(spark):
    df = spark.createDataFrame([(i, i // 2, int(i % 10 == 0)) for i in range(100)], "loan_id long, account_id long, label int")
    found = {r.label: (r.rows, r.balanced_weight, r.scale_pos_weight) for r in SM.class_weights(df, "label").collect()}
    assert found == {0: (90, 100 / 180, 9.0), 1: (10, 5.0, 9.0)}
    split = SM.group_split(df).toPandas()
    accounts = split.groupby("account_id").agg(split=("split", "nunique"), first=("split", "first"), label=("label", "max"))
    assert set(accounts["split"]) == {1}
    counts = accounts.groupby(["label", "first"]).size().to_dict()
    assert counts == {(0, "train"): 24, (0, "validation"): 8, (0, "test"): 8, (1, "train"): 6, (1, "validation"): 2, (1, "test"): 2}


SCORED = [(0.95, 1), (0.9, 0), (0.6, 1), (0.6, 0), (0.3, 0), (0.15, 1), (0.1, 0), (0.05, 0)]
