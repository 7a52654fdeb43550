from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from thinfile.functions.ranking import global_quantiles, keyed_quantiles, row_ranks
from thinfile.operators import consent as C
from thinfile.operators import sampling as SM


def test_keyed_quantiles_match_numpy_with_a_hot_key(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 500))) for _ in range(3000)]
    rows += [(f"k{i}", float(rnd.random())) for i in range(40) for _ in range(rnd.randint(1, 7))]
    rows += [("nulls", None), ("nulls", 2.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = [0.0, 0.1, 0.5, 0.999, 1.0]
    got = {r["k"]: r for r in keyed_quantiles(df, ["k"], "v", probs).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "v"]).dropna()
    for k, g in pdf.groupby("k"):
        want = np.percentile(g["v"].to_numpy(), [p * 100 for p in probs], method="linear")
        assert got[k]["n"] == len(g)
        assert [got[k][f"q{i}"] for i in range(len(probs))] == pytest.approx(list(want))
    one = global_quantiles(df, "v", [0.5]).first()
    assert one["q0"] == pytest.approx(float(np.median(pdf["v"])))


def test_row_ranks_are_dense_per_key(spark):
    rows = [("a" if i % 10 else "b", i) for i in range(2000)]
    r = row_ranks(spark.createDataFrame(rows, "k string, x long"), ["k"], ["x"]).toPandas()
    for k, g in r.groupby("k"):
        g = g.sort_values("x")
        assert g["_rank"].tolist() == list(range(len(g)))
        assert set(g["_n"]) == {len(g)}


def test_stratified_split_counts_are_exact_and_stable(spark):
    rows = [(i, 1 if i % 13 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "sk_id_curr long, target int")
    a = SM.stratified_split(df).toPandas()
    b = SM.stratified_split(df.repartition(7)).toPandas()
    assert a.sort_values("sk_id_curr").reset_index(drop=True).equals(b.sort_values("sk_id_curr").reset_index(drop=True))
    for t, g in a.groupby("target"):
        n = len(g)
        c = g["split"].value_counts()
        assert c["train"] == int(np.floor(0.7 * n))
        assert c["validation"] == int(np.floor(0.85 * n)) - int(np.floor(0.7 * n))
        sizes = g["fold"].value_counts()
        assert sizes.max() - sizes.min() <= 1


def test_consent_state_rules(spark):
    def t(h):
        return dt.datetime(2025, 1, 1, h)

    rows = [
        (1, t(1), "a", "ecommerce", "CONSENT_REVOKED"),  # revoke before grant: ignored
        (2, t(2), "a", "ecommerce", "CONSENT_GRANTED"),
        (3, t(3), "a", "ecommerce", "CONSENT_REVOKED"),
        (4, t(4), "a", "ecommerce", "CONSENT_GRANTED"),  # re-grant clears the revoke
        (4, t(4), "a", "ecommerce", "CONSENT_GRANTED"),  # delivered twice
        (5, t(5), "a", "behaviour", "CONSENT_GRANTED"),
        (6, t(6), "a", "behaviour", "CONSENT_REVOKED"),
        (7, t(7), "b", "Ecommerce", "CONSENT_GRANTED"),  # unknown spelling: rejected
        (8, t(8), "b", "merchantRatings", "DATA_FETCHED"),
    ]
    ev = spark.createDataFrame(rows, "event_id long, ts timestamp, borrower_id string, source_id string, type string")
    st = {(r.borrower_id, r.source_id): r for r in C.consent_state(ev).collect()}
    assert len(st) == 6
    assert st[("a", "ecommerce")].consented and st[("a", "ecommerce")].granted_at == t(4) and st[("a", "ecommerce")].revoked_at is None
    assert not st[("a", "behaviour")].consented and st[("a", "behaviour")].revoked_at == t(6)
    assert not st[("b", "ecommerce")].consented and st[("b", "ecommerce")].granted_at is None
    early = {(r.borrower_id, r.source_id): r for r in C.consent_state(ev, as_of=t(3)).collect()}
    assert not early[("a", "ecommerce")].consented
    fetches = {r.event_id: r.reason for r in C.fetches_without_consent(ev).collect()}
    assert fetches == {8: "never_granted"}


def test_prefix_max_matches_a_plain_window(spark):
    from pyspark.sql import Window

    from thinfile.functions.ranking import prefix_max

    rnd = random.Random(11)
    rows = [("hot" if i % 3 else f"k{i % 17}", i, rnd.randint(0, 1000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = {r.t: r.m for r in prefix_max(df, ["k"], ["t"], {"m": F.col("v")}).collect()}
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    want = {r.t: r.m for r in df.select("t", F.max("v").over(w).alias("m")).collect()}
    assert got == want
