"""Questionnaire scoring, the lending policy, score blending and the
probability-to-score maps."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.functions.columns import clip, half_up, half_up_int, logit, sigmoid

# Option weights of the 15-question questionnaire: for each question, the
# four options as (financial discipline, risk attitude, repayment intent).
QUESTION_WEIGHTS = (
    ((10, 2, 5), (8, 1, 10), (5, 4, 6), (6, 9, 3)),
    ((5, 3, 8), (10, 5, 7), (6, 7, 8), (2, 8, 2)),
    ((10, 3, 6), (7, 4, 6), (5, 6, 5), (2, 8, 3)),
    ((10, 3, 5), (6, 5, 3), (3, 6, 2), (3, 6, 2)),
    ((10, 2, 5), (5, 5, 3), (2, 4, 1), (2, 4, 1)),
    ((8, 2, 6), (3, 10, 4), (6, 7, 5), (6, 7, 5)),
    ((8, 2, 4), (2, 10, 1), (6, 6, 3), (6, 6, 3)),
    ((8, 1, 5), (6, 5, 3), (2, 10, 1), (2, 10, 1)),
    ((10, 3, 5), (5, 5, 3), (4, 8, 4), (4, 8, 4)),
    ((8, 3, 6), (10, 5, 4), (3, 8, 2), (3, 8, 2)),
    ((4, 2, 10), (3, 2, 6), (7, 3, 8), (7, 3, 8)),
    ((7, 3, 10), (5, 2, 6), (3, 5, 8), (3, 5, 8)),
    ((5, 1, 10), (5, 2, 4), (3, 8, 2), (3, 8, 2)),
    ((2, 2, 4), (8, 1, 10), (5, 2, 7), (5, 2, 7)),
    ((7, 1, 10), (1, 6, 1), (4, 7, 5), (4, 7, 5)),
)
DIMENSIONS = ("discipline", "risk", "intent")


def dimension_maxima() -> tuple[int, int, int]:
    """Best attainable sum per dimension (128, 107, 110)."""
    return tuple(sum(max(opt[d] for opt in q) for q in QUESTION_WEIGHTS) for d in range(3))


def weight_table(spark) -> DataFrame:
    """The questionnaire weights as a 60-row table."""
    rows = [
        (q, o, *w) for q, opts in enumerate(QUESTION_WEIGHTS) for o, w in enumerate(opts)
    ]
    return spark.createDataFrame(rows, "question int, option int, discipline int, risk int, intent int")


def _picker(table):
    def pick(x, i):
        return F.element_at(table, i * 4 + x + 1)

    return pick


def psychometric_score(valid: DataFrame) -> DataFrame:
    """Dimension sums, percents and composite of valid answer arrays."""
    flat = [[opts[o][d] for opts in QUESTION_WEIGHTS for o in range(4)] for d in range(3)]
    maxima = dimension_maxima()
    cols = []
    for d, name in enumerate(DIMENSIONS):
        picked = F.transform(F.col("answers_int"), _picker(F.array(*[F.lit(v) for v in flat[d]])))
        cols.append(F.aggregate(picked, F.lit(0), lambda acc, v: acc + v).alias(f"{name}_sum"))
    s = valid.select("write_id", "borrower_id", *cols)
    pct = [half_up_int(F.lit(100.0) * F.col(f"{n}_sum") / F.lit(float(m))) for n, m in zip(DIMENSIONS, maxima)]
    s = s.select(
        "write_id",
        "borrower_id",
        F.col("discipline_sum").cast("int"),
        F.col("risk_sum").cast("int"),
        F.col("intent_sum").cast("int"),
        pct[0].alias("discipline"),
        pct[1].alias("risk_attitude"),
        pct[2].alias("repayment_intent"),
    )
    comp = (F.lit(0.4) * F.col("discipline") + F.lit(0.4) * F.col("repayment_intent") + F.lit(0.2) * F.col("risk_attitude")) / F.lit(100.0)
    return s.withColumn("composite", comp.cast("double"))


def core_score(psych: DataFrame) -> DataFrame:
    """Score without a model, and the questionnaire modifier for a model
    score."""
    c = F.col("composite")
    return psych.select(
        "write_id",
        "borrower_id",
        "composite",
        half_up_int(F.lit(300.0) + F.lit(600.0) * c).alias("core_score"),
        half_up_int(clip(F.lit(80.0) * (c - F.lit(0.5)), -25.0, 25.0)).alias("modifier"),
    )


def apply_modifier(model_score, modifier) -> F.Column:
    return clip(F.col(model_score) + F.col(modifier), 300, 900).cast("int")


# Lending policy: score floor, tier, decision, risk, APR, credit limit.
POLICY = (
    (750, "A+", "Approve", "Low", 12.0, 350000.0),
    (700, "A", "Approve", "Low", 14.0, 200000.0),
    (650, "B+", "Review", "Medium", 16.0, 120000.0),
    (600, "B", "Review", "Medium", 18.0, 60000.0),
    (None, "C", "Decline", "High", 22.0, 0.0),
)
ELIGIBLE_FROM = 600
BAND = 15


def _policy_pick(score, idx: int, cast: str) -> F.Column:
    expr = F.lit(POLICY[-1][idx])
    for row in reversed(POLICY[:-1]):
        expr = F.when(score >= F.lit(row[0]), F.lit(row[idx])).otherwise(expr)
    return F.when(score.isNull(), F.lit(None)).otherwise(expr).cast(cast)


def tier_columns(score_col: str, prefix: str = "") -> list[F.Column]:
    s = F.col(score_col)
    return [
        _policy_pick(s, 1, "string").alias(f"{prefix}tier"),
        _policy_pick(s, 2, "string").alias(f"{prefix}decision"),
        _policy_pick(s, 3, "string").alias(f"{prefix}risk"),
        _policy_pick(s, 4, "double").alias(f"{prefix}apr"),
        _policy_pick(s, 5, "double").alias(f"{prefix}credit_limit"),
        (s >= F.lit(ELIGIBLE_FROM)).alias(f"{prefix}eligible"),
        (s - F.lit(BAND)).cast("int").alias(f"{prefix}band_low"),
        (s + F.lit(BAND)).cast("int").alias(f"{prefix}band_high"),
    ]


def risk_tier(scored: DataFrame, score_col: str = "core_score") -> DataFrame:
    return scored.select("write_id", F.col(score_col).cast("int").alias("score"), *tier_columns(score_col))


# Blend weights by number of contributing extra sources, in source order
# (core, shop, merchant, behaviour), and the confidence that goes with them.
BLEND_WEIGHTS = {0: (1.0,), 1: (0.75, 0.25), 2: (0.60, 0.20, 0.20), 3: (0.50, 0.17, 0.17, 0.16)}
CONFIDENCE = {1: (55, "Moderate"), 2: (72, "Good"), 3: (85, "High"), 4: (92, "Very High")}
EXTRA_SOURCES = ("shop", "merchant", "behaviour")


def sub_to_scale(s) -> F.Column:
    return F.lit(300.0) + F.lit(6.0) * s


def composite_score(core: DataFrame, subs: dict[str, DataFrame]) -> DataFrame:
    """Blend ``core`` (borrower_id, core) with the contributing sub-scores.

    ``subs`` maps each of shop, merchant, behaviour to a frame with
    ``borrower_id, sub_score, contributing``. The contributing sub-scores
    are returned beside their weights.
    """
    j = core
    for name in EXTRA_SOURCES:
        s = subs.get(name)
        if s is None:
            j = j.withColumn(f"_{name}", F.lit(None).cast("double"))
            continue
        s = s.where(F.col("contributing")).select("borrower_id", F.col("sub_score").cast("double").alias(f"_{name}"))
        j = j.join(s, "borrower_id", "left")
    flags = [F.col(f"_{n}").isNotNull() for n in EXTRA_SOURCES]
    k = sum(f.cast("int") for f in flags)
    # position of each contributing source among the contributing ones
    weights = {}
    for i, name in enumerate(EXTRA_SOURCES):
        before = sum(flags[b].cast("int") for b in range(i)) if i else F.lit(0)
        w = F.lit(0.0)
        for count, ws in BLEND_WEIGHTS.items():
            if count == 0:
                continue
            for pos in range(count):
                w = F.when(flags[i] & (k == count) & (before == pos), F.lit(ws[pos + 1])).otherwise(w)
        weights[name] = w
    core_w = F.lit(1.0)
    for count, ws in BLEND_WEIGHTS.items():
        core_w = F.when(k == count, F.lit(ws[0])).otherwise(core_w)
    j = j.withColumn("_k", k).withColumn("core_weight", core_w)
    for name in EXTRA_SOURCES:
        j = j.withColumn(f"{name}_weight", weights[name])
    total = F.col("core_weight") * F.col("core")
    for name in EXTRA_SOURCES:
        total = total + F.col(f"{name}_weight") * F.coalesce(sub_to_scale(F.col(f"_{name}")), F.lit(0.0))
    sources = F.col("_k") + 1
    conf = F.lit(None)
    label = F.lit(None)
    for n, (c, lab) in CONFIDENCE.items():
        conf = F.when(sources == n, F.lit(c)).otherwise(conf)
        label = F.when(sources == n, F.lit(lab)).otherwise(label)
    return j.select(
        "borrower_id",
        F.col("core").cast("int").alias("core"),
        half_up_int(clip(total, 300.0, 900.0)).alias("final_score"),
        sources.cast("int").alias("sources"),
        conf.cast("int").alias("confidence"),
        label.cast("string").alias("confidence_label"),
        *[f"{name}_weight" for name in EXTRA_SOURCES],
        *[F.col(f"_{name}").cast("int").alias(f"{name}_score") for name in EXTRA_SOURCES],
    )


# Names under which the score's breakdown lists the extra sources.
SOURCE_NAMES = {"shop": "ecommerce", "merchant": "merchant", "behaviour": "behaviour"}


def score_breakdown(blend: DataFrame) -> DataFrame:
    """What each source adds to the blended score: one row per application
    of ``blend`` (rows of :func:`composite_score`) and contributing source."""
    core_weight = F.lit(None).cast("double")
    for count, weights in BLEND_WEIGHTS.items():
        core_weight = F.when(F.col("sources") == count + 1, F.lit(float(weights[0]))).otherwise(core_weight)

    def part(source, sub_score, score, weight):
        return F.struct(F.lit(source).alias("source"), sub_score.alias("sub_score"), score.cast("double").alias("score"), weight.alias("weight"))

    parts = [part("core", F.lit(None).cast("int"), F.col("core"), core_weight)]
    for name, source in SOURCE_NAMES.items():
        own = F.col(f"{name}_score")
        parts.append(F.when(own.isNotNull(), part(source, own, sub_to_scale(own), F.col(f"{name}_weight"))))
    rows = blend.select("borrower_id", F.explode(F.array_compact(F.array(*parts))).alias("s")).select("borrower_id", "s.*")
    return rows.withColumn("points", F.col("weight") * F.col("score"))


# Points-to-double-odds scaling: 600 at 3:1 good:bad odds, 50 points per
# doubling.
PDO_ANCHOR = 600.0
PDO_ODDS = 3.0
PDO_POINTS = 50.0
# Shipped Platt constants of the credit model.
PLATT_A = 1.021151
PLATT_B = -1.992282
P_CLIP = (1e-4, 0.9999)


def pdo_constants(anchor=PDO_ANCHOR, odds=PDO_ODDS, pdo=PDO_POINTS):
    factor = pdo / math.log(2.0)
    return factor, anchor - factor * math.log(odds)


def pdo_raw(p) -> F.Column:
    factor, offset = pdo_constants()
    p = F.col(p) if isinstance(p, str) else p
    odds = F.try_divide(F.lit(1.0) - p, p)
    raw = F.lit(offset) + F.lit(factor) * F.log(odds)
    return F.when(p <= 0, F.lit(float("inf"))).when(p >= 1, F.lit(float("-inf"))).otherwise(raw)


def pdo_score_col(p) -> F.Column:
    return clip(half_up(pdo_raw(p)), 300.0, 900.0).cast("int")


def pdo_unrounded(p) -> F.Column:
    return clip(pdo_raw(p), 300.0, 900.0)


def pdo_score(df: DataFrame, id_col: str = "sk_id_curr", p: str = "p") -> DataFrame:
    raw = pdo_raw(F.col(p))
    finite = F.when(F.abs(raw) == F.lit(float("inf")), F.lit(None)).otherwise(raw)
    return df.select(
        id_col,
        p,
        finite.alias("score_raw"),
        pdo_score_col(F.col(p)).alias("score"),
        half_up_int(F.lit(300.0) + F.lit(600.0) * (F.lit(1.0) - F.col(p))).alias("fallback"),
    )


def platt_col(p, a=PLATT_A, b=PLATT_B) -> F.Column:
    p = F.col(p) if isinstance(p, str) else p
    q = clip(p, P_CLIP[0], P_CLIP[1])
    return sigmoid(F.lit(float(a)) * logit(q) + F.lit(float(b)))


def apply_platt(df: DataFrame, a=PLATT_A, b=PLATT_B, id_col: str = "sk_id_curr", p: str = "p") -> DataFrame:
    out = df.select(id_col, p, platt_col(p, a, b).alias("p_cal"))
    return out.withColumn("score", pdo_score_col(F.col("p_cal")))


def model_confidence(df: DataFrame, share: str, p: str, id_col: str = "sk_id_curr") -> DataFrame:
    conf = clip(half_up(F.lit(60.0) * F.col(share) + F.lit(80.0) * F.abs(F.col(p) - F.lit(0.5))), 10.0, 95.0)
    return df.select(id_col, share, conf.cast("int").alias("confidence"))


def decision_matrix(df: DataFrame, p: str, fraud_level: str, id_col: str = "sk_id_curr") -> DataFrame:
    credit = F.when(F.col(p) < 0.10, "Low").when(F.col(p) < 0.25, "Medium").otherwise("High")
    d = df.select(id_col, credit.alias("credit_risk"), F.col(fraud_level).alias("fraud_level"))
    c, f = F.col("credit_risk"), F.col("fraud_level")
    decision = (
        F.when((c == "Low") & (f == "Low"), "approve")
        .when((c == "Medium") & (f == "High"), "reject")
        .when((c == "High") & (f == "Low"), "reject")
        .when((c == "High") & (f == "High"), "reject_investigate")
        .otherwise("manual_review")
    )
    return d.withColumn("decision", decision)
