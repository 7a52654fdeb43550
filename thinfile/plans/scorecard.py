"""Jobs of the bank-behaviour scorecard: grouped split, WoE bins, logistic
fit, isotonic calibration, validation, and scoring bank statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.columns import clip, half_up, sigmoid
from thinfile.operators import calibration as CAL
from thinfile.operators import consent as C
from thinfile.operators import ledger as L
from thinfile.operators import requests as RQ
from thinfile.operators import sampling as SM
from thinfile.operators import validation as V
from thinfile.operators import woe as W
from thinfile.plans import behaviour as B
from thinfile.session import job_output_dir, materialised, once_per_input, table_path, write_table
from thinfile.sources import bank_payload as BP
from thinfile.sources.tables import Tables, table_location

FEATURES = list(L.FEATURES)
ISO_FOLDS = 3
ISO_SEED = "isotonic-v1"
COMPLETE_HIGH, COMPLETE_MEDIUM = 0.8, 0.5


def grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Training set with each loan's account split, materialised once."""
    ts = B.training_rows(spark, folder)
    return materialised(spark, ("behaviour_grouped", folder), lambda: SM.group_split(ts, "account_id", "label"))


def group_split(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    g = grouped(spark, folder)
    write_table(SM.split_overlaps(g), table_path(job_output_dir(spark, "group_split", out_dir), "split_overlaps"))
    return g.select("loan_id", "account_id", F.col("label").cast("int"), "split")


def split_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return SM.split_overlaps(grouped(spark, folder))


def woe_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Bins over the whole training set."""
    return W.woe_bins(B.training_rows(spark, folder), FEATURES, "label")


def woe_bins_approx(spark: SparkSession, folder: str) -> DataFrame:
    return W.woe_bins(B.training_rows(spark, folder), FEATURES, "label", approx=True)


def woe_transform(spark: SparkSession, folder: str) -> DataFrame:
    ts = B.training_rows(spark, folder)
    specs = W.bin_specs(W.woe_bins(ts, FEATURES, "label"))
    return W.woe_transform(ts, specs, features=FEATURES)


def information_value(spark: SparkSession, folder: str) -> DataFrame:
    return W.information_value(woe_bins(spark, folder))


def _fit(train: DataFrame, features: list[str]) -> W.Scorecard:
    bins = W.woe_bins(train, features, "label")
    specs = W.bin_specs(bins)
    woe = W.woe_transform(train, specs, keep=("loan_id", "label"))
    woe = SM.with_balanced_weight(woe, "label", "weight")
    coef, b = W.fit_scorecard(woe, features, "label", "weight")
    return W.Scorecard(features, coef, b, specs)


def _raw_scores(df: DataFrame, sc: W.Scorecard, keep=("loan_id", "label", "split")) -> DataFrame:
    woe = W.woe_transform(df, sc.specs, keep=keep)
    return woe.withColumn("p", sc.probability())


def fitted_scorecard(spark: SparkSession, folder: str) -> dict:
    """The scorecard with its bins, raw scores and calibration, fitted once while ledger and loans stay as they are."""
    tables = tuple(table_location(folder, name) for name in ("ledger_txns", "loan_book"))
    return once_per_input(spark, ("scorecard", tables), lambda: _fit_scorecard(spark, folder))


def _fit_scorecard(spark: SparkSession, folder: str) -> dict:
    g = grouped(spark, folder)
    train = g.where(F.col("split") == "train")
    sc = _fit(train, FEATURES)
    bins = W.woe_bins(train, FEATURES, "label")
    raw = _raw_scores(g, sc).checkpoint(eager=True)
    tr = raw.where(F.col("split") == "train").withColumn(
        "_fold", (F.abs(F.xxhash64(F.lit(ISO_SEED), F.col("loan_id"))) % ISO_FOLDS).cast("int")
    )
    te = raw.where(F.col("split") == "test")
    cal_test = CAL.isotonic_cv_predict(tr, te, "_fold", "p", "label", ISO_FOLDS)
    knots_df = CAL.knot_map(cal_test, "p", "calibrated")
    sc.knots = CAL.collect_knots(knots_df)
    return {"grouped": g, "scorecard": sc, "bins": bins, "raw": raw, "knots": knots_df}


def fit_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return fitted_scorecard(spark, folder)["scorecard"].table(spark)


def completeness(features=FEATURES) -> F.Column:
    share = sum((F.when(F.coalesce(F.col(f), F.lit(0.0)) != 0, 1).otherwise(0) for f in features), F.lit(0)) / F.lit(float(len(features)))
    return F.when(share >= COMPLETE_HIGH, "High").when(share >= COMPLETE_MEDIUM, "Medium").otherwise("Low")


def sub_score(pd_col) -> F.Column:
    return half_up(clip(F.lit(100.0) * (F.lit(1.0) - pd_col), 0.0, 100.0)).cast("int")


def behaviour_scorecard_training(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Score held-out test loans 0-100 with the calibrated scorecard; writes
    split membership and overlaps, the model tables and validation AUCs."""
    fit = fitted_scorecard(spark, folder)
    sc: W.Scorecard = fit["scorecard"]
    g = fit["grouped"]
    test = g.where(F.col("split") == "test")
    woe = W.woe_transform(test, sc.specs, keep=("loan_id", "label", *FEATURES))
    pd_col = CAL.calibration_expr(sigmoid(sc.margin()), sc.knots)
    out = woe.select(
        "loan_id", F.col("label").cast("int"), pd_col.alias("pd"), completeness().alias("completeness")
    ).withColumn("score", sub_score(F.col("pd")))
    d = job_output_dir(spark, "behaviour_scorecard", out_dir)
    write_table(g.select("loan_id", "account_id", "label", "split"), table_path(d, "splits"))
    write_table(SM.split_overlaps(g), table_path(d, "split_overlaps"))
    write_table(fit["bins"], table_path(d, "bins"))
    write_table(sc.table(spark), table_path(d, "coefficients"))
    write_table(fit["knots"], table_path(d, "knots"))
    raw = fit["raw"]
    aucs = V.keyed_auc(raw.where(F.col("split").isin("validation", "test")), ["split"], "p", "label")
    write_table(aucs, table_path(d, "auc"))
    return out.select("loan_id", "label", "pd", "score", "completeness")


def isotonic_behaviour_map(spark: SparkSession, folder: str) -> DataFrame:
    return fitted_scorecard(spark, folder)["knots"]


def leakage_audit(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Refit without features whose train IV exceeds ``threshold`` and
    report AUC per split for both variants."""
    g = grouped(spark, folder)
    train = g.where(F.col("split") == "train")
    iv = W.information_value(W.woe_bins(train, FEATURES, "label"), threshold).collect()
    suspects = sorted(r["feature"] for r in iv if r["suspect"])
    clean = [f for f in FEATURES if f not in suspects] or FEATURES
    rows = []
    for variant, feats in (("all", FEATURES), ("clean", clean)):
        sc = _fit(train, feats)
        raw = _raw_scores(g, sc)
        for r in V.keyed_auc(raw, ["split"], "p", "label").collect():
            rows.append((variant, r["split"], r["auc"]))
    res = spark.createDataFrame(rows, "variant string, split string, auc double")
    allv = res.where(F.col("variant") == "all").select("split", F.col("auc").alias("_all"))
    clean_test = [r for r in rows if r[0] == "clean" and r[1] == "test"]
    passed = bool(clean_test and clean_test[0][2] is not None and clean_test[0][2] >= 0.65)
    return res.join(allv, "split", "left").select(
        "variant",
        "split",
        "auc",
        F.array(*[F.lit(s) for s in suspects]).cast("array<string>").alias("suspects"),
        F.when(F.col("variant") == "clean", F.col("_all") - F.col("auc")).alias("auc_drop"),
        F.lit(passed).alias("passed"),
    )


# ---------------------------------------------------------------- bank statements
def bank_payload_ledger(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    req = Tables(spark, folder).loan_requests
    rows = BP.bank_payload_ledger(req)
    d = job_output_dir(spark, "bank_payload_ledger", out_dir)
    write_table(BP.standing_orders(req), table_path(d, "standing_orders"))
    write_table(BP.empty_payloads(req), table_path(d, "empty_payloads"))
    return rows


def standing_orders(spark: SparkSession, folder: str) -> DataFrame:
    return BP.standing_orders(Tables(spark, folder).loan_requests)


FACTORS = 5


def behaviour_sub_scores(spark: SparkSession, folder: str, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Scorecard sub-score for each borrower consenting to ``behaviour``,
    from the bank statement of their latest submit, and the fetch events."""
    t = Tables(spark, folder)
    sc: W.Scorecard = fitted_scorecard(spark, folder)["scorecard"]
    ok = C.consented_borrowers(t.consent_log, "behaviour", as_of)
    latest = RQ.latest_submits(t.loan_requests).select("borrower_id", "write_id").join(ok.select("borrower_id"), "borrower_id", "left_semi")
    led = BP.bank_payload_ledger(t.loan_requests).join(latest.select("write_id"), "write_id", "left_semi")
    hist = led.select(
        F.col("borrower_id").alias("loan_id"),
        F.col("pos").cast("long").alias("txn_id"),
        "date",
        "amount",
        "balance",
        "k_symbol",
        "is_credit",
    )
    spine = latest.select(
        F.col("borrower_id").alias("loan_id"), F.lit(None).cast("long").alias("account_id"),
        F.lit(None).cast("date").alias("loan_date"), F.lit(None).cast("int").alias("label"),
    )
    feats = L.ledger_features(hist, spine)
    woe = W.woe_transform(feats, sc.specs, keep=("loan_id", "n_txns", *FEATURES))
    contribs = sc.contributions()
    pd_col = CAL.calibration_expr(sigmoid(sc.margin()), sc.knots or [])
    c_struct = F.array(
        *[F.struct(F.abs(c).alias("a"), F.lit(f).alias("f"), c.alias("c")) for f, c in zip(sc.features, contribs)]
    )
    scored = woe.select(
        "loan_id",
        "n_txns",
        pd_col.alias("_pd"),
        completeness().alias("_comp"),
        c_struct.alias("_c"),
    )
    ordered = F.slice(F.sort_array(F.transform(F.col("_c"), lambda x: F.struct((-x["a"]).alias("k"), x["f"].alias("f"), x["c"].alias("c")))), 1, FACTORS)
    factors = F.transform(ordered, lambda x: F.concat(x["f"], F.lit(":"), F.abs(F.floor(F.lit(10.0) * x["c"] + 0.5)).cast("long").cast("string")))
    empty = F.col("n_txns") == 0
    out = scored.select(
        F.col("loan_id").alias("borrower_id"),
        F.when(empty, F.lit(0.5)).otherwise(F.col("_pd")).alias("pd"),
        F.when(empty, F.lit(0)).otherwise(sub_score(F.col("_pd"))).cast("int").alias("sub_score"),
        F.when(empty, F.lit("Low")).otherwise(F.col("_comp")).alias("completeness"),
        (~empty).alias("contributing"),
        F.when(empty, F.array().cast("array<string>")).otherwise(factors).alias("factors"),
    )
    gated = ok.join(latest.select("borrower_id"), "borrower_id", "left_semi")
    kept = materialised(spark, ("behaviour_sub_scores", folder, str(as_of)), lambda: out)
    return kept, C.fetch_events(gated, "behaviour", as_of)


def behaviour_score(spark: SparkSession, folder: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    scores, log = behaviour_sub_scores(spark, folder, as_of)
    write_table(log, table_path(job_output_dir(spark, "behaviour_score", out_dir), "fetch_log"), mode="append")
    return scores
