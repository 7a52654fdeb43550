"""Jobs of the credit model: feature matrix, splits, boosted trees,
calibration, scores, explanations and the model's tables.

Fitting runs once per data folder and session; the fitted model (a small
node table) is kept so that scoring and explanation jobs reuse it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thinfile.operators import applicant as A
from thinfile.operators import calibration as CAL
from thinfile.operators import sampling as SM
from thinfile.operators import scoring as S
from thinfile.operators import trees as T
from thinfile.operators import tuning as TU
from thinfile.operators import validation as V
from thinfile.session import ensure_checkpoint_dir, job_output_dir, once_per_input, table_path, write_table
from thinfile.sources import audit as AU
from thinfile.sources.tables import Tables

FOLD_SEED = "fold-v1"


def applicant_features(spark: SparkSession, folder: str, mode: str = "training") -> DataFrame:
    return A.applicant_features(Tables(spark, folder).applicants, mode)


def income_cap(spark: SparkSession, folder: str, approx: bool = False) -> DataFrame:
    apps = Tables(spark, folder).applicants
    cap = A.income_cap(apps, approx=approx)
    return A.with_income_cap(apps, cap).select(
        "sk_id_curr", F.col("amt_income_total").alias("income"), "monthly_income", "cap"
    )


def income_cap_approx(spark: SparkSession, folder: str) -> DataFrame:
    return income_cap(spark, folder, approx=True)


def _labelled_categories(apps: DataFrame) -> DataFrame:
    """What target encoding reads, so that splits do not move whole applicant rows."""
    return apps.select("sk_id_curr", "target", *A.CATEGORIES)


def _with_folds(apps: DataFrame) -> DataFrame:
    return SM.stratified_split(_labelled_categories(apps), seed=FOLD_SEED).drop("split")


def target_encode_oof(spark: SparkSession, folder: str) -> DataFrame:
    return A.target_encode_oof(_with_folds(Tables(spark, folder).applicants))


def target_encoding_map(spark: SparkSession, folder: str) -> DataFrame:
    return A.target_encoding_map(Tables(spark, folder).applicants)


def bureau_features(spark: SparkSession, folder: str) -> DataFrame:
    return A.bureau_features(Tables(spark, folder).bureau_loans)


def bill_payment_consistency(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.bill_payment_consistency(t.bureau_loans, t.bureau_months)


def prior_application_features(spark: SparkSession, folder: str) -> DataFrame:
    return A.prior_application_features(Tables(spark, folder).prior_apps)


def validate_applicants(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    v = A.validate_applicants(Tables(spark, folder).applicants)
    d = job_output_dir(spark, "validate_applicants", out_dir)
    write_table(v.where(~F.col("valid")).select("sk_id_curr", "missing"), table_path(d, "rejected"))
    return v


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Features, label, split and fold of every applicant. The split comes
    first, so no feature of a training row knows a held-out label."""
    t = Tables(spark, folder)
    ensure_checkpoint_dir(spark)
    # the encodings read the split several times
    enc = A.target_encode_split(SM.stratified_split(_labelled_categories(t.applicants)).checkpoint())
    return A.assemble_features(t.applicants, t.bureau_loans, t.bureau_months, t.prior_apps, enc)


def credit_feature_build(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The 47-column feature matrix with its label, written and read back."""
    fm = feature_matrix(spark, folder).select("sk_id_curr", "target", *A.ALL_FEATURES)
    path = table_path(job_output_dir(spark, "credit_features", out_dir), "features")
    write_table(fm, path)
    return spark.read.schema(fm.schema).parquet(path)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    apps = Tables(spark, folder).applicants.select("sk_id_curr", "target")
    return SM.stratified_split(apps).select("sk_id_curr", F.col("target").cast("int"), "split", "fold")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return SM.class_weights(Tables(spark, folder).applicants, "target")


# ---------------------------------------------------------------- model
def _prepared(spark: SparkSession, folder: str) -> DataFrame:
    """Features with split, materialised once (checkpoint) so the fits do
    not recompute the feature joins."""
    fm = feature_matrix(spark, folder)
    return fm.select("sk_id_curr", F.col("target").cast("int").alias("target"), *A.ALL_FEATURES, "split", "fold").checkpoint(eager=True)


def fitted_credit_model(spark: SparkSession, folder: str, mode: str = "final") -> dict:
    """The tree model with its data and calibration, fitted once while the tables stay as they are."""
    return once_per_input(spark, ("credit_model", folder, mode), lambda: _fit_credit_model(spark, folder, mode))


def _fit_credit_model(spark: SparkSession, folder: str, mode: str) -> dict:
    data = _prepared(spark, folder)
    train = SM.with_positive_weight(data.where(F.col("split") == "train"), "target", "weight")
    val = data.where(F.col("split") == "validation")
    tm = T.fit_boosted_trees(train, list(A.ALL_FEATURES), "target", "weight", validation=val, mode=mode)
    val_scored = T.score_trees(val, tm).join(val.select("sk_id_curr", "target"), "sk_id_curr")
    a, b, rows = CAL.fit_platt(val_scored, "p", "target")
    return {"data": data, "model": tm, "platt": (a, b, rows)}


def fit_boosted_trees(spark: SparkSession, folder: str, mode: str = "final") -> DataFrame:
    tm = fitted_credit_model(spark, folder, mode)["model"]
    limit = tm.tree_limit if tm.tree_limit is not None else tm.n_trees
    return tm.node_table(spark).where(F.col("tree") < limit)


def fit_boosted_trees_quick(spark: SparkSession, folder: str) -> DataFrame:
    return fit_boosted_trees(spark, folder, mode="quick")


def _test_rows(spark, folder):
    m = fitted_credit_model(spark, folder)
    return m, m["data"].where(F.col("split") == "test")


def score_trees(spark: SparkSession, folder: str) -> DataFrame:
    m = fitted_credit_model(spark, folder)
    return T.score_trees(m["data"], m["model"])


def credit_predictions(spark: SparkSession, folder: str) -> DataFrame:
    m, test = _test_rows(spark, folder)
    a, b, _ = m["platt"]
    scored = T.score_trees(test, m["model"]).join(test.select("sk_id_curr", "target"), "sk_id_curr")
    cal = scored.select("sk_id_curr", "target", F.col("p").alias("p_raw"), S.platt_col("p", a, b).alias("p_cal"))
    return cal.withColumn("score", S.pdo_score_col(F.col("p_cal")))


def credit_model_training(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit, calibrate and score the held-out split; writes the feature,
    split and prediction tables, the model tables and the test metrics."""
    m = fitted_credit_model(spark, folder)
    d = job_output_dir(spark, "credit_model", out_dir)
    preds = credit_predictions(spark, folder)
    write_table(m["data"].drop("split", "fold"), table_path(d, "features"))
    write_table(m["data"].select("sk_id_curr", "target", "split", "fold"), table_path(d, "splits"))
    write_table(preds, table_path(d, "predictions"))
    save_credit_model(spark, m, d)
    scored = preds.select("sk_id_curr", F.col("p_raw").alias("p"), F.col("target").alias("label"))
    write_table(V.classification_metrics(scored), table_path(d, "test_metrics"))
    write_table(V.roc_curve(scored), table_path(d, "test_roc"))
    return spark.read.schema(preds.schema).parquet(table_path(d, "predictions"))


def save_credit_model(spark: SparkSession, m: dict, folder: str) -> None:
    from thinfile.sources.model_tables import save_model_table

    tm = m["model"]
    limit = tm.tree_limit if tm.tree_limit is not None else tm.n_trees
    save_model_table(tm.node_table(spark).where(F.col("tree") < limit), table_path(folder, "model_trees"))
    a, b, rows = m["platt"]
    factor, offset = S.pdo_constants()
    consts = spark.createDataFrame(
        [("platt_a", a), ("platt_b", b), ("platt_rows", float(rows)), ("base_margin", tm.base_margin), ("tree_limit", float(limit)),
         ("pdo_factor", factor), ("pdo_offset", offset)],
        "name string, value double",
    )
    save_model_table(consts, table_path(folder, "model_constants"))


def path_contributions(spark: SparkSession, folder: str) -> DataFrame:
    m = fitted_credit_model(spark, folder)
    return T.path_contributions(m["data"], m["model"])


def reason_codes(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Top ``n`` exact SHAP reason codes per applicant."""
    m = fitted_credit_model(spark, folder)
    return _reason_codes(m["data"], m["model"], n)


def _reason_codes(rows: DataFrame, model, n: int) -> DataFrame:
    direction = F.when(F.col("shap") > 0, "increases_risk").otherwise("decreases_risk")
    return T.strongest_shap_values(rows, model, n).select("sk_id_curr", "rank", "feature", "value", F.round("shap", 4).alias("shap"), direction.alias("direction"))


KEEP_ABOVE = 0.001


def top_factors(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    c = path_contributions(spark, folder).where(F.abs("contribution") > KEEP_ABOVE)
    tot = Window.partitionBy("sk_id_curr")
    w = Window.partitionBy("sk_id_curr").orderBy(F.abs("contribution").desc(), "feature")
    r = c.withColumn("_T", F.sum(F.abs("contribution")).over(tot)).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    pts = -F.least(F.lit(99.0), F.greatest(F.lit(-99.0), F.floor(600.0 * F.col("contribution") / F.col("_T") + 0.5)))
    return r.select("sk_id_curr", F.col("rank").cast("int"), "feature", "contribution", pts.cast("int").alias("points"))


# What an applicant can do about each family of features. The others describe
# the person or the place and cannot be changed.
ADVICE = (
    (A.BUREAU_FEATURES, "Pay off what is overdue at other lenders, then the smallest of those loans."),
    (A.PRIOR_FEATURES, "Let some months pass after a refused application before you send the next."),
    (tuple(f"enquiries_{e}" for e in A.ENQUIRIES), "Compare offers without applying, since every application is counted."),
    (("monthly_income", "spending_ratio", "savings_ratio", "credit_income_ratio", "goods_price_ratio", "cash_flow_stability"), "Ask for less money or for more months to pay it back."),
    (("ext_source_1", "ext_source_2", "ext_source_3"), "Ask the rating agencies for your file and have mistakes in it corrected."),
    (("documents_provided",), "Add more of the optional documents to your application."),
)
TIPS = {feature: tip for features, tip in ADVICE for feature in features}
GENERIC_TIP = "Nothing stands out against you; keep your accounts and payments as they are."


def improvement_tips(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    m = fitted_credit_model(spark, folder)
    feats = m["model"].features
    # stored, since the tips and the applicants without any both read them
    c = T.path_contributions(m["data"], m["model"], highest=n, above=KEEP_ABOVE).checkpoint()
    w = Window.partitionBy("sk_id_curr").orderBy(F.col("contribution").desc(), "feature")
    r = c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    names = F.array(*[F.lit(f) for f in feats])
    tip_map = F.create_map(*[x for k, v in TIPS.items() for x in (F.lit(k), F.lit(v))])
    fname = F.element_at(names, F.col("feature") + 1)
    tip = F.coalesce(F.element_at(tip_map, fname), F.concat(F.lit("Ask the lender how this figure was measured: "), F.regexp_replace(fname, "_", " ")))
    ranked = r.select("sk_id_curr", F.col("rank").cast("int"), "feature", "contribution", tip.alias("tip"))
    none = m["data"].select("sk_id_curr").join(ranked.select("sk_id_curr").distinct(), "sk_id_curr", "left_anti").select(
        "sk_id_curr", F.lit(1).alias("rank"), F.lit(None).cast("int").alias("feature"), F.lit(None).cast("double").alias("contribution"), F.lit(GENERIC_TIP).alias("tip")
    )
    return ranked.unionByName(none)


def feature_importance(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    m, test = _test_rows(spark, folder)
    gains = T.feature_gain_table(spark, m["model"])
    w = Window.orderBy(F.col("gain").desc(), "feature")
    ranked = gains.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    means = T.mean_shap_values(test, m["model"])  # one row per feature
    return ranked.join(means, "feature", "left").select("feature", F.col("rank").cast("int"), "gain", F.coalesce("mean_abs_shap", F.lit(0.0)).alias("mean_abs_shap"), F.col("mean_margin").alias("expected_value"))


def credit_service_scoring(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Score each applicant record as the model service does: serving-mode
    features with the frozen encoding map, the tree model, Platt and PDO,
    risk level, the five strongest reason codes and an audit entry. The
    entry's input hash covers what the model reads, never the label."""
    t = Tables(spark, folder)
    m = fitted_credit_model(spark, folder)
    apps = t.applicants
    serving = A.applicant_features(apps, mode="serving")
    train = apps.join(m["data"].where(F.col("split") == "train").select("sk_id_curr"), "sk_id_curr", "left_semi")
    enc = A.target_encode_apply(apps, A.target_encoding_map(train))
    rest = m["data"].select("sk_id_curr", *A.BUREAU_FEATURES, *A.PRIOR_FEATURES)
    # scores, reason codes and input hashes each read the features
    feats = serving.drop("target").join(enc, "sk_id_curr", "left").join(rest, "sk_id_curr", "left").checkpoint()
    scored = T.score_trees(feats, m["model"])
    a, b, _ = m["platt"]
    cal = scored.withColumn("p_cal", S.platt_col("p", a, b)).withColumn("score", S.pdo_score_col(F.col("p_cal")))
    level = F.when(F.col("p_cal") < 0.10, "Low").when(F.col("p_cal") < 0.25, "Medium").otherwise("High")
    names = F.array(*[F.lit(f) for f in m["model"].features])
    code = F.struct("rank", F.element_at(names, F.col("feature") + 1).alias("feature"), "shap", "direction")
    codes = _reason_codes(feats, m["model"], 5).groupBy("sk_id_curr").agg(F.sort_array(F.collect_list(code)).alias("reason_codes"))
    out = cal.join(codes, "sk_id_curr", "left").select("sk_id_curr", F.col("p").alias("p_raw"), "p_cal", "score", level.alias("risk_level"), "reason_codes")
    return AU.prediction_rows(out, feats, "credit/score", "credit_model", m["model"], run or uuid.uuid4().hex)


def prediction_log(spark: SparkSession, folder: str, out_dir: str | None = None, run: str | None = None) -> DataFrame:
    """Append one audit row per prediction to the prediction log and return
    the log as stored."""
    run = run or uuid.uuid4().hex
    path = table_path(job_output_dir(spark, "prediction_log", out_dir), "log")
    return AU.append_predictions(credit_service_scoring(spark, folder, run), path, run)


def prediction_lookup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Score all valid applicants in two runs, then read each prediction back
    from the log by its id."""
    path = table_path(job_output_dir(spark, "prediction_lookup", out_dir), "log")
    valid = A.validate_applicants(Tables(spark, folder).applicants).where("valid").select("sk_id_curr")
    ids = None
    for run in (1, 2):
        # stored, since the log and the issued ids both read it
        scored = credit_service_scoring(spark, folder, str(run)).join(valid, "sk_id_curr", "left_semi").checkpoint()
        log = AU.append_predictions(scored, path, str(run))
        issued = scored.select(F.lit(run).alias("run"), "sk_id_curr", "audit_id")
        ids = issued if ids is None else ids.unionByName(issued)
    output = F.from_json("output_json", "p_cal double, score int")
    found = AU.look_up(log, ids).withColumn("output", output)
    return found.select("run", "sk_id_curr", "audit_id", "endpoint", "model_version", "input_hash", F.col("output.p_cal").alias("default_prob"), F.col("output.score").alias("credit_score"))


def model_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save trees, WoE bins, encodings and calibration knots with content
    versions and report each table with its version and a round-trip
    check."""
    from thinfile.plans import scorecard as SC
    from thinfile.sources.model_tables import load_model_table, save_model_table

    d = job_output_dir(spark, "model_tables", out_dir)
    m = fitted_credit_model(spark, folder)
    sc = SC.fitted_scorecard(spark, folder)
    tables = {
        "trees": fit_boosted_trees(spark, folder),
        "woe_bins": sc["bins"],
        "target_encoding": target_encoding_map(spark, folder),
        "calibration_knots": sc["knots"],
        "platt": spark.createDataFrame([m["platt"][:2]], "a double, b double"),
    }
    rows = []
    for name, df in tables.items():
        path = table_path(d, name)
        version = save_model_table(df, path)
        back, back_version = load_model_table(spark, path)
        same = back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
        rows.append((name, version, back_version, back.count(), same))
    return spark.createDataFrame(rows, "table_name string, version string, loaded_version string, rows long, round_trip boolean")


def tune_boosted_trees(spark: SparkSession, folder: str, trials: int = 50, seed: int = 2024) -> DataFrame:
    """Random search over nine boosted-tree settings by mean ROC area over the
    five stratified folds of the training split."""
    train = _prepared(spark, folder).where(F.col("split") == "train")
    return TU.search(train, list(A.ALL_FEATURES), TU.draw_settings(trials, seed))
