"""Credit-applicant features: the applicant row, its bureau loans and
monthly statuses, earlier applications, and target encodings.

Child tables are aggregated per applicant before they are joined, so each
join is between tables with one row per applicant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.functions.columns import clip, ratio, round_half_up
from thinfile.functions.ranking import global_quantiles
from thinfile.session import broadcast_if_small

SENTINEL_DAYS = 365243.0
DAYS_PER_YEAR = 365.25
INCOME_CAP_Q = 0.999

# Income-type score used for salary consistency; other types take 0.5.
INCOME_TYPE_SCORE = {
    "State servant": 0.9,
    "Pensioner": 0.8,
    "Commercial associate": 0.7,
    "Working": 0.6,
    "Businessman": 0.5,
    "Maternity leave": 0.4,
    "Student": 0.3,
    "Unemployed": 0.1,
}
# The serving variant knows only these four income types.
SERVING_INCOME_TYPES = ("State servant", "Pensioner", "Working", "Unemployed")

ENQUIRIES = ("hour", "day", "week", "mon", "qrt", "year")
DOCUMENT_FLAGS = tuple(f"flag_document_{i}" for i in range(2, 22))
CATEGORIES = (
    "occupation_type",
    "name_income_type",
    "organization_type",
    "name_education_type",
    "name_family_status",
    "name_housing_type",
    "name_contract_type",
)
NUMERIC_FEATURES = (
    "age_years", "monthly_income", "income_stability", "salary_consistency", "spending_ratio",
    "savings_ratio", "credit_income_ratio", "goods_price_ratio", "cash_flow_stability",
    "ext_source_1", "ext_source_2", "ext_source_3", "family_size", "has_children",
    "documents_provided", "region_population_relative", "region_rating", "days_last_phone_change",
    *(f"enquiries_{e}" for e in ENQUIRIES),
)
BUREAU_FEATURES = (
    "bureau_loan_count", "bureau_active_count", "bureau_avg_days_credit", "bureau_credit_sum",
    "bureau_debt_sum", "bureau_overdue_sum", "bureau_max_overdue", "bureau_overdue_ratio",
    "bill_payment_consistency",
)
PRIOR_FEATURES = (
    "prev_app_count", "prev_refused", "prev_cancelled", "prev_approved", "prev_avg_annuity",
    "merchant_diversity", "failed_tx_ratio",
)
TE_FEATURES = tuple(f"{c}_te" for c in CATEGORIES)
ALL_FEATURES = NUMERIC_FEATURES + TE_FEATURES + BUREAU_FEATURES + PRIOR_FEATURES


def income_cap(apps: DataFrame, q: float = INCOME_CAP_Q, approx: bool = False) -> DataFrame:
    """One-row table with the income cap (exact, or approximate for very
    large tables)."""
    inc = apps.where(F.col("amt_income_total").isNotNull()).select(F.col("amt_income_total").cast("double").alias("v"))
    if approx:
        return inc.agg(F.percentile_approx("v", q, 100000).alias("cap"))
    return global_quantiles(inc, "v", [q], ["cap"]).select("cap")


def with_income_cap(apps: DataFrame, cap: DataFrame) -> DataFrame:
    """Adds ``cap`` (one number, read once from the one-row ``cap`` table)
    and the capped ``monthly_income``."""
    row = cap.first()
    value = row["cap"] if row is not None else None
    j = apps.withColumn("cap", F.lit(value).cast("double"))
    return j.withColumn(
        "monthly_income", F.when(F.col("amt_income_total").isNull(), F.lit(None)).otherwise(F.least("amt_income_total", "cap"))
    )


def applicant_features(apps: DataFrame, mode: str = "training", cap: DataFrame | None = None) -> DataFrame:
    """The 24 numeric applicant features.

    ``training`` rounds age, caps income at its 0.999 quantile and clips
    every ratio; ``serving`` is the lighter variant the scoring service
    applies to one record at a time, which leaves the credit and goods
    ratios as they are.
    """
    training = mode == "training"
    income = F.col("amt_income_total").cast("double")
    days_emp = F.when(F.col("days_employed") == SENTINEL_DAYS, F.lit(None)).otherwise(F.col("days_employed"))
    age_raw = F.abs(F.col("days_birth")) / DAYS_PER_YEAR
    if training:
        if cap is None:
            cap = income_cap(apps)
        base = with_income_cap(apps, cap)
        age = F.bround(age_raw, 1)
    else:
        base = apps.withColumn("monthly_income", income)
        age = age_raw
    d = base.withColumn("age_years", age)
    emp_years = F.abs(days_emp) / DAYS_PER_YEAR
    stab = F.coalesce(clip(emp_years / F.greatest(F.col("age_years") - 18, F.lit(1.0)), 0.0, 1.0), F.lit(0.0))
    types = INCOME_TYPE_SCORE if training else {k: v for k, v in INCOME_TYPE_SCORE.items() if k in SERVING_INCOME_TYPES}
    t = F.lit(0.5)
    for name, v in types.items():
        t = F.when(F.col("name_income_type") == name, F.lit(v)).otherwise(t)
    d = d.withColumn("income_stability", stab)
    d = d.withColumn("salary_consistency", clip(0.6 * F.col("income_stability") + 0.4 * t, 0.0, 1.0))
    d = d.withColumn("spending_ratio", clip(ratio("amt_annuity", income, 0.0), 0.0, 1.0))
    d = d.withColumn(
        "savings_ratio",
        clip(F.lit(1.0) - ratio(F.coalesce(F.col("amt_annuity"), F.lit(0.0)), income, 0.5), 0.0, 1.0),
    )
    credit = ratio("amt_credit", income, 0.0)
    goods = ratio(F.coalesce(F.col("amt_goods_price"), F.lit(0.0)), F.col("amt_credit"), 1.0)
    d = d.withColumn("credit_income_ratio", clip(credit, 0.0, 50.0) if training else credit)
    d = d.withColumn("goods_price_ratio", clip(goods, 0.0, 2.0) if training else goods)
    d = d.withColumn(
        "cash_flow_stability",
        clip(0.35 * F.col("income_stability") + 0.35 * F.col("savings_ratio") + 0.30 * (1 - F.col("spending_ratio")), 0.0, 1.0),
    )
    docs = sum(F.coalesce(F.col(c), F.lit(0)) for c in DOCUMENT_FLAGS)
    return d.select(
        "sk_id_curr",
        "target",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES[:9]],
        F.col("ext_source_1").cast("double"),
        F.col("ext_source_2").cast("double"),
        F.col("ext_source_3").cast("double"),
        F.coalesce(F.col("cnt_fam_members"), F.lit(1.0)).cast("double").alias("family_size"),
        (F.col("cnt_children") > 0).cast("double").alias("has_children"),
        docs.cast("double").alias("documents_provided"),
        F.col("region_population_relative").cast("double"),
        F.col("region_rating_client").cast("double").alias("region_rating"),
        F.abs(F.col("days_last_phone_change")).cast("double").alias("days_last_phone_change"),
        *[F.coalesce(F.col(f"amt_req_credit_bureau_{e}"), F.lit(0.0)).cast("double").alias(f"enquiries_{e}") for e in ENQUIRIES],
    )


def bureau_features(bureau: DataFrame) -> DataFrame:
    agg = bureau.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.count_if(F.col("credit_active") == "Active").alias("active_count"),
        F.avg("days_credit").alias("mean_days_credit"),
        F.coalesce(F.sum("amt_credit_sum"), F.lit(0.0)).alias("credit_sum"),
        F.coalesce(F.sum("amt_credit_sum_debt"), F.lit(0.0)).alias("debt_sum"),
        F.coalesce(F.sum("amt_credit_sum_overdue"), F.lit(0.0)).alias("overdue_sum"),
        F.max("credit_day_overdue").cast("int").alias("max_days_overdue"),
    )
    return agg.withColumn(
        "overdue_ratio",
        F.when(F.col("credit_sum") == 0, F.lit(0.0)).otherwise(clip(F.col("overdue_sum") / F.col("credit_sum"), 0.0, 1.0)),
    )


GOOD_STATUSES = ("C", "0", "X")


def bill_payment_consistency(bureau: DataFrame, months: DataFrame) -> DataFrame:
    """Months paid on time or closed over all months, pooled per applicant;
    aggregated per bureau loan first, then per applicant."""
    m = months.dropDuplicates(["sk_id_bureau", "months_balance"])
    per_loan = m.groupBy("sk_id_bureau").agg(
        F.count(F.lit(1)).alias("_m"), F.count_if(F.col("status").isin(*GOOD_STATUSES)).alias("_g")
    )
    loans = bureau.select("sk_id_bureau", "sk_id_curr")
    per_app = loans.join(per_loan, "sk_id_bureau", "inner").groupBy("sk_id_curr").agg(
        F.sum("_m").alias("months"), F.sum("_g").alias("good_months")
    )
    out = bureau.select("sk_id_curr").distinct().join(per_app, "sk_id_curr", "left")
    return out.select(
        "sk_id_curr",
        F.coalesce(F.col("months"), F.lit(0)).cast("long").alias("months"),
        F.coalesce(F.col("good_months"), F.lit(0)).cast("long").alias("good_months"),
        ratio(F.col("good_months"), F.col("months")).alias("consistency"),
    )


def prior_application_features(prior: DataFrame) -> DataFrame:
    s = F.col("name_contract_status")
    agg = prior.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("prev_count"),
        F.count_if(s == "Refused").alias("refused"),
        F.count_if(s == "Canceled").alias("canceled"),
        F.count_if(s == "Approved").alias("approved"),
        F.avg("amt_annuity").alias("mean_annuity"),
        F.count_distinct("name_goods_category").alias("goods_categories"),
    )
    return agg.withColumn("refusal_rate", (F.col("refused") + F.col("canceled")) / F.col("prev_count"))


def _categories_long(apps: DataFrame, fold: str | None) -> DataFrame:
    cols = [F.col("sk_id_curr"), F.col("target").cast("double").alias("y")]
    if fold:
        cols.append(F.col(fold))
    vals = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit("Unknown")).alias("value")) for c in CATEGORIES]
    )
    return apps.select(*cols, F.explode(vals).alias("c")).select(*[c for c in ["sk_id_curr", "y", fold] if c], "c.column_name", "c.value")


def _global_mean(apps: DataFrame) -> float:
    """Mean target of all applicants: one number, read once."""
    return apps.agg(F.avg(F.col("target").cast("double")).alias("g")).first()["g"]


SMOOTHING = 10.0


def target_encode_oof(apps: DataFrame, fold: str = "fold", m: float = SMOOTHING) -> DataFrame:
    """Out-of-fold smoothed target encoding of the seven categories.

    Per (column, value, fold) sums are reduced once; the out-of-fold
    statistic is the (column, value) total minus the own fold's share, so a
    row's own label enters only through the global mean ``g``.
    """
    long = _categories_long(apps, fold)
    per_fold = long.groupBy("column_name", "value", fold).agg(F.count(F.lit(1)).alias("_c"), F.sum("y").alias("_s"))
    tot = per_fold.groupBy("column_name", "value").agg(F.sum("_c").alias("_tc"), F.sum("_s").alias("_ts"))
    stats = per_fold.join(tot, ["column_name", "value"]).select(
        "column_name", "value", fold, (F.col("_tc") - F.col("_c")).alias("n"), (F.col("_ts") - F.col("_s")).alias("s")
    )
    g = _global_mean(apps)
    # One row per (column, value, fold): small next to the applicants, and a
    # hot category (for example "Unknown") must not pull its rows into one
    # task, so the statistics are broadcast when their size allows it.
    j = long.join(broadcast_if_small(stats), ["column_name", "value", fold], "left")
    enc = (F.coalesce(F.col("s"), F.lit(0.0)) + m * F.lit(g)) / (F.coalesce(F.col("n"), F.lit(0)) + m)
    j = j.select("sk_id_curr", fold, "column_name", enc.alias("enc"))
    wide = j.groupBy("sk_id_curr", fold).agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("enc"))).alias(f"{c}_te") for c in CATEGORIES]
    )
    return wide.select("sk_id_curr", F.col(fold).cast("int").alias("fold"), *TE_FEATURES)


def target_encoding_map(apps: DataFrame, m: float = SMOOTHING) -> DataFrame:
    """Frozen map per column and value, plus a NULL-value fallback row per
    column carrying the global mean."""
    long = _categories_long(apps, None)
    g = _global_mean(apps)
    per = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("_s"))
    rows = per.select("column_name", "value", "n", ((F.col("_s") + m * F.lit(g)) / (F.col("n") + m)).alias("encoding"))
    fallback = apps.sparkSession.createDataFrame(
        [(c, None, 0, float(g) if g is not None else None) for c in CATEGORIES],
        "column_name string, value string, n long, encoding double",
    )
    return rows.unionByName(fallback)


def target_encode_apply(apps: DataFrame, enc_map: DataFrame) -> DataFrame:
    """Look up frozen encodings; unseen values take the column fallback."""
    long = _categories_long(apps, None)
    known = enc_map.where(F.col("value").isNotNull()).select("column_name", "value", "encoding")
    fb = enc_map.where(F.col("value").isNull()).select("column_name", F.col("encoding").alias("_fb"))
    j = long.join(broadcast_if_small(known), ["column_name", "value"], "left").join(F.broadcast(fb), "column_name", "left")
    j = j.select("sk_id_curr", "column_name", F.coalesce("encoding", "_fb").alias("enc"))
    return j.groupBy("sk_id_curr").agg(*[F.max(F.when(F.col("column_name") == c, F.col("enc"))).alias(f"{c}_te") for c in CATEGORIES])


def target_encode_split(apps: DataFrame, split: str = "split", fold: str = "fold", m: float = SMOOTHING) -> DataFrame:
    """Target encodings that learn from the labels of training rows alone.

    Training rows take out-of-fold encodings, all others the frozen map of
    the training rows. Returns ``sk_id_curr``, split, fold and encodings.
    """
    train = apps.where(F.col(split) == "train")
    others = target_encode_apply(apps.where(F.col(split) != "train"), target_encoding_map(train, m))
    encoded = target_encode_oof(train, fold, m).drop(fold).unionByName(others)
    return apps.select("sk_id_curr", split, fold).join(encoded, "sk_id_curr", "left")


def assemble_features(
    apps: DataFrame,
    bureau: DataFrame | None = None,
    months: DataFrame | None = None,
    prior: DataFrame | None = None,
    encodings: DataFrame | None = None,
) -> DataFrame:
    """Left-join the feature blocks: 31 columns, or 47 with both child
    sources. An absent source adds no columns; what else ``encodings``
    carries, such as the split, stays."""
    feats = applicant_features(apps)
    if encodings is not None:
        feats = feats.join(encodings, "sk_id_curr", "left")
    if bureau is not None:
        b = bureau_features(bureau).select(
            "sk_id_curr",
            F.col("loan_count").cast("double").alias("bureau_loan_count"),
            F.col("active_count").cast("double").alias("bureau_active_count"),
            F.col("mean_days_credit").alias("bureau_avg_days_credit"),
            F.col("credit_sum").alias("bureau_credit_sum"),
            F.col("debt_sum").alias("bureau_debt_sum"),
            F.col("overdue_sum").alias("bureau_overdue_sum"),
            F.col("max_days_overdue").cast("double").alias("bureau_max_overdue"),
            F.col("overdue_ratio").alias("bureau_overdue_ratio"),
        )
        if months is not None:
            bp = bill_payment_consistency(bureau, months).select(
                "sk_id_curr", F.coalesce(F.col("consistency"), F.when(F.col("months") == 0, F.lit(0.5))).alias("bill_payment_consistency")
            )
            b = b.join(bp, "sk_id_curr", "left")
        feats = feats.join(b, "sk_id_curr", "left")
    if prior is not None:
        p = prior_application_features(prior).select(
            "sk_id_curr",
            F.col("prev_count").cast("double").alias("prev_app_count"),
            F.col("refused").cast("double").alias("prev_refused"),
            F.col("canceled").cast("double").alias("prev_cancelled"),
            F.col("approved").cast("double").alias("prev_approved"),
            F.col("mean_annuity").alias("prev_avg_annuity"),
            F.col("goods_categories").cast("double").alias("merchant_diversity"),
            clip(F.col("refusal_rate"), 0.0, 1.0).alias("failed_tx_ratio"),
        )
        feats = feats.join(p, "sk_id_curr", "left")
    return feats


REQUIRED = (
    "days_birth", "days_employed", "amt_income_total", "amt_annuity", "amt_credit", "amt_goods_price",
    "cnt_fam_members", "cnt_children", "region_population_relative", "region_rating_client",
    "days_last_phone_change", "name_income_type", "organization_type", "name_education_type",
    "name_family_status", "name_housing_type", "name_contract_type",
)


def validate_applicants(apps: DataFrame) -> DataFrame:
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED]))
    docs = sum(F.coalesce(F.col(c), F.lit(0)) for c in DOCUMENT_FLAGS)
    return apps.select(
        "sk_id_curr",
        (F.size(missing) == 0).alias("valid"),
        missing.alias("missing"),
        F.coalesce(F.col("occupation_type"), F.lit("Unknown")).alias("occupation_type"),
        docs.cast("int").alias("flag_document_sum"),
        *[F.coalesce(F.col(f"amt_req_credit_bureau_{e}"), F.lit(0.0)).cast("double").alias(f"amt_req_credit_bureau_{e}") for e in ENQUIRIES],
    )


# The feature that each signal tells something about, and whether a good rating
# means a low value of it.
TOLD_BY_SIGNAL = {
    "salary_consistency": ("salary_consistency", False),
    "failed_tx": ("failed_tx_ratio", True),
    "merchant_diversity": ("merchant_diversity", False),
    "upi": ("cash_flow_stability", False),
    "mobile": ("bill_payment_consistency", False),
    "geo": ("days_last_phone_change", False),
    "ecommerce": ("spending_ratio", True),
    "psychometric": ("savings_ratio", False),
}


def feature_deciles(features: DataFrame) -> dict[str, list[float]]:
    """Eleven values per feature, from its smallest to its largest, as found
    among known applicants. A feature without any value gives zeros."""
    steps = [i / 10 for i in range(11)]
    row = features.agg(*[F.percentile_approx(F.col(f).cast("double"), steps, 10_000).alias(f) for f in ALL_FEATURES]).first()
    return {f: list(row[f] or [0.0] * 11) for f in ALL_FEATURES}


def signals_to_features(apps: DataFrame, deciles: dict[str, list[float]]) -> DataFrame:
    """All model features of an application that only has signal ratings.

    A rating of 70 is read as better than 70 in a hundred known applicants, and
    gives the feature's value at that place. Features that no shared signal
    tells about take the median. Missing ratings and 0 mean "not shared".
    """
    told = {}
    for signal, (feature, falling) in TOLD_BY_SIGNAL.items():
        rating = F.col("signals").getField(signal).getField("rating")
        place = clip((100 - rating if falling else rating) / 10, 0.0, 10.0)
        step, values = F.least(F.floor(place), F.lit(9)).cast("int"), F.array(*[F.lit(float(v)) for v in deciles[feature]])
        low, high = F.get(values, step), F.get(values, step + 1)
        told[feature] = F.when(rating > 0, low + (high - low) * (place - step))
    return apps.select("borrower_id", *[F.coalesce(told.get(f, F.lit(None)), F.lit(float(deciles[f][5]))).alias(f) for f in ALL_FEATURES])


def signals_to_applicant(apps: DataFrame) -> DataFrame:
    """Stand-in applicant record for the credit model.

    Reads ``final_score``, ``apr`` (percent a year), ``loan_amount`` and the
    signal ratings, of which missing or 0 ones count as 50. What the signals
    say nothing about takes the same typical value for everyone.
    """

    def r(s):
        v = F.col("signals").getField(s).getField("rating")
        return F.when(v.isNull() | (v == 0), F.lit(50.0)).otherwise(v)

    loan = F.col("loan_amount").cast("double")
    ext = (F.col("final_score") - 300) / 600.0
    employed, bounces = r("salary_consistency") >= 67, r("failed_tx") < 50
    values = {
        "days_birth": -365 * (30 + r("psychometric") / 5),
        "days_employed": F.when(employed, -1825.0).otherwise(SENTINEL_DAYS),
        "amt_income_total": 2.5 * loan,
        "amt_annuity": loan * F.col("apr") / 1200.0,
        "amt_credit": loan,
        "amt_goods_price": 0.95 * loan,
        "ext_source_1": ext,
        "ext_source_2": F.least(F.lit(1.0), ext + 0.05),
        "ext_source_3": F.greatest(F.lit(0.0), ext - 0.05),
        "cnt_fam_members": F.lit(3.0),
        "cnt_children": F.lit(1),
        "flag_document_sum": round_half_up(r("mobile") / 25, 0).cast("int"),
        "region_population_relative": F.lit(0.035),
        "region_rating_client": F.when(r("geo") > 70, 1).when(r("geo") > 40, 2).otherwise(3),
        "days_last_phone_change": F.lit(-180.0),
        "amt_req_credit_bureau_hour": F.lit(0.0),
        "amt_req_credit_bureau_day": F.lit(0.0),
        "amt_req_credit_bureau_week": F.when(bounces, 3.0).otherwise(0.0),
        "amt_req_credit_bureau_mon": F.when(bounces, 5.0).otherwise(1.0),
        "amt_req_credit_bureau_qrt": F.lit(2.0),
        "amt_req_credit_bureau_year": F.lit(4.0),
        "occupation_type": F.lit("Unknown"),
        "name_income_type": F.when(employed, "Working").otherwise("Unemployed"),
        "organization_type": F.lit("Business Entity Type 1"),
        "name_education_type": F.when(r("psychometric") > 70, "Higher education").otherwise("Secondary / secondary special"),
        "name_family_status": F.lit("Married"),
        "name_housing_type": F.when(r("geo") > 60, "House / apartment").otherwise("Rented apartment"),
        "name_contract_type": F.lit("Cash loans"),
    }
    return apps.select("borrower_id", *[value.alias(name) for name, value in values.items()])
